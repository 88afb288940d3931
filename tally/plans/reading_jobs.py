"""Jobs over keyed integer readings (``key_values``: pair_id, key, value,
recorded_ts) and over the row counts of all input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.aggregates import count_rows, mean_by_key, mean_global, middle_sums
from tally.operators.catalog import preview, publish_view, sql_query
from tally.operators.sinks import read_json_lines, write_json_lines
from tally.sources.tables import read_table, table_schema
from tally.workspace import materialize, new_run_dir

INPUT_TABLES = [
    "profile_lines", "text_files", "event_bodies", "counter_deltas",
    "key_values", "counter_cells", "column_mappings", "lookup_keys",
]
QUANTILE_LEVELS = [0.01, 0.25, 0.5, 0.75, 0.99]
# Rank error of percentile_approx is 1 / accuracy of N; 1e-4 is inside 1e-3.
QUANTILE_ACCURACY = 10000
READINGS_VIEW = "readings"
OUTLIER_SPREADS = 5  # distance from the median beyond which a reading is an outlier
MIN_VALUE_DEFAULT = -2147483648

READINGS_BY_KEY_SQL = """
SELECT key, count(*) AS n, sum(value) AS total
FROM IDENTIFIER(:view)
WHERE value >= :min_value
GROUP BY key
"""


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_values")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``table_name, n`` for every input table; every row counts.

    A count reads no column data from Parquet, only row-group metadata.
    """
    counts = [
        count_rows(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "n"
        )
        for name in INPUT_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def key_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pair_id, key, value, median, spread``: readings further from their key's
    median than five times the median distance (``spread``) of its readings.

    Medians are kept doubled and distances fourfold, as whole numbers."""
    rows = _readings(spark, data_dir).where("value is not null").select(
        "pair_id", "key", F.coalesce(F.concat(F.lit("="), "key"), F.lit("-")).alias("name"), F.col("value").cast("bigint").alias("value")
    )
    medians = materialize(middle_sums(rows, "name", "value"), "key_outliers")
    rows = rows.join(medians, "name").withColumn("distance", F.abs(2 * F.col("value") - F.col("middle")))
    spreads = materialize(middle_sums(rows, "name", "distance").withColumnRenamed("middle", "spread"), "key_outliers")
    return rows.join(spreads, "name").where(2 * F.col("distance") > OUTLIER_SPREADS * F.col("spread")).select(
        "pair_id", "key", F.col("value").cast("int").alias("value"), (F.col("middle") / 2).alias("median"), (F.col("spread") / 4).alias("spread")
    )


def key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, rows, with_value`` per key as stored (NULL keys form one group)."""
    return (
        read_table(spark, data_dir, "key_values", ["key", "value"])
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("with_value"))
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``q, value`` for q in 0.01, 0.25, 0.5, 0.75, 0.99 (rank error <= 1e-4 N).

    Each task builds a quantile summary and the summaries are merged; the
    values returned are values present in the data. NULL when there are none.
    """
    values = read_table(spark, data_dir, "key_values", ["value"])
    levels = F.array(*[F.lit(q) for q in QUANTILE_LEVELS])
    summary = values.agg(
        F.percentile_approx("value", levels, QUANTILE_ACCURACY).alias("qs")
    )
    return summary.select(F.posexplode(levels).alias("i", "q"), "qs").select(
        "q", F.element_at("qs", F.col("i") + 1).cast("int").alias("value")
    )


def result_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 readings with the smallest ``pair_id``, all columns as stored."""
    return preview(_readings(spark, data_dir), ["pair_id"])


def sql_over_view(
    spark: SparkSession, data_dir: str, min_value: int = MIN_VALUE_DEFAULT
) -> DataFrame:
    """Publish the readings as view ``readings`` and answer the parameterized
    per-key count and sum query (``key, n, total``) over it."""
    publish_view(_readings(spark, data_dir), READINGS_VIEW)
    return sql_query(spark, READINGS_BY_KEY_SQL, view=READINGS_VIEW, min_value=min_value)


def single_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings to a new folder as exactly one JSON Lines file, then
    read the folder back with the table's own schema."""
    readings = _readings(spark, data_dir)
    out = new_run_dir(spark, "single_file_export")
    write_json_lines(readings, out, mode="errorifexists", single_file=True)
    return read_json_lines(spark, out, table_schema(spark, data_dir, "key_values"))


def global_mean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``n, total, mean`` over all non-null readings (float32 mean)."""
    return mean_global(read_table(spark, data_dir, "key_values", ["value"]), "value")


def key_mean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: ``n, total, mean`` (truncating) and ``Key=<k> Average=<mean>``."""
    means = mean_by_key(read_table(spark, data_dir, "key_values", ["key", "value"]), ["key"], "value")
    report = F.concat(
        F.lit("Key="), F.coalesce(F.col("key"), F.lit("null")),
        F.lit(" Average="), F.coalesce(F.col("mean").cast("string"), F.lit("null")),
    )
    return means.select("key", "n", "total", "mean", report.alias("report"))


# DuckDB statements of the same results.
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n FROM {t}" for t in INPUT_TABLES
)

KEY_FREQUENCY_SQL = "SELECT key, count(*) AS rows, count(value) AS with_value FROM key_values GROUP BY key"

RESULT_PREVIEW_SQL = "SELECT pair_id, key, value, recorded_ts FROM key_values ORDER BY pair_id LIMIT 20"

SQL_OVER_VIEW_SQL = """
SELECT key, count(*) AS n, sum(value)::BIGINT AS total FROM key_values
WHERE value >= -2147483648 GROUP BY key
"""

SINGLE_FILE_EXPORT_SQL = "SELECT pair_id, key, value, recorded_ts FROM key_values"

GLOBAL_MEAN_REPORT_SQL = """
SELECT count(value) AS n, coalesce(sum(value), 0)::BIGINT AS total,
       CASE WHEN count(value) = 0 THEN 'NaN'::FLOAT
            ELSE (coalesce(sum(value), 0)::FLOAT / count(value)::FLOAT)::FLOAT END AS mean
FROM key_values
"""

KEY_MEAN_REPORT_SQL = """
WITH s AS (
  SELECT key, count(value) AS n, coalesce(sum(value), 0)::BIGINT AS total FROM key_values GROUP BY key)
SELECT key, n, total,
       CASE WHEN n <> 0 THEN (CASE WHEN total >= 0 THEN total // n ELSE -((-total) // n) END) END AS mean,
       'Key=' || coalesce(key, 'null') || ' Average=' ||
       coalesce(CAST(CASE WHEN n <> 0 THEN (CASE WHEN total >= 0 THEN total // n ELSE -((-total) // n) END) END AS VARCHAR), 'null') AS report
FROM s
"""

KEY_OUTLIERS_SQL = """
WITH m AS (SELECT key, median(value::DOUBLE) AS median FROM key_values WHERE value IS NOT NULL GROUP BY key),
d AS (SELECT pair_id, k.key, value, median, abs(value - median) AS distance
      FROM key_values k JOIN m ON k.key IS NOT DISTINCT FROM m.key WHERE value IS NOT NULL),
s AS (SELECT key, median(distance) AS spread FROM d GROUP BY key)
SELECT pair_id, d.key, value, median, spread FROM d JOIN s ON d.key IS NOT DISTINCT FROM s.key WHERE distance > 5 * spread
"""
