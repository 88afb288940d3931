"""File and table sinks.

Appends are not idempotent: running the same append twice stores every row
twice, which is the documented behaviour of the export jobs. Jobs that must be
replay-safe go through the counter store or a per-batch log instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Full microsecond precision; Spark's default JSON format keeps milliseconds only.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _files(df: DataFrame, single_file: bool) -> DataFrame:
    # One writer task for one file. repartition (not coalesce) keeps the
    # upstream plan parallel and funnels only the finished rows into the writer.
    return df.repartition(1) if single_file else df


def write_json_lines(
    df: DataFrame, path: str, mode: str = "append", single_file: bool = False
) -> None:
    """Write ``df`` as JSON Lines under ``path`` (``mode`` append or overwrite).

    With ``single_file`` one data file is written per call.
    """
    (
        _files(df, single_file)
        .write.mode(mode)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a JSON Lines folder back with a supplied schema (no inference pass)."""
    return (
        spark.read.schema(schema)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )


def append_table(df: DataFrame, table: str, single_file: bool = False) -> None:
    """Append to a catalog table, creating it (as Parquet) when absent."""
    _files(df, single_file).write.mode("append").format("parquet").saveAsTable(table)


def write_side_table(df: DataFrame, path: str) -> DataFrame:
    """Write rows set aside by a job (rejects, quarantine) as Parquet at
    ``path`` and return them as read back from there."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
