"""Reading jobs (counts, means, quantiles, preview, SQL view, export)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tally.operators.aggregates import mean_by_key, mean_global
from tally.plans import reading_jobs as rj
from tests.conftest import assert_same_bag, duck_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (rj.table_row_counts, rj.TABLE_ROW_COUNTS_SQL),
        (rj.key_frequency, rj.KEY_FREQUENCY_SQL),
        (rj.result_preview, rj.RESULT_PREVIEW_SQL),
        (rj.sql_over_view, rj.SQL_OVER_VIEW_SQL),
        (rj.single_file_export, rj.SINGLE_FILE_EXPORT_SQL),
        (rj.global_mean_report, rj.GLOBAL_MEAN_REPORT_SQL),
        (rj.key_mean_report, rj.KEY_MEAN_REPORT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_reading_jobs_match_reference_sql(spark, which, job, sql):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same_bag(job(spark, d).collect(), duck_rows(d, sql))


def test_single_file_export_writes_one_file(spark, sf_dir):
    df = rj.single_file_export(spark, sf_dir)
    files = {f for f in df.inputFiles()}
    assert len(files) == 1
    assert df.count() == spark.read.parquet(f"{sf_dir}/key_values.parquet").count()


def test_quantiles_within_rank_error(spark, sf_dir):
    values = np.array(
        [r.value for r in spark.read.parquet(f"{sf_dir}/key_values.parquet").collect()
         if r.value is not None]
    )
    n = len(values)
    for row in rj.approx_value_quantiles(spark, sf_dir).collect():
        smaller = (values < row.value).sum()
        at_most = (values <= row.value).sum()
        assert row.value in values
        assert smaller <= (row.q + 0.001) * n
        assert at_most >= (row.q - 0.001) * n


def test_means_edge_cases(spark):
    rows = [("a", 3), ("a", 4), ("b", -3), ("b", -4), ("c", 2), ("c", None),
            ("d", 2147483647), ("d", 2147483647), ("e", None), (None, -7), (None, 2)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r.k: (r.n, r.total, r.mean) for r in mean_by_key(df, ["k"], "v").collect()}
    assert got == {"a": (2, 7, 3), "b": (2, -7, -3), "c": (1, 2, 2),
                   "d": (2, 4294967294, 2147483647), "e": (0, 0, None), None: (2, -5, -2)}
    one = mean_global(df.where("k = 'a'"), "v").first()
    assert (one.n, one.total, one.mean) == (2, 7, 3.5)
    big = mean_global(df.where("k = 'd'"), "v").first()
    assert big.mean == np.float32(4294967294) / np.float32(2)
    empty = mean_global(df.where("false"), "v").first()
    assert (empty.n, empty.total) == (0, 0) and math.isnan(empty.mean)


def test_sql_over_view_binds_parameter(spark, sf_dir):
    full = {r.key: r.n for r in rj.sql_over_view(spark, sf_dir).collect()}
    high = {r.key: r.n for r in rj.sql_over_view(spark, sf_dir, min_value=0).collect()}
    assert sum(high.values()) < sum(full.values())
    tables = spark.sql("SHOW TABLES").where("tableName = 'readings' AND isTemporary").count()
    assert tables == 1


def test_overflow_raises_even_without_ansi(spark):
    from pyspark.errors import PySparkException

    from tally.operators.counters import sum_cells

    big = 2**62
    df = spark.createDataFrame([("k", big), ("k", big)], "k string, v long")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            with pytest.raises(PySparkException):
                mean_by_key(df, ["k"], "v").collect()
            cells = df.selectExpr("k AS row_key", "'data' AS family", "'Counter' AS qualifier", "v AS total")
            with pytest.raises(PySparkException):
                sum_cells(cells, "total").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
