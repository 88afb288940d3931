"""Sources and the work folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tally.sources import scan_json_lines, scan_text, source_range, source_rows, spread, stream_table
from tally.operators.aggregates import count_rows
from tally.workspace import new_run_dir, work_root


def test_source_range_counts(spark):
    assert count_rows(source_range(spark, 0, 1000)).first().n == 1000
    assert count_rows(source_range(spark, 5, 5)).first().n == 0


def test_source_rows_keep_duplicates(spark):
    df = source_rows(spark, [("a1", 30), ("a1", 30), ("b1", 50)], "key string, value int")
    assert sorted(tuple(r) for r in df.collect()) == [("a1", 30), ("a1", 30), ("b1", 50)]


def test_scan_text_keeps_blank_lines(spark, scratch):
    path = os.path.join(scratch, "prose.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("first line\n\n  \nlast line\n")
    assert [r.value for r in scan_text(spark, path).collect()] == ["first line", "", "  ", "last line"]


def test_scan_json_lines_absent_fields_are_null(spark, scratch):
    path = os.path.join(scratch, "people.json")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up people for the test.
        fh.write('{"name":"Ada","receiveTweets":true}\n{"name":"Bo"}\n')
    rows = scan_json_lines(spark, path, "name STRING, receiveTweets BOOLEAN").collect()
    assert [(r.name, r.receiveTweets) for r in rows] == [("Ada", True), ("Bo", None)]


def test_stream_table_reads_single_file_table(spark, tiny_dir):
    stream = stream_table(spark, tiny_dir, "key_values")
    assert stream.isStreaming
    assert set(stream.columns) == {"pair_id", "key", "value", "recorded_ts"}


def test_work_root_comes_from_checkpoint_setting(spark):
    root = work_root(spark)
    setting = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root.startswith(setting.rstrip("/"))
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root)


def test_work_root_refuses_machine_local_folder_on_a_cluster():
    class Context:
        master = "spark://cluster:7077"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        conf = Conf()
        sparkContext = Context()

    with pytest.raises(ValueError):
        work_root(Session())


def test_work_root_makes_a_local_folder_when_unset(scratch):
    made = []

    class Context:
        master = "local[2]"

        def getCheckpointDir(self):
            return made[-1] if made else None

        def setCheckpointDir(self, path):
            made.append(path)

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        conf = Conf()
        sparkContext = Context()

    root = work_root(Session())
    assert made and root.startswith(made[-1])


def test_single_file_table_streams_from_any_store(spark, tiny_dir, scratch):
    """A table named by a URI is told apart from a folder by Spark, not by the local file system."""
    from tally.sources.tables import stream_table
    from tally.streaming.runner import drain, trigger_options

    n = spark.read.parquet(f"{tiny_dir}/key_values.parquet").count()
    rows = stream_table(spark, f"file://{tiny_dir}", "key_values")
    writer = rows.writeStream.format("parquet").option("path", scratch + "/out").option("checkpointLocation", scratch + "/ck")
    drain(writer.trigger(**trigger_options(available_now=True)).start())
    assert spark.read.parquet(scratch + "/out").count() == n


def test_rows_of_one_row_group_are_spread_over_all_tasks(spark, scratch):
    spark.range(20_000).selectExpr("uuid() AS id").coalesce(1).write.parquet(f"{scratch}/one")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        one = spark.read.parquet(f"{scratch}/one")
        assert one.rdd.getNumPartitions() > 8  # of which a single one holds all rows
        rows = spread(one, 8, margin=4).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 8 and max(r["count"] for r in rows) < 5_000
