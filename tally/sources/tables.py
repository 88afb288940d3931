"""Read the job input tables: one Parquet data set per table under a data folder.

Reads name their columns so Catalyst prunes the Parquet scan to just those
columns, and filters written after the read are pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    cpu_heavy: bool = False,
) -> DataFrame:
    """Batch read of one table, optionally projected to ``columns``.

    Set ``cpu_heavy`` when each row is costly to process (JSON parsing,
    tokenizing, decoding): see :func:`spread`.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    df = df.select(*columns) if columns else df
    return spread(df) if cpu_heavy else df


def spread(df: DataFrame, min_partitions: int | None = None, margin: int = 1) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism.

    A table stored as a few large row groups scans as a few tasks; for
    CPU-heavy per-row work that leaves cores idle, so such input is dealt out
    round-robin. Input that already arrives in enough splits (any large
    table) is returned unchanged, with no shuffle.

    A file is cut into about as many splits as there are cores even if all its
    rows lie in one row group, which a single task then reads. Where input may be
    one such file, ``margin`` asks for that many times the splits before they count
    as enough: only files of many row groups have them.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):  # Spark Connect has no RDDs: leave the plan as is
        return df
    if splits >= margin * target:
        return df
    return df.repartition(target)


def table_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """The stored schema of a table (read from Parquet footers, no data scan)."""
    return spark.read.parquet(table_path(data_dir, name)).schema


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream of its Parquet files.

    Each new file that lands in the table's folder becomes input of a later
    micro-batch; ``max_files_per_trigger`` bounds the work of one batch. The
    schema is taken from the table as it is now, since a streaming file source
    must not infer it per batch.
    """
    path = table_path(data_dir, name)
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, file_name = path.rsplit("/", 1)
    if [unquote(f).rsplit("/", 1)[1] for f in table.inputFiles()] == [file_name]:
        # A table stored as a single file: watch its folder, admitting only it.
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
