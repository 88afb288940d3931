"""Plain-file and literal sources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def source_range(spark: SparkSession, start: int, end: int, num_partitions: int | None = None) -> DataFrame:
    """Half-open integer range ``[start, end)`` as one ``id BIGINT`` column.

    Generated on the executors, so its size costs nothing on the driver.
    """
    return spark.range(start, end, 1, num_partitions)


def source_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """Literal rows as a DataFrame; duplicates are kept. For small inputs only."""
    return spark.createDataFrame(list(rows), schema)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (``value STRING``); blank lines kept."""
    return spark.read.text(path)


def scan_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines files as a table. Pass ``schema`` to skip the inference pass.

    An absent field reads as NULL; a line that is not a JSON object yields a
    row of NULLs under the default permissive mode.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
