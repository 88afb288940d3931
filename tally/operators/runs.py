"""Rows that only ever grow, such as ids already seen, kept in sorted runs.

New rows are written as a run of their own, sorted by key. Once :data:`FAN` runs
of one level have gathered, they are merged into one run of the next level. So
after n writes there are at most ``FAN - 1`` runs on each of about log n levels,
each row has been rewritten once per level, and a reader opens only these runs,
in which a filter on the key skips all but a few row groups.

The list of runs belongs to the caller, who keeps it together with what the runs
go with, so both change at once. Runs are never changed or deleted; what a merge
has replaced stays readable for whoever holds the older list.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

FAN = 8
RUNS_DDL = "path STRING, level INT"


class Run(NamedTuple):
    path: str
    level: int = 0


def write_run(rows: DataFrame, root: str, keys: list[str], level: int = 0) -> Run:
    """Write ``rows`` under ``root``, sorted by ``keys`` across all files."""
    run = Run(f"{root}/{level}-{uuid.uuid4().hex}", level)
    rows.orderBy(*keys).write.mode("errorifexists").parquet(run.path)
    return run


def read_runs(spark: SparkSession, runs: list[Run], ddl: str) -> DataFrame:
    """All rows of ``runs``."""
    if not runs:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(*(r.path for r in runs))


def merge_runs(
    spark: SparkSession, runs: list[Run], root: str, keys: list[str], ddl: str, condense: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> list[Run]:
    """Merge the newest runs as long as :data:`FAN` of them share a level.
    ``condense`` may put rows together that belong to one thing."""
    runs = list(runs)
    while len(runs) >= FAN and len({r.level for r in runs[-FAN:]}) == 1:
        merged = write_run(condense(read_runs(spark, runs[-FAN:], ddl)), root, keys, runs[-1].level + 1)
        runs[-FAN:] = [merged]
    return runs


def write_list(spark: SparkSession, runs: list[Run], path: str, mode: str = "errorifexists") -> None:
    """Store the list of runs at ``path``."""
    spark.createDataFrame(runs, RUNS_DDL).coalesce(1).write.mode(mode).parquet(path)


def read_list(spark: SparkSession, path: str) -> list[Run]:
    """The runs as :func:`write_list` stored them: a few per level."""
    return [Run(r.path, r.level) for r in spark.read.schema(RUNS_DDL).parquet(path).collect()]
