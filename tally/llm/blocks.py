"""Search for many queries in blocks of vectors. Vectors are sent to their block
once, queries to every block, and a task streams the queries past one block after
the other, so it holds one block and one batch of queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrays(rows: pd.DataFrame, *columns: str) -> tuple[np.ndarray, ...]:
    """The named columns and the integer vectors of ``rows``."""
    return *(rows[c].to_numpy() for c in columns), np.stack(rows["vector"].to_numpy()).astype(np.int64)


def search_blocks(
    vectors: DataFrame, queries: DataFrame, size: int, build: Callable, search: Callable[..., pd.DataFrame], schema: str
) -> DataFrame:
    """Each block of about ``size`` rows of ``vectors`` becomes a ``build(rows)``, and
    ``search(block, queries)`` is what some queries find in it.

    Both tables have ``vec_id`` and ``vector`` (an array); what columns they have
    besides is null for the other. Queries meet only vectors of their own length."""
    length = F.size("vector").alias("length")
    blocks = vectors.where(F.size("vector") > 0).groupBy(length).agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    held = vectors.select("*", length, F.lit(False).alias("asks")).join(blocks, "length")
    sent = queries.select("*", length, F.lit(True).alias("asks")).join(blocks, "length")
    both = held.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).unionByName(
        sent.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))), allowMissingColumns=True
    )
    both = both.drop("blocks").repartition("length", "block").sortWithinPartitions("length", "block", "asks")

    def past(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, block = None, [], None
        for batch in batches:
            for name, own in batch.groupby(["length", "block"], sort=False):
                if name != current:
                    current, parts, block = name, [], None
                asks = own["asks"].to_numpy()
                if not asks.all():
                    parts.append(own[~asks])
                # By the hash of ids, a block may have no rows.
                if asks.any() and (parts or block is not None):
                    if block is None:
                        block, parts = build(pd.concat(parts)), []
                    yield search(block, own[asks])

    return both.mapInPandas(past, schema)
