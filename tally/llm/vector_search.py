"""Exact top-k search by inner product with vector-approximation files. Rows are
dealt into blocks; a block's vectors are quantised to a grid of cells, all cells
are scanned for the highest product that a vector inside could reach, and the
exact vectors are read in the order of that bound until no unread one can enter
the best k.

Each vector is sent to one block, queries to every block, where they are streamed
past it; a block returns k rows per query. A vector that is null, or that has a null
or non-finite component, takes no part. Vectors are compared with those of their own
length only. Equal scores go to the smaller id; with fewer than k candidates all are
returned. Rows that share an id are candidates of their own, but a query id asks
once, with the smallest of its vectors, and never finds itself. An empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.blocks import arrays, search_blocks

#: Cells per dimension.
CELLS = 16
#: Exact vectors read before the bound is checked again.
STEP = 64


def whole(vector: Column) -> Column:
    """Whether no component is null or non-finite."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


class Approximation:
    """Integer vectors with their grid cells."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        low = vectors.min(axis=0)
        self.width = (vectors.max(axis=0) - low + 1) / CELLS
        self.cells = ((vectors - low) / self.width).astype(np.uint8)
        self.low = low

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Per query and vector: the highest product that any point of the cell has."""
        centre = self.low + (self.cells + 0.5) * self.width
        reach = np.abs(queries) @ (self.width / 2)
        return (queries @ centre.T + reach[:, None]) * (1 + 1e-12) + 1e-3


def search_block(ids: np.ndarray, file: Approximation, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's best ``k`` rows of one block."""
    found = []
    for at in range(0, len(queries), 256):
        for query_id, query, bound in zip(query_ids[at:], queries[at : at + 256], file.bounds(queries[at : at + 256].astype(float))):
            bound[ids == query_id] = -np.inf
            order = np.argsort(-bound, kind="stable")
            order = order[: np.isfinite(bound).sum()]
            scores, kth, read = np.empty(0, np.int64), -np.inf, 0
            while read < len(order) and bound[order[read]] >= kth:
                scores = np.concatenate((scores, file.vectors[order[read : read + STEP]] @ query))
                read = len(scores)
                if read >= k:
                    kth = np.partition(scores, -k)[-k]
            seen = ids[order[:read]]
            best = np.lexsort((seen, -scores))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": seen[best], "score": scores[best]}))
    return pd.concat(found)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` highest inner
    products with the rows of other ids.

    Both tables have ``vec_id`` (long) and ``vector`` (array of longs). A block
    has about ``block`` vectors."""

    def build(rows: pd.DataFrame) -> tuple[np.ndarray, Approximation]:
        ids, held = arrays(rows, "vec_id")
        return ids, Approximation(held)

    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    found = search_blocks(
        vectors.select("vec_id", "vector"), queries, block, build,
        lambda own, asks: search_block(*own, *arrays(asks, "vec_id"), k), "query_id long, vec_id long, score long",
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
