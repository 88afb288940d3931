"""Hard negatives for training embeddings: rows of another label that score
almost as high against an anchor as the anchor's positives do.

Vectors are dealt into R-trees of bounded size, packed by sort-tile-recursive:
rows are cut into slabs along one coordinate after the other until a leaf is
full. The label is the first coordinate. A node's bounding box gives, coordinate
by coordinate, the interval in which the inner products of all vectors below it
lie. A best-first queue opens the box with the highest possible product next and
drops boxes that lie outside all score windows asked for, or strictly below the
worst score that is still wanted. Some hundred anchors go through a tree together:
a box is opened once, for those of them that it can still serve.

Each vector is sent to its tree once for the positives and once for the
negatives; anchors are sent to every tree. A task holds one tree and streams the
anchors past it.

Rows without an id, a label or a vector take no part, and of rows that share an
id only the smallest (by label, then vector) does. Vectors are compared with
those of their own length. Equal scores go to the smaller id. An anchor without
positives, or a positive without negatives in its window, has no rows.
"""

from __future__ import annotations

from heapq import heappop, heappush
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.blocks import arrays, search_blocks
from tally.workspace import materialize

#: Vectors of a leaf, and nodes under one node.
LEAF, FAN = 64, 16
#: Vectors of a tree.
TREE = 8192

#: Anchors that go through a tree together.
GROUP = 512
#: The window of all scores.
ANY = (-(2**63), 2**63 - 1)

FOUND = "anchor_id long, place int, vec_id long, score long"


def tiles(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Row numbers of each leaf. The first coordinate gets as many slabs as it
    has values; after it, the widest spread comes first."""
    axes = [0, *(1 + np.argsort(-points[:, 1:].std(axis=0), kind="stable"))]

    def cut(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        pages = ceil(len(rows) / leaf)
        if pages <= 1:
            return [rows]
        values = points[rows, axes[depth]]
        rest = len(axes) - depth
        slabs = len(np.unique(values)) if depth == 0 else ceil(pages ** (1 / min(rest, ceil(log2(pages)))))
        if rest == 1:
            slabs = pages
        rows = rows[np.argsort(values, kind="stable")]
        size = leaf * ceil(pages / min(pages, slabs))
        below = rest > 1
        return [x for k in range(0, len(rows), size) for x in (cut(rows[k : k + size], depth + 1) if below else [rows[k : k + size]])]

    return cut(np.arange(len(points)), 0)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the integer vectors ``a`` with those of ``b``. Products are
    many times faster in floats, which hold whole numbers up to 2**53 exactly."""
    x, y = a.astype(float), b.astype(float)
    if np.abs(x).max() * np.abs(y).max() * a.shape[1] < 2**53:
        return (x @ y.T).astype(np.int64)
    return a @ b.T


class Tree:
    """An R-tree over labelled integer vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        points = np.column_stack((labels, vectors)).astype(float)
        leaves = tiles(points)
        order = np.concatenate(leaves)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        ends = np.cumsum([len(x) for x in leaves])
        self.starts = np.concatenate(([0], ends))
        points, at = points[order], self.starts[:-1]
        #: Lowest and highest coordinates of the boxes, from the leaves up.
        self.levels = [(np.minimum.reduceat(points, at), np.maximum.reduceat(points, at))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            at = np.arange(0, len(low), FAN)
            self.levels.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))

    def search(
        self, anchors: np.ndarray, labels: np.ndarray, queries: np.ndarray, same: bool, windows: list[list[tuple[int, int]]], k: int
    ) -> pd.DataFrame:
        """Anchor, place of the window, id and score of the best ``k`` rows of each
        anchor's windows (lowest and highest score), of the anchor's label or of others."""
        # An anchor with fewer windows than others has empty ones besides.
        floors = np.full((len(anchors), max(map(len, windows))), ANY[1])
        highs = np.full_like(floors, ANY[0])
        for i, own in enumerate(windows):
            floors[i, : len(own)], highs[i, : len(own)] = zip(*own)
        # The best rows so far, lowest cost (negative score) first, and how many they are.
        costs, found = np.full((2, *floors.shape, k), ANY[1])
        counts = np.zeros(floors.shape, int)
        up, down = np.maximum(queries, 0.0), np.minimum(queries, 0.0)
        queue: list[tuple[float, int, int, np.ndarray, np.ndarray, np.ndarray]] = []

        def wanted(asks: np.ndarray, most: np.ndarray, least: np.ndarray) -> np.ndarray:
            """Which anchors a box with these highest and lowest products can still serve."""
            return ((most[:, None] >= floors[asks]) & (least[:, None] <= highs[asks])).any(axis=1)

        def add(level: int, nodes: slice, asks: np.ndarray) -> None:
            low, high = (side[nodes] for side in self.levels[level])
            plus, minus, own = up[asks].T, down[asks].T, labels[asks]
            most, least = high[:, 1:] @ plus + low[:, 1:] @ minus, low[:, 1:] @ plus + high[:, 1:] @ minus
            slack = 1e-3 + 1e-12 * np.maximum(np.abs(most), np.abs(least))
            most, least = most + slack, least - slack
            if same:
                fits = (low[:, :1] <= own) & (own <= high[:, :1])
            else:
                fits = (low[:, :1] != own) | (high[:, :1] != own)
            for n in range(len(fits)):
                fit = fits[n] & wanted(asks, most[n], least[n])
                if fit.any():
                    heappush(queue, (-most[n, fit].max(), level, nodes.start + n, asks[fit], most[n, fit], least[n, fit]))

        add(len(self.levels) - 1, slice(0, 1), np.arange(len(anchors)))
        while queue:
            _, level, node, asks, most, least = heappop(queue)
            asks = asks[wanted(asks, most, least)]
            if not len(asks):
                continue
            if level:
                add(level - 1, slice(node * FAN, node * FAN + FAN), asks)
                continue
            rows = slice(self.starts[node], self.starts[node + 1])
            ids, scores = self.ids[rows], products(queries[asks], self.vectors[rows])
            fits = ((self.labels[rows] == labels[asks, None]) == same) & (ids != anchors[asks, None])
            for w in range(floors.shape[1]):
                near = fits & (scores >= floors[asks, w, None]) & (scores <= highs[asks, w, None])
                hit = near.any(axis=1)
                own, near = asks[hit], near[hit]
                cost = np.hstack((costs[own, w], np.where(near, -scores[hit], ANY[1])))
                vec_id = np.hstack((found[own, w], np.where(near, ids, ANY[1])))
                best = np.lexsort((vec_id, cost))[:, :k]
                costs[own, w], found[own, w] = np.take_along_axis(cost, best, 1), np.take_along_axis(vec_id, best, 1)
                counts[own, w] = np.minimum(counts[own, w] + near.sum(axis=1), k)
                full = own[counts[own, w] == k]
                floors[full, w] = -costs[full, w, -1]
        i, w, rank = np.nonzero(np.arange(k) < counts[:, :, None])
        return pd.DataFrame({"anchor_id": anchors[i], "place": w, "vec_id": found[i, w, rank], "score": -costs[i, w, rank]})


def _best(rows: DataFrame, asks: DataFrame, k: int, least: int, tree: int) -> DataFrame:
    """The best ``k`` rows of each ask and window, over all trees. Asks without
    ``scores`` want rows of their own label, whatever these score; else rows of
    other labels, for each score from ``least`` percent of it to itself."""
    def search(index: Tree, own: pd.DataFrame) -> pd.DataFrame:
        found, same = [], own["scores"].isna().all()
        for at in range(0, len(own), GROUP):
            part = own[at : at + GROUP]
            windows = [[ANY] if same else [(-(-least * int(s) // 100), int(s)) for s in scores] for scores in part["scores"]]
            found.append(index.search(*arrays(part, "vec_id", "label"), same, windows, k))
        return pd.concat(found)

    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    found = search_blocks(rows, asks, tree, lambda own: Tree(*arrays(own, "vec_id", "label")), search, FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, tree: int = TREE
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id`` and ``label`` (long) and ``vector`` (array of longs
    whose products fit 64 bits). An anchor's positives are the ``positives``
    best rows of its label; a positive's negatives are the ``negatives`` best
    rows of other labels that score from ``least`` percent of its score to all of it."""
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("r"))
    rows = materialize(rows.select("vec_id", "r.label", "r.vector"), "hard-negatives")
    anchors = rows.where(is_anchor)
    near = _best(rows, anchors.withColumn("scores", F.lit(None).cast("array<long>")), positives, least, tree)
    near = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    near = materialize(near, "hard-negatives")
    asks = anchors.join(near, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", F.col("near.score").alias("scores"))
    found = _best(rows, asks, negatives, least, tree).join(near, "anchor_id")
    positive = F.element_at("near", F.col("place") + 1)
    return found.select(
        "anchor_id", positive["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
