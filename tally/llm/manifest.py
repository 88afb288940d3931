"""A Merkle manifest of a data set: one root digest that vouches for every row,
and proofs that show where a row has its place under it.

Rows are the leaves of one tree per partition value (a language, say), ordered
by key. Of each :data:`FAN` neighbours the digests, joined as hex text, are
hashed into the node above, until one is left: the partition's subroot. The
subroots, ordered by partition value, are the leaves of the top tree, whose last
node is the root.

Proofs are made by multiproof. Leaves are taken in blocks of neighbours; each
block works out which nodes its leaves lack for the way to the root, each once
however many leaves need it, all blocks fetch theirs in one join, and every block
then derives the nodes that its leaves share and writes each leaf's own proof.

A null partition value has a tree of its own, which comes first. A null key comes
first in its tree; rows that share a key are ordered by their digest. A lone leaf
is its tree's subroot, and a proof without siblings is the digest of nothing. An
empty table has no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.workspace import materialize

#: Nodes under one node above.
FAN = 8
#: Neighbouring leaves that are proved together.
BLOCK = FAN**4

PROOFS = "key long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and itself; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``index`` in their ``tree`` and the tree's ``size``.

    The rows are sorted across all tasks, so a tree may be larger than any of
    them; a task's rows are numbered on from those before it."""
    order = [F.asc_nulls_first(c) for c in ("tree", "key", "leaf")]
    ranged = materialize(leaves, "manifest").repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the task's number above 33 bits that count its rows.
    ranged = materialize(ranged.withColumn("at", F.monotonically_increasing_id()), "manifest")
    part = F.shiftright("at", 33).alias("part")
    parts = ranged.groupBy("tree", part).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = ranged.withColumn("part", part).join(parts, ["tree", "part"])
    return placed.withColumn("index", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def nodes_above(leaves: DataFrame) -> DataFrame:
    """``tree, level, index, digest, size`` of all nodes; ``size`` is the number
    of nodes on the level, so a subroot is the one with size 1."""
    level = leaves.select("tree", F.lit(0).alias("level"), "index", F.col("leaf").alias("digest"), "size")
    most, every = leaves.agg(F.max("size")).first()[0] or 0, level
    while most > 1:
        run = F.array_sort(F.collect_list(F.struct("index", "digest")))
        above = level.where("size > 1").groupBy("tree", F.expr(f"index div {FAN}").alias("up"), "level", "size").agg(
            F.sha2(F.array_join(F.transform(run, lambda n: n["digest"]), ""), 256).alias("digest")
        )
        level = materialize(above.select(
            "tree", (F.col("level") + 1).alias("level"), F.col("up").alias("index"), "digest", F.ceil(F.col("size") / FAN).alias("size")
        ), "manifest")
        every, most = every.unionByName(level), -(-most // FAN)
    return every


def missing(have: Iterable[int], size: int) -> list[tuple[int, int]]:
    """Level and index of the nodes that the leaves ``have`` of a tree with
    ``size`` leaves lack for the way to its root: the smallest set."""
    lack, known, level = [], set(have), 0
    while size > 1:
        above = {i // FAN for i in known}
        lack += [(level, i) for up in above for i in range(up * FAN, min(size, up * FAN + FAN)) if i not in known]
        known, size, level = above, -(-size // FAN), level + 1
    return lack


class Paths:
    """The ways to the root from some leaves of a tree, given the digests of
    these and of what :func:`missing` names."""

    def __init__(self, leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int):
        #: Per level: the digests left and right of each node in its run.
        self.beside: list[dict[int, tuple[str, str]]] = []
        known, level = leaves, 0
        while size > 1:
            above, beside = {}, {}
            for up in {i // FAN for i in known}:
                run = range(up * FAN, min(size, up * FAN + FAN))
                digests = [known[i] if i in known else fetched[level, i] for i in run]
                above[up] = _hash("".join(digests))
                beside |= {i: ("".join(digests[:k]), "".join(digests[k + 1 :])) for k, i in enumerate(run) if i in known}
            self.beside.append(beside)
            known, size, level = above, -(-size // FAN), level + 1
        (self.root,) = known.values()

    def of(self, leaf: int) -> list[tuple[str, str]]:
        path = []
        for beside in self.beside:
            path.append(beside[leaf])
            leaf //= FAN
        return path


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and prove each of them.

    ``leaves`` has ``tree`` (string), ``key`` (long), ``leaf`` (its digest) and
    ``seen``, the digest of the row as it is met at the check. The result has
    ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (the digest of the
    leaf's siblings, level by level up to the root, from left to right) and
    ``folded_root``: what ``seen`` and the siblings give. It equals the root only
    if the row is unchanged."""
    named = F.coalesce(F.concat(F.lit("="), F.col("tree")), F.lit("-")).alias("tree")
    rows = materialize(numbered(leaves.select(named, "key", "leaf", "seen")), "manifest")
    nodes = nodes_above(rows.select("tree", "index", "leaf", "size"))
    # The key orders the top tree's leaves; here it is the tree's name.
    subroots = nodes.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("digest").alias("leaf"))
    top = materialize(numbered(subroots), "manifest")
    nodes = nodes.unionByName(nodes_above(top.select("tree", "index", "leaf", "size"))).drop("size")
    trees = top.select(F.col("key").alias("tree"), F.col("index").alias("place"), F.col("size").alias("trees"), F.col("leaf").alias("subroot"))
    rows = rows.join(trees, "tree").withColumn("block", F.expr(f"index div {BLOCK}"))

    def wanted(own: pd.DataFrame) -> pd.DataFrame:
        one = own.iloc[0]
        lack = [(one["tree"], *n) for n in missing(own["index"], one["size"])] + [("", *n) for n in missing([one["place"]], one["trees"])]
        return pd.DataFrame(lack, columns=["of", "level", "index"]).assign(tree=one["tree"], block=one["block"])

    lacks = rows.select("tree", "block", "index", "size", "place", "trees").groupBy("tree", "block").applyInPandas(
        wanted, "of string, level int, index long, tree string, block long"
    )
    fetched = lacks.join(nodes.withColumnRenamed("tree", "of"), ["of", "level", "index"])

    def proofs(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        one = own.iloc[0]
        of, at = others["of"].to_numpy(), zip(others["level"], others["index"])
        got = {(tree, *node): digest for tree, node, digest in zip(of, at, others["digest"])}
        paths = Paths(dict(zip(own["index"], own["leaf"])), {n[1:]: d for n, d in got.items() if n[0]}, one["size"])
        top = Paths({one["place"]: one["subroot"]}, {n[1:]: d for n, d in got.items() if not n[0]}, one["trees"])
        last, found = top.of(one["place"]), []
        for index, seen in zip(own["index"], own["seen"]):
            path = paths.of(index) + last
            for left, right in path:
                seen = _hash(left + seen + right)
            found.append((_hash("".join(left + right for left, right in path)), seen))
        proof, folded = zip(*found)
        return own[["key", "leaf"]].assign(subroot=paths.root, root=top.root, proof_sha256=proof, folded_root=folded)

    # A block whose leaves lack nothing has no row in ``fetched``.
    return rows.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInPandas(proofs, PROOFS)
