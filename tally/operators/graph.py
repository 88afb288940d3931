"""Graph operators over edge tables: degrees and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tally.workspace import materialize

LONG_LIST = 200  # targets above which paths through a node are not followed one by one

def degrees(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Per node: ``out_degree`` (distinct targets) and ``in_degree`` (distinct
    sources). Links are deduplicated once, then each side is counted from a
    single stacked table, so no join is needed."""
    pairs = links.select(F.col(src).alias("s"), F.col(dst).alias("d")).distinct()
    stacked = pairs.select(F.col("s").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        pairs.select(F.col("d").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    return stacked.groupBy("node").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree")
    )


def component_labels(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` over links taken as undirected edges, where
    ``component`` is the smallest node of the connected component.

    Each round every node takes the smallest label among itself and its
    neighbours and then the label of the node that its label names, until a
    round changes nothing. Rounds grow with the log of the diameter.

    Every step is written to the shared work folder (see
    :func:`tally.workspace.materialize`). That cuts lineage, and it puts both
    sides of the join on labels directly on a shuffle, where adaptive
    execution splits the label of a giant component over many tasks.
    """
    pairs = links.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    edges = materialize(
        pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "components"
    )
    # The smallest neighbour: a first round with no join.
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label"))
    labels = materialize(labels, "components")
    while True:
        offers = edges.join(labels, edges.a == labels.node).select(edges.b.alias("node"), "label", F.lit(None).alias("old"))
        own = labels.select("node", "label", F.col("label").alias("old"))
        best = offers.unionByName(own).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        best = materialize(best, "components")
        named = best.select(F.col("node").alias("label"), F.col("label").alias("next"))
        # Counted while the round is written, with no job of its own.
        watch = Observation()
        changed = F.count(F.when(F.col("label") != F.col("old"), F.lit(1))).alias("changed")
        jumped = best.join(named, "label").select("node", F.col("next").alias("label"), "old")
        labels = materialize(jumped.observe(watch, changed), "components").select("node", "label")
        if watch.get["changed"] == 0:
            return labels.withColumnRenamed("label", "component")


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """:func:`component_labels` with the ``size`` of each node's component."""
    labels = component_labels(links, src, dst)
    sizes = materialize(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "components")
    return labels.join(sizes, "component").select("node", "component", "size")


def influence(links: DataFrame, src: str = "src", dst: str = "dst", follow: float = 0.85, error: float = 0.0005) -> DataFrame:
    """``node, score``: the PageRank of each node over distinct links, self
    links left out. A node without links passes its score to all nodes alike.

    Rounds go on until no score can be off by more than the share ``error`` of
    itself: if a round moves no score by more than ``error`` times what every
    node gets for nothing, all later rounds together move none by more than
    ``error`` times its value. Each round is written to the shared work folder.
    """
    pairs = links.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b").distinct()
    edges = materialize(pairs, "influence")
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("o")), F.struct(F.col("b").alias("node"), F.lit(0).alias("o"))
    )).alias("e"))
    nodes = materialize(ends.groupBy("e.node").agg(F.sum("e.o").alias("out")), "influence")
    n, idle = nodes.agg(F.count(F.lit(1)), F.count(F.when(F.col("out") == 0, 1))).first()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    scores, idle, free = nodes.withColumn("score", F.lit(1.0 / n)), idle / n, (1 - follow) / n
    while True:
        given = edges.join(scores.where("out > 0"), edges.a == scores.node).select(
            F.col("b").alias("node"), (F.col("score") / F.col("out")).alias("got"), F.lit(None).cast("bigint").alias("out"), F.lit(None).cast("double").alias("old")
        )
        own = scores.select("node", F.lit(0.0).alias("got"), "out", F.col("score").alias("old"))
        summed = given.unionByName(own).groupBy("node").agg(F.sum("got").alias("got"), F.max("out").alias("out"), F.max("old").alias("old"))
        fresh = summed.select("node", "out", (free + follow * (F.col("got") + idle / n)).alias("score"), "old")
        # Measured while the round is written, with no job of its own.
        watch = Observation()
        moved = F.max(F.abs(F.col("score") - F.col("old"))).alias("moved")
        at_rest = F.sum(F.when(F.col("out") == 0, F.col("score")).otherwise(0.0)).alias("idle")
        scores = materialize(fresh.observe(watch, moved, at_rest), "influence").select("node", "out", "score")
        idle = watch.get["idle"]
        if watch.get["moved"] <= error * free:
            return scores.select("node", "score")


def suggestions(links: DataFrame, k: int, src: str = "src", dst: str = "dst", long_list: int = LONG_LIST) -> DataFrame:
    """``node, rank, suggested, common``: for each node the ``k`` others that most of
    its targets link to but it does not itself; ties go to the smaller node.

    The distinct links are stored, so that both sides of the join lie on a shuffle
    and a node that very many link to is split over tasks; paths of two links are
    counted per task before they are shuffled. Paths through a node with more than
    ``long_list`` targets are counted without being followed one by one (see
    :func:`_leading`), so the work grows with the links, not with their square."""
    edges = materialize(links.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b").distinct(), "suggestions")
    sizes = edges.groupBy("a").agg(F.count(F.lit(1)).alias("out"))
    long = materialize(sizes.where(F.col("out") > long_list).select(F.col("a").alias("b")), "suggestions")
    # The nodes with long lists that a node links to, and those that link to it.
    follows = edges.join(long, "b").groupBy("a").agg(F.sort_array(F.collect_list("b")).alias("follows"))
    # Besides k nodes, a node may find itself and its own targets in front; rounded up to a power of two.
    room = F.pow(F.lit(2), F.ceil(F.log2(F.col("out") + k + 1))).cast("bigint")
    follows = materialize(follows.join(sizes, "a").select("a", "follows", room.alias("room")), "suggestions")
    listed = edges.join(long.withColumnRenamed("b", "a"), "a").groupBy(F.col("b").alias("c")).agg(F.sort_array(F.collect_list("a")).alias("listed"))
    listed = materialize(listed, "suggestions")

    second = edges.join(long.withColumnRenamed("b", "a"), "a", "left_anti").select(F.col("a").alias("b"), F.col("b").alias("c"))
    paths = edges.join(second, "b").where("a <> c").groupBy("a", "c").agg(F.count(F.lit(1)).alias("common"))
    more = F.greatest(F.size(F.array_intersect("follows", "listed")), F.lit(0))
    paths = paths.join(follows, "a", "left").join(listed, "c", "left").select("a", "c", (F.col("common") + more).alias("common"))
    # A node found both ways has its full count among the paths.
    found = paths.unionByName(_leading(follows, listed).where("a <> c")).groupBy("a", "c").agg(F.max("common").alias("common"))
    fresh = found.join(edges.withColumnRenamed("b", "c"), ["a", "c"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("common"), "c"))
    return fresh.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("a").alias("node"), "rank", F.col("c").alias("suggested"), "common"
    )


def _leading(follows: DataFrame, listed: DataFrame) -> DataFrame:
    """``a, c, common``: for each node ``a`` the first ``room`` nodes ``c`` by how many
    of the long lists that ``a`` follows they stand in, ties to the smaller node.

    Nodes that follow the same lists share one ranking, and nodes that stand in the
    same lists share one count, so only the front of each such group is looked at."""
    circles = follows.select("follows", "room").distinct().withColumn("b", F.explode("follows"))
    groups = listed.groupBy("listed").agg(F.count(F.lit(1)).alias("n")).withColumn("b", F.explode("listed"))
    common = circles.join(groups, "b").groupBy("follows", "room", "listed", "n").agg(F.count(F.lit(1)).alias("common"))
    # Groups that come after enough nodes with higher counts are left out.
    higher = Window.partitionBy("follows", "room").orderBy(F.desc("common")).rangeBetween(Window.unboundedPreceding, -1)
    common = common.withColumn("ahead", F.coalesce(F.sum("n").over(higher), F.lit(0))).where("ahead < room")
    deepest = follows.agg(F.max("room")).first()[0] or 0
    place = F.row_number().over(Window.partitionBy("listed").orderBy("c"))
    fronts = listed.withColumn("place", place).where(F.col("place") <= deepest)
    rank = F.row_number().over(Window.partitionBy("follows", "room").orderBy(F.desc("common"), "c"))
    ranked = common.join(fronts, "listed").where("place <= room").withColumn("rank", rank).where("rank <= room")
    return follows.join(ranked.select("follows", "room", "c", "common"), ["follows", "room"]).select("a", "c", "common")


def widest_reach(reach: DataFrame, k: int) -> list[tuple[str, int]]:
    """Up to ``k`` nodes that together reach the most others, each picked for what no
    earlier one reaches, with how many that are; ties go to the smaller node.

    ``reach`` has one row per ``node`` and ``target``. After each pick, what is
    left to reach is stored anew, so rounds get cheaper."""
    left, picks = materialize(reach.select("node", "target").distinct(), "reach"), []
    while len(picks) < k:
        best = left.groupBy("node").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "node").first()
        if best is None:
            break
        picks.append((best.node, best.n))
        reached = left.where(F.col("node") == best.node).select("target")
        left = materialize(left.join(reached, "target", "left_anti"), "reach")
    return picks
