"""Mix sources to target weights. Each source gets a target in words; the
words are handed out in blocks of equal size by Sainte-Laguë's method (each
next block goes to the highest quotient ``weight / (2 * blocks so far + 1)``),
first to sources and then to the hash shards of each source. Inside a shard
the documents lie end to end in a seeded order and the quota is cut from that
line, so a document at the cut is taken in part and an oversampled shard is
taken whole before any of it repeats.

A source of any share of the rows is worked on by as many tasks as it has
shards; only one row per source, and per shard of a source, is ever sorted
together. Null is a source like any other, a null size counts as 0, repeated
rows are documents of their own, and an empty table gives an empty result.
The input's columns ride along in one struct and cannot clash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.workspace import materialize

#: Most shards that one source is split into; a power of two.
MOST_SHARDS = 4096


def apportion(parts: DataFrame, by: Sequence[str], key: str, weight: str, seats: str) -> DataFrame:
    """``parts`` with ``quota``: the whole ``seats`` of each group ``by``, dealt
    to its parts by Sainte-Laguë's method; ties go to the smaller ``key``.

    With n parts, a part's quota differs from its exact share by at most half a
    seat plus its weight's share of n / 2 seats. What lies below that range is
    given at once, and only the quotients inside it, about 3 n in all, compete.
    """
    group = Window.partitionBy(*by)
    share = F.try_divide(F.col(weight), F.sum(weight).over(group))
    parts = parts.select("*", F.coalesce(share, F.lit(0.0)).alias("_share"), F.count(F.lit(1)).over(group).alias("_n"))
    exact, reach = F.col("_share") * F.col(seats), F.col("_share") * F.col("_n") / 2 + 0.5
    parts = parts.select(
        "*",
        F.greatest(F.lit(0), F.floor(exact - reach)).alias("_low"),
        F.ceil(exact + reach).alias("_high"),
    )
    parts = parts.withColumn("_open", F.col(seats) - F.sum("_low").over(group))
    quotients = parts.where(F.col("_share") > 0).select(
        *by, key, "_open", "_share", F.explode(F.sequence(F.col("_low"), F.col("_high"))).alias("_k")
    )
    best = Window.partitionBy(*by).orderBy((F.col("_share") / (2 * F.col("_k") + 1)).desc(), key, "_k")
    won = quotients.withColumn("_rank", F.row_number().over(best)).where("_rank <= _open")
    won = won.groupBy(*by, key).agg(F.count(F.lit(1)).alias("_won"))
    quota = F.when(F.col("_share") > 0, F.col("_low") + F.coalesce("_won", F.lit(0))).otherwise(0)
    return parts.join(won, [*by, key], "left").withColumn("quota", quota.cast("bigint")).drop(
        "_share", "_n", "_low", "_high", "_open", "_won"
    )


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """``sources`` (``source``, ``words``) with ``target``: ``share`` times all
    words, split by weight, where no target exceeds ``cap`` times its source's
    words and the excess goes to the others by weight. Weights repeat over the
    sources in code point order, null last."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(order) - 1) % len(weights)
    sources = sources.select(
        "*", F.get(F.array(*(F.lit(float(w)) for w in weights)), place).alias("_w"), (F.col("words") * cap).alias("_cap")
    )
    # By rising cap per weight: a source is capped if the level at which it
    # fills up is one that the total reaches.
    rising = Window.partitionBy(F.lit(0)).orderBy(F.col("_cap") / F.col("_w"), F.col("source").isNull(), "source")
    below, above = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    total = F.sum("words").over(every) * share
    sources = sources.select("*", total.alias("_total"), (
        F.coalesce(F.sum("_cap").over(below), F.lit(0.0)) + F.col("_cap") / F.col("_w") * F.sum("_w").over(above) <= total
    ).alias("_full"))
    spare = F.col("_total") - F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(every)
    level = F.try_divide(spare, F.sum(F.when(~F.col("_full"), F.col("_w"))).over(every))
    return sources.select("*", F.when(F.col("_full"), F.col("_cap")).otherwise(level * F.col("_w")).alias("target")).drop(
        "_w", "_cap", "_total", "_full"
    )


def mix(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    cap: int = 2,
    block: int = 16,
    shard_rows: int = 1000,
    seed: int = 1,
) -> DataFrame:
    """``doc`` (the input row), ``size``, ``source_size``, ``target`` (of its
    source) and ``taken``, the words that the mix takes of it, repeats counted.

    ``size`` is evaluated twice; pass a column if it is costly. ``block`` is
    the size of a block in words. ``shard_rows`` is the number of rows that a
    shard of a source has about, up to :data:`MOST_SHARDS` shards."""
    # The row's place in its source: a seeded hash, of which a few bits name the shard.
    draw = F.xxhash64(F.lit(seed), docs[key])
    name = docs[source].cast("string")
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
        F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        F.when(name.isNull(), "null").otherwise(F.concat(F.lit("="), name)).alias("home"),
        name.alias("source"), draw.alias("draw"),
        F.pmod(draw, F.lit(MOST_SHARDS)).alias("bucket"),
    )
    cells = materialize(
        rows.groupBy("home", "source", "bucket").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")), "mixing"
    )
    sources = cells.groupBy("home", "source").agg(F.sum("words").alias("words"), F.sum("n").alias("n"))
    sources = source_targets(sources, weights, share, cap).withColumn("all", F.lit(0))
    blocks = F.round(F.sum("target").over(Window.partitionBy("all")) / block).cast("bigint")
    sources = apportion(sources.withColumn("blocks", blocks), ["all"], "home", "target", "blocks")
    wanted = F.ceil(F.log2(F.greatest(F.col("n") / shard_rows, F.lit(1.0))))
    sources = materialize(sources.select(
        "home", F.col("words").alias("source_size"), "target", F.col("quota").alias("seats"),
        F.least(F.pow(F.lit(2), wanted), F.lit(MOST_SHARDS)).cast("bigint").alias("shards"),
    ), "mixing")

    shards = cells.join(sources, "home").withColumn("shard", F.col("bucket") % F.col("shards"))
    shards = shards.groupBy("home", "shard", "shards", "source_size", "target", "seats").agg(F.sum("words").alias("words"))
    shards = apportion(shards, ["home"], "shard", "words", "seats")
    quota = F.least(F.col("quota") * block, F.col("words") * cap)
    shards = materialize(shards.select("home", "shard", "source_size", "target", "words", quota.alias("quota")), "mixing")

    placed = rows.join(sources.select("home", "shards"), "home").withColumn("shard", F.col("bucket") % F.col("shards"))
    placed = placed.join(shards, ["home", "shard"])
    line = Window.partitionBy("home", "shard").orderBy("draw", "doc." + key, "size")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
    passes = F.floor(F.coalesce(F.try_divide(F.col("quota"), F.col("words")), F.lit(0)))
    rest = F.col("quota") - passes * F.col("words")
    placed = placed.select("doc", "size", "source_size", "target", passes.alias("passes"), rest.alias("rest"), end.alias("end"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("end") + F.col("size")))
    return placed.select(
        "doc", "size", "source_size", "target", (F.col("passes") * F.col("size") + part).cast("bigint").alias("taken")
    )
