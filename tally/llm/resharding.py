"""Move a data set from its old shards to new capacities with the fewest bytes
moved, then rewrite what the moves touch.

The plan is a minimum-cost flow from old shards to new ones, in which a byte
that stays in its shard is free and a byte that moves has one price. With but two
prices the cheapest flow is known at once: the largest old shards keep the largest
capacities as their homes and as much as fits there; whatever is left over costs
the same wherever it goes. So the leftovers of all old shards are laid end to end,
the room that is left in the new ones likewise, and each piece goes where it lies.

The flow is carried out in blocks, hash buckets of an old shard's rows. Only
shards that give something away are cut, into blocks of 1/:data:`PARTS` of a new
shard, so shards come out even however many there are. The driver sees at most
one row per new shard. A new shard that keeps all rows of its old one and gets no
others is left where it is.

A null text has no bytes but is a row like any other. Repeated rows stay
together in one block. An empty table gives empty shards. The input's columns
``shard`` and ``slot``, if there are any, give way to the new ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.workspace import materialize

#: Blocks that would fill a new shard.
PARTS = 512
#: A table of so many short rows may be broadcast; a longer one is left to Spark.
SMALL = 1_000_000


def cheapest_homes(sizes: Sequence[int], capacities: Sequence[int]) -> list[tuple[int, int, int]]:
    """Old shard, new shard and the bytes that stay, so that the fewest move."""
    largest = lambda values: sorted(range(len(values)), key=lambda i: (-values[i], i))
    return [(i, j, min(sizes[i], capacities[j])) for i, j in zip(largest(sizes), largest(capacities))]


def _small(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= SMALL else table


def plan_moves(rows: DataFrame, key: str, shards: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` (``old, bytes`` and others) with their ``block``, and the plan: for each
    ``old`` and ``block`` the new ``shard``, the ``first`` slot there, and whether the
    shard is ``whole``, that is the same as before."""
    spark = rows.sparkSession
    olds = materialize(rows.groupBy("old").agg(F.sum("bytes").alias("size")), "resharding")
    count, total = olds.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    largest = olds.orderBy(F.desc("size"), "old").limit(shards).collect()
    homes, room = [], list(capacities)
    for i, j, kept in cheapest_homes([r["size"] for r in largest], capacities):
        homes.append((largest[i].old, j, kept))
        room[j] -= kept
    homes = spark.createDataFrame(homes, "old string, home int, kept long")
    # Where the room of each new shard ends on the line that all room makes; full shards have no place there.
    free = np.flatnonzero(room) if any(room) else np.arange(shards)
    ends = np.cumsum(np.array(room)[free])

    @F.pandas_udf("int")
    def at(place: pd.Series) -> pd.Series:
        return pd.Series(free[np.minimum(np.searchsorted(ends, place, side="right"), len(free) - 1)])

    # One row per old shard.
    olds = olds.join(homes, "old", "left").withColumn("kept", F.coalesce("kept", F.lit(0).cast("long")))
    spare = F.col("size") - F.col("kept")
    before = F.sum(spare).over(Window.orderBy("old").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - spare
    cut = F.when(spare > 0, F.ceil(F.col("size") * F.lit(float(PARTS) * shards / max(1, total)))).otherwise(1).cast("long")
    olds = materialize(olds.select("old", "size", "home", "kept", before.alias("before"), cut.alias("parts")), "resharding")

    rows = rows.join(_small(olds.select("old", "parts"), count), "old").withColumn("block", F.pmod(F.xxhash64(key), "parts")).drop("parts")
    blocks = rows.groupBy("old", "block").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")).join(olds, "old")
    own = Window.partitionBy("old").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A block lies where its middle does.
    blocks = blocks.withColumn("middle", F.sum("bytes").over(own) - F.col("bytes") / 2)
    stays = F.col("home").isNotNull() & ((F.col("middle") < F.col("kept")) | (F.col("size") == F.col("kept")))
    shard = F.when(stays, F.col("home")).otherwise(at(F.col("before") + F.col("middle") - F.col("kept")))
    blocks = materialize(blocks.select("old", "block", "n", shard.alias("shard")), "resharding")
    new, old = Window.partitionBy("shard"), Window.partitionBy("old")
    first = F.sum("n").over(new.orderBy("old", "block").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    one = (F.min("old").over(new) == F.max("old").over(new)) & (F.count(F.lit(1)).over(new) == F.count(F.lit(1)).over(old))
    plan = materialize(blocks.select("old", "block", "shard", first.alias("first"), one.alias("whole")), "resharding")
    return rows, _small(plan, count + 2 * PARTS * shards)


def reshard(docs: DataFrame, old: str, key: str, size: Column, shards: int, path: str) -> DataFrame:
    """Give ``docs`` near-equal shards 0 to ``shards`` - 1 by ``size`` and
    return them read back, with ``shard`` and ``slot`` (the place in the shard).

    ``old`` names the column that has a row's present shard; it is not kept.
    Shards that change are written under ``path``, one folder each."""
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("shard", "slot", old)]
    rows = docs.select(
        F.struct(*(docs[c] for c in columns)).alias("doc"), F.coalesce(docs[old].cast("string"), F.lit("")).alias("old"),
        size.cast("bigint").alias("bytes"),
    )
    rows, plan = plan_moves(rows, "doc." + key, shards)
    # Parts of shards, so that a few tasks share the writing of each.
    parts = max(1, -(-4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    placed = rows.join(plan, ["old", "block"]).withColumn("part", F.col("block") % parts)

    def slotted(some: DataFrame) -> DataFrame:
        order = Window.partitionBy("shard", "part", "old", "block").orderBy("doc." + key)
        some = some.repartition("shard", "part")
        return some.select("doc.*", "shard", (F.col("first") + F.row_number().over(order) - 1).alias("slot"))

    moved = slotted(placed.where("not whole"))
    moved.write.partitionBy("shard").parquet(path)
    written = spark.read.schema(moved.schema).parquet(path)
    return written if plan.where("whole").isEmpty() else written.unionByName(slotted(placed.where("whole")))
