"""Histories: the periods over which a changing value stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.workspace import materialize


def periods(rows: DataFrame, key: str, state: str, at: str, order: str) -> DataFrame:
    """``key, period, <state>, valid_from, valid_to, lines``: runs of equal
    ``state`` among each key's rows in order of ``at`` and ``order``.

    Changes are first counted within each hour of a key, then the hours are
    put in line by one row each, so a key that holds a large part of all rows is
    worked on by as many tasks as it has hours. Rows without a time come first
    and share an hour of their own.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(state).alias("state"), F.col(at).alias("at"), F.col(order).alias("order"))
    within = Window.partitionBy("key", "hour").orderBy("at", "order")
    before = F.lag("state").over(within)
    changed = F.when(before != F.col("state"), 1).otherwise(0)
    hour = F.coalesce(F.floor(F.unix_micros("at") / 3_600_000_000), F.lit(-(2**63)))
    rows = rows.withColumn("hour", hour).withColumn("changed", changed)
    rows = materialize(rows.withColumn("run", F.sum("changed").over(within)).drop("changed"), "periods")

    place = F.struct("at", "order")
    hours = rows.groupBy("key", "hour").agg(
        F.min_by("state", place).alias("first"), F.max_by("state", place).alias("last"), F.max("run").alias("runs")
    )
    line = Window.partitionBy("key").orderBy("hour")
    opens = F.when(F.lag("last").over(line) == F.col("first"), 0).otherwise(1)
    hours = hours.withColumn("opens", opens)
    # Periods that began before the hour's first row, plus one if that row opens another.
    hours = hours.select("key", "hour", (F.sum(F.col("opens") + F.col("runs")).over(line) - F.col("runs")).alias("start"))
    hours = materialize(hours, "periods")

    # A period with a row without a time begins with it.
    begun = F.when(F.count("at") == F.count(F.lit(1)), F.min("at"))
    found = rows.join(hours, ["key", "hour"]).groupBy("key", (F.col("start") + F.col("run")).alias("period")).agg(
        F.any_value("state").alias("state"), begun.alias("valid_from"), F.count(F.lit(1)).alias("lines")
    )
    # A period ends where the next one begins: each hands its start to the one before.
    begin = F.struct(F.lit(0).alias("back"), F.lit(None).cast("timestamp").alias("valid_to"))
    end = F.struct(F.lit(1).alias("back"), F.col("valid_from").alias("valid_to"))
    both = found.select("*", F.explode(F.array(begin, end)).alias("e"))
    own = F.col("e.back") == 0
    return both.groupBy("key", (F.col("period") - F.col("e.back")).alias("period")).agg(
        F.max(F.when(own, F.col("state"))).alias(state),
        F.max(F.when(own, F.col("valid_from"))).alias("valid_from"),
        F.max("e.valid_to").alias("valid_to"),
        F.max(F.when(own, F.col("lines"))).alias("lines"),
    ).where("period > 0").withColumnRenamed("key", key)
