"""Running per-key means over readings arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators.aggregates import checked_sum, int_mean
from tally.streaming.runner import ensure_epoch_log, running_values, start, write_running

KEY_SUMS_DDL = "key STRING, n BIGINT, total BIGINT"


def start_key_means(readings: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep each key's count and 64-bit sum in checkpointed streaming state and
    write the keys updated by each micro-batch (update output mode)."""
    ensure_epoch_log(readings.sparkSession, out, KEY_SUMS_DDL)
    sums = readings.groupBy("key").agg(
        F.count("value").alias("n"), checked_sum(F.col("value")).alias("total")
    )

    def each_batch(batch: DataFrame, epoch: int) -> None:
        write_running(batch.select("key", "n", "total"), out, epoch, ["key"], ["n", "total"], KEY_SUMS_DDL)

    return start(sums.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, trigger)


def key_means(spark, out: str) -> DataFrame:
    """``key, n, total, mean`` as of the last batch that updated each key."""
    latest = running_values(spark, out, ["key"], ["n", "total"], KEY_SUMS_DDL)
    total = F.coalesce(F.col("total"), F.lit(0).cast("bigint"))
    return latest.select("key", "n", total.alias("total"), int_mean(total, F.col("n")).alias("mean"))
