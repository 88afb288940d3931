"""When sending hosts were active: bursts of events with silences between them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators.runs import RUNS_DDL, Run, merge_runs, read_list, read_runs, write_list, write_run
from tally.streaming.runner import ensure_epoch_log, read_epochs, start

BURSTS_DDL = "source_host STRING, burst_start TIMESTAMP, burst_end TIMESTAMP, deliveries BIGINT, bytes BIGINT"
ORDER = ["source_host", "burst_start"]


def join_bursts(parts: DataFrame, gap_s: int) -> DataFrame:
    """Join parts of bursts that are less than ``gap_s`` seconds apart."""
    order = Window.partitionBy("source_host").orderBy("burst_start", "burst_end")
    before = F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    silence = F.unix_micros("burst_start") - F.unix_micros(before)
    parts = parts.withColumn("first", F.when(silence < gap_s * 1_000_000, 0).otherwise(1))
    parts = parts.withColumn("burst", F.sum("first").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return parts.groupBy("source_host", "burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
        F.sum("deliveries").alias("deliveries"), F.sum("bytes").alias("bytes"),
    ).drop("burst")


def event_bursts(events: DataFrame, gap_s: int) -> DataFrame:
    """Bursts of ``events``. What a host sends within one slot of the length of the gap
    is one burst for certain, so a busy host is summed up slot by slot first and
    no task gets all its rows."""
    arrival = F.unix_micros("arrival_ts")
    slot = (arrival - F.pmod(arrival, F.lit(gap_s * 1_000_000))).alias("slot")
    parts = events.groupBy("source_host", slot).agg(
        F.min("arrival_ts").alias("burst_start"), F.max("arrival_ts").alias("burst_end"), F.count(F.lit(1)).alias("deliveries"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("bigint").alias("bytes"),
    )
    return join_bursts(parts.drop("slot"), gap_s)


def start_host_bursts(events: DataFrame, out: str, checkpoint: str, trigger: dict, gap_s: int) -> StreamingQuery:
    """Keep the bursts of each host over a stream in which no event is too late:
    one that is read after later ones may still extend a burst or join two.

    Every batch writes its own bursts as a sorted run; runs are merged as they
    grow, and bursts with them. A batch leaves its own list of runs, so a batch
    that is replayed starts from the one before it and changes nothing."""
    spark = events.sparkSession
    ensure_epoch_log(spark, f"{out}/lists", RUNS_DDL)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        runs = read_list(spark, f"{out}/lists/epoch={epoch - 1}") if epoch else []
        runs.append(write_run(event_bursts(batch, gap_s), f"{out}/runs", ORDER))
        runs = merge_runs(spark, runs, f"{out}/runs", ORDER, BURSTS_DDL, partial(join_bursts, gap_s=gap_s))
        write_list(spark, runs, f"{out}/lists/epoch={epoch}", mode="overwrite")

    return start(events.select("source_host", "arrival_ts", "body").writeStream.foreachBatch(each_batch), checkpoint, trigger)


def host_bursts(spark: SparkSession, out: str, gap_s: int) -> DataFrame:
    """The bursts as of the last batch."""
    lists = read_epochs(spark, f"{out}/lists", RUNS_DDL)
    last = lists.where(F.col("epoch") == (lists.agg(F.max("epoch")).first()[0] or 0)).collect()
    return join_bursts(read_runs(spark, [Run(r.path, r.level) for r in last], BURSTS_DDL), gap_s)
