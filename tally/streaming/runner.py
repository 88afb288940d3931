"""Starting, draining and stopping streaming queries, and per-batch logs."""

from __future__ import annotations

import time
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

FOLD_EVERY = 50  # micro-batches after which running values are folded
BATCH_INTERVAL = "2 seconds"  # micro-batch trigger of the streaming jobs


def trigger_options(interval: str | None = BATCH_INTERVAL, available_now: bool = False) -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``."""
    return {"availableNow": True} if available_now else {"processingTime": interval}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Start a query that records its offsets and commits under ``checkpoint``."""
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def drain(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def stop_after_batches(query: StreamingQuery, batches: int, timeout_s: float = 600.0) -> None:
    """Stop ``query`` once ``batches`` micro-batches with input have committed
    (or the input is exhausted), wherever it is in the next batch."""
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline and query.isActive:
        progress = query.recentProgress
        done = [p for p in progress if p.get("numInputRows", 0) > 0]
        idle = bool(progress) and progress[-1].get("numInputRows", 0) == 0
        if len(done) >= batches or idle:
            break
        time.sleep(0.2)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def writer_identity(checkpoint: str, prefix: str = "stream") -> str:
    """A writer id derived from the checkpoint location: the same checkpoint
    always writes as the same writer, a new checkpoint as a new one (so its
    batch ids, which restart at 0, never overwrite earlier writes)."""
    return f"{prefix}:{hashlib.sha256(checkpoint.encode()).hexdigest()}"


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write one micro-batch's rows as partition ``epoch=<id>`` of ``path``,
    replacing what an earlier attempt of the same batch wrote."""
    (
        df.withColumn("epoch", F.lit(epoch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def write_running(df: DataFrame, path: str, epoch: int, keys: list[str], values: list[str], ddl: str) -> None:
    """:func:`write_epoch` for running values (update output mode). Every
    ``FOLD_EVERY`` batches the latest values of all keys are folded into one
    version, from the version before and the batches since, so that neither a
    fold nor a read goes through the whole history."""
    write_epoch(df, path, epoch)
    if (epoch + 1) % FOLD_EVERY == 0:
        rows = _since_fold(df.sparkSession, path, epoch - FOLD_EVERY, epoch, ddl)
        latest_per_key(rows, keys, values).write.mode("overwrite").parquet(f"{path}_folds/upto={epoch}")


def _since_fold(spark: SparkSession, path: str, fold: int, last: int, ddl: str) -> DataFrame:
    """The values of the version ``fold`` (none below 0) and of later batches up to ``last``."""
    rows = read_epochs(spark, path, ddl).where(F.col("epoch").between(fold + 1, last))
    if fold < 0:
        return rows
    folded = spark.read.schema(ddl).parquet(f"{path}_folds/upto={fold}")
    return rows.unionByName(folded.withColumn("epoch", F.lit(fold).cast("bigint")))


def running_values(spark: SparkSession, path: str, keys: list[str], values: list[str], ddl: str) -> DataFrame:
    """Each key's latest values as :func:`write_running` left them."""
    last = read_epochs(spark, path, ddl).agg(F.max("epoch")).first()[0]
    last = -1 if last is None else last
    # A fold is written with the batch that completes it; that batch may still be under way.
    fold = (last // FOLD_EVERY) * FOLD_EVERY - 1
    return latest_per_key(_since_fold(spark, path, fold, last, ddl), keys, values)


def read_epochs(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """All micro-batch rows written by :func:`write_epoch`, with ``epoch``."""
    return spark.read.schema(f"{schema_ddl}, epoch BIGINT").parquet(path)


def ensure_epoch_log(spark: SparkSession, path: str, schema_ddl: str) -> None:
    """Create an empty per-batch log so the first batch can read it."""
    empty = spark.createDataFrame([], f"{schema_ddl}, epoch BIGINT")
    empty.write.mode("append").partitionBy("epoch").parquet(path)


def latest_per_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For update-mode logs: each key's values from the last batch that wrote it."""
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
