"""Streaming jobs over delivered event bodies (``event_id, source_host,
event_ts, arrival_ts, body``). Tokens follow :func:`tally.functions.text.body_tokens`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.text import body_tokens
from tally.operators.counters import CounterStore, word_cells
from tally.operators.events import first_deliveries, token_counts
from tally.operators.runs import merge_runs, read_list, read_runs, write_list, write_run
from tally.operators.text import sketch_sizes
from tally.sources.tables import spread
from tally.streaming.runner import (
    ensure_epoch_log,
    read_epochs,
    running_values,
    start,
    write_epoch,
    write_running,
    writer_identity,
)

INTERVAL_MICROS = 2_000_000
SPLIT_MARGIN = 4  # a micro-batch may be a single file of one row group
INTERVAL_DDL = "interval_start TIMESTAMP, word STRING, n BIGINT"
HOST_WORDS_DDL = "source_host STRING, word STRING, n BIGINT"
DEDUP_DDL = "event_id BIGINT, source_host STRING, event_ts TIMESTAMP, first_arrival_ts TIMESTAMP, body BINARY"
SEEN_DDL = "event_id BIGINT"
SUMMARY_DDL = (
    "tokens BIGINT, sketch STRUCT<sketch: BINARY, maxItemsTracked: INT, itemDataType: STRING, "
    "itemDataTypeDDL: STRING>"
)


def start_word_counter(
    events: DataFrame,
    store: CounterStore,
    checkpoint: str,
    trigger: dict,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Count words per micro-batch and add them to the counter store.

    Each batch's counts go to the store's delta log as (writer, batch id),
    the writer tied to the checkpoint; a batch that is written again replaces
    its earlier write, so a replayed batch never counts twice. Only deltas are
    stored; running totals exist only in the store. With ``compact_every``,
    every that many batches the log is folded into a new snapshot, so reads
    stay bounded on a long-running stream.
    """
    store.ensure()
    writer_id = writer_identity(checkpoint, "words")

    started = False

    def each_batch(batch: DataFrame, epoch: int) -> None:
        nonlocal started
        # Only the first batch after a start can be one that was written before.
        store.put_batch(writer_id, epoch, word_cells(token_counts(spread(batch, margin=SPLIT_MARGIN))), first_write=started)
        started = True
        if compact_every and (epoch + 1) % compact_every == 0:
            store.compact()

    return start(events.select("body").writeStream.foreachBatch(each_batch), checkpoint, trigger)


BATCH_COUNTS_DDL = "word STRING, n BIGINT"
ARRIVALS_DDL = "event_id BIGINT, arrival_ts TIMESTAMP, body BINARY"


def start_batch_counts(events: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Word counts within each micro-batch (``word, n`` per batch id), with
    nothing carried from one batch to the next: the deltas a counter sink adds."""
    spark = events.sparkSession
    ensure_epoch_log(spark, out, BATCH_COUNTS_DDL)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        write_epoch(token_counts(spread(batch, margin=SPLIT_MARGIN)), out, epoch)

    return start(events.select("body").writeStream.foreachBatch(each_batch), checkpoint, trigger)


def start_arrivals(events: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Record which micro-batch each delivery arrived in (``event_id,
    arrival_ts, body`` under the batch id)."""
    spark = events.sparkSession
    ensure_epoch_log(spark, out, ARRIVALS_DDL)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.select("event_id", "arrival_ts", "body"), out, epoch)

    return start(events.writeStream.foreachBatch(each_batch), checkpoint, trigger)


def interval_start(ts) -> F.Column:
    """Start of the 2-second interval holding ``ts`` (multiples of 2 s since the epoch)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(INTERVAL_MICROS)))


def interval_counts(events: DataFrame) -> DataFrame:
    """``interval_start, word, n`` over ``events``.

    Few tokens share both interval and word, so a task holds nearly all its tokens
    while it counts them. Rows that have to be dealt out therefore go to several
    tasks per core: no task gets more than a split of the input would hold."""
    tasks = SPLIT_MARGIN * events.sparkSession.sparkContext.defaultParallelism
    tokens = spread(events, tasks).select(
        interval_start(F.col("arrival_ts")).alias("interval_start"),
        F.explode(body_tokens("body")).alias("word"),
    )
    return tokens.groupBy("interval_start", "word").agg(F.count(F.lit(1)).alias("n"))


def start_interval_counts(events: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Token counts per 2-second arrival interval, written per micro-batch as
    deltas (``interval_start, word, n``); nothing is carried between batches.
    An interval split over two batches has two delta rows; :func:`interval_totals`
    adds them."""
    spark = events.sparkSession
    ensure_epoch_log(spark, out, INTERVAL_DDL)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        write_epoch(interval_counts(batch), out, epoch)

    return start(events.select("arrival_ts", "body").writeStream.foreachBatch(each_batch), checkpoint, trigger)


def interval_totals(spark, out: str) -> DataFrame:
    """``interval_start, word, n`` summed over all written batches."""
    return read_epochs(spark, out, INTERVAL_DDL).groupBy("interval_start", "word").agg(
        F.sum("n").cast("bigint").alias("n")
    )


def start_host_word_counts(events: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Running counts per (host, word) kept in checkpointed streaming state;
    each batch writes the keys it updated (update output mode)."""
    spark = events.sparkSession
    ensure_epoch_log(spark, out, HOST_WORDS_DDL)
    counts = (
        events.select("source_host", F.explode(body_tokens("body")).alias("word"))
        .groupBy("source_host", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def each_batch(batch: DataFrame, epoch: int) -> None:
        write_running(batch, out, epoch, ["source_host", "word"], ["n"], HOST_WORDS_DDL)

    writer = counts.writeStream.outputMode("update").foreachBatch(each_batch)
    return start(writer, checkpoint, trigger)


def host_word_counts(spark, out: str) -> DataFrame:
    """``source_host, word, n`` as of the last batch."""
    return running_values(spark, out, ["source_host", "word"], ["n"], HOST_WORDS_DDL)


def id_ranges(ids: DataFrame, name: str, most: int = 64) -> list[tuple[int, int]]:
    """At most ``most`` ranges that together hold all values of the integer
    column ``name``, without the wide gaps between them."""
    low, high = ids.agg(F.min(name), F.max(name)).first()
    if low is None:
        return []
    width = (high - low) // most + 1
    cells = ids.where(F.col(name).isNotNull()).groupBy(F.expr(f"({name} - {low}) div {width}").alias("cell"))
    return sorted((r.low, r.high) for r in cells.agg(F.min(name).alias("low"), F.max(name).alias("high")).collect())


def start_event_dedup(events: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Pass each event once: per batch, the earliest delivery of each new
    event_id is appended; ids already written by earlier batches are skipped.

    The ids already written are kept in sorted runs that are merged as they
    grow (:mod:`tally.operators.runs`), so a batch opens a few files however many
    batches came before it, and of these only the parts near its own ids. Each
    batch leaves its own list of runs; a replayed batch starts from the list of
    the one before it and emits the same rows again, never new duplicates.
    """
    spark, seen_ids = events.sparkSession, f"{out}_seen"
    ensure_epoch_log(spark, out, DEDUP_DDL)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        runs = read_list(spark, f"{seen_ids}/lists/{epoch - 1}") if epoch else []
        # The batch itself is read once; what follows needs only one row per event.
        first = fresh = first_deliveries(batch).persist()
        try:
            if runs:
                # The ranges are pushed into the Parquet scan, whose row-group
                # statistics skip the rest of history.
                near = F.lit(False)
                for low, high in id_ranges(first, "event_id"):
                    near = near | F.col("event_id").between(low, high)
                seen = read_runs(spark, runs, SEEN_DDL).where(near)
                fresh = first.join(seen, "event_id", "left_anti").persist()
            write_epoch(fresh, out, epoch)
            runs.append(write_run(fresh.select("event_id"), seen_ids, ["event_id"]))
            runs = merge_runs(spark, runs, seen_ids, ["event_id"], SEEN_DDL)
            write_list(spark, runs, f"{seen_ids}/lists/{epoch}", mode="overwrite")
        finally:
            fresh.unpersist()
            first.unpersist()

    return start(events.writeStream.foreachBatch(each_batch), checkpoint, trigger)


def start_event_time_windows(
    events: DataFrame, out: str, checkpoint: str, trigger: dict, lateness: str = "10 minutes"
) -> StreamingQuery:
    """Word counts per one-minute window of sender time (``event_ts``).

    The watermark trails the largest sender time seen by ``lateness``: a
    window is emitted once, when the watermark passes its end, and events
    older than the watermark are dropped as too late (Spark judges late rows
    against the watermark of the previous micro-batch). Events without a sender
    time cannot be placed and are left out. Output goes to a Parquet sink
    whose commit log makes each window appear exactly once.
    """
    counts = (
        events.where(F.col("event_ts").isNotNull())
        .withWatermark("event_ts", lateness)
        .select(F.window("event_ts", "1 minute").alias("w"), F.explode(body_tokens("body")).alias("word"))
        .groupBy("w", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n")
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out)
    return start(writer, checkpoint, trigger)


def start_approx_top_words(
    events: DataFrame, out: str, checkpoint: str, trigger: dict, phi: float, eps: float
) -> StreamingQuery:
    """Keep a frequent-items summary of non-empty tokens across batches.

    Each batch folds its tokens into a sketch of fixed size (set by ``eps``)
    and merges it with the summary left by the previous batch; the merged
    summary and the running token count are written under the batch id. Memory
    does not grow with the number of distinct tokens.
    """
    spark = events.sparkSession
    ensure_epoch_log(spark, out, SUMMARY_DDL)
    tracked, _ = sketch_sizes(phi, eps)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        tokens = spread(batch, margin=SPLIT_MARGIN).select(F.explode(body_tokens("body")).alias("w")).where(F.col("w") != "")
        current = tokens.agg(
            F.count(F.lit(1)).alias("tokens"),
            F.expr(f"approx_top_k_accumulate(w, {tracked})").alias("sketch"),
        )
        if epoch > 0:  # every batch leaves a summary, so only the one before is read
            current = current.unionByName(spark.read.schema(SUMMARY_DDL).parquet(f"{out}/epoch={epoch - 1}"))
        merged = current.agg(
            F.sum("tokens").cast("bigint").alias("tokens"),
            F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"),
        )
        write_epoch(merged, out, epoch)

    return start(events.select("body").writeStream.foreachBatch(each_batch), checkpoint, trigger)


def summary_heavy_hitters(spark, out: str, phi: float, eps: float) -> DataFrame:
    """``word, est_n`` from the latest summary: tokens with estimate >= phi N."""
    _, k = sketch_sizes(phi, eps)
    log = read_epochs(spark, out, SUMMARY_DDL)
    latest = log.where(F.col("epoch") == log.agg(F.max("epoch")).first()[0])
    items = latest.select("tokens", F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("i"))
    return items.where(F.col("i.count") >= F.lit(phi) * F.col("tokens")).select(
        F.col("i.item").alias("word"), F.col("i.count").alias("est_n")
    )
