"""Streaming jobs run to completion over a table read as a stream.

Each job reads its table's files as a stream, triggers a micro-batch every
2 seconds, checkpoints under the session's work folder, drains all available
input and returns the job's final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.plans.counter_jobs import store_from_cells
from tally.sources.tables import stream_table
from tally.streaming import bursts as stream_bursts
from tally.streaming import counters as stream_counters
from tally.streaming import events as stream_events
from tally.streaming import readings as stream_readings
from tally.streaming import records as stream_records
from tally.streaming.runner import drain, read_epochs, stop_after_batches, trigger_options
from tally.workspace import new_run_dir

TOP_PHI = 0.001
TOP_EPS = 0.0001
BURST_GAP_S = 600  # a silence of ten minutes ends a burst
# Files admitted per micro-batch: a backlog of many files is worked off in
# bounded batches instead of one batch holding everything.
FILES_PER_TRIGGER = 64


def stream_word_counter(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    compact_every: int | None = None,
) -> DataFrame:
    """Word counts of the event stream added to a counter table that starts
    as ``counter_cells``; returns the final table. ``compact_every`` folds the
    counter log into a new snapshot every that many micro-batches."""
    store = store_from_cells(spark, data_dir, "stream_word_counter")
    checkpoint = new_run_dir(spark, "stream_word_counter_checkpoint")
    events = stream_table(spark, data_dir, "event_bodies", max_files_per_trigger)
    drain(stream_events.start_word_counter(events, store, checkpoint, trigger_options(), compact_every))
    return store.totals()


def stream_word_counter_restart(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int = 1,
    restarts: int = 2,
    compact_every: int | None = None,
) -> DataFrame:
    """The streaming word counter stopped after its first committed batch and
    restarted from the same checkpoint ``restarts`` times; the final table
    equals an uninterrupted run's. ``compact_every`` folds the counter log into
    a new snapshot every that many micro-batches."""
    store = store_from_cells(spark, data_dir, "stream_word_counter_restart")
    checkpoint = new_run_dir(spark, "stream_word_counter_restart_checkpoint")

    def run():
        events = stream_table(spark, data_dir, "event_bodies", max_files_per_trigger)
        return stream_events.start_word_counter(events, store, checkpoint, trigger_options(), compact_every)

    for _ in range(restarts):
        stop_after_batches(run(), 1)
    drain(run())
    return store.totals()


def stream_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per 2-second arrival interval, written as per-batch deltas."""
    out = new_run_dir(spark, "stream_interval_counts")
    events = stream_table(spark, data_dir, "event_bodies", FILES_PER_TRIGGER)
    drain(stream_events.start_interval_counts(events, out, out + "_checkpoint", trigger_options()))
    return stream_events.interval_totals(spark, out)


def stream_host_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts per sending host after the whole table is read."""
    out = new_run_dir(spark, "stream_host_word_counts")
    events = stream_table(spark, data_dir, "event_bodies", FILES_PER_TRIGGER)
    drain(stream_events.start_host_word_counts(events, out, out + "_checkpoint", trigger_options()))
    return stream_events.host_word_counts(spark, out)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event once, from its earliest delivery."""
    out = new_run_dir(spark, "stream_event_dedup")
    events = stream_table(spark, data_dir, "event_bodies", FILES_PER_TRIGGER)
    drain(stream_events.start_event_dedup(events, out, out + "_checkpoint", trigger_options()))
    return read_epochs(spark, out, stream_events.DEDUP_DDL).drop("epoch")


def stream_event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per one-minute window of sender time, windows closed by a
    10-minute watermark; events later than that are dropped."""
    out = new_run_dir(spark, "stream_event_time_windows")
    events = stream_table(spark, data_dir, "event_bodies", FILES_PER_TRIGGER)
    drain(stream_events.start_event_time_windows(events, out, out + "_checkpoint", trigger_options()))
    return spark.read.parquet(out)


def stream_approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words of the event stream from a bounded-size summary."""
    out = new_run_dir(spark, "stream_approx_top_words")
    events = stream_table(spark, data_dir, "event_bodies", FILES_PER_TRIGGER)
    query = stream_events.start_approx_top_words(
        events, out, out + "_checkpoint", trigger_options(), TOP_PHI, TOP_EPS
    )
    drain(query)
    return stream_events.summary_heavy_hitters(spark, out, TOP_PHI, TOP_EPS)


def stream_optin_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opted-in records of the landed lines read as a stream, exported once
    each across the whole stream; returns every appended value."""
    out = new_run_dir(spark, "stream_optin_export")
    lines = stream_table(spark, data_dir, "profile_lines", FILES_PER_TRIGGER)
    query = stream_records.start_optin_export(lines, out, out + "_checkpoint", trigger_options())
    drain(query)
    return stream_records.exported_values(spark, out)


def stream_key_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-key integer means over the readings read as a stream."""
    out = new_run_dir(spark, "stream_key_means")
    readings = stream_table(spark, data_dir, "key_values", FILES_PER_TRIGGER)
    drain(stream_readings.start_key_means(readings, out, out + "_checkpoint", trigger_options()))
    return stream_readings.key_means(spark, out)


def stream_delta_apply(spark: SparkSession, data_dir: str, compact_every: int | None = None) -> DataFrame:
    """Counter increments read as a stream applied to a counter table that
    starts as ``counter_cells``, each delivered delta once. ``compact_every``
    folds the counter log into a new snapshot every that many micro-batches."""
    store = store_from_cells(spark, data_dir, "stream_delta_apply")
    checkpoint = new_run_dir(spark, "stream_delta_apply_checkpoint")
    deltas = stream_table(spark, data_dir, "counter_deltas", FILES_PER_TRIGGER)
    drain(stream_counters.start_delta_apply(deltas, store, checkpoint, trigger_options(), compact_every))
    return store.totals()


def stream_batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_id, word, n``: word counts within each micro-batch of the event
    stream; summed over batches they equal the batch word count."""
    out = new_run_dir(spark, "stream_batch_word_counts")
    events = stream_table(spark, data_dir, "event_bodies", FILES_PER_TRIGGER)
    drain(stream_events.start_batch_counts(events, out, out + "_checkpoint", trigger_options()))
    log = read_epochs(spark, out, stream_events.BATCH_COUNTS_DDL)
    return log.select(log.epoch.alias("batch_id"), "word", "n")


def stream_event_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_id, event_id, arrival_ts, body``: the event stream cut into
    2-second micro-batches, each delivery under the batch it arrived in."""
    out = new_run_dir(spark, "stream_event_arrivals")
    events = stream_table(spark, data_dir, "event_bodies", FILES_PER_TRIGGER)
    drain(stream_events.start_arrivals(events, out, out + "_checkpoint", trigger_options()))
    log = read_epochs(spark, out, stream_events.ARRIVALS_DDL)
    return log.select(log.epoch.alias("batch_id"), "event_id", "arrival_ts", "body")


def stream_host_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source_host, burst_start, burst_end, deliveries, bytes``: when each host
    sent without a silence of ten minutes, to spot outages of its agent."""
    out = new_run_dir(spark, "stream_host_bursts")
    events = stream_table(spark, data_dir, "event_bodies", FILES_PER_TRIGGER)
    drain(stream_bursts.start_host_bursts(events, out, out + "_checkpoint", trigger_options(), BURST_GAP_S))
    return stream_bursts.host_bursts(spark, out, BURST_GAP_S)
