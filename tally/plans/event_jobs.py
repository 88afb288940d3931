"""Batch jobs over delivered events (``event_bodies``: event_id, source_host,
event_ts, arrival_ts, body).

Bodies are decoded as UTF-8 with one U+FFFD per maximal invalid byte sequence,
and each CRLF, lone CR or lone LF becomes one space before tokenizing at single
spaces. Redeliveries share event_id, host, event_ts and body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import body_tokens, decode_body
from tally.operators.events import (
    delivery_order,
    quarantine_reason,
    seconds_between,
    token_counts,
)
from tally.operators.sinks import write_side_table
from tally.sources.tables import read_table
from tally.workspace import new_run_dir

LAG_LEVELS = [0.5, 0.9, 0.99]
# percentile_approx rank error is 1 / accuracy; 1e-3 is well inside 1e-2.
LAG_ACCURACY = 1000
LATE_AFTER_SECONDS = 60
TRENDING_WORDS = 20  # words listed for each day


def _events(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, data_dir, "event_bodies", columns, cpu_heavy="body" in columns)


def decode_event_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``event_id, arrival_ts, text``: each body as one line of text."""
    events = _events(spark, data_dir, ["event_id", "arrival_ts", "body"])
    return events.select("event_id", "arrival_ts", decode_body("body").alias("text"))


def event_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``event_id, arrival_ts, pos, token``: one row per token of every delivery."""
    events = _events(spark, data_dir, ["event_id", "arrival_ts", "body"])
    return events.select(
        "event_id", "arrival_ts", F.posexplode(body_tokens("body")).alias("pos", "token")
    ).select("event_id", "arrival_ts", (F.col("pos") + 1).cast("int").alias("pos"), "token")


def event_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over every delivery, as the streaming counter counts them."""
    return token_counts(_events(spark, data_dir, ["body"]))


def daily_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, rank, word, n, previous_n, rise``: the 20 words of each UTC day of
    arrival that rose most over the day before. The first day has none before
    it and is left out."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrival_ts") / 86_400_000_000).cast("int"))
    events = _events(spark, data_dir, ["arrival_ts", "body"])
    first = read_table(spark, data_dir, "event_bodies", ["arrival_ts"]).agg(F.min(day)).first()[0]
    words = events.select(day.alias("day"), F.explode(body_tokens("body")).alias("word")).where("word <> ''")
    counts = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    # Each count is its own day's and the next day's previous one.
    both = F.explode(F.array(
        F.struct(F.col("day"), F.col("n"), F.lit(0).cast("bigint").alias("previous_n")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("bigint").alias("n"), F.col("n").alias("previous_n")),
    ))
    days = counts.select("word", both.alias("c")).groupBy("c.day", "word").agg(
        F.sum("c.n").alias("n"), F.sum("c.previous_n").alias("previous_n")
    )
    risen = days.where((F.col("n") > F.col("previous_n")) & (F.col("day") > F.lit(first)))
    risen = risen.withColumn("rise", F.col("n") - F.col("previous_n"))
    # Each task keeps its own first words of a day before they meet.
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "word"))
    return risen.withColumn("rank", rank).where(F.col("rank") <= TRENDING_WORDS).select(
        "day", "rank", "word", "n", "previous_n", "rise"
    )


def event_delivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose deliveries disagree in host, sender time or body.

    Redeliveries should carry the same source_host, event_ts and body; where
    they do not, the jobs that count each event once use its earliest
    delivery. One row per such event: ``event_id, deliveries, hosts,
    event_times, bodies`` (distinct values of each, NULL counted as a value).
    """
    events = _events(spark, data_dir, ["event_id", "source_host", "event_ts", "body"])
    per_event = events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.coalesce(F.col("source_host"), F.lit("\u0000null"))).alias("hosts"),
        F.count_distinct(F.coalesce(F.col("event_ts").cast("string"), F.lit("null"))).alias("event_times"),
        F.count_distinct(F.coalesce(F.sha2(F.col("body"), 256), F.lit("null"))).alias("bodies"),
    )
    return per_event.where((F.col("hosts") > 1) | (F.col("event_times") > 1) | (F.col("bodies") > 1))


def event_word_count_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts counting each event once (its earliest delivery)."""
    events = _events(spark, data_dir, ["event_id", "arrival_ts", "body"])
    once = events.groupBy("event_id").agg(F.min_by("body", delivery_order("body")).alias("body"))
    return token_counts(once)


def host_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: ``deliveries, events, redelivered, bytes, late``.

    Aggregated per (host, event) first, then per host; the second step sees one
    row per event, and partial aggregation absorbs a host that sends a large
    share of all rows.
    """
    events = _events(spark, data_dir, ["event_id", "source_host", "event_ts", "arrival_ts", "body"])
    per_event = events.groupBy("source_host", "event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.coalesce(F.octet_length("body"), F.lit(0))).alias("bytes"),
        F.min("arrival_ts").alias("first_arrival_ts"),
        F.min_by("event_ts", delivery_order("event_ts")).alias("event_ts"),
    )
    is_late = seconds_between(F.col("first_arrival_ts"), F.col("event_ts")) > LATE_AFTER_SECONDS
    return per_event.groupBy("source_host").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("events"),
        (F.sum("deliveries") - F.count(F.lit(1))).alias("redelivered"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count(F.when(is_late, F.lit(1))).alias("late"),
    )


def event_body_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose body is missing or not well-formed UTF-8, with the
    reason, written to a side table and returned from it. Word counts still
    include them, with U+FFFD in place of bad bytes."""
    events = _events(spark, data_dir, ["event_id", "source_host", "arrival_ts", "body"])
    rejected = events.select(
        "event_id", "source_host", "arrival_ts", quarantine_reason(F.col("body")).alias("reason")
    ).where(F.col("reason").isNotNull())
    return write_side_table(rejected, new_run_dir(spark, "event_body_quarantine"))


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and level q in 0.5, 0.9, 0.99: the exact number of timed
    events and an approximate lag quantile (rank error <= 0.001 M).

    Each event with a sender time counts once, from its earliest delivery:
    lag = that arrival minus that delivery's event_ts, under that delivery's
    host.
    """
    events = _events(spark, data_dir, ["event_id", "source_host", "event_ts", "arrival_ts"])
    per_event = (
        events.groupBy("event_id")
        .agg(F.min_by(F.struct("source_host", "event_ts", "arrival_ts"),
                      delivery_order("source_host", "event_ts")).alias("d"))
        .where(F.col("d.event_ts").isNotNull())
        .select(
            F.col("d.source_host").alias("source_host"),
            seconds_between(F.col("d.arrival_ts"), F.col("d.event_ts")).alias("lag_s"),
        )
    )
    levels = F.array(*[F.lit(q) for q in LAG_LEVELS])
    per_host = per_event.groupBy("source_host").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("lag_s", levels, LAG_ACCURACY).alias("lags"),
    )
    return per_host.select(
        "source_host", "events", "lags", F.posexplode(levels).alias("i", "q")
    ).select("source_host", "q", "events", F.element_at("lags", F.col("i") + 1).alias("lag_s"))


HOST_EVENT_VOLUME_SQL = """
WITH e AS (
  SELECT source_host, event_id, count(*) AS deliveries,
         sum(coalesce(octet_length(body), 0)) AS bytes,
         min(arrival_ts) AS first_arrival, arg_min(event_ts, (arrival_ts, event_ts)) AS event_ts
  FROM event_bodies GROUP BY source_host, event_id)
SELECT source_host, sum(deliveries)::BIGINT AS deliveries, count(*) AS events,
       (sum(deliveries) - count(*))::BIGINT AS redelivered, sum(bytes)::BIGINT AS bytes,
       count(*) FILTER (WHERE epoch_us(first_arrival) - epoch_us(event_ts) > 60000000) AS late
FROM e GROUP BY source_host
"""
