"""Operators over delivered events (``event_id, source_host, event_ts,
arrival_ts, body``): token counts, earliest deliveries and body checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.text import body_tokens, is_valid_utf8
from tally.operators.text import count_by_value


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as DOUBLE, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def token_counts(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """``word, n`` over the bodies of ``bodies``; the empty token is a word."""
    tokens = bodies.select(F.explode(body_tokens(body_col)).alias("word"))
    return count_by_value(tokens, "word")


def delivery_order(*extra: str) -> Column:
    """Order of deliveries of one event: by arrival, ties broken by content so
    the choice never depends on partitioning."""
    return F.struct("arrival_ts", *extra)


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: its earliest delivery's host, event_ts and body,
    with ``first_arrival_ts``. Per-task partial aggregation drops most repeats
    before the shuffle."""
    return events.groupBy("event_id").agg(
        F.min("arrival_ts").alias("first_arrival_ts"),
        # The order holds all columns of a delivery, so each body is sent once.
        F.min(delivery_order("source_host", "event_ts", "body")).alias("first"),
    ).select(
        "event_id", "first.source_host", "first.event_ts", "first_arrival_ts", "first.body"
    )


def quarantine_reason(body: Column) -> Column:
    """'null_body', 'invalid_utf8', or NULL for a body that decodes cleanly."""
    return F.when(body.isNull(), F.lit("null_body")).when(
        ~is_valid_utf8(body), F.lit("invalid_utf8")
    )
