"""Streaming export of opted-in profile records, deduplicated over the whole
stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.json import compact_record_json
from tally.operators.records import RECORD_KEY_SQL, filter_opted_in, profile_records
from tally.streaming.runner import start


def start_optin_export(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append each micro-batch's new opted-in records to the JSON Lines folder
    ``out`` (lines ``{"value": ...}``).

    A record equal in every top-level field to one exported by this or any
    earlier batch is not exported again: the record keys seen so far live in
    the query's checkpointed state store, so each batch costs lookups of its
    own keys only. Every copy of a record serializes to the same value, so
    which copy is kept does not matter. The file sink commits each batch once,
    so a replayed batch writes no duplicates.
    """
    opted = filter_opted_in(profile_records(lines))
    keyed = opted.select(F.expr(RECORD_KEY_SQL).alias("record_key"), "name")
    fresh = keyed.dropDuplicates(["record_key"])
    values = fresh.select(compact_record_json(F.col("name"), F.lit(True)).alias("value"))
    writer = values.writeStream.outputMode("append").format("json").option("path", out)
    return start(writer, checkpoint, trigger)


def exported_values(spark, out: str) -> DataFrame:
    """All values appended by the export (read through the sink's commit log)."""
    return spark.read.schema("value STRING").json(out)
