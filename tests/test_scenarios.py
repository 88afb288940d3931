"""End-to-end scenarios on small hand-made inputs (names and texts are made
up for the tests)."""

from __future__ import annotations

import datetime
import os
import time

from pyspark.sql import functions as F

from tally.operators.records import optin_values
from tally.plans import counter_jobs as cj
from tally.plans import record_jobs as rj
from tally.sources.tables import stream_table
from tally.streaming.events import start_word_counter
from tally.streaming.runner import drain, trigger_options
from tally.workspace import new_run_dir

LINES = [
    '{"name":"Ada","receiveTweets":true}',
    '{"name":"Ada","receiveTweets":true}',
    '{"name":"Ada","receiveTweets":true,"knows":{"friends":["Bo"]}}',
    '{"name":"Bo"}',
    '{"name":"Cy","receiveTweets":false}',
    '{"receiveTweets":true}',
    "{broken",
]


def _profile_table(spark, folder, lines):
    rows = [(i + 1, "f.json", i + 1, text, datetime.datetime(2026, 3, 1, 0, 0, i)) for i, text in enumerate(lines)]
    spark.createDataFrame(
        rows, "rec_id long, src_file string, line_no int, json string, loaded_ts timestamp"
    ).write.parquet(f"{folder}/profile_lines.parquet")


def test_optin_pipeline_and_appends(spark, scratch):
    _profile_table(spark, scratch, LINES)
    lines = spark.read.parquet(f"{scratch}/profile_lines.parquet")
    values = sorted(r.value for r in optin_values(lines).collect())
    assert values == sorted([
        '{"name":"Ada","receiveTweets":true}',
        '{"name":"Ada","receiveTweets":true}',
        '{"name":null,"receiveTweets":true}',
    ])
    folder = f"{scratch}/export"
    rj.optin_json_export(spark, scratch, folder)
    assert rj.optin_json_export(spark, scratch, folder).count() == 6
    quarantined = [r.json for r in rj.profile_quarantine(spark, scratch).collect()]
    assert quarantined == ["{broken"]


def test_flag_spellings(spark, scratch):
    flags = ['true', '"true"', '"TRUE"', '1', '"yes"', 'null', '"True"', 'false']
    _profile_table(spark, scratch, [f'{{"name":"n{i}","receiveTweets":{f}}}' for i, f in enumerate(flags)])
    passed = sorted(r.name for r in rj.optin_filter(spark, scratch).collect())
    assert passed == ["n0", "n1"]
    census = {(r.kind, r.value): r.n for r in rj.profile_flag_census(spark, scratch).collect()}
    assert census == {("bool_true", None): 1, ("string", "true"): 1, ("string", "TRUE"): 1,
                      ("number", "1"): 1, ("string", "yes"): 1, ("null", None): 1,
                      ("string", "True"): 1, ("bool_false", None): 1}


def _stage_bodies(spark, folder, batches):
    schema = "event_id long, source_host string, event_ts timestamp, arrival_ts timestamp, body binary"
    for b, bodies in enumerate(batches):
        rows = [(b * 10 + i, "h", None, datetime.datetime(2026, 3, 1, 0, 0, b), body)
                for i, body in enumerate(bodies)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            f"{folder}/event_bodies.parquet")
        time.sleep(1.1)


def test_stream_counter_with_replay_and_increments(spark, scratch):
    spark.createDataFrame([], "row_key string, family string, qualifier string, total long, updated_ts timestamp") \
        .write.parquet(f"{scratch}/counter_cells.parquet")
    _stage_bodies(spark, scratch, [[b"a b a"], [b"b\n\nc"]])
    store = cj.store_from_cells(spark, scratch, "scenario")
    checkpoint = new_run_dir(spark, "scenario_checkpoint")

    def run():
        events = stream_table(spark, scratch, "event_bodies", 1)
        drain(start_word_counter(events, store, checkpoint, trigger_options(available_now=True)))

    def totals():
        return {r.row_key: r.total for r in store.totals().collect()}

    run()
    assert totals() == {"a": 2, "b": 2, "c": 1}
    # Replay the last batch: drop its commit record and run again.
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{last}")
    if os.path.exists(f"{checkpoint}/commits/.{last}.crc"):
        os.remove(f"{checkpoint}/commits/.{last}.crc")
    run()
    assert totals() == {"a": 2, "b": 2, "c": 1}
    run()  # no new events
    assert store.ensure() is False
    assert totals() == {"a": 2, "b": 2, "c": 1}
    deltas = spark.createDataFrame(
        [(1, "w", 0, "a", "data", "Counter", -2), (2, "w", 0, "c", "data", "Counter", 4294967296)],
        "delta_id long, writer_id string, batch_id long, row_key string, family string, qualifier string, delta long")
    store.write_batches(deltas)
    assert totals() == {"a": 0, "b": 2, "c": 4294967297}
    assert store.totals().where(F.col("row_key") == "zz").count() == 0
    lookups = spark.createDataFrame([(1, "zz", "data", "Counter")],
                                    "lookup_id long, row_key string, family string, qualifier string")
    found = lookups.join(store.totals(), ["row_key", "family", "qualifier"], "left")
    assert found.select(F.coalesce("total", F.lit(0))).first()[0] == 0


def test_event_time_windows_drop_late_events(spark, scratch):
    from tally.streaming.events import start_event_time_windows

    schema = "event_id long, source_host string, event_ts timestamp, arrival_ts timestamp, body binary"
    base = datetime.datetime(2026, 3, 1, 10, 0, 0)
    minute = datetime.timedelta(minutes=1)
    batches = [
        # On time: sender times 10:00 and 10:30 move the watermark to 10:20.
        [(1, "h", base, base, b"early"), (2, "h", base + 30 * minute, base + 30 * minute, b"later")],
        # On time (10:35). Late rows are judged against the watermark of the
        # batch before, so from the next batch on anything before 10:20 is late.
        [(3, "h", base + 35 * minute, base + 35 * minute, b"later")],
        # Sent at 10:05, arriving after the watermark passed it: too late.
        [(4, "h", base + 5 * minute, base + 36 * minute, b"early")],
        # Moves the watermark far enough to close the 10:30 and 10:35 windows.
        [(5, "h", base + 60 * minute, base + 60 * minute, b"last")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            f"{scratch}/event_bodies.parquet")
        time.sleep(1.1)
    out = new_run_dir(spark, "windows")
    events = stream_table(spark, scratch, "event_bodies", 1)
    drain(start_event_time_windows(events, out, out + "_ck", trigger_options(available_now=True)))
    got = {(r.window_start, r.word): r.n for r in spark.read.parquet(out).collect()}
    assert got[(base, "early")] == 1
    assert (base + 5 * minute, "early") not in got  # sent at 10:05, behind the watermark: dropped
    assert got[(base + 30 * minute, "later")] == 1
    assert got[(base + 35 * minute, "later")] == 1
    assert (base + 60 * minute, "last") not in got  # its window is still open
