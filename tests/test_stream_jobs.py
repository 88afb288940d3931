"""Streaming jobs: results equal the batch jobs whatever the batch
boundaries, and restarts or replays change nothing.

Inputs are the sf0.01 tables rewritten by the test as several files in
arrival order, so the streams run as several micro-batches.
"""

from __future__ import annotations

import os
import re
import time

import pytest
from pyspark.sql import functions as F

from tally.operators.counters import apply_deltas, word_cells
from tally.plans import counter_jobs as cj
from tally.plans import event_jobs as ej
from tally.plans import reading_jobs as rj
from tally.plans import stream_jobs as sj
from tally.plans.record_jobs import _lines
from tally.operators.records import optin_values
from tests.conftest import as_bag


def _split(spark, src_dir, dst_dir, table, order_col, parts):
    df = spark.read.parquet(f"{src_dir}/{table}.parquet").orderBy(order_col)
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(
            f"{dst_dir}/{table}.parquet")
        time.sleep(1.1)  # distinct file times keep the stream's batch order repeatable


@pytest.fixture(scope="module")
def staged(spark, sf_dir, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("staged"))
    _split(spark, sf_dir, d, "event_bodies", "arrival_ts", 3)
    _split(spark, sf_dir, d, "counter_deltas", "written_ts", 3)
    _split(spark, sf_dir, d, "profile_lines", "loaded_ts", 3)
    _split(spark, sf_dir, d, "key_values", "recorded_ts", 3)
    for t in ["counter_cells", "text_files", "column_mappings", "lookup_keys"]:
        spark.read.parquet(f"{sf_dir}/{t}.parquet").write.parquet(f"{d}/{t}.parquet")
    return d


def expected_word_counter(spark, d):
    cells = spark.read.parquet(f"{d}/counter_cells.parquet").select("row_key", "family", "qualifier", "total")
    counts = word_cells(ej.event_word_count(spark, d)).select(
        F.monotonically_increasing_id().alias("delta_id"), "row_key", "family", "qualifier", "delta",
        F.lit("w").alias("writer_id"), F.lit(0).cast("bigint").alias("batch_id"))
    return as_bag(apply_deltas(cells, counts).collect())


def test_word_counter_matches_batch(spark, staged):
    got = sj.stream_word_counter(spark, staged, max_files_per_trigger=1)
    assert as_bag(got.collect()) == expected_word_counter(spark, staged)


def test_word_counter_restart_and_replay(spark, staged):
    from tally.plans.counter_jobs import store_from_cells
    from tally.sources.tables import stream_table
    from tally.streaming.events import start_word_counter
    from tally.streaming.runner import drain, stop_after_batches, trigger_options
    from tally.workspace import new_run_dir

    store = store_from_cells(spark, staged, "test_restart")
    checkpoint = new_run_dir(spark, "test_restart_checkpoint")

    def run():
        return start_word_counter(stream_table(spark, staged, "event_bodies", 1), store, checkpoint,
                                  trigger_options(available_now=True))

    stop_after_batches(run(), 1)
    stop_after_batches(run(), 1)
    drain(run())
    # Drop the last commit record: the restarted query must run that batch
    # again, and the rewrite must replace, not add to, its earlier write.
    commits = sorted(os.listdir(f"{checkpoint}/commits"), key=lambda n: (len(n), n))
    last = [c for c in commits if c.isdigit()][-1]
    os.remove(f"{checkpoint}/commits/{last}")
    if os.path.exists(f"{checkpoint}/commits/.{last}.crc"):
        os.remove(f"{checkpoint}/commits/.{last}.crc")
    drain(run())
    assert as_bag(store.totals().collect()) == expected_word_counter(spark, staged)
    assert as_bag(sj.stream_word_counter_restart(spark, staged).collect()) == expected_word_counter(spark, staged)


def test_interval_and_host_counts(spark, staged):
    events = spark.read.parquet(f"{staged}/event_bodies.parquet")
    from tally.functions.text import body_tokens

    # Two seconds from each even second on.
    interval = F.timestamp_seconds(F.unix_seconds("arrival_ts") - F.unix_seconds("arrival_ts") % 2)
    tokens = events.select("source_host", interval.alias("interval_start"),
                           F.explode(body_tokens("body")).alias("word"))
    want_i = tokens.groupBy("interval_start", "word").count().collect()
    want_h = tokens.groupBy("source_host", "word").count().collect()
    from tally.sources.tables import stream_table
    from tally.streaming import events as se
    from tally.streaming.runner import drain, latest_per_key, read_epochs, trigger_options
    from tally.workspace import new_run_dir

    out = new_run_dir(spark, "t_int")
    drain(se.start_interval_counts(stream_table(spark, staged, "event_bodies", 1), out, out + "_ck",
                                   trigger_options(available_now=True)))
    assert as_bag(se.interval_totals(spark, out).collect()) == as_bag(want_i)
    out = new_run_dir(spark, "t_host")
    drain(se.start_host_word_counts(stream_table(spark, staged, "event_bodies", 1), out, out + "_ck",
                                    trigger_options(available_now=True)))
    got = latest_per_key(read_epochs(spark, out, se.HOST_WORDS_DDL), ["source_host", "word"], ["n"])
    assert as_bag(got.collect()) == as_bag(want_h)
    assert as_bag(sj.stream_interval_counts(spark, staged).collect()) == as_bag(want_i)


def test_interval_counts_never_put_several_splits_into_one_task(spark, scratch):
    from datetime import datetime, timedelta

    from tally.streaming.events import interval_counts

    at = datetime(2026, 3, 1)
    # Made up for the test: a null body, an invalid byte, a repeated row, an empty body and a body of blanks.
    bodies = [None, b"a \xff", b"a b a", b"a b a", b"", b"  "]
    rows = [(at + timedelta(seconds=k), body) for k in (0, 1, 2) for body in bodies]
    cores = spark.sparkContext.defaultParallelism
    # More partitions than cores, but too few to be left as they are.
    events = spark.sparkContext.parallelize(rows, 2 * cores).toDF("arrival_ts timestamp, body binary")
    counts = interval_counts(events)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    dealt = [int(n) for n in re.findall(r"RoundRobinPartitioning\((\d+)\)", plan)]
    assert dealt and min(dealt) >= 2 * cores
    start = {0: at, 2: at + timedelta(seconds=2)}
    want = [(start[0], "a", 10), (start[0], "b", 4), (start[0], "\ufffd", 2), (start[0], "", 2),
            (start[2], "a", 5), (start[2], "b", 2), (start[2], "\ufffd", 1), (start[2], "", 1)]
    assert as_bag(counts.collect()) == as_bag(want)
    assert interval_counts(events.limit(0)).count() == 0


def test_event_dedup(spark, staged):
    first = {}
    for r in spark.read.parquet(f"{staged}/event_bodies.parquet").collect():
        parts = (r.arrival_ts, r.source_host, r.event_ts, r.body)
        order = tuple((v is not None, v) for v in parts)
        if r.event_id not in first or order < first[r.event_id][0]:
            first[r.event_id] = order, (r.event_id, r.source_host, r.event_ts, r.arrival_ts, r.body)
    want = as_bag(row for _, row in first.values())
    from tally.sources.tables import stream_table
    from tally.streaming import events as se
    from tally.streaming.runner import drain, read_epochs, trigger_options
    from tally.workspace import new_run_dir

    out = new_run_dir(spark, "t_dedup")
    drain(se.start_event_dedup(stream_table(spark, staged, "event_bodies", 1), out, out + "_ck",
                               trigger_options(available_now=True)))
    got = read_epochs(spark, out, se.DEDUP_DDL).drop("epoch").collect()
    assert len({r.event_id for r in got}) == len(got)
    assert as_bag(got) == want


def test_event_dedup_compares_one_row_per_event_with_history(spark, scratch, monkeypatch):
    from datetime import datetime, timedelta

    from tally.streaming import events as se
    from tally.streaming.runner import drain, read_epochs, trigger_options

    at = [datetime(2026, 3, 1) + timedelta(seconds=s) for s in range(4)]
    ddl = "event_id long, source_host string, event_ts timestamp, arrival_ts timestamp, body binary"
    # Made up for the test: repeated events, a tie in arrival, null ids, times, hosts and bodies.
    batches = [
        [(1, "b", at[0], at[1], b"late"), (1, "b", at[0], at[0], b"x"), (1, "a", None, at[0], None),
         (2, None, None, at[2], b""), (2, "a", at[0], at[2], b"y"), (None, "n", None, at[1], b"0"), (4, "a", at[1], None, b"z"), (4, "b", at[1], at[3], b"w")],
        [(1, "a", None, at[0], b"again"), (3, "c", at[1], at[3], b"c"), (3, "c", at[1], at[3], b"c"), (None, "n", None, at[2], b"1")],
    ]
    compared, id_ranges = [], se.id_ranges
    monkeypatch.setattr(se, "id_ranges", lambda ids, name: compared.append(sorted(r[0] or 0 for r in ids.select(name).collect())) or id_ranges(ids, name))
    for rows in batches:
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{scratch}/events")
        events = spark.readStream.schema(ddl).parquet(f"{scratch}/events")
        drain(se.start_event_dedup(events, f"{scratch}/out", f"{scratch}/ck", trigger_options(available_now=True)))
    want = [
        (1, "a", None, at[0], None, 0), (2, None, None, at[2], b"", 0), (None, "n", None, at[1], b"0", 0),
        (4, "a", at[1], at[3], b"z", 0), (3, "c", at[1], at[3], b"c", 1), (None, "n", None, at[2], b"1", 1),
    ]
    assert as_bag(read_epochs(spark, f"{scratch}/out", se.DEDUP_DDL).collect()) == as_bag(want)
    assert compared == [[0, 1, 3]]  # the first batch has no history


def test_first_deliveries_send_each_body_once(spark):
    from tally.operators.events import first_deliveries

    ddl = "event_id long, source_host string, event_ts timestamp, arrival_ts timestamp, body binary"
    plan = first_deliveries(spark.createDataFrame([], ddl))._jdf.queryExecution().sparkPlan().toString()
    partial = next(line for line in plan.splitlines() if "partial_" in line)
    assert partial.count("body#") == 1


def test_late_ids_do_not_widen_the_range_of_history(spark):
    from tally.streaming.events import id_ranges

    ids = spark.createDataFrame([(i,) for i in [3, 3, None, *range(900_000, 901_000)]], "event_id long")
    ranges = id_ranges(ids, "event_id")
    assert ranges[0] == (3, 3) and ranges[1][0] == 900_000 and ranges[-1][1] == 900_999
    assert id_ranges(ids.limit(0), "event_id") == []


def test_optin_export_stream(spark, staged):
    want = as_bag(optin_values(_lines(spark, staged)).collect())
    from tally.sources.tables import stream_table
    from tally.streaming import records as sr
    from tally.streaming.runner import drain, trigger_options
    from tally.workspace import new_run_dir

    out = new_run_dir(spark, "t_optin")
    ck = out + "_ck"

    def run():
        drain(sr.start_optin_export(stream_table(spark, staged, "profile_lines", 1), out, ck,
                                    trigger_options(available_now=True)))

    run()
    # Replay the last batch: drop its commit record and run again.
    last = max(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    os.remove(f"{ck}/commits/{last}")
    if os.path.exists(f"{ck}/commits/.{last}.crc"):
        os.remove(f"{ck}/commits/.{last}.crc")
    run()
    assert as_bag(sr.exported_values(spark, out).collect()) == want


def test_key_means_stream(spark, staged):
    want = as_bag(rj.key_mean_report(spark, staged).drop("report").collect())
    from tally.sources.tables import stream_table
    from tally.streaming import readings as sr
    from tally.streaming.runner import drain, trigger_options
    from tally.workspace import new_run_dir

    out = new_run_dir(spark, "t_means")
    drain(sr.start_key_means(stream_table(spark, staged, "key_values", 1), out, out + "_ck",
                             trigger_options(available_now=True)))
    assert as_bag(sr.key_means(spark, out).collect()) == want


def test_delta_apply_stream(spark, staged):
    want = as_bag(cj.counter_increment(spark, staged).collect())
    from tally.sources.tables import stream_table
    from tally.streaming.counters import start_delta_apply
    from tally.streaming.runner import drain, trigger_options
    from tally.workspace import new_run_dir

    store = cj.store_from_cells(spark, staged, "t_apply")
    ck = new_run_dir(spark, "t_apply_ck")
    drain(start_delta_apply(stream_table(spark, staged, "counter_deltas", 1), store, ck,
                            trigger_options(available_now=True)))
    assert as_bag(store.totals().collect()) == want


def test_approx_top_words_stream(spark, staged):
    counts = {r.word: r.n for r in ej.event_word_count(spark, staged).collect() if r.word}
    total = sum(counts.values())
    from tally.sources.tables import stream_table
    from tally.streaming import events as se
    from tally.streaming.runner import drain, trigger_options
    from tally.workspace import new_run_dir

    out = new_run_dir(spark, "t_top")
    drain(se.start_approx_top_words(stream_table(spark, staged, "event_bodies", 1), out, out + "_ck",
                                    trigger_options(available_now=True), sj.TOP_PHI, sj.TOP_EPS))
    got = {r.word: r.est_n for r in se.summary_heavy_hitters(spark, out, sj.TOP_PHI, sj.TOP_EPS).collect()}
    for w, n in counts.items():
        if n >= sj.TOP_PHI * total:
            assert w in got
        if n < (sj.TOP_PHI - sj.TOP_EPS) * total:
            assert w not in got
    for w, est in got.items():
        assert counts[w] <= est <= counts[w] + sj.TOP_EPS * total


def test_event_time_windows_close_by_watermark(spark, staged):
    rows = sj.stream_event_time_windows(spark, staged).collect()
    assert rows, "some windows close"
    for r in rows:
        assert (r.window_end - r.window_start).total_seconds() == 60
        assert r.n > 0
    events = spark.read.parquet(f"{staged}/event_bodies.parquet").where("event_ts IS NOT NULL")
    from tally.functions.text import body_tokens

    full = {(r.w.start, r.word): r["count"] for r in events.select(
        F.window("event_ts", "1 minute").alias("w"), F.explode(body_tokens("body")).alias("word")
    ).groupBy("w", "word").count().collect()}
    for r in rows:
        assert r.n <= full[(r.window_start, r.word)]


def test_batch_word_counts_and_arrivals(spark, staged):
    from tally.operators.events import token_counts
    from tally.sources.tables import stream_table
    from tally.streaming import events as se
    from tally.streaming.runner import drain, read_epochs, trigger_options
    from tally.workspace import new_run_dir

    out = new_run_dir(spark, "t_batches")
    drain(se.start_batch_counts(stream_table(spark, staged, "event_bodies", 1), out, out + "_ck",
                                trigger_options(available_now=True)))
    log = read_epochs(spark, out, se.BATCH_COUNTS_DDL)
    assert log.select("epoch").distinct().count() == 3  # one staged file per micro-batch
    files = sorted(spark.read.parquet(f"{staged}/event_bodies.parquet").inputFiles(),
                   key=lambda f: os.path.getmtime(f.removeprefix("file:")))
    for epoch, path in enumerate(files):
        want = {r.word: r.n for r in token_counts(spark.read.parquet(path)).collect()}
        got = {r.word: r.n for r in log.where(F.col("epoch") == epoch).collect()}
        assert got == want
    per_batch = sj.stream_batch_word_counts(spark, staged)
    total = {r.word: r.n for r in per_batch.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    assert total == {r.word: r.n for r in ej.event_word_count(spark, staged).collect()}
    arrivals = sj.stream_event_arrivals(spark, staged)
    assert arrivals.count() == spark.read.parquet(f"{staged}/event_bodies.parquet").count()


def test_word_counter_with_compaction(spark, staged):
    from tally.plans.counter_jobs import store_from_cells
    from tally.sources.tables import stream_table
    from tally.streaming.events import start_word_counter
    from tally.streaming.runner import drain, trigger_options
    from tally.workspace import new_run_dir

    store = store_from_cells(spark, staged, "test_compacting")
    checkpoint = new_run_dir(spark, "test_compacting_checkpoint")
    drain(start_word_counter(stream_table(spark, staged, "event_bodies", 1), store, checkpoint,
                             trigger_options(available_now=True), compact_every=2))
    assert as_bag(store.totals().collect()) == expected_word_counter(spark, staged)
    folded = {r.writer_id: r.last_batch_id for r in store.progress().collect()}
    assert list(folded.values()) == [1]  # batches 0 and 1 folded, batch 2 still in the log


def test_word_counter_with_folds_and_restart(spark, staged):
    got = sj.stream_word_counter_restart(spark, staged, restarts=1, compact_every=1)
    assert as_bag(got.collect()) == expected_word_counter(spark, staged)


def test_running_values_are_read_from_the_last_fold_on(spark, scratch, monkeypatch):
    from tally.streaming import runner

    monkeypatch.setattr(runner, "FOLD_EVERY", 3)
    path, ddl, want = f"{scratch}/running", "key STRING, n BIGINT", {}
    runner.ensure_epoch_log(spark, path, ddl)
    assert runner.running_values(spark, path, ["key"], ["n"], ddl).count() == 0
    for epoch in range(8):
        own = {"all": epoch, f"k{epoch % 4}": 10 * epoch}
        want |= own
        for _ in range(2 if epoch == 5 else 1):  # one batch is replayed
            runner.write_running(spark.createDataFrame(list(own.items()), ddl), path, epoch, ["key"], ["n"], ddl)
        latest = runner.running_values(spark, path, ["key"], ["n"], ddl)
        assert dict(latest.collect()) == want
    # What lies before the last fold is not read again.
    runner.write_epoch(spark.createDataFrame([("stray", 1)], ddl), path, 4)
    assert dict(runner.running_values(spark, path, ["key"], ["n"], ddl).collect()) == want
