"""Sorted runs, and the two stores that keep their past in them."""

import os
import re

from tally.operators import runs as r
from tally.plans import counter_jobs as cj
from tally.sources.tables import stream_table
from tally.streaming import events as se
from tally.streaming.runner import drain, read_epochs, trigger_options

DELTAS = "writer_id string, batch_id long, delta_id long, row_key string, family string, qualifier string, delta long"


def test_runs_are_merged_as_they_grow(spark, scratch, monkeypatch):
    monkeypatch.setattr(r, "FAN", 3)
    runs = []
    for k in range(11):
        runs.append(r.write_run(spark.createDataFrame([(k,), (-k,)], "id long"), scratch, ["id"]))
        runs = r.merge_runs(spark, runs, scratch, ["id"], "id long")
        assert sorted(x.id for x in r.read_runs(spark, runs, "id long").collect()) == sorted([*range(k + 1), *(-i for i in range(k + 1))])
    assert [x.level for x in runs] == [2, 0, 0]  # 9 + 1 + 1
    r.write_list(spark, runs, scratch + "/list")
    assert r.read_list(spark, scratch + "/list") == runs
    assert r.read_runs(spark, [], "id long").count() == 0


def test_counter_reads_skip_folded_generations(spark, monkeypatch):
    monkeypatch.setattr(r, "FAN", 2)
    store = cj.new_store(spark, "test_generations")
    store.ensure()
    write = lambda *rows: store.write_batches(spark.createDataFrame([("w", b, 0, "k", "f", "q", n) for b, n in rows], DELTAS))
    generations = lambda: {int(m[1]) for f in store.totals().inputFiles() if (m := re.search(r"/delta_log/(\d+)/", f))}
    for batch in range(4):
        write((batch, 10**batch))
        assert generations() == {batch}
        version = store.compact()
    write((0, 1), (2, 100), (7, 10**4))  # two were folded long ago, in different runs
    assert [x.total for x in store.totals().collect()] == [11111]
    assert generations() == {4}
    assert {tuple(x) for x in store.progress(version).collect()} == {("w", 3, 4)}
    store.compact()
    assert {tuple(x) for x in store.progress().collect()} == {("w", 7, 5)}


def test_a_write_that_meets_a_fold_counts_once(spark, monkeypatch):
    """The fold lists the log before the write lands, or after it."""
    rows = spark.createDataFrame([("w", 0, 0, "k", "f", "q", 5)], DELTAS)
    for before in (True, False):
        store = cj.new_store(spark, "test_meeting")
        store.ensure()
        looks, look = [], cj.CounterStore._generation

        def generation(self):
            looks.append(1)
            if len(looks) == (1 if before else 2):  # as the write begins, or once its files are there
                open_then = look(self)
                monkeypatch.setattr(cj.CounterStore, "_generation", look)
                self.compact()
                monkeypatch.setattr(cj.CounterStore, "_generation", generation)
                return open_then if before else look(self)
            return look(self)

        monkeypatch.setattr(cj.CounterStore, "_generation", generation)
        store.write_batches(rows)
        monkeypatch.setattr(cj.CounterStore, "_generation", look)
        assert [x.total for x in store.totals().collect()] == [5]


def test_damaged_progress_shows_in_the_history(spark):
    store = cj.new_store(spark, "test_history")
    store.ensure()
    store.write_batches(spark.createDataFrame([("w", 3, 0, "k", "f", "q", 5), ("w", 4, 1, None, "f", "q", 5)], DELTAS))
    version = store.compact()
    history = lambda: [tuple(x)[2:] for x in cj.recorded_progress(store, [(version, 0)]).collect()]
    assert history() == [("w", 4, 2, 1)]
    # Deliberately wrong, for the test.
    spark.createDataFrame([("w", 3, 1)], "writer_id string, last_batch_id long, batches long").write.mode("overwrite").parquet(f"{version}/folded")
    assert history() == [("w", 3, 1, 1)]


def test_seen_events_after_many_batches_and_a_replay(spark, scratch, monkeypatch):
    monkeypatch.setattr(r, "FAN", 2)
    ddl = "event_id long, source_host string, event_ts timestamp, arrival_ts timestamp, body binary"
    for k in range(7):
        ids = [k, k + 1, 100 + k, 0]
        rows = spark.createDataFrame([(i, f"h{k}", None, None, None) for i in ids], ddl)
        rows.coalesce(1).write.mode("append").parquet(scratch + "/event_bodies.parquet")
    out, checkpoint = scratch + "/out", scratch + "/checkpoint"

    def run():
        drain(se.start_event_dedup(stream_table(spark, scratch, "event_bodies", 1), out, checkpoint, trigger_options(available_now=True)))

    run()
    rows = sorted(map(tuple, read_epochs(spark, out, se.DEDUP_DDL).collect()))
    assert [x[0] for x in rows] == [*range(8), *range(100, 107)]
    assert len(r.read_list(spark, out + "_seen/lists/6")) == 3  # 4 + 2 + 1 batches
    for name in ("6", ".6.crc"):  # the last batch did not commit, so it runs again
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    run()
    assert sorted(map(tuple, read_epochs(spark, out, se.DEDUP_DDL).collect())) == rows


def test_a_large_batch_is_folded_by_many_tasks(spark):
    store = cj.new_store(spark, "large_fold")
    store.ensure()
    words = spark.range(20_000).selectExpr("concat('w', id) AS row_key", "'data' AS family", "'Counter' AS qualifier", "1L AS delta")
    store.put_batch("writer", 0, words, first_write=True)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        version = store.compact()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = store._folded(version).selectExpr("_metadata.file_path AS path").groupBy("path").count().collect()
    assert len(parts) > 4 and max(p["count"] for p in parts) < 10_000
    assert store.totals().where("total = 1").count() == 20_000
