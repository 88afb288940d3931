"""Bursts of hosts from the stream, against a plain pass over sorted rows."""

import os
from collections import defaultdict
from datetime import timedelta

import pandas as pd

from tally.operators import runs
from tally.plans import stream_jobs
from tally.sources.tables import stream_table
from tally.streaming import bursts
from tally.streaming.runner import drain, trigger_options
from tests.conftest import as_bag


def expected(rows, gap):
    hosts, out = defaultdict(list), []
    for host, arrival, body in rows:
        hosts[host].append((arrival, len(body) if body is not None else 0))
    for host, own in hosts.items():
        last = None
        for arrival, size in sorted(own):
            if last is None or arrival - last >= gap:
                out.append([host, arrival, arrival, 0, 0])
            out[-1][2], out[-1][3], out[-1][4], last = arrival, out[-1][3] + 1, out[-1][4] + size, arrival
    return as_bag(out)


def test_bursts_of_the_whole_table(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    table = pd.read_parquet(f"{d}/event_bodies.parquet")
    rows = zip(table.source_host, [t.to_pydatetime() for t in table.arrival_ts.dt.tz_localize(None)], table.body)
    assert as_bag(stream_jobs.stream_host_bursts(spark, d).collect()) == expected(rows, timedelta(minutes=10))


def test_bursts_do_not_depend_on_the_order_of_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(runs, "FAN", 2)
    from datetime import datetime

    start = datetime(2026, 3, 1)
    rows = [("h", start + timedelta(seconds=s), b"x") for s in (0, 59, 118, 178, 400, 459, 1000)] + [("g", start, None)]
    # The last file joins two bursts that earlier ones left apart.
    for part in (rows[6:], rows[0:1], rows[2:4], rows[4:6], rows[1:2]):
        part = [(h, int(t.timestamp()), b) for h, t, b in part]
        df = spark.createDataFrame(part, "source_host string, s long, body binary").selectExpr("source_host", "timestamp_seconds(s) AS arrival_ts", "body")
        df.coalesce(1).write.mode("append").parquet(scratch + "/event_bodies.parquet")
    out, checkpoint = scratch + "/out", scratch + "/checkpoint"

    def run():
        events = stream_table(spark, scratch, "event_bodies", 1)
        drain(bursts.start_host_bursts(events, out, checkpoint, trigger_options(available_now=True), 60))
        return as_bag(bursts.host_bursts(spark, out, 60).collect())

    want = expected(rows, timedelta(seconds=60))
    assert len(want) == 5 and run() == want
    for name in ("4", ".4.crc"):  # the last batch did not commit, so it runs again
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    assert run() == want
