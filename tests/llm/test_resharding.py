"""The flow against all ways to move, and the shards' promises."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tally.llm import resharding


def fewest_moved(sizes, capacities):
    """By trying every assignment of homes."""
    slots = list(capacities) + [0] * len(sizes)
    best = max(sum(min(s, c) for s, c in zip(sizes, chosen)) for chosen in itertools.permutations(slots, len(sizes)))
    return sum(sizes) - best


def test_flow_moves_the_fewest_bytes():
    draw = random.Random(8)
    for _ in range(200):
        sizes = [draw.randint(0, 50) for _ in range(draw.randint(1, 4))]
        cuts = sorted(draw.randint(0, sum(sizes)) for _ in range(draw.randint(0, 3)))
        capacities = [b - a for a, b in zip([0, *cuts], [*cuts, sum(sizes)])]
        homes = resharding.cheapest_homes(sizes, capacities)
        assert len({i for i, _, _ in homes}) == len({j for _, j, _ in homes}) == len(homes)
        assert all(kept <= min(sizes[i], capacities[j]) for i, j, kept in homes)
        assert sum(sizes) - sum(kept for _, _, kept in homes) == fewest_moved(sizes, capacities)


def reshard(docs, path, shards=4):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    return resharding.reshard(docs, "old", "doc_id", size, shards, path)


def test_shards_are_even_and_gapless(spark, scratch):
    draw = random.Random(9)
    rows = [(i, "é" * draw.randint(0, 300), draw.choice(["a", "a", "a", "b", None]), 5) for i in range(2000)]
    rows += [(2000, None, "b", 5), (7, "again", "a", 5), (7, "again", "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old string, slot int")
    got = reshard(docs, scratch + "/out").collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((r[0], r[1] or "") for r in rows)
    shards = {j: [r for r in got if r.shard == j] for j in range(4)}
    sizes = [sum(len((r.text or "").encode()) + 16 for r in own) for own in shards.values()]
    assert max(sizes) - min(sizes) < 1000
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())


def test_untouched_shards_are_not_rewritten(spark, scratch):
    rows = [(i, "x" * 84, "abcd"[i % 4]) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old string")
    assert reshard(docs, scratch + "/same").count() == 80
    assert spark.read.schema("doc_id long").parquet(scratch + "/same").count() == 0
    assert reshard(docs.where("old < 'c' or doc_id < 40"), scratch + "/some").count() == 60
    assert reshard(docs.limit(0), scratch + "/none").count() == 0


@pytest.mark.parametrize("old, new", [(100, 40), (2000, 1000), (1500, 1500), (3, 700)])
def test_shards_are_even_at_any_number(spark, scratch, old, new):
    """Old shards of very uneven size; the bytes moved are near the fewest."""
    draw = np.random.default_rng(old)
    share = draw.pareto(1.2, old) + 0.01
    n = 400 * new
    rows = pd.DataFrame({"id": np.arange(n), "old": draw.choice(old, n, p=share / share.sum()).astype(str), "bytes": draw.integers(1, 200, n)})
    rows.to_parquet(scratch + "/rows.parquet")
    dealt, plan = resharding.plan_moves(spark.read.parquet(scratch + "/rows.parquet"), "id", new)
    got = dealt.join(plan, ["old", "block"]).groupBy("old", "shard").agg(F.sum("bytes").alias("bytes")).toPandas()
    sizes = got.groupby("shard").bytes.sum()
    assert len(sizes) == new and sizes.max() < 1.05 * sizes.mean() and got.bytes.sum() == rows.bytes.sum()
    before = rows.groupby("old").bytes.sum().tolist()
    fewest = sum(before) - sum(k for _, _, k in resharding.cheapest_homes(before, [sum(before) // new] * new))
    assert sum(before) - got.groupby("old").bytes.max().nlargest(new).sum() < 1.05 * fewest + 0.01 * sum(before)


def test_shards_without_bytes(spark, scratch):
    docs = spark.createDataFrame([(i, "", "abcdef"[i % 6]) for i in range(60)] + [(60, "x" * 50, "a")], "doc_id long, text string, old string")
    for k, some in enumerate((docs, docs.where("text = ''"))):
        got = resharding.reshard(some, "old", "doc_id", F.octet_length("text"), 3, f"{scratch}/{k}")
        assert sorted(r.doc_id for r in got.collect()) == list(range(61 - k))
