"""Apportionment against a seat-by-seat version, targets against repeated
resharing, and the mix's own promises."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tally.llm import mixing


def seat_by_seat(weights, seats):
    got = [0] * len(weights)
    for _ in range(seats):
        best = max(range(len(weights)), key=lambda i: (weights[i] / (2 * got[i] + 1), -i))
        got[best] += 1
    return got


def test_apportion(spark):
    draw = random.Random(3)
    groups = [([draw.randint(0, 10 ** draw.randint(0, 4)) for _ in range(draw.randint(1, 12))], draw.randint(0, 60)) for _ in range(60)]
    groups += [([5, 5, 5], 4), ([1] * 9, 4), ([1000, 1, 1], 7), ([3], 5)]
    rows = [(g, i, w, seats) for g, (weights, seats) in enumerate(groups) if sum(weights) for i, w in enumerate(weights)]
    parts = spark.createDataFrame(rows, "g int, i int, w long, seats long")
    got = defaultdict(dict)
    for r in mixing.apportion(parts, ["g"], "i", "w", "seats").collect():
        got[r.g][r.i] = r.quota
    for g, (weights, seats) in enumerate(groups):
        if sum(weights):
            assert [got[g][i] for i in range(len(weights))] == seat_by_seat(weights, seats), (weights, seats)


def reshared(sizes, weights, total, cap):
    target, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(target[i] for i in range(len(sizes)) if i not in open_)
        level = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if level * weights[i] >= cap * sizes[i]}
        for i in over or open_:
            target[i] = cap * sizes[i] if over else level * weights[i]
        open_ -= over or open_
    return target


@pytest.mark.parametrize("shard_rows", [5, 1000])
def test_mix(spark, shard_rows):
    draw = random.Random(4)
    names = ["a", "b", "é", "\U0001f600", None]
    rows = [(i, draw.choice(names + ["a"] * 5), draw.choice([0, 3, 50, 700]), "x") for i in range(600)]
    rows += [(1000, "tiny", 9, "x"), (1001, "none", 0, "x"), (1002, "none", None, "x"), (5, "a", 40, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long, taken string")
    mixed = mixing.mix(docs, F.col("n"), shard_rows=shard_rows).select("doc.doc_id", "doc.source", "size", "source_size", "target", "taken")
    got = mixed.collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mixed.collect()))
    order = sorted({r[1] for r in rows}, key=lambda s: (s is None, s or ""))
    sizes = [sum(r[2] or 0 for r in rows if r[1] == s) for s in order]
    targets = reshared(sizes, [(5, 2, 1)[i % 3] for i in range(len(order))], 1.5 * sum(sizes), 2)
    for s, size, target in zip(order, sizes, targets):
        own = [r for r in got if r.source == s]
        assert {r.source_size for r in own} == {size}
        assert all(abs(r.target - target) < 1e-6 * max(1, target) for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 16 + 8 * len(own) / shard_rows * 2
    assert all(0 <= r.taken <= 2 * r.size for r in got)


def test_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, n long")
    assert mixing.mix(docs, F.col("n")).count() == 0
