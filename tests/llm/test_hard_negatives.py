"""The mined rows against all products."""

import math

import numpy as np
from pyspark.sql import functions as F

from tally.llm import hard_negatives, jobs


def expected(rows, anchors):
    """Rows are ``(id, label, vector)`` of one length."""
    out = set()
    for anchor, label, query in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out |= {(anchor, positive, r + 1, i, -score, -s) for r, (s, i, _) in enumerate(near)}
    return out


def test_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-30, 60, (900, 6))
    vectors[100:400] = vectors[0]  # one vector with many copies
    labels = draw.choice([0, 0, 0, 1, 2, 3, 77], 900)
    labels[500] = 9  # an anchor without positives
    rows = [(i, int(x), v.tolist()) for i, (x, v) in enumerate(zip(labels, vectors))]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").withColumn("rank", F.lit(1))
    want = expected(rows, set(range(0, 900, 50)))
    assert len(want) > 100
    for tree in (8192, 130):
        got = hard_negatives.mine(df, F.col("vec_id") % 50 == 0, tree=tree).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_a_leaf_is_read_once_for_all_anchors(monkeypatch):
    draw = np.random.default_rng(7)
    reads, products = [], hard_negatives.products
    monkeypatch.setattr(hard_negatives, "products", lambda a, b: reads.append(len(a)) or products(a, b))
    for scale in (1, 2**24 + 1):  # the large products differ in digits that floats do not hold
        vectors = draw.integers(-20, 30, (1000, 5)) * scale + draw.integers(0, 2, (1000, 5))
        vectors[200:500] = vectors[0]
        ids, labels = draw.permutation(1000), draw.integers(0, 3, 1000)
        tree = hard_negatives.Tree(ids, labels, vectors)
        scores = vectors[:40] @ vectors.T
        tops = [sorted(own.tolist())[-1 - i % 3 :] for i, own in enumerate(scores)]  # from one to three windows
        for same, windows in ((True, [[hard_negatives.ANY]] * 40), (False, [[(top // 2, top) for top in own] for own in tops])):
            reads.clear()
            got = tree.search(ids[:40], labels[:40], vectors[:40], same, windows, 4)
            assert 0 < len(reads) < len(tree.starts) and max(reads) > 1
            want = set()
            for i, own in enumerate(windows):
                for w, (low, high) in enumerate(own):
                    fits = ((labels == labels[i]) == same) & (ids != ids[i]) & (low <= scores[i]) & (scores[i] <= high)
                    best = sorted(zip((-scores[i, fits]).tolist(), ids[fits].tolist()))[:4]
                    want |= {(ids[i], w, vec_id, -cost) for cost, vec_id in best}
            assert len(got) == len(want) and set(got.itertuples(index=False, name=None)) == want


def test_odd_rows(spark):
    rows = [
        (0, 1, [10, 0]), (1, 1, [9, 9]), (1, 1, [9, 9]), (1, 2, [9, 0]), (2, 2, [8, 1]), (3, 2, [5]), (4, None, [9, 9]),
        (5, 2, None), (None, 2, [8, 8]), (6, 2, []), (7, 2, [10, 0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, label long, vector array<long>")
    got = {tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") == 0).collect()}
    assert got == {(0, 1, 1, 2, 90, 80)}
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(df, F.lit(False)).count() == 0


def test_tiles_are_full_and_whole():
    draw = np.random.default_rng(6)
    for n in (1, 64, 65, 3000):
        points = np.column_stack((draw.integers(0, 3, n), draw.normal(size=(n, 4))))
        leaves = hard_negatives.tiles(points)
        assert sorted(np.concatenate(leaves)) == list(range(n))
        assert max(map(len, leaves)) <= hard_negatives.LEAF and len(leaves) <= 2 * math.ceil(n / hard_negatives.LEAF) + 3


def test_report(spark, scratch):
    draw = np.random.default_rng(8)
    rows = [(i, draw.normal(size=4).tolist(), int(draw.integers(0, 10))) for i in range(400)]
    rows += [(500, None, 1), (600, [1.0, None, 0.0, 0.0], 1), (700, [math.nan, 0.0, 0.0, 0.0], 2), (800, [3.0, 3.0, 3.0, 3.0], None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(scratch + "/embeddings.parquet")
    whole = [(i, (x + 1) % 10 if i % 7 == 0 else x, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v, x in rows[:400]]
    got = jobs.hard_negative_report(spark, scratch)
    assert {tuple(r) for r in got.collect()} == expected(whole, set(range(0, 400, 100)))
