"""The search against all products."""

import numpy as np
from pyspark.sql import functions as F

from tally.llm import vector_search as search


def test_equals_brute_force(spark):
    draw = np.random.default_rng(7)
    vectors = draw.integers(-60, 60, (700, 8))
    vectors[100:400] = vectors[0]  # one vector with many copies
    vectors[500] = 0
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, vector array<long>, rank int")
    asked = df.where("vec_id % 50 = 0")
    scores = vectors @ vectors.T
    expected = set()
    for q in range(0, 700, 50):
        order = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[q, i], i))[:5]
        expected |= {(q, r + 1, i, int(scores[q, i])) for r, i in enumerate(order)}
    for size in ({}, {"block": 90}):
        assert {tuple(r) for r in search.top_products(df, asked, **size).collect()} == expected


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (1, [3, 4]), (2, [5]), (3, []), (4, None), (5, [1, 2])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {tuple(r) for r in search.top_products(df, df).collect()}
    assert got == {(0, 1, 1, 11), (0, 2, 5, 5), (1, 1, 0, 11), (1, 2, 5, 11), (5, 1, 1, 11), (5, 2, 0, 5)}
    assert search.top_products(df.limit(0), df).count() == 0
    assert search.top_products(df, df.limit(0)).count() == 0


def test_repeated_ids(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (0, [9, 9]), (1, [3, 4]), (1, [3, 4]), (2, [1, 1])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = [tuple(r) for r in search.top_products(df, df.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 11), (0, 2, 1, 11), (0, 3, 2, 3)]


def test_whole(spark):
    rows = [([1.0, 2.0],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<double>").select(search.whole(F.col("v")).alias("w"))
    assert [r.w for r in df.collect()] == [True, False, False, False, None, True]
