"""The pipeline on a small table with every odd row, and on real documents.
Secrets here are made up for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, doc string"


def test_stages_on_odd_rows(spark, tiny_dir):
    draw = random.Random(13)
    text = lambda: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(120))
    good = [text() for _ in range(12)]
    secret = text() + " password=abcdefgh12345 end"
    rows = [(i, t) for i, t in enumerate(good)] + [(50, good[0]), (51, good[1] + " x"), (52, secret), (53, None), (54, ""), (3, good[3])]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], 1, "d") for i, t in rows], SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality rules"](spark, docs, tiny_dir)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) - 2
    single = stages["near-duplicates"](spark, kept, tiny_dir)
    assert sorted(r.doc_id for r in single.collect()) in ([*range(12), 52], [*range(12), 51, 52])
    safe = stages["secrets"](spark, single, tiny_dir)
    assert safe.where(F.contains("text", F.lit("abcdefgh12345"))).count() == 0
    assert safe.where("doc_id < 12").join(docs.select("doc_id", F.col("text").alias("t")), "doc_id").where("text = t").count() >= 12
    mixed = stages["source mix"](spark, safe, tiny_dir)
    assert mixed.columns == docs.columns
    coded = stages["sentence pieces"](spark, mixed, tiny_dir)
    assert coded.where("not exact").count() == 0
    for stage in stages.values():
        assert stage(spark, docs.limit(0), tiny_dir).count() == 0


def test_near_duplicates_are_dropped_by_row(spark, tiny_dir):
    draw = random.Random(5)
    a, b, c, d, e = (" ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(120)) for _ in range(5))
    rows = [
        (1, a), (2, a), (2, b),  # id 2 has a copy and a text of its own
        (3, c), (3, d), (3, d),  # two texts under one id, one of them twice
        (None, e), (None, e), (None, e.upper()), (None, a), (None, None), (None, ""),
    ]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, "d") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tiny_dir)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept.collect())
    assert got == sorted([(1, a), (2, b), (3, c), (3, d), (0, e), (0, "")])


def test_run(spark, tiny_dir):
    out = corpus_pipeline.run(spark, tiny_dir)
    assert out.count() > 0 and out.where("not exact or n_pieces = 0").count() == 0
