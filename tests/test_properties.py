"""Properties: the text rules match a pure-Python model on random strings,
results do not depend on partitioning, and plans stay in the JVM."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions.text import body_tokens, file_tokens, split_lines
from tally.plans import text_jobs as tj

ALPHABET = ["a", "B", " ", "\t", "\n", "\r", " ", ",", "é"]


def model_lines(text):
    if not text:
        return []
    unified = text.replace("\r\n", "\n").replace("\r", "\n")
    return unified.removesuffix("\n").split("\n")


def model_split(line):
    parts = line.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


texts = st.lists(st.sampled_from(ALPHABET), max_size=12).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=30))
def test_lines_and_tokens_match_model(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    rows = df.select("i", split_lines("t").alias("l"), file_tokens("t").alias("k"),
                     body_tokens(F.encode("t", "UTF-8")).alias("b")).collect()
    for r in rows:
        t = batch[r.i]
        assert r.l == model_lines(t)
        assert r.k == [tok for line in model_lines(t) for tok in model_split(line)]
        flat = t.replace("\r\n", " ").replace("\r", " ").replace("\n", " ")
        assert r.b == model_split(flat)


def test_word_counts_do_not_depend_on_partitioning(spark, sf_dir):
    base = Counter({r.word: r.n for r in tj.word_counts(spark, sf_dir).collect()})
    files = spark.read.parquet(f"{sf_dir}/text_files.parquet")
    for parts in (1, 3, 17):
        tokens = files.repartition(parts).select(F.explode(file_tokens("content")).alias("w"))
        got = Counter({r.w: r["count"] for r in tokens.groupBy("w").count().collect()})
        assert got == base


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_one_shuffle_on_words(spark, sf_dir):
    plan = _plan(tj.word_count_report(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("hashpartitioning") == 1
    for job in (tj.document_frequency, tj.top_tokens, tj.approx_top_tokens):
        assert "EvalPython" not in _plan(job(spark, sf_dir))
