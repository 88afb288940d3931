"""The rule ledger against a plain Python evaluation of the same measurements."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.llm import quality

NAMES = ["n_words", "word_chars", "n_symbols", "n_exclaims", "n_lines", "n_dup_lines", "n_repeat_words"]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(re.findall("!+", text)),
        len(lines), len(lines) - len(set(lines)), len(covered),
    )


def measured(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality.measure(docs).select("doc.doc_id", *NAMES).collect()
    return [tuple(r)[1:] for r in sorted(rows)]


def test_odd_texts(spark):
    texts = [
        None, "", " \n\t ", "a", "a b", "a b c", "a a a a", "a b c a b c", "x\n\nx\n x\nx", "é b \U0001f600 !!! |#",
        "a b c d a b c", " lead and trail ", "one two " * 3000, "\x0b\x0c\r", "a\x85b c",
    ]
    assert measured(spark, texts) == [expected(t) for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text("ab \n!#", max_size=60), min_size=1, max_size=40))
def test_random_texts(spark, texts):
    assert measured(spark, texts) == [expected(t) for t in texts]


def test_policies_and_ablations(spark):
    good = " ".join(f"w{i}" for i in range(60))
    texts = [good, good, "short", "a b c " * 40, good.replace(" ", " # "), "b #", None]
    # The table's own columns have the names of measurements.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    ledger = quality.rule_ledger(docs)
    policy = quality.POLICIES["v1"]
    kept = {r.doc_id for r in ledger.where(quality.passes(policy)).select("doc.*").collect()}
    assert kept == {0, 1}
    base = {r.doc_id for r in ledger.where(quality.passes(quality.POLICIES["base"])).select("doc.*").collect()}
    assert base == {0, 1, 4}
    bits = [r.failed_rules for r in ledger.collect()]
    for row in quality.ablations(ledger, policy).collect():
        bit = quality.policy_mask([row.rule])
        assert row.n_failed == sum(1 for b in bits if b & bit)
        assert row.n_only == sum(1 for b in bits if b and not b & ~bit)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    ledger = quality.rule_ledger(docs)
    assert ledger.count() == 0
    assert quality.ablations(ledger, ["few_words"]).count() == 0
