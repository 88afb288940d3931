"""Spellings and phrases of the text files, and outliers among the readings."""

import os
import re
from collections import Counter, defaultdict
from unicodedata import normalize

import pandas as pd
import pytest

from tally.plans import reading_jobs, text_jobs
from tests.conftest import as_bag, assert_same_bag, duck_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_word_spellings(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    counts = Counter(
        t for c in pd.read_parquet(f"{d}/text_files.parquet").content.dropna() for line in re.split("\r\n|\r|\n", c) for t in line.split(" ") if t
    )
    groups = defaultdict(list)
    for word, n in counts.items():
        groups[normalize("NFD", normalize("NFD", word).casefold())].append((-n, word.encode(), word))
    want = [(min(own)[2], -sum(n for n, _, _ in own), [w for _, _, w in sorted(own)]) for own in groups.values()]
    got = text_jobs.word_spellings(spark, d).collect()
    assert as_bag(got) == as_bag(want) and any(len(r.spellings) > 2 for r in got)


def test_spellings_of_one_word(spark):
    from tally.operators.text import group_spellings

    words = {"STRASSE": 2, "Straße": 2, "é": 1, "É": 3, "e": 9, "a\u200bb": 1, "ab": 1}
    got = group_spellings(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {(r.word, r.n, *r.spellings) for r in got} == {
        ("STRASSE", 4, "STRASSE", "Straße"), ("É", 4, "É", "é"), ("e", 9, "e"), ("a\u200bb", 1, "a\u200bb"), ("ab", 1, "ab")
    }


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_text_phrases(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same_bag(text_jobs.text_phrases(spark, d).collect(), duck_rows(d, text_jobs.TEXT_PHRASES_SQL))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_key_outliers(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same_bag(reading_jobs.key_outliers(spark, d).collect(), duck_rows(d, reading_jobs.KEY_OUTLIERS_SQL))


def test_outliers_near_the_limits(spark, scratch):
    low, high = -(2**31), 2**31 - 1
    values = {"a": [low, high], "b": [low] * 3 + [high], "c": [7], "d": [1, 2, 3, 4, 100], None: [high, high - 1, high - 2, low, None]}
    rows = [(k, v) for k, own in values.items() for v in own]
    spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "pair_id long, key string, value int").write.parquet(scratch + "/key_values.parquet")
    got = {tuple(r)[1:] for r in reading_jobs.key_outliers(spark, scratch).collect()}
    assert got == {("b", high, float(low), 0.0), ("d", 100, 3.0, 1.0), (None, low, high - 1.5, 1.0)}
