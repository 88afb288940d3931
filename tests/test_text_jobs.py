"""Text jobs against DuckDB reference SQL and hand-made edge cases."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tally.functions.text import file_tokens, split_lines, split_tokens
from tally.plans import text_jobs as tj
from tests.conftest import assert_same_bag, duck_rows


TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("Go go go.", ["Go", "go", "go."]),
    ("a  b", ["a ", "b"]),
    ("a \t", ["a", "\t"]),
]


def java_split(s: str) -> list[str]:
    """Brute-force model of the JVM's String.split(" ")."""
    parts = s.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and s != "":
        return []
    return parts


def test_split_tokens_edge_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in TOKEN_CASES], "s string")
    got = {r.s: r.t for r in df.select("s", split_tokens("s").alias("t")).collect()}
    for s, want in TOKEN_CASES:
        assert got[s] == want, s
        assert java_split(s) == want, s


def test_split_tokens_matches_model_exhaustively(spark):
    alphabet = ["a", " ", "\t"]
    strings = [""]
    frontier = [""]
    for _ in range(5):
        frontier = [p + c for p in frontier for c in alphabet]
        strings += frontier
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    for r in df.select("s", split_tokens("s").alias("t")).collect():
        assert r.t == java_split(r.s), repr(r.s)


LINE_CASES = [
    (None, []),
    ("", []),
    ("a\n", ["a"]),
    ("a\n\n", ["a", ""]),
    ("\n", [""]),
    ("a\r\nb\rc\nd", ["a", "b", "c", "d"]),
    ("a\r\n\r\nb", ["a", "", "b"]),
    ("x\r", ["x"]),
    ("  \n", ["  "]),
]


def test_split_lines_edge_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(LINE_CASES)], "i int, s string")
    got = {r.i: r.l for r in df.select("i", split_lines("s").alias("l")).collect()}
    for i, (_, want) in enumerate(LINE_CASES):
        assert got[i] == want, LINE_CASES[i]


def test_file_tokens_flatten_lines(spark):
    df = spark.createDataFrame([("a b  \n  \n\nx",)], "s string")
    assert df.select(file_tokens("s")).first()[0] == ["a", "b", "", "x"]


@pytest.mark.parametrize(
    "job, sql",
    [
        (tj.word_count_report, tj.WORD_COUNT_REPORT_SQL),
        (tj.text_line_scan, tj.TEXT_LINE_SCAN_SQL),
        (tj.line_tokens, tj.LINE_TOKENS_SQL),
        (tj.file_term_counts, tj.FILE_TERM_COUNTS_SQL),
        (tj.document_frequency, tj.DOCUMENT_FREQUENCY_SQL),
        (tj.top_tokens, tj.TOP_TOKENS_SQL),
        (tj.vocabulary_size, tj.VOCABULARY_SIZE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_text_jobs_match_reference_sql(spark, which, job, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same_bag(job(spark, d).collect(), duck_rows(d, sql))


def test_approx_vocabulary_size_close(spark, sf_dir):
    row = tj.approx_vocabulary_size(spark, sf_dir).first()
    exact = tj.vocabulary_size(spark, sf_dir).first()
    assert row.tokens == exact.tokens
    assert abs(row.distinct_est - exact.distinct_tokens) <= 0.05 * exact.distinct_tokens


def test_approx_top_tokens_bounds(spark, sf_dir):
    counts = {r.word: r.n for r in tj.word_counts(spark, sf_dir).collect()}
    total = sum(counts.values())
    got = {r.word: r.est_n for r in tj.approx_top_tokens(spark, sf_dir).collect()}
    for w, n in counts.items():
        if n >= tj.HEAVY_PHI * total:
            assert w in got, w
        if n < (tj.HEAVY_PHI - tj.HEAVY_EPS) * total:
            assert w not in got, w
    for w, est in got.items():
        assert counts[w] <= est <= counts[w] + tj.HEAVY_EPS * total


def test_word_count_skew_and_odd_rows(spark, scratch):
    # Made-up files: one word dominates, plus null, empty and CR-only content.
    rows = [(1, "hot " * 500 + "cold"), (2, None), (3, ""), (4, "x\r\ry\r\n"), (5, "hot\n")]
    path = f"{scratch}/text_files.parquet"
    spark.createDataFrame(rows, "file_id long, content string").write.parquet(path)
    got = {r.word: r.n for r in tj.word_count_report(spark, scratch).collect()}
    want = Counter()
    for _, c in rows:
        if c:
            for line in c.replace("\r\n", "\n").replace("\r", "\n").removesuffix("\n").split("\n"):
                want.update(java_split(line))
    assert got == dict(want)


def test_file_keywords(spark, sf_dir):
    assert_same_bag(tj.file_keywords(spark, sf_dir).collect(), duck_rows(sf_dir, tj.FILE_KEYWORDS_SQL))


def test_word_count_of_plain_files(spark, scratch):
    # A byte-order mark counts as text except at the start of a file.
    for name, text in [("a.txt", "\ufeffx y\rx  \r\n"), ("b.txt", "\n\ufeffx"), ("c.txt", "")]:
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(text.encode())
    got = {r.word: (r.n, r.report) for r in tj.text_path_word_count(spark, f"{scratch}/*.txt").collect()}
    assert got == {"x": (2, "x:2"), "y": (1, "y:1"), "": (1, ":1"), "\ufeffx": (1, "\ufeffx:1")}
    empty = f"{scratch}/empty"
    os.makedirs(empty)
    for path in (empty, f"{scratch}/absent", f"{scratch}/*.csv"):
        with pytest.raises(Exception):
            tj.text_path_word_count(spark, path)
