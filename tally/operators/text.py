"""Line, token and word-frequency operators over text columns.

Frequencies are plain ``groupBy().count()``: Spark aggregates partially on the
map side before the shuffle, so a word that is several percent of all tokens
costs one partial row per task, not one shuffled row per occurrence.
"""

from __future__ import annotations

import math
from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import file_tokens, split_lines, split_tokens
from tally.workspace import materialize


def explode_lines(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """One row per line: ``id_col``, ``line_no`` (1-based INT), ``line``."""
    return df.select(
        F.col(id_col), F.posexplode(split_lines(content_col)).alias("line_no", "line")
    ).select(id_col, (F.col("line_no") + 1).cast("int").alias("line_no"), "line")


def explode_tokens(df: DataFrame, text_col: str, keep: list[str] | None = None) -> DataFrame:
    """One row per space token of ``text_col``: ``keep`` columns, ``pos`` (1-based), ``token``."""
    keep = keep or []
    return df.select(
        *keep, F.posexplode(split_tokens(text_col)).alias("pos", "token")
    ).select(*keep, (F.col("pos") + 1).cast("int").alias("pos"), "token")


def content_tokens(df: DataFrame, content_col: str, keep: list[str] | None = None) -> DataFrame:
    """One row per token of a multi-line text, lines cut first: ``keep`` + ``token``."""
    keep = keep or []
    return df.select(*keep, F.explode(file_tokens(content_col)).alias("token"))


def count_by_value(df: DataFrame, value_col: str, out_col: str = "n") -> DataFrame:
    """Exact frequency of each distinct value (NULL is one value), left distributed."""
    return df.groupBy(value_col).agg(F.count(F.lit(1)).alias(out_col))


def word_report(counts: DataFrame, word_col: str = "word", n_col: str = "n") -> DataFrame:
    """Add the report line ``<word>:<n>``."""
    return counts.withColumn(
        "report", F.concat(F.col(word_col), F.lit(":"), F.col(n_col).cast("string"))
    )


def top_k(counts: DataFrame, k: int, value_col: str, n_col: str = "n") -> DataFrame:
    """The ``k`` most frequent values, ties broken by the value in byte order,
    with a gap-free ``rank`` 1..k.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own top
    ``k`` and only those rows meet in one place, so no full sort happens.
    """
    ordered = counts.orderBy(F.col(n_col).desc(), F.col(value_col).asc()).limit(k)
    w = Window.orderBy(F.col(n_col).desc(), F.col(value_col).asc())
    return ordered.select(
        F.row_number().over(w).cast("int").alias("rank"), value_col, n_col
    )


def heavy_hitters(
    tokens: DataFrame, token_col: str, phi: float, eps: float
) -> DataFrame:
    """Tokens with frequency at least ``phi * N`` and estimates within ``eps * N``.

    Uses Spark's frequent-items sketch (``approx_top_k``), which merges
    per-task summaries; its size is set by ``eps`` alone, so memory does not
    grow with the number of distinct tokens. Each reported estimate is an
    upper bound: ``n <= est_n <= n + eps * N``. Every token with ``n >= phi*N``
    is returned and none with ``n < (phi - eps) * N``.
    """
    tracked, k = sketch_sizes(phi, eps)
    summary = tokens.agg(
        F.count(F.lit(1)).alias("N"),
        F.expr(f"approx_top_k({token_col}, {k}, {tracked})").alias("items"),
    )
    return (
        summary.select("N", F.explode("items").alias("item"))
        .where(F.col("item.count") >= F.lit(phi) * F.col("N"))
        .select(F.col("item.item").alias("word"), F.col("item.count").alias("est_n"))
    )


def sketch_sizes(phi: float, eps: float) -> tuple[int, int]:
    """(items tracked, items returned) for a frequent-items sketch.

    The sketch's error is at most 3.5 * N / tracked, so ``tracked`` is the
    power of two at or above 3.5 / eps. At most 1 / (phi - eps) items can have
    an estimate above phi * N, which bounds ``k``.
    """
    tracked = 1 << math.ceil(math.log2(3.5 / eps))
    k = math.ceil(1.0 / (phi - eps)) + 1
    return tracked, min(k, tracked)


def caseless(text: Column) -> Column:
    """A form that is equal for texts that match under Unicode's canonical caseless
    matching: full case folding, composed and decomposed characters alike. Spark's
    collations would also ignore zero-width characters."""

    @F.pandas_udf("string")
    def fold(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: normalize("NFD", normalize("NFD", t).casefold()), na_action="ignore")

    return fold(text)


def group_spellings(counts: DataFrame) -> DataFrame:
    """``word, n, spellings`` from counts (``word, n``) of distinct spellings: the
    most frequent one, the occurrences of all, and all of them, most frequent
    first, ties in byte order. Only distinct spellings are folded and shuffled."""
    own = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("rare"), "word")))
    groups = counts.groupBy(caseless(F.col("word")).alias("form")).agg(F.sum("n").alias("n"), own.alias("own"))
    return groups.select(F.col("own")[0]["word"].alias("word"), "n", F.transform("own", lambda s: s["word"]).alias("spellings"))


def line_pairs(df: DataFrame, content_col: str) -> DataFrame:
    """``first_word, second_word``: each non-empty token and the next one of its line."""
    lines = df.select(F.explode(split_lines(content_col)).alias("line"))
    words = lines.select(F.filter(split_tokens("line"), lambda t: t != "").alias("w")).where(F.size("w") > 1)
    rest = F.size("w") - 1
    return words.select(F.inline(F.arrays_zip(
        F.slice("w", F.lit(1), rest).alias("first_word"), F.slice("w", F.lit(2), rest).alias("second_word")
    )))


def standout_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` distinct pairs that occur most above chance: ``rank, first_word,
    second_word, n, first_n, second_n, score`` with ``score = n ln(n N / (first_n
    second_n))``, the log-likelihood gained by taking the pair as one phrase.

    Every pair is counted before any join. The counts are stored, so that both
    sides of the joins lie on a shuffle, where a word with very many partners is
    split over tasks."""
    counts = materialize(pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")), "phrases")
    total = counts.agg(F.sum("n")).first()[0] or 0
    firsts, seconds = (
        materialize(counts.groupBy(f"{side}_word").agg(F.sum("n").alias(f"{side}_n")), "phrases") for side in ("first", "second")
    )
    ratio = F.col("n") * F.lit(float(total)) / (F.col("first_n").cast("double") * F.col("second_n"))
    scored = counts.join(firsts, "first_word").join(seconds, "second_word").withColumn("score", F.round(F.col("n") * F.ln(ratio), 6))
    order = [F.desc("score"), F.asc("first_word"), F.asc("second_word")]
    best = scored.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return best.select(rank.alias("rank"), "first_word", "second_word", "n", "first_n", "second_n", "score")
