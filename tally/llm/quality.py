"""Quality rules as a ledger: each rule is evaluated once per document, its
outcome is kept as one bit beside the measurements, and policies are masks over
those bits. The ledger is stored without the texts: a new policy version, or the
question what a policy would keep without one of its rules, reads only that.

Null and blank texts measure zero everywhere (and so fail ``few_words``).
Repeated rows are judged alike, row by row; an empty table gives an empty
ledger. The input's own columns ride along inside one struct, so they cannot
clash with the ledger's.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.text import BLANKS, once, split_words

#: Rule name and the SQL condition, over the measurements, under which a
#: document fails it. A rule's place is its bit, so new rules go to the end.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("shouting", "2 * n_exclaims > n_words"),
    ("repeated_lines", "10 * n_dup_lines > 8 * n_lines"),
)

#: Policy versions: the rules that reject a document.
POLICIES: Mapping[str, Sequence[str]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "shouting", "repeated_lines"),
}


def _repeated_window_words(words: Column, windows: Column) -> Column:
    """Words that lie in a window found at least twice. Sorting the windows
    brings equal ones together, so the cost stays near-linear in long texts."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # The one-element array binds the sorted windows to a variable.
    covered = F.transform(
        F.array(placed),
        lambda s: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(s, lambda w, k: (w.h == F.get(s, k - 1).h) | F.coalesce(w.h == F.get(s, k + 1).h, F.lit(False))),
            lambda w: F.array(w.i, w.i + 1, w.i + 2),
        )))),
    )
    some = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(some, F.get(covered, F.lit(0))).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` (the input row) and its measurements, all longs: n_words,
    word_chars, n_symbols, n_exclaims, n_lines (lines that have a word),
    n_dup_lines (such lines equal to an earlier one) and n_repeat_words (words
    in 3-word windows that the text holds more than once)."""
    body = F.coalesce(F.col("doc")[text], F.lit(""))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    rows = rows.select("doc", once(split_words(body)).alias("words"))
    words = F.col("words")
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    rows = rows.select("doc", "words", once(F.struct(windows.alias("windows"), lines.alias("lines"))).alias("parts"))
    windows, lines = F.col("parts.windows"), F.col("parts.lines")
    measures = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")),
        "n_exclaims": F.regexp_count(body, F.lit("!+")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_window_words(words, windows),
    }
    return rows.select("doc", *(v.cast("bigint").alias(k) for k, v in measures.items()))


def rule_ledger(docs: DataFrame, text: str = "text", rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """:func:`measure` with ``failed_rules``, whose bit k is set if rule k fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(0) for k, (_, condition) in enumerate(rules)]
    measured = measure(docs, text)
    return measured.withColumn("failed_rules", sum(bits, F.lit(0)).cast("bigint"))


def store_ledger(docs: DataFrame, path: str, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Evaluate the rules over ``docs``, append the outcome to the ledger at
    ``path`` and return the ledger: ``key`` (a struct of the columns ``keys``),
    the measurements and ``failed_rules``."""
    ledger = rule_ledger(docs, text)
    key = F.struct(*(F.col("doc")[k].alias(k) for k in keys)).alias("key")
    ledger.select(key, *ledger.columns[1:]).write.mode("append").parquet(path)
    return docs.sparkSession.read.parquet(path)


def policy_mask(names: Sequence[str], rules: Sequence[tuple[str, str]] = RULES) -> int:
    """The bits of the named rules."""
    places = {name: k for k, (name, _) in enumerate(rules)}
    return sum(1 << places[name] for name in set(names))


def passes(policy: Sequence[str], rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablations(ledger: DataFrame, policy: Sequence[str], rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """One row per rule of the policy: ``rule``, ``n_failed`` (documents that
    fail it) and ``n_only`` (documents that the policy would keep without it).

    Documents are first counted per pattern of failed rules, so what follows
    handles one row per pattern however many documents there are."""
    mask = policy_mask(policy, rules)
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(
        F.count(F.lit(1)).alias("n")
    )
    each = F.explode(F.array(*(
        F.struct(F.lit(name).alias("rule"), F.lit(policy_mask([name], rules)).cast("bigint").alias("bit"))
        for name in policy
    )))
    hits = patterns.select("bits", "n", each.alias("r"))
    return hits.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
    )
