"""Toxicity by a weighted lexicon. Texts are folded first: capitals, letters of
other scripts that look Latin, and digits or signs that stand for letters. An
Aho-Corasick automaton then finds all entries of the lexicon in one pass, hits
inside an exception phrase are dropped, and the weights are added up and divided
by the length of the text.

The lexicon holds beginnings of words and is learned from labelled texts, so it
covers inflected forms and any language that the labels cover. The exceptions are
learned as well: pairs of words that hold an entry but mark clean texts. A null or empty
text scores 0, as does every text if no label marks a toxic one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.workspace import materialize

#: Signs and what they are read as. 1, l, i and ! can all stand for each other.
LOOKALIKES = (
    ("0οо", "o"), ("1!|lіı", "i"), ("3еε", "e"), ("4@аα", "a"), ("5$ѕ", "s"), ("7τт", "t"), ("сϲ", "c"), ("рρ", "p"),
    ("хχ", "x"), ("уγ", "y"), ("к", "k"), ("м", "m"), ("в", "b"), ("һ", "h"), ("ԁ", "d"), ("ո", "n"), ("ѵν", "v"), ("ԝ", "w"),
)
FOLD = str.maketrans(
    {a: b for signs, b in LOOKALIKES for a in signs} | {c: " " for c in "\t\n\x0b\x0c\r\"#%&'()*+,-./:;<=>?[\\]^_`{}~«»“”‘’„…–—"}
)


def fold(text: str) -> str:
    """The folded text, words parted by spaces, with a space before the first.
    A final sentence mark, too, may be read as a letter: entries are beginnings."""
    return " " + text.lower().translate(FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Beginnings of folded words with their weights. A text whose weights make
    up ``half`` of its length scores one half. Entries inside one of the
    ``exceptions`` do not count."""

    weights: dict[str, float]
    half: float = 1.0
    exceptions: Sequence[str] = ()

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(" " + entry, (len(entry) + 1, weight))
        for phrase in self.exceptions if self.weights else ():
            found.add_word(fold(phrase), (len(phrase) + 1, None))
        if self.weights:
            found.make_automaton()
        return found


def density(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """The weights found in ``text`` per word."""
    if not text or not len(automaton):
        return 0.0
    folded = fold(text)
    hits = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)]
    if not hits:
        return 0.0
    # From the last end to the first; of equal ends, exceptions first. What matters
    # is how far back the exceptions reach that end here or later.
    total, spared = 0.0, len(folded)
    for start, _, weight in sorted(hits, key=lambda h: (-h[1], h[2] is not None)):
        if weight is None:
            spared = min(spared, start)
        elif start < spared:
            total += weight
    return total / len(folded.split())


def phrases(text: str, automaton: ahocorasick.Automaton) -> set[tuple[str, str | None]]:
    """The entries found in ``text``, each alone and with the word before or after."""
    folded = fold(text) + " "
    found = set()
    for last, (size, _) in automaton.iter(folded):
        start, end = last - size + 1, folded.index(" ", last)
        entry, before, after = folded[start + 1 : last + 1], folded.rfind(" ", 0, start), folded.find(" ", end + 1)
        found.add((entry, None))
        if 0 <= before < start - 1:
            found.add((entry, folded[before + 1 : end]))
        if after > end + 1:
            found.add((entry, folded[start + 1 : after]))
    return found


def _exceptions(texts: DataFrame, weights: dict[str, float], n_clean: int, n_toxic: int, tried: int) -> list[str]:
    """Phrases that are seen in clean texts far more often than their entry is."""
    automaton = Lexicon(weights).automaton()
    if not weights or not n_clean or not n_toxic:
        return []

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter((*found, toxic) for text, toxic in zip(batch["text"], batch["toxic"]) for found in phrases(text, automaton))
            yield pd.DataFrame([(e, p, n * (1 - toxic), n * toxic) for (e, p, toxic), n in seen.items()], columns=["entry", "phrase", "clean", "toxic"])

    counts = texts.select("text", "toxic").mapInPandas(count, "entry string, phrase string, clean long, toxic long")
    # Stored, as both sides of the join below read it.
    counts = materialize(counts.groupBy("entry", "phrase").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxicity")
    alone = counts.where("phrase is null").select("entry", (F.col("clean") / (F.col("clean") + F.col("toxic"))).alias("usual"))
    clean, toxic, usual = F.col("clean"), F.col("toxic"), F.col("usual")
    share = clean / (clean + toxic)
    surprise = clean * F.log(share / usual) + F.when(toxic > 0, toxic * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    speaks_clean = (clean > 0) & (share > usual) & (clean / n_clean > toxic / n_toxic)
    found = counts.where("phrase is not null").join(alone, "entry").where(speaks_clean & (surprise > math.log(tried)))
    return sorted(r.phrase for r in found.select("phrase").distinct().collect())


def _sample(labelled: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of each label, by a hash of the key."""
    counts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    part = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    keep = F.lit(False)
    for label, n in counts.items():
        keep = keep | ((F.col("toxic") == label) & (part < min(1.0, most / n)))
    return labelled.where(keep)


def learn(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", most: int = 20_000, tried: int = 100_000
) -> Lexicon:
    """Learn a lexicon from ``labels`` (``key`` and ``toxic``, 0 or 1) of ``docs``.

    At most about ``most`` labelled texts of each kind are read, which bounds the
    lexicon too. Each entry or exception would be a surprise by chance even among
    ``tried`` candidates."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull())
    chosen = _sample(known.select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic")), most)
    texts = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "key")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(fold(text).split())
                seen[toxic].update({w[:n] for w in words for n in range(3, min(len(w), 10) + 1)})
            every = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"entry": every, "clean": [seen[0][e] for e in every], "toxic": [seen[1][e] for e in every]})

    counts = texts.select("text", "toxic").mapInPandas(count, "entry string, clean long, toxic long")
    totals = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_clean, n_toxic = totals.get(0, 0), totals.get(1, 0)
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (n_clean + 1.0))
    # How surprising the split between toxic and clean texts is (a likelihood ratio).
    found, part = F.col("toxic") + F.col("clean"), n_toxic / max(1, n_clean + n_toxic)
    surprise = F.col("toxic") * F.log(F.col("toxic") / found / (part or 1.0)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / found / ((1 - part) or 1.0))
    ).otherwise(0.0)
    best = (
        counts.groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("weight", odds).where((F.col("toxic") > 0) & (F.col("weight") > math.log(20)) & (surprise > math.log(tried)))
        .collect()
    )
    weights = _closed({r.entry: (r.toxic, r.weight) for r in best})
    exceptions = _exceptions(texts, weights, n_clean, n_toxic, tried)
    automaton = Lexicon(weights, exceptions=exceptions).automaton()

    @F.pandas_udf("double")
    def densities(batch: pd.Series) -> pd.Series:
        return pd.Series([density(t, automaton) for t in batch], dtype=float)

    # Two numbers for each text of the sample.
    pairs = texts.select("toxic", densities("text").alias("d")).collect()
    return Lexicon(weights, _half([r.d for r in pairs], [r.toxic for r in pairs]), exceptions)


def _closed(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Of entries that begin alike, the longest that stands for nearly all texts
    of the shorter ones; what only adds letters to a kept entry is dropped."""
    longer = {}
    for entry, (toxic, _) in found.items():
        longer[entry[:-1]] = max(longer.get(entry[:-1], 0), toxic)
    kept: dict[str, float] = {}
    for entry in sorted(found, key=lambda e: (len(e), e)):
        toxic, weight = found[entry]
        if longer.get(entry, 0) < 0.9 * toxic and not any(entry[:n] in kept for n in range(3, len(entry))):
            kept[entry] = weight
    return kept


def _half(densities: Sequence[float], toxic: Sequence[int]) -> float:
    """The density that best parts toxic from clean texts: between the lowest
    one that counts as toxic and the next below it."""
    d, y = np.array(densities, float), np.array(toxic, bool)
    if not y.any() or not (d > 0).any():
        return 1.0
    levels = np.unique(d[d > 0])
    hit = [(d[y] >= x).mean() - ((d[~y] >= x).mean() if (~y).any() else 0.0) for x in np.quantile(levels, np.linspace(0, 1, 200), method="lower")]
    chosen = float(np.quantile(levels, np.linspace(0, 1, 200), method="lower")[int(np.argmax(hit))])
    below = levels[levels < chosen]
    return math.sqrt(chosen * float(below[-1])) if len(below) else chosen / 4


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """A score from 0 to 1, one half at the lexicon's ``half``."""
    automaton = lexicon.automaton()

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = np.array([density(t, automaton) for t in texts], float)
        return pd.Series(found / (found + lexicon.half))

    return score(text)
