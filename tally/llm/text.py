"""Word splitting shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Other Unicode spaces belong to words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def split_words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    none = F.array().cast("array<string>")
    return F.when(trimmed == "", none).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def count_words(text: Column) -> Column:
    """How many words ``text`` has (0 for null), as a long."""
    return F.size(split_words(text)).cast("bigint")


def once(value: Column) -> Column:
    """``value`` as a one-row generator: selecting it stores the value in a
    column, so that expressions above read it instead of computing it again."""
    return F.explode(F.array(value))


def _running(values: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    begin = F.struct(start.alias("at"), F.array().cast("array<bigint>").alias("all"))
    return F.aggregate(
        values, begin,
        lambda seen, value: F.struct(combine(seen["at"], value).alias("at"), F.array_append(seen["all"], seen["at"]).alias("all")),
        lambda seen: seen["all"],
    )


def running(values: Column, combine: Callable[[Column, Column], Column], run: int = 64) -> Column:
    """For each element of an array of longs, what ``combine`` makes of 0 and all
    elements before it, such as their sum.

    Appending copies an array, so elements are combined in runs: their number,
    and not its square, decides the cost of arrays up to some millions."""
    zero = F.lit(0).cast("bigint")
    runs = F.transform(F.array(values), lambda v: F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size(v) - 1) / run).cast("int"))), lambda k: F.slice(v, k * run + 1, run)
    ))
    return F.flatten(F.flatten(F.transform(runs, lambda r: F.zip_with(
        r, _running(F.transform(r, lambda own: F.aggregate(own, zero, combine)), zero, combine), lambda own, at: _running(own, at, combine)
    ))))


def portions(texts: list[str], chars: int) -> Iterator[list[str]]:
    """Consecutive texts of about ``chars`` characters together, or one longer text."""
    own, size = [], 0
    for text in texts:
        if own and size + len(text) > chars:
            yield own
            own, size = [], 0
        own.append(text)
        size += len(text)
    if own:
        yield own


def translate_words(words: list[list[str]], known: dict[str, bytes], learn: Callable[[set[str]], None]) -> list[bytes]:
    """For each list the joined values of its words. Words that are not in
    ``known`` go to ``learn``, which puts them there."""
    every = [w for own in words for w in own]
    values = list(map(known.get, every))
    holes = [i for i, value in enumerate(values) if value is None]
    learn({every[i] for i in holes})
    for i in holes:
        values[i] = known[every[i]]
    joined, at = [], 0
    for own in words:
        joined.append(b"".join(values[at : at + len(own)]))
        at += len(own)
    return joined
