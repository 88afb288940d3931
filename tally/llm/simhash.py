"""Near-duplicate texts by SimHash: fingerprints of 64 bits, and the groups that
links of at most a few differing bits join them into.

Two fingerprints within ``distance`` bits differ in at most ``distance`` of the
segments that all are cut into, so they agree on some choice of the others. Each
distinct fingerprint is dealt out once per choice, by its bits there. Larger tables
are cut into more segments: more choices, but longer keys that fewer share. Where
a key's fingerprints meet, they are sorted by key and Gray rank and indexed as a tree: a node stands for a run
of neighbours and keeps the bits that all of them share. The tree is joined
with itself from the top, and a pair of nodes is dropped, with all pairs below
it, once the shared bits alone differ in too many places.

Copies share a fingerprint and are indexed once. A key that very many
fingerprints share is cut into chunks that meet pairwise, so no task gets all of
it, and a task reports one link per fingerprint rather than all pairs.

A null text or one without words has fingerprint 0 and is linked like any
other. Repeated rows are grouped like copies; an empty table gives an empty
result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.graph import component_labels
from tally.workspace import materialize

#: Fingerprints under one node, and nodes under one node above.
FAN = 16
#: Pairs compared at once; bounds a task's memory.
AT_ONCE = 1 << 20


def fingerprint(text: str | None, width: int = 4) -> int:
    """A bit is set if it is set in over half the hashes of the text's
    ``width``-word shingles (repeats count; A-Z in lower case). A shorter text
    is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    digest = xxhash.xxh64_digest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.frombuffer(b"".join([digest(line[a:b], 42) for a, b in spans]), np.uint8).reshape(n, 8)
    ones = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(text: Column, width: int = 4) -> Column:
    """:func:`fingerprint` as a long of the same 64 bits."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return of(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of ``a[k]`` and ``b[k]`` for all k; roots point to themselves."""
    while True:
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)


def link(codes: np.ndarray, segment: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint a representative, the same for all that links within
    ``distance`` bits and an equal ``segment`` join."""
    order = np.lexsort((gray_rank(codes), segment))
    codes, segment = codes[order], segment[order]
    full = np.uint64(2**64 - 1)
    # Per level, from the leaves up: bits, which of them all below share, first and last segment.
    levels = [(codes, np.full(len(codes), full), segment, segment)]
    while len(levels[-1][0]) > FAN:
        bits, mask, first, last = levels[-1]
        at = np.arange(0, len(bits), FAN)
        some, every = np.bitwise_or.reduceat(bits, at), np.bitwise_and.reduceat(bits, at)
        levels.append((every, np.bitwise_and.reduceat(mask, at) & ~(some ^ every), first[at], np.maximum.reduceat(last, at)))
    parent = np.arange(len(codes))
    top = len(levels) - 1
    a, b = np.triu_indices(len(levels[top][0]))
    todo = [(top, a, b)]
    while todo:
        level, a, b = todo.pop()
        bits, mask, first, last = levels[level]
        near = np.bitwise_count((bits[a] ^ bits[b]) & mask[a] & mask[b]) <= distance
        near &= (first[a] <= last[b]) & (first[b] <= last[a])
        a, b = a[near], b[near]
        if level == 0:
            _merge(parent, a, b)
            continue
        below = len(levels[level - 1][0])
        for k in range(0, len(a), AT_ONCE // FAN**2):
            step = slice(k, k + AT_ONCE // FAN**2)
            x = np.repeat(a[step, None] * FAN + np.arange(FAN), FAN, axis=1).ravel()
            y = np.tile(b[step, None] * FAN + np.arange(FAN), (1, FAN)).ravel()
            real = (x <= y) & (y < below)
            todo.append((level - 1, x[real], y[real]))
    out = np.empty_like(codes)
    out[order] = codes[parent]
    return out


def key_masks(number: int, distance: int, share: int) -> list[int]:
    """Masks of bits, on one of which any two fingerprints within ``distance``
    bits agree. They are as long as ``number`` evenly spread fingerprints need so
    that about ``share`` of them, or fewer, agree on one mask's bits."""
    parts = distance + 1
    while parts < 2 * distance and number >> 64 * (parts - distance) // parts > share:
        parts += 1
    edge = [64 * k // parts for k in range(parts + 1)]
    segments = [(1 << b) - (1 << a) for a, b in zip(edge, edge[1:])]
    return [sum(chosen) for chosen in combinations(segments, parts - distance)]


def similar_groups(codes: DataFrame, distance: int = 4, bucket: int = 4096, most: int = 8192, share: int = 4096) -> DataFrame:
    """``code, label`` for every distinct ``code`` that has a link; those that
    links connect share a label.

    Keys are as long as :func:`key_masks` makes them for ``share``, and are dealt
    into tasks of about ``bucket`` fingerprints each; a key with more than
    ``most`` is cut into chunks of that size."""
    number = codes.count()
    masks = key_masks(number, distance, share)
    # Keys are hashed. Fingerprints that meet by a clash are compared like others.
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("code").bitwiseAND(F.lit(m - 2**64 if m >> 63 else m))) for k, m in enumerate(masks)))
    dealt = codes.select("code", F.explode(keys).alias("segment"))
    # At most one row per ``most`` rows dealt.
    crowded = materialize(dealt.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most), "simhash")
    buckets = max(1, -(-number * len(masks) // bucket))
    chunks = F.coalesce(F.ceil(F.col("n") / most), F.lit(1))
    chunk = F.pmod(F.xxhash64("code"), chunks)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), chunks - 1))
    tiles = dealt.join(crowded, "segment", "left").select("code", "segment", chunk.alias("own"), chunks.alias("chunks"), other.alias("other"))
    name = F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("segment"), F.lit(buckets))).otherwise(
        F.xxhash64("segment", F.least("own", "other"), F.greatest("own", "other"))
    )

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["code"].to_numpy().view(np.uint64)
        label = link(own, rows["segment"].to_numpy(), distance)
        some = label != own
        return pd.DataFrame({"code": own[some].view(np.int64), "label": label[some].view(np.int64)})

    links = tiles.select(name.alias("tile"), "code", "segment").groupBy("tile").applyInPandas(linked, "code long, label long")
    return component_labels(links, "code", "label").select(F.col("node").alias("code"), F.col("component").alias("label"))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, distance: int = 4
) -> DataFrame:
    """``key``, ``code`` (the fingerprint) and ``component_id``, the smallest key
    that links of at most ``distance`` differing bits reach."""
    codes = materialize(docs.select(F.col(key).alias("key"), fingerprints(F.col(text), width).alias("code")), "simhash")
    least = materialize(codes.groupBy("code").agg(F.min("key").alias("least")), "simhash")
    groups = similar_groups(least, distance)
    labelled = materialize(least.join(groups, "code", "left").select("code", "least", F.coalesce("label", "code").alias("label")), "simhash")
    first = materialize(labelled.groupBy("label").agg(F.min("least").alias("component_id")), "simhash")
    named = materialize(labelled.join(first, "label").select("code", "component_id"), "simhash")
    return codes.join(named, "code").select(F.col("key").alias(key), "code", "component_id")
