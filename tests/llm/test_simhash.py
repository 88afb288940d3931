"""Fingerprints and groups against direct definitions."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tally.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes, distance=4):
    """The smallest index that each code reaches."""
    reach = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= distance and reach[j] < reach[i]:
                    reach[i], changed = reach[j], True
    return reach


def test_fingerprints(spark):
    texts = [None, "", " \t", "One", "a B c", "a b c d", "É a\x85b c\x0bd e F " * 9, "x y z w " * 5000, "Kſ a b c d e"]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.xxhash64("t").alias("h"), simhash.fingerprints(F.col("t")).alias("f"))
    assert [r.f % 2**64 for r in df.collect()] == [plain_fingerprint(t) for t in texts]


def drawn_codes(draw, n):
    codes = [draw.getrandbits(64) for _ in range(n // 3)] + [0, 2**64 - 1]
    while len(codes) < n:
        code = draw.choice(codes)
        for _ in range(draw.randint(0, 6)):
            code ^= 1 << draw.randrange(64)
        codes.append(code)
    return codes


def test_index_loses_no_link(spark):
    draw = random.Random(5)
    codes = sorted(set(drawn_codes(draw, 500)))
    # With one segment for all, the tree alone must find every link.
    label = simhash.link(np.array(codes, np.uint64), np.zeros(len(codes), np.int64), 4)
    ours, plain = {}, {}
    for i, (a, b) in enumerate(zip(label.tolist(), groups(codes))):
        ours.setdefault(a, set()).add(i)
        plain.setdefault(b, set()).add(i)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, plain.values()))
    # Small limits make the operator cut crowded keys into chunks, or use longer keys.
    df = spark.createDataFrame([(c - 2**64 if c >= 2**63 else c,) for c in codes], "code long")
    for most, share in ((8, 4096), (8192, 4096), (8192, 0)):
        got = {r.code % 2**64: r.label for r in simhash.similar_groups(df, bucket=64, most=most, share=share).collect()}
        found = {}
        for i, c in enumerate(codes):
            found.setdefault(got.get(c, ("alone", i)), set()).add(i)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, plain.values()))


def test_keys_grow_with_the_table():
    draw = random.Random(7)
    for number, bits in ((1000, 12), (10**8, 21), (10**11, 27)):
        masks = simhash.key_masks(number, 4, 4096)
        assert min(m.bit_count() for m in masks) in (bits - 1, bits)
        for _ in range(300):
            apart = sum(1 << b for b in draw.sample(range(64), 4))
            assert any(not apart & m for m in masks)
    assert simhash.key_masks(10**6, 0, 4096) == [2**64 - 1]


def test_near_duplicates(spark):
    draw = random.Random(6)
    base = [" ".join(draw.choices("abcdefghijklmnop", k=200)) for _ in range(6)]
    texts = [None, "", "one"] + base + base[:2] * 3 + [b + " tail" for b in base] + ["ONE"]
    docs = spark.createDataFrame([(i + 10, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, code string")
    reach = groups([plain_fingerprint(t) for t in texts])
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == {i + 10: r + 10 for i, r in enumerate(reach)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
