"""The manifest against the same trees built in plain Python, row by row."""

import random
from hashlib import sha256

import pytest

from tally.llm import jobs, manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def up(nodes):
    """The levels above a list of digests, itself included."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][k : k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, place):
    """Left and right of the node on the way up, level by level."""
    for level in levels[:-1]:
        start = place // 8 * 8
        yield level[start:place], level[place + 1 : start + 8]
        place //= 8


def expected(rows):
    """``key, leaf, subroot, root, proof, folded root`` of ``(tree, key, leaf, seen)``."""
    trees = {}
    for row in rows:
        trees.setdefault(b"" if row[0] is None else b"=" + row[0].encode(), []).append(row)
    for own in trees.values():
        own.sort(key=lambda r: (r[1] is not None, r[1], r[2]))
    names = sorted(trees)
    levels = {n: up([r[2] for r in trees[n]]) for n in names}
    top = up([levels[n][-1][0] for n in names])
    for place, name in enumerate(names):
        for k, (_, key, leaf, seen) in enumerate(trees[name]):
            path = [*siblings(levels[name], k), *siblings(top, place)]
            for left, right in path:
                seen = h(*left, seen, *right)
            yield key, leaf, levels[name][-1][0], top[-1][0], h(*(d for side in path for part in side for d in part)), seen


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK", 64)


def test_equals_plain_trees(spark, small_blocks):
    draw = random.Random(3)
    rows = [(draw.choice(["de", "de", "de", "fr", None, "", "zh", *map(str, range(9))]), draw.randint(0, 10**6), h(str(i)), h(str(i - i % 2))) for i in range(3000)]
    rows += [("one", 5, h("x"), h("x")), ("de", None, h("y"), h("y")), ("fr", 7, h("z"), h("z")), ("fr", 7, h("z"), h("z"))]
    got = manifest.prove(spark.createDataFrame(rows, "tree string, key long, leaf string, seen string").repartition(5)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected(rows)))


def test_one_leaf_and_none(spark):
    rows = [(None, 1, h("a"), h("a"))]
    df = spark.createDataFrame(rows, "tree string, key long, leaf string, seen string")
    assert tuple(manifest.prove(df).first()) == (1, h("a"), h("a"), h("a"), h(), h("a"))
    assert manifest.prove(df.limit(0)).count() == 0


def test_missing_nodes_are_the_fewest():
    assert manifest.missing([3], 1) == []
    assert manifest.missing(range(20), 20) == []
    assert sorted(manifest.missing([0, 1], 20)) == [*((0, i) for i in range(2, 8)), (1, 1), (1, 2)]
    leaves = [h(str(i)) for i in range(100)]
    levels = up(leaves)
    for have in ([0], [5, 99], [*range(30, 70)]):
        fetched = {(k, i): levels[k][i] for k, i in manifest.missing(have, 100)}
        paths = manifest.Paths({i: leaves[i] for i in have}, fetched, 100)
        assert paths.root == levels[-1][0]
        assert all(paths.of(i) == [("".join(a), "".join(b)) for a, b in siblings(levels, i)] for i in have)


def test_report(spark, scratch):
    docs = [
        (1, "Some Text", "en", "web", 9), (2, "ÄB c", "en", None, 4), (3, None, None, "web", None), (4, "", "de", "web", 0),
        (5, "Some Text", "en", "web", 9), (6, "low", "en", "web", 3), (9, "X" * 5000, "de", "Web", 5000),
    ]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(scratch + "/documents.parquet")

    def leaf(doc_id, text, lang, source, n_chars):
        fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        return h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))

    from zlib import crc32

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = {d[0] for d in docs if crc32(str(d[0]).encode()) % 3 == 0}
    seen = [(d[0], d[1].translate(lower) if d[1] is not None and d[0] in changed else d[1], *d[2:]) for d in docs]
    rows = [(d[2], d[0], leaf(*d), leaf(*s)) for d, s in zip(docs, seen)]
    got = {tuple(r) for r in jobs.manifest_report(spark, scratch).select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()}
    assert got == {(*e, e[5] == e[3]) for e in expected(rows)}
    assert {r[0] for r in got if not r[6]} == {d[0] for d, s in zip(docs, seen) if d != s}
