"""Packings against the best of all packings, and the pieces against the texts."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tally.llm import jobs, packing


def best_of_all(items, room):
    items, best = sorted(items, reverse=True), [len(items)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(items):
            best[0] = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= items[i]}.values():
            rooms[k] -= items[i]
            place(i + 1, rooms)
            rooms[k] += items[i]
        place(i + 1, [*rooms, room - items[i]])

    place(0, [])
    return best[0]


def test_small_packings_are_the_best():
    draw, mended = random.Random(1), 0
    for _ in range(600):
        room = draw.choice([10, 20, 37, 100])
        items = [draw.randint(1, room) if draw.random() < 0.5 else draw.randint(room // 5, room // 2) for _ in range(draw.randint(1, 11))]
        counts = np.bincount(items, minlength=room + 1)
        plan = packing.complete(counts, 10**6)
        assert sorted(n for times, held in plan for n in held * times) == sorted(items)
        assert all(sum(held) <= room for _, held in plan)
        best, used = best_of_all(items, room), sum(times for times, _ in plan)
        assert packing.fewest(counts) <= best == used
        mended += sum(times for times, _ in packing.best_fit(counts)) > used
    assert mended


def test_many_equal_pieces_are_packed_at_once():
    counts = np.zeros(2049, np.int64)
    counts[[1500, 548, 700, 2048]] = 10**9, 10**9, 3 * 10**9, 5
    assert sum(times for times, _ in packing.complete(counts)) == 25 * 10**8 + 5


@pytest.mark.parametrize("section", [packing.SECTION, 5000])
def test_report(spark, scratch, monkeypatch, section):
    monkeypatch.setattr(packing, "SECTION", section)
    draw = random.Random(4)
    words = ["pack", "Ünï", "\n", "a", "sequence,", "  ", "12345"]
    docs = [(i, " ".join(draw.choices(words, k=int(draw.lognormvariate(5, 1.3))))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "long " * 9000), (None, "no id"), (5, "again"), (5, "again")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    got = jobs.packing_report(spark, scratch).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_BPE))
    want, total = [], 0
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        head = len(ids) % 2048
        starts = [*([0] if head else []), *range(head, len(ids), 2048)]
        for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            want.append((doc_id, piece, a, b - a, crc32(np.array(ids[a:b], "<u4").tobytes())))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[:5]) for r in got)
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(own[-1]) <= 2048
    assert len(places) <= -(-total // 2048) + 1


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    packing.pack(docs, scratch + "/none", jobs.tokenizer_file(jobs.BYTE_BPE).decode(), end=0)
    assert packing.read_packed(spark, scratch + "/none").count() == 0


def test_longer_pieces_that_add_no_sums_cost_no_time():
    class Counts(np.ndarray):
        read = 0

        def __getitem__(self, at):
            Counts.read += isinstance(at, int)
            return super().__getitem__(at)

    counts = np.ones(2049, np.int64)
    counts[0] = 0
    assert next(packing.fillings(counts.view(Counts), 2048, 0)) == (2048,)
    assert Counts.read < 100
