"""Pack documents into as few training sequences of fixed length as possible.

Texts are encoded, closed with an end id, and dealt into sections that one task
packs. Only a document longer than a sequence is cut, into whole sequences; its
first piece takes the rest. What matters for packing is how many pieces there are
of each length, so a section's work does not grow with its documents:

* best-fit decreasing gives a first solution;
* if it needs more sequences than a lower bound, bin completion looks for a
  better one: it takes the largest piece left, enumerates the fillings around it
  that no other filling dominates, tightest first, uses one as often as pieces
  last, and goes on with the rest. Fillings that waste more than a better solution
  can afford are never made, and a branch ends where the lower bound of what is
  left reaches the best solution so far. After :data:`TRIES` fillings the best
  solution stands.

The loosest sequences of all sections are packed once more together, until one
section holds them, so the number of tasks costs next to nothing.

A null text is an empty one: its document is the end id alone. Repeated rows and
null keys are documents of their own. An empty table gives no sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.text import portions
from tally.llm.token_files import WordEncoder

#: Tokens of a section.
SECTION = 1 << 23
#: Characters that are encoded at once, which bounds a worker's memory.
AT_ONCE = 1 << 20
#: Fillings that bin completion tries for a section.
TRIES = 4000
#: One in so many sequences of a section is packed again.
AGAIN = 16

SCHEMA = """sequence_id long, loose boolean, tokens binary,
    pieces array<struct<key:long, piece:int, start:long, length:int, offset:int>>"""

#: How often a filling is used, and its lengths.
Plan = list[tuple[int, tuple[int, ...]]]


def fewest(counts: np.ndarray) -> int:
    """A lower bound of the sequences for ``counts[n]`` pieces of each length n
    up to that of a sequence: for every k, pieces over half a sequence are apart,
    and those of k or more tokens must fit beside them."""
    room, half = len(counts) - 1, (len(counts) - 1) // 2
    tokens = counts * np.arange(room + 1)
    number, total = np.concatenate(([0], np.cumsum(counts))), np.concatenate(([0], np.cumsum(tokens)))
    k = np.arange(half + 1)
    beside = room * (number[room - k + 1] - number[half + 1]) - (total[room - k + 1] - total[half + 1])
    rest = total[half + 1] - total[k] - beside
    return int(number[-1] - number[half + 1] + max(0, (-(-rest // room)).max()))


def best_fit(counts: np.ndarray) -> Plan:
    """Best-fit decreasing. Sequences with equal contents are filled at once."""
    room = len(counts) - 1
    rooms: list[int] = []
    bins: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)

    def put(left: int, times: int, held: tuple[int, ...]) -> None:
        if left not in bins or not bins[left]:
            insort(rooms, left)
        bins[left].append((times, held))

    for n in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[n])
        while left:
            at = bisect_left(rooms, n)
            space = rooms[at] if at < len(rooms) else room
            times, held = bins[space].pop() if at < len(rooms) else (left, ())
            if at < len(rooms) and not bins[space]:
                rooms.pop(at)
            each = min(space // n, left)
            used = min(times, left // each)
            if held and used < times:
                put(space, times - used, held)
            put(space - each * n, used, held + (n,) * each)
            left -= used * each
    return [x for some in bins.values() for x in some]


def upward(bits: int, most: int) -> int:
    """The set of all sums of a number in the set ``bits`` and one from 0 to ``most``."""
    done = 0
    while done < most:
        step = min(done + 1, most - done)
        bits, done = bits | bits << step, done + step
    return bits


def fillings(counts: np.ndarray, room: int, waste: int) -> Iterator[tuple[int, ...] | None]:
    """Sets of pieces that leave at most ``waste`` of ``room``, tightest first.
    In place of a set that another one dominates comes None: where a longer piece
    could take the place of some, the rest of the pieces are easier to pack."""
    lengths = np.flatnonzero(counts[: room + 1])[::-1].tolist()
    # Bit s of sums[i]: the lengths from the i-th on can add up to s.
    full, sums = (1 << (room + 1)) - 1, [1]
    for n in reversed(lengths):
        if sums[-1] >> n == full >> n:
            # Longer pieces add nothing to the sums.
            sums += [sums[-1]] * (len(lengths) + 1 - len(sums))
            break
        reach, copies, step = sums[-1], min(int(counts[n]), room // n), 1
        while copies:
            step = min(step, copies)
            reach |= (reach << (step * n)) & full
            copies, step = copies - step, step * 2
        sums.append(reach)
    sums.reverse()
    every = sum(1 << n for n in lengths)

    def exact(first: int, rest: int) -> Iterator[tuple[int, ...]]:
        if not rest:
            yield ()
            return
        for i in range(first, len(lengths)):
            if not sums[i] >> rest & 1:
                return
            n = lengths[i]
            for copies in range(min(int(counts[n]), rest // n), 0, -1):
                if sums[i + 1] >> (rest - copies * n) & 1:
                    yield from ((n,) * copies + more for more in exact(i + 1, rest - copies * n))

    def dominated(held: tuple[int, ...], spare: int) -> bool:
        singles, several, left = 0, 0, every
        for n in held:
            several |= (several << n) | (singles << n)
            singles |= 1 << n
        for n, used in Counter(held).items():
            if used == counts[n]:
                left ^= 1 << n
        # A piece that is left fits in for some pieces together, for a shorter one, or beside all.
        better = upward(several | 1, spare) | (upward(singles << 1, spare - 1) if spare else 0)
        return bool(better & left)

    for spare in range(min(waste, room) + 1):
        if sums[0] >> (room - spare) & 1:
            yield from (None if dominated(held, spare) else held for held in exact(0, room - spare))


def complete(counts: np.ndarray, tries: int = TRIES) -> Plan:
    """The fewest sequences found for ``counts[n]`` pieces of each length n."""
    counts, room = counts.astype(np.int64), len(counts) - 1
    best, least = best_fit(counts), fewest(counts)
    most = sum(times for times, _ in best)
    plan: Plan = []
    used = 0

    def ways() -> Iterator[tuple[int, tuple[int, ...]]]:
        """How to go on, from here: how often to use which filling. Always in the same order."""
        top = int(np.flatnonzero(counts)[-1])
        rest = counts.copy()
        rest[top] -= 1
        spare = (most - 1 - used) * room - int(counts @ np.arange(room + 1))
        for held in fillings(rest, room - top, spare):
            if held is None:
                yield 0, ()
                continue
            held = (top, *held)
            often = min(int(counts[n]) // c for n, c in Counter(held).items())
            yield from ((times, held) for times in sorted({often, 1}, reverse=True))

    # Of the levels above only the number of ways tried is kept, as a level's
    # enumeration takes much more memory than it takes time to make again.
    above, tried, way = [], 0, ways()
    while most > least and tries:
        step = next(way, None)
        if step is None:
            if not above:
                break
            times, held = plan.pop()
            np.add.at(counts, list(held), times)
            used, tried = used - times, above.pop()
            way = islice(ways(), tried, None)
            continue
        tries, tried = tries - 1, tried + 1
        times, held = step
        if not times:
            continue
        np.subtract.at(counts, list(held), times)
        used += times
        plan.append(step)
        if not counts.any():
            if used < most:
                best, most = list(plan), used
        elif used + fewest(counts) < most:
            above.append(tried)
            tried, way = 0, ways()
            continue
        plan.pop()
        np.add.at(counts, list(held), times)
        used -= times
    return best


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, with the words it knows."""
    return WordEncoder(tokenizer)


def _sequences(pieces: list[tuple[int | None, int, int, bytes]], room: int, first: int) -> pd.DataFrame:
    """Pack ``key, piece, start, ids`` and number the sequences from ``first``.
    Empties ``pieces``, so no piece is kept beside the sequence that holds it."""
    by_length = defaultdict(list)
    while pieces:
        by_length[len(pieces[-1][3]) // 4].append(pieces.pop())
    counts = np.zeros(room + 1, np.int64)
    for n, some in by_length.items():
        counts[n] = len(some)
    rows = []
    for times, lengths in complete(counts):
        for _ in range(times):
            own, offset, held = [], 0, []
            for n in lengths:
                key, piece, start, ids = by_length[n].pop()
                own.append({"key": key, "piece": piece, "start": start, "length": n, "offset": offset})
                held.append(ids)
                offset += n
            rows.append((offset, b"".join(held), own))
    rows.sort(key=lambda r: r[0])
    again = -(-len(rows) // AGAIN)
    return pd.DataFrame(
        [(first + k, k < again and n < room, tokens, own) for k, (n, tokens, own) in enumerate(rows)],
        columns=["sequence_id", "loose", "tokens", "pieces"],
    )


def _packed(pieces: Iterator[tuple[int | None, int, int, bytes]], room: int, run: int) -> Iterator[pd.DataFrame]:
    """Pack a task's pieces section by section. Ids hold the run, the task and a number."""
    first, own, size = (run << 57) + (TaskContext.get().partitionId() << 33), [], 0
    for piece in pieces:
        own.append(piece)
        size += len(piece[3]) // 4
        if size >= SECTION:
            packed = _sequences(own, room, first)
            yield packed
            first, size = first + len(packed), 0
    if own:
        yield _sequences(own, room, first)


def pack(docs: DataFrame, path: str, tokenizer: str, end: int, room: int = 2048, key: str = "doc_id", text: str = "text") -> None:
    """Write the sequences of ``docs`` under ``path``.

    ``tokenizer`` is the JSON text of a byte-level tokenizer of the tokenizers
    library; ``end`` is the id that closes each document; ``room`` is the length
    of a sequence."""
    spark, close = docs.sparkSession, np.array([end], "<u4").tobytes()

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int | None, int, int, bytes]]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            coded = (ids for some in portions(batch["text"].tolist(), AT_ONCE) for ids in encoder.encode(some))
            for k, ids in zip(batch["key"].astype(object), coded):
                ids += close
                cuts = [0, *range((len(ids) // 4 - 1) % room + 1, len(ids) // 4 + 1, room)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    yield None if pd.isna(k) else int(k), piece, a, ids[4 * a : 4 * b]

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int | None, int, int, bytes]]:
        for batch in batches:
            for tokens, pieces in zip(batch["tokens"], batch["pieces"]):
                for p in pieces:
                    k, a = p["key"], 4 * p["offset"]
                    yield k, p["piece"], p["start"], tokens[a : a + 4 * p["length"]]

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Every section gets a mix of all documents, however the input is sorted.
    rows = rows.withColumn("deal", F.xxhash64(F.monotonically_increasing_id())).repartition("deal").drop("deal")
    rows.mapInPandas(lambda batches: _packed(encoded(batches), room, 0), SCHEMA).write.parquet(f"{path}/run=0")
    run = 0
    while True:
        loose = spark.read.schema(SCHEMA).parquet(f"{path}/run={run}").where("loose")
        count, run = loose.count(), run + 1
        parts = -(-count * room // SECTION)
        if count == 0:
            return
        again = loose.repartition(parts, "sequence_id").mapInPandas(lambda batches, run=run: _packed(held(batches), room, run), SCHEMA)
        if parts == 1:
            again = again.withColumn("loose", F.lit(False))
        again.write.parquet(f"{path}/run={run}")


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """``sequence_id``, ``tokens`` (little-endian unsigned 32-bit ids) and
    ``pieces``: ``key``, ``piece``, ``start`` in the document, ``length`` and
    ``offset`` in the sequence."""
    return spark.read.schema(f"{SCHEMA}, run int").parquet(path).where("not loose").drop("loose", "run")
