"""Token ids in files that decode in parallel.

Texts are encoded in ascending key order and cut into segments of whole
documents. A segment is one row of a Parquet data set: its keys and lengths, a
static frequency table with a checksum, and blocks that share the table. A block is coded by a
range asymmetric numeral system with many interleaved states, one per lane, so
each step codes a whole row of tokens at once. Every block carries checkpoints
(all states and the place in the stream) from which decoding can start in its
middle, and a checksum over both. So a few documents are read without decoding
the rest of their segment.

A null text is an empty one, and every document ends with the end id, so no
document is without tokens. Repeated rows are documents of their own; a null key
comes first. An empty table gives an empty data set.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.text import portions

#: Tokens after which a segment or a block is closed.
SEGMENT, BLOCK = 1 << 21, 1 << 20
LANES = 4096
#: Steps between checkpoints.
EVERY = 128
#: States stay at or above this; they give off or take in 32 bits at a time.
LOW = np.uint64(1 << 31)
#: Words whose ids a Python worker remembers.
KNOWN = 1_000_000
#: Characters that are cut into words at once.
AT_ONCE = 1 << 22
#: Marks that, after a letter or digit, start a token of their own.
MARKS = ".,!?;:#$%&*|"
#: Marks a word that no space precedes.
BARE = "\0"
ENDS = frozenset(MARKS)
LINE_START = re.compile(r"\n(?=\S)")
#: A space that the tokenizer joins to white space before it.
INNER_SPACE = re.compile(r" (?<=\s )(?!\S)")
#: The character by which a byte-level model knows each byte: printable ones stand for themselves.
SPELLING = np.arange(256, dtype="<u2")
OTHERS = np.r_[0:33, 127:161, 173]
SPELLING[OTHERS] = 256 + np.arange(len(OTHERS))

SCHEMA = """part int, segment int, first long, n_tokens long, first_key long, last_key long, keys array<long>, lengths array<long>,
    scale int, ids array<int>, freqs array<int>, crc32 long,
    blocks array<struct<n_tokens:int, lanes:int, crc32:long, stream:binary, checkpoints:array<struct<step:int, at:int, states:binary>>>>"""


def spell(text: str) -> str:
    """The bytes of a text as a byte-level model knows them."""
    return SPELLING[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-16-le")


class WordEncoder:
    """Encodes with a byte-level tokenizer that takes one space with the word
    behind it and gives all other white space tokens of its own. The ids of
    words are remembered; a word that no space precedes is marked with
    :data:`BARE`."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {}
        #: Texts that hold one of these stay whole.
        self.uncut = [BARE, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        #: Whether a character is a letter to the tokenizer, which never cuts between two of them.
        self.letters: dict[str, bool] = {}
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]

    def _look_up(self, texts: list[str]) -> dict[str, bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return {t: array("I", e.ids).tobytes() for t, e in zip(texts, found)}

    def _look_up_words(self, words: list[str]) -> dict[str, bytes]:
        """Words without white space behind the first character are encoded as
        lines of longer texts, which saves most of the cost of a text."""
        lines = [w for w in words if w.split() == [w.removeprefix(" ")]]
        found = self._look_up(list(set(words).difference(lines)))
        texts = ["\n".join(lines[k : k + 256]) + "\n" for k in range(0, len(lines), 256)]
        for k, coded in enumerate(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(coded.ids, "<u4")
            raw, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self.line_end)).tolist()
            starts = [0, *(e + 4 for e in ends[:-1])]
            found.update(zip(lines[256 * k : 256 * (k + 1)], [raw[a:b] for a, b in zip(starts, ends)], strict=True))
        return found

    def _is_letter(self, char: str) -> bool:
        cutter, text = self.tokenizer.pre_tokenizer, f" a{char}a"
        if cutter is None or self.tokenizer.normalizer is not None or not char.isalpha():
            return False
        return [piece for piece, _ in cutter.pre_tokenize_str(text)] == [spell(text)]

    def _look_up_letters(self, words: set[str]) -> dict[str, bytes]:
        """Those of the words that are all letters, each behind a space. Nothing cuts
        them, so the tokenizer's model encodes them without the steps before it."""
        self.letters.update((c, self._is_letter(c)) for c in set().union(*words).difference(self.letters))
        letters = {c for c, is_letter in self.letters.items() if is_letter}
        own = [w for w in words if w and letters.issuperset(w)]
        tokenize = self.tokenizer.model.tokenize
        spelled = spell(" " + "\n ".join(own)).split(spell("\n"))
        return {w: array("I", [t.id for t in tokenize(s)]).tobytes() for w, s in zip(own, spelled)}

    def _learn(self, words: set[str]) -> None:
        """Closing marks are encoded apart from the words before them."""
        closed = [(w, c, w[len(c) :]) for w in words if w[-1:] in ENDS and (c := w.rstrip(MARKS)) and c[-1].isalnum()]
        new = words.difference([w for w, _, _ in closed]).union([c for _, c, _ in closed]).difference(self.known)
        ends = {end for _, _, end in closed}
        spelled = self._look_up_letters(new)
        self.known.update(spelled)
        new = new.difference(spelled)
        texts = [w[1:] if w[:1] == BARE else " " + w for w in new]
        found = self._look_up_words([*texts, *ends])
        self.known.update(zip(new, map(found.__getitem__, texts)))
        for word, core, end in closed:
            self.known[word] = self.known[core] + found[end]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        for some in portions(texts, AT_ONCE):
            yield from self._encode(some)

    def _marked(self, text: str) -> str | None:
        """The text with a space between all of its words, where the line break
        before a line's first word is one, too; None if it cannot be cut."""
        if any(s in text for s in self.uncut) or INNER_SPACE.search(text):
            return None
        return BARE + LINE_START.sub(f" {BARE}\n {BARE}", text)

    def _encode(self, texts: list[str]) -> list[bytes]:
        cut = pc.split_pattern(pa.array(map(self._marked, texts), pa.string()), " ")
        every = cut.flatten().dictionary_encode()
        words = every.dictionary.to_numpy(zero_copy_only=False).tolist()
        kept = len(self.known)
        ids = list(map(self.known.get, words))
        holes = [i for i, x in enumerate(ids) if x is None]
        self._learn({words[i] for i in holes})
        for i in holes:
            ids[i] = self.known[words[i]]
        # Frequent words come early, so a full memory keeps what it has.
        for _ in range(len(self.known) - max(kept, KNOWN)):
            self.known.popitem()
        tokens = pa.array(ids, pa.large_binary()).take(every.indices)
        joined = pc.binary_join(pa.LargeListArray.from_arrays(cut.offsets.cast(pa.int64()), tokens), pa.scalar(b"", pa.large_binary()))
        whole = self._look_up([t for t, some in zip(texts, cut.is_valid().to_pylist()) if not some])
        return [whole[t] if t in whole else ids for t, ids in zip(texts, joined.to_pylist())]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, with the words it knows."""
    return WordEncoder(tokenizer)


def frequencies(symbols: np.ndarray, n: int) -> tuple[int, np.ndarray]:
    """A scale and, for each of ``n`` symbols, a frequency of at least 1 that
    sum to two to the power of the scale."""
    scale = max(8, int(n).bit_length() + 3)
    counts = np.bincount(symbols, minlength=n)
    freqs = 1 + counts * ((1 << scale) - n) // max(1, counts.sum())
    freqs[np.argmax(counts)] += (1 << scale) - freqs.sum()
    return scale, freqs


def _stream_checksum(stream: bytes, checkpoints: Iterable[dict]) -> int:
    """Over the stream and all from which its decoding may start."""
    crc = zlib.crc32(stream)
    for mark in checkpoints:
        crc = zlib.crc32(mark["states"], zlib.crc32(np.array([mark["step"], mark["at"]], "<i8").tobytes(), crc))
    return crc


def _table_checksum(*columns: Iterable[int]) -> int:
    """Over what says which documents and ids a segment's symbols stand for."""
    return zlib.crc32(b"".join(np.asarray(c).astype("<i8").tobytes() for c in columns))


def encode_block(symbols: np.ndarray, freqs: np.ndarray, scale: int) -> dict:
    """Code the symbols from the last row of lanes to the first."""
    lanes = int(min(LANES, max(1, len(symbols) // EVERY)))
    freq, start = freqs.astype(np.uint64), (np.cumsum(freqs) - freqs).astype(np.uint64)
    states, chunks, given, marks = np.full(lanes, LOW), [], 0, []
    shift, most = np.uint64(scale), np.uint64(63 - scale)
    for step in range(-(-len(symbols) // lanes) - 1, -1, -1):
        row = symbols[step * lanes : (step + 1) * lanes]
        f, x = freq[row], states[: len(row)]
        full = x >= (f << most)
        chunks.append(x[full].astype("<u4"))
        given += len(chunks[-1])
        x = np.where(full, x >> np.uint64(32), x)
        times = x // f
        states[: len(row)] = (times << shift) + (x - times * f) + start[row]
        if step % EVERY == 0:
            marks.append((step, given, states.astype("<u8").tobytes()))
    stream = b"".join(c.tobytes() for c in reversed(chunks))
    checkpoints = [{"step": s, "at": given - g, "states": x} for s, g, x in reversed(marks)]
    return {
        "n_tokens": len(symbols), "lanes": lanes, "crc32": _stream_checksum(stream, checkpoints),
        "stream": stream, "checkpoints": checkpoints,
    }


def decode_block(block: dict, freqs: np.ndarray, scale: int, checkpoint: int = 0, steps: int | None = None) -> np.ndarray:
    """The symbols from a checkpoint on, for ``steps`` rows of lanes or to the end."""
    if _stream_checksum(block["stream"], block["checkpoints"]) != block["crc32"]:
        raise ValueError("a block of token ids is damaged: its checksum differs")
    freq, start = freqs.astype(np.uint64), (np.cumsum(freqs) - freqs).astype(np.uint64)
    symbol_at = np.repeat(np.arange(len(freqs)), freqs)
    words, lanes, n = np.frombuffer(block["stream"], "<u4"), block["lanes"], block["n_tokens"]
    mark = block["checkpoints"][checkpoint]
    states, at, out = np.frombuffer(mark["states"], "<u8").astype(np.uint64), mark["at"], []
    last = -(-n // lanes)
    last = last if steps is None else min(last, mark["step"] + steps)
    shift, low_bits = np.uint64(scale), np.uint64((1 << scale) - 1)
    for step in range(mark["step"], last):
        x = states[: min(lanes, n - step * lanes)]
        slot = x & low_bits
        row = symbol_at[slot]
        x = freq[row] * (x >> shift) + slot - start[row]
        short = np.flatnonzero(x < LOW)
        x[short] = (x[short] << np.uint64(32)) | words[at : at + len(short)]
        at += len(short)
        states[: len(x)] = x
        out.append(row)
    return np.concatenate(out) if out else np.empty(0, np.int64)


def decode_range(blocks: Iterable[dict], freqs: np.ndarray, scale: int, first: int, end: int) -> np.ndarray:
    """The symbols from ``first`` to before ``end``, each block decoded from the
    last checkpoint before what is asked of it."""
    found, at = [np.empty(0, np.int64)], 0
    for block in blocks:
        low, high = max(0, first - at), min(block["n_tokens"], end - at)
        at += block["n_tokens"]
        if low < high:
            lanes = block["lanes"]
            checkpoint = low // lanes // EVERY
            step = checkpoint * EVERY
            symbols = decode_block(block, freqs, scale, checkpoint, -(-high // lanes) - step)
            found.append(symbols[low - step * lanes : high - step * lanes])
    return np.concatenate(found)


def _segment(keys: list, coded: list[bytes], part: int, number: int, first: int) -> dict:
    tokens = np.frombuffer(b"".join(coded), "<u4")
    ids = np.flatnonzero(np.bincount(tokens))
    place = np.zeros(ids[-1] + 1, np.int32)
    place[ids] = np.arange(len(ids))
    symbols = place[tokens]
    scale, freqs = frequencies(symbols, len(ids))
    lengths, known = [len(c) // 4 for c in coded], [k for k in keys if k is not None]
    ids = ids.astype(np.uint32).view(np.int32)
    return {
        "part": part, "segment": number, "first": first, "n_tokens": len(tokens),
        "first_key": known[0] if known else None, "last_key": known[-1] if known else None, "keys": keys, "lengths": lengths,
        "scale": scale, "ids": ids, "freqs": freqs.astype(np.int32), "crc32": _table_checksum(known, lengths, ids, freqs),
        "blocks": [encode_block(symbols[k : k + BLOCK], freqs, scale) for k in range(0, len(symbols), BLOCK)],
    }


def _frame(segment: dict) -> pd.DataFrame:
    return pd.DataFrame([segment]).astype({"first_key": "Int64", "last_key": "Int64"})


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` and write segments under ``path``.

    ``tokenizer`` is the JSON text of a byte-level tokenizer of the tokenizers
    library; ``end`` is the id that closes each document."""

    close = np.array([end], "<u4").tobytes()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        keys, coded, size, number, first = [], [], 0, 0, 0
        for batch in batches:
            for k, ids in zip(batch["key"].astype(object), encoder.encode(batch["text"].tolist())):
                keys.append(None if pd.isna(k) else int(k))
                coded.append(ids + close)
                size += len(coded[-1]) // 4
                if size >= SEGMENT:
                    yield _frame(_segment(keys, coded, part, number, first))
                    keys, coded, size, number, first = [], [], 0, number + 1, first + size
        if keys:
            yield _frame(_segment(keys, coded, part, number, first))

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key")
    rows.mapInPandas(segments, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, keys: tuple[int, int] | None = None) -> DataFrame:
    """``key, start, tokens`` of every document: the number of ids before it and
    its own ids as little-endian unsigned 32-bit integers.

    With ``keys``, a first and a last key, only documents from one to the other:
    other segments are not read, and other documents hardly decoded."""
    stored = spark.read.schema(SCHEMA).parquet(path)
    # One row per task that wrote.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                freqs, own = np.asarray(row.freqs), pd.array(row.keys, "Int64")
                if _table_checksum(own.dropna(), row.lengths, row.ids, freqs) != row.crc32:
                    raise ValueError("a table of token ids is damaged: its checksum differs")
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                if keys:  # they ascend, so that the chosen documents are neighbours
                    chosen = np.flatnonzero(((own >= keys[0]) & (own <= keys[1])).fillna(False))
                    own, starts, ends = own[chosen], starts[chosen], ends[chosen]
                if not len(own):
                    continue
                symbols = decode_range(row.blocks, freqs, row.scale, starts[0], ends[-1])
                tokens = np.asarray(row.ids).view(np.uint32)[symbols].astype("<u4").tobytes()
                yield pd.DataFrame({
                    "key": own, "part": row.part, "at": row.first + starts,
                    "tokens": [tokens[4 * a : 4 * b] for a, b in zip(starts - starts[0], ends - starts[0])],
                })

    if keys:
        stored = stored.where((F.col("last_key") >= keys[0]) & (F.col("first_key") <= keys[1]))
    docs = stored.mapInPandas(documents, "key long, part int, at long, tokens binary")
    return docs.join(F.broadcast(parts), "part").select("key", (F.col("at") + F.col("before")).alias("start"), "tokens")
