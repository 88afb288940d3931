"""SentencePiece encoding and decoding by suffix-array matching, for models of
the BPE type.

New words of a batch are laid end to end and indexed by a suffix array. A binary
search finds where each piece of the vocabulary occurs; every occurrence is an
edge from its start to its end. The edges are taken by position and relaxed: an
edge extends the path at its start if merging by rank would leave the two pieces
there apart. Exactly one edge into each place does, and the last one of a word
closes the word's encoding, which is the one that merging gives.

Pieces hold spaces at their beginning only, so words are encoded one by one and
remembered. A character that is no piece becomes its bytes. A null text is an
empty one and has no pieces; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tally.llm.text import portions, translate_words

SPACE = "▁"
#: Words whose pieces a Python worker remembers.
KNOWN = 300_000
#: Characters of new words that are indexed at once.
AT_ONCE = 1 << 17
#: Marks that often close a word.
MARKS = ".,!?;:#$%&*|"


class PieceModel:
    """The vocabulary of a BPE model and how its pieces are merged.

    ``left`` and ``right`` are the parts that a piece is merged from (-1 for a
    character); ``merged`` finds the piece of two adjacent ones."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        self.size = sp.vocab_size()
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = lambda i: sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)
        self.pieces = {sp.id_to_piece(i): i for i in range(self.size) if not special(i)}
        rank = {i: k for k, i in enumerate(sorted(self.pieces.values(), key=lambda i: (-sp.get_score(i), i)))}
        self.left, self.right = np.full(self.size + 1, -1), np.full(self.size + 1, -1)
        self.rank = np.full(self.size + 1, -1)
        pairs, reached = {}, []
        for piece, i in self.pieces.items():
            for k in range(1, len(piece)):
                a, b = self.pieces.get(piece[:k]), self.pieces.get(piece[k:])
                if a is not None and b is not None:
                    pairs[a * self.size + b] = i
            if len(piece) > 1:
                self.rank[i] = rank[i]
        for piece, i in self.pieces.items():
            parts = self._merge(piece, pairs)
            if parts is not None:
                reached.append(piece)
                if len(piece) > 1:
                    self.left[i], self.right[i] = parts
        self.reached = reached
        self.pairs = np.array(sorted(pairs))
        self.made = self.rank[[pairs[p] for p in self.pairs.tolist()]]
        self.joined = {a + b for p in reached for a, b in zip(p, p[1:])}

    def _merge(self, piece: str, pairs: dict[int, int]) -> tuple[int, int] | None:
        """The last two parts from which merging makes ``piece``, if it does."""
        parts, last = [self.pieces.get(c, -self.size) for c in piece], (-1, -1)
        while len(parts) > 1:
            options = [(self.rank[m], k) for k in range(len(parts) - 1) if (m := pairs.get(parts[k] * self.size + parts[k + 1])) is not None]
            if not options:
                return None
            k = min(options)[1]
            last = parts[k], parts[k + 1]
            parts[k : k + 2] = [pairs[last[0] * self.size + last[1]]]
        return last

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces ``a`` and ``b`` side by side.

        Their merges are undone from the last to the first. Each time, the two
        parts that touch must not have been a better merge than the one that
        came next; of equal merges the left one comes first."""
        fine = np.ones(len(a), bool)
        todo = np.arange(len(a))
        # Twice the rank of the merge that came next, one more if it was on the right.
        limit = np.full(len(a), 4 * self.size)
        while len(todo):
            pair = a * self.size + b
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            crossed = (self.pairs[at] == pair) & (2 * self.made[at] < limit)
            fine[todo[crossed]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~crossed & ((rank_a >= 0) | (rank_b >= 0))
            todo, a, b, rank_a, rank_b = todo[go], a[go], b[go], rank_a[go], rank_b[go]
            undo_a = rank_a > rank_b
            limit = np.where(undo_a, 2 * rank_a, 2 * rank_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return fine


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of what follows them, up to ``depth`` characters.
    Ranks of short stretches are paired into ranks of stretches twice as long."""
    padded = np.concatenate((codes.astype(np.int64), np.zeros(3, np.int64)))
    key, reach = padded[:-3] << 42 | padded[1:-2] << 21 | padded[2:-1], 3
    while True:
        order = np.argsort(key, kind="stable")
        if reach >= depth:
            return order
        ordered = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.concatenate(([1], 1 + np.cumsum(ordered[1:] != ordered[:-1])))
        after = np.zeros(len(key), np.int64)
        after[:-reach] = rank[reach:]
        key, reach = rank << 32 | after, 2 * reach


class PieceEncoder:
    """Encodes texts with a :class:`PieceModel`; ids are 32-bit integers."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.depth = max(map(len, model.reached))
        self.lengths = np.zeros(model.size + 1, np.int64)
        self.ids = np.array([model.pieces[p] for p in model.reached])
        self.lengths[self.ids] = [len(p) for p in model.reached]
        self.lengths[model.size] = 1
        self.table = np.zeros((len(self.ids), self.depth), np.int64)
        for row, piece in enumerate(model.reached):
            self.table[row, : len(piece)] = list(map(ord, piece))
        # The least and the greatest three characters with which a piece's text can begin.
        pad = np.where(self.table[:, :3] == 0, (1 << 21) - 1, self.table[:, :3])
        self.begins = [t[:, 0] << 42 | t[:, 1] << 21 | t[:, 2] for t in (self.table[:, :3], pad)]
        self.known: dict[str, bytes] = {}

    def _occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence of a piece."""
        order = suffix_array(codes, self.depth)
        padded = np.concatenate((codes, np.zeros(self.depth, codes.dtype)))
        # The first three characters leave few pieces and short ranges to search.
        begin = (padded[order] << 42) | (padded[order + 1] << 21) | padded[order + 2]
        lows, highs = np.searchsorted(begin, self.begins[0]), np.searchsorted(begin, self.begins[1], "right")
        some = np.flatnonzero((lows < highs) & (self.lengths[self.ids] > 3))
        table, used = self.table[some], self.table[some] != 0
        bounds = []
        for upper in (False, True):
            low, high = lows[some], highs[some]
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(codes) - 1)
                found = padded[order[middle][:, None] + np.arange(self.depth)]
                differs = (found != table) & used
                first = differs.argmax(axis=1)[:, None]
                sign = np.where(differs.any(axis=1), np.sign(np.take_along_axis(found - table, first, 1)[:, 0]), 0)
                right = ((sign < 0) | (upper & (sign == 0))) & (low < high)
                low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
            bounds.append(low)
        lows[some], highs[some] = bounds
        counts = highs - lows
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(lows, counts)
        return order[place], np.repeat(self.ids, counts)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The pieces of each word; spaces are written as :data:`SPACE`."""
        lengths = np.array([len(w) for w in words])
        codes = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), "<u4").astype(np.int64)
        begins = np.cumsum(lengths + 1) - lengths - 1
        start, piece = self._occurrences(codes)
        lone = np.ones(len(codes), bool)
        lone[start[self.lengths[piece] == 1]] = False
        lone[begins + lengths] = False
        lone = np.flatnonzero(lone)
        start = np.concatenate((start, lone))
        piece = np.concatenate((piece, np.full(len(lone), self.model.size)))
        end = start + self.lengths[piece]
        inside = end - np.repeat(begins, lengths + 1)[start]
        order = np.argsort(inside, kind="stable")
        start, piece, end, inside = start[order], piece[order], end[order], inside[order]
        # The last piece on the path to each place; -1 at the beginnings, -2 where there is none yet.
        last = np.full(len(codes) + 1, -2)
        last[begins] = -1
        steps = np.flatnonzero(np.diff(inside, prepend=0, append=inside[-1] + 1))
        for a, b in zip(steps[:-1], steps[1:]):
            before, own, to = last[start[a:b]], piece[a:b], end[a:b]
            fits = before == -1
            ask = np.flatnonzero(before >= 0)
            fits[ask] = self.model.apart(before[ask], own[ask])
            last[to[fits]] = own[fits]
        return self._paths(codes, begins, begins + lengths, last)

    def _paths(self, codes: np.ndarray, begins: np.ndarray, at: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Follow the paths back from the ends of the words."""
        word, found = np.arange(len(begins)), []
        at = at.copy()
        while len(word):
            piece = last[at]
            at = at - self.lengths[piece]
            found.append((word, at, piece))
            go = at > begins[word]
            word, at = word[go], at[go]
        word, at, piece = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(at)
        word, at, piece = word[order], at[order], piece[order]
        ids = piece.astype("<i4")
        cuts = np.searchsorted(word, np.arange(len(begins) + 1))
        lone = np.flatnonzero(piece == self.model.size)
        if len(lone):
            spelt = [[self.model.bytes[b] for b in chr(c).encode()] for c in codes[at[lone]].tolist()]
            size = np.ones(len(ids), np.int64)
            size[lone] = [len(s) for s in spelt]
            ends = np.cumsum(size)
            ids = np.repeat(ids, size)
            for k, s in zip(lone, spelt):
                ids[ends[k] - len(s) : ends[k]] = s
            cuts = np.concatenate(([0], ends))[cuts]
        raw = ids.tobytes()
        return [raw[4 * a : 4 * b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def _encode_all(self, words: list[str]) -> dict[str, bytes]:
        sizes, found = np.cumsum([len(w) + 1 for w in words]), {}
        cuts = np.flatnonzero(np.diff(sizes // AT_ONCE, prepend=-1)).tolist() + [len(words)] if words else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            found.update(zip(words[a:b], self._encode_words(words[a:b])))
        return found

    def _learn(self, words: set[str]) -> None:
        """Remember words by what follows their first space. Closing marks that
        no piece joins to a word are encoded apart."""
        joined = self.model.joined
        cores = {w: c for w in words if (c := w.rstrip(MARKS)) and c != w and w[len(c) - 1 : len(c) + 1] not in joined and c[-1] != " "}
        written = {w: SPACE + w.replace(" ", SPACE) for w in {cores.get(w, w) for w in words} if w not in self.known}
        found = self._encode_all([*written.values(), *{w[len(c) :] for w, c in cores.items()}])
        self.known.update({w: found[text] for w, text in written.items()})
        self.known.update({w: self.known[c] + found[w[len(c) :]] for w, c in cores.items()})

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        for some in portions(texts, 8 * AT_ONCE):
            yield from self._encode(some)

    def _encode(self, texts: list[str]) -> list[bytes]:
        texts = [t.replace(SPACE, " ") for t in texts]
        cut = [re.findall(" ( *[^ ]*)", " " + t) if "  " in " " + t else t.split(" ") for t in texts]
        kept = len(self.known)
        coded = translate_words([words if t else [] for t, words in zip(texts, cut)], self.known, self._learn)
        # Frequent words come early, so a full memory keeps what it has.
        for _ in range(len(self.known) - max(kept, KNOWN)):
            self.known.popitem()
        return coded


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, with the words it knows."""
    return PieceEncoder(PieceModel(model))


@lru_cache(maxsize=1)
def _spellings(model: bytes) -> list[bytes]:
    sp = SentencePieceProcessor(model_proto=model)
    pieces = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
    return [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]


def decode(ids: np.ndarray, model: bytes) -> str:
    """The text that ``ids`` stand for; the space that encoding puts first is dropped."""
    spelt = _spellings(model)
    return b"".join([spelt[i] for i in ids.tolist()])[1:].decode(errors="replace")


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (an array of ints) and ``exact`` in place of the
    text. ``exact`` says whether decoding gives the text back, with a space for
    every :data:`SPACE`. Columns of these names give way to the new ones.
    ``model`` is the content of the model file."""
    docs = docs.select(*(c for c in docs.columns if c not in (text, "ids", "exact")), F.coalesce(text, F.lit("")).alias(text))
    fields = docs.schema.fields[:-1]
    schema = StructType([*fields, StructField("ids", ArrayType(IntegerType())), StructField("exact", BooleanType())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in portions(batch.column(len(fields)).to_pylist(), 8 * AT_ONCE):
                found = list(_encoder(model).encode(texts))
                ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                values = np.frombuffer(b"".join(found), "<i4")
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
                exact = [decode(values[a:b], model) == t.replace(SPACE, " ") for a, b, t in zip(ends, ends[1:], texts)]
                others = batch.slice(at, len(texts)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*others, ids, pa.array(exact)], names=schema.names)
                at += len(texts)

    return docs.mapInArrow(coded, schema)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """:func:`decode` of an array of ints."""

    @F.pandas_udf("string")
    def of(batch: pd.Series) -> pd.Series:
        return pd.Series([decode(x, model) for x in batch])

    return of(ids)
