"""Exact round trips through the coder and the files."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm import token_files as tf

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TEXTS = [
    "", " ", "a", " a", "a ", "Don't stop, 'tis 12.50$$$!", "two  spaces   three", "x\n  y \n\n z\t\t q", "x \ny\n z\r\n",
    "<|endoftext|> and a<|endoftext|>. b", "é́.. ²! ½,   nb \U0001f600. \x1c x", "word. word, word! word", "日本語。 テスト",
]


@pytest.mark.parametrize("n", [1, 2, 300, 70_000])
def test_coder(n):
    draw = np.random.default_rng(n)
    symbols = np.unique((draw.pareto(0.7, n) * 3).astype(np.int64) % 50_000, return_inverse=True)[1]
    scale, freqs = tf.frequencies(symbols, symbols.max() + 1)
    assert freqs.min() >= 1 and freqs.sum() == 1 << scale
    block = tf.encode_block(symbols, freqs, scale)
    assert (tf.decode_block(block, freqs, scale) == symbols).all()
    for k, mark in enumerate(block["checkpoints"]):
        at = mark["step"] * block["lanes"]
        assert (tf.decode_block(block, freqs, scale, k, 3) == symbols[at : at + 3 * block["lanes"]]).all()
    with pytest.raises(ValueError):
        tf.decode_block(block | {"stream": block["stream"] + b"\0"}, freqs, scale)
    # A checkpoint with one bit changed on purpose.
    first, *rest = block["checkpoints"]
    states = bytes([first["states"][0] ^ 1]) + first["states"][1:]
    with pytest.raises(ValueError, match="damaged"):
        tf.decode_block(block | {"checkpoints": [first | {"states": states}, *rest]}, freqs, scale)


def test_ranges_decode_from_checkpoints(monkeypatch):
    draw = np.random.default_rng(9)
    symbols = draw.integers(0, 50, 500_000)
    scale, freqs = tf.frequencies(symbols, 50)
    blocks = [tf.encode_block(part, freqs, scale) for part in np.split(symbols, [200_000, 390_000])]
    for first, end in [(0, 0), (0, 1), (0, 500_000), (199_999, 200_001), (150_000, 450_000), (499_999, 500_000), (77, 78)]:
        assert (tf.decode_range(blocks, freqs, scale, first, end) == symbols[first:end]).all()
    decoded, whole = [], tf.decode_block
    monkeypatch.setattr(tf, "decode_block", lambda *given: decoded.append(whole(*given)) or decoded[-1])
    tf.decode_range(blocks, freqs, scale, 180_000, 180_010)
    assert sum(map(len, decoded)) <= (tf.EVERY + 1) * blocks[0]["lanes"]


def test_words_encode_like_whole_texts():
    with open(PATH) as file:
        encoder = tf.WordEncoder(file.read())
    plain = Tokenizer.from_file(PATH)
    draw = random.Random(11)
    texts = TEXTS + ["".join(draw.choices("ab1é \n\t.,'s!$|<>\0", k=draw.randrange(40))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_files(spark, scratch):
    with open(PATH) as file:
        tokenizer = file.read()
    plain = Tokenizer.from_str(tokenizer)
    texts = [*TEXTS, None, *("some words " * k for k in range(200))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)][::-1], "doc_id long, text string, part int")
    tf.write_tokens(docs.repartition(5), scratch + "/tokens", tokenizer, 2)
    start = 0
    rows = sorted(tf.read_tokens(spark, scratch + "/tokens").collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (start, ids)
        start += len(ids)
    some = sorted(tf.read_tokens(spark, scratch + "/tokens", (7, 150)).collect())
    assert some == rows[7:151]
    assert tf.read_tokens(spark, scratch + "/tokens", (1000, 2000)).count() == 0
    tf.write_tokens(docs.limit(0), scratch + "/none", tokenizer, 2)
    assert tf.read_tokens(spark, scratch + "/none").count() == 0
    odd = docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))
    tf.write_tokens(odd, scratch + "/odd", tokenizer, 2)
    assert [r.key for r in tf.read_tokens(spark, scratch + "/odd").collect()] == [None, None]


def test_words_of_letters_go_straight_to_the_model(monkeypatch):
    with open(PATH) as file:
        encoder, others = tf.WordEncoder(file.read()), []
    look_up = encoder._look_up_words
    monkeypatch.setattr(encoder, "_look_up_words", lambda words: others.extend(words) or look_up(words))
    text = "first unseenword Größenwahn, éçaux слово 言葉 ªº don't x2y ½ end "
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert {w.strip() for w in others} == {"first", ",", "don't", "x2y", "½", ""}
