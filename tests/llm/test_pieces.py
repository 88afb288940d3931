"""Equal to the library's own encoding, and exact round trips."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tally.llm import pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = [
    "", " ", "a", "  a  b ", "Hello, world!!", "aaaaaaaaaaaa bbbbbbb", "responsibility ▁representation▁", "x\ty\nz\r\n  end",
    "日本語のテキスト \U0001f600\U0001f680é", "a\0b \0", "----------------------", "............,,,,", " " * 40 + "x", "<s> </s> <0x0A> <unk>",
    "includegraphics{} int main(void) { return 0; }", "Ünïcödé ßtraße, ñandú; ção.", "word. word, word: word",
]


@pytest.fixture(scope="module")
def model():
    with open(PATH, "rb") as file:
        return file.read()


def test_equals_library(model):
    sp = SentencePieceProcessor(model_file=PATH)
    draw = random.Random(12)
    texts = TEXTS + ["".join(draw.choices("abcdefinorst  .,é", k=60)) for _ in range(3000)]
    texts += ["".join(draw.choices("aab▁ \n=-", k=30)) for _ in range(1000)]
    texts += [sp.decode(draw.choices(range(300, 32000), k=20)) for _ in range(2000)]
    encoder = pieces.PieceEncoder(pieces.PieceModel(model))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<i4").tolist() == sp.encode(text), repr(text)


def test_round_trip(spark, model):
    rows = [(t, t, None, "x") for t in [*TEXTS, None, "long " * 50_000]]
    docs = spark.createDataFrame(rows, "text string, body string, doc_id long, ids string")
    coded = pieces.encode_pieces(docs, model, "body")
    for r in coded.select("text", "ids", "exact", pieces.decode_pieces(F.col("ids"), model).alias("back")).collect():
        assert r.back == (r.text or "").replace("▁", " ")
        assert r.exact and (r.text or r.ids == [])
    assert coded.limit(0).count() == 0
