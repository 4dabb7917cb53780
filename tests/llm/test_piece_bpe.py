"""Encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from touchline.llm.piece_bpe import PieceBpe, decode_ids, encode_texts, encoding_digests, read_model

# Texts made up for the test.
TEXTS = ["", " ", "   a  b\tc\n é☃  ", "plain words, and more", "</s> <s> <unk> <0x0A>", "▁ x▁y", "漢字 и русский", "a" * 3000, "ab" * 2000,
         "\x00\x01", "word " * 5000, "\n\n\n", "é ‍👩‍👩‍👧", "!!??***$$$", "same", "same"]


@pytest.fixture(scope="module")
def bpe():
    return PieceBpe(read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def test_matches_the_library(bpe):
    rng = np.random.default_rng(0)
    letters = list("aaeeinorstthl   dcum.,'!-\n012é漢☃") + ["ing", "tion", "the ", "  ", "▁"]
    texts = TEXTS + ["".join(rng.choice(letters, n)) for n in rng.integers(1, 80, 4000)]
    for text in texts:
        ids = bpe.encode(text)
        assert ids == [*bpe.library.encode(text), 2], repr(text)
        assert bpe.decode(ids) == bpe.library.decode(ids), repr(text)
    assert bpe.encode(None) == [2]


def test_broken_bytes_decode_like_the_library(bpe):
    for ids in ([3 + 0xC3], [3 + 0xE6, 3 + 0xBC, 300], [300, 3 + 0xFF, 3 + 0x41, 2]):
        assert bpe.decode(ids) == bpe.library.decode(ids)


def test_columns_and_digests(spark, bpe):
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, None), (None, "x")], "doc_id long, text string").selectExpr("*", "text as n_tokens")
    rows = docs.select("text", encode_texts(model)("text").alias("ids")).select("*", decode_ids(model)("ids").alias("back")).collect()
    assert all(r.ids == bpe.encode(r.text) and r.back == bpe.decode(r.ids) for r in rows)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(d, len(i := bpe.encode(t)), digest(" ".join(map(str, i))), digest(bpe.decode(i))) for d, t, _ in docs.collect()]
    assert sorted(map(tuple, encoding_digests(docs, model).collect()), key=repr) == sorted(expected, key=repr)
    assert encoding_digests(docs.limit(0), model).count() == 0
