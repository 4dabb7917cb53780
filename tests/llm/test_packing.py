"""Packing against the tokenizer library, and against packings found item by item."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm.byte_bpe import ByteBpe, default_tokenizer_file
from touchline.llm.packing import pack_documents, plan_packing

# Texts made up for the test.
TEXTS = ["", None, " ", "plain words, and more", "tabs\t\tand \n\n lines  ", "é☃漢字 it's <|endoftext|> 12345", "z" * 5000,
         "many words here " * 3000, "a b c " * 400, "\x1c\x85\xa0  x", "x" * 341, "same", "same"]
QUOTING = ["<|endoftext|>", "a  <|endoftext|>  b", "<|endoftext|><|endoftext|>\n\n", "x <|endoftext|> y", "<|endoftext| >"]


def library_ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_are_the_library_s():
    rng = np.random.default_rng(0)
    letters = list("ab  \n\t'sdrevlmt12é☃漢!?,. \x85")
    texts = TEXTS + QUOTING + ["".join(rng.choice(letters, 60)) for _ in range(500)]
    bpe = ByteBpe(default_tokenizer_file())
    assert [bpe.encode(t).tolist() for t in texts] == library_ids(texts)


@pytest.mark.parametrize("capacity", [1024, 64, 2])
def test_pieces_tile_documents_and_sequences(spark, capacity):
    docs = spark.createDataFrame([(i if i < 12 else 11, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    rows = pack_documents(docs.repartition(3), default_tokenizer_file(), capacity).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= capacity
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, ids))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, ids in enumerate(library_ids(TEXTS[:11])):
        pieces = sorted(by_doc[doc_id])
        assert sum((p[2] for p in pieces), []) == [*ids, 2]
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert all(len(p[2]) == capacity for p in pieces[1:])
        assert [p[1] for p in pieces] == [sum(len(q[2]) for q in pieces[:n]) for n in range(len(pieces))]
    assert len(by_doc[11]) == 2 * len([*library_ids(["same"])[0], 2][::capacity])
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity


def one_by_one(lengths, capacity):
    """Sequences that best fit needs, longest piece first."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting, default=capacity)
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def test_runs_pack_like_single_pieces():
    rng = np.random.default_rng(1)
    for capacity in (1, 2, 3, 10, 64, 100):
        for n in (0, 1, 7, 300):
            lengths = rng.integers(1, capacity + 1, n) if n % 2 else rng.integers(1, capacity // 2 + 2, n).clip(max=capacity)
            counts = np.bincount(lengths, minlength=capacity + 1)
            places = plan_packing(counts, capacity)
            fill, seen = {}, 0
            for length in range(1, capacity + 1):
                own = places[places[:, 0] == length]
                for (_, first, sequence, offset), end in zip(own, [*own[1:, 1], counts[length]]):
                    for k in range(end - first):
                        fill.setdefault(sequence + k, []).append((offset, length))
                        seen += 1
            assert seen == n
            for held in fill.values():
                held.sort()
                assert [o for o, _ in held] == [sum(x for _, x in held[:i]) for i in range(len(held))]
                assert sum(x for _, x in held) <= capacity
            assert len(fill) <= one_by_one(lengths, capacity) + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
