"""Fill-in-the-middle texts against plain regular expressions, and back to the texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline.llm import fill_in_middle as fim

PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+", "word": r"[^\n \t]*[\n \t]|[^\n \t]+", "character": r"(?s:.)"}
# Texts made up for the test.
TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb\nc", "a\nb\nc\n", "é ☃. 漢字!\n𝄞𝄞 ok?\tyes\n\n", "has <S> inside\nand more\n", "<P", "<\n<S\n<P\nM>\n",
         "x" * 70_000, "long line " * 3000 + "\n" + "\n" * 500, "\x00\r\n\x0b \n", "same\ntext\n", "same\ntext\n"]
SCHEMA = "doc_id long, text string, output string, form string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 37, t, "other", None) for i, t in enumerate(TEXTS * 4)]
    return spark.createDataFrame(rows + [rows[-1], (None, "no id\nhere\n", None, None)], SCHEMA).repartition(3)


def expected(doc_id, text, unit, share, suffix_first):
    text = text or ""
    pieces = re.findall(PATTERNS[unit], text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= share:
        return doc_id, len(pieces), "plain", None, None, text
    low, high = sorted((h1 % (len(pieces) + 1), h2 % (len(pieces) + 1)))
    prefix, middle, suffix = ("".join(pieces[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if h4 % 100 < suffix_first:
        return doc_id, len(pieces), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(pieces), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit,share,suffix_first", [("line", 100, 50), ("sentence", 50, 0), ("word", 100, 100), ("character", 90, 50)])
def test_matches_regular_expressions(docs, unit, share, suffix_first):
    got = fim.fill_in_middle(docs, unit, share, suffix_first)
    want = [expected(r.doc_id, r.text, unit, share, suffix_first) for r in docs.collect()]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_outputs_give_the_texts_back(docs):
    got = fim.fill_in_middle(docs, "character").select("doc_id", fim.restored(F.col("output"), F.col("form")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=repr)


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slices_of_a_batch_agree_with_the_whole():
    texts = pa.array([t or "" for t in TEXTS])
    rest = pa.array(["psm"] * len(texts)), *(pa.array(range(k, k + len(texts)), pa.int64()) for k in (3, 700))
    whole, sliced = (fim._rearrange("word", size).func(texts, *rest) for size in (1 << 30, 5))
    assert whole.to_pylist() == sliced.to_pylist()


def test_ranks():
    rng = np.random.default_rng(1)
    for n in (0, 1, 63, 64, 65, 1000):
        symbols = rng.integers(0, 8, n).astype(np.uint8)
        matrix, ends = fim.WaveletMatrix(symbols, 3), np.arange(n + 1)
        for symbol in range(8):
            assert matrix.rank(symbol, ends).tolist() == [int((symbols[:e] == symbol).sum()) for e in ends]


def test_digests_of_documents(spark, scratch_dir):
    rows = [(1, "a\nb\n"), (2, None), (3, "<M>")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r for r in fim.middle_digests(spark, scratch_dir).collect()}
    for doc_id, text in rows:
        _, n, form, prefix, middle, output = expected(doc_id, text, "line", 100, 50)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text or "")]
        assert tuple(got[doc_id]) == (doc_id, n, form, prefix, middle, *digests)
