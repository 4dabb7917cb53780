"""Shared passages against a search for every window of every item, and their removal."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import decontamination as dc

ITEM_SCHEMA, DOC_SCHEMA = "item_id long, text string, words string", "doc_id long, text string, items string, n_words long"


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        known = words(item)
        size = min(window, len(known))
        windows = {tuple(known[i : i + size]) for i in range(len(known) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item_id)
    return len(own), hit, sorted(str(i) for i in found if i is not None)


def some_rows(seed):
    """Texts made up of few words, so that runs of them repeat within and across items."""
    rng = np.random.default_rng(seed)
    text = lambda n: " ".join(rng.choice(["a", "B", "c-d", "É", "7,"], n, p=[0.5, 0.2, 0.1, 0.1, 0.1]))
    items = [(i, text(n)) for i, n in enumerate([1 + seed, 3, 5, 8, 13, 40, 40, 2])] + [(3, text(6)), (50, None), (51, " .. "), (None, "7 7 7 7")]
    items += [(60, items[4][1]), items[5]]
    docs = [(i, text(n)) for i, n in enumerate(rng.integers(0, 60, 60))]
    docs += [(100, None), (101, ""), (102, "?!"), (103, items[5][1]), (103, items[5][1]), (None, "x " + items[6][1]), (104, "z " * 50_000 + items[5][1])]
    return items, docs


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_a_search_for_every_window(seed):
    items, docs = some_rows(seed % 20)
    window = 4 + seed % 3
    automaton = dc.SuffixAutomaton([(i, [w.encode() for w in words(t)]) for i, t in items if words(t)], window)
    for _, text in docs[:-1]:
        n, spans, found = automaton.find(text or "")
        hit = {w for a, b in spans for w in range(a, b + 1)}
        assert (n, hit, sorted(str(i) for i in found if i is not None)) == expected(text, items, window), text
        assert all(b + 1 < c for (_, b), (c, _) in zip(spans, spans[1:]))


@pytest.mark.parametrize("automaton_words", [100_000, 30])
def test_leaks_of_a_table(spark, automaton_words):
    items, docs = some_rows(3)
    got = dc.find_leaks(spark.createDataFrame([(*d, None, -1) for d in docs], DOC_SCHEMA),
                        spark.createDataFrame([(*i, None) for i in items], ITEM_SCHEMA), 6, automaton_words)
    rows = [(r.doc.doc_id, r.n_words, {w for s in r.spans for w in range(s["first"], s["last"] + 1)}, r["items"]) for r in got.collect()]
    assert sorted(rows, key=repr) == sorted(((i, *expected(t, items, 6)) for i, t in docs), key=repr)


def test_pieces_of_long_items_keep_every_window(monkeypatch, spark):
    monkeypatch.setattr(dc, "PIECE_WORDS", 7)
    text = " ".join(f"w{i}" for i in range(30))
    for n in (1, 3, 4, 7, 10, 11, 30):
        item = " ".join(text.split()[:n])
        import pyarrow as pa

        batch = pa.RecordBatch.from_pydict({"item_id": ["1"], "text": [item]})
        pieces = [p for b in dc._pieces(4)(iter([batch])) for p in b.column("words").to_pylist()]
        size = min(4, n)
        windows = [tuple(p[i : i + size]) for p in pieces for i in range(len(p) - size + 1)]
        own = item.encode().split()
        assert windows == [tuple(own[i : i + size]) for i in range(n - size + 1)]


def test_texts_are_split_alike_in_chunks(monkeypatch):
    text = "Ab, é漢 c3 " * 50 + "Zz"
    whole = [w.encode() for w in words(text)]
    for size in (1, 2, 7, 1 << 20):
        monkeypatch.setattr(dc, "CHUNK_BYTES", size)
        assert [w for chunk in dc.words_of(text) for w in chunk] == whole


def test_removal(spark):
    items = spark.createDataFrame([(1, "one two three four", None), (2, "Ten!", None)], ITEM_SCHEMA)
    docs = [(1, "Keep. One, two; three - four? keep more words, and these", "x", 1), (2, "one two three four five", "x", 1), (3, None, None, None),
            (4, "nothing here", "x", 2), (5, "a b c ten d e", "x", 2), (6, "", "x", 2)]
    table = spark.createDataFrame(docs, DOC_SCHEMA)
    got = dc.remove_leaks(table, items, window=3)
    assert got.columns == table.columns
    assert {r.doc_id: r.text for r in got.collect()} == {
        1: "Keep. ? keep more words, and these", 3: None, 4: "nothing here", 5: "a b c  d e", 6: ""}
    longer = dc.remove_leaks(table, items, window=3, longest=1, coverage=1)
    assert {r.doc_id: r.text for r in longer.collect()} == {
        1: "Keep. ? keep more words, and these", 2: " five", 3: None, 4: "nothing here", 5: "a b c ten d e", 6: ""}


def test_empty_tables(spark):
    items, docs = spark.createDataFrame([], ITEM_SCHEMA), spark.createDataFrame([(1, "a b", None, 1)], DOC_SCHEMA)
    assert [tuple(r)[1:] for r in dc.find_leaks(docs, items).collect()] == [(2, [], [])]
    assert dc.find_leaks(docs.limit(0), items).count() == 0


def test_digests_of_documents(spark, scratch_dir):
    items, docs = some_rows(5)
    items = [(i, t) for i, t in items if i is not None]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    want = []
    for doc_id, text in docs:
        n, hit, found = expected(text, items, 10)
        want.append((doc_id, n, len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit)))
    assert sorted(map(tuple, dc.benchmark_leaks(spark, scratch_dir).collect()), key=repr) == sorted(want, key=repr)
