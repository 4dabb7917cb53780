"""Exact duplicate groups against a plain dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from touchline.llm.exact_dedup import drop_exact_copies, exact_groups, grow_directory

# Rows made up for the test: copies that differ in white space, nulls, empties, a repeated row and a repeated id.
ROWS = [(1, "a b c", "x"), (2, "a  b\tc", "y"), (3, "abc", None), (4, None, "x"), (5, "", "x"), (6, " \n", "x"),
        (7, "a b", "x"), (7, "a b", "x"), (8, "ab", "x"), (8, "other", "x"), (None, "other", "x"),
        (9, "long " * 40_000, "x"), (10, "long" * 40_000, "x"), (11, "é" * 5, "x"), (12, "é é é é é", None)]
SCHEMA = "doc_id long, text string, hash string"


def expected(rows):
    groups = {}
    for n, (doc_id, text, _) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, n, doc_id))
    out = []
    for content, members in groups.items():
        sha = hashlib.sha256(content.encode()).hexdigest()
        best = min(members)
        out += [(m[4], best[4], len(members), m is best, sha) for m in members]
    return out


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def test_groups_match_a_dictionary(spark):
    for capacity in (1, 1 << 25):
        got = exact_groups(spark.createDataFrame(ROWS, SCHEMA).repartition(3), capacity).collect()
        assert ordered(got) == ordered(expected(ROWS))


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r[0]) for r in expected(ROWS) if r[3])


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_groups(docs).count() == 0 and drop_exact_copies(docs).count() == 0


def test_directory_doubles_until_buckets_fit():
    loads = np.array([9, 0, 0, 0, 1, 1, 1, 1])
    slots = grow_directory(loads, 3)
    assert len(slots) == 8 and len(set(slots[4:])) == 2
    assert grow_directory(loads, 100).tolist() == [0]
    for capacity in (1, 2, 4, 13):
        slots = grow_directory(loads, capacity)
        width = len(loads) // len(slots)
        held = np.zeros(slots.max() + 1)
        counts = np.zeros(slots.max() + 1)
        np.add.at(held, np.repeat(slots, width), loads)
        np.add.at(counts, np.repeat(slots, width), 1)
        assert all(h <= capacity or c == 1 for h, c in zip(held, counts))
