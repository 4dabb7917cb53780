"""SimHash groups against fingerprints and links worked out pair by pair."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from touchline.llm.components import connected_components
from touchline.llm.simhash_dedup import BITS, drop_near_copies, fingerprint, near_groups, near_links, plan_search

SCHEMA = "doc_id long, text string, fp string"


def slow_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << BITS) if value >> 63 else value


def components(values, distance):
    """Smallest value reachable, by plain search over all pairs."""
    left, found = set(values), {}
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            at = todo.pop()
            group.add(at)
            near = {x for x in left if ((x ^ at) & (2**BITS - 1)).bit_count() <= distance}
            left -= near
            todo += near
        found |= {x: frozenset(group) for x in group}
    return found


def clustered(seed, n):
    """Fingerprints made up for the test: random ones, and chains and clouds of near ones."""
    rng = np.random.default_rng(seed)
    values = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, n)]
    for start in values[:5]:
        at = start
        for _ in range(60):
            for b in rng.choice(BITS, rng.integers(1, 5), replace=False):
                at ^= 1 << int(b) if b < 63 else -(1 << 63)
            values.append(at)
    return sorted(set(values))


def test_links_connect_like_all_pairs(spark):
    values = clustered(1, 300)
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    for distance, rows in ((3, 50_000), (3, 5), (1, 50_000), (6, 50_000)):
        got = {r.node: r.component for r in connected_components(near_links(frame, distance, rows)).collect()}
        for value, group in components(values, distance).items():
            assert got.get(value, value) == min(group)


def test_plan_spends_exactly_the_pigeonholes():
    for count in (10, 10**6, 10**11):
        both = np.full((BITS, BITS), count / 4) + np.diag([count / 4] * BITS)
        for distance in (0, 1, 3, 7):
            plan = plan_search(both, count, distance)
            assert sum(t + 1 for _, t in plan) == distance + 1
            bits = [b for group, _ in plan for b in group]
            assert len(bits) == len(set(bits))
    assert len(plan_search(both, 10**11, 3)) < 4


def test_groups_of_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base.replace("word7 ", "other "), None), (9, base.upper(), "x"), (4, None, "x"), (2, " \n", "x"),
            (1, "two words", "x"), (1, "two words", "x"), (None, "Two  words", "x"), (7, "é" * 200_000 + " b c d", "x"), (8, "z " * 70_000, "x")]
    got = near_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    prints = [slow_fingerprint(t) for _, t, _ in rows]
    assert [fingerprint(t) for _, t, _ in rows] == prints
    groups = components(prints, 3)
    least = {p: min(i for (i, _, _), q in zip(rows, prints) if q in groups[p] and i is not None) for p in prints}
    assert sorted(map(tuple, got), key=repr) == sorted(((i, p, least[p]) for (i, _, _), p in zip(rows, prints)), key=repr)
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_groups(docs).count() == 0 and drop_near_copies(docs).count() == 0
