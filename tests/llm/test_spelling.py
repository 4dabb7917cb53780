"""Spelling variants against a comparison of all words, and word counts against a plain counter."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from touchline.llm.spelling import TrieNodes, count_words, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> list[tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * n else None
        rows[word] = len(others)
    out = []
    for word, n in counts.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        out.append((word, forms[word], root, n, rows[word], counts.get(forms[word]) if forms[word] is not None else None))
    return sorted(out, key=repr)


def some_words(seed: int) -> dict[str, int]:
    """Words made up of few letters, so that most have neighbours and many repeat a letter in a row."""
    rng = np.random.default_rng(seed)
    words = {"".join(rng.choice(list("aabé𝄞"), n)) for n in rng.integers(1, 9, 300)} | {"", "a", "aa", "aaa", "x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499}
    return {w: int(rng.choice([3, 3, 6, 7, 12, 30, 100])) for w in sorted(words)}


@pytest.mark.parametrize("seed", range(3))
def test_neighbours_match_a_comparison_of_all_words(spark, seed):
    counts = some_words(seed)
    rows = [(w, n, "x", None) for w, n in counts.items()] + [(None, 5, "x", None)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long, head string, form string").repartition(4))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(counts)


def test_repeated_and_missing_words(spark):
    got = spelling_variants(spark.createDataFrame([("hello", 3), ("hello", 4), ("hallo", 3)], "word string, n long"))
    assert sorted(map(tuple, got.collect())) == [("hallo", "hello", "hello", 3, 1, 7), ("hello", None, "hello", 7, 1, None)]
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts(spark):
    texts = [None, "", "Hello hello HELLO, ÉCOLE École écoles", "éCOLE ÉCOLE don't Don't shorts", "shorts-shorts " + "a" * 50_000 + " hello", "漢字words words9words"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    for length, n in ((5, 3), (1, 1)):
        assert {r.word: r.n for r in count_words(docs, length, n).collect()} == {w: c for w, c in counts.items() if len(w) >= length and c >= n}


def test_nodes_are_equal_for_equal_beginnings():
    words = sorted(some_words(9))
    trie, node_of = TrieNodes(3), {}
    for word in words:
        nodes = trie.of(word)
        assert len(nodes) == len(word) + 1
        for i, node in enumerate(nodes[:20]):
            assert node_of.setdefault(word[:i], node) == node
    assert len(set(node_of.values())) == len(node_of)
