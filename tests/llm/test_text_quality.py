"""The Kneser-Ney tables against a model counted in dictionaries, and the verdicts on made-up texts."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import exp, log

import numpy as np
import pytest

from touchline.llm.text_quality import discounts, drop_low_quality, perplexities

# Texts made up for the test.
TRUSTED = ["the cat sat on the mat", "the dog sat", "a cat and a dog", "the cat sat on the mat", "é dort"]
OTHERS = ["the cat", "zzz!", "", None, "and the dog é"]


def slow_model(texts, order):
    """p(gram) by the textbook recursion over byte strings."""
    tables = [Counter()]
    for t in texts:
        data = b"\0" * (order - 1) + t.encode()
        tables[0].update(data[i : i + order] for i in range(len(data) - order + 1))
    for _ in range(order - 1):
        tables.append(Counter(g[1:] for g in tables[-1]))
    found = []
    for table in tables:
        cuts = discounts([sum(n == k for n in table.values()) for k in (1, 2, 3, 4)])
        contexts = defaultdict(list)
        for g, n in table.items():
            contexts[g[:-1]].append(n)
        found.append((table, cuts, contexts))

    def p(gram, level=0):
        if not gram:
            return 1 / 256
        table, cuts, contexts = found[level]
        lower, seen = p(gram[1:], level + 1), contexts.get(gram[:-1])
        if not seen:
            return lower
        own = table[gram] - cuts[min(table[gram], 3) - 1] if table[gram] else 0
        return (own + sum(cuts[min(n, 3) - 1] for n in seen) * lower) / sum(seen)

    return p


@pytest.mark.parametrize("order,block_bytes", [(3, 1 << 20), (5, 10), (1, 10)])
def test_perplexities_match_a_plain_model(spark, order, block_bytes):
    rows = [((i, t), True) for i, t in enumerate(TRUSTED)] + [((10 + i, t), None) for i, t in enumerate(OTHERS)]
    docs = spark.createDataFrame(rows, "doc struct<id: long, text: string>, trusted boolean").repartition(3)
    got = {r.doc.id: r.perplexity for r in perplexities(docs, ['id'], order, block_bytes).collect()}
    p = slow_model(TRUSTED, order)
    assert len(got) == len(rows)
    for (i, text), _ in rows:
        data = b"\0" * (order - 1) + (text or "").encode()
        logs = [log(p(data[k : k + order])) for k in range(len(data) - order + 1)]
        assert got[i] == (pytest.approx(exp(-sum(logs) / len(logs))) if logs else None)


def test_probabilities_of_all_bytes_sum_to_one():
    p = slow_model(TRUSTED, 3)
    assert sum(p(b"th" + bytes([b])) for b in range(256)) == pytest.approx(1)


def test_junk_goes_and_clean_documents_stay(spark):
    rng = np.random.default_rng(0)
    words = ["lorum", "peta", "mikon", "tel", "vonara", "radul"]
    clean = [(i, " ".join(rng.choice(words, 50)), ["xx", None][i % 9 == 0], 0.5) for i in range(300)]
    junk = [(1000 + i, "#$%&" * 50 + str(i), "xx", 0.5) for i in range(5)]
    odd = [(None, None, None, None), (2000, "", "xx", None), (2001, "%%##" * 9, "yy", None), (7, clean[7][1], "xx", 0.5)]
    docs = spark.createDataFrame(clean + junk + odd, "doc_id long, text string, lang string, perplexity double")
    labels = spark.createDataFrame([(i, 1) for i in range(150)] + [(7, 1), (None, 1), (1000, 0), (1001, None)], "doc_id long, quality int")
    kept = drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(clean + odd, key=repr)
    assert drop_low_quality(docs.limit(0), labels).count() == 0
    assert drop_low_quality(docs, labels.limit(0)).count() == docs.count()


@pytest.mark.parametrize("size", [100, 1000])
def test_repeated_words_go_and_unseen_good_texts_stay(spark, size):
    # Sentences and junk made up for the test.
    rng = np.random.default_rng(1)
    parts = ["lo", "rum", "pe", "ta", "mi", "kon", "tel", "vo", "na", "ra", "dul", "es", "ti", "gor", "une"]
    chances = np.arange(len(parts), 0, -1.0) ** 2 / sum(np.arange(len(parts), 0, -1.0) ** 2)
    word = lambda p=None: "".join(rng.choice(parts, rng.integers(1, 4), p=p))
    good = [(i, " ".join(word(chances) for _ in range(80)), ["xx", "yy"][i % 10 == 0]) for i in range(size)]
    junk = [(size + i, " ".join([word() + word()] * 60), ["xx", "yy"][i % 10 == 0]) for i in range(size // 2)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < size)) for i in range(0, size + size // 2) if i % 4], "doc_id long, quality int")
    kept = {r.doc_id for r in drop_low_quality(docs, labels).select("doc_id").collect()}
    assert sum(i in kept for i, *_ in good) >= 0.95 * len(good)
    assert sum(i in kept for i, *_ in junk) <= 0.2 * len(junk)
