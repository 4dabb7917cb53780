"""Sums for every context limit against lengths counted one by one."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from touchline.llm.byte_bpe import default_tokenizer_file
from touchline.llm.token_counts import length_histogram, limits_table


def test_every_limit(spark):
    texts = [None, "", "one", "one", "two words", "a b c d e", "x y " * 2000, "many words " * 300]
    docs = spark.createDataFrame([(i % 3, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    lengths = [len(Tokenizer.from_file(default_tokenizer_file()).encode(t or "").ids) for t in texts]
    rows = {r.context_limit: r for r in limits_table(length_histogram(docs, default_tokenizer_file())).collect()}
    assert rows.keys() == set(lengths)
    for limit, r in rows.items():
        assert r.documents == lengths.count(limit)
        assert r.documents_longer == sum(n > limit for n in lengths)
        assert r.tokens_longer == sum(n for n in lengths if n > limit)
        assert r.share_within == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
        assert r.tokens_total == sum(lengths)
        assert r.tokens_truncated == sum(min(n, limit) for n in lengths)
    assert limits_table(length_histogram(docs.limit(0), default_tokenizer_file())).count() == 0
