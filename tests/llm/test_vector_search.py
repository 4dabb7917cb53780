"""Top-k search against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import vector_search
from touchline.llm.vector_search import build_pages, nearest, search_pages, usable, whole_numbers


@pytest.mark.parametrize("tree_rows,page_rows,query_rows", [(20_000, 2048, 5000), (60, 8, 5000), (200, 8, 3)])
def test_matches_all_pairs(spark, monkeypatch, tree_rows, page_rows, query_rows):
    monkeypatch.setattr(vector_search, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(vector_search, "PAGE_ROWS", page_rows)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", query_rows)
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.2, (700, 6)).round(1)
    vectors[100:300] = vectors[7]  # a vector that many rows share
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(700, None, 0), (750, [0.1, None, 0.0, 0.0, 0.0, 0.0], 0), (800, [float("nan")] * 6, 0), (850, [float("inf")] * 6, 0), (None, [0.1] * 6, 0),
           (900, [0.5, 0.5], 0), (901, [0.1, -0.5], 0), (950, [], 0), (0, rows[0][1], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int").where(usable("embedding"))
    got = nearest(frame.select("vec_id", whole_numbers("embedding").alias("vector")), F.col("vec_id") % 50 == 0, 5)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = sorted((-scores[i], i) for i in range(700) if i != q)[:5]
        assert found.pop(q) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert found == {900: [(1, 901, 128 * 25 - 128 * 128)]}


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert nearest(frame, F.col("vec_id") % 50 == 0, 5).count() == 0


def test_stored_bounds_spare_pages():
    # Two thousand points in twenty clumps.
    rng = np.random.default_rng(0)
    points = (rng.normal(0, 200, (20, 8))[rng.integers(0, 20, 2000)] + rng.normal(0, 5, (2000, 8))).round()
    longest = (points**2).sum(1).max()
    opened = []

    class Watched(list):
        def __getitem__(self, page):
            opened.append(page)
            return super().__getitem__(page)

    pages = Watched(build_pages(np.arange(2000), vector_search._lifted(points, longest)))
    for q in range(0, 2000, 50):
        scores = points @ points[q]
        best = sorted((-scores[i], i) for i in range(2000) if i != q)[:5]
        assert search_pages(pages, points[q], q, 5, longest) == [(-s, i) for s, i in best]
    assert len(pages) > 5 and len(opened) < 40 * len(pages)
