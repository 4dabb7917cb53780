"""Queries without result SQL, against brute-force versions computed in Python."""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd

from touchline.plans import ingest, landing, reports


def _valid(text) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


def test_approx_distinct_shooters_within_five_percent(spark, sf001):
    got = reports.approx_distinct_shooters(spark, sf001).toPandas().set_index(["league_id", "season_id"]).shooters
    shots = ingest.staged_shots(spark, sf001).toPandas()
    matches = ingest.staged_matches(spark, sf001).toPandas()[["id", "league_id", "season_id"]]
    joined = shots.merge(matches, left_on="match_id", right_on="id")
    exact = joined.dropna(subset=["player_id"]).groupby(["league_id", "season_id"]).player_id.nunique()
    assert set(got.index) >= set(exact.index)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_xg_quartiles_rank_within_one_percent(spark, sf001):
    got = reports.xg_percentiles_by_situation(spark, sf001).toPandas()
    shots = ingest.staged_shots(spark, sf001).toPandas().dropna(subset=["xg"])
    for r in got.itertuples():
        values = np.sort(shots[shots.situation.isna()].xg if r.situation is None else
                         shots[shots.situation == r.situation].xg)
        assert r.shots == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_typed_shot_fields_count_failed_casts(spark, sf001):
    got = reports.typed_shot_fields(spark, sf001).toPandas()
    feed = pd.read_parquet(f"{sf001}/shot_feeds.parquet")
    expected = 0
    rows = 0
    for payload in feed.payload[feed.payload.map(_valid)]:
        doc = json.loads(payload)
        for side in ("h", "a"):
            for s in doc.get(side) or []:
                rows += 1
                for field, kind in (("minute", int), ("xG", float), ("player_id", int)):
                    text = s.get(field)
                    if text is None:
                        continue
                    try:
                        kind(text)
                    except ValueError:
                        expected += 1
    assert len(got) == rows
    assert int(got.bad.sum()) == expected


def _decode(arg: str) -> str:
    return re.sub(r"\\x([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), arg)


def test_page_payloads_match_python_decoding(spark, sf001):
    got = {r.page_id: r for r in landing.extract_page_payloads(spark, sf001).collect()}
    pages = pd.read_parquet(f"{sf001}/feed_pages.parquet")
    for p in pages.itertuples():
        kind = re.search(r"(?:^|/)(league|match)/", p.url)
        var = {"league": "datesData", "match": "shotsData"}[kind.group(1)] if kind else None
        expected = None
        if p.html is not None and p.status == 200 and var:
            m = re.search(r"var\s+" + var + r"\s*=\s*JSON\.parse\(\s*'([^']*)'\s*\)", p.html)
            if m:
                try:
                    expected = json.loads(_decode(m.group(1)))
                except ValueError:
                    expected = None
        row = got[p.page_id]
        if expected is None:
            assert row.payload is None and row.error
        else:
            assert row.error is None and json.loads(row.payload) == expected
