"""Landing, upserts, incremental tables, backfills and page extraction."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F
from touchline.plans import landing as L
from touchline.sources import landing, pages

T0 = dt.datetime(2024, 1, 1)


def _feeds(spark, rows):
    return spark.createDataFrame(rows, "match_id long, fetch_id long, fetched_at timestamp_ntz, payload string")


def _t(h):
    return T0 + dt.timedelta(hours=h)


# Made-up payloads for the test; one is deliberately truncated.
ROWS = [
    (1, 10, _t(0), '{"h": []}'), (1, 11, _t(2), '{"h": [], "a": []}'), (1, 12, _t(3), '{"h": ['),
    (2, 20, _t(1), '{"a": []}'), (2, 21, _t(1), '{"a": [], "h": []}'), (3, 30, _t(5), '{}'),
]


def test_upsert_without_and_with_refresh(spark):
    feeds = _feeds(spark, ROWS)
    first = {r.match_id: r.fetch_id for r in L.upsert_shot_payloads(None, feeds, refresh=False).collect()}
    assert first == {1: 10, 2: 20, 3: 30}
    last = {r.match_id: r.fetch_id for r in L.upsert_shot_payloads(None, feeds, refresh=True).collect()}
    assert last == {1: 11, 2: 21, 3: 30}
    target = L.upsert_shot_payloads(None, feeds.where("match_id = 1"), refresh=False)
    batch = _feeds(spark, [(1, 13, _t(9), '{"h": []}'), (4, 40, _t(9), '{"a": []}')])
    kept = {r.match_id: r.fetch_id for r in L.upsert_shot_payloads(target, batch, refresh=False).collect()}
    assert kept == {1: 10, 4: 40}
    replaced = {r.match_id: r.fetch_id for r in L.upsert_shot_payloads(target, batch, refresh=True).collect()}
    assert replaced == {1: 13, 4: 40}


def test_keyed_writes_are_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "payloads")
    feeds = _feeds(spark, ROWS)
    L.run_upsert_shot_payloads(spark, path, feeds, refresh=True)
    once = sorted(tuple(r) for r in spark.read.parquet(path).drop("bucket").collect())
    L.run_upsert_shot_payloads(spark, path, feeds, refresh=True)
    twice = sorted(tuple(r) for r in spark.read.parquet(path).drop("bucket").collect())
    assert once == twice and len(once) == 3
    later = _feeds(spark, [(2, 22, _t(8), '{"h": []}')])
    L.run_upsert_shot_payloads(spark, path, later, refresh=True)
    rows = {r.match_id: r.fetch_id for r in spark.read.parquet(path).collect()}
    assert rows == {1: 11, 2: 22, 3: 30}


def test_land_match_feeds_first_or_last(spark, sf001):
    first = L.land_match_feeds(spark, sf001, refresh=False).toPandas()
    last = L.land_match_feeds(spark, sf001, refresh=True).toPandas()
    raw = spark.read.parquet(f"{sf001}/match_feeds.parquet").toPandas().sort_values(["fetched_at", "fetch_id"])
    expected_first = raw.groupby(["league_id", "season_id"]).head(1).set_index(["league_id", "season_id"]).fetch_id
    expected_last = raw.groupby(["league_id", "season_id"]).tail(1).set_index(["league_id", "season_id"]).fetch_id
    assert first.set_index(["league_id", "season_id"]).fetch_id.sort_index().tolist() == expected_first.sort_index().tolist()
    assert last.set_index(["league_id", "season_id"]).fetch_id.sort_index().tolist() == expected_last.sort_index().tolist()


def test_run_land_match_feeds_rerun_adds_nothing(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "landed")
    L.run_land_match_feeds(spark, sf001, path)
    n = spark.read.parquet(path).count()
    L.run_land_match_feeds(spark, sf001, path)
    assert spark.read.parquet(path).count() == n


def test_register_dimension_keeps_ids(spark):
    existing = spark.createDataFrame([(3, "A"), (7, "B")], "league_id long, name string")
    names = spark.createDataFrame([("B",), ("C",), ("D",), ("C",), ("b",)], "name string")
    out = {r.name: (r.league_id, r.is_new) for r in landing.register_dimension(existing, names, "league_id").collect()}
    assert out["A"] == (3, False) and out["B"] == (7, False)
    new_ids = sorted(v[0] for k, v in out.items() if v[1])
    assert new_ids == [8, 9, 10] and len(out) == 5


def test_incremental_append(spark):
    schema = "k int, v int"
    target = spark.createDataFrame([(1, 1), (1, 2)], schema)
    source = spark.createDataFrame([(1, 9), (2, 5)], schema)
    kept = sorted(tuple(r) for r in landing.incremental_append(target, source, ["k"]).collect())
    assert kept == [(1, 1), (1, 2), (2, 5)]
    rebuilt = sorted(tuple(r) for r in landing.incremental_append(target, source, ["k"], refresh=True).collect())
    assert rebuilt == [(1, 9), (2, 5)]


def test_backfill_resumes_from_mark(spark, scratch_dir):
    rows = [(i, i, dt.datetime(2018, 1, 1) + dt.timedelta(days=3 * i)) for i in range(60)]
    source = spark.createDataFrame(rows, "fetch_id long, match_id long, fetched_at timestamp_ntz")
    target = os.path.join(scratch_dir, "target")
    source.where(F.col("fetched_at") <= dt.datetime(2018, 2, 1)).withColumn(
        "period", F.lit(None).cast("timestamp_ntz")).write.parquet(target)
    first = landing.insert_by_period(spark, source, target, "fetched_at", "2018-01-01", "2018-06-01", "week", max_slices=3)
    assert first == 3
    landing.insert_by_period(spark, source, target, "fetched_at", "2018-01-01", "2018-06-01", "week")
    out = spark.read.parquet(target).toPandas()
    expected = [r for r in rows if r[2] < dt.datetime(2018, 6, 1)]
    assert sorted(out.fetch_id) == [r[0] for r in expected]
    assert out.fetch_id.is_unique


def test_page_payload_round_trip(spark):
    # Made-up page: the payload is written the way feed pages escape it.
    payload = '{"h": [{"id": "1", "player": "Ren\\u00e9 O\'Neil", "xG": "0.1"}], "a": []}'
    escaped = "".join(f"\\x{ord(c):02X}" if c in '{}[]":,\'' else c for c in payload)
    html = f"<html><script>var other = JSON.parse('[]');</script><script>\n\tvar shotsData\t=  JSON.parse('{escaped}');\n</script></html>"
    rows = [(1, "https://x.test/match/1?ref=a", 200, html), (2, "x.test/match/2", 200, "<html></html>"),
            (3, "http://x.test/league/L/2019", 503, None), (4, "x.test/match/4", 200, html.replace("0.1\\x22\\x7D", ""))]
    df = spark.createDataFrame(rows, "page_id long, url string, status int, html string")
    out = {r.page_id: r for r in pages.extract_payloads(df).collect()}
    import json

    assert out[1].var_name == "shotsData" and out[1].error is None
    assert json.loads(out[1].payload) == json.loads(payload)
    assert out[2].payload is None and out[2].error
    assert out[3].var_name == "datesData" and out[3].error
    assert out[4].payload is None and out[4].error


def test_ingest_jobs_write_tables_and_reruns_change_nothing(spark, sf0001, scratch_dir):
    from touchline.plans import ingest

    def snapshot(paths):
        return {k: sorted(map(tuple, spark.read.parquet(p).collect())) for k, p in paths.items()}

    matches = ingest.run_match_ingest(spark, sf0001, scratch_dir)
    shots = ingest.run_shot_ingest(spark, sf0001, scratch_dir)
    before = snapshot({**matches, **shots})
    assert set(before) == {"match", "team", "league", "season", "match_checks", "shot_quarantine", "shot", "player"}
    assert len(before["match"]) == ingest.staged_matches(spark, sf0001).count()
    assert all(r[-1] >= 0 for r in before["match_checks"])
    ingest.run_match_ingest(spark, sf0001, scratch_dir)
    ingest.run_shot_ingest(spark, sf0001, scratch_dir)
    assert snapshot({**matches, **shots}) == before


def test_backfill_by_month(spark, scratch_dir):
    rows = [(i, i, dt.datetime(2018, i, 1)) for i in range(1, 8)]
    source = spark.createDataFrame(rows, "fetch_id long, match_id long, fetched_at timestamp_ntz")
    target = os.path.join(scratch_dir, "monthly")
    n = landing.insert_by_period(spark, source, target, "fetched_at", "2018-01-01", "2018-06-01", "month")
    out = spark.read.parquet(target).orderBy("fetch_id").collect()
    # Slices (Jan, Feb], (Feb, Mar], ... up to the stop; rows at or after the stop stay out.
    assert n == 5
    assert [r.fetch_id for r in out] == [2, 3, 4, 5]
    assert all(r.period < r.fetched_at for r in out)


def test_write_incremental_appends_absent_keys_then_marks_them(spark, scratch_dir):
    table, keys = os.path.join(scratch_dir, "rows"), os.path.join(scratch_dir, "keys")
    schema = "k int, v int"
    first = spark.createDataFrame([(1, 1), (1, 2), (2, 3)], schema)
    landing.write_incremental(spark, table, keys, first, ["k"])
    assert sorted(tuple(r) for r in spark.read.parquet(table).drop("bucket").collect()) == [(1, 1), (1, 2), (2, 3)]
    second = spark.createDataFrame([(1, 9), (3, 4)], schema)
    landing.write_incremental(spark, table, keys, second, ["k"])
    assert sorted(tuple(r) for r in spark.read.parquet(table).drop("bucket").collect()) == [(1, 1), (1, 2), (2, 3), (3, 4)]
    landing.write_incremental(spark, table, keys, second, ["k"])
    assert spark.read.parquet(table).count() == 4
    landing.write_incremental(spark, table, keys, second, ["k"], refresh=True)
    assert sorted(tuple(r) for r in spark.read.parquet(table).drop("bucket").collect()) == [(1, 9), (2, 3), (3, 4)]
    assert sorted(r.k for r in spark.read.parquet(keys).distinct().collect()) == [1, 2, 3]


def test_land_played_match_shots(spark):
    matches = spark.createDataFrame([(1, True), (2, False)], "id long, is_result boolean")
    out = {r.match_id for r in L.land_played_match_shots(None, _feeds(spark, ROWS), matches).collect()}
    assert out == {1}


def test_union_by_pattern_lists_the_folder(spark, sf001):
    from touchline.plans import reports
    from touchline.sources.tables import list_tables

    names = list_tables(spark, sf001)
    assert {"match_feeds", "shot_feeds", "fit_archive"} <= set(names)
    out = reports.union_feeds_by_pattern(spark, sf001)
    assert {r.source_relation for r in out.select("source_relation").distinct().collect()} == {"match_feeds", "shot_feeds"}
    assert "payload" not in out.columns


def test_run_register_league_ids_keeps_ids_and_reruns_add_nothing(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "league")
    L.run_register_league_ids(spark, sf001, path)
    first = {r.name: r.league_id for r in spark.read.parquet(path).collect()}
    leagues = {r.name: r.league_id for r in spark.read.parquet(f"{sf001}/leagues.parquet").collect()}
    assert all(first[n] == i for n, i in leagues.items())
    assert len(set(first.values())) == len(first)
    L.run_register_league_ids(spark, sf001, path)
    assert {r.name: r.league_id for r in spark.read.parquet(path).collect()} == first


def test_backtest_rollup_writes_both_tables_and_refresh_replaces(spark, sf001, scratch_dir):
    from touchline.plans import backtest

    out = L.run_backtest_rollup(spark, sf001, scratch_dir)
    lines = spark.read.parquet(out["backtest_scoreline"]).drop("bucket")
    outcomes = spark.read.parquet(out["backtest_outcome"]).drop("bucket")
    expected_lines = backtest.flatten_backtest_scorelines(spark, sf001)
    expected_outcomes = backtest.backtest_outcomes(spark, sf001)
    n_lines, n_outcomes = lines.count(), outcomes.count()
    assert n_lines == expected_lines.count() and lines.exceptAll(expected_lines).count() == 0
    assert n_outcomes == expected_outcomes.count() and outcomes.subtract(expected_outcomes).count() == 0
    L.run_backtest_rollup(spark, sf001, scratch_dir)
    assert spark.read.parquet(out["backtest_scoreline"]).count() == n_lines
    L.run_backtest_rollup(spark, sf001, scratch_dir, refresh=True)
    assert spark.read.parquet(out["backtest_scoreline"]).count() == n_lines
    assert spark.read.parquet(out["backtest_outcome"]).count() == n_outcomes
    assert not [p for p in os.listdir(scratch_dir) if p.startswith("_pending")]


def test_replace_keys_removes_keys_without_new_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rows")
    landing.replace_keys(spark, path, spark.createDataFrame([(k, k) for k in range(8)], "k int, v int"), ["k"])
    new, gone = spark.createDataFrame([(1, 10)], "k int, v int"), spark.createDataFrame([(1,), (2,), (3,)], "k int")
    landing.replace_keys(spark, path, new, ["k"], gone)
    stored = spark.read.parquet(path).select("k", "v")
    assert sorted(map(tuple, stored.collect())) == [(0, 0), (1, 10), (4, 4), (5, 5), (6, 6), (7, 7)]
    # The rows to write may come from the table itself.
    landing.replace_keys(spark, path, stored.where("k > 5").withColumn("v", F.lit(0)), ["k"], stored.select("k"))
    assert sorted(map(tuple, spark.read.parquet(path).select("k", "v").collect())) == [(6, 0), (7, 0)]


def test_refresh_removes_scorelines_of_a_document_without_forecasts(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source, documents = rows.where("k = 'b'"), spark.createDataFrame([("a",), ("b",)], "k string")
    assert [tuple(r) for r in landing.incremental_append(rows, source, ["k"], True, documents).collect()] == [("b", 2)]
