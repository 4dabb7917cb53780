"""Staging and resimulation on hand-built feeds with the awkward cases of real ones.

All feed rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from touchline.operators import distributions as dist
from touchline.operators import staging


def _match(mid, home, away, played, goals=(None, None), kickoff="2020-01-01 15:00:00", title="Home FC"):
    m = {"id": str(mid), "isResult": played, "h": {"id": str(home), "title": title, "short_title": "HOM"},
         "a": {"id": str(away), "title": "Away FC", "short_title": "AWA"}, "datetime": kickoff}
    if played:
        m["goals"] = {"h": str(goals[0]), "a": str(goals[1])}
        m["xG"] = {"h": "1.0", "a": "0.5"}
        m["forecast"] = {"w": "0.5", "d": "0.3", "l": "0.2"}
    return m


def _shot(sid, xg, side="h", player="7"):
    return {"id": str(sid), "minute": "10", "result": "SavedShot", "X": "0.9", "Y": "0.5", "xG": xg,
            "player": "A &#039;B", "h_a": side, "player_id": player, "situation": "OpenPlay", "season": "2019",
            "shotType": "Head", "match_id": "0", "h_team": "H", "a_team": "A", "h_goals": "0", "a_goals": "0",
            "date": "2020-01-01 15:00:00", "player_assisted": None, "lastAction": "Pass"}


@pytest.fixture()
def feeds(spark):
    first = [_match(1, 10, 11, True, (2, 1)), _match(2, 11, 10, True, (0, 0)), _match(2, 11, 10, True, (0, 0))]
    # In the later fetch match 2 is no longer a result, and team 10 has a new title.
    second = [_match(1, 10, 11, True, (2, 1), title="Home FC "), _match(2, 11, 10, False), _match(3, 10, 11, True, (1, 1))]
    match_feeds = spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2020, 1, 2), "0.1.0", json.dumps(first)),
         (2, 1, 1, dt.datetime(2020, 2, 2), "0.2.0", json.dumps(second))],
        "fetch_id long, league_id long, season_id long, fetched_at timestamp_ntz, version string, payload string",
    )
    many = {"h": [_shot(100 + i, "0.5") for i in range(30)], "a": [_shot(200, "0.2", "a")]}
    shot_feeds = spark.createDataFrame(
        [(1, 1, dt.datetime(2020, 1, 3), "0.1.0", json.dumps(many)),
         (2, 1, dt.datetime(2020, 1, 4), "0.1.0", json.dumps(many)[:-5]),
         (3, 3, dt.datetime(2020, 1, 5), "0.1.0", json.dumps({"a": [_shot(300, None, "a")]})),
         (4, 99, dt.datetime(2020, 1, 6), "0.1.0", json.dumps({"h": [_shot(400, "0.1", "x")]}))],
        "fetch_id long, match_id long, fetched_at timestamp_ntz, version string, payload string",
    )
    return match_feeds, shot_feeds


def test_latest_fetch_decides_and_repeats_count_once(spark, feeds):
    match_feeds, _ = feeds
    m = {r.id: r for r in staging.stage_matches(match_feeds).collect()}
    assert set(m) == {1, 2, 3}
    assert m[2].is_result is False and m[2].home_goals is None
    assert (m[1].home_goals, m[1].away_goals, m[1].forecast_h) == (2, 1, 0.5)
    teams = {r.id: r.title for r in staging.stage_teams(match_feeds).collect()}
    assert teams[10] == "Home FC "


def test_truncated_fetch_is_quarantined_and_never_chosen(spark, feeds):
    _, shot_feeds = feeds
    chosen = {r.match_id: r.fetch_id for r in staging.choose_shot_payloads(shot_feeds).collect()}
    assert chosen == {1: 1, 3: 3, 99: 4}
    q = staging.quarantine_shot_feeds(shot_feeds).collect()
    assert [r.fetch_id for r in q] == [2] and q[0].reason


def test_shot_sides_and_orphans(spark, feeds):
    match_feeds, shot_feeds = feeds
    shots = staging.stage_shots(staging.choose_shot_payloads(shot_feeds), staging.stage_matches(match_feeds))
    rows = {r.id: r for r in shots.collect()}
    assert len(rows) == 33
    assert rows[100].is_home and rows[100].team_id == 10 and rows[100].opponent_id == 11
    assert rows[200].is_home is False and rows[200].team_id == 11
    assert rows[400].is_home is None and rows[400].team_id is None and rows[400].match_id == 99
    assert rows[300].xg is None


def test_more_than_25_shots_and_bad_xg(spark, feeds):
    match_feeds, shot_feeds = feeds
    matches = staging.played(staging.stage_matches(match_feeds)).select(F.col("id").alias("match_id"))
    side = dist.side_xg_arrays(staging.parse_shot_payload(staging.choose_shot_payloads(shot_feeds).select("match_id", "payload")))
    pmfs = dist.resimulation_pmfs(matches, side)
    grid = dist.scoreline_grid(pmfs.where(~F.col("bad_xg"))).toPandas()
    assert set(grid.match_id) == {1}
    assert pmfs.where("bad_xg").select("match_id").collect()[0].match_id == 3
    one = grid[grid.match_id == 1]
    assert one.home_goals.max() == 25
    from math import comb

    p25 = comb(30, 25) * 0.5 ** 30
    assert one[(one.home_goals == 25) & (one.away_goals == 0)].home_probability.iloc[0] == pytest.approx(p25, rel=1e-12)
    assert one.probability.sum() < 1.0
