"""Fixture forecasts from past knowledge, player tables, and distinct shooters from stored sketches."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import TABLES
from touchline.operators import models as M
from touchline.plans import backtest, fixtures, ingest, players, reports


def test_later_fetches_change_no_forecast(spark, sf0001, scratch_dir):
    got = fixtures.open_fixture_forecasts(spark, sf0001).toPandas().set_index(["fetch_id", "match_id"]).sort_index()
    feed = pd.read_parquet(os.path.join(sf0001, "match_feeds.parquet")).sort_values("fetched_at")
    cut = feed.fetched_at.iloc[len(feed) // 2]
    assert got.index.is_unique and len(got)
    sums = got.dropna().sum(axis=1)
    assert len(sums) and (sums - 1).abs().max() < 1e-6 and got.min().min() >= 0

    # The tables as they were at one fetch: the batch jobs over them forecast the same.
    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(tables)
    for name in TABLES:
        rows = pd.read_parquet(os.path.join(sf0001, f"{name}.parquet"))
        (rows[rows.fetched_at <= cut] if name in ("match_feeds", "shot_feeds") else rows).to_parquet(os.path.join(tables, f"{name}.parquet"), index=False)
    before = fixtures.open_fixture_forecasts(spark, tables).toPandas().set_index(["fetch_id", "match_id"]).sort_index()
    known = got[got.index.get_level_values(0).isin(feed[feed.fetched_at <= cut].fetch_id)]
    pd.testing.assert_frame_equal(before, known, atol=1e-9)

    fetch = feed[(feed.fetched_at == cut)].iloc[-1]
    day = spark.createDataFrame([(int(fetch.league_id), cut.date())], "league_id long, cutoff date")
    wanted = backtest._registry_fits(day, ["fit_dc_xg"]).where(F.col("model") == M.ENSEMBLE_XG_MEMBER)
    fits = M.fit_lookups(backtest.sliding.carried_fits(backtest.match_training(spark, tables, ["fit_dc_xg"]), wanted))
    matches = ingest.staged_matches(spark, tables).select("league_id", F.lit(cut.date()).alias("fit_date"), F.col("id").alias("match_id"), "home_team_id", "away_team_id")
    grid = M.dixon_coles_grid(fits, matches).where("home_goals > away_goals").groupBy("match_id").agg(F.sum("probability").alias("p"))
    expected = {r.match_id: r.p for r in grid.collect()}
    own = before.loc[fetch.fetch_id].dropna()
    assert all(p == pytest.approx(expected[m], abs=1e-6) for m, p in own.home_win.items())


def test_active_shooters_are_close_to_exact(spark, sf0001):
    got = players.active_shooters(spark, sf0001).toPandas()
    days = ingest.staged_matches(spark, sf0001).select(F.col("id").alias("match_id"), F.to_date("kickoff").alias("day"))
    shots = reports.shots_with_league(spark, sf0001).select("league_id", "match_id", "player_id").join(days, "match_id").toPandas()
    shots["day"] = pd.to_datetime(shots.day)
    assert len(got) == 2 * len(got[["league_id", "matchday"]].drop_duplicates())
    for row in got.itertuples():
        end = pd.Timestamp(row.matchday)
        own = shots[(shots.league_id == row.league_id) & (shots.day <= end) & (shots.day > end - pd.Timedelta(days=row.days))]
        exact = own.player_id.nunique()
        assert abs(row.shooters - exact) <= max(1, 0.05 * exact)


def test_player_seasons_add_up(spark, sf0001):
    got = players.player_season_table(spark, sf0001).toPandas()
    shots = ingest.staged_shots(spark, sf0001).where("team_id is not null and coalesce(result, '') <> 'OwnGoal'")
    total = shots.agg(F.count("*").alias("n"), F.count_if(F.col("result") == "Goal").alias("g"), F.sum("xg").alias("x")).first()
    assert (got.shots.sum(), got.goals.sum()) == (total.n, total.g) and got.xg.sum() == pytest.approx(total.x)
    assert 0 < got.key_passes.sum() < total.n and got.assists.sum() <= total.g
    assert not got.duplicated(["league_id", "season_id", "team_id", "player"]).any() and not got.player.str.contains("&#").any()


def test_strengths_keep_one_title_a_team(spark, sf0001):
    got = backtest.team_strength_history(spark, sf0001).toPandas()
    assert len(got) and not got.duplicated(["league_id", "model", "fit_date", "team"]).any()
    assert got[got.team == M.OTHER_TEAM].title.isna().all() and got.dropna(subset=["title"]).groupby("team").title.nunique().max() == 1
