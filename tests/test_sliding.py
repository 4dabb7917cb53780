"""Carried training sums against sums over each window's matches."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from touchline.operators import models as M
from touchline.operators import  windows
from touchline.plans import backtest, comparison


def some_matches(seed: int) -> list[tuple]:
    """Two leagues with gaps longer than a window, missing teams and missing goals; made up for the test."""
    rng, rows = np.random.default_rng(seed), []
    for i in range(500):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=int(rng.choice([0, 900])) + int(rng.integers(0, 300)))
        team = lambda: None if rng.random() < 0.02 else int(rng.choice(9, p=[0.2, 0.2, 0.15, 0.15, 0.1, 0.1, 0.05, 0.03, 0.02])) + 2**60
        goals = [None if rng.random() < 0.05 else int(g) for g in rng.poisson(1.2, 2)]
        rows.append((int(rng.integers(1, 3)), i, day, team(), team(), *goals))
    return rows + [(3, 1000, dt.date(2020, 1, 1), 5, 6, 1, 0)]


@pytest.mark.parametrize("days", [40, 365])
def test_labels_from_periods_equal_counted_ones(spark, days):
    matches = spark.createDataFrame(some_matches(days + 1), "league_id long, match_id long, day date, home_team_id long, away_team_id long, home_goals int, away_goals int")
    cutoffs = matches.select("league_id", F.col("day").alias("cutoff")).distinct()
    keys = ["league_id", "cutoff", "match_id"]
    want = M.lump_labels(windows.trailing_window(cutoffs, matches, days)).select(*keys, "home_label", "away_label")
    got = windows.trailing_window(cutoffs, M.with_known_periods(matches, days), days)
    got = got.select(*keys, M.label_at("cutoff", "home").alias("home_label"), M.label_at("cutoff", "away").alias("away_label"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_labels_need_no_sort_of_the_windows(spark, sf0001):
    plan = backtest.lump_rare_teams(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "cutoff" in line and ("Window [" in line or "match_id" in line and "Aggregate [" in line)]


def test_fits_need_no_join_by_cutoff(spark, sf0001):
    plan = backtest.fit_dc_goals(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "days_ago" not in plan


def test_pair_statistics_need_no_join_by_cutoff(spark, sf0001):
    plan = backtest.pair_statistics(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "days_ago" not in plan


def test_diagnostics_and_tuning_keep_one_row_a_fit(spark, sf0001):
    for query in (backtest.fit_diagnostics, comparison.tune_strength_models):
        plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert "home_advantage" in plan and "kind" not in plan
