"""Forecasts pooled over models: the weights, what they may learn from, and the pooled chances."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from touchline.operators import pooling
from touchline.plans import backtest, comparison
from touchline.plans.ingest import staged_matches

FLOOR = 1e-15


def loss(chances, weights):
    return -np.log(np.maximum(chances @ weights, FLOOR)).mean()


@pytest.mark.parametrize("rows, models", [(1, 2), (3, 5), (40, 4), (600, 27)])
def test_no_other_mix_is_better(rows, models):
    rng = np.random.default_rng(rows)
    for spread in (0.1, 1, 4):
        chances = np.exp(rng.normal(-3, spread, (rows, models))).clip(0, 1) * (rng.random((rows, models)) > 0.1)
        weights = pooling.best_mix(chances, FLOOR)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        # At the optimum no single model's share of the mix exceeds 1 on average.
        known = chances[chances.max(axis=1) >= FLOOR]
        assert len(known) == 0 or (known / (known @ weights)[:, None]).mean(axis=0).max() < 1 + 1e-6


def test_mixes_without_a_choice():
    assert pooling.best_mix(np.zeros((0, 4)), FLOOR) == pytest.approx([0.25] * 4)
    assert pooling.best_mix(np.zeros((3, 2)), FLOOR) == pytest.approx([0.5, 0.5])
    assert pooling.best_mix(np.full((5, 1), 0.1), FLOOR) == pytest.approx([1])
    same = pooling.best_mix(np.array([[0.2, 0.2], [0.1, 0.1]]), FLOOR)
    assert same.sum() == pytest.approx(1)
    assert pooling.best_mix(np.array([[0.5, 0.1], [0.4, 0.1]]), FLOOR) == pytest.approx([1, 0], abs=1e-6)


DAYS = [dt.date(2024, 3, d) for d in (1, 8, 15)]
LINES = "league_id long, model string, fit_date date, match_id long, home_goals int, away_goals int, probability double"
MATCHES = "id long, is_result boolean, kickoff timestamp_ntz, home_goals int, away_goals int"


def made_up(spark, last_result=(0, 0)):
    """Three matchdays: a is right on the first; b misses a match of the second, c joins on the third."""
    at = lambda day: dt.datetime.combine(day, dt.time(15))
    matches = [(1, True, at(DAYS[0]), 1, 0), (2, True, at(DAYS[1]), 1, 0), (3, True, at(DAYS[1]), 1, 0), (4, True, at(DAYS[2]), *last_result)]
    lines = [("a", 0, 1, 1, 0, 0.5), ("a", 0, 1, 1, 0, 0.1), ("b", 0, 1, 1, 0, 0.1), ("a", 1, 2, 1, 0, 0.5), ("b", 1, 2, 0, 0, 0.3), ("a", 1, 3, 1, 0, 0.5),
             ("a", 2, 4, 1, 0, 0.5), ("b", 2, 4, 0, 0, 0.3), ("c", 2, 4, 0, 0, 0.6)]
    return (spark.createDataFrame([(1, m, DAYS[d], i, h, a, p) for m, d, i, h, a, p in lines], LINES), spark.createDataFrame(matches, MATCHES))


@pytest.mark.parametrize("last_result", [(0, 0), (1, 0), (None, None)])
def test_only_the_past_counts(spark, last_result):
    lines, matches = made_up(spark, last_result)
    weights = pooling.pool_weights(lines, matches, FLOOR)
    found = {(r.fit_date, r.model): r.weight for r in weights.collect()}
    # Nothing is known before the first day; on the third, c has no forecast in common with the others.
    expected = {(DAYS[0], "a"): 0.5, (DAYS[0], "b"): 0.5, (DAYS[1], "a"): 1, (DAYS[1], "b"): 0} | {(DAYS[2], m): 1 / 3 for m in "abc"}
    assert found == pytest.approx(expected, abs=1e-6)
    pooled = {(r.match_id, r.home_goals, r.away_goals): r.probability for r in pooling.pool_forecasts(lines, weights).collect()}
    # Match 3 lacks a forecast of b.
    assert pooled == pytest.approx({(1, 1, 0): 0.35, (2, 1, 0): 0.5, (2, 0, 0): 0, (4, 1, 0): 0.5 / 3, (4, 0, 0): 0.3}, abs=1e-6)


def test_empty_archive(spark):
    lines, matches = made_up(spark)
    weights = pooling.pool_weights(lines.where("false"), matches, FLOOR)
    assert pooling.pool_forecasts(lines.where("false"), weights).count() == 0


def test_stored_forecasts_pool_to_the_best_mix(spark, sf0001, scratch_dir):
    path = f"{scratch_dir}/weights"
    got = comparison.pooled_forecasts(spark, sf0001, path).toPandas()
    assert not got.duplicated(["league_id", "fit_date", "match_id", "home_goals", "away_goals"]).any()
    assert (got.groupby(["league_id", "fit_date", "match_id"]).probability.sum() <= 1 + 1e-9).all()
    weights = spark.read.parquet(path).toPandas()
    lines = backtest.flatten_backtest_scorelines(spark, sf0001).dropna().toPandas()
    matches = staged_matches(spark, sf0001).where("is_result").toPandas().dropna(subset=["home_goals", "away_goals"])
    actual = lines.merge(matches[["id", "kickoff", "home_goals", "away_goals"]], left_on=["match_id", "home_goals", "away_goals"], right_on=["id", "home_goals", "away_goals"])
    forecast = lines[["league_id", "fit_date", "match_id", "model"]].drop_duplicates().merge(matches[["id", "kickoff"]], left_on="match_id", right_on="id")
    p = forecast.merge(actual.groupby(["fit_date", "match_id", "model"], as_index=False).probability.sum(), how="left").fillna({"probability": 0})
    for (league, date), rows in list(weights.groupby(["league_id", "fit_date"]))[::7]:
        members = sorted(rows.model)
        past = p[(p.league_id == league) & (p.fit_date < date) & (p.kickoff.dt.date < date)]
        table = past.pivot(index=["fit_date", "match_id"], columns="model", values="probability").reindex(columns=members).dropna().to_numpy()
        mix = rows.set_index("model").weight[members].to_numpy()
        assert mix.sum() == pytest.approx(1)
        if len(table):
            others = np.random.default_rng(0).dirichlet(np.ones(len(members)), 200)
            assert loss(table, mix) <= min(loss(table, w) for w in [*others, *np.eye(len(members))]) + 1e-9
        else:
            assert mix == pytest.approx(1 / len(members))
