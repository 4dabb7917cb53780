"""Team-strength models: solver properties, stated examples and leakage."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from touchline.operators import models as M
from touchline.operators import windows


def _simulated_pairs(seed=3, teams=10, rounds=20):
    rng = np.random.default_rng(seed)
    names = [str(100 + i) for i in range(teams)]
    off = rng.normal(0, 0.3, teams)
    off -= off.mean()
    de = rng.normal(0, 0.3, teams)
    de -= de.mean()
    rows = []
    for _ in range(rounds):
        for i in range(teams):
            for j in range(teams):
                if i != j:
                    lam = math.exp(0.1 + 0.25 + off[i] + de[j])
                    mu = math.exp(0.1 + off[j] + de[i])
                    rows.append((names[i], names[j], rng.poisson(lam), rng.poisson(mu), rng.uniform(0.2, 1.0)))
    matches = pd.DataFrame(rows, columns=["hl", "al", "h", "a", "w"])
    return names, off, de, matches


def _sums(matches):
    m = matches.assign(
        wh=matches.w * matches.h, wa=matches.w * matches.a,
        w00=matches.w * ((matches.h == 0) & (matches.a == 0)), w01=matches.w * ((matches.h == 0) & (matches.a == 1)),
        w10=matches.w * ((matches.h == 1) & (matches.a == 0)), w11=matches.w * ((matches.h == 1) & (matches.a == 1)),
    )
    g = m.groupby(["hl", "al"], as_index=False)[["w", "wh", "wa", "w00", "w01", "w10", "w11"]].sum()
    return g.rename(columns={"wh": "h", "wa": "a"})


def test_ensemble_example(spark):
    rows = [(1, M.ENSEMBLE_GOALS_MEMBER, dt.date(2024, 1, 1), "rho", None, 0.2),
            (1, M.ENSEMBLE_XG_MEMBER, dt.date(2024, 1, 1), "rho", None, -0.1)]
    params = spark.createDataFrame(rows, "league_id long, model string, fit_date date, kind string, team string, value double")
    out = M.ensemble(params, mixes=[0.75]).toPandas()
    assert out.value.iloc[0] == pytest.approx(-0.016151, abs=1e-6)


def test_registry_names():
    names = [m["model"] for m in M.registry()]
    assert len(names) == 27 == len(set(names))
    assert "dixon-coles-0.001568" in names and "dixon-coles-xg-0.003234" in names
    assert "ensemble-0.05000" in names and "ensemble-0.95000" in names
    assert [round(e, 6) for e in M.EPSILONS] == [-0.008207, -0.00472, -0.003234, -0.002276, -0.001568, -0.001005,
                                                  -0.000539, -0.000141]


def _matches(spark, rows):
    return spark.createDataFrame(
        rows, "league_id long, match_id long, day date, home_team_id long, away_team_id long"
    )


def test_window_edges_and_leakage(spark):
    cutoff = dt.date(2020, 1, 1)
    rows = [(1, 1, cutoff - dt.timedelta(days=730), 1, 2), (1, 2, cutoff - dt.timedelta(days=731), 1, 2),
            (1, 3, cutoff - dt.timedelta(days=1), 2, 1), (1, 4, cutoff, 1, 2), (2, 5, cutoff - dt.timedelta(days=3), 1, 2)]
    cutoffs = spark.createDataFrame([(1, cutoff)], "league_id long, cutoff date")
    got = windows.trailing_window(cutoffs, _matches(spark, rows)).toPandas()
    assert sorted(got.match_id) == [1, 3]
    assert dict(zip(got.match_id, got.days_ago)) == {1: 730, 3: 1}
    # Changing or adding matches on or after the cutoff leaves the window unchanged.
    later = rows + [(1, 6, cutoff + dt.timedelta(days=2), 2, 1)]
    later[3] = (1, 4, cutoff, 2, 9)
    again = windows.trailing_window(cutoffs, _matches(spark, later)).toPandas()
    assert sorted(again.match_id) == [1, 3]


def test_lumping_counts_matches_per_window(spark):
    rows = []
    for i in range(5):
        rows.append((1, dt.date(2020, 1, 1), i, 10, 11))
    rows.append((1, dt.date(2020, 1, 1), 9, 10, 12))
    window = spark.createDataFrame(rows, "league_id long, cutoff date, match_id long, home_team_id long, away_team_id long")
    labels = M.lump_labels(window).toPandas().set_index("match_id")
    assert labels.loc[0, "home_label"] == "10" and labels.loc[0, "away_label"] == "11"
    assert labels.loc[9, "away_label"] == M.OTHER_TEAM


def test_frequency_forecast_shares(spark):
    window = spark.createDataFrame([(1, dt.date(2020, 1, 1), i) for i in range(4)], "league_id long, cutoff date, match_id long")
    goals = spark.createDataFrame([(0, 1, 0), (1, 1, 0), (2, 2, 2), (3, None, None)],
                                  "match_id long, home_goals int, away_goals int")
    test = spark.createDataFrame([(1, dt.date(2020, 1, 1), 50)], "league_id long, cutoff date, match_id long")
    out = M.frequency_forecast(window, goals, test).toPandas()
    p = {(r.home_goals, r.away_goals): r.probability for r in out.itertuples()}
    assert p == {(1, 0): pytest.approx(2 / 3), (2, 2): pytest.approx(1 / 3)}


def test_fit_job_runs_on_tables(spark, sf0001):
    from touchline.plans import backtest

    fits = backtest.fit_dc_goals(spark, sf0001).toPandas()
    assert set(fits.kind) >= {"base_rate", "home_advantage", "rho", "Offence", "Defence"}
    assert fits.groupby(["fit_date", "model"]).converged.all().mean() > 0.9


def test_walk_forward_documents(spark, sf0001):
    import json

    from touchline.plans import backtest

    docs = backtest.walk_forward_backtest(spark, sf0001).cache()
    rows = docs.collect()
    assert rows
    stored = {(r.league_id, r.model, r.fit_date) for r in spark.read.parquet(f"{sf0001}/fit_archive.parquet").collect()}
    keys = {(r.league_id, r.model, r.fit_date) for r in rows}
    assert len(keys) == len(rows) and not (keys & stored)
    registry = {m["model"] for m in M.registry()}
    test = backtest.test_window(spark, sf0001).toPandas()
    for r in rows:
        d = json.loads(r.doc)
        assert d["model"] == r.model in registry
        assert d["parameters"]["time_window"] == 730
        day = set(test[(test.league_id == r.league_id) & (test.matchday == r.fit_date)].match_id)
        assert {p["match_id"] for p in d["predictions"]} <= day
        for p in d["predictions"]:
            cells = [s["probability"] for s in p["scorelines"]]
            assert min(cells) >= 0 and abs(sum(cells) - 1) < 1e-3, (r.model, min(cells), sum(cells))
    fitted = docs.where(~F.col("model").isin("benchmark"))
    params = M.flatten_params(M.latest_documents(fitted.withColumn("fit_id", F.lit(1))))
    assert params.select("league_id", "model", "fit_date").distinct().count() == fitted.count()
    docs.unpersist()


def _fits_for(spark, rows, cutoff):
    matches = spark.createDataFrame(
        rows, "league_id long, match_id long, day date, home_team_id long, away_team_id long, home_goals int, away_goals int"
    )
    cutoffs = spark.createDataFrame([(1, cutoff)], "league_id long, cutoff date")
    window = windows.trailing_window(cutoffs, matches)
    labelled = M.lump_labels(window, carry=("days_ago", "home_goals", "away_goals"))
    stats = M.pair_statistics(M.with_goal_sums(labelled), None, [M.EPSILONS[2]]).withColumn("model", F.lit("m"))
    fits = M.fit_dixon_coles(stats).toPandas()
    return sorted(zip(fits.kind, fits.team.fillna(""), fits.value))


def test_fit_ignores_matches_on_or_after_cutoff(spark):
    rng = np.random.default_rng(11)
    cutoff = dt.date(2021, 6, 1)
    rows = []
    for i in range(120):
        h, a = rng.choice(6, size=2, replace=False)
        day = cutoff - dt.timedelta(days=int(rng.integers(1, 700)))
        rows.append((1, i, day, int(h), int(a), int(rng.poisson(1.4)), int(rng.poisson(1.1))))
    before = _fits_for(spark, rows, cutoff)
    # Matches on the cutoff day and later, with extreme results, are added.
    changed = [(1, i, cutoff + dt.timedelta(days=i % 3), 0, 1, 9, 0) for i in range(200, 210)]
    after = _fits_for(spark, rows + changed, cutoff)
    assert before == after


def test_null_team_is_lumped(spark):
    rows = [(1, dt.date(2020, 1, 1), i, None, 11) for i in range(6)]
    window = spark.createDataFrame(rows, "league_id long, cutoff date, match_id long, home_team_id long, away_team_id long")
    labels = M.lump_labels(window).toPandas()
    assert (labels.home_label == M.OTHER_TEAM).all() and (labels.away_label == "11").all()


def test_walk_forward_writer_rerun_adds_nothing(spark, sf0001, tmp_path):
    from touchline.plans import backtest

    archive = str(tmp_path / "archive")
    backtest.run_walk_forward_backtest(spark, sf0001, archive)
    first = spark.read.parquet(archive).count()
    assert first > 0
    backtest.run_walk_forward_backtest(spark, sf0001, archive)
    assert spark.read.parquet(archive).count() == first


def test_walk_forward_runs_chosen_models_and_refreshes_an_archive(spark, sf0001, tmp_path):
    from touchline.plans import backtest

    archive, start = str(tmp_path / "archive"), "2015-07-01"
    league = spark.read.parquet(f"{sf0001}/fit_archive.parquet").agg({"league_id": "min"}).first()[0]
    chosen = {"models": [M.BENCHMARK_MODEL, M.TOTALS_MODEL], "leagues": [league]}
    backtest.run_walk_forward_backtest(spark, sf0001, archive, start=start, **chosen)
    stored = sorted((r.model, r.fit_date) for r in spark.read.parquet(archive).collect())
    assert stored and {m for m, _ in stored} <= set(chosen["models"])
    backtest.run_walk_forward_backtest(spark, sf0001, archive, refresh=True, start=start, **chosen)
    again = sorted((r.model, r.fit_date) for r in spark.read.parquet(archive).collect())
    assert len(again) == len(set(again)) and set(stored) <= set(again)
    with pytest.raises(ValueError):
        backtest.walk_forward_backtest(spark, sf0001, models=["no such model"])
