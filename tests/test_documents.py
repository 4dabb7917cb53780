"""Fit documents against the grids they hold."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from touchline.operators import models as M
from touchline.plans import backtest


@pytest.fixture(scope="module")
def fits(spark):
    """Made-up fits, the second without a rho."""
    sides = "map('1', 0.3, '2', -0.3, 'Other team', 0.0)"
    return spark.sql(f"""select 1L as league_id, model, date'2020-01-01' as fit_date, 0.1D as base_rate, 0.2D as home_advantage, rho,
        {sides} as offence, {sides} as defence from values ('a', -0.05D), ('b', null) t(model, rho)""")


def test_documents_hold_the_whole_grids(spark, fits):
    test = spark.sql("select 1L as league_id, date'2020-01-01' as fit_date, * from values (7L, 1L, 2L), (8L, 2L, 99L) t(match_id, home_team_id, away_team_id)")
    want = {(r.model, r.match_id, r.home_goals, r.away_goals): r.probability for r in M.dixon_coles_grid(fits, test).collect()}
    day = test.groupBy("league_id", "fit_date").agg(F.sort_array(F.collect_list(F.struct("match_id", "home_team_id", "away_team_id"))).alias("matches"))
    rated = fits.join(day, ["league_id", "fit_date"]).withColumns({"matches": M.rates_of_day(F.col("matches")), "head": F.lit('{"predictions":')})
    found = {}
    for r in M.with_grids(rated).collect():
        for match in json.loads(r.doc)["predictions"]:
            found |= {(r.model, match["match_id"], s["home_goals"], s["away_goals"]): s.get("probability") for s in match["scorelines"]}
    assert found.keys() == want.keys() and len(want) == 4 * 26 * 26
    assert all(found[k] is None if p is None else found[k] == pytest.approx(p, rel=1e-12) for k, p in want.items())


def test_blended_fits_equal_blended_parameters(spark):
    """One row a fit or one row a parameter: the same ensembles."""
    rows = [(1, model, kind, team, value + shift) for model, shift in ((M.ENSEMBLE_GOALS_MEMBER, 0.0), (M.ENSEMBLE_XG_MEMBER, 0.1))
            for kind, team, value in (("base_rate", None, 0.1), ("home_advantage", None, 0.2), ("rho", None, -0.06), ("Offence", "1", 0.3), ("Offence", "2", -0.3),
                                      ("Defence", "1", 0.2), ("Defence", "2", -0.2))]
    params = spark.createDataFrame(rows, "league_id long, model string, kind string, team string, value double").withColumn("fit_date", F.lit("2020-01-01").cast("date"))
    want = {(r.model, r.kind, r.team): r.value for r in M.ensemble(params).collect()}
    found = {}
    for r in M.derived_fits(M.fit_lookups(params)).where(F.col("model") != M.TRANSPLANT_MODEL).collect():
        found |= {(r.model, c, None): r[c] for c in M.STRENGTHS[:3]}
        found |= {(r.model, kind, team): v for kind in ("Offence", "Defence") for team, v in r[kind.lower()].items()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(v) for k, v in want.items())


def test_scorelines_of_a_document_are_not_moved(spark, sf0001):
    plan = backtest.walk_forward_backtest(spark, sf0001, models=[M.TOTALS_MODEL])._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "match_id" in line and "probability" in line]
