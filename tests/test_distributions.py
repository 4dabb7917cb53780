"""Goal distributions: the two published resimulation assertions, brute force and properties."""

from __future__ import annotations

import itertools
import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from touchline.operators import distributions as dist


def _pmfs(spark, home, away):
    side = spark.createDataFrame(
        [(1, [float(x) for x in home], [float(x) for x in away])],
        "match_id long, home_xgs array<double>, away_xgs array<double>",
    ).withColumn("bad_xg", dist.bad_probability(F.col("home_xgs")) | dist.bad_probability(F.col("away_xgs")))
    matches = spark.createDataFrame([(1,)], "match_id long")
    return dist.resimulation_pmfs(matches, side)


def _grid(spark, home, away):
    rows = dist.scoreline_grid(_pmfs(spark, home, away)).toPandas()
    return {(r.home_goals, r.away_goals): r.probability for r in rows.itertuples()}


def test_one_home_shot(spark):
    grid = _grid(spark, [0.1], [])
    assert grid[(1, 0)] == pytest.approx(0.1, abs=1e-12)
    assert grid[(0, 0)] == pytest.approx(0.9, abs=1e-12)


def test_four_away_shots_all_score(spark):
    xs = [0.030929630622267723, 0.021505167707800865, 0.013733051717281342, 0.06314441561698914]
    grid = _grid(spark, [], xs)
    assert grid[(0, 4)] == pytest.approx(5.767924554699578e-07, rel=1e-12)
    assert grid[(0, 4)] == pytest.approx(math.prod(xs), rel=1e-12)


def test_no_shots_is_nil_nil(spark):
    grid = _grid(spark, [], [])
    assert len(grid) == 25
    assert grid[(0, 0)] == 1.0
    assert sum(v for k, v in grid.items() if k != (0, 0)) == 0.0


def test_certain_and_even_trials(spark):
    df = spark.createDataFrame([(1, True, 1.0), (1, True, 0.5)], "match_id long, is_home boolean, xg double")
    pmf = dist.side_goal_pmf(df, ["match_id", "is_home"]).orderBy("goals").toPandas()
    assert pmf.probability.tolist() == pytest.approx([0.0, 0.5, 0.5], abs=1e-15)


def test_rejects_probability_outside_unit_interval(spark):
    # Made-up shots: one xG above 1 and one null make their groups invalid.
    df = spark.createDataFrame(
        [(1, True, 1.2), (1, True, 0.1), (2, True, None), (3, True, 0.3)], "match_id long, is_home boolean, xg double"
    )
    pmf = dist.side_goal_pmf(df, ["match_id", "is_home"]).toPandas()
    assert set(pmf.match_id) == {3}


def _brute(xs):
    p = np.zeros(len(xs) + 1)
    for outcome in itertools.product([0, 1], repeat=len(xs)):
        pr = 1.0
        for o, x in zip(outcome, xs):
            pr *= x if o else 1 - x
        p[sum(outcome)] += pr
    return p


def test_pmf_cdf_tail_against_enumeration(spark):
    rng = np.random.default_rng(7)
    rows = []
    for m in range(12):
        for home in (True, False):
            for x in rng.uniform(0, 1, rng.integers(1, 9)):
                rows.append((m, home, float(x)))
    rows.append((99, True, 0.0))
    rows.append((99, True, 1.0))
    df = spark.createDataFrame(rows, "match_id long, is_home boolean, xg double")
    keys = ["match_id", "is_home"]
    pmf = dist.side_goal_pmf(df, keys)
    got = pmf.toPandas()
    cdf = dist.side_goal_cdf(pmf, keys).toPandas()
    tail = dist.side_goal_tail(pmf, keys).toPandas()
    frame = pd.DataFrame(rows, columns=["match_id", "is_home", "xg"])
    for (m, h), g in frame.groupby(["match_id", "is_home"]):
        expected = _brute(g.xg.tolist())
        def sel(d, m=m, h=h):
            return d[(d.match_id == m) & (d.is_home == h)].sort_values("goals").probability.to_numpy()

        assert sel(got) == pytest.approx(expected, abs=1e-12)
        assert sel(cdf) == pytest.approx(np.cumsum(expected), abs=1e-12)
        assert sel(tail) == pytest.approx(np.cumsum(expected[::-1])[::-1], abs=1e-12)
        assert (np.arange(len(expected)) * sel(got)).sum() == pytest.approx(g.xg.sum(), abs=1e-12)


def test_tail_keeps_relative_accuracy(spark):
    xs = [1e-6] * 6
    df = spark.createDataFrame([(1, True, x) for x in xs], "match_id long, is_home boolean, xg double")
    tail = dist.side_goal_tail(dist.side_goal_pmf(df, ["match_id", "is_home"]), ["match_id", "is_home"]).toPandas()
    top = tail[tail.goals == 6].probability.iloc[0]
    assert top == pytest.approx(1e-36, rel=1e-9)


def test_poisson_grid_example(spark):
    df = spark.createDataFrame([(1, 1.5, 1.1)], "match_id long, h double, a double")
    cells = dist.poisson_grid(df, "match_id", "h", "a", 0.01).toPandas()
    assert len(cells) == 17
    assert cells.probability.sum() == pytest.approx(0.933938, abs=1e-6)


def test_zero_rate_puts_mass_on_nil(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0)], "match_id long, h double, a double")
    cells = dist.poisson_grid(df, "match_id", "h", "a", 0.01).toPandas()
    assert len(cells) == 1 and cells.probability.iloc[0] == 1.0
