"""Chances of shots learned from earlier seasons."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators import shot_chances as S
from touchline.plans import chances

SHOTS = "id long, season_id long, kind array<string>, is_goal boolean"


def made_up(spark):
    rows = [(1, ["Penalty", "3:0", None, "Standard"], g) for g in [True] * 30 + [False] * 10]
    rows += [(1, ["OpenPlay", "5:1", "Head", None], g) for g in [True] * 5 + [False] * 55 + [None] * 7]
    rows += [(3, ["OpenPlay", None, "Head", None], False)] * 3
    rows += [(s, kind, None) for s in (1, 3, 4) for kind in (["Penalty", "3:0", None, "Standard"], ["Penalty", "3:0", "Head", None], [None] * 4, ["New"] * 4)]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SHOTS)


def plain_chance(known, kind):
    """The same chance, one shot at a time."""
    goals = [g for _, g in known]
    chance = (sum(goals) + 0.5) / (len(goals) + 1)
    for size in range(1, S.STEPS + 1):
        goals = [g for k, g in known if k[:size] == kind[:size]]
        if not goals:
            break
        chance = (sum(goals) + S.PRIOR_SHOTS * chance) / (len(goals) + S.PRIOR_SHOTS)
    return chance


def test_chances_come_from_earlier_seasons(spark):
    shots = made_up(spark)
    scored = S.score_shots(shots, S.learn_chances(shots, [1, 3, 4])).collect()
    assert len(scored) == shots.count()
    for row in scored:
        known = [(r.kind, r.is_goal) for r in scored if r.season_id < row.season_id and r.is_goal is not None]
        assert (row.model_xg is None) == (row.season_id == 1)
        if known:
            assert 0 < row.model_xg < 1 and row.model_xg == pytest.approx(plain_chance(known, row.kind))


def test_empty_tables(spark):
    none = made_up(spark).where("false")
    assert S.score_shots(none, S.learn_chances(none, [1, 2])).count() == 0
    assert S.learn_chances(none, [1, 2]).count() == 0


def test_places_are_the_same_on_both_sides(spark):
    inf, nan = float("inf"), float("nan")
    places = [(0.9, 0.3), (0.9, 0.7), (1.0, 0.5), (0.0, 0.0), (None, 0.5), (0.9, None), (nan, 0.5), (inf, -inf)]
    rows = spark.createDataFrame([(x, y, "OpenPlay", None, "Pass") for x, y in places], "x double, y double, situation string, body_part string, previous_action string")
    found = [r[0][1] for r in rows.select(S.shot_kind()).collect()]
    assert found[0] == found[1] == "5:2" and found[2] == "0:0" and found[3] == "15:0" and found[4:6] == [None, None]


def test_chances_beat_the_goal_rate(spark, sf001, scratch_dir):
    got = chances.shot_xg_model(spark, sf001, f"{scratch_dir}/model")
    shots = chances.classified_shots(spark, sf001)
    assert got.count() == shots.count()
    rows = got.join(shots.select("match_id", "id", "is_goal"), ["match_id", "id"]).where("is_goal is not null").toPandas()
    rates = {s: rows[rows.season_id < s].is_goal.mean() for s in rows.season_id.unique()}
    rows = rows.dropna(subset=["model_xg"])
    loss = lambda p: -np.log(np.where(rows.is_goal, p, 1 - p)).mean()
    assert len(rows) > 3000 and loss(rows.model_xg) < loss(rows.season_id.map(rates)) - 0.005
    assert abs(rows.model_xg.mean() - rows.is_goal.mean()) < 0.02
    assert spark.read.parquet(f"{scratch_dir}/model").groupBy("season_id").agg(F.count_if(F.size("kind") == 0).alias("n")).where("n <> 1").count() == 0
