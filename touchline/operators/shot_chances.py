"""Chances of shots learned from earlier seasons: where and how a shot was taken against how often such shots went in.

Shots are grouped step by step: by situation, then place, body part and previous
action. A group's chance is its share of goals, drawn towards the chance of the
wider group around it as if ``PRIOR_SHOTS`` more shots had gone in at that rate.
So rare kinds of shot follow the wider group, and common ones speak for themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import cut_lineage

PRIOR_SHOTS = 100
PITCH_METRES = (105.0, 68.0)
BAND_METRES, BAND_DEGREES = 3, 20
FARTHEST_BAND = 15
STEPS = 4


def shot_kind() -> Column:
    """From wide to narrow: situation, place, body part, previous action; null where unknown.

    A place is a band of distance from the goal's centre and of the angle off the
    line straight in front of it, the same on both sides.
    """
    along, across = (1 - F.col("x")) * PITCH_METRES[0], F.abs(F.col("y") - 0.5) * PITCH_METRES[1]
    distance = F.floor(F.least(F.hypot(along, across) / BAND_METRES, F.lit(float(FARTHEST_BAND))))
    angle = F.floor(F.degrees(F.atan2(across, along)) / BAND_DEGREES)
    return F.array("situation", F.concat(distance.cast("string"), F.lit(":"), angle.cast("string")), "body_part", "previous_action")


def _wider(kind: str) -> Column:
    """The kind itself and every wider one, up to the empty kind of all shots."""
    return F.transform(F.sequence(F.lit(0), F.lit(STEPS)), lambda n: F.slice(kind, F.lit(1), n))


def learn_chances(shots: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """The model of each season: shots, goals and chance of every kind of shot in the seasons before it.

    ``shots`` has season_id, kind and is_goal; shots without a result teach
    nothing. A season with nothing before it has no rows.
    """
    counts = shots.where("is_goal is not null").groupBy(F.col("season_id").alias("played"), "kind").agg(
        F.count("*").alias("shots"), F.count_if("is_goal").alias("goals"))
    later = F.filter(F.array(*[F.lit(s).cast("long") for s in seasons]), lambda s: s > F.col("played"))
    spread = counts.select(F.explode(later).alias("season_id"), "kind", "shots", "goals").select("season_id", F.explode(_wider("kind")).alias("kind"), "shots", "goals")
    totals = spread.groupBy("season_id", "kind").agg(F.sum("shots").alias("shots"), F.sum("goals").alias("goals"))
    totals = cut_lineage(totals, shots.sparkSession)

    level = totals.where(F.size("kind") == 0).withColumn("chance", (F.col("goals") + 0.5) / (F.col("shots") + 1))
    model = level
    for size in range(1, STEPS + 1):
        around = level.select("season_id", F.col("kind").alias("wider"), F.col("chance").alias("prior"))
        level = totals.where(F.size("kind") == size).withColumn("wider", F.slice("kind", 1, size - 1)).join(around, ["season_id", "wider"])
        level = level.select("season_id", "kind", "shots", "goals", ((F.col("goals") + PRIOR_SHOTS * F.col("prior")) / (F.col("shots") + PRIOR_SHOTS)).alias("chance"))
        model = model.unionByName(level)
    return model


def score_shots(shots: DataFrame, model: DataFrame) -> DataFrame:
    """Adds model_xg: the chance of the narrowest kind that the shot's season knows, null for a season without a model."""
    kinds = shots.select("season_id", "kind").distinct().select("season_id", "kind", F.explode(_wider("kind")).alias("known"))
    chances = kinds.join(model.select("season_id", F.col("kind").alias("known"), "chance"), ["season_id", "known"])
    best = chances.groupBy("season_id", "kind").agg(F.max_by("chance", F.size("known")).alias("model_xg"))
    return shots.join(best, ["season_id", "kind"], "left")
