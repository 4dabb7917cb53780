"""Chances of shots learned from results, beside the feed's own xG."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import shot_chances
from touchline.plans.ingest import staged_matches, staged_shots
from touchline.session import new_work_dir
from touchline.sources.tables import read_table


def classified_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged shots of staged matches, own goals aside: match_id, id, season_id, kind, is_goal."""
    matches = staged_matches(spark, tables_dir).select(F.col("id").alias("match_id"), "season_id")
    shots = staged_shots(spark, tables_dir).where("result is null or result <> 'OwnGoal'")
    return shots.join(matches, "match_id").select("match_id", "id", "season_id", shot_chances.shot_kind().alias("kind"), (F.col("result") == "Goal").alias("is_goal"))


def shot_xg_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Each shot's chance of a goal, learned from the shots of all earlier seasons.

    For shots whose feed xG is missing or in doubt. The models are written to
    ``model_path``, by default a new folder below the checkpoint folder, with a
    season's rows in one partition; ``shot_chances.score_shots`` applies them to
    new shots.
    """
    work = new_work_dir(spark, "shot-chances")
    classified_shots(spark, tables_dir).write.parquet(f"{work}/shots")
    shots = spark.read.parquet(f"{work}/shots")
    # A handful of years, whatever the number of shots.
    seasons = [row.season_id for row in read_table(spark, tables_dir, "match_feeds").select("season_id").distinct().collect()]
    path = model_path or f"{work}/model"
    shot_chances.learn_chances(shots, seasons).write.partitionBy("season_id").parquet(path)
    model = spark.read.schema("kind array<string>, shots long, goals long, chance double, season_id long").parquet(path)
    return shot_chances.score_shots(shots, model).select("match_id", "id", "season_id", "model_xg")
