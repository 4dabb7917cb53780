"""Players: season tables of shots and assists, and how many different ones shot lately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import columns as X
from touchline.operators import staging, windows
from touchline.plans.ingest import chosen_shot_payloads, staged_matches
from touchline.plans.reports import shots_with_league
from touchline.session import new_work_dir
from touchline.sources import versioned


def clean_name(name: str) -> Column:
    """A feed's player name with its HTML apostrophes and ampersands decoded."""
    return X.replace_text(X.replace_text(name, "&#039;", "'"), "&amp;", "&")


def player_season_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots, goals and xG of each player's season, and those of the shots they set up.

    Own goals are left out. Players of one team with the same name are one row.
    """
    shots = staging.explode_shots(staging.parse_shot_payload(chosen_shot_payloads(spark, tables_dir).select("match_id", "payload")), ["match_id"])
    typed = shots.select("match_id", *staging.typed_shot_columns(), F.col("s.player").alias("shooter"), F.col("s.player_assisted").alias("helper"))
    typed = typed.where(F.coalesce("result", F.lit("")) != "OwnGoal").select("match_id", "is_home", "xg", "result", "shooter", "helper")
    matches = staged_matches(spark, tables_dir).select(F.col("id").alias("match_id"), "league_id", "season_id", "home_team_id", "away_team_id")
    team = F.when(F.col("is_home"), F.col("home_team_id")).when(~F.col("is_home"), F.col("away_team_id"))
    roles = F.array(F.struct(F.lit(True).alias("shot"), clean_name("shooter").alias("player")), F.struct(F.lit(False).alias("shot"), clean_name("helper").alias("player")))
    rows = typed.join(matches, "match_id").select("league_id", "season_id", team.alias("team_id"), (F.col("result") == "Goal").alias("goal"), "xg", F.inline(roles))
    rows = rows.where("team_id is not null and player is not null and player <> ''")

    def sums(own: Column, shots: str, goals: str, xg: str) -> list:
        return [F.count_if(own).alias(shots), F.count_if(own & F.col("goal")).alias(goals), F.coalesce(F.sum(F.when(own, F.col("xg"))), F.lit(0.0)).alias(xg)]

    return rows.groupBy("league_id", "season_id", "team_id", "player").agg(
        *sums(F.col("shot"), "shots", "goals", "xg"), *sums(~F.col("shot"), "key_passes", "assists", "assisted_xg"))


# ----------------------------------------------------------------- distinct shooters over any dates

#: Base-2 logarithm of a sketch's registers: estimates are off by less than 1% as a standard error.
SKETCH_SIZE = 14
SPANS = (30, 365)


def shooter_sketches(shots: DataFrame) -> DataFrame:
    """(league_id, day, sketch): a mergeable summary of the players who shot on each day."""
    return shots.where("player_id is not null and day is not null").groupBy("league_id", "day").agg(
        F.hll_sketch_agg("player_id", SKETCH_SIZE).alias("sketch"))


def run_shooter_sketches(spark: SparkSession, tables_dir: str, target_path: str) -> None:
    """Stores the summary of every league's days; days sent again replace themselves."""
    days = staged_matches(spark, tables_dir).select(F.col("id").alias("match_id"), F.to_date("kickoff").alias("day"))
    shots = shots_with_league(spark, tables_dir).select("match_id", "league_id", "player_id").join(days, "match_id")
    versioned.append(shooter_sketches(shots), target_path, ["league_id", "day"])


def shooters_until(sketches: DataFrame, dates: DataFrame, days: int) -> DataFrame:
    """For each (league_id, matchday), the estimated number of players who shot in the ``days`` days up to it, itself included."""
    until = dates.select("league_id", F.date_add("matchday", 1).alias("cutoff")).distinct()
    merged = windows.trailing_window(until, sketches.withColumn("match_id", F.lit(None)), days)
    counts = merged.groupBy("league_id", "cutoff").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("shooters"))
    found = dates.withColumn("cutoff", F.date_add("matchday", 1)).join(counts, ["league_id", "cutoff"], "left")
    return found.select("league_id", "matchday", F.lit(days).alias("days"), F.coalesce("shooters", F.lit(0)).cast("long").alias("shooters"))


def active_shooters(spark: SparkSession, tables_dir: str, target_path: str | None = None) -> DataFrame:
    """Different players who shot in each league in the 30 and 365 days up to every matchday, from the stored summaries alone."""
    target = target_path or f"{new_work_dir(spark, 'shooters')}/sketches"
    run_shooter_sketches(spark, tables_dir, target)
    sketches = versioned.read_latest(spark, target, ["league_id", "day"])
    dates = windows.matchdays(staged_matches(spark, tables_dir))
    first, second = (shooters_until(sketches, dates, days) for days in SPANS)
    return first.unionByName(second)
