"""Forecasts of open fixtures from nothing but what was known when their match list was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import distributions as dist
from touchline.operators import history, sliding, staging
from touchline.operators import models as M
from touchline.plans.backtest import FITS
from touchline.sources.tables import read_table

MODEL = M.ENSEMBLE_XG_MEMBER
MIN_PROBABILITY = 0.01


def _shot_sums(shot_feeds: DataFrame, matches: DataFrame) -> DataFrame:
    """Adds the seven sums of each played match's resimulated scorelines, from the shots known at ``known_at``.

    Which fetch was the latest then is found first, so only fetches that some
    forecast uses are resimulated, each once. A match without shots ended 0-0;
    one with unreadable xG has null sums.
    """
    readable = staging.mark_valid_payloads(shot_feeds).where("is_valid").select("match_id", "fetched_at", F.col("fetch_id").alias("shot_fetch"))
    known = history.join_as_of(matches, readable, ["match_id"], "known_at", "fetched_at", ["shot_fetch"])
    used = known.select(F.col("shot_fetch").alias("fetch_id")).where("fetch_id is not null").distinct()
    payloads = shot_feeds.join(used, "fetch_id", "left_semi").select(F.col("fetch_id").alias("match_id"), "payload")
    xgs = dist.side_xg_arrays(staging.parse_shot_payload(payloads))
    grid = dist.scoreline_grid(dist.resimulation_pmfs(xgs.select("match_id"), xgs).where("not bad_xg"))
    sums = M.scoreline_sums(grid.where(F.col("probability") >= MIN_PROBABILITY)).withColumnRenamed("match_id", "shot_fetch")
    goalless = {s: F.when(F.col("shot_fetch").isNull(), F.lit(float(s in ("w", "w00")))).otherwise(F.col(s)) for s in M.SUMS}
    return known.join(sums, "shot_fetch", "left").withColumns(goalless)


def open_fixture_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each fetched match list and unplayed match on it: chances of a home win, a draw and an away win.

    The model is fitted to the matches, results and shots fetched by then; later
    fetches change nothing.
    """
    feeds = read_table(spark, tables_dir, "match_feeds")
    versions = history.match_versions(feeds)
    moments = feeds.select("fetch_id", "league_id", F.col("fetched_at").alias("known_at"), F.to_date("fetched_at").alias("cutoff"))
    state = history.known_at(moments, versions, ["league_id"]).select(
        "fetch_id", "known_at", "cutoff", F.col("id").alias("match_id"), "is_result", F.to_date("kickoff").alias("day"), "home_team_id", "away_team_id")

    in_window = F.col("is_result") & (F.col("day") < F.col("cutoff")) & (F.col("day") >= F.date_sub("cutoff", M.WINDOW_DAYS))
    training = _shot_sums(read_table(spark, tables_dir, "shot_feeds"), state.where(in_window))
    # Each fetch has its own knowledge, and so its own model: it stands where a league does in a backtest.
    own = F.col("fetch_id").alias("league_id")
    fit, rate = next((f, m["epsilon"]) for m in M.registry() for f, kind in FITS.items() if m["model"] == MODEL and m["kind"] == kind)
    training = training.select(own, F.lit(fit).alias("fit"), "day", "home_team_id", "away_team_id", *M.SUMS)
    wanted = moments.select(own, F.lit(fit).alias("fit"), F.lit(M.WINDOW_DAYS).alias("time_window"), "cutoff", F.lit(MODEL).alias("model"), F.lit(rate).alias("epsilon"))
    fits = sliding.carried_strengths(training, wanted)

    listed = staging.match_elements(feeds).select("fetch_id", staging.try_cast(F.col("m.id"), "bigint").alias("match_id"), *staging.typed_match())
    listed = listed.where("match_id is not null and not coalesce(is_result, false)").select("fetch_id", "match_id").distinct()
    teams = state.select("fetch_id", "match_id", F.col("cutoff").alias("fit_date"), "home_team_id", "away_team_id")
    fixtures = listed.join(teams, ["fetch_id", "match_id"]).withColumnRenamed("fetch_id", "league_id")
    chances = M.outcome_chances(M.match_rates(fits, fixtures, ["league_id"])).withColumnRenamed("league_id", "fetch_id")
    return listed.join(chances, ["fetch_id", "match_id"], "left").select("fetch_id", "match_id", "home_win", "draw", "away_win")
