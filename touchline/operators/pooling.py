"""Forecasts of several models combined in the mix that would have forecast best so far."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DATE = ("league_id", "fit_date")
MAX_STEPS = 200


def best_mix(chances: np.ndarray, floor: float) -> np.ndarray:
    """Weights of the columns, at least 0 and with sum 1, that make the mean log of the weighted sum greatest.

    An interior-point method: it steps towards the weights at which no shift from
    one model to another helps. Rows that no model gives ``floor`` cannot tell
    models apart; without other rows all weigh the same.
    """
    highest = chances.max(axis=1, initial=0)
    chances = chances[highest >= floor] / highest[highest >= floor, None]
    models = chances.shape[1]
    weights = np.full(models, 1 / models)
    if not len(chances) or models == 1:
        return weights
    slack = np.ones(models)
    for _ in range(MAX_STEPS):
        shares = chances / (chances @ weights)[:, None]
        slope = 1 - shares.mean(axis=0)
        gap = weights @ slack
        if gap < 1e-10 and np.abs(slope - slack).max() < 1e-9:
            break
        target = 0.1 * gap / models
        step = np.linalg.solve(shares.T @ shares / len(chances) + np.diag(slack / weights), target / weights - slope)
        slack_step = (target - slack * step) / weights - slack
        falls = np.concatenate([-step / weights, -slack_step / slack])
        length = min(1.0, 0.99 / max(falls.max(), 1e-300))
        weights, slack = weights + length * step, slack + length * slack_step
    return weights / weights.sum()


def pool_weights(lines: DataFrame, matches: DataFrame, floor: float) -> DataFrame:
    """Each model's weight per league and fit date, and how many models share them.

    Weights are learned from matches before the fit date that all of its models
    had forecast on one earlier date. Whether a match was played since, and how it
    ended, changes nothing. A task gets one row for each match and date of a
    league, which calendars bound.
    """
    played = matches.where("is_result and home_goals is not null and away_goals is not null").select(
        F.col("id").alias("match_id"), F.unix_date(F.to_date("kickoff")).alias("day"), F.col("home_goals").alias("home"), F.col("away_goals").alias("away"))
    hit = F.when((F.col("home_goals") == F.col("home")) & (F.col("away_goals") == F.col("away")), F.col("probability")).otherwise(0.0)
    each = lines.join(played, "match_id", "left").groupBy("match_id", *DATE, "model").agg(F.sum(hit).alias("p"), F.max("day").alias("day"))
    per_match = each.groupBy("match_id", *DATE).agg(F.collect_list("model").alias("models"), F.collect_list("p").alias("chances"), F.max("day").alias("day"))

    def weigh(league: pd.DataFrame) -> pd.DataFrame:
        rows = np.repeat(np.arange(len(league)), league["models"].map(len))
        codes, models = pd.factorize(np.concatenate(league["models"].to_list()), sort=True)
        table = np.full((len(league), len(models)), np.nan)
        table[rows, codes] = np.concatenate(league["chances"].to_list())
        dates, days = league["date"].to_numpy(), league["day"].to_numpy(dtype=float, na_value=np.nan)
        out = []
        for date in np.unique(dates):
            members = np.flatnonzero((~np.isnan(table[dates == date])).any(axis=0))
            past = table[(dates < date) & (days < date)][:, members]
            weights = best_mix(past[~np.isnan(past).any(axis=1)], floor)
            out.append(pd.DataFrame({"league_id": league["league_id"].iloc[0], "date": date, "model": models[members], "weight": weights, "members": len(members)}))
        return pd.concat(out)

    found = per_match.select("league_id", F.unix_date("fit_date").alias("date"), "day", "models", "chances").groupBy("league_id").applyInPandas(
        weigh, "league_id long, date int, model string, weight double, members int")
    return found.select("league_id", F.date_from_unix_date("date").alias("fit_date"), "model", "weight", "members")


def pool_forecasts(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """The weighted sum of the models' chances for each scoreline of the matches that all models of a date forecast."""
    match = Window.partitionBy("match_id", *DATE)
    whole = lines.join(weights, [*DATE, "model"]).withColumn("found", F.size(F.collect_set("model").over(match))).where("found = members")
    return whole.groupBy(*DATE, "match_id", "home_goals", "away_goals").agg(F.sum(F.col("weight") * F.col("probability")).alias("probability"))
