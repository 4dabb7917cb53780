"""Final league tables played out from a fit: expected points and chances of the title."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.operators import models as M
from touchline.operators.distributions import LOG_FACTORIALS, UP_TO

#: Seasons played out per fit; the chance of a title is then off by 0.005 at most, as a standard error.
RUNS = 10_000
#: Random numbers below this pick a scoreline from a table of as many places.
PLACES = 1 << 16
PLACE = np.arange(PLACES) + 0.5
#: A team's record as one number that sorts like it: points, then goal difference, then goals scored.
POINTS, DIFFERENCE = 1 << 40, 1 << 20
FIT = ["league_id", "model", "fit_date"]
SCHEMA = "league_id long, model string, fit_date date, season_id long, team_id string, points long, expected_points double, title_probability double"


def season_of(days: DataFrame, matches: DataFrame) -> DataFrame:
    """(league_id, fit_date, season_id): the season of the league's first match on or after each date; at equal times the larger id."""
    first = matches.where("kickoff is not null").groupBy("league_id", F.unix_date(F.to_date("kickoff")).alias("_day")).agg(
        F.min(F.struct("kickoff", (-F.col("season_id")).alias("season"))).alias("_first"))
    asked = days.select("league_id", "fit_date", F.unix_date("fit_date").alias("_day")).distinct()
    ahead = Window.partitionBy("league_id").orderBy("_day").rangeBetween(0, Window.unboundedFollowing)
    both = first.unionByName(asked, allowMissingColumns=True).withColumn("_next", F.min("_first").over(ahead))
    return both.where("fit_date is not null and _next is not null").select("league_id", "fit_date", (-F.col("_next.season")).alias("season_id"))


def scoreline_grid(lam: float, mu: float, rho: float) -> np.ndarray:
    """P(home goals, away goals) up to 25 each."""
    goals = np.arange(UP_TO)
    home, away = (np.exp(goals * np.log(rate) - rate - np.array(LOG_FACTORIALS)) for rate in (lam, mu))
    grid = np.outer(home, away)
    grid[:2, :2] *= [[1 - lam * mu * rho, 1 + lam * rho], [1 + mu * rho, 1 - rho]]
    return grid


def _records(home: np.ndarray, away: np.ndarray) -> np.ndarray:
    """What a scoreline adds to the record of the first side."""
    points = np.where(home > away, 3, np.where(home == away, 1, 0))
    return points * POINTS + (home - away) * DIFFERENCE + home


def _play_out(season: pd.DataFrame) -> pd.DataFrame:
    """One fit's season: settled matches have goals, open ones the rates of both sides."""
    key = season.iloc[0]
    codes, teams = pd.factorize(pd.concat([season["home"], season["away"]]))
    n = len(teams)
    # Sides without a team play in a place of their own, which is left out of the table.
    home, away = np.split(np.where(codes < 0, n, codes), 2)
    rng = np.random.default_rng([int(key.league_id) & (2**63 - 1), crc32(key.model.encode()), key.fit_date.toordinal()])
    settled, expected, records = np.zeros(n + 1, np.int64), np.zeros(n + 1), np.zeros((n + 1, RUNS), np.int64)
    known = True
    side = np.indices((UP_TO, UP_TO)).reshape(2, -1)
    worth = _records(side[0], side[1]), _records(side[1], side[0])
    for h, a, row in zip(home, away, season.itertuples(index=False)):
        if row.settled:
            x, y = np.int64(row.home_goals), np.int64(row.away_goals)
            for team, record in ((h, _records(x, y)), (a, _records(y, x))):
                settled[team] += (record + POINTS // 2) // POINTS
                records[team] += record
            continue
        if not np.isfinite([row.lam, row.mu, row.rho]).all():
            expected[[h, a]], known = np.nan, False
            continue
        grid = scoreline_grid(row.lam, row.mu, row.rho)
        draw = np.trace(grid)
        expected[h] += 3 * np.tril(grid, -1).sum() + draw
        expected[a] += 3 * np.triu(grid, 1).sum() + draw
        if known:
            chances = np.cumsum(np.maximum(grid, 0).ravel())
            # Each scoreline takes the places up to its cumulated chance.
            ends = np.searchsorted(PLACE / PLACES * chances[-1], chances, side="right")
            places = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            picked = places[rng.integers(0, PLACES, RUNS, dtype=np.uint16)]
            for team, record in zip((h, a), worth):
                records[team] += record[picked]
    first = records[:n] == records[:n].max(axis=0) if n else np.zeros((0, RUNS))
    title = (first / first.sum(axis=0)).mean(axis=1) if known and n else np.full(n, np.nan)
    out = pd.DataFrame({"team_id": teams, "points": settled[:n], "expected_points": settled[:n] + expected[:n], "title_probability": title})
    return out.assign(**{c: key[c] for c in [*FIT, "season_id"]})[[c.split()[0] for c in SCHEMA.split(", ")]]


def project_seasons(params: DataFrame, matches: DataFrame) -> DataFrame:
    """Per fit and team of its season: points so far, expected final points and the chance of finishing first.

    Matches before the fit's date with both goal counts are settled; all others
    are played out ``RUNS`` times from the fit, with a seed that the fit's key
    gives. Teams level on points, goal difference and goals share a title. An
    open match without a forecast leaves its teams' expected points and the
    whole season's chances null. A fit's season is one task's work: a few
    hundred matches.
    """
    # Models fitted on the same date share its season's matches.
    keys = season_of(params, matches)
    played = F.to_date("kickoff") < F.col("fit_date")
    season = keys.join(matches.select("league_id", "season_id", F.col("id").alias("match_id"), "kickoff", "is_result", "home_team_id",
                                      "away_team_id", "home_goals", "away_goals"), ["league_id", "season_id"])
    season = season.withColumn("settled", F.coalesce(F.col("is_result") & played & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull(), F.lit(False)))
    rates = M.match_rates(M.fit_lookups(params), season,
                          carry=("season_id", "settled", "home_team_id", "away_team_id", "home_goals", "away_goals"))
    rows = rates.select(*FIT, "season_id", "settled", F.col("home_team_id").cast("string").alias("home"), F.col("away_team_id").cast("string").alias("away"),
                        "home_goals", "away_goals", "lam", "mu", "rho")
    parts = max(8, 4 * params.sparkSession.sparkContext.defaultParallelism)
    table = rows.repartition(parts, *FIT).groupBy(*FIT).applyInPandas(_play_out, SCHEMA)
    finite = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    return table.select(*FIT, "season_id", F.col("team_id").cast("long").alias("team_id"), "points", finite("expected_points"), finite("title_probability"))
