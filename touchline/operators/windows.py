"""Matchdays, trailing training windows and test windows.

Spark has no range-join rewrite, so the trailing window is an equi-join on
(league, date bucket) with a residual date predicate. Each cutoff is
exploded to the few buckets its window overlaps, and each bucket holds one
league's matches of a few weeks: the join never degenerates into a nested
loop, a long league history is spread over many join keys (and tasks), and
the rows the residual predicate discards are at most two partial buckets
per cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WINDOW_DAYS = 730
# Width in days of the date buckets the trailing-window join is keyed on.
BUCKET_DAYS = 28


def matchdays(matches: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct (league_id, matchday) of played matches with start <= kickoff < end.

    A ``None`` bound is not applied. Bounds are plain comparisons on the
    column so they reach the scan as pushed filters.
    """
    played = matches.where(F.col("is_result") & F.col("kickoff").isNotNull())
    if start is not None:
        played = played.where(F.col("kickoff") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        played = played.where(F.col("kickoff") < F.lit(end).cast("timestamp_ntz"))
    return played.select("league_id", F.to_date("kickoff").alias("matchday")).distinct()


def played_days(matches: DataFrame, *carry: str) -> DataFrame:
    """Played matches with their kickoff date: league_id, match_id, day, then ``carry`` columns."""
    return matches.where(F.col("is_result") & F.col("kickoff").isNotNull()).select(
        "league_id", F.col("id").alias("match_id"), F.to_date("kickoff").alias("day"), *carry
    )


def trailing_window(cutoffs: DataFrame, matches: DataFrame, days: int = DEFAULT_WINDOW_DAYS,
                    cutoff_col: str = "cutoff", bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """For every cutoff c of a league, its matches with c - days <= day < c.

    ``cutoffs`` has league_id and ``cutoff_col`` (date); ``matches`` has
    league_id, match_id, day. The cutoff day itself is excluded, so nothing on
    or after c can leak into c's training data. Adds ``days_ago = c - day``.
    """
    m = matches.withColumn("_bucket", F.floor(F.unix_date("day") / bucket_days))
    c = cutoffs.select(
        "league_id",
        F.col(cutoff_col).alias("cutoff"),
        (F.unix_date(cutoff_col) - days).alias("_lo"),
        (F.unix_date(cutoff_col) - 1).alias("_hi"),
    )
    c = c.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("_lo") / bucket_days), F.floor(F.col("_hi") / bucket_days)))
    )
    d = F.unix_date("day")
    joined = c.join(m, ["league_id", "_bucket"]).where((d >= F.col("_lo")) & (d <= F.col("_hi")))
    return joined.select(
        "league_id", "cutoff", "match_id", F.datediff("cutoff", "day").cast("int").alias("days_ago"),
        *[x for x in matches.columns if x not in ("league_id", "match_id", "day")],
    )


def test_window(cutoffs: DataFrame, matches: DataFrame, cutoff_col: str = "matchday") -> DataFrame:
    """Played matches of each league on each cutoff date."""
    played = matches.where(F.col("is_result") & F.col("kickoff").isNotNull()).select(
        "league_id", F.to_date("kickoff").alias(cutoff_col), F.col("id").alias("match_id"),
        "home_team_id", "away_team_id",
    )
    return played.join(cutoffs.select("league_id", cutoff_col).distinct(), ["league_id", cutoff_col])
