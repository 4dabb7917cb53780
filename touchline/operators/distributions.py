"""Goal distributions from shot expected goals, as JVM-side array folds.

A side's goal count is a Poisson-binomial variable: each shot scores
independently with its xG. Its distribution is built by folding the sorted
shot probabilities into a probability array with one convolution step per
shot. The fold runs inside Spark's higher-order functions, so no Python
crosses the JVM boundary, and it is truncated at ``up_to`` goals, which keeps
every kept entry exact while making the work linear in the shot count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.functions.football import scoreline_to_outcome

# Goals 0..25 per side: the scoreline grid has at most 26 x 26 cells.
UP_TO = 26
# Smallest scoring probability a shot is given when resimulating a match.
MIN_XG = 1e-4
# Every cell with both sides at or below this many goals is always emitted.
ALWAYS_KEPT_GOALS = 4


def poisson_binomial_pmf_array(probabilities: Column, up_to: int | None = UP_TO) -> Column:
    """Array of P(k successes), k = 0..n (or 0..up_to-1), for independent trials.

    ``probabilities`` is an array column of success probabilities. The trials
    are folded in ascending order so the result does not depend on row order.
    An empty or null array gives ``[1.0]``.
    """
    ordered = F.array_sort(F.coalesce(probabilities, F.array().cast("array<double>")))

    def step(acc: Column, p: Column) -> Column:
        grown = F.zip_with(
            F.concat(acc, F.array(F.lit(0.0))),
            F.concat(F.array(F.lit(0.0)), acc),
            lambda stay, move: stay * (F.lit(1.0) - p) + move * p,
        )
        return F.slice(grown, 1, up_to) if up_to else grown

    return F.aggregate(ordered, F.array(F.lit(1.0)), step)


def pad_array(arr: Column, length: int) -> Column:
    """Right-pads a double array with zeros to at least ``length`` entries."""
    return F.concat(arr, F.array_repeat(F.lit(0.0), F.greatest(F.lit(length) - F.size(arr), F.lit(0))))


def bad_probability(xs: Column) -> Column:
    """True when any entry of a double array is null or outside [0, 1]."""
    return F.exists(xs, lambda x: x.isNull() | (x < 0) | (x > 1))


# ------------------------------------------------------------- per-side pmf


def side_goal_pmf(shots: DataFrame, keys: list[str], p: str = "xg") -> DataFrame:
    """Per group, P(exactly k successes) for k = 0..n over its rows as trials.

    Groups holding a null probability or one outside [0, 1] are rejected (no
    rows). No floor is applied. The collected list is one group's trials, so
    its size is bounded by the group (a match side), not by the table.
    """
    grouped = shots.groupBy(*keys).agg(
        F.collect_list(F.coalesce(F.col(p).cast("double"), F.lit(float("nan")))).alias("ps"),
    )
    ok = grouped.where(~F.exists("ps", lambda x: F.isnan(x) | (x < 0) | (x > 1)))
    pmf = ok.select(*keys, poisson_binomial_pmf_array(F.col("ps"), None).alias("pmf"))
    out = pmf.select(*keys, F.posexplode_outer("pmf").alias("goals", "probability"))
    return out.where(F.col("goals").isNotNull())


def side_goal_cdf(pmf: DataFrame, keys: list[str]) -> DataFrame:
    """P(X <= k): running sum of the pmf in ascending k within each group."""
    w = Window.partitionBy(*keys).orderBy("goals").rowsBetween(Window.unboundedPreceding, 0)
    return pmf.withColumn("probability", F.sum("probability").over(w))


def side_goal_tail(pmf: DataFrame, keys: list[str]) -> DataFrame:
    """P(X >= k): running sum of the pmf in descending k, which avoids cancellation."""
    w = Window.partitionBy(*keys).orderBy(F.col("goals").desc()).rowsBetween(Window.unboundedPreceding, 0)
    tail = F.sum("probability").over(w)
    return pmf.withColumn("probability", F.when(F.col("goals") == 0, F.lit(1.0)).otherwise(tail))


# ------------------------------------------------------------- resimulation


def side_xg_arrays(parsed_payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per chosen payload: ``home_xgs`` and ``away_xgs``, arrays of shot xG as doubles.

    A shot's own ``h_a`` decides its side, whichever list it stands in; a shot
    with neither side counts for none. Adds ``bad_xg``: some shot's xG, of any
    side, is null, not a number, or outside [0, 1]. Input has the parsed ``p``
    struct (``h`` and ``a`` shot lists).
    """
    both = F.concat(*[F.coalesce(F.col(f"p.{side}"), F.array()) for side in "ha"])
    shots = F.transform(both, lambda s: F.struct(s["h_a"].alias("side"), s["xG"].try_cast("double").alias("xg")))

    def of(side: str) -> Column:
        return F.transform(F.filter("_shots", lambda s: s["side"] == side), lambda s: s["xg"])

    return parsed_payloads.select("match_id", *keep, shots.alias("_shots")).select(
        "match_id", *keep, of("h").alias("home_xgs"), of("a").alias("away_xgs"), bad_probability(F.col("_shots.xg")).alias("bad_xg"))


def resimulation_pmfs(matches: DataFrame, side_xgs: DataFrame, min_xg: float = MIN_XG,
                      up_to: int = UP_TO) -> DataFrame:
    """Per played match, the goal pmf arrays of both sides (``ph``, ``pa``).

    ``matches`` needs ``match_id``; ``side_xgs`` is :func:`side_xg_arrays`.
    Matches with no payload have no shots on either side. Matches with bad xG
    are returned with ``bad_xg`` true and null arrays, so callers can
    quarantine them.
    """
    joined = matches.join(side_xgs, "match_id", "left")
    bad = F.coalesce(F.col("bad_xg"), F.lit(False))

    def pmf(col: str) -> Column:
        floored = F.transform(F.coalesce(F.col(col), F.array().cast("array<double>")),
                              lambda x: F.greatest(x, F.lit(min_xg)))
        return F.when(~bad, pad_array(poisson_binomial_pmf_array(floored, up_to), ALWAYS_KEPT_GOALS + 1))

    return joined.select("match_id", bad.alias("bad_xg"), pmf("home_xgs").alias("ph"), pmf("away_xgs").alias("pa"))


def no_shot_pmfs(matches: DataFrame) -> DataFrame:
    """Pmfs of matches without shots: both sides score 0 with probability 1."""
    one = pad_array(F.array(F.lit(1.0)), ALWAYS_KEPT_GOALS + 1)
    return matches.select("match_id", F.lit(False).alias("bad_xg"), one.alias("ph"), one.alias("pa"))


def scoreline_grid(pmfs: DataFrame) -> DataFrame:
    """Cells of the product of two pmf arrays, one row per scoreline.

    Keeps every cell with positive probability and every cell up to 4-4.
    Columns: match_id, home_goals, away_goals, home_probability,
    away_probability, probability.
    """
    # Outer generators with a position test: a plain posexplode makes Catalyst
    # infer a size() filter that would re-run the pmf folds below it.
    home = pmfs.select("match_id", "pa", F.posexplode_outer("ph").alias("home_goals", "home_probability"))
    home = home.where(F.col("home_goals").isNotNull())
    cells = home.select(
        "match_id", "home_goals", "home_probability",
        F.posexplode_outer("pa").alias("away_goals", "away_probability"),
    ).where(F.col("away_goals").isNotNull())
    cells = cells.withColumn("probability", F.col("home_probability") * F.col("away_probability"))
    keep = (F.col("probability") > 0) | (
        (F.col("home_goals") <= ALWAYS_KEPT_GOALS) & (F.col("away_goals") <= ALWAYS_KEPT_GOALS)
    )
    return cells.where(keep).select(
        "match_id",
        F.col("home_goals").cast("int").alias("home_goals"),
        F.col("away_goals").cast("int").alias("away_goals"),
        "home_probability",
        "away_probability",
        "probability",
    )


def independent_outcomes(ph: Column, pa: Column) -> tuple[Column, Column, Column]:
    """P(home win), P(draw) and P(away win) of two independent sides, from their pmf arrays."""

    def below(arr: Column, i: Column) -> Column:
        return F.aggregate(F.slice(arr, 1, i), F.lit(0.0), lambda s, x: s + x)

    idx_h = F.sequence(F.lit(0), F.size(ph) - 1)
    idx_a = F.sequence(F.lit(0), F.size(pa) - 1)
    home = F.aggregate(idx_h, F.lit(0.0), lambda s, i: s + F.get(ph, i) * below(pa, i))
    away = F.aggregate(idx_a, F.lit(0.0), lambda s, i: s + F.get(pa, i) * below(ph, i))
    both = F.sequence(F.lit(0), F.least(F.size(ph), F.size(pa)) - 1)
    draw = F.aggregate(both, F.lit(0.0), lambda s, i: s + F.get(ph, i) * F.get(pa, i))
    return home, draw, away


def outcome_columns(pmfs: DataFrame) -> DataFrame:
    """Per match, ``p_home``, ``p_draw`` and ``p_away`` straight from the two pmf arrays.

    Equal to summing the scoreline grid by outcome, but computed inside each
    match's row, so no shuffle is needed and no grid is materialised.
    """
    chances = independent_outcomes(F.col("ph"), F.col("pa"))
    return pmfs.select("match_id", *[c.alias(name) for c, name in zip(chances, ("p_home", "p_draw", "p_away"))])


def outcome_probabilities_from_pmfs(pmfs: DataFrame) -> DataFrame:
    """Home win, draw and away win rows per match, from :func:`outcome_columns`."""
    rows = F.array(
        F.struct(F.lit("Home win").alias("outcome"), F.col("p_home").alias("probability")),
        F.struct(F.lit("Draw").alias("outcome"), F.col("p_draw").alias("probability")),
        F.struct(F.lit("Away win").alias("outcome"), F.col("p_away").alias("probability")),
    )
    return outcome_columns(pmfs).select("match_id", F.inline_outer(rows))


def outcome_probabilities(scorelines: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of scoreline probability per key and outcome.

    Scorelines with a null goal have no outcome and are left out; outcomes
    without any scoreline get no row.
    """
    labelled = scorelines.withColumn("outcome", scoreline_to_outcome("home_goals", "away_goals"))
    return (
        labelled.where(F.col("outcome").isNotNull())
        .groupBy(*keys, "outcome")
        .agg(F.sum("probability").alias("probability"))
    )


# ------------------------------------------------------------- Poisson grid

# ln(k!) for k = 0..25, so Poisson masses need no factorial (null above 20 in Spark).
LOG_FACTORIALS = [math.lgamma(k + 1) for k in range(UP_TO)]


def poisson_pmf_array(rate: Column, up_to: int = UP_TO) -> Column:
    """Array of Poisson(k; rate) for k = 0..up_to-1; a zero rate puts all mass on 0."""
    log_fact = F.array(*[F.lit(v) for v in LOG_FACTORIALS[:up_to]])
    ks = F.sequence(F.lit(0), F.lit(up_to - 1))
    positive = F.transform(
        ks, lambda k: F.exp(k * F.log(rate) - rate - F.get(log_fact, k))
    )
    zero = F.transform(ks, lambda k: F.when(k == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.when(rate > 0, positive).when(rate == 0, zero)


def poisson_grid(df: DataFrame, key: str, home_rate: str, away_rate: str,
                 min_probability: float | None = 0.01, up_to: int = UP_TO) -> DataFrame:
    """Independent Poisson scoreline grid per row, keeping cells above ``min_probability``.

    No renormalisation: kept cells of a row may sum below 1.
    """
    arrays = df.select(
        key,
        poisson_pmf_array(F.col(home_rate).cast("double"), up_to).alias("ph"),
        poisson_pmf_array(F.col(away_rate).cast("double"), up_to).alias("pa"),
    )
    home = arrays.select(key, "pa", F.posexplode_outer("ph").alias("home_goals", "hp")).where(F.col("home_goals").isNotNull())
    cells = home.select(key, "home_goals", "hp", F.posexplode_outer("pa").alias("away_goals", "ap"))
    cells = cells.where(F.col("away_goals").isNotNull())
    cells = cells.select(
        key,
        F.col("home_goals").cast("int").alias("home_goals"),
        F.col("away_goals").cast("int").alias("away_goals"),
        (F.col("hp") * F.col("ap")).alias("probability"),
    )
    if min_probability is not None:
        cells = cells.where(F.col("probability") > min_probability)
    return cells
