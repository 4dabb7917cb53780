"""Team-strength models as DataFrame-to-DataFrame jobs.

Every (league, cutoff, model) combination is a row key, so one Spark job
covers all leagues and matchdays. Training data is reduced to seven weighted
sums per team pair before it reaches Python; the only Python step is the
per-fit solve in :func:`fit_dixon_coles`, which runs on at most teams^2 rows
per group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline import schemas
from touchline.operators import dixon_coles
from touchline.operators.distributions import LOG_FACTORIALS, UP_TO, independent_outcomes, poisson_pmf_array

OTHER_TEAM = dixon_coles.OTHER_TEAM
MIN_TEAM_MATCHES = 5
WINDOW_DAYS = 730

# Mixing weights of the registry: 8 evenly spaced values from 0.05 to 0.95.
MIXES = [float(v) for v in np.linspace(0.05, 0.95, 8)]
# Decay rates: ln(mix) / 365 per day, used unrounded.
EPSILONS = [math.log(m) / 365 for m in MIXES]
# The totals model uses this rate exactly, not the unrounded value.
TOTALS_EPSILON = -0.003234

GOALS_MODEL_PREFIX = "dixon-coles"
XG_MODEL_PREFIX = "dixon-coles-xg"
TOTALS_MODEL = "dixon-coles-xg-totals-0.003234"
TRANSPLANT_MODEL = "dixon-coles-xg-rho-transplant"
BENCHMARK_MODEL = "benchmark"
ENSEMBLE_GOALS_MEMBER = "dixon-coles-0.001568"
ENSEMBLE_XG_MEMBER = "dixon-coles-xg-0.003234"


def model_name(prefix: str, epsilon: float) -> str:
    """Registry name: the rate with six decimals, its minus sign as the hyphen."""
    return f"{prefix}{epsilon:.6f}"


def ensemble_name(mix: float) -> str:
    return f"ensemble-{mix:.5f}"


def registry() -> list[dict]:
    """The 27 model configurations: name, kind, time window and rate."""
    models = [{"model": BENCHMARK_MODEL, "kind": "frequency", "epsilon": None, "mix": None}]
    models += [{"model": model_name(GOALS_MODEL_PREFIX, e), "kind": "goals", "epsilon": e, "mix": None} for e in EPSILONS]
    models += [{"model": model_name(XG_MODEL_PREFIX, e), "kind": "xg", "epsilon": e, "mix": None} for e in EPSILONS]
    models += [{"model": ensemble_name(m), "kind": "ensemble", "epsilon": None, "mix": m} for m in MIXES]
    models += [{"model": TOTALS_MODEL, "kind": "xg_totals", "epsilon": TOTALS_EPSILON, "mix": None}]
    models += [{"model": TRANSPLANT_MODEL, "kind": "transplant", "epsilon": None, "mix": None}]
    for m in models:
        m["time_window"] = WINDOW_DAYS
    return models


def registry_column() -> Column:
    """The registry as a literal array of structs, for ``inline`` without a join."""
    return F.array(*[
        F.struct(
            F.lit(m["model"]).alias("model"),
            F.lit(m["kind"]).alias("kind"),
            F.lit(m["time_window"]).cast("int").alias("time_window"),
            F.lit(m["epsilon"]).cast("double").alias("epsilon"),
        )
        for m in registry()
    ])


def epsilon_column(epsilons: Sequence[float] = EPSILONS) -> Column:
    return F.array(*[F.lit(float(e)) for e in epsilons])


# ----------------------------------------------------------------- benchmark


def frequency_forecast(window: DataFrame, goals: DataFrame, test: DataFrame) -> DataFrame:
    """Share of each scoreline in a cutoff's window, given to each test match that day.

    ``window``: league_id, cutoff, match_id. ``goals``: match_id, home_goals,
    away_goals. ``test``: league_id, cutoff, match_id. Unseen scorelines get no
    row; an empty window gives no forecast.
    """
    shares = scoreline_shares(window.join(goals, "match_id"))
    return test.join(shares, ["league_id", "cutoff"]).select(
        "league_id", "cutoff", "match_id", "home_goals", "away_goals", "probability"
    )


def scoreline_shares(window: DataFrame) -> DataFrame:
    """Share of each scoreline among a cutoff's matches: league_id, cutoff, home_goals, away_goals, probability."""
    w = window.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    counts = w.groupBy("league_id", "cutoff", "home_goals", "away_goals").agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy("league_id", "cutoff")
    return counts.withColumn("probability", F.col("n") / F.sum("n").over(total)).drop("n")


# ----------------------------------------------------------------- training data


def decay_weights(window: DataFrame, epsilons: Sequence[float] = EPSILONS) -> DataFrame:
    """Window rows times rates, with ``weight = exp(epsilon * days_ago)``."""
    return window.select(
        "league_id", "cutoff", "match_id",
        F.explode(epsilon_column(epsilons)).alias("epsilon"), "days_ago",
    ).withColumn("weight", F.exp(F.col("epsilon") * F.col("days_ago")))


def lump_labels(window: DataFrame, min_matches: int = MIN_TEAM_MATCHES, carry: Sequence[str] = ()) -> DataFrame:
    """Team labels per window row: the id as text, or 'Other team' below ``min_matches``.

    ``window`` has league_id, cutoff, match_id, home_team_id, away_team_id. A
    team's count is its home plus away matches in that cutoff's window. The
    data is partitioned once by (league, cutoff); the per-team count and the
    per-match regrouping then run inside those partitions without another
    shuffle. ``carry`` names per-match columns kept in the output.
    """
    w = window.repartition("league_id", "cutoff")
    sides = w.select(
        "league_id", "cutoff", "match_id", *carry,
        F.inline_outer(F.array(
            F.struct(F.lit(True).alias("is_home"), F.col("home_team_id").alias("team_id")),
            F.struct(F.lit(False).alias("is_home"), F.col("away_team_id").alias("team_id")),
        )),
    )
    per_team = Window.partitionBy("league_id", "cutoff", "team_id")
    counted = sides.withColumn("n", F.count(F.lit(1)).over(per_team))
    known = F.col("team_id").isNotNull() & (F.col("n") >= min_matches)
    label = F.when(known, F.col("team_id").cast("string")).otherwise(F.lit(OTHER_TEAM))
    counted = counted.withColumn("label", label)
    return counted.groupBy("league_id", "cutoff", "match_id").agg(
        F.max(F.when(F.col("is_home"), F.col("label"))).alias("home_label"),
        F.max(F.when(~F.col("is_home"), F.col("label"))).alias("away_label"),
        *[F.max(c).alias(c) for c in carry],
    )


def with_known_periods(matches: DataFrame, days: int, min_matches: int = MIN_TEAM_MATCHES) -> DataFrame:
    """Matches with ``home_known`` and ``away_known``: the spans of cutoffs at which each side's team has enough matches.

    ``matches`` has league_id, match_id, day, home_team_id and away_team_id. A
    match and the fourth after it lie in the same window of ``days`` from the day
    after the later one until ``days`` after the earlier one. So labels follow
    from each team's own list of matches, and windows need not be counted.
    """
    sides = [matches.select("league_id", F.col(f"{side}_team_id").alias("team_id"), F.unix_date("day").alias("_day")) for side in ("home", "away")]
    in_order = Window.partitionBy("league_id", "team_id").orderBy("_day")
    spans = sides[0].unionAll(sides[1]).where("team_id is not null").select(
        "league_id", "team_id", (F.lead("_day", min_matches - 1).over(in_order) + 1).alias("start"), (F.col("_day") + days).alias("end")).where("start <= end")
    # Both ends only grow, so a span that begins after the one before it has ended begins a new period.
    by_start = Window.partitionBy("league_id", "team_id").orderBy("start", "end")
    begins = F.coalesce(F.col("start") > F.lag("end").over(by_start) + 1, F.lit(True))
    numbered = spans.withColumn("_new", begins.cast("int")).withColumn("_period", F.sum("_new").over(by_start))
    periods = numbered.groupBy("league_id", "team_id", "_period").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    known = periods.groupBy("league_id", "team_id").agg(F.collect_list(F.struct("start", "end")).alias("known"))
    for side in ("home", "away"):
        of_side = known.select("league_id", F.col("team_id").alias(f"{side}_team_id"), F.col("known").alias(f"{side}_known"))
        matches = matches.join(of_side, ["league_id", f"{side}_team_id"], "left")
    return matches


def label_at(cutoff: str, side: str) -> Column:
    """The label at a cutoff of a match's home or away team, from :func:`with_known_periods`."""
    day = F.unix_date(cutoff)
    known = F.exists(f"{side}_known", lambda p: (p["start"] <= day) & (day <= p["end"]))
    return F.when(known, F.col(f"{side}_team_id").cast("string")).otherwise(F.lit(OTHER_TEAM))


SUMS = ("w", "h", "a", "w00", "w01", "w10", "w11")


def goal_sums(matches: DataFrame) -> DataFrame:
    """Per played match, its seven sums with weight 1 on the actual scoreline."""
    h, a = F.col("home_goals"), F.col("away_goals")
    one = F.lit(1.0)
    zero = F.lit(0.0)
    return matches.where(F.col("is_result") & h.isNotNull() & a.isNotNull()).select(
        F.col("id").alias("match_id"),
        one.alias("w"), h.cast("double").alias("h"), a.cast("double").alias("a"),
        F.when((h == 0) & (a == 0), one).otherwise(zero).alias("w00"),
        F.when((h == 0) & (a == 1), one).otherwise(zero).alias("w01"),
        F.when((h == 1) & (a == 0), one).otherwise(zero).alias("w10"),
        F.when((h == 1) & (a == 1), one).otherwise(zero).alias("w11"),
    )


def with_goal_sums(rows: DataFrame) -> DataFrame:
    """Adds the seven sums of a match with weight 1 on its actual scoreline."""
    h, a = F.col("home_goals"), F.col("away_goals")

    def on(hh: int, aa: int) -> Column:
        return F.when((h == hh) & (a == aa), F.lit(1.0)).otherwise(F.lit(0.0))

    return rows.withColumns({
        "w": F.lit(1.0), "h": h.cast("double"), "a": a.cast("double"),
        "w00": on(0, 0), "w01": on(0, 1), "w10": on(1, 0), "w11": on(1, 1),
    })


def scoreline_sums(scorelines: DataFrame) -> DataFrame:
    """Per match, the seven sums of its scoreline rows weighted by their probability.

    Reducing each match to seven numbers first replaces a join of every
    training match with every scoreline by a join of one row per match.
    """
    p, h, a = F.col("probability"), F.col("home_goals"), F.col("away_goals")

    def on(hh: int, aa: int) -> Column:
        return F.sum(F.when((h == hh) & (a == aa), p).otherwise(F.lit(0.0)))

    return scorelines.groupBy("match_id").agg(
        F.sum(p).alias("w"), F.sum(p * h).alias("h"), F.sum(p * a).alias("a"),
        on(0, 0).alias("w00"), on(0, 1).alias("w01"), on(1, 0).alias("w10"), on(1, 1).alias("w11"),
    )


def pair_statistics(labelled: DataFrame, sums: DataFrame | None, epsilons: Sequence[float] = EPSILONS,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Seven decay-weighted sums per (league, cutoff, [keys], epsilon, home_label, away_label).

    ``labelled``: league_id, cutoff, match_id, days_ago, home_label,
    away_label. ``sums``: match_id, [keys], and the seven per-match sums, or
    None when ``labelled`` already carries them. All rates are aggregated in
    one pass (one sum column per rate and statistic) and only then exploded,
    so the shuffle carries one row per team pair.
    """
    j = labelled if sums is None else labelled.join(sums.drop("home_goals", "away_goals"), "match_id")
    aggs = []
    for i, e in enumerate(epsilons):
        weight = F.exp(F.lit(float(e)) * F.col("days_ago"))
        for s in SUMS:
            aggs.append(F.sum(weight * F.col(s)).alias(f"{s}_{i}"))
    grouped = j.groupBy("league_id", "cutoff", *keys, "home_label", "away_label").agg(*aggs)
    per_rate = F.array(*[
        F.struct(F.lit(float(e)).alias("epsilon"), *[F.col(f"{s}_{i}").alias(s) for s in SUMS])
        for i, e in enumerate(epsilons)
    ])
    return grouped.select("league_id", "cutoff", *keys, "home_label", "away_label", F.inline_outer(per_rate)).select(
        "league_id", "cutoff", *keys, "epsilon", "home_label", "away_label", *SUMS
    )


# ----------------------------------------------------------------- fitting

FIT_SCHEMA = (
    "league_id long, model string, fit_date date, kind string, team string, value double, "
    "converged boolean, iterations int, log_likelihood double"
)


def fit_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fits every cutoff of one (league, model, year) batch, in date order.

    Each fit starts from the previous cutoff's solution, whose window differs
    by a few matches, so Newton needs only a couple of steps.
    """
    fits, previous = [], None
    for cutoff, g in pdf.sort_values("cutoff").groupby("cutoff", sort=False):
        fit = dixon_coles.fit_pairs(g["home_label"].to_numpy(), g["away_label"].to_numpy(),
                                    {s: g[s].to_numpy() for s in SUMS}, start=previous)
        if fit is None:
            continue
        previous = fit
        fits.append((g["league_id"].iloc[0], g["model"].iloc[0], cutoff, fit))
    return fit_table(fits)


def fit_table(fits: Sequence[tuple]) -> pd.DataFrame:
    """One row per parameter of each (league_id, model, fit_date, fit)."""
    out: dict[str, list] = {c: [] for c in FIT_COLUMNS}
    for league, model, date, fit in fits:
        rows = fit.rows()
        fixed = (league, model, date), (fit.converged, fit.iterations, fit.log_likelihood)
        for name, value in zip((*FIT_COLUMNS[:3], *FIT_COLUMNS[6:]), (*fixed[0], *fixed[1])):
            out[name] += [value] * len(rows)
        for name, values in zip(FIT_COLUMNS[3:6], zip(*rows)):
            out[name] += values
    return pd.DataFrame(out if fits else None, columns=FIT_COLUMNS)


FIT_COLUMNS = [c.split()[0] for c in FIT_SCHEMA.split(", ")]


def fit_dixon_coles(pair_stats: DataFrame) -> DataFrame:
    """Fits one Dixon-Coles model per (league, cutoff, model) of pair statistics.

    ``pair_stats`` must carry a ``model`` column. Fits are batched per
    (league, model, quarter of cutoff): a batch holds at most one quarter of
    matchdays times teams^2 pair rows, so its Arrow batch stays bounded
    however long the history is, the per-call overhead is shared by every
    matchday of the quarter, and each fit is seeded by the one before. The
    batches are spread over an explicit partition count, because the input is
    small in bytes but heavy in Python work, and adaptive coalescing would
    otherwise pack it into a few tasks.
    """
    spark = pair_stats.sparkSession
    cols = ["league_id", "cutoff", "model", "home_label", "away_label", *SUMS]
    batch_keys = ["league_id", "model", "_year", "_quarter"]
    batched = pair_stats.select(*cols).withColumns({"_year": F.year("cutoff"), "_quarter": F.quarter("cutoff")})
    parts = max(8, 4 * spark.sparkContext.defaultParallelism)
    batched = batched.repartition(parts, *batch_keys)
    return batched.groupBy(*batch_keys).applyInPandas(fit_batch, FIT_SCHEMA)


# ----------------------------------------------------------------- stored fits


def latest_documents(fit_archive: DataFrame) -> DataFrame:
    """The fit document with the largest fit_id per (league, model, fit_date), parsed."""
    best = fit_archive.groupBy("league_id", "model", "fit_date").agg(
        F.max(F.struct("fit_id", "doc")).alias("v")
    )
    return best.select(
        "league_id", "model", "fit_date", F.col("v.fit_id").alias("fit_id"),
        F.from_json(F.col("v.doc"), schemas.FIT_DOCUMENT).alias("d"),
    )


def flatten_scorelines(docs: DataFrame) -> DataFrame:
    """One row per stored scoreline forecast; repeats stay, nulls stay."""
    preds = docs.select("league_id", "model", "fit_date", F.posexplode_outer("d.predictions").alias("_i", "p"))
    preds = preds.where(F.col("_i").isNotNull())
    lines = preds.select("league_id", "model", "fit_date", F.col("p.match_id").try_cast("bigint").alias("match_id"),
                         F.posexplode_outer("p.scorelines").alias("_j", "s")).where(F.col("_j").isNotNull())
    return lines.select(
        "league_id", "model", "fit_date", "match_id",
        F.col("s.home_goals").try_cast("int").alias("home_goals"),
        F.col("s.away_goals").try_cast("int").alias("away_goals"),
        F.col("s.probability").try_cast("double").alias("probability"),
    )


def flatten_params(docs: DataFrame) -> DataFrame:
    """Stored parameters as long rows of (kind, team, value).

    A string key gives its kind with a null team; a pair key ["Offence" or
    "Defence", team] gives that kind and the team label as text. When a key
    repeats in one document the later entry wins, as in a mapping built from
    the list.
    """
    entries = docs.select("league_id", "model", "fit_date", F.posexplode_outer("d.parameters.params").alias("pos", "e"))
    entries = entries.where(F.col("pos").isNotNull())
    key = F.get(F.col("e"), 0)
    raw_value = F.get(F.col("e"), 1)
    pair = F.from_json(key, "array<string>")
    is_pair = F.ltrim(key).startswith("[")
    rows = entries.select(
        "league_id", "model", "fit_date", "pos",
        F.when(is_pair, F.get(pair, 0)).otherwise(key).alias("kind"),
        F.when(is_pair, F.get(pair, 1)).alias("team"),
        raw_value.try_cast("double").alias("value"),
    ).where(F.col("kind").isNotNull())
    return rows.groupBy("league_id", "model", "fit_date", "kind", "team").agg(
        F.max_by("value", "pos").alias("value")
    )


def _join_key(col: str = "team") -> Column:
    return F.coalesce(F.col(col), F.lit("\u0000none"))


def _blend(first: Column, second: Column, mix: Column) -> Column:
    return F.log((1 - mix) * F.exp(first) + mix * F.exp(second))


def ensemble(params: DataFrame, goals_model: str = ENSEMBLE_GOALS_MEMBER, xg_model: str = ENSEMBLE_XG_MEMBER,
             mixes: Sequence[float] = MIXES) -> DataFrame:
    """Blends two members' parameters into one model per mix: ln((1-m) e^v1 + m e^v2).

    Only keys present in both members are blended; a null member value gives
    null. Parameters are blended, not forecasts.
    """
    keys = ["league_id", "fit_date", "kind", "_team_key"]
    a = params.where(F.col("model") == goals_model).select(*keys[:3], _join_key().alias("_team_key"), "team",
                                                            F.col("value").alias("v1"))
    b = params.where(F.col("model") == xg_model).select(*keys[:3], _join_key().alias("_team_key"),
                                                         F.col("value").alias("v2"))
    both = a.join(b, keys)
    mix = F.array(*[F.struct(F.lit(ensemble_name(m)).alias("model"), F.lit(float(m)).alias("m")) for m in mixes])
    blended = both.select("league_id", "fit_date", "kind", "team", "v1", "v2", F.inline(mix))
    value = _blend(F.col("v1"), F.col("v2"), F.col("m"))
    return blended.select("league_id", "fit_date", "model", "kind", "team", value.alias("value"))


def rho_transplant(params: DataFrame, primary: str = ENSEMBLE_XG_MEMBER, rho_model: str = ENSEMBLE_GOALS_MEMBER,
                   model: str | None = None) -> DataFrame:
    """The primary model's parameters with rho taken from another model of the same date.

    Applies to (league, fit_date) keys where both models have parameter rows;
    the rho is null when the other model stores none.
    """
    keys = ["league_id", "fit_date"]
    prim = params.where(F.col("model") == primary)
    other = params.where(F.col("model") == rho_model)
    both_keys = prim.select(*keys).distinct().join(other.select(*keys).distinct(), keys)
    kept = prim.join(both_keys, keys, "left_semi").where(F.col("kind") != "rho").select(*keys, "kind", "team", "value")
    rho = other.where(F.col("kind") == "rho").groupBy(*keys).agg(F.max("value").alias("value"))
    rho_rows = both_keys.join(rho, keys, "left").select(*keys, F.lit("rho").alias("kind"),
                                                       F.lit(None).cast("string").alias("team"), "value")
    out = kept.unionByName(rho_rows)
    if model is not None:
        out = out.withColumn("model", F.lit(model))
    return out


def derived_fits(members: DataFrame, goals_model: str = ENSEMBLE_GOALS_MEMBER, xg_model: str = ENSEMBLE_XG_MEMBER) -> DataFrame:
    """All ensembles and the transplant of two members' fits, one row a fit as in :func:`fit_lookups`.

    The values are those of :func:`ensemble` and :func:`rho_transplant`, with
    each rho inside its limits.
    """
    keys = ["league_id", "fit_date"]
    goals, xg = (members.where(F.col("model") == model).select(*keys, F.struct(*STRENGTHS).alias(name))
                 for model, name in ((goals_model, "goals"), (xg_model, "xg")))
    mixes = [(ensemble_name(m), m) for m in MIXES] + [(TRANSPLANT_MODEL, None)]
    mix = F.array(*[F.struct(F.lit(name).alias("model"), F.lit(m).cast("double").alias("mix")) for name, m in mixes])
    both = goals.join(xg, keys).select(*keys, "goals", "xg", F.inline(mix))
    borrows = F.col("mix").isNull()

    def scalar(name: str) -> Column:
        borrowed = F.col(f"goals.{name}" if name == "rho" else f"xg.{name}")
        return F.when(borrows, borrowed).otherwise(_blend(F.col(f"goals.{name}"), F.col(f"xg.{name}"), F.col("mix"))).alias(name)

    def side(name: str) -> Column:
        first, second = F.col(f"goals.{name}"), F.col(f"xg.{name}")
        shared = F.map_filter(first, lambda team, _: F.map_contains_key(second, team))
        blended = F.transform_values(shared, lambda team, value: _blend(value, F.try_element_at(second, team), F.col("mix")))
        return F.when(borrows, second).otherwise(blended).alias(name)

    return bounded_rho(both.select("league_id", "model", "fit_date", *map(scalar, STRENGTHS[:3]), *map(side, STRENGTHS[3:])))


# ----------------------------------------------------------------- prediction

#: What :func:`fit_lookups` has of each fit.
STRENGTHS = ("base_rate", "home_advantage", "rho", "offence", "defence")


def fit_lookups(params: DataFrame, keys: Sequence[str] = ("league_id", "model", "fit_date")) -> DataFrame:
    """One row per fit: scalar parameters and team-to-value maps.

    Each group is one fit's parameters, bounded by twice the team count.
    """
    k = list(keys)

    def scalar(name: str) -> Column:
        return F.max_by(F.col("value"), F.when(F.col("kind") == name, F.lit(1)).otherwise(F.lit(0))).alias(name)

    def team_map(kind: str) -> Column:
        entries = F.collect_list(F.when((F.col("kind") == kind) & F.col("team").isNotNull(),
                                        F.struct(F.col("team"), F.col("value"))))
        return F.map_from_entries(entries).alias(kind.lower())

    has = [F.max(F.when(F.col("kind") == n, F.lit(True))).alias(f"has_{n}") for n in ("base_rate", "home_advantage", "rho")]
    agg = params.groupBy(*k).agg(scalar("base_rate"), scalar("home_advantage"), scalar("rho"),
                                 team_map("Offence"), team_map("Defence"), *has)
    for n in ("base_rate", "home_advantage", "rho"):
        agg = agg.withColumn(n, F.when(F.col(f"has_{n}"), F.col(n))).drop(f"has_{n}")
    return agg


def _label(team_id: Column) -> Column:
    t = team_id.cast("string")
    known = F.map_contains_key(F.col("offence"), t) | F.map_contains_key(F.col("defence"), t)
    return F.when(known, t).otherwise(F.lit(OTHER_TEAM))


def match_rates(fits: DataFrame, test: DataFrame, keys: Sequence[str] = ("league_id", "model", "fit_date"), carry: Sequence[str] = ()) -> DataFrame:
    """Both sides' scoring rates and rho for every test match of every fit: keys, match_id, carry, lam, mu, rho."""
    j = fits.join(test, ["league_id", "fit_date"])
    lam, mu = _rates(F.col("home_team_id"), F.col("away_team_id"))
    return j.select(*keys, "match_id", *carry, lam.alias("lam"), mu.alias("mu"), "rho")


def _rates(home_team: Column, away_team: Column) -> tuple[Column, Column]:
    """Both sides' scoring rates, from the columns of :func:`fit_lookups`."""
    hl, al = _label(home_team), _label(away_team)
    offence, defence = (lambda team, name=name: F.try_element_at(F.col(name), team) for name in ("offence", "defence"))
    lam = F.exp(F.col("base_rate") + F.col("home_advantage") + offence(hl) + defence(al))
    mu = F.exp(F.col("base_rate") + offence(al) + defence(hl))
    return lam, mu


def low_score_factor(h: Column, a: Column) -> Column:
    """Tau: how much likelier a low score is than with independent sides. Null without rho."""
    lam, mu, rho = F.col("lam"), F.col("mu"), F.col("rho")
    return (
        F.when((h == 0) & (a == 0), 1 - lam * mu * rho)
        .when((h == 0) & (a == 1), 1 + lam * rho)
        .when((h == 1) & (a == 0), 1 + mu * rho)
        .when((h == 1) & (a == 1), 1 - rho)
        .otherwise(F.when(rho.isNotNull(), F.lit(1.0)))
    )


def scoreline_probability(h: Column, a: Column) -> Column:
    """P(h - a) from the columns lam, mu and rho, without the rest of the grid."""
    log_factorial = lambda k: F.aggregate(F.sequence(F.lit(1), F.greatest(k, F.lit(1))), F.lit(0.0), lambda s, i: s + F.log(i))
    mass = lambda k, rate: k * F.log(rate) - rate - log_factorial(k)
    return low_score_factor(h, a) * F.exp(mass(h, F.col("lam")) + mass(a, F.col("mu")))


def outcome_chances(rates: DataFrame) -> DataFrame:
    """Adds home_win, draw and away_win to rows of lam, mu and rho, which go; no grid is unfolded for them."""
    masses = rates.withColumns({"ph": poisson_pmf_array(F.col("lam")), "pa": poisson_pmf_array(F.col("mu"))})

    def low(h: int, a: int) -> Column:
        """What the low-score factor adds to one scoreline."""
        return (low_score_factor(F.lit(h), F.lit(a)) - 1) * F.get("ph", F.lit(h)) * F.get("pa", F.lit(a))

    home, draw, away = independent_outcomes(F.col("ph"), F.col("pa"))
    return masses.withColumns({"home_win": home + low(1, 0), "draw": draw + low(0, 0) + low(1, 1), "away_win": away + low(0, 1)}).drop("lam", "mu", "rho", "ph", "pa")


def dixon_coles_grid(fits: DataFrame, test: DataFrame, up_to: int = UP_TO,
                     keys: Sequence[str] = ("league_id", "model", "fit_date")) -> DataFrame:
    """The tau-adjusted Poisson grid for every test match of every fit.

    ``fits`` is :func:`fit_lookups`; ``test`` has league_id, fit_date,
    match_id, home_team_id, away_team_id. Any missing parameter gives null
    probabilities.
    """
    rates = match_rates(fits, test, keys)
    log_fact = F.array(*[F.lit(v) for v in LOG_FACTORIALS[:up_to]])

    def pmf(rate: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(up_to - 1)),
                           lambda k: F.exp(k * F.log(rate) - rate - F.get(log_fact, k)))

    arrays = rates.select(*keys, "match_id", "lam", "mu", "rho", pmf(F.col("lam")).alias("ph"), pmf(F.col("mu")).alias("pa"))
    home = arrays.select(*keys, "match_id", "lam", "mu", "rho", "pa",
                         F.posexplode_outer("ph").alias("home_goals", "hp")).where(F.col("home_goals").isNotNull())
    cells = home.select(*keys, "match_id", "lam", "mu", "rho", "home_goals", "hp",
                        F.posexplode_outer("pa").alias("away_goals", "ap")).where(F.col("away_goals").isNotNull())
    h, a = F.col("home_goals"), F.col("away_goals")
    return cells.select(
        *keys, "match_id", h.cast("int").alias("home_goals"), a.cast("int").alias("away_goals"),
        (low_score_factor(h, a) * F.col("hp") * F.col("ap")).alias("probability"),
    )


def rates_of_day(matches: Column) -> Column:
    """match_id, lam and mu of each of ``matches``, an array of match_id, home_team_id and away_team_id beside a fit of :func:`fit_lookups`."""
    def rated(m: Column) -> Column:
        lam, mu = _rates(m["home_team_id"], m["away_team_id"])
        return F.struct(m["match_id"].alias("match_id"), lam.alias("lam"), mu.alias("mu"))

    return F.transform(matches, rated)


def bounded_rho(fits: DataFrame) -> DataFrame:
    """Fits with each rho inside the range in which all scorelines of all pairings have positive probability.

    Fits keep to it already; a blended or borrowed rho meets rates it was not fitted with.
    """
    b, h, rho = F.col("base_rate"), F.col("home_advantage"), F.col("rho")
    best = F.array_max(F.map_values("offence")) + F.array_max(F.map_values("defence"))
    own = F.array_max(F.map_values(F.map_zip_with("offence", "defence", lambda _, o, d: F.coalesce(o + d, o, d))))
    low = -dixon_coles.RHO_MARGIN * F.exp(-(b + F.greatest(h, F.lit(0.0)) + best))
    high = F.least(F.lit(dixon_coles.RHO_MARGIN), dixon_coles.RHO_MARGIN * F.exp(-(2 * b + h + 2 * own)))
    return fits.withColumn("rho", F.when(rho.isNotNull() & low.isNotNull(), F.greatest(low, F.least(rho, high))).otherwise(rho))


# ----------------------------------------------------------------- fit documents


def _json_text(col: Column) -> Column:
    """A string column as a JSON string literal (quoted and escaped)."""
    return F.regexp_replace(F.to_json(F.array(col)), r"^\[|\]$", "")


def _json_number(col: Column) -> Column:
    """A double as JSON: its text, or null for null and NaN."""
    return F.when(col.isNull() | F.isnan(col), F.lit("null")).otherwise(col.cast("string"))


def parameter_list() -> Column:
    """The parameters of a fit of :func:`fit_lookups` as a JSON list of [key, value].

    Keys are written as a string or as ["Offence"|"Defence", team] with numeric
    teams as numbers; NaN becomes null.
    """
    def entry(kind: str, e: Column) -> Column:
        team = F.when(e["key"].rlike("^[0-9]+$"), e["key"]).otherwise(_json_text(e["key"]))
        return F.concat(F.lit(f'[["{kind}",'), team, F.lit("],"), _json_number(e["value"]), F.lit("]"))

    scalars = F.array(*[F.concat(F.lit(f'["{c}",'), _json_number(F.col(c)), F.lit("]")) for c in STRENGTHS[:3]])
    of_teams = lambda kind: F.transform(F.array_sort(F.map_entries(kind.lower())), lambda e: entry(kind, e))
    return F.concat(F.lit("["), F.array_join(F.concat(scalars, of_teams("Defence"), of_teams("Offence")), ","), F.lit("]"))


def document_head(params: Column) -> Column:
    """A fit's JSON document up to its forecasts: settings from model, time_window, epsilon and min_probability, and ``params``, a JSON list."""
    return F.concat(
        F.lit('{"model":'), _json_text(F.col("model")),
        F.lit(',"parameters":{"time_window":'), F.coalesce(F.col("time_window").cast("string"), F.lit("null")),
        F.lit(',"epsilon":'), _json_number(F.col("epsilon")),
        F.lit(',"min_probability":'), _json_number(F.col("min_probability")),
        F.lit(',"params":'), params, F.lit('},"predictions":'),
    )


#: Scorelines whose text a task holds at once.
CELLS_AT_ONCE = 1 << 18
_CELLS = [f'{{"home_goals":{h},"away_goals":{a}' for h in range(UP_TO) for a in range(UP_TO)]
_WITHOUT_PROBABILITY = "[" + "},".join(_CELLS)


def grid_texts(lam: np.ndarray, mu: np.ndarray, rho: np.ndarray) -> pa.Array:
    """The scorelines of :func:`dixon_coles_grid` for each match as a JSON list, without its last brackets.

    Where a rate or rho is missing, so are the probabilities.
    """
    goals, log_factorials = np.arange(UP_TO), np.array(LOG_FACTORIALS[:UP_TO])
    with np.errstate(all="ignore"):
        home, away = (np.exp(goals * np.log(rate)[:, None] - rate[:, None] - log_factorials) for rate in (lam, mu))
        grid = home[:, :, None] * away[:, None, :]
        grid[:, 0, 0] *= 1 - lam * mu * rho
        grid[:, 0, 1] *= 1 + lam * rho
        grid[:, 1, 0] *= 1 + mu * rho
        grid[:, 1, 1] *= 1 - rho
    starts = pa.array([("[" if i == 0 else "},") + cell + ',"probability":' for i, cell in enumerate(_CELLS)])
    each = pa.array(np.tile(np.arange(len(_CELLS)), len(lam)))
    cells = pc.binary_join_element_wise(starts.take(each), pa.array(grid.ravel()).cast(pa.string()), "")
    # The cells of a match lie one after the other, so its text is theirs from the first to the last.
    _, ends, text = cells.buffers()
    ends = np.frombuffer(ends, np.int32)[: len(cells) + 1 : len(_CELLS)].copy()
    texts = pa.StringArray.from_buffers(len(lam), pa.py_buffer(ends), text)
    return pc.if_else(pa.array(np.isfinite(grid).all(axis=(1, 2))), texts, _WITHOUT_PROBABILITY)


def with_grids(fits: DataFrame) -> DataFrame:
    """Documents of fits: ``head`` followed by the scorelines of each match, in a column ``doc``.

    ``fits``: league_id, model, fit_date, head, rho, and matches from
    :func:`rates_of_day`. A grid takes thousands of times the room of its rates, so it
    exists only as text, and of few fits at once.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = batch.column("matches")
            cells = pc.cumulative_sum(pc.list_value_length(matches)).to_numpy() * len(_CELLS)
            cuts = np.flatnonzero(np.diff(cells // CELLS_AT_ONCE)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                if start < end:
                    yield documents(batch.slice(start, end - start))

    def documents(fits: pa.RecordBatch) -> pa.RecordBatch:
        matches = fits.column("matches")
        counts, each = pc.list_value_length(matches).to_numpy(), matches.flatten()
        number = lambda values: values.cast(pa.float64()).to_numpy(zero_copy_only=False)
        rho = np.repeat(number(fits.column("rho")), counts)
        texts = grid_texts(number(pc.struct_field(each, "lam")), number(pc.struct_field(each, "mu")), rho)
        ids = pc.struct_field(each, "match_id").cast(pa.string())
        entries = pc.binary_join_element_wise('{"match_id":', ids, ',"scorelines":', texts, "}]}", "")
        lists = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, counts.cumsum()), pa.int32()), entries), ",")
        doc = pc.binary_join_element_wise(fits.column("head"), "[", lists, "]}", "")
        return pa.RecordBatch.from_arrays([*(fits.column(c) for c in ("league_id", "model", "fit_date")), doc], ["league_id", "model", "fit_date", "doc"])

    return fits.mapInArrow(write, "league_id long, model string, fit_date date, doc string")
