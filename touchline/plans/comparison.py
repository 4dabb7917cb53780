"""Which models forecast better: paired comparisons, and the search for the best window and decay rate."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.functions.football import log_loss
from touchline.operators import models as M
from touchline.operators import pooling, sliding
from touchline.plans import backtest
from touchline.plans.ingest import STAGED_MATCH_CTE, staged_matches, with_staging
from touchline.session import new_work_dir

# ----------------------------------------------------------------- pairs of models

LOSSES = ("p_scoreline", "p_outcome")
PAIR_SUMS = "model_a string, model_b string, n long, " + ", ".join(f"{k}{i} double" for i in range(len(LOSSES)) for k in ("sum", "square"))


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of differences and their squares for each pair of models, one row a pair and batch."""
    for batch in batches:
        # One row a match and one column a model, NaN where it made no forecast.
        rows = np.repeat(np.arange(len(batch)), batch["losses"].map(len))
        entries = pd.DataFrame([list(e.values()) if isinstance(e, dict) else list(e) for losses in batch["losses"] for e in losses],
                               columns=["model", *LOSSES])
        codes, models = pd.factorize(entries["model"], sort=True)
        tables = np.full((len(LOSSES), len(batch), len(models)), np.nan)
        for table, name in zip(tables, LOSSES):
            table[rows, codes] = entries[name]
        for i, model in enumerate(models[:-1]):
            gaps = tables[:, :, i, None] - tables[:, :, i + 1 :]
            out = {"model_a": model, "model_b": models[i + 1 :], "n": (~np.isnan(gaps[0])).sum(axis=0)}
            for k, gap in enumerate(gaps):
                out |= {f"sum{k}": np.nansum(gap, axis=0), f"square{k}": np.nansum(gap**2, axis=0)}
            yield pd.DataFrame(out)


def compare_models(losses: DataFrame, on: Sequence[str] = ("league_id", "fit_date", "match_id")) -> DataFrame:
    """Mean difference of two models' losses on their common forecasts, and its standard error, for every pair of models.

    ``losses`` has one row per forecast: ``on``, model, and the two losses. Each
    match's forecasts stand in one row, at most one a model; tasks add up
    differences over many matches, so the rows that are exchanged number the
    pairs and not the matches.
    """
    entry = F.struct("model", *LOSSES)
    per_match = losses.groupBy(*on).agg(F.collect_list(entry).alias("losses")).where(F.size("losses") > 1).select("losses")
    sums = per_match.mapInPandas(_pair_sums, PAIR_SUMS).where("n > 0").groupBy("model_a", "model_b")
    total = sums.agg(*[F.sum(c).alias(c) for c in ("n", "sum0", "square0", "sum1", "square1")])

    def error(k: int) -> Column:
        spread = F.greatest(F.col(f"square{k}") - F.col(f"sum{k}") ** 2 / F.col("n"), F.lit(0.0))
        return F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n") - 1) / F.col("n")))

    return total.select("model_a", "model_b", F.col("n").alias("matches"), (F.col("sum0") / F.col("n")).alias("scoreline_difference"),
                        error(0).alias("scoreline_error"), (F.col("sum1") / F.col("n")).alias("outcome_difference"), error(1).alias("outcome_error"))


def model_pair_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of models with stored forecasts, which is better on the matches both forecast, and how sure that is."""
    scored = backtest.scored_forecasts(backtest.flatten_backtest_scorelines(spark, tables_dir), staged_matches(spark, tables_dir))
    return compare_models(scored.withColumns({p: log_loss(p, backtest.LOSS_FLOOR) for p in LOSSES}))


MODEL_PAIR_COMPARISON_SQL = with_staging(
    """, loss as (
  select league_id, fit_date, match_id, model, -ln(greatest(p_scoreline, 1e-15)) as s, -ln(greatest(p_outcome, 1e-15)) as o from scored
)
select a.model as model_a, b.model as model_b, count(*) as matches,
       avg(a.s - b.s) as scoreline_difference, stddev_samp(a.s - b.s) / sqrt(count(*)) as scoreline_error,
       avg(a.o - b.o) as outcome_difference, stddev_samp(a.o - b.o) / sqrt(count(*)) as outcome_error
from loss a join loss b using (league_id, fit_date, match_id) where a.model < b.model
group by a.model, b.model""",
    STAGED_MATCH_CTE, backtest.LATEST_DOC_CTE, backtest.SCORED_CTE,
)

# ----------------------------------------------------------------- models in one forecast


def pooled_forecasts(spark: SparkSession, tables_dir: str, weights_path: str | None = None) -> DataFrame:
    """All stored models' forecasts combined, in the mix that would have forecast each league best before that date.

    The weights are written to ``weights_path``, by default a new folder below the
    checkpoint folder: league_id, fit_date, model, weight, members.
    """
    lines = backtest.flatten_backtest_scorelines(spark, tables_dir).where("home_goals is not null and away_goals is not null and probability is not null")
    path = weights_path or new_work_dir(spark, "pool-weights")
    pooling.pool_weights(lines, staged_matches(spark, tables_dir), backtest.LOSS_FLOOR).write.parquet(path)
    return pooling.pool_forecasts(lines, spark.read.parquet(path))


# ----------------------------------------------------------------- windows and decay rates

TIME_WINDOWS = (360, 730)


def tune_strength_models(spark: SparkSession, tables_dir: str, time_windows: Sequence[int] = TIME_WINDOWS,
                         epsilons: Sequence[float] = M.EPSILONS, start: str = backtest.BACKTEST_START) -> DataFrame:
    """Mean loss of every kind of fit, training window and decay rate in each league, over the matches that all settings forecast.

    Each setting is fitted before every matchday from ``start`` on and judged by
    the probability it gave to the day's actual scorelines. A window's sums are
    built once for all of its rates.
    """
    matches = staged_matches(spark, tables_dir)
    settings = [(fit, int(w), float(e)) for fit in backtest.FITS for w in time_windows for e in epsilons]
    each = F.array(*[F.struct(F.lit(fit).alias("fit"), F.lit(w).alias("time_window"), F.lit(f"{i}").alias("model"), F.lit(e).alias("epsilon"))
                     for i, (fit, w, e) in enumerate(settings)])
    days = backtest.windows.matchdays(matches, start).select("league_id", F.col("matchday").alias("cutoff"))
    fits = sliding.carried_strengths(backtest.match_training(spark, tables_dir), days.select("league_id", "cutoff", F.inline(each)), time_windows)
    played = matches.where("is_result and home_goals is not null and away_goals is not null").select(
        "league_id", F.to_date("kickoff").alias("fit_date"), F.col("id").alias("match_id"), "home_team_id", "away_team_id", "home_goals", "away_goals")
    rates = M.match_rates(fits, played, carry=("home_goals", "away_goals"))
    p = M.scoreline_probability(F.col("home_goals"), F.col("away_goals"))
    scored = rates.select("league_id", "match_id", F.col("model").cast("int").alias("setting"), p.alias("p")).where("p is not null")
    # A match's forecasts in one row: at most one a setting.
    common = scored.groupBy("league_id", "match_id").agg(F.collect_list(F.struct("setting", log_loss("p", backtest.LOSS_FLOOR).alias("loss"))).alias("all"))
    common = common.where(F.size("all") == len(settings)).select("league_id", F.inline("all"))
    means = common.groupBy("league_id", "setting").agg(F.count("*").alias("matches"), F.avg("loss").alias("mean_loss"))
    best = F.min("mean_loss").over(Window.partitionBy("league_id"))
    described = F.get(each, F.col("setting"))
    return means.select("league_id", described["fit"].alias("fit"), described["time_window"].alias("time_window"), described["epsilon"].alias("epsilon"),
                        "matches", "mean_loss", (F.col("mean_loss") == best).alias("best"))
