"""Walk-forward backtest: matchdays, training windows, fits, forecasts and scores.

A matchday is a cutoff. Everything a forecast for that day may learn from
lies strictly before it; the matches on that day are its test set.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.football import log_loss, scoreline_to_outcome
from touchline.operators import distributions as dist
from touchline.operators import models as M
from touchline.operators import season, sliding, staging, windows
from touchline.plans.ingest import (
    STAGED_MATCH_CTE, TEAM_FROM_ELEMENTS_CTE, stage_teams, staged_matches, with_staging,
)
from touchline.plans.reports import MATCH_XG_CTE, match_xg_table, resimulations_above
from touchline.session import cut_lineage
from touchline.sources.tables import read_table

BACKTEST_START = "2015-07-01"
# Probability floor of the log losses; rows below it are counted as floored.
LOSS_FLOOR = 1e-15


# ----------------------------------------------------------------- calendars


def league_matchdays(spark: SparkSession, tables_dir: str, start: str | None = BACKTEST_START,
                     end: str | None = "2025-01-01") -> DataFrame:
    """Distinct dates of played matches per league with start <= kickoff < end."""
    return windows.matchdays(staged_matches(spark, tables_dir), start, end)


def all_matchdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.matchdays(staged_matches(spark, tables_dir))


def training_window(spark: SparkSession, tables_dir: str, days: int = M.WINDOW_DAYS) -> DataFrame:
    """For every league matchday, the played matches of the ``days`` before it."""
    m = staged_matches(spark, tables_dir)
    cutoffs = windows.matchdays(m).withColumnRenamed("matchday", "cutoff")
    return windows.trailing_window(cutoffs, windows.played_days(m), days)


def test_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The played matches of every league matchday."""
    m = staged_matches(spark, tables_dir)
    return windows.test_window(windows.matchdays(m), m)


def model_grid(spark: SparkSession, tables_dir: str, start: str = BACKTEST_START) -> DataFrame:
    """The 27 model configurations for every league matchday on or after ``start``."""
    days = windows.matchdays(staged_matches(spark, tables_dir), start, None)
    grid = days.select("league_id", "matchday", F.inline(M.registry_column()))
    return grid.select("league_id", "matchday", "model", "time_window", "epsilon")


# ----------------------------------------------------------------- training data


def training_matches(spark: SparkSession, tables_dir: str, start: str | None = "2022-07-01",
                     end: str | None = "2024-07-01") -> DataFrame:
    """Played matches in [start, end) with team titles, shot xG sums and days before ``end``."""
    m = staging.played(staged_matches(spark, tables_dir))
    if start is not None:
        m = m.where(F.col("kickoff") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        m = m.where(F.col("kickoff") < F.lit(end).cast("timestamp_ntz"))
    from touchline.plans.ingest import staged_shots

    xg = match_xg_table(m, staged_shots(spark, tables_dir))
    teams = stage_teams(spark, tables_dir)
    home = teams.select(F.col("id").alias("home_team_id"), F.col("title").alias("home_team"))
    away = teams.select(F.col("id").alias("away_team_id"), F.col("title").alias("away_team"))
    j = m.join(home, "home_team_id").join(away, "away_team_id").join(
        xg.select("match_id", F.col("home_xg").alias("naive_home_xg"), F.col("away_xg").alias("naive_away_xg")),
        m["id"] == F.col("match_id"), "left",
    )
    days_ago = F.datediff(F.lit(end).cast("date"), F.to_date("kickoff")) if end is not None else F.lit(None)
    return j.select(
        "id", "league_id", "kickoff", "home_team", "away_team", "home_goals", "away_goals",
        F.coalesce("naive_home_xg", F.lit(0.0)).alias("naive_home_xg"),
        F.coalesce("naive_away_xg", F.lit(0.0)).alias("naive_away_xg"),
        days_ago.cast("int").alias("days_ago"),
    )


def attach_scorelines(spark: SparkSession, tables_dir: str, start: str | None = "2022-07-01",
                      end: str | None = "2024-07-01", min_probability: float = 0.01) -> DataFrame:
    """Training matches with their actual goals replaced by resimulated scorelines."""
    t = training_matches(spark, tables_dir, start, end).drop("home_goals", "away_goals")
    r = resimulations_above(spark, tables_dir, min_probability).select(
        F.col("match_id").alias("id"), "home_goals", "away_goals", "probability"
    )
    return t.join(r, "id").select("id", "home_team", "away_team", "home_goals", "away_goals", "probability", "days_ago")


def decay_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-decay weight of every training window row for each of the 8 rates."""
    return M.decay_weights(training_window(spark, tables_dir)).select(
        "league_id", "cutoff", "match_id", "epsilon", "weight"
    )


def lump_rare_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training window rows with team labels, rare teams lumped as 'Other team'."""
    m = staged_matches(spark, tables_dir)
    played = M.with_known_periods(windows.played_days(m, "home_team_id", "away_team_id"), M.WINDOW_DAYS)
    cutoffs = windows.matchdays(m).withColumnRenamed("matchday", "cutoff")
    carried = windows.trailing_window(cutoffs, played, M.WINDOW_DAYS)
    return carried.select("league_id", "cutoff", "match_id", *[M.label_at("cutoff", side).alias(f"{side}_label") for side in ("home", "away")])


def pair_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven decay-weighted sums per team pair, league, cutoff and rate, on actual goals."""
    cutoffs = all_matchdays(spark, tables_dir).withColumnRenamed("matchday", "cutoff")
    sums = sliding.carried_statistics(match_training(spark, tables_dir, ["fit_dc_goals"]), _registry_fits(cutoffs, ["fit_dc_goals"]))
    return sums.select("league_id", "cutoff", "epsilon", "home_label", "away_label", *M.SUMS)


# ----------------------------------------------------------------- fits


def _resimulated_sums(spark: SparkSession, tables_dir: str, min_probability: float = 0.01) -> DataFrame:
    from touchline.plans.resimulation import resimulate_matches

    r = resimulate_matches(spark, tables_dir).where(F.col("probability") >= min_probability)
    return M.scoreline_sums(r)


def _totals_sums(spark: SparkSession, tables_dir: str, min_probability: float = 0.01) -> DataFrame:
    from touchline.plans.ingest import staged_shots

    m = staging.played(staged_matches(spark, tables_dir))
    xg = match_xg_table(m, staged_shots(spark, tables_dir))
    grid = dist.poisson_grid(xg, "match_id", "home_xg", "away_xg", min_probability)
    return M.scoreline_sums(grid)


FITS = {"fit_dc_goals": "goals", "fit_dc_xg": "xg", "fit_dc_xg_totals": "xg_totals"}


def match_training(spark: SparkSession, tables_dir: str, fits: Sequence[str] = tuple(FITS)) -> DataFrame:
    """Every played match once for each kind of fit, with the seven sums that the fit learns from it.

    Actual goals count as one scoreline; the xG fits learn from every scoreline
    of at least 0.01, weighted by its probability. A match without any has null
    sums.
    """
    played = windows.played_days(staged_matches(spark, tables_dir), "home_team_id", "away_team_id", "home_goals", "away_goals")
    has_score = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    sums = {"fit_dc_xg": _resimulated_sums, "fit_dc_xg_totals": _totals_sums}
    parts = []
    for fit in fits:
        if fit in sums:
            rows = played.join(sums[fit](spark, tables_dir), "match_id", "left")
        else:
            rows = M.with_goal_sums(played).withColumns({c: F.when(has_score, F.col(c)) for c in M.SUMS})
        parts.append(rows.select("league_id", F.lit(fit).alias("fit"), "day", "home_team_id", "away_team_id", *M.SUMS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _registry_fits(cutoffs: DataFrame, fits: Sequence[str] = tuple(FITS)) -> DataFrame:
    """The registry's models of these kinds for every (league_id, cutoff)."""
    kinds = {kind: fit for fit, kind in FITS.items() if fit in fits}
    models = F.array(*[
        F.struct(F.lit(kinds[m["kind"]]).alias("fit"), F.lit(m["time_window"]).alias("time_window"), F.lit(m["model"]).alias("model"),
                 F.lit(float(m["epsilon"])).alias("epsilon"))
        for m in M.registry() if m["kind"] in kinds
    ])
    return cutoffs.select("league_id", "cutoff", F.inline(models))


def _all_fits(spark: SparkSession, tables_dir: str, *fits: str, carried: Callable[..., DataFrame] = sliding.carried_fits) -> DataFrame:
    cutoffs = all_matchdays(spark, tables_dir).withColumnRenamed("matchday", "cutoff")
    return carried(match_training(spark, tables_dir, fits), _registry_fits(cutoffs, fits))


def fit_dc_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dixon-Coles fits on actual goals for every league matchday and the 8 rates."""
    return _all_fits(spark, tables_dir, "fit_dc_goals")


def fit_dc_xg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dixon-Coles fits on resimulated scorelines (>= 0.01), weighted by probability."""
    return _all_fits(spark, tables_dir, "fit_dc_xg")


def fit_dc_xg_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dixon-Coles fits on independent Poisson grids from summed shot xG (> 0.01)."""
    return _all_fits(spark, tables_dir, "fit_dc_xg_totals")


# ----------------------------------------------------------------- stored fits


def latest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.latest_documents(read_table(spark, tables_dir, "fit_archive"))


def flatten_backtest_scorelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fit documents unnested into one scoreline forecast per row."""
    return M.flatten_scorelines(latest_documents(spark, tables_dir))


def flatten_fit_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fit parameters as long rows of kind, team and value."""
    return M.flatten_params(latest_documents(spark, tables_dir))


def backtest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scoreline forecasts rolled up to home win, draw and away win."""
    lines = flatten_backtest_scorelines(spark, tables_dir)
    return dist.outcome_probabilities(lines, ["league_id", "model", "fit_date", "match_id"])


def backtest_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fit of each model for each league matchday, exact date only."""
    fa = read_table(spark, tables_dir, "fit_archive")
    best = fa.groupBy("league_id", "model", "fit_date").agg(F.max("fit_id").alias("fit_id"))
    days = all_matchdays(spark, tables_dir)
    return best.join(days, (best["league_id"] == days["league_id"]) & (best["fit_date"] == days["matchday"])).select(
        best["league_id"], "model", "matchday", "fit_id"
    )


def ensemble_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight ensemble models blended from the two stored member fits."""
    return M.ensemble(flatten_fit_params(spark, tables_dir))


def rho_transplant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored xG model's parameters with rho from the goals model of the same date."""
    return M.rho_transplant(flatten_fit_params(spark, tables_dir))


def predict_scorelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dixon-Coles grids for each matchday's matches from stored parameters."""
    params = flatten_fit_params(spark, tables_dir).where(F.col("model") != M.BENCHMARK_MODEL)
    fits = M.fit_lookups(params)
    test = test_window(spark, tables_dir).withColumnRenamed("matchday", "fit_date")
    return M.dixon_coles_grid(fits, test)


def team_strength_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offence and defence of each team over the dates of a model's fits, with the team's latest title."""
    params = flatten_fit_params(spark, tables_dir).where("kind in ('Offence', 'Defence') and team is not null")
    of = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("value"))).alias(kind.lower())
    strengths = params.groupBy("league_id", "model", "fit_date", "team").agg(of("Offence"), of("Defence"))
    titles = stage_teams(spark, tables_dir).select(F.col("id").cast("string").alias("team"), "title")
    return strengths.join(titles, "team", "left").select("league_id", "model", "fit_date", "team", "title", "offence", "defence")


def season_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From every stored fit, the rest of that season played out: expected points and title chances of each team."""
    return season.project_seasons(flatten_fit_params(spark, tables_dir), staged_matches(spark, tables_dir))


def frequency_model_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark forecasts: scoreline shares of the league's previous 730 days."""
    m = staged_matches(spark, tables_dir)
    window = training_window(spark, tables_dir)
    goals = m.select(F.col("id").alias("match_id"), "home_goals", "away_goals")
    test = test_window(spark, tables_dir).withColumnRenamed("matchday", "cutoff").select("league_id", "cutoff", "match_id")
    return M.frequency_forecast(window, goals, test)


# ----------------------------------------------------------------- scoring


def scored_forecasts(forecasts: DataFrame, matches: DataFrame,
                     keys=("league_id", "model", "fit_date", "match_id")) -> DataFrame:
    """Per forecast of a played match: probability of its scoreline and of its outcome.

    Both come from one pass over the forecast rows joined to actual results;
    a missing scoreline or outcome counts as probability 0.
    """
    actual = staging.played(matches).select(
        F.col("id").alias("match_id"), F.col("home_goals").alias("_ah"), F.col("away_goals").alias("_aa"),
        scoreline_to_outcome("home_goals", "away_goals").alias("_ao"),
    )
    j = forecasts.join(actual, "match_id")
    hit = (F.col("home_goals") == F.col("_ah")) & (F.col("away_goals") == F.col("_aa"))
    same_outcome = scoreline_to_outcome("home_goals", "away_goals") == F.col("_ao")
    return j.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(hit, F.col("probability"))), F.lit(0.0)).alias("p_scoreline"),
        F.coalesce(F.sum(F.when(same_outcome, F.col("probability"))), F.lit(0.0)).alias("p_outcome"),
    )


def _loss_rows(scored: DataFrame, p: str) -> DataFrame:
    return scored.select(
        "league_id", "model", "fit_date", "match_id",
        log_loss(p, LOSS_FLOOR).alias("loss"), (F.col(p) < LOSS_FLOOR).alias("floored"),
    )


def _scored_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_forecasts(flatten_backtest_scorelines(spark, tables_dir), staged_matches(spark, tables_dir))


def nll_scoreline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """-ln P(actual scoreline) of every stored forecast of a played match."""
    return _loss_rows(_scored_archive(spark, tables_dir), "p_scoreline")


def nll_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """-ln P(actual outcome) of every stored forecast of a played match."""
    return _loss_rows(_scored_archive(spark, tables_dir), "p_outcome")


def leaderboard(scored: DataFrame) -> DataFrame:
    """Mean scoreline and outcome loss per model, with the count of floored scorelines."""
    s = scored.select(
        "model", log_loss("p_scoreline", LOSS_FLOOR).alias("ls"), log_loss("p_outcome", LOSS_FLOOR).alias("lo"),
        (F.col("p_scoreline") < LOSS_FLOOR).alias("fl"),
    )
    return s.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ls").alias("mean_scoreline_loss"),
        F.avg("lo").alias("mean_outcome_loss"), F.count_if("fl").alias("floored"),
    )


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log losses per model over all stored, scored forecasts."""
    return leaderboard(_scored_archive(spark, tables_dir))


# ----------------------------------------------------------------- result SQL
# DuckDB statements over the landing tables stating what the backtest queries return.

_EPSILON_ROWS = ", ".join(f"({e!r})" for e in M.EPSILONS)
_MIX_ROWS = ", ".join(f"({m!r}, '{M.ensemble_name(m)}')" for m in M.MIXES)
_REGISTRY_ROWS = ", ".join(
    "('{model}', {tw}, {eps})".format(model=m["model"], tw=m["time_window"],
                                      eps="null" if m["epsilon"] is None else repr(m["epsilon"]))
    for m in M.registry()
)

MATCHDAYS_CTE = """matchday as (
  select distinct league_id, cast(kickoff as date) as matchday from staged_match
  where is_result and kickoff is not null
),
played_day as (
  select league_id, id as match_id, cast(kickoff as date) as day, home_team_id, away_team_id, home_goals, away_goals
  from staged_match where is_result and kickoff is not null
),
training_window as (
  select c.league_id, c.matchday as cutoff, p.match_id, cast(c.matchday - p.day as integer) as days_ago,
         p.home_team_id, p.away_team_id, p.home_goals, p.away_goals
  from matchday c join played_day p
    on p.league_id = c.league_id and p.day >= c.matchday - 730 and p.day < c.matchday
)"""

LEAGUE_MATCHDAYS_SQL = with_staging(
    """select distinct league_id, cast(kickoff as date) as matchday from staged_match
where is_result and kickoff >= timestamp '2015-07-01' and kickoff < timestamp '2025-01-01'""",
    STAGED_MATCH_CTE,
)

TRAINING_WINDOW_SQL = with_staging(
    "select league_id, cutoff, match_id, days_ago from training_window", STAGED_MATCH_CTE, MATCHDAYS_CTE
)

TEST_WINDOW_SQL = with_staging(
    """select p.league_id, p.day as matchday, p.match_id, p.home_team_id, p.away_team_id
from played_day p join matchday c on c.league_id = p.league_id and c.matchday = p.day""",
    STAGED_MATCH_CTE, MATCHDAYS_CTE,
)

MODEL_GRID_SQL = with_staging(
    f"""select d.league_id, d.matchday, r.model, cast(r.time_window as integer) as time_window,
       cast(r.epsilon as double) as epsilon
from matchday d, (values {_REGISTRY_ROWS}) r(model, time_window, epsilon)
where d.matchday >= date '2015-07-01'""",
    STAGED_MATCH_CTE, MATCHDAYS_CTE,
)

TRAINING_MATCHES_SQL = with_staging(
    """select m.id, m.league_id, m.kickoff, h.title as home_team, a.title as away_team, m.home_goals, m.away_goals,
       coalesce(x.home_xg, 0.0) as naive_home_xg, coalesce(x.away_xg, 0.0) as naive_away_xg,
       cast(date '2024-07-01' - cast(m.kickoff as date) as integer) as days_ago
from staged_match m
join staged_team h on h.id = m.home_team_id
join staged_team a on a.id = m.away_team_id
left join match_xg x on x.match_id = m.id
where m.is_result and m.kickoff >= timestamp '2022-07-01' and m.kickoff < timestamp '2024-07-01'""",
    MATCH_XG_CTE, TEAM_FROM_ELEMENTS_CTE,
)

DECAY_WEIGHTS_SQL = with_staging(
    f"""select w.league_id, w.cutoff, w.match_id, e.epsilon, exp(e.epsilon * w.days_ago) as weight
from training_window w, (values {_EPSILON_ROWS}) e(epsilon)""",
    STAGED_MATCH_CTE, MATCHDAYS_CTE,
)

LUMPED_CTE = """team_count as (
  select league_id, cutoff, team_id, count(*) as n from (
    select league_id, cutoff, home_team_id as team_id from training_window
    union all select league_id, cutoff, away_team_id from training_window
  ) group by all
),
lumped as (
  select w.*,
         case when h.n >= 5 then cast(w.home_team_id as varchar) else 'Other team' end as home_label,
         case when a.n >= 5 then cast(w.away_team_id as varchar) else 'Other team' end as away_label
  from training_window w
  left join team_count h on h.league_id = w.league_id and h.cutoff = w.cutoff and h.team_id = w.home_team_id
  left join team_count a on a.league_id = w.league_id and a.cutoff = w.cutoff and a.team_id = w.away_team_id
)"""

LUMP_RARE_TEAMS_SQL = with_staging(
    "select league_id, cutoff, match_id, home_label, away_label from lumped",
    STAGED_MATCH_CTE, MATCHDAYS_CTE, LUMPED_CTE,
)

PAIR_STATISTICS_SQL = with_staging(
    f"""select league_id, cutoff, epsilon, home_label, away_label,
       sum(wt) as w, sum(wt * home_goals) as h, sum(wt * away_goals) as a,
       sum(case when home_goals = 0 and away_goals = 0 then wt else 0 end) as w00,
       sum(case when home_goals = 0 and away_goals = 1 then wt else 0 end) as w01,
       sum(case when home_goals = 1 and away_goals = 0 then wt else 0 end) as w10,
       sum(case when home_goals = 1 and away_goals = 1 then wt else 0 end) as w11
from (select l.*, e.epsilon, exp(e.epsilon * l.days_ago) as wt from lumped l, (values {_EPSILON_ROWS}) e(epsilon)
      where l.home_goals is not null and l.away_goals is not null)
group by league_id, cutoff, epsilon, home_label, away_label""",
    STAGED_MATCH_CTE, MATCHDAYS_CTE, LUMPED_CTE,
)

LATEST_DOC_CTE = """latest_doc as (
  select league_id, model, fit_date, fit_id, doc from (
    select *, row_number() over (partition by league_id, model, fit_date order by fit_id desc) as rn from fit_archive
  ) where rn = 1
),
prediction as (
  select league_id, model, fit_date, unnest(from_json(json_extract(doc, '$.predictions'), '["JSON"]')) as p
  from latest_doc
),
flat_scoreline as (
  select league_id, model, fit_date, try_cast(json_extract_string(p, '$.match_id') as bigint) as match_id,
         try_cast(json_extract_string(s, '$.home_goals') as integer) as home_goals,
         try_cast(json_extract_string(s, '$.away_goals') as integer) as away_goals,
         try_cast(json_extract_string(s, '$.probability') as double) as probability
  from (select *, unnest(from_json(json_extract(p, '$.scorelines'), '["JSON"]')) as s from prediction)
),
param_entry as (
  select league_id, model, fit_date, pos,
         json_extract(doc, '$.parameters.params[' || pos || ']') as e
  from (select *, unnest(range(cast(coalesce(json_array_length(json_extract(doc, '$.parameters.params')), 0) as bigint))) as pos
        from latest_doc)
),
flat_param as (
  select league_id, model, fit_date, kind, team, value from (
    select league_id, model, fit_date, kind, team, value,
           row_number() over (partition by league_id, model, fit_date, kind, team order by pos desc) as rn
    from (
      select league_id, model, fit_date, pos,
             case when json_type(json_extract(e, '$[0]')) = 'ARRAY' then json_extract_string(e, '$[0][0]')
                  else json_extract_string(e, '$[0]') end as kind,
             case when json_type(json_extract(e, '$[0]')) = 'ARRAY' then json_extract_string(e, '$[0][1]') end as team,
             try_cast(json_extract_string(e, '$[1]') as double) as value
      from param_entry
    ) where kind is not null
  ) where rn = 1
)"""

FLATTEN_BACKTEST_SCORELINES_SQL = with_staging("select * from flat_scoreline", LATEST_DOC_CTE)

FLATTEN_FIT_PARAMS_SQL = with_staging("select * from flat_param", LATEST_DOC_CTE)

BACKTEST_OUTCOMES_SQL = with_staging(
    """select league_id, model, fit_date, match_id, outcome, sum(probability) as probability from (
  select *, case when home_goals > away_goals then 'Home win' when home_goals = away_goals then 'Draw'
                 when home_goals < away_goals then 'Away win' end as outcome
  from flat_scoreline) where outcome is not null
group by all""",
    LATEST_DOC_CTE,
)

BACKTEST_LOOKUP_SQL = with_staging(
    """select f.league_id, f.model, f.fit_date as matchday, max(f.fit_id) as fit_id
from fit_archive f join matchday d on d.league_id = f.league_id and d.matchday = f.fit_date
group by all""",
    STAGED_MATCH_CTE, MATCHDAYS_CTE,
)

ENSEMBLE_PARAMS_SQL = with_staging(
    f"""select a.league_id, a.fit_date, m.model, a.kind, a.team,
       ln((1 - m.mix) * exp(a.value) + m.mix * exp(b.value)) as value
from flat_param a
join flat_param b on b.league_id = a.league_id and b.fit_date = a.fit_date and b.kind = a.kind
                 and b.team is not distinct from a.team and b.model = '{M.ENSEMBLE_XG_MEMBER}'
, (values {_MIX_ROWS}) m(mix, model)
where a.model = '{M.ENSEMBLE_GOALS_MEMBER}'""",
    LATEST_DOC_CTE,
)

RHO_TRANSPLANT_SQL = with_staging(
    f""", both_keys as (
  select distinct league_id, fit_date from flat_param where model = '{M.ENSEMBLE_XG_MEMBER}'
  intersect
  select distinct league_id, fit_date from flat_param where model = '{M.ENSEMBLE_GOALS_MEMBER}'
)
select p.league_id, p.fit_date, p.kind, p.team, p.value from flat_param p
join both_keys k using (league_id, fit_date)
where p.model = '{M.ENSEMBLE_XG_MEMBER}' and p.kind <> 'rho'
union all
select k.league_id, k.fit_date, 'rho', null,
       (select max(value) from flat_param r where r.league_id = k.league_id and r.fit_date = k.fit_date
          and r.model = '{M.ENSEMBLE_GOALS_MEMBER}' and r.kind = 'rho')
from both_keys k""",
    LATEST_DOC_CTE,
)

SCORED_CTE = """scored as (
  select f.league_id, f.model, f.fit_date, f.match_id,
         coalesce(sum(case when f.home_goals = m.home_goals and f.away_goals = m.away_goals then f.probability end), 0)
           as p_scoreline,
         coalesce(sum(case when (case when f.home_goals > f.away_goals then 1 when f.home_goals = f.away_goals then 0
                                      when f.home_goals < f.away_goals then -1 end)
                              = (case when m.home_goals > m.away_goals then 1 when m.home_goals = m.away_goals then 0
                                      when m.home_goals < m.away_goals then -1 end)
                           then f.probability end), 0) as p_outcome
  from flat_scoreline f join staged_match m on m.id = f.match_id and m.is_result
  group by all
)"""

NLL_SCORELINE_SQL = with_staging(
    """select league_id, model, fit_date, match_id, -ln(greatest(p_scoreline, 1e-15)) as loss,
       p_scoreline < 1e-15 as floored from scored""",
    STAGED_MATCH_CTE, LATEST_DOC_CTE, SCORED_CTE,
)

NLL_OUTCOME_SQL = with_staging(
    """select league_id, model, fit_date, match_id, -ln(greatest(p_outcome, 1e-15)) as loss,
       p_outcome < 1e-15 as floored from scored""",
    STAGED_MATCH_CTE, LATEST_DOC_CTE, SCORED_CTE,
)

MODEL_LEADERBOARD_SQL = with_staging(
    """select model, count(*) as n, avg(-ln(greatest(p_scoreline, 1e-15))) as mean_scoreline_loss,
       avg(-ln(greatest(p_outcome, 1e-15))) as mean_outcome_loss,
       count(*) filter (where p_scoreline < 1e-15) as floored
from scored group by model""",
    STAGED_MATCH_CTE, LATEST_DOC_CTE, SCORED_CTE,
)

FREQUENCY_MODEL_FORECAST_SQL = with_staging(
    """, shares as (
  select league_id, cutoff, home_goals, away_goals,
         count(*) / sum(count(*)) over (partition by league_id, cutoff) as probability
  from training_window where home_goals is not null and away_goals is not null
  group by league_id, cutoff, home_goals, away_goals
)
select p.league_id, p.day as cutoff, p.match_id, s.home_goals, s.away_goals, s.probability
from played_day p join shares s on s.league_id = p.league_id and s.cutoff = p.day""",
    STAGED_MATCH_CTE, MATCHDAYS_CTE,
)

PREDICT_SCORELINES_SQL = with_staging(
    """, fit as (
  select league_id, model, fit_date,
         max(value) filter (where kind = 'base_rate') as base_rate,
         max(value) filter (where kind = 'home_advantage') as home_advantage,
         max(value) filter (where kind = 'rho') as rho
  from flat_param where model <> 'benchmark' group by all
),
rates as (
  select f.league_id, f.model, f.fit_date, t.match_id, f.rho,
         exp(f.base_rate + f.home_advantage + oh.value + da.value) as lam,
         exp(f.base_rate + oa.value + dh.value) as mu
  from fit f
  join played_day t on t.league_id = f.league_id and t.day = f.fit_date
  left join flat_param oh on oh.league_id = f.league_id and oh.model = f.model and oh.fit_date = f.fit_date
       and oh.kind = 'Offence' and oh.team = (case when exists (select 1 from flat_param x where x.league_id = f.league_id
           and x.model = f.model and x.fit_date = f.fit_date and x.kind in ('Offence', 'Defence')
           and x.team = cast(t.home_team_id as varchar)) then cast(t.home_team_id as varchar) else 'Other team' end)
  left join flat_param da on da.league_id = f.league_id and da.model = f.model and da.fit_date = f.fit_date
       and da.kind = 'Defence' and da.team = (case when exists (select 1 from flat_param x where x.league_id = f.league_id
           and x.model = f.model and x.fit_date = f.fit_date and x.kind in ('Offence', 'Defence')
           and x.team = cast(t.away_team_id as varchar)) then cast(t.away_team_id as varchar) else 'Other team' end)
  left join flat_param oa on oa.league_id = f.league_id and oa.model = f.model and oa.fit_date = f.fit_date
       and oa.kind = 'Offence' and oa.team = (case when exists (select 1 from flat_param x where x.league_id = f.league_id
           and x.model = f.model and x.fit_date = f.fit_date and x.kind in ('Offence', 'Defence')
           and x.team = cast(t.away_team_id as varchar)) then cast(t.away_team_id as varchar) else 'Other team' end)
  left join flat_param dh on dh.league_id = f.league_id and dh.model = f.model and dh.fit_date = f.fit_date
       and dh.kind = 'Defence' and dh.team = (case when exists (select 1 from flat_param x where x.league_id = f.league_id
           and x.model = f.model and x.fit_date = f.fit_date and x.kind in ('Offence', 'Defence')
           and x.team = cast(t.home_team_id as varchar)) then cast(t.home_team_id as varchar) else 'Other team' end)
)
select league_id, model, fit_date, match_id, cast(h.k as integer) as home_goals, cast(a.k as integer) as away_goals,
       (case when h.k = 0 and a.k = 0 then 1 - lam * mu * rho when h.k = 0 and a.k = 1 then 1 + lam * rho
             when h.k = 1 and a.k = 0 then 1 + mu * rho when h.k = 1 and a.k = 1 then 1 - rho
             when rho is not null then 1.0 end)
       * exp(h.k * ln(lam) - lam - lgamma(h.k + 1)) * exp(a.k * ln(mu) - mu - lgamma(a.k + 1)) as probability
from rates, range(26) h(k), range(26) a(k)""",
    STAGED_MATCH_CTE, MATCHDAYS_CTE, LATEST_DOC_CTE,
)


# ----------------------------------------------------------------- walk-forward backtest

DOCUMENT_VERSION = "0.2.0"


def _stored_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fit_archive").select(
        "league_id", "model", F.col("fit_date").alias("matchday")
    ).distinct()


def walk_forward_backtest(spark: SparkSession, tables_dir: str, start: str = BACKTEST_START,
                          refresh: bool = False, also_stored: DataFrame | None = None,
                          models: Sequence[str] | None = None, leagues: Sequence[int] | None = None) -> DataFrame:
    """New fit documents for every (league, model, matchday) from ``start`` not yet stored.

    One job covers every league, model and matchday: the grid is anti-joined
    to the stored keys, fits run only for the (league, cutoff, rate) keys
    still needed (plus the ensemble and transplant members), derived models
    blend member parameters, and each key's forecasts for that day's matches
    are serialised into one document. With ``refresh`` stored keys are redone.
    ``also_stored`` (league_id, model, fit_date) names further keys already
    written elsewhere, which are skipped as well. ``models`` and ``leagues``
    choose what to run; left out, all are.
    """
    unknown = set(models or ()) - {m["model"] for m in M.registry()}
    if unknown:
        raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
    todo = model_grid(spark, tables_dir, start)
    if models is not None:
        todo = todo.where(F.col("model").isin(*models))
    if leagues is not None:
        todo = todo.where(F.col("league_id").isin(*leagues))
    if not refresh:
        todo = todo.join(_stored_keys(spark, tables_dir), ["league_id", "model", "matchday"], "left_anti")
        if also_stored is not None:
            done = also_stored.select("league_id", "model", F.col("fit_date").alias("matchday")).distinct()
            todo = todo.join(done, ["league_id", "model", "matchday"], "left_anti")
    todo = todo.withColumnRenamed("matchday", "fit_date")
    kinds = F.create_map(*[x for m in M.registry() for x in (F.lit(m["model"]), F.lit(m["kind"]))])
    todo = todo.withColumn("kind", F.try_element_at(kinds, F.col("model")))
    derived_dates = todo.where(F.col("kind").isin("ensemble", "transplant")).select("league_id", "fit_date").distinct()

    # Models fitted directly: the needed keys, and the two members wherever a derived model needs them.
    members = derived_dates.select(
        "league_id", "fit_date", F.explode(F.array(F.lit(M.ENSEMBLE_GOALS_MEMBER), F.lit(M.ENSEMBLE_XG_MEMBER))).alias("model")
    )
    fitted = todo.where(F.col("kind").isin("goals", "xg", "xg_totals")).select("league_id", "fit_date", "model")
    fit_keys = fitted.unionByName(members).distinct().withColumnRenamed("fit_date", "cutoff")

    wanted = _registry_fits(fit_keys.select("league_id", "cutoff").distinct()).join(fit_keys, ["league_id", "cutoff", "model"], "left_semi")
    # The fits feed documents, ensembles and transplants; a reliable checkpoint
    # computes them once and cuts the lineage behind them.
    fits = cut_lineage(sliding.carried_strengths(match_training(spark, tables_dir), wanted), spark)
    fits = fits.select("league_id", "model", "fit_date", *M.STRENGTHS)

    # Members may already be stored; a fresh fit of the same key wins over the archive.
    stored = flatten_fit_params(spark, tables_dir).where(F.col("model").isin(M.ENSEMBLE_GOALS_MEMBER, M.ENSEMBLE_XG_MEMBER))
    stored = stored.join(fits.select("league_id", "model", "fit_date"), ["league_id", "model", "fit_date"], "left_anti")
    members = fits.unionByName(M.fit_lookups(stored).select(*fits.columns)).join(derived_dates, ["league_id", "fit_date"], "left_semi")
    fits = fits.unionByName(M.derived_fits(members))

    matches = staged_matches(spark, tables_dir)
    bench_keys = todo.where(F.col("kind") == "frequency").select("league_id", F.col("fit_date").alias("cutoff"))
    window = windows.trailing_window(bench_keys, windows.played_days(matches, "home_goals", "away_goals"), M.WINDOW_DAYS)
    shares = M.scoreline_shares(window).groupBy("league_id", F.col("cutoff").alias("fit_date")).agg(
        F.sort_array(F.collect_list(F.struct("home_goals", "away_goals", "probability"))).alias("scorelines")
    ).withColumn("model", F.lit(M.BENCHMARK_MODEL))

    # A forecast's scorelines are many times its fit. They are unfolded only into
    # the text of its document, which is the last step, so none is ever moved.
    day = ["league_id", "fit_date"]
    min_p = F.when(F.col("kind").isin("xg", "xg_totals"), F.lit(0.01)).alias("min_probability")
    models_of_day = todo.groupBy(*day).agg(F.collect_list(F.struct("model", "time_window", "epsilon", min_p)).alias("wanted"))
    test = windows.test_window(windows.matchdays(matches), matches).withColumnRenamed("matchday", "fit_date")
    days = test.groupBy(*day).agg(
        F.sort_array(F.collect_list(F.struct("match_id", "home_team_id", "away_team_id"))).alias("matches")
    ).join(models_of_day, day)
    # Small until the text is written: left alone, adaptive execution would pack the fits into a few tasks.
    parts = max(8, 4 * spark.sparkContext.defaultParallelism)

    def of_day(rows: DataFrame) -> DataFrame:
        """The rows still wanted, with their settings and the matches of their day."""
        settings = F.get(F.filter("wanted", lambda w: w["model"] == F.col("model")), F.lit(0))
        rows = rows.repartition(parts, *day).join(days.repartition(parts, *day), day).withColumn("settings", settings)
        return rows.where("settings is not null").select("*", *[f"settings.{c}" for c in ("time_window", "epsilon", "min_probability")])

    keys = ["league_id", "model", "fit_date"]
    rated = of_day(fits).select(*keys, M.document_head(M.parameter_list()).alias("head"), "rho", M.rates_of_day(F.col("matches")).alias("matches"))
    shared = F.transform("matches", lambda m: F.struct(m["match_id"].alias("match_id"), F.col("scorelines").alias("scorelines")))
    benchmarks = of_day(shares).select(*keys, F.concat(M.document_head(F.lit("[]")), F.to_json(shared), F.lit("}")).alias("doc"))
    return M.with_grids(rated).unionByName(benchmarks).select(*keys, F.lit(DOCUMENT_VERSION).alias("version"), "doc")


def run_walk_forward_backtest(spark: SparkSession, tables_dir: str, archive_path: str, refresh: bool = False,
                              start: str = BACKTEST_START, models: Sequence[str] | None = None,
                              leagues: Sequence[int] | None = None) -> None:
    """Appends new fit documents to the archive at ``archive_path``, or replaces refreshed ones.

    Documents are written before anything marks their keys as done (the
    documents are the completion record), so a retry after a failure only
    redoes keys whose documents are missing.
    """
    from touchline.sources import landing

    existing = landing.read_or_none(spark, archive_path)
    docs = walk_forward_backtest(spark, tables_dir, start, refresh, existing, models, leagues)
    keys = ["league_id", "model", "fit_date"]
    if refresh:
        landing.replace_keys(spark, archive_path, docs, keys)
    else:
        docs.withColumn(landing.BUCKET, landing.bucket_of(keys)).write.mode("append").partitionBy(
            landing.BUCKET).parquet(archive_path)


# ----------------------------------------------------------------- diagnostics


def all_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry Dixon-Coles fit (goals, xG and totals models) of every league matchday, one row each."""
    return _all_fits(spark, tables_dir, *FITS, carried=sliding.carried_strengths)


def fit_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and league: fits, share converged, mean iterations and mean log-likelihood."""
    return all_fits(spark, tables_dir).groupBy("league_id", "model").agg(
        F.count(F.lit(1)).alias("fits"),
        F.avg(F.col("converged").cast("double")).alias("converged_share"),
        F.avg("iterations").alias("mean_iterations"),
        F.avg("log_likelihood").alias("mean_log_likelihood"),
    )


CALIBRATION_BINS = 10


def outcome_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reliability of stored outcome forecasts: per model and probability bin, forecast against observed.

    Every (forecast, outcome) pair of a played match counts once: its
    probability falls in one of ten equal bins on [0, 1], and it is observed
    when that outcome happened.
    """
    from touchline.functions.columns import width_bucket

    outcomes = backtest_outcomes(spark, tables_dir)
    played = staging.played(staged_matches(spark, tables_dir)).select(
        F.col("id").alias("match_id"), scoreline_to_outcome("home_goals", "away_goals").alias("actual")
    ).where(F.col("actual").isNotNull())
    scored = outcomes.join(played, "match_id")
    binned = scored.withColumn("bin", F.least(width_bucket("probability", 0.0, 1.0, CALIBRATION_BINS),
                                              F.lit(CALIBRATION_BINS)))
    return binned.groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col("outcome") == F.col("actual")).cast("double")).alias("observed_rate"),
    )


OUTCOME_CALIBRATION_SQL = with_staging(
    """, outcome_row as (
  select league_id, model, fit_date, match_id, outcome, sum(probability) as probability from (
    select *, case when home_goals > away_goals then 'Home win' when home_goals = away_goals then 'Draw'
                   when home_goals < away_goals then 'Away win' end as outcome
    from flat_scoreline) where outcome is not null group by all
),
actual as (
  select id as match_id, case when home_goals > away_goals then 'Home win' when home_goals = away_goals then 'Draw'
                              when home_goals < away_goals then 'Away win' end as actual
  from staged_match where is_result
)
select model, cast(least(case when probability < 0 then 0 when probability >= 1 then 11
                               else floor(probability * 10) + 1 end, 10) as integer) as bin,
       count(*) as forecasts, avg(probability) as mean_probability,
       avg(case when outcome = actual then 1.0 else 0.0 end) as observed_rate
from outcome_row o join actual a using (match_id) where a.actual is not null
group by all""",
    STAGED_MATCH_CTE, LATEST_DOC_CTE,
)
