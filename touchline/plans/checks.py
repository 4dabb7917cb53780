"""Declared data checks over the landed, staged and backtest tables.

Every function returns one row with ``failures``; zero passes.
:func:`quality_report` runs them all and stacks one row per table, column
and check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import quality as Q
from touchline.operators import staging
from touchline.plans.ingest import (
    ALL_VALID_SHOTS_CTE, CHOSEN_PAYLOAD_CTE, MATCH_ELEMENTS_CTE, STAGED_MATCH_CTE, STAGED_SHOT_CTE,
    chosen_shot_payloads, staged_matches, staged_shots, with_staging,
)
from touchline.sources.tables import read_table

# Shot result values that must never appear.
FORBIDDEN_RESULTS = ("", "Unknown", "null")
# Fixed as-of time of the recency check and its allowed lag in days.
RECENCY_AS_OF = "2025-03-15 06:00:00"
RECENCY_DAYS = 1


def check_between_0_and_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged shot xG values outside [0, 1]."""
    return Q.between_0_and_1(staged_shots(spark, tables_dir), "xg")


def check_not_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative home or away goal counts among staged matches."""
    return Q.not_negative(staged_matches(spark, tables_dir), "home_goals", "away_goals")


def check_not_null_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played staged matches missing a goal count."""
    return Q.not_null(staged_matches(spark, tables_dir), ["home_goals", "away_goals"], F.col("is_result"))


def check_unique_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shot ids occurring more than once among staged shots."""
    return Q.unique(staged_shots(spark, tables_dir), "id")


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged shots whose match is not a staged match."""
    return Q.relationships(staged_shots(spark, tables_dir), "match_id", staged_matches(spark, tables_dir), "id")


def check_accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots whose minute is outside 0..130."""
    return Q.accepted_range(staged_shots(spark, tables_dir), "minute", 0, 130)


def check_at_least_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when no shot of any valid payload names an assisting player."""
    shots = staging.all_valid_shots(read_table(spark, tables_dir, "shot_feeds"))
    return Q.at_least_one(shots, F.col("s")["player_assisted"])


def check_not_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when all non-null staged shot situations are one value."""
    return Q.not_constant(staged_shots(spark, tables_dir), "situation")


def check_not_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct forbidden shot result values present."""
    return Q.not_accepted_values(staged_shots(spark, tables_dir), "result", FORBIDDEN_RESULTS)


def check_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played matches whose feed forecast sums outside [0.99, 1.01]."""
    m = staging.played(staged_matches(spark, tables_dir))
    total = F.col("forecast_h") + F.col("forecast_d") + F.col("forecast_a")
    return Q.expression_is_true(m, total.between(0.99, 1.01))


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (league, season, fetch time) keys in match feeds."""
    return Q.unique_combination(read_table(spark, tables_dir, "match_feeds"), ["league_id", "season_id", "fetched_at"])


def check_equal_rowcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count difference between staged matches and the match xG table."""
    from touchline.plans.reports import match_xg

    return Q.equal_rowcount(staged_matches(spark, tables_dir), match_xg(spark, tables_dir))


def check_fewer_rows_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen payloads must be fewer than raw shot fetches."""
    return Q.fewer_rows_than(chosen_shot_payloads(spark, tables_dir), read_table(spark, tables_dir, "shot_feeds"))


def check_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played, non-quarantined staged match ids against resimulated match ids."""
    from touchline.plans.resimulation import resimulate_matches, resimulation_quarantine

    played = staging.played(staged_matches(spark, tables_dir)).select(F.col("id").alias("match_id"))
    expected = played.join(resimulation_quarantine(spark, tables_dir), "match_id", "left_anti")
    got = resimulate_matches(spark, tables_dir).select("match_id")
    return Q.equality(expected, got)


def check_cardinality_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-match shot counts of chosen payloads against staged shot rows."""
    from touchline.plans.reports import chosen_payload_shot_counts

    left = chosen_payload_shot_counts(spark, tables_dir)
    right = staged_shots(spark, tables_dir).groupBy("match_id").count()
    # Both sides become (match_id, count) pairs; a pair on one side only fails.
    return Q.cardinality_equality_pairs(left, right)


def league_season_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One kickoff range per staged league season."""
    m = staged_matches(spark, tables_dir)
    return m.groupBy("league_id", "season_id").agg(F.min("kickoff").alias("lo"), F.max("kickoff").alias("hi"))


def check_exclusive_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League seasons whose kickoff ranges overlap the next season's (gaps allowed)."""
    return Q.exclusive_ranges(league_season_ranges(spark, tables_dir), "lo", "hi", ["league_id"], gaps="allowed")


def check_sequential_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season ids that are not the previous id plus one."""
    return Q.sequential_values(read_table(spark, tables_dir, "seasons"), "season_id", 1)


def check_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when the shot feed has no fetch within a day of the fixed as-of time."""
    return Q.recency(read_table(spark, tables_dir, "shot_feeds"), "fetched_at", RECENCY_AS_OF, "day", RECENCY_DAYS)


def check_not_empty_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team objects in match feeds whose title is exactly ''."""
    e = staging.match_elements(read_table(spark, tables_dir, "match_feeds"))
    titles = e.select(F.explode(F.array(F.col("m")["h"]["title"], F.col("m")["a"]["title"])).alias("title"))
    return Q.not_empty_string(titles, "title")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared check as (table_name, column_name, check_name, failures).

    Each staged table is built once and checkpointed in the shared checkpoint
    folder, because dozens of checks read it. Row-level checks of a table run
    as one aggregate; uniqueness and relationship checks are one grouping or
    anti-join each.
    """
    from touchline.operators.distributions import outcome_probabilities
    from touchline.plans.backtest import flatten_backtest_scorelines
    from touchline.plans.ingest import stage_players, stage_teams
    from touchline.session import cut_lineage

    match = cut_lineage(staged_matches(spark, tables_dir), spark)
    shot = cut_lineage(staged_shots(spark, tables_dir), spark)
    team = cut_lineage(stage_teams(spark, tables_dir), spark)
    player = cut_lineage(stage_players(spark, tables_dir), spark)
    league = staging.stage_dimension(read_table(spark, tables_dir, "leagues"), "league_id")
    season = staging.stage_dimension(read_table(spark, tables_dir, "seasons"), "season_id")
    scoreline = cut_lineage(flatten_backtest_scorelines(spark, tables_dir), spark)
    outcome = outcome_probabilities(scoreline, ["league_id", "model", "fit_date", "match_id"])
    played = F.col("is_result")
    parts = [
        Q.row_checks(league, "league", [("id", "not_null", Q.fails_not_null("id"))]),
        Q.row_checks(season, "season", [("id", "not_null", Q.fails_not_null("id"))]),
        Q.row_checks(team, "team", [(c, "not_null", Q.fails_not_null(c)) for c in ("id", "title", "short_title")]),
        Q.row_checks(player, "player", [("id", "not_null", Q.fails_not_null("id"))]),
        Q.row_checks(match, "match", [
            ("id", "not_null", Q.fails_not_null("id")),
            *[(c, "not_null", Q.fails_not_null(c)) for c in ("kickoff", "is_result", "home_team_id", "away_team_id")],
            ("home_goals", "not_null_where", Q.fails_not_null("home_goals", played)),
            ("away_goals", "not_null_where", Q.fails_not_null("away_goals", played)),
            ("home_goals", "not_negative", Q.fails_not_negative("home_goals")),
            ("away_goals", "not_negative", Q.fails_not_negative("away_goals")),
            ("home_xg", "not_negative", Q.fails_not_negative("home_xg")),
            ("away_xg", "not_negative", Q.fails_not_negative("away_xg")),
            ("forecast_h", "between_0_and_1", Q.fails_between_0_and_1("forecast_h")),
            ("forecast_d", "between_0_and_1", Q.fails_between_0_and_1("forecast_d")),
            ("forecast_a", "between_0_and_1", Q.fails_between_0_and_1("forecast_a")),
        ]),
        Q.row_checks(shot, "shot", [
            ("id", "not_null", Q.fails_not_null("id")),
            *[(c, "not_null", Q.fails_not_null(c)) for c in ("match_id", "player_id", "team_id", "opponent_id")],
            ("is_home", "not_null", Q.fails_not_null("is_home")),
            ("xg", "between_0_and_1", Q.fails_between_0_and_1("xg")),
            ("x", "between_0_and_1", Q.fails_between_0_and_1("x")),
            ("y", "between_0_and_1", Q.fails_between_0_and_1("y")),
            ("minute", "not_negative", Q.fails_not_negative("minute")),
        ]),
        Q.row_checks(scoreline, "backtest_scoreline", [
            ("probability", "between_0_and_1", Q.fails_between_0_and_1("probability")),
            ("match_id", "not_null", Q.fails_not_null("match_id")),
        ]),
        Q.row_checks(outcome, "backtest_outcome", [
            ("probability", "between_0_and_1", Q.fails_between_0_and_1("probability")),
            ("outcome", "not_null", Q.fails_not_null("outcome")),
        ]),
        Q.report([
            ("league", "id", "unique", Q.unique(league, "id")),
            ("season", "id", "unique", Q.unique(season, "id")),
            ("team", "id", "unique", Q.unique(team, "id")),
            ("player", "id", "unique", Q.unique(player, "id")),
            ("match", "id", "unique", Q.unique(match, "id")),
            ("shot", "id", "unique", Q.unique(shot, "id")),
            ("match", "league_id", "relationships", Q.relationships(match, "league_id", league, "id")),
            ("match", "season_id", "relationships", Q.relationships(match, "season_id", season, "id")),
            ("match", "home_team_id", "relationships", Q.relationships(match, "home_team_id", team, "id")),
            ("match", "away_team_id", "relationships", Q.relationships(match, "away_team_id", team, "id")),
            ("shot", "match_id", "relationships", Q.relationships(shot, "match_id", match, "id")),
            ("shot", "player_id", "relationships", Q.relationships(shot, "player_id", player, "id")),
            ("shot", "team_id", "relationships", Q.relationships(shot, "team_id", team, "id")),
            ("shot", "opponent_id", "relationships", Q.relationships(shot, "opponent_id", team, "id")),
            ("backtest_outcome", "league_id", "relationships", Q.relationships(outcome, "league_id", league, "id")),
            ("backtest_outcome", "match_id", "relationships", Q.relationships(outcome, "match_id", match, "id")),
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------------- result SQL
# DuckDB statements over the landing tables stating each check's failure count.


def _failures(expr: str, source: str, *ctes: str) -> str:
    return with_staging(f"select cast({expr} as bigint) as failures from {source}", *ctes)


CHECK_BETWEEN_0_AND_1_SQL = _failures("count(*) filter (where xg < 0 or xg > 1)", "staged_shot", STAGED_SHOT_CTE)
CHECK_NOT_NEGATIVE_SQL = _failures(
    "coalesce(sum((home_goals < 0)::int + (away_goals < 0)::int), 0)", "staged_match", STAGED_MATCH_CTE
)
CHECK_NOT_NULL_WHERE_SQL = _failures(
    "count(*) filter (where is_result and (home_goals is null or away_goals is null))", "staged_match", STAGED_MATCH_CTE
)
CHECK_UNIQUE_WHERE_SQL = _failures(
    "count(*)", "(select id from staged_shot where id is not null group by id having count(*) > 1)", STAGED_SHOT_CTE
)
CHECK_RELATIONSHIPS_SQL = _failures(
    "count(*)", "staged_shot s where s.match_id is not null and s.match_id not in (select id from staged_match)",
    STAGED_SHOT_CTE,
)
CHECK_ACCEPTED_RANGE_SQL = _failures(
    "count(*) filter (where minute < 0 or minute > 130)", "staged_shot", STAGED_SHOT_CTE
)
CHECK_AT_LEAST_ONE_SQL = _failures(
    "case when count(json_extract_string(s, '$.player_assisted')) = 0 then 1 else 0 end", "all_shots",
    ALL_VALID_SHOTS_CTE,
)
CHECK_NOT_CONSTANT_SQL = _failures(
    "case when count(distinct situation) = 1 then 1 else 0 end", "staged_shot", STAGED_SHOT_CTE
)
CHECK_NOT_ACCEPTED_VALUES_SQL = _failures(
    "count(distinct result)", "staged_shot where result in ('', 'Unknown', 'null')", STAGED_SHOT_CTE
)
CHECK_EXPRESSION_SQL = _failures(
    "count(*) filter (where not (forecast_h + forecast_d + forecast_a between 0.99 and 1.01))",
    "staged_match where is_result", STAGED_MATCH_CTE,
)
CHECK_UNIQUE_COMBINATION_SQL = """select cast(count(*) as bigint) as failures from (
  select league_id, season_id, fetched_at from match_feeds group by all having count(*) > 1)"""
CHECK_EQUAL_ROWCOUNT_SQL = _failures(
    "abs((select count(*) from staged_match) - (select count(*) from staged_match m "
    "left join (select distinct match_id from staged_shot) s on s.match_id = m.id))",
    "(select 1)", STAGED_SHOT_CTE,
)
CHECK_FEWER_ROWS_THAN_SQL = _failures(
    "case when a >= b then a - b + 1 else 0 end",
    "(select (select count(*) from chosen_payload) as a, (select count(*) from shot_feeds) as b)",
    CHOSEN_PAYLOAD_CTE,
)
CHECK_CARDINALITY_EQUALITY_SQL = with_staging(
    """, l as (select match_id, cast(coalesce(json_array_length(json_extract(payload, '$.h')), 0)
                          + coalesce(json_array_length(json_extract(payload, '$.a')), 0) as bigint) as n
          from chosen_payload),
r as (select match_id, count(*) as n from staged_shot group by match_id)
select cast((select count(*) from (select * from l except select * from r))
          + (select count(*) from (select * from r except select * from l)) as bigint) as failures""",
    STAGED_SHOT_CTE,
)
CHECK_EXCLUSIVE_RANGES_SQL = _failures(
    "count(*)",
    """(select lo, hi, lead(lo) over (partition by league_id order by lo, hi) as next_lo
     from (select league_id, season_id, min(kickoff) as lo, max(kickoff) as hi from staged_match
           group by league_id, season_id))
   where not (coalesce(lo < hi, false) and (next_lo is null or coalesce(hi <= next_lo, false)))""",
    STAGED_MATCH_CTE,
)
CHECK_SEQUENTIAL_VALUES_SQL = """select cast(count(*) as bigint) as failures from (
  select season_id, lag(season_id) over (order by season_id) as prev from seasons)
where prev is not null and season_id <> prev + 1"""
CHECK_RECENCY_SQL = """select cast(case when coalesce(max(fetched_at) >= timestamp '2025-03-15 06:00:00' - interval 1 day,
                                 false) then 0 else 1 end as bigint) as failures from shot_feeds"""
CHECK_NOT_EMPTY_STRING_SQL = _failures(
    "count(*) filter (where t = '')",
    "(select json_extract_string(m, '$.h.title') as t from match_elements union all "
    "select json_extract_string(m, '$.a.title') from match_elements)",
    MATCH_ELEMENTS_CTE,
)
