"""Ingest jobs: land raw feeds and stage them into typed tables.

Each ``(spark, tables_dir)`` function returns the staged DataFrame lazily; the
``run_*`` functions write the staged tables to a warehouse folder. Writes
replace whole tables, so a rerun on the same input leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import history, staging
from touchline.sources.tables import read_table


def staged_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staged matches, one row per match id (latest fetch wins)."""
    return staging.stage_matches(read_table(spark, tables_dir, "match_feeds"))


def chosen_shot_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid shot payload per match."""
    return staging.choose_shot_payloads(read_table(spark, tables_dir, "shot_feeds"))


def staged_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staged shots of each match's chosen payload, with team ids."""
    return staging.stage_shots(chosen_shot_payloads(spark, tables_dir), staged_matches(spark, tables_dir))


def ingest_match_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match lists flattened into one typed row per match."""
    return staged_matches(spark, tables_dir)


def match_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each match over successive fetches, with the time it held."""
    return history.match_versions(read_table(spark, tables_dir, "match_feeds"))


def ingest_shot_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shot payloads flattened into one typed row per shot of each chosen payload."""
    return staged_shots(spark, tables_dir)


def stage_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per team id with its latest title and short title."""
    return staging.stage_teams(read_table(spark, tables_dir, "match_feeds"))


def stage_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per shooter id with the name of their latest shot."""
    return staging.stage_players(read_table(spark, tables_dir, "shot_feeds"))


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def run_match_ingest(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> dict[str, str]:
    """Writes staged matches, teams, leagues and seasons plus the match checks.

    Matches are partitioned by league and season, the keys later jobs filter
    on. Returns the written paths by table name.
    """
    from touchline.operators import quality

    out = {name: f"{warehouse_dir.rstrip('/')}/{name}" for name in ("match", "team", "league", "season", "match_checks")}
    _write(staged_matches(spark, tables_dir).repartition("league_id", "season_id"), out["match"], ["league_id", "season_id"])
    _write(stage_teams(spark, tables_dir), out["team"])
    _write(staging.stage_dimension(read_table(spark, tables_dir, "leagues"), "league_id"), out["league"])
    _write(staging.stage_dimension(read_table(spark, tables_dir, "seasons"), "season_id"), out["season"])
    match = spark.read.parquet(out["match"])
    team = spark.read.parquet(out["team"])
    _write(quality.match_checks(match, team), out["match_checks"])
    return out


def run_shot_ingest(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> dict[str, str]:
    """Writes the shot quarantine, staged shots and staged players.

    Only each match's chosen fetch reaches the staged shot table; unreadable
    payloads are recorded with their fetch id and reason.
    """
    shot_feeds = read_table(spark, tables_dir, "shot_feeds")
    out = {name: f"{warehouse_dir.rstrip('/')}/{name}" for name in ("shot_quarantine", "shot", "player")}
    _write(staging.quarantine_shot_feeds(shot_feeds), out["shot_quarantine"])
    _write(staged_shots(spark, tables_dir), out["shot"])
    _write(staging.stage_players(shot_feeds), out["player"])
    return out


def latest_fetch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-water mark of both feeds, for deciding whether a rerun has new input."""
    m = read_table(spark, tables_dir, "match_feeds").agg(F.max("fetched_at").alias("t"))
    s = read_table(spark, tables_dir, "shot_feeds").agg(F.max("fetched_at").alias("t"))
    return m.unionByName(s).agg(F.max("t").alias("latest_fetched_at"))


# ----------------------------------------------------------------- result SQL
# DuckDB statements over the landing tables (registered as views under their
# names) that state what the staging queries return; tests compare with them.


def with_staging(body: str, *ctes: str) -> str:
    """Prefixes a statement with the staging CTEs it needs."""
    return "with " + ",\n".join(ctes) + "\n" + body


MATCH_ELEMENTS_CTE = """match_elements as (
  select fetch_id, league_id, season_id, fetched_at, unnest(from_json(payload, '["JSON"]')) as m
  from match_feeds where json_valid(payload)
)"""

STAGED_MATCH_CTE = MATCH_ELEMENTS_CTE + """,
staged_match as (
  select id, league_id, season_id, kickoff, is_result, home_team_id, away_team_id, home_goals, away_goals,
         home_xg, away_xg, forecast_h, forecast_d, forecast_a
  from (
    select try_cast(json_extract_string(m, '$.id') as bigint) as id, league_id, season_id,
           try_cast(json_extract_string(m, '$.datetime') as timestamp) as kickoff,
           lower(trim(json_extract_string(m, '$.isResult'))) = 'true' as is_result,
           try_cast(json_extract_string(m, '$.h.id') as bigint) as home_team_id,
           try_cast(json_extract_string(m, '$.a.id') as bigint) as away_team_id,
           try_cast(json_extract_string(m, '$.goals.h') as integer) as home_goals,
           try_cast(json_extract_string(m, '$.goals.a') as integer) as away_goals,
           try_cast(json_extract_string(m, '$.xG.h') as double) as home_xg,
           try_cast(json_extract_string(m, '$.xG.a') as double) as away_xg,
           try_cast(json_extract_string(m, '$.forecast.w') as double) as forecast_h,
           try_cast(json_extract_string(m, '$.forecast.d') as double) as forecast_d,
           try_cast(json_extract_string(m, '$.forecast.l') as double) as forecast_a,
           row_number() over (partition by try_cast(json_extract_string(m, '$.id') as bigint)
                              order by fetched_at desc, fetch_id desc) as rn
    from match_elements
  ) where rn = 1 and id is not null
)"""

VALID_SHOT_FEEDS_CTE = """valid_shot_feeds as (
  select * from shot_feeds
  where json_valid(payload) and json_type(payload) = 'OBJECT'
)"""

CHOSEN_PAYLOAD_CTE = VALID_SHOT_FEEDS_CTE + """,
chosen_payload as (
  select match_id, fetch_id, fetched_at, payload from (
    select *, row_number() over (partition by match_id order by fetched_at desc, fetch_id desc) as rn
    from valid_shot_feeds where match_id is not null
  ) where rn = 1
)"""

STAGED_SHOT_CTE = STAGED_MATCH_CTE + ",\n" + CHOSEN_PAYLOAD_CTE + """,
shot_elements as (
  select match_id, unnest(from_json(json_extract(payload, '$.h'), '["JSON"]')) as s from chosen_payload
  union all
  select match_id, unnest(from_json(json_extract(payload, '$.a'), '["JSON"]')) as s from chosen_payload
),
typed_shot as (
  select try_cast(json_extract_string(s, '$.id') as bigint) as id, match_id,
         try_cast(json_extract_string(s, '$.minute') as integer) as minute,
         try_cast(json_extract_string(s, '$.X') as double) as x,
         try_cast(json_extract_string(s, '$.Y') as double) as y,
         try_cast(json_extract_string(s, '$.xG') as double) as xg,
         json_extract_string(s, '$.shotType') as body_part,
         json_extract_string(s, '$.result') as result,
         json_extract_string(s, '$.situation') as situation,
         json_extract_string(s, '$.lastAction') as previous_action,
         try_cast(json_extract_string(s, '$.player_id') as bigint) as player_id,
         case json_extract_string(s, '$.h_a') when 'h' then true when 'a' then false end as is_home
  from shot_elements
),
staged_shot as (
  select t.*,
         case when t.is_home then m.home_team_id when not t.is_home then m.away_team_id end as team_id,
         case when t.is_home then m.away_team_id when not t.is_home then m.home_team_id end as opponent_id
  from typed_shot t left join staged_match m on m.id = t.match_id
)"""

ALL_VALID_SHOTS_CTE = VALID_SHOT_FEEDS_CTE + """,
all_shots as (
  select fetch_id, match_id, unnest(from_json(json_extract(payload, '$.h'), '["JSON"]')) as s from valid_shot_feeds
  union all
  select fetch_id, match_id, unnest(from_json(json_extract(payload, '$.a'), '["JSON"]')) as s from valid_shot_feeds
)"""

STAGED_MATCHES_SQL = with_staging("select * from staged_match", STAGED_MATCH_CTE)

STAGED_SHOTS_SQL = with_staging(
    "select id, match_id, minute, x, y, xg, body_part, result, situation, previous_action, player_id, is_home, "
    "team_id, opponent_id from staged_shot",
    STAGED_SHOT_CTE,
)

# The staged team table over an existing match_elements CTE.
TEAM_FROM_ELEMENTS_CTE = """staged_team as (
  select id, title, short_title from (
    select *, row_number() over (partition by id order by kickoff desc nulls last, fetched_at desc, fetch_id desc,
                                               title desc nulls last) as rn
    from (
      select try_cast(json_extract_string(m, '$.h.id') as bigint) as id, json_extract_string(m, '$.h.title') as title,
             json_extract_string(m, '$.h.short_title') as short_title,
             try_cast(json_extract_string(m, '$.datetime') as timestamp) as kickoff, fetched_at, fetch_id
      from match_elements
      union all
      select try_cast(json_extract_string(m, '$.a.id') as bigint), json_extract_string(m, '$.a.title'),
             json_extract_string(m, '$.a.short_title'),
             try_cast(json_extract_string(m, '$.datetime') as timestamp), fetched_at, fetch_id
      from match_elements
    ) where id is not null
  ) where rn = 1
)"""

STAGED_TEAM_CTE = MATCH_ELEMENTS_CTE + ",\n" + TEAM_FROM_ELEMENTS_CTE

STAGED_TEAMS_SQL = with_staging("select id, title, short_title from staged_team", STAGED_TEAM_CTE)

STAGED_PLAYERS_CTE = ALL_VALID_SHOTS_CTE + """,
staged_player as (
  select id, name from (
    select try_cast(json_extract_string(s, '$.player_id') as bigint) as id, json_extract_string(s, '$.player') as name,
           row_number() over (partition by try_cast(json_extract_string(s, '$.player_id') as bigint)
                              order by try_cast(json_extract_string(s, '$.date') as timestamp) desc nulls last,
                                       json_extract_string(s, '$.player') desc nulls last) as rn
    from all_shots
  ) where rn = 1 and id is not null
)"""

STAGED_PLAYERS_SQL = with_staging("select id, name from staged_player", STAGED_PLAYERS_CTE)
