"""Reports and derived tables over the staged match and shot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.functions import columns as X
from touchline.functions import web
from touchline.functions.football import log_loss, points, scoreline_to_outcome
from touchline.operators import distributions as dist
from touchline.operators import reshape, staging
from touchline.plans.ingest import (
    STAGED_MATCH_CTE, STAGED_PLAYERS_CTE, STAGED_SHOT_CTE, chosen_shot_payloads, staged_matches, staged_shots,
    with_staging,
)
from touchline.plans.resimulation import resimulate_matches
from touchline.sources.tables import read_table


# ----------------------------------------------------------------- per match


def match_xg_table(matches: DataFrame, shots: DataFrame) -> DataFrame:
    """Shot count and summed shot xG per side for every match, zero when none.

    Keyed on the match table's id, so matches without shots keep their id.
    Shots with no side count for neither side.
    """
    per_match = shots.groupBy("match_id").agg(
        F.count_if(F.col("is_home")).cast("int").alias("home_shots"),
        F.count_if(~F.col("is_home")).cast("int").alias("away_shots"),
        F.sum(F.when(F.col("is_home"), F.col("xg"))).alias("home_xg"),
        F.sum(F.when(~F.col("is_home"), F.col("xg"))).alias("away_xg"),
    )
    ids = matches.select(F.col("id").alias("match_id"))
    joined = ids.join(per_match, "match_id", "left")
    return joined.select(
        "match_id",
        F.coalesce("home_shots", F.lit(0)).alias("home_shots"),
        F.coalesce("away_shots", F.lit(0)).alias("away_shots"),
        F.coalesce("home_xg", F.lit(0.0)).alias("home_xg"),
        F.coalesce("away_xg", F.lit(0.0)).alias("away_xg"),
    )


def match_xg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged match: shots and summed xG per side from staged shots."""
    return match_xg_table(staged_matches(spark, tables_dir), staged_shots(spark, tables_dir))


def scoreline_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged match labelled Home win, Draw or Away win (null when unplayed)."""
    m = staged_matches(spark, tables_dir)
    return m.select(
        F.col("id").alias("match_id"), "home_goals", "away_goals",
        scoreline_to_outcome("home_goals", "away_goals").alias("outcome"),
    )


def total_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total goals per staged match with nulls as zero."""
    m = staged_matches(spark, tables_dir)
    return m.select("id", X.safe_add("home_goals", "away_goals").cast("int").alias("total"))


def team_match_rows(matches: DataFrame) -> DataFrame:
    """Played matches seen from each side: one row per (match, team), with null goals where the feed has none."""
    played = staging.played(matches)
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga"),
                 F.lit(True).alias("is_home")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga"),
                 F.lit(False).alias("is_home")),
    )
    return played.select(F.col("id").alias("match_id"), "league_id", "season_id", F.inline_outer(sides))


def team_season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table per season: record, goals, points and position.

    Position ranks by points, then goal difference, then goals for; equal
    teams share the smaller position. The ranking window is partitioned by
    league and season, so each table is ranked in its own task.
    """
    rows = team_match_rows(staged_matches(spark, tables_dir))
    table = rows.groupBy("league_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
        *[F.coalesce(F.sum(total), F.lit(0)).cast("long").alias(name)
          for total, name in (("gf", "goals_for"), ("ga", "goals_against"), (points("gf", "ga"), "points"))],
    )
    w = Window.partitionBy("league_id", "season_id").orderBy(
        F.col("points").desc(), (F.col("goals_for") - F.col("goals_against")).desc(), F.col("goals_for").desc()
    )
    return table.withColumn("position", F.rank().over(w).cast("int"))


def expected_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected points per team and season from resimulated outcomes, beside actual points.

    Outcome probabilities come straight from the side pmfs as columns (no grid,
    no regrouping), and are joined back to each side of the match. Matches with
    unreadable xG count in ``points`` only.
    """
    from touchline.plans.resimulation import resimulation_pmfs

    rows = team_match_rows(staged_matches(spark, tables_dir))
    probs = dist.outcome_columns(resimulation_pmfs(spark, tables_dir).where(~F.col("bad_xg")))
    joined = rows.join(probs, "match_id", "left")
    p_win = F.when(F.col("is_home"), F.col("p_home")).otherwise(F.col("p_away"))
    xp = 3 * p_win + F.col("p_draw")
    return joined.groupBy("league_id", "season_id", "team_id").agg(
        F.count("p_home").alias("matches"),
        F.coalesce(F.sum(points("gf", "ga")), F.lit(0)).cast("long").alias("points"),
        F.coalesce(F.sum(xp), F.lit(0.0)).alias("xpts"),
    )


def feed_forecast_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log loss of the feed's own win/draw/loss forecast per league season."""
    m = staging.played(staged_matches(spark, tables_dir)).where(
        F.col("forecast_h").isNotNull() & F.col("forecast_d").isNotNull() & F.col("forecast_a").isNotNull()
        & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    )
    p = (
        F.when(F.col("home_goals") > F.col("away_goals"), F.col("forecast_h"))
        .when(F.col("home_goals") == F.col("away_goals"), F.col("forecast_d"))
        .otherwise(F.col("forecast_a"))
    )
    return m.groupBy("league_id", "season_id").agg(
        F.count(F.lit(1)).alias("matches"), F.avg(log_loss(p)).alias("mean_loss")
    )


# ----------------------------------------------------------------- shots


def shots_with_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    shots = staged_shots(spark, tables_dir)
    m = staged_matches(spark, tables_dir).select(F.col("id").alias("match_id"), "league_id", "season_id")
    return shots.join(m, "match_id")


def approx_distinct_shooters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct shooters per league season (2% target error)."""
    s = shots_with_league(spark, tables_dir)
    return s.groupBy("league_id", "season_id").agg(
        F.approx_count_distinct("player_id", rsd=0.02).cast("long").alias("shooters")
    )


def xg_percentiles_by_situation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate xG quartiles per situation (null situation is its own group)."""
    s = staged_shots(spark, tables_dir).where(F.col("xg").isNotNull())
    q = F.percentile_approx("xg", [0.25, 0.5, 0.75], 10000)
    out = s.groupBy("situation").agg(F.count(F.lit(1)).alias("shots"), q.alias("q"))
    return out.select("situation", "shots", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def xg_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal rate against mean xG in ten equal-width xG bins (own goals left out)."""
    s = staged_shots(spark, tables_dir).where(
        F.col("xg").isNotNull() & (F.coalesce(F.col("result"), F.lit("")) != "OwnGoal")
    )
    b = s.withColumn("bin", X.width_bucket("xg", 0.0, 1.0, 10))
    return b.groupBy("bin").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count_if(F.col("result") == "Goal").alias("goals"),
        F.avg("xg").alias("mean_xg"),
    )


def top_last_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent actions before a shot; ties by value."""
    s = staged_shots(spark, tables_dir)
    top = reshape.column_values(s, "previous_action", 10)
    w = Window.orderBy(F.col("n").desc(), F.col("previous_action").asc())
    # The window runs over at most ten rows left by the top-k limit.
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "previous_action", F.col("n").alias("shots")
    )


SHOT_RESULTS = ("Goal", "SavedShot", "MissedShots", "BlockedShot", "ShotOnPost", "OwnGoal")


def pivot_shot_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, the count of shots of each result value as columns."""
    s = staged_shots(spark, tables_dir)
    out = reshape.pivot(s, ["match_id"], "result", SHOT_RESULTS, aliases=[v.lower() for v in SHOT_RESULTS])
    return out.select("match_id", *[F.col(v.lower()).cast("long").alias(v.lower()) for v in SHOT_RESULTS])


def unpivot_match_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged match's numeric columns as (field, value) rows."""
    m = staged_matches(spark, tables_dir)
    return reshape.unpivot(
        m, cast_to="string", exclude=["ID", "league_id", "season_id"], remove=["kickoff", "is_result", "home_team_id", "away_team_id"],
        lower_names=True,
    )


def blank_to_null_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged shot text fields with '' turned into null."""
    s = staged_shots(spark, tables_dir).select("match_id", "id", "body_part", "result", "situation", "previous_action")
    return reshape.nullcheck(s, ["body_part", "result", "situation", "previous_action"])


def shot_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable MD5 key per staged shot from match id and shot id."""
    s = staged_shots(spark, tables_dir)
    return s.select("match_id", "id", X.surrogate_key("match_id", "id").alias("shot_key"))


def shots_for_matches(spark: SparkSession, tables_dir: str, league_id: int | None = None,
                      season_id: int = 6) -> DataFrame:
    """Staged shots of the matches of one league season (default: the smallest league id)."""
    m = staged_matches(spark, tables_dir)
    if league_id is None:
        league = read_table(spark, tables_dir, "leagues").agg(F.min("league_id").alias("league_id"))
        chosen = m.join(league, "league_id", "left_semi")
    else:
        chosen = m.where(F.col("league_id") == league_id)
    ids = chosen.where(F.col("season_id") == season_id).select(F.col("id").alias("match_id"))
    shots = staged_shots(spark, tables_dir).join(ids, "match_id", "left_semi")
    return shots.select("id", "match_id", "minute", "xg", "player_id", "is_home", "result")


def payload_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches, distinct payload hashes and the latest payload's hash per match.

    Hashing first means only 32-character digests are shuffled, however large
    and however often repeated a payload is.
    """
    sf = read_table(spark, tables_dir, "shot_feeds").select(
        "match_id", "fetch_id", "fetched_at", F.md5(F.col("payload")).alias("h")
    )
    return sf.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("h").alias("distinct_payloads"),
        F.max_by("h", F.struct("fetched_at", "fetch_id")).alias("latest_hash"),
    )


def player_name_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shooter names with HTML apostrophes and ampersands decoded, and split."""
    from touchline.plans.ingest import stage_players

    p = stage_players(spark, tables_dir)
    clean = X.replace_text(X.replace_text("name", "&#039;", "'"), "&amp;", "&")
    p = p.select("id", clean.alias("clean_name"))
    return p.select(
        "id", "clean_name",
        F.split_part(F.col("clean_name"), F.lit(" "), F.lit(1)).alias("first_part"),
        X.right("clean_name", 4).alias("last_part"),
        X.text_length("clean_name").cast("int").alias("name_length"),
        X.position(" ", "clean_name").cast("int").alias("space_at"),
    )


def typed_shot_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shot fields cast from text with null on failure, and the count of failed casts."""
    shots = staging.all_valid_shots(read_table(spark, tables_dir, "shot_feeds"))
    s = F.col("s")
    typed = shots.select(
        "fetch_id",
        s["id"].alias("shot_id"),
        X.safe_cast(s["minute"], "int").alias("minute"),
        X.safe_cast(s["xG"], "double").alias("xg"),
        X.safe_cast(s["player_id"], "bigint").alias("player_id"),
        s["minute"].alias("_m"), s["xG"].alias("_x"), s["player_id"].alias("_p"),
    )
    bad = sum(
        (F.when(F.col(t).isNull() & F.col(r).isNotNull(), F.lit(1)).otherwise(F.lit(0))
         for t, r in (("minute", "_m"), ("xg", "_x"), ("player_id", "_p"))),
        F.lit(0),
    )
    return typed.select("fetch_id", "shot_id", "minute", "xg", "player_id", bad.cast("int").alias("bad"))


def haversine_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from each shot to the goal mouth, in miles and kilometres.

    Shots are those of each match's chosen payload, read from the shot feed
    alone. Pitch coordinates X, Y in 0..1 are read as degrees of latitude and
    longitude, so the distances exercise the great-circle formula over every
    shot.
    """
    parsed = staging.parse_shot_payload(chosen_shot_payloads(spark, tables_dir).select("match_id", "payload"))
    shots = staging.explode_shots(parsed, ["match_id"]).select(
        "match_id",
        F.col("s")["id"].try_cast("bigint").alias("id"),
        F.col("s")["X"].try_cast("double").alias("x"),
        F.col("s")["Y"].try_cast("double").alias("y"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return shots.select(
        "match_id", "id",
        X.haversine_distance("x", "y", F.lit(1.0), F.lit(0.5), "mi").alias("miles"),
        X.haversine_distance("x", "y", F.lit(1.0), F.lit(0.5), "km").alias("km"),
    )


# ----------------------------------------------------------------- calendars


def daily_match_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first to the last kickoff with its match counts (0 on empty days)."""
    m = staged_matches(spark, tables_dir).where(F.col("kickoff").isNotNull()).select(
        F.to_date("kickoff").alias("day"), "is_result"
    )
    per_day = m.groupBy("day").agg(F.count(F.lit(1)).alias("matches"), F.count_if("is_result").alias("played"))
    bounds = per_day.agg(F.min("day").alias("lo"), F.date_add(F.max("day"), 1).alias("hi"))
    spine = reshape.date_spine(bounds, "lo", "hi", "day", "day").select(F.to_date("day").alias("day"))
    out = spine.join(per_day, "day", "left")
    return out.select("day", F.coalesce("matches", F.lit(0)).alias("matches"), F.coalesce("played", F.lit(0)).alias("played"))


def goal_count_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers 1..max goals with how many match sides reached each count.

    Sides are first counted per goal total (a table bounded by the highest
    score); each total then adds its count to every k up to itself.
    """
    sides = team_match_rows(staged_matches(spark, tables_dir)).select("gf")
    counts = sides.groupBy("gf").agg(F.count(F.lit(1)).alias("n"))
    # Totals of 0 reach no k; sequence(1, 0) would count down, so they are left out first.
    reached = counts.where(F.col("gf") >= 1).select(F.explode(F.sequence(F.lit(1), F.col("gf"))).alias("k"), "n")
    per_k = reached.groupBy(F.col("k").cast("long").alias("generated_number")).agg(F.sum("n").alias("sides"))
    bound = counts.agg(F.greatest(F.coalesce(F.max("gf"), F.lit(1)), F.lit(1)).alias("n_max"))
    series = reshape.generate_series_from(bound, "n_max")
    out = series.join(per_k, "generated_number", "left")
    return out.select("generated_number", F.coalesce("sides", F.lit(0)).cast("long").alias("sides"))


def kickoff_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week start (Sunday), month start, quarter end, kickoff + 90 min, months since 2014."""
    m = staged_matches(spark, tables_dir)
    k = F.col("kickoff")
    return m.select(
        "id",
        X.week_start(k).alias("week_start"),
        F.trunc(k.cast("date"), "month").alias("month_start"),
        X.last_day(k, "quarter").alias("quarter_end"),
        X.dateadd("minute", 90, k).cast("timestamp_ntz").alias("plus_90_minutes"),
        X.datediff(F.lit("2014-01-01").cast("timestamp_ntz"), k, "month").cast("int").alias("months_since_2014"),
    )


# ----------------------------------------------------------------- pages and ids


def page_url_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and tracking parameters of every stored page URL."""
    p = read_table(spark, tables_dir, "feed_pages").select("page_id", "url")
    return p.select(
        "page_id",
        web.url_host("url").alias("host"),
        web.url_path("url").alias("path"),
        web.url_parameter("url", "utm_source").alias("utm_source"),
        web.url_parameter("url", "source").alias("source"),
    )


def orphan_shot_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match ids with shot fetches but no match in any match list."""
    shot_ids = read_table(spark, tables_dir, "shot_feeds").select("match_id")
    staged = staged_matches(spark, tables_dir).select(F.col("id").alias("match_id"))
    return reshape.except_rows(shot_ids, staged)


def forecast_and_shot_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match ids with both a stored forecast and a shot fetch."""
    from touchline.plans.backtest import flatten_backtest_scorelines

    forecast = flatten_backtest_scorelines(spark, tables_dir).select("match_id")
    shots = read_table(spark, tables_dir, "shot_feeds").select("match_id")
    return reshape.intersect_rows(forecast, shots)


FEED_TABLES = ("match_feeds", "shot_feeds")


def union_feed_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feed tables' metadata unioned by name, null-filled, tagged by source."""
    rels = {name: read_table(spark, tables_dir, name).drop("payload") for name in FEED_TABLES}
    out = reshape.union_relations(rels, source_column="source_relation")
    return out.select("source_relation", "fetch_id", "fetched_at", "version", "league_id", "season_id", "match_id")


def union_feeds_by_pattern(spark: SparkSession, tables_dir: str, pattern: str = "%_FEEDS",
                           exclude: str | None = None) -> DataFrame:
    """Feed tables whose names match a case-insensitive pattern, unioned by name.

    Tables are found by listing the folder. The payload column is left out;
    each row is tagged with its table name.
    """
    from touchline.sources.tables import list_tables

    names = reshape.relations_by_pattern(list_tables(spark, tables_dir), pattern, exclude)
    rels = {n: read_table(spark, tables_dir, n) for n in names}
    return reshape.union_relations(rels, exclude=["payload"], source_column="source_relation")


# ----------------------------------------------------------------- distributions


def _staged_side_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_shots(spark, tables_dir).where(F.col("is_home").isNotNull()).select("match_id", "is_home", "xg")


def side_goal_pmf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact goal distribution per match side, shots scoring independently with their xG."""
    pmf = dist.side_goal_pmf(_staged_side_shots(spark, tables_dir), ["match_id", "is_home"])
    return pmf.select("match_id", "is_home", F.col("goals").cast("int").alias("goals"), "probability")


def side_goal_cdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P(at most k goals) per match side."""
    return dist.side_goal_cdf(side_goal_pmf(spark, tables_dir), ["match_id", "is_home"])


def side_goal_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P(at least k goals) per match side, summed from the top to avoid cancellation."""
    return dist.side_goal_tail(side_goal_pmf(spark, tables_dir), ["match_id", "is_home"])


def poisson_grid_from_xg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent Poisson grid from summed shot xG per played match, cells above 0.01."""
    m = staging.played(staged_matches(spark, tables_dir))
    xg = match_xg_table(m, staged_shots(spark, tables_dir))
    return dist.poisson_grid(xg, "match_id", "home_xg", "away_xg", 0.01)


def resimulations_above(spark: SparkSession, tables_dir: str, min_probability: float = 0.01) -> DataFrame:
    """Resimulated scorelines with probability at or above the threshold, with team ids."""
    r = resimulate_matches(spark, tables_dir).where(F.col("probability") >= min_probability)
    m = staged_matches(spark, tables_dir).select(
        F.col("id").alias("match_id"), "kickoff", "home_team_id", "away_team_id"
    )
    return r.join(m, "match_id").select(
        "match_id", "kickoff", "home_team_id", "away_team_id", "home_goals", "away_goals", "probability"
    )


def chosen_payload_shot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots in each match's chosen payload (h and a lists)."""
    parsed = staging.parse_shot_payload(chosen_shot_payloads(spark, tables_dir).select("match_id", "payload"))
    n = F.coalesce(F.size("p.h"), F.lit(0)) + F.coalesce(F.size("p.a"), F.lit(0))
    return parsed.select("match_id", F.greatest(n, F.lit(0)).cast("long").alias("count"))


# ----------------------------------------------------------------- result SQL
# DuckDB statements over the landing tables stating what the reports return.

MATCH_XG_CTE = STAGED_SHOT_CTE + """,
match_xg as (
  select m.id as match_id,
         cast(coalesce(sum(case when s.is_home then 1 else 0 end), 0) as integer) as home_shots,
         cast(coalesce(sum(case when not s.is_home then 1 else 0 end), 0) as integer) as away_shots,
         coalesce(sum(case when s.is_home then s.xg end), 0.0) as home_xg,
         coalesce(sum(case when not s.is_home then s.xg end), 0.0) as away_xg
  from staged_match m left join staged_shot s on s.match_id = m.id
  group by m.id
)"""

MATCH_XG_SQL = with_staging("select * from match_xg", MATCH_XG_CTE)

SCORELINE_OUTCOME_SQL = with_staging(
    """select id as match_id, home_goals, away_goals,
       case when home_goals > away_goals then 'Home win' when home_goals = away_goals then 'Draw'
            when home_goals < away_goals then 'Away win' end as outcome
from staged_match""",
    STAGED_MATCH_CTE,
)

TOTAL_GOALS_SQL = with_staging(
    "select id, cast(coalesce(home_goals, 0) + coalesce(away_goals, 0) as integer) as total from staged_match",
    STAGED_MATCH_CTE,
)

TEAM_SIDES_CTE = """team_sides as (
  select id as match_id, league_id, season_id, home_team_id as team_id, home_goals as gf, away_goals as ga
  from staged_match where is_result
  union all
  select id, league_id, season_id, away_team_id, away_goals, home_goals
  from staged_match where is_result
)"""

TEAM_SEASON_STANDINGS_SQL = with_staging(
    """select *, cast(rank() over (partition by league_id, season_id
                               order by points desc, goals_for - goals_against desc, goals_for desc) as integer) as position
from (
  select league_id, season_id, team_id, count(*) as played,
         count(*) filter (where gf > ga) as won, count(*) filter (where gf = ga) as drawn,
         count(*) filter (where gf < ga) as lost, coalesce(sum(gf), 0) as goals_for, coalesce(sum(ga), 0) as goals_against,
         sum(case when gf > ga then 3 when gf = ga then 1 else 0 end) as points
  from team_sides group by league_id, season_id, team_id
)""",
    STAGED_MATCH_CTE, TEAM_SIDES_CTE,
)

FEED_FORECAST_LOG_LOSS_SQL = with_staging(
    """select league_id, season_id, count(*) as matches,
       avg(-ln(greatest(case when home_goals > away_goals then forecast_h when home_goals = away_goals then forecast_d
                             else forecast_a end, 1e-15))) as mean_loss
from staged_match
where is_result and forecast_h is not null and forecast_d is not null and forecast_a is not null
  and home_goals is not null and away_goals is not null
group by league_id, season_id""",
    STAGED_MATCH_CTE,
)

XG_CALIBRATION_SQL = with_staging(
    """select cast(case when xg < 0 then 0 when xg >= 1 then 11 else floor(xg * 10) + 1 end as integer) as bin,
       count(*) as shots, count(*) filter (where result = 'Goal') as goals, avg(xg) as mean_xg
from staged_shot where xg is not null and coalesce(result, '') <> 'OwnGoal'
group by 1""",
    STAGED_SHOT_CTE,
)

TOP_LAST_ACTIONS_SQL = with_staging(
    """select cast(row_number() over (order by count(*) desc, previous_action) as integer) as rank,
       previous_action, count(*) as shots
from staged_shot where previous_action is not null
group by previous_action order by shots desc, previous_action limit 10""",
    STAGED_SHOT_CTE,
)

PIVOT_SHOT_RESULTS_SQL = with_staging(
    "select match_id, " + ", ".join(
        f"sum(case when result = '{v}' then 1 else 0 end) as {v.lower()}" for v in SHOT_RESULTS
    ) + " from staged_shot group by match_id",
    STAGED_SHOT_CTE,
)

BLANK_TO_NULL_SHOTS_SQL = with_staging(
    """select match_id, id, nullif(body_part, '') as body_part, nullif(result, '') as result,
       nullif(situation, '') as situation, nullif(previous_action, '') as previous_action
from staged_shot""",
    STAGED_SHOT_CTE,
)

SHOT_SURROGATE_KEYS_SQL = with_staging(
    """select match_id, id,
       md5(coalesce(cast(match_id as varchar), '') || '-' || coalesce(cast(id as varchar), '')) as shot_key
from staged_shot""",
    STAGED_SHOT_CTE,
)

SHOTS_FOR_MATCHES_SQL = with_staging(
    """select id, match_id, minute, xg, player_id, is_home, result from staged_shot
where match_id in (select id from staged_match
                   where league_id = (select min(league_id) from leagues) and season_id = 6)""",
    STAGED_SHOT_CTE,
)

PAYLOAD_FINGERPRINTS_SQL = """select match_id, count(*) as fetches, count(distinct md5(payload)) as distinct_payloads,
       arg_max(md5(payload), fetched_at::varchar || lpad(cast(fetch_id as varchar), 20, '0')) as latest_hash
from shot_feeds group by match_id"""

PLAYER_NAME_CLEANUP_SQL = with_staging(
    """select id, clean_name, split_part(clean_name, ' ', 1) as first_part, right(clean_name, 4) as last_part,
       cast(length(clean_name) as integer) as name_length, cast(strpos(clean_name, ' ') as integer) as space_at
from (select id, replace(replace(name, '&#039;', ''''), '&amp;', '&') as clean_name from staged_player)""",
    STAGED_PLAYERS_CTE,
)

DAILY_MATCH_CALENDAR_SQL = with_staging(
    """select cast(d.day as date) as day, coalesce(c.matches, 0) as matches, coalesce(c.played, 0) as played
from (select unnest(generate_series(min(cast(kickoff as date)), max(cast(kickoff as date)), interval 1 day)) as day
      from staged_match where kickoff is not null) d
left join (select cast(kickoff as date) as day, count(*) as matches, count(*) filter (where is_result) as played
           from staged_match where kickoff is not null group by 1) c on c.day = cast(d.day as date)""",
    STAGED_MATCH_CTE,
)

GOAL_COUNT_SERIES_SQL = with_staging(
    """select g.generated_number, (select count(*) from team_sides where gf >= g.generated_number) as sides
from (select unnest(generate_series(1, greatest(coalesce(max(gf), 1), 1))) as generated_number from team_sides) g""",
    STAGED_MATCH_CTE, TEAM_SIDES_CTE,
)

KICKOFF_CALENDAR_PARTS_SQL = with_staging(
    """select id, cast(cast(kickoff as date) - cast(dayofweek(kickoff) as integer) as date) as week_start,
       cast(date_trunc('month', kickoff) as date) as month_start,
       cast(date_trunc('quarter', kickoff) + interval 3 month - interval 1 day as date) as quarter_end,
       kickoff + interval 90 minute as plus_90_minutes,
       cast((year(kickoff) - 2014) * 12 + month(kickoff) - 1 as integer) as months_since_2014
from staged_match""",
    STAGED_MATCH_CTE,
)

PAGE_URL_PARTS_SQL = """select page_id,
       split_part(split_part(regexp_replace(url, '^https?://', ''), '/', 1), '?', 1) as host,
       split_part(case when strpos(regexp_replace(url, '^https?://', ''), '/') > 0
                       then substr(regexp_replace(url, '^https?://', ''), strpos(regexp_replace(url, '^https?://', ''), '/') + 1)
                       else regexp_replace(url, '^https?://', '') end, '?', 1) as path,
       case when strpos(url, 'utm_source=') > 0 then nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') end
         as utm_source,
       case when strpos(url, 'source=') > 0 then nullif(split_part(split_part(url, 'source=', 2), '&', 1), '') end as source
from feed_pages"""

ORPHAN_SHOT_MATCHES_SQL = with_staging(
    "select match_id from shot_feeds except select id from staged_match", STAGED_MATCH_CTE,
)

UNION_FEED_METADATA_SQL = """select 'match_feeds' as source_relation, fetch_id, fetched_at, version, league_id, season_id,
       cast(null as bigint) as match_id from match_feeds
union all
select 'shot_feeds', fetch_id, fetched_at, version, null, null, match_id from shot_feeds"""

POISSON_GRID_FROM_XG_SQL = with_staging(
    """select match_id, home_goals, away_goals, probability from (
  select x.match_id, cast(h.k as integer) as home_goals, cast(a.k as integer) as away_goals,
         (case when x.home_xg = 0 then (case when h.k = 0 then 1.0 else 0.0 end)
               else exp(h.k * ln(x.home_xg) - x.home_xg - lgamma(h.k + 1)) end) *
         (case when x.away_xg = 0 then (case when a.k = 0 then 1.0 else 0.0 end)
               else exp(a.k * ln(x.away_xg) - x.away_xg - lgamma(a.k + 1)) end) as probability
  from match_xg x join staged_match m on m.id = x.match_id and m.is_result,
       range(26) h(k), range(26) a(k)
) where probability > 0.01""",
    MATCH_XG_CTE,
)


SIDE_PMF_CTE = STAGED_SHOT_CTE + """,
side_shot as (
  select match_id, is_home, xg,
         row_number() over (partition by match_id, is_home order by xg) as i
  from staged_shot
  where is_home is not null and (match_id, is_home) not in (
    select match_id, is_home from staged_shot where is_home is not null and (xg is null or xg < 0 or xg > 1))
),
side_conv as (
  select distinct match_id, is_home, 0 as j, [1.0]::double[] as pmf from side_shot
  union all
  select c.match_id, c.is_home, c.j + 1,
         list_transform(range(len(c.pmf) + 1),
                        lambda k: coalesce(c.pmf[k + 1], 0.0) * (1 - s.xg)
                                  + (case when k = 0 then 0.0 else c.pmf[k] end) * s.xg)
  from side_conv c join side_shot s on s.match_id = c.match_id and s.is_home = c.is_home and s.i = c.j + 1
),
side_pmf as (
  select match_id, is_home, unnest(pmf) as probability, cast(generate_subscripts(pmf, 1) - 1 as integer) as goals
  from (select match_id, is_home, arg_max(pmf, j) as pmf from side_conv group by match_id, is_home)
)"""

SIDE_GOAL_PMF_SQL = "with recursive " + SIDE_PMF_CTE + "\nselect match_id, is_home, goals, probability from side_pmf"

SIDE_GOAL_CDF_SQL = "with recursive " + SIDE_PMF_CTE + """
select match_id, is_home, goals,
       sum(probability) over (partition by match_id, is_home order by goals
                              rows between unbounded preceding and current row) as probability
from side_pmf"""

SIDE_GOAL_TAIL_SQL = "with recursive " + SIDE_PMF_CTE + """
select match_id, is_home, goals,
       case when goals = 0 then 1.0 else
         sum(probability) over (partition by match_id, is_home order by goals desc
                                rows between unbounded preceding and current row) end as probability
from side_pmf"""
