"""Flattening of raw feed payloads into typed staged tables.

Every choice of "the latest" row is a grouped ``max`` over a struct that puts
the ordering fields first. That aggregate combines map-side, so a match that
is re-fetched thousands of times reaches the shuffle as one row per task
instead of as a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas


def try_cast(col: Column | str, type_name: str) -> Column:
    """Cast that yields null when the text is not a valid value of the type."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(type_name)


def is_json_object(payload: Column) -> Column:
    """True when the text is one complete JSON object.

    ``json_object_keys`` is null for truncated text and for JSON that is not an
    object, but reads no further than the object's end.
    """
    return F.json_object_keys(payload).isNotNull() & is_one_json_value(payload)


def is_one_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value: followed by another, it makes an array of two."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))


# ---------------------------------------------------------------- match lists


def match_elements(match_feeds: DataFrame) -> DataFrame:
    """One row per element of every match-list payload, with its fetch keys.

    Columns: fetch_id, league_id, season_id, fetched_at, pos, m (the parsed
    element, string leaves).
    """
    parsed = match_feeds.select(
        "fetch_id",
        "league_id",
        "season_id",
        "fetched_at",
        F.from_json("payload", schemas.MATCH_LIST).alias("elements"),
    )
    # Outer generators with a position test keep explode's rows without the
    # size() filter Catalyst would otherwise infer, which re-parses the payload.
    return parsed.select(
        "fetch_id", "league_id", "season_id", "fetched_at",
        F.posexplode_outer("elements").alias("pos", "m"),
    ).where(F.col("pos").isNotNull() & F.col("m").isNotNull())


def typed_match(m: str = "m") -> list[Column]:
    """Typed columns of a parsed match element, apart from its id."""
    e = F.col(m)
    return [
        try_cast(e["datetime"], "timestamp_ntz").alias("kickoff"),
        (F.lower(F.trim(e["isResult"])) == "true").alias("is_result"),
        try_cast(e["h"]["id"], "bigint").alias("home_team_id"),
        try_cast(e["a"]["id"], "bigint").alias("away_team_id"),
        try_cast(e["goals"]["h"], "int").alias("home_goals"),
        try_cast(e["goals"]["a"], "int").alias("away_goals"),
        try_cast(e["xG"]["h"], "double").alias("home_xg"),
        try_cast(e["xG"]["a"], "double").alias("away_xg"),
        try_cast(e["forecast"]["w"], "double").alias("forecast_h"),
        try_cast(e["forecast"]["d"], "double").alias("forecast_d"),
        try_cast(e["forecast"]["l"], "double").alias("forecast_a"),
    ]


def stage_matches(match_feeds: DataFrame) -> DataFrame:
    """One typed row per match id over all match-list fetches.

    The element comes from the fetch with the latest ``fetched_at`` (ties to the
    larger ``fetch_id``); a match unplayed in its latest fetch stays unplayed.
    An element repeated inside one payload counts once.
    """
    elements = match_elements(match_feeds).select(
        try_cast(F.col("m")["id"], "bigint").alias("id"),
        F.struct("fetched_at", "fetch_id", "m", "league_id", "season_id").alias("v"),
    ).where(F.col("id").isNotNull())
    latest = elements.groupBy("id").agg(F.max("v").alias("v"))
    typed = latest.select(
        "id",
        F.col("v.league_id").alias("league_id"),
        F.col("v.season_id").alias("season_id"),
        *typed_match("v.m"),
    )
    return typed.select(*schemas.STAGED_MATCH_COLUMNS)


def played(matches: DataFrame) -> DataFrame:
    """Staged matches with a result."""
    return matches.where(F.col("is_result"))


def stage_teams(match_feeds: DataFrame) -> DataFrame:
    """One row per team id with the title of its latest appearance.

    Latest means the match with the latest kickoff; ties go to the latest
    fetch, then the larger fetch id, then the greatest title. Titles are kept
    as given (trailing spaces and Unicode form included).
    """
    e = match_elements(match_feeds)
    kickoff = try_cast(F.col("m")["datetime"], "timestamp_ntz")
    sides = e.select(
        F.explode_outer(F.array(F.col("m")["h"], F.col("m")["a"])).alias("t"),
        kickoff.alias("kickoff"),
        "fetched_at",
        "fetch_id",
    )
    keyed = sides.select(
        try_cast(F.col("t")["id"], "bigint").alias("id"),
        F.struct(
            "kickoff", "fetched_at", "fetch_id",
            F.col("t")["title"].alias("title"),
            F.col("t")["short_title"].alias("short_title"),
        ).alias("v"),
    ).where(F.col("id").isNotNull())
    best = keyed.groupBy("id").agg(F.max("v").alias("v"))
    return best.select("id", F.col("v.title").alias("title"), F.col("v.short_title").alias("short_title"))


def stage_dimension(df: DataFrame, id_col: str) -> DataFrame:
    """Copy of a raw dimension table (leagues, seasons) as ``id, name``."""
    return df.select(F.col(id_col).alias("id"), F.col("name"))


# ---------------------------------------------------------------- shot payloads


def mark_valid_payloads(shot_feeds: DataFrame) -> DataFrame:
    """Adds ``is_valid``: the payload is one complete JSON object."""
    return shot_feeds.withColumn("is_valid", F.coalesce(is_json_object(F.col("payload")), F.lit(False)))


def quarantine_shot_feeds(shot_feeds: DataFrame) -> DataFrame:
    """Rows whose payload is not a readable JSON object, with a reason."""
    marked = mark_valid_payloads(shot_feeds)
    reason = (
        F.when(F.col("payload").isNull(), F.lit("payload is null"))
        .when(F.trim(F.col("payload")) == "", F.lit("payload is empty"))
        .otherwise(F.lit("payload is not a complete JSON object"))
    )
    return marked.where(~F.col("is_valid")).select(
        "fetch_id", "match_id", "fetched_at", reason.alias("reason")
    )


def choose_shot_payloads(shot_feeds: DataFrame) -> DataFrame:
    """The latest valid payload per match: latest ``fetched_at``, then larger ``fetch_id``.

    Invalid payloads are never chosen. Columns: match_id, fetch_id, fetched_at,
    payload.
    """
    valid = mark_valid_payloads(
        shot_feeds.select("fetch_id", "match_id", "fetched_at", "payload")
    ).where(F.col("is_valid") & F.col("match_id").isNotNull())
    best = valid.groupBy("match_id").agg(
        F.max(F.struct("fetched_at", "fetch_id", "payload")).alias("v")
    )
    return best.select(
        "match_id",
        F.col("v.fetch_id").alias("fetch_id"),
        F.col("v.fetched_at").alias("fetched_at"),
        F.col("v.payload").alias("payload"),
    )


def parse_shot_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Replaces the payload text with its parsed ``p`` struct of ``h`` and ``a`` lists."""
    return df.withColumn("p", F.from_json(F.col(payload), schemas.SHOT_PAYLOAD)).drop(payload)


def explode_shots(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per shot of the ``h`` and ``a`` lists, with ``list_side`` 'h' or 'a'.

    A missing list contributes no rows.
    """
    sides = parsed.select(
        *keep,
        F.explode_outer(
            F.array(
                F.struct(F.lit("h").alias("side"), F.col("p.h").alias("shots")),
                F.struct(F.lit("a").alias("side"), F.col("p.a").alias("shots")),
            )
        ).alias("l"),
    )
    shots = sides.select(*keep, F.col("l.side").alias("list_side"), F.posexplode_outer("l.shots").alias("_pos", "s"))
    return shots.where(F.col("_pos").isNotNull()).drop("_pos")


def typed_shot_columns(s: str = "s") -> list[Column]:
    e = F.col(s)
    return [
        try_cast(e["id"], "bigint").alias("id"),
        try_cast(e["minute"], "int").alias("minute"),
        try_cast(e["X"], "double").alias("x"),
        try_cast(e["Y"], "double").alias("y"),
        try_cast(e["xG"], "double").alias("xg"),
        e["shotType"].alias("body_part"),
        e["result"].alias("result"),
        e["situation"].alias("situation"),
        e["lastAction"].alias("previous_action"),
        try_cast(e["player_id"], "bigint").alias("player_id"),
        F.when(e["h_a"] == "h", F.lit(True)).when(e["h_a"] == "a", F.lit(False)).alias("is_home"),
    ]


def stage_shots(chosen_payloads: DataFrame, matches: DataFrame) -> DataFrame:
    """One typed row per shot of each match's chosen payload.

    ``match_id`` comes from the feed row. ``team_id`` and ``opponent_id`` come
    from the staged match by ``is_home``; both are null for shots of matches
    that are not staged and for shots with no side.
    """
    shots = explode_shots(parse_shot_payload(chosen_payloads.select("match_id", "payload")), ["match_id"])
    typed = shots.select("match_id", *typed_shot_columns())
    teams = matches.select(
        F.col("id").alias("match_id"), "home_team_id", "away_team_id"
    )
    joined = typed.join(teams, "match_id", "left")
    team = F.when(F.col("is_home"), F.col("home_team_id")).when(~F.col("is_home"), F.col("away_team_id"))
    opponent = F.when(F.col("is_home"), F.col("away_team_id")).when(~F.col("is_home"), F.col("home_team_id"))
    return joined.select(
        *[c for c in schemas.STAGED_SHOT_COLUMNS if c not in ("team_id", "opponent_id")],
        team.alias("team_id"),
        opponent.alias("opponent_id"),
    )


def all_valid_shots(shot_feeds: DataFrame) -> DataFrame:
    """Every shot of every valid payload (all fetches, not only the chosen one)."""
    valid = mark_valid_payloads(shot_feeds.select("fetch_id", "match_id", "payload")).where("is_valid")
    return explode_shots(parse_shot_payload(valid.drop("is_valid")), ["fetch_id", "match_id"])


def stage_players(shot_feeds: DataFrame) -> DataFrame:
    """One row per player id, named by the shot with the latest date (ties: greatest name)."""
    shots = all_valid_shots(shot_feeds).select(
        try_cast(F.col("s")["player_id"], "bigint").alias("id"),
        F.struct(
            try_cast(F.col("s")["date"], "timestamp_ntz").alias("date"),
            F.col("s")["player"].alias("name"),
        ).alias("v"),
    ).where(F.col("id").isNotNull())
    best = shots.groupBy("id").agg(F.max("v").alias("v"))
    return best.select("id", F.col("v.name").alias("name"))
