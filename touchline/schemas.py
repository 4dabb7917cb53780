"""Declared schemas of the raw feeds and the staged tables.

Feeds write every number as a JSON string, so payload schemas use string
leaves and values are cast after parsing. Field names are case-sensitive
(``X``, ``Y``, ``xG``).
"""

from pyspark.sql import types as T

S = T.StringType()


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


TEAM_REF = _strings("id", "title", "short_title")
SIDES = _strings("h", "a")

# One element of a league-season match list.
MATCH_ELEMENT = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("isResult", S),
        T.StructField("h", TEAM_REF),
        T.StructField("a", TEAM_REF),
        T.StructField("goals", SIDES),
        T.StructField("xG", SIDES),
        T.StructField("datetime", S),
        T.StructField("forecast", _strings("w", "d", "l")),
    ]
)
MATCH_LIST = T.ArrayType(MATCH_ELEMENT)

# Fields of one shot in a shot payload, all strings in the feed.
SHOT_FIELDS = (
    "id", "minute", "result", "X", "Y", "xG", "player", "h_a", "player_id",
    "situation", "season", "shotType", "match_id", "h_team", "a_team",
    "h_goals", "a_goals", "date", "player_assisted", "lastAction",
)
SHOT = _strings(*SHOT_FIELDS)
SHOT_PAYLOAD = T.StructType(
    [T.StructField("h", T.ArrayType(SHOT)), T.StructField("a", T.ArrayType(SHOT))]
)

# Stored fit documents, numbers kept as text and cast after parsing so that
# one oddly written number cannot void a whole document.
SCORELINE = _strings("home_goals", "away_goals", "probability")
PREDICTION = T.StructType(
    [
        T.StructField("match_id", S),
        T.StructField("scorelines", T.ArrayType(SCORELINE)),
    ]
)
FIT_DOCUMENT = T.StructType(
    [
        T.StructField("model", S),
        T.StructField(
            "parameters",
            T.StructType(
                [
                    T.StructField("time_window", S),
                    T.StructField("epsilon", S),
                    T.StructField("min_probability", S),
                    # Each entry is [key, value]; a key may itself be a JSON pair,
                    # so entries stay JSON text and are decoded afterwards.
                    T.StructField("params", T.ArrayType(T.ArrayType(S))),
                ]
            ),
        ),
        T.StructField("predictions", T.ArrayType(PREDICTION)),
    ]
)

STAGED_MATCH_COLUMNS = (
    "id", "league_id", "season_id", "kickoff", "is_result", "home_team_id",
    "away_team_id", "home_goals", "away_goals", "home_xg", "away_xg",
    "forecast_h", "forecast_d", "forecast_a",
)
STAGED_SHOT_COLUMNS = (
    "id", "match_id", "minute", "x", "y", "xg", "body_part", "result",
    "situation", "previous_action", "player_id", "is_home", "team_id",
    "opponent_id",
)

# The shot feed as landed: one row per fetch of one match's shots.
SHOT_FEEDS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("version", S),
        T.StructField("payload", S),
    ]
)
