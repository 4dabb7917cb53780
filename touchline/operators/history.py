"""What was known when: versions of changing rows, and joins with the version of a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline import schemas
from touchline.operators import staging


def match_versions(match_feeds: DataFrame) -> DataFrame:
    """One row for each state of a match over the fetches that list it, with the time it held.

    Of fetches at the same time the largest ``fetch_id`` counts. A version
    starts where a typed column differs from the fetch before; ``valid_to`` is
    the start of the next one, null for the latest. A match missing from a later
    list keeps its version. The order in which rows landed does not matter.
    """
    elements = staging.match_elements(match_feeds).select(
        staging.try_cast(F.col("m")["id"], "bigint").alias("id"), "fetched_at",
        F.struct("fetch_id", "m", "league_id", "season_id").alias("v"),
    ).where(F.col("id").isNotNull())
    fetched = elements.groupBy("id", "fetched_at").agg(F.max("v").alias("v"))
    typed = fetched.select("id", F.col("fetched_at").alias("valid_from"), F.col("v.league_id").alias("league_id"),
                           F.col("v.season_id").alias("season_id"), *staging.typed_match("v.m"))
    columns = [c for c in schemas.STAGED_MATCH_COLUMNS if c != "id"]
    in_time = Window.partitionBy("id").orderBy("valid_from")
    before = F.lag(F.struct(*columns)).over(in_time)
    changed = typed.withColumn("_changed", before.isNull() | ~before.eqNullSafe(F.struct(*columns))).where("_changed")
    return changed.select("id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), *columns)


def known_at(moments: DataFrame, versions: DataFrame, keys: Sequence[str], at: str = "known_at") -> DataFrame:
    """For every moment, all versions of its ``keys`` that were valid then.

    A version counts from ``valid_from`` on and until just before ``valid_to``.
    Rows that share a key are compared with the moment one by one, of which
    those of the same id but another time are few.
    """
    valid = (F.col("valid_from") <= F.col(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(at)))
    return moments.join(versions, list(keys)).where(valid).drop("valid_from", "valid_to")


def join_as_of(points: DataFrame, history: DataFrame, keys: Sequence[str], at: str, time: str, order: Sequence[str] = ()) -> DataFrame:
    """Every row of ``points`` with the latest row of ``history`` for its keys whose ``time`` is not after ``at``.

    ``order`` breaks ties of time, the greatest last. The history's other
    columns are added, null where there was nothing yet. Each day of a key is
    first reduced to its last row, so a key with very many rows is neither
    sorted nor held in one task; only points look into the rows of their own
    day.
    """
    keys, order = list(keys), list(order)
    added = [c for c in history.columns if c not in keys and c != time]
    latest = F.struct(F.col(time).alias("_time"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[c for c in added if c not in order])
    past = history.where(F.col(time).isNotNull()).select(*keys, F.to_date(time).alias("_day"), latest.alias("_row"))
    asked = points.select(F.struct("*").alias("_point"), *keys, F.to_date(at).alias("_day"), F.col(at).alias("_at"))

    days = past.groupBy(*keys, "_day").agg(F.max("_row").alias("_row"))
    marks = days.withColumn("_asked", F.lit(False)).unionByName(
        asked.select(*keys, "_day").distinct().withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    marks = marks.withColumn("_day_number", F.unix_date("_day"))
    before = Window.partitionBy(*keys).orderBy("_day_number").rangeBetween(Window.unboundedPreceding, -1)
    earlier = marks.withColumn("_earlier", F.max("_row").over(before)).where("_asked").select(*keys, "_day", "_earlier")

    same_day = asked.join(past, [*keys, "_day"]).where(F.col("_row._time") <= F.col("_at"))
    same_day = same_day.groupBy(*keys, "_day", "_at").agg(F.max("_row").alias("_same"))
    found = asked.join(earlier, [*keys, "_day"], "left").join(same_day, [*keys, "_day", "_at"], "left")
    row = F.coalesce("_same", "_earlier")

    def value(c: str) -> Column:
        return row[f"_o{order.index(c)}" if c in order else c].alias(c)

    return found.select("_point.*", *[value(c) for c in added])
