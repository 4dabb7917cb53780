"""Data-quality checks. Each returns a one-row DataFrame with ``failures``; zero passes.

Checks are aggregates, so they combine map-side and never gather rows on
the driver. Where it helps to see why a check failed, a ``*_rows`` companion
returns the failing rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _where(df: DataFrame, condition: Column | str | None) -> DataFrame:
    if condition is None:
        return df
    return df.where(F.expr(condition) if isinstance(condition, str) else condition)


def _count_if(df: DataFrame, cond: Column) -> DataFrame:
    return df.agg(F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long").alias("failures"))


def between_0_and_1(df: DataFrame, col: str) -> DataFrame:
    """Values below 0 or above 1; nulls pass."""
    return _count_if(df, (_c(col) < 0) | (_c(col) > 1))


def not_negative(df: DataFrame, *cols: str) -> DataFrame:
    """Values below 0, summed over the columns; nulls pass."""
    total = F.lit(0)
    for c in cols:
        total = total + F.when(_c(c) < 0, F.lit(1)).otherwise(F.lit(0))
    return df.agg(F.coalesce(F.sum(total), F.lit(0)).cast("long").alias("failures"))


def not_null(df: DataFrame, cols: Sequence[str], where: Column | str | None = None) -> DataFrame:
    """Rows meeting ``where`` in which any of the columns is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | _c(c).isNull()
    return _count_if(_where(df, where), cond)


def unique(df: DataFrame, col: str, where: Column | str | None = None) -> DataFrame:
    """Number of non-null values that occur more than once (values, not rows)."""
    counts = _where(df, where).where(_c(col).isNotNull()).groupBy(col).count()
    return counts.agg(F.count_if(F.col("count") > 1).cast("long").alias("failures"))


def relationships_rows(child: DataFrame, col: str, parent: DataFrame, field: str,
                       from_condition: Column | str | None = None,
                       to_condition: Column | str | None = None) -> DataFrame:
    """Non-null child rows whose value has no parent row."""
    kids = _where(child, from_condition).where(_c(col).isNotNull())
    parents = _where(parent, to_condition).select(F.col(field).alias("_parent_key")).distinct()
    return kids.join(parents, kids[col] == parents["_parent_key"], "left_anti")


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str,
                  from_condition: Column | str | None = None,
                  to_condition: Column | str | None = None) -> DataFrame:
    return relationships_rows(child, col, parent, field, from_condition, to_condition).agg(
        F.count(F.lit(1)).cast("long").alias("failures")
    )


def accepted_range(df: DataFrame, col: str, min_value=None, max_value=None, inclusive: bool = True,
                   where: Column | str | None = None) -> DataFrame:
    """Rows outside the optional bounds; nulls pass."""
    c = _c(col)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        bad = bad | ((c > max_value) if inclusive else (c >= max_value))
    return _count_if(_where(df, where), bad)


def at_least_one(df: DataFrame, col: Column | str) -> DataFrame:
    """1 when there is no non-null value."""
    return df.agg(F.when(F.count(_c(col)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("failures"))


def not_constant(df: DataFrame, col: str) -> DataFrame:
    """1 when the non-null values have exactly one distinct value; no values passes."""
    return df.agg(
        F.when(F.count_distinct(_c(col)) == 1, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("failures")
    )


def not_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Number of distinct forbidden values present."""
    return df.where(_c(col).isin(list(values))).agg(F.count_distinct(_c(col)).cast("long").alias("failures"))


def expression_is_true(df: DataFrame, expression: Column | str, condition: Column | str | None = None) -> DataFrame:
    """Rows meeting ``condition`` where the expression is false; null passes."""
    expr = F.expr(expression) if isinstance(expression, str) else expression
    return _count_if(_where(df, condition), ~expr)


def unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of key tuples occurring more than once; nulls group together."""
    counts = df.groupBy(*cols).count()
    return counts.agg(F.count_if(F.col("count") > 1).cast("long").alias("failures"))


def _two_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row with the row counts ``a`` and ``b`` of two DataFrames.

    Both sides are reduced to constant tags and summed in one aggregate, so
    the scans read no columns and no join is needed.
    """
    tagged = a.select(F.lit(1).alias("_in_a"), F.lit(0).alias("_in_b")).unionByName(
        b.select(F.lit(0).alias("_in_a"), F.lit(1).alias("_in_b"))
    )
    return tagged.agg(
        F.coalesce(F.sum("_in_a"), F.lit(0)).cast("long").alias("a"),
        F.coalesce(F.sum("_in_b"), F.lit(0)).cast("long").alias("b"),
    )


def equal_rowcount(a: DataFrame, b: DataFrame) -> DataFrame:
    """Absolute difference of row counts."""
    return _two_counts(a, b).select(F.abs(F.col("a") - F.col("b")).cast("long").alias("failures"))


def fewer_rows_than(a: DataFrame, b: DataFrame) -> DataFrame:
    """Excess rows of ``a`` over ``b`` plus one when ``a`` is not smaller; 0 when it is."""
    return _two_counts(a, b).select(
        F.when(F.col("a") >= F.col("b"), F.col("a") - F.col("b") + 1).otherwise(F.lit(0)).cast("long").alias("failures")
    )


def equality(a: DataFrame, b: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """With distinct set differences of sizes x and y: ``x + y + |x - y|``. Duplicates are ignored."""
    if cols:
        a, b = a.select(*cols), b.select(*cols)
    n = _two_counts(a.subtract(b), b.subtract(a))
    return n.select((F.col("a") + F.col("b") + F.abs(F.col("a") - F.col("b"))).cast("long").alias("failures"))


def cardinality_equality(a: DataFrame, col: str, b: DataFrame, field: str) -> DataFrame:
    """(value, count) pairs present on only one side."""
    ca = a.groupBy(F.col(col).alias("value")).count()
    cb = b.groupBy(F.col(field).alias("value")).count()
    n = _two_counts(ca.subtract(cb), cb.subtract(ca))
    return n.select((F.col("a") + F.col("b")).cast("long").alias("failures"))


def cardinality_equality_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    """(value, count) rows present on only one side, for pairs already counted."""
    n = _two_counts(a.subtract(b), b.subtract(a))
    return n.select((F.col("a") + F.col("b")).cast("long").alias("failures"))


def exclusive_ranges_rows(df: DataFrame, lo: str, hi: str, partition_by: Sequence[str] = (),
                          gaps: str = "allowed", zero_length: bool = False) -> DataFrame:
    """Ranges breaking ``lo < hi`` (``<=`` with zero length) or the gap rule with the next range.

    ``gaps``: 'not_allowed' needs hi == next lo, 'allowed' hi <= next lo,
    'required' hi < next lo. Null bounds fail; the last range needs no
    successor. Ranges are ordered within each partition, so partition by a key
    (league, entity) to spread the work.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(lo), F.col(hi))
    nxt = F.lead(F.col(lo)).over(w)
    ranked = df.withColumn("_next_lo", nxt)
    own = (F.col(lo) <= F.col(hi)) if zero_length else (F.col(lo) < F.col(hi))
    if gaps == "not_allowed":
        link = F.col(hi) == F.col("_next_lo")
    elif gaps == "allowed":
        link = F.col(hi) <= F.col("_next_lo")
    elif gaps == "required":
        link = F.col(hi) < F.col("_next_lo")
    else:
        raise ValueError(f"gaps must be not_allowed, allowed or required, got {gaps!r}")
    ok = F.coalesce(own, F.lit(False)) & (F.col("_next_lo").isNull() | F.coalesce(link, F.lit(False)))
    return ranked.where(~ok).drop("_next_lo")


def exclusive_ranges(df: DataFrame, lo: str, hi: str, partition_by: Sequence[str] = (),
                     gaps: str = "allowed", zero_length: bool = False) -> DataFrame:
    return exclusive_ranges_rows(df, lo, hi, partition_by, gaps, zero_length).agg(
        F.count(F.lit(1)).cast("long").alias("failures")
    )


def sequential_values(df: DataFrame, col: str, interval: int = 1, datepart: str | None = None,
                      bucket_width: int = 100_000) -> DataFrame:
    """Rows (after the first in value order) not equal to the previous value plus the step.

    Values are ordered inside buckets of ``bucket_width`` steps (days for
    dates and timestamps), so the ordering window is spread over many tasks.
    The first row of a bucket takes its predecessor from the last value of
    the preceding non-empty bucket, read from a table of bucket edges that
    has one row per bucket.
    """
    v = F.col("_v")
    if datepart:
        bucket = F.floor(F.unix_date(v.cast("date")) / F.lit(bucket_width))
    else:
        bucket = F.floor(v / F.lit(bucket_width * interval))
    values = df.select(F.col(col).alias("_v")).where(v.isNotNull()).withColumn("_b", bucket)
    inside = values.withColumn("_prev", F.lag("_v").over(Window.partitionBy("_b").orderBy("_v")))
    edges = values.groupBy("_b").agg(F.max("_v").alias("_last"))
    edges = edges.select("_b", F.lag("_last").over(Window.orderBy("_b")).alias("_before"))
    joined = inside.join(edges, "_b", "left")
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    expected = F.timestamp_add(datepart.upper(), F.lit(interval), prev) if datepart else prev + F.lit(interval)
    return joined.agg(
        F.count_if(prev.isNotNull() & (F.col("_v") != expected)).cast("long").alias("failures")
    )


def recency(df: DataFrame, col: str, as_of, datepart: str, interval: int) -> DataFrame:
    """1 when no row is at or after ``as_of`` minus the interval."""
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), F.lit(as_of).cast("timestamp_ntz"))
    return df.agg(
        F.when(F.coalesce(F.max(F.col(col)) >= threshold, F.lit(False)), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("failures")
    )


def columns_equal(df: DataFrame, actual: str, expected: str) -> DataFrame:
    """Rows whose two columns differ; a null on either side passes."""
    return _count_if(df, _c(actual) != _c(expected))


def not_empty_string(df: DataFrame, col: Column | str) -> DataFrame:
    """Rows equal to ''; null passes."""
    return _count_if(df, _c(col) == "")


def match_checks(match: DataFrame, team: DataFrame) -> DataFrame:
    """The declared checks of the staged match and team tables, as report rows."""
    checks = [
        ("match", "id", "not_null", not_null(match, ["id"])),
        ("match", "id", "unique", unique(match, "id")),
        ("match", "league_id", "not_null", not_null(match, ["league_id"])),
        ("match", "season_id", "not_null", not_null(match, ["season_id"])),
        ("match", "kickoff", "not_null", not_null(match, ["kickoff"])),
        ("match", "home_team_id", "relationships", relationships(match, "home_team_id", team, "id")),
        ("match", "away_team_id", "relationships", relationships(match, "away_team_id", team, "id")),
        ("match", "home_goals", "not_null_where_played", not_null(match, ["home_goals"], "is_result")),
        ("match", "away_goals", "not_null_where_played", not_null(match, ["away_goals"], "is_result")),
        ("match", "home_goals", "not_negative", not_negative(match, "home_goals")),
        ("match", "away_goals", "not_negative", not_negative(match, "away_goals")),
        ("match", "forecast_h", "between_0_and_1", between_0_and_1(match, "forecast_h")),
        ("match", "forecast_d", "between_0_and_1", between_0_and_1(match, "forecast_d")),
        ("match", "forecast_a", "between_0_and_1", between_0_and_1(match, "forecast_a")),
        ("team", "id", "unique", unique(team, "id")),
        ("team", "id", "not_null", not_null(team, ["id"])),
    ]
    return report(checks)


def fails_between_0_and_1(col: str) -> Column:
    return (F.col(col) < 0) | (F.col(col) > 1)


def fails_not_negative(col: str) -> Column:
    return F.col(col) < 0


def fails_not_null(col: str, where: Column | None = None) -> Column:
    cond = F.col(col).isNull()
    return cond if where is None else (where & cond)


def row_checks(df: DataFrame, table: str, specs: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Many row-level checks of one table in a single aggregate.

    ``specs`` are (column, check, failure condition). The table is scanned
    once, whatever the number of checks, and the one-row result is unfolded
    into report rows.
    """
    sums = [
        F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long").alias(f"_c{i}")
        for i, (_, _, cond) in enumerate(specs)
    ]
    counts = df.agg(*sums)
    rows = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(k).alias("check_name"),
                 F.col(f"_c{i}").alias("failures"))
        for i, (c, k, _) in enumerate(specs)
    ])
    return counts.select(F.inline(rows))


def report(checks: Sequence[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """Stacks one-row check results into (table_name, column_name, check_name, failures)."""
    parts = [
        r.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(k).alias("check_name"), "failures")
        for t, c, k, r in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
