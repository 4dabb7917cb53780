"""Reshaping, generators and set operations over DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pivot(df: DataFrame, group_by: Sequence[str], col: str, values: Sequence, agg: str = "sum",
          cmp: str = "=", prefix: str = "", suffix: str = "", then_value=1, else_value=0,
          aliases: Sequence[str] | None = None) -> DataFrame:
    """One aggregated column per value: ``agg(case when col cmp v then .. else .. end)``.

    Unlike ``GroupedData.pivot(..).count()``, a value that never occurs gives
    ``else_value`` (0 by default), not null.
    """
    ops = {"=": lambda c, v: c == v, "!=": lambda c, v: c != v, "<": lambda c, v: c < v,
           ">": lambda c, v: c > v, "<=": lambda c, v: c <= v, ">=": lambda c, v: c >= v}
    aggs = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "count": F.count}
    names = list(aliases) if aliases else [f"{prefix}{v}{suffix}" for v in values]
    exprs = [
        aggs[agg](F.when(ops[cmp](F.col(col), F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))).alias(name)
        for v, name in zip(values, names)
    ]
    return df.groupBy(*group_by).agg(*exprs)


def unpivot(df: DataFrame, cast_to: str = "string", exclude: Iterable[str] = (), remove: Iterable[str] = (),
            field_name: str = "field_name", value_name: str = "value", lower_names: bool = False) -> DataFrame:
    """Wide to long. ``exclude`` columns stay as ids, ``remove`` columns are dropped.

    Both lists match column names case-insensitively. Every other column is
    cast to ``cast_to`` and becomes a (field, value) row; nulls are kept.
    """
    ex = {c.lower() for c in exclude}
    rm = {c.lower() for c in remove}
    ids = [c for c in df.columns if c.lower() in ex]
    fields = [c for c in df.columns if c.lower() not in ex and c.lower() not in rm]
    rows = F.array(*[
        F.struct(F.lit(c.lower() if lower_names else c).alias(field_name), F.col(c).cast(cast_to).alias(value_name))
        for c in fields
    ])
    return df.select(*ids, F.inline(rows))


def _widest(types: list[T.DataType]) -> T.DataType:
    if any(isinstance(t, T.StringType) for t in types):
        return T.StringType()
    return types[0]


def union_relations(relations: dict[str, DataFrame], include: Sequence[str] | None = None,
                    exclude: Sequence[str] | None = None, column_override: dict[str, str] | None = None,
                    source_column: str = "_source_relation") -> DataFrame:
    """Union all by column name, null-filled, each row tagged with its relation name.

    Column names match case-insensitively; the first-seen type of a column wins,
    except that text beats any other type. ``include`` and ``exclude`` cannot
    both be given.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, list[T.DataType]] = {}
    for df in relations.values():
        for f in df.schema.fields:
            key = f.name.lower()
            if include and key not in {c.lower() for c in include}:
                continue
            if exclude and key in {c.lower() for c in exclude}:
                continue
            if key not in types:
                order.append(key)
                types[key] = []
            types[key].append(f.dataType)
    target = {k: (T._parse_datatype_string(override[k]) if k in override else _widest(v)) for k, v in types.items()}
    parts = []
    for name, df in relations.items():
        present = {c.lower(): c for c in df.columns}
        cols = [F.lit(name).alias(source_column)]
        for k in order:
            src = F.col(present[k]) if k in present else F.lit(None)
            cols.append(src.cast(target[k]).alias(k))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relations_by_pattern(names: Iterable[str], pattern: str, exclude: str | None = None) -> list[str]:
    """Names matching a SQL LIKE pattern case-insensitively (``%`` and ``_``), minus ``exclude``."""
    def like(p: str) -> re.Pattern:
        body = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in p)
        return re.compile(f"^{body}$", re.IGNORECASE)

    inc = like(pattern)
    exc = like(exclude) if exclude else None
    return sorted(n for n in names if inc.match(n) and not (exc and exc.match(n)))


def relations_by_prefix(names: Iterable[str], prefix: str, exclude: str | None = None) -> list[str]:
    """Names starting with ``prefix`` case-insensitively, minus ``exclude``."""
    return relations_by_pattern(names, prefix.replace("%", r"\%") + "%", exclude)


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b``."""
    return a.subtract(b)


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows in both."""
    return a.intersect(b)


def generate_series(spark: SparkSession, upper_bound: int | Column, name: str = "generated_number") -> DataFrame:
    """``generated_number`` 1..n.

    ``upper_bound`` may be a one-row DataFrame column expression computed by
    Spark; in that case use :func:`generate_series_from`.
    """
    n = int(upper_bound)
    if n <= 0:
        raise ValueError("upper bound must be positive")
    return spark.range(1, n + 1).select(F.col("id").alias(name))


def generate_series_from(bound: DataFrame, bound_col: str, name: str = "generated_number") -> DataFrame:
    """1..n where n is the value of ``bound_col`` in each row of ``bound``, kept in Spark."""
    return bound.select(F.explode(F.sequence(F.lit(1).cast("long"), F.col(bound_col).cast("long"))).alias(name))


def date_spine(bounds: DataFrame, start: str, end: str, datepart: str = "day", name: str = "date_day") -> DataFrame:
    """Periods from ``start`` up to, not including, ``end``, per row of ``bounds``.

    The number of periods is the boundary count between the two, so reversed
    bounds give no rows (unlike ``sequence``, which counts down).
    """
    from touchline.functions.columns import datediff

    n = datediff(F.col(start), F.col(end), datepart)
    steps = bounds.select(F.col(start).alias("_start"), n.alias("_n")).where(F.col("_n") > 0)
    idx = steps.select("_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("_i"))
    return idx.select(F.timestamp_add(datepart.upper(), F.col("_i"), F.col("_start")).alias(name))


def column_values(df: DataFrame, col: str, max_records: int | None = None) -> DataFrame:
    """Distinct values by descending frequency, ties by ascending value, top ``max_records``."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.orderBy(F.col("n").desc(), F.col(col).asc())
    return ranked.limit(max_records) if max_records else ranked


def star(df: DataFrame, except_cols: Iterable[str] = ()) -> DataFrame:
    """All columns but the named ones (case-insensitive)."""
    drop = {c.lower() for c in except_cols}
    return df.select(*[c for c in df.columns if c.lower() not in drop])


def nullcheck(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Empty strings to null in the chosen (or all) string columns."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    chosen = set(cols) if cols is not None else strings
    return df.select(*[
        F.when(F.col(c) != "", F.col(c)).alias(c) if c in chosen and c in strings else F.col(c)
        for c in df.columns
    ])


def group_by_first(df: DataFrame, n: int):
    """Grouping on the first ``n`` columns."""
    return df.groupBy(*df.columns[:n])
