"""General column helpers with warehouse-neutral semantics.

All are native Spark expressions; none is a Python UDF. Each documents where
its meaning differs from Spark's built-in of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles used by the great-circle distance, and miles to kilometres.
EARTH_RADIUS_MILES = 3961
KM_PER_MILE = 1.60934

MICROS_PER = {
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}
MONTHS_PER = {"month": 1, "quarter": 3, "year": 12}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 hex of the values' text joined by '-', null written as ''.

    Doubles print in Spark's form (``1.0E7``), so prefer integer or string keys.
    """
    parts = [F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def hash_text(col: Column | str) -> Column:
    """MD5 hex of the value's text; null stays null."""
    return F.md5(_c(col).cast("string"))


def safe_add(*cols: Column | str) -> Column:
    """Sum with each null counted as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(_c(c), F.lit(0))
    return total


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance with a 3961-mile radius, in miles or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', got {unit!r}")
    la1, lo1, la2, lo2 = (_c(x).cast("double") for x in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin(F.radians((la2 - la1) / 2)), 2) + F.cos(F.radians(la1)) * F.cos(
        F.radians(la2)
    ) * F.pow(F.sin(F.radians((lo2 - lo1) / 2)), 2)
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(h))
    return miles * KM_PER_MILE if unit == "km" else miles


def width_bucket(x, lo, hi, n) -> Column:
    """Standard equal-width bucket: 0 below ``lo``, n + 1 at or above ``hi``."""
    def as_col(v):
        return _c(v) if isinstance(v, (Column, str)) else F.lit(v)

    return F.width_bucket(as_col(x).cast("double"), as_col(lo).cast("double"),
                          as_col(hi).cast("double"), as_col(n).cast("long")).cast("int")


def dateadd(part: str, n, ts: Column | str) -> Column:
    """``ts`` plus ``n`` units of ``part`` (year ... microsecond)."""
    amount = _c(n) if isinstance(n, (Column, str)) else F.lit(n)
    return F.timestamp_add(part.upper(), amount, _c(ts))


def _day_number(c: Column) -> Column:
    return F.unix_date(c.cast("date"))


def _time_of_day_micros(c: Column) -> Column:
    ts = c.cast("timestamp_ntz")
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with microsecond fraction
    return (
        F.hour(ts).cast("long") * MICROS_PER["hour"]
        + F.minute(ts).cast("long") * MICROS_PER["minute"]
        + (seconds * 1_000_000).cast("long")
    )


def week_start(col: Column | str) -> Column:
    """The Sunday on or before the date."""
    d = _c(col).cast("date")
    return F.date_sub(d, F.dayofweek(d) - 1)


def datediff(first: Column | str, second: Column | str, part: str) -> Column:
    """Number of ``part`` boundaries crossed from ``first`` to ``second``.

    Unlike Spark's ``timestampdiff``, which counts whole elapsed units, this
    counts calendar boundaries: one microsecond across New Year is one year.
    Weeks start on Sunday.
    """
    a, b = _c(first), _c(second)
    part = part.lower()
    if part in MONTHS_PER:
        def months(c):
            return F.year(c) * 12 + F.month(c) - 1

        return (F.floor(months(b) / MONTHS_PER[part]) - F.floor(months(a) / MONTHS_PER[part])).cast("long")
    if part == "day":
        return (_day_number(b) - _day_number(a)).cast("long")
    if part == "week":
        return (F.datediff(week_start(b), week_start(a)) / 7).cast("long")
    if part in MICROS_PER:
        unit = MICROS_PER[part]
        def total(c):
            return _day_number(c).cast("long") * 86_400_000_000 + _time_of_day_micros(c)

        return (F.floor(total(b) / unit) - F.floor(total(a) / unit)).cast("long")
    raise ValueError(f"unsupported date part {part!r}")


def date_trunc(part: str, ts: Column | str) -> Column:
    """Start of the period as a timestamp without zone."""
    return F.date_trunc(part, _c(ts).cast("timestamp_ntz")).cast("timestamp_ntz")


def last_day(col: Column | str, part: str = "month") -> Column:
    """Last date of the month, quarter or year holding the date."""
    months = MONTHS_PER.get(part.lower())
    if months is None:
        raise ValueError(f"unsupported date part {part!r}")
    d = _c(col).cast("date")
    return F.date_sub(F.add_months(F.trunc(d, part.lower()), months), 1)


def local_timestamp() -> Column:
    """Query time in the session time zone, without zone."""
    return F.localtimestamp()


def utc_timestamp() -> Column:
    """Query time in UTC, without zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def concat_skip_nulls(*cols: Column | str) -> Column:
    """Concatenation that skips nulls (Spark's ``concat`` returns null instead)."""
    return F.concat_ws("", *[_c(c) for c in cols])


def text_length(col: Column | str) -> Column:
    """Number of characters (code points)."""
    return F.char_length(_c(col))


def position(sub: str, col: Column | str) -> Column:
    """1-based index of the literal ``sub`` in the text; 0 when absent."""
    return F.locate(sub, _c(col))


def replace_text(col: Column | str, old: str, new: str) -> Column:
    """Literal replacement of every occurrence."""
    return F.replace(_c(col), F.lit(old), F.lit(new))


def right(col: Column | str, n: int) -> Column:
    """Last ``n`` characters."""
    return F.right(_c(col), F.lit(n))


def split_part(col: Column | str, delimiter: str, n: int) -> Column:
    """The nth field (1-based) split on a literal delimiter."""
    return F.split_part(_c(col), F.lit(delimiter), F.lit(n))


def safe_cast(col: Column | str, type_name: str) -> Column:
    """Cast that gives null instead of failing."""
    return _c(col).try_cast(type_name)


def cast_bool_to_text(col: Column | str) -> Column:
    """'true', 'false' or null."""
    return _c(col).cast("string")


def nullif_blank(col: Column | str) -> Column:
    """Null where the text is exactly ''."""
    c = _c(col)
    return F.when(c != "", c)
