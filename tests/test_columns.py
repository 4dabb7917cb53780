"""Column helpers against their golden values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.functions import columns as X


def _one(spark, expr, schema="x int", row=(1,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_surrogate_key_and_hash(spark):
    df = spark.createDataFrame([("a", None, "c")], "a string, b string, c string")
    assert df.select(X.surrogate_key("a", "b", "c")).first()[0] == "c5fd1b92380c6222ab0ef67839208624"
    assert df.select(X.hash_text("b")).first()[0] is None


def test_safe_add(spark):
    df = spark.createDataFrame([(None, None, None), (1, None, 2)], "a int, b int, c int")
    assert [r[0] for r in df.select(X.safe_add("a", "b", "c")).collect()] == [0, 3]


def test_haversine(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    km = df.select(X.haversine_distance("a", "b", "c", "d", "km")).first()[0]
    mi = df.select(X.haversine_distance("a", "b", "c", "d")).first()[0]
    assert round(km) == 430 and round(mi) == 267
    with pytest.raises(ValueError):
        X.haversine_distance("a", "b", "c", "d", "ft")


def test_width_bucket(spark):
    df = spark.createDataFrame([(190000.0,), (400000.0,), (610000.0,)], "x double")
    got = [r[0] for r in df.select(X.width_bucket("x", 200000, 600000, 4)).collect()]
    assert got == [0, 3, 5]


def test_datediff_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 23, 59, 59, 999999), dt.datetime(2019, 1, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    parts = ["year", "quarter", "month", "week", "day", "hour", "minute", "second", "millisecond", "microsecond"]
    got = df.select(*[X.datediff("a", "b", p).alias(p) for p in parts]).first().asDict()
    assert got == {"year": 1, "quarter": 1, "month": 1, "week": 0, "day": 1, "hour": 1, "minute": 1, "second": 1,
                   "millisecond": 1, "microsecond": 1}
    # 2019-01-05 is a Saturday and 2019-01-06 a Sunday: one week boundary.
    weeks = spark.createDataFrame([(dt.date(2019, 1, 5), dt.date(2019, 1, 6))], "a date, b date")
    assert weeks.select(X.datediff("a", "b", "week")).first()[0] == 1


def test_last_day_and_week_start(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 2),)], "d date")
    r = df.select(X.last_day("d", "quarter"), X.last_day("d", "month"), X.last_day("d", "year"), X.week_start("d")).first()
    assert tuple(r) == (dt.date(2018, 3, 31), dt.date(2018, 1, 31), dt.date(2018, 12, 31), dt.date(2017, 12, 31))


def test_text_helpers(spark):
    df = spark.createDataFrame([("a", None, "2018/01/01/blog")], "a string, b string, p string")
    r = df.select(
        X.concat_skip_nulls("a", "b"), X.position("/", "p"), X.right("p", 4), X.split_part("p", "/", 2),
        X.replace_text("p", "/", "-"), X.text_length("p"), X.safe_cast(F.lit("x1"), "int"),
        X.cast_bool_to_text(F.lit(True)), X.nullif_blank(F.lit("")),
    ).first()
    assert tuple(r) == ("a", 5, "blog", "01", "2018-01-01-blog", 15, None, "true", None)


def test_dateadd_and_trunc(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 31, 10, 30),)], "t timestamp_ntz")
    r = df.select(X.dateadd("month", 1, "t"), X.dateadd("minute", 90, "t"), X.date_trunc("month", "t")).first()
    assert r[0] == dt.datetime(2020, 2, 29, 10, 30)
    assert r[1] == dt.datetime(2020, 1, 31, 12, 0)
    assert r[2] == dt.datetime(2020, 1, 1)


def test_haversine_query_matches_formula(spark, sf001):
    import math

    from touchline.plans import reports

    rows = reports.haversine_distance(spark, sf001).limit(50).collect()
    assert rows
    for r in rows:
        assert r.km == pytest.approx(r.miles * 1.60934, rel=1e-12)
        assert r.miles >= 0 and not math.isnan(r.miles)


def test_query_time_helpers(spark):
    r = spark.range(1).select(X.local_timestamp().alias("l"), X.utc_timestamp().alias("u")).first()
    assert isinstance(r.l, dt.datetime) and isinstance(r.u, dt.datetime)
    assert abs((r.l - r.u).total_seconds()) <= 14 * 3600
