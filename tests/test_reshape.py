"""Reshaping, generators and set operations against their golden values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.operators import reshape as R


def test_pivot_fills_zero(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red")], "size string, color string")
    out = {r["size"]: (r["red"], r["blue"]) for r in R.pivot(df, ["size"], "color", ["red", "blue"]).collect()}
    assert out == {"S": (1, 1), "M": (1, 0)}


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2017, 1, 1), "active", "a", True), (2, dt.date(2017, 1, 2), None, "b", False),
         (3, dt.date(2017, 1, 3), "churned", "c", None)],
        "customer_id int, created_at date, status string, segment string, is_updated boolean",
    )
    out = R.unpivot(df, exclude=["CUSTOMER_ID", "created_at"], remove=["segment"])
    assert out.count() == 6
    assert out.where(F.col("value").isNull()).count() == 2
    assert set(out.columns) == {"customer_id", "created_at", "field_name", "value"}


def test_union_relations(spark):
    a = spark.createDataFrame([(1, "drew", 6), (2, "bob", 8), (3, "alice", 3)], "id int, name string, favorite_number int")
    b = spark.createDataFrame([(4, "green", "7"), (5, "pink", "8")], "id int, favorite_color string, favorite_number string")
    out = R.union_relations({"a": a, "b": b})
    assert out.count() == 5
    types = dict(out.dtypes)
    assert types["favorite_number"] == "string" and types["id"] == "int"
    assert out.where(F.col("favorite_color").isNull()).count() == 3
    with pytest.raises(ValueError):
        R.union_relations({"a": a}, include=["id"], exclude=["name"])


def test_relations_by_pattern():
    names = ["match_feeds", "shot_feeds", "feed_pages", "Events_1", "events_2", "other"]
    assert R.relations_by_pattern(names, "%_FEEDS") == ["match_feeds", "shot_feeds"]
    assert R.relations_by_prefix(names, "events") == ["Events_1", "events_2"]
    assert R.relations_by_pattern(names, "%feed%", exclude="feed_%") == ["match_feeds", "shot_feeds"]


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (3,)], "x int")
    b = spark.createDataFrame([(2,), (4,)], "x int")
    assert sorted(r.x for r in R.except_rows(a, b).collect()) == [1, 3]
    assert [r.x for r in R.intersect_rows(a, b).collect()] == [2]


def test_series_and_spine(spark):
    assert [r[0] for r in R.generate_series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        R.generate_series(spark, 0)
    bounds = spark.createDataFrame([(dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 10))], "lo timestamp_ntz, hi timestamp_ntz")
    days = [r[0] for r in R.date_spine(bounds, "lo", "hi", "day").orderBy("date_day").collect()]
    assert len(days) == 9 and days[0] == dt.datetime(2018, 1, 1) and days[-1] == dt.datetime(2018, 1, 9)
    reversed_bounds = bounds.select(F.col("hi").alias("lo"), F.col("lo").alias("hi"))
    assert R.date_spine(reversed_bounds, "lo", "hi", "day").count() == 0


def test_column_values_top_k(spark):
    df = spark.createDataFrame([(v,) for v in "aabbbcd"] + [(None,)], "v string")
    assert [r.v for r in R.column_values(df, "v", 3).collect()] == ["b", "a", "c"]


def test_star_nullcheck_group_by(spark):
    df = spark.createDataFrame([("", "x", 1), ("y", "", 2)], "a string, b string, c int")
    assert R.star(df, ["B"]).columns == ["a", "c"]
    out = R.nullcheck(df).collect()
    assert out[0]["a"] is None and out[1]["b"] is None and out[0]["b"] == "x"
    assert R.group_by_first(df, 1).count().count() == 2
