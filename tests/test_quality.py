"""Each data check passes on clean input and fails on a built failing input."""

from __future__ import annotations

import datetime as dt

from touchline.operators import quality as Q


def _f(df) -> int:
    return df.first()["failures"]


def test_between_0_and_1(spark):
    ok = spark.createDataFrame([(0.0,), (1.0,), (None,)], "x double")
    bad = spark.createDataFrame([(-0.1,), (1.5,), (0.5,)], "x double")
    assert _f(Q.between_0_and_1(ok, "x")) == 0 and _f(Q.between_0_and_1(bad, "x")) == 2


def test_not_negative(spark):
    df = spark.createDataFrame([(0, -1), (-2, 3), (None, None)], "a int, b int")
    assert _f(Q.not_negative(df, "a", "b")) == 2
    assert _f(Q.not_negative(spark.createDataFrame([(1, 2)], "a int, b int"), "a", "b")) == 0


def test_not_null_where(spark):
    df = spark.createDataFrame([(True, None), (False, None), (True, 1)], "played boolean, g int")
    assert _f(Q.not_null(df, ["g"], "played")) == 1


def test_unique_counts_values_not_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (3,), (None,), (None,)], "id long")
    assert _f(Q.unique(df, "id")) == 2


def test_relationships(spark):
    child = spark.createDataFrame([(1,), (2,), (4,), (None,)], "id int")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert _f(Q.relationships(child, "id", parent, "id")) == 1
    assert _f(Q.relationships(child, "id", parent, "id", from_condition="id <> 4")) == 0


def test_accepted_range(spark):
    df = spark.createDataFrame([(-1,), (0,), (130,), (131,), (None,)], "m int")
    assert _f(Q.accepted_range(df, "m", 0, 130)) == 2
    assert _f(Q.accepted_range(df, "m", 0, 130, inclusive=False)) == 4


def test_at_least_one_and_not_constant(spark):
    empty = spark.createDataFrame([(None,), (None,)], "x string")
    assert _f(Q.at_least_one(empty, "x")) == 1
    assert _f(Q.not_constant(empty, "x")) == 0
    const = spark.createDataFrame([("a",), ("a",), (None,)], "x string")
    assert _f(Q.at_least_one(const, "x")) == 0 and _f(Q.not_constant(const, "x")) == 1


def test_not_accepted_values(spark):
    df = spark.createDataFrame([("",), ("",), ("Unknown",), ("Goal",), ("unknown",)], "r string")
    assert _f(Q.not_accepted_values(df, "r", ["", "Unknown", "null"])) == 2


def test_expression_is_true(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.9, 0.3), (None, 0.1)], "a double, b double")
    assert _f(Q.expression_is_true(df, "a + b between 0.99 and 1.01")) == 1


def test_unique_combination_groups_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2), (2, 2)], "a int, b int")
    assert _f(Q.unique_combination(df, ["a", "b"])) == 1


def test_row_counts(spark):
    a = spark.range(5)
    b = spark.range(3)
    assert _f(Q.equal_rowcount(a, b)) == 2
    assert _f(Q.fewer_rows_than(b, a)) == 0
    assert _f(Q.fewer_rows_than(a, b)) == 3
    assert _f(Q.fewer_rows_than(a, a)) == 1


def test_equality_ignores_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (3,)], "id int")
    b = spark.createDataFrame([(1,), (2,), (4,), (5,)], "id int")
    assert _f(Q.equality(a, a.union(a))) == 0
    assert _f(Q.equality(a, b)) == 1 + 2 + 1


def test_cardinality_equality(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    b = spark.createDataFrame([(1,), (2,), (2,)], "v int")
    assert _f(Q.cardinality_equality(a, "v", a, "v")) == 0
    assert _f(Q.cardinality_equality(a, "v", b, "v")) == 4


def test_exclusive_ranges_modes(spark):
    d = dt.date
    rows = [(1, d(2020, 1, 1), d(2020, 2, 1)), (1, d(2020, 2, 1), d(2020, 3, 1)), (1, d(2020, 4, 1), d(2020, 5, 1))]
    df = spark.createDataFrame(rows, "k int, lo date, hi date")
    assert _f(Q.exclusive_ranges(df, "lo", "hi", ["k"], gaps="allowed")) == 0
    assert _f(Q.exclusive_ranges(df, "lo", "hi", ["k"], gaps="not_allowed")) == 1
    assert _f(Q.exclusive_ranges(df, "lo", "hi", ["k"], gaps="required")) == 1
    overlap = spark.createDataFrame(rows + [(1, d(2020, 4, 15), None)], "k int, lo date, hi date")
    assert _f(Q.exclusive_ranges(overlap, "lo", "hi", ["k"])) == 2


def test_sequential_values(spark):
    ok = spark.createDataFrame([(2,), (4,), (6,)], "v int")
    assert _f(Q.sequential_values(ok, "v", 2)) == 0
    bad = spark.createDataFrame([(1,), (2,), (4,), (4,)], "v int")
    assert _f(Q.sequential_values(bad, "v", 1)) == 2
    hours = spark.createDataFrame([(dt.datetime(2020, 1, 1, h),) for h in (0, 1, 2, 4)], "t timestamp_ntz")
    assert _f(Q.sequential_values(hours, "t", 1, "hour")) == 1


def test_recency(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 14, 7),)], "t timestamp_ntz")
    assert _f(Q.recency(df, "t", "2025-03-15 06:00:00", "day", 1)) == 0
    assert _f(Q.recency(df, "t", "2025-03-16 06:00:00", "day", 1)) == 1
    empty = spark.createDataFrame([], "t timestamp_ntz")
    assert _f(Q.recency(empty, "t", "2025-03-15 06:00:00", "day", 1)) == 1


def test_columns_equal_and_empty_string(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), (None, "c"), ("", "")], "x string, y string")
    assert _f(Q.columns_equal(df, "x", "y")) == 1
    assert _f(Q.not_empty_string(df, "x")) == 1


def test_quality_report_on_tables(spark, sf001):
    from touchline.plans import checks

    report = checks.quality_report(spark, sf001).toPandas()
    assert len(report) == len(report.drop_duplicates(["table_name", "column_name", "check_name"]))
    assert (report.failures >= 0).all()


def test_sequential_values_across_bucket_edges(spark):
    values = [v for v in range(1, 41) if v not in (7, 20, 21)] + [33]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    # Brute force: sort, compare each value with its predecessor plus one.
    ordered = sorted(values)
    expected = sum(1 for a, b in zip(ordered, ordered[1:]) if b != a + 1)
    for width in (1, 3, 5, 100):
        assert _f(Q.sequential_values(df, "v", 1, bucket_width=width)) == expected
