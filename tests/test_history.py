"""Versions of matches, joins with what was known at a time, versioned tables and landed shots."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators import history
from touchline.plans import ingest, landing
from touchline.sources import versioned

T0 = dt.datetime(2024, 3, 1)


def _element(match, goals, result=True, title="A"):
    """A match of a made-up match list."""
    return ('{"id":"%d","isResult":%s,"h":{"id":"1","title":"%s"},"a":{"id":"2","title":"B"},"goals":{"h":%s,"a":"0"},"datetime":"2024-03-02 15:00:00"}'
            % (match, str(result).lower(), title, f'"{goals}"' if goals is not None else "null"))


def _feeds(spark, rows):
    return spark.createDataFrame([(i, 1, 1, T0 + dt.timedelta(hours=h), "[" + ",".join(e) + "]") for i, h, e in rows],
                                 "fetch_id long, league_id long, season_id long, fetched_at timestamp_ntz, payload string")


def test_versions_of_a_match(spark):
    rows = [(1, 0, [_element(7, None, False)]), (2, 1, [_element(7, None, False, title="Renamed")]), (3, 2, [_element(7, 1), _element(8, 0)]),
            (4, 3, [_element(8, 0)]), (5, 4, [_element(7, "01")]), (7, 5, [_element(7, 2)]), (6, 5, [_element(7, 5)]), (8, 6, [_element(7, 1)])]
    got = history.match_versions(_feeds(spark, rows[::-1]).repartition(3))
    hours = lambda t: None if t is None else (t - T0).seconds // 3600
    assert sorted((r.id, hours(r.valid_from), hours(r.valid_to), r.home_goals) for r in got.collect()) == [
        (7, 0, 2, None), (7, 2, 5, 1), (7, 5, 6, 2), (7, 6, None, 1), (8, 2, None, 0)]


def test_open_versions_are_the_staged_matches(spark, sf001):
    open_ones = ingest.match_versions(spark, sf001).where("valid_to is null").drop("valid_from", "valid_to")
    staged = ingest.ingest_match_feeds(spark, sf001)
    assert open_ones.columns == staged.columns
    assert open_ones.exceptAll(staged).count() == staged.exceptAll(open_ones).count() == 0


def test_matches_known_at_a_time(spark):
    versions = history.match_versions(_feeds(spark, [(1, 0, [_element(7, None, False)]), (2, 5, [_element(7, 1), _element(8, 2)])]))
    moments = spark.createDataFrame([(1, T0 + dt.timedelta(hours=h)) for h in (-1, 0, 4, 5, 9)], "league_id long, known_at timestamp_ntz")
    got = history.known_at(moments, versions, ["league_id"])
    assert sorted(((r.known_at - T0).total_seconds() // 3600, r.id, r.home_goals) for r in got.collect()) == [
        (0, 7, None), (4, 7, None), (5, 7, 1), (5, 8, 2), (9, 7, 1), (9, 8, 2)]


def test_join_with_the_latest_row_before_a_time(spark):
    rng = np.random.default_rng(2)
    past = [(int(rng.integers(0, 4)), T0 + dt.timedelta(hours=int(rng.integers(0, 200))), i, None if i % 7 == 0 else f"v{i}") for i in range(300)]
    past += [(0, T0 + dt.timedelta(hours=50), 1000 + i, "hot") for i in range(50)] + [(1, None, 5, "no time")]
    points = [(i, int(rng.integers(0, 6)), T0 + dt.timedelta(hours=int(rng.integers(-20, 260)))) for i in range(200)] + [(900, 1, None), (901, None, T0)]
    got = history.join_as_of(spark.createDataFrame(points * 2, "point long, k long, at timestamp_ntz"),
                             spark.createDataFrame(past, "k long, t timestamp_ntz, n long, v string"), ["k"], "at", "t", ["n"])
    assert got.columns == ["point", "k", "at", "n", "v"]
    want = []
    for point, k, at in points * 2:
        known = [(t, n, v) for key, t, n, v in past if key == k and t is not None and at is not None and t <= at]
        want.append((point, k, at, *max(known, key=lambda x: x[:2], default=(0, None, None))[1:]))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def _rows_below(path):
    import pyarrow.dataset as ds

    return ds.dataset(path, format="parquet").count_rows() if os.path.exists(path) else 0


@pytest.mark.parametrize("compact_after", [2, 100])
def test_versioned_table(spark, scratch_dir, compact_after):
    path, schema, expected = f"{scratch_dir}/table", "k long, v string", {}
    assert versioned.read_latest(spark, path, ["k"]) is None
    batches = [([(k, "a") for k in range(1000)], []), ([(1, "b"), (1, "c")], [5]), ([(5, "d"), (2000, "e")], []), ([], [1]), ([(7, "f")], [7])]
    for number, (rows, gone) in enumerate(batches):
        for k in gone:
            expected[k] = []
        for k in {k for k, _ in rows}:
            expected[k] = sorted(v for key, v in rows if key == k)
        versioned.append(spark.createDataFrame(rows, schema), path, ["k"], spark.createDataFrame([(k,) for k in gone], "k long"), compact_after)
        got = versioned.read_latest(spark, path, ["k"]).collect()
        assert sorted(map(tuple, got)) == sorted((k, v) for k, values in expected.items() for v in values)
    if compact_after > len(batches):
        # A small batch writes its own rows and nothing else.
        assert [_rows_below(f"{path}/version={i}") for i in range(5)] == [1000, 3, 2, 1, 1]
    else:
        assert versioned.superseded(spark, path)


def test_an_unfinished_write_does_not_count(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    for v in ("a", "b"):
        versioned.append(spark.createDataFrame([(1, v)], "k long, v string"), path, ["k"])
    os.remove(f"{path}/version=1/_SUCCESS")
    assert [r.v for r in versioned.read_latest(spark, path, ["k"]).collect()] == ["a"]
    versioned.append(spark.createDataFrame([(1, "c")], "k long, v string"), path, ["k"])
    assert [r.v for r in versioned.read_latest(spark, path, ["k"]).collect()] == ["c"]


def test_landed_shots(spark, scratch_dir):
    tables, target = f"{scratch_dir}/tables", f"{scratch_dir}/landed"
    _feeds(spark, [(1, 0, [_element(7, 1), _element(8, 1), _element(9, None, False), _element(6, 0)])]).write.parquet(f"{tables}/match_feeds.parquet")
    feed = [(7, 1, 5, "{"), (7, 2, 6, '{"h":[]}'), (7, 3, 7, '{"a":[]}'), (9, 4, 5, "{}"), (100, 5, 5, "{}"), (8, 7, 5, '{"n":7}'), (8, 6, 5, '{"n":6}')]
    rows = [(m, f, T0 + dt.timedelta(hours=h), "1", p) for m, f, h, p in feed]
    spark.createDataFrame(rows, "match_id long, fetch_id long, fetched_at timestamp_ntz, version string, payload string").write.parquet(f"{tables}/shot_feeds.parquet")
    show = lambda df: sorted((r.match_id, r.fetch_id, r.payload) for r in df.collect())
    first = [(6, None, None), (7, 2, '{"h":[]}'), (8, 6, '{"n":6}')]
    for _ in range(2):
        assert show(landing.land_shots(spark, tables, target_path=target)) == first
    assert os.listdir(target) == ["version=0"]
    for _ in range(2):
        assert show(landing.land_shots(spark, tables, refresh=True, target_path=target)) == [(6, None, None), (7, 3, '{"a":[]}'), (8, 7, '{"n":7}')]
    assert sorted(os.listdir(target)) == ["version=0", "version=1"]


def test_shots_belong_to_the_side_they_name(spark):
    from touchline.operators import distributions as dist
    from touchline.operators import staging

    # Made-up payloads: a shot in the other side's list, one without a side, and one without a side or a valid xG.
    rows = [(1, '{"h":[{"xG":"0.1","h_a":"h"},{"xG":"0.2","h_a":"a"}],"a":[{"xG":"0.3","h_a":"a"},{"xG":"0.4"}]}'), (2, '{"a":[{"xG":"x"}]}'), (3, "{}")]
    parsed = staging.parse_shot_payload(spark.createDataFrame(rows, "match_id long, payload string"))
    got = {r.match_id: (r.home_xgs, r.away_xgs, r.bad_xg) for r in dist.side_xg_arrays(parsed).collect()}
    assert got == {1: ([0.1], [0.2, 0.3], False), 2: ([], [], True), 3: ([], [], False)}
