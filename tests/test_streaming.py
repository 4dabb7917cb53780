"""Streaming jobs end where the batch jobs do, and restarts add nothing."""

from __future__ import annotations

import os
import shutil
from touchline.streaming import jobs, shots


def _copy_tables(src: str, dst: str, parts: int = 3) -> None:
    """Copies the tables and splits the shot feed into several files, shuffled, to arrive in batches."""
    import pandas as pd

    os.makedirs(dst, exist_ok=True)
    for name in ("seasons", "leagues", "match_feeds", "feed_pages", "fit_archive"):
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    feed = pd.read_parquet(os.path.join(src, "shot_feeds.parquet")).sample(frac=1.0, random_state=3)
    for i in range(parts):
        feed.iloc[i::parts].to_parquet(os.path.join(dst, f"shot_feeds_{i}.parquet"), index=False)


def test_latest_payloads_match_batch_choice(spark, sf001, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    _copy_tables(sf001, tables)
    work = os.path.join(scratch_dir, "work")
    stream = shots.shot_feed_stream(spark, tables, max_files_per_trigger=1)
    for q in shots.start_latest_payloads(stream, f"{work}/latest", f"{work}/quarantine", f"{work}/ck"):
        q.awaitTermination()
    got = {r.match_id: r.fetch_id for r in shots.latest_payloads(spark, f"{work}/latest").collect()}
    from touchline.plans.ingest import chosen_shot_payloads

    expected = {r.match_id: r.fetch_id for r in chosen_shot_payloads(spark, sf001).collect()}
    assert got == expected
    # A restart on the same checkpoint finds nothing new and changes nothing.
    for q in shots.start_latest_payloads(shots.shot_feed_stream(spark, tables), f"{work}/latest",
                                         f"{work}/quarantine", f"{work}/ck"):
        q.awaitTermination()
    assert {r.match_id: r.fetch_id for r in shots.latest_payloads(spark, f"{work}/latest").collect()} == expected


def test_hourly_counts(spark, sf001, scratch_dir):
    out = jobs.stream_fetch_counts_hourly(spark, sf001, os.path.join(scratch_dir, "work")).toPandas()
    raw = spark.read.parquet(f"{sf001}/shot_feeds.parquet").toPandas()
    raw["hour"] = raw.fetched_at.dt.floor("h")
    expected = raw.groupby("hour").agg(fetches=("fetch_id", "size"), matches=("match_id", "nunique"))
    got = out.set_index("window_start").sort_index()
    assert got.fetches.tolist() == expected.fetches.tolist()
    assert got.matches.tolist() == expected.matches.tolist()


def test_bursts_do_not_depend_on_arrival(spark, sf0001, scratch_dir):
    import pandas as pd

    feed = pd.read_parquet(os.path.join(sf0001, "shot_feeds.parquet"))[["match_id", "fetched_at", "payload"]]
    # Fetches made up for the test: a late one that joins two bursts, and others exactly an hour apart.
    base = pd.Timestamp("2024-05-01 10:00:00")
    minutes = [(-1, 0), (-1, 50), (-1, 150), (-1, 199), (-2, 0), (-2, 60), (-2, 120), (-2, 120), (-1, 100)]
    more = pd.DataFrame([(m, base + pd.Timedelta(minutes=t), f"p{t % 3}") for m, t in minutes], columns=feed.columns)
    rows = pd.concat([feed, more], ignore_index=True)
    expected = []
    for match, own in rows.sort_values("fetched_at", kind="stable").groupby("match_id"):
        number = (own.fetched_at.diff() >= pd.Timedelta(hours=1)).cumsum()
        expected += [(match, b.fetched_at.min(), b.fetched_at.max(), len(b), b.payload.nunique()) for _, b in own.groupby(number) if len(b) > 1]
    assert (-1, base, base + pd.Timedelta(minutes=199), 5, 3) in expected
    path = os.path.join(scratch_dir, "tables", "shot_feeds.parquet")
    os.makedirs(path)
    columns = rows.assign(fetch_id=range(len(rows)), version="1")[["fetch_id", "match_id", "fetched_at", "version", "payload"]]
    columns = columns.astype({"fetched_at": "datetime64[us]"})
    late = columns.iloc[-1:]
    columns.iloc[:-1].sample(frac=0.5, random_state=1).to_parquet(f"{path}/part-0.parquet", index=False)
    work = os.path.join(scratch_dir, "work")
    jobs.stream_refetch_bursts(spark, os.path.dirname(path), work)
    rest = columns.iloc[:-1].drop(columns.iloc[:-1].sample(frac=0.5, random_state=1).index)
    rest.to_parquet(f"{path}/part-1.parquet", index=False)
    jobs.stream_refetch_bursts(spark, os.path.dirname(path), work)
    late.to_parquet(f"{path}/part-2.parquet", index=False)
    got = jobs.stream_refetch_bursts(spark, os.path.dirname(path), work)
    assert sorted((r[0], *map(pd.Timestamp, r[1:3]), *r[3:]) for r in map(tuple, got.collect())) == sorted(expected)
    again = jobs.stream_refetch_bursts(spark, os.path.dirname(path), work)
    assert again.count() == len(expected)
