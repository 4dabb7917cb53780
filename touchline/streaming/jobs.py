"""Streaming jobs run to completion over the shot feed of a tables folder.

Each run takes fresh folders for its sink and checkpoints below the
session's checkpoint root, drains everything available
(``availableNow``) and returns the sink's contents. Rerunning a query on the
same checkpoint resumes from the recorded offsets and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import staging
from touchline.plans.ingest import staged_matches
from touchline.session import new_work_dir
from touchline.streaming import bursts, merging, shots


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_latest_shot_payloads(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Latest valid payload per match, upserted as fetches stream in."""
    work = work_dir or new_work_dir(spark, "latest-payloads")
    stream = shots.shot_feed_stream(spark, tables_dir)
    _await(shots.start_latest_payloads(stream, f"{work}/latest", f"{work}/quarantine", f"{work}/checkpoints"))
    return shots.latest_payloads(spark, f"{work}/latest")


def stream_fetch_counts_hourly(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fetches and distinct matches per hour of fetch time over the streamed shot feed."""
    work = work_dir or new_work_dir(spark, "hourly-fetches")
    stream = shots.shot_feed_stream(spark, tables_dir)
    _await([shots.start_hourly_fetch_counts(stream, f"{work}/counts", f"{work}/checkpoints")])
    return shots.hourly_fetch_counts(spark, f"{work}/counts")


def stream_refetch_bursts(spark: SparkSession, tables_dir: str, work_dir: str | None = None, gap_seconds: int = bursts.GAP_SECONDS) -> DataFrame:
    """Bursts in which a match was fetched again and again, and how many different payloads they brought."""
    work = work_dir or new_work_dir(spark, "refetch-bursts")
    stream = shots.shot_feed_stream(spark, tables_dir)
    _await([bursts.start_refetch_bursts(stream, f"{work}/bursts", f"{work}/checkpoints", gap_seconds)])
    return bursts.refetch_bursts(merging.merged(spark, f"{work}/bursts", ["match_id"]))


def stream_resimulation(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Scoreline distributions of played matches kept current as shot payloads stream in.

    Which matches are played is read at the end of each run, so one that ends
    after its shots arrived appears in the next run.
    """
    work = work_dir or new_work_dir(spark, "resimulation")
    played = staging.played(staged_matches(spark, tables_dir)).select(F.col("id").alias("match_id"))
    stream = shots.shot_feed_stream(spark, tables_dir)
    _await([shots.start_resimulation(stream, f"{work}/resimulation", f"{work}/checkpoints")])
    return shots.current_resimulation(spark, f"{work}/resimulation", played)
