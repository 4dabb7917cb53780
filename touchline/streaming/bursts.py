"""Bursts of repeated fetches, kept current however late a fetch arrives.

A burst is a run of fetches of one match with less than a gap between each and
the next. Stored bursts are the state: a batch is first folded into bursts of its
own, then merged with the stored ones of the same matches. A late fetch may so
extend a burst or join two, and nothing has to stay in a stream's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from touchline.streaming import merging

GAP_SECONDS = 3600
BURST = "match_id", "burst_start", "burst_end", "fetches", "payloads"


def join_spans(spans: DataFrame, gap_seconds: int, *within: str | Column) -> DataFrame:
    """Bursts (match_id, burst_start, burst_end, fetches, payloads) joined where less than a gap parts them.

    ``within`` keeps those of different parts of time separate.
    """
    order = Window.partitionBy("match_id", *within).orderBy("burst_start", "burst_end")
    reached = F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.unix_micros(F.col("burst_start").cast("timestamp")) - F.unix_micros(reached.cast("timestamp")) >= gap_seconds * 1_000_000)
    number = F.sum(apart.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return spans.withColumn("_number", number).groupBy("match_id", *within, "_number").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("fetches").alias("fetches"),
        F.array_distinct(F.flatten(F.collect_list("payloads"))).alias("payloads")).select(*BURST)


def fetch_bursts(fetches: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The bursts of a table of fetches, single fetches included; ``payloads`` are digests of the distinct payloads.

    Fetches at the same time are counted first, then those of each hour joined,
    and only what is left of the hours is joined across them: a match with very
    many fetches never passes through one task row by row.
    """
    known = fetches.where("match_id is not null and fetched_at is not null")
    moments = known.groupBy("match_id", F.col("fetched_at").alias("burst_start")).agg(
        F.count("*").alias("fetches"), F.collect_set(F.sha2(F.coalesce("payload", F.lit("")), 256)).alias("payloads"))
    moments = moments.withColumns({"burst_end": F.col("burst_start"), "_hour": F.date_trunc("hour", "burst_start")})
    return join_spans(join_spans(moments, gap_seconds, "_hour"), gap_seconds)


def start_refetch_bursts(stream: DataFrame, target_path: str, checkpoint_dir: str, gap_seconds: int = GAP_SECONDS,
                         available_now: bool = True) -> StreamingQuery:
    """Merges arriving fetches into the bursts stored at ``target_path``, match by match."""
    return merging.start_merging(stream.select("match_id", "fetched_at", "payload"), target_path, checkpoint_dir, ["match_id"],
                                 lambda batch: fetch_bursts(batch, gap_seconds), lambda both: join_spans(both, gap_seconds), available_now)


def refetch_bursts(bursts: DataFrame) -> DataFrame:
    """The stored bursts of at least two fetches, with how many different payloads each brought."""
    return bursts.where("fetches > 1").select("match_id", "burst_start", "burst_end", "fetches", F.size("payloads").cast("long").alias("payloads"))
