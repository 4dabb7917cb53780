"""Structured Streaming over the shot feed.

Sinks are versioned tables: a batch writes only the rows of its own keys.
Latest payloads and fetch counts have no other state than their table, into
which late rows are merged; a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline import schemas
from touchline.operators import distributions as dist
from touchline.operators import staging
from touchline.sources import landing, versioned
from touchline.streaming import merging


def _once(write, batches_dir: str):
    """Wraps a foreachBatch writer so the micro-batch is computed once, however often it is read.

    The batch is first written to an epoch-numbered folder on the sink's
    storage and read back; a replayed epoch overwrites its own folder, and the
    folder is removed once the sink has been written.
    """

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        path = f"{batches_dir.rstrip('/')}/epoch={epoch}"
        batch.write.mode("overwrite").parquet(path)
        write(spark.read.parquet(path), epoch)
        landing.remove_own_folder(spark, path)

    return run


def shot_feed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The shot feed of ``tables_dir`` read as a stream, with the declared schema.

    The table is a folder of part files, or one or more files ``shot_feeds*.parquet``.
    """
    reader = spark.readStream.schema(schemas.SHOT_FEEDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/shot_feeds.parquet")
    files = table.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(table) and files.getFileStatus(table).isDirectory():
        return reader.parquet(table.toString())
    return reader.option("pathGlobFilter", "shot_feeds*.parquet").parquet(tables_dir)


def _latest(rows: DataFrame) -> DataFrame:
    """Per match the row with the latest (fetched_at, fetch_id)."""
    best = rows.groupBy("match_id").agg(F.max(F.struct("fetched_at", "fetch_id", "payload")).alias("v"))
    return best.select("match_id", "v.fetch_id", "v.fetched_at", "v.payload")


def latest_valid_payloads(fetches: DataFrame) -> DataFrame:
    """Per match the readable fetch with the latest (fetched_at, fetch_id)."""
    valid = staging.mark_valid_payloads(fetches.select("match_id", "fetch_id", "fetched_at", "payload"))
    return _latest(valid.where(F.col("is_valid") & F.col("match_id").isNotNull()))


def start_latest_payloads(stream: DataFrame, target_path: str, quarantine_path: str, checkpoint_dir: str,
                          available_now: bool = True) -> list[StreamingQuery]:
    """Starts the upsert of latest payloads and the quarantine of unreadable ones."""
    latest = merging.start_merging(stream, target_path, f"{checkpoint_dir}/latest", ["match_id"], latest_valid_payloads, _latest, available_now)
    bad = staging.mark_valid_payloads(stream).where(~F.col("is_valid")).select(
        "fetch_id", "match_id", "fetched_at", F.lit("payload is not a complete JSON object").alias("reason")
    )
    quarantine = (
        bad.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine").option("path", quarantine_path)
    )
    return [latest, (quarantine.trigger(availableNow=True) if available_now else quarantine).start()]


def latest_payloads(spark: SparkSession, target_path: str) -> DataFrame:
    """The stored payload of every match."""
    return merging.merged(spark, target_path, ["match_id"]).select("match_id", "fetch_id", "fetched_at", "payload")


HOURLY_KEYS = ["window_start", "match_id"]


def start_hourly_fetch_counts(stream: DataFrame, target_path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keeps (hour, match) fetch counts current; late fetches are added to the stored counts of their hour."""
    def counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("window_start"), "match_id").agg(F.count("*").alias("n"))

    def add(both: DataFrame) -> DataFrame:
        return both.groupBy(*HOURLY_KEYS).agg(F.sum("n").alias("n"))

    return merging.start_merging(stream.select("match_id", "fetched_at"), target_path, checkpoint_dir, HOURLY_KEYS, counts, add, available_now)


def hourly_fetch_counts(spark: SparkSession, target_path: str) -> DataFrame:
    """Fetches and distinct matches per hour from the stored (hour, match) counts."""
    t = merging.merged(spark, target_path, HOURLY_KEYS)
    return t.groupBy("window_start").agg(F.sum("n").cast("long").alias("fetches"), F.count(F.lit(1)).alias("matches"))


def latest_side_xgs(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per match the xG lists of its latest valid fetch.

    Payloads are parsed as they arrive, so the state holds only the ordering
    key and two short arrays per match rather than the payload text.
    """
    valid = staging.mark_valid_payloads(stream.select("match_id", "fetch_id", "fetched_at", "payload"))
    valid = valid.where(F.col("is_valid") & F.col("match_id").isNotNull()).drop("is_valid")
    sides = dist.side_xg_arrays(staging.parse_shot_payload(valid), keep=("fetched_at", "fetch_id"))
    best = sides.groupBy("match_id").agg(
        F.max(F.struct("fetched_at", "fetch_id", "home_xgs", "away_xgs", "bad_xg")).alias("v")
    )
    return best.select("match_id", "v.home_xgs", "v.away_xgs", "v.bad_xg")


def start_resimulation(stream: DataFrame, target_path: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Recomputes a match's scoreline distribution whenever its latest valid payload changes.

    Each micro-batch carries only the matches whose latest payload was updated,
    played or not; their rows replace the stored ones. A match whose latest payload has bad xG is stored as one
    quarantine marker row and shows no scorelines.
    """
    def recompute(batch: DataFrame, _epoch: int) -> None:
        pmfs = dist.resimulation_pmfs(batch.select("match_id"), batch)
        rows = dist.scoreline_grid(pmfs.where(~F.col("bad_xg"))).withColumn("quarantined", F.lit(False))
        marks = pmfs.where("bad_xg").select(
            "match_id",
            *[F.lit(None).cast(t).alias(c) for c, t in (("home_goals", "int"), ("away_goals", "int"),
                                                        ("home_probability", "double"),
                                                        ("away_probability", "double"), ("probability", "double"))],
            F.lit(True).alias("quarantined"),
        )
        versioned.append(rows.unionByName(marks), target_path, ["match_id"])

    q = (
        latest_side_xgs(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir).foreachBatch(_once(recompute, f"{checkpoint_dir}-batches"))
    )
    if available_now:
        q = q.trigger(availableNow=True)
    return q.start()


def current_resimulation(spark: SparkSession, target_path: str, played_matches: DataFrame) -> DataFrame:
    """Stored scorelines of played matches, plus the no-shot distribution of those with no payload yet."""
    stored = versioned.read_latest(spark, target_path, ["match_id"])
    cols = ["match_id", "home_goals", "away_goals", "probability"]
    if stored is None:
        return dist.scoreline_grid(dist.no_shot_pmfs(played_matches)).select(*cols)
    missing = played_matches.join(stored.select("match_id"), "match_id", "left_anti")
    no_shots = dist.scoreline_grid(dist.no_shot_pmfs(missing)).select(*cols)
    shown = stored.where(~F.col("quarantined")).join(played_matches, "match_id", "left_semi")
    return shown.select(*cols).unionByName(no_shots)
