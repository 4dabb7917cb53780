"""Landing jobs: page payloads, dimension ids, landed feeds and incremental tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import staging
from touchline.session import new_work_dir
from touchline.sources import landing, pages, versioned
from touchline.sources.tables import read_table

FEED_ORDER = ("fetched_at", "fetch_id")
SCORELINE_KEYS = ("league_id", "model", "fit_date")


def extract_page_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embedded JSON payload of every stored feed page, or the reason there is none."""
    return pages.extract_payloads(read_table(spark, tables_dir, "feed_pages"))


def register_league_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing leagues plus a new id for every league name seen only in page URLs."""
    existing = read_table(spark, tables_dir, "leagues")
    names = pages.league_names_from_urls(read_table(spark, tables_dir, "feed_pages"))
    return landing.register_dimension(existing, names, "league_id", "name")


def run_register_league_ids(spark: SparkSession, tables_dir: str, target_path: str) -> None:
    """Adds ids for league names newly seen in page URLs to the league table at ``target_path``.

    The stored table (or, before the first run, the landed leagues) supplies
    the existing ids, which never change; only new names are written, so a
    rerun on the same pages adds nothing.
    """
    stored = landing.read_or_none(spark, target_path)
    existing = (stored.drop(landing.BUCKET) if stored is not None
                else read_table(spark, tables_dir, "leagues").select("league_id", "name"))
    names = pages.league_names_from_urls(read_table(spark, tables_dir, "feed_pages"))
    table = landing.register_dimension(existing.select("league_id", "name"), names, "league_id", "name")
    rows = table if stored is None else table.where("is_new")
    landing.replace_keys(spark, target_path, rows.select("league_id", "name"), ["name"])


def land_match_feeds(spark: SparkSession, tables_dir: str, refresh: bool = False) -> DataFrame:
    """One landed match-list payload per league season: the first arrival, or the last with refresh."""
    mf = read_table(spark, tables_dir, "match_feeds").select(
        "league_id", "season_id", "fetch_id", "fetched_at", "version", "payload"
    )
    out = landing.land_payloads(None, mf, ["league_id", "season_id"], FEED_ORDER, refresh)
    return out.select("league_id", "season_id", "fetch_id", "fetched_at", "version", "payload")


def run_land_match_feeds(spark: SparkSession, tables_dir: str, target_path: str, refresh: bool = False) -> None:
    """Lands match lists into the table at ``target_path``; a rerun on the same feed adds nothing."""
    mf = read_table(spark, tables_dir, "match_feeds").select(
        "league_id", "season_id", "fetch_id", "fetched_at", "version", "payload"
    )
    existing = landing.read_or_none(spark, target_path)
    if existing is not None:
        existing = existing.drop(landing.BUCKET)
    landed = landing.land_payloads(existing, mf, ["league_id", "season_id"], FEED_ORDER, refresh)
    landing.replace_keys(spark, target_path, landed, ["league_id", "season_id"])


def valid_shot_rows(shot_feeds: DataFrame) -> DataFrame:
    """Shot fetches whose payload is a readable JSON object; the rest are never landed."""
    marked = staging.mark_valid_payloads(shot_feeds.select("match_id", "fetch_id", "fetched_at", "payload"))
    return marked.where("is_valid").drop("is_valid")


def upsert_shot_payloads(target: DataFrame | None, batch: DataFrame, refresh: bool = False) -> DataFrame:
    """Shot payloads keyed by match after one arriving batch.

    Without refresh old rows win and new matches add their first arrival; with
    refresh every match in the batch takes its latest arrival.
    """
    out = landing.land_payloads(target, valid_shot_rows(batch), ["match_id"], FEED_ORDER, refresh)
    return out.select("match_id", "fetch_id", "fetched_at", "payload")


def land_played_match_shots(target: DataFrame | None, batch: DataFrame, matches: DataFrame,
                            refresh: bool = False) -> DataFrame:
    """Shot payloads landed only for matches that have a result, one per match.

    ``matches`` is the staged match table; fetches of unplayed or unknown
    matches are not landed. The rest follows :func:`upsert_shot_payloads`.
    """
    played = matches.where(F.col("is_result")).select(F.col("id").alias("match_id"))
    return upsert_shot_payloads(target, batch.join(played, "match_id", "left_semi"), refresh)


def run_land_shots(spark: SparkSession, tables_dir: str, target_path: str, refresh: bool = False) -> None:
    """Stores one shot payload for each played match in the versioned table at ``target_path``.

    Without refresh a match that has a payload keeps it, and its other fetches
    are not even read as JSON. With refresh the latest readable fetch replaces
    an older one. Either way a rerun on the same feeds writes nothing.
    """
    matches = staging.stage_matches(read_table(spark, tables_dir, "match_feeds"))
    played = staging.played(matches).select(F.col("id").alias("match_id"))
    feed = read_table(spark, tables_dir, "shot_feeds").select("match_id", "fetch_id", "fetched_at", "version", "payload")
    arrivals = feed.join(played, "match_id", "left_semi")
    stored = versioned.read_latest(spark, target_path, ["match_id"])
    if stored is not None and not refresh:
        arrivals = arrivals.join(stored.select("match_id"), "match_id", "left_anti")
    valid = staging.mark_valid_payloads(arrivals).where("is_valid").drop("is_valid")
    chosen = landing.first_or_last(valid, ["match_id"], FEED_ORDER, last=refresh)
    if stored is not None and refresh:
        held = stored.select("match_id", F.col("fetched_at").alias("_at"), F.col("fetch_id").alias("_id"))
        newer = F.col("_at").isNull() | (F.struct("fetched_at", "fetch_id") > F.struct("_at", "_id"))
        chosen = chosen.join(held, "match_id", "left").where(newer).drop("_at", "_id")
    if stored is None or not chosen.isEmpty():
        versioned.append(chosen, target_path, ["match_id"])


def land_shots(spark: SparkSession, tables_dir: str, refresh: bool = False, target_path: str | None = None) -> DataFrame:
    """Every played match with its stored shot payload; the columns are null for matches still to be fetched."""
    target = target_path or f"{new_work_dir(spark, 'landed-shots')}/shots"
    run_land_shots(spark, tables_dir, target, refresh)
    matches = staging.stage_matches(read_table(spark, tables_dir, "match_feeds"))
    played = staging.played(matches).select(F.col("id").alias("match_id"))
    landed = versioned.read_latest(spark, target, ["match_id"])
    return played.join(landed, "match_id", "left").select("match_id", "fetch_id", "fetched_at", "version", "payload")


def run_upsert_shot_payloads(spark: SparkSession, target_path: str, batch: DataFrame, refresh: bool = False) -> None:
    """Upserts a batch into the payload table, rewriting only the buckets of touched matches."""
    existing = landing.read_or_none(spark, target_path)
    valid = valid_shot_rows(batch)
    if existing is None:
        rows = upsert_shot_payloads(None, valid, refresh)
    else:
        touched = valid.select("match_id").distinct()
        current = existing.drop(landing.BUCKET).join(touched, "match_id", "left_semi")
        rows = upsert_shot_payloads(current, valid, refresh)
    landing.replace_keys(spark, target_path, rows, ["match_id"])


def incremental_scorelines(target: DataFrame | None, fit_archive: DataFrame, refresh: bool = False) -> DataFrame:
    """Flattened scorelines appended for (league, model, date) keys the target lacks.

    With refresh every key is rebuilt from its latest stored document.
    """
    from touchline.operators import models

    documents = models.latest_documents(fit_archive)
    return landing.incremental_append(target, models.flatten_scorelines(documents), SCORELINE_KEYS, refresh, documents)


def run_incremental_scorelines(spark: SparkSession, tables_dir: str, warehouse_dir: str, refresh: bool = False) -> None:
    """Writes the backtest scoreline table incrementally, then its completion keys."""
    from touchline.operators import models

    documents = models.latest_documents(read_table(spark, tables_dir, "fit_archive"))
    base = warehouse_dir.rstrip("/")
    landing.write_incremental(spark, f"{base}/backtest_scoreline", f"{base}/backtest_scoreline_keys",
                              models.flatten_scorelines(documents), SCORELINE_KEYS, refresh, documents)


def run_backtest_rollup(spark: SparkSession, tables_dir: str, warehouse_dir: str, refresh: bool = False) -> dict[str, str]:
    """Writes the backtest scoreline and outcome tables from the fit archive.

    Scorelines are appended for keys not yet written (or rebuilt for every
    key with ``refresh``), then the outcome rows of exactly those keys are
    replaced, so a refreshed fit never leaves stale derived rows. Completion
    keys are written last.
    """
    from touchline.operators import distributions as dist
    from touchline.operators import models

    base = warehouse_dir.rstrip("/")
    out = {name: f"{base}/{name}" for name in ("backtest_scoreline", "backtest_scoreline_keys", "backtest_outcome")}
    documents = models.latest_documents(read_table(spark, tables_dir, "fit_archive"))
    source = models.flatten_scorelines(documents)
    done = landing.read_or_none(spark, out["backtest_scoreline_keys"])
    todo_keys = documents.select(*SCORELINE_KEYS).distinct()
    if done is not None and not refresh:
        todo_keys = todo_keys.join(done, list(SCORELINE_KEYS), "left_anti")
    # The pending keys are fixed once, before any table they depend on changes.
    pending = f"{base}/_pending-{uuid.uuid4().hex[:12]}"
    todo_keys.write.parquet(pending)
    todo_keys = spark.read.parquet(pending)
    rows = source.join(todo_keys, list(SCORELINE_KEYS), "left_semi")
    landing.replace_keys(spark, out["backtest_scoreline"], rows, list(SCORELINE_KEYS), todo_keys)
    stored = spark.read.parquet(out["backtest_scoreline"]).drop(landing.BUCKET)
    written = stored.join(todo_keys, list(SCORELINE_KEYS), "left_semi")
    outcomes = dist.outcome_probabilities(written, ["league_id", "model", "fit_date", "match_id"])
    landing.replace_keys(spark, out["backtest_outcome"], outcomes, list(SCORELINE_KEYS), todo_keys)
    # A document without forecasts leaves its key open for a later one.
    written.select(*SCORELINE_KEYS).distinct().write.mode("append").parquet(out["backtest_scoreline_keys"])
    landing.remove_own_folder(spark, pending)
    return out


def backfill_by_period(spark: SparkSession, source: DataFrame, target_path: str, start: str, stop: str,
                       period: str = "week", ts_col: str = "fetched_at") -> DataFrame:
    """Resumes the backfill of ``target_path`` from its high-water mark and returns the target."""
    landing.insert_by_period(spark, source, target_path, ts_col, start, stop, period)
    return spark.read.parquet(target_path)
