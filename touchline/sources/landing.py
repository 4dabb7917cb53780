"""Landing incoming rows into keyed Parquet tables.

Parquet has no MERGE, so keyed replacement is done by hash bucket: a target
table is partitioned by a bucket of its key, and a write rewrites only the
buckets that incoming keys touch (dynamic partition overwrite). The new
contents of those buckets are first written to a staging folder beside the
table, so a failed or lost task never leaves a half-replaced bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET = "bucket"
DEFAULT_BUCKETS = 64


def bucket_of(keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        # A table whose writes so far held no rows has no data files to read.
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a scratch folder this process created earlier in the same run."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def replace_keys(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str],
                 recomputed: DataFrame | None = None, buckets: int = DEFAULT_BUCKETS) -> None:
    """Writes ``rows`` into the table at ``path``, replacing every row of their keys.

    ``recomputed`` names further keys to replace: those without new rows lose
    their stored ones. Rows of other keys in touched buckets are kept;
    untouched buckets are not rewritten. Replaying the same rows gives the
    same table. Both inputs are evaluated once, before the table changes, and
    may therefore depend on it.
    """
    keys = list(keys)
    new = rows.withColumn(BUCKET, bucket_of(keys, buckets))
    existing = read_or_none(spark, path)
    if existing is None:
        _write_buckets(new, path)
        return
    staging = f"{path.rstrip('/')}_staging-{uuid.uuid4().hex[:12]}"
    new = _staged(new, f"{staging}/rows")
    replaced = new.select(BUCKET, *keys)
    if recomputed is not None:
        more = recomputed.select(*keys).withColumn(BUCKET, bucket_of(keys, buckets))
        replaced = replaced.unionByName(_staged(more, f"{staging}/keys"))
    replaced = replaced.distinct()
    touched = existing.join(replaced.select(BUCKET).distinct(), BUCKET, "left_semi")
    kept = touched.join(replaced.drop(BUCKET), keys, "left_anti")
    contents = _staged(new.unionByName(kept.select(*new.columns)), f"{staging}/buckets")
    emptied = touched.select(BUCKET).distinct().join(contents.select(BUCKET).distinct(), BUCKET, "left_anti").collect()
    _write_buckets(contents, path)
    # A dynamic overwrite leaves buckets alone that have no rows any more; there is at most one per bucket number.
    for row in emptied:
        contents.drop(BUCKET).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BUCKET}={row[BUCKET]}")
    remove_own_folder(spark, staging)


def _staged(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_buckets(rows: DataFrame, path: str) -> None:
    """Replaces the buckets that ``rows`` have; a large bucket is written by several tasks."""
    (
        rows.hint("rebalance", BUCKET).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET).parquet(path)
    )


# ----------------------------------------------------------------- dimensions


def dense_ids(df: DataFrame, order_by: str, start: Column | int, name: str = "id") -> DataFrame:
    """Numbers rows start, start + 1, ... in ``order_by`` order without one-task windows.

    Rows are range-partitioned and numbered inside each partition; each
    partition's offset comes from a table of per-partition counts, which has
    one row per partition and is the only thing broadcast.
    """
    parts = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    parts = parts.withColumn("_part", F.spark_partition_id())
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_by)))
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return out.withColumn(name, (start_col + F.col("_offset") + F.col("_local") - 1).cast("long")).drop(
        "_part", "_local", "_offset"
    )


def register_dimension(existing: DataFrame, names: DataFrame, id_col: str = "id", name_col: str = "name") -> DataFrame:
    """Get-or-create ids: existing rows unchanged, each new name one id above all existing.

    Names match exactly (case and Unicode form matter). Adds ``is_new``. The
    current largest id enters as a scalar subquery, so nothing is collected.
    """
    new = names.select(name_col).distinct().join(existing.select(name_col), name_col, "left_anti")
    top = existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    created = dense_ids(new, name_col, top + 1, id_col).select(id_col, name_col, F.lit(True).alias("is_new"))
    kept = existing.select(F.col(id_col).cast("long").alias(id_col), name_col, F.lit(False).alias("is_new"))
    return kept.unionByName(created)


# ----------------------------------------------------------------- keyed landing


def _ordered(order_cols: Sequence[str], *extra: str) -> Column:
    return F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in extra])


def first_or_last(rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], last: bool) -> DataFrame:
    """One row per key: the first (or last) by ``order_cols`` then the remaining columns."""
    others = [c for c in rows.columns if c not in keys and c not in order_cols]
    v = _ordered(order_cols, *others)
    pick = F.max(v) if last else F.min(v)
    return rows.groupBy(*keys).agg(pick.alias("_v")).select(*keys, "_v.*")


def land_payloads(existing: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                  order_cols: Sequence[str], refresh: bool = False) -> DataFrame:
    """One row per key after an arrival batch.

    Without refresh, known keys keep their row and new keys take their first
    arrival. With refresh, a key in the batch takes its latest arrival, unless
    the target already holds a later row for it.
    """
    keys, order_cols = list(keys), list(order_cols)
    batch = first_or_last(incoming, keys, order_cols, last=refresh)
    if existing is None:
        return batch
    existing = existing.select(*batch.columns)
    if not refresh:
        return existing.unionByName(batch.join(existing.select(*keys), keys, "left_anti"))
    both = existing.unionByName(batch)
    return first_or_last(both, keys, order_cols, last=True)


def incremental_append(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                       refresh: bool = False, rebuilt: DataFrame | None = None) -> DataFrame:
    """Rows of ``source`` for keys the target lacks, appended; with refresh every source key is rebuilt.

    ``rebuilt`` names the refreshed keys where some of them have no rows in ``source``.
    """
    keys = list(keys)
    if target is None:
        return source
    target = target.select(*source.columns)
    if refresh:
        gone = (source if rebuilt is None else rebuilt).select(*keys).distinct()
        return source.unionByName(target.join(gone, keys, "left_anti"))
    return target.unionByName(source.join(target.select(*keys).distinct(), keys, "left_anti"))


def write_incremental(spark: SparkSession, table_path: str, keys_path: str, source: DataFrame,
                      keys: Sequence[str], refresh: bool = False, rebuilt: DataFrame | None = None) -> None:
    """Appends rows for absent keys (or rewrites refreshed keys), then records completed keys.

    ``rebuilt`` names the refreshed keys where some of them have no rows in ``source``.

    Completion keys are written after the rows, so a key is only ever marked
    done once all its rows are stored; a retry after a failure rewrites it.
    """
    keys = list(keys)
    done = read_or_none(spark, keys_path)
    todo = source if (done is None or refresh) else source.join(done, keys, "left_anti")
    # Rows of keys that started but never completed are replaced.
    replace_keys(spark, table_path, todo, keys, rebuilt if refresh else None)
    todo.select(*keys).distinct().write.mode("append").parquet(keys_path)


# ----------------------------------------------------------------- period backfill


def high_water_mark(spark: SparkSession, target_path: str, ts_col: str, start: str):
    """``coalesce(max(ts), start)`` of the target, one scalar read on the driver."""
    t = read_or_none(spark, target_path)
    if t is None:
        return spark.sql(f"select cast('{start}' as timestamp_ntz) as t").first()["t"]
    row = t.agg(F.coalesce(F.max(ts_col), F.lit(start).cast("timestamp_ntz")).alias("t")).first()
    return row["t"]


def insert_by_period(spark: SparkSession, source: DataFrame, target_path: str, ts_col: str, start: str,
                     stop: str, period: str = "week", max_slices: int | None = None) -> int:
    """Resumable backfill: appends ``(lo, lo + period]`` slices from the high-water mark.

    Each run resumes from ``coalesce(max(ts), start)`` of the target and
    appends one slice at a time while the slice start is below ``stop`` minus
    one millisecond, keeping rows with ``ts < stop``. Each appended row carries
    ``period`` = its slice start. ``max_slices`` stops a run early; the next run
    picks up from the new mark. Returns the number of slices appended.
    """
    from datetime import timedelta

    steps = {"day": timedelta(days=1), "week": timedelta(weeks=1), "hour": timedelta(hours=1)}
    lo = high_water_mark(spark, target_path, ts_col, start)
    stop_ts = spark.sql(f"select cast('{stop}' as timestamp_ntz) as t").first()["t"]
    limit = stop_ts - timedelta(milliseconds=1)
    n = 0
    while lo < limit and (max_slices is None or n < max_slices):
        if period in steps:
            hi = lo + steps[period]
        else:
            hi = spark.sql(
                f"select timestampadd({period.upper()}, 1, cast('{lo.isoformat(sep=' ')}' as timestamp_ntz)) as t"
            ).first()["t"]
        ts = F.col(ts_col)
        lo_lit, hi_lit, stop_lit = (_ntz(v) for v in (lo, hi, stop_ts))
        rows = source.where((ts > lo_lit) & (ts <= hi_lit) & (ts < stop_lit))
        rows.withColumn("period", lo_lit).write.mode("append").parquet(target_path)
        lo = hi
        n += 1
    return n


def _ntz(value) -> Column:
    """A zone-less timestamp literal from a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
