"""Keyed tables that grow by small versions and are read as their latest state.

Replacing keys in a plain Parquet table rewrites the rows around them. Here a
batch only writes its own rows, as a new version; a reader takes each key's rows
from the latest version that has the key. Compaction writes that state as one
base table, so that reading stays cheap however many batches came before.

A table is a folder of ``version=N`` and ``base=N`` folders. One counts from the
moment its write has committed, so a failed batch changes nothing and can be
sent again. A table has one writer at a time; readers never wait for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Versions that pile up before an append compacts the table.
COMPACT_AFTER = 50
GONE = "_gone"


def _committed(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Numbers of the committed folders of a kind, in order."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith(f"{kind}=")]
    success = spark._jvm.org.apache.hadoop.fs.Path
    return sorted(int(f.getName().split("=")[1]) for f in folders if fs.exists(success(f, "_SUCCESS")))


def _numbers(spark: SparkSession, path: str) -> tuple[int | None, list[int]]:
    """The latest base, and the versions after it."""
    bases = _committed(spark, path, "base")
    base = bases[-1] if bases else None
    return base, [v for v in _committed(spark, path, "version") if base is None or v > base]


def append(rows: DataFrame, path: str, keys: Sequence[str], gone: DataFrame | None = None, compact_after: int = COMPACT_AFTER) -> None:
    """Writes ``rows`` as the newest state of their keys; only these rows are written.

    All rows of a key belong together: its older ones no longer show. ``gone``
    names keys that have no rows any more. Sending the same rows again leaves
    the same state.
    """
    spark = rows.sparkSession
    base, versions = _numbers(spark, path)
    number = max([*versions, -1 if base is None else base]) + 1
    new = rows.withColumn(GONE, F.lit(False))
    if gone is not None:
        lost = gone.select(*keys).distinct().join(rows.select(*keys).distinct(), list(keys), "left_anti")
        new = new.unionByName(lost.withColumn(GONE, F.lit(True)), allowMissingColumns=True)
    # A failed attempt may have left uncommitted files under this number.
    new.write.mode("overwrite").parquet(f"{path}/version={number}")
    if len(versions) + 1 >= compact_after:
        compact(spark, path, keys)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """The latest rows of every key, or None before the first append.

    The base is only filtered by the keys of later versions, which are few, so
    reading does not move it.
    """
    base, versions = _numbers(spark, path)
    if base is None and not versions:
        return None
    keys = list(keys)
    if not versions:
        return spark.read.parquet(f"{path}/base={base}")
    parts = [spark.read.parquet(f"{path}/version={v}").withColumn("_version", F.lit(v)) for v in versions]
    recent = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if len(versions) > 1:
        newest = recent.groupBy(*keys).agg(F.max("_version").alias("_version"))
        recent = recent.join(newest, [*keys, "_version"], "left_semi")
    shown = recent.where(~F.col(GONE)).drop(GONE, "_version")
    if base is None:
        return shown
    older = spark.read.parquet(f"{path}/base={base}").join(recent.select(*keys).distinct(), keys, "left_anti")
    return older.unionByName(shown, allowMissingColumns=True)


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Writes the latest state as the new base. Readers that started before keep what they opened."""
    _base, versions = _numbers(spark, path)
    if versions:
        read_latest(spark, path, keys).write.mode("overwrite").parquet(f"{path}/base={versions[-1]}")


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders that no new reader opens any more, for whoever cleans the store."""
    bases = _committed(spark, path, "base")
    last = bases[-1] if bases else -1
    return [f"{path}/base={b}" for b in bases[:-1]] + [f"{path}/version={v}" for v in _committed(spark, path, "version") if v <= last]
