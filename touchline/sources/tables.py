"""Access to the raw landing tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("seasons", "leagues", "match_feeds", "shot_feeds", "feed_pages", "fit_archive")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landing table, ``<tables_dir>/<name>.parquet``.

    Column pruning and filters downstream reach the Parquet scan, so callers
    select only what they need.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily opened landing tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def list_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Names of the ``<name>.parquet`` tables stored in a folder, from a file-system listing."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            names.append(name[: -len(".parquet")])
    return sorted(names)
