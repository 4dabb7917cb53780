"""Intermediate tables of the corpus operators, written to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from touchline.session import new_work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` once below ``spark.checkpoint.dir`` and returns the written table.

    Several readers then share one computation, and a lost executor costs
    nothing that was already written.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, job: str, key: str) -> DataFrame:
    """Like ``stored``, in buckets of ``key``: a join on it leaves the written rows where they are."""
    spark, name = df.sparkSession, f"{job}_{uuid.uuid4().hex}".replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.option("compression", "zstd").option("path", new_work_dir(spark, job)).bucketBy(buckets, key).saveAsTable(name)
    return spark.table(name)
