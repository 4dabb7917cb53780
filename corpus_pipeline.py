"""Cleans a corpus and packs it for training.

Toxic and low-quality documents go, then exact and near copies; what is left is
packed into training sequences. Every stage works on all its predecessor kept
and is stored before the next one starts, so a lost executor costs at most the
running stage. A run starts from the documents, whatever earlier runs stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.byte_bpe import default_tokenizer_file
from touchline.llm.exact_dedup import drop_exact_copies
from touchline.llm.packing import pack_documents
from touchline.llm.simhash_dedup import drop_near_copies
from touchline.llm.storage import stored
from touchline.llm.text_quality import drop_low_quality
from touchline.llm.toxicity import drop_toxic, fit_classifier


#: Rows and bytes handed to Python at once; whole texts are long, and a batch lies in memory several times.
BATCH_ROWS = 1000
BATCH_BYTES = 16 << 20


def _short_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    _short_batches(spark)
    return drop_toxic(docs, fit_classifier(docs, _labels(spark, sf_dir)))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of trusted text finds plausible for their language."""
    _short_batches(spark)
    return drop_low_quality(docs, _labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per text, white space aside."""
    _short_batches(spark)
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of near-equal fingerprints."""
    _short_batches(spark)
    return drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of every document with their place in the training sequences."""
    _short_batches(spark)
    return pack_documents(docs, default_tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
