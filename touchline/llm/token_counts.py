"""Exact token counts of a corpus for every context limit, from one histogram of encoded lengths.

Once documents are counted by length, each question about a context limit is a
sum over the shorter lengths and one over the longer: how many documents fit,
how many tokens remain when longer ones are cut, and which length a given share
of documents keeps within.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.byte_bpe import ByteBpe, default_tokenizer_file
from touchline.llm.storage import stored

#: Lengths that are summed in one window; the sums of these spans are summed in turn.
SPAN = 1024


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(length, documents): how many whole texts encode to each number of tokens. Null texts have none."""
    bpe = ByteBpe(tokenizer_file)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([len(bpe.encode(t.as_py())) for t in texts], pa.int64())

    return docs.select(tokens("text").alias("length")).groupBy("length").agg(F.count("*").alias("documents"))


def limits_table(histogram: DataFrame) -> DataFrame:
    """One row per occurring length, as a context limit.

    documents: of exactly this length; documents_longer and tokens_longer:
    suffix sums beyond it; share_within: documents that fit, as a share of all
    (the quantile this length is); tokens_total; tokens_truncated: tokens left
    when longer documents are cut to the limit. Limits between two rows follow
    from the row below: tokens_truncated grows by documents_longer a token.
    """
    counts = histogram.select("length", "documents", (F.col("length") * F.col("documents")).alias("tokens"), F.floor(F.col("length") / SPAN).alias("span"))
    after = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = counts.groupBy("span").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "span", *[F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in "dt"],
        *[F.sum(c).over(everything).alias(f"{c}_all") for c in "dt"])
    within = Window.partitionBy("span").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = [(F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"{c[0]}_after")).alias(f"{c}_longer") for c in ("documents", "tokens")]
    found = counts.join(spans, "span").select("length", "documents", *longer, "d_all", F.col("t_all").alias("tokens_total"))
    return found.select(
        F.col("length").alias("context_limit"), "documents", "documents_longer", "tokens_longer",
        (1 - F.col("documents_longer") / F.col("d_all")).alias("share_within"), "tokens_total",
        (F.col("tokens_total") - F.col("tokens_longer") + F.col("length") * F.col("documents_longer")).alias("tokens_truncated"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, totals and truncated totals of the corpus for every context limit."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return limits_table(stored(length_histogram(docs, default_tokenizer_file()), "token-lengths"))
