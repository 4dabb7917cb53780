"""Text quality from an interpolated modified Kneser-Ney model of trusted text.

The model predicts each byte from the bytes before it, so no text has unknown
words. Its counts and smoothing weights are tables keyed by n-gram, spread
over the cluster like any other; nothing of the model is held whole anywhere.

Scoring joins those tables with the n-grams of the corpus. Documents are first
gathered into blocks of some megabytes; a block asks once for each distinct
n-gram in it, and the answers come back as one row for it. Per-document
perplexities follow from there. Languages differ in how predictable they are,
so the perplexity that rejects a document is a quantile of its own language's
good texts, taken over those that the model was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.storage import stored, stored_by

ORDER = 5
BLOCK_BYTES = 32 << 20
#: Bytes of text whose n-grams are sorted at once.
SORT_BYTES = 1 << 20
#: Labelled ids that may be broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: One in so many good texts is held out of the training, to show what unseen good texts score.
HELD_OUT = 5
#: The share of a language's held-out good texts that its threshold keeps.
QUANTILE = 0.98
#: Held-out texts that a language needs for a quantile of its own.
ENOUGH = 50
#: How much higher a threshold lies that rests on fewer texts.
MARGIN = 1.1


def ngrams(text: str, order: int = ORDER) -> np.ndarray:
    """The n-gram that ends at each byte of the UTF-8 text, as one number; zero bytes stand before the text."""
    data = np.frombuffer(b"\0" * (order - 1) + text.encode(), np.uint8).astype(np.int64)
    found = np.zeros(len(data) - order + 1, np.int64)
    for i in range(order):
        found = found << 8 | data[i : i + len(found)]
    return found


def texts_of(batch: pa.RecordBatch) -> pa.Array:
    return pc.struct_field(batch.column("doc"), "text")


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in order with their summed counts."""
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)


def _blocks(order: int, block_bytes: int):
    """Rows (doc, trusted) to blocks: the rows themselves, their distinct n-grams and those of trusted texts, counted."""
    out = pa.schema([("block", pa.int64()), ("rows", pa.binary()), ("grams", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        kept, held, parts = [], 0, []

        def gather(texts: list[str], trusted: list[bool]) -> None:
            for want in (True, False):
                own = [ngrams(t, order) for t, known in zip(texts, trusted) if known == want and t]
                if own:
                    grams, n = np.unique(np.concatenate(own), return_counts=True)
                    parts.append((grams, n if want else np.zeros_like(n)))
            if len(parts) > 16:
                parts[:] = [_merged(parts)]

        def block() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, kept[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                for batch in kept:
                    writer.write_batch(batch)
            grams, counts = _merged(parts) if parts else (np.zeros(0, np.int64),) * 2
            return pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip((number, sink.getvalue().to_pybytes(), grams, counts), out)], schema=out)

        for batch in batches:
            start, size, texts, trusted = 0, 0, [], []
            lengths = pc.fill_null(pc.binary_length(texts_of(batch)), 0).to_pylist()
            for at, (text, known, length) in enumerate(zip(texts_of(batch), batch.column("trusted").to_pylist(), lengths), 1):
                texts.append(text.as_py() or "")
                trusted.append(known)
                size += length
                if size > SORT_BYTES or at == batch.num_rows:
                    gather(texts, trusted)
                    kept.append(batch.slice(start, at - start))
                    held, start, size, texts, trusted = held + size, at, 0, [], []
                if held > block_bytes:
                    yield block()
                    number, kept, held = number + 1, [], 0
                    parts.clear()
        if kept:
            yield block()

    return run


# ----------------------------------------------------------------- model


def _count_tables(blocks: DataFrame, order: int) -> list[DataFrame]:
    """(gram, n) for orders 1 to ``order``: occurrences at the top, distinct left neighbours below."""
    pairs = blocks.select(F.explode(F.arrays_zip("grams", "counts")).alias("p")).select("p.*").where("counts > 0")
    tables = [stored(pairs.groupBy(F.col("grams").alias("gram")).agg(F.sum("counts").alias("n")), "ngram-counts")]
    for length in range(order - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << 8 * length) - 1)
        tables.append(stored(tables[-1].groupBy(suffix.alias("gram")).agg(F.count("*").alias("n")), "ngram-counts"))
    return tables[::-1]


def discounts(seen: list[int]) -> list[float]:
    """The three discounts of modified Kneser-Ney smoothing, for n-grams seen once, twice and more often.

    ``seen`` has the number of n-grams seen one to four times. Where a small
    corpus lacks one of these, the discount is what absolute discounting takes.
    """
    n1, n2, n3, n4 = seen
    if not (n1 and n2 and n3 and n4):
        return [0.5, 0.75, 0.75]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.1), k) for k, d in zip((0.95, 1.9, 2.85), found)]


def _probabilities(tables: list[DataFrame], wanted: DataFrame) -> DataFrame:
    """(gram, p) for each wanted n-gram of the highest order: its last byte's probability after the others."""
    needs = [stored(wanted, "ngrams-wanted")]
    for length in range(len(tables) - 1, 0, -1):
        needs.append(needs[-1].select(F.col("gram").bitwiseAND((1 << 8 * length) - 1).alias("gram")).distinct())
    below = None
    for length, (table, need) in enumerate(zip(tables, needs[::-1]), 1):
        seen = table.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
        one, two, more = discounts(list(seen))
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        contexts = table.groupBy(F.shiftright("gram", 8).alias("context")).agg(F.sum("n").alias("total"), F.sum(discount).alias("spare"))
        found = need.join(table.select("gram", (F.col("n") - discount).alias("own")), "gram", "left")
        found = found.withColumn("context", F.shiftright("gram", 8)).join(contexts, "context", "left")
        if below is None:
            found = found.withColumn("lower", F.lit(1 / 256))
        else:
            lower = below.select(F.col("gram").alias("suffix"), F.col("p").alias("lower"))
            found = found.withColumn("suffix", F.col("gram").bitwiseAND((1 << 8 * (length - 1)) - 1)).join(lower, "suffix")
        p = F.when(F.col("total").isNull(), F.col("lower")).otherwise(
            (F.coalesce("own", F.lit(0.0)) + F.col("spare") * F.col("lower")) / F.col("total"))
        below = stored(found.select("gram", p.alias("p")), "ngram-probabilities")
    return below


# ----------------------------------------------------------------- scoring


def _scored(order: int, columns: list[str]):
    """Blocks with the log-probabilities of their n-grams, back to their rows with a perplexity."""

    def carried(docs: pa.StructArray) -> pa.StructArray:
        return pa.StructArray.from_arrays([pc.struct_field(docs, c) for c in columns], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, answers in zip(batch.column("rows"), batch.column("answers")):
                pairs = answers.values
                grams, logs = ((pairs.field(i).to_numpy(zero_copy_only=False) if pairs is not None else np.zeros(0)) for i in (0, 1))
                by_gram = np.argsort(grams)
                grams, logs = grams[by_gram], logs[by_gram]
                for part in pa.ipc.open_stream(rows.as_buffer()):
                    values = []
                    for text in texts_of(part):
                        own = ngrams(text.as_py() or "", order)
                        values.append(float(np.exp(-logs[np.searchsorted(grams, own)].mean(dtype=np.float64))) if len(own) else None)
                    yield pa.RecordBatch.from_arrays([carried(part.column("doc")), *part.columns[1:], pa.array(values, pa.float64())], [*part.schema.names, "perplexity"])

    return run


def perplexities(docs: DataFrame, columns: list[str] | None = None, order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc, trusted, perplexity) for rows (doc, trusted), where ``doc`` has a ``text`` and whatever else a document has.
    The result's ``doc`` has the chosen columns, or all; columns beside it are kept.

    Texts marked as trusted train the model. The perplexity is per byte, and
    null for null and empty texts. Without any trusted text all bytes are
    equally likely. Repeated rows count as often as they occur.
    """
    columns = columns or docs.select("doc.*").columns
    kind = docs.select(F.struct(*[F.col("doc")[c].alias(c) for c in columns])).schema[0].dataType.simpleString()
    rows = docs.select("doc", F.coalesce("trusted", F.lit(False)).alias("trusted"), *[c for c in docs.columns if c not in ("doc", "trusted")])
    beside = ", ".join(f"{c} {t}" for c, t in rows.dtypes[1:])
    blocks = stored_by(rows.mapInArrow(
        _blocks(order, block_bytes), "block long, rows binary, grams array<long>, counts array<long>"), "text-blocks", "block")
    asked = blocks.select("block", F.explode("grams").alias("gram"))
    known = _probabilities(_count_tables(blocks, order), asked.select("gram").distinct())
    answers = asked.join(known, "gram").groupBy("block").agg(F.collect_list(F.struct("gram", F.log("p").cast("float").alias("log"))).alias("answers"))
    return blocks.select("block", "rows").join(answers, "block", "left").select("rows", "answers").mapInArrow(
        _scored(order, columns), f"doc {kind}, {beside}, perplexity double")


def thresholds(scored: DataFrame) -> DataFrame:
    """(of_lang, threshold) from scored rows (doc, trusted, quality, perplexity), for languages with good texts.

    A language's threshold is the ``QUANTILE`` of its held-out good texts. With
    fewer than ``ENOUGH`` of them, it is what is usual in the language, raised by
    as much as the quantile of all languages lies above the usual there, and by
    ``MARGIN``. Labelled junk has no part in it. Without any held-out text there
    are no thresholds.
    """
    good = scored.where("quality = 1 and perplexity is not null").select(F.col("doc.lang").alias("of_lang"), F.log("perplexity").alias("log"), "trusted")
    unseen = F.when(~F.col("trusted"), F.col("log"))
    usual = stored(good.groupBy("of_lang").agg(
        F.coalesce(F.percentile_approx(unseen, 0.5), F.percentile_approx("log", 0.5)).alias("usual"),
        F.percentile_approx(unseen, QUANTILE).alias("own"), F.count(unseen).alias("unseen")), "usual-perplexities")
    beside = good.where("not trusted").join(F.broadcast(usual.select(F.col("of_lang").alias("lang"), "usual")), F.col("of_lang").eqNullSafe(F.col("lang")))
    above = beside.agg(F.percentile_approx(F.col("log") - F.col("usual"), QUANTILE)).first()[0]
    shared = F.col("usual") + F.lit(above).cast("double") + log(MARGIN)
    return usual.select("of_lang", F.exp(F.when(F.col("unseen") >= ENOUGH, F.col("own")).otherwise(shared)).alias("threshold"))


def judged(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(doc, perplexity, threshold, kept): every document with its language's threshold.

    ``doc`` has the chosen columns, ``lang`` among them, or all.

    Good texts are documents labelled with quality 1, junk those with only 0.
    The model is trained on good texts but for a held-out share; equal texts
    are held out together. Documents of languages without good texts, and
    texts without a perplexity, are kept.
    """
    marks = labels.where("quality in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("quality").alias("quality"))
    if marks.count() <= BROADCAST_IDS:
        marks = F.broadcast(marks)
    rows = docs.select(F.struct("*").alias("doc"), "doc_id").join(marks, F.col("doc_id") == F.col("labelled_id"), "left")
    trained = (F.col("quality") == 1) & (F.pmod(F.xxhash64("doc.text"), F.lit(HELD_OUT)) != 0)
    scored = stored(perplexities(rows.select("doc", trained.alias("trusted"), "quality"), columns), "perplexities")
    both = scored.join(F.broadcast(thresholds(scored)), F.col("doc.lang").eqNullSafe(F.col("of_lang")), "left")
    return both.select("doc", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents within their language's threshold, with all their columns."""
    return judged(docs, labels).where("kept").select("doc.*")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of all documents under the model of those labelled as good."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judged(docs.select("doc_id", "lang", "text"), labels, ["doc_id", "lang"]).select("doc.doc_id", "doc.lang", "perplexity", "threshold", "kept")
