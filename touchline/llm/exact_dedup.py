"""Exact duplicates of whole texts, found through an extendible-hash index on shared files.

Texts are equal when the same bytes remain after deleting ASCII white space.
A directory of hash prefixes doubles until no bucket holds more text than its
capacity. Each bucket has one owner task, which walks its keys in hash order,
chains texts whose hashes collide and compares their bytes. The index written
by the owners has one row per distinct text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.storage import stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BUCKET_BYTES = 32 << 20
MAX_DEPTH = 16
#: Distinct text held by a task before it hands its partial groups on.
COMBINE_BYTES = 32 << 20


def grow_directory(loads: np.ndarray, capacity: float) -> np.ndarray:
    """Bucket number of every hash prefix, from the load of each finest prefix.

    Starts with one bucket. An overfull bucket is split by its next bit; when
    its prefix is already as long as the directory's, the directory doubles.
    The number of slots returned is a power of two.
    """
    finest = len(loads).bit_length() - 1
    before = np.concatenate([[0], np.cumsum(loads)])
    slots, depth, buckets = np.zeros(1, np.int32), 0, [(0, 0)]
    todo = [0]
    while todo:
        number = todo.pop()
        prefix, length = buckets[number]
        width = 1 << (finest - length)
        if length == finest or before[(prefix + 1) * width] - before[prefix * width] <= capacity:
            continue
        if length == depth:
            slots, depth = np.repeat(slots, 2), depth + 1
        buckets[number] = (2 * prefix, length + 1)
        buckets.append((2 * prefix + 1, length + 1))
        span = 1 << (depth - length - 1)
        slots[(2 * prefix + 1) * span : (2 * prefix + 2) * span] = len(buckets) - 1
        todo += [number, len(buckets) - 1]
    return slots


def _directory(rows: DataFrame, capacity: int) -> np.ndarray:
    """The directory for all distinct hashes; at most 2**MAX_DEPTH sums reach the driver."""
    keys = rows.groupBy("hash").agg(F.max("n_bytes").alias("n_bytes"))
    prefix = F.shiftrightunsigned("hash", 64 - MAX_DEPTH).cast("int")
    loads = np.zeros(1 << MAX_DEPTH)
    for prefix_value, load in keys.groupBy(prefix.alias("prefix")).agg(F.sum("n_bytes")).collect():
        loads[prefix_value] = load
    return grow_directory(loads, max(capacity, loads.sum() / (1 << (MAX_DEPTH - 2))))


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (characters, id, row): the longer text, then the smaller id (null last), then the earlier row."""
    order = lambda x: (-x[0], x[1] is None, x[1] if x[1] is not None else 0, x[2])
    return a if order(a) <= order(b) else b


def _table(groups: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t.type) for c, t in zip(zip(*groups), schema)] if groups else [pa.array([], t.type) for t in schema],
        schema=schema)


def _combine(slots: np.ndarray, id_type: pa.DataType):
    """Per task: one row per distinct text seen, with its bucket, size and best document."""
    schema = pa.schema([("bucket", pa.int32()), ("hash", pa.int64()), ("content", pa.binary()), ("group_size", pa.int64()),
                        ("chars", pa.int64()), ("keep_id", id_type), ("keep_row", pa.int64())])
    shift = 64 - (len(slots).bit_length() - 1)

    def flush(groups: dict) -> pa.RecordBatch:
        return _table([(int(slots[(h & (2**64 - 1)) >> shift]), h, content, n, *best)
                       for (h, content), (n, best) in groups.items()], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, held = {}, 0
        for batch in batches:
            for doc_id, row, h, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "hash", "text"))):
                key = (h, text.encode().translate(None, WHITE_SPACE))
                best = (len(text), doc_id, row)
                if key in groups:
                    n, other = groups[key]
                    groups[key] = (n + 1, _better(best, other))
                else:
                    groups[key] = (1, best)
                    held += len(key[1]) + 200
                if held > COMBINE_BYTES:
                    yield flush(groups)
                    groups, held = {}, 0
        yield flush(groups)

    return run


def _chain(id_type: pa.DataType):
    """Owner task: rows arrive in hash order; the texts of one hash form a chain compared by bytes."""
    schema = pa.schema([("text_sha256", pa.string()), ("keep_id", id_type), ("keep_row", pa.int64()), ("group_size", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, chain = None, {}
        for batch in batches:
            done = []
            for h, content, n, *best in zip(*(c.to_pylist() for c in batch.select(
                    ["hash", "content", "group_size", "chars", "keep_id", "keep_row"]).columns)):
                if h != current:
                    done += chain.items()
                    current, chain = h, {}
                size, other = chain.get(content, (0, best))
                chain[content] = (size + n, _better(tuple(best), tuple(other)))
            yield _table([(hashlib.sha256(c).hexdigest(), b[1], b[2], n) for c, (n, b) in done], schema)
        yield _table([(hashlib.sha256(c).hexdigest(), b[1], b[2], n) for c, (n, b) in chain.items()], schema)

    return run


def _grouped(docs: DataFrame, bucket_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The numbered documents, stored, and the index of their distinct texts."""
    text = F.coalesce("text", F.lit(""))
    content = F.translate(text, WHITE_SPACE.decode(), "")
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                       content.alias("content"))
    rows = stored(rows.select("doc", "row", F.xxhash64("content").alias("hash"), F.sha2("content", 256).alias("text_sha256"),
                              F.octet_length("content").alias("n_bytes")), "exact-dedup-rows")
    id_type = {"bigint": pa.int64(), "int": pa.int32()}.get(dict(docs.dtypes)["doc_id"], pa.string())
    id_name = dict(docs.dtypes)["doc_id"]
    partial = rows.select("doc.doc_id", "row", "hash", F.coalesce("doc.text", F.lit("")).alias("text")).mapInArrow(
        _combine(_directory(rows, bucket_bytes), id_type),
        f"bucket int, hash long, content binary, group_size long, chars long, keep_id {id_name}, keep_row long")
    owned = partial.repartition("bucket").sortWithinPartitions("bucket", "hash")
    index = stored(owned.mapInArrow(_chain(id_type), f"text_sha256 string, keep_id {id_name}, keep_row long, group_size long"),
                   "exact-dedup-index")
    return rows, index


def exact_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the most characters before deletion stays, then
    the smallest doc_id (null ids last). A null text counts as empty, and all
    empty texts are equal. Of rows repeated with one id, only one is ``kept``.
    An empty table gives an empty result; other columns are ignored.
    """
    rows, index = _grouped(docs.select("doc_id", "text"), bucket_bytes)
    return rows.select("doc.doc_id", "row", "text_sha256").join(index, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The documents that stay, one per distinct text, with all their columns."""
    rows, index = _grouped(docs, bucket_bytes)
    return rows.join(index.select(F.col("keep_row").alias("row")), "row", "left_semi").select("doc.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
