"""Packing token sequences into as few training sequences as possible.

Lengths are whole numbers up to the capacity, so the number of pieces of each
length describes a packing problem of any size in ``capacity`` counts. The
packing is worked out on those counts, whole runs of equal sequences at a
time, and every piece then looks up its place by its length and its rank among
pieces of that length.

Pieces above a third of the capacity come first: at most two fit into one
sequence, and matching the longest with the longest partner that fits is
optimal for them. Shorter pieces follow in falling order, each into the
smallest gap that takes it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.byte_bpe import ByteBpe, default_tokenizer_file
from touchline.llm.storage import stored

CAPACITY = 1024
END_ID = 2
#: Token ids that a task gathers before it hands them on.
BATCH_TOKENS = 1 << 21


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length and ids (little-endian unsigned 32-bit).

    Only documents longer than ``capacity`` are cut, into full pieces; the
    first piece takes what is left over. A null or empty text is the end id
    alone. Repeated rows and ids stay as they are; other columns are dropped.
    """
    bpe = ByteBpe(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary())])
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(bpe.encode(text.as_py()), end_id).astype("<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                rows += [(doc_id, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
                held += len(ids)
                if held > BATCH_TOKENS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length int, ids binary")


def plan_packing(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go, from ``counts[length]``.

    Rows are (length, first, sequence, offset): from the ``first``-th piece of
    a length on, pieces go to ``sequence`` and the ones after it, at ``offset``.
    Their number depends on the capacity, not on how many pieces there are.
    """
    left, used, places = [int(n) for n in counts], [0] * len(counts), []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs of (first sequence, number)
    opened = 0

    def place(length: int, number: int, sequence: int, offset: int) -> None:
        places.append((length, used[length], sequence, offset))
        used[length] += number
        left[length] -= number

    smallest = capacity // 3 + 1
    for length in range(capacity, smallest - 1, -1):
        partner = min(length, capacity - length)
        while left[length]:
            while partner >= smallest and left[partner] < 1 + (partner == length):
                partner -= 1
            number, offset = left[length], length
            if partner >= smallest:
                number = left[length] // 2 if partner == length else min(left[length], left[partner])
                offset += partner
            place(length, number, opened, 0)
            if partner >= smallest:
                place(partner, number, opened, length)
            gaps[capacity - offset].append((opened, number))
            opened += number
    for length in range(min(smallest - 1, capacity), 0, -1):
        gap = length
        while left[length]:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:
                each = capacity // length
                sequence, number = opened, -(-left[length] // each)
                opened, gap = opened + number, capacity
            else:
                sequence, number = gaps[gap].pop()
            each = min(gap // length, left[length])
            full = min(number, left[length] // each)
            for n in range(each):
                place(length, full, sequence, capacity - gap + n * length)
            gaps[gap - each * length].append((sequence, full))
            if number > full:
                gaps[gap].append((sequence + full, number - full))
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def _numbered(capacity: int):
    """Adds the writing task and each piece's rank among the task's pieces of its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=capacity + 1)
            rank = np.empty(len(lengths), np.int64)
            rank[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece_row"), pa.array(lengths), pa.array(np.full(len(lengths), task, np.int32)), pa.array(rank + seen[lengths])],
                ["piece_row", "length", "task", "rank"])
            seen += counts

    return run


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: their sequence and their place in it, without gaps.

    ``length`` (int, 1 to ``capacity``) counts a piece's tokens; all columns are
    kept. Equal and repeated pieces are packed one by one. No pieces, no
    sequences.
    """
    schema = "piece_row " + pieces.select(F.struct("*")).schema[0].dataType.simpleString() + ", length int, task int, rank long"
    rows = stored(pieces.select(F.struct("*").alias("piece_row"), "length").mapInArrow(_numbered(capacity), schema), "packing-pieces")
    by_task = rows.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = stored(by_task.select("length", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "packing-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = plan_packing(counts, capacity)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        keys = places[:, 0] << 48 | places[:, 1]
        at = places[np.searchsorted(keys, lengths.astype(np.int64) << 48 | ranks, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(at[:, 2] + ranks - at[:, 1]), pa.array(at[:, 3])], ["sequence_id", "offset"])

    placed = rows.join(by_task.drop("n"), ["length", "task"]).select(
        "piece_row", place("length", F.col("rank") + F.col("before")).alias("place"))
    return placed.select("piece_row.*", "place.*")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every document's token pieces with their place in the packed sequences."""
    return pack_pieces(cut_documents(docs, tokenizer_file, capacity, end_id), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = cut_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer_file())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
