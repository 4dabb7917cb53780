"""Near-duplicates by SimHash fingerprints, searched with a generalised pigeonhole principle.

Two fingerprints within d bits of each other, cut into m groups of bits, are
within t_i bits in some group i whenever the thresholds satisfy
sum(t_i + 1) = d + 1. Bits that tend to agree are put into one group, which
leaves the other groups selective. A dynamic program gives each group its own
threshold, from the number of candidates that the bit statistics of all
fingerprints lead it to expect; a threshold of -1 skips a group.

Fingerprints that share a probed key form a bucket. Every pair of a bucket is
verified on all 64 bits, and a bucket hands on only as many links as connect
it in the same way, never all pairs.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.storage import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints of one bucket that a task compares; larger buckets are split by further bits first.
BUCKET_ROWS = 50_000
#: Cost of shuffling one probe, in verified pairs.
PROBE_COST = 50
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash: a bit is set when over half the shingle hashes have it.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    count, ones = 0, np.zeros(BITS, np.int64)
    while part := list(itertools.islice(shingles, 1 << 15)):
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in part), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        count += len(part)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _fingerprints(shingle_words: int):
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return run


# ----------------------------------------------------------------- search plan


def _bit_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: how many fingerprints have bits i and j both set."""
    sums = np.zeros((BITS, BITS))
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
        sums += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()), pa.array(sums.ravel().astype(np.int64))], ["cell", "n"])


def group_bits(both: np.ndarray, count: int, groups: int) -> list[list[int]]:
    """Bits in ``groups`` groups of equal width, each grown from a seed by its most correlated free bit."""
    mean = np.diag(both) / count
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    related = np.abs(both / count - np.outer(mean, mean)) / np.outer(spread, spread)
    free, found = set(range(BITS)), []
    for left in range(groups, 0, -1):
        width = -(-len(free) // left)
        own = [min(free, key=lambda b: (spread[b], b))]
        free.remove(own[0])
        while len(own) < width:
            own.append(max(free, key=lambda b: (related[b, own].sum(), -b)))
            free.remove(own[-1])
        found.append(sorted(own))
    return found


def expected_cost(mean: np.ndarray, count: int, bits: list[int], threshold: int) -> float:
    """Probes and candidate pairs of one group of bits at a threshold, if its bits were independent."""
    if threshold < 0:
        return 0.0
    differ = np.zeros(threshold + 1)
    differ[0] = 1
    for p in 2 * mean[bits] * (1 - mean[bits]):
        differ[1:] = differ[1:] * (1 - p) + differ[:-1] * p
        differ[0] *= 1 - p
    return PROBE_COST * count * comb(len(bits), threshold) + differ.sum() * count * (count - 1) / 2


def plan_search(both: np.ndarray, count: int, distance: int) -> list[tuple[list[int], int]]:
    """The groups of bits to probe and their thresholds, at the least expected cost."""
    mean, best = np.diag(both) / max(count, 1), (float("inf"), [])
    for groups in range(max(2, (distance + 2) // 2), distance + 4):
        parts = group_bits(both, max(count, 1), groups)
        table = {0: (0.0, [])}  # spent units of threshold + 1 -> cost, thresholds
        for bits in parts:
            options = {}
            for (spent, (cost, chosen)), t in itertools.product(table.items(), range(-1, min(2, distance) + 1)):
                new = (cost + expected_cost(mean, count, bits, t), [*chosen, t])
                if (units := spent + t + 1) <= distance + 1 and new < options.get(units, (float("inf"),)):
                    options[units] = new
            table = options
        if distance + 1 in table and table[distance + 1][0] < best[0]:
            best = (table[distance + 1][0], [(b, t) for b, t in zip(parts, table[distance + 1][1]) if t >= 0])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """One mask for each way to leave out as many bits of a group as its threshold."""
    return [_signed(sum(1 << b for b in bits if b not in out))
            for bits, t in plan for out in itertools.combinations(bits, t)]


# ----------------------------------------------------------------- links


def _spanning(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect one bucket's fingerprints like all its pairs within ``distance`` do."""
    links, rest = [], values.view(np.uint64)
    while len(rest):
        found, rest = [rest[0]], rest[1:]
        while found and len(rest):
            at = found.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            if near.any():
                links += [(int(at.view(np.int64)), int(x)) for x in rest[near].view(np.int64)]
                found += list(rest[near])
                rest = rest[~near]
    return links


def _verify(distance: int):
    """Buckets arrive sorted; small ones are compared all at once, row against k-th next row."""

    def linked(bucket: np.ndarray, fp: np.ndarray) -> list[tuple[int, int]]:
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sizes = np.diff(np.r_[starts, len(bucket)])
        links = []
        for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
            links += _spanning(fp[start : start + size], distance)
        small = np.repeat(sizes <= 64, sizes)
        bucket, fp = bucket[small], fp[small]
        for step in range(1, 64):
            same = bucket[step:] == bucket[:-step]
            if not same.any():
                break
            a, b = fp[:-step][same], fp[step:][same]
            near = np.bitwise_count((a ^ b).view(np.uint64)) <= distance
            links += zip(a[near].tolist(), b[near].tolist())
        return links

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, fp = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is None:
                cut = len(bucket)
            else:
                bucket = np.r_[bucket, batch.column(0).to_numpy()]
                fp = np.r_[fp, batch.column(1).to_numpy()]
                cut = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            links = linked(bucket[:cut], fp[:cut]) if cut else []
            bucket, fp = bucket[cut:], fp[cut:]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["u", "v"])

    return run


def _keyed(rows: DataFrame, masks: list[int] | F.Column) -> DataFrame:
    """One row per fingerprint and mask: the bucket it falls into and the bits its members share."""
    listed = F.array(*[F.lit(m) for m in masks]) if isinstance(masks, list) else masks
    keys = rows.select("fp", F.explode(listed).alias("fixed"))
    keys = keys.withColumn("bucket", F.xxhash64("fixed", F.col("fp").bitwiseAND(F.col("fixed"))))
    # Counted before they are gathered: a bucket with very many members reaches the count as one row a task.
    return keys.join(keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")


def _narrower(distance: int, seed: int):
    """For a bucket's shared bits: masks that add each of distance + 1 parts of its other bits."""

    @F.arrow_udf("array<long>")
    def run(fixed: pa.Array) -> pa.Array:
        known = {}
        for mask in set(fixed.to_pylist()):
            free = [b for b in range(BITS) if not mask >> b & 1]
            np.random.default_rng(seed).shuffle(free)
            known[mask] = [_signed((mask | sum(1 << b for b in free[i :: distance + 1])) & (2**BITS - 1)) for i in range(distance + 1)]
        return pa.array([known[m] for m in fixed.to_pylist()], pa.list_(pa.int64()))

    return run


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (u, v) that connect the distinct fingerprints ``fp`` exactly like all pairs within ``distance`` bits."""
    bucket_rows = max(bucket_rows, 1 << distance)  # as many may differ in bits too few to split
    cells = fingerprints.select("fp").mapInArrow(_bit_sums, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect()
    both = np.zeros(BITS * BITS)
    for cell, n in cells:
        both[cell] = n
    plan = plan_search(both.reshape(BITS, BITS), fingerprints.count(), distance)
    keyed, found = stored(_keyed(fingerprints, _masks(plan)), "simhash-buckets"), []
    while True:
        fit = keyed.where(F.col("n") <= bucket_rows).select("bucket", "fp")
        found.append(fit.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_verify(distance), "u long, v long"))
        large = keyed.where(F.col("n") > bucket_rows)
        if large.isEmpty():
            break
        # Members of a bucket differ in at most `distance` of the bits they do not share, so one of distance + 1 parts agrees.
        keyed = stored(_keyed(large, _narrower(distance, len(found))("fixed")), "simhash-buckets")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def _classes(rows: DataFrame, distance: int, bucket_rows: int) -> DataFrame:
    """(fp, component) of the distinct fingerprints that have a near neighbour."""
    distinct = stored(rows.select("fp").distinct(), "simhash-distinct")
    return connected_components(near_links(distinct, distance, bucket_rows)).select(F.col("node").alias("fp"), "component")


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """doc_id, fp and component_id of every document.

    component_id is the smallest doc_id reachable through links of at most
    ``distance`` differing bits, the document's own included; null ids are
    passed over, and a component of null ids alone has a null one. Null texts
    count as empty; all texts without words share fingerprint 0. Repeated rows
    stay repeated. Other columns are ignored.
    """
    rows = stored(docs.select("doc_id", _fingerprints(shingle_words)("text").alias("fp")), "simhash-fingerprints")
    least = rows.groupBy("fp").agg(F.min("doc_id").alias("least")).join(_classes(rows, distance, bucket_rows), "fp", "left")
    least = least.withColumn("component", F.coalesce("component", "fp"))
    smallest = least.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(least.select("fp", "component").join(smallest, "component"), "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group, that with the smallest doc_id (null ids last), with all its columns."""
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                              _fingerprints(shingle_words)("text").alias("fp")), "simhash-fingerprints")
    first = F.min(F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("doc_id"), "row")).alias("first")
    least = rows.groupBy("fp").agg(first).join(_classes(rows, distance, BUCKET_ROWS), "fp", "left")
    kept = least.groupBy(F.coalesce("component", "fp")).agg(F.min("first").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles link at three or fewer bits."""
    groups = near_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
