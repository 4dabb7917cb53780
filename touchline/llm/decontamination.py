"""Removal of benchmark passages from training texts, found with a generalised suffix automaton.

The automaton accepts every run of words of every test item. A text's words are
streamed through it once; each step gives the longest run ending there that some
item also has. Where that run is as long as a window, or is a whole shorter
item, the words it covers are a leak.

Test items are cut into overlapping pieces, so that neither a long item nor a
large collection makes an automaton that outgrows a task: pieces are dealt into
as many automata as their words need, and the texts are read once for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.storage import stored

WINDOW = 10
#: Words of a piece of an item, and of all pieces in one automaton.
PIECE_WORDS = 10_000
AUTOMATON_WORDS = 100_000
#: Bytes of a text split into words at once.
CHUNK_BYTES = 1 << 20
#: Letters and digits in lower case and all of UTF-8's other bytes as they are; white space for the rest.
NORMAL = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"


def words_of(text: str) -> Iterator[list[bytes]]:
    """The normalised words of a text, chunk by chunk."""
    data = text.encode()
    start = 0
    while start < len(data):
        end = start + CHUNK_BYTES
        while end < len(data) and NORMAL[data[end]] != 32:
            end += 1
        yield data[start:end].translate(NORMAL).split()
        start = end


class SuffixAutomaton:
    """All runs of words of a set of items, and which items have a run of ``window`` words or are shorter and whole."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = []
        for item, words in items:
            state, states = 0, []
            for word in words:
                state = self._extend(state, word)
                states.append(state)
            ends.append((item, states))
        self._mark(ends)

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of an item's words up to ``word``, when ``last`` is the state before it."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            shorter = self.next[last][word]
            self.link[new] = shorter if self.length[shorter] == self.length[last] + 1 else self._split(last, word, shorter)
        return new

    def _split(self, last: int, word: bytes, state: int) -> int:
        """Gives the runs of ``state`` that are no longer than those of ``last`` and ``word`` a state of their own."""
        own = self._state(self.length[last] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = own
        while last >= 0 and self.next[last].get(word) == state:
            self.next[last][word] = own
            last = self.link[last]
        return own

    def _mark(self, ends: list[tuple[str, list[int]]]) -> None:
        """``items``: those found with a state. ``full``: the nearest state up the links, itself included, that has some."""
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        # Of the states up the links of a run, the one that holds its last ``window`` words.
        holder = [0] * len(self.link)
        for state in by_length:
            holder[state] = holder[self.link[state]] or (state if self.length[state] >= self.window else 0)
        self.items: dict[int, set] = {}
        for item, states in ends:
            for state in [holder[s] for s in states[self.window - 1 :]] or states[-1:]:
                self.items.setdefault(state, set()).add(item)
        self.full = [0] * len(self.link)
        for state in by_length:
            self.full[state] = state if state in self.items else self.full[self.link[state]]

    def find(self, text: str) -> tuple[int, list[tuple[int, int]], set[str]]:
        """(words, covered spans as first and last word, items found) of a whole text."""
        following, link, length, full, window = self.next, self.link, self.length, self.full, self.window
        state = matched = at = 0
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        for chunk in words_of(text):
            for at, word in enumerate(chunk, at):
                step = following[state].get(word)
                while step is None and state:
                    state = link[state]
                    matched = length[state]
                    step = following[state].get(word)
                if step is None:
                    continue
                state, matched = step, matched + 1
                leak = full[state]
                if leak:
                    self._cover(leak, state, matched, at, spans, found)
            at += bool(chunk)
        return at, spans, set().union(*(self.items[s] for s in found))

    def _cover(self, leak: int, state: int, matched: int, at: int, spans: list[tuple[int, int]], found: set[int]) -> None:
        """Notes the items whose window or whole text ends at word ``at``, and the words that the longest of them covers."""
        covered = 0
        while leak:
            # A state stands for runs of several lengths; of its own state, only those up to the match have been read.
            needed = min(self.length[leak], self.window)
            if leak != state or matched >= needed:
                found.add(leak)
                covered = max(covered, needed)
            leak = self.full[self.link[leak]]
        if covered:
            first = at - covered + 1
            while spans and spans[-1][1] >= first - 1:
                first = min(first, spans.pop()[0])
            spans.append((first, at))


def _pieces(window: int):
    """Items in pieces that share all but one word of a window with the next, so that each window is in one piece."""
    kinds = pa.schema([("item_id", pa.string()), ("words", pa.list_(pa.binary()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                words = [w for chunk in words_of(text) for w in chunk]
                parts = [words[at : at + PIECE_WORDS + window - 1] for at in range(0, max(len(words) - window + 1, min(len(words), 1)), PIECE_WORDS)]
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(parts), pa.string()), pa.array(parts, kinds[1].type)], schema=kinds)

    return run


def _finder(spark: SparkSession, pieces: DataFrame, window: int):
    """A function of texts that looks up the given pieces, which are few enough for one automaton."""
    shared = spark.sparkContext.broadcast(SuffixAutomaton([(r.item_id, [bytes(w) for w in r.words]) for r in pieces.collect()], window))
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    kinds = [pa.field("n_words", pa.int64()), pa.field("spans", pa.list_(span)), pa.field("items", pa.list_(pa.string()))]

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            n, spans, items = shared.value.find(text.as_py() or "")
            rows.append((n, [{"first": a, "last": b} for a, b in spans], sorted(items - {None})))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, k.type) for c, k in zip(columns, kinds)], fields=kinds)

    return find


def _joined_spans(spans: Column) -> Column:
    """Spans in order, those that touch or overlap as one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= span["first"] - 1),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.sort_array(spans), F.slice(spans, 1, 0), add)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """(doc, n_words, spans, items): every row of ``docs`` with the passages it shares with test items (item_id, text).

    A passage is shared when it has ``window`` consecutive words of an item, or
    all words of a shorter one. ``spans`` are the first and last word of each,
    from 0; ``items`` the distinct ids in string order. Null and empty texts
    have no words. Repeated rows of either table change nothing for the others.
    Items without an id are looked for, but not named. Other columns of
    ``docs`` stay in ``doc``.
    """
    spark = docs.sparkSession
    known = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    pieces = stored(known.mapInArrow(_pieces(window), "item_id string, words array<binary>"), "benchmark-pieces")
    parts = ceil((pieces.agg(F.sum(F.size("words"))).first()[0] or 1) / automaton_words)
    rows = docs.select(F.struct("*").alias("doc"))
    if parts == 1:
        return rows.select("doc", _finder(spark, pieces, window)("doc.text").alias("found")).select("doc", "found.*")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "leak-rows")
    found = None
    for part in range(parts):
        own = pieces.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)) == part)
        more = stored(rows.select("row", _finder(spark, own, window)("doc.text").alias("found")).select("row", "found.*"), "leaks")
        found = more if found is None else found.unionByName(more)
    found = found.groupBy("row").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
                                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return rows.join(found, "row").select("doc", "n_words", _joined_spans(F.col("spans")).alias("spans"), "items")


def covered_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    left, start, spans = [], 0, iter(spans)
    first, last = next(spans, (None, None))
    for number, word in enumerate(WORD.finditer(text)):
        if number == first:
            left.append(text[start : word.start()])
        if number == last:
            start = word.end()
            first, last = next(spans, (None, None))
            if first is None:
                break
    return "".join(left) + text[start:]


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, longest: int = 0, coverage: float = 0.5) -> DataFrame:
    """The documents without the passages they share with test items.

    Passages of more than ``longest`` words are cut out of their text. A
    document goes when shared passages cover more than ``coverage`` of its
    words. All columns stay; texts without shared passages, null ones too, are
    unchanged.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut_spans(t, [(s["first"], s["last"]) for s in own]) if own else t
                         for t, own in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    found = find_leaks(docs, items, window).where(covered_words(F.col("spans")) <= coverage * F.col("n_words"))
    text = cut("doc.text", F.filter("spans", lambda s: s["last"] - s["first"] + 1 > longest))
    return found.select("doc", text.alias("cut")).select(*[F.col("cut").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is shared with items of the benchmark, and with which."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = find_leaks(docs.select("doc_id", "text"), items)
    return found.select("doc.doc_id", "n_words", covered_words(F.col("spans")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
