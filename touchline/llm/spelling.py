"""Groups of spelling variants: words that differ by one character, each led to its most frequent form.

Every way to cut a word in two is a pair of numbers: the node of its first part
in a trie of the words, and that of its last part in a trie of the words read
backwards. Two words differ by one replaced character when both have the same
pair around the skipped position, and by one inserted character when one's pair
around a skipped position is the other's pair at a cut. So neighbours meet in
groups by pair, at most one for each character of the alphabet, and no words are
compared. The work for a word grows with its length, not its square.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored

#: Runs of Latin letters, with those of Latin-1.
WORD = re.compile(r"[A-Za-zÀ-ÿ]+")
MIN_LENGTH, MIN_COUNT = 5, 3
#: How much more frequent a neighbour must be to count as the form a word stands for.
FORM_RATIO = 2
#: Text whose words are counted before a task hands the counts on.
COMBINE_BYTES = 8 << 20
#: Words are dealt to tasks by so many characters; the trie's upper nodes, which tasks share, are numbered by theirs.
HEAD = 3
#: Pairs handed on at once.
BATCH_PAIRS = 1 << 16
CUT, SKIP, SKIP_REPEATED = range(3)


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the words of all whole texts, A to Z in lower case, that are long and frequent enough. Null texts have none."""
    kinds = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def table(counts: Counter) -> pa.RecordBatch:
        long = {w: n for w, n in counts.items() if len(w) >= min_length}
        return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], schema=kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = Counter(), 0
        for batch in batches:
            for text in batch.column("text"):
                data = (text.as_py() or "").encode().lower()  # of bytes, only A to Z change
                counts.update(WORD.findall(data.decode()))
                held += len(data)
                if held > COMBINE_BYTES:
                    yield table(counts)
                    counts, held = Counter(), 0
        yield table(counts)

    words = docs.select("text").mapInArrow(run, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


# ----------------------------------------------------------------- trie nodes


def _shared(a: str, b: str) -> int:
    """Characters that two words begin with alike."""
    n = min(len(a), len(b))
    return n if a[:n] == b[:n] else next(i for i, (x, y) in enumerate(zip(a, b)) if x != y)


class TrieNodes:
    """Numbers the trie nodes of words that come in order: those a word shares with the one before keep their numbers."""

    def __init__(self, task: int):
        self.next, self.word, self.nodes = 1 << 62 | task << 40, "", [0]

    def of(self, word: str) -> list[int]:
        """The nodes of the word's beginnings, from the empty one to the whole word."""
        upper = [0]
        for letter in word[: HEAD - 1]:
            upper.append(upper[-1] << 21 | ord(letter) + 1)
        known = self.nodes[HEAD : _shared(self.word, word) + 1]
        new = max(len(word) + 1 - len(upper) - len(known), 0)
        self.word, self.nodes = word, [*upper, *known, *range(self.next, self.next + new)]
        self.next += new
        return self.nodes


def _number_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each word's place among those of its task, and the nodes of its beginnings."""
    trie, number = TrieNodes(TaskContext.get().partitionId()), 0
    for batch in batches:
        nodes = [trie.of(w) for w in batch.column("word").to_pylist()]
        numbers = pa.array(range(number, number + len(nodes)), pa.int64())
        number += len(nodes)
        yield pa.RecordBatch.from_arrays([*batch.columns, numbers, pa.array(nodes, pa.list_(pa.int64()))], [*batch.schema.names, "number", "beginnings"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of nodes around every cut and every skipped character of words that come in order of their ends."""
    trie = TrieNodes(TaskContext.get().partitionId())

    def table(batch: pa.RecordBatch, sizes: list[int], start: int, firsts: list, lasts: list, kinds: list) -> pa.RecordBatch:
        rows = pa.array(np.repeat(np.arange(start, start + len(sizes)), sizes))
        own = [pc.take(batch.column(c), rows) for c in ("head", "number", "n")]
        return pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), pa.array(lasts, pa.int64()), pa.array(kinds, pa.int8()), *own],
                                          ["first", "last", "kind", "head", "number", "n"])

    for batch in batches:
        start, sizes, firsts, lasts, kinds = 0, [], [], [], []
        for word, beginnings in zip(batch.column("word").to_pylist(), batch.column("beginnings")):
            begins, ends = beginnings.values.to_pylist(), trie.of(word[::-1])[::-1]
            firsts += begins + begins[:-1]
            lasts += ends + ends[1:]
            kinds += [CUT] * len(begins) + [SKIP_REPEATED if a == b else SKIP for a, b in zip(word, [None, *word])]
            sizes.append(2 * len(word) + 1)
            if len(firsts) > BATCH_PAIRS:
                yield table(batch, sizes, start, firsts, lasts, kinds)
                start, sizes, firsts, lasts, kinds = start + len(sizes), [], [], [], []
        yield table(batch, sizes, start, firsts, lasts, kinds)


# ----------------------------------------------------------------- neighbours


def _neighbours(pairs: DataFrame) -> DataFrame:
    """(head, number, n_near, best): how many neighbours each word has, and the most frequent as (-n, head, number).

    In a group, words with a skipped character are neighbours of each other.
    The one word cut there, if any, lacks a character that they have. A
    character repeated in a row can be skipped at several places with the same
    result, of which only the first counts.
    """
    member = F.struct((-F.col("n")).alias("order"), "head", "number", "kind")
    groups = pairs.groupBy("first", "last").agg(F.sort_array(F.collect_list(member)).alias("all")).where(F.size("all") > 1)
    of = lambda *kinds: F.filter("all", lambda m: m["kind"].isin(*kinds))
    groups = groups.select("all", of(SKIP, SKIP_REPEATED).alias("skipped"), of(SKIP).alias("longer"), F.get(of(CUT), 0).alias("shorter"))

    def found(m: Column) -> Column:
        """Neighbours of a member and the best of them; the lists are in order, so that is the first or, for the first, the second."""
        other = F.when(F.get("skipped", 0)["number"].eqNullSafe(m["number"]) & F.get("skipped", 0)["head"].eqNullSafe(m["head"]),
                       F.get("skipped", 1)).otherwise(F.get("skipped", 0))
        shorter = F.when(m["kind"] == SKIP, F.col("shorter"))
        is_cut = m["kind"] == CUT
        near = F.when(is_cut, F.size("longer")).otherwise(F.size("skipped") - 1 + shorter.isNotNull().cast("int"))
        return F.struct(m["head"].alias("head"), m["number"].alias("number"), near.alias("near"),
                        F.when(is_cut, F.get("longer", 0)).otherwise(F.least(other, shorter)).alias("best"))

    each = groups.select(F.explode(F.transform("all", found)).alias("m")).select("m.*").where("near > 0")
    return each.groupBy("head", "number").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): each round doubles how many forms have been followed."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words (word, n).

    Neighbours differ by exactly one inserted, deleted or replaced character;
    ``n_near`` counts them. ``form`` is the most frequent one (of equals the
    first in code-point order), if it occurs at least ``FORM_RATIO`` times as
    often as the word, and ``form_n`` its count; else both are null. ``root`` is
    where following forms ends: the word itself if it has none. Null words are
    left out; the empty word is a neighbour of single letters. Repeated words
    count together. Other columns are ignored.
    """
    words = words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    ordered = words.withColumn("head", F.substring("word", 1, HEAD)).repartition("head").sortWithinPartitions("word")
    numbered = stored(ordered.mapInArrow(_number_beginnings, "word string, n long, head string, number long, beginnings array<long>"), "spelling-words")
    backwards = numbered.repartition(F.substring("word", -HEAD, HEAD)).sortWithinPartitions(F.reverse("word"))
    near = _neighbours(backwards.mapInArrow(_pairs, "first long, last long, kind byte, head string, number long, n long"))
    near = near.select("head", "number", "n_near", F.col("best.head").alias("form_head"), F.col("best.number").alias("form_number"), (-F.col("best.order")).alias("form_n"))
    known = numbered.select("word", "n", "head", "number")
    found = known.join(near, ["head", "number"], "left")
    has_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                         *[F.when(has_form, F.col(c)).alias(c) for c in ("form_head", "form_number", "form_n")])
    forms = known.select(F.col("word").alias("form"), F.col("head").alias("form_head"), F.col("number").alias("form_number"))
    found = stored(found.join(forms, ["form_head", "form_number"], "left").select("word", "form", "n", "n_near", "form_n"), "spelling-forms")
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
