"""Fill-in-the-middle training texts, cut between lines, sentences, words or characters.

A text's characters fall into four classes. A wavelet matrix over the classes
of many texts at once answers how many characters of a class stand before any
position. A unit ends after certain classes, so the sum of their ranks counts
the boundaries before a position, and bisection on that sum finds where a given
number of units ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OTHER, BLANK, STOP, LINE_BREAK = range(4)
CLASS_BITS = 2
CLASS_OF = np.full(128, OTHER, np.uint8)
CLASS_OF[[ord(c) for c in " \t"]] = BLANK
CLASS_OF[[ord(c) for c in ".!?"]] = STOP
CLASS_OF[ord("\n")] = LINE_BREAK
#: The classes that each kind of unit ends after.
UNITS = {"line": (LINE_BREAK,), "sentence": (STOP, LINE_BREAK), "word": (BLANK, LINE_BREAK),
         "character": (OTHER, BLANK, STOP, LINE_BREAK)}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters indexed at once; a longer text is indexed alone.
SLICE_CHARS = 4 << 20
FIELDS = "units long, prefix_chars long, middle_chars long, output string"


class WaveletMatrix:
    """Ranks of symbols below ``2**bits``: one bit vector for each bit of a symbol, the highest first."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.levels = bits, []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` symbols are ``symbol``, for each end."""
        starts = np.zeros(1, np.int64)
        for level, (words, before, zeros) in enumerate(self.levels):
            if symbol >> (self.bits - 1 - level) & 1:
                starts, ends = (zeros + _ones(words, before, at) for at in (starts, ends))
            else:
                starts, ends = (at - _ones(words, before, at) for at in (starts, ends))
        return ends - starts


def _ones(words: np.ndarray, before: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Set bits before each position."""
    below = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
    return before[ends >> 6] + np.bitwise_count(words[ends >> 6] & below)


class TextUnits:
    """Counts the units of many texts and finds where they end."""

    def __init__(self, texts: list[str], unit: str):
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.matrix, self.classes = WaveletMatrix(CLASS_OF[np.minimum(points, 127)], CLASS_BITS), UNITS[unit]
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        self.before = self.boundaries(self.starts)
        closed = self.boundaries(self.ends) - self.before
        last_open = (self.ends > self.starts) & (self.boundaries(np.maximum(self.ends - 1, 0)) == self.boundaries(self.ends))
        self.counts = closed + last_open

    def boundaries(self, ends: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(c, ends) for c in self.classes)

    def cuts(self, units: np.ndarray) -> np.ndarray:
        """Characters of each text in its first so many units."""
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.boundaries(middle) - self.before >= units
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low - self.starts


def _compose(text: str, form: str, start: int, end: int) -> str:
    if form == "psm":
        return f"{PREFIX}{text[:start]}{SUFFIX}{text[end:]}{MIDDLE}{text[start:end]}"
    return f"{SUFFIX}{text[end:]}{PREFIX}{text[:start]}{MIDDLE}{text[start:end]}"


def _rearrange(unit: str, slice_chars: int = SLICE_CHARS):
    kinds = pa.struct([("units", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])

    def run(texts: list[str], forms: list[str], draws: np.ndarray) -> list[tuple]:
        units = TextUnits(texts, unit)
        drawn = np.sort(draws % (units.counts + 1), axis=0)
        cuts = zip(*(units.cuts(d).tolist() for d in drawn))
        return [(n, None, None, text) if form == "plain" else (n, start, end - start, _compose(text, form, start, end))
                for n, text, form, (start, end) in zip(units.counts.tolist(), texts, forms, cuts)]

    @F.arrow_udf(f"struct<{FIELDS.replace(' ', ':').replace(',:', ',')}>")
    def rearranged(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        draws = np.stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)])
        chunks, start, held = [], 0, 0
        for at, length in enumerate(pc.binary_length(texts).to_pylist(), 1):
            held += length
            if held > slice_chars or at == len(texts):
                rows = run(texts[start:at].to_pylist(), forms[start:at].to_pylist(), draws[:, start:at])
                chunks.append(pa.StructArray.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], fields=list(kinds)))
                start, held = at, 0
        return pa.concat_arrays(chunks) if chunks else pa.array([], kinds)

    return rearranged


def fill_in_middle(docs: DataFrame, unit: str = "line", share: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """(doc_id, units, form, prefix_chars, middle_chars, output) for each row (doc_id, text).

    Each text is cut at two of its unit boundaries, both ends included, that
    its doc_id and the seed draw. ``form`` is "psm" for prefix, suffix, middle,
    "spm" for suffix, prefix, middle (``suffix_first`` percent), or "plain" for
    a text left as it is: all but ``share`` percent, empty texts, and texts that
    hold a marker. Null texts count as empty; a null doc_id draws like an empty
    one. Repeated rows give the same output again; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (draw(2) % 100 >= share)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | F.contains(text, F.lit(marker))
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("doc_id", text.alias("text"), form.alias("form"), draw(0).alias("first"), draw(1).alias("second"))
    done = rows.select("doc_id", "form", _rearrange(unit)("text", "form", "first", "second").alias("made"))
    return done.select("doc_id", "made.units", "form", "made.prefix_chars", "made.middle_chars", "made.output")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from. No marker can overlap another, so the first one found ends each part."""
    body = F.substring(output, F.lit(len(PREFIX) + 1), F.length(output))
    first = F.when(form == "psm", F.substring_index(body, SUFFIX, 1)).otherwise(F.substring_index(body, PREFIX, 1))
    middle = F.substring_index(body, MIDDLE, -1)
    second_at = F.length(first) + len(PREFIX) + 1
    second = F.substring(body, second_at, F.length(body) - F.length(middle) - len(MIDDLE) - second_at + 1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))


def middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut between lines, with digests of each output and of the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
