"""SentencePiece BPE encoding and decoding, by backtracking instead of merging.

The result equals merging the best-scored neighbours again and again, and is
found from left to right. An Aho-Corasick automaton finds the longest piece at
each position. A piece may follow another one only if merging the two texts
afresh gives exactly these two pieces; otherwise the next shorter piece is
tried. A position that no piece leads on from is marked in a bitfield and never
tried again, so the work stays linear in the text.

Words recur, so a task remembers what it has encoded. Texts are cut into words
only where no piece of the vocabulary spans the two neighbouring characters.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from functools import lru_cache
from itertools import chain, groupby, pairwise

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
END_ID = 2
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Words whose ids a task remembers at once.
KNOWN_WORDS = 600_000


class PieceBpe(dict):
    """An encoder and decoder for one model; as a dictionary, it holds the ids of the words met so far."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.texts = [self.library.id_to_piece(i) for i in ids]
        self.ids = {self.texts[i]: i for i in ids if i not in special}
        self.scores = {t: -self.library.get_score(i) for t, i in self.ids.items()}
        self.bytes = {int(self.texts[i][1:-1], 16): i for i in special if self.library.is_byte(i)}  # written <0x0A>
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.shown = ["" if i in special else t.replace(SPACE, " ") for i, t in enumerate(self.texts)]
        self.alphabet = {t for t in self.ids if len(t) == 1}
        self.joined = {a + b for t in self.ids for a, b in pairwise(t)}
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            if self.merge(text) == [text]:
                self.automaton.add_word(text, (len(text), text))
        self.automaton.make_automaton()
        #: The longest piece that begins a piece and is not all of it.
        self.shorter = {text: next((text[:n] for n in range(len(text) - 1, 0, -1) if text[:n] in self.automaton), None)
                        for text in self.automaton}
        self.follows: dict[tuple[str, str], bool] = {}
        self.words = re.compile(self._word_pattern())

    def _word_pattern(self) -> str:
        """Cuts a text into short parts that recur, only where no piece spans the cut."""
        letter, is_letter = f"[{LETTERS}]", re.compile(f"[{LETTERS}]").match
        if any(b == SPACE != a or is_letter(a) and not is_letter(b) for a, b in self.joined):
            return "(?s).+"
        alone = SPACE + "".join(c for c in "\n\t\r" if c not in self.ids and not any(c in pair for pair in self.joined))
        return rf"{SPACE}*{letter}+|{SPACE}*[^{LETTERS}{alone}]+{letter}*|{SPACE}+|[{alone}]"

    def merge(self, text: str) -> list[str]:
        """The definition: merge the neighbours that make the best-scored piece, leftmost first."""
        parts, never = list(text), float("inf")
        while len(parts) > 1:
            scores = [self.scores.get(a + b, never) for a, b in pairwise(parts)]
            best = min(scores)
            if best == never:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether merging both texts afresh gives these two pieces."""
        self.follows[left, right] = found = self.merge(left + right) == [left, right]
        return found

    def backtrack(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all pieces themselves."""
        size, shorter, follows = len(text), self.shorter, self.follows
        longest: list[str | None] = [None] * (size + 1)
        for end, (length, piece) in self.automaton.iter(text):
            longest[end + 1 - length] = piece  # later ends are longer
        failed, path, last, at, piece = bytearray(size // 8 + 1), [], None, 0, longest[0]
        while at < size:
            while piece is not None:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = last is None or follows.get((last, piece))
                    if fits or fits is None and self.fits(last, piece):
                        break
                piece = shorter[piece]
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = path.pop()
                at -= len(piece)
                piece, last = shorter[piece], path[-1] if path else None
            else:
                path.append(piece)
                at, last, piece = end, piece, longest[end]
        return path

    def __missing__(self, word: str) -> tuple[int, ...]:
        """Ids of a word; characters that are no pieces stand apart, as their bytes."""
        if self.alphabet.issuperset(word):
            found = tuple(map(self.ids.__getitem__, self.backtrack(word)))
        else:
            parts = ("".join(own) for _, own in groupby(word, lambda c: c if c not in self.alphabet else ""))
            found = tuple(chain.from_iterable(
                map(self.ids.__getitem__, self.backtrack(part)) if part[0] in self.alphabet else (self.bytes[b] for b in part.encode())
                for part in parts))
        self[word] = found
        return found

    def encode(self, text: str | None) -> list[int]:
        """Ids of the whole text, with the end id last."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        if len(self.follows) > KNOWN_WORDS:
            self.follows.clear()
        words = self.words.findall(self.library.normalize(text)) if text else []
        return [*chain.from_iterable(map(self.__getitem__, words)), END_ID]

    def decode(self, ids: list[int]) -> str:
        """The text of ids: pieces joined, runs of bytes read as UTF-8, the space before the first word left out."""
        if self.byte_of.keys().isdisjoint(ids):
            text = "".join(map(self.shown.__getitem__, ids))
        else:
            parts, held = [], bytearray()
            for i in ids:
                if i in self.byte_of:
                    held.append(self.byte_of[i])
                    continue
                if held:
                    parts.append(held.decode(errors="replace-each-byte"))
                    held.clear()
                parts.append(self.shown[i])
            text = "".join(parts) + held.decode(errors="replace-each-byte")
        return text.removeprefix(" ")


codecs.register_error("replace-each-byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceBpe:
    return PieceBpe(model)


def read_model(path: str) -> bytes:
    """A model file, read once where the query is made; it travels with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(model: bytes):
    """A column function from whole texts to their ids; null counts as empty."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([_loaded(model).encode(t.as_py()) for t in texts], pa.list_(pa.int32()))

    return run


def decode_ids(model: bytes):
    """A column function from ids to their text; null ids give null."""

    @F.arrow_udf("string")
    def run(ids: pa.Array) -> pa.Array:
        return pa.array([None if i is None else _loaded(model).decode(i) for i in ids.to_pylist()], pa.string())

    return run


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, number of ids, and digests of the ids and of the text decoded from them, for every row.

    Null and empty texts have the end id alone. Repeated rows stay repeated;
    other columns are dropped.
    """

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def run(texts: pa.Array) -> pa.Array:
        bpe, rows = _loaded(model), []
        for text in texts:
            ids = bpe.encode(text.as_py())
            rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", run("text").alias("d")).select("doc_id", "d.*")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of all documents through the 32,000-piece vocabulary."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoding_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
