"""Byte-level BPE encoding with the vocabulary of a ``tokenizers`` file, at the speed of ``tiktoken``."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's training split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts without two white-space characters in a row; with no look-ahead it matches about twice as fast.
SPLIT_SINGLE_SPACED = SPLIT.removesuffix(r"|\s+(?!\S)|\s+") + r"|\s"
SPACE_RUN = re.compile(r"\s\s")


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_letter() -> dict[str, int]:
    """The letters such files write for the 256 bytes: printable Latin-1 as itself, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def _encodings(vocabulary: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """For any text, and for one without runs of white space."""
    data, letters = json.loads(vocabulary), _byte_of_letter()
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in special}
    return tuple(tiktoken.Encoding("byte-bpe", pat_str=split, mergeable_ranks=ranks, special_tokens=special)
                 for split in (SPLIT, SPLIT_SINGLE_SPACED))


class ByteBpe:
    """Encodes texts; where a text holds the string of an added token, that token's id stands.

    The vocabulary is read once where the object is made and travels with the
    tasks, so executors need no copy of the file.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            self.vocabulary = file.read()

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        ids = _encodings(self.vocabulary)[not SPACE_RUN.search(text)].encode(text, allowed_special="all")
        return np.frombuffer(array("I", ids), np.uint32)
