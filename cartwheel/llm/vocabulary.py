"""Byte-pair vocabulary with word ends, read from a tokenizer's JSON file.

Texts fall apart at white space, and no token crosses it. What lies between (a *chunk*)
is normalised, split into words and encoded on its own, so results can be kept by chunk.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import regex

#: Contractions, runs of letters, single digits, runs of other signs.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Python counts these four as white space when it splits; Unicode and the vocabulary don't.
SEPARATORS = re.compile("[\x1c-\x1f]")
BLANKS = re.compile(r"[^\S\x1c-\x1f]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chunks(text: str) -> list[str]:
    """The parts of a text between white space."""
    return [x for x in BLANKS.split(text) if x] if SEPARATORS.search(text) else text.split()


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens, merge ranks and special tokens of one file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.end: str = spec["model"]["end_of_word_suffix"] or ""
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        #: (left id, right id) -> (rank, id of the merged token)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            self.merges[self.ids[a], self.ids[b]] = rank, self.ids[a + b]
        letters = byte_letters()
        self._letters = dict(enumerate(letters))
        self.inner = [self.ids[c] for c in letters]
        self.last = [self.ids[c + self.end] for c in letters]

    def words(self, chunk: str) -> Iterator[str | int]:
        """The normalised words of a chunk; special tokens in it come as their ids."""
        if chunk.isascii() and chunk.isalpha():
            yield chunk.lower()
            return
        for part in self._special.split(chunk) if "<" in chunk else (chunk,):
            if part in self.special:
                yield self.special[part]
            elif part:
                # One capital sigma has one small form here, wherever it stands.
                yield from WORDS.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())

    def spelled(self, word: str) -> str:
        """The word as tokens spell it: one printable character for each byte."""
        return word.encode("utf-8").decode("latin-1").translate(self._letters)

    def symbols(self, word: str) -> list[int]:
        """The ids that merging starts from: one for each byte, the last with the word's end."""
        raw = word.encode("utf-8")
        return [*(self.inner[b] for b in raw[:-1]), self.last[raw[-1]]]
