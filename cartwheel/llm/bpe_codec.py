"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs in rank order gives every prefix of a word exactly one last token. So the
encoding of a word needs no merging: for each prefix, try the vocabulary's tokens that end
there, longest first, and take the one that may follow the last token of what precedes it.
"""

from __future__ import annotations

import hashlib
from array import array
from functools import lru_cache
from math import inf

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.batches import Memo, held, map_batches
from cartwheel.llm.vocabulary import Vocabulary, chunks

#: Stands for the end of a word in the strings that the automaton sees; no byte has it.
END = "\n"


class BpeCodec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        self.vocabulary = v = Vocabulary(path)
        self.parts = {made: (a, b, rank) for (a, b), (rank, made) in v.merges.items()}
        self.suffixes = ahocorasick.Automaton()
        for name, token in v.ids.items():
            plain = name[: -len(v.end)] + END if v.end and name.endswith(v.end) and name != v.end else name
            self.suffixes.add_word(plain, (token, len(plain)))
        self.suffixes.make_automaton()
        self.edge = lru_cache(None)(self._edge)  # no more entries than the vocabulary has edges
        self.may_follow = lru_cache(1 << 19)(self._may_follow)
        self.by_word = Memo(self._word, 250_000)
        self.by_chunk = Memo(self._chunk, 250_000)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge of ``token`` as it is built up, smallest first,
        each with the rank of the merge that takes it in."""
        edge, taken = [(token, inf)], inf
        while token in self.parts:
            taken = self.parts[token][2]
            token = self.parts[token][side]
            edge.append((token, taken))
        return edge[::-1]

    def _may_follow(self, a: int, b: int) -> bool:
        """Whether merging leaves ``a`` and ``b`` side by side: replay both sides of the seam
        in rank order and see whether a merge across it comes first. Of equal ranks, the left
        merge comes first."""
        left, right = self.edge(a, 1), self.edge(b, 0)
        i = j = 0
        while True:
            (x, x_taken), (y, y_taken) = left[i], right[j]
            across = self.vocabulary.merges.get((x, y))
            if across and across[0] < x_taken and across[0] <= y_taken:
                return False
            if x_taken == y_taken == inf:
                return True
            if x_taken <= y_taken:
                i += 1
            else:
                j += 1

    def _word(self, word: str) -> bytes:
        text = self.vocabulary.spelled(word) + END
        # The last token of the prefix that ends at each place, and its length; 0 where unknown.
        last, sizes = [0] * len(text), [0] * len(text)
        may_follow = self.may_follow
        for at, (token, size) in self.suffixes.iter(text):
            if not sizes[at]:
                before = at - size
                if before < 0 or sizes[before] and may_follow(last[before], token):
                    last[at], sizes[at] = token, size
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at -= sizes[at]
        return array("I", ids[::-1]).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        return b"".join(array("I", [w]).tobytes() if isinstance(w, int) else self.by_word[w] for w in self.vocabulary.words(chunk))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.by_chunk.__getitem__, chunks(text)))

    def decode(self, ids: bytes) -> str:
        """The tokens' own strings with a space between them; this vocabulary names no other decoder."""
        return " ".join(map(self.vocabulary.names.__getitem__, array("I", ids)))


def encode_texts(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", digests: bool = False
) -> DataFrame:
    """Encode every text and decode it again: ``id_col``, n_tokens, ids, decoded.

    ``ids`` is binary, little-endian unsigned 32-bit integers. With ``digests``, the columns
    ids_sha256 and decoded_sha256 (lowercase hexadecimal) stand in for the two long ones. A
    null text counts as empty and gives no ids and an empty string. Repeated rows and null ids
    are encoded like others; other columns are ignored whatever their names.
    """

    def start():
        codec = held(("codec", path), lambda: BpeCodec(path))

        def work(keys, texts):
            ids = [codec.encode(t or "") for t in texts]
            counts = [len(x) // 4 for x in ids]
            if digests:
                decoded = (codec.decode(x).encode("utf-8") for x in ids)
                return keys, counts, [hashlib.sha256(x).hexdigest() for x in ids], [hashlib.sha256(x).hexdigest() for x in decoded]
            return keys, counts, ids, [codec.decode(x) for x in ids]

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    made = "ids_sha256 string, decoded_sha256 string" if digests else "ids binary, decoded string"
    rows = docs.select(F.col(id_col), F.col(text_col))
    return map_batches(rows, start, f"`{id_col}` {kind}, n_tokens long, {made}")
