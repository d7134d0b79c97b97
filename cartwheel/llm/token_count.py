"""Count tokens of whole texts without making them, by byte-pair merging on a heap."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.batches import Memo, held, map_batches
from cartwheel.llm.vocabulary import Vocabulary, chunks


def merges_made(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """How many merges byte-pair encoding makes in one word.

    Symbols form a linked list. The heap holds adjacent pairs by rank, then position; a pair
    that has changed since it was pushed is skipped when it comes up.
    """
    n = len(symbols)
    token = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(merges[pair][0], i, pair) for i, pair in enumerate(zip(token, token[1:])) if pair in merges]
    heapify(heap)
    made = 0
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if j >= n or (token[i], token[j]) != pair:
            continue
        token[i], token[j] = merges[pair][1], -1
        made += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (right := (token[i], token[k])) in merges:
                heappush(heap, (merges[right][0], i, right))
        if (h := before[i]) >= 0 and (left := (token[h], token[i])) in merges:
            heappush(heap, (merges[left][0], h, left))
    return made


class TokenCounter:
    """Token counts by chunk and by word, kept for words that come again."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.by_word = Memo(self._word)
        self.by_chunk = Memo(self._chunk)

    def _word(self, word: str) -> int:
        symbols = self.vocabulary.symbols(word)
        return len(symbols) - merges_made(symbols, self.vocabulary.merges)

    def _chunk(self, chunk: str) -> int:
        return sum(1 if isinstance(w, int) else self.by_word[w] for w in self.vocabulary.words(chunk))

    def count(self, text: str) -> int:
        return sum(map(self.by_chunk.__getitem__, chunks(text)))


def count_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every text under the vocabulary at ``path``: ``id_col``, n_bytes, n_tokens.

    A null text counts as empty: 0 bytes, 0 tokens. Strings of special tokens inside a text
    count as that one token. Rows with a null or repeated id are counted like any other, and
    other columns are ignored whatever their names.
    """

    def start():
        counter = held(("count", path), lambda: TokenCounter(path))

        def work(ids, texts):
            texts = [t or "" for t in texts]
            return ids, [len(t.encode("utf-8")) for t in texts], [counter.count(t) for t in texts]

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col))
    return map_batches(rows, start, f"`{id_col}` {kind}, n_bytes long, n_tokens long")
