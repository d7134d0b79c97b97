"""Ranked lexical search in reverse: documents stream past an index of the search items.

The items are few and the documents many, so the inverted index is built over the items'
terms and broadcast, in blocks of bounded size. Each document's term counts run through it
once; every task keeps a bounded heap per item, and the heaps are merged.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.batches import map_batches
from cartwheel.llm.scratch import Scratch

#: Results for each item.
TOP = 10
#: (item, term) pairs in one broadcast index, about; a larger set of items is searched in blocks.
POSTINGS = 200_000
#: (document, item, term) entries that a task scores at a time.
ENTRIES = 4_000_000
#: How strongly a document's length counts against it, in per cent.
LENGTH_WEIGHT = 90
#: Tasks' heaps are first merged in this many groups for each item.
MERGE_GROUPS = 64

#: Digits, letters and all signs beyond ASCII belong to terms; A-Z become small.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes | None, most: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, about ``most`` bytes of it at a time."""
    folded = (text or b"").translate(_FOLD)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + most)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each item's distinct terms: item, term. Rows that share an id are one item."""

    def start():
        def work(ids, texts):
            found = [(i, t) for i, text in zip(ids, texts) for t in {t for part in terms(text) for t in part}]
            return tuple(zip(*found)) if found else ((), ())

        return work

    kind = items.schema[id_col].dataType.simpleString()
    rows = items.select(F.col(id_col), F.col(text_col).cast("binary"))
    return map_batches(rows, start, f"item {kind}, term binary").distinct()


def _counted(docs: DataFrame, numbers) -> DataFrame:
    """Every document's length in terms, and its counts of the broadcast terms: doc, n, found, times."""

    def start():
        number = numbers.value

        def work(ids, texts):
            lengths, found, times = [], [], []
            for text in texts:
                n, counts = 0, Counter()
                for part in terms(text):
                    n += len(part)
                    counts.update(map(number.get, part))
                counts.pop(None, None)
                lengths.append(n)
                found.append(list(counts))
                times.append(list(counts.values()))
            return ids, lengths, found, times

        return work

    return map_batches(docs, start, "doc long, n long, found array<int>, times array<long>")


class Index:
    """Items by term as flat arrays, with each term's weight and what scores need to know of all documents."""

    def __init__(self, postings: list[tuple[int, int]], n_terms: int, n_items: int, df: dict[int, int], n_docs: int, n_words: int):
        pairs = np.array(sorted(postings), np.int64).reshape(-1, 2)
        self.items = pairs[:, 1]
        self.first = np.searchsorted(pairs[:, 0], np.arange(n_terms + 1))
        self.weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(t, 0) + 1))) for t in range(n_terms)], np.int64)
        self.n_items, self.n_docs, self.n_words = n_items, n_docs, n_words

    def damping(self, n: int) -> int:
        """How much a document of ``n`` terms damps its counts; 100 at the mean length."""
        return 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * n * self.n_docs // self.n_words

    def scores(self, lengths: list[int], found: list[list[int]], times: list[list[int]]) -> np.ndarray:
        """Scores of some documents (rows) for all items (columns)."""
        doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
        term = np.fromiter((t for f in found for t in f), np.int64, len(doc))
        tf = np.fromiter((t for f in times for t in f), np.int64, len(doc))
        damping = np.array([self.damping(n) for n in lengths], np.int64)[doc]
        value = self.weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * damping))
        size = self.first[term + 1] - self.first[term]
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[term] - ends + size, size)
        out = np.zeros(len(found) * self.n_items, np.int64)
        np.add.at(out, np.repeat(doc * self.n_items, size) + self.items[at], np.repeat(value, size))
        return out.reshape(len(found), self.n_items)


class Heaps:
    """For :func:`map_batches`: the best documents of a task for every item, at most ``top`` of each."""

    def __init__(self, index: Index, top: int):
        self.index, self.top = index, top
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.n_items)]
        self.rows = max(1, ENTRIES // max(1, len(index.items)))

    def __call__(self, *columns: list) -> tuple:
        # In the order of ids, so that a stable sort by score puts the smaller id first.
        rows = sorted(zip(*columns), key=lambda r: r[0])
        for start in range(0, len(rows), self.rows):
            ids, lengths, found, times = zip(*rows[start : start + self.rows])
            scores = self.index.scores(lengths, found, times)
            best = np.argsort(-scores, axis=0, kind="stable")[: self.top]
            for item, heap in enumerate(self.heaps):
                for row in best[:, item]:
                    entry = int(scores[row, item]), -ids[row]
                    if not entry[0] or (len(heap) == self.top and entry <= heap[0]):
                        break
                    (heapq.heappush if len(heap) < self.top else heapq.heapreplace)(heap, entry)
        return (), (), ()

    def finish(self) -> tuple:
        rows = [(item, -doc, score) for item, heap in enumerate(self.heaps) for score, doc in heap]
        return tuple(zip(*rows)) if rows else ((), (), ())


def _best(df: DataFrame, keys: list[Column | str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(
    docs: DataFrame, items: DataFrame, scratch: Scratch, top: int = TOP, postings: int = POSTINGS,
    doc_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents for every item: item_id, rank, doc_id, score.

    A term's weight falls with the documents that hold it, its count in a document has less
    effect the higher it gets and the longer the document is, and a score sums over the item's
    distinct terms in whole numbers. Equal scores go by ascending document id; scores of 0 are
    left out. A null or blank text has no terms, so it is never found and finds nothing.
    Documents without an id are counted but can't be listed; rows that repeat an id are
    documents of their own. Items that share an id are searched as one, null being an id too.
    Other columns are ignored.
    """
    wanted = scratch.save(_item_terms(items, item_col, text_col), "items")
    blocks = -(-wanted.count() // postings) or 1
    texts = docs.select(F.col(doc_col).cast("long"), F.col(text_col).cast("binary"))
    context = docs.sparkSession.sparkContext
    results = []
    for block in range(blocks):
        # About ``postings`` rows reach the driver, however many items there are.
        pairs = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        names = sorted({p.item for p in pairs}, key=lambda i: (i is None, i))
        place = {item: n for n, item in enumerate(names)}
        number = {term: n for n, term in enumerate(sorted({bytes(p.term) for p in pairs}))}
        counted = scratch.save(_counted(texts, context.broadcast(number)), f"counts{block}")
        df = {r.t: r.n for r in counted.select(F.explode("found").alias("t")).groupBy("t").agg(F.count("*").alias("n")).collect()}
        n_docs, n_words = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        index = context.broadcast(Index([(number[bytes(p.term)], place[p.item]) for p in pairs], len(number), len(names), df, n_docs, n_words))
        listed = counted.where("doc is not null and size(found) > 0")
        heaps = map_batches(listed, lambda index=index: Heaps(index.value, top), "place int, doc_id long, score long")
        merged = _best(heaps.withColumn("part", F.spark_partition_id() % MERGE_GROUPS), ["place", "part"], top)
        merged = _best(merged.drop("rank"), ["place"], top)
        kind = items.schema[item_col].dataType.simpleString()
        labels = docs.sparkSession.createDataFrame(list(enumerate(names)), f"place int, item_id {kind}")
        results.append(scratch.save(merged.join(F.broadcast(labels), "place").select("item_id", "rank", "doc_id", "score"), f"best{block}"))
        scratch.drop(f"counts{block}")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
