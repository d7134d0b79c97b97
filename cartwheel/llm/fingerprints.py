"""Fingerprints of documents from closed syncmers.

A run of ``K`` characters is an anchor if the smallest hash among its inner runs of ``S``
characters is the first or the last. That depends on the run alone, so an edit elsewhere
leaves it an anchor. A fingerprint holds a fixed fraction of a document's anchors, those with
the smallest hashes, in the order of the text, so it grows with the text; of short documents it
holds more, up to all. Two fingerprints are alike as far as they share anchors in order. A digest
of the whole text shows edits that fall between the anchors held.
"""

from __future__ import annotations

import hashlib
from base64 import b64decode, b64encode
from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.batches import map_batches
from cartwheel.llm.scratch import Scratch

K, S = 16, 6
#: A fingerprint has all anchors with a hash below ``CUT`` (an eighth of them), and the ``LEAST`` smallest in any case.
LEAST, CUT = 96, 1 << 29
BLOCK = 1 << 18
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


def anchors(text: str) -> np.ndarray:
    """32-bit hashes of the anchors that stand for the text, in the order of their first places."""
    best, places = np.empty(0, np.uint32), np.empty(0, np.uint32)
    for at in range(0, max(1, len(text) - K + 1), BLOCK):
        letters = np.frombuffer(text[at : at + BLOCK + K - 1].encode("utf-32-le"), np.uint32).astype(np.uint64)
        if len(letters) < K:
            break
        inner = letters[: 1 - S].copy()
        for i in range(1, S):
            inner *= ODD
            inner += letters[i : len(letters) - S + 1 + i]
        inner = mixed(inner)
        width = K - S + 1
        least, reach = inner, 1
        while reach < width:  # minimum over 2, 4, 8, ... and finally ``width`` neighbours
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        n = len(least)
        where = np.flatnonzero((inner[:n] == least) | (inner[width - 1 :] == least))
        found = sum(mixed(inner[where + i] + np.uint64(i)) for i in (*range(0, width - 1, S), width - 1))
        found = (mixed(found) >> np.uint64(32)).astype(np.uint32) if len(where) else np.empty(0, np.uint32)
        best, first = np.unique(np.concatenate([best, found]), return_index=True)
        n = max(LEAST, int(np.searchsorted(best, CUT)))
        best, places = best[:n], np.concatenate([places, (where + at).astype(np.uint32)])[first[:n]]
    return best[np.argsort(places)]


def fingerprint(text: str) -> str:
    """The text's fingerprint; equal for equal texts and empty for an empty one."""
    if not text:
        return ""
    digest = hashlib.sha256(text.encode("utf-8")).digest()[:8]
    return b64encode(digest + anchors(text).astype("<u4").tobytes()).decode("ascii")


def whole_up_to(hashes: np.ndarray) -> int:
    """The hash up to which a fingerprint has all anchors of its text."""
    return 2**32 - 1 if len(hashes) < LEAST else max(int(hashes.max()), CUT - 1)


def likeness(a: str, b: str) -> float:
    """Estimated share (0 to 1) of two texts' anchors that both have, in the same order; 1 only for equal texts."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.frombuffer(b64decode(s), "<u4")[2:] for s in (a, b))
    top = min(whole_up_to(x), whole_up_to(y))
    x, y = x[x <= top], y[y <= top]
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    rising: list[int] = []  # longest run of shared anchors whose places rise in both texts
    for place in j[np.argsort(i)].tolist():
        k = bisect_left(rising, place)
        rising[k : k + 1] = [place]
    # The texts differ, so at least one anchor in all counts as different, held or not.
    one = (top + 1) / 2**32
    return min(2 * len(rising), len(x) + len(y) - one) / (len(x) + len(y))


def with_half_of(text: str, other: str) -> str:
    """The text with its last half replaced by as much of the other's beginning."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def compared(text: str, own: str, other: str, others: str) -> tuple:
    edited = with_half_of(text, other)
    mark = fingerprint(edited)
    digest = hashlib.sha256(edited.encode("utf-8")).hexdigest()
    return len(text), digest, own, mark, likeness(own, mark), likeness(own, others)


class Neighbours:
    """Goes through a sorted partition and compares each document with the next. The first and
    the last come out with their texts as well, for their neighbours in other partitions."""

    def __init__(self) -> None:
        self.last: tuple | None = None

    def __call__(self, keys, texts):
        rows = []
        for key, text in zip(keys, texts):
            text = text or ""
            mark = fingerprint(text)
            if self.last is None:
                rows.append((key, "first", text, None, None, mark, None, None, None))
            else:
                rows.append((self.last[0], "done", None, *compared(*self.last[1:], text, mark)))
            self.last = key, text, mark
        return tuple(zip(*rows))

    def finish(self):
        if self.last is None:
            return ((),) * 9
        key, text, mark = self.last
        return [key], ["last"], [text], [None], [None], [mark], [None], [None], [None]


def saved_side_by_side(marked: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Save ``marked`` and read it back, with each row's two fingerprints stored next to each other as bytes.

    An edited text has half of its anchors from the text itself and half from the next one. In one
    column, compression finds these repeats; in two columns of base64 it can't.
    """
    own, edited = F.unbase64("fingerprint"), F.unbase64(F.coalesce("edited_fingerprint", F.lit("")))
    rest = [c for c in marked.columns if c not in ("fingerprint", "edited_fingerprint")]
    saved = scratch.save(marked.select(*rest, F.concat(own, edited).alias("marks"), F.length(own).alias("own_bytes")), name)
    parts = {"fingerprint": "substring(marks, 1, own_bytes)", "edited_fingerprint": "substring(marks, own_bytes + 1)"}
    # Spark may break the lines of long base64 strings.
    return saved.select(*rest, *(F.translate(F.base64(F.expr(part)), "\r\n", "").alias(c) for c, part in parts.items()))


def fingerprint_neighbours(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, its edited text, and compare both with the next document.

    The edited text has its last half replaced by the beginning of the next document in
    ascending ``id_col`` (after the last: the first). Returns ``id_col``, n_chars (code
    points), edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (0 to
    1). A null text counts as empty; an empty text has an empty fingerprint, like only to
    itself. Rows without an id come first; rows with one id follow each other by text. Other
    columns are ignored whatever their names. The texts are shuffled once, by ranges of ids. The
    result lies in ``scratch``, which must stay while it is read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    made = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    rows = docs.select(F.col(id_col), F.col(text_col))
    rows = rows.repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    seen = saved_side_by_side(map_batches(rows, Neighbours, f"`{id_col}` {kind}, place string, text string, {made}"), scratch, "seen")

    # Two rows per partition remain. Number them without their texts, then join each last
    # document with the first of the next partition.
    edges = seen.where("place != 'done'").select(id_col, "place", F.xxhash64("text").alias("h"), "text", "fingerprint")
    order = Window.orderBy(F.col(id_col).asc_nulls_first(), F.col("place") == "last")
    turn = F.floor(F.row_number().over(order) / 2)
    numbers = edges.select(id_col, "place", "h", turn.alias("turn"))
    count = F.max("turn").over(Window.partitionBy())
    numbers = numbers.withColumn("turn", F.when(F.col("turn") == count, 0).otherwise(F.col("turn")))
    same = [F.col(f"a.{id_col}").eqNullSafe(F.col(f"b.{id_col}")), F.col("a.place") == F.col("b.place"), F.col("a.h") == F.col("b.h")]
    edges = edges.alias("a").join(numbers.alias("b"), same).select("a.*", "b.turn")
    lasts, firsts = edges.where("place = 'last'"), edges.where("place = 'first'")
    pairs = lasts.join(firsts.select("turn", F.col("text").alias("next"), F.col("fingerprint").alias("next_mark")), "turn")

    def start():
        return lambda keys, *parts: (keys, *zip(*(compared(*p) for p in zip(*parts))))

    ends = map_batches(pairs.select(id_col, "text", "fingerprint", "next", "next_mark"), start, f"`{id_col}` {kind}, {made}")
    return seen.where("place = 'done'").drop("place", "text").unionByName(scratch.save(ends, "ends"))
