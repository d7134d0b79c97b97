"""The prefix trie of conversations: which of them begin with the same turns, and how many words that saves.

Conversations are sorted by their turns, so all that share a prefix lie next to each other. For
neighbours, the length of the common prefix is kept, with a sparse table of minima over
these lengths. Every prefix then finds the first and the last conversation that begin with it
by binary search, on its own. This runs in blocks over all tasks; a prefix whose
conversations fill several blocks is added up from them.

Texts are only read once: from then on a turn is a hash of 128 bits. Long conversations are cut into
pieces of bounded length, each with the hash of all turns before it.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.batches import map_batches
from cartwheel.llm.scratch import Scratch
from cartwheel.operators.joins import join_key_totals
from cartwheel.operators.sequences import keyed_sequence

#: Turns in one piece of a conversation.
PIECE = 256
#: Anything but a space and the ASCII controls from tab to carriage return belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"
#: A prefix is known by its number of turns and the hash of these.
PREFIX = ["depth", "a", "b"]


def numbered_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """The turns of every conversation as hashes, numbered from 1: conv_id, position, a, b, words.

    Turns go by ``turn_col``, null first; those that share a number go by role and by the
    beginning of their text. A null role or text counts as empty, repeated rows are turns of their
    own. A long conversation is spread over tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).isNotNull().alias("known"), F.col(turn_col).alias("turn"),
        role.alias("role"), F.substring(text, 1, 64).alias("head"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"), F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    found = keyed_sequence(rows, "conv_id", ["known", "turn", "role", "head", "a", "b"])
    return found.select("conv_id", F.col("seq_number").alias("position"), "a", "b", "words")


def _pieces(turns: DataFrame, conversations: DataFrame, length: int) -> DataFrame:
    """Pieces of at most ``length`` turns, the first beginning with the root that all conversations share.

    Hashes of turns are tied to their position, so those of a prefix can be combined in any order.
    """
    root = conversations.select(F.col("conv_id").cast("long")).distinct()
    zero = F.lit(0)
    rows = root.select("conv_id", zero.alias("position"), zero.cast("long").alias("a"), zero.cast("long").alias("b"), zero.alias("words"))
    rows = rows.unionByName(turns).select(
        "conv_id", "position", F.xxhash64("position", "a", "b").alias("a"), F.xxhash64(F.lit(1), "position", "a", "b").alias("b"), "words"
    )
    groups = rows.groupBy("conv_id", F.floor(F.col("position") / length).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("position", "a", "b", "words"))).alias("turns"),
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("words").alias("n"), F.max("position").alias("end"),
    )
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    return groups.select(
        "conv_id", "piece", (F.col("piece") * length).cast("long").alias("start"), "end", (F.col("end") == F.max("end").over(whole)).alias("last"),
        *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0") for c in "ab"), "a", "b",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("total"),
        *(F.col(f"turns.{c}").alias(f"seq_{c}") for c in ("a", "b", "words")),
    )


def minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of level k is the least of the 2**k values from i on."""
    table = [values]
    while len(table[-1]) > 1 << (len(table) - 1):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def extents(common: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share ``depth`` turns with row ``at``, for many pairs at once.

    ``common`` is the sparse table over what each row has in common with the next.
    """
    first, last = at.copy(), at.copy()
    for level in range(len(common) - 1, -1, -1):
        least, step = common[level], 1 << level
        if not len(least):
            continue
        reach = first - step
        first = np.where((reach >= 0) & (least[np.maximum(reach, 0)] >= depth), reach, first)
        fits = last < len(least)
        last = np.where(fits & (least[np.minimum(last, len(least) - 1)] >= depth), last + step, last)
    return first, last


def least_between(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value from ``first`` to ``last``, from its sparse table."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), table[0].dtype)
    for k in np.unique(level):
        own = level == k
        out[own] = np.minimum(table[k][first[own]], table[k][last[own] + 1 - (1 << k)])
    return out


def _padded(rows: list[list[int]], sizes: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows), int(sizes.max()) + 1), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = [x for row in rows for x in row]
    return out


def block_prefixes(convs, starts, a0, b0, before, seq_a, seq_b, seq_words, shared, leaf) -> tuple:
    """All prefixes in a block of sorted pieces, with the sums over the pieces that have them."""
    convs, shared, leaf, before = (np.array(x, np.int64) for x in (convs, shared, leaf, before))
    sizes = np.array([len(x) for x in seq_a])
    a, b, words = (_padded(x, sizes) for x in (seq_a, seq_b, seq_words))
    origin = np.array([starts, a0, b0], np.int64).T
    column = np.arange(a.shape[1])
    # The column beyond the longest piece never counts as equal, so there is always a first difference.
    equal = (a[1:] == a[:-1]) & (b[1:] == b[:-1]) & (column < np.minimum(sizes[1:], sizes[:-1])[:, None])
    common = (~equal).argmax(1) * (origin[1:] == origin[:-1]).all(1)

    # A prefix is looked up from the first piece that has it.
    at, j = np.nonzero((column < sizes[:, None]) & (column >= np.r_[0, common][:, None]))
    first, last = extents(minima(common), at, j + 1)

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(values)]
        return sums[last + 1] - sums[first]

    order = np.argsort(convs, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    owner = order[least_between(minima(rank), first, last)]
    keys = [np.hstack([o[:, None], o[:, None] ^ np.bitwise_xor.accumulate(x, axis=1)]) for o, x in ((origin[:, 1], a), (origin[:, 2], b))]
    earlier = before[:, None] + np.cumsum(words, axis=1) - words
    return (
        origin[at, 0] + j, *(k[at, j + 1] for k in keys), *(k[at, j] for k in keys), words[at, j], earlier[at, j],
        last - first + 1, convs[owner], shared[owner], total(shared), total(leaf),
    )


def _prefixes(pieces: DataFrame) -> DataFrame:
    """Every prefix once, from pieces with their conversation's columns ``shared`` and ``leaf``."""
    order = ["start", "a0", "b0", "seq_a", "conv_id"]
    rows = pieces.select("conv_id", "start", "a0", "b0", "before", "seq_a", "seq_b", "seq_words", "shared", "leaf")
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    names = ["depth", "a", "b", "parent_a", "parent_b", "words", "before", "n", "conv_id", "own", "shared", "leaves"]
    found = map_batches(rows, lambda: block_prefixes, ", ".join(f"{n} long" for n in names))
    return found.groupBy(*PREFIX).agg(
        *(F.min(c).alias(c) for c in ("parent_a", "parent_b", "words", "before")), F.sum("n").alias("n_convs"),
        F.min_by("own", "conv_id").alias("own"), F.min("conv_id").alias("conv_id"), F.sum("shared").alias("shared"), F.sum("leaves").alias("n_leaves"),
    )


class _Lists:
    """For :func:`map_batches`: hashes the ids of each prefix, which come in order in several texts."""

    def __init__(self):
        self.key, self.hash = None, None

    def __call__(self, depth: list, a: list, b: list, _first: list, texts: list) -> tuple:
        done = []
        for *key, text in zip(depth, a, b, texts):
            if key == self.key:
                self.hash.update(b"," + text.encode())
            else:
                done += self._closed()
                self.key, self.hash = key, hashlib.sha256(text.encode())
        return tuple(zip(*done)) if done else ((),) * 4

    def _closed(self) -> list[tuple]:
        return [(*self.key, self.hash.hexdigest())] if self.key else []

    def finish(self) -> tuple:
        return tuple(zip(*self._closed())) or ((),) * 4


def _joined_ids(*columns: list) -> tuple:
    texts: dict[tuple, list[int]] = {}
    for *key, conv in zip(*columns):
        texts.setdefault(tuple(key), []).append(conv)
    rows = [(*key, ids[0], ",".join(map(str, ids))) for key, ids in texts.items()]
    return tuple(zip(*rows)) if rows else ((),) * 5


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids (column conv_id) of each prefix.

    Ids are sorted over all tasks and joined to long texts there, so that the one task which
    must hash a frequent prefix reads few rows and holds one at a time.
    """
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*PREFIX, "conv_id"]
    rows = ends.select(*order).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    texts = map_batches(rows, lambda: _joined_ids, "depth long, a long, b long, first_id long, ids string")
    texts = texts.repartition(parts, *PREFIX).sortWithinPartitions(*PREFIX, "first_id")
    return map_batches(texts, _Lists, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, scratch: Scratch, piece: int = PIECE) -> DataFrame:
    """One row per distinct prefix of the conversations, from the empty one on.

    ``turns`` comes from :func:`numbered_turns`; ``conversations`` names all conversations in its
    column conv_id, including those without turns. Returned are the smallest conversation that
    begins with the prefix (conv_id), its number of turns (depth), parent_conv_id (the parent's
    conv_id, null for the empty prefix), n_convs, n_children, n_leaves (prefixes below or at this one that
    nothing extends), saved_tokens and ends_sha256. Saved are the words of a prefix's last turn for
    all but one of its conversations, summed over the prefix and all below it. The hash covers the
    ids of the conversations that consist of the prefix alone, ascending and comma-joined.
    Without conversations there are no rows; null ids are left out.
    """
    pieces = scratch.save(_pieces(turns.where("conv_id is not null"), conversations.where("conv_id is not null"), piece), "pieces")
    zero = F.lit(0).cast("long")
    first = scratch.save(_prefixes(pieces.withColumns({"shared": zero, "leaf": zero})).drop("own", "shared", "n_leaves"), "prefixes")
    children = scratch.save(
        first.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
        .agg(F.count("*").alias("n_children")), "children",
    )
    # A conversation owns the prefixes in which it has the smallest id: from some depth on, all. The
    # words before that depth are what it shares with smaller ones, and at most one leaf is its own.
    owners = first.join(children, PREFIX, "left").groupBy("conv_id").agg(
        F.min_by("before", "depth").alias("shared"), F.max(F.col("n_children").isNull().cast("long")).alias("leaf")
    )
    sums = pieces.join(owners, "conv_id", "left").withColumns({"shared": F.coalesce("shared", "total"), "leaf": F.coalesce("leaf", zero)})
    ends = id_digests(pieces.where("last").select("conv_id", F.col("end").cast("long").alias("depth"), *((F.col(c).bitwiseXOR(F.col(f"{c}0"))).alias(c) for c in "ab")))
    found = _prefixes(sums).join(children, PREFIX, "left").join(ends, PREFIX, "left").select(
        *PREFIX, F.struct((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).alias("parent"),
        "conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
        (F.col("shared") - F.col("own") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
    found = scratch.save(found, "found")
    parents = found.where("n_children > 0").select(F.struct(*PREFIX).alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n"))
    below = join_key_totals(found.where("depth > 0"), parents, "parent", "n")
    root = found.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return below.select(*columns).unionByName(root.select(*columns))
