"""Classes of near-duplicate documents by ProbMinHash over word shingles.

A document's shingles are runs of five words, weighted by how often they occur. Each sends
out a Poisson process of arrivals at a rate of its weight, every arrival hits one register,
and a register keeps the shingle that arrived first. Two documents agree in a register with
the probability Jaccard similarity of their shingles. A second signature gives every distinct
shingle the weight 1, so that documents which differ in how often a line repeats are found too.
Documents that agree in a whole band of registers, in either signature, are compared by their
distinct shingles themselves.
"""

from __future__ import annotations

import hashlib
import re
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.batches import Memo, Runs, held, map_batches
from cartwheel.llm.components import connected_components, roots_of
from cartwheel.llm.scratch import Scratch
from cartwheel.operators.joins import broadcast_if_bounded

SHINGLE = 5
SIMILAR = 0.8
#: Of two documents whose distinct shingles have a similarity of 0.8, all bands miss 1 pair in 2800.
BANDS, ROWS = 20, 5
#: Documents compared with one leader in one task, and with as many others in one task.
TOGETHER, BLOCK = 100, 256

#: Ids that may be broadcast, which takes some 64 MB.
BROADCAST_IDS = 4_000_000
#: Characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese.
SPACELESS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

ODD = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly."""
    x = (x ^ (x >> SHIFT)) * ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> SHIFT)


def word_hash(chunk: str) -> int:
    """Hash of a word's letters and digits in small letters; 0 if it has none."""
    word = "".join(filter(str.isalnum, chunk)).lower().encode("utf-8")
    return crc32(word) << 32 | crc32(word, 1) | 1 if word else 0


class Shingler:
    """Turns texts into hashes of their shingles."""

    def __init__(self) -> None:
        self.hashes = Memo(word_hash)

    def words(self, text: str) -> np.ndarray:
        """One hash per word, in order. In scripts without spaces every character is a word."""
        if not text.isascii() and SPACELESS.search(text):
            text = SPACELESS.sub(r" \g<0> ", text)
        parts = text.split()
        hashes = np.fromiter(map(self.hashes.__getitem__, parts), np.uint64, len(parts))
        return hashes[hashes != 0]

    def shingles(self, text: str) -> np.ndarray:
        """One hash per place, in order. A text of fewer than five words is one shingle."""
        return joined(self.words(text))


def joined(words: np.ndarray) -> np.ndarray:
    size = min(SHINGLE, len(words))
    if not size:
        return words
    total = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        total = total * ODD + words[i : len(words) - size + 1 + i]
    return mixed(total)


def signatures(shingles: list[np.ndarray], registers: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash signatures (document x register) of weighted shingles."""
    owner = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])
    flat = np.concatenate([*shingles, np.empty(0, np.uint64)])
    order = np.lexsort((flat, owner))
    owner, flat = owner[order], flat[order]
    new = np.r_[True, (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])][: len(flat)]
    starts = np.flatnonzero(new)
    weight = np.diff(np.r_[starts, len(flat)]).astype(float)
    owner, flat = owner[starts], flat[starts]
    first = np.full(len(shingles) * registers, np.inf)  # time of the first arrival
    winner = np.zeros(len(first), np.uint64)
    time, turn = np.zeros(len(flat)), ODD
    while len(flat):
        draw = mixed(flat + turn)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weight
        at = owner * registers + (mixed(draw + ODD) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = time == first[at]
        winner[at[won]] = flat[won]
        # A shingle is done once it arrives after all registers of its document are taken for good.
        going = time < first.reshape(-1, registers).max(1)[owner]
        owner, flat, time, weight = owner[going], flat[going], time[going], weight[going]
        turn = np.uint64((int(turn) + int(ODD)) % 2**64)
    return winner.reshape(-1, registers)


def band_keys(shingles: list[np.ndarray]) -> np.ndarray:
    """Keys (document x band) of the bands of the documents' signatures."""
    marks = signatures(shingles)
    bands = mixed(np.arange(BANDS, dtype=np.uint64))[None, :].repeat(len(shingles), 0)
    for i in range(ROWS):
        bands = mixed(bands * ODD + marks[:, i::ROWS])
    return bands.view(np.int64)


def all_bands(shingles: list[np.ndarray]) -> list[list[int]]:
    """Each document's band keys from both signatures, which are the same if no shingle repeats."""
    found = band_keys(shingles).tolist()
    distinct = [np.unique(s) for s in shingles]
    repeats = [i for i, s in enumerate(shingles) if len(distinct[i]) < len(s)]
    for i, more in zip(repeats, band_keys([distinct[i] for i in repeats]).tolist()):
        found[i] = sorted({*found[i], *more})
    return found


def sketch(docs: DataFrame) -> DataFrame:
    """Digest of each text's words and its band keys, for columns id and text."""

    def start():
        shingler = held("shingles", Shingler)

        def work(keys, texts):
            words = [shingler.words(t or "") for t in texts]
            # Texts without any word are copies only of texts that are the same to the letter.
            digests = [hashlib.md5(w.tobytes() if len(w) else b"-" + (t or "").encode("utf-8")).digest() for w, t in zip(words, texts)]
            return keys, digests, [b if len(w) else [] for b, w in zip(all_bands([joined(w) for w in words]), words)]

        return work

    kind = docs.schema["id"].dataType.simpleString()
    return map_batches(docs, start, f"id {kind}, digest binary, bands array<long>")


def leaders(rows: DataFrame) -> DataFrame:
    """Give each bucket (band) of documents one of them as its leader: band, id, leader.

    The leader is the document that shares the most buckets with others, so the original of a
    group rather than one of its copies.
    """
    sizes = rows.groupBy("band").agg(F.count("*").alias("n"))
    weight = rows.join(sizes, "band").groupBy("id").agg(F.sum("n").alias("weight"))
    ranked = rows.join(weight, "id")
    chosen = ranked.groupBy("band").agg(F.max(F.struct("weight", "id")).alias("top")).select("band", F.col("top.id").alias("leader"))
    return rows.join(chosen, "band")


class Comparer:
    """Goes through texts sorted by leader, the leader's own first."""

    def __init__(self, similar: float):
        self.shingler, self.similar, self.own = held("shingles", Shingler), similar, np.empty(0, np.uint64)

    def __call__(self, keys, leads, _, texts):
        found = []
        for key, lead, text in zip(keys, leads, texts):
            other = np.unique(self.shingler.shingles(text or ""))
            if key == lead:
                self.own = other
                continue
            small, large = sorted((len(self.own), len(other)))
            if small < self.similar * large:
                continue
            places = np.searchsorted(self.own, other)
            both = int((self.own[np.minimum(places, len(self.own) - 1)] == other).sum())
            if both >= self.similar * (small + large - both):
                found.append((lead, key))
        return tuple(zip(*found)) if found else ((), ())


def verified(pairs: DataFrame, texts: DataFrame, similar: float) -> DataFrame:
    """Those of the pairs (id, leader) whose texts are similar enough: a, b.

    The members of a leader are spread over tasks, and each gets the leader's text once.
    """
    parts = pairs.groupBy("leader").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("parts"))
    members = pairs.join(parts, "leader").select("id", "leader", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"))
    heads = parts.select(F.col("leader").alias("id"), "leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    rows = texts.join(members.unionByName(heads), "id").select("id", "leader", "part", "text")
    rows = rows.repartition("leader", "part").sortWithinPartitions("leader", "part", F.col("id") != F.col("leader"))
    kind = pairs.schema["id"].dataType.simpleString()
    return map_batches(rows, lambda: Comparer(similar), f"a {kind}, b {kind}")


def overlaps(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements each set on the left has in common with each on the right."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(common), columns):
        part = common[at : at + columns]
        sides = []
        for sets in (left, right):
            table = np.zeros((len(sets), len(part)), np.float32)
            for row, values in zip(table, sets):
                place = np.minimum(np.searchsorted(part, values), len(part) - 1)
                row[place[part[place] == values]] = 1
            sides.append(table)
        total += sides[0] @ sides[1].T
    return total


class BlockComparer(Runs):
    """Compares the documents that are unlike their leader with a block of the leader's others."""

    def __init__(self, similar: float):
        super().__init__(keys=3, width=2)
        self.shingler, self.similar = held("shingles", Shingler), similar

    def compare(self, key, rows):
        ids = sorted({r[0] for r in rows})
        place = {x: i for i, x in enumerate(ids)}
        sides = [[(place[x], np.unique(self.shingler.shingles(t or ""))) for x, s, t in rows if s == side] for side in (0, 1)]
        if not all(sides):
            return
        (at_a, a), (at_b, b) = (zip(*side) for side in sides)
        both = overlaps(list(a), list(b))
        sizes = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b])[None, :]
        x, y = np.nonzero(both >= self.similar * (sizes - both))
        x, y = np.array(at_a)[x], np.array(at_b)[y]
        roots = roots_of(len(ids), x, y)
        self.found += [(ids[roots[k]], ids[k]) for k in np.flatnonzero(roots != np.arange(len(ids)))]


def left_over(pairs: DataFrame, links: DataFrame, texts: DataFrame, similar: float) -> DataFrame:
    """Links of documents that are unlike their leader to others with the same leader: a, b.

    All documents of a bucket have one leader, so no pair that shares a bucket is missed. Both
    sides are dealt out in blocks, and each pair of blocks gives links that connect what is
    similar there, not all similar pairs.
    """
    near = links.select(F.col("a").alias("leader"), F.col("b").alias("id"), F.lit(True).alias("near"))
    members = pairs.join(near, ["leader", "id"], "left").select("leader", "id", F.col("near").isNull().alias("odd"))
    sizes = members.groupBy("leader").agg(F.ceil(F.count_if("odd") / BLOCK).cast("int").alias("left"), F.ceil(F.count("*") / BLOCK).cast("int").alias("right"), F.count("*").alias("n"))
    members = members.join(sizes.where("left > 0 and n > 1"), "leader")
    place = F.xxhash64("id")
    rights = members.select("leader", "id", F.explode(F.sequence(F.lit(0), F.col("left") - 1)).alias("i"), F.pmod(place, "right").cast("int").alias("j"), F.lit(1).alias("side"))
    lefts = members.where("odd").select("leader", "id", F.pmod(place, "left").cast("int").alias("i"), F.explode(F.sequence(F.lit(0), F.col("right") - 1)).alias("j"), F.lit(0).alias("side"))
    rows = texts.join(lefts.unionByName(rights), "id").select("leader", "i", "j", "id", "side", "text")
    rows = rows.repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j")
    kind = pairs.schema["id"].dataType.simpleString()
    return map_batches(rows, lambda: BlockComparer(similar), f"a {kind}, b {kind}")


def duplicate_classes(docs: DataFrame, scratch: Scratch, similar: float = SIMILAR, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every document: ``id_col``, class_id (the smallest id in it), n_copies
    (documents with the same words) and kept (whether this one stands for the class).

    Documents are linked if the Jaccard similarity of their distinct shingles is at least
    ``similar``; classes are what links connect. Texts with the same words, in whatever case
    and punctuation, are copies. Null and empty texts are copies of each other; texts without
    words have no near copies but equal ones. Rows without an id are left out, and rows that
    repeat an id and its text are one copy more. Other columns are ignored whatever their names.

    Copies are grouped first. Then each document is compared with the leaders of its buckets,
    which settles most; those unlike a leader are compared with the leader's other documents.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    marks = scratch.save(sketch(rows), "marks")
    groups = marks.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("n_copies"), F.first("bands").alias("bands"))
    groups = scratch.save(groups, "groups")
    placed = groups.select(F.explode("bands").alias("band"), "id")
    several = placed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    placed = scratch.save(placed.join(several, "band"), "placed")
    # Most documents share no bucket; where the ids of those that do can be broadcast, no other text is shuffled.
    shared = broadcast_if_bounded(scratch.save(placed.select("id").distinct(), "shared"), BROADCAST_IDS)
    texts = scratch.save(rows.join(shared, "id").dropDuplicates(["id"]), "texts")
    pairs = scratch.save(leaders(placed).where("id != leader").select("id", "leader").distinct(), "pairs")
    links = scratch.save(verified(pairs, texts, similar), "near")
    links = scratch.save(links.unionByName(left_over(pairs, links, texts, similar)), "all")
    scratch.drop("texts")
    found = connected_components(links, scratch)
    classes = groups.join(found, groups.id == found.a, "left").select("digest", "n_copies", F.coalesce("component", "id").alias("class_id"))
    result = marks.select("id", "digest").join(classes, "digest")
    return result.select(F.col("id").alias(id_col), "class_id", "n_copies", (F.col("id") == F.col("class_id")).alias("kept"))
