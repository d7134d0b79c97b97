"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length 1, projected on random normal directions and quantised. Vectors
that fall into the same cell in all directions of a table share a bucket there; within
buckets the exact cosine decides. Equal vectors are grouped first and compared once.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.batches import Runs, map_batches
from cartwheel.llm.components import connected_components, roots_of
from cartwheel.llm.scratch import Scratch

SIMILAR = 0.98
#: At a cosine of 0.98, 16 tables of 14 cells of width 2 miss 1 pair in 400; at 0.99, 1 in 30,000.
TABLES, CELLS, WIDTH = 16, 14, 2.0
#: Vectors of a bucket that one task compares with as many others.
BLOCK = 256


def directions(size: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng([seed, size])
    return draw.normal(size=(size, TABLES * CELLS)), draw.uniform(0, WIDTH, TABLES * CELLS)


def unit(x: np.ndarray) -> np.ndarray:
    """Vectors (last axis) scaled to length 1, however large or small their components are."""
    x = x / np.abs(x).max(-1, keepdims=True)
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def bucket_keys(groups: DataFrame) -> DataFrame:
    """The bucket of each vector in every table; vectors of other labels or lengths have other buckets."""

    def start():
        sides: dict[int, tuple] = {}
        mix = np.random.default_rng(11).integers(1, 2**62, CELLS) * 2 + 1

        def work(keys, labels, vectors):
            out = []
            for key, label, vector in zip(keys, labels, vectors):
                x = np.array(vector, float)
                if len(x) not in sides:
                    sides[len(x)] = directions(len(x))
                side, offset = sides[len(x)]
                cells = np.floor((unit(x) @ side + offset) / WIDTH).astype(np.int64).reshape(TABLES, CELLS)
                with np.errstate(over="ignore"):
                    out.append(((cells + 1000) * mix).sum(1) * 31 + crc32(f"{label} {len(x)}".encode()) * 1_000_003 + np.arange(TABLES))
            return keys, out

        return work

    kind = groups.schema["id"].dataType.simpleString()
    return map_batches(groups.select("id", "label", "embedding"), start, f"id {kind}, buckets array<long>")


class Block(Runs):
    """Compares the vectors of one bucket, or of two blocks of a large one."""

    def __init__(self, similar: float):
        super().__init__(keys=4, width=3)
        self.similar = similar

    def compare(self, key, rows):
        _, table, i, j = key
        side, ids, copies, vectors, buckets = zip(*rows)
        x = unit(np.array(vectors, float))
        near = x @ x.T >= self.similar
        np.fill_diagonal(near, False)
        if i != j:  # pairs within one block belong to another task
            side = np.array(side)
            near &= side[:, None] != side[None, :]
        a, b = np.nonzero(near)
        if not len(a):
            return
        # A pair that meets in several tables counts in the first.
        buckets = np.array(buckets)
        first = np.argmax(buckets[a] == buckets[b], axis=1) == table
        links = np.bincount(a[first], np.array(copies)[b[first]], len(ids)).astype(int)
        roots = roots_of(len(ids), a, b)
        self.found += [(ids[k], int(links[k]), ids[roots[k]]) for k in np.unique(a)]


def vector_links(vectors: DataFrame, scratch: Scratch, similar: float = SIMILAR, id_col: str = "vec_id") -> DataFrame:
    """Links between vectors of one label: ``id_col``, n_links, component_id, kept.

    ``vectors`` has ``id_col``, embedding and label. Two rows are linked if their labels are
    equal and not null and their cosine in double precision is at least ``similar``. n_links is
    the number of other rows linked directly, component_id the smallest id reachable by links,
    and kept says whether that is the row itself. Null and zero vectors and those with null or
    non-finite components link with nothing. Rows that repeat an id are vectors of their own
    with one id. Other columns are ignored whatever their names.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), "label", "embedding").withColumn("good", F.coalesce(good & F.col("label").isNotNull(), F.lit(False)))
    keys = [F.xxhash64("label", "embedding").alias("h1"), F.xxhash64("embedding", F.lit(1), "label").alias("h2")]
    usable = rows.where("good and id is not null").select("id", "label", "embedding", *keys)
    groups = usable.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    groups = scratch.save(groups, "groups")
    buckets = scratch.save(bucket_keys(groups), "buckets")

    # Buckets with one vector need no vectors; large ones are compared block by block.
    placed = buckets.select("id", F.posexplode("buckets").alias("table", "bucket"))
    sizes = placed.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    placed = placed.join(sizes, ["table", "bucket"]).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.select("id", "table", "bucket", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("id", "table", "bucket", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    full = placed.join(groups.select("id", "copies", "embedding").join(buckets, "id"), "id")
    full = full.repartition("bucket", "table", "i", "j").sortWithinPartitions("bucket", "table", "i", "j")
    kind = groups.schema["id"].dataType.simpleString()
    found = map_batches(
        full.select("bucket", "table", "i", "j", "own", "id", "copies", "embedding", "buckets"), lambda: Block(similar), f"id {kind}, links long, root {kind}"
    )
    found = scratch.save(found, "found")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch).withColumnRenamed("a", "id")
    known = groups.select("h1", "h2", "id", "copies").join(counts, "id", "left").join(parts, "id", "left")
    known = known.select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.where("good and id is not null").select("id", *keys).join(known, ["h1", "h2"]).select("id", "n_links", "component_id")
    alone = rows.where("not good or id is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    both = linked.unionByName(alone)
    return both.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
