"""Nearest vectors by inner product, with a forest of hash-prefix trees.

Every tree gives a vector a long string of bits, each the side of a random plane on which it
lies. A block of vectors keeps one sorted array of these strings per tree, in which the
vectors that share a prefix with a query lie next to each other. A search descends to the
longest prefixes that match and then climbs in all trees at once, to shorter prefixes with
more candidates. Candidates are compared exactly.

How far a search has to climb depends on the data: little where vectors form groups, far where
they spread evenly. :func:`fit_depth` measures it on a bounded sample.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.batches import map_batches
from cartwheel.llm.scratch import Scratch

#: Results for each query.
NEAREST = 20
TREES, BITS = 64, 32
#: Vectors in one forest, about.
BLOCK = 8192
#: Bytes of query vectors that are broadcast at a time.
QUERY_BYTES = 8 << 20
#: Vectors and queries on which the depth is fitted, and the share of neighbours to find there.
SAMPLE, SAMPLE_QUERIES, FOUND = 8192, 256, 0.97
#: Tasks' results are first merged in this many groups for each query.
MERGE_GROUPS = 64


def usable(vector: Iterable[float | None] | None) -> np.ndarray | None:
    """The vector as doubles; None if it is null, empty or zero or has a component that isn't finite."""
    x = np.array([] if vector is None else vector, float)
    return x if x.size and np.isfinite(x).all() and x.any() else None


def norm(x: np.ndarray) -> float:
    """Length of a vector, however large or small its components are."""
    most = np.abs(x).max()
    return float(most * np.sqrt(((x / most) ** 2).sum()))


def hashes(x: np.ndarray, longest: float) -> np.ndarray:
    """The bit strings of vectors (rows) in all trees (columns), first bit highest.

    A further component lifts all vectors to the length ``longest``. Inner products with
    queries, which have 0 there, stay the same, and larger ones then mean smaller angles.
    Queries are scaled to any length up to ``longest`` and lifted by nothing.
    """
    x = x / longest
    lift = np.sqrt(np.maximum(0, 1 - (x * x).sum(1, keepdims=True)))
    return _strings(np.hstack([x, lift]))


def query_hashes(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return _strings(np.hstack([x, np.zeros((len(x), 1))]))


def _strings(x: np.ndarray) -> np.ndarray:
    planes = np.random.default_rng([5, x.shape[1]]).normal(size=(x.shape[1], TREES * BITS))
    sides = (x @ planes > 0).reshape(len(x), TREES, BITS)
    return np.packbits(sides, axis=2).view(">u4")[:, :, 0].astype(np.int64)


class Forest:
    """Sorted hash strings of some vectors in every tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        strings = hashes(self.vectors, longest)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=0)

    def extents(self, strings: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """For queries (rows) and trees (columns): where the vectors that share ``depth`` bits begin and end."""
        low = strings >> (BITS - depth) << (BITS - depth)
        ends = low + (1 << (BITS - depth))
        pairs = [(np.searchsorted(s, a), np.searchsorted(s, b)) for s, a, b in zip(self.strings.T, low.T, ends.T)]
        return np.array([p[0] for p in pairs]).T, np.array([p[1] for p in pairs]).T

    def candidates(self, strings: np.ndarray, depth: int, enough: int) -> np.ndarray:
        """For each query (rows), which vectors share a prefix with it in some tree.

        All trees are climbed together from the longest matches up to ``depth`` bits, and
        further while a query has met fewer than ``enough`` vectors.
        """
        first, last = self.extents(strings, depth)
        marks = np.zeros((len(strings), len(self.ids)), bool)
        open_rows = np.arange(len(strings))
        while True:
            for row in open_rows:
                mark = marks[row]
                for tree, (a, b) in enumerate(zip(first[row].tolist(), last[row].tolist())):
                    if a < b:
                        mark[self.order[a:b, tree]] = True
            open_rows = open_rows[marks[open_rows].sum(1) < min(enough, len(self.ids))]
            if not len(open_rows):
                return marks
            depth -= 1
            first[open_rows], last[open_rows] = self.extents(strings[open_rows], depth)

    def nearest(self, ids: np.ndarray, queries: np.ndarray, strings: np.ndarray, depth: int, k: int) -> Iterable[tuple[int, int, float]]:
        """The ``k`` nearest candidates of every query: (query id, vector id, inner product)."""
        rough = queries @ self.vectors.T
        rough[~self.candidates(strings, depth, k + 1)] = -np.inf
        rough[ids[:, None] == self.ids[None, :]] = -np.inf
        # The matrix product may round equal vectors differently, so near ties are kept and summed alike.
        slack = np.nan_to_num(1e-12 * np.abs(queries).sum(1) * np.abs(self.vectors).max(), posinf=0)
        place = max(0, len(self.ids) - k)
        least = np.partition(rough, place, axis=1)[:, place] - slack
        for query, x, scores, bound in zip(ids.tolist(), queries, rough, least):
            at = np.flatnonzero((scores >= bound) & (scores > -np.inf))
            exact = (self.vectors[at] * x).sum(1)
            for i in np.argsort(-exact, kind="stable")[:k]:
                yield query, int(self.ids[at[i]]), float(exact[i])


def fit_depth(vectors: list[np.ndarray], longest: float, k: int = NEAREST) -> int:
    """The longest prefix with which the sample's true neighbours are found often enough.

    The share of neighbours found is measured against brute force. A neighbour is found if it
    shares the prefix in any tree, whatever other vectors there are, so the depth holds for
    blocks of all sizes; in the whole table neighbours are nearer, hence easier to find.
    """
    sizes = [len(v) for v in vectors]
    x = np.array([v for v in vectors if len(v) == max(set(sizes), key=sizes.count)]) if vectors else np.empty((0, 1))
    if len(x) <= k:
        return 0
    q = x[:SAMPLE_QUERIES]
    scores = q @ x.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    differ = query_hashes(q)[:, None, :] ^ hashes(x, longest)[near]
    shared = BITS - np.ceil(np.log2(differ.min(2) + 1.0))
    return int(np.quantile(shared, 1 - FOUND, method="lower"))


def nearest_vectors(
    vectors: DataFrame, is_query, scratch: Scratch, k: int = NEAREST, query_bytes: int = QUERY_BYTES,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank, vec_id, score.

    Queries are the rows for which the column ``is_query`` is true. The score is the inner
    product in double precision; equal ones go by ascending id, and a query doesn't find its own
    id. Rows take no part if the id or the vector is null or if the vector is empty, zero or has
    a component that is null or not finite. Vectors of different lengths are never compared.
    Rows that repeat an id are candidates of their own; as a query, an id stands for the first of
    its vectors in their order. Other columns are ignored.
    """

    def start_clean():
        def work(ids, arrays, asked):
            kept = [(i, x.tolist(), norm(x), bool(a)) for i, v, a in zip(ids, arrays, asked) if (x := usable(v)) is not None]
            return tuple(zip(*kept)) if kept else ((), (), (), ())

        return work

    rows = vectors.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>"), is_query).where(F.col(id_col).isNotNull())
    clean = scratch.save(map_batches(rows, start_clean, "id long, vector array<double>, norm double, asked boolean"), "vectors")
    count, longest = clean.agg(F.count("*"), F.max("norm")).first()
    sample = clean.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()
    depth = fit_depth([np.array(r.vector) for r in sample], longest, k)

    queries = scratch.save(clean.where("asked").groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    size = queries.agg(F.sum(8 * F.size("vector"))).first()[0] or 0
    blocks = -(-size // query_bytes) or 1
    # Few, full blocks: neighbouring partitions of a small table are read by one task.
    packed = clean.select("id", "vector").coalesce(max(1, count // BLOCK + 1))
    context = vectors.sparkSession.sparkContext
    results = []
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        by_size = defaultdict(list)
        for row in chosen.collect():
            by_size[len(row.vector)].append((row.id, row.vector))
        asked = context.broadcast({n: (np.array([i for i, _ in found]), np.array([v for _, v in found])) for n, found in by_size.items()})
        found = map_batches(packed, lambda asked=asked: Search(asked.value, longest, depth, k), "query_id long, vec_id long, score double")
        found = _best(found.withColumn("part", F.spark_partition_id() % MERGE_GROUPS), ["query_id", "part"], k).drop("rank")
        results.append(scratch.save(_best(found, ["query_id"], k).select("query_id", "rank", "vec_id", "score"), f"nearest{block}"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _best(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class Search:
    """For :func:`map_batches`: searches a task's vectors, one forest for every ``BLOCK`` of them."""

    #: Queries that are compared with a forest at a time.
    STEP = 512

    def __init__(self, asked: dict[int, tuple[np.ndarray, np.ndarray]], longest: float, depth: int, k: int):
        self.longest, self.depth, self.k = longest, depth, k
        self.asked = {n: (ids, x, query_hashes(x)) for n, (ids, x) in asked.items()}
        self.waiting: dict[int, list[tuple]] = defaultdict(list)

    def __call__(self, ids: list, vectors: list) -> tuple:
        for i, v in zip(ids, vectors):
            if len(v) in self.asked:
                self.waiting[len(v)].append((i, v))
        full = [n for n, rows in self.waiting.items() if len(rows) >= BLOCK]
        return self._search(full)

    def finish(self) -> tuple:
        return self._search(list(self.waiting))

    def _search(self, sizes: list[int]) -> tuple:
        found = []
        for n in sizes:
            rows = self.waiting.pop(n)
            forest = Forest(np.array([i for i, _ in rows]), np.array([v for _, v in rows]), self.longest)
            ids, x, strings = self.asked[n]
            for a in range(0, len(ids), self.STEP):
                part = slice(a, a + self.STEP)
                found += forest.nearest(ids[part], x[part], strings[part], self.depth, self.k)
        return tuple(zip(*found)) if found else ((), (), ())
