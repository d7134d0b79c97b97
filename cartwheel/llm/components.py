"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.scratch import Scratch


def roots_of(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For few nodes 0 to n - 1 in memory: the smallest node that links a-b lead to from each."""
    roots = np.arange(n)
    while True:
        least = roots.copy()
        np.minimum.at(least, a, roots[b])
        np.minimum.at(least, b, roots[a])
        if (least == roots).all():
            return roots
        roots = least


def _stars(links: DataFrame) -> DataFrame:
    """One round: every node hands its smallest neighbour to its larger ones, then to its smaller ones."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    down = both.join(least, "a").where("b > a and b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Each linked node and the smallest node of its component: a, component.

    ``links`` has two columns a and b of one ordered type; its direction, repeated links and
    links of a node to itself don't matter. Nodes without a link to another are left out. The
    number of rounds grows with the logarithm of the longest chain; each is written to
    ``scratch``.
    """
    now = scratch.save(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark, name = None, "links"
    for n in range(10_000):
        before, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        now = scratch.save(_stars(now), f"links{n}")
        scratch.drop(name)
        name = f"links{n}"
    return now.select("a", F.col("b").alias("component"))
