"""Traversal of the category tree stored as an adjacency list (node, parent).

The tree is expanded level by level from its roots: each round joins the children of
the latest level, until a level is empty. A node is reached at most once because it
has one parent, so nodes in cycles or below a missing parent are never reached and the
loop always ends. The node table is a bounded dimension and is broadcast after a size
check; every level is checkpointed, so deep trees keep small plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.joins import broadcast_if_bounded
from cartwheel.session import checkpointed

PATH_SEPARATOR = " > "


def expand_from(nodes: DataFrame, start: DataFrame) -> DataFrame:
    """All nodes below ``start`` (and ``start`` itself), each with its path information.

    ``nodes`` has ``category_id``, ``category_name``, ``parent_category_id``.
    ``start`` has ``category_id``, ``category_name``, ``level``, ``full_path``,
    ``root_name`` and ``ancestors`` (array of ids from the root down to the node).
    A child's path is the parent's path, the separator and its name; a null on either
    side makes it null, as string concatenation does.
    """
    children = broadcast_if_bounded(
        nodes.select(
            F.col("category_id").alias("_child"),
            F.col("category_name").alias("_name"),
            F.col("parent_category_id").alias("_parent"),
        ).where(F.col("_parent").isNotNull())
    )
    levels = [start]
    frontier = start
    while True:
        nxt = frontier.join(children, frontier["category_id"] == children["_parent"], "inner").select(
            F.col("_child").alias("category_id"),
            F.col("_name").alias("category_name"),
            (F.col("level") + 1).alias("level"),
            F.concat(F.col("full_path"), F.lit(PATH_SEPARATOR), F.col("_name")).alias("full_path"),
            "root_name",
            F.concat(F.col("ancestors"), F.array(F.col("_child"))).alias("ancestors"),
        )
        nxt = checkpointed(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def reachable_tree(nodes: DataFrame) -> DataFrame:
    """Every node reachable from a root (null parent), with level, full path and root name."""
    roots = nodes.where(F.col("parent_category_id").isNull()).select(
        "category_id",
        "category_name",
        F.lit(1).alias("level"),
        F.col("category_name").alias("full_path"),
        F.col("category_name").alias("root_name"),
        F.array(F.col("category_id")).alias("ancestors"),
    )
    return expand_from(nodes, roots)


def ancestor_pairs(tree: DataFrame) -> DataFrame:
    """(node, ancestor, distance) for every reachable node and each node on its root path."""
    exploded = tree.select("category_id", "level", F.posexplode("ancestors").alias("_pos", "ancestor_id"))
    return exploded.select(
        "category_id",
        "ancestor_id",
        (F.col("level") - 1 - F.col("_pos")).cast("int").alias("distance"),
    )
