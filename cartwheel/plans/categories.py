"""Category hierarchy reports: tree paths, ancestors, subtree revenue and defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.money import MONEY, round_money
from cartwheel.operators.hierarchy import ancestor_pairs, expand_from, reachable_tree
from cartwheel.operators.joins import broadcast_if_bounded

MISSING_PARENT = "missing_parent"
CYCLE = "cycle"


def category_tree(hierarchy: DataFrame) -> DataFrame:
    """Path, depth and indented name of every category node reachable from a root."""
    tree = reachable_tree(hierarchy)
    indent = F.concat(F.repeat(F.lit(" "), (F.col("level") - 1) * 2), F.col("category_name"))
    return tree.select(
        "category_id",
        indent.alias("indented_category_name"),
        "full_path",
        F.col("level").cast("int"),
    )


def category_ancestors(hierarchy: DataFrame) -> DataFrame:
    """Every reachable node paired with each of its ancestors and itself, with the distance."""
    return ancestor_pairs(reachable_tree(hierarchy))


def _subtree_revenue(tree: DataFrame, products: DataFrame, sales: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue per (ancestor_id, *keys) of every reachable node, with all its descendants.

    A product maps to every level-2 node whose name equals its subcategory and whose
    root's name equals its category (exact text). Revenue is summed per product and key
    first, so the large sales side is combined map-side before any join; products and
    level-2 nodes are dimension-sized and broadcast when their size is proven small.
    """
    level2 = tree.where(F.col("level") == 2).select(
        F.col("category_id").alias("node_id"), F.col("category_name").alias("_sub"), F.col("root_name").alias("_cat")
    )
    per_product = sales.groupBy("product_id", *keys).agg(F.sum("line_revenue").alias("_rev"))
    p = products.select("product_id", "category", "subcategory")
    mapped = (
        per_product.join(broadcast_if_bounded(p), "product_id", "inner")
        .join(
            broadcast_if_bounded(level2),
            (F.col("category") == F.col("_cat")) & (F.col("subcategory") == F.col("_sub")),
            "inner",
        )
        .groupBy("node_id", *keys)
        .agg(F.sum("_rev").alias("_rev"))
    )
    anc = ancestor_pairs(tree)
    return (
        anc.join(mapped, anc["category_id"] == mapped["node_id"], "inner")
        .groupBy("ancestor_id", *keys)
        .agg(F.sum("_rev").alias("_rev"))
    )


def category_subtree_revenue(hierarchy: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue of each reachable node including all its descendants, 0.00 when none."""
    tree = reachable_tree(hierarchy)
    rolled = _subtree_revenue(tree, products, sales, [])
    out = tree.select("category_id", "full_path").join(
        rolled, tree["category_id"] == rolled["ancestor_id"], "left"
    )
    return out.select(
        "category_id",
        "full_path",
        round_money(F.coalesce(F.col("_rev"), F.lit(0).cast(MONEY))).alias("subtree_revenue"),
    )


def category_tree_sales_trend(hierarchy: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Monthly revenue of each reachable node including all its descendants.

    One row per node and calendar month in which some product of its subtree sold
    (lines of orders without a date have no month and are left out); revenue of lines
    without a price counts as 0.00. Months without sales are not filled in, so the
    output grows with the months actually sold, not with nodes times the calendar.
    Beside each month: the node's revenue in the previous calendar month (0.00 when it
    sold nothing then) and its running revenue so far.
    """
    tree = reachable_tree(hierarchy)
    dated = sales.where(F.col("order_date").isNotNull()).withColumn(
        "sales_month", F.trunc("order_date", "month")
    )
    rolled = _subtree_revenue(tree, products, dated, ["sales_month"])
    # Node-months are bounded by nodes x months sold; the tree side is dimension-sized.
    nodes = broadcast_if_bounded(tree.select("category_id", "full_path"))
    revenue = F.coalesce(F.col("_rev"), F.lit(0).cast(MONEY))
    monthly = rolled.join(nodes, rolled["ancestor_id"] == nodes["category_id"], "inner").select(
        "category_id", "full_path", "sales_month", revenue.alias("revenue")
    )
    by_node = Window.partitionBy("category_id", "full_path").orderBy("sales_month")
    prev_month = F.lag("sales_month").over(by_node)
    prev_revenue = F.lag("revenue").over(by_node)
    running = by_node.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    framed = monthly.select(
        "category_id",
        "full_path",
        "sales_month",
        "revenue",
        prev_month.alias("_prev_month"),
        prev_revenue.alias("_prev_revenue"),
        F.sum("revenue").over(running).alias("_running"),
    )
    adjacent = F.col("_prev_month") == F.add_months("sales_month", -1)
    return framed.select(
        "category_id",
        "full_path",
        "sales_month",
        round_money("revenue").alias("subtree_revenue"),
        round_money(F.when(adjacent, F.col("_prev_revenue")).otherwise(F.lit(0).cast(MONEY))).alias(
            "previous_month_revenue"
        ),
        round_money("_running").alias("running_revenue"),
    )


def category_hierarchy_defects(hierarchy: DataFrame) -> DataFrame:
    """Nodes that no root reaches: below a missing parent, or in or below a cycle."""
    nodes = hierarchy.select("category_id", "category_name", "parent_category_id")
    reached = reachable_tree(nodes).select("category_id")
    ids = nodes.select(F.col("category_id").alias("_id"))
    orphans = nodes.where(F.col("parent_category_id").isNotNull()).join(
        broadcast_if_bounded(ids), F.col("parent_category_id") == F.col("_id"), "left_anti"
    )
    start = orphans.select(
        "category_id",
        "category_name",
        F.lit(1).alias("level"),
        F.lit(None).cast("string").alias("full_path"),
        F.lit(None).cast("string").alias("root_name"),
        F.array(F.col("category_id")).alias("ancestors"),
    )
    below_missing = expand_from(nodes, start).select("category_id").distinct()
    defective = nodes.select("category_id").join(reached, "category_id", "left_anti")
    flagged = below_missing.withColumn("_missing", F.lit(True))
    return defective.join(flagged, "category_id", "left").select(
        "category_id",
        F.when(F.col("_missing"), F.lit(MISSING_PARENT)).otherwise(F.lit(CYCLE)).alias("defect"),
    )
