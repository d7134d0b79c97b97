"""Canonical inputs every report shares: current orders, clean lines and sales lines.

* Current orders: per ``order_id`` the row with the greatest ``loaded_at``. Rows that
  share both are identical, so taking the maximum of the whole row as a struct (led by
  ``loaded_at``) is exact. It runs as a partial-then-final aggregate over sorted rows, and
  a re-sent order never costs more than one row per map task.
* Clean lines: order lines with exact repeats counted once and every ``order_item_id``
  that has two different rows set aside. One aggregate keyed by ``order_item_id``
  checks, per column, that the smallest and greatest value agree and that the column
  is null in all rows or in none: together that holds exactly when all rows of the key
  are copies. Every line column is fixed-width, so this runs as a hash aggregate
  (a struct-valued min/max would force a sort). Nearly all keys are distinct, so lines are
  shuffled as they are, to tasks of bounded size, and not aggregated before.
* Sales lines: clean lines of current orders whose status is exactly ``Completed``,
  with their net revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import line_revenue
from cartwheel.sources.schemas import COMPLETED, ORDER_ITEMS, SHOP_ORDERS

ORDER_COLUMNS = [f.name for f in SHOP_ORDERS.fields]
LINE_COLUMNS = [f.name for f in ORDER_ITEMS.fields]

#: Order lines that one task groups or joins at a time.
TASK_LINES = 250_000


def spread_lines(lines: DataFrame, key: str, rows: int) -> DataFrame:
    """Order lines, or orders to join them with, dealt out by ``key`` so that no task gets many more than ``TASK_LINES`` of ``rows`` lines.

    Files of order lines are compressed so well that a task reading one piece of them, or one
    shuffled partition of Spark's usual size, would hold millions of lines in memory.
    """
    return lines.repartition(max(lines.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_LINES)), key)


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per non-null ``order_id``: its latest version by ``loaded_at``."""
    rest = [c for c in ORDER_COLUMNS if c not in ("order_id", "loaded_at")]
    latest = (
        shop_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct("loaded_at", *rest)).alias("v"))
    )
    return latest.select("order_id", *[F.col(f"v.{c}").alias(c) for c in rest], "v.loaded_at")


def _line_versions(order_items: DataFrame) -> DataFrame:
    rest = [c for c in LINE_COLUMNS if c != "order_item_id"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in rest:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_n_{c}")]
    v = spread_lines(order_items, "order_item_id", order_items.count()).groupBy("order_item_id").agg(*aggs)
    same = F.lit(True)
    for c in rest:
        n = F.col(f"_n_{c}")
        same = same & F.col(f"_lo_{c}").eqNullSafe(F.col(f"_hi_{c}")) & ((n == 0) | (n == F.col("_rows")))
    return v.withColumn("_same", same)


def clean_lines(order_items: DataFrame) -> DataFrame:
    """One row per ``order_item_id`` whose rows are all copies of one row; values unchanged."""
    rest = [c for c in LINE_COLUMNS if c != "order_item_id"]
    v = _line_versions(order_items)
    return v.where(F.col("order_item_id").isNotNull() & F.col("_same")).select(
        "order_item_id", *[F.col(f"_lo_{c}").alias(c) for c in rest]
    )


def conflicting_line_keys(order_items: DataFrame) -> DataFrame:
    """Keys (null included) whose rows are not all copies; their rows are quarantined."""
    v = _line_versions(order_items)
    return v.where(F.col("order_item_id").isNull() | ~F.col("_same")).select("order_item_id")


def orders_with_status(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Current orders whose status is exactly ``status``."""
    return orders.where(F.col("order_status") == F.lit(status))


def ordered_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean lines of current orders, with buyer, date, order status and net revenue.

    ``lines`` are clean lines and ``orders`` current orders. The join is a shuffle join
    on ``order_id``; an order has a bounded number of lines, so no key is hot.
    """
    o = orders.select("order_id", "customer_id", "order_date", "order_status")
    return lines.join(o, "order_id", "inner").withColumn("line_revenue", line_revenue())


def sales_lines(lines: DataFrame, orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """The :func:`ordered_lines` of orders with one status."""
    return ordered_lines(lines, orders_with_status(orders, status)).drop("order_status")
