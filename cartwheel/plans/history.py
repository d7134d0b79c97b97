"""What was known when: the states each order has been in, and revenue restated since a month closed.

Order rows are never changed at the source: a correction arrives as a further row. The states
with the time each one held let any report be repeated as of an earlier moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.money import MONEY, line_revenue
from cartwheel.sources.schemas import COMPLETED

STATE = ["customer_id", "order_date", "ship_date", "order_status"]


def order_state_history(shop_orders: DataFrame) -> DataFrame:
    """Every state of every order, from ``valid_from`` up to, but not including, ``valid_to``.

    A row that repeats the order's state prolongs it; an order that returns to an earlier state
    gets another row. ``valid_to`` is null for the state that holds now. Copies of a row
    count once, before anything is sorted.
    """
    versions = shop_orders.where(F.col("order_id").isNotNull()).select("order_id", *STATE, "loaded_at").distinct()
    in_order = Window.partitionBy("order_id").orderBy("loaded_at")
    state = F.struct(*STATE)
    begins = versions.withColumn("_begins", ~state.eqNullSafe(F.lag(state).over(in_order))).where("_begins")
    return begins.select(
        "order_id", *STATE, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_order).alias("valid_to")
    )


def orders_as_of(history: DataFrame, moment) -> DataFrame:
    """The orders as they were known at ``moment``, from :func:`order_state_history`."""
    at = F.lit(moment).cast("timestamp_ntz")
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select("order_id", *STATE)


def revenue_restatements(history: DataFrame, lines: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Per order month: orders and revenue as known when the month closed, added and withdrawn since, and now.

    A month closes at midnight after its last day. An order counts for the month of its date in the state that
    held just before that month closed, so one whose date is corrected can have been in the closed figures of
    several months. Orders without lines count with a revenue of 0.
    """
    month = F.trunc("order_date", "month")
    close = F.add_months("order_month", 1).cast("timestamp_ntz")
    counted = history.where((F.col("order_status") == status) & F.col("order_date").isNotNull()).withColumn("order_month", month)
    marked = counted.select(
        "order_id", "order_month",
        ((F.col("valid_from") < close) & (F.col("valid_to").isNull() | (F.col("valid_to") >= close))).alias("closed"),
        F.col("valid_to").isNull().alias("current"),
    ).where("closed or current")
    # The closed and the current state of an order can be two rows for one month.
    orders = marked.groupBy("order_id", "order_month").agg(F.max("closed").alias("closed"), F.max("current").alias("current"))
    revenue = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))
    rows = orders.join(revenue, "order_id", "left")
    sets = {
        "closed": F.col("closed"),
        "added": F.col("current") & ~F.col("closed"),
        "withdrawn": F.col("closed") & ~F.col("current"),
        "current": F.col("current"),
    }
    sums = []
    for name, member in sets.items():
        sums.append(F.count_if(member).alias(f"{name}_orders"))
        sums.append(F.coalesce(F.sum(F.when(member, F.col("revenue"))), F.lit(0)).cast(MONEY).alias(f"{name}_revenue"))
    return rows.groupBy("order_month").agg(*sums)
