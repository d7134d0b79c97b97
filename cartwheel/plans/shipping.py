"""How long orders take to ship."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANCELLED = "Cancelled"


def shipping_times(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order month and customer country: orders, how many shipped, and in how many days.

    Cancelled orders are left out. Orders are first counted per customer and number of days, so a
    customer with a large share of them is joined to the country in few rows. Median and 90%
    limit come from the counts of each whole day: no task sorts orders.
    """
    days = F.datediff("ship_date", "order_date")
    kept = orders.where(F.col("order_date").isNotNull() & ~F.col("order_status").eqNullSafe(CANCELLED))
    counts = kept.groupBy(F.trunc("order_date", "month").alias("order_month"), "customer_id", days.alias("days")).agg(F.count("*").alias("n"))
    keys = ["order_month", "country"]
    per_day = counts.join(customers.select("customer_id", "country"), "customer_id", "left").groupBy(*keys, "days").agg(F.sum("n").alias("n"))

    shipped = F.when(F.col("days") >= 0, F.col("n"))
    group = Window.partitionBy(*keys)
    rows = per_day.withColumns({
        "_total": F.sum(shipped).over(group),
        "_reached": F.sum(shipped).over(group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })

    def day_of(enough: Column) -> Column:
        return F.min(F.when((F.col("days") >= 0) & enough, F.col("days")))

    lower = day_of(F.col("_reached") * 2 >= F.col("_total"))
    upper = day_of(F.col("_reached") * 2 > F.col("_total"))
    return rows.groupBy(*keys).agg(
        F.sum("n").alias("orders"),
        F.coalesce(F.sum(shipped), F.lit(0)).alias("shipped_orders"),
        F.coalesce(F.sum(F.when(F.col("days").isNull(), F.col("n"))), F.lit(0)).alias("unshipped_orders"),
        F.coalesce(F.sum(F.when(F.col("days") < 0, F.col("n"))), F.lit(0)).alias("faulty_orders"),
        ((lower + upper) / 2).alias("median_days"),
        day_of(F.col("_reached") * 10 >= F.col("_total") * 9).alias("days_for_90_pct"),
    )
