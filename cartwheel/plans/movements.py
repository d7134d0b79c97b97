"""How buyers come and go: what moves revenue from month to month, and how soon they order again.

Orders are first summed per customer and month, or per customer and day. A customer then has no more
rows than the calendar has months or days, so even the account of all guests is a small window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.money import MONEY
from cartwheel.sources.canonical import orders_with_status

#: Orders from this number on are reported together.
LAST_ORDER_NUMBER = 4

MOVES = ["new_revenue", "regained_revenue", "increased_revenue", "decreased_revenue", "lost_revenue", "revenue"]


def customer_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Each month's revenue as the month before plus and minus what customers changed.

    A customer is new in their first month, regained in a month after a pause, and lost in the first
    month of one. The revenue of those who bought in both months splits into rises and falls.
    """
    zero = F.lit(0).cast(MONEY)
    bought = sales.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    months = bought.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(F.sum("line_revenue").cast(MONEY), zero).alias("revenue")
    )
    of_customer = Window.partitionBy("customer_id").orderBy("month")
    months = months.withColumns({
        "_last": F.lag("month").over(of_customer), "_next": F.lead("month").over(of_customer), "_before": F.lag("revenue").over(of_customer),
    })
    now, following = F.col("revenue"), F.add_months("month", 1)
    stayed = F.coalesce(F.add_months("_last", 1) == F.col("month"), F.lit(False))

    def move(month: Column, bought: bool, **amounts: Column) -> Column:
        values = (F.coalesce(amounts.get(name, zero), zero).cast(MONEY).alias(name) for name in MOVES)
        return F.struct(month.alias("order_month"), F.lit(bought).alias("bought"), *values)

    active = move(
        F.col("month"), True, revenue=now, new_revenue=F.when(F.col("_last").isNull(), now),
        regained_revenue=F.when(F.col("_last").isNotNull() & ~stayed, now),
        increased_revenue=F.when(stayed, F.greatest(now - F.col("_before"), zero)),
        decreased_revenue=F.when(stayed, F.greatest(F.col("_before") - now, zero)),
    )
    gone = F.when(~F.col("_next").eqNullSafe(following), move(following, False, lost_revenue=now))
    moves = months.select(F.explode(F.array_compact(F.array(active, gone))).alias("m")).select("m.*")
    totals = moves.groupBy("order_month").agg(F.max("bought").alias("_bought"), *(F.sum(c).cast(MONEY).alias(c) for c in MOVES))

    # From here on there is one row per calendar month.
    by_month = Window.orderBy("order_month")
    final = F.max(F.when(F.col("_bought"), F.col("order_month"))).over(Window.partitionBy())
    totals = totals.withColumn("_final", final).where(F.col("order_month") <= F.col("_final"))
    until = F.coalesce(F.add_months(F.lead("order_month").over(by_month), -1), F.col("order_month"))
    filled = totals.withColumn("_until", until).select(
        F.explode(F.sequence("order_month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("_month"), "order_month", *MOVES
    )
    amounts = (F.when(F.col("_month") == F.col("order_month"), F.col(c)).otherwise(zero).alias(c) for c in MOVES)
    filled = filled.select(F.col("_month").alias("order_month"), *amounts)
    previous = F.coalesce(F.lag("revenue").over(by_month), zero).alias("previous_revenue")
    return filled.select("order_month", previous, *MOVES)


def repeat_purchase_curve(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of buyers who have ordered again some days after their first, second, third or a later order.

    Orders not followed by another until ``as_of`` count as waiting for as long as they have been
    observed, so recent buyers don't lower the share.
    """
    kept = orders_with_status(orders).where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(as_of)))
    days = kept.groupBy("customer_id", "order_date").agg(F.count("*").alias("n"))
    of_customer = Window.partitionBy("customer_id").orderBy("order_date")
    earlier = F.sum("n").over(of_customer.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(
        "order_date", F.lead("order_date").over(of_customer).alias("next_date"),
        F.coalesce(earlier, F.lit(0)).alias("before"), (F.coalesce(earlier, F.lit(0)) + F.col("n")).alias("reached"),
    )

    def wait(number: Column, days: Column, is_open: Column, count: Column) -> Column:
        return F.struct(
            number.cast("int").alias("order_number"), days.cast("int").alias("days"), is_open.alias("open"), count.cast("long").alias("n")
        )

    # All orders of a day but the last are followed on the same day.
    no, before, reached = F.lit(False), F.col("before"), F.col("reached")
    same_day = [wait(F.lit(k), F.lit(0), no, ((before < k) & (reached > k))) for k in range(1, LAST_ORDER_NUMBER)]
    same_day.append(wait(F.lit(LAST_ORDER_NUMBER), F.lit(0), no, reached - 1 - F.greatest(before, F.lit(LAST_ORDER_NUMBER - 1))))
    observed = F.datediff(F.coalesce("next_date", F.lit(as_of)), "order_date")
    last = wait(F.least(reached, F.lit(LAST_ORDER_NUMBER)), observed, F.col("next_date").isNull(), F.lit(1))
    waits = days.select(F.explode(F.array(*same_day, last)).alias("w")).select("w.*").where("n > 0")

    # At most one row per order number and day of waiting.
    counts = waits.groupBy("order_number", "days").agg(F.sum("n").alias("_n"), F.sum(F.when(~F.col("open"), F.col("n"))).alias("reordered"))
    up_to_now = (Window.unboundedPreceding, Window.currentRow)
    number = Window.partitionBy("order_number")
    counts = counts.withColumn("waiting", F.sum("_n").over(number.orderBy(F.desc("days")).rowsBetween(*up_to_now))).where("reordered > 0")
    still_waiting = F.product(1 - F.col("reordered") / F.col("waiting")).over(number.orderBy("days").rowsBetween(*up_to_now))
    return counts.select("order_number", "days", "waiting", "reordered", (1 - still_waiting).alias("reorder_share"))
