"""Customer reports: lifetime value, cohorts, RFM segments and purchase cadence.

Every report aggregates on keys first and attaches names last, so a customer's text
columns never travel through the large shuffles. Orders are summed per order before
they are summed per customer; since an order belongs to one customer, the order count
of a customer is then a plain row count instead of a distinct count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import months_since
from cartwheel.functions.money import MONEY, exact_ratio, round_money, rounded_sqrt_of_ratio
from cartwheel.operators.approx_tiles import approx_tiles
from cartwheel.operators.joins import join_key_totals
from cartwheel.operators.ordering import add_rank, add_tiles
from cartwheel.operators.sequences import keyed_sequence
from cartwheel.sources.canonical import orders_with_status
from cartwheel.sources.schemas import COMPLETED

# RFM labels; the first matching rule wins (scores are tiles 1 to 5).
RFM_RULES = [
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal Customers", lambda r, f, m: (r >= 3) & (f >= 3) & (m >= 3)),
    ("New Customers", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("At Risk", lambda r, f, m: (r <= 2) & (f >= 3) & (m >= 3)),
    ("Lost Customers", lambda r, f, m: (r <= 2) & (f <= 2)),
    ("Big Spenders", lambda r, f, m: m >= 4),
]
RFM_DEFAULT = "Potential Loyalists"

STATUS_OVERDUE = "Overdue - High Churn Risk"
STATUS_DUE = "Due for Reorder"
STATUS_ON_TRACK = "On Track"


def _as_of(as_of: dt.date | str | None) -> Column:
    """The date recency is measured against; today when not given."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def order_totals(sales: DataFrame) -> DataFrame:
    """Per completed order with lines: buyer, date and exact revenue (null if all lines are null)."""
    return sales.groupBy("order_id", "customer_id", "order_date").agg(
        F.sum("line_revenue").cast(MONEY).alias("order_revenue")
    )


def order_revenue(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Net revenue of each completed order with lines, with the buyer's name and segment."""
    c = customers.select("customer_id", "customer_name", "customer_segment")
    return order_totals(sales).join(c, "customer_id", "inner").select(
        "order_id", "customer_id", "customer_name", "customer_segment", "order_date", "order_revenue"
    )


def customer_running_value(orders_with_revenue: DataFrame) -> DataFrame:
    """Per order: the customer's cumulative revenue so far, its order number and order count.

    Orders are numbered by date, then order id, nulls last. The sequence is computed by
    :func:`keyed_sequence`, which splits a customer with very many orders over tasks.
    """
    seq = keyed_sequence(
        orders_with_revenue.select("order_id", "customer_id", "order_date", "order_revenue"),
        key="customer_id",
        order=["order_date", "order_id"],
        value="order_revenue",
    )
    return seq.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_revenue",
        F.col("running_sum").cast(MONEY).alias("running_total_clv"),
        F.col("seq_number").alias("order_number"),
        F.col("seq_count").cast("long").alias("total_orders"),
    )


def customer_running_value_by_segment(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Per customer segment and calendar month: buyers, revenue and the segment's value so far.

    Sales are summed per customer and month before the join to customers, so the join
    carries one row per buyer-month however many lines a customer has; the segment
    label joins last and the running sum runs over the small segment-month table.
    Lines of orders without a date or buyer have no place here and are left out.
    """
    keyed = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    per_month = sales.where(keyed).groupBy("customer_id", F.trunc("order_date", "month").alias("sales_month")).agg(
        F.sum("line_revenue").alias("revenue")
    )
    c = customers.select("customer_id", "customer_segment")
    cells = (
        per_month.join(c, "customer_id", "inner")
        .groupBy("customer_segment", "sales_month")
        .agg(F.count(F.lit(1)).alias("buying_customers"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )
    running = (
        Window.partitionBy("customer_segment")
        .orderBy("sales_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cells.select(
        "customer_segment",
        "sales_month",
        "buying_customers",
        round_money("revenue").alias("segment_revenue"),
        round_money(F.sum("revenue").over(running)).alias("running_segment_value"),
    )


def _customer_totals(sales: DataFrame) -> DataFrame:
    per_order = order_totals(sales)
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_revenue").cast(MONEY).alias("value"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_lifetime_value(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Lifetime revenue, completed order count and global value rank per buying customer.

    The rank is ``RANK()`` over the unrounded value, highest first with a null value
    ranked first, computed without a single-partition window.
    """
    c = customers.select("customer_id", "customer_name", "customer_segment")
    totals = _customer_totals(sales).join(c, "customer_id", "inner")
    ranked = add_rank(totals, "value", [F.col("customer_id").asc()], "clv_rank", descending=True)
    return ranked.select(
        "customer_id",
        "customer_name",
        "customer_segment",
        F.col("total_orders").cast("long"),
        round_money("value").alias("lifetime_value"),
        "clv_rank",
    )


# ---------------------------------------------------------------- cohorts
# Where a report reads orders, ``status`` is the one that it counts, by default completed orders.


def _cohort_orders(orders: DataFrame, status: str) -> DataFrame:
    return orders_with_status(orders, status).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )


def customer_cohorts(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Month of each customer's first completed order."""
    first = _cohort_orders(orders, status).groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    return first.withColumn("cohort_month", F.trunc("first_order_date", "month"))


def cohort_activity(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Per completed order: the buyer's cohort month, the order's month and months between.

    Orders of customers with a large share of them stay where they are.
    """
    o = _cohort_orders(orders, status).select("order_id", "customer_id", "order_date")
    cohorts = o.groupBy("customer_id").agg(F.trunc(F.min("order_date"), "month").alias("cohort_month"), F.count("*").alias("_orders"))
    return join_key_totals(o, cohorts, "customer_id", "_orders").select(
        "order_id",
        "customer_id",
        "cohort_month",
        F.trunc("order_date", "month").alias("activity_month"),
        months_since("order_date", "cohort_month").alias("months_since_cohort"),
    )


def cohort_sizes(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Customers per first-purchase month."""
    return customer_cohorts(orders, status).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))


def cohort_active_customers(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Distinct buyers per cohort and month offset, beside the cohort size.

    Orders are first reduced to one row per customer and month, so a customer with a large
    share of all orders costs no more than any other. Every customer has one row in their
    cohort month: the count at offset 0 is the cohort size.
    """
    months = _cohort_orders(orders, status).select("customer_id", F.trunc("order_date", "month").alias("activity_month"))
    first = F.min("activity_month").over(Window.partitionBy("customer_id"))
    active = (
        months.distinct()
        .withColumn("cohort_month", first)
        .groupBy("cohort_month", months_since("activity_month", "cohort_month").alias("months_since_cohort"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    at_start = F.when(F.col("months_since_cohort") == 0, F.col("active_customers"))
    return active.select(
        "cohort_month",
        "months_since_cohort",
        "active_customers",
        F.max(at_start).over(Window.partitionBy("cohort_month")).alias("cohort_size"),
    )


def cohort_retention(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Share of each first-purchase cohort that orders again N calendar months later."""
    a = cohort_active_customers(orders, status)
    return a.select(
        "cohort_month",
        "months_since_cohort",
        "cohort_size",
        "active_customers",
        exact_ratio("active_customers", "cohort_size", 2, multiplier=100)
        .cast("decimal(5,2)")
        .alias("retention_rate"),
    )


def cohort_revenue_retention(orders: DataFrame, sales: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Revenue a first-purchase cohort brings N calendar months later, against its first month.

    Completed orders and sales lines are reduced to one row per customer and month in a
    single aggregation (map-side combined, so a customer holding a large share of orders
    becomes one row per month before the shuffle). A customer's cohort is the first of
    their months; since every customer has exactly one row in their cohort month, the
    cohort size is the customer count at offset 0 and needs no pass of its own. The
    retention rate is 100 x revenue / revenue of the cohort's first month, and the
    cumulative revenue adds up the months since the cohort started.
    """
    month = F.trunc("order_date", "month").alias("activity_month")
    keyed = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    ordered = _cohort_orders(orders, status).select("customer_id", month, F.lit(None).cast(MONEY).alias("line_revenue"))
    sold = sales.where(keyed).select("customer_id", month, F.col("line_revenue").cast(MONEY))
    # Every sales line belongs to a completed order, so the union covers no extra months.
    per_month = ordered.unionByName(sold).groupBy("customer_id", "activity_month").agg(
        F.sum("line_revenue").alias("revenue")
    )
    by_customer = Window.partitionBy("customer_id")
    offsets = per_month.select(
        F.min("activity_month").over(by_customer).alias("cohort_month"),
        "activity_month",
        "revenue",
    ).select(
        "cohort_month",
        months_since("activity_month", "cohort_month").alias("months_since_cohort"),
        "revenue",
    )
    # One row per cohort and offset: bounded by the calendar span squared, not by orders.
    cells = offsets.groupBy("cohort_month", "months_since_cohort").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    cohort = Window.partitionBy("cohort_month")
    first = F.col("months_since_cohort") == 0
    running = cohort.orderBy("months_since_cohort").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    framed = cells.select(
        "cohort_month",
        "months_since_cohort",
        F.max(F.when(first, F.col("active_customers"))).over(cohort).alias("cohort_size"),
        "active_customers",
        "revenue",
        F.max(F.when(first, F.col("revenue"))).over(cohort).alias("first_month_revenue"),
        F.sum("revenue").over(running).alias("running_revenue"),
    )
    return framed.select(
        "cohort_month",
        "months_since_cohort",
        "cohort_size",
        "active_customers",
        round_money("revenue").alias("cohort_revenue"),
        exact_ratio("revenue", "first_month_revenue", 2, multiplier=100).alias("revenue_retention_rate"),
        round_money("running_revenue").alias("cumulative_revenue"),
    )


# ---------------------------------------------------------------- RFM


def rfm_metrics(customers: DataFrame, sales: DataFrame, as_of=None) -> DataFrame:
    """Per buying customer: last order date, order count, exact spend and days since the last order."""
    c = customers.select("customer_id", "customer_name", "customer_segment")
    t = _customer_totals(sales).join(c, "customer_id", "inner")
    return t.select(
        "customer_id",
        "customer_name",
        "customer_segment",
        "last_order_date",
        F.col("total_orders").cast("long").alias("frequency"),
        F.col("value").alias("monetary"),
        F.datediff(_as_of(as_of), F.col("last_order_date")).cast("int").alias("days_since_last_order"),
    )


def rfm_scores(metrics: DataFrame, tiles: int = 5, best_is_high: bool = False) -> DataFrame:
    """Recency, frequency and monetary tiles per customer, ties broken by customer id.

    By default the scale is inverted: the most recent, most frequent and biggest
    spenders fall in tile 1 (recency ascending, frequency and spend descending).
    ``best_is_high=True`` reverses the three directions so the best customers score
    ``tiles``. Nulls sort last ascending and first descending.
    """
    days, freq, money = F.col("days_since_last_order"), F.col("frequency"), F.col("monetary")
    tie = F.col("customer_id").asc()
    if best_is_high:
        orders = {
            "recency_score": days.desc_nulls_first(),
            "frequency_score": freq.asc_nulls_last(),
            "monetary_score": money.asc_nulls_last(),
        }
    else:
        orders = {
            "recency_score": days.asc_nulls_last(),
            "frequency_score": freq.desc_nulls_first(),
            "monetary_score": money.desc_nulls_first(),
        }
    out = metrics
    for name, first in orders.items():
        out = add_tiles(out, [first, tie], tiles, name)
    return out


def rfm_scores_approx(metrics: DataFrame, tiles: int = 5, accuracy: int = 10_000) -> DataFrame:
    """RFM tiles (inverted scale, like :func:`rfm_scores`) from approximate quantile boundaries.

    No global sort: a few aggregations locate each tile boundary. Scores never decrease
    along each sort order and differ from the exact ones only next to a boundary.
    """
    out = approx_tiles(metrics, "days_since_last_order", "customer_id", tiles, "recency_score", False, accuracy)
    out = approx_tiles(out, "frequency", "customer_id", tiles, "frequency_score", True, accuracy)
    return approx_tiles(out, "monetary", "customer_id", tiles, "monetary_score", True, accuracy)


def rfm_label(r: Column, f: Column, m: Column) -> Column:
    """Segment label of three 1-to-5 scores; the first matching rule wins."""
    expr = None
    for label, rule in RFM_RULES:
        expr = F.when(rule(r, f, m), label) if expr is None else expr.when(rule(r, f, m), label)
    return expr.otherwise(RFM_DEFAULT)


def rfm_segmentation(customers: DataFrame, sales: DataFrame, as_of=None, best_is_high: bool = False) -> DataFrame:
    """RFM scores, their total and a segment label per buying customer."""
    scored = rfm_scores(rfm_metrics(customers, sales, as_of), 5, best_is_high)
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return scored.select(
        "customer_id",
        "customer_name",
        F.col("customer_segment").alias("original_segment"),
        rfm_label(r, f, m).alias("rfm_calculated_segment"),
        F.col("frequency").alias("total_orders"),
        round_money("monetary").alias("total_spent"),
        "days_since_last_order",
        "recency_score",
        "frequency_score",
        "monetary_score",
        (r + f + m).cast("int").alias("rfm_total_score"),
        F.col("monetary").alias("_spend"),
    )


def rfm_segment_summary(segmented: DataFrame) -> DataFrame:
    """Customers, spend and mean recency per RFM segment (input: :func:`rfm_segmentation`)."""
    g = segmented.groupBy("rfm_calculated_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_spend").alias("_spend"),
        F.sum("days_since_last_order").alias("_days"),
        F.count("days_since_last_order").alias("_n_days"),
    )
    return g.select(
        "rfm_calculated_segment",
        "customers",
        round_money("_spend").alias("total_spent"),
        exact_ratio("_days", "_n_days", 2).alias("avg_days_since_last_order"),
    )


# ---------------------------------------------------------------- purchase cadence


def order_sequence(customers: DataFrame, orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Each completed order beside the same customer's previous and next order dates."""
    o = orders_with_status(orders, status).where(F.col("order_date").isNotNull())
    o = o.select("order_id", "customer_id", "order_date").join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )
    seq = keyed_sequence(o, key="customer_id", order=["order_date", "order_id"], neighbour="order_date")
    return seq.select(
        "order_id",
        "customer_id",
        "order_date",
        F.col("prev_order_date").alias("previous_order_date"),
        F.col("next_order_date").alias("next_order_date"),
        F.col("seq_number").alias("order_sequence"),
    )


def purchase_intervals(sequence: DataFrame) -> DataFrame:
    """Days since the same customer's previous completed order (input: :func:`order_sequence`)."""
    return sequence.select(
        "order_id",
        "customer_id",
        "order_date",
        F.datediff("order_date", "previous_order_date").cast("int").alias("days_since_last_purchase"),
    )


def purchase_cadence(intervals: DataFrame) -> DataFrame:
    """Per customer: order count, rounded mean and deviation of the gaps, first and last order.

    The deviation is the sample standard deviation computed from whole-number sums and
    rounded exactly, so gaps 0, 0, 0, 1 (deviation exactly 0.5) give 1.
    """
    gap = F.col("days_since_last_purchase").cast("long")
    g = intervals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(gap).alias("_n"),
        F.sum(gap).alias("_s"),
        F.sum(gap * gap).alias("_ss"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    n = F.col("_n").cast("decimal(38,0)")
    s = F.col("_s").cast("decimal(38,0)")
    ss = F.col("_ss").cast("decimal(38,0)")
    return g.select(
        "customer_id",
        F.col("total_orders").cast("long"),
        exact_ratio("_s", "_n", 0).cast("int").alias("avg_days_between_orders"),
        F.when(F.col("_n") >= 2, rounded_sqrt_of_ratio(n * ss - s * s, n * (n - F.lit(1)))).alias(
            "stddev_days_between_orders"
        ),
        "first_order_date",
        "last_order_date",
    )


def next_purchase_prediction(
    customers: DataFrame, orders: DataFrame, as_of=None, min_orders: int = 2, status: str = COMPLETED
) -> DataFrame:
    """For repeat buyers: gap statistics, predicted next order date and churn status.

    Idle days above mean + deviation mean 'Overdue - High Churn Risk', above the mean
    'Due for Reorder', otherwise 'On Track'. With a single gap the deviation is null and
    the customer is never overdue.
    """
    cadence = purchase_cadence(purchase_intervals(order_sequence(customers, orders, status)))
    c = customers.select("customer_id", "customer_name")
    rows = cadence.where(F.col("total_orders") >= min_orders).join(c, "customer_id", "inner")
    a, s = F.col("avg_days_between_orders"), F.col("stddev_days_between_orders")
    idle = F.datediff(_as_of(as_of), F.col("last_order_date")).cast("int")
    status = (
        F.when(idle > a + s, STATUS_OVERDUE).when(idle > a, STATUS_DUE).otherwise(STATUS_ON_TRACK)
    )
    return rows.select(
        "customer_id",
        "customer_name",
        "total_orders",
        "avg_days_between_orders",
        "stddev_days_between_orders",
        "last_order_date",
        F.date_add("last_order_date", a).alias("predicted_next_order_date"),
        idle.alias("days_since_last_order"),
        status.alias("customer_status"),
    )


def customer_360(clv: DataFrame, segmented: DataFrame, prediction: DataFrame) -> DataFrame:
    """One profile row per buying customer: value and rank, RFM segment, next-purchase status."""
    seg = segmented.select("customer_id", "rfm_calculated_segment", "rfm_total_score")
    pred = prediction.select("customer_id", "customer_status", "predicted_next_order_date")
    return (
        clv.select("customer_id", "lifetime_value", "clv_rank")
        .join(seg, "customer_id", "left")
        .join(pred, "customer_id", "left")
    )


# ---------------------------------------------------------------- subquery filters


def orders_above_overall_mean(orders_with_revenue: DataFrame) -> DataFrame:
    """Completed orders whose revenue exceeds the exact mean revenue of all completed orders.

    The mean is a scalar subquery; ``revenue x count > sum`` compares exactly without division.
    """
    o = orders_with_revenue
    stats = o.agg(F.sum("order_revenue").alias("s"), F.count("order_revenue").alias("n"))
    total = stats.select("s").scalar()
    count = stats.select("n").scalar()
    return o.where(F.col("order_revenue") * count > total).select("order_id", "customer_id", "order_revenue")


def orders_above_customer_mean(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Completed orders whose revenue exceeds their own customer's exact mean order revenue."""
    o = order_totals(sales).select("order_id", "customer_id", "order_revenue")
    per = o.groupBy("customer_id").agg(
        F.sum("order_revenue").alias("_s"),
        F.count("order_revenue").alias("_n"),
        F.count(F.lit(1)).alias("_orders"),
    )
    known = per.join(customers.select("customer_id"), "customer_id", "left_semi")
    j = join_key_totals(o, known, "customer_id", "_orders")
    return j.where(F.col("order_revenue") * F.col("_n") > F.col("_s")).select(
        "order_id",
        "customer_id",
        "order_revenue",
        exact_ratio("_s", "_n", 2).alias("customer_mean_revenue"),
    )
