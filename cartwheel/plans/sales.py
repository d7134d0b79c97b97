"""Sales reports over time and dimensions: daily trends, calendars, cubes and forecasts.

Day- and month-level tables have one row per calendar day or month, so their size is
bounded by the time span, not by order volume; windows over them may run unpartitioned.
Everything above that level is aggregated first: lines are summed per order, then per
day or per cube cell.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import day_name_padded, months_since, year_month
from cartwheel.functions.money import MONEY, exact_ratio, line_revenue, round_money
from cartwheel.operators.joins import attach, broadcast_if_bounded
from cartwheel.sources.canonical import spread_lines

# Dimensions of the cubes: the label of a subtotal over all values, and the column that flags it.
SALES_DIMENSIONS = {
    "category": ("ALL CATEGORIES", "category_grouping"),
    "country": ("ALL COUNTRIES", "country_grouping"),
    "order_month": ("ALL MONTHS", "month_grouping"),
}
OUTCOME_DIMENSIONS = {
    "order_status": ("ALL STATUSES", "status_grouping"),
    "customer_segment": ("ALL SEGMENTS", "segment_grouping"),
    "category": ("ALL CATEGORIES", "category_grouping"),
}

# Month from which the forecast's time index t counts (t = 0 for January 2021).
FORECAST_EPOCH = "2021-01-01"


def _dated_orders(sales: DataFrame) -> DataFrame:
    """Per completed order with a date: buyer, date, revenue and count of priced lines."""
    return (
        sales.where(F.col("order_date").isNotNull())
        .groupBy("order_id", "customer_id", "order_date")
        .agg(
            F.sum("line_revenue").alias("_rev"),
            F.count("line_revenue").alias("_nrev"),
        )
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Per order day: completed orders, distinct buyers, exact revenue and mean revenue per line."""
    g = _dated_orders(sales).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("_rev").cast(MONEY).alias("daily_revenue"),
        F.sum("_nrev").alias("_lines"),
    )
    return g.select(
        "order_date",
        F.col("orders_count").cast("long"),
        F.col("unique_customers").cast("long"),
        "daily_revenue",
        exact_ratio("daily_revenue", "_lines", 2).alias("avg_order_value"),
    )


def _mean_of_rows(value: str, frame) -> F.Column:
    return exact_ratio(F.sum(value).over(frame), F.count(value).over(frame), 2)


def _with_moving_metrics(daily: DataFrame, short: int, long: int, lag: int) -> DataFrame:
    """Add row-based moving means, lagged revenue and month-to-date revenue to the daily rows.

    One row per sales day: the unpartitioned windows here run over a table bounded by
    the calendar span.
    """
    w = Window.orderBy("order_date")
    month = Window.partitionBy(F.trunc("order_date", "month")).orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumns(
        {
            "moving_avg_7day": _mean_of_rows("daily_revenue", w.rowsBetween(-(short - 1), 0)),
            "moving_avg_30day": _mean_of_rows("daily_revenue", w.rowsBetween(-(long - 1), 0)),
            "revenue_7_rows_ago": F.lag("daily_revenue", lag).over(w),
            "month_running_total": F.sum("daily_revenue").over(month).cast(MONEY),
        }
    )


def daily_moving_metrics(daily: DataFrame, short: int = 7, long: int = 30, lag: int = 7) -> DataFrame:
    """Row-based moving means, lagged revenue and month-to-date revenue per sales day.

    Frames count rows (days that had sales), not calendar days.
    """
    return _with_moving_metrics(daily, short, long, lag).select(
        "order_date", "daily_revenue", "moving_avg_7day", "moving_avg_30day", "revenue_7_rows_ago", "month_running_total"
    )


def daily_sales_trends(sales: DataFrame, short: int = 7, long: int = 30, lag: int = 7) -> DataFrame:
    """Daily revenue with two row-based moving means, month-to-date total and growth over ``lag`` rows.

    Growth compares the rounded day revenue with the unrounded revenue ``lag`` sales days
    earlier; it is null when that value is missing or zero. Column names are those of the
    default lengths.
    """
    d = _with_moving_metrics(daily_sales(sales), short, long, lag)
    rounded = round_money("daily_revenue")
    growth = exact_ratio(rounded - F.col("revenue_7_rows_ago"), "revenue_7_rows_ago", 2, multiplier=100)
    return d.select(
        "order_date",
        day_name_padded("order_date").alias("day_of_week"),
        "orders_count",
        "unique_customers",
        rounded.alias("daily_revenue"),
        "moving_avg_7day",
        "moving_avg_30day",
        round_money("month_running_total").alias("month_running_total"),
        growth.alias("week_over_week_growth_pct"),
    )


def _daily_revenue(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.sum("line_revenue").cast(MONEY).alias("revenue"))
    )


def calendar_moving_avg(sales: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Daily revenue over every calendar day between the first and last sale, with moving means.

    Days without sales count as zero. A day whose lines all lack a revenue has none either, and the
    means skip it. The frames are calendar days inside the range.
    """
    daily = _daily_revenue(sales).withColumn("_sold", F.lit(True))
    span = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("order_date"))
    cal = days.join(daily, "order_date", "left").withColumn(
        "revenue", F.when(F.col("_sold"), F.col("revenue")).otherwise(F.lit(0).cast(MONEY))
    )
    w = Window.orderBy("order_date")
    return cal.select(
        "order_date",
        round_money("revenue").alias("daily_revenue"),
        _mean_of_rows("revenue", w.rowsBetween(-(short - 1), 0)).alias("moving_avg_7day"),
        _mean_of_rows("revenue", w.rowsBetween(-(long - 1), 0)).alias("moving_avg_30day"),
    )


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue against the previous calendar month, gaps counted as zero."""
    monthly = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("line_revenue").cast(MONEY).alias("revenue"))
    )
    span = monthly.agg(F.min("order_month").alias("lo"), F.max("order_month").alias("hi"))
    months = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("order_month")
    )
    cal = months.join(monthly, "order_month", "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY))
    )
    prev = F.lag("revenue").over(Window.orderBy("order_month"))
    cal = cal.withColumn("_prev", prev)
    return cal.select(
        "order_month",
        round_money("revenue").alias("monthly_revenue"),
        round_money("_prev").alias("previous_month_revenue"),
        exact_ratio(F.col("revenue") - F.col("_prev"), "_prev", 2, multiplier=100).alias("growth_pct"),
    )


def seasonality_index(sales: DataFrame) -> DataFrame:
    """Mean daily revenue per calendar month of the year, and its ratio to the overall daily mean."""
    daily = _daily_revenue(sales)
    m = daily.groupBy(F.month("order_date").alias("month_of_year")).agg(
        F.sum("revenue").alias("_s"), F.count("revenue").alias("_n")
    )
    # At most twelve rows: the overall mean is a window over all of them.
    everything = Window.partitionBy()
    month_mean = F.col("_s").cast("double") / F.col("_n")
    overall = F.sum("_s").over(everything).cast("double") / F.sum("_n").over(everything)
    return m.select(
        F.col("month_of_year").cast("int"),
        exact_ratio("_s", "_n", 2).alias("avg_daily_revenue"),
        (month_mean / overall).alias("seasonality_index"),
    )


def sales_forecast(products: DataFrame, sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Least-squares linear trend of monthly revenue per category, projected ``horizon`` months.

    Each category's series runs from its first month with sales to the last month with
    any sales, with zero in gaps; t counts months from January 2021. A one-month series
    has slope 0.
    """
    p = broadcast_if_bounded(products.select("product_id", "category"))
    lines = sales.where(F.col("order_date").isNotNull()).join(p, "product_id", "inner")
    monthly = lines.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("line_revenue").cast(MONEY).alias("y")
    )
    last = monthly.select(F.max("month")).scalar()
    firsts = monthly.groupBy("category").agg(F.min("month").alias("lo")).withColumn("hi", last)
    # One row per category and month: bounded by categories times the time span.
    series = firsts.select(
        "category", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"), "hi"
    )
    series = series.join(
        monthly.withColumnRenamed("category", "_c").withColumnRenamed("month", "_m"),
        series["category"].eqNullSafe(F.col("_c")) & (series["month"] == F.col("_m")),
        "left",
    ).select("category", "month", "hi", F.coalesce(F.col("y"), F.lit(0).cast(MONEY)).alias("y"))
    t = months_since("month", F.lit(FORECAST_EPOCH).cast("date")).cast("decimal(38,0)")
    fit = series.groupBy("category").agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("n"),
        F.sum(t).alias("st"),
        F.sum(t * t).alias("stt"),
        F.sum("y").alias("sy"),
        F.sum(t * F.col("y")).alias("sty"),
        F.max("hi").alias("hi"),
    )
    num = (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")).cast("double")
    den = (F.col("n") * F.col("stt") - F.col("st") * F.col("st")).cast("double")
    slope = F.when(den != 0, num / den).otherwise(F.lit(0.0))
    fit = fit.withColumn("b", slope).withColumn(
        "a", (F.col("sy").cast("double") - F.col("b") * F.col("st").cast("double")) / F.col("n").cast("double")
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")
    ahead = fit.select("category", "a", "b", "hi", steps)
    month = F.add_months("hi", F.col("k"))
    t_ahead = months_since(month, F.lit(FORECAST_EPOCH).cast("date")).cast("double")
    return ahead.select(
        "category",
        month.alias("forecast_month"),
        (F.col("a") + F.col("b") * t_ahead).alias("forecast_revenue"),
        F.col("b").alias("slope_per_month"),
    )


# ---------------------------------------------------------------- cubes


#: Rows of categories and months that a customer is expected to have, to size the tasks that count buyers.
CUSTOMER_ROWS = 32


def _cube_input(customers: DataFrame, products: DataFrame, sales: DataFrame, of_order: Column, of_customer: str) -> DataFrame:
    """Sales per customer, category and ``of_order``, with the column ``of_customer`` of the customer.

    Orders are counted before the cube expands its rows, since an order has one buyer and
    one value of ``of_order``: ``category_orders`` counts it once in each of its categories and
    ``orders`` in the first of them only, so sums of the two are the distinct orders of
    cells with a category and of cells over all categories. The sales lines arrive
    partitioned by order, which the first two steps keep. Buyers are counted in the same way: ``buyers``
    counts each row, ``category_buyers`` a customer's first in each category, ``value_buyers`` the first
    for each value of ``of_order``, and ``all_buyers`` the first of all.
    """
    p = broadcast_if_bounded(products.select("product_id", "category"))
    per_order = (
        sales.join(p, "product_id", "inner")
        .groupBy("order_id", "customer_id", of_order.alias("_of_order"), "category")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("line_revenue").alias("rev"),
            F.count("line_revenue").alias("nrev"),
        )
    )
    place = F.row_number().over(Window.partitionBy("order_id").orderBy("category"))
    per_customer = (
        per_order.withColumn("_first", (place == 1).cast("long"))
        .groupBy("customer_id", "category", "_of_order")
        .agg(
            F.count(F.lit(1)).alias("category_orders"),
            F.sum("_first").alias("orders"),
            F.sum("units").alias("units"),
            F.sum("rev").alias("rev"),
            F.sum("nrev").alias("nrev"),
        )
    )

    def first(*keys: str) -> Column:
        of_these = Window.partitionBy("customer_id", *keys).orderBy("category", "_of_order")
        return (F.row_number().over(of_these) == 1).cast("long")

    per_customer = spread_lines(per_customer, "customer_id", customers.count() * CUSTOMER_ROWS)
    counted = per_customer.withColumns({
        "buyers": F.lit(1).cast("long"), "all_buyers": first(), "category_buyers": first("category"), "value_buyers": first("_of_order"),
    })
    return counted.join(customers.select("customer_id", of_customer), "customer_id", "inner")


def _cells(rows: DataFrame, dimensions: dict, *sketches: Column) -> DataFrame:
    """The sums of each finest cell, few enough to be expanded into all subtotals."""
    sums = [c for c in rows.columns if c not in ("customer_id", *dimensions)]
    return _with_sentinel(rows.groupBy(*dimensions).agg(*(F.sum(c).alias(c) for c in sums), *sketches))


def _sales_cube_input(customers: DataFrame, products: DataFrame, sales: DataFrame, *sketches: Column) -> DataFrame:
    rows = _cube_input(customers, products, sales, year_month("order_date"), "country")
    return _cells(rows.withColumnRenamed("_of_order", "order_month"), SALES_DIMENSIONS, *sketches)


def _buyers(of_order: str) -> Column:
    """Distinct customers of a cell; ``of_order`` is the dimension that comes from orders."""
    category, value = F.grouping("category") == 0, F.grouping(of_order) == 0
    return (
        F.when(category & value, F.sum("buyers")).when(category, F.sum("category_buyers"))
        .when(value, F.sum("value_buyers")).otherwise(F.coalesce(F.sum("all_buyers"), F.lit(0)))
    )


def _with_sentinel(cube_in: DataFrame) -> DataFrame:
    """Add one row that belongs to no order, so the grand total exists even without lines.

    Its keys are null and its measures are null, so every aggregate skips it; cells it
    creates alone (no real order) are removed after grouping, except the grand total.
    """
    spark = cube_in.sparkSession
    sentinel = spark.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in cube_in.schema.fields]
    )
    return cube_in.unionByName(sentinel)


def _grouped_report(grouped, distinct_customers, dimensions: dict = SALES_DIMENSIONS) -> DataFrame:
    flags = {flag: F.grouping(name).cast("int") for name, (_, flag) in dimensions.items()}
    g = grouped.agg(
        F.sum("category_orders").alias("_category_orders"),
        F.sum("orders").alias("_orders"),
        distinct_customers.alias("unique_customers"),
        F.sum("units").cast("long").alias("total_units_sold"),
        F.sum("rev").alias("_rev"),
        F.sum("nrev").alias("_nrev"),
        *(value.alias(flag) for flag, value in flags.items()),
    )
    grand_total = reduce(and_, (F.col(flag) == 1 for flag in flags))
    orders = F.when(F.col("category_grouping") == 0, F.col("_category_orders")).otherwise(F.col("_orders"))
    return g.where((F.col("_category_orders") > 0) | grand_total).withColumn(
        "total_orders", F.coalesce(orders, F.lit(0))
    )


def _label(df: DataFrame, orders_type: str = "long", dimensions: dict = SALES_DIMENSIONS) -> DataFrame:
    return df.select(
        *(F.coalesce(name, F.lit(label)).alias(name) for name, (label, _) in dimensions.items()),
        F.col("total_orders").cast(orders_type),
        F.col("unique_customers").cast(orders_type),
        "total_units_sold",
        round_money("_rev").alias("total_revenue"),
        exact_ratio("_rev", "_nrev", 2).alias("avg_order_value"),
        *(flag for _, flag in dimensions.values()),
    )


def sales_cube(customers: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales by category, country and month with all eight grouping sets and grouping flags."""
    cube_in = _sales_cube_input(customers, products, sales)
    g = _grouped_report(
        cube_in.cube("category", "country", "order_month"),
        _buyers("order_month"),
    )
    return _label(g)


def order_outcome_cube(customers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, units and revenue by order status, customer segment and category, with every subtotal.

    ``lines`` are those of orders of every status (:func:`cartwheel.sources.canonical.ordered_lines`).
    """
    rows = _cube_input(customers, products, lines, F.col("order_status"), "customer_segment")
    cube_in = _cells(rows.withColumnRenamed("_of_order", "order_status"), OUTCOME_DIMENSIONS)
    g = _grouped_report(cube_in.cube(*OUTCOME_DIMENSIONS), _buyers("order_status"), OUTCOME_DIMENSIONS)
    return _label(g, dimensions=OUTCOME_DIMENSIONS)


def sales_rollup(customers: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales along the hierarchy category > country > month, with its four subtotal levels."""
    cube_in = _sales_cube_input(customers, products, sales)
    g = _grouped_report(
        cube_in.rollup("category", "country", "order_month"),
        _buyers("order_month"),
    )
    return _label(g)


# Log2 of the HLL sketch size: relative standard error about 0.8%.
HLL_LG_K = 14


def _hll_count(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def sales_cube_approx(customers: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """The sales cube with distinct customer counts from HLL sketches.

    Customers are sketched once per finest cell, and subtotals merge these sketches; orders, sums and
    means stay exact.
    """
    cube_in = _sales_cube_input(customers, products, sales, F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sketch"))
    g = _grouped_report(
        cube_in.cube("category", "country", "order_month"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")),
    )
    return _label(g, "double")


def daily_unique_customers_approx(sales: DataFrame) -> DataFrame:
    """Approximate distinct buyers and orders per sales day, from HLL sketches."""
    d = sales.where(F.col("order_date").isNotNull())
    return d.groupBy("order_date").agg(
        _hll_count("customer_id").cast("double").alias("approx_unique_customers"),
        _hll_count("order_id").cast("double").alias("approx_orders"),
    )


def revenue_reconciliation(customers: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Completed revenue as each report sees it, to show where joins drop revenue.

    Lines are summed per customer first, apart for known products and dated orders, so a customer with
    a large share of all lines is a few rows when it is looked up.
    """
    p = broadcast_if_bounded(products.select("product_id").distinct().withColumn("_has_p", F.lit(True)))
    c = customers.select("customer_id").distinct().withColumn("_has_c", F.lit(True))
    has_p = F.coalesce(F.col("_has_p"), F.lit(False))
    sums = sales.join(p, "product_id", "left").groupBy("customer_id", has_p.alias("has_p"), F.col("order_date").isNotNull().alias("has_d")).agg(
        F.count("*").alias("n"), F.sum("line_revenue").cast(MONEY).alias("revenue")
    )
    s = sums.join(c, "customer_id", "left")
    has_c, has_p, has_d = F.coalesce(F.col("_has_c"), F.lit(False)), F.col("has_p"), F.col("has_d")
    conditions = {
        "order_line_sales": F.lit(True),
        "customer_lifetime_value": has_c,
        "product_performance": has_p,
        "daily_sales_trends": has_d,
        "sales_cube": has_c & has_p,
    }
    aggs = []
    for i, cond in enumerate(conditions.values()):
        aggs += [
            F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).alias(f"n{i}"),
            F.sum(F.when(cond, F.col("revenue"))).cast(MONEY).alias(f"r{i}"),
        ]
    totals = s.agg(*aggs)
    rows = ", ".join(f"'{name}', n{i}, r{i}" for i, name in enumerate(conditions))
    return totals.selectExpr(f"stack({len(conditions)}, {rows}) as (source, lines, total_revenue)").select(
        "source", F.col("lines").cast("long"), F.col("total_revenue").cast(MONEY)
    )


def monthly_kpi_report(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Key figures per calendar month with sales: orders, revenue, profit, value per order, new and returning buyers.

    Profit covers lines of known products. Lines are summed per order, then per customer and month; a
    customer's first month among these few rows tells a new buyer from a returning one.
    """
    month = F.trunc("order_date", "month").alias("order_month")
    costs = broadcast_if_bounded(products.select("product_id", "cost_price", F.lit(True).alias("_known")))
    lines = sales.where(F.col("order_date").isNotNull()).join(costs, "product_id", "left")
    sums = {
        "revenue": F.col("line_revenue"),
        "known_revenue": F.when(F.col("_known"), F.col("line_revenue")),
        "cost": F.col("quantity").cast("decimal(10,0)") * F.col("cost_price"),
    }
    orders = lines.groupBy("order_id", "customer_id", month).agg(*(F.sum(value).cast(MONEY).alias(name) for name, value in sums.items()))
    buyers = orders.groupBy("customer_id", "order_month").agg(F.count("*").alias("orders"), *(F.sum(name).cast(MONEY).alias(name) for name in sums))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    known = F.col("customer_id").isNotNull()
    months = buyers.withColumn("_new", first == F.col("order_month")).groupBy("order_month").agg(
        F.sum("orders").alias("orders"), *(F.sum(name).cast(MONEY).alias(name) for name in sums),
        F.count_if(known).alias("buyers"), F.count_if(known & F.col("_new")).alias("new_buyers"), F.count_if(known & ~F.col("_new")).alias("returning_buyers"),
    )
    return months.select(
        "order_month", "orders", round_money("revenue").alias("revenue"), round_money(F.col("known_revenue") - F.col("cost")).alias("gross_profit"),
        exact_ratio("revenue", "orders", 2).cast("decimal(38,2)").alias("revenue_per_order"), "buyers", "new_buyers", "returning_buyers",
    )


def sales_fact_table(customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every clean line with its order, customer and product; what has no parent keeps nulls.

    ``orders`` is read several times: pass a written or checkpointed table. Customers are attached
    to orders, of which there are fewer than lines, with frequent and null ones spread over tasks.
    Lines without an order are spread by their own key.
    """
    o = attach(orders.select("order_id", "order_date", "order_status", "customer_id"), customers.select("customer_id", "country", "customer_segment"), "customer_id")
    p = broadcast_if_bounded(products.select("product_id", "category", "subcategory", "cost_price"))
    spread = F.when(F.col("order_id").isNull(), F.col("order_item_id")).otherwise(0)
    rows = lines.withColumn("_spread", spread).join(o.withColumn("_spread", F.lit(0).cast("long")), ["order_id", "_spread"], "left").join(p, "product_id", "left")
    return rows.select(
        "order_item_id", "order_id", "order_date", year_month("order_date").alias("order_month"), "order_status", "customer_id", "country",
        "customer_segment", "product_id", "category", "subcategory", "quantity", line_revenue().alias("line_revenue"),
        (F.col("quantity").cast("decimal(10,0)") * F.col("cost_price")).cast("decimal(38,2)").alias("line_cost"),
    )


def profit_waterfall(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Per month and category: sales at list price, what price cuts, discounts and costs take, and the profit left.

    A line that lacks a quantity, price, discount or cost is counted in ``incomplete_lines`` and nowhere
    else, so the amounts of a row always add up.
    """
    p = broadcast_if_bounded(products.select("product_id", "category", F.col("unit_price").alias("list_price"), "cost_price"))
    lines = sales.where(F.col("order_date").isNotNull()).join(p, "product_id", "inner")
    quantity, price = F.col("quantity").cast("decimal(10,0)"), F.col("unit_price")
    amounts = {
        "list_value": quantity * F.col("list_price"),
        "price_cuts": quantity * (F.col("list_price") - price),
        "discounts": quantity * price * F.col("discount_percent") * F.lit(Decimal("0.01")),
        "revenue": F.col("line_revenue"),
        "cost": quantity * F.col("cost_price"),
    }
    parts = ["quantity", "unit_price", "discount_percent", "list_price", "cost_price"]
    complete = reduce(and_, (F.col(c).isNotNull() for c in parts))
    zero = F.lit(0).cast(MONEY)
    sums = lines.groupBy(F.trunc("order_date", "month").alias("order_month"), "category").agg(
        *(F.coalesce(F.sum(F.when(complete, value)).cast(MONEY), zero).alias(name) for name, value in amounts.items()),
        F.count_if(~complete).alias("incomplete_lines"),
    )
    profit = (F.col("revenue") - F.col("cost")).cast(MONEY).alias("profit")
    return sums.select("order_month", "category", *amounts, profit, "incomplete_lines")
