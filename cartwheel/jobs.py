"""Runnable jobs: read the shop's raw tables from a folder, compute, write, read back.

Each job takes ``(spark, folder)``: ``folder`` holds one Parquet file per raw table
(``customers.parquet``, ``shop_orders.parquet``, ...). Output tables go under the
session's warehouse folder (see :func:`cartwheel.session.table_path`), one folder per
job and source, replaced on every run. Reports use the as-of date ``DATA_AS_OF``
unless told otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import accounts
from cartwheel.plans import categories as cat
from cartwheel.plans import customers as cust
from cartwheel.plans import demand as dem
from cartwheel.plans import history, labels, movements, nightly
from cartwheel.plans import products as prod
from cartwheel.plans import purchase_model as buying
from cartwheel.plans import recommendations as rec
from cartwheel.plans import sales as sal
from cartwheel.plans import shipping, taste
from cartwheel.plans import validation as val
from cartwheel.session import checkpointed, deletes_checkpoints, table_path
from cartwheel.sources import layout, loaders
from cartwheel.sources import incremental as inc
from cartwheel.sources import signups as sig
from cartwheel.sources.canonical import ordered_lines, orders_with_status
from cartwheel.sources.readers import read_source
from cartwheel.sources.schemas import PRIMARY_KEYS
from cartwheel.sources.shop import Shop
from cartwheel.sources.tables import write_table

# As-of date of the shop's data extract: the day after the last possible order date.
DATA_AS_OF = dt.date(2025, 1, 1)

RFM_COLUMNS = [
    "customer_id", "customer_name", "original_segment", "rfm_calculated_segment", "total_orders",
    "total_spent", "days_since_last_order", "recency_score", "frequency_score", "monetary_score",
    "rfm_total_score",
]


def _out(spark: SparkSession, folder: str, name: str) -> str:
    return table_path(spark, folder, name)


def _report(spark, folder, name, df, sort=None) -> DataFrame:
    return write_table(df, _out(spark, folder, name), sort=sort)


# ---------------------------------------------------------------- loads


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    return loaders.load_customers(spark, folder, _out(spark, folder, "customers"))


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    return loaders.load_products(spark, folder, _out(spark, folder, "products"))


def load_category_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return loaders.load_category_hierarchy(spark, folder, _out(spark, folder, "category_hierarchy"))


def load_shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    return loaders.load_shop_orders(spark, folder, _out(spark, folder, "orders"))


@deletes_checkpoints
def load_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return loaders.load_order_items(
        spark, folder, _out(spark, folder, "order_items"), _out(spark, folder, "order_items_quarantine")
    )


def append_customer_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Load customers into the customers table, then append the waiting sign-ups."""
    table = _out(spark, folder, "customers")
    loaders.load_customers(spark, folder, table)
    return sig.append_customer_signups(spark, table, read_source(spark, folder, "customer_signups"))


def incremental_order_load(spark: SparkSession, folder: str) -> DataFrame:
    return inc.incremental_order_load(
        spark, folder, _out(spark, folder, "orders_incremental_state"), _out(spark, folder, "orders_incremental")
    )


@deletes_checkpoints
def standardise_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write orders and customers with declared statuses and segments; return how each stored value was mapped."""
    shop = Shop.read(spark, folder)
    tables = {
        "orders": (checkpointed(shop.orders), "order_status", labels.ORDER_STATUSES),
        "customers": (shop.customers, "customer_segment", labels.CUSTOMER_SEGMENTS),
    }
    for name, mapping in tables.items():
        write_table(labels.standardised(*mapping), _out(spark, folder, f"{name}_standardised"))
    orders, customers = (labels.label_values(*mapping) for mapping in tables.values())
    return _report(spark, folder, "label_values", orders.unionByName(customers), sort=["column_name", "stored_value"])


# ---------------------------------------------------------------- validation


def _raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, folder, name) for name in PRIMARY_KEYS}


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "primary_key_violations", val.primary_key_violations(_raw_tables(spark, folder)))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "foreign_key_violations", val.foreign_key_violations(_raw_tables(spark, folder)))


def column_limit_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "column_limit_violations", val.column_limit_violations(_raw_tables(spark, folder)))


def quarantine_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid lines and quarantined lines (with reasons); return the quarantine."""
    t = _raw_tables(spark, folder)
    classified = val.classify_order_lines(t["order_items"], t["shop_orders"], t["products"])
    checkpointed = write_table(classified, _out(spark, folder, "order_lines_classified"))
    write_table(
        checkpointed.where(F.col("reason").isNull()).drop("reason"), _out(spark, folder, "order_lines_valid")
    )
    q = write_table(checkpointed.where(F.col("reason").isNotNull()), _out(spark, folder, "order_lines_quarantine"))
    return q.select("order_item_id", "order_id", "product_id", "reason")


def category_hierarchy_defects(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "category_hierarchy_defects", cat.category_hierarchy_defects(Shop.read(spark, folder).hierarchy))


# ---------------------------------------------------------------- layouts


def write_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return layout.write_orders_by_month(Shop.read(spark, folder).orders, _out(spark, folder, "orders_by_month"))


def write_orders_clustered(spark: SparkSession, folder: str) -> DataFrame:
    return layout.write_orders_clustered(Shop.read(spark, folder).orders, _out(spark, folder, "orders_clustered"))


def _table_name(folder: str, name: str) -> str:
    from cartwheel.session import source_tag

    return f"{name}_{source_tag(folder).replace('-', '_').replace('.', '_')}"


def write_sales_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Lines bucketed by order id and orders bucketed by customer id; returns the lines table."""
    shop = Shop.read(spark, folder)
    # Raw rows are counted from the files' footers; the tables hold no more.
    for df, raw, name, key in (
        (shop.orders, "shop_orders", "orders_by_customer", "customer_id"), (shop.lines, "order_items", "lines_by_order", "order_id")
    ):
        table = layout.write_bucketed(df, _table_name(folder, name), _out(spark, folder, name), key, shop.raw(raw).count())
    return table


# ---------------------------------------------------------------- customer reports


def order_line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from cartwheel.functions.money import line_revenue

    lines = Shop.read(spark, folder).lines
    return lines.select("order_item_id", "order_id", "product_id", line_revenue().alias("line_revenue"))


def order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return cust.order_revenue(shop.customers, shop.sales)


def customer_running_value(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return cust.customer_running_value(cust.order_revenue(shop.customers, shop.sales))


def customer_running_value_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    df = cust.customer_running_value_by_segment(shop.customers, shop.sales)
    return _report(spark, folder, "customer_running_value_by_segment", df, sort=["customer_segment", "sales_month"])


@deletes_checkpoints
def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    df = cust.customer_lifetime_value(shop.customers, shop.sales)
    return _report(spark, folder, "customer_lifetime_value", df, sort=[F.col("clv_rank"), F.col("customer_id")])


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cust.customer_cohorts(Shop.read(spark, folder).orders)


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    return cust.cohort_activity(Shop.read(spark, folder).orders)


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return cust.cohort_sizes(Shop.read(spark, folder).orders)


def cohort_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cust.cohort_active_customers(Shop.read(spark, folder).orders)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    df = cust.cohort_retention(Shop.read(spark, folder).orders)
    return _report(spark, folder, "cohort_retention", df, sort=["cohort_month", "months_since_cohort"])


def cohort_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    df = cust.cohort_revenue_retention(shop.orders, shop.sales)
    return _report(spark, folder, "cohort_revenue_retention", df, sort=["cohort_month", "months_since_cohort"])


def rfm_metrics(spark: SparkSession, folder: str, as_of=DATA_AS_OF) -> DataFrame:
    shop = Shop.read(spark, folder)
    return cust.rfm_metrics(shop.customers, shop.sales, as_of)


def rfm_scores(spark: SparkSession, folder: str, as_of=DATA_AS_OF) -> DataFrame:
    shop = Shop.read(spark, folder)
    scores = cust.rfm_scores(cust.rfm_metrics(shop.customers, shop.sales, as_of))
    return scores.select("customer_id", "recency_score", "frequency_score", "monetary_score")


def rfm_scores_approx(spark: SparkSession, folder: str, as_of=DATA_AS_OF) -> DataFrame:
    shop = Shop.read(spark, folder)
    metrics = cust.rfm_metrics(shop.customers, shop.sales, as_of)
    columns = ["customer_id", "days_since_last_order", "frequency", "monetary"]
    scores = cust.rfm_scores_approx(_report(spark, folder, "rfm_scores_approx_metrics", metrics.select(*columns)))
    return scores.select("customer_id", "recency_score", "frequency_score", "monetary_score")


@deletes_checkpoints
def _rfm_report(spark, folder, name, best_is_high, as_of):
    shop = Shop.read(spark, folder)
    df = cust.rfm_segmentation(shop.customers, shop.sales, as_of, best_is_high)
    sort = [F.col("rfm_total_score").desc(), F.col("_spend").desc_nulls_first(), F.col("customer_id")]
    return write_table(df.orderBy(*sort).select(*RFM_COLUMNS), _out(spark, folder, name))


def rfm_segmentation(spark: SparkSession, folder: str, as_of=DATA_AS_OF) -> DataFrame:
    return _rfm_report(spark, folder, "rfm_segmentation", False, as_of)


def rfm_segmentation_best_high(spark: SparkSession, folder: str, as_of=DATA_AS_OF) -> DataFrame:
    return _rfm_report(spark, folder, "rfm_segmentation_best_high", True, as_of)


def rfm_segment_summary(spark: SparkSession, folder: str, as_of=DATA_AS_OF) -> DataFrame:
    shop = Shop.read(spark, folder)
    seg = cust.rfm_segmentation(shop.customers, shop.sales, as_of)
    return cust.rfm_segment_summary(seg)


def order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return cust.order_sequence(shop.customers, shop.orders)


def purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return cust.purchase_intervals(cust.order_sequence(shop.customers, shop.orders))


def purchase_cadence(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return cust.purchase_cadence(cust.purchase_intervals(cust.order_sequence(shop.customers, shop.orders)))


@deletes_checkpoints
def next_purchase_prediction(spark: SparkSession, folder: str, as_of=DATA_AS_OF) -> DataFrame:
    shop = Shop.read(spark, folder)
    df = cust.next_purchase_prediction(shop.customers, shop.orders, as_of)
    sort = [F.col("days_since_last_order").desc_nulls_first(), F.col("customer_id")]
    return _report(spark, folder, "next_purchase_prediction", df, sort=sort)


@deletes_checkpoints
def customer_360(spark: SparkSession, folder: str, as_of=DATA_AS_OF) -> DataFrame:
    shop = Shop.read(spark, folder).with_materialised_sales(_out(spark, folder, "customer_360_sales_lines"))
    clv = cust.customer_lifetime_value(shop.customers, shop.sales)
    seg = cust.rfm_segmentation(shop.customers, shop.sales, as_of)
    pred = cust.next_purchase_prediction(shop.customers, shop.orders, as_of)
    return _report(spark, folder, "customer_360", cust.customer_360(clv, seg, pred), sort=["customer_id"])


def orders_above_overall_mean(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return cust.orders_above_overall_mean(cust.order_revenue(shop.customers, shop.sales))


def orders_above_customer_mean(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return cust.orders_above_customer_mean(shop.customers, shop.sales)


@deletes_checkpoints
def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customers and orders with accounts of one person merged; return each account's master."""
    shop = Shop.read(spark, folder)
    masters = _report(spark, folder, "customer_masters", accounts.account_masters(shop.customers))
    write_table(accounts.merged_customers(shop.customers, masters), _out(spark, folder, "customers_merged"))
    write_table(accounts.merged_orders(checkpointed(shop.orders), masters), _out(spark, folder, "orders_merged"))
    return masters


def customer_purchase_model(spark: SparkSession, folder: str, quarter: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Train on the quarters before ``quarter`` and save the model; return its test on ``quarter``.

    The customers' scores for the quarter after it are written as the table purchase_scores.
    """
    shop = Shop.read(spark, folder)
    before = [buying.quarter_after(quarter, -n) for n in range(buying.TRAINING_QUARTERS, 0, -1)]
    coming = buying.quarter_after(quarter)
    known = orders_with_status(shop.orders).join(shop.customers.select("customer_id"), "customer_id", "left_semi")
    histories = _report(spark, folder, "purchase_histories", buying.purchase_histories(known, [*before, quarter, coming]))
    model = buying.train_purchase_model(histories.where(F.col("quarter") < F.lit(quarter)))
    model.write().overwrite().save(_out(spark, folder, "purchase_model"))
    scores = buying.purchase_probabilities(model, histories.where(F.col("quarter") >= F.lit(quarter)))
    write_table(scores.where(F.col("quarter") == F.lit(coming)).drop("ordered"), _out(spark, folder, "purchase_scores"))
    tested = scores.where(F.col("quarter") == F.lit(quarter))
    return _report(spark, folder, "purchase_model_test", tested.select("customer_id", "purchase_probability", F.col("ordered").alias("ordered_in_quarter")))


@deletes_checkpoints
def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products to offer each buying customer next."""
    shop = Shop.read(spark, folder)
    baskets = checkpointed(rec.baskets(shop.products, shop.sales))
    return _report(spark, folder, "product_recommendations", rec.product_recommendations(shop.customers, baskets))


def customer_taste_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Six groups of customers by the categories they buy; the groups' sizes and mean profiles are written besides."""
    shop = Shop.read(spark, folder)
    categories = taste.category_names(shop.products)
    profiles = _report(spark, folder, "taste_profiles", taste.taste_profiles(shop.customers, shop.products, shop.sales, categories))
    segmented = _report(spark, folder, "customer_taste_segments", taste.taste_segments(profiles))
    _report(spark, folder, "taste_segment_profiles", taste.segment_profiles(segmented, categories), sort=["segment"])
    return segmented.select("customer_id", "segment")


def customer_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """What new, regained, growing, shrinking and lost customers changed in each month's revenue."""
    df = movements.customer_revenue_bridge(Shop.read(spark, folder).sales)
    return _report(spark, folder, "customer_revenue_bridge", df, sort=["order_month"])


def repeat_purchase_curve(spark: SparkSession, folder: str, as_of: dt.date = DATA_AS_OF) -> DataFrame:
    """How soon buyers order again after their first, second, third and later orders."""
    df = movements.repeat_purchase_curve(Shop.read(spark, folder).orders, as_of)
    return _report(spark, folder, "repeat_purchase_curve", df, sort=["order_number", "days"])


# ---------------------------------------------------------------- product reports


def _product_sales(spark, folder):
    shop = Shop.read(spark, folder)
    return shop, prod.product_sales(shop.products, shop.sales)


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _product_sales(spark, folder)[1]


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return prod.product_profitability(_product_sales(spark, folder)[1])


def product_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return prod.product_rankings(_product_sales(spark, folder)[1])


@deletes_checkpoints
def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    df = prod.product_performance(_product_sales(spark, folder)[1])
    return _report(spark, folder, "product_performance", df, sort=["revenue_rank", "product_id"])


def product_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    return prod.product_dense_rank(_product_sales(spark, folder)[1])


def category_median_revenue_approx(spark: SparkSession, folder: str) -> DataFrame:
    return prod.category_median_revenue_approx(_product_sales(spark, folder)[1])


@deletes_checkpoints
def market_basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return _report(spark, folder, "market_basket_pairs", prod.market_basket_pairs(shop.products, shop.sales))


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How many delivered orders of each product came back, and the revenue lost with them."""
    shop = Shop.read(spark, folder)
    df = prod.product_return_rates(shop.products, ordered_lines(shop.lines_by_order, shop.orders_for_lines))
    return _report(spark, folder, "product_return_rates", df, sort=[F.desc("return_rate_pct"), "product_id"])


def product_demand_forecast(spark: SparkSession, folder: str, start: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Test the forecast of each product's units on the three months from ``start`` on.

    The forecast for the three months after them is written as the table demand_forecast.
    """
    shop = Shop.read(spark, folder)
    demand = _report(spark, folder, "monthly_demand", dem.monthly_demand(shop.products, shop.sales))
    _report(spark, folder, "demand_forecast", dem.demand_forecast(demand, dem.month_after(start, 3)), sort=["product_id", "order_month"])
    tested = dem.demand_forecast(demand, start).join(demand, ["product_id", "order_month"], "left")
    actual = F.coalesce("units", F.lit(0)).alias("actual_units")
    return _report(spark, folder, "demand_forecast_test", tested.select("product_id", "order_month", actual, "forecast_units"))


# ---------------------------------------------------------------- sales reports


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sal.daily_sales(Shop.read(spark, folder).sales)


def daily_moving_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return sal.daily_moving_metrics(sal.daily_sales(Shop.read(spark, folder).sales))


def daily_sales_trends(spark: SparkSession, folder: str) -> DataFrame:
    df = sal.daily_sales_trends(Shop.read(spark, folder).sales)
    return _report(spark, folder, "daily_sales_trends", df, sort=[F.col("order_date").desc()])


def calendar_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    return sal.calendar_moving_avg(Shop.read(spark, folder).sales)


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sal.month_over_month_growth(Shop.read(spark, folder).sales)


def seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    return sal.seasonality_index(Shop.read(spark, folder).sales)


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return sal.sales_forecast(shop.products, shop.sales)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    df = sal.sales_cube(shop.customers, shop.products, shop.sales)
    sort = ["category_grouping", "country_grouping", "month_grouping", "category", "country", "order_month"]
    return _report(spark, folder, "sales_cube", df, sort=sort)


def order_outcome_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of every status by customer segment and category, with all subtotals."""
    shop = Shop.read(spark, folder)
    df = sal.order_outcome_cube(shop.customers, shop.products, ordered_lines(shop.lines_by_order, shop.orders_for_lines))
    flags = [flag for _, flag in sal.OUTCOME_DIMENSIONS.values()]
    return _report(spark, folder, "order_outcome_cube", df, sort=[*flags, *sal.OUTCOME_DIMENSIONS])


def profit_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """What price cuts, discounts and costs take from each category's sales, by month."""
    shop = Shop.read(spark, folder)
    return _report(spark, folder, "profit_waterfall", sal.profit_waterfall(shop.products, shop.sales), sort=["order_month", "category"])


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return sal.sales_rollup(shop.customers, shop.products, shop.sales)


def sales_cube_approx(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return sal.sales_cube_approx(shop.customers, shop.products, shop.sales)


def daily_unique_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sal.daily_unique_customers_approx(Shop.read(spark, folder).sales)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return sal.revenue_reconciliation(shop.customers, shop.products, shop.sales)


# ---------------------------------------------------------------- order history


def order_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every order and when it held."""
    return _report(spark, folder, "order_state_history", history.order_state_history(Shop.read(spark, folder).raw("shop_orders")))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue as known at its close, what changed since, and revenue now."""
    shop = Shop.read(spark, folder)
    df = history.revenue_restatements(history.order_state_history(shop.raw("shop_orders")), shop.lines)
    return _report(spark, folder, "revenue_restatements", df, sort=["order_month"])


def shipping_times(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return _report(spark, folder, "shipping_times", shipping.shipping_times(shop.customers, shop.orders), sort=["order_month", "country"])


def monthly_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return _report(spark, folder, "monthly_kpi_report", sal.monthly_kpi_report(shop.products, shop.sales), sort=["order_month"])


@deletes_checkpoints
def sales_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide sales table that reports and BI tools read, replaced as a whole."""
    shop = Shop.read(spark, folder)
    df = sal.sales_fact_table(shop.customers, shop.products, checkpointed(shop.orders), shop.lines)
    return _report(spark, folder, "sales_fact_table", df)


# ---------------------------------------------------------------- category reports


@deletes_checkpoints
def category_tree(spark: SparkSession, folder: str) -> DataFrame:
    df = cat.category_tree(Shop.read(spark, folder).hierarchy)
    return _report(spark, folder, "category_tree", df, sort=[F.col("full_path").asc_nulls_last(), "category_id"])


def category_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    return cat.category_ancestors(Shop.read(spark, folder).hierarchy)


@deletes_checkpoints
def category_tree_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    df = cat.category_tree_sales_trend(shop.hierarchy, shop.products, shop.sales)
    return _report(spark, folder, "category_tree_sales_trend", df, sort=["category_id", "sales_month"])


def category_subtree_revenue(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.read(spark, folder)
    return cat.category_subtree_revenue(shop.hierarchy, shop.products, shop.sales)


# ---------------------------------------------------------------- nightly run


@deletes_checkpoints
def nightly_analytics_run(spark: SparkSession, folder: str, as_of=DATA_AS_OF) -> DataFrame:
    """Load, validate and write the eight reports for ``folder``; an unfinished run is resumed."""
    root = _out(spark, folder, f"nightly/{as_of}")
    return nightly.nightly_analytics_run(spark, folder, root, as_of)
