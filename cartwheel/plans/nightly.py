"""The nightly run: load, validate, then write the eight analytic reports.

Jobs run in a fixed order: the five loads first (the reports read the loaded tables,
so deduplication happens once), then the three validation reports (written, never
fatal), then the reports. After a job's table is written, a completion record with
its row count is written beside it, under the run's number. A restart of an unfinished run
redoes only the jobs without a record; after a finished run, the next one starts afresh and
reads the tables as they are by then. Every job replaces its whole table, so a job
interrupted half-way is simply redone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import categories as cat
from cartwheel.plans import customers as cust
from cartwheel.plans import products as prod
from cartwheel.plans import sales as sal
from cartwheel.plans import validation as val
from cartwheel.sources import loaders
from cartwheel.sources.canonical import spread_lines
from cartwheel.sources.readers import read_source
from cartwheel.sources.schemas import PRIMARY_KEYS
from cartwheel.sources.shop import Shop
from cartwheel.sources.tables import write_table

LOADS = ["load_customers", "load_products", "load_category_hierarchy", "load_shop_orders", "load_order_items"]
CHECKS = ["primary_key_violations", "foreign_key_violations", "column_limit_violations"]
REPORTS = [
    "customer_lifetime_value",
    "cohort_retention",
    "product_performance",
    "rfm_segmentation",
    "daily_sales_trends",
    "category_tree",
    "next_purchase_prediction",
    "sales_cube",
]

_TABLE_OF_LOAD = {
    "load_customers": "customers",
    "load_products": "products",
    "load_category_hierarchy": "category_hierarchy",
    "load_shop_orders": "orders",
    "load_order_items": "lines",
}


FINISHED = "finished"


def _open_run(spark: SparkSession, root: str) -> tuple[int, dict[str, int]]:
    """Number of the run to carry on with, and the row counts of its jobs that are done."""
    try:
        rows = spark.read.parquet(f"{root}/_done").collect()
    except AnalysisException:
        return 1, {}
    last = max(r["run"] for r in rows)
    done = {r["job_name"]: r["rows"] for r in rows if r["run"] == last}
    return (last + 1, {}) if FINISHED in done else (last, done)


def _record(spark: SparkSession, root: str, run: int, job: str, rows: int) -> None:
    record = spark.createDataFrame([(job, rows)], "job_name string, rows bigint")
    record.write.mode("overwrite").parquet(f"{root}/_done/run={run}/job={job}")


def nightly_analytics_run(spark: SparkSession, folder: str, root: str, as_of) -> DataFrame:
    """Run every job for the raw tables in ``folder`` into ``root``; one row per job with its row count."""
    number, done = _open_run(spark, root)

    def path(name: str) -> str:
        return f"{root}/{name}"

    def run(job: str, produce: Callable[[], DataFrame]) -> None:
        if job in done:
            return
        rows = produce().count()
        _record(spark, root, number, job, rows)
        done[job] = rows

    run("load_customers", lambda: loaders.load_customers(spark, folder, path("customers")))
    run("load_products", lambda: loaders.load_products(spark, folder, path("products")))
    run("load_category_hierarchy", lambda: loaders.load_category_hierarchy(spark, folder, path("category_hierarchy")))
    run("load_shop_orders", lambda: loaders.load_shop_orders(spark, folder, path("orders")))
    run("load_order_items", lambda: loaders.load_order_items(spark, folder, path("lines"), path("lines_quarantine")))

    raw = {name: read_source(spark, folder, name) for name in PRIMARY_KEYS}
    run("primary_key_violations", lambda: write_table(val.primary_key_violations(raw), path("primary_key_violations")))
    run("foreign_key_violations", lambda: write_table(val.foreign_key_violations(raw), path("foreign_key_violations")))
    run("column_limit_violations", lambda: write_table(val.column_limit_violations(raw), path("column_limit_violations")))

    loaded = {table: spark.read.parquet(path(table)) for table in _TABLE_OF_LOAD.values()}
    # The sales lines (clean lines of completed orders) feed five reports: join them once.
    run("sales_lines", lambda: write_table(Shop.from_frames(spark, **loaded).sales, path("sales_lines")))
    loaded["sales"] = spark.read.parquet(path("sales_lines"))
    shop = Shop.from_frames(spark, **loaded)
    reports: dict[str, Callable[[], DataFrame]] = {
        "customer_lifetime_value": lambda: cust.customer_lifetime_value(shop.customers, shop.sales),
        "cohort_retention": lambda: cust.cohort_retention(shop.orders),
        "product_performance": lambda: prod.product_performance(prod.product_sales(shop.products, shop.sales)),
        "rfm_segmentation": lambda: cust.rfm_segmentation(shop.customers, shop.sales, as_of).drop("_spend"),
        "daily_sales_trends": lambda: sal.daily_sales_trends(shop.sales),
        "category_tree": lambda: cat.category_tree(shop.hierarchy),
        "next_purchase_prediction": lambda: cust.next_purchase_prediction(shop.customers, shop.orders, as_of),
        # The cube's first steps group by order, so the lines are dealt out by order once for all of them.
        "sales_cube": lambda: sal.sales_cube(shop.customers, shop.products, spread_lines(shop.sales, "order_id", done["sales_lines"])),
    }
    for name in REPORTS:
        run(name, lambda name=name: write_table(reports[name](), path(name)))

    _record(spark, root, number, FINISHED, len(done))
    order = LOADS + CHECKS + REPORTS
    return spark.createDataFrame([(job, int(done[job])) for job in order], "job_name string, rows bigint").select(
        "job_name", F.col("rows").cast("long")
    )
