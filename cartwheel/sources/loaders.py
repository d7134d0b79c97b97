"""Loading jobs: raw files in, canonical tables out.

Every loader reads with the declared schema, replaces what an earlier load wrote (so a
re-run, or a run after a stop, leaves the same table) and returns the loaded rows read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.joins import broadcast_if_bounded
from cartwheel.session import checkpointed
from cartwheel.sources import canonical, signups
from cartwheel.sources.readers import read_source
from cartwheel.sources.schemas import ORDER_ITEMS
from cartwheel.sources.tables import write_table

#: Conflicting keys of order lines that are shipped to every task, at most: 8 bytes each. Beyond it Spark shuffles the join.
CONFLICT_BROADCAST_ROWS = 1_000_000


def _load_keyed(spark: SparkSession, folder: str, name: str, key: str, out: str) -> DataFrame:
    df = read_source(spark, folder, name).where(F.col(key).isNotNull())
    return write_table(df, out)


def load_customers(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Canonical customers: every keyed row, values unchanged (no trimming or recasing).

    The table also holds the sign-ups appended to it; they stay, and are not returned here.
    """
    signups.write_customer_table(read_source(spark, folder, "customers").where(F.col("customer_id").isNotNull()), out)
    table = signups.read_customer_table(spark, out)
    return table.where(F.col("origin") == signups.ORIGIN_LOAD).select(*signups.CUSTOMER_COLUMNS)


def load_products(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Canonical products with exact decimal prices."""
    return _load_keyed(spark, folder, "products", "product_id", out)


def load_category_hierarchy(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Canonical category nodes; cycles and missing parents stay (other jobs report them)."""
    return _load_keyed(spark, folder, "category_hierarchy", "category_id", out)


def load_shop_orders(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Canonical orders: the current (latest loaded) version of every order."""
    return write_table(canonical.current_orders(read_source(spark, folder, "shop_orders")), out)


def conflicting_lines(raw: DataFrame) -> DataFrame:
    """Every row of a conflicting or null key. Such keys are few, so they go to the rows, which are not shuffled."""
    bad = checkpointed(canonical.conflicting_line_keys(raw))
    few = broadcast_if_bounded(bad, CONFLICT_BROADCAST_ROWS)
    return raw.join(few, raw["order_item_id"].eqNullSafe(few["order_item_id"]), "left_semi")


def load_order_items(spark: SparkSession, folder: str, out: str, quarantine_out: str) -> DataFrame:
    """Canonical order lines: exact repeats once; every row of a conflicting or null key quarantined."""
    raw = read_source(spark, folder, "order_items")
    write_table(conflicting_lines(raw).select([f.name for f in ORDER_ITEMS.fields]), quarantine_out)
    return write_table(canonical.clean_lines(raw), out)
