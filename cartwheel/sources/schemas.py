"""Declared schemas of the shop's raw tables.

Keys are 64-bit; money is decimal(10,2) and discounts decimal(5,2), so no price ever
passes through floating point. Text columns carry the character limits of the
original relational schema in ``TEXT_LIMITS`` rather than in the Spark type, because a
Spark string has no length; the validation job reports values that exceed them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("registration_date", DateType()),
    ("country", StringType()),
    ("customer_segment", StringType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("unit_price", DecimalType(10, 2)),
    ("cost_price", DecimalType(10, 2)),
)

CATEGORY_HIERARCHY = _schema(
    ("category_id", LongType()),
    ("category_name", StringType()),
    ("parent_category_id", LongType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", DateType()),
    ("ship_date", DateType()),
    ("order_status", StringType()),
    ("loaded_at", TimestampNTZType()),
)

ORDER_ITEMS = _schema(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", DecimalType(10, 2)),
    ("discount_percent", DecimalType(5, 2)),
)

CUSTOMER_SIGNUPS = _schema(
    ("signup_id", LongType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("registration_date", DateType()),
    ("country", StringType()),
    ("customer_segment", StringType()),
    ("submitted_at", TimestampNTZType()),
)

SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "category_hierarchy": CATEGORY_HIERARCHY,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "customer_signups": CUSTOMER_SIGNUPS,
}

# Primary key of each source table.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
    "category_hierarchy": "category_id",
}

# Declared character limits of text columns: (table, column, limit).
TEXT_LIMITS = [
    ("customers", "customer_name", 100),
    ("customers", "email", 100),
    ("customers", "country", 50),
    ("customers", "customer_segment", 20),
    ("products", "product_name", 200),
    ("products", "category", 50),
    ("products", "subcategory", 50),
    ("shop_orders", "order_status", 20),
    ("category_hierarchy", "category_name", 100),
]

# Order status that counts as a sale; compared exactly, case and spaces included.
COMPLETED = "Completed"
RETURNED = "Returned"
