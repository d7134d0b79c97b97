"""Shared fixtures: one local Spark session, the shop extracts, and a DuckDB runner."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["customers", "products", "category_hierarchy", "shop_orders", "order_items", "customer_signups"]


def data_dir(name: str) -> str:
    """Folder of one extract (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cartwheel-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("cartwheel-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = as_bag(actual), as_bag(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; unexpected {list(extra.items())[:5]}"
    )
