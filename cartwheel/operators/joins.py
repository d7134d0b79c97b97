"""Join helpers: broadcasts of checked size, and joins that keep frequent keys out of one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension table is shipped to every task. Products (up to
# 20,000 rows) and category nodes (a few thousand) fit; customers grow with the data
# and are always joined by shuffle.
DIMENSION_BROADCAST_ROWS = 200_000

# A key is frequent when it holds more than 1/FREQUENT_KEYS of all rows, so there are
# always fewer than FREQUENT_KEYS of them.
FREQUENT_KEYS = 1_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows; otherwise leave the join to Spark.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for the small
    dimension tables it is meant for and never scans a large one fully.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_key_totals(rows: DataFrame, totals: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``totals``, which has one row per ``key``.

    ``count`` is the column of ``totals`` with the number of rows of the key. Totals of
    frequent keys are broadcast (there are fewer than ``FREQUENT_KEYS`` at any data size),
    so their rows stay where they are; only the other keys are shuffled.
    """
    all_rows = totals.agg(F.sum(count)).scalar()
    share = F.col(count) * FREQUENT_KEYS
    frequent = F.broadcast(totals.where(share > all_rows))
    others = rows.join(frequent.select(key), key, "left_anti")
    return rows.join(frequent, key).unionByName(others.join(totals.where(share <= all_rows), key))


def attach(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row per ``key``.

    Rows with a null or a frequent key stay where they are, so none of them piles up in one
    task. ``rows`` is read several times: pass a written or checkpointed table.
    """
    keyed = rows.where(F.col(key).isNotNull())
    totals = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).join(table, key, "left")
    found = join_key_totals(keyed, totals, key, "_rows").drop("_rows")
    return found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
