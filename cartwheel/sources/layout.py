"""Physical layouts that let later reads skip data or skip shuffles.

* By order month: a date-range read prunes whole partitions.
* Bucketed: lines by order id and orders by customer id, so joins and aggregations on
  those keys read co-partitioned buckets instead of shuffling.
* Clustered: files hold contiguous customer ranges sorted by (customer, date, status),
  so Parquet min/max statistics let a per-customer read touch few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.dates import year_month


#: Rows of a bucket when a table is first written, at most, and the fewest buckets of a table.
BUCKET_ROWS = 4_000_000
FEWEST_BUCKETS = 8


def write_orders_by_month(orders: DataFrame, out: str) -> DataFrame:
    """Write current orders partitioned by ``order_month`` ('YYYY-MM'; a null date has its own)."""
    df = orders.withColumn("order_month", year_month("order_date"))
    # Rebalancing lets Spark split a large month over several tasks and files.
    df.hint("rebalance", "order_month").write.mode("overwrite").partitionBy("order_month").parquet(out)
    back = orders.sparkSession.read.parquet(out)
    return back.select(*orders.columns, F.col("order_month").cast("string"))


def bucket_count(spark: SparkSession, table: str, rows: int) -> int:
    """Buckets for ``table``: what it has if it exists, else enough for ``rows``.

    Numbers are powers of two, so Spark can join tables of different sizes bucket by bucket.
    """
    if spark.catalog.tableExists(table):
        for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect():
            if row.col_name == "Num Buckets":
                return int(row.data_type)
    return max(FEWEST_BUCKETS, 1 << max(0, (rows - 1) // BUCKET_ROWS).bit_length())


def write_bucketed(df: DataFrame, table: str, path: str, key: str, rows: int) -> DataFrame:
    """Save ``df``, of at most ``rows`` rows, as an external table bucketed and sorted by ``key``.

    It replaces an earlier table and keeps its number of buckets.
    """
    spark = df.sparkSession
    buckets = bucket_count(spark, table, rows)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    (
        df.repartition(buckets, key)  # the buckets' own hash, so each task writes one bucket
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def write_orders_clustered(orders: DataFrame, out: str, files: int | None = None) -> DataFrame:
    """Write current orders range-clustered on customer and sorted by (customer, date, status)."""
    spark = orders.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).asc_nulls_last() for c in ("customer_id", "order_date", "order_status")]
    orders.repartitionByRange(n, *sort).sortWithinPartitions(*sort).write.mode("overwrite").parquet(out)
    return spark.read.schema(orders.schema).parquet(out)
