"""Batch-by-batch merge of arriving order rows into the orders table, restartable.

Arriving rows are merged oldest first by ``loaded_at``, one commit per calendar month. A
commit writes its rows to a partition of the change log that is named after the mark it
started from, then appends a new mark: the greatest ``loaded_at`` merged. A restart reads on
from the last mark, so a commit that stopped before its mark is written again in the same
place, and rows that arrive later on a day already begun are still read. Rows that bear the
mark's own time are read again, which changes nothing.

The orders table holds per ``order_id`` the row with the greatest ``loaded_at``, so it equals
loading the whole history at once. Log and table are split into parts by a hash of ``order_id``. A
load replaces only the parts that its commits have touched, from the log's rows of those parts.
Which commits a table has seen is kept beside it: a load that stopped while it replaced parts
does so again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cartwheel.sources.canonical import current_orders
from cartwheel.sources.readers import read_source
from cartwheel.sources.schemas import SHOP_ORDERS

ORDER_COLUMNS = [f.name for f in SHOP_ORDERS.fields]

#: Parts of the log and the orders table. Each may hold many files; a log must keep the number it began with.
PARTS = 16
_LOG = StructType([*SHOP_ORDERS.fields, StructField("after", StringType()), StructField("part", IntegerType())])


def _last_mark(spark: SparkSession, marks: str) -> dt.datetime | None:
    try:
        return spark.read.parquet(marks).agg(F.max("high_water")).first()[0]
    except AnalysisException:
        return None


def _time(value: dt.datetime) -> Column:
    """A wall-clock literal: ``loaded_at`` has no time zone, so neither does this."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def pending_months(arriving: DataFrame, after: dt.datetime | None) -> list[dt.datetime]:
    """First days of the months of ``loaded_at`` still to merge (one value per month, so a short list)."""
    rows = arriving if after is None else arriving.where(F.col("loaded_at") >= _time(after))
    months = rows.select(F.trunc(F.to_date("loaded_at"), "month").alias("m")).distinct().collect()
    return sorted(dt.datetime(r.m.year, r.m.month, 1) for r in months)


def _log(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.schema(_LOG).parquet(f"{state}/changes")


def _name(mark: dt.datetime | None) -> str:
    """Name of the commit that starts from ``mark``; names sort by time."""
    return "0" if mark is None else mark.strftime("%Y%m%dT%H%M%S.%f")


def _part() -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(PARTS)).cast("int")


def merge_batches(spark: SparkSession, arriving: DataFrame, state: str) -> None:
    """Write pending rows to the change log, one commit and mark per calendar month."""
    marks = f"{state}/_marks"
    mark = _last_mark(spark, marks)
    for month in pending_months(arriving, mark):
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        start = month if mark is None else max(month, mark)
        rows = arriving.where((F.col("loaded_at") >= _time(start)) & (F.col("loaded_at") < _time(end)))
        commit = f"{state}/changes/after={_name(mark)}"
        # The whole commit is replaced, not only those parts that have rows this time.
        rows.withColumn("part", _part()).write.mode("overwrite").partitionBy("part").parquet(commit)
        # The mark comes from what was written: more rows may have arrived since.
        mark = spark.read.schema(SHOP_ORDERS).parquet(commit).agg(F.max("loaded_at")).first()[0]
        spark.createDataFrame([(mark,)], "high_water timestamp_ntz").write.mode("append").parquet(marks)


def touched_parts(log: DataFrame, since: str | None) -> list[int]:
    """Parts with rows of commits named ``since`` or later: at most ``PARTS`` numbers."""
    rows = log if since is None else log.where(F.col("after") >= since)
    return sorted(r.part for r in rows.select("part").distinct().collect())


def compact(spark: SparkSession, state: str, out: str) -> DataFrame:
    """Bring the orders table at ``out`` up to date with every commit, and return it."""
    seen = f"{out}/_seen"  # readers of the table skip names that begin with "_"
    coming, log = _name(_last_mark(spark, f"{state}/_marks")), _log(spark, state)
    try:
        since = spark.read.parquet(seen).agg(F.max("coming")).first()[0]
    except AnalysisException:
        since = None
    if parts := touched_parts(log, since):
        orders = current_orders(log.where(F.col("part").isin(parts))).withColumn("part", _part())
        orders.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(out)
        spark.createDataFrame([(coming,)], "coming string").write.mode("append").parquet(seen)
    return spark.read.schema(StructType([*SHOP_ORDERS.fields, _LOG["part"]])).parquet(out).select(*ORDER_COLUMNS)


def incremental_order_load(spark: SparkSession, folder: str, state: str, out: str) -> DataFrame:
    """Merge the raw order rows of ``folder`` into the orders table batch by batch."""
    arriving = read_source(spark, folder, "shop_orders").where(F.col("order_id").isNotNull())
    merge_batches(spark, arriving, state)
    return compact(spark, state, out)
