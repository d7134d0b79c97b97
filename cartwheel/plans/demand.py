"""How many units of each product will sell in the coming months.

A product's demand is seen relative to that of the whole shop, which takes out season and growth.
The product's usual share is the median over its months, so a single bulk order doesn't raise the
forecast. The shop's own demand is expected to repeat last year's month, raised by a year's growth.
Monthly demand has at most one row per product and calendar month, however many orders there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_after(month: dt.date, months: int) -> dt.date:
    """First day of the month that lies ``months`` after ``month``; negative ones lie before."""
    n = month.year * 12 + month.month - 1 + months
    return dt.date(n // 12, n % 12 + 1, 1)


def monthly_demand(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Units sold per known product and month with sales lines."""
    dated = sales.where(F.col("order_date").isNotNull()).groupBy("product_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")
    )
    return dated.join(products.select("product_id"), "product_id", "left_semi")


def shop_demand(demand: DataFrame, start: dt.date, months: int) -> dict[dt.date, float]:
    """The shop's units in each month before ``start``, and those expected in ``months`` months from then on.

    One number per calendar month comes to the driver. Months without sales count as one unit.
    """
    known = {r.order_month: r.units for r in demand.where(F.col("order_month") < F.lit(start)).groupBy("order_month").agg(F.sum("units").alias("units")).collect()}
    if not known:
        return {}
    units, month = {}, min(known)
    while month < start:
        units[month] = float(max(known.get(month, 0), 1))
        month = month_after(month, 1)
    past = list(units.values())
    growth = sum(past[-12:]) / sum(past[-24:-12]) if len(past) >= 24 else 1.0
    for n in range(months):
        month = month_after(start, n)
        units[month] = units.get(month_after(month, -12), sum(past[-12:]) / len(past[-12:])) * growth
    return units


def demand_forecast(demand: DataFrame, start: dt.date, months: int = 3) -> DataFrame:
    """Expected units of each product in ``months`` months from ``start`` on (input: :func:`monthly_demand`).

    Only demand before ``start`` is used. Products without any get no forecast.
    """
    shop = shop_demand(demand, start, months)
    spark = demand.sparkSession
    level = F.broadcast(spark.createDataFrame(list(shop.items()), "order_month date, shop_units double"))
    past = demand.where(F.col("order_month") < F.lit(start))
    last, month = F.lit(month_after(start, -1)), F.expr("INTERVAL 1 MONTH")
    series = past.groupBy("product_id").agg(F.min("order_month").alias("first")).select(
        "product_id", F.explode(F.sequence("first", last, month)).alias("order_month")
    )
    # Months in which a product did not sell count with no units.
    shares = series.join(past, ["product_id", "order_month"], "left").join(level, "order_month").groupBy("product_id").agg(
        F.median(F.coalesce("units", F.lit(0)) / F.col("shop_units")).alias("share")
    )
    coming = F.explode(F.sequence(F.lit(start), F.lit(month_after(start, months - 1)), month)).alias("order_month")
    return shares.select("product_id", "share", coming).join(level, "order_month").select(
        "product_id", "order_month", F.greatest(F.col("share") * F.col("shop_units"), F.lit(0.0)).alias("forecast_units")
    )
