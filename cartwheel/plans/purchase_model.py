"""How likely each customer is to order in a coming quarter.

A logistic model learns from several past quarters. For each of them, a customer is described by
the orders dated before the quarter began, and the outcome is whether an order followed in
it. No order dated on or after the first day of the tested quarter is read in training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Quarters that the model learns from; four cover every season once.
TRAINING_QUARTERS = 4
#: Orders are counted over these numbers of days before the quarter.
RECENT_DAYS = (90, 180, 365)

FEATURES = [
    "since_last", "since_first", "n_all", *(f"n_{d}" for d in RECENT_DAYS), "n_same_quarter", "rate",
    "is_spring", "is_summer", "is_autumn",
]


def quarter_after(start: dt.date, quarters: int = 1) -> dt.date:
    """First day of the quarter that begins ``quarters`` quarters after ``start``; negative ones lie before."""
    months = start.year * 12 + start.month - 1 + 3 * quarters
    return dt.date(months // 12, months % 12 + 1, 1)


def _described(start: dt.date) -> Column:
    """One customer's orders before the quarter that begins at ``start``, and whether one fell into it."""
    day, first = F.col("order_date"), F.lit(start)
    orders = F.col("orders")

    def count(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, orders)), F.lit(0))

    a_year_before = (day >= F.lit(quarter_after(start, -4))) & (day < F.lit(quarter_after(start, -3)))
    return F.struct(
        first.alias("quarter"),
        F.datediff(first, F.max(F.when(day < first, day))).alias("days_since_last"),
        F.datediff(first, F.min(F.when(day < first, day))).alias("days_since_first"),
        count(day < first).alias("all"),
        *(count((day < first) & (day >= F.date_sub(first, d))).alias(f"last_{d}") for d in RECENT_DAYS),
        count(a_year_before).alias("same_quarter"),
        (count((day >= first) & (day < F.lit(quarter_after(start)))) > 0).alias("ordered"),
    )


def purchase_histories(orders: DataFrame, quarters: list[dt.date]) -> DataFrame:
    """Model inputs and outcome of each customer for each quarter before which they had ordered.

    Orders are read once for all quarters, and summed per customer and day first.
    """
    days = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).groupBy("customer_id", "order_date").agg(
        F.count("*").alias("orders")
    )
    described = days.groupBy("customer_id").agg(F.array(*(_described(q) for q in quarters)).alias("q"))
    rows = described.select("customer_id", F.explode("q").alias("q")).select("customer_id", "q.*").where(F.col("all") > 0)
    season = F.quarter("quarter")
    return rows.select(
        "customer_id", "quarter", "ordered", F.log1p("days_since_last").alias("since_last"), F.log1p("days_since_first").alias("since_first"),
        F.log1p("all").alias("n_all"), *(F.log1p(f"last_{d}").alias(f"n_{d}") for d in RECENT_DAYS), F.log1p("same_quarter").alias("n_same_quarter"),
        # Orders a quarter, drawn towards a third of an order for customers of short standing.
        F.log((F.col("all") + 0.5) / (F.col("days_since_first") / 91.25 + 1.5)).alias("rate"),
        *((season == n).cast("double").alias(name) for n, name in ((2, "is_spring"), (3, "is_summer"), (4, "is_autumn"))),
    )


def train_purchase_model(histories: DataFrame) -> PipelineModel:
    """Fit the model on rows of :func:`purchase_histories`.

    Two made-up rows of little weight, a buyer and a non-buyer, keep the model defined where the
    shop is too young to have any history or any other outcome.
    """
    rows = histories.select(F.col("ordered").cast("double").alias("label"), F.lit(1.0).alias("weight"), *FEATURES)
    zeros = ", ".join(f"0D as {f}" for f in FEATURES)
    prior = histories.sparkSession.sql(f"select label, 0.001D as weight, {zeros} from values (0D), (1D) as t(label)")
    steps = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=100),
    ]
    return Pipeline(stages=steps).fit(rows.unionByName(prior))


def purchase_probabilities(model: PipelineModel, histories: DataFrame) -> DataFrame:
    """The model's probability for each row of :func:`purchase_histories`, to six places."""
    scored = model.transform(histories)
    return scored.select(
        "customer_id", "quarter", F.round(vector_to_array("probability")[1], 6).alias("purchase_probability"), "ordered"
    )
