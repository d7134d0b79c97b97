"""Customers grouped by the product categories they buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.joins import broadcast_if_bounded

SEGMENTS = 6
#: The clustering is run this often from other starting points, since each run finds only a nearby optimum.
STARTS = 6


def category_names(products: DataFrame) -> list[str]:
    """The shop's categories without outer spaces and in lower case: a short list, since products are a bounded table."""
    names = products.where(F.col("category").isNotNull()).select(F.lower(F.trim("category")).alias("c")).distinct()
    return sorted(r.c for r in names.collect())


def taste_profiles(customers: DataFrame, products: DataFrame, sales: DataFrame, categories: list[str]) -> DataFrame:
    """Per customer with a sales line in a category: the share of their lines in each of ``categories``.

    Lines are counted per customer and category before anything else, so a customer with many of
    them is a few rows.
    """
    p = products.where(F.col("category").isNotNull()).select("product_id", F.lower(F.trim("category")).alias("category"))
    counts = sales.join(broadcast_if_bounded(p), "product_id").groupBy("customer_id", "category").agg(F.count("*").alias("n"))
    per_customer = counts.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("lines"), F.sum("n").alias("all")
    )
    names = F.array(*(F.lit(c) for c in categories)).cast("array<string>")
    shares = F.transform(names, lambda c: F.coalesce(F.try_element_at("lines", c), F.lit(0)) / F.col("all"))
    return per_customer.join(customers.select("customer_id"), "customer_id", "left_semi").select("customer_id", shares.alias("profile"))


def _best_model(vectors: DataFrame, segments: int, starts: int) -> KMeansModel:
    """The cheapest of several clusterings."""
    models = (KMeans(k=segments, seed=seed, maxIter=60, featuresCol="vector", predictionCol="cluster").fit(vectors) for seed in range(starts))
    return min(models, key=lambda m: m.summary.trainingCost)


def taste_segments(profiles: DataFrame, segments: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """``profiles`` with the number of each customer's segment, the largest being 1.

    ``profiles`` (see :func:`taste_profiles`) is read many times: pass a written table. Customers with
    equal profiles share a segment.
    """
    vectors = profiles.withColumn("vector", array_to_vector("profile"))
    if vectors.isEmpty():
        return profiles.withColumn("segment", F.lit(1))
    found = _best_model(vectors, segments, starts).transform(vectors)
    # One row per segment.
    sizes = found.groupBy("cluster").count().select(
        "cluster", F.row_number().over(Window.orderBy(F.desc("count"), "cluster")).alias("segment")
    )
    return found.join(F.broadcast(sizes), "cluster").select(*profiles.columns, "segment")


def segment_profiles(segmented: DataFrame, categories: list[str]) -> DataFrame:
    """Number of customers and mean share of each category per segment (input: :func:`taste_segments`)."""
    names = F.array(*(F.lit(c) for c in categories)).cast("array<string>")
    mean = vector_to_array(Summarizer.mean(array_to_vector("profile")))
    return segmented.groupBy("segment").agg(F.count("*").alias("customers"), mean.alias("mean")).select(
        "segment", "customers", F.map_from_arrays(names, "mean").alias("mean_profile")
    )
