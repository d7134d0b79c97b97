"""Accounts of one person, found by their email address and merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.joins import attach, join_key_totals


def account_masters(customers: DataFrame) -> DataFrame:
    """Each account's master, the smallest account of the same person, and the person's number of accounts.

    Accounts belong to one person if their emails are equal, whatever the case and the spaces
    around them. A null email or one without "@" belongs to nobody else; such rows are not shuffled.
    """
    email = F.lower(F.trim("email"))
    rows = customers.select("customer_id", F.when(email.contains("@"), email).alias("email"))
    named = rows.where(F.col("email").isNotNull())
    people = named.groupBy("email").agg(F.min("customer_id").alias("master_customer_id"), F.count("*").alias("accounts"))
    columns = ["customer_id", "master_customer_id", "accounts"]
    alone = rows.where(F.col("email").isNull()).select("customer_id", F.col("customer_id").alias("master_customer_id"), F.lit(1).cast("long").alias("accounts"))
    return join_key_totals(named, people, "email", "accounts").select(*columns).unionByName(alone)


def merged_customers(customers: DataFrame, masters: DataFrame) -> DataFrame:
    """The rows of the masters, unchanged."""
    kept = masters.where("customer_id = master_customer_id").select("customer_id")
    return customers.join(kept, "customer_id", "left_semi").select(customers.columns)


def merged_orders(orders: DataFrame, masters: DataFrame) -> DataFrame:
    """Orders with each customer replaced by their master; null and unknown customers stay."""
    moved = masters.where("customer_id != master_customer_id").select("customer_id", "master_customer_id")
    found = attach(orders, moved, "customer_id").withColumn("customer_id", F.coalesce("master_customer_id", "customer_id"))
    return found.select(orders.columns)
