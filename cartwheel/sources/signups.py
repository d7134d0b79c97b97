"""Adding waiting sign-ups to the customers table with new keys.

The customers table is a folder partitioned by ``origin``: ``load`` holds the loaded
customers and ``signup`` the appended sign-ups, which keep their ``signup_id``. The
appended rows are therefore their own record of which sign-ups were applied, written
in the same commit as the rows themselves: a re-run, or a run after a stop, skips
applied sign-ups and numbers the rest after the highest key in the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.ordering import global_positions
from cartwheel.sources.schemas import CUSTOMERS

CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
ORIGIN_LOAD = "load"
ORIGIN_SIGNUP = "signup"


class KeyConflict(ValueError):
    """An extract brings a customer key that a sign-up was already given."""


def write_customer_table(customers: DataFrame, table_path: str) -> None:
    """Replace the loaded part of the customers table, keeping appended sign-ups.

    Raises :class:`KeyConflict` before anything is written if ``customers`` has a key that a
    sign-up in the table holds.
    """
    spark = customers.sparkSession
    try:
        given = read_customer_table(spark, table_path).where(F.col("origin") == ORIGIN_SIGNUP)
    except AnalysisException:  # no table yet
        given = None
    if given is not None:
        taken = [r[0] for r in customers.join(given, "customer_id", "left_semi").select("customer_id").take(5)]
        if taken:
            raise KeyConflict(f"{table_path}: keys already given to sign-ups, such as {taken}")
    rows = customers.select(*CUSTOMER_COLUMNS).withColumns(
        {"signup_id": F.lit(None).cast("long"), "origin": F.lit(ORIGIN_LOAD)}
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("origin")
        .parquet(table_path)
    )


def read_customer_table(spark: SparkSession, table_path: str) -> DataFrame:
    """All customers of the table, loaded and appended, with ``signup_id`` and ``origin``."""
    return spark.read.parquet(table_path)


def new_signup_rows(customers: DataFrame, signups: DataFrame) -> DataFrame:
    """Distinct sign-ups not yet in ``customers``, keyed after its highest ``customer_id``.

    ``customers`` is the customers table (with ``signup_id`` for appended rows). The
    r-th new sign-up in (submitted_at, signup_id) order gets the highest key + r; the
    numbering is a distributed global position, not a single-partition window.
    """
    applied = customers.where(F.col("signup_id").isNotNull()).select("signup_id")
    pending = signups.dropDuplicates(["signup_id"]).join(applied, "signup_id", "left_anti")
    # The highest key is one number; it is fixed before any row is numbered or written.
    top = customers.agg(F.coalesce(F.max("customer_id"), F.lit(0))).first()[0]
    order = [F.col("submitted_at").asc(), F.col("signup_id").asc()]
    numbered = global_positions(pending, order, "_r")
    return numbered.select(
        (F.lit(top) + F.col("_r")).cast("long").alias("customer_id"),
        "signup_id",
        "customer_name",
        "email",
        "registration_date",
        "country",
        "customer_segment",
    )


def append_customer_signups(spark: SparkSession, table_path: str, signups: DataFrame) -> DataFrame:
    """Append pending sign-ups to the customers table; return the table's rows for ``signups``."""
    table = read_customer_table(spark, table_path)
    new = new_signup_rows(table, signups)
    new.withColumn("origin", F.lit(ORIGIN_SIGNUP)).select(
        *CUSTOMER_COLUMNS, "signup_id", "origin"
    ).write.mode("append").partitionBy("origin").parquet(table_path)
    wanted = signups.select("signup_id").distinct()
    after = read_customer_table(spark, table_path).where(F.col("origin") == ORIGIN_SIGNUP)
    return after.join(wanted, "signup_id", "left_semi").select(
        "customer_id", "signup_id", "customer_name", "email", "registration_date", "country", "customer_segment"
    )
