"""Misspelt labels mapped to their declared values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_STATUSES = ("Completed", "Cancelled", "Returned")
CUSTOMER_SEGMENTS = ("Premium", "Standard", "Basic")


def standard_value(column: str, declared: Sequence[str]) -> Column:
    """The declared value that equals ``column`` but for case and spaces around it, or null."""
    spelled = F.lower(F.trim(column))
    return F.coalesce(*(F.when(spelled == value.lower(), F.lit(value)) for value in declared))


def standardised(table: DataFrame, column: str, declared: Sequence[str]) -> DataFrame:
    """``table`` with declared values in ``column``; values that resemble none stay as stored."""
    return table.withColumn(column, F.coalesce(standard_value(column, declared), column))


def label_values(table: DataFrame, column: str, declared: Sequence[str]) -> DataFrame:
    """Each distinct stored value of ``column``, null included, its declared value and its number of rows."""
    values = table.groupBy(F.col(column).alias("stored_value")).agg(F.count("*").alias("row_count"))
    return values.select(F.lit(column).alias("column_name"), "stored_value", standard_value("stored_value", declared).alias("standard_value"), "row_count")
