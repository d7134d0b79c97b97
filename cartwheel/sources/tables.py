"""Writing a job's result as a table and reading it back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def write_table(
    df: DataFrame,
    path: str,
    sort: Sequence[Column | str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return it read back.

    Overwriting the whole folder makes a re-run, or a run after a stop, leave exactly
    the same table. ``sort`` orders the rows of a report (a range shuffle, so only
    small report outputs are sorted).
    """
    out = df.orderBy(*sort) if sort else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path)
    )
