"""Reading source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwheel.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema, failing on an absent column or one of another type.

    The file's own schema is read from the Parquet footers only (no data is scanned)
    and compared with the declaration, so a widened or retyped column is an error
    rather than a silent cast.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wrong = [
        f"{f.name}: declared {f.dataType.simpleString()}, stored {stored[f.name].simpleString() if f.name in stored else 'nowhere'}"
        for f in schema.fields
        if stored.get(f.name) != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"{path}: " + "; ".join(wrong))
    return spark.read.schema(schema).parquet(path)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table ``name`` (one Parquet file or folder) from ``folder``."""
    return read_declared(spark, f"{folder.rstrip('/')}/{name}.parquet", SCHEMAS[name])
