"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import checkpoint_dir, delete_after_job


class Scratch:
    """Tables under ``spark.checkpoint.dir`` that a job writes to cut lineage.

    Those saved with :meth:`save` are deleted when the ``with`` block ends; the one saved
    with :meth:`keep` is the job's result and stays with the session's other checkpoints.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
        self.made: dict[str, str] = {}
        self.kept = False

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        for name in list(self.made):
            self.drop(name)
        if not self.kept:
            self._delete(self.root)

    def leave(self) -> Scratch:
        """Leave all tables to the job that is running, for a result that it has yet to read: they go when it ends."""
        delete_after_job(self.root)
        return self

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back."""
        path = f"{self.root}/{name}"
        self.made[name] = path
        return self._written(df, path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write the job's result, which outlives the block."""
        self.kept = True
        return self._written(df, f"{self.root}/result")

    def drop(self, name: str) -> None:
        """Delete one saved table that later steps no longer read."""
        self._delete(self.made.pop(name))

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
