"""Session-level settings the jobs rely on: checkpoint folder and output folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Checkpoint folders made by the report that is running in this thread.
_checkpoints: ContextVar[list[str] | None] = ContextVar("checkpoints", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering ``spark.checkpoint.dir`` if needed.

    Jobs that cut lineage (global ordering, tree traversal) use ``DataFrame.checkpoint``,
    which needs a folder every executor can reach. The folder comes from the session's
    ``spark.checkpoint.dir``; when that is unset, a folder inside the warehouse is used.
    A job never invents a machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # Unset: fall back to the warehouse, the storage every executor already shares.
        configured = f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` saved in the shared checkpoint folder, its partitions and their order unchanged."""
    checkpoint_dir(df.sparkSession)
    saved = df.checkpoint(eager=True)
    delete_after_job(saved._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get())
    return saved


def delete_after_job(folder: str) -> None:
    """Delete ``folder``, which the caller has made, when the running job ends, if that :func:`deletes_checkpoints`."""
    made = _checkpoints.get()
    if made is not None:
        made.append(folder)


def deletes_checkpoints(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorator of a job that returns a written table: delete the checkpoints it made on the way."""

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        made: list[str] = []
        token = _checkpoints.set(made)
        try:
            return job(spark, *args, **kwargs)
        finally:
            _checkpoints.reset(token)
            for folder in made:
                path = spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    return run


def output_root(spark: SparkSession) -> str:
    """Folder under which report tables are written: the session's warehouse folder."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def source_tag(folder: str) -> str:
    """Short stable name for a source folder, so reports of different inputs never collide."""
    folder = os.path.abspath(folder) if "://" not in folder else folder
    base = folder.rstrip("/").rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def table_path(spark: SparkSession, folder: str, name: str, root: str | None = None) -> str:
    """Where the table ``name`` computed from the source ``folder`` is written."""
    base = root.rstrip("/") if root else f"{output_root(spark)}/cartwheel"
    return f"{base}/{source_tag(folder)}/{name}"
