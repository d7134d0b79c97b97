"""Run a Python function over the Arrow batches of a DataFrame, in bounded slices.

The text operators keep Spark in charge of partitions and shuffles and use Python only
inside a task. :func:`map_batches` gives such a function whole texts, a few megabytes at
a time, so memory follows the longest single text and not the partition.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
SLICE_ROWS = 2048
#: Longest string whose result a :class:`Memo` keeps by default.
KEPT_LENGTH = 100

_shipped: set[str] = set()
_held: dict[Any, Any] = {}


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, as ``--py-files`` would."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(), f"{os.path.basename(package)}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def held(key: Any, make: Callable[[], Any]) -> Any:
    """An object that a worker process keeps from task to task; a new key replaces the old one."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


class Memo(dict):
    """Results of ``compute`` by string, at most ``limit`` of them and none for strings over
    ``longest``, so that texts without spaces can't fill the memory.

    Half of the room is for new results. When it is full, those become the older half, from
    which only what is asked for again comes back, so frequent arguments stay known.
    """

    def __init__(self, compute: Callable[[str], Any], limit: int = 400_000, longest: int = KEPT_LENGTH):
        super().__init__()
        self.compute, self.half, self.longest = compute, limit // 2, longest
        self.older: dict[Any, Any] = {}

    def __missing__(self, key: str) -> Any:
        if len(key) > self.longest:
            return self.compute(key)
        value = self.older[key] if key in self.older else self.compute(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its strings pass ``most`` bytes; a longer row stands alone."""
    sizes = [0] * batch.num_rows
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) or pa.types.is_binary(column.type):
            sizes = [a + (b or 0) for a, b in zip(sizes, pc.binary_length(column).to_pylist())]
    start = held_bytes = 0
    for i, size in enumerate(sizes):
        if i > start and (held_bytes + size > most or i - start >= SLICE_ROWS):
            yield batch.slice(start, i - start)
            start, held_bytes = i, 0
        held_bytes += size
    if batch.num_rows:
        yield batch.slice(start)


def keep_rows(df: DataFrame, start: Callable[[], Callable], *columns: str) -> DataFrame:
    """The rows of ``df`` for which ``start()``, called once per task, says true.

    The function gets one list for each of ``columns`` and returns one truth value per row. Rows
    pass as they are, with all their columns and without a shuffle.
    """
    ship_package(df.sparkSession)
    places = [df.columns.index(c) for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(list(work(*(part.column(i).to_pylist() for i in places))), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def map_batches(df: DataFrame, start: Callable[[], Callable], schema: str | StructType, most: int = SLICE_BYTES) -> DataFrame:
    """Apply ``start()``, called once per task, to lists of the columns of ``df``.

    The function gets one list per column and returns one sequence per column of ``schema``;
    these may be longer or shorter than the input. If it has a method ``finish``, what that
    returns comes last.
    """
    ship_package(df.sparkSession)
    kind = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(kind)

    def as_batch(made: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(made, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, most):
                made = work(*(column.to_pylist() for column in part.columns))
                yield as_batch(made)
        if hasattr(work, "finish"):
            yield as_batch(work.finish())

    return df.mapInArrow(run, kind)


class Runs:
    """For :func:`map_batches`: collects rows that follow each other with the same first
    ``keys`` columns and hands each run, once complete, to :meth:`compare`."""

    def __init__(self, keys: int, width: int):
        self.keys, self.width = keys, width
        self.key: tuple | None = None
        self.rows: list[tuple] = []
        self.found: list[tuple] = []

    def compare(self, key: tuple, rows: list[tuple]) -> None:
        """Add result rows to ``found``."""
        raise NotImplementedError

    def __call__(self, *columns: list) -> tuple:
        for row in zip(*columns):
            if row[: self.keys] != self.key:
                self._close()
                self.key = row[: self.keys]
            self.rows.append(row[self.keys :])
        return self._taken()

    def finish(self) -> tuple:
        self._close()
        return self._taken()

    def _close(self) -> None:
        rows, self.rows = self.rows, []
        if rows:
            self.compare(self.key, rows)

    def _taken(self) -> tuple:
        found, self.found = self.found, []
        return tuple(zip(*found)) if found else ((),) * self.width
