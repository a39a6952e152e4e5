"""Input reading, shared scratch folders and packed arrays used by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import configure, job_dir
from tidewater.sources.tables import read_table


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table of ``base_dir``."""
    configure(spark)
    return read_table(spark, base_dir, "documents")


def utf8(text: str | Column = "text") -> Column:
    """A text column as its UTF-8 bytes; null counts as empty."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col, F.lit("")).cast("binary")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage at a table that any executor can read again, so the
    loss of executors repeats tasks but no earlier stages.
    """
    spark = df.sparkSession
    path = job_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def partition_id() -> int:
    """Index of the running task's partition."""
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def pack(values: np.ndarray) -> bytes:
    """Compress an integer array: its bytes are grouped by significance, so that small values cost little."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(blob: bytes, dtype) -> np.ndarray:
    """The array that :func:`pack` compressed."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(raw.reshape(size, -1).T).view(dtype).ravel()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can choose a partition."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def map_batches(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow(fn, schema)`` in a session whose workers can import this package."""
    configure(df.sparkSession)
    return df.mapInArrow(fn, schema)


def rows_to_batches(rows: Iterator[tuple], schema: pa.Schema, per_batch: int = 1000) -> Iterator[pa.RecordBatch]:
    """Collect tuples into record batches of at most ``per_batch`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= per_batch:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def map_rows(df: DataFrame, fn: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str,
             per_batch: int = 1000) -> DataFrame:
    """``df.mapInArrow`` with a function from an iterator of row tuples to an iterator of row tuples.

    Rows turn into Python objects ``per_batch`` at a time.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches):
        parts = (b.slice(at, per_batch) for b in batches for at in range(0, b.num_rows, per_batch))
        rows = (row for part in parts for row in zip(*(c.to_pylist() for c in part.columns)))
        return rows_to_batches(fn(rows), arrow, per_batch)

    return map_batches(df, run, schema)
