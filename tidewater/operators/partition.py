"""Explicit redistribution of rows over partitions.

Each operator returns the rows with ``part``, the partition a row actually sits
in after the exchange (``spark_partition_id``), so placement can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_part(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.spark_partition_id())


def by_key(df: DataFrame, p: int, *keys: str) -> DataFrame:
    """Hash-partition on ``keys``: equal keys share one of ``p`` partitions."""
    return _with_part(df.repartition(p, *keys))


def by_function(df: DataFrame, p: int, target: Column) -> DataFrame:
    """Place each row in partition ``target`` (an integer expression), wrapped into ``0..p-1``.

    A user partitioner as a column expression: the row goes exactly where the
    expression says, with negative values wrapped as ``pmod`` does.
    """
    part = F.pmod(target, F.lit(p)).cast("int")
    return _with_part(df.repartitionById(p, part))


def by_seeded_hash(df: DataFrame, p: int, seed: int = 42, *cols: str) -> DataFrame:
    """Spread rows over ``p`` partitions by a seeded hash of ``cols`` (default: ``seq``).

    A pseudo-random choice per row that is a pure function of the row and the
    seed, so a retried task places every row exactly as before.
    """
    cols = cols or ("seq",)
    target = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return by_function(df, p, target)


def round_robin(df: DataFrame, p: int) -> DataFrame:
    """Deal rows round-robin over ``p`` partitions, removing any skew of the source.

    Spark sorts each input partition before dealing, so placement is repeatable
    on retry; partition sizes differ from the mean by at most the number of
    input partitions.
    """
    return _with_part(df.repartition(p))
