"""Combining inputs: unions, co-mapped unions, joins and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) sent whole to every task; a bigger one is joined
# by a shuffle (with adaptive skew splitting) instead.
MAX_BROADCAST_ROWS = 2_000_000


def union_tagged(parts: Sequence[tuple[str, DataFrame, Column]], tag: str = "source",
                 value: str = "v", value_type: str = "int") -> DataFrame:
    """N-ary union of ``(tag value, frame, expression)``: each side is cast first; repeats kept."""
    out = None
    for name, df, expr in parts:
        side = df.select(F.lit(name).alias(tag), expr.cast(value_type).alias(value))
        out = side if out is None else out.unionByName(side)
    return out


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Many-to-many inner equi-join: every left row with every right row of its key."""
    return left.join(right, on=on, how="inner")


def lookup(df: DataFrame, table: DataFrame, left_key: str, right_key: str, columns: Sequence[str],
           max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join ``columns`` of ``table`` onto ``df`` where ``left_key`` equals ``right_key``.

    ``table`` is sent whole to every task only when it has at most
    ``max_broadcast_rows`` rows (one cheap count, answered from Parquet
    metadata); beyond that the join shuffles both sides. Unmatched rows get
    nulls. ``right_key`` must be unique in ``table``.
    """
    small = table.select(F.col(right_key).alias("__lookup_key"), *columns)
    if small.count() <= max_broadcast_rows:
        small = F.broadcast(small)
    joined = df.join(small, df[left_key] == small["__lookup_key"], "left")
    return joined.drop("__lookup_key")


def without_match_within(left: DataFrame, right: DataFrame, key: str, left_time: str,
                         right_time: str, within: int) -> DataFrame:
    """Left rows with no right row of the same key in ``[left_time, left_time + within)``.

    An anti-join with an equi-key and a range condition: Spark plans it as a
    sort-merge (or broadcast) join on the key, checking the range per pair.
    """
    l, r = left.alias("l"), right.alias("r")
    cond = ((F.col(f"l.{key}") == F.col(f"r.{key}"))
            & (F.col(f"r.{right_time}") >= F.col(f"l.{left_time}"))
            & (F.col(f"r.{right_time}") < F.col(f"l.{left_time}") + F.lit(within)))
    return l.join(r, cond, "left_anti")
