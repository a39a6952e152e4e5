"""Skew-safe ordered scans: running aggregates per key in arrival order.

A running value (sum so far, previous reading, highest so far ...) is a prefix
scan over a key's rows in order. ``Window.partitionBy(key).orderBy(seq)`` does
this in one task per key, so a hot key holding a third of all rows becomes a
single straggler task that sorts a third of the data.

The scan here splits every key into *chunks* of the ordering (ranges of
``seq``), so no task holds more than one chunk of one key:

1. within each ``(key, chunk)`` a window computes the local running value;
2. a ``groupBy(key, chunk)`` (partial aggregation, tiny shuffle) summarises
   every chunk;
3. a window over the small summary table gives each chunk the *carry*, the
   aggregate of all earlier chunks of its key;
4. the carry is joined back and combined with the local value.

Only associative aggregates are offered (sum, count, min, max, first, last),
which is what makes the carry exact. The summary table has one row per
non-empty ``(key, chunk)``, at most ``1 / rows_per_chunk`` of the input per key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
DEFAULT_ROWS_PER_CHUNK = 2_000_000


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``name`` = ``kind`` of ``expr`` over the key's rows so far.

    ``inclusive=False`` leaves out the current row (so ``last`` gives the
    previous row's value, like ``lag``).
    Kinds: ``sum``, ``count``, ``min``, ``max``, ``first`` (value at the key's
    first row) and ``last`` (latest non-null value).
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


def chunk_width(df: DataFrame, order_col: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                min_chunks: int = 1) -> int:
    """Width of ``order_col`` ranges holding about ``rows_per_chunk`` rows each, in ``min_chunks`` ranges at least.

    One small aggregate (min, max, count of one column) sized from the data, so
    chunks stay bounded however the input grows.
    """
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    if not n or lo is None:
        return 1
    chunks = max(1, min_chunks, math.ceil(n / rows_per_chunk))
    return max(1, (int(hi) - int(lo)) // chunks + 1)


def with_chunk(df: DataFrame, order_col: str = "seq", width: int | None = None,
               rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, name: str = CHUNK) -> DataFrame:
    """Add the chunk number ``order_col div width`` (monotone in ``order_col``).

    ``width`` None sizes chunks from the data (:func:`chunk_width`).
    """
    if width is None:
        width = chunk_width(df, order_col, rows_per_chunk)
    return df.withColumn(name, F.expr(f"`{order_col}` div {int(width)}"))


def _local(a: Agg, frame) -> Column:
    e = a.expr
    fn = {
        "sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "first": F.first,
        "last": lambda x: F.last(x, ignorenulls=True),
    }[a.kind]
    return fn(e).over(frame)


def _summary(a: Agg, order_key: Column, descending: bool) -> Column:
    """Aggregate of one whole chunk, read in scan direction."""
    e = a.expr
    if a.kind == "sum":
        return F.sum(e)
    if a.kind == "count":
        return F.count(e)
    if a.kind == "min":
        return F.min(e)
    if a.kind == "max":
        return F.max(e)
    if a.kind == "first":
        return (F.max_by if descending else F.min_by)(e, order_key)
    # last non-null in scan direction
    keyed = F.when(e.isNotNull(), order_key)
    return (F.min_by if descending else F.max_by)(e, keyed)


def _carry(a: Agg, s: Column, frame) -> Column:
    fn = {
        "sum": F.sum, "count": F.sum, "min": F.min, "max": F.max, "first": F.first,
        "last": lambda x: F.last(x, ignorenulls=True),
    }[a.kind]
    return fn(s).over(frame)


def _combine(a: Agg, carry: Column, local: Column, has_prev: Column) -> Column:
    if a.kind in ("sum", "count"):
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if a.kind == "min":
        return F.least(carry, local)
    if a.kind == "max":
        return F.greatest(carry, local)
    if a.kind == "first":
        return F.when(has_prev, carry).otherwise(local)
    return F.coalesce(local, carry)


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               aggs: Sequence[Agg], chunk: Sequence[str] = (CHUNK,),
               descending: bool = False, keep_chunk: bool = False) -> DataFrame:
    """Add one column per ``Agg``: its running value per ``keys`` in ``order``.

    ``df`` must carry the chunk column(s) ``chunk``, monotone in ``order`` (see
    :func:`with_chunk`). With ``descending=True`` the scan runs from the end
    (so ``last`` with ``inclusive=False`` is the *next* row's value). Keys must
    be non-null. With no keys the scan is global over the whole ordering; its
    carry window then runs over the chunk summaries only.
    """
    keys, chunk = list(keys), list(chunk)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_cols = [c.desc() for c in order_cols] if descending else [c.asc() for c in order_cols]
    part = keys + chunk

    w_local = Window.partitionBy(*part).orderBy(*sort_cols)
    # one select, so that all running values share one window operator
    local = df.select("*", *[
        _local(a, w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow if a.inclusive else -1))
        .alias(f"_l_{a.name}") for a in aggs])

    order_key = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    summary = df.groupBy(*part).agg(
        *[_summary(a, order_key, descending).alias(f"_s_{a.name}") for a in aggs]
    )
    chunk_sort = [F.col(c).desc() for c in chunk] if descending else [F.col(c).asc() for c in chunk]
    w_carry = Window.partitionBy(*keys).orderBy(*chunk_sort).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part,
        F.count(F.lit(1)).over(w_carry).alias("_c__prev"),
        *[_carry(a, F.col(f"_s_{a.name}"), w_carry).alias(f"_c_{a.name}") for a in aggs],
    )
    out = local.join(carry, on=part, how="left")
    has_prev = F.coalesce(F.col("_c__prev"), F.lit(0)) > 0
    out = out.withColumns({a.name: _combine(a, F.col(f"_c_{a.name}"), F.col(f"_l_{a.name}"), has_prev) for a in aggs})
    drop = [f"_l_{a.name}" for a in aggs] + [f"_c_{a.name}" for a in aggs] + ["_c__prev"]
    if not keep_chunk:
        drop += chunk
    return out.drop(*drop)
