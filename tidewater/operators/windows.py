"""Time windows and sessions, per key or across all keys.

Time windows are epoch-aligned and half-open, ``[start, start + size)``; with a
slide each row falls in ``size / slide`` windows; empty windows emit nothing.
They are plain ``groupBy(window(...), key)`` aggregates, so Spark adds a
map-side partial aggregate and a hot key costs no more than any other.

Sessions are computed with the chunked scan instead of ``session_window``
(which sorts each key in one task): a row starts a new session when it begins
after every earlier span of its key has ended; the session of a row is the
latest start at or before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, keyed_scan


def _interval(seconds: int | str) -> str:
    return f"{seconds} seconds" if isinstance(seconds, int) else seconds


def windowed(df: DataFrame, time_col: str | Column, keys: Sequence[str], aggs: Sequence[Column],
             size: int | str = 10, slide: int | str | None = None) -> DataFrame:
    """Aggregate ``aggs`` per ``keys`` and time window: ``keys, window_start, window_end, aggs``."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    w = F.window(t, _interval(size), _interval(slide)) if slide else F.window(t, _interval(size))
    g = df.groupBy(*keys, w.alias("_w")).agg(*aggs)
    rest = [c for c in g.columns if c not in (*keys, "_w")]
    return g.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *rest)


def count_and_sum(level: str = "vc") -> list[Column]:
    """``n`` rows and 64-bit ``vc_sum``."""
    return [F.count(F.lit(1)).alias("n"), F.sum(F.col(level).cast("long")).alias("vc_sum")]


def count_only() -> list[Column]:
    return [F.count(F.lit(1)).alias("n")]


def reduce_with_stamp(level: str = "vc") -> list[Column]:
    """Pairwise reduction of a window: summed level; a one-row window keeps its own ``ts``
    (seconds), a larger one is stamped with the epoch milliseconds of its latest arrival."""
    n = F.count(F.lit(1))
    return [F.when(n == 1, F.min("ts")).otherwise(F.unix_millis(F.max("pt"))).alias("ts"),
            F.sum(F.col(level).cast("long")).alias("vc_sum")]


def buffered(cols: Sequence[str] = ("seq", "ts", "vc")) -> list[Column]:
    """Row count and every row of the window as a struct, ordered by the first column."""
    return [F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list(F.struct(*cols))).alias("readings")]


def sessions(r: DataFrame, gap_micros: Column, keys: Sequence[str] = ("id",),
             extra: Sequence[Column] = ()) -> DataFrame:
    """Merge each key's spans ``[pt, pt + gap)`` that overlap or touch, in arrival order.

    ``r`` must carry the scan chunk column and be partitioned by (keys, chunk).
    Returns one row per session: keys, session_start (first pt), session_end
    (latest span end), n and any ``extra`` aggregates.
    """
    keys = list(keys)
    start_us = F.unix_micros(F.col("pt"))
    spans = r.withColumn("_s", start_us).withColumn("_e", start_us + gap_micros)
    reach = keyed_scan(spans, keys, ["seq"], [Agg("_reach", "max", F.col("_e"), inclusive=False)], keep_chunk=True)
    starts = reach.withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("_s") > F.col("_reach")), F.col("_s")))
    labelled = keyed_scan(starts, keys, ["seq"], [Agg("_sid", "last", F.col("_new"))])
    g = labelled.groupBy(*keys, "_sid").agg(F.min("_s").alias("_first"), F.max("_e").alias("_end"),
                                             F.count(F.lit(1)).alias("n"), *extra)
    rest = [c for c in g.columns if c not in (*keys, "_sid", "_first", "_end", "n")]
    return g.select(*keys, F.timestamp_micros("_first").alias("session_start"),
                    F.timestamp_micros("_end").alias("session_end"), "n", *rest)
