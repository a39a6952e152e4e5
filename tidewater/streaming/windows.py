"""Streaming time windows and sessions with Spark's event-time watermark.

These are the structured-streaming forms of the window jobs: state per open
window, evicted once the watermark (``max event time seen - delay``, advanced
per micro-batch) passes the window end, and rows behind the watermark
dropped. Results are appended once per window when it closes. Spark's
watermark moves per micro-batch, so a row is judged late against earlier
micro-batches only; the per-arrival model of the batch lateness jobs is kept
by :mod:`tidewater.streaming.topn` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_windows(stream: DataFrame, keys: Sequence[str], aggs: Sequence[Column], size: int = 10,
                  slide: int | None = None, delay_seconds: int = 3, ts_col: str = "ts",
                  distinct_on: str | None = "seq") -> DataFrame:
    """Per key and event-time window (``ts`` seconds), ``aggs`` appended when the window closes.

    Repeated arrivals (same ``distinct_on``) are dropped while within the
    watermark, so the de-duplication state is evicted with the windows.
    """
    s = stream.withColumn("et", F.timestamp_seconds(F.col(ts_col))).withWatermark("et", f"{delay_seconds} seconds")
    if distinct_on:
        s = s.dropDuplicatesWithinWatermark([distinct_on])
    w = F.window("et", f"{size} seconds", f"{slide} seconds") if slide else F.window("et", f"{size} seconds")
    g = s.groupBy(*keys, w.alias("_w")).agg(*aggs)
    rest = [c for c in g.columns if c not in (*keys, "_w")]
    return g.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *rest)


def arrival_sessions(stream: DataFrame, gap_seconds: int = 5, key: str = "id",
                     aggs: Sequence[Column] = ()) -> DataFrame:
    """Per key, sessions of arrival time (``pt``) closed by ``gap_seconds`` of silence."""
    s = stream.withWatermark("pt", f"{gap_seconds} seconds")
    g = s.groupBy(key, F.session_window("pt", f"{gap_seconds} seconds").alias("_s")).agg(
        F.count(F.lit(1)).alias("n"), *aggs)
    rest = [c for c in g.columns if c not in (key, "_s")]
    return g.select(key, F.col("_s.start").alias("session_start"), F.col("_s.end").alias("session_end"), *rest)


def arrival_sessions_dynamic(stream: DataFrame, gap_seconds: Column, key: str = "id",
                             delay_seconds: int = 0) -> DataFrame:
    """Per key, arrival-time sessions whose gap (seconds) comes from each row; rows without a positive
    gap are left out. A session closes when the watermark passes its end."""
    s = stream.where(gap_seconds > 0).withWatermark("pt", f"{delay_seconds} seconds")
    gap = F.make_interval(secs=gap_seconds.cast("decimal(18,6)"))
    g = s.groupBy(key, F.session_window("pt", gap).alias("_s")).agg(F.count(F.lit(1)).alias("n"))
    return g.select(key, F.col("_s.start").alias("session_start"), F.col("_s.end").alias("session_end"), "n")
