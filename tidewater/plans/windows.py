"""Windowed aggregation jobs: event-time and arrival-time windows, sessions.

Readings are taken once per distinct arrival with a level; event time is
``ts`` (seconds) and arrival time is ``pt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import combine, windows
from tidewater.operators.running import keyed_input
from tidewater.session import configure
from tidewater.sources.tables import event_time, keyed_readings, read_table


def _readings(spark, base_dir, *extra):
    configure(spark)
    return keyed_readings(read_table(spark, base_dir, "readings"), *extra)


def window_tumbling_event(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Per sensor and tumbling event-time window: readings and summed level (late rows count too)."""
    r = _readings(spark, base_dir)
    return windows.windowed(r, event_time("ts"), ["id"], windows.count_and_sum(), size)


def window_sliding_event(spark: SparkSession, base_dir: str, size: int = 10, slide: int = 5) -> DataFrame:
    """Per sensor and sliding event-time window: readings."""
    r = _readings(spark, base_dir)
    return windows.windowed(r, event_time("ts"), ["id"], windows.count_only(), size, slide)


def window_all(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """All sensors together per tumbling event-time window: readings, summed and highest level."""
    r = _readings(spark, base_dir)
    return windows.windowed(r, event_time("ts"), [], windows.count_and_sum() + [F.max("vc").alias("vc_max")], size)


def window_tumbling_arrival(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Per sensor and tumbling arrival-time window (``pt``): readings and summed level."""
    r = _readings(spark, base_dir, "pt")
    return windows.windowed(r, "pt", ["id"], windows.count_and_sum(), size)


def window_sliding_arrival(spark: SparkSession, base_dir: str, size: int = 10, slide: int = 5) -> DataFrame:
    """Per sensor and sliding arrival-time window: readings."""
    r = _readings(spark, base_dir, "pt")
    return windows.windowed(r, "pt", ["id"], windows.count_only(), size, slide)


def window_reduce(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Per sensor and tumbling arrival-time window, readings reduced pairwise: time stamp and summed level."""
    r = _readings(spark, base_dir, "pt")
    return windows.windowed(r, "pt", ["id"], windows.reduce_with_stamp(), size)


def window_aggregate(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Per sensor and tumbling arrival-time window: the incremental level sum, as text."""
    r = _readings(spark, base_dir, "pt")
    return windows.windowed(r, "pt", ["id"], [F.sum(F.col("vc").cast("long")).cast("string").alias("result")], size)


def window_process(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Per sensor and tumbling arrival-time window: bounds, row count and every reading, by seq."""
    r = _readings(spark, base_dir, "pt")
    return windows.windowed(r, "pt", ["id"], windows.buffered(), size)


def window_aggregate_bounds(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Per sensor and tumbling arrival-time window: level sum labelled with key, bounds and true count."""
    r = _readings(spark, base_dir, "pt")
    return windows.windowed(r, "pt", ["id"], [F.sum(F.col("vc").cast("long")).alias("vc_sum"),
                                              F.count(F.lit(1)).alias("n")], size)


def site_window_levels(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Readings enriched with their site, aggregated per site and tumbling event-time window.

    Unregistered ids form the null-site group.
    """
    r = _readings(spark, base_dir)
    sensors = read_table(spark, base_dir, "sensors")
    enriched = combine.lookup(r, sensors, "id", "sensor_id", ["site"])
    return windows.windowed(enriched, event_time("ts"), ["site"],
                            windows.count_and_sum() + [F.max("vc").alias("vc_max")], size)


def window_session(spark: SparkSession, base_dir: str, gap: float = 5, width: int | None = None) -> DataFrame:
    """Per sensor, arrival-time sessions: readings closer than ``gap`` seconds (or exactly ``gap``) share one."""
    configure(spark)
    r = keyed_input(read_table(spark, base_dir, "readings"), cols=("seq", "id", "ts", "vc", "pt"), width=width)
    s = windows.sessions(r, F.lit(int(gap * 1_000_000)), extra=[F.sum(F.col("vc").cast("long")).alias("vc_sum")])
    return s.select("id", "session_start", "session_end", "n", "vc_sum")


def window_session_dynamic(spark: SparkSession, base_dir: str, gap: str | Column = "ts",
                           width: int | None = None) -> DataFrame:
    """Per sensor, arrival-time sessions whose gap is taken from each reading.

    ``gap`` is an expression over seq, id, ts, vc and pt giving seconds. Spans
    ``[pt, pt + gap)`` merge transitively; rows without a positive gap are left out.
    """
    configure(spark)
    seconds = F.expr(gap) if isinstance(gap, str) else gap
    r = keyed_input(read_table(spark, base_dir, "readings").where(seconds > 0),
                    cols=("seq", "id", "ts", "vc", "pt"), width=width)
    micros = (seconds * F.lit(1_000_000)).cast("long")
    return windows.sessions(r, micros).select("id", "session_start", "session_end", "n")
