"""Keyed-state jobs: per-sensor running values in arrival order.

Readings are taken once per distinct arrival, rows with a null level left out,
keys compared exactly, ordered by ``seq``. ``width`` (seq units per chunk) is
sized from the data when omitted; see :mod:`tidewater.operators.scan`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import running
from tidewater.operators.transform import tokens
from tidewater.session import configure
from tidewater.sources.tables import read_table


def _keyed(spark, base_dir, cols=("seq", "id", "ts", "vc"), keys=("id",), width=None):
    configure(spark)
    return running.keyed_input(read_table(spark, base_dir, "readings"), keys=keys, cols=cols, width=width)


def running_min(spark: SparkSession, base_dir: str, width: int | None = None) -> DataFrame:
    """Per sensor at each reading: the lowest level so far, with the time of the sensor's first reading."""
    return running.running_extreme(_keyed(spark, base_dir, width=width), "min")


def running_max(spark: SparkSession, base_dir: str, width: int | None = None) -> DataFrame:
    """Per sensor at each reading: the highest level so far, with the time of the sensor's first reading."""
    return running.running_extreme(_keyed(spark, base_dir, width=width), "max")


def running_max_by(spark: SparkSession, base_dir: str, width: int | None = None) -> DataFrame:
    """Per sensor at each reading: the reading holding the highest level so far (earliest on ties)."""
    return running.running_max_by(_keyed(spark, base_dir, width=width))


def running_reduce(spark: SparkSession, base_dir: str, width: int | None = None) -> DataFrame:
    """Per sensor, readings folded into (latest time, summed level)."""
    out = running.running_totals(_keyed(spark, base_dir, width=width))
    return out.select("seq", "id", "ts", "vc_sum")


def running_sum(spark: SparkSession, base_dir: str, width: int | None = None) -> DataFrame:
    """Per sensor at each reading: the sum of levels so far (64-bit)."""
    return running.running_totals(_keyed(spark, base_dir, width=width)).select("seq", "id", "vc_sum")


def running_avg(spark: SparkSession, base_dir: str, width: int | None = None) -> DataFrame:
    """Per sensor at each reading: the average level so far."""
    out = running.running_totals(_keyed(spark, base_dir, width=width), with_count=True)
    return out.select("seq", "id", (F.col("vc_sum").cast("double") / F.col("n")).alias("vc_avg"))


def jump_alerts(spark: SparkSession, base_dir: str, limit: int = 10, width: int | None = None) -> DataFrame:
    """Readings whose level jumps by more than ``limit`` from the sensor's previous reading (0 before the first)."""
    return running.jump_alerts(_keyed(spark, base_dir, width=width), limit)


def jump_alerts_ttl(spark: SparkSession, base_dir: str, limit: int = 10, ttl: float = 10,
                    width: int | None = None) -> DataFrame:
    """Jump alerts whose remembered level expires after ``ttl`` seconds of arrival-time silence."""
    r = _keyed(spark, base_dir, cols=("seq", "id", "ts", "vc", "pt"), width=width)
    return running.jump_alerts(r, limit, ttl_seconds=ttl)


def running_histogram(spark: SparkSession, base_dir: str, width: int | None = None) -> DataFrame:
    """Per sensor at each reading: how often its level has occurred so far."""
    return running.running_histogram(_keyed(spark, base_dir, keys=("id", "vc"), width=width))


def running_top_values(spark: SparkSession, base_dir: str, k: int = 3, width: int | None = None) -> DataFrame:
    """Per sensor at each reading: the ``k`` highest levels so far, descending, duplicates kept."""
    return running.running_top_values(_keyed(spark, base_dir, width=width), k)


def window_global_trigger(spark: SparkSession, base_dir: str, trigger: str | Column = "vc > 10",
                          width: int | None = None) -> DataFrame:
    """One endless window per sensor, its running count/sum/max emitted at readings for which ``trigger``
    (a condition on seq, id, ts, vc and pt) holds."""
    r = _keyed(spark, base_dir, cols=("seq", "id", "ts", "vc", "pt"), width=width)
    return running.trigger_emissions(r, F.expr(trigger) if isinstance(trigger, str) else trigger)


def window_count_tumbling(spark: SparkSession, base_dir: str, size: int = 5, width: int | None = None) -> DataFrame:
    """Per sensor, every consecutive ``size`` readings as one window; the incomplete tail is not emitted."""
    return running.count_windows(_keyed(spark, base_dir, width=width), size)


def window_count_sliding(spark: SparkSession, base_dir: str, size: int = 5, slide: int = 2,
                         width: int | None = None) -> DataFrame:
    """Per sensor, at every ``slide``-th reading, the aggregate of the last ``size`` readings at most."""
    return running.sliding_count_windows(_keyed(spark, base_dir, width=width), size, slide)


def timer_inactivity(spark: SparkSession, base_dir: str, timeout: float = 5, width: int | None = None) -> DataFrame:
    """Readings after which their sensor stays silent for ``timeout`` seconds of arrival time."""
    r = _keyed(spark, base_dir, cols=("seq", "id", "ts", "vc", "pt"), width=width)
    return running.inactivity_alerts(r, timeout)


def running_word_count(spark: SparkSession, base_dir: str, lines_per_chunk: int = 1_000_000) -> DataFrame:
    """At each word occurrence (path, line, position order), that word's count so far."""
    configure(spark)
    t = tokens(read_table(spark, base_dir, "word_lines")).withColumn("pos", F.col("pos").cast("int"))
    return running.running_word_counts(t, lines_per_chunk)
