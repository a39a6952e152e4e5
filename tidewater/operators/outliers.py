"""Readings far from their sensor's usual level, by exact medians."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import DEFAULT_ROWS_PER_CHUNK, Agg, keyed_scan, with_chunk


def doubled_medians(counted: DataFrame, value: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``id, doubled``: twice the exact median of whole numbers, that is the sum of the middle two.

    ``counted`` has one row per ``id`` and ``value`` with its number of rows
    ``n``. Ranks come from a running sum of these, so no task holds all the
    values of a sensor.
    """
    ranked = keyed_scan(with_chunk(counted, value, rows_per_chunk=rows_per_chunk), ["id"], [value], [Agg("upto", "sum", F.col("n"))])
    middle = [F.min(F.when(F.col("upto") >= F.expr(rank), F.col(value))) for rank in ("(total + 1) div 2", "total div 2 + 1")]
    return ranked.join(counted.groupBy("id").agg(F.sum("n").alias("total")), "id").groupBy("id").agg(
        (middle[0] + middle[1]).alias("doubled"))


def level_counts(readings: DataFrame) -> DataFrame:
    """``id, vc, n``: how often each sensor reported each level; ``readings`` are distinct."""
    return readings.where("vc IS NOT NULL").groupBy("id", F.col("vc").cast("long").alias("vc")).agg(F.count("*").alias("n"))


def usual_levels(counts: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``id, usual, spread``: the median level, and the median distance from it.

    ``counts`` comes from :func:`level_counts`; it is read several times, so store it.
    """
    usual = doubled_medians(counts, "vc", rows_per_chunk)
    away = counts.join(usual, "id").groupBy("id", F.abs(2 * F.col("vc") - F.col("doubled")).alias("away")).agg(F.sum("n").alias("n"))
    spread = doubled_medians(away, "away", rows_per_chunk).select("id", (F.col("doubled") / 4).alias("spread"))
    return usual.select("id", (F.col("doubled") / 2).alias("usual")).join(spread, "id")
