"""Reports over stored readings: daily levels, floods, outliers and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import forecast, levels, outliers
from tidewater.operators.combine import lookup
from tidewater.session import configure, job_dir
from tidewater.sources.tables import arrivals, keyed_readings, read_table


def _written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` stored at ``path`` and read back, for steps that read them several times."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def daily_level_report(spark: SparkSession, base_dir: str, hold: int = 21_600) -> DataFrame:
    """Each sensor's average and highest level per UTC day, weighted by time, and the seconds above its alarm level."""
    held = levels.held_levels(read_table(configure(spark), base_dir, "readings"), hold)
    return levels.daily_levels(held, read_table(spark, base_dir, "sensors")).select(
        "id", "day_ts", "covered_s", "level_avg", "level_max", "above_s")


def site_flood_periods(spark: SparkSession, base_dir: str, quorum: int = 3, hold: int = 21_600) -> DataFrame:
    """Periods in which ``quorum`` sensors of one site or more stand above their alarm levels at once."""
    out = job_dir(configure(spark), "site_flood_periods")
    held = levels.held_levels(read_table(spark, base_dir, "readings"), hold)
    above = _written(levels.times_above(held, read_table(spark, base_dir, "sensors")), f"{out}/above")
    return levels.flood_periods(above, quorum)


def outlier_readings(spark: SparkSession, base_dir: str, factor: float = 6) -> DataFrame:
    """Readings farther from their sensor's median level than ``factor`` times the median distance from it.

    All other readings go to the clean table ``<run folder>/readings/outlier=false``,
    those without a level included.
    """
    out = job_dir(configure(spark), "outlier_readings")
    readings = read_table(spark, base_dir, "readings")
    counts = _written(outliers.level_counts(arrivals(readings, "id", "vc")), f"{out}/counts")
    usual = _written(outliers.usual_levels(counts), f"{out}/usual")
    far = F.abs(F.col("vc") - F.col("usual")) > factor * F.col("spread")
    judged = lookup(arrivals(readings, *readings.columns), usual, "id", "id", ["usual", "spread"]) \
        .withColumn("outlier", F.coalesce(far, F.lit(False)))
    judged.write.partitionBy("outlier").parquet(f"{out}/readings")
    return spark.read.schema(judged.schema).parquet(f"{out}/readings").where("outlier").select("seq", "id", "ts", "vc", "usual", "spread")


def level_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sensor's level forecast for each of the 24 hours before the last arrival, from older readings, with what came."""
    readings = read_table(configure(spark), base_dir, "readings")
    last = readings.agg(F.unix_seconds(F.max("pt"))).first()[0] or 0
    start = last - forecast.HOURS * forecast.HOUR
    return forecast.next_day(keyed_readings(readings, "pt"), start - start % forecast.HOUR)
