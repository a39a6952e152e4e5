"""Forecasts of each sensor's level for the next 24 hours.

Several simple forecasts are tried on the last day that is known. The one with
the least mean error there is used for the day ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = 3600
HOURS = 24
# Days after which a reading counts half in a recent mean.
HALF_LIVES = {"mean_of_days": 1, "mean_of_weeks": 7}
# An hour of the day departs from the sensor's mean as if this many further readings lay on the mean.
PRIOR_READINGS = 20
FORECASTS = ("mean", "latest", *HALF_LIVES, "by_hour")


def all_forecasts(past: DataFrame, start: int) -> DataFrame:
    """``id, hour_ts`` and one column for each of ``FORECASTS``, for the 24 hours from ``start`` (epoch seconds).

    ``past`` has ``seq, id, ts, vc, pt`` of readings that arrived before
    ``start``. Sums per sensor and hour of the day are all that is shuffled.
    """
    hour = F.pmod(F.floor(F.col("ts") / HOUR), F.lit(HOURS))
    age = (start - F.unix_micros("pt") / 1_000_000) / 86_400
    # beyond 60 half-lives a reading counts as next to nothing, but not as nothing
    weights = {name: F.pow(F.lit(2.0), -F.least(age / days, F.lit(60.0))) for name, days in HALF_LIVES.items()}
    by_hour = past.groupBy("id", hour.alias("hour")).agg(
        F.count("*").alias("n"), F.sum("vc").alias("total"), F.max(F.struct("ts", "seq", "vc")).alias("latest"),
        *[F.sum(w).alias(f"w_{name}") for name, w in weights.items()],
        *[F.sum(w * F.col("vc")).alias(f"t_{name}") for name, w in weights.items()])
    sensors = by_hour.groupBy("id").agg(
        (F.sum("total") / F.sum("n")).alias("mean"), F.max("latest")["vc"].cast("double").alias("latest"),
        *[(F.sum(f"t_{name}") / F.sum(f"w_{name}")).alias(name) for name in weights],
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("n", "total")))).alias("hours"))
    ahead = sensors.select("*", F.explode(F.sequence(F.lit(start), F.lit(start + (HOURS - 1) * HOUR), F.lit(HOUR))).alias("hour_ts"))
    same = F.try_element_at("hours", F.pmod(F.floor(F.col("hour_ts") / HOUR), F.lit(HOURS)))
    n, total = (F.coalesce(same[c], F.lit(0)) for c in ("n", "total"))
    return ahead.withColumn("by_hour", (total + PRIOR_READINGS * F.col("mean")) / (n + PRIOR_READINGS)) \
        .select("id", F.col("hour_ts").cast("long").alias("hour_ts"), *FORECASTS)


def hourly_means(readings: DataFrame) -> DataFrame:
    """``id, hour_ts, actual``: the mean level of each sensor's readings by hour of event time."""
    hour = F.try_subtract("ts", F.pmod("ts", F.lit(HOUR)))
    return readings.groupBy("id", hour.alias("hour_ts")).agg(F.avg("vc").alias("actual"))


def next_day(readings: DataFrame, start: int) -> DataFrame:
    """``id, hour_ts, forecast, actual`` for every sensor that reported before ``start``, and 24 hours from then on.

    ``readings`` are distinct and have levels. Only those that arrived before
    ``start`` shape the forecast; later ones give ``actual``, null for hours without any.
    """
    def arrived(low: int | None, high: int | None) -> DataFrame:
        rows = readings if low is None else readings.where(F.col("pt") >= F.timestamp_seconds(F.lit(low)))
        return rows if high is None else rows.where(F.col("pt") < F.timestamp_seconds(F.lit(high)))

    def error(name: str) -> Column:
        return F.avg(F.abs(F.col(name) - F.col("actual"))).alias(name)

    day_before = start - HOURS * HOUR
    tried = all_forecasts(arrived(None, day_before), day_before).join(hourly_means(arrived(day_before, start)), ["id", "hour_ts"])
    errors = tried.agg(*[error(name) for name in FORECASTS]).first().asDict()
    # with less than two days of readings nothing could be tried: the mean is used
    best = min(FORECASTS, key=lambda name: float("inf") if errors[name] is None else errors[name])
    return all_forecasts(arrived(None, start), start).join(hourly_means(arrived(start, None)), ["id", "hour_ts"], "left") \
        .select("id", "hour_ts", F.round(best, 6).alias("forecast"), "actual")
