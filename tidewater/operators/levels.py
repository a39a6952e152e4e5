"""Levels over time instead of by reading: how long each level held, and what follows from that.

A sensor that reports often would weigh more in an average over its readings.
Here a level holds from its reading until the sensor's next one, but no longer
than a set time; then it is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.combine import lookup
from tidewater.operators.scan import DEFAULT_ROWS_PER_CHUNK, Agg, chunk_width, keyed_scan, with_chunk

DAY = 86_400
LAST_SECOND = 2 ** 63 - 1


def _after(ts: str | Column, seconds: int) -> Column:
    """``seconds`` after ``ts``, or the last second that 64 bits hold."""
    return F.coalesce(F.try_add(ts, F.lit(seconds)), F.lit(LAST_SECOND))


def held_levels(readings: DataFrame, hold: int, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``id, ts, until, vc``: each level with the seconds ``[ts, until)`` in which it held, ``hold`` at most.

    ``readings`` have ``seq, id, ts, vc``. Those without a level are left out;
    of several readings of a sensor in one second the one with the highest
    ``seq`` counts, so repeats don't matter. A sensor with very many readings
    is spread over tasks.
    """
    known = readings.where("vc IS NOT NULL")
    latest = known.groupBy("id", "ts").agg(F.max_by("vc", "seq").alias("vc"))
    chunks = with_chunk(latest, "ts", width=chunk_width(known, "ts", rows_per_chunk))
    following = Agg("next_ts", "last", F.col("ts"), inclusive=False)
    return keyed_scan(chunks, ["id"], ["ts"], [following], descending=True) \
        .select("id", "ts", F.least("next_ts", _after("ts", hold)).alias("until"), "vc")


def alarm_levels(sensors: DataFrame) -> DataFrame:
    """``sensor_id, site, alarm_level`` of the sensors that have one."""
    return sensors.where("alarm_level IS NOT NULL").select("sensor_id", "site", "alarm_level")


def daily_levels(held: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per sensor and UTC day: seconds with a level, their mean and highest level, seconds above the alarm level.

    ``above_s`` is null for sensors without an alarm level. A level held past
    midnight counts on both days.
    """
    def day(ts: Column) -> Column:
        return F.try_subtract(ts, F.pmod(ts, F.lit(DAY)))

    parts = lookup(held, alarm_levels(sensors), "id", "sensor_id", ["alarm_level"]).select(
        "*", F.explode(F.sequence(day(F.col("ts")), day(F.col("until") - 1), F.lit(DAY).cast("long"))).alias("day_ts"))
    seconds = F.least("until", _after("day_ts", DAY)) - F.greatest("ts", "day_ts")
    above = F.when(F.col("vc") > F.col("alarm_level"), F.col("seconds")).when(F.col("alarm_level").isNotNull(), 0)
    return parts.withColumn("seconds", seconds).groupBy("id", "day_ts").agg(
        F.sum("seconds").alias("covered_s"), (F.sum(F.col("seconds") * F.col("vc")) / F.sum("seconds")).alias("level_avg"),
        F.max("vc").alias("level_max"), F.sum(above).alias("above_s"))


def times_above(held: DataFrame, sensors: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``site, id, ts, until, before``: seconds in which a sensor stood above its alarm level.

    ``before`` is the end of the sensor's row before, null for its first one.
    """
    above = lookup(held, alarm_levels(sensors), "id", "sensor_id", ["site", "alarm_level"]).where("vc > alarm_level")
    return keyed_scan(with_chunk(above.select("site", "id", "ts", "until"), "ts", rows_per_chunk=rows_per_chunk), ["id"], ["ts"],
                      [Agg("before", "last", F.col("until"), inclusive=False)])


def flood_periods(above: DataFrame, quorum: int, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Periods in which ``quorum`` sensors of a site or more stood above their alarm levels at once.

    ``above`` comes from :func:`times_above`; it is read several times, so
    store it. One row per period: ``site, start_ts, end_ts, peak_sensors, sensors``.

    A running count of sensors per site finds the periods. Their distinct
    sensors are those above at the start, and each that rises later for the
    first time since the start. So sensors are never paired with periods.
    """
    change = F.explode(F.array(F.struct(F.col("ts"), F.lit(1).alias("by")), F.struct(F.col("until").alias("ts"), F.lit(-1).alias("by"))))
    changes = above.select("site", change.alias("c")).groupBy("site", "c.ts").agg(F.sum("c.by").alias("by"))
    width = chunk_width(above, "ts", rows_per_chunk)
    counted = keyed_scan(with_chunk(changes, "ts", width=width), ["site"], ["ts"], [Agg("now", "sum", F.col("by"))], keep_chunk=True)
    begins = (F.col("now") >= quorum) & (F.col("now") - F.col("by") < quorum)
    marked = keyed_scan(counted, ["site"], ["ts"], [Agg("start", "last", F.when(begins, F.struct("ts", "now")))]) \
        .where("start IS NOT NULL")
    periods = marked.groupBy("site", "start").agg(F.min(F.when(F.col("now") < quorum, F.col("ts"))).alias("end_ts"),
                                                  F.max("now").alias("peak_sensors"))
    rises = above.where("before IS NULL OR before < ts").select("site", "ts", "before")
    joined = rises.join(marked.where(F.col("now") >= quorum).select("site", "ts", "start"), ["site", "ts"]) \
        .where("ts > start.ts AND (before IS NULL OR before <= start.ts)").groupBy("site", "start").agg(F.count("*").alias("later"))
    return periods.join(joined, ["site", "start"], "left").select(
        "site", F.col("start.ts").alias("start_ts"), "end_ts", "peak_sensors",
        (F.col("start.now") + F.coalesce("later", F.lit(0))).alias("sensors"))
