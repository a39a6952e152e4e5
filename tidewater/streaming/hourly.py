"""A table of hourly water levels that late readings correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.ingest import parse_reading_lines
from tidewater.streaming import runner
from tidewater.streaming.tables import BatchTable, new_arrivals, range_slot, remember_arrivals, touched_slots

HOUR = 3600
DAY = 24 * HOUR
_READING = "struct<ts: bigint, seq: bigint, vc: int>"
HOURS = f"id string, hour_ts long, n long, first {_READING}, last {_READING}, vc_min int, vc_max int, vc_sum long"


def hours_of(readings: DataFrame) -> DataFrame:
    """One row per sensor and hour of event time, in a form that further rows can be merged into."""
    reading = F.struct("ts", "seq", "vc")
    # the first hour of 64-bit seconds begins before their range
    hour = F.try_subtract("ts", F.pmod("ts", F.lit(HOUR)))
    return readings.groupBy("id", hour.alias("hour_ts")).agg(
        F.count("*").alias("n"), F.min(reading).alias("first"), F.max(reading).alias("last"), F.min("vc").alias("vc_min"),
        F.max("vc").alias("vc_max"), F.sum("vc").alias("vc_sum"))


def merged(hours: DataFrame) -> DataFrame:
    """Rows of the same sensor and hour as one."""
    return hours.groupBy("id", "hour_ts").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"), F.min("vc_min").alias("vc_min"),
        F.max("vc_max").alias("vc_max"), F.sum("vc_sum").alias("vc_sum"))


def keep_hours(spark: SparkSession, lines: DataFrame, out: str, available_now: bool = True,
               trigger_seconds: float = 2.0) -> DataFrame:
    """Parse a stream of reading lines (``seq, pt, gateway, line``) into the hourly table at ``out``; returns the table.

    A micro-batch rewrites just the days that its readings fall in. Lines
    that do not parse go to ``<out>/quarantine`` with their error. Run again
    with the same ``out`` to go on after a stop.
    """
    seen = BatchTable(spark, f"{out}/seen", "seq long")
    table = BatchTable(spark, f"{out}/hours", HOURS)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_reading_lines(new_arrivals(seen, batch.select("seq", "pt", "gateway", "line"), batch_id),
                                     keep=("seq", "pt", "gateway", "line")).persist()
        try:
            parsed.where("error IS NOT NULL").select("seq", "pt", "gateway", "line", "error") \
                .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
            slot = range_slot(F.col("hour_ts"), DAY)
            new = hours_of(parsed.where("error IS NULL")).persist()
            slots = touched_slots(new.select(slot))
            table.write(merged(new.unionByName(table.read(batch_id, slots))).select("*", slot), batch_id, replace=True, slots=slots)
            new.unpersist()
            remember_arrivals(seen, parsed, batch_id)
        finally:
            parsed.unpersist()

    runner.run_each_batch(lines, write, f"{out}/checkpoint", available_now, trigger_seconds)
    return table.read().select("id", "hour_ts", "n", F.col("first.vc").alias("vc_first"), F.col("last.vc").alias("vc_last"),
                               "vc_min", "vc_max", (F.col("vc_sum") / F.col("n")).alias("vc_avg"))
