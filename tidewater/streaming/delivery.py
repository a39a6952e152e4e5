"""Delivering each reading of a topic once, however often producers sent it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.streaming import runner
from tidewater.streaming.tables import BatchTable, range_slot, touched_slots

READING = ["id", "ts", "vc"]
DAY = 86_400


def deliver_once(spark: SparkSession, records: DataFrame, out: str, available_now: bool = True,
                 trigger_seconds: float = 2.0) -> DataFrame:
    """Append each distinct valid reading of ``records`` (``id, ts, vc, pt, error``) to a table once; returns the table.

    The table itself tells what was delivered. It is cut by the day of the
    event time, which all repeats of a reading share, so a micro-batch looks
    only into the days that its own readings concern, however old the table.
    ``pt`` is the earliest time among a reading's records; records must come in
    that order. Run again with the same ``out`` to go on after a stop.
    """
    delivered = BatchTable(spark, f"{out}/delivered", "id string, ts long, vc int, pt timestamp")

    def write(batch: DataFrame, batch_id: int) -> None:
        readings = batch.where(F.col("error").isNull()).groupBy(*READING).agg(F.min("pt").alias("pt")) \
            .withColumn("slot", range_slot(F.col("ts"), DAY)).persist()
        try:
            known = delivered.read(batch_id, touched_slots(readings)).select(*READING)
            delivered.write(readings.join(known, READING, "left_anti").select(*READING, "pt", "slot"), batch_id)
        finally:
            readings.unpersist()

    runner.run_each_batch(records, write, f"{out}/checkpoint", available_now, trigger_seconds)
    return delivered.read()
