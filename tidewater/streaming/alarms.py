"""Alarms for sensors that stay above their registered level, raised even while they are silent.

An episode starts when a sensor exceeds its alarm level and ends when it falls
back. Open episodes are kept between micro-batches. Arrival time is the clock
of all sensors together: each micro-batch looks through the open episodes and
raises those that are due by then, whether or not their sensor reported again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.combine import lookup
from tidewater.operators.scan import CHUNK, DEFAULT_ROWS_PER_CHUNK, Agg, keyed_scan, with_chunk
from tidewater.streaming import runner
from tidewater.streaming.carried import BEFORE_ALL
from tidewater.streaming.tables import SLOT, BatchTable, new_arrivals, read_batches, remember_arrivals

OPEN = "seq long, id string, since timestamp, peak int, raised boolean"
ALARMS = "seq long, id string, since timestamp, raised_at timestamp, peak int"


def episodes(readings: DataFrame, open_ones: DataFrame, hold_seconds: int,
             rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Episodes in ``readings`` (``seq, id, pt, vc, alarm_level``) or still open from before: the open ones' columns and ``ended``.

    An open episode stands before its sensor's new readings as a first one
    above the level. ``peak`` leaves out readings from ``hold_seconds`` on.
    """
    new = with_chunk(readings, rows_per_chunk=rows_per_chunk).select(
        CHUNK, "seq", "id", "pt", "vc", (F.col("vc") > F.col("alarm_level")).alias("over"), F.col("seq").alias("origin"),
        F.lit(False).alias("raised"))
    before = open_ones.select(F.lit(BEFORE_ALL).alias(CHUNK), F.lit(BEFORE_ALL).alias("seq"), "id", F.col("since").alias("pt"),
                              F.col("peak").alias("vc"), F.lit(True).alias("over"), F.col("seq").alias("origin"), "raised")
    marked = keyed_scan(new.unionByName(before), ["id"], ["seq"], [Agg("was_over", "last", F.col("over"), inclusive=False)],
                        keep_chunk=True)
    first = F.col("over") & ~F.coalesce("was_over", F.lit(False))
    begun = keyed_scan(marked, ["id"], ["seq"], [Agg("start", "last", F.when(first, F.struct("origin", "pt")))])
    due = F.col("start.pt") + F.make_dt_interval(secs=F.lit(hold_seconds))
    return begun.where("start IS NOT NULL").groupBy("id", "start").agg(
        F.max(F.when(F.col("over") & (F.col("pt") < due), F.col("vc"))).alias("peak"), F.max("raised").alias("raised"),
        F.min(F.when(~F.col("over"), F.col("pt"))).alias("ended")) \
        .select(F.col("start.origin").alias("seq"), "id", F.col("start.pt").alias("since"), "peak", "raised", "ended")


def sustained_alarms(spark: SparkSession, readings: DataFrame, sensors: DataFrame, out: str, hold_seconds: int = 600,
                     end_of_input: bool = True, available_now: bool = True, trigger_seconds: float = 2.0,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One row per alarm: the first reading of its episode, when it was raised and the highest level until then.

    ``readings`` is a stream in order of ``seq``. Sensors without an alarm
    level raise nothing. With ``end_of_input`` the clock then runs on until all
    open episodes are due. Run again with the same ``out`` to go on after a stop.
    """
    levels = sensors.groupBy("sensor_id").agg(F.max("alarm_level").alias("alarm_level")).where("alarm_level IS NOT NULL")
    seen = BatchTable(spark, f"{out}/seen", "seq long")
    waiting = BatchTable(spark, f"{out}/open", OPEN)
    raised_at = F.col("since") + F.make_dt_interval(secs=F.lit(hold_seconds))
    alarm = ["seq", "id", "since", raised_at.alias("raised_at"), "peak"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = new_arrivals(seen, batch.select("seq", "id", "pt", "vc"), batch_id).persist()
        try:
            # microseconds since 1970, free of any time zone
            clock = rows.agg(F.max(F.unix_micros("pt"))).first()[0]
            clock = max([c for c in (clock, seen.facts(batch_id).get("clock")) if c is not None], default=0)
            known = lookup(rows.where("vc IS NOT NULL"), levels, "id", "sensor_id", ["alarm_level"]) \
                .where("alarm_level IS NOT NULL")
            found = episodes(known, waiting.read(batch_id), hold_seconds, rows_per_chunk).persist()
            due = ~F.col("raised") & (F.unix_micros(raised_at) <= clock) & (F.col("ended").isNull() | (F.col("ended") >= raised_at))
            found.where(due).select(*alarm).write.mode("overwrite").parquet(f"{out}/alarms/batch={batch_id}")
            still = found.where("ended IS NULL").select("seq", "id", "since", "peak", (F.col("raised") | due).alias("raised"))
            waiting.write(still.withColumn(SLOT, F.lit(0)), batch_id, replace=True)
            remember_arrivals(seen, rows, batch_id, clock=clock)
            found.unpersist()
        finally:
            rows.unpersist()

    runner.run_each_batch(readings, write, f"{out}/checkpoint", available_now, trigger_seconds)
    raised = read_batches(spark, f"{out}/alarms", ALARMS)
    return raised.unionByName(waiting.read().where("NOT raised").select(*alarm)) if end_of_input else raised
