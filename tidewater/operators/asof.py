"""As-of lookups: the latest reading of a sensor at given moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import DEFAULT_ROWS_PER_CHUNK, Agg, keyed_scan, with_chunk


def levels_around(events: DataFrame, readings: DataFrame, span: int,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``events`` with the sensor's ``level_before`` and ``level_after``.

    ``events`` have ``sensor_id`` and ``ts``, ``readings`` are distinct
    ``seq, id, ts, vc``. The level before is that of the latest reading within
    ``span`` seconds up to the event, the level after that of the latest one
    within ``span`` seconds after it; null if there is none.

    Every event asks at two moments, its own and ``span`` later. Readings and
    questions of a sensor are merged in time order, and one chunked scan
    carries the latest reading along: no pairs are built, and a sensor with
    very many readings is spread over tasks. Repeated events stay.
    """
    columns = events.columns
    counted = events.groupBy(*columns).agg(F.count("*").alias("_times"))
    asked = counted.select(
        F.struct(*columns, "_times").alias("_event"), F.col("sensor_id").alias("id"),
        F.explode(F.array(*[F.struct(F.lit(after).alias("_after"), (F.col("ts") + (span if after else 0)).alias("ts"))
                            for after in (False, True)])).alias("_q")).select("_event", "id", "_q.*", F.lit(None).alias("seq"))
    told = readings.select("id", "ts", "seq", F.struct("ts", "vc").alias("_reading"))
    # at the same second, readings come before questions
    both = told.unionByName(asked, allowMissingColumns=True).withColumn("_turn", F.col("_event").isNotNull())
    latest = keyed_scan(with_chunk(both, "ts", rows_per_chunk=rows_per_chunk), ["id"], ["ts", "_turn", "seq"],
                        [Agg("_latest", "last", F.col("_reading"))]).where("_turn")
    level = F.when(F.col("_latest.ts") > F.col("ts") - span, F.col("_latest.vc"))
    answered = latest.groupBy("_event").agg(F.max(F.when(~F.col("_after"), level)).alias("level_before"),
                                            F.max(F.when(F.col("_after"), level)).alias("level_after"))
    return answered.select("_event", "level_before", "level_after", F.explode(F.sequence(F.lit(1), F.col("_event._times").cast("int")))) \
        .select(*[F.col("_event")[c].alias(c) for c in columns], "level_before", "level_after")
