"""Streaming joins of the valve command and acknowledgement streams.

Without a time bound, a stream-stream inner join keeps every row of both
sides in state (any future row may match), which is what an unbounded
many-to-many join means. With ``within_seconds`` both sides get event-time
watermarks and the join a range condition, so Spark evicts rows that can no
longer match and the state stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ["cmd_id", "sensor_id", "ts", "action", "amount", "ack_ts", "status", "attempt"]


def commands_with_acks(commands: DataFrame, acks: DataFrame, within_seconds: int | None = None,
                       delay_seconds: int = 60) -> DataFrame:
    """Every command row paired with every acknowledgement of its command id (inner, many-to-many).

    ``within_seconds`` keeps only acknowledgements in ``[ts, ts + within)`` and
    bounds the join state; ``delay_seconds`` is the disorder each side's
    watermark waits for.
    """
    c = commands.select("cmd_id", "sensor_id", "ts", "action", "amount")
    a = acks.select(F.col("cmd_id").alias("ack_cmd_id"), "ack_ts", "status", "attempt")
    if within_seconds is None:
        joined = c.join(a, F.col("cmd_id") == F.col("ack_cmd_id"), "inner")
    else:
        c = c.withColumn("_sent", F.timestamp_seconds("ts")).withWatermark("_sent", f"{delay_seconds} seconds")
        a = a.withColumn("_acked", F.timestamp_seconds("ack_ts")).withWatermark("_acked", f"{delay_seconds} seconds")
        cond = ((F.col("cmd_id") == F.col("ack_cmd_id")) & (F.col("_acked") >= F.col("_sent"))
                & (F.col("_acked") < F.col("_sent") + F.make_dt_interval(secs=F.lit(within_seconds))))
        joined = c.join(a, cond, "inner")
    return joined.select(*COLUMNS)
