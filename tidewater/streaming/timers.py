"""Streaming per-sensor event-time timers on Spark's watermark.

Each reading registers a deadline ``event time + after`` for its sensor;
equal deadlines of a sensor collapse. The pending deadlines live in the
group's state and the earliest is the group's event-time timeout, so Spark
calls back when the watermark passes it even if the sensor sends nothing
more. A timer fires once, when the watermark (``max event time - delay``,
advanced per micro-batch) reaches its deadline; the output row carries the
watermark it fired at. Rows behind the watermark are dropped by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FIRED = T.StructType([T.StructField("id", T.StringType()), T.StructField("deadline_ms", T.LongType()),
                      T.StructField("fired_at_ms", T.LongType())])
PENDING = T.StructType([T.StructField("pending", T.ArrayType(T.LongType()))])


def _timers(after_ms: int):
    def run(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending = set(state.get[0]) if state.exists else set()
        if not state.hasTimedOut:
            for pdf in pdfs:
                pending.update(int(v) + after_ms for v in pdf["et_ms"].dropna())
        wm = state.getCurrentWatermarkMs()
        due = sorted(d for d in pending if wm is not None and wm >= d)
        pending.difference_update(due)
        if pending:
            state.update((sorted(pending),))
            state.setTimeoutTimestamp(min(pending))
        else:
            state.remove()
        if due:
            yield pd.DataFrame({"id": key[0], "deadline_ms": due, "fired_at_ms": [wm] * len(due)})
    return run


def event_time_timers(stream: DataFrame, after_seconds: int = 5, delay_seconds: int = 3) -> DataFrame:
    """Fired timers per sensor: id, deadline and the watermark at firing (as timestamps)."""
    s = (stream.where(F.col("vc").isNotNull())
         .withColumn("et", F.timestamp_seconds("ts"))
         .withWatermark("et", f"{delay_seconds} seconds")
         .withColumn("et_ms", F.col("ts") * 1000)
         .select("id", "et", "et_ms"))
    fired = s.groupBy("id").applyInPandasWithState(_timers(after_seconds * 1000), FIRED, PENDING, "append",
                                                   GroupStateTimeout.EventTimeTimeout)
    return fired.select("id", F.timestamp_millis("deadline_ms").alias("deadline"),
                        F.timestamp_millis("fired_at_ms").alias("fired_at"))


SILENT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                       T.StructField("deadline_us", T.LongType())])
LAST = T.StructType([T.StructField("last_seq", T.LongType()), T.StructField("last_pt_us", T.LongType())])


def _silence(timeout_us: int):
    def run(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_seq, last_pt = state.get if state.exists else (None, None)
        out = []
        if state.hasTimedOut:
            out.append((last_seq, key[0], last_pt + timeout_us))
            state.remove()
        else:
            frames = [p for p in pdfs if len(p)]
            rows = pd.concat(frames, ignore_index=True).drop_duplicates("seq").sort_values("seq") if frames else None
            if rows is not None and last_seq is not None:
                rows = rows[rows["seq"] > last_seq]
            if rows is not None and len(rows):
                for seq, pt in zip(rows["seq"].astype("int64"), rows["pt_us"].astype("int64")):
                    if last_seq is not None and pt >= last_pt + timeout_us:
                        out.append((last_seq, key[0], last_pt + timeout_us))
                    last_seq, last_pt = int(seq), int(pt)
                state.update((last_seq, last_pt))
                state.setTimeoutTimestamp(-(-(last_pt + timeout_us) // 1000))
        if out:
            yield pd.DataFrame(out, columns=["seq", "id", "deadline_us"])
    return run


def inactivity_alerts(stream: DataFrame, timeout_seconds: int = 5, delay_seconds: int = 0) -> DataFrame:
    """Per sensor, readings followed by ``timeout_seconds`` of arrival-time silence: seq, id, deadline.

    Each reading replaces its sensor's deadline ``pt + timeout``. A later
    reading at or after the deadline raises the alert for the one before; a
    sensor that stays silent is alerted when the arrival-time watermark
    passes its deadline.
    """
    s = (stream.where(F.col("vc").isNotNull())
         .withWatermark("pt", f"{delay_seconds} seconds")
         .withColumn("pt_us", F.unix_micros("pt"))
         .select("seq", "id", "pt", "pt_us"))
    alerts = s.groupBy("id").applyInPandasWithState(_silence(timeout_seconds * 1_000_000), SILENT, LAST, "append",
                                                    GroupStateTimeout.EventTimeTimeout)
    return alerts.select("seq", "id", F.timestamp_micros("deadline_us").alias("deadline"))


def arrival_time_timers(stream: DataFrame, after_seconds: float = 5, delay_seconds: int = 0) -> DataFrame:
    """Per sensor follow-ups ``pt + after``; equal (sensor, time) follow-ups fire once.

    Repeats are dropped while within the arrival-time watermark, so the
    de-duplication state is evicted as arrival time moves on.
    """
    s = (stream.where(F.col("vc").isNotNull())
         .withColumn("fire_at", F.col("pt") + F.make_dt_interval(secs=F.lit(after_seconds)))
         .withWatermark("fire_at", f"{delay_seconds} seconds"))
    return s.dropDuplicatesWithinWatermark(["id", "fire_at"]).select("id", "fire_at")
