"""Streaming lateness audit: every arrival with the watermark it saw and its lateness class.

The watermark an arrival sees is ``max(event time of all earlier arrivals) -
delay - 1 ms``, exactly as in the batch jobs: within a micro-batch it is the
chunked prefix maximum, across batches the carried maximum (see
:mod:`tidewater.streaming.progress`). Repeats (``seq`` not above the highest
already seen) are dropped. Output is written per batch id, so re-runs after a
restart replace their own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import watermarks as wmk
from tidewater.operators.scan import DEFAULT_ROWS_PER_CHUNK, Agg, keyed_scan, with_chunk
from tidewater.streaming import progress, runner

TRACE = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                      T.StructField("et", T.TimestampType()), T.StructField("wm", T.TimestampType()),
                      T.StructField("status", T.StringType())])


def trace_batch_writer(spark: SparkSession, out: str, delay: int = 3, size: int = 10, lateness: int = 2):
    """The ``foreachBatch`` function classifying each arrival into ``<out>/trace``."""
    state = f"{out}/state"

    def write(batch: DataFrame, batch_id: int) -> None:
        last = progress.last_version(spark, state, batch_id)
        prev = progress.read(spark, state, last)
        rows = batch.where(F.col("vc").isNotNull()).select("seq", "id", "ts")
        rows = progress.unseen(spark, state, rows, batch_id)
        try:
            stats = rows.agg(F.max("ts").alias("t"), F.max("seq").alias("s"), F.min("seq").alias("lo"),
                             F.count(F.lit(1)).alias("c")).first()
            chunks = max(1, -(-stats.c // DEFAULT_ROWS_PER_CHUNK))
            width = max(1, ((stats.s or 0) - (stats.lo or 0)) // chunks + 1)
            scanned = keyed_scan(with_chunk(rows, "seq", width).repartition("_chunk"), [], ["seq"],
                                 [Agg("_m", "max", F.col("ts"), inclusive=False)])
            carry = prev["max_ts"]
            seen = F.greatest(F.col("_m"), F.lit(carry).cast("long")) if carry is not None else F.col("_m")
            wm_ms = seen * 1000 - (delay * 1000 + 1)
            et_ms = F.col("ts") * 1000
            status = wmk.status(wm_ms, wmk.window_end_ms(et_ms, size * 1000), lateness * 1000)
            scanned.select("seq", "id", F.timestamp_millis(et_ms).alias("et"), F.timestamp_millis(wm_ms).alias("wm"),
                           status.alias("status")).write.mode("overwrite").parquet(f"{out}/trace/batch={batch_id}")
            progress.write(spark, state, batch_id, progress.larger(carry, stats.t), progress.larger(prev["max_seq"], stats.s))
        finally:
            rows.unpersist()

    return write


def run(spark: SparkSession, stream: DataFrame, out: str, delay: int = 3, size: int = 10, lateness: int = 2,
        available_now: bool = True, trigger_seconds: float = 2.0) -> DataFrame:
    """Run the audit over ``stream`` into ``out``; returns seq, id, et, wm, status."""
    runner.run_each_batch(stream, trace_batch_writer(spark, out, delay, size, lateness), f"{out}/checkpoint",
                          available_now, trigger_seconds)
    return spark.read.schema(TRACE).parquet(f"{out}/trace").select(*TRACE.fieldNames())


WINDOW_STATE = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("end_ms", T.LongType()),
    T.StructField("n_on", T.LongType()), T.StructField("s_on", T.LongType()),
    T.StructField("n_late", T.LongType()), T.StructField("s_late", T.LongType()),
    T.StructField("on_emitted", T.BooleanType()),
])
FIRING = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("end_ms", T.LongType()), T.StructField("fire_seq", T.LongType()),
    T.StructField("n", T.LongType()), T.StructField("vc_sum", T.LongType()),
])


def firings_batch_writer(spark: SparkSession, out: str, size: int = 10, lateness: int = 2, delay: int = 0):
    """The ``foreachBatch`` function of the allowed-lateness job writing firings to ``<out>/firings``.

    State per open window: on-time and late counts and sums, and whether its
    on-time firing is out. A late row fires the window with every on-time and
    late row up to it; the on-time firing goes out when the watermark closes
    the window; a window is dropped once its grace period has passed.
    """
    state = f"{out}/state"
    size_ms, late_ms = size * 1000, lateness * 1000

    def write(batch: DataFrame, batch_id: int) -> None:
        last = progress.last_version(spark, state, batch_id)
        prev = progress.read(spark, state, last)
        rows = batch.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")
        rows = progress.unseen(spark, state, rows, batch_id)
        try:
            stats = rows.agg(F.max("ts").alias("t"), F.max("seq").alias("s"), F.min("seq").alias("lo"),
                             F.count(F.lit(1)).alias("c")).first()
            chunks = max(1, -(-stats.c // DEFAULT_ROWS_PER_CHUNK))
            width = max(1, ((stats.s or 0) - (stats.lo or 0)) // chunks + 1)
            scanned = keyed_scan(with_chunk(rows, "seq", width).repartition("_chunk"), [], ["seq"],
                                 [Agg("_m", "max", F.col("ts"), inclusive=False)])
            carry = prev["max_ts"]
            seen = F.greatest(F.col("_m"), F.lit(carry).cast("long")) if carry is not None else F.col("_m")
            wm_ms = seen * 1000 - (delay * 1000 + 1)
            end = wmk.window_end_ms(F.col("ts") * 1000, size_ms)
            c = scanned.select("seq", "id", F.col("vc").cast("long").alias("vc"), end.alias("end_ms"),
                               wmk.status(wm_ms, end, late_ms).alias("status")).persist()
            old = (spark.read.schema(WINDOW_STATE).parquet(f"{state}/open/v={last}") if last >= 0
                   else spark.createDataFrame([], WINDOW_STATE))
            on = c.where(F.col("status") == wmk.ON_TIME).groupBy("id", "end_ms").agg(
                F.count(F.lit(1)).alias("b_on_n"), F.sum("vc").alias("b_on_s"))
            merged = old.join(on, ["id", "end_ms"], "full_outer").select(
                "id", "end_ms",
                (F.coalesce("n_on", F.lit(0)) + F.coalesce("b_on_n", F.lit(0))).alias("n_on"),
                (F.coalesce("s_on", F.lit(0)) + F.coalesce("b_on_s", F.lit(0))).alias("s_on"),
                F.coalesce("n_late", F.lit(0)).alias("n_late"), F.coalesce("s_late", F.lit(0)).alias("s_late"),
                F.coalesce("on_emitted", F.lit(False)).alias("on_emitted"))
            late = c.where(F.col("status") == wmk.LATE)
            w = Window.partitionBy("id", "end_ms").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
            late_run = late.select("id", "end_ms", "seq", F.count(F.lit(1)).over(w).alias("_rn"),
                                   F.sum("vc").over(w).alias("_rs"))
            fired_late = late_run.join(merged, ["id", "end_ms"], "left").select(
                "id", "end_ms", F.col("seq").alias("fire_seq"),
                (F.coalesce("n_on", F.lit(0)) + F.coalesce("n_late", F.lit(0)) + F.col("_rn")).alias("n"),
                (F.coalesce("s_on", F.lit(0)) + F.coalesce("s_late", F.lit(0)) + F.col("_rs")).alias("vc_sum"))
            late_tot = late.groupBy("id", "end_ms").agg(F.count(F.lit(1)).alias("b_l_n"), F.sum("vc").alias("b_l_s"))
            new = merged.join(late_tot, ["id", "end_ms"], "full_outer").select(
                "id", "end_ms", F.coalesce("n_on", F.lit(0)).alias("n_on"), F.coalesce("s_on", F.lit(0)).alias("s_on"),
                (F.coalesce("n_late", F.lit(0)) + F.coalesce("b_l_n", F.lit(0))).alias("n_late"),
                (F.coalesce("s_late", F.lit(0)) + F.coalesce("b_l_s", F.lit(0))).alias("s_late"),
                F.coalesce("on_emitted", F.lit(False)).alias("on_emitted"))
            max_ts = progress.larger(carry, stats.t)
            wm_after = None if max_ts is None else max_ts * 1000 - (delay * 1000 + 1)
            closing = (F.lit(False) if wm_after is None
                       else (F.lit(wm_after) >= F.col("end_ms") - 1) & ~F.col("on_emitted") & (F.col("n_on") > 0))
            new = new.withColumn("_closing", closing).persist()
            fired_on = new.where("_closing").select("id", "end_ms", F.lit(None).cast("long").alias("fire_seq"),
                                                     F.col("n_on").alias("n"), F.col("s_on").alias("vc_sum"))
            fired_on.unionByName(fired_late).write.mode("overwrite").parquet(f"{out}/firings/batch={batch_id}")
            done = (F.lit(False) if wm_after is None else F.lit(wm_after) >= F.col("end_ms") - 1 + late_ms)
            kept = new.where(~done).withColumn("on_emitted", F.col("on_emitted") | F.col("_closing")).drop("_closing")
            kept.write.mode("overwrite").parquet(f"{state}/open/v={batch_id}")
            new.unpersist()
            c.unpersist()
            progress.write(spark, state, batch_id, max_ts, progress.larger(prev["max_seq"], stats.s))
        finally:
            rows.unpersist()

    return write


def firings(spark: SparkSession, stream: DataFrame, out: str, size: int = 10, lateness: int = 2, delay: int = 0,
            available_now: bool = True, trigger_seconds: float = 2.0, end_of_input: bool = True) -> DataFrame:
    """Run the allowed-lateness job over ``stream``; returns id, window_start, window_end, fire_seq, n, vc_sum.

    With ``end_of_input`` the on-time firings of windows the watermark never
    closed are emitted after the run.
    """
    runner.run_each_batch(stream, firings_batch_writer(spark, out, size, lateness, delay), f"{out}/checkpoint",
                          available_now, trigger_seconds)
    state = f"{out}/state"
    done = progress.versions(spark, f"{state}/progress")
    if end_of_input and done:
        rest = spark.read.schema(WINDOW_STATE).parquet(f"{state}/open/v={done[-1]}")
        rest.where(~F.col("on_emitted") & (F.col("n_on") > 0)).select(
            "id", "end_ms", F.lit(None).cast("long").alias("fire_seq"), F.col("n_on").alias("n"),
            F.col("s_on").alias("vc_sum")).write.mode("overwrite").parquet(f"{out}/firings/batch=end")
    f = spark.read.schema(FIRING).parquet(f"{out}/firings")
    return f.select("id", F.timestamp_millis(F.col("end_ms") - size * 1000).alias("window_start"),
                    F.timestamp_millis("end_ms").alias("window_end"), "fire_seq", "n", "vc_sum")
