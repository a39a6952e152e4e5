"""Streaming forms give the batch results when the input lands over several micro-batches."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.oracle import canon, spark_rows
from tidewater.plans import running, windows
from tidewater.sources.tables import read_table
from tidewater.streaming import folds, runner
from tidewater.streaming import windows as swindows

STAGES = 3


def land_in_stages(spark, base, folder, extra=None):
    """Land readings in a few seq-ordered files (one per micro-batch), optionally plus a last file."""
    r = read_table(spark, base, "readings").select("seq", "id", "ts", "vc", "pt")
    bounds = r.approxQuantile("seq", [i / STAGES for i in range(1, STAGES)], 0.0)
    edges = [None, *bounds, None]
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        part = r
        if lo is not None:
            part = part.where(F.col("seq") > F.lit(int(lo)))
        if hi is not None:
            part = part.where(F.col("seq") <= F.lit(int(hi)))
        part.coalesce(1).sortWithinPartitions("seq").write.mode("append").parquet(folder)
    if extra is not None:
        extra.coalesce(1).write.mode("append").parquet(folder)
    return r.schema


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


FOLDS = {
    "running_min": (lambda: folds.extreme("min"), None),
    "running_max": (lambda: folds.extreme("max"), None),
    "running_max_by": (folds.max_by, None),
    "running_reduce": (folds.totals, ["seq", "id", "ts", "vc_sum"]),
    "running_avg": (folds.totals, ["seq", "id", "vc_avg"]),
    "running_histogram": (folds.histogram, None),
    "running_top_values": (folds.top_values, None),
    "jump_alerts": (folds.jump_alerts, None),
    "jump_alerts_ttl": (lambda: folds.jump_alerts(ttl_seconds=10), None),
    "window_global_trigger": (folds.trigger, None),
    "window_count_tumbling": (folds.count_windows, None),
    "window_count_sliding": (folds.sliding_count_windows, None),
}


@pytest.fixture(scope="module")
def landed(spark, sf_small, scratch):
    folder = os.path.join(scratch, f"landed-{uuid.uuid4().hex}")
    schema = land_in_stages(spark, sf_small, folder)
    return folder, schema


@pytest.mark.parametrize("name", sorted(FOLDS))
def test_fold_over_micro_batches_equals_batch_job(spark, sf_small, scratch, landed, name):
    folder, schema = landed
    make, cols = FOLDS[name]
    fold = make()
    out = os.path.join(scratch, f"fold-{name}-{uuid.uuid4().hex}")
    q = runner.run_to_files(folds.run_fold(stream_of(spark, folder, schema), fold), out, out + "-ckpt")
    assert q.recentProgress and len([p for p in q.recentProgress if p["numInputRows"]]) == STAGES
    want = getattr(running, name)(spark, sf_small)
    cols = cols or want.columns
    got = spark.read.parquet(out).select(*cols)
    assert canon(spark_rows(got)) == canon(spark_rows(want.select(*cols)))


def test_watermarked_windows_close_with_a_late_sentinel(spark, sf_small, scratch):
    # a made-up reading far in the future, landed last, moves the watermark past every real window
    sentinel = spark.createDataFrame([(1 << 62, "sentinel", 4_000_000_000, 0, None)],
                                     "seq long, id string, ts long, vc int, pt timestamp")
    folder = os.path.join(scratch, f"landed-w-{uuid.uuid4().hex}")
    schema = land_in_stages(spark, sf_small, folder, extra=sentinel)
    # a single first micro-batch holds all real rows, so no real row is behind the watermark
    stream = spark.readStream.schema(schema).parquet(folder).where(F.col("vc").isNotNull())
    agg = [F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("vc_sum")]
    out = os.path.join(scratch, f"windows-{uuid.uuid4().hex}")
    runner.run_to_files(swindows.event_windows(stream, ["id"], agg, size=10, delay_seconds=3), out, out + "-ckpt")
    got = spark.read.parquet(out).where(F.col("id") != "sentinel")
    want = windows.window_tumbling_event(spark, sf_small)
    assert canon(spark_rows(got.select(*want.columns))) == canon(spark_rows(want))


def test_streaming_event_timers_fire_every_deadline_once(spark, sf_small, scratch):
    from tidewater.streaming.timers import event_time_timers

    # a made-up far-future reading, landed last, moves the watermark past every real deadline
    sentinel = spark.createDataFrame([(1 << 62, "sentinel", 4_000_000_000, 0, None)],
                                     "seq long, id string, ts long, vc int, pt timestamp")
    folder = os.path.join(scratch, f"landed-t-{uuid.uuid4().hex}")
    schema = land_in_stages(spark, sf_small, folder, extra=sentinel)
    stream = spark.readStream.schema(schema).parquet(folder)
    out = os.path.join(scratch, f"timers-{uuid.uuid4().hex}")
    runner.run_to_files(event_time_timers(stream), out, out + "-ckpt")
    got = spark.read.parquet(out).where(F.col("id") != "sentinel")
    assert got.count() == got.select("id", "deadline").distinct().count()
    assert (got.where(F.col("fired_at") < F.col("deadline")).count()) == 0
    want = (read_table(spark, sf_small, "readings").where(F.col("vc").isNotNull())
            .select("id", F.timestamp_seconds(F.col("ts") + 5).alias("deadline")).distinct())
    assert canon(spark_rows(got.select("id", "deadline"))) == canon(spark_rows(want))


def _sentinel(spark):
    # a made-up reading arriving far in the future, landed last, closes every real deadline and session
    return spark.createDataFrame([(1 << 62, "sentinel", 4_000_000_000, 0, __import__("datetime").datetime(2100, 1, 1))],
                                 "seq long, id string, ts long, vc int, pt timestamp")


def test_streaming_inactivity_alerts_equal_batch(spark, sf_small, scratch):
    from tidewater.streaming.timers import inactivity_alerts

    folder = os.path.join(scratch, f"landed-i-{uuid.uuid4().hex}")
    schema = land_in_stages(spark, sf_small, folder, extra=_sentinel(spark))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out = os.path.join(scratch, f"silence-{uuid.uuid4().hex}")
    runner.run_to_files(inactivity_alerts(stream, 5), out, out + "-ckpt")
    got = spark.read.parquet(out).where(F.col("id") != "sentinel")
    want = running.timer_inactivity(spark, sf_small)
    assert canon(spark_rows(got.select(*want.columns))) == canon(spark_rows(want))


def test_streaming_arrival_sessions_equal_batch(spark, sf_small, scratch):
    folder = os.path.join(scratch, f"landed-s-{uuid.uuid4().hex}")
    schema = land_in_stages(spark, sf_small, folder, extra=_sentinel(spark))
    stream = (spark.readStream.schema(schema).parquet(folder).where(F.col("vc").isNotNull())
              .dropDuplicates(["seq", "pt"]))
    out = os.path.join(scratch, f"sessions-{uuid.uuid4().hex}")
    agg = [F.sum(F.col("vc").cast("long")).alias("vc_sum")]
    runner.run_to_files(swindows.arrival_sessions(stream, 5, aggs=agg), out, out + "-ckpt")
    got = spark.read.parquet(out).where(F.col("id") != "sentinel")
    want = windows.window_session(spark, sf_small)
    assert canon(spark_rows(got.select(*want.columns))) == canon(spark_rows(want))


def _land_table(spark, base, name, folder, parts=3):
    df = read_table(spark, base, name)
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)
    return df.schema


def test_streaming_command_ack_join_equals_batch(spark, sf_small, scratch):
    from tidewater.plans import basic
    from tidewater.streaming.joins import commands_with_acks

    cf, af = (os.path.join(scratch, f"{n}-{uuid.uuid4().hex}") for n in ("cmds", "acks"))
    cs, as_ = _land_table(spark, sf_small, "valve_commands", cf), _land_table(spark, sf_small, "valve_acks", af)
    cmds = spark.readStream.schema(cs).option("maxFilesPerTrigger", 1).parquet(cf)
    acks = spark.readStream.schema(as_).option("maxFilesPerTrigger", 1).parquet(af)
    out = os.path.join(scratch, f"join-{uuid.uuid4().hex}")
    runner.run_to_files(commands_with_acks(cmds, acks), out, out + "-ckpt")
    want = basic.join_streams_inner(spark, sf_small)
    got = spark.read.parquet(out).select(*want.columns)
    assert canon(spark_rows(got)) == canon(spark_rows(want))


def test_bounded_command_ack_join_keeps_pairs_within_the_bound(spark, sf_small, scratch):
    from tidewater.streaming.joins import commands_with_acks

    cmds = read_table(spark, sf_small, "valve_commands")
    acks = read_table(spark, sf_small, "valve_acks")
    got = commands_with_acks(cmds, acks, within_seconds=30)
    assert got.where((F.col("ack_ts") < F.col("ts")) | (F.col("ack_ts") >= F.col("ts") + 30)).count() == 0
    pairs = cmds.join(acks, "cmd_id").where((F.col("ack_ts") >= F.col("ts")) & (F.col("ack_ts") < F.col("ts") + 30))
    assert got.count() == pairs.count()


def test_streaming_lateness_trace_over_micro_batches_equals_batch(spark, sf_small, scratch, landed):
    from tidewater.plans import lateness
    from tidewater.streaming import lateness as stream_lateness

    folder, schema = landed
    out = os.path.join(scratch, f"trace-{uuid.uuid4().hex}")
    got = stream_lateness.run(spark, stream_of(spark, folder, schema), out)
    want = lateness.watermark_trace(spark, sf_small)
    assert canon(spark_rows(got)) == canon(spark_rows(want))
    assert got.where(F.col("status") != "on_time").count() > 0


def test_streaming_allowed_lateness_over_micro_batches_equals_batch(spark, sf_small, scratch, landed):
    from tidewater.plans import lateness
    from tidewater.streaming import lateness as stream_lateness

    folder, schema = landed
    out = os.path.join(scratch, f"firings-{uuid.uuid4().hex}")
    got = stream_lateness.firings(spark, stream_of(spark, folder, schema), out)
    want = lateness.allowed_lateness(spark, sf_small)
    assert canon(spark_rows(got)) == canon(spark_rows(want))
    assert got.where(F.col("fire_seq").isNotNull()).count() > 0


def test_streaming_arrival_timers_equal_batch(spark, sf_small, scratch, landed):
    from tidewater.plans import lateness
    from tidewater.streaming.timers import arrival_time_timers

    folder, schema = landed
    out = os.path.join(scratch, f"arrival-timers-{uuid.uuid4().hex}")
    runner.run_to_files(arrival_time_timers(stream_of(spark, folder, schema)), out, out + "-ckpt")
    want = lateness.timer_arrival_time(spark, sf_small)
    assert canon(spark_rows(spark.read.parquet(out).select(*want.columns))) == canon(spark_rows(want))


def test_streaming_dynamic_sessions_equal_batch(spark, sf_small, scratch):
    folder = os.path.join(scratch, f"landed-d-{uuid.uuid4().hex}")
    schema = land_in_stages(spark, sf_small, folder, extra=_sentinel(spark).withColumn("pt", F.lit("2200-01-01").cast("timestamp")))
    stream = (spark.readStream.schema(schema).parquet(folder).where(F.col("vc").isNotNull())
              .dropDuplicates(["seq", "pt"]))
    out = os.path.join(scratch, f"dyn-{uuid.uuid4().hex}")
    runner.run_to_files(swindows.arrival_sessions_dynamic(stream, F.col("ts")), out, out + "-ckpt")
    got = spark.read.parquet(out).where(F.col("id") != "sentinel")
    want = windows.window_session_dynamic(spark, sf_small)
    assert canon(spark_rows(got.select(*want.columns))) == canon(spark_rows(want))
