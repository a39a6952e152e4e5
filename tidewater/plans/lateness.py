"""Late-data jobs: watermarks, lateness classes, allowed lateness and timers.

Arrivals are taken once per distinct ``seq`` with a level, in ``seq`` order;
event time is ``ts`` seconds. The watermark is global over all sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import watermarks as wmk
from tidewater.operators.running import keyed_input
from tidewater.operators.scan import CHUNK, Agg, chunk_width, keyed_scan, with_chunk
from tidewater.session import configure, job_dir
from tidewater.sources.ingest import parse_number_lines
from tidewater.sources.tables import keyed_readings, read_table


def _arrivals(spark, base_dir, width=None):
    configure(spark)
    r = keyed_input(read_table(spark, base_dir, "readings"), keys=(), width=width)
    return r.withColumn("et_ms", F.col("ts") * F.lit(1000))


def _classified(spark, base_dir, size, delay, lateness, width=None):
    return wmk.classify(_arrivals(spark, base_dir, width), size * 1000, delay * 1000, lateness * 1000)


def watermark_trace(spark: SparkSession, base_dir: str, delay: int = 3, size: int = 10, lateness: int = 2,
                    width: int | None = None) -> DataFrame:
    """Lateness audit: for every reading, the watermark it saw and whether it was on time, late or too late."""
    c = _classified(spark, base_dir, size, delay, lateness, width)
    return c.select("seq", "id", F.timestamp_millis("et_ms").alias("et"), F.timestamp_millis("wm_ms").alias("wm"),
                    "status")


def watermark_monotonic(spark: SparkSession, base_dir: str, size: int = 10, width: int | None = None) -> DataFrame:
    """Per sensor tumbling event-time counts under a watermark with no delay; rows of closed windows dropped."""
    c = _classified(spark, base_dir, size, 0, 0, width)
    return wmk.counted_windows(c, ["id"], size * 1000)


def watermark_bounded(spark: SparkSession, base_dir: str, size: int = 10, delay: int = 3,
                      width: int | None = None) -> DataFrame:
    """Per sensor tumbling event-time counts under a watermark that waits ``delay`` seconds for disorder."""
    c = _classified(spark, base_dir, size, delay, 0, width)
    return wmk.counted_windows(c, ["id"], size * 1000)


def late_readings_audit(spark: SparkSession, base_dir: str, delay: int = 3, size: int = 10, lateness: int = 2,
                        width: int | None = None) -> DataFrame:
    """Per sensor, readings that arrived on time, late within the grace period, or too late."""
    c = _classified(spark, base_dir, size, delay, lateness, width)
    st = F.col("status")
    return c.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(st == wmk.ON_TIME, 1)).alias("on_time"),
        F.count(F.when(st == wmk.LATE, 1)).alias("late"),
        F.count(F.when(st == wmk.TOO_LATE, 1)).alias("too_late"),
    )


def late_side_output(spark: SparkSession, base_dir: str, size: int = 10, lateness: int = 2,
                     width: int | None = None, delay: int = 0) -> DataFrame:
    """Readings whose window was already discarded (too late), written to their own output and read back."""
    c = _classified(spark, base_dir, size, delay, lateness, width)
    late, out = c.where(F.col("status") == wmk.TOO_LATE).select("seq", "id", "ts", "vc"), job_dir(spark, "late_side_output")
    late.write.parquet(out)
    return spark.read.schema(late.schema).parquet(out)


def allowed_lateness(spark: SparkSession, base_dir: str, size: int = 10, lateness: int = 2,
                     width: int | None = None) -> DataFrame:
    """Per sensor tumbling windows with a grace period: one on-time firing, then one whole-window firing per late row."""
    c = _classified(spark, base_dir, size, 0, lateness, width)
    return wmk.window_emissions(c, ["id"], size * 1000)


def timer_arrival_time(spark: SparkSession, base_dir: str, after: float = 5) -> DataFrame:
    """Per sensor arrival-time timers: one per distinct follow-up time ``pt + after``."""
    configure(spark)
    r = keyed_readings(read_table(spark, base_dir, "readings"), "pt")
    fire = F.col("pt") + F.make_dt_interval(secs=F.lit(after))
    return r.select("id", fire.alias("fire_at")).distinct()


def timer_event_time(spark: SparkSession, base_dir: str, after: int = 5, delay: int = 3,
                     width: int | None = None) -> DataFrame:
    """Per sensor event-time timers: each reading sets deadline ``et + after``; a timer fires at the first
    arrival (at or after its registration) after which the watermark reaches it.

    A registration equal to a pending timer of its key is absorbed; timers
    still pending at the end do not fire. One row per firing.
    """
    configure(spark)
    readings = read_table(spark, base_dir, "readings").where(F.col("vc").isNotNull())
    # the watermark after an arrival reaches deadline d once its highest event time is d + delay + 1 ms or more
    first = wmk.first_reaching(readings.select("seq", "ts"), after + delay + 1)
    # per (sensor, deadline): the first registration's timer fires at max(its seq, first arrival reaching
    # the deadline); a registration after that firing starts a new timer that fires at once.
    # One exchange by sensor and time serves both the removal of repeats and the window.
    regs = readings.select("seq", "id", "ts").repartition("id", "ts").distinct()
    regs = regs.withColumn("_s1", F.min("seq").over(Window.partitionBy("id", "ts"))).join(first, "ts", "left")
    regs = regs.withColumn("_f1", F.greatest("_s1", "first_seq"))
    fires = regs.where(F.col("first_seq").isNotNull()
                       & ((F.col("seq") == F.col("_s1")) | (F.col("seq") > F.col("_f1"))))
    fire_seq = F.when(F.col("seq") == F.col("_s1"), F.col("_f1")).otherwise(F.col("seq"))
    return fires.select("id", F.timestamp_seconds(F.col("ts") + after).alias("deadline"), fire_seq.alias("fire_seq"))


def _channel_progress(spark, base_dir, idle, width=None):
    configure(spark)
    lines = read_table(spark, base_dir, "number_lines").select("seq", "pt", "channel", "line")
    channels = sorted(r[0] for r in lines.select("channel").where(F.col("channel").isNotNull()).distinct().collect()) or [0]
    if width is None:
        width = chunk_width(lines.select("seq"), "seq", min_chunks=spark.sparkContext.defaultParallelism)
    nums = parse_number_lines(lines).where(F.col("error").isNull()).drop("error")
    nums = with_chunk(nums.withColumn("et_ms", F.col("n").cast("long") * 1000), "seq", width).repartition(CHUNK).distinct()
    aggs = []
    for ch in channels:
        aggs.append(Agg(f"_m{ch}", "max", F.when(F.col("channel") == ch, F.col("et_ms"))))
        aggs.append(Agg(f"_p{ch}", "last", F.when(F.col("channel") == ch, F.col("pt"))))
    s = keyed_scan(nums, [], ["seq"], aggs, keep_chunk=True)
    idle_us = int(idle * 1_000_000)
    actives = []
    for ch in channels:
        silent_for = F.unix_micros(F.col("pt")) - F.unix_micros(F.col(f"_p{ch}"))
        actives.append(F.col(f"_m{ch}").isNotNull()
                       & ((F.col("channel") == ch) | (silent_for < F.lit(idle_us))))
    cand = F.least(*[F.when(a, F.col(f"_m{ch}")) for a, ch in zip(actives, channels)]) - 1 \
        if len(channels) > 1 else F.when(actives[0], F.col(f"_m{channels[0]}")) - 1
    active = sum((a.cast("int") for a in actives), F.lit(0))
    s = s.withColumn("_cand", cand).withColumn("active", active.cast("int"))
    s = s.drop(*[a.name for a in aggs])
    return keyed_scan(s, [], ["seq"], [Agg("wm_ms", "max", F.col("_cand")),
                                       Agg("seen_ms", "max", F.col("_cand"), inclusive=False)], keep_chunk=True)


def watermark_idle_sources(spark: SparkSession, base_dir: str, idle: float = 5, width: int | None = None) -> DataFrame:
    """Progress of the multi-channel counter feed: after each arrival, the combined watermark over channels
    that are not idle, and how many are active."""
    p = _channel_progress(spark, base_dir, idle, width)
    return p.select("seq", "channel", "active", F.timestamp_millis("wm_ms").alias("wm"))


def _parity_classified(spark, base_dir, size, lateness, idle, width=None):
    p = _channel_progress(spark, base_dir, idle, width)
    end = wmk.window_end_ms(F.col("et_ms"), size * 1000)
    return p.select("seq", "channel", "n", end.alias("end_ms"),
                    wmk.status(F.col("seen_ms"), end, lateness * 1000).alias("status"),
                    (F.col("n") % 2).cast("int").alias("parity"))


def parity_windows_late_data(spark: SparkSession, base_dir: str, size: int = 10, lateness: int = 2,
                             idle: float = 5, width: int | None = None) -> DataFrame:
    """Counter integers keyed by parity in tumbling event-time windows under the idle-aware watermark,
    with allowed lateness: an on-time firing, one firing per late row.

    The integers are written once, partitioned by parity (``n % 2``) and
    lateness, below the job's folder; the windows read the rows they need, and
    too-late rows are written to the ``late`` output beside them.
    """
    c, out = _parity_classified(spark, base_dir, size, lateness, idle, width), job_dir(spark, "parity_windows_late_data")
    c.write.partitionBy("parity", "status").parquet(f"{out}/integers")
    stored = spark.read.schema(c.schema).parquet(f"{out}/integers")
    stored.where(F.col("status") == wmk.TOO_LATE).drop("status", "end_ms").write.parquet(f"{out}/late")
    return wmk.window_emissions(stored, ["parity"], size * 1000, value=None)


def parity_late_rows(spark: SparkSession, base_dir: str, size: int = 10, lateness: int = 2,
                     idle: float = 5, width: int | None = None) -> DataFrame:
    """The late output of :func:`parity_windows_late_data`: counter integers too late for their window."""
    c = _parity_classified(spark, base_dir, size, lateness, idle, width)
    return c.where(F.col("status") == wmk.TOO_LATE).select("seq", "channel", "n", "parity")


def arrival_delay_profile(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per gateway, how late readings arrive: the spread of ``pt - event time`` in seconds.

    Reports readings, the share arriving more than 3 s (the default watermark
    delay) behind the highest event time seen before them on any gateway, and
    approximate delay percentiles (p50, p95, p99, max), to choose watermark
    delays and allowed lateness per feed.
    Readings without a gateway form the null group. Percentiles are
    approximate (``percentile_approx`` sketches merged across tasks).
    """
    configure(spark)
    cols = ("seq", "ts", "pt", "gateway")
    r = wmk.with_watermark(keyed_input(read_table(spark, base_dir, "readings"), keys=(), cols=cols)
                      .withColumn("et_ms", F.col("ts") * F.lit(1000)))
    behind = F.coalesce(F.col("wm_ms") + 1 - F.col("et_ms") > 3000, F.lit(False))
    delay = (F.unix_micros("pt") / 1_000_000.0) - F.col("ts")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    g = r.groupBy("gateway").agg(F.count(F.lit(1)).alias("n"),
                                  F.avg(behind.cast("double")).alias("late_share"),
                                  q.alias("_q"), F.max(delay).alias("max_delay_s"))
    return g.select("gateway", "n", "late_share", F.col("_q")[0].alias("p50_delay_s"),
                    F.col("_q")[1].alias("p95_delay_s"), F.col("_q")[2].alias("p99_delay_s"), "max_delay_s")
