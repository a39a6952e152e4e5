"""Jobs that write or read files, topics and streams.

Outputs go to a fresh folder per run below the session's checkpoint root
(:func:`tidewater.session.job_dir`); each job returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.transform import route_by_id
from tidewater.session import configure, job_dir
from tidewater.sinks import files as fsink
from tidewater.sinks import kafka as ksink
from tidewater.sources import kafka as ksrc
from tidewater.sources.ingest import feed_values_as_text, parse_feed_records
from tidewater.sources.tables import arrivals, read_table, stream_table
from tidewater.streaming import carried, publish, runner

READINGS_TOPIC = "water-levels"
ALERTS_TOPIC = "water-level-alerts"


def sink_bucketed_files(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Readings written as ``id,ts,vc`` text lines into hour folders named by arrival hour (UTC)."""
    configure(spark)
    out = out or job_dir(spark, "sink_bucketed_files")
    r = arrivals(read_table(spark, base_dir, "readings"), "id", "ts", "vc", "pt")
    lines = r.select("seq", fsink.reading_line().alias("line"), fsink.hour_bucket("pt").alias("bucket"))
    # contiguous (hour, seq) ranges per task: each task writes one or two hour folders
    fsink.write_partitioned_text(lines.repartitionByRange("bucket", "seq"), out, "bucket")
    return fsink.read_partitioned_text(spark, out, "bucket")


def sink_labelled_text(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Readings in their printable form, prefixed by stream label (s1, s2 or main), written per label."""
    configure(spark)
    out = out or job_dir(spark, "sink_labelled_text")
    r = route_by_id(arrivals(read_table(spark, base_dir, "readings"), "id", "ts", "vc"), name="label")
    lines = r.select("seq", fsink.labelled(F.col("label"), fsink.printable_reading()).alias("line"), "label")
    fsink.write_partitioned_text(lines.repartitionByRange("label", "seq"), out, "label")
    return fsink.read_partitioned_text(spark, out, "label")


def sink_rolling_files(spark: SparkSession, base_dir: str, out: str | None = None, limit_bytes: int = 1024,
                       prefix: str = "readings", suffix: str = ".log") -> DataFrame:
    """Readings as ``id,ts,vc`` lines in part files rolled at ``limit_bytes``, named ``prefix..suffix``.

    Writers take contiguous ranges of arrival order. Returns one row per part:
    file, lines, bytes, first_seq, last_seq.
    """
    configure(spark)
    out = out or job_dir(spark, "sink_rolling_files")
    r = arrivals(read_table(spark, base_dir, "readings"), "id", "ts", "vc", ranges=True)
    lines = r.select("seq", fsink.reading_line().alias("line"))
    fsink.roll_files(lines, f"{out}/parts", f"{out}/_report", limit_bytes=limit_bytes, prefix=prefix, suffix=suffix)
    return spark.read.parquet(f"{out}/_report")


def _publish_lines(spark, base_dir, job, topic, key, run):
    out = job_dir(configure(spark), job, run)
    lines = stream_table(spark, base_dir, "reading_lines").select("seq", "line")
    return publish.publish_once(spark, lines, lambda rows: ksink.records(rows, topic, ksink.utf8("line"), key=key), out)


def sink_kafka(spark: SparkSession, base_dir: str, topic: str = READINGS_TOPIC, run: str | None = None) -> DataFrame:
    """Every distinct raw reading line as a message value (no key) for ``topic``: the produced records.

    A checkpointed stream produces them, each with its ``seq`` in a header, into
    record files; :func:`tidewater.streaming.publish.publish_once` can hand them to a broker as well.
    """
    return _publish_lines(spark, base_dir, "sink_kafka", topic, None, run).select("topic", "value")


def sink_kafka_keyed(spark: SparkSession, base_dir: str, topic: str = READINGS_TOPIC,
                     run: str | None = None) -> DataFrame:
    """As :func:`sink_kafka`, with the whole line as both key and value of its message."""
    return _publish_lines(spark, base_dir, "sink_kafka_keyed", topic, ksink.utf8("line"), run) \
        .select("topic", "key", "value")


def src_kafka(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """The reading topic consumed as a stream from its start; each value as text (invalid UTF-8 replaced)."""
    configure(spark)
    out = job_dir(spark, "src_kafka", run)
    stream = feed_values_as_text(ksrc.replay(spark, base_dir, "feed_messages"))
    runner.run_to_files(stream, f"{out}/values", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/values")


def ingest_feed_messages(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """The reading topic consumed as a stream: valid readings appended to a table, invalid records quarantined.

    Each micro-batch is written once per batch id (a rerun after a restart
    overwrites its own output), so a stopped job resumes with no loss or
    repeats. Returns every record with its parse result.
    """
    configure(spark)
    out = job_dir(spark, "ingest_feed_messages", run)
    parsed = parse_feed_records(ksrc.replay(spark, base_dir, "feed_messages"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("error").isNull()).write.mode("overwrite").parquet(f"{out}/readings/batch={batch_id}")
            batch.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    runner.run_each_batch(parsed, write, f"{out}/checkpoint")
    cols = ["topic", "partition", "offset", "pt", "id", "ts", "vc", "error"]
    valid = spark.read.schema(parsed.schema).parquet(f"{out}/readings").select(*cols)
    bad = spark.read.schema(parsed.schema).parquet(f"{out}/quarantine").select(*cols)
    return valid.unionByName(bad)


def feed_to_hourly_files(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """The reading topic consumed as a stream, parsed, and written as ``id,ts,vc`` lines into hour folders
    of record time, exactly once (file sink with a commit log)."""
    configure(spark)
    out = job_dir(spark, "feed_to_hourly_files", run)
    parsed = parse_feed_records(ksrc.replay(spark, base_dir, "feed_messages"))
    # contiguous (hour, offset) ranges per task: few files, and a busy hour is split
    lines = parsed.where(F.col("error").isNull()).withColumn("bucket", fsink.hour_bucket("pt")) \
        .repartitionByRange("bucket", "offset").select(fsink.reading_line().alias("value"), "bucket")
    runner.run_to_files(lines, f"{out}/hours", f"{out}/checkpoint", fmt="text", partition_by=["bucket"])
    return fsink.read_partitioned_text(spark, f"{out}/hours", "bucket")


def jump_alerts_to_kafka(spark: SparkSession, base_dir: str, topic: str = ALERTS_TOPIC, limit: int = 10,
                         run: str | None = None) -> DataFrame:
    """Streaming jump alerts as text messages ``id,seq,vc,previous`` for ``topic``.

    The previous level per sensor is carried between micro-batches. Returns the
    produced records (topic, value); :func:`tidewater.sinks.kafka.start_kafka_sink`
    delivers such a frame to a broker.
    """
    configure(spark)
    out = job_dir(spark, "jump_alerts_to_kafka", run)
    alerts = carried.jump_alerts(spark, stream_table(spark, base_dir, "readings"), out, limit)
    text = F.concat_ws(",", "id", F.col("seq").cast("string"), F.col("vc").cast("string"),
                       F.col("previous").cast("string"))
    return ksink.records(alerts, topic, ksink.utf8(text)).select("topic", "value")


def window_top_n_stream(spark: SparkSession, base_dir: str, n: int = 2, size: int = 10, slide: int = 5,
                        delay: int = 3, run: str | None = None) -> DataFrame:
    """Streaming top-N: per sliding event-time window, the ``n`` most frequent levels, emitted once when the
    per-arrival watermark (delay ``delay`` seconds) closes the window; rows behind it are dropped for it."""
    from tidewater.streaming import topn as stream_topn

    configure(spark)
    out = job_dir(spark, "window_top_n_stream", run)
    return stream_topn.run(spark, stream_table(spark, base_dir, "readings"), out, n, size, slide, delay)
