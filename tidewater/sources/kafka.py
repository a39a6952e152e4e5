"""The reading topic as a stream: a live Kafka subscription, or a stored dump of it.

Both give frames with Kafka's record schema (key, value, topic, partition,
offset, timestamp, timestampType), so every downstream job runs unchanged on
either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.sources.tables import stream_table

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def subscribe(spark: SparkSession, bootstrap_servers: str, topics: str, group_id: str | None = None,
              starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topics`` (comma list) with a consumer group; latest offsets unless told otherwise.

    Needs the Spark Kafka connector on the classpath. Offsets consumed are
    tracked in the query checkpoint, so a restarted query resumes where it
    stopped.
    """
    r = (spark.readStream.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topics)
         .option("startingOffsets", starting_offsets))
    if group_id:
        r = r.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return r.load()


def replay(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored dump of topic records: the table ``name`` of ``base_dir``, which has the record schema."""
    return stream_table(spark, base_dir, name, max_files_per_trigger)
