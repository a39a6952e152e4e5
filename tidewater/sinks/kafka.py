"""Message-queue sinks: records shaped for the Kafka sink, and the checkpointed writer.

A record frame has ``topic``, ``value`` (binary) and optionally ``key`` and
``headers``. Spark's Kafka sink delivers at least once: after a restart a
consumer may see a record twice, so each record carries its arrival ``seq``
in a header and consumers drop repeats by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def utf8(col: str | Column) -> Column:
    return F.encode(F.col(col) if isinstance(col, str) else col, "UTF-8")


def records(df: DataFrame, topic: str, value: Column, key: Column | None = None,
            seq_col: str | None = "seq") -> DataFrame:
    """Shape rows as Kafka records: topic, [key,] value and a ``seq`` header."""
    cols = [F.lit(topic).alias("topic")]
    if key is not None:
        cols.append(key.alias("key"))
    cols.append(value.alias("value"))
    if seq_col is not None:
        header = F.struct(F.lit("seq").alias("key"), utf8(F.col(seq_col).cast("string")).alias("value"))
        cols.append(F.array(header).alias("headers"))
    return df.select(*cols)


def start_kafka_sink(records_stream: DataFrame, bootstrap_servers: str, checkpoint: str,
                     trigger_seconds: float = 2.0, extra_options: dict[str, str] | None = None) -> StreamingQuery:
    """Write a streaming record frame to Kafka, checkpointing every ``trigger_seconds``.

    Needs the Spark Kafka connector on the classpath. Headers are written when
    the frame has a ``headers`` column.
    """
    w = (records_stream.writeStream.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("checkpointLocation", checkpoint)
         .option("includeHeaders", "true")
         .trigger(processingTime=f"{trigger_seconds} seconds"))
    for k, v in (extra_options or {}).items():
        w = w.option(k, v)
    return w.start()
