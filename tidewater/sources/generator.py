"""Generated records: ``Number:<i>`` lines, bounded (batch) or at a fixed rate (stream).

Useful to exercise sinks and streaming jobs without a feed. The batch form
is ``spark.range`` (distributed over tasks, each holding a contiguous range of
``i``); the stream form is Spark's ``rate`` source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX = "Number:"


def numbers(spark: SparkSession, count: int, start: int = 0, partitions: int | None = None) -> DataFrame:
    """``count`` rows ``seq = i`` and ``value = 'Number:' + i`` for ``i`` from ``start``."""
    r = spark.range(start, start + count, 1, partitions)
    return r.select(F.col("id").alias("seq"), F.concat(F.lit(PREFIX), F.col("id").cast("string")).alias("value"))


def number_stream(spark: SparkSession, rows_per_second: int = 10, partitions: int = 1) -> DataFrame:
    """An unbounded stream of ``Number:<i>`` values at ``rows_per_second``, with their generation time."""
    r = (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
         .option("numPartitions", partitions).load())
    return r.select(F.col("value").alias("seq"), F.col("timestamp").alias("pt"),
                    F.concat(F.lit(PREFIX), F.col("value").cast("string")).alias("value"))
