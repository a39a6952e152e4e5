"""Publishing each arrival of a stream as one record, however far apart its repeats are."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.streaming import runner
from tidewater.streaming.tables import BatchTable, range_slot, read_batches, touched_slots


def publish_once(spark: SparkSession, arrivals: DataFrame, to_records: Callable[[DataFrame], DataFrame], out: str,
                 deliver: Callable[[DataFrame], None] | None = None, available_now: bool = True,
                 trigger_seconds: float = 2.0) -> DataFrame:
    """Write ``to_records`` of every distinct ``seq`` in ``arrivals`` below ``out`` once; returns all records so far.

    Rows of one ``seq`` are copies, and they may come in any order. Published
    values are kept in a table, of which a micro-batch reads only the slots
    that its own rows fall in. ``deliver`` is given the records of each
    micro-batch too, for a broker say; one that runs again after a stop delivers
    them again. Run with the same ``out`` to go on.
    """
    published = BatchTable(spark, f"{out}/published", "seq long")
    schema = to_records(arrivals).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        # the first batch sets how wide a slot is: an eighth of its own range
        width = published.facts(batch_id).get("width")
        if width is None:
            low, high = batch.agg(F.min("seq"), F.max("seq")).first()
            width = None if high is None else (high - low) // 8 + 1
        rows = batch.distinct().withColumn("slot", range_slot(F.col("seq"), width or 1)).persist()
        try:
            known = published.read(batch_id, touched_slots(rows))
            new = rows.join(known, "seq", "left_anti")
            folder = f"{out}/records/batch={batch_id}"
            records = to_records(new.drop("slot"))
            records.write.mode("overwrite").parquet(folder)
            if deliver:
                deliver(spark.read.schema(records.schema).parquet(folder))
            published.write(new.select("seq", "slot"), batch_id, facts={"width": width})
        finally:
            rows.unpersist()

    runner.run_each_batch(arrivals, write, f"{out}/checkpoint", available_now, trigger_seconds)
    return read_batches(spark, f"{out}/records", schema)
