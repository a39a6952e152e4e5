"""Relational-database sink: parsed readings inserted as (id, ts, vc) rows in batches.

Each micro-batch is inserted through Spark's JDBC writer (``batchsize`` rows
per round trip) and then recorded in a ledger table under its batch id, in
the same database. A batch whose id is already in the ledger is skipped, so a
query restarted from its checkpoint does not insert a batch twice once it has
been recorded. Rows are plain inserts: equal readings from different arrivals
both stay.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming import runner


def insert_readings(df: DataFrame, url: str, table: str, properties: dict[str, str],
                    batch_rows: int = 100, retries: int = 3) -> None:
    """Append ``id, ts, vc`` rows to ``table``, ``batch_rows`` per round trip, retrying failed writes."""
    rows = df.select("id", "ts", "vc")
    for attempt in range(retries + 1):
        try:
            rows.write.mode("append").option("batchsize", batch_rows).jdbc(url, table, properties=properties)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(2 ** attempt)


def _ledger_has(spark: SparkSession, url: str, ledger: str, properties: dict[str, str], batch_id: int) -> bool:
    try:
        seen = spark.read.jdbc(url, ledger, properties=properties).where(F.col("batch_id") == batch_id)
        return seen.limit(1).count() > 0
    except Exception:
        return False


def stream_to_table(spark: SparkSession, parsed: DataFrame, url: str, table: str, properties: dict[str, str],
                    checkpoint: str, batch_rows: int = 100, retries: int = 3, flush_seconds: float = 3.0,
                    available_now: bool = False) -> StreamingQuery:
    """Insert the valid rows of a parsed reading stream into ``table``; a micro-batch every ``flush_seconds``."""
    ledger = f"{table}_batches"

    def write(batch: DataFrame, batch_id: int) -> None:
        if _ledger_has(spark, url, ledger, properties, batch_id):
            return
        insert_readings(batch.where(F.col("error").isNull()), url, table, properties, batch_rows, retries)
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").jdbc(url, ledger, properties=properties)

    return runner.run_each_batch(parsed, write, checkpoint, available_now=available_now, trigger_seconds=flush_seconds)
