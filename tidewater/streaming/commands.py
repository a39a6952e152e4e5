"""The current state of every valve command, kept while commands and acknowledgements arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.streaming import runner
from tidewater.streaming.tables import SLOT, BatchTable, range_slot, touched_slots

# Neighbouring command ids that share a slot of the table.
IDS_PER_SLOT = 100_000
_SEND = "struct<ts: bigint, amount: int, action: string, sensor_id: string>"
STATES = f"cmd_id long, sends long, latest {_SEND}, first_ack_ts long, done_ts long"
STRAYS = "cmd_id long, first_ack_ts long, done_ts long"


def command_changes(commands: DataFrame) -> DataFrame:
    """Sends of commands as states that can be merged."""
    return commands.select("cmd_id", F.lit(1).cast("long").alias("sends"), F.struct("ts", "amount", "action", "sensor_id").alias("latest"),
                           F.lit(None).cast("long").alias("first_ack_ts"), F.lit(None).cast("long").alias("done_ts"))


def ack_changes(acks: DataFrame) -> DataFrame:
    """Acknowledgements as states that can be merged."""
    done = F.col("status").isin("ok", "oK", "Ok", "OK")
    return acks.select("cmd_id", F.lit(0).cast("long").alias("sends"), F.lit(None).cast(_SEND).alias("latest"),
                       F.col("ack_ts").alias("first_ack_ts"), F.when(done, F.col("ack_ts")).alias("done_ts"))


def merged(states: DataFrame) -> DataFrame:
    """States of the same command as one. Their order does not matter.

    Of several sends the one with the highest time is the latest; then the
    highest amount (null is lowest), the last action and the last sensor decide.
    """
    return states.groupBy("cmd_id").agg(F.sum("sends").alias("sends"), F.max("latest").alias("latest"),
                                        F.min("first_ack_ts").alias("first_ack_ts"), F.min("done_ts").alias("done_ts"))


def keep_status(spark: SparkSession, commands: DataFrame, acks: DataFrame, out: str, available_now: bool = True,
                trigger_seconds: float = 2.0) -> DataFrame:
    """Merge the streams of commands and acknowledgements into the table at ``out``; returns one row per command sent.

    A micro-batch rewrites just the slots of the command ids in it.
    Acknowledgements whose command has not come are listed in a second table,
    ``<out>/acks_without_command``, and leave it when the command arrives.
    Run again with the same ``out`` to go on after a stop.
    """
    table = BatchTable(spark, f"{out}/commands", STATES)
    strays = BatchTable(spark, f"{out}/acks_without_command", STRAYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        slot = range_slot(F.col("cmd_id"), IDS_PER_SLOT)
        new = merged(batch).persist()
        slots = touched_slots(new.select(slot))
        states = merged(new.unionByName(table.read(batch_id, slots))).withColumn(SLOT, slot).persist()
        try:
            strays.write(states.where("sends = 0").select("cmd_id", "first_ack_ts", "done_ts", SLOT), batch_id, replace=True, slots=slots)
            table.write(states, batch_id, replace=True, slots=slots)
        finally:
            states.unpersist()
            new.unpersist()

    runner.run_each_batch(command_changes(commands).unionByName(ack_changes(acks)), write, f"{out}/checkpoint", available_now,
                          trigger_seconds)
    status = F.when(F.col("done_ts").isNotNull(), "done").when(F.col("first_ack_ts").isNotNull(), "failed").otherwise("open")
    return table.read().where("sends > 0").select("cmd_id", "latest.sensor_id", "latest.action", "latest.amount", "sends",
                                                  F.col("latest.ts").alias("sent_ts"), status.alias("status"), "done_ts")
