"""Jobs that run user-written Python logic over readings and counter integers.

Each job takes the user's functions as parameters; the defaults reproduce the
standard behaviour described per job.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import udfs
from tidewater.plans.basic import valid_numbers
from tidewater.session import configure
from tidewater.sources.tables import arrivals, keyed_readings, read_table
from tidewater.streaming.process import process_table


def _id(p: pd.DataFrame) -> pd.Series:
    return p["id"]


def _is_s1(p: pd.DataFrame) -> pd.Series:
    return p["id"] == "s1"


def udf_scalar(spark: SparkSession, base_dir: str, map_fn: udfs.BatchFn = _id, filter_fn: udfs.BatchFn = _is_s1,
               key_fn: udfs.BatchFn = _id) -> DataFrame:
    """User map, filter predicate and key selector over every distinct reading (null levels passed as null).

    Output: seq, group_key = key_fn(reading), value = map_fn(reading) for
    readings where filter_fn holds, both as text.
    """
    configure(spark)
    r = arrivals(read_table(spark, base_dir, "readings"), "id", "ts", "vc")
    return udfs.apply_scalar(r, map_fn, filter_fn, key_fn)


def level_or_time_and_level(p: pd.DataFrame, a: str = "s1", b: str = "s2") -> pd.Series:
    """Default one-to-many rule: sensor ``a`` gives [vc], ``b`` gives [ts, vc], others nothing."""
    out = []
    for id_, ts, vc in zip(p["id"], p["ts"], p["vc"]):
        if id_ == a:
            out.append([vc])
        elif id_ == b:
            out.append([ts, vc])
        else:
            out.append([])
    return pd.Series(out, index=p.index, dtype=object)


def udtf_flatmap(spark: SparkSession, base_dir: str,
                 fn: Callable[[pd.DataFrame], pd.Series] = level_or_time_and_level) -> DataFrame:
    """A user function turning each distinct reading into zero or more texts: seq, pos, value."""
    configure(spark)
    r = arrivals(read_table(spark, base_dir, "readings"), "id", "ts", "vc")
    return udfs.apply_flat(r, fn)


def _plus_one(context, p: pd.DataFrame) -> pd.Series:
    return p["n"].astype("int64") + 1


def udf_partition_lifecycle(spark: SparkSession, base_dir: str,
                            hooks: udfs.TaskHooks | None = None) -> DataFrame:
    """Counter integers mapped by a user function with per-task set-up and tear-down: seq, v = n + 1 (64-bit)."""
    nums = valid_numbers(spark, base_dir).select("seq", "n")
    return udfs.map_with_lifecycle(nums, hooks or udfs.TaskHooks(fn=_plus_one), T.LongType())


def udaf_accumulator(spark: SparkSession, base_dir: str, agg: udfs.Aggregate | None = None) -> DataFrame:
    """A user aggregate (create, add, merge, result) per sensor; by default count, sum and mean level."""
    configure(spark)
    r = keyed_readings(read_table(spark, base_dir, "readings"))
    return udfs.aggregate_by_key(r, "id", "vc", agg or udfs.mean_aggregate())


class LevelWatch(udfs.KeyedProcessor):
    """Default keyed process: jump alerts from a remembered level, plus two follow-ups per reading.

    Emits 'jump' when the level moves by more than ``limit`` from the previous
    one (0 at first), 'quiet' when an arrival-time follow-up ``pt + after``
    comes due (a later reading arrived after it), and 'deadline' when the
    sensor's event time passes ``et + after``.
    """

    def __init__(self, limit: int = 10, after_ms: int = 5000) -> None:
        self.limit, self.after_ms = limit, after_ms

    def process(self, key, row, state, timers):
        prev = state.get("previous", 0)
        state["previous"] = int(row["vc"])
        timers.arrival(int(row["pt_ms"]) + self.after_ms)
        timers.event(int(row["ts"]) * 1000 + self.after_ms)
        if abs(int(row["vc"]) - prev) > self.limit:
            yield {"id": key, "kind": "jump", "seq": int(row["seq"]), "t_ms": int(row["ts"]) * 1000,
                   "vc": int(row["vc"]), "previous": prev}

    def on_timer(self, key, kind, t, state, timers):
        yield {"id": key, "kind": "quiet" if kind == "arrival" else "deadline", "seq": None, "t_ms": int(t),
               "vc": None, "previous": state.get("previous")}


KEYED_PROCESS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("t_ms", T.LongType()), T.StructField("vc", T.IntegerType()), T.StructField("previous", T.IntegerType()),
])


def keyed_process(spark: SparkSession, base_dir: str, processor_factory: Callable[[], udfs.KeyedProcessor] = LevelWatch,
                  out_schema: T.StructType = KEYED_PROCESS_SCHEMA, delay_ms: int = 3000) -> DataFrame:
    """Arbitrary user code per sensor with its own state and timers, over each sensor's readings in seq order.

    ``streams.keyed_process_stream`` gives the same rows from a stream.
    """
    configure(spark)
    r = keyed_readings(read_table(spark, base_dir, "readings"), "pt")
    r = r.withColumn("et_ms", F.col("ts") * 1000).withColumn("pt_ms", F.unix_millis("pt")).drop("pt")
    return process_table(r, "id", processor_factory, out_schema, delay_ms)
