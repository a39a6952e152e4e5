"""User code per key with state and timers, on stored tables and on streams alike.

A :class:`~tidewater.functions.udfs.KeyedProcessor` sees its key's rows in
order. Time is the same for all keys: event-time timers follow the watermark
(the highest event time of all earlier arrivals, less a delay), arrival-time
timers the latest arrival. So the timer of a key fires although the key itself
has fallen silent.

A stored table is processed as one micro-batch. On a stream every key's state
and pending timers are kept between micro-batches, and all timers that are due
fire at the end of each. A key's rows are read one after the other, since user
code may do anything with its state: one task reads them, without holding them.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidewater.functions.udfs import KeyedProcessor, Timers
from tidewater.operators.scan import Agg, keyed_scan, with_chunk
from tidewater.streaming import runner
from tidewater.streaming.carried import BEFORE_ALL
from tidewater.streaming.tables import SLOT, BatchTable, new_arrivals, read_batches, remember_arrivals

END_OF_TIME = 1 << 62
STATES = "key string, state binary"


def with_watermarks(rows: DataFrame, delay_ms: int, highest_ms: int | None = None) -> DataFrame:
    """``rows`` (``seq``, ``et_ms``) with ``wm_ms``, the watermark each sees on arrival; null for the first of all."""
    seen = keyed_scan(with_chunk(rows), [], ["seq"], [Agg("wm_ms", "max", F.col("et_ms"), inclusive=False)])
    return seen.withColumn("wm_ms", F.greatest("wm_ms", F.lit(highest_ms).cast("long")) - (delay_ms + 1))


def step(rows: DataFrame, states: DataFrame, key: str, processor: Callable[[], KeyedProcessor], output: T.StructType,
         watermark: int | None, clock: int | None) -> DataFrame:
    """Run the processor over new ``rows`` and fire what is due by ``watermark`` and ``clock`` at their end.

    ``rows`` have ``seq, et_ms, pt_ms, wm_ms``. Returns the columns of
    ``output`` and, in rows of their own, each key's next ``key, state``.
    """
    result = T.StructType([*output.fields, T.StructField("_key", T.StringType()), T.StructField("_state", T.BinaryType())])
    arrow = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, current, state, timers = processor(), None, {}, Timers()

        def fire(wm, now):
            while due := timers.due(wm, now):
                for kind, t in due:
                    yield from code.on_timer(current, kind, t, state, timers)

        def finish():
            if current is not None:
                yield from fire(watermark, clock)
                if state or timers.pending:
                    yield {"_key": current, "_state": pickle.dumps((state, timers.pending))}

        for batch in batches:
            out: list[dict] = []
            for row in batch.to_pylist():
                if row["_key"] != current:
                    out += finish()
                    current, state, timers = row["_key"], {}, Timers()
                if row["_state"] is not None:
                    state, timers.pending = pickle.loads(row["_state"])
                    continue
                out += fire(row["wm_ms"], row["pt_ms"])
                out += code.process(current, row, state, timers)
            yield pa.RecordBatch.from_pylist(out, arrow)
        yield pa.RecordBatch.from_pylist(list(finish()), arrow)

    before = states.select(F.col("key").alias("_key"), F.col("state").alias("_state"), F.lit(BEFORE_ALL).alias("seq"))
    both = rows.withColumn("_key", F.col(key)).unionByName(before, allowMissingColumns=True)
    return both.repartition("_key").sortWithinPartitions("_key", "seq").mapInArrow(run, result)


def _results(stepped: DataFrame) -> DataFrame:
    return stepped.where("_key IS NULL").drop("_key", "_state")


def process_table(rows: DataFrame, key: str, processor: Callable[[], KeyedProcessor], output: T.StructType,
                  delay_ms: int = 0, end_of_input: bool = False) -> DataFrame:
    """What the processor emits over a table of distinct arrivals with ``seq, et_ms, pt_ms``.

    Timers that are not due after the last arrival stay silent, unless
    ``end_of_input`` lets time run on.
    """
    highest, clock = (END_OF_TIME, END_OF_TIME) if end_of_input else rows.agg(F.max("et_ms"), F.max("pt_ms")).first()
    watermark = None if highest is None else highest - delay_ms - 1
    nothing = rows.sparkSession.createDataFrame([], STATES)
    return _results(step(with_watermarks(rows, delay_ms), nothing, key, processor, output, watermark, clock))


def stored_rows(spark: SparkSession, out: str, output: T.StructType) -> DataFrame:
    """What the micro-batches of :func:`process_stream` in ``out`` emitted so far, without the rows that ``end_of_input`` adds."""
    return read_batches(spark, f"{out}/rows", output)


def process_stream(spark: SparkSession, stream: DataFrame, out: str, key: str, processor: Callable[[], KeyedProcessor],
                   output: T.StructType, delay_ms: int = 0, end_of_input: bool = False, available_now: bool = True,
                   trigger_seconds: float = 2.0, aside: str | None = None) -> DataFrame:
    """As :func:`process_table`, over a stream in order of ``seq``; returns all that was emitted so far.

    Checkpoint, states and output lie in ``out``; run the job there again to go
    on after a stop. The rows that ``end_of_input`` adds are not stored, so
    more input may follow. Rows that have a value in the column ``aside`` are
    stored in files of their own: who reads only these, or only the others,
    skips the rest.
    """
    seen = BatchTable(spark, f"{out}/seen", "seq long")
    states = BatchTable(spark, f"{out}/states", STATES)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = new_arrivals(seen, batch, batch_id).persist()
        try:
            past = seen.facts(batch_id)
            highest, clock = (max([v for v in pair if v is not None], default=None) for pair in
                              zip(rows.agg(F.max("et_ms"), F.max("pt_ms")).first(), (past.get("highest"), past.get("clock"))))
            watermark = None if highest is None else highest - delay_ms - 1
            stepped = step(with_watermarks(rows, delay_ms, past.get("highest")), states.read(batch_id), key, processor, output,
                           watermark, clock).persist()
            # the states come first: this fills the cache once, before the results read it from two sides
            kept = stepped.where("_key IS NOT NULL").select(F.col("_key").alias("key"), F.col("_state").alias("state"))
            states.write(kept.withColumn(SLOT, F.lit(0)), batch_id, replace=True)
            results = _results(stepped)
            if aside:
                results = results.where(F.col(aside).isNull()).unionByName(results.where(F.col(aside).isNotNull()))
            results.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
            remember_arrivals(seen, rows, batch_id, highest=highest, clock=clock)
            stepped.unpersist()
        finally:
            rows.unpersist()

    runner.run_each_batch(stream, write, f"{out}/checkpoint", available_now, trigger_seconds)
    emitted = stored_rows(spark, out, output)
    if not end_of_input:
        return emitted
    nothing = spark.createDataFrame([], T.StructType([*stream.schema.fields, T.StructField("wm_ms", T.LongType())]))
    return emitted.unionByName(_results(step(nothing, states.read(), key, processor, output, END_OF_TIME, END_OF_TIME)))
