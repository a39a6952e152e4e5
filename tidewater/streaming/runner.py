"""Starting, running and stopping checkpointed streaming queries.

Jobs run in two modes: as a service (``trigger_seconds``: a micro-batch, and so
a checkpoint of offsets and state, every few seconds) or as a catch-up run
that processes everything available and stops (``available_now``). Either
way the checkpoint lets a stopped query resume with no loss or repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

class CatchUpLimit(RuntimeError):
    """A catch-up run reached its time limit before it had processed everything."""


def with_trigger(w: DataStreamWriter, available_now: bool, trigger_seconds: float) -> DataStreamWriter:
    if available_now:
        return w.trigger(availableNow=True)
    return w.trigger(processingTime=f"{trigger_seconds} seconds")


def run_to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                 available_now: bool = True, trigger_seconds: float = 2.0, name: str | None = None,
                 timeout: float | None = None) -> StreamingQuery:
    """Append a stream to a file sink (each micro-batch committed exactly once via the sink log)."""
    w = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    q = with_trigger(w, available_now, trigger_seconds).start()
    return finish(q, available_now, timeout)


def run_each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True,
                   trigger_seconds: float = 2.0, timeout: float | None = None) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` per micro-batch; ``fn`` must be idempotent per ``batch_id``."""
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    q = with_trigger(w, available_now, trigger_seconds).start()
    return finish(q, available_now, timeout)


def finish(q: StreamingQuery, available_now: bool, timeout: float | None) -> StreamingQuery:
    """For a catch-up run, wait until it has processed everything.

    With a ``timeout`` in seconds, a run that is not done by then is stopped and
    raises :class:`CatchUpLimit`, since its output is only a part; its
    checkpoint lets a later run finish the rest.
    """
    if available_now:
        try:
            done = q.awaitTermination(timeout) if timeout is not None else q.awaitTermination() is None
        finally:
            if q.isActive:
                q.stop()
        if q.exception() is not None:
            raise q.exception()
        if not done:
            raise CatchUpLimit(f"not finished after {timeout} seconds")
    return q
