"""Extension points for user-written Python logic, run in Arrow batches.

Built-in operators stay in JVM column expressions; these are for logic a user
brings along. Every hook receives a pandas DataFrame of rows (one Arrow batch)
and returns a Series or DataFrame, so Python is called once per batch, never
once per row. A per-row function can be lifted with :func:`per_row`.

Integer columns that may hold nulls arrive as pandas nullable integers
(``Int32`` / ``Int64``), so ``pd.NA`` stands for a missing level.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BatchFn = Callable[[pd.DataFrame], pd.Series]


def per_row(fn: Callable[[dict], Any]) -> BatchFn:
    """Lift a function of one row (a dict) to a function of a batch."""
    def batch(pdf: pd.DataFrame) -> pd.Series:
        return pd.Series([fn(r) for r in pdf.to_dict("records")], index=pdf.index, dtype=object)
    return batch


def _nullable(pdf: pd.DataFrame, schema: T.StructType) -> pd.DataFrame:
    for f in schema.fields:
        if isinstance(f.dataType, T.IntegerType):
            pdf[f.name] = pdf[f.name].astype("Int32")
        elif isinstance(f.dataType, T.LongType):
            pdf[f.name] = pdf[f.name].astype("Int64")
    return pdf


def _frame(rows: list[dict], schema: T.StructType) -> pd.DataFrame:
    """Rows as a frame typed by ``schema``; integer columns stay exact when nulls occur."""
    pdf = pd.DataFrame(rows, columns=schema.fieldNames(), dtype=object)
    return _nullable(pdf, schema)


def _text(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None or v is pd.NA or (isinstance(v, float) and v != v) else str(v))


def apply_scalar(df: DataFrame, map_fn: BatchFn, filter_fn: BatchFn, key_fn: BatchFn,
                 keep: str = "seq") -> DataFrame:
    """Filter rows with ``filter_fn``, then add ``value = map_fn`` and ``group_key = key_fn`` as text.

    All three user functions run in one pass over each Arrow batch. Output:
    ``keep, group_key, value``.
    """
    in_schema = df.schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = _nullable(pdf, in_schema)
            mask = filter_fn(pdf).fillna(False).astype(bool)
            sel = pdf[mask.to_numpy()]
            yield pd.DataFrame({keep: sel[keep].to_numpy(), "group_key": _text(key_fn(sel)).to_numpy(),
                                "value": _text(map_fn(sel)).to_numpy()})

    schema = T.StructType([in_schema[keep], T.StructField("group_key", T.StringType()),
                           T.StructField("value", T.StringType())])
    return df.mapInPandas(run, schema)


def apply_flat(df: DataFrame, fn: Callable[[pd.DataFrame], pd.Series], keep: str = "seq") -> DataFrame:
    """Turn every row into zero or more texts: ``fn`` maps a batch to a Series of lists.

    Output: ``keep, pos, value`` with ``pos`` the 0-based index in the row's list.
    """
    in_schema = df.schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = _nullable(pdf, in_schema)
            lists = [list(x) if x is not None else [] for x in fn(pdf)]
            counts = np.array([len(x) for x in lists], dtype=np.int64)
            pos = np.concatenate([np.arange(n, dtype=np.int32) for n in counts]) if len(counts) else \
                np.array([], dtype=np.int32)
            values = pd.Series([v for x in lists for v in x], dtype=object)
            yield pd.DataFrame({keep: pdf[keep].to_numpy().repeat(counts), "pos": pos.astype(np.int32),
                                "value": _text(values).to_numpy()})

    schema = T.StructType([in_schema[keep], T.StructField("pos", T.IntegerType()),
                           T.StructField("value", T.StringType())])
    return df.mapInPandas(run, schema)


@dataclass
class TaskHooks:
    """Per-task lifecycle of a user mapper.

    ``setup(task_index)`` runs once per task before its first batch and returns
    a context; ``fn(context, batch)`` maps each batch; ``teardown(context)``
    runs once per task, also when the task fails.
    """

    fn: Callable[[Any, pd.DataFrame], pd.Series]
    setup: Callable[[int], Any] = lambda task_index: {"task_index": task_index}
    teardown: Callable[[Any], None] = lambda context: None


def map_with_lifecycle(df: DataFrame, hooks: TaskHooks, out_type: T.DataType, keep: str = "seq",
                       name: str = "v") -> DataFrame:
    """Map each batch with ``hooks.fn``, setting up and tearing down once per task."""
    in_schema = df.schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        context = hooks.setup(ctx.partitionId() if ctx is not None else 0)
        try:
            for pdf in batches:
                pdf = _nullable(pdf, in_schema)
                yield pd.DataFrame({keep: pdf[keep].to_numpy(), name: hooks.fn(context, pdf).to_numpy()})
        finally:
            hooks.teardown(context)

    schema = T.StructType([in_schema[keep], T.StructField(name, out_type)])
    return df.mapInPandas(run, schema)


@dataclass
class Aggregate:
    """A user aggregate: ``create() -> acc``, ``add(acc, values) -> acc`` (a batch of values),
    ``merge(a, b) -> acc`` and ``result(acc) -> dict`` of output columns (typed by ``schema``).

    ``merge`` must be associative and commutative; the result then does not
    depend on partitioning or merge order.
    """

    create: Callable[[], Any]
    add: Callable[[Any, pd.Series], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], dict]
    schema: T.StructType = field(default_factory=T.StructType)


def _add_levels(acc: tuple[int, int], levels: pd.Series) -> tuple[int, int]:
    """Count and sum of ``levels`` added to ``acc``; called for every key of a batch, most with few rows."""
    values = levels.to_numpy()
    if values.dtype.kind != "i":  # only other types can hold nulls
        values = levels.dropna().astype("int64").to_numpy()
    return acc[0] + len(values), acc[1] + int(values.sum(dtype="int64"))


def mean_aggregate() -> Aggregate:
    """(count, sum) accumulator returning n, vc_sum and vc_avg = sum / count."""
    return Aggregate(
        create=lambda: (0, 0),
        add=_add_levels,
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        result=lambda acc: {"n": acc[0], "vc_sum": acc[1], "vc_avg": acc[1] / acc[0] if acc[0] else None},
        schema=T.StructType([T.StructField("n", T.LongType()), T.StructField("vc_sum", T.LongType()),
                             T.StructField("vc_avg", T.DoubleType())]),
    )


# rows folded per group-by on the map side of a user aggregate
PARTIAL_ROWS = 1_000_000


def aggregate_by_key(df: DataFrame, key: str, value: str, agg: Aggregate) -> DataFrame:
    """Run ``agg`` per ``key``: partial accumulators per input partition, merged after one shuffle.

    The map side folds each batch into one accumulator per key (so a hot key
    contributes one partial per task, not its rows); the partials are shuffled
    by key and merged in a grouped pandas step.
    """
    key_type = df.schema[key].dataType

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        pending: list[pd.DataFrame] = []
        rows = 0

        def fold() -> None:
            pdf = pd.concat(pending, ignore_index=True)
            for k, values in pdf.groupby(key, sort=False, dropna=False)[value]:
                accs[k] = agg.add(accs.get(k, agg.create()), values)

        for pdf in batches:
            pending.append(pdf)
            rows += len(pdf)
            if rows >= PARTIAL_ROWS:
                fold()
                pending, rows = [], 0
        if pending:
            fold()
        yield pd.DataFrame({key: list(accs.keys()), "_acc": [pickle.dumps(a) for a in accs.values()]})

    partial_schema = T.StructType([T.StructField(key, key_type), T.StructField("_acc", T.BinaryType())])
    parts = df.select(key, value).mapInPandas(partial, partial_schema)

    out_schema = T.StructType([T.StructField(key, key_type), *agg.schema.fields])

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for k, blob in zip(pdf[key], pdf["_acc"]):
                acc = pickle.loads(blob)
                accs[k] = agg.merge(accs[k], acc) if k in accs else agg.merge(agg.create(), acc)
        yield _frame([{key: k, **agg.result(a)} for k, a in accs.items()], out_schema)

    # partials are few per key (one per input task); one Python call per partition merges them
    return parts.repartition(key).mapInPandas(final, out_schema)


class KeyedProcessor:
    """User code run per key over its rows in order, with state and timers.

    Override :meth:`process` (called per row) and optionally :meth:`on_timer`.
    ``state`` is a dict private to the key. Timers are registered through
    ``timers.event(t)`` (fires when the watermark of all keys reaches ``t``) and
    ``timers.arrival(t)`` (fires when a row of any key arrives at or after
    ``t``); equal timers collapse. :mod:`tidewater.streaming.process` runs it.
    """

    def process(self, key: Any, row: dict, state: dict, timers: "Timers") -> Iterable[dict]:
        return ()

    def on_timer(self, key: Any, kind: str, t: Any, state: dict, timers: "Timers") -> Iterable[dict]:
        return ()


class Timers:
    def __init__(self) -> None:
        self.pending: dict[tuple[str, Any], None] = {}

    def event(self, t: Any) -> None:
        self.pending[("event", t)] = None

    def arrival(self, t: Any) -> None:
        self.pending[("arrival", t)] = None

    def cancel(self, kind: str, t: Any) -> None:
        self.pending.pop((kind, t), None)

    def due(self, event_progress: Any, arrival_now: Any) -> list[tuple[str, Any]]:
        out = []
        for kind, t in list(self.pending):
            now = event_progress if kind == "event" else arrival_now
            if now is not None and now >= t:
                out.append((kind, t))
        for item in sorted(out, key=lambda x: (x[1], x[0])):
            self.pending.pop(item, None)
        return sorted(out, key=lambda x: (x[1], x[0]))
