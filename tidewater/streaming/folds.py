"""Streaming forms of the per-sensor running jobs: one fold per key across micro-batches.

A :class:`Fold` is the state machine of one key: ``start()`` gives the initial
state, ``step(state, row)`` returns the new state and the rows to emit. It
runs under ``applyInPandasWithState``: each micro-batch hands every key's new
rows, sorted by ``seq``, to the fold together with the key's state from the
previous batch (checkpointed with the query). A row at or below the last
``seq`` already folded is skipped if it repeats a remembered arrival; any
other one came too late for a result in arrival order, and the query fails
rather than leave it out. State is bounded per key (the last arrivals' ``seq``
and a few numbers, at most ``k`` or ``size`` values, or one count per distinct level).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any, Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.streaming.tables import OutOfOrderArrival

STATE = T.StructType([T.StructField("last_seq", T.LongType()), T.StructField("blob", T.BinaryType())])


@dataclass
class Fold:
    """Per-key state machine: ``start() -> state``; ``step(state, row) -> (state, [output dicts])``."""

    start: Callable[[], Any]
    step: Callable[[Any, dict], tuple[Any, list[dict]]]
    output: T.StructType
    columns: tuple[str, ...] = ("seq", "id", "ts", "vc")
    key: str = "id"
    order: str = "seq"
    skip_null_level: bool = True
    extra: dict = field(default_factory=dict)
    # optional vectorised form: (state, rows sorted by order) -> (state, output frame)
    step_batch: Callable[[Any, pd.DataFrame], tuple[Any, pd.DataFrame]] | None = None


# How many processed arrivals a key remembers to tell repeats from arrivals that come too late.
REMEMBERED = 10_000


def _unseen(rows: pd.DataFrame, order: str, recent: np.ndarray) -> pd.DataFrame:
    """Rows after the last processed one; those before it must repeat a remembered arrival, or the fold fails."""
    if not len(recent):
        return rows
    seq = rows[order].to_numpy(np.int64)
    missed = seq[(seq <= recent[-1]) & ~np.isin(seq, recent)]
    if len(missed):
        raise OutOfOrderArrival(f"{order} {missed[0]} arrived after {recent[-1]}")
    return rows[seq > recent[-1]]


def _apply(fold: Fold):
    names = fold.output.fieldNames()

    def run(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            _, blob = state.get
            s, recent = pickle.loads(blob)
        else:
            s, recent = fold.start(), np.zeros(0, np.int64)
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True).drop_duplicates(fold.order).sort_values(fold.order)
        rows = _unseen(rows, fold.order, recent)
        recent = np.append(recent, rows[fold.order].to_numpy(np.int64))[-REMEMBERED:]
        if fold.skip_null_level and "vc" in rows:
            rows = rows[rows["vc"].notna()]
        if not len(recent):
            return
        if not len(rows):
            state.update((int(recent[-1]), pickle.dumps((s, recent))))
            return
        if fold.step_batch is not None:
            s, frame = fold.step_batch(s, rows)
            state.update((int(recent[-1]), pickle.dumps((s, recent))))
            if len(frame):
                yield frame[names]
            return
        out: list[dict] = []
        for row in rows.to_dict("records"):
            s, emitted = fold.step(s, row)
            out.extend(emitted)
        state.update((int(recent[-1]), pickle.dumps((s, recent))))
        if out:
            pdf = pd.DataFrame(out, columns=names, dtype=object)
            for f in fold.output.fields:
                if isinstance(f.dataType, T.LongType):
                    pdf[f.name] = pdf[f.name].astype("Int64")
                elif isinstance(f.dataType, T.IntegerType):
                    pdf[f.name] = pdf[f.name].astype("Int32")
                elif isinstance(f.dataType, T.DoubleType):
                    pdf[f.name] = pdf[f.name].astype("float64")
            yield pdf

    return run


def run_fold(stream: DataFrame, fold: Fold) -> DataFrame:
    """Apply ``fold`` per key over a stream (or a batch frame) of rows."""
    return (stream.select(*fold.columns).groupBy(fold.key)
            .applyInPandasWithState(_apply(fold), fold.output, STATE, "append", GroupStateTimeout.NoTimeout))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()


def extreme(kind: str) -> Fold:
    """Lowest (``min``) or highest (``max``) level so far, with the key's first ``ts``."""
    pick = min if kind == "min" else max

    def step(s, r):
        first_ts, best = s if s else (int(r["ts"]), int(r["vc"]))
        best = pick(best, int(r["vc"]))
        return (first_ts, best), [{"seq": r["seq"], "id": r["id"], "ts": first_ts, "vc": best}]

    return Fold(lambda: None, step, _schema(("seq", L), ("id", S), ("ts", L), ("vc", I)))


def max_by() -> Fold:
    """The reading with the highest level so far; the earliest wins ties."""
    def step(s, r):
        if s is None or int(r["vc"]) > s[2]:
            s = (int(r["seq"]), int(r["ts"]), int(r["vc"]))
        return s, [{"seq": r["seq"], "id": r["id"], "max_seq": s[0], "ts": s[1], "vc": s[2]}]

    return Fold(lambda: None, step, _schema(("seq", L), ("id", S), ("max_seq", L), ("ts", L), ("vc", I)))


def totals() -> Fold:
    """Running 64-bit sum, count and average, with the reading's own ``ts``."""
    def step(s, r):
        n, total = s[0] + 1, s[1] + int(r["vc"])
        return (n, total), [{"seq": r["seq"], "id": r["id"], "ts": r["ts"], "vc_sum": total, "n": n,
                             "vc_avg": total / n}]

    def batch(s, rows):
        vc = rows["vc"].astype("int64").to_numpy()
        sums = s[1] + np.cumsum(vc)
        ns = s[0] + np.arange(1, len(vc) + 1, dtype=np.int64)
        frame = pd.DataFrame({"seq": rows["seq"].astype("int64").to_numpy(), "id": rows["id"].to_numpy(),
                              "ts": rows["ts"].astype("int64").to_numpy(), "vc_sum": sums, "n": ns,
                              "vc_avg": sums / ns})
        return (int(ns[-1]), int(sums[-1])), frame

    return Fold(lambda: (0, 0), step,
                _schema(("seq", L), ("id", S), ("ts", L), ("vc_sum", L), ("n", L), ("vc_avg", D)),
                step_batch=batch)


def histogram() -> Fold:
    """Occurrences of the reading's level so far (the change to the key's frequency map)."""
    def step(s, r):
        v = int(r["vc"])
        s[v] = s.get(v, 0) + 1
        return s, [{"seq": r["seq"], "id": r["id"], "vc": v, "n": s[v]}]

    return Fold(dict, step, _schema(("seq", L), ("id", S), ("vc", I), ("n", L)))


def top_values(k: int = 3) -> Fold:
    """The ``k`` highest levels so far, descending, duplicates kept."""
    def step(s, r):
        s = sorted(s + [int(r["vc"])], reverse=True)[:k]
        return s, [{"seq": r["seq"], "id": r["id"], "top": list(s)}]

    return Fold(list, step, _schema(("seq", L), ("id", S), ("top", T.ArrayType(I))))


def jump_alerts(limit: int = 10, ttl_seconds: float | None = None) -> Fold:
    """Readings whose level moves more than ``limit`` from the remembered previous level (0 at
    first, and after ``ttl_seconds`` of arrival-time silence when given)."""
    ttl_us = None if ttl_seconds is None else int(ttl_seconds * 1_000_000)

    def step(s, r):
        prev_vc, prev_pt = s
        pt_us = int(pd.Timestamp(r["pt"]).value // 1000) if ttl_us is not None else None
        previous = prev_vc if prev_vc is not None and (ttl_us is None or pt_us - prev_pt < ttl_us) else 0
        vc = int(r["vc"])
        out = [{"seq": r["seq"], "id": r["id"], "vc": vc, "previous": previous}] if abs(vc - previous) > limit else []
        return (vc, pt_us), out

    def batch(s, rows):
        vc = rows["vc"].astype("int64").to_numpy()
        prev = np.empty_like(vc)
        prev[0] = s[0] if s[0] is not None else 0
        prev[1:] = vc[:-1]
        known = np.ones(len(vc), dtype=bool)
        known[0] = s[0] is not None
        pt_us = None
        if ttl_us is not None:
            pt_us = rows["pt"].astype("int64").to_numpy() // 1000
            last = np.empty_like(pt_us)
            last[0] = s[1] if s[1] is not None else 0
            last[1:] = pt_us[:-1]
            known &= (pt_us - last) < ttl_us
        prev = np.where(known, prev, 0)
        alert = np.abs(vc - prev) > limit
        frame = pd.DataFrame({"seq": rows["seq"].astype("int64").to_numpy()[alert], "id": rows["id"].to_numpy()[alert],
                              "vc": vc[alert].astype("int32"), "previous": prev[alert].astype("int32")})
        return (int(vc[-1]), int(pt_us[-1]) if pt_us is not None else None), frame

    cols = ("seq", "id", "ts", "vc", "pt") if ttl_seconds is not None else ("seq", "id", "ts", "vc")
    return Fold(lambda: (None, None), step, _schema(("seq", L), ("id", S), ("vc", I), ("previous", I)),
                columns=cols, step_batch=batch)


def trigger(limit: int = 10) -> Fold:
    """Running count, sum and max of one endless window, emitted at readings above ``limit``."""
    def step(s, r):
        n, total, top = s[0] + 1, s[1] + int(r["vc"]), max(s[2], int(r["vc"])) if s[0] else int(r["vc"])
        out = [{"seq": r["seq"], "id": r["id"], "n": n, "vc_sum": total, "vc_max": top}] if r["vc"] > limit else []
        return (n, total, top), out

    return Fold(lambda: (0, 0, 0), step, _schema(("seq", L), ("id", S), ("n", L), ("vc_sum", L), ("vc_max", I)))


def count_windows(size: int = 5) -> Fold:
    """Every ``size`` consecutive readings of a key as one window; an incomplete tail waits."""
    def step(s, r):
        s = s + [(int(r["seq"]), int(r["vc"]))]
        if len(s) < size:
            return s, []
        return [], [{"id": r["id"], "first_seq": s[0][0], "last_seq": s[-1][0], "n": size,
                     "vc_sum": sum(v for _, v in s)}]

    return Fold(list, step, _schema(("id", S), ("first_seq", L), ("last_seq", L), ("n", L), ("vc_sum", L)))


def sliding_count_windows(size: int = 5, slide: int = 2) -> Fold:
    """At every ``slide``-th reading, the aggregate of the last ``size`` readings at most."""
    def step(s, r):
        count, buf = s
        count += 1
        buf = (buf + [(int(r["seq"]), int(r["vc"]))])[-size:]
        out = []
        if count % slide == 0:
            out.append({"id": r["id"], "last_seq": buf[-1][0], "first_seq": buf[0][0], "n": len(buf),
                        "vc_sum": sum(v for _, v in buf)})
        return (count, buf), out

    return Fold(lambda: (0, []), step, _schema(("id", S), ("last_seq", L), ("first_seq", L), ("n", L), ("vc_sum", L)))


def word_counts() -> Fold:
    """At each word occurrence, the word's count so far (rows ordered by an arrival ``seq``)."""
    def step(n, r):
        return n + 1, [{"path": r["path"], "line_no": r["line_no"], "pos": r["pos"], "word": r["word"], "n": n + 1}]

    return Fold(lambda: 0, step, _schema(("path", S), ("line_no", L), ("pos", I), ("word", S), ("n", L)),
                columns=("seq", "path", "line_no", "pos", "word"), key="word", skip_null_level=False)


def aggregate(agg, value: str = "vc") -> Fold:
    """A user aggregate (:class:`tidewater.functions.udfs.Aggregate`) kept per key across micro-batches.

    The accumulator is the key's state; each micro-batch adds the key's new
    values and emits the key's current result (the last row per key is its
    final result).
    """
    names = ["id", "last_seq", *agg.schema.fieldNames()]

    def step(s, r):
        s = agg.add(s, pd.Series([r[value]]))
        return s, [{"id": r["id"], "last_seq": r["seq"], **agg.result(s)}]

    def batch(s, rows):
        s = agg.add(s, rows[value])
        frame = pd.DataFrame([{"id": rows["id"].iloc[0], "last_seq": int(rows["seq"].iloc[-1]), **agg.result(s)}],
                             columns=names)
        return s, frame

    out = T.StructType([T.StructField("id", S), T.StructField("last_seq", L), *agg.schema.fields])
    return Fold(agg.create, step, out, step_batch=batch)
