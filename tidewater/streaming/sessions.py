"""Sessions of event time per sensor, merged while they are open and emitted once."""

from __future__ import annotations

from pyspark.sql import types as T

from tidewater.functions.udfs import KeyedProcessor

SESSIONS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("start_ms", T.LongType()), T.StructField("end_ms", T.LongType()),
    T.StructField("n", T.LongType()), T.StructField("vc_sum", T.LongType()), T.StructField("late_seq", T.LongType())])


class EventSessions(KeyedProcessor):
    """Readings less than ``gap_ms`` apart share a session, which the watermark closes at its end.

    A reading joins all open sessions that its own span overlaps or touches. One
    that finds none and whose span the watermark has passed is late: it comes
    out alone, with its ``late_seq``.
    """

    def __init__(self, gap_ms: int) -> None:
        self.gap_ms = gap_ms

    def process(self, key, row, state, timers):
        start, end, n, total = row["et_ms"], row["et_ms"] + self.gap_ms, 1, row["vc"]
        joined = [s for s in state.values() if s[0] <= end and s[1] >= start]
        if not joined and row["wm_ms"] is not None and row["wm_ms"] >= end - 1:
            yield {"id": key, "start_ms": start, "end_ms": end, "n": 1, "vc_sum": total, "late_seq": row["seq"]}
            return
        for s in joined:
            start, end, n, total = min(start, s[0]), max(end, s[1]), n + s[2], total + s[3]
            timers.cancel("event", s[1] - 1)
            del state[s[1]]
        state[end] = start, end, n, total
        timers.event(end - 1)

    def on_timer(self, key, kind, t, state, timers):
        start, end, n, total = state.pop(t + 1)
        yield {"id": key, "start_ms": start, "end_ms": end, "n": n, "vc_sum": total}
