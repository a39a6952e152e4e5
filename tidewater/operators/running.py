"""Per-key running values in arrival order (the batch form of keyed state).

A keyed stream that updates state on every record and emits the new value is,
over a stored table, a running aggregate per key ordered by ``seq``. Every
operator here is built on :func:`tidewater.operators.scan.keyed_scan`, so a hot
key is split into chunks of arrival order and no task holds all its rows.

Inputs are readings ``(seq, id, ts, vc[, pt])``; repeated arrivals (same
``seq``) are dropped inside the same exchange that groups rows by key and
chunk, so de-duplication costs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import CHUNK, DEFAULT_ROWS_PER_CHUNK, Agg, chunk_width, keyed_scan, with_chunk


def keyed_input(readings: DataFrame, keys: Sequence[str] = ("id",), cols: Sequence[str] = ("seq", "id", "ts", "vc"),
                width: int | None = None, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                drop_null_level: bool = True) -> DataFrame:
    """Distinct arrivals with a chunk column, hash-partitioned by ``(keys, chunk)``."""
    if width is None:
        # sized on the one raw column: repeats and null levels barely change the count; without keys
        # the chunks are all there is to spread over the cores
        cores = 1 if keys else readings.sparkSession.sparkContext.defaultParallelism
        width = chunk_width(readings.select("seq"), "seq", rows_per_chunk, cores)
    r = readings.where(F.col("vc").isNotNull()) if drop_null_level else readings
    # keys and seq are never null; saying so keeps both branches of the scan identical, so they share
    # one exchange instead of shuffling the input twice
    for c in (*keys, "seq"):
        r = r.where(F.col(c).isNotNull())
    r = with_chunk(r.select(*cols), "seq", width, rows_per_chunk)
    return r.repartition(*keys, CHUNK).distinct()


def running_extreme(r: DataFrame, kind: str) -> DataFrame:
    """``vc`` = lowest (``min``) or highest (``max``) level so far; ``ts`` of the key's first reading."""
    out = keyed_scan(r, ["id"], ["seq"], [Agg("_v", kind, F.col("vc")), Agg("_t", "first", F.col("ts"))])
    return out.select("seq", "id", F.col("_t").alias("ts"), F.col("_v").cast("int").alias("vc"))


def running_max_by(r: DataFrame) -> DataFrame:
    """The whole reading holding the highest level so far; the earliest wins ties."""
    best = F.struct(F.col("vc").alias("vc"), (-F.col("seq")).alias("nseq"), F.col("ts").alias("ts"),
                    F.col("seq").alias("seq"))
    out = keyed_scan(r, ["id"], ["seq"], [Agg("_b", "max", best)])
    return out.select("seq", "id", F.col("_b.seq").alias("max_seq"), F.col("_b.ts").alias("ts"),
                      F.col("_b.vc").alias("vc"))


def running_totals(r: DataFrame, with_count: bool = False) -> DataFrame:
    """Adds ``vc_sum`` (64-bit sum so far) and, optionally, ``n`` (readings so far)."""
    aggs = [Agg("vc_sum", "sum", F.col("vc").cast("long"))]
    if with_count:
        aggs.append(Agg("n", "count", F.lit(1)))
    return keyed_scan(r, ["id"], ["seq"], aggs)


def previous_level(r: DataFrame, ttl_seconds: float | None = None) -> DataFrame:
    """Adds ``previous``: the key's preceding level, or 0 for its first reading.

    With ``ttl_seconds`` the remembered level also reads 0 when the preceding
    reading arrived (``pt``) that long or longer before this one.
    """
    aggs = [Agg("_pv", "last", F.col("vc"), inclusive=False)]
    if ttl_seconds is not None:
        aggs.append(Agg("_ppt", "last", F.col("pt"), inclusive=False))
    out = keyed_scan(r, ["id"], ["seq"], aggs)
    prev = F.col("_pv")
    if ttl_seconds is not None:
        gap = F.unix_micros(F.col("pt")) - F.unix_micros(F.col("_ppt"))
        prev = F.when(gap < F.lit(int(ttl_seconds * 1_000_000)), prev)
    return out.withColumn("previous", F.coalesce(prev, F.lit(0)).cast("int")).drop(*[a.name for a in aggs])


def jump_alerts(r: DataFrame, limit: int = 10, ttl_seconds: float | None = None) -> DataFrame:
    """Readings whose level differs from the remembered previous level by more than ``limit``."""
    p = previous_level(r, ttl_seconds)
    return p.where(F.abs(F.col("vc").cast("long") - F.col("previous")) > limit).select("seq", "id", "vc", "previous")


def running_histogram(r: DataFrame) -> DataFrame:
    """``n`` = readings of the key with this same level so far (the change to its frequency map).

    The key's full map at any reading is, per level, the ``n`` of its latest
    row at or before that reading.
    """
    out = keyed_scan(r, ["id", "vc"], ["seq"], [Agg("n", "count", F.lit(1))])
    return out.select("seq", "id", "vc", F.col("n").cast("long"))


def _running_tops(df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int) -> DataFrame:
    """Adds ``_top``: the ``k`` highest ``vc`` of the key up to each row, descending, duplicates kept.

    The highest value so far is a running maximum. When a row arrives, the lower
    of its value and the maximum before it moves down a place, so the second
    highest is the running maximum of those, and so on for every place.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    upto, before = (w.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    out = df.withColumn("_d0", F.col("vc"))
    for i in range(k):
        out = out.select("*", F.max(f"_d{i}").over(upto).alias(f"_m{i}"), F.max(f"_d{i}").over(before).alias(f"_b{i}"))
        moved_down = F.when(F.col(f"_d{i}").isNotNull() & F.col(f"_b{i}").isNotNull(), F.least(f"_d{i}", f"_b{i}"))
        out = out.withColumn(f"_d{i + 1}", moved_down)
    return out.select(*df.columns, F.array_compact(F.array(*[f"_m{i}" for i in range(k)])).alias("_top"))


def running_top_values(r: DataFrame, k: int = 3) -> DataFrame:
    """``top`` = the ``k`` highest levels of the key so far, descending, duplicates kept.

    As in :func:`keyed_scan`, each ``(key, chunk)`` is scanned on its own and
    merged with the carry of the key's earlier chunks. The carry comes from the
    ``k`` highest levels of every chunk, a table of ``k`` rows a chunk.
    """
    by_level = Window.partitionBy("id", CHUNK).orderBy(F.col("vc").desc(), "seq")
    tops = r.select("id", CHUNK, "vc", "seq").withColumn("_pos", F.row_number().over(by_level)).where(F.col("_pos") <= k)
    per_chunk = _running_tops(tops.drop("seq"), ["id"], [CHUNK, "_pos"], k) \
        .groupBy("id", CHUNK).agg(F.max_by("_top", "_pos").alias("_upto"))
    carry = per_chunk.select("id", CHUNK, F.lag("_upto").over(Window.partitionBy("id").orderBy(CHUNK)).alias("_carry"))
    rows = _running_tops(r.select("seq", "id", CHUNK, "vc"), ["id", CHUNK], ["seq"], k).join(carry, ["id", CHUNK], "left")
    merged = F.slice(F.sort_array(F.concat("_top", "_carry"), asc=False), 1, k)
    return rows.select("seq", "id", F.when(F.col("_carry").isNull(), F.col("_top")).otherwise(merged).alias("top"))


def trigger_emissions(r: DataFrame, trigger: Column) -> DataFrame:
    """Running ``n``, ``vc_sum``, ``vc_max`` per key, emitted at readings where ``trigger`` holds."""
    out = keyed_scan(r, ["id"], ["seq"], [Agg("n", "count", F.lit(1)),
                                          Agg("vc_sum", "sum", F.col("vc").cast("long")),
                                          Agg("vc_max", "max", F.col("vc"))])
    return out.where(trigger).select("seq", "id", F.col("n").cast("long"), "vc_sum", F.col("vc_max").cast("int"))


def with_position(r: DataFrame) -> DataFrame:
    """Adds ``rn``: the reading's 1-based position among its key's readings."""
    return keyed_scan(r, ["id"], ["seq"], [Agg("rn", "count", F.lit(1))])


def count_windows(r: DataFrame, size: int = 5) -> DataFrame:
    """Every consecutive ``size`` readings of a key form a window; an incomplete tail is dropped."""
    p = with_position(r).withColumn("_g", F.expr(f"(rn - 1) div {int(size)}"))
    g = p.groupBy("id", "_g").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                                  F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))
    return g.where(F.col("n") == size).select("id", "first_seq", "last_seq", "n", "vc_sum")


def sliding_count_windows(r: DataFrame, size: int = 5, slide: int = 2) -> DataFrame:
    """At every ``slide``-th reading of a key, aggregate its last ``min(k, size)`` readings.

    Each reading belongs to at most ``ceil(size / slide)`` firings, so the rows
    are fanned out to their firings and aggregated per ``(key, firing)``.
    """
    p = with_position(r)
    first = F.expr(f"((rn + {slide - 1}) div {slide}) * {slide}")
    last = F.col("rn") + F.lit(size - 1)
    fires = F.when(first <= last, F.sequence(first, last, F.lit(slide).cast("long")))
    e = p.select("id", "seq", "vc", "rn", F.explode(fires).alias("_k"))
    g = e.groupBy("id", "_k").agg(F.max("rn").alias("_top"), F.max("seq").alias("last_seq"),
                                  F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n"),
                                  F.sum(F.col("vc").cast("long")).alias("vc_sum"))
    return g.where(F.col("_top") == F.col("_k")).select("id", "last_seq", "first_seq", "n", "vc_sum")


def inactivity_alerts(r: DataFrame, timeout_seconds: float = 5) -> DataFrame:
    """Readings after which the key stays silent for ``timeout_seconds`` of arrival time.

    Each reading sets the key's deadline ``pt + timeout`` and cancels the one
    before; an alert is raised when the next reading (in ``seq`` order) is
    missing or arrives at or after the deadline.
    """
    nxt = keyed_scan(r, ["id"], ["seq"], [Agg("_next_pt", "last", F.col("pt"), inclusive=False)], descending=True)
    deadline = F.col("pt") + F.make_dt_interval(secs=F.lit(timeout_seconds))
    return (nxt.withColumn("deadline", deadline)
            .where(F.col("_next_pt").isNull() | (F.col("_next_pt") >= F.col("deadline")))
            .select("seq", "id", "deadline"))


def running_word_counts(tokens: DataFrame, lines_per_chunk: int = 1_000_000) -> DataFrame:
    """``n`` = occurrences of the token's word at or before it in (path, line_no, pos) order.

    Chunks are blocks of lines within a file, so a very frequent word is split
    across many tasks.
    """
    t = tokens.withColumn("_blk", F.expr(f"line_no div {int(lines_per_chunk)}"))
    t = t.repartition("word", "path", "_blk")
    out = keyed_scan(t, ["word"], ["path", "line_no", "pos"], [Agg("n", "count", F.lit(1))], chunk=["path", "_blk"],
                     keep_chunk=True)
    return out.select("path", "line_no", "pos", "word", F.col("n").cast("long"))
