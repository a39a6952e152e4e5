"""Streaming jobs stopped and resumed while their table grows give the rows of the whole table at once."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tidewater.plans import sql, udfs
from tidewater.streaming import  process, publish, rolled

ORDER = {"readings": "seq", "reading_lines": "seq", "feed_messages": "timestamp"}


def grow(spark, base, folder, table, parts):
    """Append ``table`` of ``base`` to ``folder`` in ``parts`` cuts along its order, in several files each; yields after each cut."""
    rows = spark.read.parquet(f"{base}/{table}.parquet")
    place = F.col(ORDER[table]).cast("double")
    edges = [float("-inf"), *rows.select(place.alias("x")).approxQuantile("x", [i / parts for i in range(1, parts)], 0.0), float("inf")]
    for low, high in zip(edges, edges[1:]):
        rows.where((place > low) & (place <= high)).repartition(2).write.mode("append").parquet(f"{folder}/{table}.parquet")
        yield


def test_arrivals_in_any_order_are_published_once(spark, tmp_path):
    # made up for the test: the second landing repeats old arrivals and brings ones that come before them
    folder, out, delivered = str(tmp_path / "lines"), str(tmp_path / "out"), []

    def publish_all():
        stream = spark.readStream.schema("seq long, line string").parquet(folder)
        return publish.publish_once(spark, stream, lambda rows: rows.select("seq", F.upper("line").alias("value")), out,
                                    deliver=lambda records: delivered.extend(r.seq for r in records.collect()))

    for numbers in ([3_000_000, 5, 5, 7], [5, 6, 3_000_000, 1], []):
        spark.createDataFrame([(n, f"line {n}") for n in numbers], "seq long, line string").write.mode("append").parquet(folder)
        rows = publish_all().collect()
    assert sorted(map(tuple, rows)) == [(n, f"LINE {n}") for n in (1, 5, 6, 7, 3_000_000)]
    assert sorted(delivered) == [1, 5, 6, 7, 3_000_000]


def plain_sessions(rows, gap, delay):
    """(id, start, end, n, vc_sum) of every session and the late seqs, one reading after the other."""
    highest, open_ones, closed, late = None, [], [], []
    for seq, sensor, ts, vc in sorted(rows):
        wm = None if highest is None else highest * 1000 - delay * 1000 - 1
        if wm is not None:
            closed += [s for s in open_ones if wm >= s[2] * 1000 - 1]
            open_ones = [s for s in open_ones if wm < s[2] * 1000 - 1]
        mine = [s for s in open_ones if s[0] == sensor and s[1] <= ts + gap and s[2] >= ts]
        if not mine and wm is not None and wm >= (ts + gap) * 1000 - 1:
            late.append(seq)
        else:
            open_ones = [s for s in open_ones if s not in mine]
            both = [*mine, (sensor, ts, ts + gap, 1, vc)]
            open_ones.append((sensor, min(s[1] for s in both), max(s[2] for s in both), sum(s[3] for s in both), sum(s[4] for s in both)))
        highest = ts if highest is None else max(highest, ts)
    return closed + open_ones, late


def test_a_silent_key_gets_its_timer(spark):
    # made up for the test: s1 reports once, s2 goes on
    rows = spark.createDataFrame([(1, "s1", 0, 5, 0, 0)] + [(i, "s2", i, 5, i * 1000, i * 1000) for i in range(2, 30)],
                                 "seq long, id string, ts long, vc int, et_ms long, pt_ms long")
    found = process.process_table(rows, "id", udfs.LevelWatch, udfs.KEYED_PROCESS_SCHEMA, 3000).where("id = 's1'")
    assert sorted((r.kind, r.t_ms) for r in found.collect()) == [("deadline", 5000), ("quiet", 5000)]


def test_open_parts_wait_for_more_lines(spark, tmp_path):
    schema = "seq long, bucket string, line string"
    lines = lambda low, high: spark.range(low, high).selectExpr("id AS seq", "'2026-06-01 00' AS bucket", "CAST(id AS string) AS line")

    def write(end):
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "lines"))
        return rolled.write_rolled(spark, stream, str(tmp_path / "out"), rolled.Rolling(size=50, age_seconds=3600), end_of_input=end)

    lines(10, 14).write.parquet(str(tmp_path / "lines"))
    assert write(False).count() == 0
    lines(14, 35).coalesce(1).write.mode("append").parquet(str(tmp_path / "lines"))
    assert sorted(r.line for r in write(False).collect()) == [str(i) for i in range(10, 27)]
    assert write(True).count() == 25 and write(True).select("file").distinct().count() == 2
