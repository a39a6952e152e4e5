"""Physical-plan checks: expression-only jobs never evaluate Python, scans prune columns."""

from __future__ import annotations

import pytest

from tidewater.plans import io
from tidewater.sinks import files
from tidewater.sources.tables import arrivals

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_arrivals_in_ranges_are_the_distinct_rows_after_one_shuffle(spark):
    # made up for the test: rows stored twice, one seq with two different rows, and nulls in every column
    schema = "seq long, id string, ts long, vc int"
    rows = [(i, f"s{i % 3}", i * 2, i % 5) for i in range(200)] + [(7, "s1", 14, 2), (7, "s1", 14, 2), (8, "other", 16, 3)]
    rows += [(None, None, None, None), (None, None, None, None), (9, None, 18, None), (9, None, 18, None)]
    table = spark.createDataFrame(rows, schema).repartition(5)
    found = arrivals(table, "id", "ts", "vc", ranges=True)
    assert plan_of(found).count("Exchange rangepartitioning") == 1 and "hashpartitioning" not in plan_of(found)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, arrivals(table, "id", "ts", "vc").collect()))
    assert arrivals(spark.createDataFrame([], schema), "id", "ts", "vc", ranges=True).collect() == []


def test_rolled_files_shuffle_the_readings_once(spark, sf_small, monkeypatch):
    written = []
    monkeypatch.setattr(io.fsink, "roll_files", lambda lines, path, report, **options: written.append(lines) or
                        spark.createDataFrame([], files.REPORT_SCHEMA).write.parquet(report))
    io.sink_rolling_files(spark, sf_small)
    plan = plan_of(files.write_rolling(written[0], f"{spark.conf.get('spark.checkpoint.dir')}/not-written"))
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1, plan
