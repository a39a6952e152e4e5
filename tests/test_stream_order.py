"""Streams over tables in several unsorted part files, and arrivals that come too late."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import canon, spark_rows
from tidewater.plans import io, running
from tidewater.streaming import runner


@pytest.fixture(scope="module")
def part_files(spark, sf_small, tmp_path_factory):
    """The readings and feed tables as folders of part files in no order."""
    root = str(tmp_path_factory.mktemp("parts"))
    for name in ("readings", "feed_messages"):
        df = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        df.repartition(4, F.rand(1)).write.parquet(f"{root}/{name}.parquet")
    return root


def test_streaming_top_n_over_part_files(spark, sf_small, part_files):
    want = io.window_top_n_stream(spark, sf_small)
    assert canon(spark_rows(io.window_top_n_stream(spark, part_files))) == canon(spark_rows(want))


def test_streaming_alerts_over_part_files(spark, sf_small, part_files):
    assert io.jump_alerts_to_kafka(spark, part_files).count() == running.jump_alerts(spark, sf_small).count()


def test_feed_over_part_files(spark, sf_small, part_files):
    assert io.src_kafka(spark, part_files).count() == io.src_kafka(spark, sf_small).count()


@pytest.mark.parametrize("job", [io.window_top_n_stream, io.jump_alerts_to_kafka])
def test_late_arrivals_fail_instead_of_vanishing(spark, part_files, tmp_path, job):
    readings = spark.read.parquet(f"{part_files}/readings.parquet").where("id = 's1'")
    middle = readings.agg(F.percentile_approx("seq", 0.5)).first()[0]
    readings.where(F.col("seq") > middle).write.parquet(f"{tmp_path}/readings.parquet")
    job(spark, str(tmp_path), run=f"late-{os.path.basename(tmp_path)}")
    readings.where(F.col("seq") <= middle).write.mode("append").parquet(f"{tmp_path}/readings.parquet")
    with pytest.raises(Exception, match="arrived after"):
        job(spark, str(tmp_path), run=f"late-{os.path.basename(tmp_path)}")


def test_catch_up_limit_raises(spark, tmp_path):
    rows = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 10).load()
    query = rows.writeStream.format("noop").option("checkpointLocation", str(tmp_path)).start()
    with pytest.raises(runner.CatchUpLimit):
        runner.finish(query, True, 1)
