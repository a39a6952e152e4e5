"""One sensor holding every row: results stay exact and the work spreads over chunks."""

from __future__ import annotations

import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tidewater.operators.running import keyed_input
from tidewater.operators.scan import CHUNK
from tidewater.plans import running, sql
from tidewater.sources.tables import read_table


@pytest.fixture(scope="module")
def one_key(spark, sf_small, scratch):
    folder = os.path.join(scratch, f"one-key-{uuid.uuid4().hex}")
    os.makedirs(folder)
    r = read_table(spark, sf_small, "readings").withColumn("id", F.lit("s1"))
    r.write.parquet(os.path.join(folder, "readings.parquet"))
    lo, hi = duckdb.connect().execute(
        f"SELECT min(seq), max(seq) FROM read_parquet('{folder}/readings.parquet/*.parquet')").fetchone()
    return folder, max(1, (hi - lo) // 25)


@pytest.mark.parametrize("name", ["running_top_values", "running_histogram", "running_max_by", "jump_alerts",
                                  "window_count_sliding", "timer_inactivity"])
def test_hot_key_results_exact(spark, one_key, name):
    folder, width = one_key
    df = getattr(running, name)(spark, folder, width=width)
    assert_matches(df, folder, sql.load(name).replace("FROM readings", f"FROM read_parquet('{folder}/readings.parquet/*.parquet')"))


def test_hot_key_is_split_over_many_tasks(spark, one_key):
    folder, width = one_key
    r = keyed_input(read_table(spark, folder, "readings"), width=width)
    sizes = [row["count"] for row in r.groupBy("id", CHUNK).count().collect()]
    assert len(sizes) >= 20
    assert max(sizes) <= 3 * sum(sizes) / len(sizes)
