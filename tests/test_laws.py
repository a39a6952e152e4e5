"""Laws of jobs whose exact output is open: placement, balance, lifecycle, merge order."""

from __future__ import annotations

import collections
import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import canon, spark_rows
from tidewater.functions import udfs
from tidewater.plans import basic, running
from tidewater.plans import udfs as udf_jobs
from tidewater.sources.tables import read_table


def test_partition_by_key_puts_each_id_in_one_partition(spark, sf_small):
    df = basic.partition_by_key(spark, sf_small, p=5)
    rows = df.collect()
    assert len(rows) == read_table(spark, sf_small, "readings").count()
    parts = collections.defaultdict(set)
    for r in rows:
        assert 0 <= r.part < 5
        parts[r.id].add(r.part)
    assert all(len(v) == 1 for v in parts.values())


def test_partition_random_is_repeatable_and_balanced(spark, sf_mid):
    a = basic.partition_random(spark, sf_mid, p=8, seed=7)
    b = basic.partition_random(spark, sf_mid, p=8, seed=7)
    ra = sorted((r.seq, r.part) for r in a.collect())
    rb = sorted((r.seq, r.part) for r in b.collect())
    assert ra == rb
    assert len(ra) == read_table(spark, sf_mid, "readings").count()
    sizes = collections.Counter(p for _, p in ra)
    mean = len(ra) / 8
    assert max(sizes.values()) <= 1.2 * mean


def test_partition_rebalance_bounds_sizes(spark, sf_mid):
    src = read_table(spark, sf_mid, "readings")
    inputs = src.rdd.getNumPartitions()
    df = basic.partition_rebalance(spark, sf_mid, p=8)
    sizes = collections.Counter(r.part for r in df.select("part").collect())
    total = sum(sizes.values())
    assert total == src.count()
    mean = total / 8
    assert all(abs(sizes.get(p, 0) - mean) <= inputs for p in range(8))


def test_lifecycle_hooks_run_once_per_task_even_on_failure(spark, sf_small, scratch):
    marks = os.path.join(scratch, f"marks-{uuid.uuid4().hex}")
    os.makedirs(marks)

    def setup(task_index):
        open(os.path.join(marks, f"setup-{task_index}-{uuid.uuid4().hex}"), "w").close()
        return {"task_index": task_index}

    def teardown(context):
        open(os.path.join(marks, f"teardown-{context['task_index']}-{uuid.uuid4().hex}"), "w").close()

    def plus_one(context, p):
        return p["n"].astype("int64") + 1

    nums = basic.valid_numbers(spark, sf_small).select("seq", "n").repartition(3)
    out = udfs.map_with_lifecycle(nums, udfs.TaskHooks(fn=plus_one, setup=setup, teardown=teardown), T.LongType())
    assert out.count() == nums.count()
    names = os.listdir(marks)
    assert sum(n.startswith("setup") for n in names) == 3
    assert sum(n.startswith("teardown") for n in names) == 3

    failing = os.path.join(scratch, f"fail-{uuid.uuid4().hex}")
    os.makedirs(failing)

    def teardown_fail(context):
        open(os.path.join(failing, uuid.uuid4().hex), "w").close()

    def boom(context, p):
        raise RuntimeError("made-up failure for the test")

    bad = udfs.map_with_lifecycle(nums.coalesce(1), udfs.TaskHooks(fn=boom, teardown=teardown_fail), T.LongType())
    with pytest.raises(Exception):
        bad.collect()
    assert len(os.listdir(failing)) >= 1


def test_user_aggregate_ignores_partitioning(spark, sf_small):
    base = udf_jobs.udaf_accumulator(spark, sf_small)
    r = read_table(spark, sf_small, "readings").where(F.col("vc").isNotNull()).dropDuplicates(["seq"])
    other = udfs.aggregate_by_key(r.repartition(13, "seq"), "id", "vc", udfs.mean_aggregate())
    assert canon(spark_rows(base)) == canon(spark_rows(other.select(*base.columns)))


def test_mean_aggregate_looks_for_nulls_only_where_they_can_be(monkeypatch):
    add, big = udfs.mean_aggregate().add, 2**31 - 1
    for levels in (pd.Series([3, None, 4]), pd.Series([3, None, 4], dtype="Int32"), pd.Series([3, None, 4], dtype=object)):
        assert add((1, 10), levels) == (3, 17)
    for kind in ("int32", "Int32", "int64", "float64", object):
        assert add((1, 10), pd.Series([], dtype=kind)) == (1, 10)
        assert add((0, 0), pd.Series([big, big, -1], dtype=kind)) == (3, 2 * big - 1)
    monkeypatch.setattr(pd.Series, "dropna", lambda self: pytest.fail("whole numbers hold no nulls"))
    assert add((1, 10), pd.Series([3, 4], dtype="int32")) == (3, 17)


def test_keyed_process_jumps_equal_jump_alerts(spark, sf_small):
    out = udf_jobs.keyed_process(spark, sf_small)
    jumps = out.where(F.col("kind") == "jump").select("seq", "id", "vc", "previous")
    want = running.jump_alerts(spark, sf_small)
    assert canon(spark_rows(jumps)) == canon(spark_rows(want.select("seq", "id", "vc", "previous")))
    kinds = {r.kind for r in out.select("kind").distinct().collect()}
    assert kinds <= {"jump", "quiet", "deadline"}


def test_per_row_lift_matches_batch_function(spark, sf_small):
    lifted = udf_jobs.udf_scalar(spark, sf_small, map_fn=udfs.per_row(lambda r: r["id"]))
    plain = udf_jobs.udf_scalar(spark, sf_small)
    assert canon(spark_rows(lifted)) == canon(spark_rows(plain))


def test_split_words_edge_cases(spark):
    from tidewater.functions.text import split_words
    df = spark.createDataFrame(pd.DataFrame({"line": ["a  b  ", "", " ", "\tx ", "  a"]}))
    got = [r.t for r in df.select(split_words("line").alias("t")).collect()]
    assert got == [["a", "", "b"], [""], [], ["\tx"], ["", "", "a"]]


def test_arrival_delay_profile_against_exact_quantiles(spark, sf_small):
    from tidewater.plans import lateness

    got = {r.gateway: r for r in lateness.arrival_delay_profile(spark, sf_small).collect()}
    pdf = pd.read_parquet(os.path.join(sf_small, "readings.parquet"))
    pdf = pdf[pdf["vc"].notna()].drop_duplicates("seq")
    pdf["delay"] = (pdf["pt"] - pd.Timestamp(0, tz="UTC")).dt.total_seconds() - pdf["ts"]
    pdf = pdf.sort_values("seq")
    pdf["behind"] = (pdf["ts"].cummax().shift() - pdf["ts"]) > 3
    for gw, part in pdf.groupby("gateway", dropna=False):
        row = got[None if isinstance(gw, float) else gw]
        assert row.n == len(part)
        assert abs(row.late_share - part["behind"].mean()) < 1e-9
        assert row.p50_delay_s <= row.p95_delay_s <= row.p99_delay_s <= row.max_delay_s
        ranks = (part["delay"] <= row.p50_delay_s).mean()
        assert abs(ranks - 0.5) <= 0.01 + 1 / len(part)


def test_unregistered_sensors_against_plain_python(spark, data_root):
    odd = os.path.join(data_root, "odd")
    got = {r.id: (r.n, r.suggested_id) for r in basic.unregistered_sensors(spark, odd).collect()}
    readings = pd.read_parquet(os.path.join(odd, "readings.parquet")).drop_duplicates("seq")
    registered = set(pd.read_parquet(os.path.join(odd, "sensors.parquet"))["sensor_id"])
    table = str.maketrans(basic.LOOKALIKE_FROM, basic.LOOKALIKE_TO)

    def canonical(x):
        return x.strip(" \t").lower().translate(table)

    by_canon = {}
    for s in sorted(registered):
        by_canon.setdefault(canonical(s), s)
    want = {}
    for id_, n in readings.groupby("id").size().items():
        if id_ not in registered:
            want[id_] = (int(n), by_canon.get(canonical(id_)))
    assert got == want
    assert any(v[1] is not None for v in want.values())


def test_streaming_user_aggregate_ends_at_batch_result(spark, sf_small, scratch):
    from tidewater.streaming import folds, runner

    folder = os.path.join(scratch, f"agg-{uuid.uuid4().hex}")
    r = read_table(spark, sf_small, "readings")
    lo, hi = r.approxQuantile("seq", [1 / 3, 2 / 3], 0.0)
    for part in (r.where(F.col("seq") <= lo), r.where((F.col("seq") > lo) & (F.col("seq") <= hi)),
                 r.where(F.col("seq") > hi)):
        part.coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(r.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out = os.path.join(scratch, f"agg-out-{uuid.uuid4().hex}")
    runner.run_to_files(folds.run_fold(stream, folds.aggregate(udfs.mean_aggregate())), out, out + "-ckpt")
    final = spark.read.parquet(out)
    last = final.groupBy("id").agg(F.max_by(F.struct("n", "vc_sum", "vc_avg"), "n").alias("r")) \
        .select("id", "r.n", "r.vc_sum", "r.vc_avg")
    assert canon(spark_rows(last)) == canon(spark_rows(udf_jobs.udaf_accumulator(spark, sf_small)))


def test_lookalike_ids_are_suggested(spark, tmp_path):
    # made up for the test: ids typed with Cyrillic letters, in upper case or with spaces
    rows = [(1, "\u04551"), (2, "S1"), (3, " s2\t"), (4, "\u0455\u0430"), (5, "s9")]
    pt = pd.Timestamp("2026-06-01")
    pd.DataFrame([(seq, id_, 0, 1, pt, "gw") for seq, id_ in rows],
                 columns=["seq", "id", "ts", "vc", "pt", "gateway"]).to_parquet(tmp_path / "readings.parquet", coerce_timestamps="us")
    pd.DataFrame({"sensor_id": ["s1", "s2", "sa"]}).to_parquet(tmp_path / "sensors.parquet")
    got = {r.id: r.suggested_id for r in basic.unregistered_sensors(spark, str(tmp_path)).collect()}
    assert got == {"\u04551": "s1", "S1": "s1", " s2\t": "s2", "\u0455\u0430": "sa", "s9": None}


def test_package_archive_is_importable(tmp_path):
    import subprocess
    import sys

    import tidewater
    from tidewater.session import package_archive

    archive = package_archive(os.path.dirname(tidewater.__file__), str(tmp_path))
    assert os.path.isfile(archive)
    out = subprocess.run([sys.executable, "-c", "import tidewater.streaming.folds as f; print(f.__file__)"], cwd=tmp_path,
                         env=os.environ | {"PYTHONPATH": archive}, capture_output=True, text=True, check=True)
    assert out.stdout.strip().startswith(archive)


def test_written_outputs_are_complete(spark, sf_small):
    import glob

    routed = basic.route_side_outputs(spark, sf_small)
    root = os.path.dirname(os.path.dirname(routed.inputFiles()[0])).removeprefix("file://")
    assert {os.path.basename(p) for p in glob.glob(f"{root}/route=*")} == {"route=main", "route=s1", "route=s2"}
    alerts = basic.threshold_alerts(spark, sf_small)
    folder = os.path.dirname(os.path.dirname(alerts.inputFiles()[0]))
    assert spark.read.parquet(f"{folder}/alerts").count() == alerts.where("alert").count() > 0
    with pytest.raises(Exception, match="invalid input row"):
        basic.ingest_reading_lines(spark, sf_small, fail_fast=True)
