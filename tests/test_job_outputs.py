"""What jobs write beside the rows they return, and parameters other than the defaults."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.oracle import canon, spark_rows
from tidewater.plans import basic, io, lateness, running, windows
from tidewater.session import job_dir


def same_rows(a, b):
    return canon(spark_rows(a)) == canon(spark_rows(b))


def test_too_late_integers_have_their_own_output(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(lateness, "job_dir", lambda spark, job: str(tmp_path))
    lateness.parity_windows_late_data(spark, sf_small).collect()
    late = spark.read.parquet(f"{tmp_path}/late").select("seq", "channel", "n", "parity")
    assert late.count() > 0
    assert same_rows(late, lateness.parity_late_rows(spark, sf_small))
    assert {p.name for p in (tmp_path / "integers").iterdir() if p.is_dir()} == {"parity=0", "parity=1", "parity=-1"}


def test_published_lines_carry_seq_and_a_second_run_adds_none(spark, sf_small):
    for _ in range(2):
        io.sink_kafka(spark, sf_small, run="published-twice")
    records = spark.read.parquet(job_dir(spark, "sink_kafka", "published-twice") + "/records")
    seqs = [int(r[0]) for r in records.select(F.col("headers")[0]["value"].cast("string")).collect()]
    stored = {r[0] for r in spark.read.parquet(f"{sf_small}/reading_lines.parquet").select("seq").collect()}
    assert len(seqs) == len(stored) and set(seqs) == stored


def test_words_of_text_files(spark, tmp_path, monkeypatch):
    # invented notes
    (tmp_path / "notes" / "north").mkdir(parents=True)
    (tmp_path / "notes" / "a.txt").write_text("pump pump gate\n\n", encoding="utf-8")
    (tmp_path / "notes" / "north" / "b.txt").write_text("gate  Pump \n", encoding="utf-8")
    monkeypatch.setattr(basic, "job_dir", lambda spark, job: str(tmp_path / "counts"))
    basic.word_count_of_files(spark, str(tmp_path / "notes"))
    counts = {r.word: r.n for r in spark.read.parquet(str(tmp_path / "counts")).collect()}
    assert counts == Counter(["pump", "pump", "gate", "", "gate", "", "Pump"])


def test_trigger_is_any_condition_on_a_reading(spark, sf_small):
    every = running.window_global_trigger(spark, sf_small, trigger="true")
    some = running.window_global_trigger(spark, sf_small, trigger="vc % 2 = 0 and id = 's1'")
    chosen = spark.read.parquet(f"{sf_small}/readings.parquet").where("vc % 2 = 0 and id = 's1'").select("seq")
    assert some.count() > 0
    assert same_rows(some, every.join(chosen, "seq", "left_semi"))


def test_session_gap_is_any_expression(spark, sf_small):
    fixed = windows.window_session(spark, sf_small, gap=7).drop("vc_sum")
    assert same_rows(windows.window_session_dynamic(spark, sf_small, gap="7"), fixed)
    halves = windows.window_session_dynamic(spark, sf_small, gap="if(id = 's1', 0.5, -1)")
    assert {r.id for r in halves.select("id").distinct().collect()} == {"s1"}
