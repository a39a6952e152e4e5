"""Levels over time, floods, outliers, forecasts and command states on rows that the tests make up."""

from __future__ import annotations

import os
import random
import statistics
import uuid

from pyspark.sql import functions as F

from tests.oracle import duck
from tidewater.operators import forecast, levels, outliers
from tidewater.plans import reports, sql
from tidewater.session import job_dir

READINGS = "seq long, id string, ts long, vc int"
SENSORS = "sensor_id string, site string, alarm_level int"


def held_by_second(rows, hold):
    """{id: {second: level}}, one second after the other."""
    out = {}
    for sensor in {r[1] for r in rows}:
        known = {ts: vc for _, i, ts, vc in sorted(rows) if i == sensor and vc is not None}
        times = sorted(known)
        out[sensor] = {second: known[ts] for ts, end in zip(times, times[1:] + [float("inf")])
                       for second in range(ts, min(ts + hold, end) if end != float("inf") else ts + hold)}
    return out


def made_up_readings(seed, n=150, span=400):
    rng = random.Random(seed)
    rows = [(i, f"s{rng.randrange(5)}", rng.randrange(-span // 2, span // 2), rng.choice([None, 1, 5, 9, 12])) for i in range(n)]
    return rows + rows[:20]


def test_floods_match_a_count_by_second(spark):
    sensors = [("s0", "a", 4), ("s1", "a", 8), ("s2", "a", 4), ("s3", "a", 4), ("s4", "b", 1), ("s5", "a", None)]
    for seed in range(2):
        rows = made_up_readings(seed)
        held = levels.held_levels(spark.createDataFrame(rows, READINGS), 12, rows_per_chunk=20)
        above = levels.times_above(held, spark.createDataFrame(sensors, SENSORS), rows_per_chunk=20).persist()
        got = {tuple(r) for r in levels.flood_periods(above, 2, rows_per_chunk=20).collect()}
        by_second, want = held_by_second(rows, 12), set()
        for site in "ab":
            over = {t: {i for i, s, alarm in sensors if s == site and alarm is not None and by_second.get(i, {}).get(t, -99) > alarm}
                    for t in range(-250, 250)}
            start = None
            for t in range(-250, 250):
                if len(over[t]) >= 2 and start is None:
                    start = t
                elif len(over[t]) < 2 and start is not None:
                    inside = [over[x] for x in range(start, t)]
                    want.add((site, start, t, max(map(len, inside)), len(set().union(*inside))))
                    start = None
        assert got == want and len(want) > 3


def test_daily_levels_before_1970_and_past_midnight(spark):
    rows = [(1, "a", -10, 4), (2, "a", 20, 10), (3, "a", 20, 6), (3, "a", 20, 6), (4, "b", 5, 1), (5, "b", 6, None)]
    held = levels.held_levels(spark.createDataFrame(rows, READINGS), 100)
    got = {tuple(r) for r in levels.daily_levels(held, spark.createDataFrame([("a", "x", 5)], SENSORS)).collect()}
    assert got == {("a", -86_400, 10, 4.0, 4, 0), ("a", 0, 120, (20 * 4 + 100 * 6) / 120, 6, 100), ("b", 0, 100, 1.0, 1, None)}


def test_medians_over_many_chunks(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("abc"), i, rng.choice([rng.randrange(-50, 50), 2 ** 31 - 1, -2 ** 31])) for i in range(500)] + [(900, "d", 1, 7)]
    counts = outliers.level_counts(spark.createDataFrame(rows, READINGS))
    got = {r.id: (r.usual, r.spread) for r in outliers.usual_levels(counts, rows_per_chunk=10).collect()}
    for sensor in "abcd":
        values = [r[3] for r in rows if r[1] == sensor]
        usual = statistics.median(values)
        assert got[sensor] == (usual, statistics.median(abs(v - usual) for v in values))


def test_outliers_and_clean_rows_are_all_arrivals(spark, sf_small):
    folder = job_dir(spark, "outlier_readings").rsplit("/", 1)[0].replace("file:", "")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = reports.outlier_readings(spark, sf_small)
    run, = set(os.listdir(folder)) - before
    readings = spark.read.parquet(f"{sf_small}/readings.parquet")
    clean = spark.read.schema(readings.schema).parquet(f"{folder}/{run}/readings/outlier=false")
    assert found.count() > 0 and clean.where("vc IS NULL").count() > 0
    both = clean.select("seq").unionAll(found.select("seq"))
    assert both.count() == both.distinct().count() == readings.select("seq").distinct().count()


def test_forecast_is_no_worse_than_plain_ones(spark, sf_mid):
    rows = reports.level_forecast(spark, sf_mid).toPandas()
    assert (rows.groupby("id").hour_ts.nunique() == 24).all() and rows.forecast.notna().all()
    cut = int(rows.hour_ts.min())
    plain = duck(sf_mid, f"SELECT id, avg(vc) AS mean, arg_max(vc, (ts, seq)) AS latest FROM (SELECT DISTINCT seq, id, ts, vc, pt "
                         f"FROM readings WHERE vc IS NOT NULL AND epoch(pt) < {cut}) GROUP BY id")
    assert set(plain.id) == set(rows.id)
    known = rows.dropna(subset="actual").merge(plain, on="id")
    error = {c: (known[c] - known.actual).abs().mean() for c in ("forecast", "mean", "latest")}
    assert len(known) > 100 and error["forecast"] <= 1.1 * min(error["mean"], error["latest"])


def test_forecast_follows_hours_of_the_day_and_not_the_future(spark):
    # made up for the test: a tide that is high in the afternoon, one reading every ten minutes for ten days
    day = 86_400
    tide = spark.range(10 * 144).selectExpr("id AS seq", "'t' AS id", "id * 600 AS ts",
                                            "CAST(IF(id * 600 % 86400 >= 43200, 90, 10) AS int) AS vc", "timestamp_seconds(id * 600) AS pt")
    got = {r.hour_ts: r for r in forecast.next_day(tide, 9 * day).collect()}
    assert got[9 * day].forecast < 30 and got[9 * day + 18 * 3600].forecast > 70 and got[9 * day].actual == 10
    changed = tide.withColumn("vc", F.when(F.col("ts") >= 9 * day, 0).otherwise(F.col("vc")))
    assert {r.hour_ts: r.forecast for r in forecast.next_day(changed, 9 * day).collect()} == {h: r.forecast for h, r in got.items()}
