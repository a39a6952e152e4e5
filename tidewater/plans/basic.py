"""Jobs built from row-wise operators, redistribution, unions and joins.

Each job is a function of ``(spark, base_dir)`` returning a DataFrame; the
tables are read from ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import strict_int
from tidewater.operators import combine, partition, transform
from tidewater.operators.asof import levels_around
from tidewater.session import configure, job_dir
from tidewater.sources.ingest import parse_number_lines, parse_reading_lines, write_validated
from tidewater.sources.tables import arrivals, keyed_readings, read_table


def _readings(spark, base_dir):
    configure(spark)
    return read_table(spark, base_dir, "readings")


def valid_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counter-feed integers that parse (one row per distinct arrival): seq, pt, channel, n."""
    configure(spark)
    lines = arrivals(read_table(spark, base_dir, "number_lines"), "pt", "channel", "line")
    return parse_number_lines(lines).where(F.col("error").isNull()).drop("error")


def ingest_reading_lines(spark: SparkSession, base_dir: str, fail_fast: bool = False) -> DataFrame:
    """Landed reading lines parsed and validated, one row per distinct arrival.

    Valid rows carry id, ts, vc and are appended to a readings table; invalid
    rows carry the error code ('fields', 'ts' or 'vc') and nulls and go to a
    quarantine table. Returns both. With ``fail_fast`` the first invalid line
    stops the job before anything is written.
    """
    configure(spark)
    lines = arrivals(read_table(spark, base_dir, "reading_lines"), "pt", "gateway", "line")
    return _ingested(spark, parse_reading_lines(lines), "ingest_reading_lines", fail_fast)


def _ingested(spark: SparkSession, parsed: DataFrame, job: str, fail_fast: bool) -> DataFrame:
    """Write valid and invalid rows to their tables below the job's folder and read both back."""
    out = job_dir(spark, job)
    write_validated(parsed, f"{out}/valid", f"{out}/quarantine", parsed.columns, fail_fast)
    return spark.read.schema(parsed.schema).parquet(f"{out}/valid", f"{out}/quarantine")


def ingest_number_lines(spark: SparkSession, base_dir: str, fail_fast: bool = False) -> DataFrame:
    """Counter-feed lines parsed as plain 32-bit integers into a table; others, with error 'number', into quarantine."""
    configure(spark)
    lines = arrivals(read_table(spark, base_dir, "number_lines"), "pt", "channel", "line")
    return _ingested(spark, parse_number_lines(lines), "ingest_number_lines", fail_fast)


def map_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading mapped to its sensor id, exactly as stored."""
    return arrivals(_readings(spark, base_dir), "id")


def filter_equals(spark: SparkSession, base_dir: str, x: str = "s1") -> DataFrame:
    """Readings of sensor ``x`` only (exact id match); null levels kept."""
    r = transform.where_equals(_readings(spark, base_dir), "id", x)
    return arrivals(r, "id", "ts", "vc")


def flatmap_conditional(spark: SparkSession, base_dir: str, a: str = "s1", b: str = "s2") -> DataFrame:
    """Sensor ``a`` readings give their level, sensor ``b`` readings their time then level, as text."""
    r = arrivals(_readings(spark, base_dir).where(F.col("id").isin(a, b)), "id", "ts", "vc")
    return transform.expand_by_id(r, a, b).select("seq", F.col("pos").cast("int"), "value")


def flatmap_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Note lines split into words at single spaces, one row per token with its position."""
    configure(spark)
    t = transform.tokens(read_table(spark, base_dir, "word_lines"))
    return t.select("path", "line_no", F.col("pos").cast("int"), "word")


def _write_word_counts(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Count the words of ``lines`` (exact comparison), write the counts below the job's folder and read them back."""
    counts = transform.tokens(lines, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    out = job_dir(spark, "word_count")
    counts.write.parquet(out)
    return spark.read.schema(counts.schema).parquet(out)


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every distinct word over all stored note lines, written as a table."""
    configure(spark)
    return _write_word_counts(spark, read_table(spark, base_dir, "word_lines"))


def word_count_of_files(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct word over all text files below ``folder``, written as a table."""
    configure(spark)
    files = spark.read.option("recursiveFileLookup", "true").text(folder)
    return _write_word_counts(spark, files.select(F.col("value").alias("line")))


def split_by_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counter integers through two independent filters, even and odd (sign kept by ``%``)."""
    return transform.parity_branches(valid_numbers(spark, base_dir)).select("seq", "n", "branch")


def route_side_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading written to exactly one output, 's1', 's2' or 'main' (first match wins), and read back."""
    r = arrivals(_readings(spark, base_dir), "id", "ts", "vc")
    routed, out = transform.route_by_id(r, ("s1", "s2")), job_dir(spark, "route_side_outputs")
    transform.write_tagged(routed, out, "route")
    return spark.read.schema(routed.schema).parquet(out).select(*routed.columns)


def threshold_alerts(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """Every reading on the main output with ``alert`` = level above ``limit``; flagged rows also on an alert output."""
    r = arrivals(_readings(spark, base_dir), "id", "vc")
    flagged, out = transform.flag_above(r, limit), job_dir(spark, "threshold_alerts")
    transform.write_main_and_alerts(flagged, f"{out}/main", f"{out}/alerts")
    return spark.read.schema(flagged.schema).parquet(f"{out}/main")


def partition_by_key(spark: SparkSession, base_dir: str, p: int = 8) -> DataFrame:
    """Readings redistributed so all rows of one sensor id share a partition (repeats kept)."""
    return partition.by_key(_readings(spark, base_dir).select("seq", "id"), p, "id")


def partition_custom(spark: SparkSession, base_dir: str, p: int = 2) -> DataFrame:
    """Counter integers placed in partition ``n mod p`` (non-negative) by a user partitioner."""
    nums = valid_numbers(spark, base_dir).select("seq", "n")
    return partition.by_function(nums, p, F.col("n"))


def partition_random(spark: SparkSession, base_dir: str, p: int = 8, seed: int = 42) -> DataFrame:
    """Readings spread over ``p`` partitions by a seeded per-row random choice (repeats kept)."""
    return partition.by_seeded_hash(_readings(spark, base_dir).select("seq"), p, seed)


def partition_rebalance(spark: SparkSession, base_dir: str, p: int = 8) -> DataFrame:
    """Readings dealt round-robin over ``p`` partitions, whatever the skew of the source."""
    return partition.round_robin(_readings(spark, base_dir).select("seq"), p)


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three integer streams in one: levels, valve amounts and counter lines (text cast first)."""
    configure(spark)
    return combine.union_tagged([
        ("readings", read_table(spark, base_dir, "readings"), F.col("vc")),
        ("valve_commands", read_table(spark, base_dir, "valve_commands"), F.col("amount")),
        ("number_lines", read_table(spark, base_dir, "number_lines"), strict_int("line")),
    ])


def connect_comap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings and raw lines mapped each by its own function into one text stream."""
    configure(spark)
    return combine.union_tagged([
        ("readings", read_table(spark, base_dir, "readings"), F.col("vc").cast("string")),
        ("lines", read_table(spark, base_dir, "reading_lines"), F.col("line")),
    ], tag="side", value="value", value_type="string")


def join_streams_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valve commands paired with every acknowledgement of the same command id."""
    configure(spark)
    cmds = read_table(spark, base_dir, "valve_commands")
    acks = read_table(spark, base_dir, "valve_acks")
    return combine.inner_join(cmds, acks, "cmd_id").select(
        "cmd_id", "sensor_id", "ts", "action", "amount", "ack_ts", "status", "attempt")


def broadcast_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings enriched with site and kind from the sensor registry (exact id match)."""
    r = arrivals(_readings(spark, base_dir), "id", "vc")
    sensors = read_table(spark, base_dir, "sensors")
    return combine.lookup(r, sensors, "id", "sensor_id", ["site", "kind"]).select("seq", "id", "vc", "site", "kind")


def valve_ack_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Command/acknowledgement pairs summarised per (action, status): pairs, commands, mean delay."""
    pairs = join_streams_inner(spark, base_dir)
    return pairs.groupBy("action", "status").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("cmd_id").alias("commands"),
        F.avg((F.col("ack_ts") - F.col("ts")).cast("double")).alias("avg_delay_s"),
    )


def unacked_commands(spark: SparkSession, base_dir: str, timeout: int = 5) -> DataFrame:
    """Valve command sends with no acknowledgement within ``timeout`` seconds of the send."""
    configure(spark)
    cmds = read_table(spark, base_dir, "valve_commands").select("cmd_id", "sensor_id", "ts")
    acks = read_table(spark, base_dir, "valve_acks").select("cmd_id", "ack_ts")
    late = combine.without_match_within(cmds, acks, "cmd_id", "ts", "ack_ts", timeout)
    return late.select("cmd_id", "sensor_id", "ts", (F.col("ts") + F.lit(timeout)).alias("deadline"))


def valve_level_response(spark: SparkSession, base_dir: str, span: int = 3600) -> DataFrame:
    """Every valve command with the sensor's latest level within ``span`` seconds before and after it, and the change."""
    readings = keyed_readings(_readings(spark, base_dir))
    around = levels_around(read_table(spark, base_dir, "valve_commands"), readings, span)
    return around.select("cmd_id", "sensor_id", "ts", "action", "amount", "level_before", "level_after",
                         (F.col("level_after").cast("long") - F.col("level_before")).alias("change"))


# Cyrillic letters that look like Latin ones, mapped to the Latin letter they imitate (lower case).
LOOKALIKE_FROM = "авекмнорстухіѕ"
LOOKALIKE_TO = "abekmhopctyxis"


def canonical_id(col: str = "id"):
    """An id with surrounding spaces and tabs removed, case folded and look-alike letters mapped."""
    trimmed = F.regexp_replace(F.col(col), r"^[ \t]+|[ \t]+$", "")
    return F.translate(F.lower(trimmed), LOOKALIKE_FROM, LOOKALIKE_TO)


def unregistered_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor ids in readings that the registry does not hold exactly, with the registered id they
    most likely stand for (same id after trimming, case folding and look-alike mapping) or null.

    Columns: id, n (distinct readings), first_pt, last_pt, suggested_id. Readings are aggregated per
    id first (partial aggregation), so only one row per distinct id meets the registry.
    """
    configure(spark)
    r = arrivals(read_table(spark, base_dir, "readings"), "id", "pt")
    per_id = r.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min("pt").alias("first_pt"),
                                 F.max("pt").alias("last_pt"))
    sensors = read_table(spark, base_dir, "sensors").select("sensor_id")
    unknown = per_id.join(sensors, per_id["id"] == sensors["sensor_id"], "left_anti")
    canon = sensors.select(canonical_id("sensor_id").alias("_canon"), "sensor_id") \
        .groupBy("_canon").agg(F.min("sensor_id").alias("suggested_id"))
    with_canon = unknown.withColumn("_canon", canonical_id("id"))
    return with_canon.join(canon, "_canon", "left").select("id", "n", "first_pt", "last_pt", "suggested_id")
