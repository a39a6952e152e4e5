"""File, topic and stream jobs against brute-force Python over the same tables."""

from __future__ import annotations

import collections
import os
import re

import pyarrow.parquet as pq
import pytest

from tidewater.plans import io
from tidewater.sources.files import line_stream, read_text_lines
from tidewater.streaming import runner

INT = re.compile(r"[+-]?[0-9]+")


def parse_line(text):
    """Reading line rules written out plainly: (id, ts, vc, error)."""
    if text is None:
        return None, None, None, "fields"
    fields = text.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 3:
        return None, None, None, "fields"
    ts, vc = fields[1], fields[2]
    if not INT.fullmatch(ts) or not -(2**63) <= int(ts) < 2**63:
        return None, None, None, "ts"
    if not INT.fullmatch(vc) or not -(2**31) <= int(vc) < 2**31:
        return None, None, None, "vc"
    return fields[0], int(ts), int(vc), None


def feed_rows(base):
    return pq.read_table(os.path.join(base, "feed_messages.parquet")).to_pylist()


def decode_strict(b):
    if b is None:
        return None
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        return None


def test_src_kafka_decodes_values_leniently(spark, sf_small):
    got = {(r.topic, r.partition, r.offset): r.value for r in io.src_kafka(spark, sf_small).collect()}
    rows = feed_rows(sf_small)
    assert len(got) == len(rows)
    for r in rows:
        want = None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
        assert got[(r["topic"], r["partition"], r["offset"])] == want


def test_ingest_feed_messages_matches_plain_parser(spark, sf_small):
    got = {(r.topic, r.partition, r.offset): (r.id, r.ts, r.vc, r.error)
           for r in io.ingest_feed_messages(spark, sf_small).collect()}
    rows = feed_rows(sf_small)
    assert len(got) == len(rows)
    errors = collections.Counter()
    for r in rows:
        text = decode_strict(r["value"])
        want = (None, None, None, "value") if text is None else parse_line(text)
        errors[want[3]] += 1
        assert got[(r["topic"], r["partition"], r["offset"])] == want
    assert errors[None] > 0 and sum(v for k, v in errors.items() if k) > 0


def test_feed_to_hourly_files_writes_valid_lines_by_hour(spark, sf_small):
    got = collections.Counter((r.bucket, r.line) for r in io.feed_to_hourly_files(spark, sf_small).collect())
    want = collections.Counter()
    for r in feed_rows(sf_small):
        text = decode_strict(r["value"])
        if text is None:
            continue
        id_, ts, vc, err = parse_line(text)
        if err is None:
            want[(r["timestamp"].strftime("%Y-%m-%d %H"), f"{id_},{ts},{vc}")] += 1
    assert got == want


def test_rolling_parts_obey_size_limit(spark, sf_small, scratch):
    out = os.path.join(scratch, "rolling")
    report = io.sink_rolling_files(spark, sf_small, out=out, limit_bytes=1024, prefix="levels", suffix=".log")
    parts = report.collect()
    arrivals = pq.read_table(os.path.join(sf_small, "readings.parquet"), columns=["seq"]).column(0).to_pylist()
    assert sum(p.lines for p in parts) == len(set(arrivals))
    by_writer = collections.defaultdict(list)
    for p in parts:
        assert p.file.startswith("levels") and p.file.endswith(".log")
        data = open(os.path.join(out, "parts", p.file), "rb").read()
        lines = data.split(b"\n")[:-1]
        assert len(data) == p.bytes and len(lines) == p.lines
        _, writer, n = p.file[: -len(".log")].split("-")
        by_writer[writer].append((int(n), p, len(lines[-1]) + 1))
    for parts_of in by_writer.values():
        parts_of.sort()
        for n, p, last_len in parts_of[:-1]:
            assert p.bytes >= 1024 and p.bytes - last_len < 1024
        seqs = [(p.first_seq, p.last_seq) for _, p, _ in parts_of]
        assert all(a[1] < b[0] for a, b in zip(seqs, seqs[1:]))


def test_text_lines_keep_blank_lines_and_numbers(spark, scratch):
    folder = os.path.join(scratch, "landing-text")
    os.makedirs(os.path.join(folder, "a b"), exist_ok=True)
    # made-up note files for the test, including blank, space-only and CR-ended lines
    with open(os.path.join(folder, "a b", "n+1.txt"), "w", newline="") as f:
        f.write("hello world\n\n   \nlast line\r\n")
    with open(os.path.join(folder, "z.txt"), "w") as f:
        f.write("only\n")
    got = sorted((r.path, r.line_no, r.line) for r in read_text_lines(spark, folder).collect())
    assert got == [("a b/n+1.txt", 1, "hello world"), ("a b/n+1.txt", 2, ""), ("a b/n+1.txt", 3, "   "),
                   ("a b/n+1.txt", 4, "last line"), ("z.txt", 1, "only")]


def test_text_lines_across_blocks(spark, scratch):
    folder = os.path.join(scratch, "landing-big")
    os.makedirs(folder, exist_ok=True)
    lines = [f"line {i} " + "x" * (i % 50) for i in range(20000)]
    with open(os.path.join(folder, "big.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        got = sorted((r.line_no, r.line) for r in read_text_lines(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, s) for i, s in enumerate(lines)]


def test_line_stream_reads_every_landed_line(spark, scratch):
    folder = os.path.join(scratch, "landing-stream")
    os.makedirs(folder, exist_ok=True)
    # made-up landed gateway lines for the test
    for name, body in [("h00.txt", "s1,1,2\n\ns1,1,2\n"), ("h01.txt", "bad line\r\nx,,\n")]:
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(body)
    out = os.path.join(scratch, "stream-out")
    runner.run_to_files(line_stream(spark, folder), out, os.path.join(scratch, "stream-ckpt"))
    got = collections.Counter((r.file, r.line) for r in spark.read.parquet(out).collect())
    assert got == collections.Counter({("h00.txt", "s1,1,2"): 2, ("h00.txt", ""): 1, ("h01.txt", "bad line"): 1,
                                       ("h01.txt", "x,,"): 1})


@pytest.mark.parametrize("job", ["src_kafka", "ingest_feed_messages"])
def test_stream_jobs_resume_without_repeats(spark, sf_small, job):
    first = getattr(io, job)(spark, sf_small, run="resume-check-" + job)
    again = getattr(io, job)(spark, sf_small, run="resume-check-" + job)
    assert first.count() == again.count() == len(feed_rows(sf_small))


def test_generated_numbers_roll_into_known_parts(spark, scratch):
    from tidewater.sinks.files import write_rolling
    from tidewater.sources.generator import numbers

    out = os.path.join(scratch, "rolled-numbers")
    gen = numbers(spark, 198, partitions=1)
    parts = sorted(write_rolling(gen, out, limit_bytes=1024, prefix="part", suffix=".log",
                                 line_col="value").collect(), key=lambda p: p.first_seq)
    assert [(p.lines, p.bytes) for p in parts] == [(104, 1034), (94, 1034)]
    first = open(os.path.join(out, parts[0].file)).read().splitlines()
    assert first[0] == "Number:0" and first[-1] == "Number:103"


def test_number_stream_delivers_rows(spark, scratch):
    from tidewater.sources.generator import number_stream

    out = os.path.join(scratch, "rate-out")
    q = number_stream(spark, rows_per_second=50).writeStream.format("parquet").option("path", out) \
        .option("checkpointLocation", out + "-ckpt").trigger(processingTime="1 second").start()
    try:
        q.awaitTermination(6)
    finally:
        q.stop()
    values = [r.value for r in spark.read.parquet(out).collect()]
    assert values and all(v.startswith("Number:") for v in values)
