"""Very many small part files are read by few tasks."""

from __future__ import annotations

from tidewater.streaming.rolled import read_rolled


def test_number_of_tasks_does_not_follow_the_number_of_parts(spark, tmp_path):
    hour = tmp_path / "2026-06-01 00"
    hour.mkdir()
    for i in range(2000):
        (hour / f"readings-0-0-{i}.log").write_text(f"s1,{i},\né,{i},7\n")
    (hour / "other.txt").write_text("not a part\n")
    lines = read_rolled(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    expected = {("2026-06-01 00", f"readings-0-0-{i}.log", line) for i in range(2000) for line in (f"s1,{i},", f"é,{i},7")}
    rows = [tuple(r) for r in lines.collect()]
    assert len(rows) == 4000 and set(rows) == expected
