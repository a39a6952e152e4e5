"""A stream written as text lines into hour folders, in part files that roll by size or age.

Lines of a part that is still open wait in a table between micro-batches, so a
part can grow over several of them. A part that is full or old enough is first
written to a hidden folder and listed in that table; only then is it moved to
its hour folder. After a stop the listed parts are moved again where that is
left to do: readers see finished parts only, and each line once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.sinks.fs import qualified, resolve
from tidewater.streaming import runner
from tidewater.streaming.tables import SLOT, BatchTable, new_arrivals, remember_arrivals

# A finished part (its file and where it was first written) or a line of an open one.
PARTS = "bucket string, file string, written string, seq long, line string, opened_ms long"


@dataclass(frozen=True)
class Rolling:
    """How parts are named and when they are closed."""

    prefix: str = "readings"
    suffix: str = ".log"
    size: int = 1024
    age_seconds: float = 10


def _write_parts(lines: DataFrame, folder: str, name: str, rolling: Rolling, now_ms: int | None) -> DataFrame:
    """Write the parts of ``lines`` (``bucket, seq, line, opened_ms``) that are full, or old at ``now_ms`` (None: all).

    Returns the written parts and the lines of those still open.
    """
    schema = to_arrow_schema(StructType.fromDDL(PARTS))

    age_ms = rolling.age_seconds * 1000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        filesystem, root = resolve(folder)
        filesystem.create_dir(root, recursive=True)
        writer, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> list[dict]:
            nonlocal number, held, size
            rows, full = held, size >= rolling.size
            held, size = [], 0
            if not rows:
                return []
            bucket, _, _, opened = rows[0]
            if not (full or now_ms is None or opened + age_ms <= now_ms):
                return [dict(zip(("bucket", "seq", "line", "opened_ms"), r)) for r in rows]
            file = f"{rolling.prefix}-{name}-{writer}-{number}{rolling.suffix}"
            number += 1
            with filesystem.open_output_stream(f"{root}/{file}") as out:
                out.write("".join([r[2] + "\n" for r in rows]).encode())
            return [{"bucket": bucket, "file": file, "written": f"{folder}/{file}"}]

        for batch in batches:
            done: list[dict] = []
            for row in zip(*[batch.column(c).to_pylist() for c in ("bucket", "seq", "line", "opened_ms")]):
                if held and (row[0] != held[0][0] or held[0][3] + age_ms <= row[3]):
                    done += close()
                held.append(row)
                size += len(row[2].encode()) + 1
                if size >= rolling.size:
                    done += close()
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist(close(), schema)

    ordered = lines.repartitionByRange("bucket", "seq").sortWithinPartitions("bucket", "seq")
    return ordered.mapInArrow(run, PARTS)


def _spread(files: DataFrame) -> DataFrame:
    """One row per small file, dealt over all cores: a list of very many files is itself only a small table."""
    return files.repartition(4 * files.sparkSession.sparkContext.defaultParallelism, "bucket", "file")


def _show(parts: BatchTable, root: str) -> None:
    """Move the parts listed last to their folders, as far as that is not done yet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, target = resolve(root)
        made: set[str] = set()
        for batch in batches:
            for row in batch.to_pylist():
                _, written = resolve(row["written"])
                if filesystem.get_file_info(written).type == pafs.FileType.File:
                    folder = f"{target}/{row['bucket']}"
                    if folder not in made:
                        filesystem.create_dir(folder, recursive=True)
                        made.add(folder)
                    filesystem.move(written, f"{folder}/{row['file']}")
            yield batch.slice(0, 0)

    _spread(parts.read().where("file IS NOT NULL").select("bucket", "file", "written")) \
        .mapInArrow(run, "bucket string, file string, written string").count()


def write_rolled(spark: SparkSession, lines: DataFrame, out: str, rolling: Rolling = Rolling(), end_of_input: bool = True,
                 available_now: bool = True, trigger_seconds: float = 2.0) -> DataFrame:
    """Write a stream of lines (``seq, bucket, line``) below ``<out>/parts``; returns the finished files: bucket, file, line.

    Open parts get old with the next micro-batch; ``end_of_input`` closes the
    rest. Run again with the same ``out`` to go on after a stop.
    """
    root = qualified(spark, f"{out}/parts")
    seen = BatchTable(spark, f"{out}/seen", "seq long")
    parts = BatchTable(spark, f"{out}/state", PARTS)

    def write_version(rows: DataFrame, version: int, now_ms: int | None) -> None:
        folder = f"{root}/.written/{uuid.uuid4().hex}"
        written = _write_parts(rows, folder, str(version), rolling, now_ms)
        parts.write(written.withColumn(SLOT, F.lit(0)), version, replace=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        version = 2 * batch_id  # odd ones close what is open at the end of a run
        rows = new_arrivals(seen, batch, batch_id).persist()
        try:
            if not parts.has(version):
                now = int(time.time() * 1000)
                still_open = parts.read(version).where("file IS NULL").select("bucket", "seq", "line", "opened_ms")
                new = rows.select("bucket", "seq", "line", F.lit(now).cast("long").alias("opened_ms"))
                write_version(still_open.unionByName(new), version, now)
            _show(parts, root)
            remember_arrivals(seen, rows, batch_id)
        finally:
            rows.unpersist()

    runner.run_each_batch(lines, write, f"{out}/checkpoint", available_now, trigger_seconds)
    last = parts.last()
    if end_of_input and last is not None:
        if last % 2 == 0:
            write_version(parts.read().where("file IS NULL").select("bucket", "seq", "line", "opened_ms"), last + 1, None)
        _show(parts, root)
    return read_rolled(spark, root, rolling)


def read_rolled(spark: SparkSession, root: str, rolling: Rolling = Rolling()) -> DataFrame:
    """The lines of all finished parts below ``root``: ``bucket, file, line``.

    The hour folders are listed in tasks, and every task reads many of the small files.
    """
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve(root)
        for batch in batches:
            for bucket in batch.column(0).to_pylist():
                found = [f.base_name for f in filesystem.get_file_info(pafs.FileSelector(f"{path}/{bucket}"))]
                files = [f for f in found if f.startswith(rolling.prefix) and f.endswith(rolling.suffix)]
                yield pa.RecordBatch.from_arrays([pa.array([bucket] * len(files), pa.string()), pa.array(files, pa.string())],
                                                 ["bucket", "file"])

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve(root)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                columns: tuple[list, list, list] = ([], [], [])
                for row in batch.slice(start, 1000).to_pylist():
                    with filesystem.open_input_stream(f"{path}/{row['bucket']}/{row['file']}") as file:
                        text = file.read().decode().removesuffix("\n").split("\n")
                    for column, values in zip(columns, ([row["bucket"]] * len(text), [row["file"]] * len(text), text)):
                        column.extend(values)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["bucket", "file", "line"])

    resolved, path = resolve(root)
    found = resolved.get_file_info(pafs.FileSelector(path, allow_not_found=True))
    hours = [(f.base_name,) for f in found if f.type == pafs.FileType.Directory and not f.base_name.startswith(".")]
    if not hours:
        return spark.createDataFrame([], "bucket string, file string, line string")
    files = spark.createDataFrame(hours, "bucket string").mapInArrow(names, "bucket string, file string")
    return _spread(files).mapInArrow(lines, "bucket string, file string, line string")
