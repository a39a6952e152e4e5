"""Text-file sinks: hour folders, labelled lines and size-rolled part files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hour folder names: arrival time formatted as 'yyyy-MM-dd HH' in UTC.
HOUR_BUCKET_FORMAT = "yyyy-MM-dd HH"


def reading_line(id_col: str = "id", ts_col: str = "ts", vc_col: str = "vc") -> Column:
    """``id,ts,vc`` with decimal integers; an empty third field when the level is null."""
    return F.concat_ws(",", F.col(id_col), F.col(ts_col).cast("string"),
                       F.coalesce(F.col(vc_col).cast("string"), F.lit("")))


def printable_reading(id_col: str = "id", ts_col: str = "ts", vc_col: str = "vc") -> Column:
    """The record's printable form: WaterSensor{id='<id>', ts=<ts>, vc=<vc>} (a null level prints as null)."""
    return F.concat(F.lit("WaterSensor{id='"), F.col(id_col), F.lit("', ts="), F.col(ts_col).cast("string"),
                    F.lit(", vc="), F.coalesce(F.col(vc_col).cast("string"), F.lit("null")), F.lit("}"))


def labelled(label: Column, text: Column) -> Column:
    """``<label>> <text>``: a line prefixed by its stream label."""
    return F.concat(label, F.lit("> "), text)


def hour_bucket(time_col: str = "pt") -> Column:
    return F.date_format(F.col(time_col), HOUR_BUCKET_FORMAT)


def write_partitioned_text(df: DataFrame, path: str, partition_col: str, line_col: str = "line",
                           mode: str = "overwrite") -> None:
    """UTF-8 text files, one folder per value of ``partition_col``, one line per row."""
    df.select(F.col(line_col).alias("value"), partition_col).write.mode(mode).partitionBy(partition_col).text(path)


def read_partitioned_text(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Read back partitioned text: ``partition_col`` (a string, never inferred) and ``line``."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField(partition_col, T.StringType())])
    return spark.read.schema(schema).option("basePath", path).text(path).select(
        partition_col, F.col("value").alias("line"))


REPORT_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("bytes", T.LongType()), T.StructField("first_seq", T.LongType()),
    T.StructField("last_seq", T.LongType()),
])


def write_rolling(df: DataFrame, path: str, limit_bytes: int = 1024, prefix: str = "part",
                  suffix: str = ".log", order_col: str = "seq", line_col: str = "line") -> DataFrame:
    """Write ``line_col`` into size-rolled part files named ``<prefix>-<writer>-<n><suffix>``.

    Every input partition is one writer; it writes its rows in ``order_col``
    order and closes a part as soon as its bytes (UTF-8 lines plus newlines)
    reach ``limit_bytes``, so the line that crosses the limit stays in the part.
    Parts are written under a temporary name and renamed when complete; names
    depend only on the writer index and part number, so a retried task
    rewrites the same files. Returns the lazily evaluated report, one row per
    part: file, lines, bytes, first_seq, last_seq (writing happens when it is
    evaluated, e.g. by :func:`roll_files`).
    """
    from tidewater.sinks.fs import qualified, resolve

    path = qualified(df.sparkSession, path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        writer = ctx.partitionId() if ctx is not None else 0
        filesystem, root = resolve(path)
        filesystem.create_dir(root, recursive=True)
        report = []
        part, buf, size, first, last = 0, [], 0, None, None

        def flush():
            nonlocal part, buf, size, first, last
            if not buf:
                return
            name = f"{prefix}-{writer}-{part}{suffix}"
            tmp = f"{root}/.{name}.{uuid.uuid4().hex}.inprogress"
            with filesystem.open_output_stream(tmp) as out:
                out.write(b"".join(buf))
            filesystem.move(tmp, f"{root}/{name}")
            report.append((name, len(buf), size, first, last))
            part, buf, size, first, last = part + 1, [], 0, None, None

        for pdf in batches:
            for seq, line in zip(pdf[order_col].to_numpy(), pdf[line_col]):
                data = (line or "").encode("utf-8") + b"\n"
                buf.append(data)
                size += len(data)
                first = int(seq) if first is None else first
                last = int(seq)
                if size >= limit_bytes:
                    flush()
            yield pd.DataFrame(report, columns=REPORT_SCHEMA.fieldNames())
            report.clear()
        flush()
        yield pd.DataFrame(report, columns=REPORT_SCHEMA.fieldNames())

    ordered = df.select(order_col, line_col).sortWithinPartitions(order_col)
    return ordered.mapInPandas(run, REPORT_SCHEMA)


def roll_files(df: DataFrame, path: str, report_path: str, **options) -> None:
    """Run :func:`write_rolling` and store its per-part report as Parquet at ``report_path``."""
    write_rolling(df, path, **options).write.mode("overwrite").parquet(report_path)
