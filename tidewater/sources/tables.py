"""Reading the stored tables and turning raw arrivals into the canonical frames.

Stored tables may repeat an arrival (a gateway or producer retry writes the
same row twice under the same ``seq``). Every job works on *arrivals*: one row
per distinct ``seq``. Because repeated rows are identical, dropping repeats is
a hash aggregate on the projected columns, done after filters and projection
so the shuffle carries only what the job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import fit_partitions, table_path

READING_COLUMNS = ("seq", "id", "ts", "vc", "pt")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` from ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    path = table_path(base_dir, name)
    fit_partitions(spark, path)
    return spark.read.parquet(path)


def arrivals(df: DataFrame, *columns: str, seq: str = "seq", ranges: bool = False) -> DataFrame:
    """One row per distinct ``seq`` with the given columns (``seq`` included).

    Rows of one ``seq`` are identical, so whole rows are compared: that needs no sort.
    With ``ranges`` every partition holds a contiguous range of ``seq``, in order. Jobs that
    need this anyway save a shuffle, since repeats then lie next to each other.
    """
    cols = [seq] + [c for c in columns if c != seq]
    rows = df.select(*cols)
    if not ranges:
        return rows.distinct()
    repeat = F.row_number().over(Window.partitionBy(*cols).orderBy(seq))
    return rows.repartitionByRange(seq).withColumn("_repeat", repeat).where("_repeat = 1").drop("_repeat")


def event_time(ts: str | Column = "ts") -> Column:
    """Event time as a timestamp from epoch seconds."""
    return F.timestamp_seconds(F.col(ts) if isinstance(ts, str) else ts)


def keyed_readings(readings: DataFrame, *extra: str) -> DataFrame:
    """Readings as the keyed jobs see them: distinct arrivals with a level.

    Rows with a null ``vc`` are left out; ids are kept exactly as stored.
    """
    cols = list(dict.fromkeys(("seq", "id", "ts", "vc") + tuple(extra)))
    return arrivals(readings.where(F.col("vc").isNotNull()), *cols)


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``base_dir`` read as a file stream (its files in landing order)."""
    path = table_path(base_dir, name)
    fit_partitions(spark, path)
    r = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # a file stream reads a folder: the table's own, or the one that holds its single file
    return r.parquet(path) if is_folder(spark, path) else r.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in the file system it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()
