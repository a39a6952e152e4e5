"""Landed text files as rows: batch reads with line numbers, and a landing-folder stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, keyed_scan


def read_text_lines(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Every line of every file below ``folder``: path (relative to it), line_no (1-based), line.

    Large files are split into blocks read by different tasks; a line's
    number is its position within its block plus the line count of the
    file's earlier blocks (a scan keyed by file with blocks as chunks), so no
    task has to read a whole file.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(folder)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos")))
    numbered = keyed_scan(raw, ["_file"], ["_block", "_pos"], [Agg("line_no", "count", F.lit(1))],
                          chunk=["_block"], keep_chunk=True)
    return numbered.select(relative_to(F.col("_file"), folder).alias("path"), F.col("line_no").cast("long"), "line")


def decoded(uri: Column) -> Column:
    """A percent-encoded file URI as plain text (a literal ``+`` stays a plus)."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def relative_to(uri: Column, folder: str) -> Column:
    """The part of a file URI after ``folder``."""
    tail = folder.split("://", 1)[1] if "://" in folder else folder
    tail = tail.rstrip("/") + "/"
    d = decoded(uri)
    at = F.instr(d, tail)
    return F.when(at > 0, d.substr(at + F.lit(len(tail)), F.lit(1 << 30))).otherwise(d)


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1, glob: str = "*") -> DataFrame:
    """Text files dropped into ``folder`` as an unbounded stream: file (name) and line.

    New files are picked up as they land, at most ``max_files_per_trigger``
    per micro-batch; the query's checkpoint records the files already read.
    A trailing carriage return belongs to the line ending.
    """
    s = (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
         .option("pathGlobFilter", glob).text(folder))
    return s.select(decoded(F.col("_metadata.file_name")).alias("file"), F.col("value").alias("line"))
