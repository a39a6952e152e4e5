"""Parse landed text into typed rows, validating every line.

Each parser keeps every input row and adds an ``error`` column: null for a
valid row, else a short code naming the first check that failed. Valid and
invalid rows are then written to separate tables (:func:`write_validated`), so
nothing is lost and the valid table stays clean.

Line format of a reading: ``id,ts,vc``. The line is split at every comma with
trailing empty fields dropped; at least three fields must remain; ``ts`` must
be a plain 64-bit integer and ``vc`` a plain 32-bit integer (optional sign and
ASCII digits only: no spaces, tabs, carriage returns, decimals or exponents).
Fields after the third are ignored; the id is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_fields, strict_int, strict_long, utf8_lenient, utf8_or_null


class InvalidInput(ValueError):
    """Raised in fail-fast mode when a line does not parse."""


def parse_readings(df: DataFrame, text_col: str, keep: list[str] | tuple[str, ...]) -> DataFrame:
    """``keep + (id, ts, vc, error)`` parsed from the reading line in ``text_col``.

    Built in stages (split once, convert once, then judge) so every
    intermediate is a column computed once per row rather than an expression
    repeated in each branch of the checks.
    """
    keep = list(keep)
    split = df.select(*keep, F.col(text_col).isNull().alias("_null"), split_fields(F.col(text_col)).alias("_f"))
    typed = split.select(*keep, "_null", F.size("_f").alias("_n"), F.get("_f", 0).alias("_id"),
                         strict_long(F.get("_f", 1)).alias("_ts"), strict_int(F.get("_f", 2)).alias("_vc"))
    error = (F.when(F.col("_null") | (F.col("_n") < 3), F.lit("fields"))
             .when(F.col("_ts").isNull(), F.lit("ts"))
             .when(F.col("_vc").isNull(), F.lit("vc")))
    judged = typed.select(*keep, "_id", "_ts", "_vc", error.alias("error"))
    ok = F.col("error").isNull()
    return judged.select(*keep, F.when(ok, F.col("_id")).alias("id"), F.when(ok, F.col("_ts")).alias("ts"),
                         F.when(ok, F.col("_vc")).alias("vc"), "error")


def parse_reading_lines(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq", "pt", "gateway")) -> DataFrame:
    """Reading lines to ``keep + (id, ts, vc, error)``; invalid rows have null id, ts, vc."""
    return parse_readings(df, line_col, keep)


def parse_number_lines(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq", "pt", "channel")) -> DataFrame:
    """Counter lines to ``keep + (n, error)``; ``n`` is the 32-bit integer or null."""
    n = df.select(*keep, strict_int(F.col(line_col)).alias("n"))
    return n.select(*keep, "n", F.when(F.col("n").isNull(), F.lit("number")).alias("error"))


def parse_feed_records(df: DataFrame) -> DataFrame:
    """Message-queue records to ``topic, partition, offset, pt, id, ts, vc, error``.

    The key is ignored. A null or non-UTF-8 value gives error ``value``;
    otherwise the text parses as a reading line. ``pt`` is the record time.
    """
    keep = ["topic", "partition", "offset", "pt", "_bad"]
    decoded = df.select("topic", "partition", "offset", F.col("timestamp").alias("pt"),
                        utf8_or_null(F.col("value")).alias("_text"))
    decoded = decoded.withColumn("_bad", F.col("_text").isNull())
    parsed = parse_readings(decoded, "_text", keep)
    bad = F.col("_bad")
    return parsed.select("topic", "partition", "offset", "pt",
                         *[F.when(~bad, F.col(c)).alias(c) for c in ("id", "ts", "vc")],
                         F.when(bad, F.lit("value")).otherwise(F.col("error")).alias("error"))


def feed_values_as_text(df: DataFrame) -> DataFrame:
    """Records to ``topic, partition, offset, value`` with the value as lenient UTF-8 text."""
    return df.select("topic", "partition", "offset", utf8_lenient(F.col("value")).alias("value"))


def write_validated(parsed: DataFrame, valid_path: str, quarantine_path: str,
                    valid_cols: list[str], fail_fast: bool = False, fmt: str = "parquet",
                    mode: str = "append") -> None:
    """Append valid rows (``valid_cols``) to one table and invalid rows to a quarantine table.

    With ``fail_fast`` the job stops before writing anything if any row is
    invalid, naming the first such row.
    """
    if fail_fast:
        bad = parsed.where(F.col("error").isNotNull()).limit(1).collect()
        if bad:
            raise InvalidInput(f"invalid input row: {bad[0].asDict()}")
    parsed.where(F.col("error").isNull()).select(*valid_cols).write.format(fmt).mode(mode).save(valid_path)
    parsed.where(F.col("error").isNotNull()).write.format(fmt).mode(mode).save(quarantine_path)
