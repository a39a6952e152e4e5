"""Row-wise operators: projection, filters, one-to-many maps and routing.

All are stateless column expressions: no shuffle, and the filters reach the
Parquet scan as pushed predicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_words


def where_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (null never matches)."""
    return df.where(F.col(col) == F.lit(value))


def expand_by_id(df: DataFrame, a: str = "s1", b: str = "s2", id_col: str = "id") -> DataFrame:
    """Zero, one or two text values per row, chosen by its id.

    Sensor ``a`` gives ``[vc]``; sensor ``b`` gives ``[ts, vc]``; others give
    nothing. Adds ``pos`` (0-based) and ``value``; a null level gives a null
    value.
    """
    vc, ts = F.col("vc").cast("string"), F.col("ts").cast("string")
    values = (F.when(F.col(id_col) == a, F.array(vc))
              .when(F.col(id_col) == b, F.array(ts, vc)))
    return df.where(F.col(id_col).isin(a, b)).select("*", F.posexplode(values).alias("pos", "value"))


def tokens(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """One row per word of ``line_col`` (see :func:`split_words`): ``keep + (pos, word)``."""
    return df.select(*keep, F.posexplode(split_words(line_col)).alias("pos", "word"))


def route_by_id(df: DataFrame, routes: Sequence[str] = ("s1", "s2"), default: str = "main",
                id_col: str = "id", name: str = "route") -> DataFrame:
    """Tag each row with exactly one route: the first listed id it equals, else ``default``."""
    expr: Column | None = None
    for r in routes:
        expr = F.when(F.col(id_col) == r, F.lit(r)) if expr is None else expr.when(F.col(id_col) == r, F.lit(r))
    tag = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(name, tag)


def flag_above(df: DataFrame, limit: int = 10, col: str = "vc", name: str = "alert") -> DataFrame:
    """Add ``name`` = ``col > limit``; a null level is never an alert."""
    return df.withColumn(name, F.coalesce(F.col(col) > F.lit(limit), F.lit(False)))


def parity_branches(df: DataFrame, col: str = "n") -> DataFrame:
    """Two independent filters, ``n % 2 = 0`` ('even') and ``n % 2 = 1`` ('odd').

    ``%`` keeps the sign of ``n``, so negative odd numbers match neither
    branch. Both branches come from one scan, tagged in ``branch``.
    """
    r = F.col(col) % 2
    branch = F.when(r == 0, F.lit("even")).when(r == 1, F.lit("odd"))
    return df.withColumn("branch", branch).where(F.col("branch").isNotNull())


def write_tagged(df: DataFrame, path: str, tag: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write every tag value to its own output folder (``<path>/<tag>=<value>``) in one pass."""
    df.write.format(fmt).mode(mode).partitionBy(tag).save(path)


def write_main_and_alerts(df: DataFrame, main_path: str, alert_path: str, flag: str = "alert",
                          fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write all rows to the main output and the flagged rows to the alert output."""
    df.write.format(fmt).mode(mode).save(main_path)
    written = df.sparkSession.read.format(fmt).schema(df.schema).load(main_path)
    written.where(F.col(flag)).write.format(fmt).mode(mode).save(alert_path)
