"""Run one job from the command line.

    python -m tidewater <job> <tables-folder> [--out <folder>] [--show N] [--master local[8]]

Without ``--out`` the job's rows are counted (and ``--show`` prints some);
with it they are written as Parquet. ``python -m tidewater --list`` lists jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidewater.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tidewater")
    p.add_argument("job", nargs="?")
    p.add_argument("tables", nargs="?")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=0)
    p.add_argument("--master")
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        for name, fn in JOBS.items():
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    builder = SparkSession.builder.appName(f"tidewater-{a.job}")
    if a.master:
        builder = builder.master(a.master)
    spark = builder.getOrCreate()
    df = JOBS[a.job](spark, a.tables)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    elif a.show:
        df.show(a.show, truncate=False)
    else:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
