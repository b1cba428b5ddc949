"""Run one job from the command line.

    spark-submit --py-files ledgerlens.zip ledgerlens/__main__.py quarterly_variance /data/finance --output /out/qv
    python -m ledgerlens quarterly_variance /data/finance --show 20

The tables folder holds one ``<table>.parquet`` per table. With ``--output``
the result is written there as Parquet (the folder must not exist); with
``--show`` the first rows are printed. Nothing else is collected.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerlens import jobs


def available_jobs() -> dict:
    """Public functions of ``ledgerlens.jobs`` that take (spark, folder)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Run one budget-variance or data-quality job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables", help="folder holding <table>.parquet for each table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerlens-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
