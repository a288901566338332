"""Command line: run one job over a source folder.

    python -m starloom fact_rental_all_load /data/rental_source --out /data/star
    spark-submit starloom/cli.py star_schema_full_build /data/rental_source --out /data/star

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings come from ``spark-submit`` or ``spark-defaults.conf``. Jobs that
write print the rows written per table; others print a row count.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable


def jobs() -> dict[str, Callable]:
    from starloom.jobs import basics, copies, customers, erasure, forecast, history, incremental, io, profile, quality, reports, star
    from starloom.streaming import jobs as streams

    found: dict[str, Callable] = {}
    for module in (star, incremental, history, io, profile, quality, copies, customers, erasure, forecast, reports, basics, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "source_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            )
            if runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="starloom", description="Run one star-schema job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source_dir", help="folder holding one <table>.parquet per source table")
    parser.add_argument("--out", dest="out_dir", help="output folder (jobs that write)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    job = available[args.job]
    kwargs = {}
    if args.out_dir and "out_dir" in inspect.signature(job).parameters:
        kwargs["out_dir"] = args.out_dir
    result = job(spark, args.source_dir, **kwargs)
    if set(result.columns) == {"table_name", "row_count"}:
        for row in result.collect():
            print(f"{row['table_name']}\t{row['row_count']}")
    else:
        print(f"{args.job}\t{result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
