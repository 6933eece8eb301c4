"""Run one job over a folder of the flow's tables.

    python -m recordflow <job> <tables_dir> [--show N | --output PATH]
    spark-submit recordflow/__main__.py <job> <tables_dir> ...

The session comes from the environment (``spark-submit`` settings or ``spark-defaults``);
``spark.checkpoint.dir`` must name a folder that every executor shares.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from recordflow import jobs


def available() -> dict:
    """Job name to job function, for every ``run_<name>`` job of ``recordflow.jobs``."""
    out = {}
    for name in dir(jobs):
        fn = getattr(jobs, name)
        if name.startswith("run_") and callable(fn) and fn.__module__ == jobs.__name__:
            out[name.removeprefix("run_")] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    known = available()
    parser = argparse.ArgumentParser(prog="recordflow", description="Run one recordflow job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    out = parser.add_mutually_exclusive_group()
    out.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    out.add_argument("--output", help="write the result as Parquet to this new folder instead")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"recordflow-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
