"""Run one job from the command line.

    python -m estuary JOB TABLES_DIR [--out DIR] [--show N]
    spark-submit --py-files estuary.zip estuary/__main__.py JOB TABLES_DIR --out DIR

Without ``--out`` the first ``--show`` rows of the result are printed; with it the result is
written there as Parquet (replacing earlier output). ``--explain`` prints the physical plan
of the result (jobs that write files have done their writes first). ``python -m estuary
--list`` names the jobs.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    from estuary.plans import alerts, contacts, daily, events, exports, records, relay, runs, users
    from estuary.streaming import jobs as streams

    out: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (events, runs, relay, records, daily, contacts, users, exports, alerts, streams):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and list(fn.__code__.co_varnames[:2]) == ["spark", "tables_dir"]
                and fn.__annotations__.get("return") in ("DataFrame", DataFrame)
            ):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="estuary", description="Run one estuary job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--explain", action="store_true",
                        help="print the physical plan of the job's result instead of running it")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder; jobs: {', '.join(sorted(available))}")
    # Jobs log their previews, row counts and profiles.
    logging.basicConfig(format="%(message)s")
    logging.getLogger("estuary").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"estuary-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.explain:
        result.explain("formatted")
        return 0
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
