"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m velodata station_hourly_demand /data/landed /data/out/station_hourly_demand
    python -m velodata --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from velodata.plans import demand, forecast, ingest, outbox, polls, quality, reconcile, snapshots, stations, trips

MODULES = [trips, demand, ingest, snapshots, stations, polls, outbox, quality, forecast, reconcile]


def jobs() -> dict:
    """Every public job of the plans: functions taking (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="velodata", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed Parquet tables")
    parser.add_argument("out", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip()
            print(f"{name}: {doc.splitlines()[0] if doc else ''}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job}")
    if not args.data_dir or not args.out:
        parser.error("data_dir and out are required")
    spark = SparkSession.builder.appName(f"velodata-{args.job}").getOrCreate()
    available[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
