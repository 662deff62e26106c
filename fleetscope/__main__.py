"""Run one fleetscope job from the command line.

    python -m fleetscope list
    python -m fleetscope run vehicle_utilization /data/fleet --output /out/utilization
    spark-submit --master yarn fleetscope/__main__.py run hourly_average_speed /data/fleet \\
        --param as_of=now --output /out/hourly_speed

``run`` reads the datasets under the location, runs the job with its default
parameters (``--param name=value`` overrides one; numbers are parsed), and
writes the result to ``--output`` (replacing it) as Parquet or the
``--format`` given, or shows the first rows when no output is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fleetscope.plans import live, models, refresh, reports, storage

MODULES = [reports, storage, refresh, live, models]


def jobs() -> dict:
    """Every job of (spark, location, ...) by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "location"]:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("location")
    run.add_argument("--output")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"],
                     help="file format of --output (csv flattens nothing: nested columns fail)")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"fleetscope-{args.job}").getOrCreate()
    result = available[args.job](spark, args.location, **{k: _value(v) for k, v in params.items()})
    if args.output:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
