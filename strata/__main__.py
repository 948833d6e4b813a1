"""Command line: run a job, the crash build or a passenger refresh.

    python -m strata job report_crash_factors --source-dir s3://bucket/feeds --output s3://bucket/out/factors
    spark-submit --py-files strata.zip strata/__main__.py job street_crash_totals --source-dir s3://bucket/feeds
    python -m strata build --feed crash_locations=s3://bucket/in/crash_locations/ ... \\
        --namespace roadsafety --location s3://bucket/roadsafety
    python -m strata refresh --landing s3://bucket/pax/incoming --namespace aviation \\
        --location s3://bucket/aviation --checkpoints s3://bucket/aviation/_checkpoints
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import (casualty_analytics, crash_analytics, crash_checks, crash_gold, crash_reports,
                          crash_silver, passenger_analytics, region_scorecard)
from strata.session import build_session

JOB_MODULES = (crash_analytics, casualty_analytics, crash_checks, crash_gold, crash_reports, crash_silver,
               passenger_analytics, region_scorecard)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the form ``job(spark, source_dir)``, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "source_dir")):
                found[name] = fn
    return found


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="strata")
    commands = parser.add_subparsers(dest="command", required=True)
    job = commands.add_parser("job", help="run one job over the stored feeds")
    job.add_argument("name")
    job.add_argument("--source-dir", required=True)
    job.add_argument("--output", help="write the result here as Parquet; otherwise show it")
    build = commands.add_parser("build", help="build the 15 crash tables from CSV feeds")
    build.add_argument("--feed", action="append", required=True, metavar="NAME=URI")
    build.add_argument("--namespace", required=True)
    build.add_argument("--location")
    refresh = commands.add_parser("refresh", help="one incremental refresh of the passenger tables")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--namespace", required=True)
    refresh.add_argument("--location", required=True)
    refresh.add_argument("--checkpoints", required=True)
    refresh.add_argument("--drop-invalid", action="store_true")
    commands.add_parser("list", help="list the jobs")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = spark or build_session(f"strata-{args.command}")
    if args.command == "job":
        result = jobs()[args.name](spark, args.source_dir)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(50, truncate=False)
    elif args.command == "build":
        from strata.plans.crash_build import build_crash_layers
        sources = dict(item.split("=", 1) for item in args.feed)
        build_crash_layers(spark, sources, args.namespace, args.location).show(truncate=False)
    elif args.command == "refresh":
        from strata.operators.quality import DROP, KEEP
        from strata.streaming.passengers import refresh_passengers
        print(refresh_passengers(spark, args.landing, args.namespace, args.location, args.checkpoints,
                                 DROP if args.drop_invalid else KEEP))
    return 0


if __name__ == "__main__":
    sys.exit(main())
