"""Command line: run a load or report job against a shop export.

    python -m storelens refresh  SOURCE OUTPUT      ingest, then write all dashboard tables
    python -m storelens ingest   SOURCE OUTPUT      curated tables with repeated positions removed
    python -m storelens quality  SOURCE OUTPUT      data-quality report and its KPIs
    python -m storelens validate SOURCE OUTPUT      reconciliation and invariant checks
    python -m storelens report NAME SOURCE OUTPUT   one report (e.g. cohort_page, abc_page) written to OUTPUT/NAME

Under ``spark-submit``, submit ``storelens/__main__.py`` with the package shipped via
``--py-files``.  The Spark session comes from the environment (``getOrCreate``); set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from storelens.plans import ingest, reports
from storelens.plans.filters import SalesFilter
from storelens.plans.storage import join_path, replace_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "ingest", "quality", "validate"):
        cmd = sub.add_parser(name)
        cmd.add_argument("source")
        cmd.add_argument("output")
    one = sub.add_parser("report")
    one.add_argument("name")
    one.add_argument("source")
    one.add_argument("output")
    one.add_argument("--from", dest="date_from", help="first order day, as 2023-01-31; open without it")
    one.add_argument("--to", dest="date_to", help="last order day; open without it")
    for name in ("categories", "audiences", "labels"):
        one.add_argument(f"--{name}", nargs="*", help=f"{name} to keep; all without it, none if empty")
    return parser


def _filter(args: argparse.Namespace) -> SalesFilter:
    return SalesFilter.between(
        args.date_from, args.date_to, categories=args.categories, audiences=args.audiences, labels=args.labels
    )


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"storelens-{args.command}").getOrCreate()
    if args.command == "refresh":
        result = ingest.refresh_all_reports(spark, args.source, args.output)
    elif args.command == "ingest":
        result = ingest.ingest_shop_tables(spark, args.source, args.output)
    elif args.command == "quality":
        result = reports.quality_page(spark, args.source, args.output)
    elif args.command == "validate":
        result = reports.validation_run(spark, args.source, args.output)
    else:
        job = getattr(reports, args.name, None) or getattr(reports, f"{args.name}_report", None)
        if job is None:
            print(f"unknown report {args.name}", file=sys.stderr)
            return 2
        chosen = _filter(args)
        if chosen != SalesFilter() and "flt" not in inspect.signature(job).parameters:
            print(f"{args.name} takes no filter; the page jobs do", file=sys.stderr)
            return 2
        options = {} if chosen == SalesFilter() else {"flt": chosen}
        result = replace_table(job(spark, args.source, **options), join_path(args.output, args.name))
    result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
