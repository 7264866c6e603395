"""Build and query active-user tables."""

from __future__ import annotations

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollcall import models, plans, reports
from rollcall.days import MONTH_DAYS, DayRange
from rollcall.functions import register_functions, with_any_types
from rollcall.plans import catalog, loading, restatement, schedule
from rollcall.plans.audit import AUDIT_FAILURE_PREDICATE, audit_tables
from rollcall.plans.backfill import backfill_in_chunks
from rollcall.plans.family import BUCKET_HASHES, Family
from rollcall.plans.lifetime import client_lifetimes
from rollcall.session import build_session, materialize
from rollcall.sources.inputs import DELIVERY_DATE, Inputs
from rollcall.sources.tables import Warehouse
from rollcall.streaming import STREAMS
from rollcall.vocabulary import DEFAULT_VOCABULARY, Vocabulary

FAMILIES = {family.name: family for family in schedule.FAMILIES}
LOADERS = {"desktop": loading.load_desktop_ndjson, "export": loading.load_export_csv}
JOBS = {
    name: getattr(part, name)
    for part in (plans, reports, models)
    for name in part.__all__
}


def run_day(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write one date of every derived table."""
    return schedule.scheduled_day_run(
        spark, args.source, args.date, *_get_settings(args)
    )


def rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build all derived tables from the whole raw history."""
    return schedule.warehouse_rebuild(spark, args.source, *_get_settings(args))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill a family's last-seen and active-users tables for a range; repeat to resume."""
    family = _build_family(spark, args)
    days = DayRange(args.first, args.last)
    backfill_in_chunks(family, days, args.chunk_days, args.label)
    family.store_active_users(days)


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite what some days can reach, after their raw rows have changed or come late."""
    family = _build_family(spark, args)
    counted = [day for day in family.active_users.days() if day in family.reported]
    restatement.restate_partitions(
        family, args.dates, max([*family.last_seen.days(), *counted, *args.dates])
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a family's stored tables against each other, and fail if they disagree."""
    findings = audit_tables(_build_family(spark, args), DayRange(args.first, args.last))
    faulty = materialize(findings.filter(AUDIT_FAILURE_PREDICATE))
    if count := faulty.count():
        faulty.show(count)
        raise SystemExit(f"the {args.family} tables disagree on {count} days")


def lifetimes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a range of desktop days into the table of first and last sightings."""
    delivered = Inputs(spark, args.source).read("desktop_daily")
    batch = delivered.filter(DayRange(args.first, args.last).holds(DELIVERY_DATE))
    return client_lifetimes([batch], Warehouse(spark, args.warehouse))


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of desktop JSON or export CSV files, and count the lines by status."""
    loader = LOADERS[args.kind]
    lines = loader(
        spark, args.source, files_dir=args.source, warehouse_dir=args.warehouse
    )
    return lines.groupBy("status").count()


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Catch a streaming job up with the files that have arrived, or keep it running."""
    job = STREAMS[args.job](spark, args.source, args.warehouse)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    return job.catch_up()


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one job, report or model by name; see 'jobs'."""
    job = JOBS[args.name]
    accepted = inspect.signature(job).parameters
    arguments = {"warehouse_dir": args.warehouse} if args.warehouse else {}
    if args.since or (args.date and "days" in accepted):
        arguments["days"] = DayRange(args.since or args.date, args.date or args.since)
    elif args.date:
        arguments["cutoff" if "cutoff" in accepted else "submission_date"] = args.date
    if unknown := sorted(arguments.keys() - accepted.keys()):
        raise SystemExit(f"{args.name} takes no {' or '.join(unknown)}")
    return job(spark, args.source, **arguments)


def jobs() -> None:
    """List the jobs, reports and models that 'run' knows."""
    for name, job in JOBS.items():
        print(f"{name}\n    {job.__doc__.splitlines()[0]}")


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the stored tables and their views, with the library's functions."""
    catalog.publish_views(
        spark, args.warehouse, args.source, args.vocabulary, lasting=False
    )
    register_functions(spark)
    return spark.sql(with_any_types(args.query))


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring the aggregates up to date, publish all views for good, and show how far they reach."""
    schedule.update_aggregates(spark, args.source, args.warehouse, args.vocabulary)
    catalog.publish_views(spark, args.warehouse, args.source, args.vocabulary)
    return catalog.view_coverage_report(spark)


def run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL file for one date and store the result as that date's partition."""
    return plans.custom_sql_job(
        spark, args.source, args.file, args.table, args.date, args.warehouse
    )


def rebucket(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the active-users tables under another hash or number of id buckets."""
    return schedule.rebucket_aggregates(spark, args.source, *_get_settings(args))


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the paths that a table no longer needs, for a retention job to delete."""
    for path in Warehouse(spark, args.warehouse).table(args.table).unused_paths():
        print(path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollcall", description=__doc__)
    commands = parser.add_subparsers(required=True)
    a_day = {"type": date.fromisoformat}
    options = {
        "family": {"choices": FAMILIES},
        "date": a_day,
        "dates": a_day | {"nargs": "+"},
        "first": a_day,
        "last": a_day,
        "--date": a_day | {"help": "the day to run for, or the last of several"},
        "--since": a_day | {"help": "the first of several days"},
        "--source": {"required": True, "help": "folder of the input"},
        "--warehouse": {"required": True, "help": "folder of the derived tables"},
        "--buckets": {
            "choices": BUCKET_HASHES,
            "help": "hash behind id_bucket, for new tables",
        },
        "--bucket-count": {"type": int, "help": "number of id buckets, for new tables"},
        "--vocabulary": {
            "type": _vocabulary,
            "default": DEFAULT_VOCABULARY,
            "help": "as a TOML file",
        },
        "--output": {
            "help": "new folder for the result as Parquet, instead of showing its top"
        },
    }

    def command(action: Callable, *option_names: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for option in option_names:
            added.add_argument(option, **options[option])
        return added

    folders = ["--source", "--warehouse"]
    writing = [*folders, "--buckets", "--bucket-count", "--vocabulary"]
    command(rebuild, *writing, "--output")
    command(run_day, "date", *writing, "--output")
    chunked = command(backfill, "family", "first", "last", *writing)
    chunked.add_argument("--chunk-days", type=int, default=MONTH_DAYS)
    chunked.add_argument(
        "--label", default="initial", help="take a new one to redo a range"
    )
    command(repair, "family", "dates", *writing)
    command(audit, "family", "first", "last", *writing)
    command(lifetimes, "first", "last", *folders, "--output")
    command(load, *folders, "--output").add_argument("kind", choices=LOADERS)
    streamed = command(stream, *folders, "--output")
    streamed.add_argument("job", choices=STREAMS)
    streamed.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    named = command(run, "--source", "--date", "--since", "--output")
    named.add_argument("name", choices=JOBS, metavar="name")
    named.add_argument(
        "--warehouse", help="folder of the derived tables, for a job that has any"
    )
    command(jobs)
    queried = command(sql, "--warehouse", "--vocabulary", "--output")
    queried.add_argument("query")
    queried.add_argument(
        "--source", help="folder of the input, for the views that read it"
    )
    command(publish, *folders, "--vocabulary", "--output")
    own = command(run_sql, "date", *folders, "--output")
    own.add_argument("file")
    own.add_argument(
        "--table", help="where the result goes; named after the file by default"
    )
    command(rebucket, *writing, "--output")
    command(unused, "--warehouse").add_argument("table")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    args = build_parser().parse_args(arguments)
    result = (
        jobs() if args.action is jobs else args.action(spark or build_session(), args)
    )
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=60)


def _build_family(spark: SparkSession, args: argparse.Namespace) -> Family:
    return FAMILIES[args.family](spark, args.source, *_get_settings(args))


def _get_settings(
    args: argparse.Namespace,
) -> tuple[str, str | None, int | None, Vocabulary]:
    return args.warehouse, args.buckets, args.bucket_count, args.vocabulary


def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(**tomllib.loads(Path(path).read_text(encoding="utf-8")))
