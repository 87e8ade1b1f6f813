"""The command line: ``python -m carsift <command> ...``."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carsift.directory import find_queries
from carsift.learning.predictors import (
    FUEL_AVG,
    HIGH_RATING,
    SALOON_OR_ESTATE,
    train_and_predict,
)
from carsift.operators.extraction import ExtractionError
from carsift.operators.records import deduplicate_engines
from carsift.plans.consolidation import consolidate
from carsift.plans.crawl_plan import MAX_PAGE_AGE, CRAWL_DELAY, START, plan_recrawl
from carsift.plans.extract import run_extract
from carsift.plans.files import convert_to_parquet
from carsift.plans.recrawl import merge_snapshot
from carsift.plans.resume import ResumableExtract
from carsift.plans.runs import RecordHistory, upsert_records
from carsift.plans.stages import extract_and_rank, rank_json, rank_table
from carsift.preferences import FAMILY_HATCHBACK, Preferences
from carsift.session import build_session
from carsift.sources.jsonl import publish_jsonl
from carsift.sources.published import VersionedTable, publish
from carsift.sources.tables import load, read_records, read_table
from carsift.streaming.fetches import (
    EngineDiscovery,
    FetchHealth,
    LiveRecords,
    VisitPairing,
)
from carsift.streaming.lines import (
    ArrivalScoring,
    JsonIngest,
    LiveReport,
    ProfileAlerts,
)

# Each streaming job, with the fixed input tables that it takes besides its stream.
_STREAMING_JOBS = {
    "ingest": (JsonIngest,),
    "report": (LiveReport,),
    "scores": (ArrivalScoring, "cars"),
    "alerts": (ProfileAlerts, "cars", "buyer_profiles"),
    "records": (LiveRecords,),
    "visits": (VisitPairing,),
    "discovery": (EngineDiscovery, "site_pages"),
    "health": (FetchHealth,),
}
_TARGETS = {
    "fuel_avg": FUEL_AVG,
    "high_rating": HIGH_RATING,
    "body_style": SALOON_OR_ESTATE,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is _list:
        _list()
        return 0
    try:
        args.command(build_session(local_cores=args.local), args)
    except ExtractionError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Walk a snapshot and write its records as JSON Lines."""
    print(
        run_extract(spark, args.snapshot, args.output, args.faults, strict=args.strict)
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract brand by brand, continuing an earlier run in the same work folder."""
    pages = read_table(spark, args.snapshot, "site_pages", spread=True)
    print(
        "finished"
        if ResumableExtract(spark, args.work, args.waves).run(pages, args.max_waves)
        else "unfinished"
    )


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert JSON Lines to a new Parquet table."""
    convert_to_parquet(spark, args.source, args.target, args.infer_schema)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a Parquet record table as JSON Lines."""
    print(publish_jsonl(read_records(spark, args.records), args.output))


def _rank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the best cars of a Parquet record table."""
    if args.from_json:
        report = rank_json(spark, args.from_json, args.records, args.preferences)
    else:
        report = rank_table(spark, args.records, args.preferences)
    _write_or_show(report, args.output, args.preferences.top)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go from a snapshot to the report, skipping the stages that the work folder already holds."""
    _write_or_show(
        extract_and_rank(spark, args.snapshot, args.work, args.preferences),
        args.output,
        args.preferences.top,
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a snapshot up to date from a fetch log."""
    pages = read_table(spark, args.snapshot, "site_pages")
    fetches = read_table(spark, args.log, "page_fetches")
    merge_snapshot(pages, fetches, args.output)


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each site's queue of the pages that the next crawl has to fetch."""
    pages = read_table(spark, args.snapshot, "site_pages")
    fetches = read_table(spark, args.log, "page_fetches")
    start = args.start.replace(tzinfo=args.start.tzinfo or UTC)
    plan_recrawl(
        pages,
        fetches,
        args.output,
        start,
        timedelta(days=args.max_age),
        timedelta(seconds=args.pause),
    )


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge all sites' records of each engine into a master table."""
    consolidate(read_records(spark, args.records), args.output, args.quarantine)


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a table of crawl lines into a published record table."""
    upsert_records(
        VersionedTable(spark, args.records),
        read_table(spark, args.lines, "car_lines"),
        args.quarantine,
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a table of crawl lines into the record history."""
    RecordHistory(spark, args.history).load(read_table(spark, args.lines, "car_lines"))


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model to a record table, and keep it in a new folder with its evaluation and predictions."""
    engines = deduplicate_engines(read_records(spark, args.records))
    publish(
        train_and_predict(engines, _TARGETS[args.target], args.output),
        f"{args.output}/predictions",
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job, *tables = _STREAMING_JOBS[args.job]
    if tables and not args.data_dir:
        raise SystemExit(
            f"The job {args.job} needs --data-dir with the tables {', '.join(tables)}."
        )
    fixed = (load(spark, args.data_dir, name) for name in tables)
    job(spark, args.work, *fixed).start(
        args.inbox, args.every, args.files_per_batch
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(
        find_queries()[args.name](spark, args.data_dir), args.output, args.rows
    )


def _list() -> None:
    """List the named queries."""
    for name, query in find_queries().items():
        print(f"{name:24}{inspect.getdoc(query)}")


def _write_or_show(result: DataFrame, output: str | None, rows: int) -> None:
    if output:
        publish(result, output)
    else:
        result.show(rows, truncate=False)


def _preferences_file(path: str) -> Preferences:
    try:
        return Preferences.from_settings(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error!r}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="carsift", description="Extract and rank car-catalogue records on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *locations: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        for location in locations:
            added.add_argument(location)
        return added

    extract = add(_extract, "snapshot", "output", "faults")
    extract.add_argument(
        "--strict",
        action="store_true",
        help="fail on any missing page or malformed number",
    )
    resume = add(_resume, "snapshot", "work")
    resume.add_argument(
        "--waves", type=int, default=8, help="how many parts a new run is cut into"
    )
    resume.add_argument("--max-waves", type=int, help="stop after this many parts")
    convert = add(_convert, "source", "target")
    convert.add_argument(
        "--infer-schema",
        action="store_true",
        help="take columns and types from the files",
    )
    add(_export, "records", "output")
    rank = add(_rank, "records")
    rank.add_argument(
        "--from-json",
        metavar="SOURCE",
        help="first create the table from these JSON Lines",
    )
    for report in (rank, add(_run, "snapshot", "work")):
        report.add_argument(
            "--preferences",
            type=_preferences_file,
            default=FAMILY_HATCHBACK,
            metavar="JSON_FILE",
        )
        report.add_argument(
            "--output", help="publish the report as a table instead of printing it"
        )
    add(_merge, "snapshot", "log", "output")
    plan = add(_plan, "snapshot", "log", "output")
    plan.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=START,
        help="when the crawl begins, in UTC",
    )
    plan.add_argument(
        "--max-age",
        type=float,
        default=MAX_PAGE_AGE.days,
        metavar="DAYS",
        help="fetch older pages again",
    )
    plan.add_argument(
        "--pause",
        type=float,
        default=CRAWL_DELAY.seconds,
        metavar="SECONDS",
        help="between a site's requests",
    )
    add(_consolidate, "records", "output", "quarantine")
    add(_upsert, "lines", "records", "quarantine")
    add(_history, "lines", "history")
    add(_train, "records", "output").add_argument(
        "--target", choices=_TARGETS, required=True
    )
    stream = add(_stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("inbox")
    stream.add_argument("work")
    stream.add_argument(
        "--data-dir",
        help="the folder of fixed input tables, for the jobs that need some",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; else stop when caught up",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of so many files",
    )
    query = add(_query)
    query.add_argument("name", choices=find_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="publish the whole result as a table instead of printing its first rows",
    )
    query.add_argument("--rows", type=int, default=100, help="how many rows to print")
    add(_list)
    return parser
