"""Command-line interface for the corpus operators: ``python -m carsift.llm <query> <data_dir> <output>``."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from carsift.directory import Query
from carsift.llm import queries
from carsift.session import build_session


def named_queries() -> dict[str, Query]:
    """Return the corpus queries keyed by name."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    return {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Query] | None = None
) -> None:
    """Run one of ``jobs``, by default the corpus queries, and write its result as a new Parquet table."""
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for training on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, job in (jobs or named_queries()).items():
        subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="the folder of documents.parquet and the other input tables",
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    args.job(build_session(local_cores=args.local), args.data_dir).write.parquet(
        args.output
    )
