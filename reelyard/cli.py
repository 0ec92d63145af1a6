"""Command-line interface for batch loads, streaming ingestion, importing raw files and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from reelyard.errors import ConfigurationError, ReelyardError
from reelyard.plans.data_folder import import_sources
from reelyard.plans.deliveries import SourceLocations
from reelyard.plans.infobox import MoneyRules
from reelyard.plans.warehouse import run_etl
from reelyard.queries import index
from reelyard.session import build_session
from reelyard.sinks.append import BATCH_ROWS, Target
from reelyard.sinks.folder import FolderTarget
from reelyard.sinks.jdbc import JdbcTarget
from reelyard.sinks.quarantine import Quarantine
from reelyard.sources.parquet import Arrivals
from reelyard.sources.tables import Tables
from reelyard.streaming.loads import follow_rating_files


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelyard").setLevel(logging.INFO)
    try:
        args.command(args)
    except (ReelyardError, AnalysisException) as error:
        print(f"reelyard: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in index.get_jobs().items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    job = index.get_jobs()[args.job]
    option_specs = {
        "output_dir": (
            args.output_dir,
            None,
            "stores nothing of its own; use --save to keep its result",
        ),
        "rules": (
            _build_money_rules(args),
            MoneyRules(),
            "takes no options for amounts",
        ),
        "fill": (not args.null_counts, True, "fills no rating counts"),
    }
    options = {}
    for name, (value, default, error_message) in option_specs.items():
        if value != default:
            if name not in inspect.signature(job).parameters:
                raise ConfigurationError(f"{args.job} {error_message}")
            options[name] = value
    result_df = job(build_session(args.master), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _import(args: argparse.Namespace) -> None:
    sources = SourceLocations(args.infoboxes, args.metadata, args.ratings)
    import_sources(sources, Tables(build_session(args.master), args.data_dir))


def _run_etl_command(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    sources = SourceLocations(args.infoboxes, args.metadata, args.ratings)
    target = _build_target(spark, args)
    quarantine = Quarantine.under(spark, args.work_dir)
    options = {
        "strict": args.strict,
        "load_id": args.load_id,
        "batch_rows": args.batch_rows,
    }
    run_etl(
        Arrivals(spark),
        sources,
        target,
        quarantine,
        rules=_build_money_rules(args),
        **options,
    ).show(truncate=False)


def _load_ratings(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    target = _build_target(spark, args)
    query = follow_rating_files(
        Arrivals(spark),
        args.ratings,
        target,
        args.work_dir,
        args.every,
        args.batch_rows,
    )
    query.awaitTermination()


def _build_money_rules(args: argparse.Namespace) -> MoneyRules:
    return MoneyRules(args.box_office_ranges, args.budget_citations)


def _build_target(spark: SparkSession, args: argparse.Namespace) -> Target:
    if not args.target.startswith("jdbc:"):
        return FolderTarget(spark, args.target)
    properties = (
        json.loads(args.jdbc_properties.read_text(encoding="utf-8"))
        if args.jdbc_properties
        else None
    )
    return JdbcTarget(
        spark, args.target, f"{args.work_dir}/_loads", properties, args.connections
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelyard", description="Profile, clean, reconcile and load film data."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit's choice"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    money_options = argparse.ArgumentParser(add_help=False)
    money_options.add_argument(
        "--box-office-ranges",
        action="store_true",
        help="read a range of takings as its upper end",
    )
    money_options.add_argument(
        "--budget-citations",
        action="store_true",
        help="remove footnote marks from budgets",
    )

    run_parser = subparsers.add_parser(
        "run", parents=[money_options], help="run one job on a data folder"
    )
    run_parser.add_argument("job", choices=index.get_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="folder of the source tables")
    run_parser.add_argument(
        "--output-dir",
        help="where the job keeps its tables, checkpoints and quarantine",
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run_parser.add_argument(
        "--null-counts",
        action="store_true",
        help="leave missing rating counts null instead of 0",
    )
    run_parser.set_defaults(command=_run)

    film_options = argparse.ArgumentParser(add_help=False)
    film_options.add_argument(
        "--infoboxes",
        required=True,
        help="file, folder or archive of scraped JSON arrays",
    )
    film_options.add_argument(
        "--metadata",
        required=True,
        help="file, folder or archive of catalogue CSV exports",
    )
    rating_options = argparse.ArgumentParser(add_help=False)
    rating_options.add_argument(
        "--ratings", required=True, help="file, folder or archive of rating CSV files"
    )
    target_options = argparse.ArgumentParser(add_help=False)
    target_options.add_argument(
        "--target", required=True, help="a folder, or the JDBC URL of a database"
    )
    target_options.add_argument(
        "--work-dir",
        required=True,
        help="shared folder for the quarantine and the load's state",
    )
    target_options.add_argument(
        "--batch-rows", type=int, default=BATCH_ROWS, help="the most rows in one batch"
    )
    target_options.add_argument(
        "--jdbc-properties",
        type=Path,
        help="JSON file of connection properties, such as the user",
    )
    target_options.add_argument(
        "--connections", type=int, default=8, help="parallel database connections"
    )

    import_parser = subparsers.add_parser(
        "import", parents=[film_options, rating_options], help="make a data folder"
    )
    import_parser.add_argument("data_dir", help="the new folder of source tables")
    import_parser.set_defaults(command=_import)

    load_parser = subparsers.add_parser(
        "load",
        parents=[film_options, rating_options, target_options, money_options],
        help="load both tables",
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at a catalogue row that cannot be typed",
    )
    load_parser.add_argument(
        "--load-id",
        help="repeat an id to resume that load instead of appending everything again",
    )
    load_parser.set_defaults(command=_run_etl_command)

    ratings_parser = subparsers.add_parser(
        "load-ratings",
        parents=[rating_options, target_options],
        help="load each new rating file once",
    )
    ratings_parser.add_argument(
        "--every",
        help='keep running and look for files at this interval, such as "1 minute"',
    )
    ratings_parser.set_defaults(command=_load_ratings)
    return parser
