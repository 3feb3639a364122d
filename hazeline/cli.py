"""Command-line interface with one subcommand per pipeline stage, plus one to run any job."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs import discover_jobs
from hazeline.operators.snapshots import get_failed_polls
from hazeline.plans import (
    compacting,
    landing,
    loading,
    modelling,
    publishing,
    refreshing,
    serving,
)
from hazeline.runtime import build_session
from hazeline.sources.inputs import FEED_RESPONSES
from hazeline.sources.landing import LandingFolder
from hazeline.sources.warehouse import Warehouse
from hazeline.streaming import ingest

logger = logging.getLogger(__name__)

API_KEY_ENV_VAR = "HAZELINE_API_KEY"
MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "--feeds": {"help": "CSV file with the header feed,endpoint,record_limit"},
    "--data": {"help": "folder of the input tables"},
    "--landing": {"help": "the landing folder"},
    "--log": {
        "help": "folder of the response log, which can serve as --data; by default _log in the landing folder"
    },
    "--warehouse": {"help": "the warehouse folder"},
    "--day": {"help": "YYYY-MM-DD", "type": date.fromisoformat},
    "--state": {},
    "--city": {},
    "--station": {},
}


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Request every feed now, log the responses and land the new snapshots. Exits with status 1 if a poll failed.

    The API key is read from HAZELINE_API_KEY.
    """
    feeds = spark.read.csv(
        args.feeds,
        "feed string, endpoint string, record_limit int",
        header=True,
        mode="FAILFAST",
    )
    responses = landing.poll_and_log(
        feeds, os.environ.get(API_KEY_ENV_VAR, ""), args.log or f"{args.landing}/_log"
    )
    _write_or_show_result(
        landing.land(responses, LandingFolder(spark, args.landing)), args
    )
    if failures := get_failed_polls(responses).take(MAX_DISPLAY_ROWS):
        for failure in failures:
            logger.error(
                "The poll of %s failed: %s",
                failure.feed,
                failure.message or failure.reason,
            )
        raise SystemExit(1)


def _land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write new snapshots from recorded responses to the landing folder."""
    return landing.land(
        FEED_RESPONSES.read(spark, args.data), LandingFolder(spark, args.landing)
    )


def _files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the files in the landing folder."""
    return LandingFolder(spark, args.landing).listing(args.pattern)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append pending files to the raw table."""
    landing_folder = LandingFolder(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    return loading.load_pending(landing_folder, warehouse, whole_feeds=args.whole_feeds)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the derived tables from the raw table."""
    (modelling.rebuild if args.full else refreshing.refresh)(
        Warehouse(spark, args.warehouse)
    )


def _keep_fresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load and publish new files until stopped."""
    warehouse = Warehouse(spark, args.warehouse)
    trigger_interval = timedelta(minutes=args.minutes)
    ingest.maintain_published(
        LandingFolder(spark, args.landing), warehouse, trigger_interval
    ).awaitTermination()
    return ingest.get_publication_status(warehouse)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the long-format readings table, for all days except the latest."""
    print(
        f"Compacted {len(compacting.compact(Warehouse(spark, args.warehouse)))} folders."
    )


def _open_published_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    return ingest.get_serving_warehouse(Warehouse(spark, args.warehouse))


def _choices(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List filter options: all states, the cities in --state, the stations in --city, or the days for --station."""
    return serving.serve_filter_options(
        _open_published_warehouse(spark, args), args.state, args.city, args.station
    )


def _trend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one station's trend for a day."""
    return serving.serve_station_trend(
        _open_published_warehouse(spark, args),
        args.state,
        args.city,
        args.station,
        args.day,
    )


def _map(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one state's map data for a day."""
    return serving.serve_state_map(
        _open_published_warehouse(spark, args), args.state, args.day
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Publish and show one report from the stored tables, or publish all daily reports if no name is given."""
    report_names = [args.name] if args.name else publishing.DAILY_REPORTS
    return publishing.run_reports(
        Warehouse(spark, args.warehouse),
        report_names,
        _open_published_warehouse(spark, args),
    ).get(args.name)


def _lineage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Trace each stored city-day to its source files in the landing folder."""
    return publishing.trace_city_day_lineage(_open_published_warehouse(spark, args))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL against the warehouse tables, with the scoring rules available as functions."""
    serving.create_views(
        Warehouse(spark, args.warehouse), _open_published_warehouse(spark, args)
    )
    return spark.sql(args.statement)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job over the input tables."""
    job = discover_jobs()[args.job]
    param_to_option = {"root": "warehouse", "landing_dir": "landing", "log_dir": "log"}
    path_kwargs = {
        param: path
        for param, option in param_to_option.items()
        if (path := getattr(args, option))
    }
    for param in path_kwargs.keys() - inspect.signature(job).parameters:
        hint = (
            " Use the report command to run it on stored tables."
            if args.job in publishing.REPORTS
            else ""
        )
        raise SystemExit(f"{args.job} takes no --{param_to_option[param]}.{hint}")
    return job(spark, args.data, **path_kwargs)


def _write_or_show_result(result: DataFrame | None, args: argparse.Namespace) -> None:
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazeline", description="An air-quality warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *required: str, optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                option, required=option in required, **_OPTIONS[option]
            )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        return subparser

    add_command("poll", _poll, "--feeds", "--landing", optional=["--log"])
    add_command("land", _land, "--data", "--landing")
    add_command("files", _files, "--landing").add_argument(
        "--pattern", default="*", help="glob for the base name"
    )
    add_command("load", _load, "--landing", "--warehouse").add_argument(
        "--whole-feeds",
        action="store_true",
        help="let a bad file hold back all new files of its feed",
    )
    add_command("refresh", _refresh, "--warehouse").add_argument(
        "--full", action="store_true", help="rebuild from scratch"
    )
    add_command("keep-fresh", _keep_fresh, "--landing", "--warehouse").add_argument(
        "--minutes",
        type=float,
        default=5,
        help="time between batches; 0 takes what is there and stops",
    )
    add_command("compact", _compact, "--warehouse")
    add_command(
        "choices", _choices, "--warehouse", optional=["--state", "--city", "--station"]
    )
    add_command(
        "trend", _trend, "--warehouse", "--state", "--city", "--station", "--day"
    )
    add_command("map", _map, "--warehouse", "--state", "--day")
    add_command("report", _report, "--warehouse").add_argument(
        "name",
        nargs="?",
        choices=sorted(publishing.REPORTS),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_command("lineage", _lineage, "--warehouse")
    add_command("sql", _sql, "--warehouse").add_argument("statement")
    add_command(
        "run", _run, "--data", optional=["--warehouse", "--landing", "--log"]
    ).add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="JOB",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show the first rows of its result or write the full result to ``--output``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    _write_or_show_result(
        args.action(SparkSession.getActiveSession() or build_session(), args), args
    )
