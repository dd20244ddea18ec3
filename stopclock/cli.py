"""Command-line interface: ``python -m stopclock <job> <feed folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import SparkSession

from stopclock.functions.clock import DEFAULT_TIMEZONE
from stopclock.models.forest import ForestSettings
from stopclock.operators.cleaning import clean_pings
from stopclock.plans import (
    exploration,
    features,
    ingest,
    matching,
    operations,
    predictions,
    quality,
    training,
    workflow,
)
from stopclock.session import build_session
from stopclock.sources.feed import Feed
from stopclock.streaming.delays import track_route_windows, track_trip_delays
from stopclock.streaming.ingest import collect_reports, ingest_dumps
from stopclock.streaming.matching import match_pings, score_pings
from stopclock.streaming.sinks import run_until_caught_up
from stopclock.streaming.sources import (
    read_dump_stream,
    read_ping_stream,
    read_snapshot_stream,
)
from stopclock.streaming.vehicles import track_latest_reports, track_sessions

_BATCH_MODULES = (
    ingest,
    matching,
    features,
    exploration,
    quality,
    training,
    predictions,
    operations,
    workflow,
)
_STREAMING_JOBS = (
    ingest_dumps,
    collect_reports,
    match_pings,
    score_pings,
    track_trip_delays,
    track_route_windows,
    track_latest_reports,
    track_sessions,
)
# A job parameter is exposed as a CLI argument if its annotation starts with one of these types.
_OPTION_TYPES = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. On a missing input or an unknown route or stop, print a one-line error and return exit code 1."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stopclock").setLevel(logging.INFO)
    try:
        arguments.run(build_session(), arguments)
    except (FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def batch_jobs() -> list[Callable]:
    """Discover batch jobs: public functions in the job modules that take a session and return a DataFrame."""
    return [
        function
        for module in _BATCH_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stopclock", description="Transit delay analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(job: Callable, runner: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--timezone",
            default=DEFAULT_TIMEZONE,
            help="the feed's zone (default: %(default)s)",
        )
        command.set_defaults(job=job, run=runner)
        return command

    for job in batch_jobs():
        _add_batch_arguments(add_command(job, _run_batch), job)
    for job in _STREAMING_JOBS:
        _add_stream_arguments(add_command(job, _run_stream), job)
    return parser


def _add_batch_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        arg_type = _OPTION_TYPES.get(parameter.annotation.split(" | ")[0])
        if name == "feed":
            command.add_argument(
                "folder",
                help="feed folder, holding Parquet tables or GTFS, CSV and JSON files",
            )
            command.add_argument(
                "--positions-file", help="read only this position dump"
            )
            command.add_argument(
                "--timetable-file", help="read this file instead of stop_times.txt"
            )
            command.add_argument(
                "--sample",
                metavar="PINGS",
                type=int,
                help="work on a repeatable sample",
            )
        elif name == "features":
            command.add_argument(
                "--features",
                nargs="+",
                default=parameter.default,
                help="feature names, in order",
            )
        elif name == "settings":
            for field in fields(ForestSettings):
                option = f"--{field.name.replace('_', '-')}"
                default = field.default
                command.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
        elif arg_type and parameter.default is parameter.empty:
            command.add_argument(name, type=arg_type)
        elif arg_type:
            help_text = None if parameter.default is None else "default: %(default)s"
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=arg_type,
                default=parameter.default,
                help=help_text,
            )
    command.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet table instead of showing it",
    )
    command.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to show (default: %(default)s)",
    )


def _add_stream_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    command.add_argument("landing_dir", help="folder in which the input files arrive")
    command.add_argument(
        "output_dir", help="folder for the job's tables and checkpoint"
    )
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute', say",
    )
    if "timetable" in parameters:
        command.add_argument(
            "--feed", required=True, help="feed folder that holds the timetable"
        )
    if "model_dir" in parameters:
        command.add_argument(
            "--model-dir", required=True, help="folder written by delay_model_publish"
        )


def _run_batch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = _job_options(arguments)
    if "trees" in arguments:
        options["settings"] = ForestSettings(
            *(getattr(arguments, field.name) for field in fields(ForestSettings))
        )
    if "folder" in arguments:
        options["feed"] = Feed(
            arguments.folder,
            arguments.timezone,
            arguments.positions_file,
            arguments.timetable_file,
            arguments.sample,
        )
    result_df = arguments.job(spark, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(
            arguments.show,
            truncate=False,
            vertical=bool(getattr(arguments, "route_id", None)),
        )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    readers = {
        "arriving": lambda: read_dump_stream(spark, arguments.landing_dir),
        "snapshots": lambda: read_snapshot_stream(spark, arguments.landing_dir),
        "pings": lambda: clean_pings(
            read_ping_stream(spark, arguments.landing_dir), arguments.timezone
        ),
        "timetable": lambda: Feed(arguments.feed).timetable(spark),
    }
    inputs = {
        name: read()
        for name, read in readers.items()
        if name in inspect.signature(arguments.job).parameters
    }
    writer = arguments.job(**inputs, **_job_options(arguments))
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_until_caught_up(writer)


def _job_options(arguments: argparse.Namespace) -> dict:
    parameters = inspect.signature(arguments.job).parameters
    return {
        name: value for name, value in vars(arguments).items() if name in parameters
    }
