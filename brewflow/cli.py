"""Load, publish and analyse drink and nutrition records on Spark."""

import argparse
import inspect
import logging
import re
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from brewflow.commands import COMMANDS, available_plans
from brewflow.session import build_session
from brewflow.sources.locations import open_table, open_topics
from brewflow.sources.tables import Table
from brewflow.sources.topics import Topics
from brewflow.streaming.job import PUBLISH_INTERVAL, StreamingJob, await_queries

_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}
_RESOURCE_OPENERS = {Table: open_table, Topics: open_topics}
_TABLE_LOCATION_FORMATS = "a folder, catalog:NAME or jdbc:URL#TABLE"


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``30s``, ``5m``, ``24h`` or ``7d``."""
    if not (match := re.fullmatch(rf"([0-9]+)({'|'.join(_UNITS)})", text)):
        raise argparse.ArgumentTypeError(
            f"expected a duration such as 30s, 5m or 24h, not {text!r}"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


OPTIONS = {
    "checkpoint": {"help": "shared folder for the job's read position and state"},
    "csv": {"help": "CSV file, folder or glob pattern"},
    "data_dir": {"help": "folder that holds the tables as NAME.parquet"},
    "instalments": {
        "type": int,
        "help": "publish in this many parts, each followed by its metrics",
    },
    "messages": {
        "help": "folder of Parquet files with the sent messages and close marks"
    },
    "name": {
        "choices": sorted(available_plans()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "output": {"help": "folder to write to"},
    "producer": {"help": "producer label in the window records"},
    "range_records": {
        "type": int,
        "help": "work through a backlog in ranges of about this many records",
    },
    "reach": {
        "type": duration,
        "help": "largest distance in time between the readings of a pair",
    },
    "rejects": {"help": "folder for the lines or records that cannot be used"},
    "reset": {
        "action": "store_true",
        "help": "recompute totals and windows from the first record",
    },
    "retention": {
        "type": duration,
        "help": "how long in event time to wait for late records",
    },
    "runs": {"help": f"the table of producer runs: {_TABLE_LOCATION_FORMATS}"},
    "source": {"help": f"the table to copy from: {_TABLE_LOCATION_FORMATS}"},
    "strict": {
        "action": "store_true",
        "help": "fail at bad input instead of setting it aside",
    },
    "table": {"help": f"the product table: {_TABLE_LOCATION_FORMATS}"},
    "threshold": {"type": int, "help": "calories that separate high from low"},
    "topic": {"help": "name of the topic"},
    "topics": {"help": "where the topics are kept: a folder or broker://HOST:PORT"},
    "update_every": {
        "type": duration,
        "help": "publish a backlog's values once per this much stream time",
    },
    "zone": {"help": "time zone of the window times"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brewflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=function.__doc__, description=function.__doc__
            ),
            function,
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Call the selected command, then run the returned streaming job, or write or show the returned DataFrame."""
    function = COMMANDS[options.command]
    kwargs = {}
    for name, parameter in inspect.signature(function).parameters.items():
        value = spark if name == "spark" else getattr(options, name)
        opener = _RESOURCE_OPENERS.get(parameter.annotation)
        kwargs[name] = opener(spark, value) if opener else value

    match function(**kwargs):
        case StreamingJob() as job if options.follow is not None:
            _await_termination(job, options.follow)
        case StreamingJob() as job:
            job.catch_up()
        case DataFrame() as df if options.output:
            df.write.parquet(options.output)
        case DataFrame() as df:
            df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("brewflow").setLevel(logging.INFO)
    with build_session(f"brewflow {options.command}") as spark:
        run(spark, options)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    signature = inspect.signature(function)
    for name, parameter in signature.parameters.items():
        if name == "spark":
            continue
        option = parser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
        option.required = parameter.default is parameter.empty
        if not option.required and parameter.default:
            option.default = parameter.default
            option.help += " (default: %(default)s)"
    if signature.return_annotation is StreamingJob:
        description = "keep running and publish once per INTERVAL (default: 30s); otherwise catch up and stop"
        parser.add_argument(
            "--follow",
            nargs="?",
            type=duration,
            const=PUBLISH_INTERVAL,
            metavar="INTERVAL",
            help=description,
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="new folder for all rows as Parquet; otherwise the first rows are shown",
        )


def _await_termination(job: StreamingJob, interval: timedelta) -> None:
    """Run the job until a query fails or the process receives SIGINT or SIGTERM."""
    shutdown_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: shutdown_event.set())
    with job.running(interval) as queries:
        await_queries(queries, shutdown_event.is_set)
