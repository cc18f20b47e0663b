"""The command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import placefeed
from placefeed.catalog import QUERIES
from placefeed.commands import COMMANDS
from placefeed.job import Job
from placefeed.plans.topic.extracts import read_interval
from placefeed.settings import Settings, SettingsError
from placefeed.sinks.console import print_rows

_SETTING_NAMES = [setting.name for setting in fields(Settings)]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failing source or sink ends the process with its error."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(placefeed.__name__).setLevel(logging.INFO)
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.run(arguments)
    except SettingsError as error:
        parser.error(str(error))


def run_until_stopped(query: StreamingQuery) -> None:
    """Wait for a query to end, and stop it cleanly on Ctrl+C or SIGTERM."""
    requested = threading.Event()
    handlers = {
        number: signal.signal(number, lambda *_: requested.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if requested.is_set():
                query.stop()
                return
    finally:
        for number, handler in handlers.items():
            signal.signal(number, handler)


def _run_command(arguments: argparse.Namespace) -> None:
    settings = _load_settings(arguments)
    outcome = arguments.command(_get_spark_session(), settings)
    if isinstance(outcome, StreamingQuery):
        run_until_stopped(outcome)
    elif isinstance(outcome, DataFrame):
        print_rows(outcome)


def _tail(arguments: argparse.Namespace) -> None:
    """Print the records that reach the topic in the next seconds, or did from a given time on."""
    topic = _load_settings(arguments).topic()
    start = arguments.start or datetime.now(UTC)
    spark = _get_spark_session()
    time.sleep(max(0.0, start.timestamp() + arguments.seconds - time.time()))
    lines = read_interval(spark, topic, start, arguments.seconds)
    print_rows(lines.orderBy("partition_no", "msg_offset").select("line"), header=False)


def _query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    query, options = QUERIES[arguments.name], {}
    if arguments.job_folder:
        if "job" not in inspect.signature(query).parameters:
            raise SettingsError(
                f"{arguments.name} keeps nothing, so it takes no job folder"
            )
        options["job"] = Job(arguments.job_folder, arguments.trigger_interval)
    elif arguments.trigger_interval:
        raise SettingsError("a query that keeps running needs a job folder")
    result = query(_get_spark_session(), arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        print_rows(result, arguments.limit)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:27}{_get_doc_summary(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placefeed", description=placefeed.__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(function: Callable, run: Callable) -> argparse.ArgumentParser:
        name = function.__name__.strip("_").replace("_", "-")
        summary = _get_doc_summary(function)
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=run, command=function)
        return command

    for function in COMMANDS:
        _add_settings_arguments(add(function, _run_command))

    tail = add(_tail, _tail)
    tail.add_argument("--seconds", type=float, default=100)
    tail.add_argument(
        "--start", type=_instant, help="ISO time, UTC unless it has an offset"
    )
    _add_settings_arguments(tail)

    query = add(_query, _query)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("data_dir", help="folder that holds the tables")
    query.add_argument("--output", help="new Parquet folder for the result")
    query.add_argument("--limit", type=int, help="print only so many rows")
    query.add_argument(
        "--job-folder", help="where the query keeps its outputs and resumes from"
    )
    query.add_argument(
        "--trigger-interval", help="keep a stream running, such as '30 seconds'"
    )

    add(_list, _list)
    return parser


def _add_settings_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("settings_file", nargs="?", help="INI file with the settings")
    overrides = command.add_argument_group("settings, which override those of the file")
    for name in _SETTING_NAMES:
        overrides.add_argument(f"--{name.replace('_', '-')}", metavar="VALUE")


def _load_settings(arguments: argparse.Namespace) -> Settings:
    given = {name: getattr(arguments, name) for name in _SETTING_NAMES}
    overrides = {name: value for name, value in given.items() if value is not None}
    return Settings.load(arguments.settings_file, overrides)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("placefeed").getOrCreate()


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
