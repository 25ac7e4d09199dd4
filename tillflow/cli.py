"""Run the purchase application or one of its supporting jobs."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from tillflow.jobs import JOBS, Job
from tillflow.session import build_session
from tillflow.sinks.console import print_outputs
from tillflow.sinks.upkeep import maintain_outputs
from tillflow.sources.broker import Broker
from tillflow.sources.tables import stream_messages
from tillflow.streaming.application import Application

_OPTION_TYPES = {str: str, int: int, dt.date: dt.date.fromisoformat}
_OPTION_HELP = {
    "data_dir": "folder that holds the input tables as <name>.parquet",
    "output_dir": "folder for tables and progress; name it again to go on from the last run",
    "first_day": "first arrival day to reload, as YYYY-MM-DD",
    "last_day": "last arrival day to reload, as YYYY-MM-DD",
    "cutoff": "learn only from what came before this day, as YYYY-MM-DD",
    "fail_fast": "fail the run at a malformed value, naming its partition and offset",
    "partitions": "number of partitions of the topic",
    "counters": "number of counters to keep",
    "hours": "report silences longer than this",
    "seed": "seed of the draw",
}


def _run_application(
    spark: SparkSession,
    data_dir: str | None,
    broker: str | None,
    broker_option: list[list[str]],
    quiet: bool,
    **settings,
) -> None:
    application = Application(spark, also=[] if quiet else [print_outputs], **settings)
    if broker:
        application.run_on_broker(Broker(broker, dict(broker_option)))
    else:
        application.run(stream_messages(spark, data_dir))


def _run_maintenance(spark: SparkSession, cutoff: dt.datetime, **settings) -> None:
    maintain_outputs(Application(spark, **settings).folders, cutoff)


def _run_job(job: Job, spark: SparkSession, save: str | None, **options) -> None:
    result = job(spark, **options)
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=60)


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output-dir", required=True, help=_OPTION_HELP["output_dir"])
    parser.add_argument(
        "--application-id",
        default=Application.application_id,
        help="name under which outputs and progress are saved (default: %(default)s)",
    )


def _configure_maintenance_parser(parser: argparse.ArgumentParser) -> None:
    _add_output_arguments(parser)
    parser.add_argument(
        "--cutoff",
        required=True,
        type=dt.datetime.fromisoformat,
        help="keep what arrived from this ISO day or time on; UTC unless it names an offset",
    )
    parser.set_defaults(run=_run_maintenance)


def _configure_application_parser(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", help="follow txn_messages.parquet in this folder"
    )
    source_group.add_argument(
        "--broker", metavar="HOST:PORT", help="consume from and produce to Kafka"
    )
    parser.add_argument(
        "--broker-option",
        action="append",
        nargs=2,
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of the Kafka connector, such as kafka.security.protocol SSL",
    )
    _add_output_arguments(parser)
    duration_group = parser.add_mutually_exclusive_group()
    duration_group.add_argument(
        "--run-seconds", type=float, help="how long to run (default: %(default)s)"
    )
    duration_group.add_argument(
        "--until-done",
        dest="run_seconds",
        action="store_const",
        const=None,
        help="end when the present input is done",
    )
    parser.add_argument(
        "--quiet", action="store_true", help="print no records or notices"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="reject English dates, nesting and unknown fields too",
    )
    parser.add_argument(
        "--fail-fast",
        action="store_true",
        help="stop at a bad message instead of quarantining it",
    )
    parser.set_defaults(run=_run_application, run_seconds=Application.run_seconds)


def _configure_job_parser(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("--data-dir", required=True, help=_OPTION_HELP["data_dir"])
    hints = typing.get_type_hints(job)
    for param in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + param.name.replace("_", "-")
        help_text = _OPTION_HELP[param.name]
        param_type, *_ = typing.get_args(hints[param.name]) or [hints[param.name]]
        if param_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        else:
            help_text += "" if param.default is None else " (default: %(default)s)"
            parser.add_argument(
                flag,
                type=_OPTION_TYPES[param_type],
                default=param.default,
                help=help_text,
            )
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    parser.set_defaults(run=partial(_run_job, job))


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser with subcommands for the application, maintenance and each job."""
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_subcommand(name: str, function: object) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function)
        return subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )

    _configure_application_parser(add_subcommand("application", Application.run))
    _configure_maintenance_parser(add_subcommand("upkeep", maintain_outputs))
    for name, job in JOBS.items():
        _configure_job_parser(add_subcommand(name, job), job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command, reusing the active SparkSession if there is one."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    command = options.pop("command")
    handler = options.pop("run")
    handler(
        SparkSession.getActiveSession() or build_session(f"tillflow {command}"),
        **options,
    )
