"""Command-line interface. When run with ``spark-submit``, it inherits the cluster and Spark configuration."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from bunkhouse.jobs.catalog import JOBS
from bunkhouse.jobs.main_job import LOAD_MODES, load_and_report
from bunkhouse.loading.first_wins import LoadError
from bunkhouse.schema import STUDENT, TABLES, get_table
from bunkhouse.storage.database import Database
from bunkhouse.storage.documents import WRITERS
from bunkhouse.storage.layouts import Arrangement
from bunkhouse.storage.results import save_table
from bunkhouse.streaming.services import STREAMS

# Job and stream parameters exposed as positional arguments (_INPUTS) or as options (_OPTIONS).
_INPUTS = {
    "data_dir": "the snapshot folder",
    "inbox": "the folder that input arrives in",
    "room_inbox": "the folder that the room feed arrives in",
    "student_inbox": "the folder that the student feed arrives in",
}
_OPTIONS = {
    "as_of": (date.fromisoformat, "the report date"),
    "born_before": (date.fromisoformat, "the day after the last birthday to look up"),
    "born_from": (date.fromisoformat, "the first birthday to look up"),
    "buckets": (int, "the number of buckets"),
    "database_name": (str, "the database's name in the catalog"),
    "fraction": (float, "the share of rooms to draw"),
    "months": (int, "the number of report dates"),
    "output_format": (str, ", ".join(WRITERS)),
    "received_before": (
        date.fromisoformat,
        "the day after the last arrival to withdraw",
    ),
    "received_from": (date.fromisoformat, "the first day of the arrivals to withdraw"),
    "seed": (int, "decides which rooms are drawn"),
    "sql_file": (str, "the statements to run"),
    "top": (int, "the number of rooms to list"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"bunkhouse {options.command}").config(
        "spark.ui.enabled", "false"
    )
    try:
        options.action(builder.getOrCreate(), options)
    except LoadError as error:
        raise SystemExit(str(error)) from error


def _run(spark: SparkSession, options: Namespace) -> None:
    result = load_and_report(
        options.students,
        options.rooms,
        options.format,
        database=_get_database(spark, options),
        out_dir=options.out_dir,
        as_of=options.as_of,
        sql_file=options.sql_file,
        mode=options.mode,
    )
    rooms, students = (
        dict(sorted(ledger.counts().collect()))
        for ledger in (result.rooms, result.students)
    )
    print(
        json.dumps(
            {
                "report_date": result.report_date.isoformat(),
                "rooms": rooms,
                "students": students,
            }
        )
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    table = get_table(options.table)
    default_layout = (
        Arrangement.FOR_LOOKUPS
        if table == STUDENT
        else Arrangement.by(table, [table.key])
    )
    _get_database(spark, options).create().compact(
        table, Arrangement.by(table, options.by) if options.by else default_layout
    )


def _watch(spark: SparkSession, options: Namespace) -> None:
    stream = options.function(
        _get_database(spark, options).create(), **_get_job_kwargs(options)
    )
    if options.every:
        stream.start(processingTime=options.every).awaitTermination()
    else:
        stream.catch_up()


def _job(spark: SparkSession, options: Namespace) -> None:
    result_df = options.function(spark, **_get_job_kwargs(options))
    save_table(result_df, f"{options.out_dir}/{options.function.__name__}").show(
        truncate=40
    )


def _get_database(spark: SparkSession, options: Namespace) -> Database:
    return Database(spark, options.database, options.location)


def _get_job_kwargs(options: Namespace) -> dict[str, Any]:
    accepted_params = {"out_dir", *_INPUTS, *_OPTIONS} & inspect.signature(
        options.function
    ).parameters.keys()
    return {
        name: value
        for name, value in vars(options).items()
        if name in accepted_params and value is not None
    }


def _build_parser() -> ArgumentParser:
    db_parent = ArgumentParser(add_help=False)
    db_parent.add_argument(
        "--location", required=True, help="the folder that holds the database"
    )
    db_parent.add_argument(
        "--database",
        default="housing",
        help="its name in the catalog (default: %(default)s)",
    )
    output_parent = ArgumentParser(add_help=False)
    output_parent.add_argument(
        "--out-dir", required=True, help="the folder for results"
    )
    stream_parent = ArgumentParser(add_help=False, parents=[db_parent, output_parent])
    stream_parent.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '1 minute'"
    )

    parser = ArgumentParser(
        prog="bunkhouse",
        description="Load, check, report on and export rooms and students.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run",
        parents=[db_parent, output_parent],
        help="load both inputs and export the reports",
    )
    run_parser.add_argument(
        "students", help="a JSON file, folder or glob; JSON Lines if it ends in .jsonl"
    )
    run_parser.add_argument("rooms", help="the same for rooms")
    run_parser.add_argument("format", choices=WRITERS)
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the report date (default: today)"
    )
    run_parser.add_argument(
        "--sql-file", help="statements to export in place of the four reports"
    )
    run_parser.add_argument(
        "--mode", choices=LOAD_MODES, default="quarantine", help="what bad input does"
    )
    run_parser.set_defaults(action=_run)

    compact_parser = subparsers.add_parser(
        "compact", parents=[db_parent], help="rewrite a table into few sorted files"
    )
    compact_parser.add_argument(
        "--table", choices=[table.name for table in TABLES], default=STUDENT.name
    )
    compact_parser.add_argument(
        "--by", nargs="+", metavar="COLUMN", help="the columns to look it up by"
    )
    compact_parser.set_defaults(action=_compact)

    watch_parser = subparsers.add_parser(
        "watch", help="process what has arrived in a folder since the last time"
    )
    _add_subcommands(STREAMS, watch_parser, shared=stream_parent)
    watch_parser.set_defaults(action=_watch)

    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job on a snapshot and store its result"
    )
    _add_subcommands(JOBS.values(), job_parser, shared=output_parent)
    job_parser.set_defaults(action=_job)
    return parser


def _add_subcommands(
    functions: Iterable[Callable[..., Any]],
    parser: ArgumentParser,
    shared: ArgumentParser,
) -> None:
    """Add a subcommand for each function, using its docstring as help text and its parameters as arguments."""
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for function in functions:
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__, parents=[shared], help=docstring.split("\n")[0]
        )
        subparser.description = docstring
        subparser.set_defaults(function=function)
        for name, parameter in inspect.signature(function).parameters.items():
            if name in _INPUTS:
                subparser.add_argument(name, help=_INPUTS[name])
            elif name in _OPTIONS:
                arg_type, help_text = _OPTIONS[name]
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=arg_type,
                    help=help_text,
                    required=required,
                )
