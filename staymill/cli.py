"""Command-line interface: `python -m staymill <job> <data_dir> [options]`.

Each job's options are generated from its keyword-only parameters, and its help text from its docstring.
"""

import argparse
import inspect
import logging
import os
import tempfile
from collections.abc import Sequence
from dataclasses import fields
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

import staymill
from staymill.catalog import COMMANDS, Job
from staymill.rules import CleaningRules
from staymill.session import build_session
from staymill.sources.csv_files import write_csv
from staymill.sources.scratch import LOCAL_SCRATCH_VARIABLE, temporary_results

SHOWN_ROWS = 20

# Help text for shared options. Job-specific options are documented in the job's docstring.
OPTION_HELP = {
    "warehouse_dir": "the warehouse to write; without it the job is a trial run that keeps nothing",
    "output_dir": "the folder for CSV reports or an export; without it they are not kept",
    "night_limit": "a minimum stay below this many nights is short-term",
    "from_load": "skip the loads with a lower number",
    "files_per_batch": "take at most this many files at a time",
    "poll_seconds": "keep running, and look for new files at this interval",
    "room_types": "the room types that are loaded",
    "missing_tokens": "texts that count as an absent value",
    "lowest_rating": "the lowest rating that is loaded",
    "highest_rating": "the highest rating that is loaded",
    "max_text_length": "the most characters that a name may have",
}


def _keyword_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = OPTION_HELP.get(name, "")
    if annotation is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
        return
    is_required = default is inspect.Parameter.empty
    parser.add_argument(
        flag,
        type=next(iter(get_args(annotation)), annotation),
        nargs="+" if get_origin(annotation) in (Sequence, tuple) else None,
        required=is_required,
        default=default,
        help=(
            help_text
            if is_required or default is None
            else f"{help_text} (default: %(default)s)"
        ),
    )


def _add_job(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder to read")
    for parameter in _keyword_parameters(job):
        if parameter.annotation is CleaningRules:
            for rule in fields(CleaningRules):
                _add_option(parser, rule.name, rule.type, rule.default)
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)

    run_group = parser.add_argument_group("running")
    run_group.add_argument(
        "--master", help="where Spark runs, unless spark-submit says"
    )
    run_group.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to this new folder"
    )
    run_group.add_argument(
        "--format", choices=("parquet", "csv"), default="parquet", help="for --save"
    )
    run_group.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        help=f"rows to print (default: {SHOWN_ROWS}; 0 with a warehouse)",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staymill", description=staymill.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    def get_option_value(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is not CleaningRules:
            return getattr(arguments, parameter.name)
        values = (getattr(arguments, rule.name) for rule in fields(CleaningRules))
        return CleaningRules(
            *(tuple(value) if isinstance(value, list) else value for value in values)
        )

    job = COMMANDS[arguments.job]
    options = {
        parameter.name: get_option_value(parameter)
        for parameter in _keyword_parameters(job)
    }
    return job(spark, arguments.data_dir, **options)


def _rows_to_show(arguments: argparse.Namespace) -> int:
    """Return the number of rows to print.

    Defaults to 0 when writing a warehouse: those runs are usually scheduled and should not log host ids.
    """
    if arguments.show is not None:
        return arguments.show
    return 0 if getattr(arguments, "warehouse_dir", None) else SHOWN_ROWS


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save and arguments.format == "csv":
        write_csv(result, arguments.save)
    elif arguments.save:
        result.write.parquet(arguments.save)
    elif n_rows := _rows_to_show(arguments):
        result.show(n_rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(staymill.__name__).setLevel(logging.INFO)

    if LOCAL_SCRATCH_VARIABLE not in os.environ:
        os.environ[LOCAL_SCRATCH_VARIABLE] = tempfile.mkdtemp(prefix="staymill-")
    spark = build_session(arguments.master)
    # Intermediate results may contain host ids, so delete them when the command exits.
    with temporary_results(spark):
        _output_result(run_job(spark, arguments), arguments)
