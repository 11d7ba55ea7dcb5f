"""Command-line interface: ``python -m basketlens <job> --tables <folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from enum import Enum
from typing import Any, get_args

from pyspark.sql import SparkSession

from basketlens.functions.days import DayRange
from basketlens.jobs import JOBS, STREAM_JOBS
from basketlens.plans.model_reports import write_model_reports
from basketlens.plans.publishing import declare_model, open_model
from basketlens.plans.staging import declare_stage, read_stage
from basketlens.session import build_session
from basketlens.sources.catalog import (
    load_registered_tables,
    drop_schema,
    get_table_location,
)
from basketlens.sources.downloads import read_downloads
from basketlens.sources.records import read_text_files
from basketlens.sources.tables import Source

# Commands that take no source.
SOURCELESS_COMMANDS = [declare_stage, declare_model, drop_schema, write_model_reports]

# Required on the CLI because the Python default is a temporary directory that is deleted on exit.
OUTPUT_LOCATIONS = {"root", "stage_root", "model_root", "folder"}

SOURCE_OPTIONS = {
    "--tables": "folder that holds each table as <name>.parquet",
    "--stage": "root of a stage zone",
    "--model": "root of a model that was published with one row per line",
    "--schema": "catalog schema with declared tables",
    "--downloads": "folder of downloaded files, zipped or plain",
    "--purchase-files": "folder of unchecked CSV files of purchases",
}


class _StoreDays(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        try:
            setattr(namespace, self.dest, DayRange(*values))
        except ValueError as error:
            raise argparse.ArgumentError(self, str(error)) from error


def _get_command_options(command: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(command).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "source")
    ]


def _get_option_type(option: inspect.Parameter) -> type:
    """Return ``X`` for an option annotated as ``X`` or ``X | None``."""
    return (get_args(option.annotation) or [option.annotation])[0]


def _add_command(subparsers: Any, command: Callable) -> argparse.ArgumentParser:
    """Add a subcommand, using the function's docstring as help and its parameters as options."""
    description = inspect.getdoc(command).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(
        command.__name__, help=summary, description=description
    )
    parser.set_defaults(command=command)
    for option in _get_command_options(command):
        argument_kwargs = {"type": _get_option_type(option)}
        if _get_option_type(option) is DayRange:
            argument_kwargs = {
                "type": int,
                "nargs": 2,
                "metavar": ("FIRST", "LAST"),
                "action": _StoreDays,
            }
        elif _get_option_type(option) is bool:
            argument_kwargs = {"action": "store_true"}
        elif issubclass(_get_option_type(option), Enum):
            argument_kwargs["choices"] = list(_get_option_type(option))
        required = option.default is option.empty or option.name in OUTPUT_LOCATIONS
        help_text = (
            None if required or option.default is None else f"default: {option.default}"
        )
        flag = "--" + option.name.replace("_", "-")
        parser.add_argument(flag, required=required, help=help_text, **argument_kwargs)
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one subcommand per job, plus the commands that take no source."""
    parser = argparse.ArgumentParser(
        "basketlens", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS.values():
        job_parser = _add_command(subparsers, job)
        source_group = job_parser.add_mutually_exclusive_group(required=True)
        for flag, help_text in SOURCE_OPTIONS.items():
            source_group.add_argument(flag, help=help_text)
        job_parser.add_argument(
            "--output", help="new folder for the result; else it is previewed"
        )
    for command in SOURCELESS_COMMANDS:
        _add_command(subparsers, command)
    return parser


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.stage:
        return read_stage(spark, args.stage)
    if args.model:
        return open_model(spark, args.model)
    if args.schema:
        tables = load_registered_tables(spark, args.schema)
        if (
            "transaction_data" in tables
            and "campaign" in tables["transaction_data"].columns
        ):
            fact_table_path = get_table_location(spark, f"{args.schema}.transactions")
            return open_model(spark, fact_table_path.rpartition("/")[0])
        return tables
    if args.downloads:
        return {"source_files": read_downloads(spark, args.downloads)}
    if args.purchase_files:
        reader = spark.readStream if args.command in STREAM_JOBS else spark.read
        return {"stage_files": read_text_files(reader, args.purchase_files)}
    return args.tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or Spark's defaults."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("basketlens").setLevel(logging.INFO)

    option_values = {
        option.name: vars(args)[option.name]
        for option in _get_command_options(args.command)
    }
    command_kwargs = {
        name: value for name, value in option_values.items() if value is not None
    }

    spark = build_session()
    if args.command in SOURCELESS_COMMANDS:
        args.command(spark, **command_kwargs)
        return
    result = args.command(spark, _resolve_source(spark, args), **command_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
