"""Command-line interface: one subcommand per job, with the job's keyword-only parameters as options."""

import argparse
import datetime as dt
import inspect
import json
import logging
import sys
import types
import typing
from collections.abc import Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import SparkSession

from tallygrid import catalog
from tallygrid.operators.checks import FeedError
from tallygrid.session import get_session
from tallygrid.sources.downloads import import_downloads
from tallygrid.workspace import stage, tidy

# argparse settings by parameter type. Any other type is parsed as a string.
VALUE_FORMATS = {
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "NUMBER"},
    dt.date: {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    dt.datetime: {"type": dt.datetime.fromisoformat, "metavar": "TIME"},
    Mapping: {"type": json.loads, "metavar": "JSON"},
    bool: {"action": "store_true"},
}

# Help text for job options. Options not listed here are documented in the job's docstring.
OPTION_HELP = {
    "start": "the first date to include",
    "end": "the last date to estimate",
    "year": "the year to report on",
    "compat": "use the figures and titles of earlier publications",
    "strict": "stop at a postal code that is not in the crosswalk",
    "dashboard_dir": "a second folder to publish the tables in",
    "compression": "gzip or none for the published CSV files; by default, only large tables are gzipped",
    "workbook": "read the census from this workbook",
    "versions": "the version to use per state name, if not 0",
    "states": "read only the workbooks of the states with these names",
    "loads": "the last day of each load",
    "cutoffs": "the past refresh dates to reconstruct",
    "origins": "the dates to forecast from",
    "train_through": "the last week to train on",
    "report": "read the labor report from these text files",
    "schema": "the type of each wanted measure, by header",
    "schemas": "per feed, the type of each wanted measure",
    "path_pattern": "a regular expression for a workbook's path, with groups for state name and version",
    "received_at": "when the files were downloaded",
    "facility_measures": "further nursing home columns and types",
    "files_per_batch": "the most input files to take in one batch",
    "place_buckets": "how many parts a new table has per week",
    "facility_buckets": "how many parts a new table of facilities has",
    "county_buckets": "how many buckets a new store of panels has; by default, it follows the size of the feeds",
    "feeds": "the feeds that were replaced",
    "zip_totals": "a Parquet table with the residents of each postal code",
    "tolerance": "the share by which a postal code may miss its total",
    "rank": "the rank of the completed table",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    data_dir = options.pop("data")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallygrid").setLevel(logging.INFO)
    spark = get_session(f"tallygrid {command}")
    try:
        with tidy(spark) if options.pop("tidy", False) else nullcontext():
            _run_command(spark, command, data_dir, options)
    except FeedError as error:
        print(f"{command} stopped: {error}", file=sys.stderr)
        return 1
    return 0


def _run_command(
    spark: SparkSession, command: str, data_dir: str, options: dict
) -> None:
    if command == "import_downloads":
        imported_names = import_downloads(
            spark, options.pop("downloads"), data_dir, **options
        )
        print("Imported:", ", ".join(imported_names) or "nothing")
        return
    result_dir = options.pop("result", None)
    result_df = catalog.commands()[command](spark, data_dir, **options)
    (stage(result_df, result_dir) if result_dir else result_df).show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="tallygrid", description="Daily regional tables from untidy feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    import_parser = _add_command(subparsers, import_downloads)
    import_parser.add_argument(
        "--downloads",
        required=True,
        metavar="DIR",
        help="the folder of downloaded files",
    )
    for job in catalog.commands().values():
        job_parser = _add_command(subparsers, job)
        job_parser.add_argument(
            "--result",
            metavar="DIR",
            help="a new folder for the job's result, as Parquet",
        )
    return parser


def _add_command(
    subparsers: argparse.Action, job: catalog.Job
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        job.__name__,
        help=catalog.get_job_summary(job),
        description=inspect.getdoc(job),
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "--tidy",
        action="store_true",
        help="remove this run's intermediate tables at its end",
    )
    annotations = typing.get_type_hints(job)
    for name, required in catalog.options(job).items():
        if name == "out_dir":
            parser.add_argument(
                "--out",
                dest=name,
                required=True,
                metavar="DIR",
                help="where the job writes",
            )
        else:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                required=required,
                help=OPTION_HELP.get(name),
                **_get_argument_settings(annotations[name]),
            )
    return parser


def _get_argument_settings(annotation: type) -> dict:
    """Return the `argparse` settings for a parameter's type annotation."""
    origin = typing.get_origin(annotation) or annotation
    type_args = typing.get_args(annotation)
    if origin in (types.UnionType, typing.Union):
        return _get_argument_settings(type_args[0])
    if origin is Sequence:
        return {**_get_argument_settings(type_args[0]), "nargs": "+"}
    if origin is typing.Literal:
        return {"choices": type_args}
    return VALUE_FORMATS.get(origin, {})
