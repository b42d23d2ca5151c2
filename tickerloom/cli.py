"""Command-line interface: ``python -m tickerloom JOB DATA_DIR [options]``.

Each job in ``tickerloom.plans`` is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from typing import get_args

from pyspark.sql import DataFrame

from tickerloom.operators.page_scan import Selectors
from tickerloom.plans import (
    collection,
    daily,
    financials,
    learning,
    merges,
    nightly,
    outside,
    page_loads,
    peers,
    price_loads,
    reports,
    streams,
    universe,
    upkeep,
    weekly,
)
from tickerloom.session import build_session
from tickerloom.sources.database import Database
from tickerloom.sources.fetch import FetchPolicy
from tickerloom.streaming.backfill import Pace

_JOB_MODULES = (
    outside,
    collection,
    universe,
    price_loads,
    page_loads,
    merges,
    nightly,
    upkeep,
    weekly,
    daily,
    financials,
    reports,
    peers,
    learning,
    streams,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# Maps each supported argument type to its (metavar, parse function) pair.
_ARGUMENT_PARSERS = {
    str: ("TEXT", str),
    int: ("N", int),
    float: ("NUMBER", float),
    bool: ("true|false", lambda text: bool(json.loads(text))),
    dict: ("JSON", json.loads),
    date: ("YYYY-MM-DD", date.fromisoformat),
    datetime: ("ISO_TIME", _instant),
    Database: ("JSON_FILE", Database.from_file),
    FetchPolicy: ("JSON", lambda text: FetchPolicy(**json.loads(text))),
    Pace: ("JSON", lambda text: Pace(**json.loads(text))),
    Selectors: ("JSON", lambda text: Selectors(**json.loads(text))),
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if arg_type not in _ARGUMENT_PARSERS:
        return
    metavar, parse_fn = _ARGUMENT_PARSERS[arg_type]

    def parse_argument(text: str) -> object:
        try:
            return parse_fn(text)
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    required = parameter.default is parameter.empty
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        metavar=metavar,
        type=parse_argument,
        required=required,
        default=parameter.default,
        help=None if required or parameter.default is None else "default: %(default)s",
    )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job, then write its result to Parquet or show the first rows."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("job")]
    output_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
