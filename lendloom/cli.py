"""Command-line interface to list jobs, run a job, or refresh the lake layers from CSV files."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from lendloom.catalog import PACKAGES, Job, get_all_jobs, get_package_jobs
from lendloom.layouts import FEED_SCHEMAS
from lendloom.plans.refresh import Lake, refresh
from lendloom.session import build_session
from lendloom.sources.files import write_parquet

_PATH_HELP = {
    "output_dir": "the folder for the job's tables; default: a new one under spark.checkpoint.dir",
    "silver_path": "read this stored silver table instead of building it from the data folder",
    "model_path": "score with this stored risk model instead of training one",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if command == "list":
        _print_jobs()
    elif command == "refresh":
        csv_paths = {feed: options[feed] for feed in FEED_SCHEMAS}
        lake = Lake.under(options["lake"])
        refresh(
            build_session(master),
            csv_paths,
            lake,
            not options["standard"],
            options["exact"],
        )
        print(f"Gold is stored in {lake.gold}")
    else:
        job = get_all_jobs()[options.pop("job")]
        result_path = options.pop("result")
        _deliver(job(build_session(master), **options), result_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    refresh_parser = commands.add_parser(
        "refresh", help="rebuild bronze, silver and gold from CSV files"
    )
    for feed in FEED_SCHEMAS:
        refresh_parser.add_argument(
            _to_cli_flag(feed), required=True, metavar="CSV", help=f"the {feed} feed"
        )
    refresh_parser.add_argument(
        "--lake", required=True, help="the folder for the layers"
    )
    refresh_parser.add_argument(
        "--exact", action="store_true", help="fit exact quantiles"
    )
    refresh_parser.add_argument(
        "--standard", action="store_true", help="assume the standard layouts"
    )

    run_parser = commands.add_parser("run", help="run one job on a data folder")
    job_parsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        _add_job_options(
            job_parsers.add_parser(name, description=inspect.getdoc(job)), job
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument(
        "--result", help="store the result here as Parquet instead of showing it"
    )
    _, _, *optional_params = inspect.signature(job).parameters.values()
    converters = {int: int, date: date.fromisoformat, datetime: _parse_timestamp}
    for parameter in optional_params:
        default = parameter.default
        if isinstance(default, bool):
            parser.add_argument(_to_cli_flag(parameter.name), action="store_true")
        else:
            converter = converters.get(type(default), str)
            help_text = _PATH_HELP.get(parameter.name, f"default: {default}")
            parser.add_argument(
                _to_cli_flag(parameter.name),
                type=converter,
                default=default,
                help=help_text,
            )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _print_jobs() -> None:
    for package in PACKAGES:
        print(package)
        for name, job in get_package_jobs(package).items():
            print(f"  {name:32} {inspect.getdoc(job).splitlines()[0]}")


def _deliver(result: DataFrame, path: str | None) -> None:
    if path:
        write_parquet(result, path)
    else:
        result.show()
