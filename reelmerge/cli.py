"""CLI for schedulers: refresh the published table, land or publish a delivery, or run any job."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmerge.matching import jobs as matching
from reelmerge.models import jobs as models
from reelmerge.plans import jobs as plans
from reelmerge.plans.publish import refresh_from_files, run_delivery
from reelmerge.quality import jobs as quality
from reelmerge.reports import jobs as reports
from reelmerge.session import start_session
from reelmerge.sources import folders
from reelmerge.sources.deliveries import Deliveries
from reelmerge.sources.landing import land_delivery
from reelmerge.streaming import jobs as streaming

# Job parameters with these names are exposed as CLI options.
JOB_OPTIONS = {
    "folder": {"help": "where the job keeps its tables from one run to the next"},
    "at": {
        "type": datetime.datetime.fromisoformat,
        "help": "the run's time and zone in ISO 8601; default: now",
    },
    "first": {"type": int, "help": "the first year to read"},
    "last": {"type": int, "help": "the last year to read"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``jobs`` modules, keyed by name."""
    return {
        name: job
        for module in (plans, quality, reports, matching, models, streaming)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="reelmerge", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    refresh = commands.add_parser(
        "refresh", help="unify the five provider files and replace the published table"
    )
    refresh.add_argument(
        "--input", required=True, help="folder with the provider files"
    )
    refresh.add_argument(
        "--output",
        required=True,
        help="folder of the table; all that it holds is replaced",
    )
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed record instead of reading nulls",
    )
    refresh.set_defaults(action=_refresh)

    land = commands.add_parser(
        "land", help="store the provider files as a raw daily delivery in a data folder"
    )
    land.add_argument("--input", required=True, help="folder with the provider files")
    land.add_argument(
        "--date",
        required=True,
        type=datetime.date.fromisoformat,
        help="date of the delivery",
    )
    land.add_argument("--data", required=True, help="folder with the Parquet tables")
    land.set_defaults(action=_land)

    publish = commands.add_parser(
        "publish",
        help="replace the published table by one delivery, if that is complete",
    )
    publish.add_argument("--data", required=True, help="folder with the Parquet tables")
    publish.add_argument(
        "--date",
        required=True,
        type=datetime.date.fromisoformat,
        help="date of the delivery",
    )
    publish.add_argument(
        "--output",
        required=True,
        help="folder of the table; all that it holds is replaced",
    )
    publish.set_defaults(action=_publish)

    jobs = commands.add_parser(
        "run", help="run one job on a data folder"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_parser = jobs.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        job_parser.add_argument(
            "--data", required=True, help="folder with the Parquet tables"
        )
        job_parser.add_argument(
            "--output",
            help="new folder for the result, as Parquet; without it, a few rows are shown",
        )
        for option in JOB_OPTIONS.keys() & inspect.signature(job).parameters:
            job_parser.add_argument(
                f"--{option}", default=argparse.SUPPRESS, **JOB_OPTIONS[option]
            )
        job_parser.set_defaults(action=_run_job, job=job)
    return parser.parse_args(argv)


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    refresh_from_files(
        spark,
        arguments.input,
        arguments.output,
        mode="FAILFAST" if arguments.strict else "PERMISSIVE",
    )


def _land(spark: SparkSession, arguments: argparse.Namespace) -> None:
    land_delivery(spark, arguments.input, arguments.date, arguments.data)


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if folders.contains(spark, arguments.output, arguments.data):
        raise ValueError(
            f"{arguments.data} lies inside the output {arguments.output} and would be replaced"
        )
    run_delivery(
        Deliveries.read(spark, arguments.data), arguments.date, arguments.output
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_kwargs = {
        option: value
        for option, value in vars(arguments).items()
        if option in JOB_OPTIONS
    }
    result = arguments.job(spark, arguments.data, **job_kwargs)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    arguments.action(spark, arguments)


def main() -> None:
    arguments = parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelmerge").setLevel(logging.INFO)
    with start_session() as spark:
        run(spark, arguments)
