"""Run a training-data job on a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from reelmerge.llm import jobs
from reelmerge.session import start_session


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="reelmerge.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__:
            job_parser = commands.add_parser(name, help=job.__doc__.replace("%", "%%"))
            job_parser.add_argument(
                "--data", required=True, help="folder with the Parquet tables"
            )
            job_parser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            job_parser.set_defaults(job=job)
    return parser.parse_args(argv)


if __name__ == "__main__":
    arguments = parse_args()
    with start_session() as spark:
        arguments.job(spark, arguments.data).write.parquet(arguments.output)
