"""Run a corpus job on a directory of input tables and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shelfcast.llm import jobs
from shelfcast.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m shelfcast.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=job.__doc__)
        job_parser.add_argument(
            "--source", required=True, help="folder of input tables"
        )
        job_parser.add_argument(
            "--save",
            required=True,
            metavar="FOLDER",
            help="new folder to write the result to",
        )
        job_parser.add_argument(
            "--master",
            help="Spark master; by default that of spark-submit, or all local cores",
        )
        job_parser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    arguments.job(build_session(arguments.master), arguments.source).write.parquet(
        arguments.save
    )


if __name__ == "__main__":
    main()
