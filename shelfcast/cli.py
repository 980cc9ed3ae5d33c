"""Command-line interface to run a job or pipeline stage, refresh published tables, or print a report."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from shelfcast.defaults import SHELF_CAPACITY
from shelfcast.jobs import JOBS
from shelfcast.plans import replenishment, reports
from shelfcast.plans.forecasting import ForecastMethod
from shelfcast.session import build_session
from shelfcast.sources import stages
from shelfcast.sources.published import OutputStore

REPORT_PAGES = {
    "overview": reports.overview_page,
    "forecasts": reports.forecasts_page,
    "allocation": reports.allocation_page,
    "scorecard": reports.scorecard_page,
    "lineage": reports.lineage_page,
}
REMAINING_STAGES = "remaining"
MAX_COLUMN_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except argparse.ArgumentError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    session_options = argparse.ArgumentParser(add_help=False)
    session_options.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    display_options = argparse.ArgumentParser(add_help=False)
    display_options.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )

    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[session_options, display_options], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--source", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--output", help="folder to publish to, for jobs that publish tables"
    )
    run_parser.add_argument(
        "--shelf-capacity",
        type=int,
        help=f"units that a store can receive (default: {SHELF_CAPACITY})",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a job parameter",
    )
    run_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="new folder to write the job's result to, as Parquet",
    )
    run_parser.set_defaults(command=_run_job)

    stage_parser = subparsers.add_parser(
        "stage", parents=[session_options], help="run one stage, or those that remain"
    )
    stage_parser.add_argument("stage", choices=[*stages.STAGES, REMAINING_STAGES])
    stage_parser.add_argument(
        "--source", help="folder of input tables or SQLite file, for the load"
    )
    stage_parser.add_argument(
        "--output", required=True, help="folder of published tables"
    )
    stage_parser.add_argument(
        "--learned",
        action="store_true",
        help="forecast with a model instead of repeating last week",
    )
    stage_parser.add_argument(
        "--shelf-capacity",
        type=int,
        default=SHELF_CAPACITY,
        help="units that a store can receive",
    )
    stage_parser.set_defaults(command=_run_stage)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[session_options],
        help="redo what is out of date, as it was made",
    )
    refresh_parser.add_argument(
        "--output", required=True, help="folder of published tables"
    )
    refresh_parser.add_argument(
        "--method",
        choices=[method.value for method in ForecastMethod],
        help="forecast this way from now on",
    )
    refresh_parser.add_argument(
        "--shelf-capacity", type=int, help="units that a store can receive from now on"
    )
    refresh_parser.add_argument(
        "--amend",
        action="store_true",
        help="keep what still fits of the published plan",
    )
    refresh_parser.set_defaults(command=_refresh)

    report_parser = subparsers.add_parser(
        "report", parents=[session_options, display_options], help="print a report"
    )
    report_parser.add_argument("page", choices=REPORT_PAGES)
    report_parser.add_argument(
        "--output", required=True, help="folder of published tables"
    )
    report_parser.set_defaults(command=_print_report)
    return parser


def _parse_setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:<29}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    raw_options = {
        "output": arguments.output,
        "shelf_capacity": arguments.shelf_capacity,
        **dict(arguments.set),
    }
    options = {name: value for name, value in raw_options.items() if value is not None}
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown_options := sorted(options.keys() - set(valid_options)):
        raise argparse.ArgumentError(
            None,
            f"{arguments.job} takes {valid_options or 'no options'}, not {unknown_options}",
        )

    spark = build_session(arguments.master)
    result_df = job(spark, arguments.source, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
        result_df = spark.read.parquet(arguments.save)
    result_df.show(arguments.show, MAX_COLUMN_WIDTH)


def _run_stage(arguments: argparse.Namespace) -> None:
    if arguments.stage in (stages.LOAD, REMAINING_STAGES) and not arguments.source:
        raise argparse.ArgumentError(None, "the load needs --source")
    output_store = OutputStore(build_session(arguments.master), arguments.output)
    match arguments.stage:
        case stages.LOAD:
            replenishment.load_stage(output_store, arguments.source)
        case stages.FORECAST:
            replenishment.forecast_stage(output_store, arguments.learned)
        case stages.ALLOCATE:
            replenishment.allocate_stage(output_store, arguments.shelf_capacity)
        case _:
            replenishment.run_stages(
                output_store,
                arguments.source,
                learned=arguments.learned,
                shelf_capacity=arguments.shelf_capacity,
            )
    for stage in stages.STAGES:
        print(f"{stage}: {stages.status(output_store.snapshot(), stage)}")


def _refresh(arguments: argparse.Namespace) -> None:
    output_store = OutputStore(build_session(arguments.master), arguments.output)
    refreshed = replenishment.refresh(
        output_store, arguments.method, arguments.shelf_capacity, amend=arguments.amend
    )
    print(f"redone: {', '.join(refreshed) or 'nothing'}")


def _print_report(arguments: argparse.Namespace) -> None:
    snapshot = OutputStore(build_session(arguments.master), arguments.output).snapshot()
    for title, section_df in REPORT_PAGES[arguments.page](snapshot).items():
        print(title)
        section_df.show(arguments.show, MAX_COLUMN_WIDTH)
