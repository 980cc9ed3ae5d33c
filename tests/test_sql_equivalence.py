"""Tests that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfcast.jobs import JOBS
from tests.compare import assert_matches_sql


def _get_reference_sql(name):
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


SQL_BY_JOB = {name: sql for name in JOBS if (sql := _get_reference_sql(name))}
ORDERED_JOBS = {
    "sales_dashboard",
    "weekday_profile",
    "forecast_report",
    "allocation_report",
    "ordered_sales",
}


def check(spark, name, source):
    assert_matches_sql(
        JOBS[name](spark, source),
        source,
        SQL_BY_JOB[name],
        ordered=name in ORDERED_JOBS,
    )


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, sample, awkward, extreme, empty, name):
    """Run the job on all four datasets concurrently, which also verifies that jobs can share a SparkSession."""
    with ThreadPoolExecutor() as pool:
        sample_future, awkward_future, extreme_future, empty_future = (
            pool.submit(check, spark, name, source)
            for source in (sample, awkward, extreme, empty)
        )
    sample_future.result()
    awkward_future.result()
    extreme_future.result()
    empty_future.result()
