"""Tests for the command-line interface."""

import pytest

from shelfcast.cli import main
from shelfcast.jobs import JOBS
from tests.compare import to_sorted_tuples
from tests.made_up import make_linear_series


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()


def test_run_accepts_parameters_and_saves_result(spark, awkward, output):
    main(
        [
            "run",
            "top_shortfalls",
            "--source",
            awkward,
            "--set",
            "per_store=1",
            "--save",
            output,
        ]
    )
    assert set(to_sorted_tuples(spark.read.parquet(output), "place")) == {(1,)}


def test_run_rejects_unsupported_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "sales_totals", "--source", "anywhere", "--shelf-capacity", "5"])
    assert "sales_totals takes no options" in capsys.readouterr().err


def test_stages_run_individually_and_appear_in_reports(spark, source, output, capsys):
    tables = source(
        stores=[(1, "Quay")],
        products=[(1, "Tea", "", 100)],
        daily_sales=make_linear_series(range(1, 29)),
    )
    main(["stage", "load", "--source", tables, "--output", output])
    assert "forecast: not_run" in capsys.readouterr().out
    main(["stage", "forecast", "--output", output])
    main(["stage", "allocate", "--output", output, "--shelf-capacity", "77"])
    main(["report", "allocation", "--output", output])
    assert "|Quay|Tea|77|100|" in capsys.readouterr().out.replace(" ", "")

    main(["stage", "load", "--source", tables, "--output", output])
    main(["report", "lineage", "--output", output])
    assert (
        "|forecasts|sales|input|true|changed|stale|"
        in capsys.readouterr().out.replace(" ", "")
    )
    for rerun_stages in ("forecast, allocate", "nothing"):
        main(["refresh", "--output", output])
        assert capsys.readouterr().out == f"redone: {rerun_stages}\n"
