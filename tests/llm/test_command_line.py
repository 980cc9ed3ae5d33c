"""Test the command-line interface for the corpus jobs."""

import pytest

from shelfcast.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert len(JOBS) == 13 and JOBS.keys() <= set(capsys.readouterr().out.split())


def test_job_saves_result(spark, corpus, rows, output):
    main(["piece_encoding", "--source", corpus, "--save", output])
    assert spark.read.parquet(output).count() == len(rows)
