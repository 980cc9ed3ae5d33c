"""Shared fixtures for the Spark session and input folders."""

from __future__ import annotations

import os

import pytest

from shelfcast.operators.boosting import BoostedTrees
from shelfcast.operators.ridge import Ridge
from shelfcast.operators.sizes import BROADCAST_ROWS_SETTING, GROUP_ROWS_SETTING
from shelfcast.session import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.compare", "tests.brute_force")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to small edge-case tables with nulls, ties, duplicates and gaps."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def extreme(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("extreme"), **made_up.make_boundary_value_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    """Force the large-data code paths: split files, treat keys with four or more rows as skewed, disable broadcasts."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "1k",
        GROUP_ROWS_SETTING: "3",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def source(tmp_path_factory):
    """Factory that writes the given tables to a new input folder. All other input tables are written empty."""
    return lambda **tables: made_up.write_tables(
        tmp_path_factory.mktemp("source"), **tables
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "published")


@pytest.fixture
def few_trees():
    """Lightweight candidate models for pipeline tests. The default models are tested separately."""
    return {"ridge_linear": Ridge(), "gbm_small": BoostedTrees(trees=3)}
