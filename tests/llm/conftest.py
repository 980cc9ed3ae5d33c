"""Shared corpus fixtures."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast.llm.tables import PIECE_MODEL_FILE, read_table, tokenizer_file
from shelfcast.sources.inputs import create_local_df
from shelfcast.sources.scratch import get_run_folder
from tests.llm.made_up import documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def write_corpus(spark, tmp_path_factory):
    """Factory that writes a new source folder. Every table gets extra columns to test for name collisions."""

    def write(docs=(), benchmark=(), pages=()):
        folder = tmp_path_factory.mktemp("corpus")
        tables = {
            "documents": documents(spark, docs),
            "benchmark": create_local_df(
                spark, benchmark, "item_id long, text string"
            ).coalesce(1),
            "pages": create_local_df(
                spark, pages, "page_id long, url string, html string"
            ).coalesce(2),
        }
        for name, df in tables.items():
            with_clashing_columns(df).write.parquet(f"{folder}/{name}.parquet")
        return str(folder)

    return write


@pytest.fixture(scope="session")
def rows(sample):
    """``(doc_id, text)`` tuples for the edge cases and the sample documents."""
    sample_rows = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    return make_edge_case_rows() + [
        (row["doc_id"] + 1_000, row["text"]) for row in sample_rows
    ]


@pytest.fixture(scope="session")
def corpus(write_corpus, rows):
    return write_corpus(rows)


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return read_table(spark, corpus, "documents")


@pytest.fixture(scope="session")
def no_corpus(write_corpus):
    return write_corpus()


@pytest.fixture(scope="session")
def piece_model():
    return tokenizer_file(PIECE_MODEL_FILE)


@pytest.fixture
def scratch_tables(spark):
    """Return a function that counts the scratch tables the test has created and not yet deleted."""
    folder = Path(get_run_folder(spark).removeprefix("file:"))
    existing_markers = set(folder.rglob("_SUCCESS"))
    return lambda: len(set(folder.rglob("_SUCCESS")) - existing_markers)
