"""Running Python over a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import as_bytes, run_offsets
from shelfcast.llm.frames import store, sanitize_text
from shelfcast.sources.shipping import ship_library

# Working arrays take some tens of bytes per byte of text, so a batch needs a few hundred megabytes at most.
BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame,
    schema: str | StructType,
    work: Callable[[Batches], Iterable[Sequence]],
) -> DataFrame:
    """Apply ``work`` to each partition. It yields the columns of ``schema`` as Arrow or NumPy arrays or lists."""
    ship_library(rows.sparkSession)
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    layout = to_arrow_schema(declared)

    def run(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=layout)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, declared)


def split_by_size(batches: Batches, column: str, size: int = BATCH_BYTES) -> Batches:
    """Cut batches into slices with about ``size`` bytes in ``column``. A row is never cut."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        for first, end in pairwise(run_offsets((np.cumsum(lengths) - lengths) // size)):
            yield batch.slice(first, end - first)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Recut batches that are sorted by the integer ``key`` so that each key lies within one of them."""
    unfinished = None
    for batch in batches:
        if batch.num_rows:
            batch = (
                batch if unfinished is None else pa.concat_batches([unfinished, batch])
            )
            last_group = run_offsets(batch[key].to_numpy())[-2]
            unfinished = batch.slice(last_group)
            if last_group:
                yield batch.slice(0, last_group)
    if unfinished is not None:
        yield unfinished


def add_columns(
    docs: DataFrame,
    schema: str,
    compute: Callable[[pa.LargeBinaryArray], Sequence],
    keep: Sequence[str] | None = None,
    column: str = "text",
) -> DataFrame:
    """Add the columns that ``compute`` derives from a batch of whole texts, in which null is empty.

    The result starts with the columns in ``keep``, by default all, less those that a new one replaces.
    """
    added = StructType.fromDDL(schema)
    kept = (docs if keep is None else docs.select(*keep)).drop(*added.names).schema
    carried = [
        docs[_quote_identifier(name)].alias(f"kept_{place}")
        for place, name in enumerate(kept.names)
    ]

    def work(batches: Batches) -> Iterator[Sequence]:
        for batch in split_by_size(batches, "text"):
            yield *batch.columns[:-1], *compute(as_bytes(batch["text"]))

    return map_batches(
        docs.select(*carried, sanitize_text(column).alias("text")),
        StructType([*kept, *added]),
        work,
    )


def add_columns_by_join(
    docs: DataFrame,
    schema: str,
    model: DataFrame,
    keys_of: Callable[[pa.LargeBinaryArray], np.ndarray],
    compute: Callable[[pa.LargeBinaryArray, pa.Table], Sequence],
    block_bytes: int,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``add_columns`` with a ``model`` that is too large to broadcast, and has one row per ``key``.

    The texts are cut into blocks of about ``block_bytes`` where they lie, so copies never crowd one block. ``compute``
    is given a block's texts, and the model's rows for the ``keys_of`` those texts, some perhaps more than once.
    """
    added = StructType.fromDDL(schema)
    kept = (docs if keep is None else docs.select(*keep)).drop(*added.names).schema
    carried = [
        docs[_quote_identifier(name)].alias(f"kept_{place}")
        for place, name in enumerate(kept.names)
    ]
    rows = docs.select(*carried, sanitize_text().alias("text"))
    result = StructType([*kept, *added]).toNullable()
    layout = to_arrow_schema(result)
    names = rows.columns[:-1]

    def number(batches: Batches) -> Iterator[Sequence]:
        for block, batch in enumerate(
            split_by_size(batches, "text", block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield *batch.columns, np.full(batch.num_rows, block)

    def ask(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for first, end in pairwise(run_offsets(batch["block"].to_numpy())):
                keys = keys_of(as_bytes(batch["text"][first:end]))
                yield keys, pa.repeat(batch["block"][first], len(keys))

    def answer(block: pa.Table, found: pa.Table) -> pa.Table:
        columns = [
            *block.select(names).columns,
            *compute(as_bytes(block["text"]), found),
        ]
        return pa.Table.from_arrays(columns, schema=layout)

    blocks = store(
        map_batches(rows, StructType([*rows.schema]).add("block", "long"), number)
    )
    asked = map_batches(
        blocks.select("block", "text"),
        StructType([model.schema["key"]]).add("block", "long"),
        ask,
    )
    return (
        blocks.groupBy("block")
        .cogroup(asked.join(model, "key").groupBy("block"))
        .applyInArrow(answer, result)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
