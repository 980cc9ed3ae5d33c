"""SentencePiece encoding and decoding for DataFrames. Neither operation triggers a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.batches import add_columns
from shelfcast.llm.piece_model import PieceModel
from shelfcast.llm.piece_transducer import compile_transducer
from shelfcast.sources.shipping import ship_library

IDS_PER_BATCH = 2 << 20


def read_piece_model(path: str) -> bytes:
    """Read and validate a ``.model`` file, so that an unsupported model fails before any task starts."""
    model_bytes = Path(path).read_bytes()
    PieceModel.parse(model_bytes)
    return model_bytes


def encode_pieces(
    docs: DataFrame, model_path: str, keep_columns: Sequence[str] | None = None
) -> DataFrame:
    """Encode ``text``, adding ``ids``, ``n_tokens``, ``n_fallback`` (the byte fallback count) and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text, which holds unless the normaliser changed it.

    Null and empty texts produce no ids, and long texts are not truncated. Rows are processed independently, so null
    ids and duplicate rows pass through, and empty input gives empty output. Ties between paths go to the one with the
    longest last piece. ``keep_columns`` (default: all) are retained unless replaced by a new column of the same name.
    """
    model_bytes = read_piece_model(model_path)

    def encode(texts: pa.Array) -> Sequence:
        transducer = compile_transducer(model_bytes)
        ids, offsets = transducer.encode(transducer.normaliser.apply(texts))
        round_trip = pc.equal(arrays.as_bytes(transducer.decode(ids, offsets)), texts)
        n_fallback = arrays.row_sums(transducer.is_fallback[ids], offsets)
        return (
            pa.LargeListArray.from_arrays(offsets, ids),
            np.diff(offsets),
            n_fallback,
            round_trip,
        )

    return add_columns(
        docs,
        "ids array<int>, n_tokens long, n_fallback long, round_trip boolean",
        encode,
        keep_columns,
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``text``, decoded from ``ids``.

    A null or empty array decodes to an empty string. Null and control ids are skipped, and an id outside the
    model's vocabulary raises an error.
    """
    model_bytes = read_piece_model(model_path)
    ship_library(encoded_df.sparkSession)

    def decode(id_lists: pa.Array) -> pa.Array:
        transducer = compile_transducer(model_bytes)
        ids = id_lists.flatten().to_numpy()
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        chunks = [
            transducer.decode(
                ids[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            for start, end in pairwise(
                arrays.run_offsets(offsets[:-1] // IDS_PER_BATCH)
            )
        ]
        return (
            pa.chunked_array(chunks, pa.large_string())
            .combine_chunks()
            .cast(pa.string())
        )

    decode_udf = F.arrow_udf(decode, "string")
    return encoded_df.withColumn("text", decode_udf(F.array_compact("ids")))
