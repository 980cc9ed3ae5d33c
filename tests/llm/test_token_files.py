"""Test token files against the tokenizers library, reading them both with Spark and as a training job would."""

import json
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from shelfcast.llm.chunks import ChunkEncoder, byte_level_boundaries, make_batch_encoder
from shelfcast.llm.tables import BYTE_TOKENIZER_FILE, tokenizer_file
from shelfcast.llm.token_files import read_token_files, write_token_files
from tests.compare import to_sorted_tuples
from tests.llm.made_up import documents, generate_text

FRAGMENTS = [
    *"aZé7 \n\t\r'.<\x1c\x85\xa0\u2028\u3000中",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def many_parts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_spreads_hot_doc_id_and_supports_custom_tokenizer_and_32_bit_ids(
    spark, output, many_parts
):
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    texts = [generate_text(seed, 12) for seed in range(60)]
    manifest = write_token_files(
        documents(spark, [(7, text) for text in texts]),
        output,
        tokenizer_path,
        end_id=70_000,
    )
    assert (
        manifest["dtype"] == "<u4"
        and max(part["n_docs"] for part in manifest["parts"]) < 20
    )
    # Simulate a partial file left by a failed task attempt.
    Path(output, "part-000000-failed.ids").write_bytes(b"cut short")
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    expected = Counter((*encoding.ids, 70_000) for encoding in encodings)
    assert (
        Counter(
            tuple(ids)
            for (ids,) in to_sorted_tuples(read_token_files(spark, output), "ids")
        )
        == expected
    )


@settings(deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunking_preserves_token_ids(encode, texts):
    ids, offsets = ChunkEncoder(
        byte_level_boundaries(["<|endoftext|>"]), make_batch_encoder(encode)
    ).encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(encode, texts)
    )
