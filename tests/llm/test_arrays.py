"""Test the array helpers against pure Python reference implementations."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import arrays
from shelfcast.llm.batches import rebatch_by_key, split_by_size
from shelfcast.llm.chunks import ChunkEncoder, byte_level_boundaries, make_batch_encoder
from shelfcast.llm.words import Words
from tests.llm.made_up import generate_text, words_of

TEXTS_STRATEGY = st.lists(st.text("aAbZé\u00a0 \n\t\x0c\x00", max_size=30), max_size=6)
fast_settings = settings(deadline=None, derandomize=True, max_examples=150)


def sliced(texts):
    """Return the texts as a slice of a larger Arrow array, as they arrive in record batches."""
    return pa.array(["before", *texts, "after"])[1:-1]


@fast_settings
@given(TEXTS_STRATEGY, st.booleans())
def test_words_are_split_on_ascii_whitespace(texts, lower):
    words = Words.of(sliced(texts), lower)
    expected = [words_of(text, lower) for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    assert words.data.tobytes().decode() == "".join(f"{word} " for word in all_words)
    assert list(words.counts()) == [len(text_words) for text_words in expected]
    assert (
        len(set(zip(all_words, words.hashes(), strict=True)))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


@fast_settings
@given(
    st.lists(st.text("ab  ", max_size=30), max_size=5), st.integers(1, 3), st.booleans()
)
def test_repeated_windows_are_exact(texts, width, within_text):
    windows = [
        (text_index if within_text else 0, *words[start : start + width])
        for text_index, words in enumerate(map(words_of, texts))
        for start in range(len(words) - width + 1)
    ]
    words = Words.of(sliced(texts))
    counts = Counter(windows)
    expected = words.windows(width)[0][
        np.array([counts[window] > 1 for window in windows], bool)
    ]
    assert list(words.repeated_windows(width, within_text)[0]) == list(expected)


def test_hash_collisions_do_not_cause_false_repeats(monkeypatch):
    monkeypatch.setattr(arrays, "mix", lambda values: np.zeros(len(values), np.uint64))
    assert list(
        Words.of(pa.array(["a b c a b", "b c"])).repeated_windows(2, within_text=True)[
            0
        ]
    ) == [0, 3]


@fast_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=5), max_size=5))
def test_varints_round_trip(rows):
    values = [value for row in rows for value in row]
    packed = arrays.pack_varints(
        np.array(values, np.int64),
        arrays.lengths_to_offsets([len(row) for row in rows]),
    )
    assert [
        arrays.unpack_varints(packed[i : i + 1]).tolist() for i in range(len(rows))
    ] == rows
    assert arrays.unpack_varints(packed).tolist() == values


def test_rebatching_does_not_split_rows_or_key_groups():
    batch = pa.record_batch(
        {"key": [1, 1, 2, 2, 2, 3], "text": ["aa", None, "a" * 9, "", "aaa", "a"]}
    )
    assert [
        part.num_rows for part in split_by_size(iter([batch, batch[:0]]), "text", 4)
    ] == [3, 2, 1]
    rebatched = rebatch_by_key(
        iter([batch[:1], batch[:0], batch[1:3], batch[3:4], batch[4:]]), "key"
    )
    assert [part["key"].to_pylist() for part in rebatched] == [[1, 1], [2, 2, 2], [3]]


def test_chunk_cache_eviction_preserves_token_ids():
    encoder = ChunkEncoder(
        byte_level_boundaries(), make_batch_encoder(str.encode), memory_bytes=200
    )
    for seed in range(5):
        texts = [generate_text(seed, 80), "", generate_text(seed + 1, 5)]
        ids, offsets = encoder.encode(sliced(texts))
        assert [
            bytes(ids[start:end].tolist()).decode() for start, end in pairwise(offsets)
        ] == texts
