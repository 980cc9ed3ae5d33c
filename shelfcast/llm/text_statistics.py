"""Count statistics and Unicode script detection for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm import arrays
from shelfcast.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5
COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

NO_SCRIPT = "none"
# Maps the first code point of each non-ASCII Unicode range to its script. Punctuation and symbols have no script.
SCRIPT_STARTS = {
    0x0080: NO_SCRIPT,
    0x00C0: "latin",
    0x02B0: NO_SCRIPT,
    0x0370: "greek",
    0x0400: "cyrillic",
    0x0530: "armenian",
    0x0590: "hebrew",
    0x0600: "arabic",
    0x0700: "other",
    0x0900: "devanagari",
    0x0980: "bengali",
    0x0A00: "other",
    0x0B80: "tamil",
    0x0C00: "other",
    0x0E00: "thai",
    0x0E80: "other",
    0x1E00: "latin",
    0x1F00: "greek",
    0x2000: NO_SCRIPT,
    0x3040: "kana",
    0x3100: "other",
    0x3400: "han",
    0xA000: "other",
    0xAC00: "hangul",
    0xD800: NO_SCRIPT,
}
SCRIPTS = tuple(dict.fromkeys(SCRIPT_STARTS.values()))


def counts(texts: pa.Array) -> Sequence[np.ndarray]:
    """Compute the ``COUNTS_SCHEMA`` columns for each text.

    The columns count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line,
    and words covered by a five-word window that occurs more than once in the text.
    """
    words = Words.of(texts)
    normalized_texts = arrays.pack_bytes(words.data, words.starts[words.offsets])
    window_starts, _ = words.repeated_windows(REPEAT_WINDOW_WORDS, within_text=True)
    is_repeated = arrays.covered(
        len(words), window_starts, window_starts + REPEAT_WINDOW_WORDS
    )
    raw_texts = texts.to_pylist()
    return (
        words.counts(),
        count_code_points(normalized_texts) - words.counts(),
        np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
        ),
        np.array([_count_duplicate_lines(text) for text in raw_texts]),
        arrays.row_sums(is_repeated, words.offsets),
    )


def count_code_points(texts: pa.Array) -> np.ndarray:
    return pc.utf8_length(texts.view(pa.large_string())).to_numpy()


def detect_main_scripts(texts: pa.Array) -> pa.Array:
    """Return each text's dominant script, or ``NO_SCRIPT`` if it has no letters. Ties follow ``SCRIPTS`` order."""
    data, offsets = arrays.unpack_bytes(texts)
    lead_positions = np.flatnonzero(data >= 0xC2)
    lead = data[lead_positions].astype(np.int32)
    second = (data[lead_positions + 1] & 0x3F).astype(np.int32)
    # Two bytes locate a three-byte character to a block of 64 code points, and no range starts inside such a block.
    two_byte_points = (lead & 0x1F) << 6 | second
    three_byte_points = (lead & 0x0F) << 12 | second << 6
    approx_code_points = np.select(
        [lead < 0xE0, lead < 0xF0], [two_byte_points, three_byte_points], 0x10000
    )
    range_script_ids = np.array(
        [SCRIPTS.index(script) for script in SCRIPT_STARTS.values()]
    )
    script_ids = range_script_ids[
        np.searchsorted(list(SCRIPT_STARTS), approx_code_points, side="right") - 1
    ]
    flat_indices = (
        arrays.owners(np.searchsorted(lead_positions, offsets)) * len(SCRIPTS)
        + script_ids
    )
    letter_counts = np.bincount(
        flat_indices, minlength=len(texts) * len(SCRIPTS)
    ).reshape(len(texts), len(SCRIPTS))
    letter_counts[:, SCRIPTS.index("latin")] += arrays.row_sums(
        (data | 0x20) - ord("a") < 26, offsets
    )
    letter_counts[:, SCRIPTS.index(NO_SCRIPT)] = 0
    return pa.array(SCRIPTS).take(letter_counts.argmax(axis=1))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))
