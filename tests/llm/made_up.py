"""Synthetic test documents, including low-quality and malformed text."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.inputs import create_local_df

SYLLABLES = "an ber co da el fi go han in jo ka li mon ne or pa qui re sto ti un ver wa the ing".split()

# Output and intermediate column names used by the operators, plus two names that need escaping.
CLASHING_COLUMNS = """
    at block bucket contaminated copy count digest first group host id ids item_id kept kept_0 listed n_redacted
    n_tokens n_words node origin range reasons record role row row_key rule script secrets SHARD size slot spans
    template text_hash typical values verdict width window a.b c`d
    a crowd form held_out key lang_pred mixture n owner phrase rank root score word
""".split()


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip()


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), words_of(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows covering nulls, blanks, shared passages, long texts, and duplicate texts, rows and ids."""
    passage = generate_text(900, 60)
    texts = [
        *(generate_text(seed, 20 + 7 * seed) for seed in range(40)),
        *(
            None,
            None,
            "",
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "ONE",
            "two words",
            " Two\n\nwords ",
        ),
        *(
            f"{generate_text(100 + seed, 30)} {passage}\t{generate_text(200 + seed, 45)}"
            for seed in range(4)
        ),
        *(
            mutate_text(generate_text(39, 293), num_edits, num_edits)
            for num_edits in (0, 1, 3, 6, 9, 30)
        ),
        generate_text(30, 230).upper(),
        f"{generate_text(300, 50)}\n" * 3,
        "again " * 90,
        "a\n\na\n \n \na\r\n#*$%&|<> b\na",
        "Ünïcödé\u00a0ÉTÉ été \u2028 日本語のテキスト \U0001f600\U0001f9d1\u200d\U0001f680 a\u0301 \x00 \x1c \x85 \u2581x",
        "it's  we'll\n\n  <|endoftext|> 3.14   x\u3000 y \u00a0z  ",
        generate_text(400, 30_000),
        "x" * 5_000,
    ]
    edge_case_id_rows = [
        (3, generate_text(500, 80)),
        (-7, generate_text(501, 70)),
        (2**62, generate_text(502, 60)),
    ]
    null_id_rows = [
        (None, generate_text(503, 50)),
        (None, generate_text(503, 50)),
        (None, generate_text(12, 104)),
        (None, None),
    ]
    return [
        *enumerate(texts),
        (5, texts[5]),
        (5, texts[5]),
        *edge_case_id_rows,
        *null_id_rows,
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (id, text[, lang]) rows. The generated columns include some nulls."""
    full_rows = [
        (
            doc_id,
            text,
            *(lang or [None if index % 9 == 0 else "en"]),
            [None, "web"][index % 2],
            len(text or "") or None,
        )
        for index, (doc_id, text, *lang) in enumerate(rows)
    ]
    return create_local_df(
        spark,
        full_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Expected rows, sorted as ``tests.compare.tuples`` sorts."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
