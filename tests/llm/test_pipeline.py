"""Test the five pipeline stages end to end. The credential and the low-quality text are synthetic."""

import sentencepiece

import corpus_pipeline
from shelfcast.llm.tables import DOCUMENT_COLUMNS, read_table
from tests.compare import to_sorted_tuples
from tests.llm.made_up import mutate_text, sort_rows, generate_text, words_of

BENCHMARK_ITEM = generate_text(70, 25)
CLEAN_DOCS = [
    *((seed, generate_text(seed, 200)) for seed in range(20)),
    (None, generate_text(20, 200)),
    (21, generate_text(21, 20_000)),
]
BLANK_DOCS = [(30, None), (31, ""), (None, None)]
LOW_QUALITY_DOC = (32, " | ".join(words_of(generate_text(32, 200))))
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (40, CLEAN_DOCS[1][1]),
    (41, mutate_text(CLEAN_DOCS[2][1], 1, 0)),
]
CONTAMINATED_DOC = (
    50,
    f"{generate_text(50, 100)} {BENCHMARK_ITEM} {generate_text(51, 100)}",
)
SECRET, HIDDEN = (
    (60, f"{generate_text(60, 200)} password={value}")
    for value in ("made-up-1", "[REDACTED]")
)
ROWS = [
    *CLEAN_DOCS,
    *BLANK_DOCS,
    LOW_QUALITY_DOC,
    *DUPLICATE_DOCS,
    CONTAMINATED_DOC,
    SECRET,
]


def test_applies_all_stages_and_drops_intermediate_tables(
    spark, write_corpus, piece_model, scratch_tables
):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    result_df = corpus_pipeline.run(spark, write_corpus(ROWS, [(1, BENCHMARK_ITEM)]))
    expected = [
        (doc_id, text, len(text), reference_tokenizer.encode(text), True)
        for doc_id, text in [*CLEAN_DOCS, HIDDEN]
    ]
    assert to_sorted_tuples(
        result_df, "doc_id", "text", "n_chars", "ids", "round_trip"
    ) == sort_rows(expected)
    assert scratch_tables() == 1


def test_downstream_stages_handle_unfiltered_documents(spark, write_corpus):
    source = write_corpus(ROWS, [(1, BENCHMARK_ITEM)])
    expected = {
        "near_duplicates": [
            *CLEAN_DOCS,
            *BLANK_DOCS,
            LOW_QUALITY_DOC,
            CONTAMINATED_DOC,
            SECRET,
        ],
        "decontamination": [row for row in ROWS if row != CONTAMINATED_DOC],
        "secret_scan": [*ROWS[:-1], HIDDEN],
        "sentencepiece": ROWS,
    }
    for name, stage in corpus_pipeline.STAGES[1:]:
        result_df = stage(spark, read_table(spark, source, "documents"), source)
        assert (
            tuple(result_df.columns[: 5 if name == "sentencepiece" else None])
            == DOCUMENT_COLUMNS
        )
        assert to_sorted_tuples(result_df, "doc_id", "text") == sort_rows(
            expected[name]
        )


def test_empty_input_produces_empty_output(spark, no_corpus):
    assert corpus_pipeline.run(spark, no_corpus).collect() == []
