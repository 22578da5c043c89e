from collections import Counter

import pytest

import corpus_pipeline
from rentfold.sources.scratch import staged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def test_each_stage_produces_expected_output(spark):
    clean_rows = [(i, generate_text(i, 300), f"source {i % 3}") for i in range(30)]
    footer = generate_text(100, 60)
    dirty_rows = [
        (40, generate_text(40, 300).upper()),
        (41, clean_rows[0][1]),
        (42, clean_rows[1][1].replace(".", "!", 1)),
        (43, f"{generate_text(43, 300)}\n{footer}"),
        (44, f"{generate_text(44, 300)}\n{footer}"),
    ]
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                *dirty_rows,
                *((50 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
            ],
        )
    )
    input_columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = staged(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())

    filtered, line_deduped, near_deduped = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs[:3]
    )
    assert set(filtered) == {*range(30), 41, 42, 43, 44}
    assert line_deduped == {i: text for i, text in filtered.items() if i != 41} | {
        44: generate_text(44, 300)
    }
    assert near_deduped == {i: text for i, text in line_deduped.items() if i != 42}
    sample_counts = Counter(row.doc_id for row in stage_outputs[3])
    assert max(sample_counts.values()) == 2 and all(
        row.text == near_deduped[row.doc_id] for row in stage_outputs[3]
    )
    assert (
        Counter(row.doc_id for row in stage_outputs[4] if row.start == 0)
        == sample_counts
    )
    assert all(
        row.length == len(row.ids) and row.offset + row.length <= 4096
        for row in stage_outputs[4]
    )


EDGE_CASE_IDS = list(range(10, 10 + len(EDGE_CASE_TEXTS)))


@pytest.fixture
def odd_docs(spark):
    """Return documents covering a null ID, duplicate rows and text, a very long text, edge cases and null sources."""
    text = generate_text(1, 300)
    rows = [
        (None, generate_text(2, 300)),
        (1, text),
        (1, text),
        (2, text, None),
        (3, generate_text(3, 30_000)),
    ]
    return add_conflicting_columns(
        documents(
            spark,
            [
                *rows,
                *(
                    (i, edge_case, None)
                    for i, edge_case in zip(EDGE_CASE_IDS, EDGE_CASE_TEXTS)
                ),
            ],
        )
    )


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", [None, 1, 1, 2, 3]),
        ("line_dedup", [None, 1, 1, 3, *EDGE_CASE_IDS]),
        ("near_dedup", [None, 1, 1, 3, *EDGE_CASE_IDS]),
    ],
)
def test_each_filter_handles_edge_case_rows_in_isolation(
    spark, odd_docs, name, staying
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "")
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(staying)


def test_mix_excludes_blank_texts_and_null_ids(spark, odd_docs):
    sample_counts = Counter(
        row.doc_id for row in corpus_pipeline.mix_sources(spark, odd_docs, "").collect()
    )
    assert (
        sample_counts[3]
        and sample_counts[2] == 2 == max(sample_counts.values())
        and not sample_counts.keys() & {None, *EDGE_CASE_IDS[:3]}
    )


def test_packing_includes_all_edge_case_rows(spark, odd_docs):
    pieces = corpus_pipeline.pack_sequences(spark, odd_docs, "").collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        [None, 1, 1, 2, 3, *EDGE_CASE_IDS]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
