from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from rentfold.llm import token_counts
from rentfold.llm.queries import COUNTING_TOKENIZER, section_token_counts
from rentfold.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def spans():
    """Return a function that computes token character spans using an independent library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True

    def get_token_spans(text):
        byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
        byte_offsets = [
            0,
            *accumulate(
                map(len, tokenizer.encode(text, add_special_tokens=False).tokens)
            ),
        ]
        return [
            (byte_to_char[a], byte_to_char[b - 1] + 1)
            for a, b in zip(byte_offsets, byte_offsets[1:])
        ]

    return get_token_spans


def attribute_tokens_to_span(token_spans, start, end, rule):
    overlapping = [(a, b) for a, b in token_spans if max(a, start) < min(b, end)]
    return (
        sum(
            start <= token_counts.TOKEN_ASSIGNMENT_RULES[rule](a, b) < end
            for a, b in overlapping
        ),
        sum(a < start or b > end for a, b in overlapping),
        pytest.approx(
            sum((min(b, end) - max(a, start)) / (b - a) for a, b in overlapping),
            abs=1e-5,
        ),
        len(token_spans),
    )


def test_sample_data_matches_brute_force(spark, sample_dir, spans):
    texts = dict(load_sample_texts(sample_dir))
    token_spans = {doc_id: spans(text) for doc_id, text in texts.items()}
    covered_chars = Counter()
    rows = (
        section_token_counts(spark, sample_dir).orderBy("doc_id", "section").collect()
    )
    for row in rows:
        assert row.start == covered_chars[row.doc_id] and (row.name == "title") == (
            row.section == 0
        )
        assert row[-4:] == attribute_tokens_to_span(
            token_spans[row.doc_id], row.start, row.end, "middle"
        )
        covered_chars[row.doc_id] = row.end
    assert covered_chars == {doc_id: len(text) for doc_id, text in texts.items()}
    assert any(row.n_crossing for row in rows)


@pytest.mark.parametrize("rule", token_counts.TOKEN_ASSIGNMENT_RULES)
def test_tokens_crossing_field_boundaries_follow_assignment_rule(spark, spans, rule):
    records = [
        ("inter", "nation", "al 日本語😀é"),
        ("the", "", "re"),
        (None, None, None),
        *((text, "x", text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = spark.createDataFrame(
        [(i, *record) for i, record in enumerate(records)],
        "doc_id long, x string, y string, z string",
    )
    sections = token_counts.fields(["x", "y", "z"], separator="")
    rows = token_counts.count_tokens_by_section(
        add_conflicting_columns(docs_df),
        sections,
        tokenizer_path(COUNTING_TOKENIZER),
        rule,
    ).collect()
    assert len(rows) == 3 * len(records)
    for row in rows:
        parts = [part or "" for part in records[row.doc_id]]
        assert "".join(parts)[row.start : row.end] == parts[row.section]
        assert row[-4:] == attribute_tokens_to_span(
            spans("".join(parts)), row.start, row.end, rule
        )


def test_long_whitespace_runs_match_reference_token_counts(spark, spans):
    texts = [
        "a " + "\n" * 70_000,
        "a " + "\n" * 65_537 + " b" + "\n" * 65_536 + "c",
        "\u00a0" * 65_539 + "\x1c",
    ]
    result_df = token_counts.count_tokens_by_section(
        documents(spark, texts),
        token_counts.fields(["text"]),
        tokenizer_path(COUNTING_TOKENIZER),
    )
    assert [row.doc_tokens for row in result_df.orderBy("doc_id").collect()] == [
        len(spans(text)) for text in texts
    ]


def test_handles_long_documents_duplicates_nulls_and_empty_input(spark):
    count_tokens = lambda df, sections: token_counts.count_tokens_by_section(
        df, sections, tokenizer_path(COUNTING_TOKENIZER)
    )
    docs_df = documents(
        spark,
        [
            (0, " " * 2_000_000 + "x"),
            (1, generate_text(0, 100_000)),
            (2, "Hi. You"),
            (2, "Hi. You"),
            (None, None),
        ],
    )
    result_df = count_tokens(
        docs_df, token_counts.split_title_and_paragraphs(col("text"))
    )
    totals = {
        row[0]: row[1:]
        for row in result_df.groupBy("doc_id")
        .agg(F.sum("n_tokens"), F.max("doc_tokens"))
        .collect()
    }
    assert (totals[0], totals[2], totals[None]) == (
        (2_000_000, 2_000_000),
        (6, 3),
        (0, 0),
    ) and totals[1][0] == totals[1][1]
    assert (
        count_tokens(documents(spark, []), token_counts.fields(["text"])).count() == 0
    )
