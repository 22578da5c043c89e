import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rentfold.llm.queries import repeated_substrings
from rentfold.llm.substring_dedup import deduplicate_substrings
from rentfold.llm.suffix_sorting import compute_lcp_array, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)


def brute_force_substring_dedup(texts, length):
    seen, results = set(), {}
    for doc_id, text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + length,
                    )
                )
            seen.add(data[start : start + length])
        deduplicated = b"".join(
            data[a:b]
            for (_, a), (b, _) in zip([(0, 0), *spans], [*spans, (len(data), 0)])
        )
        results[doc_id] = (len(data), [(a, b - a) for a, b in spans], deduplicated)
    return results


def collect_dedup_results(df):
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    }


@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=80), st.integers(1, 90))
def test_two_stage_suffix_sort_matches_naive_sort(text, depth):
    data = np.array(text, np.uint8)
    suffix_array = sort_suffixes(data, depth)
    prefixes = [(text + [0] * depth)[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    assert compute_lcp_array(data, suffix_array, depth).tolist()[1:] == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = {
        doc_id: (
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in brute_force_substring_dedup(
            load_sample_texts(sample_dir), 100
        ).items()
    }
    assert {
        row[0]: tuple(row[1:])
        for row in repeated_substrings(spark, sample_dir).collect()
    } == expected


@pytest.mark.parametrize(
    ("length", "crowded_pieces"),
    [(100, 10**6), (100, 3), (17, 10**6), (17, 20), (3, 50)],
)
def test_overlapping_periodic_and_skewed_input_matches_brute_force(
    spark, length, crowded_pieces
):
    rng = random.Random(length)
    parts = [generate_text(seed, rng.randint(2, 30)) for seed in range(12)] + [
        "é" * 60,
        "ab" * 70,
        "\x00" * 101,
        "abcdefg" * 16,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * length,
        "y" * (length + 1),
        *("".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(150)),
    ]
    texts += ["".join(rng.choices("01", k=3000)), generate_text(99, 40_000) * 2]
    result_df = deduplicate_substrings(
        add_conflicting_columns(documents(spark, texts)), length, crowded_pieces
    )
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(
        enumerate(texts), length
    )


def test_passage_shared_by_all_documents_matches_brute_force(spark, configure):
    configure("spark.sql.shuffle.partitions", "32")
    passage = generate_text(0, 25)
    texts = [f"{i * 7919} {passage} {i}" for i in range(1500)]
    assert collect_dedup_results(
        deduplicate_substrings(documents(spark, texts))
    ) == brute_force_substring_dedup(enumerate(texts), 100)


def test_deduplicates_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3000")
    rng = random.Random(1)
    texts = ["".join(rng.choices("abc", k=2000)) for _ in range(100)]
    assert collect_dedup_results(
        deduplicate_substrings(documents(spark, texts), 12)
    ) == brute_force_substring_dedup(enumerate(texts), 12)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(0, 40)
    rows = (
        deduplicate_substrings(
            documents(spark, [(-5, text), (-5, text), (2, text), (None, text)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, bytes(row.kept).decode()) for row in rows] == [
        (None, text),
        (-5, text),
        (-5, text),
        (2, ""),
    ]
    assert deduplicate_substrings(documents(spark, [])).count() == 0
