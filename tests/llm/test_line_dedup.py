import random
from itertools import pairwise
from os.path import commonprefix

import pytest

from rentfold.llm import line_dedup
from rentfold.llm.queries import repeated_lines
from rentfold.sources.scratch import staged_with
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    split,
    add_conflicting_columns,
)


def brute_force_line_dedup(texts, min_lines=8, min_chars=50):
    seen_runs, results = set(), {}
    for doc_id, text in texts:
        lines, removed_indices = (text or "").split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, min(start + min_lines, len(lines)) + 1):
                run = tuple(lines[start:end])
                long_enough = (
                    len(run) == min_lines
                    or sum(len(line) + 1 for line in run) >= min_chars
                )
                if run in seen_runs and (
                    long_enough or (len(run) == 1 and len(split(run[0])) >= 3)
                ):
                    removed_indices.update(range(start, end))
                seen_runs.add(run)
        cleaned_text = (
            None
            if text is None
            else "\n".join(
                line for i, line in enumerate(lines) if i not in removed_indices
            )
        )
        results[doc_id] = (
            cleaned_text,
            len(lines),
            len(removed_indices),
            sum(i - 1 not in removed_indices for i in removed_indices),
        )
    return results


def collect_cleaned_docs(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_matches_brute_force_on_sample(spark, sample_dir):
    assert collect_cleaned_docs(
        repeated_lines(spark, sample_dir)
    ) == brute_force_line_dedup(load_sample_texts(sample_dir))


@pytest.mark.parametrize(("min_lines", "min_chars"), [(8, 50), (3, 1000)])
def test_matches_brute_force_on_low_cardinality_lines(
    spark, configure, min_lines, min_chars
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(min_lines)
    generate_line = lambda: rng.choices(
        ["", "a", "b" * 9, "c" * 30, str(rng.random())], [3, 3, 3, 1, 1]
    )[0]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(generate_line() for _ in range(rng.randint(1, 30)))
            for _ in range(120)
        ),
        "again\n" * 20_000,
    ]
    cleaned_df = line_dedup.delete_repeated_lines(
        add_conflicting_columns(documents(spark, texts)), min_lines, min_chars
    )
    assert collect_cleaned_docs(cleaned_df) == brute_force_line_dedup(
        enumerate(texts), min_lines, min_chars
    )


def test_keeps_only_first_occurrence_of_short_boilerplate_line(spark):
    # The boilerplate is synthetic.
    texts = [
        f"top {i}\nAll rights reserved.\n\nmiddle {i}\nRead more\nend {i}"
        for i in range(40)
    ]
    expected = {
        i: (text.replace("All rights reserved.\n", ""), 6, 1, 1)
        for i, text in enumerate(texts)
    }
    assert collect_cleaned_docs(
        line_dedup.delete_repeated_lines(documents(spark, texts))
    ) == expected | {0: (texts[0], 6, 0, 0)}


def test_matches_brute_force_on_short_lines_with_varying_word_counts(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    lines = ["", "a", " a  b ", "a b c", "a\tb\tc d", "e" * 30, "f g " * 15]
    texts = [
        "\n".join(rng.choices([*lines, f"only in {i}"], k=rng.randint(1, 20)))
        for i in range(120)
    ]
    assert collect_cleaned_docs(
        line_dedup.delete_repeated_lines(documents(spark, texts))
    ) == brute_force_line_dedup(enumerate(texts))


def build_sorted_suffixes(spark, docs):
    rows = [
        (doc, 0, line, rank)
        for doc, line_ids in enumerate(docs)
        for line, rank in enumerate(line_ids)
    ]
    return line_dedup.rank_suffixes(
        spark.createDataFrame(rows, "doc long, stretch long, line long, rank long")
    )


def test_ranks_sort_suffixes_lexicographically(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    line_ids = random.Random(0).choices([1, 2], k=16) * 2
    suffix_order = [
        row.line
        for row in build_sorted_suffixes(spark, [line_ids]).orderBy("ranks").collect()
    ]
    assert suffix_order == sorted(range(32), key=lambda i: line_ids[i:])


def test_suffix_array_and_lcp_match_brute_force(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    shared_run = list(range(10, 50))
    docs = [
        [*shared_run, 1],
        [2, *shared_run, 2],
        [3] * 23,
        *(rng.choices([1, 2], k=rng.randint(1, 20)) for _ in range(30)),
    ]
    first_occurrences = {}
    for doc, line_ids in enumerate(docs):
        for line in range(len(line_ids)):
            first_occurrences.setdefault(tuple(line_ids[line:]), (doc, line))
    sorted_suffixes = sorted(first_occurrences)
    expected_lcp = [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(sorted_suffixes)),
        0,
    ]

    suffix_array = (
        line_dedup.build_suffix_array(build_sorted_suffixes(spark, docs))
        .orderBy("number")
        .collect()
    )
    actual = [
        (tuple(row.earliest), row.common, row.common_after) for row in suffix_array
    ]
    assert actual == list(
        zip(map(first_occurrences.get, sorted_suffixes), expected_lcp, expected_lcp[1:])
    )
    assert ((1, 1), 40, 0) in actual


def compute_lcp_and_rounds(spark, monkeypatch, docs):
    suffixes_df = build_sorted_suffixes(spark, docs)
    staging_calls = []

    def staged_with_spy(*args):
        staging_calls.append(args)
        return staged_with(*args)

    monkeypatch.setattr(line_dedup, "staged_with", staged_with_spy)
    return [
        row.common
        for row in line_dedup.build_suffix_array(suffixes_df)
        .orderBy("number")
        .collect()
    ], len(staging_calls)


def test_lcp_takes_two_rounds_when_suffixes_are_prefixes_of_neighbors(
    spark, monkeypatch
):
    assert compute_lcp_and_rounds(spark, monkeypatch, [[1] * 16]) == (
        list(range(16)),
        2,
    )


def test_lcp_of_hundreds_of_lines_takes_four_rounds(spark, monkeypatch):
    first_run = list(range(10, 310))
    second_run = list(range(400, 600))
    # Cover suffixes that diverge just before the end, far from the end, and at every phase of a period.
    docs = [
        [*first_run, 1],
        [*first_run, 2],
        [*second_run, *[3] * 150],
        [*second_run, *[4] * 90],
        [5, 6, 7] * 70 + [5, 7],
    ]
    sorted_suffixes = sorted(
        {tuple(line_ids[line:]) for line_ids in docs for line in range(len(line_ids))}
    )
    expected_lcp = [0, *(len(commonprefix(pair)) for pair in pairwise(sorted_suffixes))]
    assert compute_lcp_and_rounds(spark, monkeypatch, docs) == (expected_lcp, 4)


def test_reports_long_duplicate_run_once_with_source(spark):
    shared_text = "\n".join(f"line {i}" for i in range(40))
    [run] = line_dedup.find_duplicate_runs(
        documents(spark, [f"first\n{shared_text}", f"a\nb\n{shared_text}\nc"])
    ).collect()
    assert (
        run.doc.doc_id,
        run.first_line,
        run.n_lines,
        run.source.doc.doc_id,
        run.source.line,
    ) == (1, 2, 40, 0, 1)


def test_preserves_columns_and_drops_fully_duplicated_documents(spark):
    text = generate_text(0, 30)
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [
                (1, text),
                (1, text),
                (2, text),
                (3, f"{text}\nnew"),
                (None, text),
                (4, None),
                (5, ""),
            ],
        )
    )
    deduplicated_df = line_dedup.deduplicate_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [
        (row.doc_id, row.text, row.n_chars)
        for row in deduplicated_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (None, text, len(text)),
        (1, text, len(text)),
        (1, text, len(text)),
        (3, "new", 3),
        (4, None, None),
        (5, "", 0),
    ]
    assert line_dedup.deduplicate_lines(documents(spark, [])).count() == 0
