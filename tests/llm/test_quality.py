import math
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import lit

from rentfold.llm import quality
from rentfold.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample,
    load_sample_texts,
    split,
    add_conflicting_columns,
)


def counts(text):
    words = split(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split(line)]
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        base_failed,
    )


def collect_quality_counts(df):
    return {
        row[0]: tuple(row[1:])
        for row in df.select("doc_id", *quality.COUNT_COLUMNS, "base_failed").collect()
    }


@pytest.fixture(scope="module")
def judged(spark, sample_dir):
    return document_quality(spark, sample_dir).cache()


def test_counts_match_brute_force_on_sample(judged, sample_dir):
    assert collect_quality_counts(judged) == {
        doc_id: counts(text) for doc_id, text in load_sample_texts(sample_dir)
    }


def distance(observed_counts, reference_percentages):
    pairs = [
        (count / sum(observed_counts), percentage / 100)
        for count, percentage in zip(observed_counts, reference_percentages)
    ]
    return math.sqrt(
        max(
            0.0,
            sum(x * math.log2(2 * x / (p + q)) for p, q in pairs for x in (p, q) if x)
            / 2,
        )
    )


def test_distances_and_filter_decisions_match_brute_force_on_sample(judged, sample_dir):
    rows_by_id = {row.doc_id: row for row in judged.collect()}
    thresholds = quality.QualityThresholds()
    profiles = quality.LANGUAGE_PROFILES
    patterns = [
        f"[{quality.LETTERS}]",
        r"[\x20\x09-\x0D]",
        *quality.CHAR_CLASS_PATTERNS.values(),
    ]
    for document in sample(sample_dir):
        text, row = document["text"], rows_by_id[document["doc_id"]]
        if row.base_failed or document["lang"] not in profiles:
            continue
        class_counts = [len(regex.findall(pattern, text)) for pattern in patterns]
        term_counts = Counter(
            filter(None, regex.split(quality.NON_WORD_PATTERN, text.lower()))
        )
        class_distances, word_distances = [], []
        for profile in profiles.values():
            common_word_counts = [term_counts[word] for word in profile.common_words]
            percentages = profile.common_words.values()
            class_distances.append(
                distance(
                    [*class_counts, len(text) - sum(class_counts)], profile.classes
                )
            )
            histogram = [
                *common_word_counts,
                term_counts.total() - sum(common_word_counts),
            ]
            word_distances.append(
                distance(histogram, [*percentages, 100 - sum(percentages)])
                if term_counts
                else 1.0
            )
        assert (row.class_distance, row.word_distance) == pytest.approx(
            (min(class_distances), min(word_distances))
        )
        sampling_bias_factor = 1 / (8 * math.log(2))
        assert row.kept == (
            min(class_distances) ** 2
            <= thresholds.class_distance**2
            + len(class_counts) * sampling_bias_factor / len(text)
            and min(word_distances) ** 2
            <= thresholds.word_distance**2
            + len(common_word_counts)
            * sampling_bias_factor
            / max(term_counts.total(), 1)
        )


def test_filter_decisions_agree_with_labels(judged, sample_dir):
    rows_by_id = {row.doc_id: row for row in judged.collect()}
    labeled_rows = [
        (row["quality"], rows_by_id[row["doc_id"]])
        for row in sample(sample_dir, "labels")
    ]
    high_quality_decisions = [
        row.kept for label, row in labeled_rows if label and not row.base_failed
    ]
    low_quality_decisions = [
        row.kept for label, row in labeled_rows if not label and not row.base_failed
    ]
    assert sum(high_quality_decisions) >= 0.99 * len(high_quality_decisions)
    assert sum(low_quality_decisions) <= 0.1 * len(low_quality_decisions)
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())


def test_counts_match_brute_force_on_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c\nq\n\n \nq\nq",
        "#1 <b> $5 a|b",
        generate_text(1, 120_000),
        "la la " * 40_000,
    ]
    assert collect_quality_counts(
        quality.evaluate_quality(add_conflicting_columns(documents(spark, texts)))
    ) == dict(enumerate(map(counts, texts)))


def test_each_rule_reports_rejection_reason(spark):
    text = generate_text(2, 400)
    keywords = " ".join(word for word in split(text.lower()) if len(word) > 5)
    texts = [
        text,
        generate_text(3, 49),
        text + " " + text,
        text.upper(),
        text.replace(" ", "### "),
        keywords,
    ]
    reasons = [
        row.reason
        for row in quality.evaluate_quality(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert reasons == [
        None,
        "short",
        "repetitive",
        "characters",
        "characters",
        "common_words",
    ]


def test_skips_distance_checks_for_short_texts_and_unknown_languages(spark):
    keywords = " ".join(
        word for word in split(generate_text(2, 400).lower()) if len(word) > 5
    )
    rows = [
        (0, "TOO SHORT", "en"),
        (1, keywords, "fi"),
        (2, keywords, None),
        (None, generate_text(4, 80), "de"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    actual = {
        row.doc_id: row
        for row in quality.evaluate_quality(
            docs_df, limits=quality.QualityThresholds(min_words=1)
        ).collect()
    }
    assert (actual[0].class_distance, actual[0].word_distance, actual[0].kept) == (
        None,
        None,
        True,
    )
    assert (
        actual[1].word_distance,
        actual[1].kept,
        actual[2].kept,
        actual[None].kept,
    ) == (None, True, False, True)


def test_distance_matches_jensen_shannon_formula(spark):
    p, q = [0.5, 0.5, 0.0], [0.1, 0.6, 0.3]
    divergence = (
        sum(x * math.log2(2 * x / (a + b)) for a, b in zip(p, q) for x in (a, b) if x)
        / 2
    )
    actual = (
        spark.range(1)
        .select(quality.jensen_shannon_distance(lit([4, 4, 0]), lit(8), [10, 60, 30]))
        .first()[0]
    )
    assert actual == pytest.approx(math.sqrt(divergence))


def test_fits_language_profiles_from_high_quality_text(spark):
    profiles = quality.fit_language_profiles(
        documents(spark, [generate_text(seed, 500) for seed in range(20)] + [None]),
        common_words=5,
    )
    assert list(profiles) == ["en"] and sum(profiles["en"].classes) == pytest.approx(
        100
    )
    assert set(profiles["en"].common_words) >= {"the", "of", "and", "to"}
    held_out_df = quality.evaluate_quality(
        documents(spark, [generate_text(99, 500), generate_text(99, 500).upper()]),
        profiles,
    )
    assert [row.kept for row in held_out_df.orderBy("doc_id").collect()] == [
        True,
        False,
    ]


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs_df = add_conflicting_columns(
        documents(
            spark, [(1, generate_text(5, 90)), (1, generate_text(5, 90)), (2, None)]
        )
    )
    assert (
        quality.filter_quality_documents(docs_df).collect()
        == docs_df.filter("doc_id = 1").collect()
    )
    assert quality.evaluate_quality(documents(spark, [])).count() == 0
