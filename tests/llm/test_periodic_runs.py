"""Test periodic run detection against a brute-force search of all periods. The repetitive texts are synthetic."""

import hashlib
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from rentfold.llm import periodic_runs, queries
from rentfold.llm.ntt import PRIMES, Convolution
from rentfold.llm.periodic_runs import RepetitionThresholds, find_periodic_runs
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    split,
    add_conflicting_columns,
)


def every_run(
    words: list[str], min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Find all runs by brute force, each at its smallest period, which divides any other that repeats four times."""
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, ends = (
            np.flatnonzero(match_mask[1:] != match_mask[:-1]).reshape(-1, 2).T
        )
        long_enough = ends + period - starts >= max(min_words, min_repeats * period)
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: list[str], runs: list[tuple]) -> str:
    removed_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in removed_indices)


def summary(words: list[str]) -> tuple:
    runs = every_run(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    hash_inputs = "".join("{},{},{}\n".format(*run) for run in runs), collapsed(
        words, runs
    )
    return (
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
    )


def found(spark, texts: list, **options) -> list[tuple]:
    rows = sorted(
        collect_rows(
            find_periodic_runs(
                add_conflicting_columns(documents(spark, texts)), **options
            )
        ),
        key=lambda row: row[0],
    )
    return [
        (word_count, [tuple(run.values()) for run in runs], text)
        for _, word_count, runs, text in rows
    ]


def expected(texts: list, *thresholds: int) -> list[tuple]:
    return [
        (len(words), runs := every_run(words, *thresholds), collapsed(words, runs))
        for words in map(split, texts)
    ]


def generate_nested_repeats(rng: Random, depth: int) -> list[str]:
    """Generate randomly truncated nested repeats over three words, so runs overlap and fall near the thresholds."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    length = len(unit) * rng.randint(3, 6) + rng.randint(-1, 1)
    return (
        rng.choices("abc", k=rng.randrange(3))
        + (unit * 7)[:length]
        + rng.choices("abc", k=rng.randrange(3))
    )


@pytest.mark.parametrize("prime", PRIMES)
@pytest.mark.parametrize("size", [1, 2, 8, 64])
def test_convolution_is_exact(prime, size):
    a, b = np.random.default_rng(size).integers(
        prime - 1000, prime, (2, size, 3), np.uint64
    )
    expected_sums = [
        [
            sum(int(a[j, c]) * int(b[(i - j) % size, c]) for j in range(size)) % prime
            for c in range(3)
        ]
        for i in range(size)
    ]
    assert Convolution(size, prime)(a, b).tolist() == expected_sums


def test_sum_divisible_by_only_one_prime_is_not_a_recurrence():
    x, y = next(
        (x, round(y))
        for x in range(1, 44_000)
        if (y := (PRIMES[0] - x * x) ** 0.5).is_integer()
    )
    word_ids = periodic_runs._WordIds(np.array([0, 0, x, y]))
    search_args = (np.array([0]), np.array([4]), 2, range(2, 3))
    assert (
        word_ids.zeros(*search_args, PRIMES[0]).all()
        and not word_ids.recurrences(*search_args).any()
    )


@pytest.mark.parametrize("limits", [(4, 6), (4, 1), (5, 20)])
def test_detects_nested_and_overlapping_runs(spark, limits):
    texts = [
        " ".join(generate_nested_repeats(Random(seed), 1 + seed % 4))
        for seed in range(600)
    ]
    assert found(spark, texts, repetition=RepetitionThresholds(*limits)) == expected(
        texts, *limits
    )


def test_detects_exactly_four_repeats_at_every_period_and_offset(spark):
    texts = [
        " ".join(
            [
                *(f"x{n}" for n in range(offset)),
                *([*"a" * (period - 1), "b"] * 4)[: 4 * period - trim_count],
                *suffix,
            ]
        )
        for period in [*range(2, 19), 31, 32, 33]
        for offset in range(2 * period + 2)
        for trim_count, suffix in ((0, []), (0, ["y", "z"]), (1, []))
    ]
    assert found(spark, texts) == expected(texts)


def test_runs_do_not_cross_document_boundaries(spark):
    texts = ["a b a b a b"] * 9 + ["a a a a a"] * 9 + ["a a a a a a"] * 9
    assert [runs for _, runs, _ in found(spark, texts)] == [[]] * 18 + [[(0, 6, 1)]] * 9


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(spark):
    texts = [*EDGE_CASE_TEXTS, "é\t😀\n" * 4, "A a " * 3]
    assert found(spark, texts) == expected(texts)
    runs_df = find_periodic_runs(
        documents(spark, [(None, "x " * 7), (1, "y " * 6), (1, "y " * 6)])
    )
    assert_same_rows(
        runs_df.select("doc_id", "collapsed"), [(None, "x"), (1, "y"), (1, "y")]
    )
    assert found(spark, []) == []


def test_handles_very_long_texts(spark):
    passage = " ".join(f"w{n}" for n in range(40_000))
    texts = [
        "a " * 200_000,
        f"start {passage} {passage} {passage} {passage} end",
        ("a " * 29_999 + "b ") * 4,
    ]
    inner_runs = [(start, 29_999, 1) for start in range(0, 120_000, 30_000)]
    assert found(spark, texts) == [
        (200_000, [(0, 200_000, 1)], "a"),
        (160_002, [(1, 160_000, 40_000)], f"start {passage} end"),
        (120_000, [inner_runs[0], (0, 120_000, 30_000), *inner_runs[1:]], "a b"),
    ]


def test_summary_reports_first_run_when_repeat_counts_tie(spark):
    texts = [
        f"{'a b ' * 6}{generate_text(1, 9)} {'c ' * 6}",
        f"{'a b c ' * 6}a x {'d e ' * 6}d",
        None,
    ]
    expected_rows = [
        (doc_id, *summary(split(text))) for doc_id, text in enumerate(texts)
    ]
    assert [row[2:6] for row in expected_rows] == [
        (0, 12, 2, 6000),
        (20, 13, 2, 6500),
        (None,) * 4,
    ]
    assert_same_rows(queries.summarize_runs(documents(spark, texts)), expected_rows)


def test_matches_brute_force_on_sample(spark, sample_dir):
    expected_rows = [
        (doc_id, *summary(split(text)))
        for doc_id, text in load_sample_texts(sample_dir)
    ]
    assert_same_rows(queries.document_runs(spark, sample_dir), expected_rows)


def test_rejects_min_repeats_below_four():
    with pytest.raises(ValueError):
        RepetitionThresholds(min_repeats=3)
