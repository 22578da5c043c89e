from collections import Counter

import numpy as np
import pytest

from rentfold.llm import mixing
from rentfold.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample,
    split,
    add_conflicting_columns,
)


def redistribute_capped_targets(sizes, weights, total):
    """Cap each target at twice its source's size, redistributing the excess until none exceeds its cap."""
    capped = set()
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = total - sum(2 * sizes[source] for source in capped)
        targets = {source: 2 * sizes[source] for source in capped} | {
            source: remaining * weights[source] / sum(weights[s] for s in uncapped)
            for source in uncapped
        }
        over_cap = {
            source for source in uncapped if targets[source] > 2 * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


def test_every_source_meets_target_on_sample(spark, sample_dir):
    sizes = Counter()
    for row in sample(sample_dir):
        sizes[row["source"]] += len(split(row["text"]))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = redistribute_capped_targets(sizes, weights, 1.5 * sum(sizes.values()))
    sampled_words = Counter()
    for row in source_mix(spark, sample_dir).collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)


def test_shard_allocation_is_exact_and_matches_random_shuffle_variance():
    quotas = np.array([4000, 0, 1500, 500, 1])
    offsets, counts = map(
        np.array,
        zip(
            *(
                mixing.allocate_shard_blocks(quotas, shard, 61, seed=3)
                for shard in range(61)
            )
        ),
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == np.cumsum(counts, axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1
    assert counts[:, 0].std() == pytest.approx(np.sqrt(6001 / 61 * 2 / 9), rel=0.3)


def test_shard_allocation_above_a_billion_blocks_is_exact_and_matches_random_shuffle_variance():
    quotas = np.array([20 * 10**9, 0, 10 * 10**9, 7])
    offsets, counts = map(
        np.array,
        zip(
            *(
                mixing.allocate_shard_blocks(quotas, shard, 400, seed=3)
                for shard in range(400)
            )
        ),
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == np.cumsum(counts, axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1 and counts.min() >= 0
    first_shard_counts = [
        mixing.allocate_shard_blocks(quotas, 0, 2, seed)[1][0] for seed in range(400)
    ]
    assert np.std(first_shard_counts) == pytest.approx(
        np.sqrt(15e9 * 2 / 9 / 2), rel=0.12
    )


def test_samples_planned_row_for_duplicate_id_and_accepts_null_source(spark):
    docs_df = documents(
        spark, [(1, "a b c", None), (1, "x" * 50, "unweighted"), (2, "d e f", "web")]
    )
    sampled_rows = mixing.mix(docs_df, {None: 2, "web": 1}, volume=1.5).collect()
    assert sorted((row.text, row.source or "") for row in sampled_rows) == [
        ("a b c", "")
    ] * 2 + [("d e f", "web")]


def test_schedule_is_independent_of_partitioning(spark, configure):
    docs_df = documents(
        spark,
        [
            (i, generate_text(i, 5 + i % 40), ["hot", "hot", "b", None][i % 4])
            for i in range(300)
        ],
    )
    collect_schedule = lambda df: sorted(
        mixing.plan_mix(
            df, mixing.cyclic_weights(5, 2, 1), 1.5, block_words=50, shard_blocks=8
        )[1].collect()
    )
    schedule = collect_schedule(docs_df)
    configure("spark.sql.shuffle.partitions", "3")
    assert collect_schedule(docs_df.repartition(5)) == schedule
    assert len({(row.doc_id, row.epoch) for row in schedule}) == len(schedule)
    shard_sizes = Counter(row.shard for row in schedule)
    assert len(shard_sizes) > 20 and {
        (row.shard, row.position) for row in schedule
    } == {(shard, i) for shard, size in shard_sizes.items() for i in range(size)}


def test_mixed_rows_are_full_documents_or_prefixes(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000), generate_text(2, 30)]
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [
                *enumerate(texts),
                (9, texts[9]),
                (9, "short"),
                (None, "no id"),
                (20, "unweighted", "other"),
            ],
        )
    )
    mixed_df = mixing.mix(docs_df, {"web": 1}, volume=1.25)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns
    assert sum(len(split(row.text)) for row in rows) == round(
        1.25 * (sum(len(split(text)) for text in texts) + 1)
    )
    assert all(
        texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in rows
    )
    assert all(
        row.text == texts[row.doc_id]
        for row in mixing.mix(
            docs_df, {"web": 1}, volume=1.25, cut_last=False
        ).collect()
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    members_df, schedule_df = mixing.plan_mix(
        documents(spark, texts), mixing.cyclic_weights(1)
    )
    assert [(row.size, row.target) for row in members_df.collect()] == [(0, 0.0)] * len(
        texts
    )
    assert schedule_df.count() == 0
