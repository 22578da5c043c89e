import random
from itertools import combinations

import numpy as np
import pytest

from rentfold.llm import near_dedup, set_sketch
from rentfold.llm.near_dedup import (
    SimilarityConfig,
    find_near_duplicates,
    remove_near_duplicates,
)
from rentfold.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    load_sample_texts,
    split,
    add_conflicting_columns,
)


def brute_force_near_dedup(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts:
        words = split(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            left
            and components[left_id] != components[right_id]
            and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
        ):
            if 5 * len(left & right) >= 4 * len(left | right):
                min_id, max_id = sorted((components[left_id], components[right_id]))
                components = {
                    doc_id: min_id if component_id == max_id else component_id
                    for doc_id, component_id in components.items()
                }
    return {
        doc_id: (len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    }


def collect_duplicate_groups(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_matches_brute_force_on_sample(spark, sample_dir):
    assert collect_duplicate_groups(
        near_duplicate_groups(spark, sample_dir)
    ) == brute_force_near_dedup(load_sample_texts(sample_dir), 2)


@pytest.mark.parametrize(("words_each", "tile_rows"), [(2, 4), (5, 256)])
def test_matches_brute_force_on_clusters_transitive_chains_and_near_misses(
    spark, words_each, tile_rows
):
    rng = random.Random(words_each)

    def mutate_text(text, num_edits):
        words = split(text)
        for i in rng.sample(range(len(words)), num_edits):
            words[i] = str(rng.random())
        return " ".join(words)

    texts = [
        mutate_text(generate_text(seed, 200), rng.randint(0, 30 // words_each))
        for seed in (1, 2)
        for _ in range(70)
    ]
    chain = [generate_text(3, 200)]
    while len(chain) < 40:
        chain.append(mutate_text(chain[-1], 16 // words_each))
    texts += [
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "a b",
        "A\tB",
        "b a",
        generate_text(4, 60_000),
        generate_text(4, 59_000),
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicates(
        add_conflicting_columns(documents(spark, texts)),
        SimilarityConfig(words_each),
        tile_rows,
    )
    assert collect_duplicate_groups(groups_df) == brute_force_near_dedup(
        enumerate(texts), words_each
    )


def page(number, unique_word_count):
    """Build a synthetic page from a shared 170-word template followed by words unique to the page."""
    return " ".join(
        [
            *(f"t{i}" for i in range(170)),
            *(f"p{number}w{i}" for i in range(unique_word_count)),
        ]
    )


def test_pages_sharing_only_a_template_are_not_compared(spark, monkeypatch):
    original_cells = near_dedup._cells
    captured_cells = []
    monkeypatch.setattr(
        near_dedup,
        "_cells",
        lambda *args: captured_cells.append(original_cells(*args))
        or captured_cells[-1],
    )
    texts = [*(page(i, 30) for i in range(3000)), page(7, 29)]
    groups_df = find_near_duplicates(documents(spark, texts))
    assert [
        (row.doc_id, row.component_id) for row in groups_df.filter("NOT kept").collect()
    ] == [(3000, 7)]
    assert captured_cells[0].count() < len(texts)


def test_matches_brute_force_when_many_pages_share_a_template(spark):
    rng = random.Random(0)
    unique_word_counts = [
        *(rng.randint(22, 45) for _ in range(150)),
        21,
        20,
        20,
        12,
        11,
    ]
    texts = [page(i, count) for i, count in enumerate(unique_word_counts)]
    expected = brute_force_near_dedup(enumerate(texts), 5)
    assert 20 < sum(is_kept for _, _, is_kept in expected.values()) < 130
    assert (
        collect_duplicate_groups(
            find_near_duplicates(documents(spark, texts), tile_rows=8)
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(101)]
    texts = [" ".join(words), " ".join(words[:81]), " ".join(words[21:])]
    assert [
        row.component_id
        for row in find_near_duplicates(documents(spark, texts), SimilarityConfig(2))
        .orderBy("doc_id")
        .collect()
    ] == [0, 0, 2]


def test_sketches_merge_and_estimate_jaccard_similarity():
    elements = np.random.default_rng(0).integers(0, 2**64, (200, 1000), np.uint64)
    left_sketches, right_sketches = (
        np.array([set_sketch.sketch(row[subset]) for row in elements])
        for subset in (slice(0, 950), slice(150, 1000))
    )
    assert (
        set_sketch.merge(left_sketches, right_sketches)
        == [set_sketch.sketch(row) for row in elements]
    ).all()
    estimates = set_sketch.estimate_jaccard(
        left_sketches, right_sketches, np.full(200, 950), np.full(200, 850)
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < (left_sketches == right_sketches).mean(axis=1).std() < 0.03


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(0, 100)
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [
                (5, text),
                (5, text),
                (5, "less"),
                (7, text + " more"),
                (None, text),
                (8, None),
                (9, None),
            ],
        )
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and [
        row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()
    ] == [None, 5, 5, 5, 8, 9]
    assert find_near_duplicates(documents(spark, [])).count() == 0
