import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from rentfold.llm import search
from rentfold.llm.queries import nearest_embeddings
from tests.llm.corpus import sample, add_conflicting_columns


def brute_force_top_k(query_ids, vectors, k):
    results = []
    for query_id in query_ids:
        scores = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), i)
            for i, vector in vectors.items()
            if i != query_id
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


def rows(df):
    return sorted(map(tuple, df.collect()))


def quantise_embeddings(spark, embeddings):
    embeddings_df = spark.createDataFrame(
        list(embeddings.items()), "vec_id long, embedding array<float>"
    )
    vectors = {
        i: [math.floor(256 * float(np.float32(x))) for x in embedding]
        for i, embedding in embeddings.items()
    }
    return (
        embeddings_df.select(
            "vec_id", search.quantise(col("embedding"), 256).alias("vector")
        ),
        vectors,
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in sample(sample_dir, "embeddings")
    }
    assert rows(nearest_embeddings(spark, sample_dir)) == brute_force_top_k(
        [i for i in vectors if i % 50 == 0], vectors, 5
    )


@pytest.mark.parametrize("reach", [2, 300, 10**7])
def test_sharded_blocked_search_with_ties_matches_brute_force(spark, reach):
    matrix = np.random.default_rng(reach).integers(-reach, reach, (900, 6))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist())) | {
        900: [],
        901: [0] * 6,
        902: [reach] * 9,
    }
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    result_df = search.search_top_k(
        df.filter("vec_id % 20 = 0 OR vec_id > 899"),
        df,
        4,
        shard_rows=400,
        block_rows=20,
    )
    assert rows(result_df) == brute_force_top_k(
        [i for i in vectors if i % 20 == 0 or i > 899], vectors, 4
    )


def test_early_termination_skips_lowest_impact_segment():
    vectors = np.random.default_rng(0).integers(-3, 4, (2000, 8))
    vectors[:6, 0] = [300, 299, 298, 297, 296, 295]
    index = search.ImpactIndex(np.arange(2000), vectors)
    index.segments[0] = None
    [(_, ids, scores)] = index.search(
        np.array([0]), np.array([[50, 0, 0, 0, 0, 0, 0, 0]]), 3
    )
    assert (ids.tolist(), scores.tolist()) == ([1, 2, 3], [14950, 14900, 14850])


def test_early_termination_applies_to_dense_random_vectors():
    vectors = np.floor(
        np.random.default_rng(0).normal(0, 32, (search.INDEX_ROWS, 64))
    ).astype(np.int64)
    index = search.ImpactIndex(np.arange(len(vectors)), vectors)
    index.segments[0] = None
    scores = vectors[:50] @ vectors.T
    np.fill_diagonal(scores, -(10**9))
    actual = {
        query_id: ids.tolist()
        for query_id, ids, _ in index.search(np.arange(50), vectors[:50], 5)
    }
    assert actual == dict(enumerate(np.argsort(-scores, kind="stable")[:, :5].tolist()))


def test_score_threshold_carries_across_shard_indexes_and_preserves_ties(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "INDEX_ROWS", 20)
    vectors = dict(
        enumerate(np.random.default_rng(4).integers(-2, 3, (1200, 3)).tolist())
    )
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    assert rows(
        search.search_top_k(df.filter("vec_id % 40 = 0"), df, 5)
    ) == brute_force_top_k(range(0, 1200, 40), vectors, 5)


def test_excludes_invalid_vectors(spark):
    input_rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 0.0]),
        (4, [math.inf, 0.0]),
        (5, [0.5, 1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*input_rows, (None, [1.0, 1.0])], "vec_id long, embedding array<float>"
    )
    vectors_df = add_conflicting_columns(
        embeddings_df.select(
            "vec_id", search.quantise(col("embedding"), 256).alias("vector")
        )
    )
    assert rows(search.search_top_k(vectors_df, vectors_df, 5)) == [
        (0, 1, 5, 256 * 127),
        (5, 1, 0, 256 * 127),
    ]
    assert (
        rows(search.search_top_k(vectors_df, vectors_df.limit(0), 5))
        == rows(search.search_top_k(vectors_df.limit(0), vectors_df, 5))
        == []
    )


@pytest.mark.parametrize("shard_rows", [2, 8192])
def test_supports_large_norm_vectors_as_queries_and_candidates(spark, shard_rows):
    embeddings = {
        i: [*x, 0.0]
        for i, x in enumerate(np.random.default_rng(1).uniform(-1, 1, (20, 3)).tolist())
    }
    embeddings |= {
        20: [2e6, 0.0, 0.0],
        21: [0.5, -3e12],
        22: [1.0, 0.5, 0.25, 3e38],
        23: [2e6, 0.0, 0.0],
    }
    df, vectors = quantise_embeddings(spark, embeddings)
    assert rows(
        search.search_top_k(df, df, 3, shard_rows=shard_rows)
    ) == brute_force_top_k(vectors, vectors, 3)


def test_scores_are_exact_beyond_double_precision(spark):
    vectors = {
        0: [1, 1],
        1: [2**62, 1],
        2: [2**62 + 1, 1],
        3: [2**62, 3],
        4: [-(2**63), 2**63 - 1],
        5: [1, 0],
    }
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    assert rows(
        search.search_top_k(df.filter("vec_id IN (0, 5)"), df, 2)
    ) == brute_force_top_k([0, 5], vectors, 2)


def test_score_overflow_raises_only_within_top_k(spark):
    df, vectors = quantise_embeddings(
        spark, {0: [1.0, -0.001], 1: [-1.0, 0.0], 5: [0.5, 1.0], 6: [3e38, 0.0]}
    )
    assert rows(
        search.search_top_k(df.filter("vec_id = 1"), df, 2, shard_rows=1)
    ) == brute_force_top_k([1], vectors, 2)
    for query_id, k in [(0, 1), (1, 3)]:
        with pytest.raises(
            Exception, match=f"vectors {query_id} and 6 does not fit a long"
        ):
            search.search_top_k(df.filter(col("vec_id") == query_id), df, k).collect()
