"""Test whitening against an in-memory singular value decomposition (SVD) of the full dataset."""

import math

import numpy as np
import pytest
from pyspark.sql.types import StructType

from rentfold.llm import queries
from rentfold.llm.whitening import fit_whitening, identity_error, whiten
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import sample, add_conflicting_columns
from tests.rows import make_df, write_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_EMBEDDINGS = [
    None,
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
]


def table(spark, vectors):
    rows = enumerate(vectors.tolist() if isinstance(vectors, np.ndarray) else vectors)
    return add_conflicting_columns(
        make_df(spark, rows, "vec_id long, vector array<double>").repartition(3)
    )


def compute_expected_rows(embeddings: list[tuple]) -> list[tuple]:
    valid = [
        (vec_id, v)
        for vec_id, v in embeddings
        if v is not None and all(c is not None and math.isfinite(c) for c in v)
    ]
    dim = max(len(v) for _, v in valid)
    quantised = [
        (vec_id, tuple(math.floor(256 * c) for c in v) + (0,) * (dim - len(v)))
        for vec_id, v in valid
    ]
    distinct_vectors = sorted({x for _, x in quantised})
    count = len(distinct_vectors)
    sums = [sum(column) for column in zip(*distinct_vectors)]

    def center_and_scale(x: tuple) -> list[int]:
        return [count * entry - total for entry, total in zip(x, sums)]

    _, singular_values, components = np.linalg.svd(
        np.array(list(map(center_and_scale, distinct_vectors)), float) / count,
        full_matrices=False,
    )
    rows = []
    for k in np.flatnonzero(singular_values[:4] > 1e-9 * singular_values[0]).tolist():
        component = components[k] * np.sign(
            components[k][np.abs(components[k]).argmax()]
        )
        for vec_id, x in quantised:
            squared_norm = sum(
                deviation * deviation for deviation in center_and_scale(x)
            )
            value = float(
                np.array(center_and_scale(x), float)
                @ component
                / math.sqrt(count)
                / singular_values[k]
            )
            explained_variance_ratio = float(
                singular_values[k] ** 2 / (singular_values**2).sum()
            )
            rows.append(
                (
                    vec_id,
                    k + 1,
                    count,
                    squared_norm if squared_norm < 2**63 else None,
                    value,
                    explained_variance_ratio,
                )
            )
    return rows


def assert_query_matches_expected(
    spark, data_dir: str, embeddings: list[tuple]
) -> None:
    actual = collect_rows(queries.whitened_embeddings(spark, data_dir))
    assert_same_rows([row[:-1] for row in actual], compute_expected_rows(embeddings))
    assert all(row[-1] < 1e-12 for row in actual)


def test_sample_data_matches_reference_svd(spark, sample_dir):
    embeddings = [
        (row["vec_id"], row["embedding"]) for row in sample(sample_dir, "embeddings")
    ]
    assert_query_matches_expected(spark, sample_dir, embeddings)


@pytest.mark.parametrize(
    "vectors",
    [
        [
            *INVALID_EMBEDDINGS,
            *[[1.0, 0.5, 7.0]] * 3,
            [1.001, 0.5, 7.0],
            [-0.001, 3.0, 7.0],
            [2.0, -1.0, 7.0],
            [5.0, 5.0, 7.0],
        ],
        [[], [1.0], [0.5, 2.0], [3.0, 1.0, -2.0, 0.25, 9.0]],
        [[2.0**40, 0.0], [0.0, 2.0**39], [-(2.0**40), -(2.0**39)], [0.0, 0.0]],
        [[0.25, 0.5]] * 3,
    ],
    ids=["copies and a constant", "ragged", "beyond a long", "one vector"],
)
def test_handles_edge_case_embeddings(spark, tmp_path, vectors):
    embeddings = [*enumerate(vectors), (None, vectors[-1]), (0, vectors[-1])]
    write_rows(
        tmp_path / "embeddings.parquet",
        embeddings,
        StructType.fromDDL(EMBEDDINGS_SCHEMA),
    )
    assert_query_matches_expected(spark, str(tmp_path), embeddings)


@pytest.mark.parametrize(
    "vectors", [[], [*INVALID_EMBEDDINGS, []]], ids=["empty", "nothing to fit"]
)
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, vectors):
    write_rows(
        tmp_path / "embeddings.parquet",
        enumerate(vectors),
        StructType.fromDDL(EMBEDDINGS_SCHEMA),
    )
    assert collect_rows(queries.whitened_embeddings(spark, str(tmp_path))) == []


def test_recovers_low_variance_components_when_covariance_is_ill_conditioned(spark):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(600, 12))
    singular_values = np.logspace(0, -11, 12)
    vectors = (
        np.linalg.qr(noise - noise.mean(axis=0))[0]
        * singular_values
        @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    )
    variances = singular_values**2 / len(vectors)
    assert not np.allclose(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1],
        variances,
        rtol=0.5,
        atol=0,
    )

    model = fit_whitening(table(spark, vectors))
    assert model.passes >= 3
    np.testing.assert_allclose(model.variances, variances, rtol=1e-4)
    assert identity_error(table(spark, vectors), model) < 1e-4


def test_preserves_precision_with_large_mean_offset(spark):
    base_vectors = np.random.default_rng(2).integers(-9, 9, (300, 5)).astype(float)
    model = fit_whitening(
        table(spark, [*INVALID_EMBEDDINGS, *(base_vectors + 2.0**50).tolist()])
    )
    assert (model.count, model.passes) == (300, 2)
    np.testing.assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(base_vectors.T, bias=True))[::-1],
        rtol=1e-12,
    )

    whitened = np.array(
        [
            row[2]
            for row in collect_rows(whiten(table(spark, base_vectors + 2.0**50), model))
        ]
    )
    np.testing.assert_allclose(whitened.T @ whitened / 300, np.eye(5), atol=1e-12)
    assert identity_error(
        table(spark, 2 * base_vectors + 2.0**50), model
    ) == pytest.approx(3)
