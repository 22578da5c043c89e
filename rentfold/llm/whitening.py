"""Embedding whitening using shifted CholeskyQR (Fukaya et al., "Shifted Cholesky QR for computing the QR
factorization of ill-conditioned matrices", 2020).

Eigendecomposition of the covariance matrix loses low-variance directions, because forming the matrix
squares the condition number. Instead, each pass aggregates a Gram matrix whose Cholesky factor brings
the data closer to orthogonal for the next pass. The product of the factors is the R of a QR
decomposition, which has the same singular values as the centred data. Q is never materialized: each task
reapplies the accumulated factors to its rows and emits only matrices sized by the vector dimension.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, size
from pyspark.sql.types import ArrayType

from rentfold.schemas import DOUBLE, build_schema

UNIT_ROUNDOFF = np.finfo(np.float64).eps / 2
# Each shifted pass gains at least three digits, so only zero-variance directions remain after this many.
MAX_PASSES = 6
# A Gram matrix of this dimension takes 512 MB.
MAX_DIMENSIONS = 8192
VALUES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ShiftedMean:
    """Mean stored as `origin` (an input row) plus `offset`, so a large common component cancels exactly."""

    origin: np.ndarray
    offset: np.ndarray

    def blocks(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield the centred vectors as matrices of bounded size."""
        dim = len(self.origin)
        rows = max(1, VALUES_PER_BATCH // max(dim, 1))
        for start in range(0, len(vectors), rows):
            yield _to_matrix(
                vectors.slice(start, rows), dim
            ) - self.origin - self.offset


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model fitted on `count` vectors.

    `components` holds one unit vector per row, in descending order of population variance (divisor `count`).
    """

    count: int
    centre: ShiftedMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    passes: int

    @property
    def explained(self) -> np.ndarray:
        return self.variances / (self.total_variance or 1.0)

    def leading(self, n_components: int) -> "Whitening":
        return replace(
            self,
            components=self.components[:n_components],
            variances=self.variances[:n_components],
        )

    def project(self, centred: np.ndarray) -> np.ndarray:
        return centred @ self.components.T / np.sqrt(self.variances)


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its elements are finite. Never evaluates to null."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def fit_whitening(vectors: DataFrame) -> Whitening:
    """Fit principal components to the `vector` column. The input is scanned repeatedly and should be persisted.

    Null vectors and vectors with null or non-finite elements are ignored. Shorter vectors, including empty
    ones, are zero-padded to the maximum length. Rows are not deduplicated. Zero-variance directions are
    dropped, so empty input or a single vector yields no components. Each component's largest-magnitude
    element is positive; for tied variances, any basis of their subspace may be returned. Other columns
    are not read.
    """
    rows = vectors.select("vector").filter(is_valid_vector(col("vector")))
    count, dim, min_vector = rows.agg(
        F.count("*"), F.max(size("vector")), F.min("vector")
    ).first()
    if not dim:
        return Whitening(
            count,
            ShiftedMean(np.zeros(0), np.zeros(0)),
            np.zeros((0, 0)),
            np.zeros(0),
            0.0,
            0,
        )
    if dim > MAX_DIMENSIONS:
        raise ValueError(
            f"a task cannot hold the Gram matrix of vectors with {dim} entries"
        )

    origin = np.pad(np.array(min_vector, np.float64), (0, dim - len(min_vector)))
    offset_sums = _sum_block_stats(
        rows, ShiftedMean(origin, np.zeros(dim)), lambda block: block.sum(axis=0)
    )
    mean = ShiftedMean(origin, offset_sums / count)

    factors = _orthogonalising_factors(rows, mean, count)
    r_matrix = (
        reduce(lambda acc, factor: factor @ acc, factors)
        if factors
        else np.zeros((dim, dim))
    )
    _, singular_values, components = np.linalg.svd(r_matrix)
    above_tolerance = singular_values > 8 * dim * UNIT_ROUNDOFF * singular_values[0]
    signs = np.sign(components[np.arange(dim), np.abs(components).argmax(axis=1)])
    variances = singular_values**2 / count
    return Whitening(
        count,
        mean,
        (components * signs[:, None])[above_tolerance],
        variances[above_tolerance],
        float(variances.sum()),
        len(factors),
    )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Return `vec_id`, `vector` and `whitened` (one element per component) for each valid vector.

    Vectors are zero-padded or truncated to the model's dimension. Null and duplicate ids are preserved.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = np.concatenate(
                [model.project(block) for block in model.centre.blocks(batch["vector"])]
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * values.shape[1]
            yield batch.append_column(
                "whitened", pa.ListArray.from_arrays(offsets, values.ravel())
            )

    rows = vectors.select("vec_id", "vector").filter(is_valid_vector(col("vector")))
    return rows.mapInArrow(
        transform, build_schema(rows.schema, whitened=ArrayType(DOUBLE))
    )


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    This measures rounding error on the training data and distribution drift on other data.
    Returns 0 if there are no components or no valid vectors.
    """
    n_components = len(model.variances)

    def project_with_intercept(block: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(block)), model.project(block)])

    gram = _compute_gram_matrix(
        vectors.select("vector").filter(is_valid_vector(col("vector"))),
        model.centre,
        project_with_intercept,
        n_components + 1,
    )
    if not n_components or not gram[0, 0]:
        return 0.0
    moments = gram / gram[0, 0]
    return float(
        np.abs(
            moments[1:, 1:]
            - np.outer(moments[0, 1:], moments[0, 1:])
            - np.eye(n_components)
        ).max()
    )


def _orthogonalising_factors(
    rows: DataFrame, mean: ShiftedMean, count: int
) -> list[np.ndarray]:
    """Compute upper triangular factors whose inverses, applied in order, give the centred data orthonormal columns.

    The diagonal shift allows a Gram matrix to be factored however ill-conditioned it is. Once the matrix
    is close to the identity, it is factored without a shift and iteration stops.
    """
    dim, factors = len(mean.origin), []
    identity = np.eye(dim)
    while len(factors) < MAX_PASSES:
        gram = _compute_gram_matrix(
            rows, mean, lambda block: reduce(_solve_triangular, factors, block), dim
        )
        if not gram.any():
            break
        if factors and np.linalg.norm(gram - identity) < 0.5:
            return [*factors, np.linalg.cholesky(gram).T]
        shift = 11 * (math.sqrt(count) + dim + 1) * UNIT_ROUNDOFF * np.trace(gram)
        factors.append(np.linalg.cholesky(gram + shift * identity).T)
    return factors


def _solve_triangular(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """Solve `X @ triangle = rows` for X by recursive block substitution, so the work is matrix multiplication."""
    mid = len(triangle) // 2
    if not mid:
        return rows / triangle[0, 0]
    left = _solve_triangular(rows[:, :mid], triangle[:mid, :mid])
    return np.hstack(
        [
            left,
            _solve_triangular(
                rows[:, mid:] - left @ triangle[:mid, mid:], triangle[mid:, mid:]
            ),
        ]
    )


def _compute_gram_matrix(
    rows: DataFrame,
    mean: ShiftedMean,
    transform_fn: Callable[[np.ndarray], np.ndarray],
    dim: int,
) -> np.ndarray:
    """Compute the Gram matrix after applying `transform_fn` to each block. Only the upper triangle is aggregated."""

    def compute_block_gram(block: np.ndarray) -> np.ndarray:
        transformed = transform_fn(block)
        return (transformed.T @ transformed)[np.triu_indices(dim)]

    gram = np.zeros((dim, dim))
    sums = _sum_block_stats(rows, mean, compute_block_gram)
    if len(sums):
        gram[np.triu_indices(dim)] = sums
    return gram + np.triu(gram, 1).T


def _sum_block_stats(
    rows: DataFrame, mean: ShiftedMean, stats_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `stats_fn` over all centred blocks. Per-partition sums are combined element-wise in a shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            stats_fn(block)
            for batch in batches
            for block in mean.blocks(batch["vector"])
        )
        if np.ndim(total):
            yield pa.record_batch({"entry": np.arange(len(total)), "value": total})

    sums = (
        rows.mapInArrow(sum_partition, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
    )
    return sums.toArrow().sort_by("entry")["value"].to_numpy()


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == dim).all():
        return values.reshape(len(vectors), dim)
    row_idx = np.repeat(np.arange(len(vectors)), lengths)
    col_idx = np.arange(len(values)) - (np.cumsum(lengths) - lengths)[row_idx]
    matrix = np.zeros((len(vectors), dim))
    in_bounds = col_idx < dim
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix
