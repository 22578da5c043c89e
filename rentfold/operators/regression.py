"""Least-squares regression from Spark aggregates. Only feature-sized matrices are collected to the driver."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


@dataclass(frozen=True)
class Moments:
    """Column means and the scatter matrix (sums of products of deviations from the means)."""

    rows: int
    means: np.ndarray
    scatter: np.ndarray

    def is_singular(self, num_columns: int | None = None) -> bool:
        """Return whether any of the first `num_columns` columns is constant or collinear with the others."""
        scatter = self.scatter[:num_columns, :num_columns]
        sum_squares = np.diag(scatter)
        if (sum_squares <= 1e-24 * self.rows).any():
            return True
        return (
            np.linalg.eigvalsh(scatter / np.sqrt(np.outer(sum_squares, sum_squares)))[0]
            < 1e-11
        )

    def slopes(self) -> np.ndarray:
        """Return the least-squares coefficients from regressing the last column on the others."""
        xtx = self.scatter[:-1, :-1]
        xty = self.scatter[:-1, -1]
        xtx_inv = (
            np.linalg.pinv(xtx, rcond=1e-10)
            if self.is_singular(-1)
            else np.linalg.inv(xtx)
        )
        return xtx_inv @ xty


def compute_moments(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> Moments:
    """Compute the moments of `columns` in a single pass.

    With `within`, values are centered on their group means. This fits one intercept per group
    (fixed effects) without creating dummy columns.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    stat_exprs = [f"avg({c})" for c in columns] + [
        f"covar_pop({columns[i]}, {columns[j]})" for i, j in pairs
    ]
    group_stats = df.groupBy(*within).agg(
        expr("count(*) AS n"), expr(f"array({', '.join(stat_exprs)}) AS f")
    )
    row_count, *sums = group_stats.selectExpr(
        "sum(n)", *(f"sum(n * f[{index}])" for index in range(len(stat_exprs)))
    ).first()
    sums = np.array([value or 0.0 for value in sums])
    scatter = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums[len(columns) :]):
        scatter[i, j] = scatter[j, i] = value
    return Moments(row_count or 0, sums[: len(columns)] / (row_count or 1), scatter)


def linear_combination(weights: Sequence[float], terms: Sequence[Column]) -> Column:
    return sum((float(weight) * term for weight, term in zip(weights, terms)), lit(0.0))
