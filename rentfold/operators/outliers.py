"""Z-score outlier filters, applied sequentially by column.

Each filter is fitted on the rows that passed the previous filters, so an extreme rent cannot mask
an unusual floor size. Fitting a filter takes one aggregation over the filtered columns; only the
summary statistics are collected to the driver, where they become literals in a predicate.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, lit

from rentfold.sources.scratch import staged, staged_with

log = logging.getLogger(__name__)

# Columns filtered in the gold layer, in order, and the threshold in sample standard deviations.
GOLD_OUTLIER_COLUMNS = ("total_price", "latitude", "longitude", "floor_size")
ZSCORE_THRESHOLD = 3.0

# Retains values exactly on a bound, regardless of the order in which partitions were summed.
_TOLERANCE_FACTOR = 1 + 1e-12
# Iterative fitting treats rows within this fraction of the threshold as inliers, until a bound excludes one.
CORE_SHARE = 0.6

ColumnBounds = dict[str, tuple[float, float]]


@dataclass(frozen=True)
class ZScoreFilter:
    """A z-score filter for one column, with the statistics of the rows it was fitted on."""

    column: str
    threshold: float
    rows: int
    mean: float | None
    stddev: float | None
    lowest: float | None
    highest: float | None

    @property
    def has_spread(self) -> bool:
        return bool(self.stddev) and math.isfinite(self.stddev)

    @property
    def bounds(self) -> tuple[float, float]:
        max_deviation = self.threshold * self.stddev * _TOLERANCE_FACTOR
        return self.mean - max_deviation, self.mean + max_deviation

    @property
    def finds_outliers(self) -> bool:
        """Whether any row used for fitting lies outside the bounds."""
        return self.has_spread and (
            self.lowest < self.bounds[0] or self.highest > self.bounds[1]
        )

    def keeps(self) -> Column:
        """Return a predicate for rows that pass. Without spread the z-score is undefined, so no row passes."""
        return col(self.column).between(*self.bounds) if self.has_spread else lit(False)

    def flags(self) -> Column:
        """Return a predicate for outliers. Without spread, no row is flagged."""
        return ~self.keeps() if self.has_spread else lit(False)

    def z_score(self) -> Column:
        if not self.has_spread:
            return lit(None).cast("double")
        return (col(self.column) - self.mean) / self.stddev


def measure(
    df: DataFrame, columns: Sequence[str], threshold: float = ZSCORE_THRESHOLD
) -> list[ZScoreFilter]:
    """Fit an independent filter for each column over the same rows, in a single pass."""
    return _filters_from_stats(
        df.select(_build_stats_expr(columns)).first()[0], columns, threshold
    )


def _build_stats_expr(columns: Sequence[str], only: str | None = None) -> Column:
    """Build an aggregate of the row count and per-column statistics, optionally limited by the SQL predicate `only`."""
    count_arg, *values = (
        f"if({only}, {value}, NULL)" if only else value
        for value in ("1", *(f"`{c}`" for c in columns))
    )
    stat_exprs = (
        f"struct(avg({value}), stddev_samp({value}), min({value}), max({value}))"
        for value in values
    )
    return expr(f"struct(count({count_arg}), {', '.join(stat_exprs)})")


def _filters_from_stats(
    stats: Sequence, columns: Sequence[str], threshold: float
) -> list[ZScoreFilter]:
    row_count, *column_stats = stats
    return [
        ZScoreFilter(
            column,
            threshold,
            row_count,
            mean,
            0.0 if stddev and low == high else stddev,
            low,
            high,
        )
        for column, (mean, stddev, low, high) in zip(columns, column_stats)
    ]


def fit_outlier_filters(
    df: DataFrame, columns: Sequence[str], threshold: float = ZSCORE_THRESHOLD
) -> list[ZScoreFilter]:
    """Fit one filter per column, sequentially. `df` is scanned once per column, so it should be materialized."""
    return _fit_filters(df, columns, threshold, measured=[])


def stage_and_fit(
    df: DataFrame, columns: Sequence[str], threshold: float = ZSCORE_THRESHOLD
) -> tuple[DataFrame, list[ZScoreFilter]]:
    """Return a staged copy of `df` and its filters, as in `fit_outlier_filters`. The first is fitted during the write."""
    staged_df, stats = staged_with(df, _build_stats_expr(columns[:1]))
    return staged_df, _fit_filters(
        staged_df,
        columns,
        threshold,
        _filters_from_stats(stats, columns[:1], threshold),
    )


def _fit_filters(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float,
    measured: list[ZScoreFilter],
) -> list[ZScoreFilter]:
    filters = []
    for index, column in enumerate(columns):
        [z_filter] = measured[index : index + 1] or measure(df, [column], threshold)
        if z_filter.rows and not z_filter.has_spread:
            log.warning(
                "%s has no spread, so its screen drops all %d rows",
                column,
                z_filter.rows,
            )
        filters.append(z_filter)
        df = df.filter(z_filter.keeps())
    return filters


def apply_outlier_filters(df: DataFrame, filters: Sequence[ZScoreFilter]) -> DataFrame:
    for z_filter in filters:
        df = df.filter(z_filter.keeps())
    return df


def remove_outliers(
    df: DataFrame, columns: Sequence[str], threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Return the rows within `threshold` standard deviations of the mean, filtering each column in order."""
    return apply_outlier_filters(df, fit_outlier_filters(df, columns, threshold))


def fit_until_stable(
    df: DataFrame, columns: Sequence[str], threshold: float = ZSCORE_THRESHOLD
) -> list[tuple[int, ZScoreFilter]]:
    """Refit filters until no outliers remain. Return (iteration, filter) for each filter that removed rows.

    The min and max show whether a filter removes anything, and the remaining rows are always defined
    by a bounding box. A full scan aggregates the core rows and stages the tails, so later filters read
    only the tails, until a bound cuts into the core. The columns must not contain nulls.
    """
    applied_filters = []
    bounds = {}
    core_stats = None
    tails_df = None
    current_filters = measure(df, columns, threshold)
    iteration = 0
    while any(z_filter.finds_outliers for z_filter in current_filters):
        iteration += 1
        for index in range(len(columns)):
            z_filter = current_filters[index]
            if not z_filter.finds_outliers:
                continue
            applied_filters.append((iteration, z_filter))
            low, high = z_filter.bounds
            bounds[z_filter.column] = max(low, z_filter.lowest), min(
                high, z_filter.highest
            )
            if not core_stats or _excludes_core_rows(bounds, core_stats):
                core_stats, tails_df = _split_core_and_tails(
                    df.select(*columns).filter(_build_bounds_predicate(bounds)),
                    current_filters,
                )
            current_filters = list(
                map(
                    _merge_stats,
                    core_stats,
                    measure(
                        tails_df.filter(_build_bounds_predicate(bounds)),
                        columns,
                        threshold,
                    ),
                )
            )
    return applied_filters


def _build_bounds_predicate(bounds: ColumnBounds) -> str:
    return " AND ".join(
        f"`{c}` BETWEEN {low!r}D AND {high!r}D" for c, (low, high) in bounds.items()
    )


def _excludes_core_rows(bounds: ColumnBounds, core_stats: list[ZScoreFilter]) -> bool:
    bounded_stats = (
        (s, *bounds[s.column]) for s in core_stats if s.rows and s.column in bounds
    )
    return any(s.lowest < low or s.highest > high for s, low, high in bounded_stats)


def _split_core_and_tails(
    df: DataFrame, filters: list[ZScoreFilter]
) -> tuple[list[ZScoreFilter], DataFrame]:
    max_deviations = {
        f: CORE_SHARE * f.threshold * f.stddev for f in filters if f.has_spread
    }
    in_core = _build_bounds_predicate(
        {
            f.column: (f.mean - deviation, f.mean + deviation)
            for f, deviation in max_deviations.items()
        }
    )
    observation = Observation()
    tails_df = staged(
        df.observe(
            observation, _build_stats_expr(df.columns, only=in_core).alias("core")
        ).filter(f"NOT ({in_core})")
    )
    return (
        _filters_from_stats(observation.get["core"], df.columns, filters[0].threshold),
        tails_df,
    )


def _merge_stats(a: ZScoreFilter, b: ZScoreFilter) -> ZScoreFilter:
    """Combine the statistics of two disjoint sets of rows."""
    if not a.rows or not b.rows:
        return a if a.rows else b
    row_count = a.rows + b.rows
    delta = b.mean - a.mean
    sum_squares = (
        sum((s.stddev or 0.0) ** 2 * (s.rows - 1) for s in (a, b))
        + delta**2 * a.rows * b.rows / row_count
    )
    low = min(a.lowest, b.lowest)
    high = max(a.highest, b.highest)
    stddev = math.sqrt(sum_squares / (row_count - 1)) if low != high else 0.0
    return ZScoreFilter(
        a.column,
        a.threshold,
        row_count,
        a.mean + delta * b.rows / row_count,
        stddev,
        low,
        high,
    )
