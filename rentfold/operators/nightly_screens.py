"""Gold outlier filters as of every night in a history, computed in one pass per filter instead of per night.

A row is present from the night it was first seen. Almost every row passes a filter on either all
or few of the later nights, so rows are grouped by the nights on which they pass, and only the
group-level moments are aggregated into each of those nights.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    var_pop,
    when,
)

from rentfold.operators.outliers import ZSCORE_THRESHOLD, ZScoreFilter

EMPTY_RANGE = (math.inf, -math.inf)


def filter_outliers_by_night(
    df: DataFrame, num_nights: int, columns: Sequence[str], stats_column: str
) -> tuple[list[ZScoreFilter], DataFrame]:
    """Return nightly statistics of `stats_column` after outlier removal, and the last night's filtered rows.

    `df` must be a materialized table with a zero-based `first_night` index on each row.
    """
    bounds, sample_row = {}, df.head()
    # Shift by a value from the data before squaring, to avoid catastrophic cancellation on coordinates.
    origins = {
        column: sample_row[column] if sample_row else 0
        for column in {*columns, stats_column}
    }
    for column in columns:
        filters = _compute_nightly_stats(
            df, num_nights, column, origins[column], bounds
        )
        bounds[column] = [
            z_filter.bounds if z_filter.has_spread else EMPTY_RANGE
            for z_filter in filters
        ]
    return _compute_nightly_stats(
        df, num_nights, stats_column, origins[stats_column], bounds
    ), df.filter(_is_within_bounds(bounds, lit(num_nights - 1)))


def _compute_nightly_stats(
    df: DataFrame,
    num_nights: int,
    column: str,
    origin: float,
    bounds: dict[str, list[tuple[float, float]]],
) -> list[ZScoreFilter]:
    first_night = col("first_night")
    active_nights = sequence(first_night, lit(num_nights - 1))
    tightest_bounds = {
        name: list(accumulate(ranges[::-1], _intersect_ranges))[::-1]
        for name, ranges in bounds.items()
    }
    passing_nights = when(
        ~_is_within_bounds(tightest_bounds, first_night),
        F.filter(active_nights, lambda night: _is_within_bounds(bounds, night)),
    )
    group_stats = df.groupBy(first_night, passing_nights.alias("kept_on")).agg(
        count("*").alias("n"),
        avg(column).alias("mean"),
        var_pop(column).alias("variance"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )
    offset = col("mean") - origin
    nightly_totals = (
        group_stats.withColumn("night", explode(coalesce("kept_on", active_nights)))
        .groupBy("night")
        .agg(
            F.sum("n"),
            F.sum(col("n") * col("mean")),
            F.sum(col("n") * offset),
            F.sum(col("n") * (col("variance") + offset**2)),
            F.min("low"),
            F.max("high"),
        )
    )
    filters = [
        ZScoreFilter(column, ZSCORE_THRESHOLD, 0, None, None, None, None)
    ] * num_nights
    for (
        night,
        n,
        total,
        sum_offsets,
        sum_squares,
        low,
        high,
    ) in nightly_totals.collect():
        stddev = (
            math.sqrt(max(sum_squares - sum_offsets**2 / n, 0) / (n - 1))
            if low != high
            else 0.0
        )
        filters[night] = ZScoreFilter(
            column, ZSCORE_THRESHOLD, n, total / n, stddev, low, high
        )
    return filters


def _intersect_ranges(
    a: tuple[float, float], b: tuple[float, float]
) -> tuple[float, float]:
    return max(a[0], b[0]), min(a[1], b[1])


def _is_within_bounds(
    bounds: dict[str, list[tuple[float, float]]], night: Column
) -> Column:
    def get_bound(ranges: list[tuple[float, float]], index: int) -> Column:
        return expr(
            f"array({', '.join(f'double({str(pair[index])!r})' for pair in ranges)})"
        )[night]

    return reduce(
        and_,
        (
            col(name).between(get_bound(ranges, 0), get_bound(ranges, 1))
            for name, ranges in bounds.items()
        ),
        lit(True),
    )
