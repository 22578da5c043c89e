"""Outlier screening reports: filter statistics, removed listings and missed outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from rentfold.operators.geocoding import get_located_listings
from rentfold.operators.ordered import compute_medians
from rentfold.operators.outliers import (
    GOLD_OUTLIER_COLUMNS,
    ZSCORE_THRESHOLD,
    fit_outlier_filters,
    fit_until_stable,
    measure,
    remove_outliers,
)
from rentfold.operators.skew import find_hot_keys, salted_join
from rentfold.schemas import LISTING_COLUMNS, NUMERIC_COLUMNS
from rentfold.sources.scratch import staged
from rentfold.sources.tables import read_table

GOLD_UNFILTERED_COLUMNS = ("price", "number_of_rooms", "number_of_bathrooms")
# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_STDDEV = 1.4826


def _typed_literal(value, data_type: str, name: str) -> Column:
    return lit(value).cast(data_type).alias(name)


def profile_columns(
    listings: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute each integer column's mean, stddev, min, max and count of values beyond 3 standard deviations."""
    profiles = (
        struct(
            lit(outlier_filter.column).alias("column_name"),
            count("*").alias("n_rows"),
            _typed_literal(outlier_filter.mean, "double", "mean"),
            _typed_literal(outlier_filter.stddev, "double", "stddev"),
            _typed_literal(outlier_filter.lowest, "int", "min_value"),
            _typed_literal(outlier_filter.highest, "int", "max_value"),
            count_if(outlier_filter.flags()).alias("beyond_3_sd"),
        )
        for outlier_filter in measure(listings, columns)
    )
    return listings.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def find_outlier_listings(
    located: DataFrame, columns: Sequence[str] = GOLD_OUTLIER_COLUMNS
) -> DataFrame:
    """Return the listings removed as outliers, each with the first filter it fails."""
    removal_reasons = (
        when(
            ~outlier_filter.keeps(),
            struct(
                lit(outlier_filter.column).alias("removed_by"),
                col(outlier_filter.column).cast("double").alias("screened_value"),
                _typed_literal(outlier_filter.mean, "double", "mean"),
                _typed_literal(outlier_filter.stddev, "double", "stddev"),
                outlier_filter.z_score().alias("z_score"),
            ),
        )
        for outlier_filter in fit_outlier_filters(located, columns)
    )
    annotated = located.withColumn("verdict", coalesce(*removal_reasons))
    return annotated.filter(col("verdict").isNotNull()).select(
        *LISTING_COLUMNS, "verdict.*"
    )


def with_removal_rounds(
    located: DataFrame, columns: Sequence[str] = GOLD_OUTLIER_COLUMNS
) -> DataFrame:
    """Refit the filters until convergence and label each listing with the round and column that remove it, if any."""
    null_reason_sql = "CAST(NULL AS STRUCT<removed_in_round: INT, removed_by: STRING>)"
    when_clauses = " ".join(
        f"WHEN `{outlier_filter.column}` NOT BETWEEN {outlier_filter.bounds[0]!r}D AND {outlier_filter.bounds[1]!r}D "
        f"THEN struct({round_no} AS removed_in_round, '{outlier_filter.column}' AS removed_by)"
        for round_no, outlier_filter in fit_until_stable(located, columns)
    )
    annotated = located.withColumn(
        "verdict", expr(f"CASE {when_clauses} END" if when_clauses else null_reason_sql)
    )
    return annotated.select(*LISTING_COLUMNS, "verdict.*")


def find_local_outliers(
    listings: DataFrame, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Return listings whose rent per square metre is far from their neighborhood's median.

    Uses a robust z-score based on the median absolute deviation, which outliers cannot inflate.
    """
    keys = ["neighborhood"]
    rents = listings.filter(col("floor_size") > 0).select(
        *LISTING_COLUMNS, *keys, (col("price") / col("floor_size")).alias("rent_per_m2")
    )
    hot_keys = find_hot_keys(rents, keys)
    medians = staged(
        compute_medians(rents, keys, {"median_rent_per_m2": col("rent_per_m2")}).drop(
            "n_rows"
        )
    )
    residual = col("rent_per_m2") - col("median_rent_per_m2")
    median_deviations = compute_medians(
        salted_join(rents, medians, keys, hot=hot_keys),
        keys,
        {"deviation": F.abs(residual)},
    )

    neighborhood_stats = medians.join(
        median_deviations.filter(col("deviation") > 0), keys
    )
    robust_z = try_divide(residual, MAD_TO_STDDEV * col("deviation"))
    scored = salted_join(rents, neighborhood_stats, keys, hot=hot_keys).withColumn(
        "robust_z", robust_z
    )
    return scored.filter(F.abs("robust_z") > threshold).select(
        *rents.columns, "median_rent_per_m2", "robust_z"
    )


def _stage_located_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    silver, lookup = (
        read_table(spark, data_dir, name)
        for name in ("silver_archive", "geocode_lookup")
    )
    return staged(get_located_listings(silver, lookup).drop("neighborhood"))


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the statistics used for outlier filtering on silver's five numeric columns."""
    return profile_columns(read_table(spark, data_dir, "silver_archive"))


def zscore_filter(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = GOLD_UNFILTERED_COLUMNS,
    threshold: float = ZSCORE_THRESHOLD,
) -> DataFrame:
    """Apply additional z-score filters to the served listings, by default on rent, rooms and bathrooms."""
    return remove_outliers(
        read_table(spark, data_dir, "served_listings"), columns, threshold
    )


def outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the removal reason for each geocoded listing excluded from gold."""
    return find_outlier_listings(_stage_located_archive(spark, data_dir))


def zscore_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat gold's outlier filters until convergence, so extreme outliers cannot mask milder ones."""
    return with_removal_rounds(_stage_located_archive(spark, data_dir))


def neighborhood_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report served listings that pass the city-wide filters but are rent outliers in their neighborhood."""
    return find_local_outliers(read_table(spark, data_dir, "served_listings"))
