"""Approximate reports built from small mergeable sketches to avoid rescanning the full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    trunc,
    when,
    xxhash64,
)

from rentfold.functions.dates import format_month
from rentfold.functions.numbers import digits_number
from rentfold.operators.cleaning import get_complete_listings, filter_with_neighborhood
from rentfold.schemas import LISTING_COLUMNS
from rentfold.sources.scratch import new_output_path
from rentfold.sources.tables import read_table, replace_table

DEFAULT_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# A KLL sketch of this size has a rank error of about 0.15 percentage points.
QUANTILE_SKETCH_SIZE = 2048
# A HyperLogLog sketch with 2^14 registers has about 0.8% error and uses less space at low cardinality.
DISTINCT_SKETCH_BITS = 14


def _explode_period_rollup(period: Column) -> Column:
    return explode(array(period, lit("all"))).alias("period")


def build_daily_price_sketches(bronze: DataFrame) -> DataFrame:
    """Count the parseable prices for each date and build a KLL sketch of their distribution."""
    price = explode(array(digits_number(col("price")))).alias("price")
    prices = bronze.select("scrape_date", price).filter(col("price").isNotNull())
    return prices.groupBy("scrape_date").agg(
        count("*").alias("n_values"),
        kll_sketch_agg_bigint("price", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )


def estimate_price_quantiles(
    sketches: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Estimate monthly and overall (`all`) percentiles by merging the output of `build_daily_price_sketches`."""
    merged = (
        sketches.select("*", _explode_period_rollup(format_month(col("scrape_date"))))
        .groupBy("period")
        .agg(
            F.sum("n_values").alias("n_values"),
            kll_merge_agg_bigint("sketch").alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    return merged.select("period", "n_values", posexplode(quantiles)).select(
        "period",
        get(lit(list(percentiles)), "pos").alias("pct"),
        "n_values",
        col("col").cast("int").alias("price"),
    )


def build_monthly_listing_sketches(bronze: DataFrame) -> DataFrame:
    """Count observations and build a HyperLogLog sketch of the listings per neighborhood and month."""
    listings = filter_with_neighborhood(get_complete_listings(bronze, "scrape_date"))
    monthly = listings.groupBy(
        "neighborhood", trunc("scrape_date", "month").alias("month_start")
    )
    return monthly.agg(
        count("*").alias("sightings"),
        hll_sketch_agg(xxhash64(*LISTING_COLUMNS), DISTINCT_SKETCH_BITS).alias(
            "sketch"
        ),
    )


def estimate_distinct_listings(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and overall (`all`) distinct listing counts per neighborhood.

    To restrict `all` to a range of months, filter the output of `build_monthly_listing_sketches` first.
    """
    period_sketches = sketches.select(
        "*", _explode_period_rollup(format_month(col("month_start")))
    )
    return period_sketches.groupBy("neighborhood", "period").agg(
        F.sum("sightings").alias("sightings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_listings"),
    )


def find_frequent_addresses(df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find addresses that account for at least `min_support` of the rows, without shuffling all the others.

    The first pass finds at most 2 / `min_support` candidates, with no false negatives. The second
    counts the candidates exactly and aggregates all other addresses into one group.
    """
    addresses = df.filter(col("address").isNotNull()).select(
        "address", xxhash64("address").alias("hash")
    )
    candidate_hashes = addresses.freqItems(["hash"], min_support / 2).first()[0] or [0]
    is_candidate = expr(
        f"hash IN ({', '.join(f'{value}L' for value in candidate_hashes)})"
    )
    counts = addresses.groupBy(
        when(is_candidate, col("address")).alias("address")
    ).count()
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "address", col("count").alias("approx_rows"), total.alias("total_rows")
    ).filter(
        col("address").isNotNull()
        & (col("approx_rows") / col("total_rows") >= min_support)
    )


def approx_rent_quantiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily price sketches and use them to estimate monthly and overall rent percentiles."""
    sketches = build_daily_price_sketches(read_table(spark, data_dir, "raw_listings"))
    return estimate_price_quantiles(
        replace_table(sketches, output or new_output_path(spark, "price-sketches"))
    )


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly listing sketches and use them to estimate distinct listings per neighborhood."""
    sketches = build_monthly_listing_sketches(
        read_table(spark, data_dir, "raw_listings")
    )
    return estimate_distinct_listings(
        replace_table(sketches, output or new_output_path(spark, "listing-sketches"))
    )


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent addresses in bronze, such as placeholders and generic values that distort the map."""
    return find_frequent_addresses(read_table(spark, data_dir, "raw_listings"))
