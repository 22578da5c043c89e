"""Streaming jobs that deduplicate and aggregate listings from incoming bronze rows.

No watermark is used: a listing can reappear after months, and files can arrive weeks late. Like
silver, the streaming state therefore grows with the number of distinct listings.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    when,
)
from pyspark.sql.types import BooleanType

from rentfold.functions.dates import to_utc_date, week_start
from rentfold.functions.numbers import digits_number, finite_or_null
from rentfold.operators.cleaning import get_complete_listings, filter_with_neighborhood
from rentfold.operators.geocoding import get_located_listings
from rentfold.operators.outliers import GOLD_OUTLIER_COLUMNS, measure
from rentfold.operators.skew import deduplicate_stream
from rentfold.plans.merges import merge_into_silver
from rentfold.reports.dashboard import compute_listing_averages
from rentfold.schemas import GOLD_SCHEMA, SILVER_SCHEMA, build_schema
from rentfold.sources.silver import read_silver
from rentfold.sources.tables import read_table
from rentfold.streaming.runner import StreamFolder, run_available_now, stream_table

FLAGGED_LISTINGS = build_schema(GOLD_SCHEMA, is_outlier=BooleanType())
LATE_AFTER_DAYS = 7


def deduplicate_listings(bronze: DataFrame) -> DataFrame:
    """Return the first occurrence of each complete listing in a bronze stream."""
    return deduplicate_stream(get_complete_listings(bronze))


def append_silver(
    bronze: DataFrame, folder: StreamFolder, silver_path: str | None = None
) -> DataFrame:
    """Merge each batch into a silver table (the `silver` output by default) and return the table.

    The table is the stream's only state, so replaying a batch is idempotent, and a retracted listing
    can be reinserted. The table is bucketed, so only the incoming batch is shuffled.
    """
    silver_path = silver_path or folder.path("silver")
    run_available_now(
        folder.spark,
        folder.each_batch(
            "silver",
            bronze,
            lambda batch_df, _: merge_into_silver(batch_df, silver_path),
        ),
    )
    return read_silver(folder.spark, silver_path).select(*SILVER_SCHEMA.names)


def append_geocoded_listings(
    bronze: DataFrame, lookup_df: DataFrame, served_df: DataFrame, folder: StreamFolder
) -> DataFrame:
    """Append new listings that can be geocoded to the `located` output and return its contents.

    `is_outlier` uses the served table's statistics and checks all gold outlier columns at once.
    """
    reference_df = served_df.filter(
        finite_or_null(col("latitude")).isNotNull()
        & finite_or_null(col("longitude")).isNotNull()
    )
    is_outlier = reduce(
        or_,
        (
            column_stats.flags()
            for column_stats in measure(reference_df, GOLD_OUTLIER_COLUMNS)
        ),
    )

    def geocode_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            geocoded_df = get_located_listings(batch_df, lookup_df).withColumn(
                "is_outlier", is_outlier
            )
            folder.write_batch("located", geocoded_df, batch_id)
        finally:
            batch_df.unpersist()

    run_available_now(
        folder.spark,
        folder.each_batch("located", deduplicate_listings(bronze), geocode_batch),
    )
    return folder.read("located", FLAGGED_LISTINGS)


def update_profiles(bronze: DataFrame, folder: StreamFolder) -> DataFrame:
    """Upsert each neighborhood's averages over its distinct listings into the `profiles` table."""
    listings_df = filter_with_neighborhood(
        deduplicate_listings(bronze.filter(col("address").contains(",")))
    )
    return folder.keep_current(
        "profiles", compute_listing_averages(listings_df), ["neighborhood"]
    )


def update_weekly_rents(bronze: DataFrame, folder: StreamFolder) -> DataFrame:
    """Upsert asking rent statistics per neighborhood and week into `weekly`; route late rows to `late`.

    Lateness is derived from each row's own dates. A watermark would make it depend on batch boundaries.
    """
    is_late = datediff(to_utc_date(col("landed_at")), "scrape_date") > LATE_AFTER_DAYS
    rent = explode(array(digits_number(col("price"))))

    def get_priced_listings(df: DataFrame) -> DataFrame:
        return (
            filter_with_neighborhood(df)
            .withColumn("rent", rent)
            .filter(col("rent").isNotNull())
        )

    on_time_rent = when(~is_late, col("rent"))
    weekly_df = (
        get_priced_listings(bronze)
        .groupBy("neighborhood", week_start(col("scrape_date")).alias("week_start"))
        .agg(
            count(on_time_rent).alias("sightings"),
            F.min(on_time_rent).alias("min_price"),
            avg(on_time_rent).alias("avg_price"),
            F.max(on_time_rent).alias("max_price"),
            count_if(is_late).alias("late_sightings"),
        )
    )
    late_writer = folder.appending(
        "late", get_priced_listings(bronze.filter(is_late)).select(*bronze.columns)
    )
    return folder.keep_current(
        "weekly", weekly_df, ["neighborhood", "week_start"], late_writer
    )


def silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update silver incrementally from incoming bronze files, without reprocessing the history."""
    return append_silver(
        stream_table(spark, data_dir, "raw_listings"), StreamFolder.fresh(spark)
    )


def stream_located_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode new listings as they arrive and flag outliers against the last published table."""
    lookup_df, served_df = (
        read_table(spark, data_dir, name)
        for name in ("geocode_lookup", "served_listings")
    )
    return append_geocoded_listings(
        stream_table(spark, data_dir, "raw_listings"),
        lookup_df,
        served_df,
        StreamFolder.fresh(spark),
    )


def stream_neighborhood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each neighborhood's listing averages as bronze rows arrive."""
    return update_profiles(
        stream_table(spark, data_dir, "raw_listings"), StreamFolder.fresh(spark)
    )


def stream_weekly_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate asking rents per neighborhood and crawl week, excluding rows over a week late."""
    return update_weekly_rents(
        stream_table(spark, data_dir, "raw_listings"), StreamFolder.fresh(spark)
    )
