"""Crawl health reports: missing nights and pages, broken selectors and repeated listings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    sequence,
    size,
    when,
)

from rentfold.functions.dates import to_utc_date
from rentfold.functions.pages import (
    is_successful_fetch,
    is_planned,
    planned_page_numbers,
)
from rentfold.operators.cards import LISTING_CARDS, with_cards
from rentfold.operators.cleaning import get_complete_listings
from rentfold.schemas import LISTING_COLUMNS
from rentfold.sources.tables import read_table

ROTATION_DAYS = 7

# Maps each missing-field metric to the card elements that the field requires.
MISSING_FIELD_CHECKS = {
    "no_price": ["price"],
    "no_total_price": ["total_price"],
    "no_address": ["street", "locality"],
    "no_floor_size": ["floor_size"],
    "no_rooms": ["number_of_rooms"],
    "no_bathrooms": ["number_of_bathrooms"],
}


def compute_page_coverage(pages: DataFrame) -> DataFrame:
    """Return fetch counts and coverage state for each planned or stored page, per search and date."""
    page_keys = ["search_id", "scrape_date", "page_number"]
    stored = pages.select(
        *page_keys, "fetch_id", is_successful_fetch().alias("good")
    ).distinct()
    planned = (
        pages.select("search_id", "scrape_date")
        .distinct()
        .withColumn("page_number", explode(planned_page_numbers(col("scrape_date"))))
    )
    fetch_counts = (
        stored.unionByName(planned, allowMissingColumns=True)
        .groupBy(*page_keys)
        .agg(count("fetch_id").alias("fetches"), count_if("good").alias("good_fetches"))
    )
    state = (
        when(~is_planned(col("scrape_date"), col("page_number")), "unplanned")
        .when(col("fetches") == 0, "missing")
        .when(col("good_fetches") == 0, "failed")
        .otherwise("ok")
    )
    return fetch_counts.withColumn("state", state)


def compute_selector_health(pages: DataFrame) -> DataFrame:
    """Count, per date, the fetches without cards and the cards missing each field.

    A date is `broken` if it has no cards or any field is missing from more than half of them.
    """

    def count_missing(elements: list[str]) -> Column:
        null_predicate = " OR ".join(f"card.{element} IS NULL" for element in elements)
        return size(expr(f"filter(cards, card -> {null_predicate})"))

    parsed = with_cards(pages.select("fetch_id", "scrape_date", "html"), LISTING_CARDS)
    per_fetch = parsed.select(
        "fetch_id",
        "scrape_date",
        size("cards").alias("found"),
        *(
            count_missing(elements).alias(name)
            for name, elements in MISSING_FIELD_CHECKS.items()
        ),
    ).distinct()
    daily = per_fetch.groupBy("scrape_date").agg(
        count("*").alias("fetches"),
        count_if(col("found") == 0).alias("cardless_fetches"),
        F.sum("found").alias("cards"),
        *(F.sum(name).alias(name) for name in MISSING_FIELD_CHECKS),
    )
    return daily.withColumn(
        "broken",
        (col("cards") == 0) | (2 * greatest(*MISSING_FIELD_CHECKS) > col("cards")),
    )


def compute_daily_overlap(bronze: DataFrame) -> DataFrame:
    """Count each date's listings by when they were last seen: never, within the rotation, or earlier.

    Window partitions stay small: one row per date, for either a single listing or the whole crawl.
    """
    observations = get_complete_listings(bronze, "scrape_date").distinct()
    previous_date = lag("scrape_date").over(
        Window.partitionBy(*LISTING_COLUMNS).orderBy("scrape_date")
    )
    gap = col("gap")
    daily = (
        observations.withColumn("gap", datediff("scrape_date", previous_date))
        .groupBy("scrape_date")
        .agg(
            count("*").alias("listings"),
            count_if(gap.isNull()).alias("first_time"),
            count_if(gap < ROTATION_DAYS).alias("same_rotation"),
            count_if(gap >= ROTATION_DAYS).alias("earlier"),
        )
    )
    return daily.withColumn(
        "silver_rows", F.sum("first_time").over(Window.orderBy("scrape_date"))
    )


def compute_freshness(runs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count runs and landed rows for each date from the first run to the last, plus any other date with rows.

    A row is late if it landed after its scrape date in UTC, and so missed that date's refine run.
    `state` is `no_run` or `empty` for a date without rows, `late` if it has late rows, and `ok` otherwise.
    """
    date_range = runs.agg(
        sequence(F.min("scrape_date"), F.max("scrape_date")).alias("dates")
    )
    run_counts = runs.groupBy("scrape_date").agg(
        count("*").alias("runs"),
        count_if(col("state") != "success").alias("failed_runs"),
    )
    delay = datediff(to_utc_date(col("landed_at")), "scrape_date")
    landing_stats = bronze.groupBy("scrape_date").agg(
        count("*").alias("n_rows"),
        count_if(delay > 0).alias("late_rows"),
        F.max(delay).alias("longest_delay_days"),
    )
    state = (
        when(col("late_rows") > 0, "late")
        .when(col("n_rows") > 0, "ok")
        .when(col("runs") > 0, "empty")
        .otherwise("no_run")
    )
    return (
        date_range.select(explode("dates").alias("scrape_date"))
        .join(run_counts, "scrape_date", "left")
        .join(landing_stats, "scrape_date", "full")
        .fillna(0, ["runs", "failed_runs", "n_rows", "late_rows"])
        .withColumn("state", state)
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored pages with the crawl plan to find pages that need refetching or were unplanned."""
    return compute_page_coverage(read_table(spark, data_dir, "stored_pages"))


def selector_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily misses per selector to detect a site redesign or a blocked crawler."""
    return compute_selector_health(read_table(spark, data_dir, "stored_pages"))


def crawl_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each night's overlap with earlier crawls to check that the page rotation works."""
    return compute_daily_overlap(read_table(spark, data_dir, "raw_listings"))


def bronze_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and late-arriving bronze data, which the nightly schedule never backfills automatically."""
    return compute_freshness(
        *(read_table(spark, data_dir, name) for name in ("crawl_runs", "raw_listings"))
    )
