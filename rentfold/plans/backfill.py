"""Backfill after a site redesign by reparsing stored pages for fields the old selectors missed."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct

from rentfold.functions.dates import scrape_date_in
from rentfold.functions.markup import telltale
from rentfold.operators.cards import (
    LISTING_CARDS,
    CardLayout,
    bronze_fields,
    explode_cards,
)
from rentfold.operators.cleaning import get_complete_listings
from rentfold.plans.ingest import parse_latest_pages, filter_planned_pages, ingest
from rentfold.plans.refine import load_current_lookup, write_and_publish_gold, to_gold
from rentfold.schemas import LISTING_COLUMNS, STORED_PAGES_SCHEMA
from rentfold.sources.bronze import (
    find_mismatched_dates,
    read_snapshots,
    list_snapshot_files,
    write_snapshots,
)
from rentfold.sources.lake import Lake
from rentfold.sources.scratch import staged, stage_and_clean_up
from rentfold.sources.silver import SilverTable
from rentfold.sources.tables import read_parquet, table_path

log = logging.getLogger(__name__)

# Maps the usual price selector to the one the site used for a few days.
PRICE_SELECTOR_FALLBACKS = {"div.listing-price": "div.listing-price-v2"}


def repair_lake(
    spark: SparkSession,
    pages_path: str,
    lookup_path: str,
    lake: Lake,
    fallbacks: Mapping[str, str],
) -> DataFrame:
    """Backfill bronze from stored pages, rebuild silver and gold, publish, and return a recovery report.

    `fallbacks` maps each selector to the one to try when it matches nothing. A text search finds the
    affected dates, so only their pages are parsed, and only changed snapshots are overwritten.

    For each bronze date, the report gives `bronze_rows`, `repaired_rows`, `recovered_listings` (new to
    silver and first seen on that date) and how many of those are served. It compares the old and new
    selectors, so a rerun returns the same report whether or not the previous run completed.
    """
    return stage_and_clean_up(
        lambda: _repair_lake(spark, pages_path, lookup_path, lake, fallbacks)
    )


def _repair_lake(
    spark: SparkSession,
    pages_path: str,
    lookup_path: str,
    lake: Lake,
    fallbacks: Mapping[str, str],
) -> DataFrame:
    bronze = read_snapshots(spark, lake.bronze)
    pages = filter_planned_pages(
        read_parquet(spark, pages_path, STORED_PAGES_SCHEMA)
    ).filter(scrape_date_in(list_snapshot_files(bronze)))
    cards = _parse_old_and_new_cards(pages, fallbacks)
    repaired_counts = dict(
        cards.filter("old != new").groupBy("scrape_date").count().collect()
    )
    cards = cards.filter(scrape_date_in(repaired_counts))

    snapshots = cards.select("scrape_date", "new.*")
    if stale_dates := find_mismatched_dates(
        snapshots, bronze.filter(scrape_date_in(repaired_counts))
    ):
        write_snapshots(snapshots.filter(scrape_date_in(stale_dates)), lake.bronze)
        log.info("repaired the snapshots of %s", ", ".join(map(str, stale_dates)))
        bronze = read_snapshots(spark, lake.bronze)

    listings = staged(_compare_old_and_new_listings(bronze, cards, repaired_counts))
    silver = listings.filter(col("added_on").isNotNull())
    SilverTable(spark, lake.silver).replace(silver.drop("was_known"))
    served = write_and_publish_gold(
        to_gold(
            silver.select(*LISTING_COLUMNS), load_current_lookup(spark, lookup_path)
        ),
        lake,
    )

    recovered = silver.filter("NOT was_known").join(
        served, list(LISTING_COLUMNS), "left"
    )
    count_dfs = (
        cards.groupBy("scrape_date").agg(
            count_if(col("old") != col("new")).alias("repaired_rows")
        ),
        recovered.groupBy(col("added_on").alias("scrape_date")).agg(
            count("*").alias("recovered_listings"),
            count("neighborhood").alias("recovered_served"),
        ),
    )
    report = bronze.groupBy("scrape_date").agg(count("*").alias("bronze_rows"))
    for daily_counts in count_dfs:
        report = report.join(daily_counts, "scrape_date", "left")
    return report.fillna(0)


def _parse_old_and_new_cards(
    pages: DataFrame, fallbacks: Mapping[str, str]
) -> DataFrame:
    """Parse the current cards into `old` and `new` bronze fields for each date where a fallback may match."""
    may_match_fallback = (
        col("html").rlike("|".join(map(telltale, fallbacks.values())))
        if fallbacks
        else lit(False)
    )
    candidate_dates = [
        day
        for (day,) in pages.filter(may_match_fallback)
        .select("scrape_date")
        .distinct()
        .collect()
    ]

    old_layout = LISTING_CARDS
    new_layout = LISTING_CARDS.with_fallbacks(fallbacks)
    aliases = {
        name: f"new_{name}"
        for name in old_layout.fields
        if old_layout.fields[name] != new_layout.fields[name]
    }
    parsed, _ = parse_latest_pages(
        pages.filter(scrape_date_in(candidate_dates)),
        _extend_layout(old_layout, new_layout, aliases),
    )
    return explode_cards(parsed, "scrape_date").select(
        "scrape_date",
        struct(*bronze_fields()).alias("old"),
        struct(*bronze_fields(aliases)).alias("new"),
    )


def _extend_layout(
    layout: CardLayout, other: CardLayout, aliases: Mapping[str, str]
) -> CardLayout:
    """Return `layout` extended with aliased fields from `other`, so one pass over a page extracts both."""
    fields = {
        **layout.fields,
        **{alias: other.fields[name] for name, alias in aliases.items()},
    }
    return replace(
        layout,
        fields=fields,
        trimmed=layout.trimmed | {aliases[name] for name in other.trimmed & {*aliases}},
    )


def _compare_old_and_new_listings(
    bronze: DataFrame, cards: DataFrame, repaired_counts: Mapping
) -> DataFrame:
    """Return each listing with its first date in repaired bronze, if any, and whether the old selectors found it."""
    combined = bronze.withColumn(
        "was_known", ~scrape_date_in(repaired_counts)
    ).unionByName(
        cards.select("old.*", lit(True).alias("was_known")), allowMissingColumns=True
    )
    return (
        get_complete_listings(combined, "scrape_date", "was_known")
        .groupBy(*LISTING_COLUMNS)
        .agg(
            F.min("scrape_date").alias("added_on"),
            bool_or("was_known").alias("was_known"),
        )
    )


def redesign_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse cards with the fallback price selector, publish, and return recovery counts per date."""
    pages_path = table_path(data_dir, "stored_pages")
    lookup_path = table_path(data_dir, "geocode_lookup")
    lake = Lake.fresh(spark)
    ingest(spark, pages_path, lake.bronze)
    return repair_lake(spark, pages_path, lookup_path, lake, PRICE_SELECTOR_FALLBACKS)
