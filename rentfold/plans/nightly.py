"""The nightly pipeline: ingest, refine and publish, with a ledger of each night's results.

The ledger stores a hash of each published snapshot's file paths, and silver stores the date on which
each listing was added. A run therefore parses only the snapshots from the earliest changed one onward,
usually just its own. Gold's statistics depend on every row, so geocoding and outlier filtering run
over all of silver, once per run.
"""

import hashlib
import logging
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, greatest, lit

from rentfold.functions.dates import scrape_date_in
from rentfold.operators.cleaning import to_silver_with_added_on
from rentfold.operators.nightly_screens import filter_outliers_by_night
from rentfold.operators.outliers import GOLD_OUTLIER_COLUMNS
from rentfold.operators.remote_calls import RateLimitedService
from rentfold.plans.ingest import EmptyCrawlError, ingest
from rentfold.plans.refine import locate, prepare_lookup, refine, write_and_publish_gold
from rentfold.reports.dashboard import compute_listing_averages
from rentfold.schemas import (
    CRAWL_RUNS_SCHEMA,
    DATE,
    DOUBLE,
    LONG,
    STORED_PAGES_SCHEMA,
    TEXT,
    build_schema,
)
from rentfold.sources import files
from rentfold.sources.bronze import read_snapshots, list_snapshot_files
from rentfold.sources.lake import Lake
from rentfold.sources.scratch import passing_copies, staged
from rentfold.sources.silver import SilverTable
from rentfold.sources.tables import create_small_df, read_parquet, table_path
from rentfold.sources.versioned import SnapshotTable

log = logging.getLogger(__name__)

STORED_LEDGER_SCHEMA = build_schema(
    scrape_date=DATE,
    outcome=TEXT,
    bronze_rows=LONG,
    silver_rows=LONG,
    served_rows=LONG,
    avg_total_price=DOUBLE,
    served_as_of=DATE,
    snapshot=TEXT,
)


@dataclass(frozen=True)
class LedgerEntry:
    """A row of the stored ledger. `snapshot` is a hash of a published night's bronze file paths."""

    scrape_date: date
    outcome: str = "failed"
    bronze_rows: int = 0
    silver_rows: int = 0
    served_rows: int = 0
    avg_total_price: float | None = None
    served_as_of: date | None = None
    snapshot: str | None = None


def run_nights(
    spark: SparkSession,
    pages_path: str,
    lookup_path: str,
    lake: Lake,
    first_date: date = date.min,
    last_date: date = date.max,
    runs_path: str | None = None,
    geocoder: RateLimitedService | None = None,
    tolerant: bool = False,
    allow_empty: bool = False,
) -> DataFrame:
    """Run the pipeline for one night or a date range, and return the lake's stored ledger.

    Dates come from the stored pages and the crawl runs. A night without listing cards is marked as
    failed and changes no layer; the other nights still run. If no night has cards, nothing is published
    and, unless `allow_empty` is set, `EmptyCrawlError` is raised after the ledger is written.

    Each night would overwrite the previous one's layers, so only the last night's are built, after
    ingestion finishes. The ledger still records what each night would have served. Rerunning a past
    date recomputes the entries from that date onward and leaves earlier ones unchanged.
    """
    report = ingest(spark, pages_path, lake.bronze, first_date, last_date)
    ledger = SnapshotTable(spark, lake.ledger, STORED_LEDGER_SCHEMA)
    existing_entries = [LedgerEntry(*row) for row in ledger.read().collect()]
    published = {
        entry.scrape_date: entry for entry in existing_entries if entry.snapshot
    }
    if report.filed:
        with passing_copies():
            published = _sync_downstream_layers(
                spark, published, lookup_path, lake, geocoder, tolerant
            )

    run_dates = {entry.scrape_date for entry in existing_entries}
    if first_date == last_date:
        run_dates.add(first_date)
    else:
        crawl_dates = _collect_scrape_dates(
            read_parquet(spark, pages_path, STORED_PAGES_SCHEMA)
        )
        crawl_dates |= (
            _collect_scrape_dates(read_parquet(spark, runs_path, CRAWL_RUNS_SCHEMA))
            if runs_path
            else set()
        )
        run_dates |= {day for day in crawl_dates if first_date <= day <= last_date}
    ledger.replace(
        create_small_df(
            spark,
            map(asdict, _with_failed_nights(published, run_dates)),
            STORED_LEDGER_SCHEMA,
        )
    )
    if not report.filed and not allow_empty:
        raise EmptyCrawlError(f"no cards from {first_date} to {last_date}")
    return ledger.read().drop("snapshot")


def _sync_downstream_layers(
    spark: SparkSession,
    published: Mapping[date, LedgerEntry],
    lookup_path: str,
    lake: Lake,
    geocoder: RateLimitedService | None,
    tolerant: bool,
) -> dict[date, LedgerEntry]:
    """Sync silver, gold and the serving table with bronze, and return a ledger entry per snapshot date."""
    bronze = read_snapshots(spark, lake.bronze)
    silver = SilverTable(spark, lake.silver)
    snapshot_hashes = {
        day: _hash_paths(paths)
        for day, paths in sorted(list_snapshot_files(bronze).items())
    }
    days = list(snapshot_hashes)
    unchanged = _get_unchanged_nights(published, snapshot_hashes)[: len(days) - 1]
    silver_counts = _update_silver(silver, bronze, days, len(unchanged))
    if silver_counts[: len(unchanged)] != [entry.silver_rows for entry in unchanged]:
        log.warning("%s is not as the ledger left it, and is rebuilt", silver.folder)
        unchanged, silver_counts = [], _update_silver(silver, bronze, days, 0)

    pending_days = days[len(unchanged) :]
    listings = silver.read()
    first_night = greatest(
        array_position(lit(pending_days), col("added_on")) - 1, lit(0)
    ).cast("int")
    indexed_listings = listings.withColumn("first_night", first_night).drop("added_on")
    lookup = prepare_lookup(listings, lookup_path, lake, geocoder, tolerant)
    located = staged(locate(indexed_listings, lookup, tolerant, lake.unmatched))
    nightly_stats, gold = filter_outliers_by_night(
        located, len(pending_days), GOLD_OUTLIER_COLUMNS, "total_price"
    )
    write_and_publish_gold(gold.drop("first_night"), lake)

    bronze_counts = dict(
        bronze.filter(scrape_date_in(pending_days))
        .groupBy("scrape_date")
        .count()
        .collect()
    )
    new_entries = [
        LedgerEntry(
            day,
            "published",
            bronze_counts.get(day, 0),
            silver_count,
            stats.rows,
            stats.mean,
            day,
            snapshot_hashes[day],
        )
        for day, silver_count, stats in zip(
            pending_days, silver_counts[len(unchanged) :], nightly_stats
        )
    ]
    return {entry.scrape_date: entry for entry in unchanged + new_entries}


def _get_unchanged_nights(
    published: Mapping[date, LedgerEntry], snapshot_hashes: Mapping[date, str]
) -> list[LedgerEntry]:
    """Return the published entries before the first date whose snapshot was added, replaced or deleted."""
    days = sorted({*published, *snapshot_hashes})
    unchanged_days = takewhile(
        lambda day: day in published
        and published[day].snapshot == snapshot_hashes.get(day),
        days,
    )
    return [published[day] for day in unchanged_days]


def _update_silver(
    silver: SilverTable, bronze: DataFrame, days: list[date], num_unchanged: int
) -> list[int]:
    """Reload the snapshots after the first `num_unchanged` days, and return silver's cumulative row count per day.

    Returns an empty list if any silver row has an `added_on` outside `days`, as happens after a
    full rebuild, which does not set that column.
    """
    new_listings = to_silver_with_added_on(
        bronze.filter(scrape_date_in(days[num_unchanged:]))
    )
    if num_unchanged:
        silver.delete_where(col("added_on") > days[num_unchanged - 1])
        silver.add(new_listings)
    else:
        silver.replace(staged(new_listings))
    daily_counts = dict(silver.read().groupBy("added_on").count().collect())
    return (
        list(accumulate(daily_counts.get(day, 0) for day in days))
        if daily_counts.keys() <= set(days)
        else []
    )


def _with_failed_nights(
    published: Mapping[date, LedgerEntry], run_dates: Iterable[date]
) -> list[LedgerEntry]:
    """Build the full ledger, marking unpublished nights as failed and forward-filling their silver and serving stats."""
    ledger, latest = [], LedgerEntry(date.min)
    for day in sorted({*run_dates, *published}):
        latest = published.get(day) or replace(
            latest, scrape_date=day, outcome="failed", bronze_rows=0, snapshot=None
        )
        ledger.append(latest)
    return ledger


def _hash_paths(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()


def _collect_scrape_dates(table: DataFrame) -> set[date]:
    return {day for (day,) in table.select("scrape_date").distinct().collect()}


def nightly_pages_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on the stored pages and return listing averages per neighborhood."""
    lake = Lake.fresh(spark)
    files.make_folder(spark, lake.bronze)
    ingest(spark, table_path(data_dir, "stored_pages"), lake.bronze)
    return compute_listing_averages(
        refine(spark, lake.bronze, table_path(data_dir, "geocode_lookup"), lake)
    )


def nightly_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all nights into a new lake and return each night's outcome and serving stats."""
    pages_path, lookup_path, runs_path = (
        table_path(data_dir, name)
        for name in ("stored_pages", "geocode_lookup", "crawl_runs")
    )
    return run_nights(
        spark,
        pages_path,
        lookup_path,
        Lake.fresh(spark),
        runs_path=runs_path,
        allow_empty=True,
    )
