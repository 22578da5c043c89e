"""Nightly ingestion of stored search pages into daily bronze snapshots."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from rentfold.functions.dates import lookup_by_scrape_date, scrape_date_in
from rentfold.functions.pages import is_planned, build_page_url, planned_page_numbers
from rentfold.operators.cards import (
    LISTING_CARDS,
    CardLayout,
    bronze_fields,
    explode_cards,
    with_cards,
)
from rentfold.schemas import LISTING_COLUMNS, STORED_PAGES_SCHEMA
from rentfold.sources.bronze import read_snapshots, write_snapshots
from rentfold.sources.lake import Lake
from rentfold.sources.scratch import passing_copies, staged, staged_with
from rentfold.sources.tables import read_parquet, read_table, table_path

log = logging.getLogger(__name__)

SEARCH_URL = "https://rentals.example/aluguel/?pagina={page}&onde=Porto%20Quel%C3%BAvia"


class EmptyCrawlError(RuntimeError):
    """A date's pages contained no cards, for example because the site blocked the crawler."""


@dataclass(frozen=True)
class IngestReport:
    """The source run ID of each date's snapshot, and the dates skipped for having no cards."""

    filed: dict[date, int]
    refused: list[date]


def plan_pages(runs: DataFrame, url_template: str = SEARCH_URL) -> DataFrame:
    """Return the ten pages to fetch per `scrape_date`, substituting the page number for `{page}` in the URL."""
    page_number = explode(planned_page_numbers(col("scrape_date")))
    pages = runs.select("scrape_date").distinct().withColumn("page_number", page_number)
    return pages.withColumn(
        "url", build_page_url(lit(url_template), col("page_number"))
    )


def filter_planned_pages(pages: DataFrame) -> DataFrame:
    """Keep the pages within their date's planned range. The range is computed, so no join is needed."""
    return pages.filter(is_planned(col("scrape_date"), col("page_number")))


def parse_latest_pages(
    pages: DataFrame, layout: CardLayout = LISTING_CARDS
) -> tuple[DataFrame, IngestReport]:
    """Return `scrape_date` and `cards` per fetch of each date's latest run with cards, and a report of the runs used.

    The latest runs of all dates are parsed together. An older run is parsed only if the newer ones had no cards.
    """
    pages = pages.select("fetch_id", "run_id", "scrape_date", "html")
    pending_runs = dict(
        pages.groupBy("scrape_date").agg(sort_array(collect_set("run_id"))).collect()
    )
    selected_runs, parsed_batches = {}, []
    while candidate_runs := {
        day: run_ids.pop()
        for day, run_ids in pending_runs.items()
        if run_ids and day not in selected_runs
    }:
        # The date and run ID list filters are redundant, but they are pushed down to the Parquet reader.
        run_filter = (
            scrape_date_in(candidate_runs)
            & col("run_id").isin(*set(candidate_runs.values()))
            & (col("run_id") == lookup_by_scrape_date(candidate_runs))
        )
        parsed, dates_with_cards = staged_with(
            _parse_nonempty_pages(pages.filter(run_filter), layout),
            collect_set("scrape_date"),
        )
        selected_runs |= {day: candidate_runs[day] for day in dates_with_cards}
        parsed_batches.append(parsed)
    report = IngestReport(
        filed=dict(sorted(selected_runs.items())),
        refused=sorted(pending_runs.keys() - selected_runs.keys()),
    )
    return (
        reduce(
            DataFrame.union,
            parsed_batches or [_parse_nonempty_pages(pages.limit(0), layout)],
        ),
        report,
    )


def _parse_nonempty_pages(pages: DataFrame, layout: CardLayout) -> DataFrame:
    parsed = with_cards(pages.drop("run_id"), layout, key="fetch_id")
    return parsed.filter(size("cards") > 0).select("scrape_date", "cards")


def ingest(
    spark: SparkSession,
    pages_path: str,
    bronze_path: str,
    first_date: date = date.min,
    last_date: date = date.max,
    strict: bool = False,
) -> IngestReport:
    """Write a snapshot for each date in the range from its latest run with cards.

    A date without cards is skipped and keeps its existing snapshot. With `strict`, this raises
    `EmptyCrawlError` after the other dates are written.
    """
    pages = filter_planned_pages(read_parquet(spark, pages_path, STORED_PAGES_SCHEMA))
    pages = pages.filter(
        f"scrape_date BETWEEN DATE '{first_date}' AND DATE '{last_date}'"
    )
    with passing_copies():
        latest_pages, report = parse_latest_pages(pages)
        if report.filed:
            write_snapshots(
                explode_cards(latest_pages, "scrape_date").select(
                    "scrape_date", *bronze_fields()
                ),
                bronze_path,
            )
    log.info("filed %d dates in %s", len(report.filed), bronze_path)
    if report.refused or not report.filed:
        skipped_dates = (
            ", ".join(map(str, report.refused)) or f"{first_date} to {last_date}"
        )
        if strict:
            raise EmptyCrawlError(f"no cards for {skipped_dates}")
        log.warning("no cards for %s; any old snapshots stay", skipped_dates)
    return report


def store_run_snapshots(
    runs: DataFrame, batches: DataFrame, bronze_path: str
) -> DataFrame:
    """Write each date's latest non-empty batch as its snapshot, and return the outcome of every run.

    Earlier batches for a date are never written, since they would only be overwritten.
    """
    batch_sizes = batches.groupBy("run_id").agg(count("*").alias("batch_rows"))
    latest_nonempty_run_id = F.max(when(col("batch_rows") > 0, col("run_id"))).over(
        Window.partitionBy("scrape_date")
    )
    outcome = (
        when(col("batch_rows") == 0, "refused")
        .when(col("run_id") == latest_nonempty_run_id, "current")
        .otherwise("replaced")
    )
    runs_with_sizes = runs.select("run_id", "scrape_date").join(
        batch_sizes, "run_id", "left"
    )
    run_outcomes = staged(
        runs_with_sizes.fillna({"batch_rows": 0}).withColumn("outcome", outcome)
    )

    current_runs = run_outcomes.filter(col("outcome") == "current").select(
        "run_id", "scrape_date"
    )
    # There is at most one current run per date, so broadcast them to avoid shuffling high-volume dates.
    write_snapshots(
        batches.select("run_id", *LISTING_COLUMNS).join(
            broadcast(current_runs), "run_id"
        ),
        bronze_path,
    )

    snapshot_counts = (
        read_snapshots(runs.sparkSession, bronze_path).groupBy("scrape_date").count()
    )
    return run_outcomes.join(snapshot_counts, "scrape_date", "left").select(
        *run_outcomes.columns, coalesce("count", lit(0)).alias("snapshot_rows")
    )


def crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages to fetch for every date that has a run, rotating through 70 pages a week."""
    return plan_pages(read_table(spark, data_dir, "crawl_runs"))


def pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all stored pages into a new bronze layer, with six raw string fields per card and date."""
    lake = Lake.fresh(spark)
    ingest(spark, table_path(data_dir, "stored_pages"), lake.bronze)
    return read_snapshots(spark, lake.bronze)


def bronze_daily_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write scraped rows to bronze by date. Reruns overwrite the date's partition; empty runs are skipped."""
    runs, batches = (
        read_table(spark, data_dir, name) for name in ("crawl_runs", "raw_listings")
    )
    return store_run_snapshots(runs, batches, Lake.fresh(spark).bronze)
