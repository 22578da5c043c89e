"""Crawl the planned pages of each saved search into the stored pages table.

A saved search has a `search_id`, a `url_template` with a `{page}` placeholder, and one or more active
periods. Every attempt is stored raw, including failures, so pages can be reparsed later and a
blocked crawl shows up in the reports.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, inline, struct

from rentfold.functions.pages import (
    is_successful_fetch,
    build_page_url,
    planned_page_numbers,
)
from rentfold.operators.remote_calls import (
    REJECTED_STATUS_CODES,
    CallResult,
    RateLimitedService,
    call_and_store,
)
from rentfold.schemas import STORED_PAGES_SCHEMA
from rentfold.sources.journals import ReplyTable

log = logging.getLogger(__name__)

RUN_PAGE_KEYS = ("run_id", "search_id", "scrape_date", "page_number")


def _plan_search_pages(
    searches: DataFrame, run_id_by_date: dict[date, int]
) -> DataFrame:
    """Return the ten pages and their URLs for every search active on each date, with that date's run ID.

    A null start or end leaves the period unbounded on that side. If a search's periods overlap, the
    template comes from the one that started last, with ties broken by the greatest template string.
    """
    run_structs_sql = ", ".join(
        f"(DATE '{day}' AS scrape_date, {run_id}L AS run_id)"
        for day, run_id in run_id_by_date.items()
    )
    runs = expr(f"array({run_structs_sql})").cast(
        "array<struct<scrape_date: date, run_id: long>>"
    )

    def is_active(run: Column) -> Column:
        day = run["scrape_date"]
        return day.between(coalesce("active_from", day), coalesce("active_to", day))

    active_searches = searches.select(
        "search_id",
        struct("active_from", "url_template").alias("period"),
        inline(F.filter(runs, is_active)),
    )
    templates = active_searches.groupBy("run_id", "search_id", "scrape_date").agg(
        F.max("period")["url_template"].alias("template")
    )
    pages = templates.withColumn(
        "page_number", explode(planned_page_numbers(col("scrape_date")))
    )
    return pages.select(
        *RUN_PAGE_KEYS, build_page_url(col("template"), col("page_number")).alias("url")
    )


def _find_unfetched_pages(
    planned_pages: DataFrame, stored_pages: DataFrame
) -> DataFrame:
    fetched_keys = (
        stored_pages.filter(is_successful_fetch()).select(*RUN_PAGE_KEYS).distinct()
    )
    return planned_pages.join(fetched_keys, list(RUN_PAGE_KEYS), "left_anti")


def find_missing_pages(
    stored_pages: DataFrame, searches: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Return the planned pages that failed or were never attempted in each date's latest run.

    The pages keep that run's ID. Under a new ID, the few refetched pages would replace the date's
    entire snapshot. Passing the crawler's `runs` also includes dates with no stored pages.
    """

    def get_latest_run_ids(df: DataFrame) -> dict[date, int]:
        return dict(df.groupBy("scrape_date").agg(F.max("run_id")).collect())

    return _find_unfetched_pages(
        _plan_search_pages(
            searches,
            (get_latest_run_ids(runs) if runs else {})
            | get_latest_run_ids(stored_pages),
        ),
        stored_pages,
    )


def download(
    pending_pages: DataFrame, pages_path: str, site: RateLimitedService
) -> int:
    """Download each pending page's `url` once, append the results and return the request count."""

    def to_page_record(call: CallResult) -> dict:
        return (
            call.request
            | (call.reply or {})
            | {"fetch_id": call.call_id, "fetched_at": call.called_at}
        )

    pages_table = ReplyTable(
        pending_pages.sparkSession, pages_path, STORED_PAGES_SCHEMA
    )
    request_count = call_and_store(
        pending_pages,
        "url",
        site,
        pages_table,
        to_page_record,
        lambda page: page["http_status"] in REJECTED_STATUS_CODES,
    )
    log.info("asked the site for %d pages", request_count)
    return request_count


def crawl(
    searches: DataFrame,
    scrape_date: date,
    run_id: int,
    pages_path: str,
    site: RateLimitedService,
) -> int:
    """Download one date's pages and return the request count.

    Rerunning with the same `run_id` fetches only missing or failed pages. A higher `run_id` starts a
    new crawl, which replaces the date's snapshot at ingest.
    """
    stored_pages = (
        ReplyTable(searches.sparkSession, pages_path, STORED_PAGES_SCHEMA)
        .read()
        .filter(col("scrape_date") == scrape_date)
    )
    return download(
        _find_unfetched_pages(
            _plan_search_pages(searches, {scrape_date: run_id}), stored_pages
        ),
        pages_path,
        site,
    )


def repair(
    searches: DataFrame,
    pages_path: str,
    site: RateLimitedService,
    runs: DataFrame | None = None,
) -> int:
    """Download the pages from `find_missing_pages` for all dates and return the request count."""
    stored_pages = ReplyTable(
        searches.sparkSession, pages_path, STORED_PAGES_SCHEMA
    ).read()
    return download(find_missing_pages(stored_pages, searches, runs), pages_path, site)
