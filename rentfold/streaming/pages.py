"""Streaming jobs over crawled pages. Duplicate pages are dropped regardless of how late they arrive."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    crc32,
    lit,
    pmod,
)

from rentfold.functions.pages import is_successful_fetch
from rentfold.operators.cards import (
    LISTING_CARDS,
    bronze_fields,
    explode_cards,
    with_cards,
)
from rentfold.operators.skew import deduplicate_stream
from rentfold.plans.compaction import compact_bronze
from rentfold.plans.ingest import filter_planned_pages
from rentfold.schemas import (
    BRONZE_SCHEMA,
    DATE,
    INT,
    LISTING_COLUMNS,
    LONG,
    build_schema,
)
from rentfold.streaming.runner import StreamFolder, run_available_now, stream_table

STREAMED_BRONZE = build_schema(
    build_schema(fetch_id=LONG, card_index=INT, scrape_date=DATE), BRONZE_SCHEMA
)
# HTTP 403 Forbidden and 429 Too Many Requests.
BLOCKED_STATUS_CODES = (403, 429)


def extract_streamed_cards(pages: DataFrame, files_per_date: int) -> DataFrame:
    """Extract cards from deduplicated planned pages, using at most `files_per_date` partitions per date."""
    planned_df = filter_planned_pages(pages).select("fetch_id", "scrape_date", "html")
    parsed_df = with_cards(planned_df, LISTING_CARDS, key="fetch_id")
    repartitioned_df = parsed_df.repartition(
        "scrape_date", pmod(F.hash("fetch_id"), lit(files_per_date))
    )
    return explode_cards(repartitioned_df, "fetch_id", "scrape_date").select(
        "fetch_id", "card_index", "scrape_date", *bronze_fields()
    )


def append_bronze(
    pages: DataFrame, folder: StreamFolder, files_per_date: int | None = None
) -> DataFrame:
    """Append cards from all planned pages to the date-partitioned `bronze` output and return its contents.

    Each batch writes at most `files_per_date` files per date. The default is one sixteenth of the
    session's shuffle partitions, rounded up.
    """
    files_per_date = files_per_date or math.ceil(
        int(folder.spark.conf.get("spark.sql.shuffle.partitions")) / 16
    )
    run_available_now(
        folder.spark,
        folder.appending(
            "bronze", extract_streamed_cards(pages, files_per_date), "scrape_date"
        ),
    )
    return folder.read("bronze", STREAMED_BRONZE)


def consolidate_bronze(spark: SparkSession, bronze_path: str) -> list[date]:
    """Compact each date partition written by `append_bronze` into one file and return the rewritten dates.

    Run this between stream runs. The stream tracks processed pages in its own state, so it resumes
    normally, and a late page adds a file to its partition. For partitions too large for one file, call
    `compact_bronze` with a `rows_per_file` target instead.
    """
    return compact_bronze(spark, bronze_path, rows_per_file=None)


def summarize_streamed_bronze(bronze_df: DataFrame) -> DataFrame:
    """Return row, fetch and file counts and a card checksum for each date of a streamed bronze table."""
    partial_stats_df = bronze_df.groupBy(
        "scrape_date", "fetch_id", "_metadata.file_path"
    ).agg(
        count("*").alias("n_rows"),
        F.sum(crc32(concat_ws("|", "fetch_id", "card_index", *LISTING_COLUMNS))).alias(
            "sum"
        ),
    )
    return partial_stats_df.groupBy("scrape_date").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("fetch_id").alias("fetches"),
        count_distinct("file_path").alias("n_files"),
        F.sum("sum").alias("checksum"),
    )


def update_fetch_health(
    pages: DataFrame,
    folder: StreamFolder,
    window: str = "30 minutes",
    slide: str = "10 minutes",
) -> DataFrame:
    """Upsert total, failed and blocked fetch counts per sliding window into the `health` table."""
    outcomes_df = pages.select(
        "fetch_id",
        "fetched_at",
        (~is_successful_fetch()).alias("failed"),
        col("http_status").isin(*BLOCKED_STATUS_CODES).alias("refused"),
    )
    window_counts_df = (
        deduplicate_stream(outcomes_df, ["fetch_id"])
        .groupBy(F.window("fetched_at", window, slide))
        .agg(
            count("*").alias("fetches"),
            count_if("failed").alias("failures"),
            count_if("refused").alias("refusals"),
        )
    )
    health_df = window_counts_df.selectExpr(
        "window.start AS window_start",
        "fetches",
        "failures",
        "refusals",
        "2 * failures > fetches AS alarm",
    )
    return folder.keep_current("health", health_df, ["window_start"])


def stream_pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bronze rows from pages as they are stored, without waiting for the nightly batch."""
    return append_bronze(
        stream_table(spark, data_dir, "stored_pages"), StreamFolder.fresh(spark)
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fetches into 30-minute windows, flagging those where the site may be blocking the crawler."""
    return update_fetch_health(
        stream_table(spark, data_dir, "stored_pages"), StreamFolder.fresh(spark)
    )
