"""One-off imports of data stored outside the lake."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, sha2, when

from rentfold.operators.skew import count_row_occurrences
from rentfold.schemas import LISTING_COLUMNS
from rentfold.sources import files
from rentfold.sources.bronze import read_named_snapshots
from rentfold.sources.page_files import (
    LOCAL_FILE_SCHEME,
    PAGE_PATH_PATTERN,
    read_mounted_page_files,
    read_page_files,
)
from rentfold.sources.scratch import passing_copies, staged
from rentfold.sources.tables import replace_table

FILES_PER_BATCH = 50_000


def import_page_files(
    spark: SparkSession,
    folder: str,
    table_path: str,
    path_pattern: str = PAGE_PATH_PATTERN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Import a folder of saved HTML files into a table and return each page's size and checksum.

    Mounted folders are listed and read directly on the executors. Other storage requires Spark's reader,
    which keeps every file name of a scan on the driver, so large folders are read in batches of
    subfolders. The batches are staged, and the table is still overwritten in a single write.
    Each scan task reads only a few dozen files, so pages are rebalanced to avoid small output files.
    """
    roots = files.matching(spark, folder)
    with passing_copies():
        if roots and all(root.startswith(LOCAL_FILE_SCHEME) for root in roots):
            source_pages = read_mounted_page_files(spark, roots, path_pattern)
        else:
            batches = list(files.iter_glob_batches(spark, folder, files_per_batch))
            scans = (
                read_page_files(spark, batch, path_pattern).hint("rebalance")
                for batch in batches
            )
            source_pages = reduce(
                DataFrame.union, map(staged, scans) if len(batches) > 1 else scans
            )
        pages = replace_table(source_pages, table_path)
    return pages.select(
        "fetch_id",
        "scrape_date",
        "page_number",
        octet_length("html").cast("long").alias("n_bytes"),
        sha2("html", 256).alias("sha256"),
    )


def import_bronze_history(
    spark: SparkSession, prefix: str, table_path: str
) -> DataFrame:
    """Import snapshots named `<prefix><date>` into one table and return row counts per `scrape_date`.

    The counts cover total rows, distinct rows and rows with a null or empty listing field.
    """
    history = replace_table(read_named_snapshots(spark, prefix), table_path)
    occurrence_counts = count_row_occurrences(
        history.select("scrape_date", *LISTING_COLUMNS)
    )
    is_incomplete = expr(
        " OR ".join(f"coalesce({name}, '') = ''" for name in LISTING_COLUMNS)
    )
    return occurrence_counts.groupBy("scrape_date").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("distinct_rows"),
        F.sum(when(is_incomplete, col("count")).otherwise(0)).alias("incomplete_rows"),
    )
