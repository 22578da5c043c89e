"""Compact the small files in each bronze date partition without changing the data."""

import logging
import math
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count_distinct,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rentfold.functions.dates import lookup_by_scrape_date, scrape_date_in
from rentfold.schemas import LISTING_COLUMNS
from rentfold.sources import files
from rentfold.sources.bronze import find_mismatched_dates, list_snapshot_files
from rentfold.sources.swaps import recover_pending_swaps, swap_files

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000


class CompactionError(RuntimeError):
    """A partition's compacted rows do not match the originals. The original files were left in place."""


def compact_bronze(
    spark: SparkSession, folder: str, rows_per_file: int | None = ROWS_PER_FILE
) -> list[date]:
    """Rewrite partitions that have too many files or oversized files, and return their dates.

    A partition within `rows_per_file` ends up with one file, and a larger one with at most twice the
    minimum file count. With no target, every partition gets one file regardless of size. New files are
    written once, read back and validated against the originals, then swapped in. Files added
    concurrently are preserved, and an interrupted job is completed by the next one to open the folder.
    """
    if files.exists(spark, f"{folder}/_spark_metadata"):
        raise ValueError(
            f"{folder} is read through a file sink's log, which would still name the old files"
        )
    recover_pending_swaps(spark, folder)
    if not files.matching(spark, f"{folder}/scrape_date=*/[!._]*"):
        return []

    # Merge schemas so no column is lost when deliveries have different columns.
    bronze = spark.read.option("mergeSchema", True).parquet(folder)
    paths_by_date = list_snapshot_files(bronze)
    target_file_counts = _get_target_file_counts(
        bronze, {day: len(paths) for day, paths in paths_by_date.items()}, rows_per_file
    )
    if not target_file_counts:
        return []
    source_rows = bronze.filter(scrape_date_in(target_file_counts))

    def write_and_validate(location: str) -> None:
        _write(source_rows, target_file_counts, rows_per_file, location)
        if mismatched_dates := find_mismatched_dates(
            source_rows, spark.read.schema(source_rows.schema).parquet(location)
        ):
            raise CompactionError(
                f"the new files of {', '.join(map(str, mismatched_dates))} differ from those in {folder}"
            )

    swap_files(
        spark,
        folder,
        write_and_validate,
        [path for day in target_file_counts for path in paths_by_date[day]],
    )
    log.info("compacted %d dates of %s", len(target_file_counts), folder)
    return sorted(target_file_counts)


def layout(bronze: DataFrame) -> DataFrame:
    """Return `n_rows`, `n_files` and the row count of the `largest_file` for each bronze date partition."""
    file_row_counts = bronze.groupBy("scrape_date", "_metadata.file_path").count()
    return file_row_counts.groupBy("scrape_date").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.max("count").alias("largest_file"),
    )


def summarize_partitions(bronze: DataFrame) -> DataFrame:
    """Return row, delivery and file counts and a listing checksum for each date partition of delivered rows."""
    serialized_listing = concat_ws(
        "|", *(coalesce(name, lit("<null>")) for name in LISTING_COLUMNS)
    )
    delivery = struct("run_id", "landed_at").alias("delivery")
    file_stats = bronze.groupBy("scrape_date", delivery, "_metadata.file_path").agg(
        F.count("*").alias("n_rows"), F.sum(crc32(serialized_listing)).alias("checksum")
    )
    return file_stats.groupBy("scrape_date").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("delivery").alias("deliveries"),
        count_distinct("file_path").alias("n_files"),
        F.sum("checksum").alias("checksum"),
    )


def _get_target_file_counts(
    bronze: DataFrame, file_counts: dict[date, int], rows_per_file: int | None
) -> dict[date, int]:
    """Return the target file count for each date that needs compaction, without reading data columns."""
    if rows_per_file is None:
        return {day: 1 for day, count in file_counts.items() if count > 1}
    target_file_counts = {}
    for day, row_count, _, largest_file_rows in layout(bronze).collect():
        min_files = math.ceil(row_count / rows_per_file)
        max_files = 1 if min_files == 1 else math.ceil(2 * row_count / rows_per_file)
        if day and (file_counts[day] > max_files or largest_file_rows > rows_per_file):
            target_file_counts[day] = min_files
    return target_file_counts


def _write(
    rows: DataFrame, parts: dict[date, int], rows_per_file: int | None, location: str
) -> None:
    """Write with one task per target file, so each task sorts one file's rows regardless of table size.

    Rows are hashed by source file path and row index, so even duplicates are spread across tasks.
    """
    partition_offsets = dict(zip(parts, accumulate(parts.values(), initial=0)))
    bucket = pmod(
        xxhash64("_metadata.file_path", "_metadata.row_index"),
        lookup_by_scrape_date(parts),
    )
    partition_id = (lookup_by_scrape_date(partition_offsets) + bucket).cast("int")
    repartitioned = (
        rows.withColumn("_task", partition_id)
        .repartitionById(sum(parts.values()), "_task")
        .drop("_task")
    )
    repartitioned.write.option("maxRecordsPerFile", rows_per_file or 0).partitionBy(
        "scrape_date"
    ).parquet(location)
