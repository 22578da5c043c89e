"""Readers for search pages stored as individual HTML files."""

import os
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, regexp_extract, udf
from pyspark.sql.types import BinaryType

from rentfold.operators.skew import compute_num_partitions
from rentfold.schemas import TEXT, build_schema
from rentfold.sources import files
from rentfold.sources.scratch import stage_with_count
from rentfold.sources.tables import create_small_df

# <scrape date>/page-<page number>-fetch-<fetch id>.html
PAGE_PATH_PATTERN = r"(\d{4}-\d\d-\d\d)/page-(-?\d+)-fetch-(-?\d+)\.html$"
LOCAL_FILE_SCHEME = "file:"
FILES_PER_TASK = 5_000
PATHS_PER_BATCH = 10_000
PATHS_SCHEMA = build_schema(path=TEXT)


def read_page_files(
    spark: SparkSession, folder: str | list[str], path_pattern: str = PAGE_PATH_PATTERN
) -> DataFrame:
    """Read one or more directories, returning one row per matching file with its full UTF-8 text.

    The pattern's three capture groups are the scrape date, page number and fetch ID.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return _files_to_pages(
        files_df.filter(col("path").rlike(path_pattern)), path_pattern
    )


def read_mounted_page_files(
    spark: SparkSession, roots: list[str], path_pattern: str = PAGE_PATH_PATTERN
) -> DataFrame:
    """Like `read_page_files`, but for `file:` locations mounted on every executor.

    Executors list the directories into a staged table of paths, which is then repartitioned evenly.
    No file names pass through the driver, regardless of the number of files.
    """

    @udf(returnType=BinaryType(), useArrow=False)
    def read_file_bytes(path: str) -> bytes:
        return Path(path.removeprefix(LOCAL_FILE_SCHEME)).read_bytes()

    top_level_df = _expand_folders(
        create_small_df(spark, ({"path": root} for root in roots), PATHS_SCHEMA),
        recursive=False,
    )
    files_df = _expand_folders(
        top_level_df.repartition(spark.sparkContext.defaultParallelism), recursive=True
    )
    paths_df, file_count = stage_with_count(
        files_df.filter(col("path").rlike(path_pattern))
    )
    repartitioned_df = paths_df.repartition(
        compute_num_partitions(spark, file_count, FILES_PER_TASK)
    )
    return _files_to_pages(
        repartitioned_df.withColumn("content", read_file_bytes("path")), path_pattern
    )


def _expand_folders(paths_df: DataFrame, recursive: bool) -> DataFrame:
    """Expand each directory into its direct entries, or into all files below it if `recursive`.

    Hidden and empty files are skipped, matching Spark's behavior.
    """

    def iter_entries(path: str) -> Iterator[str]:
        if os.path.isdir(path):
            with os.scandir(path) as entries:
                for entry in entries:
                    if not files.is_hidden(entry.name):
                        yield from (
                            iter_entries(entry.path) if recursive else [entry.path]
                        )
        elif os.path.isfile(path) and os.path.getsize(path):
            yield path

    def list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_paths = (
            path.removeprefix(LOCAL_FILE_SCHEME)
            for batch in batches
            for path in batch["path"].to_pylist()
        )
        paths = (
            LOCAL_FILE_SCHEME + entry
            for path in input_paths
            for entry in iter_entries(path)
        )
        while chunk := list(islice(paths, PATHS_PER_BATCH)):
            yield pa.record_batch({"path": chunk})

    return paths_df.mapInArrow(list_paths, PATHS_SCHEMA)


def _files_to_pages(files_df: DataFrame, path_pattern: str) -> DataFrame:
    return files_df.select(
        regexp_extract("path", path_pattern, 3).cast("long").alias("fetch_id"),
        regexp_extract("path", path_pattern, 1).cast("date").alias("scrape_date"),
        regexp_extract("path", path_pattern, 2).cast("int").alias("page_number"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
    )
