"""The bronze layer: one snapshot of raw scraped text per date."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    url_decode,
    xxhash64,
)

from rentfold.schemas import BRONZE_SCHEMA, DATED_BRONZE_SCHEMA
from rentfold.sources import files
from rentfold.sources.swaps import recover_pending_swaps
from rentfold.sources.tables import create_empty_df, read_if_present


def write_snapshots(df: DataFrame, folder: str) -> None:
    """Overwrite the date partitions present in `df`, leaving all other partitions unchanged.

    Rebalancing writes small partitions as a single file and splits large ones across tasks.
    """
    recover_pending_swaps(df.sparkSession, folder)
    (
        df.select(*DATED_BRONZE_SCHEMA.names)
        .hint("rebalance", "scrape_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("scrape_date")
        .parquet(folder)
    )


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    recover_pending_swaps(spark, folder)
    return read_if_present(spark, folder, DATED_BRONZE_SCHEMA).select(
        "scrape_date", *BRONZE_SCHEMA.names
    )


def list_snapshot_files(bronze: DataFrame) -> dict[date, list[str]]:
    """Return the input files of each date partition, as paths relative to the bronze folder."""
    return {
        date.fromisoformat(match[1]): [f"{subfolder}/{name}" for name in file_names]
        for subfolder, file_names in files.list_input_files_by_folder(bronze).items()
        if (match := re.fullmatch(r"scrape_date=(\d{4}-\d\d-\d\d)", subfolder))
    }


def find_mismatched_dates(left: DataFrame, right: DataFrame) -> list[date]:
    """Return the dates on which two DataFrames differ in row count or checksum (the sum of row hashes)."""
    columns = left.columns
    row_hash = xxhash64(*columns, *(col(name).isNull() for name in columns)).cast(
        "decimal(20, 0)"
    )

    def select_signed_metrics(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "scrape_date", lit(sign).alias("rows"), (sign * row_hash).alias("hash")
        )

    daily_diffs = (
        select_signed_metrics(left, 1)
        .union(select_signed_metrics(right, -1))
        .groupBy("scrape_date")
        .sum("rows", "hash")
    )
    return sorted(
        scrape_date
        for scrape_date, count_diff, hash_diff in daily_diffs.collect()
        if count_diff or hash_diff
    )


def read_named_snapshots(spark: SparkSession, prefix: str) -> DataFrame:
    """Read files or folders named `<prefix><ISO date>...`, parsing each row's date from the name.

    An empty folder yields an empty DataFrame. Any other unmatched prefix is assumed to be a typo
    and raises FileNotFoundError.
    """
    folder, _, name_prefix = prefix.rpartition("/")
    if not files.matching(spark, f"{prefix}[0-9]*"):
        if not files.exists(spark, folder) or files.matching(spark, f"{folder}/[!._]*"):
            raise FileNotFoundError(f"no snapshots are named {prefix}<date>")
        return create_empty_df(spark, DATED_BRONZE_SCHEMA).select(
            "scrape_date", *BRONZE_SCHEMA.names
        )
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    scrape_date = regexp_extract(
        path, rf"^.*/\Q{name_prefix}\E(\d{{4}}-\d\d-\d\d)", 1
    ).try_cast("date")
    snapshots = (
        spark.read.schema(BRONZE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(f"{prefix}[0-9]*")
    )
    return snapshots.select(scrape_date.alias("scrape_date"), *BRONZE_SCHEMA.names)
