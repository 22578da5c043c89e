"""Update stored tables incrementally instead of rebuilding them. Each job is safe to rerun if interrupted."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, struct, when

from rentfold.operators.cleaning import get_complete_listings, to_silver_with_added_on
from rentfold.plans.refine import to_gold
from rentfold.schemas import GOLD_SCHEMA, LISTING_COLUMNS, COORDINATE_COLUMNS
from rentfold.sources import files
from rentfold.sources.lake import Lake
from rentfold.sources.scratch import staged, new_output_path
from rentfold.sources.serving import check_contract, publish
from rentfold.sources.silver import SilverLayout, SilverTable
from rentfold.sources.tables import read_parquet, read_table

log = logging.getLogger(__name__)

LOCATION_COLUMNS = (*COORDINATE_COLUMNS, "neighborhood")


def merge_into_silver(
    bronze: DataFrame, silver_path: str, layout: SilverLayout = SilverLayout()
) -> int:
    """Append listings that are not yet in silver, and return the number inserted.

    Inserted rows have `added_on` set to their first scrape date; rows from a rebuild have none. Only new
    rows are shuffled and written, and a rerun skips any rows already written by an interrupted merge.
    """
    inserted_count = SilverTable(bronze.sparkSession, silver_path, layout).add(
        to_silver_with_added_on(bronze)
    )
    log.info("added %d listings to %s", inserted_count, silver_path)
    return inserted_count


def count_supporting_snapshots(bronze: DataFrame) -> DataFrame:
    """Count the dates whose latest run contains each listing, and flag listings with none as `retracted`."""
    latest_runs = bronze.groupBy("scrape_date").agg(F.max("run_id").alias("last_run"))
    broadcast_runs = broadcast(latest_runs)  # Only one row per date.
    listings = get_complete_listings(bronze, "run_id", "scrape_date").join(
        broadcast_runs, "scrape_date"
    )
    snapshot_date = when(col("run_id") == col("last_run"), col("scrape_date"))
    snapshot_counts = listings.groupBy(*LISTING_COLUMNS).agg(
        count_distinct(snapshot_date).alias("current_days")
    )
    return snapshot_counts.withColumn("retracted", col("current_days") == 0)


def delete_superseded_listings(bronze: DataFrame, silver_path: str) -> DataFrame:
    """Delete silver listings seen only in superseded runs, and return the `count_supporting_snapshots` result.

    The table may be written by a rebuild, merges or a stream, but none of them may write concurrently.
    Only files containing these listings are rewritten. A listing is reinserted if a later merge includes it.
    """
    if not files.exists(bronze.sparkSession, silver_path):
        raise FileNotFoundError(silver_path)
    snapshot_counts = staged(count_supporting_snapshots(bronze))
    SilverTable(bronze.sparkSession, silver_path).delete(
        snapshot_counts.filter("retracted")
    )
    return snapshot_counts


def compute_table_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn the old serving table into the new one."""
    before = old_df.select(*LISTING_COLUMNS, struct(*LOCATION_COLUMNS).alias("old"))
    after = new_df.select(*LISTING_COLUMNS, struct(*LOCATION_COLUMNS).alias("new"))
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(col("old") != col("new"), "update")
    )
    changes = before.join(after, list(LISTING_COLUMNS), "full").select(
        action.alias("action"),
        *LISTING_COLUMNS,
        "new.*",
        *(col("old")[name].alias(f"old_{name}") for name in COORDINATE_COLUMNS),
    )
    return changes.filter(col("action").isNotNull())


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `target` with the changes applied. This operation is idempotent."""
    upserts = changes.filter(col("action") != "delete").select(*GOLD_SCHEMA.names)
    return target.join(changes, list(LISTING_COLUMNS), "left_anti").unionByName(upserts)


def sync_serving_table(
    gold: DataFrame, table_name: str, log_path: str, storage_path: str | None = None
) -> DataFrame:
    """Sync a published table with gold and return the logged changes.

    Use a separate `log_path` for each sync. The change log is fully written before the table is
    modified, and an existing complete log is replayed, so a restart never loses the change history.
    """
    spark = gold.sparkSession
    check_contract(gold)
    changes = compute_table_changes(spark.table(table_name), gold)
    marker_path = f"{log_path}/_logged"
    if not files.exists(spark, marker_path):
        changes.write.mode("overwrite").parquet(log_path)
        files.touch(spark, marker_path)
    changes = read_parquet(spark, log_path, changes.schema)
    publish(apply_changes(spark.table(table_name), changes), table_name, storage_path)
    return changes


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the scraped rows into a working copy of the silver archive and return the result."""
    silver = SilverTable(spark, Lake.fresh(spark).silver)
    silver.replace(read_table(spark, data_dir, "silver_archive"))
    merge_into_silver(read_table(spark, data_dir, "raw_listings"), silver.folder)
    return silver.read()


def silver_rerun_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all runs into silver, delete listings seen only in superseded runs, and report which were retracted."""
    bronze = read_table(spark, data_dir, "raw_listings")
    silver_path = Lake.fresh(spark).silver
    merge_into_silver(bronze, silver_path)
    return delete_superseded_listings(bronze, silver_path)


def serving_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of the serving table with new gold data and return the inserts, updates and deletes."""
    lake = Lake.fresh(spark)
    publish(read_table(spark, data_dir, "served_listings"), lake.table, lake.serving)
    silver, lookup = (
        read_table(spark, data_dir, name)
        for name in ("silver_archive", "geocode_lookup")
    )
    return sync_serving_table(
        to_gold(silver, lookup),
        lake.table,
        new_output_path(spark, "changes"),
        lake.serving,
    )
