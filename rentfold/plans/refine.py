"""The nightly refine run: bronze to silver to gold to the serving table.

Every stage fully overwrites its output from stored input, so an interrupted run can be recovered by
rerunning it. A failure in one stage prevents the downstream stages from starting.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, count_if, explode, when

from rentfold.operators.address_matching import match_addresses
from rentfold.operators.cleaning import to_silver, parse_field
from rentfold.operators.geocoding import get_located_listings
from rentfold.operators.outliers import (
    GOLD_OUTLIER_COLUMNS,
    apply_outlier_filters,
    stage_and_fit,
)
from rentfold.operators.remote_calls import RateLimitedService
from rentfold.operators.skew import salted_join
from rentfold.plans.geocoding import open_lookup, refresh_lookup
from rentfold.schemas import (
    BRONZE_SCHEMA,
    GEOCODE_LOOKUP_SCHEMA,
    GOLD_SCHEMA,
    LISTING_COLUMNS,
    SILVER_SCHEMA,
    TOLERANT_GOLD_SCHEMA,
)
from rentfold.sources.lake import Lake
from rentfold.sources.scratch import passing_copies, staged, new_output_path
from rentfold.sources.serving import (
    check_columns,
    has_null_value,
    publish,
    publish_in_place,
    get_table_location,
)
from rentfold.sources.swaps import recover_pending_swaps
from rentfold.sources.tables import (
    create_empty_df,
    read_if_present,
    read_parquet,
    read_table,
    replace_table,
    table_path,
    write_with_count,
)
from rentfold.sources.versioned import SnapshotTable

log = logging.getLogger(__name__)


def rebuild_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> int:
    """Overwrite silver with the deduplicated, complete listings from all snapshots and return the row count."""
    recover_pending_swaps(spark, bronze_path)
    row_count = write_with_count(
        to_silver(read_parquet(spark, bronze_path, BRONZE_SCHEMA)),
        silver_path,
        "overwrite",
    )
    log.info("wrote %d silver rows to %s", row_count, silver_path)
    return row_count


def locate(
    silver: DataFrame,
    lookup: DataFrame,
    tolerant: bool = False,
    unmatched_path: str | None = None,
) -> DataFrame:
    """Return the listings that can be geocoded by exact address or, if `tolerant`, by `match_addresses`.

    Tolerant matching adds `matched_address` and `match_kind`, takes the coordinates and neighborhood from
    the matched address, and overwrites `unmatched_path` with the addresses that still need geocoding.
    """
    if not tolerant:
        return get_located_listings(silver, lookup)
    matches = staged(match_addresses(silver, lookup))
    if unmatched_path:
        replace_table(
            matches.filter(col("match_kind").isNull()).select("address"), unmatched_path
        )
    matched = matches.dropna().withColumnsRenamed(
        {"address": "spelling", "matched_address": "address"}
    )
    # Use sort-merge for both joins: each side has a row per address, which is too large to broadcast.
    locations = get_located_listings(matched, lookup.hint("merge")).withColumnsRenamed(
        {"address": "matched_address"}
    )
    located = salted_join(
        silver,
        locations.withColumnRenamed("spelling", "address").hint("merge"),
        ["address"],
    )
    return located.select(
        *silver.columns, *TOLERANT_GOLD_SCHEMA.names[len(LISTING_COLUMNS) :]
    )


def to_gold(
    silver: DataFrame,
    lookup: DataFrame,
    tolerant: bool = False,
    unmatched_path: str | None = None,
) -> DataFrame:
    """Geocode listings with `locate` and remove outliers. The join runs once, before all four outlier filters."""
    return apply_outlier_filters(
        *stage_and_fit(
            locate(silver, lookup, tolerant, unmatched_path), GOLD_OUTLIER_COLUMNS
        )
    )


def rebuild_gold(
    silver: DataFrame,
    lookup: DataFrame,
    gold_path: str,
    tolerant: bool = False,
    unmatched_path: str | None = None,
) -> int:
    """Overwrite `gold_path` with the geocoded, outlier-filtered silver rows and return the row count."""
    with passing_copies():
        row_count = write_with_count(
            to_gold(silver, lookup, tolerant, unmatched_path), gold_path, "overwrite"
        )
    log.info("wrote %d gold rows to %s", row_count, gold_path)
    return row_count


def write_and_publish_gold(gold: DataFrame, lake: Lake) -> DataFrame:
    """Replace the lake's gold, validate its files, point the serving table at them and return that table.

    Gold alternates between two directories, and the one being served is never written to. Publishing
    therefore copies no data, and the previous table stays intact if the write or validation fails.
    """
    spark = gold.sparkSession

    def publish_snapshot(path: str) -> None:
        publish_in_place(
            spark,
            path,
            lake.table,
            lake.serving,
            hidden=TOLERANT_GOLD_SCHEMA.names[len(GOLD_SCHEMA) :],
        )

    SnapshotTable(spark, lake.gold, gold.schema).replace(
        gold, in_use=get_table_location(spark, lake.table), accept=publish_snapshot
    )
    return spark.table(lake.table)


def read_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the latest published gold snapshot, for sessions whose catalog lacks the serving table."""
    return SnapshotTable(spark, lake.gold, GOLD_SCHEMA).read()


def publish_exports(
    spark: SparkSession, exports_path: str, table: str, storage_path: str | None = None
) -> DataFrame:
    """Publish the valid gold export with the highest `export_id`.

    Exports with nulls are logged and rejected. Older valid exports are skipped because they would be
    overwritten immediately. If no export is valid, the table is left unchanged.
    """
    exports = spark.read.parquet(exports_path)
    check_columns(exports.drop("export_id").schema)
    invalid_counts = exports.groupBy("export_id").agg(
        count_if(has_null_value()).alias("rows")
    )
    latest_valid_id = None
    for export_id, invalid_count in sorted(invalid_counts.collect()):
        if invalid_count:
            log.warning(
                "refused export %d: %d rows have nulls", export_id, invalid_count
            )
        else:
            latest_valid_id = export_id
    if latest_valid_id is None:
        return (
            spark.table(table)
            if spark.catalog.tableExists(table)
            else create_empty_df(spark, GOLD_SCHEMA)
        )
    return publish(
        exports.filter(col("export_id") == latest_valid_id).drop("export_id"),
        table,
        storage_path,
    )


def load_current_lookup(
    spark: SparkSession, lookup_path: str, lake: Lake | None = None
) -> DataFrame:
    """Read the lookup at `lookup_path` or, if `lake` is given, the lake's own lookup, which is seeded from it."""
    if lake is None:
        return read_parquet(spark, lookup_path, GEOCODE_LOOKUP_SCHEMA)
    return open_lookup(
        read_if_present(spark, lookup_path, GEOCODE_LOOKUP_SCHEMA), lake.lookup
    ).read()


def prepare_lookup(
    silver: DataFrame,
    lookup_path: str,
    lake: Lake,
    geocoder: RateLimitedService | None,
    tolerant: bool,
) -> DataFrame:
    """Return the geocode lookup for silver, first refreshing it with missing addresses if a `geocoder` is given."""
    spark = silver.sparkSession
    if not geocoder:
        return load_current_lookup(spark, lookup_path)
    current_lookup = load_current_lookup(spark, lookup_path, lake)
    to_geocode = (
        match_addresses(silver, current_lookup).filter(col("match_kind").isNull())
        if tolerant
        else silver
    )
    refresh_lookup(to_geocode, current_lookup, lake, geocoder)
    return load_current_lookup(spark, lookup_path, lake)


def refine(
    spark: SparkSession,
    bronze_path: str,
    lookup_path: str,
    lake: Lake,
    geocoder: RateLimitedService | None = None,
    tolerant: bool = False,
) -> DataFrame:
    """Rebuild the lake's silver and gold, publish gold and return the serving table.

    With a `geocoder`, the lake maintains its own lookup, which is updated with silver's new addresses
    before gold is built. If `tolerant`, spelling variants of known addresses are neither dropped nor
    sent to the geocoder.
    """
    rebuild_silver(spark, bronze_path, lake.silver)
    silver = read_parquet(spark, lake.silver, SILVER_SCHEMA)
    with passing_copies():
        lookup = prepare_lookup(silver, lookup_path, lake, geocoder, tolerant)
        return write_and_publish_gold(
            to_gold(silver, lookup, tolerant, lake.unmatched), lake
        )


def quarantine(bronze: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite `quarantine_path` with the rows rejected from silver, each with its `failed_columns`."""
    failed_columns = concat_ws(
        ",", *(when(parse_field(name).isNull(), name) for name in LISTING_COLUMNS)
    )
    # The explode blocks predicate pushdown, which would make the filter parse each row again.
    flagged = bronze.withColumn("failed_columns", explode(array(failed_columns)))
    return replace_table(flagged.filter(col("failed_columns") != ""), quarantine_path)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the scraped rows: parse fields, drop incomplete rows and deduplicate."""
    lake = Lake.fresh(spark)
    rebuild_silver(spark, table_path(data_dir, "raw_listings"), lake.silver)
    return read_parquet(spark, lake.silver, SILVER_SCHEMA)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the silver archive: add coordinates and neighborhood, then remove outliers."""
    gold_path = new_output_path(spark, "gold")
    silver, lookup = (
        read_table(spark, data_dir, name)
        for name in ("silver_archive", "geocode_lookup")
    )
    rebuild_gold(silver, lookup, gold_path)
    return read_parquet(spark, gold_path, GOLD_SCHEMA)


def tolerant_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold with tolerant matching, which resolves spelling variants and typos to known addresses."""
    gold_path = new_output_path(spark, "gold")
    silver, lookup = (
        read_table(spark, data_dir, name)
        for name in ("silver_archive", "geocode_lookup")
    )
    rebuild_gold(
        silver,
        lookup,
        gold_path,
        tolerant=True,
        unmatched_path=new_output_path(spark, "unmatched"),
    )
    return read_parquet(spark, gold_path, TOLERANT_GOLD_SCHEMA)


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest valid gold export and return the serving table."""
    lake = Lake.fresh(spark)
    return publish_exports(
        spark, table_path(data_dir, "gold_exports"), lake.table, lake.serving
    )


def refine_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all refine stages on the scraped rows and return the serving table."""
    bronze_path = table_path(data_dir, "raw_listings")
    lookup_path = table_path(data_dir, "geocode_lookup")
    return refine(spark, bronze_path, lookup_path, Lake.fresh(spark))


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the scraped rows that fail parsing, keeping their run ID and date for inspection."""
    bronze = read_table(spark, data_dir, "raw_listings").select(
        "run_id", "scrape_date", *LISTING_COLUMNS
    )
    return quarantine(bronze, new_output_path(spark, "quarantine"))
