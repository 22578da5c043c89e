"""Streaming jobs that track each apartment's offers over time. Apartment state never expires."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log, struct

from rentfold.operators.cleaning import get_apartment_observations
from rentfold.operators.skew import salted_join
from rentfold.schemas import FLAT_KEYS, INT, SILVER_SCHEMA, TIMESTAMP, build_schema
from rentfold.streaming.runner import StreamFolder, run_available_now, stream_table

_FLAT_KEY_SCHEMA = build_schema(
    **{name: SILVER_SCHEMA[name].dataType for name in FLAT_KEYS}
)
LOWEST_RENTS = build_schema(_FLAT_KEY_SCHEMA, low=INT)
ALERTS = build_schema(
    _FLAT_KEY_SCHEMA, landed_at=TIMESTAMP, price=INT, previous_low=INT
)


def update_current_flats(bronze: DataFrame, folder: StreamFolder) -> DataFrame:
    """Upsert each apartment's latest offer, first scrape date and lowest rent into the `flats` table.

    The latest offer is the one with the latest date and run, with ties broken by lowest price. It is
    computed as a max aggregate, so late or duplicate files cannot overwrite it with stale data.
    """
    offer = struct(
        "scrape_date",
        "run_id",
        (-col("price")).alias("rent"),
        (-col("total_price")).alias("total"),
    )
    aggregated_df = (
        get_apartment_observations(bronze, "scrape_date", "run_id")
        .groupBy(*FLAT_KEYS)
        .agg(
            F.max(offer).alias("latest"),
            F.min("scrape_date").alias("first_date"),
            F.min("price").alias("lowest_price"),
        )
    )
    current_df = aggregated_df.select(
        *FLAT_KEYS,
        (-col("latest.rent")).alias("price"),
        (-col("latest.total")).alias("total_price"),
        "first_date",
        col("latest.scrape_date").alias("last_date"),
        "lowest_price",
    )
    return folder.keep_current("flats", current_df, FLAT_KEYS)


def detect_price_drops(offers_df: DataFrame, drop_percent: int) -> DataFrame:
    """Return offers whose `price` is at least `drop_percent` percent below the apartment's previous low.

    An offer with a null `landed_at` is ordered before all others. `offers_df` is scanned several times.

    The number of offers per apartment is unbounded, so instead of sorting them, prices are bucketed
    into a few hundred bands, each too narrow to contain a drop. A drop must then be the first offer in
    any band below that of the previous low, and only that band has to be searched for the previous low.
    """
    band_width = -0.98 * math.log1p(-drop_percent / 100)
    banded_df = offers_df.withColumn("band", floor(log("price") / band_width))
    first_offers_df = banded_df.groupBy(*FLAT_KEYS, "band").agg(
        F.min(struct("landed_at", "price")).alias("first")
    )

    def is_before_undercut(timestamp_col: str) -> Column:
        undercut_at = col("undercut.landed_at")
        return undercut_at.isNotNull() & (
            col(timestamp_col).isNull() | (col(timestamp_col) < undercut_at)
        )

    lower_bands_window = (
        Window.partitionBy(*FLAT_KEYS)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates_df = first_offers_df.withColumn(
        "undercut", F.min("first").over(lower_bands_window)
    ).filter(is_before_undercut("first.landed_at"))
    return (
        salted_join(banded_df, candidates_df, [*FLAT_KEYS, "band"])
        .filter(is_before_undercut("landed_at"))
        .groupBy(*FLAT_KEYS, "undercut")
        .agg(F.min("price").alias("previous_low"))
        .select(*FLAT_KEYS, "undercut.*", "previous_low")
        .filter(expr(f"100L * price <= {100 - drop_percent}L * previous_low"))
    )


def append_price_drops(
    bronze: DataFrame, folder: StreamFolder, drop_percent: int = 5
) -> DataFrame:
    """Append offers at least `drop_percent` percent below the apartment's previous low to `alerts`.

    Files must arrive in `landed_at` order. The lowest rents are stored in the `lows` table. Each batch
    reads the version from before that batch, so a replay produces identical alerts.
    """
    if not 0 < drop_percent < 100:
        raise ValueError(
            f"a drop lies between 0 and 100 percent, not at {drop_percent}"
        )
    lows_table = folder.table("lows", LOWEST_RENTS, FLAT_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate by price: a repeated rent can neither trigger an alert nor lower the minimum.
        history_df = folder.scratch(
            "history",
            batch_df.groupBy(*FLAT_KEYS, "price").agg(
                F.min("landed_at").alias("landed_at")
            ),
        )
        if batch_id:
            previous_lows_df = folder.scratch(
                "known",
                lows_table.read(
                    before=batch_id, only=history_df.select(*FLAT_KEYS).distinct()
                ),
            )
            history_df = history_df.unionByName(
                previous_lows_df.withColumnRenamed("low", "price"),
                allowMissingColumns=True,
            )
        folder.write_batch(
            "alerts", detect_price_drops(history_df, drop_percent), batch_id
        )
        lows_table.upsert(
            history_df.groupBy(*FLAT_KEYS).agg(F.min("price").alias("low")), batch_id
        )

    offers_df = get_apartment_observations(bronze, "landed_at").filter(col("price") > 0)
    run_available_now(
        folder.spark, folder.each_batch("alerts", offers_df, process_batch)
    )
    return folder.read("alerts", ALERTS)


def stream_current_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze files and return each apartment's latest offer."""
    return update_current_flats(
        stream_table(spark, data_dir, "raw_listings"), StreamFolder.fresh(spark)
    )


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an apartment is offered at least 5% below its lowest known rent."""
    return append_price_drops(
        stream_table(spark, data_dir, "raw_listings"), StreamFolder.fresh(spark)
    )
