"""Streaming job that measures geocoding latency for new addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from rentfold.operators.geocoding import extract_first_candidates
from rentfold.schemas import COORDINATE_COLUMNS
from rentfold.sources.tables import read_table
from rentfold.streaming.runner import StreamFolder, run_available_now, stream_table


def update_waits(
    bronze_df: DataFrame,
    responses_df: DataFrame,
    lookup_df: DataFrame,
    folder: StreamFolder,
) -> DataFrame:
    """Upsert the first arrival and first valid response of each address missing from the lookup into `waits`.

    The two streams are unioned and aggregated instead of joined, so either side can arrive first.
    Each batch is aggregated to one row per address before the anti join with the lookup. The table
    is the only state, with one row per unmatched address.
    """
    observations_df = bronze_df.filter(col("address") != "").select(
        "address", "landed_at"
    )
    geocoded_df = extract_first_candidates(responses_df).dropna(
        subset=list(COORDINATE_COLUMNS)
    )
    response_events_df = geocoded_df.select(
        "address",
        struct("answered_at", "request_id", *COORDINATE_COLUMNS).alias("answer"),
    )
    events_df = observations_df.unionByName(
        response_events_df, allowMissingColumns=True
    )
    table = folder.table("waits", events_df.schema, ["address"])

    def get_earliest_events(df: DataFrame) -> DataFrame:
        return df.groupBy("address").agg(
            F.min("landed_at").alias("landed_at"), F.min("answer").alias("answer")
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        unmatched_df = get_earliest_events(batch_df).join(
            lookup_df.select("address").distinct(), "address", "left_anti"
        )
        updates_df = folder.scratch("waits-batch", unmatched_df)
        table.upsert(
            get_earliest_events(
                updates_df.unionByName(
                    table.read(before=batch_id, only=updates_df.select("address"))
                )
            ),
            batch_id,
        )

    run_available_now(folder.spark, folder.each_batch("waits", events_df, upsert_batch))
    wait_seconds = expr(
        "(unix_micros(answer.answered_at) - unix_micros(landed_at)) div 1000000"
    )
    return (
        table.read()
        .filter(col("landed_at").isNotNull())
        .select(
            "address",
            col("landed_at").alias("first_landed_at"),
            *(f"answer.{name}" for name in ("request_id", *COORDINATE_COLUMNS)),
            when(wait_seconds < 0, 0).otherwise(wait_seconds).alias("wait_seconds"),
        )
    )


def stream_geocode_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listing addresses missing from the lookup to geocoder responses as both arrive."""
    bronze_df, responses_df = (
        stream_table(spark, data_dir, name)
        for name in ("raw_listings", "geocoder_answers")
    )
    return update_waits(
        bronze_df,
        responses_df,
        read_table(spark, data_dir, "geocode_lookup"),
        StreamFolder.fresh(spark),
    )
