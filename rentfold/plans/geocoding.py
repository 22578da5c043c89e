"""Refresh the geocode lookup by geocoding new addresses and upserting the responses.

API calls cost money, so they are made per distinct address, never per listing row.
"""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size, struct, transform

from rentfold.functions.answers import extract_coordinates
from rentfold.operators.geocoding import parse_responses
from rentfold.operators.remote_calls import (
    CallResult,
    RateLimitedService,
    call_and_store,
)
from rentfold.schemas import (
    GEOCODE_LOOKUP_SCHEMA,
    GEOCODER_RESPONSES_SCHEMA,
    LONG,
    TIMESTAMP,
    build_schema,
)
from rentfold.sources.journals import ReplyTable
from rentfold.sources.keyed import KeyedTable
from rentfold.sources.lake import Lake
from rentfold.sources.scratch import staged
from rentfold.sources.tables import read_table

log = logging.getLogger(__name__)

# Storage schema of the lookup: upserted candidates also record their source response.
STORED_LOOKUP_SCHEMA = build_schema(
    GEOCODE_LOOKUP_SCHEMA, request_id=LONG, answered_at=TIMESTAMP
)
# Terminal statuses: a retry would return nothing new.
FINAL_STATUSES = ("OK", "ZERO_RESULTS")
# Statuses returned for an invalid API key or an exhausted quota.
REJECTED_STATUS_PATTERN = re.compile(
    r'"status"\s*:\s*"(REQUEST_DENIED|OVER_QUERY_LIMIT|OVER_DAILY_LIMIT)"'
)


def find_pending_addresses(
    listings: DataFrame, lookup: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the distinct addresses with neither a lookup entry nor a response with a terminal status."""
    final_responses = parse_responses(responses).filter(
        col("status").isin(*FINAL_STATUSES)
    )
    known_addresses = (
        lookup.select("address")
        .unionByName(final_responses.select("address"))
        .distinct()
    )
    listing_addresses = (
        listings.filter(col("address") != "").select("address").distinct()
    )
    return listing_addresses.join(known_addresses, "address", "left_anti")


def call_geocoder(
    listings: DataFrame,
    lookup: DataFrame,
    responses_path: str,
    geocoder: RateLimitedService,
) -> DataFrame:
    """Geocode each pending address once, append the responses and return all stored responses.

    The service maps an address to a JSON response body. Failed calls are stored without a body, and
    both failed and throttled calls are retried on the next run. Persistent rejections fail the job.
    """

    def to_response_record(call: CallResult) -> dict:
        return call.request | {
            "request_id": call.call_id,
            "answered_at": call.called_at,
            "body": call.reply,
        }

    responses_table = ReplyTable(
        listings.sparkSession, responses_path, GEOCODER_RESPONSES_SCHEMA
    )
    pending_addresses = find_pending_addresses(listings, lookup, responses_table.read())
    request_count = call_and_store(
        pending_addresses,
        "address",
        geocoder,
        responses_table,
        to_response_record,
        lambda body: bool(REJECTED_STATUS_PATTERN.search(body or "")),
    )
    log.info("asked the geocoder about %d addresses", request_count)
    return responses_table.read()


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return each address's latest response with status OK and at least one candidate, as `answer`."""

    def to_coordinate_struct(candidate: Column) -> Column:
        return struct(
            *(
                value.alias(name)
                for name, value in extract_coordinates(candidate).items()
            )
        )

    valid_responses = parse_responses(responses).filter(
        (col("status") == "OK") & (size("results") > 0)
    )
    response = struct(
        "answered_at",
        "request_id",
        transform("results", to_coordinate_struct).alias("places"),
    )
    return valid_responses.groupBy("address").agg(F.max(response).alias("answer"))


def open_lookup(candidates: DataFrame, lookup_path: str) -> KeyedTable:
    """Open the lookup table, seeding it with `candidates` if it does not exist yet."""
    lookup = KeyedTable(
        candidates.sparkSession, lookup_path, STORED_LOOKUP_SCHEMA, ["address"]
    )
    lookup.start_with(candidates)
    return lookup


def upsert_responses(responses: DataFrame, lookup: KeyedTable) -> DataFrame:
    """Replace the candidates of each address that has a newer valid response, and return the updated lookup.

    Stored rows record their source response, so late-arriving responses never overwrite newer ones.
    Nightly runs only produce responses for new addresses, which rewrite none of the lookup's large files.
    """
    upserted_by_address = (
        lookup.read().filter(col("request_id").isNotNull()).groupBy("address")
    )
    current_versions = upserted_by_address.agg(
        F.max(struct("answered_at", "request_id")).alias("in_force")
    )
    incoming_version = struct("answer.answered_at", "answer.request_id")
    updates = staged(
        get_latest_responses(responses)
        .join(current_versions, "address", "left")
        .filter(col("in_force").isNull() | (incoming_version > col("in_force")))
        .select("address", "answer.*")
    )
    ranked_candidates = updates.select(
        "*", posexplode("places").alias("result_rank", "place")
    )
    lookup.upsert(ranked_candidates.select("*", "place.*"))
    return lookup.read()


def refresh_lookup(
    listings: DataFrame, seed: DataFrame, lake: Lake, geocoder: RateLimitedService
) -> None:
    """Geocode new listing addresses and upsert them into the lake's lookup."""
    lookup = open_lookup(seed, lake.lookup)
    upsert_responses(
        call_geocoder(listings, lookup.read(), lake.answers, geocoder), lookup
    )


def geocode_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid response for each address and return the full lookup."""
    lookup = open_lookup(
        read_table(spark, data_dir, "geocode_lookup"), Lake.fresh(spark).lookup
    )
    responses = read_table(spark, data_dir, "geocoder_answers")
    return upsert_responses(responses, lookup).drop("answered_at")
