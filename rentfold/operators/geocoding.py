"""Geocode listings using cached geocoder candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    struct,
    when,
)

from rentfold.functions.addresses import neighborhood_of
from rentfold.functions.answers import (
    extract_candidates,
    extract_coordinates,
    parse_response,
    extract_status,
)
from rentfold.functions.numbers import finite_or_null
from rentfold.operators.skew import salted_join
from rentfold.schemas import LISTING_COLUMNS, COORDINATE_COLUMNS


def first_candidates(lookup: DataFrame) -> DataFrame:
    """Return the coordinates with the lowest `result_rank` for each address, even if they are missing.

    Ties are broken by lowest latitude, then longitude, with missing values last.
    """
    infinity = lit(float("inf"))
    coords_nulls_last = [
        coalesce(finite_or_null(col(name)), infinity).alias(name)
        for name in COORDINATE_COLUMNS
    ]
    best = lookup.groupBy("address").agg(
        F.min(struct("result_rank", *coords_nulls_last)).alias("best")
    )
    return best.select(
        "address",
        *(finite_or_null(col("best")[name]).alias(name) for name in COORDINATE_COLUMNS),
    )


def with_locations(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Enrich every listing with coordinates, a neighborhood and a `lookup_state` that explains missing coordinates."""
    has_coordinates = col("latitude").isNotNull() & col("longitude").isNotNull()
    candidates = first_candidates(lookup).withColumn(
        "lookup_state", when(has_coordinates, "located").otherwise("no_coordinates")
    )
    return salted_join(listings, candidates, ["address"], "left").select(
        *LISTING_COLUMNS,
        *COORDINATE_COLUMNS,
        neighborhood_of(col("address")).alias("neighborhood"),
        coalesce("lookup_state", lit("unknown")).alias("lookup_state"),
    )


def places(lookup: DataFrame) -> DataFrame:
    """Return each address with its coordinates and neighborhood, dropping rows with any null."""
    return (
        first_candidates(lookup)
        .withColumn("neighborhood", neighborhood_of(col("address")))
        .dropna()
    )


def get_located_listings(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add latitude, longitude and neighborhood to listings, keeping only those that have all three."""
    return salted_join(silver, places(lookup), ["address"]).select(
        *silver.columns, *COORDINATE_COLUMNS, "neighborhood"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with `status` and `results`, the array of its candidates.

    Both are null if the body is not a single JSON object. Parsing is wrapped in a generator so
    that each body is parsed once, regardless of how many columns and filters use it.
    """
    passthrough_cols = [name for name in responses.columns if name != "body"]
    parsed = responses.select(
        *passthrough_cols, explode(array(parse_response(col("body")))).alias("answer")
    )
    response = col("answer")
    results = coalesce(extract_candidates(response), array().cast("array<variant>"))
    return parsed.select(
        *passthrough_cols,
        extract_status(response).alias("status"),
        when(response.isNotNull(), results).alias("results"),
    )


def extract_first_candidates(responses: DataFrame) -> DataFrame:
    """Extract the status, candidate count and first candidate's coordinates from each response."""
    results = col("results")
    with_counts = parse_responses(responses).withColumn(
        "candidates", array_size(results)
    )
    return with_counts.withColumns(extract_coordinates(get(results, 0))).drop("results")
