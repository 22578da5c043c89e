"""Address and geocoding reports: coverage, backlog, spelling variants and misplaced coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    left,
    length,
    lit,
    struct,
    when,
)

from rentfold.functions.addresses import (
    address_key,
    extract_address_suffix,
    extract_locality,
    neighborhood_of,
    extract_street,
    strip_whitespace,
)
from rentfold.functions.geo import distance_m, has_valid_coordinates
from rentfold.operators.address_matching import find_fuzzy_matches
from rentfold.operators.cleaning import get_apartment_observations
from rentfold.operators.geocoding import (
    extract_first_candidates,
    first_candidates,
    with_locations,
)
from rentfold.operators.ordered import degree_blocks, compute_medians
from rentfold.operators.skew import salted_join
from rentfold.schemas import LISTING_COLUMNS, COORDINATE_COLUMNS
from rentfold.sources.scratch import staged
from rentfold.sources.tables import read_table


def get_geocoding_backlog(
    bronze: DataFrame, lookup: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the addresses without coordinates in the lookup, with listing counts and past geocoding attempts."""
    listings = (
        get_apartment_observations(bronze, "scrape_date")
        .groupBy(*LISTING_COLUMNS)
        .agg(F.min("scrape_date").alias("seen"))
    )
    address_stats = listings.groupBy("address").agg(
        count("*").alias("listings"), F.min("seen").alias("first_date")
    )
    has_coordinates = col("latitude").isNotNull() & col("longitude").isNotNull()
    lookup_status = first_candidates(lookup).select(
        "address", has_coordinates.alias("placed")
    )
    attempts = responses.groupBy("address").agg(
        count_distinct("request_id").alias("attempts"),
        F.max("answered_at").alias("last_attempt_at"),
    )
    reason = when(col("placed").isNull(), "unknown").when(
        ~col("placed"), "no_coordinates"
    )
    return (
        address_stats.join(lookup_status, "address", "left")
        .select("address", reason.alias("reason"), "listings", "first_date")
        .filter(col("reason").isNotNull())
        .join(attempts, "address", "left")
        .fillna({"attempts": 0})
    )


def find_misplaced_sites(
    listings: DataFrame, max_km: float = 3.0, min_sites: int = 3
) -> DataFrame:
    """Find sites (distinct address and coordinate pairs) more than `max_km` from their locality's median point."""
    valid_listings = listings.filter(
        has_valid_coordinates() & extract_locality(col("address")).isNotNull()
    )
    sites = valid_listings.groupBy("address", *COORDINATE_COLUMNS).agg(
        count("*").alias("listings")
    )
    sites = staged(sites.withColumn("locality", extract_locality(col("address"))))
    center_columns = {f"center_{name}": col(name) for name in COORDINATE_COLUMNS}
    centers = compute_medians(
        sites, ["locality"], center_columns, degree_blocks
    ).filter(col("n_rows") >= min_sites)
    distance_km = distance_m(*map(col, (*COORDINATE_COLUMNS, *center_columns))) / 1000
    return (
        salted_join(sites, centers, ["locality"])
        .select(
            "address",
            *COORDINATE_COLUMNS,
            "locality",
            *center_columns,
            distance_km.alias("distance_km"),
            "listings",
        )
        .filter(col("distance_km") > max_km)
    )


def variants(listings: DataFrame) -> DataFrame:
    """Return each address spelling with its normalized key and the most frequent spelling for that key."""
    address_counts = (
        listings.filter(col("address").isNotNull())
        .groupBy("address")
        .agg(count("*").alias("n_rows"))
    )
    spellings = staged(
        address_counts.withColumn("address_key", address_key(col("address")))
    )
    most_frequent = F.min(struct(-col("n_rows"), "address"))["address"]
    canonical_addresses = spellings.groupBy("address_key").agg(
        most_frequent.alias("canonical_address"), count("*").alias("variants")
    )
    return salted_join(spellings, canonical_addresses, ["address_key"]).select(
        "address", "address_key", "canonical_address", "variants", "n_rows"
    )


def reparse_neighborhoods(listings: DataFrame) -> DataFrame:
    """Parse each address from the right and compare its neighborhood with the one gold parses from the left."""
    address = col("address")
    locality = extract_locality(address)
    before_locality = left(address, length(address) - length(locality) - 1)
    neighborhood = strip_whitespace(extract_street(locality))
    return (
        listings.groupBy("address")
        .count()
        .select(
            "address",
            strip_whitespace(before_locality).alias("street"),
            neighborhood.alias("neighborhood"),
            strip_whitespace(extract_address_suffix(locality)).alias("town"),
            neighborhood_of(address).alias("gold_neighborhood"),
            coalesce(
                neighborhood != strip_whitespace(neighborhood_of(address)), lit(False)
            ).alias("repaired"),
            col("count").alias("listings"),
        )
    )


def geocode_first_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and first-candidate coordinates of each raw geocoder response."""
    responses = read_table(spark, data_dir, "geocoder_answers").drop("answered_at")
    return extract_first_candidates(responses).distinct()


def geocode_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every silver listing with its coordinates, or the reason they are missing."""
    silver, lookup = (
        read_table(spark, data_dir, name)
        for name in ("silver_archive", "geocode_lookup")
    )
    return with_locations(silver, lookup)


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct addresses that still need a paid geocoder call."""
    tables = ("raw_listings", "geocode_lookup", "geocoder_answers")
    return get_geocoding_backlog(
        *(read_table(spark, data_dir, name) for name in tables)
    )


def geocode_misplacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geocoding errors too small for the city-wide outlier filter: sites over 3 km from their locality's center."""
    return find_misplaced_sites(read_table(spark, data_dir, "served_listings"))


def address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the scraped spelling variants of each address so it can be geocoded and counted once."""
    return variants(read_table(spark, data_dir, "raw_listings"))


def fuzzy_geocode_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled addresses to known ones to avoid extra geocoder calls."""
    bronze, lookup = (
        read_table(spark, data_dir, name) for name in ("raw_listings", "geocode_lookup")
    )
    return find_fuzzy_matches(bronze, lookup)


def neighborhood_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correct neighborhood for each silver address, including where gold extracts a house number."""
    return reparse_neighborhoods(read_table(spark, data_dir, "silver_archive"))
