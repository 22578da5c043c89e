"""Near-duplicate detection and entity resolution for ads that exact deduplication misses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    instr,
    least,
    lit,
    regexp_replace,
    struct,
)

from rentfold.functions.addresses import (
    address_key,
    extract_address_suffix,
    extract_street,
)
from rentfold.operators.ad_clusters import cluster_ads
from rentfold.operators.cleaning import get_apartment_observations
from rentfold.operators.edit_distance import near_matches
from rentfold.operators.flat_ids import (
    BLOCKING_KEYS,
    IDENTIFIED_ADS_SCHEMA,
    assign_flat_ids,
)
from rentfold.operators.skew import find_hot_keys, salted_join
from rentfold.schemas import LISTING_COLUMNS
from rentfold.sources.lake import Lake
from rentfold.sources.scratch import passing_copies, staged
from rentfold.sources.tables import read_table
from rentfold.sources.versioned import UpsertTable

ROOM_COLUMNS = ("number_of_rooms", "number_of_bathrooms")
# Maximum rent difference between agents' ads for the same flat.
AGENT_GAP_PERCENT = 5

# Portuguese street type abbreviations and their full forms, as normalized by `address_key`.
STREET_TYPES = {
    "r": "rua",
    "av": "avenida",
    "al": "alameda",
    "tv": "travessa",
    "trav": "travessa",
    "pc": "praca",
}


def cluster_duplicate_ads(bronze: DataFrame) -> DataFrame:
    """Cluster near-duplicate ads and return each listing with its cluster's size and cheapest ad."""
    ads = get_apartment_observations(bronze).distinct()
    clustered = staged(cluster_ads(ads, ["address", *ROOM_COLUMNS], AGENT_GAP_PERCENT))
    lead_columns = ("price", "total_price", "floor_size")
    cluster_stats = clustered.groupBy("cluster").agg(
        count("*").alias("cluster_size"), F.min(struct(*lead_columns)).alias("lead")
    )
    return salted_join(clustered, cluster_stats, ["cluster"]).select(
        *LISTING_COLUMNS,
        "cluster_size",
        *(col("lead")[name].alias(f"lead_{name}") for name in lead_columns),
    )


def _standardize_address(address: Column) -> Column:
    """Return the address key with quoted advertising text removed and the street type expanded."""
    key = regexp_replace(address_key(address), r' ?"[^"]*"', "")
    for abbreviation, full_form in STREET_TYPES.items():
        key = regexp_replace(key, rf"^{abbreviation}\.? ", f"{full_form} ")
    return key


def resolve_addresses(ads: DataFrame, lookup: DataFrame) -> DataFrame:
    """Map each distinct address in `ads` to its canonical form, `place`.

    An address missing from the lookup is fuzzy-matched to the closest lookup entry in the same
    locality, up to an edit distance of two.
    """
    addresses = ads.select("address", lit(False).alias("known")).unionByName(
        lookup.select("address", lit(True).alias("known"))
    )
    addresses = addresses.groupBy("address").agg(
        F.max("known").alias("known"), (~F.min("known")).alias("listed")
    )
    addresses = staged(
        addresses.withColumn("key", _standardize_address(col("address")))
    )

    key = col("key")
    keys = (
        addresses.filter(instr(key, ",") > 1)
        .groupBy("key")
        .agg(F.max("known").alias("known"))
    )
    streets = staged(
        keys.select(
            extract_address_suffix(key).alias("scope"),
            extract_street(key).alias("text"),
            "known",
        )
    )
    matches = near_matches(
        streets.filter("NOT known").drop("known"), streets.filter("known").drop("known")
    )
    best_match = F.min(struct("edits", concat_ws(",", "match", "scope").alias("key")))[
        "key"
    ]
    corrections = matches.groupBy(concat_ws(",", "text", "scope").alias("key")).agg(
        best_match.alias("corrected")
    )
    corrected = salted_join(addresses.filter("listed"), corrections, ["key"], "left")
    return corrected.select("address", coalesce("corrected", "key").alias("place"))


def open_registry(spark: SparkSession, registry_path: str) -> UpsertTable:
    """Open the registry of all ads seen so far, with their canonical addresses, dates and flat IDs."""
    return UpsertTable(spark, registry_path, IDENTIFIED_ADS_SCHEMA, LISTING_COLUMNS)


def register_ads(bronze: DataFrame, lookup: DataFrame, registry: UpsertTable) -> None:
    """Assign flat IDs to new ads in `bronze` with `assign_flat_ids` and upsert them into the registry.

    `bronze` may be the full history or an incremental batch. Stored ads are only rematched if they share
    a canonical address and layout with a new ad. Only ads that are new, have a wider date range or get a
    different ID are written. An ID changes only when a new ad merges two flats.
    """
    observed = get_apartment_observations(bronze, "scrape_date").groupBy(
        *LISTING_COLUMNS
    )
    observed = staged(
        observed.agg(
            F.min("scrape_date").alias("since"), F.max("scrape_date").alias("until")
        )
    )
    date_bounds = {
        "first_seen": least("since", "first_seen"),
        "last_seen": greatest("until", "last_seen"),
    }
    updates = observed.join(
        registry.read(only=observed.select(*LISTING_COLUMNS)),
        list(LISTING_COLUMNS),
        "left",
    )
    updates = updates.filter(
        "flat_id IS NULL OR since < first_seen OR until > last_seen"
    )
    updates = updates.withColumns(date_bounds).select(*IDENTIFIED_ADS_SCHEMA.names)

    new_ads = updates.filter(col("flat_id").isNull()).drop("place")
    resolved = salted_join(
        new_ads,
        resolve_addresses(new_ads, lookup),
        ["address"],
        hot=find_hot_keys(observed, ["address"]),
    )
    changed = staged(updates.filter(col("flat_id").isNotNull()).unionByName(resolved))

    affected_blocks = (
        changed.filter(col("flat_id").isNull()).select(*BLOCKING_KEYS).distinct()
    )
    unchanged = registry.read(only=affected_blocks).join(
        changed, list(LISTING_COLUMNS), "left_anti"
    )
    ads = changed.withColumn("changed", lit(True)).unionByName(
        staged(unchanged), allowMissingColumns=True
    )
    batch_id = registry.last_batch() + 1
    registry.upsert(
        assign_flat_ids(ads, batch_id).filter("changed OR renamed"), batch_id
    )


def resolve_flats(
    bronze: DataFrame, lookup: DataFrame, registry_path: str
) -> DataFrame:
    """Run `register_ads` and return every registered ad with its flat's ID, canonical address and history.

    `issued_id` is the ID originally assigned to the ad.
    """
    registry = open_registry(bronze.sparkSession, registry_path)
    with passing_copies():
        register_ads(bronze, lookup, registry)

    ads = registry.read()
    date_bounds = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    flats = ads.groupBy("flat_id").agg(count("*").alias("flat_ads"), *date_bounds)
    flats = flats.withColumnsRenamed(
        {"first_seen": "flat_first_seen", "last_seen": "flat_last_seen"}
    )
    return salted_join(ads, flats, ["flat_id"]).select(
        *LISTING_COLUMNS,
        "flat_id",
        col("place").alias("flat_address"),
        "flat_ads",
        "flat_first_seen",
        "flat_last_seen",
        "issued_id",
    )


def duplicate_ad_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of agents' ads for the same flat: same address, with similar rent and size."""
    return cluster_duplicate_ads(read_table(spark, data_dir, "raw_listings"))


def flat_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flat a stable ID across misspellings, price changes, agents and relistings."""
    bronze, lookup = (
        read_table(spark, data_dir, name) for name in ("raw_listings", "geocode_lookup")
    )
    return resolve_flats(bronze, lookup, Lake.fresh(spark).flats)
