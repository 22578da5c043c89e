"""Entity resolution: assign each ad a flat ID that stays stable across runs.

Ads can only match within a block, defined by place and layout. Close matches are first grouped into
a cluster (`strand`): ads with the same known fee, nearly the same size, and rents connected by small
steps. `match_evidence` then scores whether clusters are the same flat despite a missing, malformed
or conflicting value.

Every step groups by block plus other keys, so small blocks need only one shuffle by block for all
steps. Large blocks are reshuffled on the finer keys of each step to avoid skew.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    dense_rank,
    explode,
    floor,
    inline,
    left,
    lit,
    log,
    lpad,
    map_from_entries,
    md5,
    sort_array,
    struct,
    substr,
    to_json,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from rentfold.operators.components import scoped_connected_components
from rentfold.operators.match_evidence import (
    find_likely_matches,
    with_normalized_amounts,
)
from rentfold.operators.skew import compute_num_partitions
from rentfold.schemas import (
    DATE,
    LISTING_COLUMNS,
    LONG,
    SILVER_SCHEMA,
    TEXT,
    build_schema,
)
from rentfold.sources.scratch import staged, stage_with_count

# Maximum single change in a flat's rent, whether between agents or from a price cut or relisting.
RENT_STEP_PERCENT = 15
# Agents round sizes up or down. A wider run of consecutive sizes is split into several flats.
MAX_SIZE_SPREAD = 2
BLOCKING_KEYS = ["place", "number_of_rooms", "number_of_bathrooms"]
KIND_KEYS = ["block", "kind"]
OFFER_KEYS = [*KIND_KEYS, "floor_size", "band"]
SIZE_RUN_KEYS = [*KIND_KEYS, "span", "rents", "row"]
ISSUE_DIGITS = 9
# Blocks with more ads than this are treated as large.
MAX_BLOCK_SIZE = 1000
# Bounds memory use: a task holds its ads in about a dozen sorts at once.
ADS_PER_TASK = 100_000

# `issued_id` is the first ID assigned to an ad, and `issue` is the number of the run that created its `flat_id`.
IDENTIFIED_ADS_SCHEMA = build_schema(
    SILVER_SCHEMA,
    place=TEXT,
    first_seen=DATE,
    last_seen=DATE,
    flat_id=TEXT,
    issue=LONG,
    issued_id=TEXT,
)


def assign_flat_ids(
    ads: DataFrame, run_number: int, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Assign an ID to every ad in the materialized table `ads`, where new ads have a null `flat_id`.

    The input must contain complete blocks. A new flat's ID is a hash of one of its ads. If a new ad
    links two existing flats, the older ID is kept. `renamed` flags the ads whose ID changed, and
    other columns pass through.
    """
    num_ads, num_existing = ads.agg(count("*"), count("flat_id")).first()
    hashed = ads.withColumn("block", xxhash64(*BLOCKING_KEYS))
    block_sizes = hashed.groupBy("block").count()
    large_blocks, num_large_blocks = stage_with_count(
        block_sizes.filter(col("count") > max_block_size).select("block")
    )
    small_block_ads = (
        hashed.join(large_blocks, "block", "left_anti") if num_large_blocks else ads
    ).withColumn("block", _hash_values(*BLOCKING_KEYS))
    small_block_ads = _with_match_features(
        small_block_ads.repartition(
            compute_num_partitions(ads.sparkSession, num_ads, ADS_PER_TASK), "block"
        )
    )

    # Recomputing the offers of small blocks is cheaper than materializing and reshuffling them.
    offers = _group_into_offers(small_block_ads, run_number)
    num_other_candidates = count("*").over(Window.partitionBy("block")) - 1
    edges = [
        find_likely_matches(
            _build_match_candidates(offers).withColumn("rivals", num_other_candidates)
        ),
        *([_get_existing_id_links(offers)] if num_existing else []),
    ]
    if num_large_blocks:
        large_block_ads = _with_match_features(
            hashed.join(large_blocks, "block", "left_semi").withColumn(
                "block", _hash_values(*BLOCKING_KEYS)
            )
        )
        large_block_offers = staged(_group_into_offers(large_block_ads, run_number))
        candidates = staged(
            _build_match_candidates(large_block_offers.repartition("block", "flat"))
        )
        candidate_counts = staged(
            candidates.groupBy("block").agg((count("*") - 1).alias("rivals"))
        )
        edges += [
            find_likely_matches(candidates.join(broadcast(candidate_counts), "block")),
            _get_existing_id_links(large_block_offers),
        ]
    id_mapping = _resolve_merged_ids(reduce(DataFrame.union, edges))

    by_block = (
        id_mapping.join(broadcast(candidate_counts), "block", "left_anti")
        if num_large_blocks
        else id_mapping
    ).groupBy("block")
    block_id_maps = by_block.agg(
        map_from_entries(collect_list(struct("flat", "name"))).alias("names")
    )
    resolved = _group_into_offers(small_block_ads, run_number, carry=ads.columns).join(
        block_id_maps, "block", "left"
    )
    resolved = resolved.select(
        coalesce(try_element_at("names", "flat"), "flat").alias("name"), inline("ads")
    )
    if num_large_blocks:
        offer_ids = large_block_offers.join(id_mapping, ["block", "flat"], "left")
        offer_ids = offer_ids.select(
            *OFFER_KEYS, coalesce("name", "flat").alias("name")
        )
        resolved = resolved.unionByName(
            large_block_ads.join(offer_ids, OFFER_KEYS).select(*resolved.columns)
        )

    flat_id = substr("name", lit(ISSUE_DIGITS + 1))
    id_cols = {
        "renamed": ~col("flat_id").eqNullSafe(flat_id),
        "flat_id": flat_id,
        "issue": left("name", lit(ISSUE_DIGITS)).cast("long"),
        "issued_id": coalesce("issued_id", flat_id),
    }
    return resolved.withColumns(id_cols).select(*ads.columns, "renamed")


def get_id_aliases(ads: DataFrame) -> DataFrame:
    """Map each superseded `issued_id` to its current `flat_id`."""
    return (
        ads.filter(col("issued_id") != col("flat_id"))
        .select("issued_id", "flat_id")
        .distinct()
    )


def _with_match_features(ads: DataFrame) -> DataFrame:
    return with_normalized_amounts(ads).withColumns(
        {"kind": _match_group_key(), "band": _rent_band()}
    )


def _group_into_offers(
    ads: DataFrame, run_number: int, carry: list[str] | None = None
) -> DataFrame:
    """Group ads into offers by `OFFER_KEYS` and cluster them. Any `carry` columns are collected into an `ads` array."""
    attributes = struct(
        F.min(struct("first_seen", *LISTING_COLUMNS)).alias("earliest"),
        F.max("last_seen").alias("last_seen"),
        bool_or("no_fee").alias("no_fee"),
        "fee",
        *([collect_list(struct(*carry)).alias("ads")] if carry else []),
    )
    offers = ads.groupBy(*OFFER_KEYS, "fee").agg(
        F.min("rent").alias("low"),
        F.max("rent").alias("high"),
        collect_set(_sortable_id(col("issue"), col("flat_id"))).alias("given"),
        attributes.alias("facts"),
    )
    return _assign_provisional_ids(_assign_rent_chains(offers), run_number)


def _get_existing_id_links(offers: DataFrame) -> DataFrame:
    """Return edges from each provisional flat ID to the other IDs already assigned to its ads."""
    return offers.select("block", "flat", explode("given").alias("partner")).filter(
        "flat != partner"
    )


def _resolve_merged_ids(edges: DataFrame) -> DataFrame:
    """Return each `flat` that is merged into another, with its `block` and the canonical ID as `name`."""
    edges = staged(edges.toDF("scope", "a", "b"))
    id_mapping = (
        scoped_connected_components(edges).toDF("flat", "name").filter("flat != name")
    )
    nodes = edges.select(
        col("scope").alias("block"), explode(array("a", "b")).alias("flat")
    )
    return staged(nodes.distinct().join(id_mapping, "flat"))


def _hash_values(*values: Column | str) -> Column:
    """Return a binary MD5 hash of the values, which must be one string followed by numbers."""
    return unhex(md5(concat_ws("|", *values)))


def _sortable_id(run_number: Column, flat_id: Column) -> Column:
    """Prefix the ID with its zero-padded run number so that older IDs sort first."""
    return concat(lpad(run_number.cast("string"), ISSUE_DIGITS, "0"), flat_id)


def _match_group_key() -> Column:
    """Return the key shared by ads that may be clustered. Ads without a fee must match exactly on size and rent."""
    return _hash_values(
        *BLOCKING_KEYS,
        coalesce(col("fee").cast("string"), concat_ws(" at ", "floor_size", "rent")),
    )


def _rent_band() -> Column:
    """Bucket rents into log-scale bands narrower than `RENT_STEP_PERCENT`. There are fewer than 200 bands."""
    return coalesce(
        floor(log("rent") / (0.98 * math.log1p(RENT_STEP_PERCENT / 100))), lit(-1)
    )


def _assign_rent_chains(offers: DataFrame) -> DataFrame:
    """Add `size`, the size group within a size run (`SIZE_RUN_KEYS`), and `chain`, the rent chain ID within that group.

    Size runs are built within a rent chain (`rents`), so an ad with an unrelated rent cannot extend one.
    Those chains are built within a `span` of consecutive sizes, so unrelated sizes cannot link rents.
    """
    chained = _with_chain_id(
        offers.withColumn("span", _consecutive_size_group_id(*KIND_KEYS)),
        "rents",
        *KIND_KEYS,
        "span",
    )
    size_runs = chained.withColumn(
        "row", _consecutive_size_group_id(*KIND_KEYS, "span", "rents")
    )
    return _with_chain_id(
        _split_size_groups(size_runs), "chain", *SIZE_RUN_KEYS, "size"
    )


def _consecutive_size_group_id(*partition_cols: str) -> Column:
    """Return a group ID for each run of consecutive sizes (gaps and islands)."""
    return col("floor_size").cast("long") - dense_rank().over(
        Window.partitionBy(*partition_cols).orderBy("floor_size")
    )


def _with_chain_id(
    offers: DataFrame, output_col: str, *partition_cols: str
) -> DataFrame:
    """Add a chain ID that increments wherever the gap between sorted rents exceeds `RENT_STEP_PERCENT`."""
    rent_window = Window.partitionBy(*partition_cols).orderBy("low", "floor_size")
    prev_max_rent = (
        F.max("high")
        .over(rent_window.rowsBetween(Window.unboundedPreceding, -1))
        .cast("long")
    )
    with_breaks = offers.withColumn(
        "breaks",
        100 * col("low").cast("long") > (100 + RENT_STEP_PERCENT) * prev_max_rent,
    )
    return with_breaks.withColumn(
        output_col, count_if("breaks").over(rent_window)
    ).drop("breaks")


def _split_size_groups(size_runs: DataFrame) -> DataFrame:
    """Split each size run, in ascending order, into groups within `MAX_SIZE_SPREAD`. `size` is the group's minimum.

    A size joins a group only if the largest size of its existing flats (`reach`) also fits.
    Otherwise each new minimum size would shift every boundary and gradually merge existing flats.
    """
    size = col("floor_size").cast("long")
    existing_id = array_min("given")
    max_size = when(existing_id.isNull(), size).otherwise(
        F.max(size).over(Window.partitionBy(*KIND_KEYS, existing_id))
    )
    with_max_size = size_runs.withColumn("reach", max_size).withColumn(
        "reach", F.max("reach").over(Window.partitionBy(*SIZE_RUN_KEYS, "floor_size"))
    )
    offer_struct = struct(
        "floor_size", "band", "reach", "low", "high", "given", "facts"
    )
    grouped = with_max_size.groupBy(*SIZE_RUN_KEYS).agg(
        sort_array(collect_list(offer_struct)).alias("offers")
    )

    def append_group_start(acc: Column, offer: Column) -> Column:
        current_start = try_element_at(acc, lit(-1))
        return array_append(
            acc,
            when(
                offer["reach"] - current_start <= MAX_SIZE_SPREAD, current_start
            ).otherwise(offer["floor_size"]),
        )

    group_starts = aggregate("offers", array().cast("array<long>"), append_group_start)
    return grouped.select(
        *SIZE_RUN_KEYS,
        inline(
            zip_with(
                "offers",
                group_starts,
                lambda offer, start: offer.withField("size", start),
            )
        ),
    )


def _assign_provisional_ids(offers: DataFrame, run_number: int) -> DataFrame:
    """Add a new cluster ID (`strand`) and a provisional `flat` ID: the cluster's oldest existing ID, or else the new one."""
    cluster_window = Window.partitionBy(*SIZE_RUN_KEYS, "size", "chain")
    new_id = _sortable_id(
        lit(run_number),
        md5(
            to_json(
                F.min("facts.earliest").over(cluster_window).dropFields("first_seen")
            )
        ),
    )
    oldest_id = F.min(array_min("given")).over(cluster_window)
    return offers.select(
        *OFFER_KEYS,
        "low",
        "high",
        "given",
        "facts.*",
        new_id.alias("strand"),
        coalesce(oldest_id, new_id).alias("flat"),
    )


def _build_match_candidates(offers: DataFrame) -> DataFrame:
    """Aggregate offers by cluster for `find_likely_matches`. An existing cluster without a fee inherits its flat's fee."""
    size = col("floor_size").cast("long")
    clusters = offers.groupBy("flat", "strand", "block", "fee").agg(
        F.min(size).alias("small"),
        F.max(size).alias("large"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.min("earliest.first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        bool_or("no_fee").alias("no_fee"),
    )
    fee = coalesce("fee", F.min("fee").over(Window.partitionBy("block", "flat")))
    return clusters.withColumns({"fee": fee, "stored": col("flat") != col("strand")})
