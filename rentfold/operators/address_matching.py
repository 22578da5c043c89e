"""Match addresses to the lookup table despite spelling differences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, instr, lit, struct, when

from rentfold.functions.addresses import (
    address_key,
    extract_address_suffix,
    extract_street,
)
from rentfold.operators.edit_distance import near_matches
from rentfold.sources.scratch import staged


def find_fuzzy_matches(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Match each address missing from the lookup to the closest known one by street edit distance.

    The suffix after the street must be identical and the street within two edits; otherwise the
    match is null. Addresses without a street or a comma are excluded.
    """

    def split_addresses(df: DataFrame) -> DataFrame:
        address = col("address")
        valid_addresses = (
            df.filter(instr(address, ",") > 1).select("address").distinct()
        )
        return valid_addresses.select(
            extract_address_suffix(address).alias("scope"),
            extract_street(address).alias("text"),
        )

    def build_address(street_col: str) -> Column:
        return concat(street_col, lit(","), "scope")

    known = staged(split_addresses(lookup))
    # Force a sort-merge join: repeated streets and localities compress so well that Spark would broadcast millions of addresses.
    unmatched = staged(
        split_addresses(listings).join(
            known.hint("merge"), ["scope", "text"], "left_anti"
        )
    )
    candidate = struct("edits", build_address("match").alias("matched_address"))
    candidates = near_matches(unmatched, known).select(
        "scope", "text", candidate.alias("option")
    )
    best_matches = (
        candidates.unionByName(unmatched, allowMissingColumns=True)
        .groupBy(build_address("text").alias("address"))
        .agg(F.min("option").alias("best"))
    )
    return best_matches.select("address", "best.matched_address", "best.edits")


def match_addresses(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each distinct address with its `matched_address` and `match_kind`, both null if unmatched.

    Rules apply in priority order: "exact" for identical text, "variant" for the same `address_key`,
    and "fuzzy" as in `find_fuzzy_matches`. Ties go to the first address in code point order.
    """
    known = lookup.select("address").distinct()
    exact_lookup = known.withColumn("exact", col("address"))
    variant_lookup = known.groupBy(address_key(col("address")).alias("key")).agg(
        F.min("address").alias("variant")
    )
    # Force sort-merge joins: both sides grow with the address count, and compressed size understates broadcast size.
    addresses = (
        listings.select("address")
        .distinct()
        .join(exact_lookup.hint("merge"), "address", "left")
    )
    addresses = addresses.withColumn("key", address_key(col("address"))).join(
        variant_lookup.hint("merge"), "key", "left"
    )
    addresses = staged(addresses.drop("key"))
    fuzzy_matches = find_fuzzy_matches(
        addresses.filter("exact IS NULL AND variant IS NULL"), lookup
    )
    matches = addresses.join(
        fuzzy_matches.select("address", col("matched_address").alias("fuzzy")).hint(
            "merge"
        ),
        "address",
        "left",
    )
    match_kinds = ("exact", "variant", "fuzzy")
    match_kind = coalesce(*(when(col(name).isNotNull(), name) for name in match_kinds))
    return matches.select(
        "address",
        coalesce(*match_kinds).alias("matched_address"),
        match_kind.alias("match_kind"),
    )
