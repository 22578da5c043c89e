"""Probabilistic record linkage for groups of ads with the same location and layout.

Size, rent, fee and dates each contribute a log-likelihood ratio of match to non-match (Fellegi and
Sunter, "A theory for record linkage", 1969). Missing or malformed values have zero weight. The total
must exceed a threshold that rises with the number of candidates at the location, so evidence that
links two ads in a small building is not enough at a catch-all address.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    nullif,
    sequence,
    struct,
    transform,
    when,
)

# Silver strips separators from amounts, so an amount written with cents is inflated by this factor.
CENTS_PER_UNIT = 100
# Maximum plausible ratio of fee to rent.
MAX_FEE_RATIO = 2
# Prior odds of a match when a location and layout has only two ad groups (strands).
PRIOR_ODDS = 0.5
# Number of preceding strands, in rent order, that each strand is compared with per blocking key.
NUM_NEIGHBORS = 4

# (m, u) probabilities: the frequency of each comparison level among matches and among non-matches.
SIZE_MATCH_PROBS = {
    "equal": (0.85, 0.033),
    "one apart": (0.12, 0.063),
    "two apart": (0.008, 0.064),
    "with the 2 of m2": (0.01, 0.0005),
    "run together": (0.01, 0.01),
    "apart": (0.0002, 0.83),
}
RENT_MATCH_PROBS = {
    "equal": (0.3, 0.03),
    "within 5%": (0.42, 0.2),
    "within 15%": (0.22, 0.35),
    "within 25%": (0.06, 0.22),
    "apart": (0.00005, 0.2),
}
FEE_MATCH_PROBS = {
    "none stated": (0.04, 0.003),
    "unknown": (0.08, 0.08),
    "equal": (0.85, 0.009),
    "within 10%": (0.015, 0.12),
    "apart": (0.015, 0.79),
}
DATE_MATCH_PROBS = {"within four weeks": (0.7, 0.38), "apart": (0.3, 0.62)}


def with_normalized_amounts(ads: DataFrame) -> DataFrame:
    """Add the most likely `rent` and `fee` for each ad, and a `no_fee` flag for a stated fee of zero.

    Corrects a price or total that was inflated by parsing cents as whole units. A zero, negative or
    implausible fee becomes null. If the price looks like a sale or daily price, the total is used as the rent.
    """

    def is_plausible(rent: Column, total: Column) -> Column:
        return (rent > 0) & total.between(rent, (1 + MAX_FEE_RATIO) * rent)

    price = col("price").cast("long")
    total = col("total_price").cast("long")
    candidates = [
        (price, total),
        (price, floor(total / CENTS_PER_UNIT)),
        (floor(price / CENTS_PER_UNIT), total),
    ]
    out_of_proportion = (total > 0) & ((price > 10 * total) | (total > 10 * price))
    fallback_rent = when(out_of_proportion, total).otherwise(price)
    rent = coalesce(
        *(when(is_plausible(*pair), pair[0]) for pair in candidates), fallback_rent
    )
    fee = coalesce(
        *(when(is_plausible(*pair), pair[1] - pair[0]) for pair in candidates)
    )
    return ads.withColumns(
        {"rent": rent, "fee": nullif(fee, lit(0)), "no_fee": fee.eqNullSafe(0)}
    )


def compute_match_weight(a: Column, b: Column) -> Column:
    """Return the match weight, in bits, for two strands describing the same flat.

    Each strand is a struct with a size range (`small` to `large`), a rent range (`low` to `high`),
    `fee`, `no_fee`, `first_seen` and `last_seen`.
    """

    def get_gap_bounds(start: str, end: str) -> tuple[Column, Column]:
        """Return the minimum end and the maximum start of the two ranges."""
        return least(a[end], b[end]), greatest(a[start], b[start])

    def get_rent_bounds(strand: Column, offset: Column) -> Column:
        return array(strand["low"] + offset, strand["high"] + offset)

    size_spread = greatest(a["large"], b["large"]) - least(a["small"], b["small"])
    lower_size, upper_size = get_gap_bounds("small", "large")
    size_levels = {
        "equal": (size_spread <= 2) & (upper_size <= lower_size),
        "one apart": (size_spread <= 2) & (upper_size == lower_size + 1),
        "two apart": size_spread == 2,
        "with the 2 of m2": (upper_size % 10 == 2)
        & (F.abs(floor(upper_size / 10) - lower_size) <= 1),
        "run together": upper_size >= 10 * lower_size,
    }

    fee_missing = a["fee"].isNull() | b["fee"].isNull()
    same_total = arrays_overlap(
        *(get_rent_bounds(strand, coalesce(strand["fee"], lit(0))) for strand in (a, b))
    )
    lower_rent, upper_rent = get_gap_bounds("low", "high")
    rent_levels = {
        "equal": arrays_overlap(get_rent_bounds(a, lit(0)), get_rent_bounds(b, lit(0)))
        | (fee_missing & same_total),
        **{
            f"within {percent}%": 100 * upper_rent <= (100 + percent) * lower_rent
            for percent in (5, 15, 25)
        },
    }
    fee_levels = {
        "none stated": a["no_fee"] & b["no_fee"],
        "unknown": fee_missing,
        "equal": a["fee"] == b["fee"],
        "within 10%": 10 * greatest(a["fee"], b["fee"])
        <= 11 * least(a["fee"], b["fee"]),
    }
    gap_start, gap_end = get_gap_bounds("first_seen", "last_seen")
    date_levels = {"within four weeks": datediff(gap_end, gap_start) <= 28}
    return (
        _log_likelihood_ratio(size_levels, SIZE_MATCH_PROBS)
        + _log_likelihood_ratio(rent_levels, RENT_MATCH_PROBS)
        + _log_likelihood_ratio(fee_levels, FEE_MATCH_PROBS)
        + _log_likelihood_ratio(date_levels, DATE_MATCH_PROBS)
    )


def _log_likelihood_ratio(
    levels: dict[str, Column], probs: dict[str, tuple[float, float]]
) -> Column:
    """Return the weight of the first matching comparison level, defaulting to "apart"."""
    weights = {
        name: math.log2(m_prob / u_prob) for name, (m_prob, u_prob) in probs.items()
    }
    return coalesce(
        *(when(condition, weights[name]) for name, condition in levels.items()),
        lit(weights["apart"]),
    )


def find_likely_matches(strands: DataFrame) -> DataFrame:
    """Return the best `partner` for each `flat` within its `block`, if the match probability exceeds 50%.

    Each input strand must include `rivals`, the number of other strands in its block.
    Strands are further blocked by adjacent sizes and by fee, and compared only with their nearest
    neighbors by rent, so the number of comparisons grows linearly. Each flat links to a single partner
    of higher priority: known fee first, then `stored`, then oldest. An ad without a fee therefore cannot
    merge two flats. Two stored flats are never compared again.
    """
    size_keys = transform(
        sequence(col("small") - 1, "large"), lambda size: _blocking_key("size", size)
    )
    blocking_keys = array_compact(
        array_append(
            size_keys, when(col("fee").isNotNull(), _blocking_key("fee", col("fee")))
        )
    )
    priority = struct(col("fee").isNull(), ~col("stored"), "first_seen", "strand")
    record = struct(priority, *strands.drop("block", "rivals").columns)
    blocked_df = strands.filter("rivals > 0").select(
        "block", "rivals", explode(blocking_keys).alias("cell"), record.alias("own")
    )

    rent_window = Window.partitionBy("block", "cell").orderBy(
        "own.low", "own.small", "own.strand"
    )
    preceding = collect_list("own").over(rent_window.rowsBetween(-NUM_NEIGHBORS, -1))
    pairs = blocked_df.withColumn("before", preceding).select(
        "block", "rivals", "own", explode("before").alias("other")
    )
    pairs = pairs.withColumns(
        {"junior": greatest("own", "other"), "senior": least("own", "other")}
    )

    source, target = col("junior"), col("senior")
    is_candidate = (source["flat"] != target["flat"]) & ~(
        source["stored"] & target["stored"]
    )
    scored_match = struct(
        compute_match_weight(source, target).alias("bits"),
        target["flat"].alias("partner"),
    )
    best_matches = (
        pairs.filter(is_candidate)
        .groupBy("block", "rivals", source["flat"].alias("flat"))
        .agg(F.max(scored_match).alias("best"))
    )
    likely_matches = best_matches.filter(
        col("best.bits") > log2(col("rivals") / PRIOR_ODDS)
    )
    return likely_matches.select("block", "flat", "best.partner")


def _blocking_key(key_type: str, value: Column) -> Column:
    return struct(lit(key_type).alias("by"), value.alias("value"))
