"""Parse bronze strings into typed listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from rentfold.functions.addresses import neighborhood_of
from rentfold.functions.numbers import count_number, digits_number
from rentfold.schemas import LISTING_COLUMNS

# Fields parsed by stripping currency symbols, separators and units.
DIGIT_FIELDS = ("price", "total_price", "floor_size")


def parse_field(field: str) -> Column:
    """Parse a bronze field to its silver type, returning null on failure."""
    if field == "address":
        return col(field)
    parser = digits_number if field in DIGIT_FIELDS else count_number
    return parser(col(field))


def parse_listings(bronze: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols` followed by the six parsed listing fields.

    The values are wrapped in a generator to block predicate pushdown. Otherwise later filters
    would be pushed below the parsing, and every regex would be evaluated twice.
    """
    values = struct(*(parse_field(field).alias(field) for field in LISTING_COLUMNS))
    return bronze.select(*passthrough_cols, inline(array(values)))


def get_complete_listings(bronze: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the rows in which all six fields parse, including duplicates."""
    return parse_listings(bronze, *passthrough_cols).dropna(
        subset=list(LISTING_COLUMNS)
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Deduplicate complete listings on parsed values, so price formatting is ignored but different prices are kept."""
    return get_complete_listings(bronze).distinct()


def to_silver_with_added_on(bronze: DataFrame) -> DataFrame:
    """Deduplicate like `to_silver`, adding each listing's earliest scrape date as `added_on`."""
    return (
        get_complete_listings(bronze, "scrape_date")
        .groupBy(*LISTING_COLUMNS)
        .agg(F.min("scrape_date").alias("added_on"))
    )


def get_apartment_observations(bronze: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the complete rows with a non-empty address, which is needed to track a flat over time."""
    return get_complete_listings(bronze.filter(col("address") != ""), *passthrough_cols)


def filter_with_neighborhood(listings: DataFrame) -> DataFrame:
    """Keep the rows whose address contains a neighborhood, and add it as a column."""
    filtered = listings.filter(col("address").contains(","))
    return filtered.withColumn("neighborhood", neighborhood_of(col("address")))
