"""Dashboard views over the serving table. Neighborhood names are matched exactly, without normalization."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from rentfold.operators.ordered import (
    compute_medians,
    compute_percentiles,
    with_running_totals,
)
from rentfold.operators.skew import salted_join
from rentfold.schemas import GOLD_SCHEMA, LISTING_COLUMNS
from rentfold.sources.scratch import new_output_path
from rentfold.sources.tables import read_table, replace_table

AVERAGE_COLUMNS = {
    "avg_price": "price",
    "avg_total_price": "total_price",
    "avg_floor_size": "floor_size",
    "avg_rooms": "number_of_rooms",
    "avg_bathrooms": "number_of_bathrooms",
}
FILTER_COLUMNS = ("neighborhood", "number_of_rooms", "number_of_bathrooms")


def _is_valid_listing() -> Column:
    """Return a predicate for listings with a positive size and rent, and a total of at least the rent."""
    return expr("floor_size > 0 AND price > 0 AND total_price >= price")


def compute_listing_averages(
    listings: DataFrame, by: str = "neighborhood"
) -> DataFrame:
    """Compute the listing count and `AVERAGE_COLUMNS` per group. Supports batch and streaming input."""
    avg_exprs = (avg(column).alias(name) for name, column in AVERAGE_COLUMNS.items())
    return listings.groupBy(by).agg(count("*").alias("listings"), *avg_exprs)


def with_neighborhood_averages(
    listings: DataFrame, neighborhood: str | None = None
) -> DataFrame:
    """Join each listing to its neighborhood's averages, optionally filtering to one neighborhood."""
    if neighborhood is not None:
        listings = listings.filter(col("neighborhood") == neighborhood)
    enriched = salted_join(
        listings, compute_listing_averages(listings), ["neighborhood"]
    )
    return enriched.select(*GOLD_SCHEMA.names, "listings", *AVERAGE_COLUMNS)


def build_filter_cube(listings: DataFrame) -> DataFrame:
    """Aggregate listings for every combination of filter columns. A null dimension means all values.

    The eight grouping sets are rolled up from the finest grain, so each listing is aggregated once.
    """
    sum_columns = ("price", "total_price", "floor_size")
    pre_aggregated = listings.groupBy(*FILTER_COLUMNS).agg(
        count("*").alias("n"),
        *(F.sum(col(name).cast("double")).alias(name) for name in sum_columns),
        F.min("total_price").alias("lowest"),
        F.max("total_price").alias("highest"),
    )
    return pre_aggregated.cube(*FILTER_COLUMNS).agg(
        F.sum("n").alias("listings"),
        *((F.sum(name) / F.sum("n")).alias(f"avg_{name}") for name in sum_columns),
        F.min("lowest").alias("min_total_price"),
        F.max("highest").alias("max_total_price"),
    )


def compute_price_percentiles(listings: DataFrame) -> DataFrame:
    """Compute the exact p10, p25, p50, p75 and p90 of total price per neighborhood and room count."""
    percentiles = {f"p{percent}": percent for percent in (10, 25, 50, 75, 90)}
    price_stats = compute_percentiles(
        listings, ["neighborhood", "number_of_rooms"], "total_price", percentiles
    )
    return price_stats.withColumnRenamed("n_rows", "listings")


def compute_cost_histogram(listings: DataFrame, bin_width: int = 500) -> DataFrame:
    """Compute a total price histogram per neighborhood, with each bin's share and cumulative share."""
    cost = col("total_price").cast("long")
    bins = listings.groupBy(
        "neighborhood", (cost - pmod(cost, bin_width)).alias("band_from")
    )
    neighborhood_window = Window.partitionBy("neighborhood")
    total_listings = F.sum("listings").over(neighborhood_window)
    return bins.agg(count("*").alias("listings")).withColumns(
        {
            "share": col("listings") / total_listings,
            "share_within_budget": F.sum("listings").over(
                neighborhood_window.orderBy("band_from")
            )
            / total_listings,
        }
    )


def rank_neighborhoods_by_cost(listings: DataFrame) -> DataFrame:
    """Rank neighborhoods by total cost per square metre in descending order. Ties share a rank."""
    totals = (
        listings.filter(_is_valid_listing())
        .groupBy("neighborhood")
        .agg(
            count("*").alias("listings"),
            F.sum("total_price").alias("cost"),
            F.sum("price").alias("rent"),
            F.sum("floor_size").alias("area"),
        )
        .withColumns({"cost_per_m2": col("cost") / col("area"), "one": lit(1)})
    )
    return with_running_totals(
        totals, [], "cost_per_m2", ["one", "cost", "area"]
    ).selectExpr(
        "neighborhood",
        "listings",
        "cost_per_m2",
        "(cost - rent) / cost AS fee_share",
        "cost_per_m2 / (cost_total / area_total) AS vs_overall",
        "one_total - one_through + 1 AS cost_rank",
    )


def find_typical_listings(listings: DataFrame) -> DataFrame:
    """Find each neighborhood's listing closest to the median size and cost, among those with the modal room count."""
    group_keys = ["neighborhood"]
    size = col("floor_size")
    cost = col("total_price")
    medians = compute_medians(
        listings, group_keys, {"median_floor_size": size, "median_total_price": cost}
    )
    room_counts = (
        listings.groupBy(*group_keys, "number_of_rooms").count().groupBy(*group_keys)
    )
    rooms_mode = F.min(struct(-col("count"), "number_of_rooms"))["number_of_rooms"]
    stats = medians.drop("n_rows").join(
        room_counts.agg(rooms_mode.alias("usual_rooms")), group_keys
    )

    median_size = col("median_floor_size")
    median_cost = col("median_total_price")
    distance = (
        F.abs(size - median_size) * median_cost
        + F.abs(cost - median_cost) * median_size
    )
    output_columns = [name for name in LISTING_COLUMNS if name != "number_of_rooms"]
    return (
        salted_join(listings.select(*group_keys, *LISTING_COLUMNS), stats, group_keys)
        .filter(col("number_of_rooms") == col("usual_rooms"))
        .groupBy(*stats.columns)
        .agg(F.min(struct(distance, *output_columns)).alias("chosen"))
        .select(*stats.columns, *(f"chosen.{name}" for name in output_columns))
    )


def find_best_value_listings(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` cheapest listings per square metre for each neighborhood and room count.

    Spark applies the rank limit within each task before the shuffle, regardless of group size.
    """
    rank_window = Window.partitionBy("neighborhood", "number_of_rooms").orderBy(
        "cost_per_m2", "total_price", "price", "address", "number_of_bathrooms"
    )
    return (
        listings.filter(_is_valid_listing())
        .withColumn("cost_per_m2", col("total_price") / col("floor_size"))
        .select(
            "neighborhood",
            row_number().over(rank_window).alias("value_rank"),
            *LISTING_COLUMNS,
            "cost_per_m2",
        )
        .filter(col("value_rank") <= top_n)
    )


def weighted_sample(listings: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample up to `size` listings per neighborhood, weighting each by the number of listings it represents.

    Sampling uses a seeded hash of the listing, so it is deterministic across row orders and task retries.
    """
    hash_window = Window.partitionBy("neighborhood").orderBy(
        xxhash64(lit(seed), *LISTING_COLUMNS), *LISTING_COLUMNS
    )
    sampled = listings.withColumn("ticket", row_number().over(hash_window)).filter(
        col("ticket") <= size
    )
    weight = col("count") / least("count", lit(size))
    return sampled.join(
        listings.groupBy("neighborhood").count(), "neighborhood"
    ).select(*GOLD_SCHEMA.names, weight.alias("weight"))


def _read_served_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "served_listings")


def neighborhood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main view: listing averages per neighborhood."""
    return compute_listing_averages(_read_served_listings(spark, data_dir))


def neighborhood_detail(
    spark: SparkSession, data_dir: str, neighborhood: str | None = None
) -> DataFrame:
    """Return the drill-down view: listings with neighborhood averages, optionally filtered by exact name."""
    return with_neighborhood_averages(
        _read_served_listings(spark, data_dir), neighborhood
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the averages for all combinations of neighborhood, rooms and bathrooms as a table."""
    return replace_table(
        build_filter_cube(_read_served_listings(spark, data_dir)),
        output or new_output_path(spark, "cube"),
    )


def rent_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total price percentiles per neighborhood and room count."""
    return compute_price_percentiles(_read_served_listings(spark, data_dir))


def rent_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's total price histogram, with the share of listings within each budget."""
    return compute_cost_histogram(_read_served_listings(spark, data_dir))


def neighborhood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return neighborhoods ranked by cost per square metre, with the share of fees and taxes."""
    return rank_neighborhoods_by_cost(_read_served_listings(spark, data_dir))


def typical_apartment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most representative listing in each neighborhood."""
    return find_typical_listings(_read_served_listings(spark, data_dir))


def best_value_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest listings per square metre for each neighborhood and room count."""
    return find_best_value_listings(_read_served_listings(spark, data_dir))


def dashboard_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a small weighted sample, stratified by neighborhood, for maps and scatter plots."""
    return weighted_sample(_read_served_listings(spark, data_dir), size, seed)
