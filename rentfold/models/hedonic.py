"""Hedonic regression of rent on floor size, rooms, bathrooms and neighborhood."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, exp, lit, log, when

from rentfold.operators.regression import linear_combination, compute_moments
from rentfold.sources.tables import read_table

FEATURES = ("log_size", "number_of_rooms", "number_of_bathrooms")


def fit_hedonic_model(listings: DataFrame) -> DataFrame:
    """Fit ln(price) = a(neighborhood) + s ln(size) + r rooms + t bathrooms by least squares.

    Returns exp(a) as `base_rent`, along with s, exp(r) and exp(t). All are null if there is no unique solution.
    """
    features_df = listings.filter("price > 0 AND floor_size > 0").withColumns(
        {"log_size": log("floor_size"), "log_price": log("price")}
    )
    moments = compute_moments(
        features_df, [*FEATURES, "log_price"], within=["neighborhood"]
    )
    is_full_rank = lit(not moments.is_singular(len(FEATURES)))
    size_coef, rooms_coef, bathrooms_coef = slopes = moments.slopes().tolist()
    intercept = avg("log_price") - linear_combination(
        slopes, [avg(name) for name in FEATURES]
    )
    return features_df.groupBy("neighborhood").agg(
        count("*").alias("listings"),
        when(is_full_rank, exp(intercept)).alias("base_rent"),
        when(is_full_rank, size_coef).alias("size_elasticity"),
        when(is_full_rank, exp(lit(rooms_coef))).alias("room_factor"),
        when(is_full_rank, exp(lit(bathrooms_coef))).alias("bathroom_factor"),
    )


def hedonic_rent_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each served neighborhood's base rent, controlling for its property mix."""
    return fit_hedonic_model(read_table(spark, data_dir, "served_listings"))
