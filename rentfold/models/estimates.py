"""Fair rent estimation and floor size imputation, evaluated on held-out addresses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, nullif, percentile_approx

from rentfold.models.area_model import AreaModel, ModelSpec, fit
from rentfold.models.holdout import is_held_out
from rentfold.operators.cleaning import parse_listings
from rentfold.schemas import DOUBLE, LISTING_COLUMNS, SILVER_SCHEMA, build_schema
from rentfold.sources.scratch import staged, new_output_path
from rentfold.sources.tables import create_empty_df, read_table

log = logging.getLogger(__name__)

_COUNT_FEATURES = (
    "least(greatest(number_of_rooms, 0), 10)",
    "least(greatest(number_of_bathrooms, 0), 10)",
)
# Key on `neighborhood, town`, because names such as Centro occur in many towns.
_LOCALITY = "lower(replace(substring_index(address, ',', -2), ' ', ''))"
_TOWN = "lower(replace(substring_index(address, ',', -1), ' ', ''))"
# Grid cell of about 1 km, which locates a listing even if its address is misspelled.
_GRID_CELL = "concat(floor(latitude * 100), ' ', floor(longitude * 100))"

RENT_SPEC = ModelSpec(
    "price", ("ln(floor_size)", *_COUNT_FEATURES), (_LOCALITY, _GRID_CELL, _TOWN)
)
FLOOR_SIZE_SPEC = ModelSpec(
    "floor_size", ("ln(price)", "ln(total_price)", *_COUNT_FEATURES), (_LOCALITY, _TOWN)
)


def compute_holdout_metrics(predictions: DataFrame) -> dict:
    """Return the row count, median relative error and prediction interval coverage."""
    relative_error = F.abs(col("estimate") - col("price")) / col("price")
    return (
        predictions.agg(
            count("*").alias("rows"),
            percentile_approx(relative_error, 0.5).alias("median_error"),
            avg(col("price").between(col("low"), col("high")).cast("int")).alias(
                "in_range"
            ),
        )
        .first()
        .asDict()
    )


def train_fair_rent(listings: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the rent model, log its holdout metrics and return the holdout predictions."""
    spark = listings.sparkSession
    valid_df = listings.filter("price > 0 AND floor_size > 0")
    model = fit(valid_df.filter(~is_held_out()), RENT_SPEC)
    if model is None:
        return create_empty_df(
            spark, build_schema(SILVER_SCHEMA, estimate=DOUBLE, low=DOUBLE, high=DOUBLE)
        )
    model.save(model_path)
    predictions = staged(
        model.score(valid_df.filter(is_held_out())).select(
            *LISTING_COLUMNS, "estimate", "low", "high"
        )
    )
    log.info(
        "fair rent model in %s, held out: %s",
        model_path,
        compute_holdout_metrics(predictions),
    )
    return predictions


def score_fair_rent(listings: DataFrame, model_path: str) -> DataFrame:
    """Add `estimate`, `low` and `high` from a saved model to geocoded listings with a positive floor size."""
    return AreaModel.load(listings.sparkSession, model_path).score(
        listings.filter("floor_size > 0")
    )


def estimate_floor_sizes(bronze: DataFrame) -> DataFrame:
    """Estimate floor size for listings missing only that field, and for held-out listings."""
    parsed_df = parse_listings(bronze).withColumn(
        "floor_size", nullif("floor_size", lit(0))
    )
    valid_df = parsed_df.filter("price > 0 AND total_price > 0 AND address != ''")
    listings = staged(
        valid_df.dropna(subset=["number_of_rooms", "number_of_bathrooms"]).distinct()
    )
    needs_estimate = col("floor_size").isNull() | is_held_out()
    model = fit(listings.filter(~needs_estimate), FLOOR_SIZE_SPEC, with_range=False)
    if model is None:
        return create_empty_df(
            bronze.sparkSession, build_schema(SILVER_SCHEMA, estimate=DOUBLE)
        )
    return model.score(listings.filter(needs_estimate)).select(
        *LISTING_COLUMNS, "estimate"
    )


def fair_rent_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate fair rent with an 80% prediction interval for served listings at held-out addresses."""
    listings = read_table(spark, data_dir, "served_listings")
    return train_fair_rent(listings, output or new_output_path(spark, "fair-rent"))


def impute_floor_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute floor size for raw listings that are excluded from silver because it is missing."""
    return estimate_floor_sizes(read_table(spark, data_dir, "raw_listings"))
