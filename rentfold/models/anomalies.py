"""Multivariate anomaly detection for listings whose values are plausible individually but not jointly."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from rentfold.operators.regression import linear_combination, compute_moments
from rentfold.schemas import LISTING_COLUMNS
from rentfold.sources.tables import read_table

FEATURES = (
    "ln(price)",
    "ln(total_price)",
    "ln(floor_size)",
    "number_of_rooms",
    "number_of_bathrooms",
)
# 99.9th percentile of the chi-square distribution with five degrees of freedom.
ANOMALY_THRESHOLD = 20.515


def compute_anomaly_scores(listings: DataFrame) -> DataFrame:
    """Score listings by squared Mahalanobis distance from the mean. Scores are null if the covariance is singular."""
    valid_df = listings.filter(
        "price > 0 AND total_price > 0 AND floor_size > 0"
    ).select(*LISTING_COLUMNS)
    moments = compute_moments(valid_df, FEATURES)
    score = lit(None).cast("double")
    if not moments.is_singular():
        whitening_matrix = np.linalg.inv(
            np.linalg.cholesky(moments.scatter / (moments.rows - 1))
        )
        centered = [
            expr(feature) - float(mean)
            for feature, mean in zip(FEATURES, moments.means)
        ]
        score = sum(
            linear_combination(row[: i + 1], centered) ** 2
            for i, row in enumerate(whitening_matrix)
        )
    return valid_df.withColumn("score", score).withColumn(
        "is_anomaly", col("score") > ANOMALY_THRESHOLD
    )


def listing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score served listings jointly on rent, total price, floor size, rooms and bathrooms."""
    return compute_anomaly_scores(read_table(spark, data_dir, "served_listings"))
