"""Predict a point's neighborhood from nearby labeled points."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, struct, when

from rentfold.functions.geo import has_valid_coordinates, position
from rentfold.models.holdout import is_held_out
from rentfold.operators.proximity import (
    CUBE_COLUMNS,
    compute_grid_indexes,
    find_pairs_within_radius,
)
from rentfold.operators.skew import salted_join
from rentfold.schemas import COORDINATE_COLUMNS
from rentfold.sources.scratch import staged
from rentfold.sources.tables import read_table

INITIAL_RADIUS_M = 250.0
RADIUS_GROWTH_FACTOR = 8
# Labeled points are downsampled to landmarks on a grid this many times finer than the search radius.
LANDMARKS_PER_RADIUS = 12


def predict_neighborhoods(points: DataFrame, labeled: DataFrame) -> DataFrame:
    """Add a `predicted` neighborhood to each distinct point. `labeled` must not be empty.

    Landmarks within the search radius vote with inverse cubed distance weights, so the nearest
    usually wins but an isolated misspelling does not. Unmatched points are retried with a larger
    radius and a coarser grid, which bounds the number of landmarks joined to any point.
    """
    radius, predictions = INITIAL_RADIUS_M, []
    while True:
        neighbors = find_pairs_within_radius(
            points,
            staged(_select_landmarks(labeled, radius / LANDMARKS_PER_RADIUS)),
            radius,
        )
        weight = (
            sqrt("other.sites")
            / (col("distance_m") + radius / LANDMARKS_PER_RADIUS / 2) ** 3
        )
        vote_totals = neighbors.groupBy(*COORDINATE_COLUMNS, "other.neighborhood").agg(
            F.sum(weight).alias("votes")
        )
        top_label = F.min(struct(-col("votes"), "neighborhood"))["neighborhood"]
        top_labels = vote_totals.groupBy(*COORDINATE_COLUMNS).agg(
            top_label.alias("predicted")
        )
        result = staged(points.join(top_labels, list(COORDINATE_COLUMNS), "left"))
        predictions.append(result.filter(col("predicted").isNotNull()))
        points = result.filter(col("predicted").isNull()).drop("predicted")
        radius = radius * RADIUS_GROWTH_FACTOR
        if points.isEmpty():
            return reduce(DataFrame.unionByName, predictions)


def _select_landmarks(labeled: DataFrame, cell_size: float) -> DataFrame:
    """Return the most frequent neighborhood in each grid cell, located at one of its points."""
    gridded = labeled.withColumns(position()).withColumns(
        compute_grid_indexes(cell_size)
    )
    label_counts = gridded.groupBy(*CUBE_COLUMNS, "neighborhood").agg(
        count("*").alias("sites"), F.min(struct(*COORDINATE_COLUMNS)).alias("at")
    )
    best = label_counts.groupBy(*CUBE_COLUMNS).agg(
        F.max(struct("sites", "neighborhood", "at")).alias("best")
    )
    return best.select("best.sites", "best.neighborhood", "best.at.*")


def impute_site_neighborhoods(listings: DataFrame) -> DataFrame:
    """Predict a neighborhood for each site that is `unnamed` or `held_out` for evaluation.

    A site is an address with its coordinates. It is unnamed if its neighborhood is empty or a house number.
    """
    kind = when(col("neighborhood").rlike(r"^[0-9 ]*\z"), "unnamed").when(
        is_held_out(), "held_out"
    )
    distinct_sites = (
        listings.filter(has_valid_coordinates())
        .select("address", *COORDINATE_COLUMNS, "neighborhood")
        .distinct()
    )
    sites = staged(distinct_sites.withColumn("kind", kind))
    labeled = sites.filter("kind IS NULL")
    targets = sites.filter("kind IS NOT NULL")
    if labeled.isEmpty():
        return labeled.withColumn("predicted", col("neighborhood"))
    predictions = predict_neighborhoods(
        targets.select(*COORDINATE_COLUMNS).distinct(), labeled
    )
    return salted_join(targets, predictions, COORDINATE_COLUMNS).select(
        *sites.columns, "predicted"
    )


def neighborhood_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute neighborhoods from coordinates for served sites whose address lacks one."""
    return impute_site_neighborhoods(read_table(spark, data_dir, "served_listings"))
