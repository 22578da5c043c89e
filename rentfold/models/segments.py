"""Segment apartments with k-means on cost, size, rooms and bathrooms."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, expr, lit

from rentfold.operators.outliers import measure
from rentfold.reports.dashboard import compute_listing_averages
from rentfold.schemas import LISTING_COLUMNS
from rentfold.sources.scratch import stage_with_count, new_output_path
from rentfold.sources.tables import read_table

FEATURES = {
    "cost": "ln(total_price)",
    "size": "ln(floor_size)",
    "rooms": "double(number_of_rooms)",
    "bathrooms": "double(number_of_bathrooms)",
}


def assign_segments(listings: DataFrame, k: int = 8, seed: int = 1) -> DataFrame:
    """Return the listings with a positive cost and size, each assigned the `segment` of its nearest centroid.

    The model is fit on distinct feature combinations, weighted by listing count. The raw values are
    integers in a narrow range, so the number of combinations grows far more slowly than the table.
    """
    df = listings.filter("total_price > 0 AND floor_size > 0").select(*LISTING_COLUMNS)
    df = df.withColumns({name: expr(feature) for name, feature in FEATURES.items()})
    feature_stats = measure(df, list(FEATURES))
    df = df.withColumns(
        {s.column: s.z_score() if s.has_spread else lit(0.0) for s in feature_stats}
    )

    feature_counts, num_distinct = stage_with_count(
        df.groupBy(*FEATURES).count().sortWithinPartitions(*FEATURES)
    )
    if num_distinct < 2:
        return df.select(*LISTING_COLUMNS, lit(0).alias("segment"))
    kmeans = KMeans(k=k, seed=seed, weightCol="count", maxIter=60, tol=0.01)
    centroids = kmeans.fit(
        feature_counts.select(
            array_to_vector(array(*FEATURES)).alias("features"), "count"
        )
    ).clusterCenters()

    distances_sql = ", ".join(
        " + ".join(
            f"pow({name} - {float(value)!r}D, 2)"
            for name, value in zip(FEATURES, centroid)
        )
        for centroid in centroids
    )
    nearest_index = array_position("distances", array_min("distances")) - 1
    with_distances = df.withColumn("distances", expr(f"array({distances_sql})"))
    return with_distances.select(
        *LISTING_COLUMNS, nearest_index.cast("int").alias("segment")
    )


def listing_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the served listings clustered into eight segments, and write per-segment averages to Parquet."""
    segments = assign_segments(read_table(spark, data_dir, "served_listings"))
    profiles = compute_listing_averages(segments, by="segment")
    profiles.write.mode("overwrite").parquet(
        output or new_output_path(spark, "segments")
    )
    return segments
