"""Geospatial rent reports based on coordinates rather than neighborhood names.

Many listings share the same coordinates, so spatial searches run over points instead of listings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log,
    row_number,
    sequence,
    struct,
    when,
)

from rentfold.functions.geo import has_valid_coordinates
from rentfold.operators.components import connected_components
from rentfold.operators.proximity import (
    find_nearest_neighbors,
    find_pairs_within_radius,
    compute_patch_id,
    aggregate_within_radius,
    compute_tile_id,
)
from rentfold.operators.skew import find_hot_keys, ensure_min_parallelism, salted_join
from rentfold.schemas import LISTING_COLUMNS, COORDINATE_COLUMNS
from rentfold.sources.scratch import staged
from rentfold.sources.tables import read_table

# Large enough that sizes within 10% of a flat's size span at most two bands.
SIZE_BAND_RATIO = 1.25


def build_map_grid(
    listings: DataFrame, zoom_levels: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Aggregate listings per non-empty grid cell at each zoom level, given in cells per degree."""
    zoom = col("cells_per_degree")
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    has_size = col("floor_size") > 0
    pre_aggregated = (
        listings.filter(has_valid_coordinates())
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .withColumns(
            {
                "cell_y": floor(col("latitude") * zoom).cast("int"),
                "cell_x": floor(col("longitude") * zoom).cast("int"),
            }
        )
        .groupBy(*cell_keys, "neighborhood")
        .agg(
            count("*").alias("n"),
            F.sum("total_price").alias("cost"),
            F.sum(when(has_size, col("price"))).alias("rent"),
            F.sum(when(has_size, col("floor_size"))).alias("area"),
        )
    )
    return pre_aggregated.groupBy(*cell_keys).agg(
        F.sum("n").alias("listings"),
        (F.sum("cost") / F.sum("n")).alias("avg_total_price"),
        (F.sum("rent") / F.sum("area")).alias("rent_per_m2"),
        F.min(struct(-col("n"), "neighborhood"))["neighborhood"].alias(
            "main_neighborhood"
        ),
    )


def compare_nearby_rents(listings: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Compare each point's rent per square metre with that of all other points within the radius."""
    sum_columns = ["listings", "rent", "area"]
    points = staged(
        listings.filter(has_valid_coordinates() & (col("floor_size") > 0))
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            count("*").alias("listings"),
            F.sum("price").alias("rent"),
            F.sum("floor_size").alias("area"),
        )
    )
    neighbors = aggregate_within_radius(
        ensure_min_parallelism(points), points, radius_m, sum_columns
    ).groupBy(*points.columns)
    nearby_totals = neighbors.agg(
        *((F.sum(f"part.{c}") - col(c)).alias(f"nearby_{c}") for c in sum_columns)
    )
    return nearby_totals.selectExpr(
        *COORDINATE_COLUMNS,
        "listings",
        "rent / area AS rent_per_m2",
        "nearby_listings",
        "try_divide(nearby_rent, nearby_area) AS nearby_rent_per_m2",
    )


def comparables(listings: DataFrame, k: int = 5, radius_m: float = 1000.0) -> DataFrame:
    """Return each listing with the mean price and maximum distance of its `k` nearest comparables.

    A comparable has different coordinates, the same room count and a size within 10% of the
    listing's. Distance ties are broken by lowest price, so only the `k` cheapest listings per point,
    room count and size need to be considered.
    """
    group_keys = [*COORDINATE_COLUMNS, "number_of_rooms", "floor_size"]
    size = col("floor_size")
    geocoded = listings.filter(has_valid_coordinates()).select(
        *LISTING_COLUMNS, *COORDINATE_COLUMNS
    )

    price_rank = row_number().over(Window.partitionBy(*group_keys).orderBy("price"))
    ranked = geocoded.filter(size >= 0).select(
        *group_keys, "price", price_rank.alias("place")
    )
    candidates = staged(ranked.filter(col("place") <= k))
    size_tolerance = floor(size / 10)
    bands = explode(
        sequence(_size_band(size - size_tolerance), _size_band(size + size_tolerance))
    )
    query_points = ensure_min_parallelism(
        candidates.filter(col("place") == 1).select(*group_keys)
    ).withColumn("band", bands)

    is_different_point = expr(
        "latitude != other.latitude OR longitude != other.longitude"
    )
    neighbors = find_nearest_neighbors(
        query_points,
        candidates.drop("place").withColumn("band", _size_band(size)),
        radius_m,
        k,
        identity=group_keys,
        tie_break=["other.price"],
        on=["number_of_rooms", "band"],
        eligible=is_different_point
        & (F.abs(col("other.floor_size") - size) <= size_tolerance),
    )
    comparable_stats = neighbors.groupBy(*group_keys).agg(
        count("*").cast("int").alias("comparables"),
        avg("other.price").alias("comparable_price"),
        F.max("distance_m").alias("farthest_m"),
    )
    enriched = salted_join(geocoded, comparable_stats, group_keys, "left").fillna(
        {"comparables": 0}
    )
    return enriched.select(
        *LISTING_COLUMNS, "comparables", "comparable_price", "farthest_m"
    )


def _size_band(size: Column) -> Column:
    return floor(log(SIZE_BAND_RATIO, size.cast("double") + 1))


def find_hotspots(
    listings: DataFrame, radius_m: float = 150.0, min_listings: int = 25
) -> DataFrame:
    """Assign each point a role and hotspot using DBSCAN clustering weighted by listing count.

    A core point has at least `min_listings` within the radius. Core points within the radius of each
    other share a hotspot, identified by the core point with the lowest coordinates. Any other point is
    a border point of its nearest core point within the radius, or noise if there is none.

    All points in a patch are within the radius of each other, so connected components run on patches,
    and all points in a patch with at least `min_listings` are core without a radius search.
    """
    point_counts = (
        listings.filter(has_valid_coordinates())
        .groupBy(*COORDINATE_COLUMNS)
        .agg(count("*").alias("listings"))
    )
    points = staged(point_counts.withColumn("home", compute_patch_id(radius_m)))
    patch_core_flags = points.groupBy("home").agg(
        (F.sum("listings") >= min_listings).alias("core")
    )
    points = salted_join(points, patch_core_flags, ["home"])

    unclassified = points.filter(~col("core")).drop("core")
    neighbors = aggregate_within_radius(
        unclassified, points, radius_m, ["listings"]
    ).groupBy(*unclassified.columns)
    classified = neighbors.agg((F.sum("part.listings") >= min_listings).alias("core"))
    points = staged(points.filter("core").unionByName(classified))
    cores = points.filter("core").drop("core")
    non_cores = points.filter("NOT core").select(*COORDINATE_COLUMNS, "listings")

    edges = aggregate_within_radius(
        cores.drop("listings"), cores, radius_m, ["listings"]
    )
    labels = connected_components(
        edges.select("home", "part.patch").toDF("a", "b"),
        tile=compute_tile_id(col("a")),
    )

    # Non-core points are sparse by definition, so few of them are compared with any one core point.
    sort_key = struct("distance_m", "other.latitude", "other.longitude", "other.home")
    borders = (
        find_pairs_within_radius(non_cores, cores, radius_m)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min(sort_key)["home"].alias("home"))
    )
    border_and_noise = non_cores.join(
        borders, list(COORDINATE_COLUMNS), "left"
    ).withColumn("point_role", when(col("home").isNull(), "noise").otherwise("border"))
    members = cores.withColumn("point_role", lit("core")).unionByName(border_and_noise)
    members = salted_join(
        members,
        labels.toDF("home", "hotspot"),
        ["home"],
        "left",
        find_hot_keys(points, ["home"]),
    )
    members = staged(
        members.withColumn("hotspot", coalesce("hotspot", "home")).drop("home")
    )

    hotspot_stats = members.groupBy("hotspot").agg(
        F.min(when(col("point_role") == "core", struct(*COORDINATE_COLUMNS))).alias(
            "name"
        ),
        F.sum("listings").alias("hotspot_listings"),
    )
    return salted_join(members, hotspot_stats, ["hotspot"], "left").select(
        *COORDINATE_COLUMNS,
        "listings",
        "point_role",
        *(col("name")[axis].alias(f"hotspot_{axis}") for axis in COORDINATE_COLUMNS),
        "hotspot_listings",
    )


def rent_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the served listings into a heat map grid at three zoom levels."""
    return build_map_grid(read_table(spark, data_dir, "served_listings"))


def nearby_rent_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rent at each point with rents within 500 metres, across neighborhood boundaries."""
    return compare_nearby_rents(read_table(spark, data_dir, "served_listings"))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each served listing's rent from its five nearest comparables within one kilometre."""
    return comparables(read_table(spark, data_dir, "served_listings"))


def rental_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with a high density of rental listings."""
    return find_hotspots(read_table(spark, data_dir, "served_listings"))
