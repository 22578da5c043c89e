"""Exact radius and nearest-neighbor searches, implemented as equi-joins on a 3D grid of cubes.

Callers first deduplicate listings to distinct points. The grid is then subdivided where points are
dense, to avoid an all-pairs comparison in dense districts.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
)

from rentfold.functions.geo import chord_length_m, distance_m, position
from rentfold.operators.skew import salted_join
from rentfold.schemas import COORDINATE_COLUMNS
from rentfold.sources.scratch import staged, stage_with_count

AXES = ("x", "y", "z")
CUBE_COLUMNS = ("cube_x", "cube_y", "cube_z")
CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")

# A cube with more points than this is split instead of being searched point by point.
MAX_LEAF_POINTS = 128
# Tolerance for rounding error in positions. Points this close to a boundary are checked with `distance_m`.
MARGIN_M = 1e-6


def compute_grid_indexes(
    side: float, names: Sequence[str] = CUBE_COLUMNS
) -> dict[str, Column]:
    """Return the grid index expressions for rows with x, y and z columns."""
    return {name: floor(col(axis) / side) for name, axis in zip(names, AXES)}


def _explode_nearby_cubes(
    points: DataFrame, side: float, chord_radius: float
) -> DataFrame:
    """Return one row per point and cube within `chord_radius` of it along each axis."""
    for name, axis in zip(CUBE_COLUMNS, AXES):
        low, high = (
            floor((col(axis) + offset) / side)
            for offset in (-chord_radius, chord_radius)
        )
        points = points.withColumn(name, explode(sequence(low, high)))
    return points


def _get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def _distance_to(struct_column: str) -> Column:
    return distance_m(
        *map(col, COORDINATE_COLUMNS),
        *(col(f"{struct_column}.{name}") for name in COORDINATE_COLUMNS),
    )


def find_pairs_within_radius(
    centers: DataFrame, candidates: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each center to the candidates within `radius_m` that match on `on`, adding `other` and `distance_m`.

    The cost is proportional to the number of pairs in nearby cubes, which the caller must keep bounded.
    """
    chord_radius = chord_length_m(radius_m) + MARGIN_M
    probes = _explode_nearby_cubes(
        centers.withColumns(position()), 2 * chord_radius, chord_radius
    )
    indexed_df = candidates.withColumns(position()).withColumns(
        compute_grid_indexes(2 * chord_radius)
    )
    targets = indexed_df.select(
        *CUBE_COLUMNS, *on, struct(*candidates.columns, *AXES).alias("other")
    )
    distance_sq = sum((col(axis) - col(f"other.{axis}")) ** 2 for axis in AXES)
    return (
        salted_join(targets, probes, [*CUBE_COLUMNS, *on])
        .filter(distance_sq <= chord_radius * chord_radius)
        .select(*centers.columns, "other", _distance_to("other").alias("distance_m"))
        .filter(col("distance_m") <= radius_m)
    )


def find_nearest_neighbors(
    centers: DataFrame,
    candidates: DataFrame,
    radius_m: float,
    k: int,
    identity: Sequence[str],
    tie_break: Sequence[str],
    on: Sequence[str] = (),
    eligible: Column | None = None,
    leaf_points: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Return the `k` nearest eligible candidates per center, with the schema of `find_pairs_within_radius`.

    A center is keyed by `identity` and has one row for each value of `on` it can match. Centers near
    a dense cube first search nearby candidates at a quarter of the radius, and fall back to the full
    radius if they find fewer than `k`. Few such centers can lie near any one point, so no step joins
    two dense clusters, and a dense cluster adds no cost for centers elsewhere.
    """
    cube_keys = [*CUBE_COLUMNS, *on]
    id_columns = list(identity)
    distance_window = Window.partitionBy(*identity).orderBy("distance_m", *tie_break)

    def search(centers: DataFrame, candidates: DataFrame, radius: float) -> DataFrame:
        chord_radius = chord_length_m(radius) + MARGIN_M
        indexed_df = candidates.withColumns(position()).withColumns(
            compute_grid_indexes(2 * chord_radius)
        )
        cube_counts = (
            indexed_df.select(*cube_keys, *COORDINATE_COLUMNS)
            .distinct()
            .groupBy(*cube_keys)
            .count()
        )
        dense_cubes, num_dense_cubes = stage_with_count(
            cube_counts.filter(col("count") > leaf_points).select(*cube_keys)
        )
        results = []
        if num_dense_cubes and radius > MARGIN_M:
            dense_probes = _explode_nearby_cubes(
                centers.withColumns(position()), 2 * chord_radius, chord_radius
            ).join(dense_cubes, cube_keys, "left_semi")
            dense_centers = staged(centers.join(dense_probes, id_columns, "left_semi"))
            nearby_cubes = (
                _explode_nearby_cubes(
                    dense_centers.withColumns(position()),
                    2 * chord_radius,
                    chord_radius,
                )
                .select(*cube_keys)
                .distinct()
            )
            nearby_candidates = staged(
                indexed_df.join(nearby_cubes, cube_keys, "left_semi").select(
                    *candidates.columns
                )
            )
            inner_neighbors = search(
                dense_centers, nearby_candidates, radius / 4
            ).withColumn("_found", F.max("_rank").over(Window.partitionBy(*identity)))
            results.append(
                staged(inner_neighbors.filter(col("_found") == k).drop("_found"))
            )
            centers = centers.join(results[0], id_columns, "left_anti")
        pairs = find_pairs_within_radius(centers, candidates, radius, on)
        ranked_df = (pairs if eligible is None else pairs.filter(eligible)).withColumn(
            "_rank", row_number().over(distance_window)
        )
        return reduce(
            DataFrame.unionByName, results, ranked_df.filter(col("_rank") <= k)
        )

    return search(centers, candidates, radius_m).drop("_rank")


def compute_patch_id(radius_m: float) -> Column:
    """Return the ID of a row's patch: a cube small enough that all its points are within the radius of each other."""
    side = _patch_side(radius_m)
    return concat_ws(":", *(floor(axis / side) for axis in position().values()))


def compute_tile_id(patch_id: Column) -> Column:
    """Return the ID of the tile (a cube of 32 patches per side) that contains the patch."""
    return transform(
        split(patch_id, ":"), lambda index: shiftright(index.cast("long"), 5)
    )


def _patch_side(radius_m: float) -> float:
    return (chord_length_m(radius_m) - MARGIN_M) / math.sqrt(3)


def aggregate_within_radius(
    centers: DataFrame,
    points: DataFrame,
    radius_m: float,
    weights: Sequence[str],
    leaf_points: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Return partial aggregates of the points within the radius of each center, one `part` struct per row.

    A part holds a `patch` and the summed weights of one or more points in that patch; together, a
    center's parts cover each point in range exactly once. A cell entirely within the radius yields one
    part, regardless of its point count. A cell that crosses the boundary is searched point by point if
    it has few points, and is otherwise split into 4 x 4 x 4 subcells for the next iteration.
    """
    chord_radius = chord_length_m(radius_m)
    side = _patch_side(radius_m)
    probes = _explode_nearby_cubes(
        centers.withColumns(position()), 4 * side, chord_radius + MARGIN_M
    )
    cell_points = points.select(
        *COORDINATE_COLUMNS, *weights, compute_patch_id(radius_m).alias("patch")
    ).withColumns(position())
    min_distance_sq, max_distance_sq = _box_distances()
    results = []
    while True:
        cell_points = cell_points.withColumns(compute_grid_indexes(side, CELL_COLUMNS))
        needs_split = (
            side > MARGIN_M
            and _get_max_group_size(cell_points, CELL_COLUMNS) > leaf_points
        )
        if needs_split:
            density_flags = cell_points.groupBy(*CELL_COLUMNS).agg(
                (count("*") > leaf_points).alias("crowded")
            )
            cell_points = staged(salted_join(cell_points, density_flags, CELL_COLUMNS))
        else:
            cell_points = cell_points.withColumn("crowded", lit(False))

        matched_cells = salted_join(probes, _cells(cell_points, weights), CUBE_COLUMNS)
        matched_cells = matched_cells.filter(
            min_distance_sq <= (chord_radius + MARGIN_M) ** 2
        )
        is_contained = max_distance_sq <= (chord_radius - MARGIN_M) ** 2
        parts = when(is_contained, array("whole")).otherwise(col("leaves"))
        results.append(
            matched_cells.select(
                *centers.columns, "patch", explode(parts).alias("piece")
            )
            .filter(
                col("piece.latitude").isNull() | (_distance_to("piece") <= radius_m)
            )
            .select(
                *centers.columns,
                struct("patch", *(f"piece.{w}" for w in weights)).alias("part"),
            )
        )
        if not needs_split:
            break
        next_cube_columns = (
            col(cell).alias(cube) for cell, cube in zip(CELL_COLUMNS, CUBE_COLUMNS)
        )
        boundary_probes = matched_cells.filter(col("crowded") & ~is_contained).select(
            *centers.columns, *AXES, *next_cube_columns
        )
        probes, num_probes = stage_with_count(boundary_probes)
        if not num_probes:
            break
        cell_points = cell_points.filter("crowded").drop("crowded")
        side = side / 4
    return reduce(DataFrame.unionByName, results)


def _cells(cell_points: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Return each cell's parent cube, bounding box, weight totals and, unless it is `crowded`, its points."""
    null_coordinates = (
        lit(None).cast("double").alias(name) for name in COORDINATE_COLUMNS
    )
    point = struct(
        *COORDINATE_COLUMNS, *(col(w).cast("long").alias(w) for w in weights)
    )
    return (
        cell_points.groupBy(*CELL_COLUMNS, "patch", "crowded")
        .agg(
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
            struct(*null_coordinates, *(F.sum(w).alias(w) for w in weights)).alias(
                "whole"
            ),
            collect_list(when(~col("crowded"), point)).alias("leaves"),
        )
        .withColumns(
            {
                cube: shiftright(cell, 2)
                for cube, cell in zip(CUBE_COLUMNS, CELL_COLUMNS)
            }
        )
    )


def _box_distances() -> tuple[Column, Column]:
    """Return the minimum and maximum squared distances from a position to a cell's bounding box."""
    min_distance_sq = " + ".join(
        f"pow(greatest(low_{a} - {a}, {a} - high_{a}, 0D), 2)" for a in AXES
    )
    max_distance_sq = " + ".join(
        f"pow(greatest({a} - low_{a}, high_{a} - {a}), 2)" for a in AXES
    )
    return expr(min_distance_sq), expr(max_distance_sq)
