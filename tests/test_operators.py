"""Tests for the skew-handling operators, with thresholds lowered so that small inputs reach them."""

from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from rentfold.operators.components import (
    connected_components,
    scoped_connected_components,
)
from rentfold.operators.edit_distance import near_matches
from rentfold.operators.ordered import compute_percentiles, with_running_totals
from rentfold.operators.proximity import find_nearest_neighbors, aggregate_within_radius
from rentfold.operators.skew import find_hot_keys, salted_join
from rentfold.sources import scratch
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.rows import make_df

POINTS_SCHEMA = "latitude double, longitude double, weight long"


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and another sixth have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 4 != 0, col("id") % 500)
    return spark.range(12_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (-1, "e")],
        "key long, name string",
    )
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = salted_join(skewed, spark.range(500).toDF("key"), ["key"])
    rows_per_partition = Counter(
        collect_rows(joined_df.filter("key + id - id = 7").select(spark_partition_id()))
    )
    assert max(rows_per_partition.values()) < sum(rows_per_partition.values()) / 2


def test_percentiles_are_exact(spark):
    rng = Random(4)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 9) for _ in range(1001)],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(200)],
        "repeats": [0.0] * 50 + [2.5] * 50,
        "extremes": [-1e308, -5e-324, 0.0, 5e-324, 1e308],
        "single": [0.1],
    }
    df = make_df(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    percentiles = [0, 10, 50, 99, 100]
    assert_same_rows(
        compute_percentiles(df, ["name"], "x", {f"p{p}": p for p in percentiles}),
        [
            (name, len(values), *map(float, np.percentile(values, percentiles)))
            for name, values in groups.items()
        ],
    )


def test_running_totals_include_ties(spark):
    rows = [(x, x % 3) for x in [-40, -1, 0, 0, 5, 1000, 1000, 1001, 1002, 10**9]]
    expected = [
        (x, w, sum(v for y, v in rows if y <= x), sum(v for _, v in rows))
        for x, w in rows
    ]
    assert_same_rows(
        with_running_totals(make_df(spark, rows, "x int, w int"), [], "x", ["w"]),
        expected,
    )


@pytest.mark.parametrize("local_edges", [10_000, 40])
def test_connected_components_of_chains_stars_and_pairs(spark, local_edges):
    nodes = Random(5).sample(range(1000), 260)
    chain = list(zip(nodes[:120], nodes[1:120]))
    star = [(nodes[120], leaf) for leaf in nodes[121:200]]
    pairs = list(zip(nodes[200::2], nodes[201::2]))
    edges = {*chain, *star, *pairs, pairs[0][::-1], (nodes[0], nodes[0])}
    labels_df = connected_components(
        make_df(spark, edges, "a long, b long"), local_edges
    )
    components = brute_force.group_by_key(
        collect_rows(labels_df), lambda row: row[1]
    ).values()
    expected = brute_force.components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert {frozenset(node for node, _ in rows) for rows in components} == expected


@pytest.mark.parametrize("local_edges", [10_000, 40])
def test_scoped_components_match_brute_force_for_small_and_large_scopes(
    spark, local_edges
):
    rng = Random(12)
    edges = [(0, n, n + 1) for n in range(90) if n != 50]
    edges += [
        (s, 100 * s + rng.randrange(8), 100 * s + rng.randrange(8))
        for s in [*range(1, 30)] * 5
    ]
    labels = collect_rows(
        scoped_connected_components(
            make_df(spark, edges, "scope int, a long, b long"), local_edges
        )
    )

    undirected_edges = {frozenset(edge[1:]) for edge in edges if edge[1] != edge[2]}
    nodes = set().union(*undirected_edges)
    assert sorted(node for node, _ in labels) == sorted(nodes)
    components = brute_force.group_by_key(labels, lambda row: row[1]).values()
    expected = brute_force.components(
        list(nodes), lambda a, b: frozenset((a, b)) in undirected_edges
    )
    assert {frozenset(node for node, _ in rows) for rows in components} == expected


@pytest.mark.parametrize("bucket_limit", [1000, 3])
def test_near_matches_finds_all_pairs_within_edit_distance(spark, bucket_limit):
    rng = Random(6)

    def make_texts(n: int) -> set[tuple]:
        suffixes = ("".join(rng.choices("ab🌿", k=rng.randint(1, 6))) for _ in range(n))
        return {
            (rng.choice("xy"), rng.choice(["", "Rua Projetada "]) + suffix)
            for suffix in suffixes
        }

    queries = make_texts(60) | {("x", "ua Projetad a"), ("x", "xRua Prajetada a")}
    candidates = make_texts(200)
    matches_df = near_matches(
        *(
            make_df(spark, rows, "scope string, text string")
            for rows in (queries, candidates)
        ),
        bucket_limit,
    )
    assert set(collect_rows(matches_df)) == {
        (scope, text, match, edits)
        for scope, text in queries
        for match_scope, match in candidates
        if scope == match_scope
        and (edits := brute_force.edit_distance(text, match)) <= 2
    }


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Return weighted points: a sparse cluster containing a dense one, plus points across the date line and around a pole."""
    rng = Random(7)

    def make_cluster(n: int, lat: float, lng: float, stddev: float) -> list[tuple]:
        return [(rng.gauss(lat, stddev), rng.gauss(lng, stddev)) for _ in range(n)]

    date_line = [
        (lat, (lng + 180) % 360 - 180) for lat, lng in make_cluster(30, 0, 180, 0.002)
    ]
    pole = [(90 - rng.random() * 0.004, rng.uniform(-180, 180)) for _ in range(30)]
    coords = (
        make_cluster(120, -19.6, -49.4, 0.003)
        + make_cluster(80, -19.601, -49.4, 0.0002)
        + date_line
        + pole
    )
    return [(*coord, rng.randint(1, 9)) for coord in coords]


@pytest.mark.parametrize("leaf_points", [1000, 6])
def test_radius_aggregation_counts_each_point_in_range_once(spark, points, leaf_points):
    points_df = make_df(spark, points, POINTS_SCHEMA)
    partial_sums_df = aggregate_within_radius(
        points_df, points_df, 300, ["weight"], leaf_points
    )
    assert_same_rows(
        partial_sums_df.groupBy("latitude", "longitude").agg(F.sum("part.weight")),
        [
            (
                *a[:2],
                sum(
                    b[2]
                    for b in points
                    if brute_force.haversine_metres(a[:2], b[:2]) <= 300
                ),
            )
            for a in points
        ],
    )


@pytest.mark.parametrize("leaf_points", [1000, 40])
def test_nearest_neighbors_match_brute_force(spark, points, leaf_points):
    points_df = make_df(spark, points, POINTS_SCHEMA)
    has_higher_weight = col("other.weight") > col("weight")
    neighbors_df = find_nearest_neighbors(
        points_df,
        points_df,
        300,
        3,
        ["latitude", "longitude"],
        ["other.weight"],
        eligible=has_higher_weight,
        leaf_points=leaf_points,
    )
    expected = [
        (*a[:2], distance)
        for a in points
        for distance in sorted(
            brute_force.haversine_metres(a[:2], b[:2]) for b in points if b[2] > a[2]
        )[:3]
        if distance <= 300
    ]
    assert_same_rows(
        neighbors_df.select("latitude", "longitude", "distance_m"), expected
    )


def test_staged_files_are_written_under_session_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in scratch.staged(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SETTING", "spark.rentfold.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_checkpoint_folder(spark)


def test_stage_and_clean_up_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def build():
        intermediate_files.append(scratch.staged(spark.range(3)).inputFiles()[0])
        return scratch.stage_and_clean_up(lambda: scratch.staged(spark.range(5)))

    assert scratch.stage_and_clean_up(build).count() == 5
    assert not Path(intermediate_files[0].removeprefix("file://")).exists()


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "SETTING", "spark.rentfold.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert all(
        "/warehouse/rentfold-" in path
        for path in scratch.staged(spark.range(3)).inputFiles()
    )
