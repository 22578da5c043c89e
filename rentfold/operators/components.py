"""Compute the connected components of a graph from its edge list.

Uses graph contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): each step merges every node into its minimum neighbor. Before each step, every task
replaces its local edges with star graphs, which resolves most components immediately. The first steps
order nodes by value, which suits stars. Later steps order them by hash, which halves even long chains.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rentfold.operators.skew import salted_join
from rentfold.schemas import build_schema
from rentfold.sources.scratch import staged, stage_with_count

# Maximum number of edges that a task processes at a time.
MAX_LOCAL_EDGES = 250_000
STEPS_BY_VALUE = 2


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES, tile: Column | None = None
) -> DataFrame:
    """Return `node` and `component` for the edge endpoints `a` and `b`, which are numbers or strings.

    Each component is labeled with its minimum node. Nodes with only self-loops are excluded.
    `tile` is an optional partitioning expression on node `a`, useful when most edges stay within
    a tile. Tiles are first labeled in parallel, and only cross-tile edges need further steps.
    """
    edges, num_edges = stage_with_count(
        _contract_to_stars(edges, max_local_edges, tile)
    )
    labels = edges.toDF("component", "node").select("node", "component")
    merges = []
    while num_edges:
        merges.append(staged(_select_leaders(edges, step=len(merges))))
        for endpoint in "ab":
            edges = (
                edges.join(merges[-1].toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges, num_edges = stage_with_count(_contract_to_stars(edges, max_local_edges))

    if merges:
        labels = merges[-1].toDF("node", "component")
    for leaders in reversed(merges[:-1]):
        joined = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = staged(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    if len(merges) <= STEPS_BY_VALUE:
        return labels
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    return staged(
        salted_join(labels, min_nodes, ["component"]).select(
            "node", col("least").alias("component")
        )
    )


def scoped_connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Compute `connected_components` where each edge has a `scope` and no component spans scopes.

    Scopes with few edges are labeled in parallel after one shuffle, many per task. Only the
    larger scopes need iterative contraction.
    """
    edges, num_edges = stage_with_count(edges.where(col("a") != col("b")))
    scope_sizes = edges.groupBy("scope").count()
    large_scopes, num_large_scopes = stage_with_count(
        scope_sizes.where(col("count") > max_local_edges).select("scope")
    )
    small_scope_edges = (
        salted_join(edges, large_scopes, ["scope"], "left_anti")
        if num_large_scopes
        else edges
    )

    num_groups = max(
        math.ceil(num_edges / max_local_edges),
        4 * edges.sparkSession.sparkContext.defaultParallelism,
    )
    labels = _label_groups(
        small_scope_edges.withColumn("group", pmod(xxhash64("scope"), num_groups))
    )
    if not num_large_scopes:
        return labels
    return labels.unionByName(
        connected_components(
            salted_join(edges, large_scopes, ["scope"], "left_semi"), max_local_edges
        )
    )


def _contract_to_stars(
    edges: DataFrame, max_local_edges: int, tile: Column | None = None
) -> DataFrame:
    """Replace each batch of distinct edges with stars centered on its minimum nodes, preserving connectivity."""

    def contract_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _rebatch(frames, max_local_edges):
            labels = _label_locally(batch)
            yield labels[labels["node"] != labels["component"]].set_axis(
                ["b", "a"], axis=1
            )

    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    distinct_edges = edges.where(col("a") != col("b")).select(*endpoints).distinct()
    if tile is not None:
        distinct_edges = distinct_edges.repartition(
            int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), tile
        )
    return distinct_edges.mapInPandas(contract_partition, distinct_edges.schema)


def _rebatch(frames: Iterator[pd.DataFrame], batch_size: int) -> Iterator[pd.DataFrame]:
    buffer = None
    for frame in frames:
        buffer = pd.concat([buffer, frame])
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer is not None and len(buffer):
        yield buffer


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    priorities = [
        lit(0) if step < STEPS_BY_VALUE else xxhash64(lit(step), endpoint)
        for endpoint in "ab"
    ]
    a, b = (
        struct(priority.alias("lot"), col(endpoint).alias("id"))
        for priority, endpoint in zip(priorities, "ab")
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["id"].alias("leader"))


def _label_groups(edges: DataFrame) -> DataFrame:
    """Label the connected components within each `group` of edges. Groups must be of bounded size."""
    node_type = edges.schema["a"].dataType
    groups = edges.select("group", "a", "b").groupBy("group")
    return groups.applyInPandas(
        _label_locally, build_schema(node=node_type, component=node_type)
    )


def _label_locally(edges: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]), sort=True)
    a, b = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "component": nodes[root]})
