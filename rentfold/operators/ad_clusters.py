"""Cluster near-duplicate ads for the same flat."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log,
    md5,
    struct,
    to_json,
    xxhash64,
)

from rentfold.operators.components import scoped_connected_components
from rentfold.operators.skew import salted_join
from rentfold.sources.scratch import staged


def cluster_ads(ads: DataFrame, keys: Sequence[str], max_gap_percent: int) -> DataFrame:
    """Add a `cluster` ID shared by directly or transitively linked ads.

    Two ads are linked if they match on `keys`, their sizes differ by at most 1, and the higher
    price is at most `max_gap_percent` above the lower.

    To avoid pairwise comparison, ads with the same size and narrow price band, which are all linked,
    are collapsed into one node. The nodes of two adjacent sizes (a few hundred at most) are sorted
    by price, and each is linked to its highest-priced predecessor if that is within the allowed
    gap. This preserves connectivity.
    """
    price = col("price")
    size = col("floor_size").cast("long")
    band = coalesce(
        floor(log(price) / (0.98 * math.log1p(max_gap_percent / 100))), lit(-1)
    )
    banded = staged(ads.withColumn("node", md5(to_json(struct(*keys, size, band)))))
    nodes = banded.groupBy(*keys, "floor_size", "node").agg(
        F.min(price).alias("low"), F.max(price).alias("high")
    )

    preceding_window = (
        Window.partitionBy(*keys, "sizes")
        .orderBy("low", "node")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    edges = (
        nodes.withColumn("sizes", explode(array(size - 1, size)))
        .withColumn("dearest", F.max(struct("high", "node")).over(preceding_window))
        .filter(expr(f"100L * low <= {100 + max_gap_percent}L * dearest.high"))
        .select(
            xxhash64(*keys).alias("scope"),
            col("node").alias("a"),
            col("dearest.node").alias("b"),
        )
    )
    labeled = salted_join(banded, scoped_connected_components(edges), ["node"], "left")
    return labeled.select(*ads.columns, coalesce("component", "node").alias("cluster"))
