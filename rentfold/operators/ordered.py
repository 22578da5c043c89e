"""Exact running totals and percentiles that never load a whole group into one task.

Each group's distinct values are range-partitioned into blocks. Only the block totals are
accumulated per group; the values themselves are sorted within each block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    posexplode,
    signum,
    when,
)

BlockKeyFunc = Callable[[Column], Column]
BLOCKS_PER_DOUBLING = 256


def magnitude_blocks(value: Column) -> Column:
    """Return a key for log-scale blocks about 0.3% wide, suited to prices, sizes and ratios of any magnitude."""
    log_index = floor(log2(F.abs(value.cast("double"))) * BLOCKS_PER_DOUBLING)
    exponent_bias = 1100 * BLOCKS_PER_DOUBLING
    return signum(value).cast("long") * (log_index + exponent_bias)


def degree_blocks(value: Column) -> Column:
    """Return a key for coordinate blocks about ten metres wide."""
    return floor(value * 10_000)


def with_running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    weights: Sequence[str],
    block_key_func: BlockKeyFunc = magnitude_blocks,
    block_filter: Column | None = None,
) -> DataFrame:
    """Add `<weight>_through` and `<weight>_total` for each weight column.

    The first is the group's cumulative sum up to and including this row's value, and the second is
    the group total. `block_filter` can select blocks by `<weight>_before` (the sum of preceding blocks),
    `<weight>_within` and `<weight>_total`; rows in other blocks are dropped.
    """
    blocked_df = counts.withColumn(
        "_block", coalesce(block_key_func(col(value)), lit(0))
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocked_df.groupBy(*keys, "_block").agg(
        *(F.sum(w).alias(f"{w}_within") for w in weights)
    )
    offsets = offsets.withColumns(
        {
            f"{w}_before": coalesce(F.sum(f"{w}_within").over(preceding_window), lit(0))
            for w in weights
        }
        | {f"{w}_total": F.sum(f"{w}_within").over(group_window) for w in weights}
    )
    if block_filter is not None:
        offsets = offsets.filter(block_filter)

    block_window = Window.partitionBy(*keys, "_block").orderBy(value)
    return blocked_df.join(offsets, [*keys, "_block"]).select(
        *counts.columns,
        *(
            (col(f"{w}_before") + F.sum(w).over(block_window)).alias(f"{w}_through")
            for w in weights
        ),
        *(f"{w}_total" for w in weights),
    )


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: dict[str, int],
    block_key_func: BlockKeyFunc = magnitude_blocks,
) -> DataFrame:
    """Return each group's row count `n_rows` and the requested `percentiles`, given as {column name: percent}.

    For n sorted values, percentile p is at zero-based index (n - 1) * p / 100, linearly interpolated
    between adjacent values. Keys and values must not be null.
    """
    counts = df.groupBy(*keys, value).agg(count("*").alias("n"))
    ranks = {
        name: (
            f"(n_total - 1) * {percent} div 100",
            f"((n_total - 1) * {percent} + 99) div 100",
        )
        for name, percent in percentiles.items()
    }
    contains_rank = " OR ".join(
        f"({low} < n_before + n_within AND {high} >= n_before)"
        for low, high in ranks.values()
    )
    ranked_df = with_running_totals(
        counts, keys, value, ["n"], block_key_func, expr(contains_rank)
    )

    def get_value_at_rank(rank: str) -> Column:
        return F.min(when(expr(f"n_through > {rank}"), col(value))).cast("double")

    def interpolate_percentile(name: str) -> Column:
        low, high = map(get_value_at_rank, ranks[name])
        fraction = (col("n_total") - 1) * percentiles[name] % 100 / 100
        return (
            when(low == high, low)
            .otherwise(low * (1 - fraction) + high * fraction)
            .alias(name)
        )

    percentiles_df = ranked_df.groupBy(*keys, "n_total").agg(
        *map(interpolate_percentile, percentiles)
    )
    return percentiles_df.withColumnRenamed("n_total", "n_rows")


def compute_medians(
    df: DataFrame,
    keys: Sequence[str],
    values: dict[str, Column],
    block_key_func: BlockKeyFunc = magnitude_blocks,
) -> DataFrame:
    """Return each group's row count `n_rows` and the exact median of each expression in `values`, named by its key."""
    if len(values) == 1:
        [(name, value)] = values.items()
        return compute_percentiles(
            df.select(*keys, value.alias("_value")),
            keys,
            "_value",
            {name: 50},
            block_key_func,
        )

    as_doubles = array(*(value.cast("double") for value in values.values()))
    unpivoted_df = df.select(*keys, posexplode(as_doubles).alias("_which", "_value"))
    medians_df = compute_percentiles(
        unpivoted_df, [*keys, "_which"], "_value", {"_median": 50}, block_key_func
    )
    return medians_df.groupBy(*keys, "n_rows").agg(
        *(
            F.max(when(col("_which") == index, col("_median"))).alias(name)
            for index, name in enumerate(values)
        )
    )
