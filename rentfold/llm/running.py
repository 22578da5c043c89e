"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, shiftright, when

SLICES_PER_PARTITION = 4


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    bucket: Column,
    order_by: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `weight` per `group_col`, ordered by `order_by`.

    `bucket` must be a number that is non-decreasing in that order. Rows are sorted only within each
    bucket of a group, and bucket totals are accumulated separately. `df` is scanned twice, and
    `group_col` and `bucket` must be non-null.
    """
    df = df.withColumns({"_part": bucket, "_weight": weight.cast("long")})
    window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucket_totals = df.groupBy(group_col, "_part").agg(F.sum("_weight").alias("_total"))
    bucket_offset = F.sum("_total").over(
        window.partitionBy(group_col).orderBy("_part")
    ) - col("_total")
    local_sum = F.sum("_weight").over(
        window.partitionBy(group_col, "_part").orderBy(*order_by)
    ) - col("_weight")
    return (
        df.join(
            bucket_totals.select(group_col, "_part", bucket_offset.alias("_base")),
            [group_col, "_part"],
        )
        .withColumn(output_col, col("_base") + local_sum)
        .drop("_part", "_weight", "_base")
    )


def with_prefix_sum_by_hash(
    df: DataFrame,
    group_col: str,
    sort_hash: Column,
    tiebreakers: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Apply `with_prefix_sum` ordered by the 64-bit `sort_hash`. The result is independent of the Spark config."""
    num_slices = SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return with_prefix_sum(
        df,
        group_col,
        shiftright(sort_hash, 64 - num_slices.bit_length()),
        [sort_hash, *tiebreakers],
        weight,
        output_col,
    )


def with_previous_position(
    df: DataFrame,
    group_col: str,
    position_col: str,
    condition: Column,
    bucket_size: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the nearest preceding `position_col` in the group where `condition` holds, or null.

    Rows are sorted only within buckets of `bucket_size` positions. `df` is scanned twice, and
    `group_col` and `position_col` must be non-null.
    """
    df = df.withColumns(
        {
            "_part": floor(col(position_col) / bucket_size),
            "_place": when(condition, col(position_col)),
        }
    )
    window = Window.rangeBetween(Window.unboundedPreceding, -1)
    bucket_maxima = df.groupBy(group_col, "_part").agg(F.max("_place").alias("_latest"))
    preceding_max = F.max("_latest").over(
        window.partitionBy(group_col).orderBy("_part")
    )
    local_max = F.max("_place").over(
        window.partitionBy(group_col, "_part").orderBy(position_col)
    )
    return (
        df.join(
            bucket_maxima.select(
                group_col, "_part", preceding_max.alias("_base")
            ).dropna(),
            [group_col, "_part"],
            "left",
        )
        .withColumn(output_col, coalesce(local_max, "_base"))
        .drop("_part", "_place", "_base")
    )
