"""Data skew handling that keeps a hot key from overloading a single task.

A catch-all address, its neighborhood or the duplicates of one row can make up a third of a table.
Aggregations tolerate this because Spark partially aggregates before the shuffle. Joins and streaming
deduplication do not, so they use the functions in this module.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

MIN_HOT_KEY_ROWS = 1000
SALTS_PER_PARTITION = 4
ROWS_PER_TASK = 250_000


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that would overload a shuffle partition to the number of salt buckets it needs.

    Only the key columns are read, and only their hashes are shuffled. With N buckets in total, at most
    N keys can exceed the bucket size, so only the N most frequent keys are checked.
    """
    counts = df.select(xxhash64(*keys).alias("hash")).rollup("hash").count()
    frequent_keys = counts.filter(col("count") >= MIN_HOT_KEY_ROWS).orderBy(
        desc("count")
    )
    num_buckets = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = dict(frequent_keys.take(num_buckets + 1))
    bucket_size = key_counts.pop(None, 0) / num_buckets
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in key_counts.items()
        if count > bucket_size
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `df` to spread them across tasks.

    The salt is a hash of the row, so it is deterministic across task retries, and only the matching
    rows of `lookup_df` are replicated. Spark still broadcasts a lookup table that it measures as small.
    Finding the hot keys takes an extra scan of `df`, so it should be materialized; otherwise, pass
    `hot` from `find_hot_keys` on a materialized table with the same keys.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup_df, list(keys), how)
    hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in hot)
    map_entries = ", ".join(f"{key_hash}L, {count}" for key_hash, count in hot.items())
    num_buckets = expr(
        f"if({hash_expr} IN ({hot_hashes}), map({map_entries})[{hash_expr}], 1)"
    )
    salt = when(num_buckets > 1, pmod(F.hash(*df.columns), num_buckets)).otherwise(0)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return (
        df.withColumn("_salt", salt)
        .join(lookup_df.withColumn("_salt", all_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row for each key in a stream, retaining state indefinitely.

    Streaming `dropDuplicates` shuffles every duplicate to its key's task, so each Arrow batch is
    deduplicated map-side first.
    """
    key_columns = list(keys or stream.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_row", pa.arange(0, len(batch))
            )
            first_rows = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_columns
    )


def compute_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a partition count of one per core, or more if needed to average at most `rows_per_task` rows each."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def count_row_occurrences(
    df: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each distinct row with its `count`, for a materialized table of mostly unique rows.

    Partially aggregating unique rows would save nothing and hold a whole input split in memory.
    Only hot rows are therefore aggregated before the shuffle; the rest are repartitioned first.
    """
    columns = df.columns
    num_partitions = compute_num_partitions(df.sparkSession, df.count(), rows_per_task)
    hot = find_hot_keys(df, columns)
    is_hot = xxhash64(*columns).isin(*hot) if hot else lit(False)
    repartitioned_df = df.filter(~is_hot).repartition(num_partitions, *columns)
    return (
        repartitioned_df.groupBy(*columns)
        .count()
        .union(df.filter(is_hot).groupBy(*columns).count())
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` ahead of expensive work if it has fewer partitions than the cluster has cores.

    Large inputs already have enough partitions and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
