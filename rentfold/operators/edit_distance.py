"""Find all string pairs within edit distance two, without an all-pairs comparison.

Strings in a small scope are compared directly. In a large scope, each known string is split into six
segments. Two edits affect at most two segments, so a near match shares the other four, possibly at
shifted offsets. Strings are therefore bucketed by a hash of four segments and compared only within
a bucket. Oversized buckets, such as streets that differ only in a number, are split again in the same
way on the two excluded segments.

The buckets are computed on the fly, so their joins are not salted, which would need an extra pass to
count them. Adaptive query execution splits buckets that are skewed on the query side.
"""

import math
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from rentfold.operators.skew import ensure_min_parallelism
from rentfold.sources.scratch import staged, stage_with_count

MAX_EDITS = 2
SEGMENTS = 6
MAX_BUCKET_SIZE = 64


def near_matches(
    queries: DataFrame, known: DataFrame, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return `scope`, `text`, `match` and `edits` for pairs in the same scope at most two edits apart.

    Both inputs must have distinct (`scope`, `text`) rows and are read more than once. An edit
    inserts, deletes or replaces a code point. The output may contain duplicate pairs.
    """
    initial_cols = {"bucket": xxhash64("scope"), "rest": col("text")}
    queries = queries.withColumns(initial_cols)
    known = known.withColumns(initial_cols).withColumnsRenamed(
        {"scope": "match_scope", "text": "match"}
    )
    # The first split is only worthwhile for a scope large enough to fill one bucket per segment pair.
    limit = bucket_limit * math.comb(SEGMENTS, MAX_EDITS)
    candidate_dfs = []
    while True:
        splittable_counts = (
            known.filter(length("rest") > MAX_EDITS).groupBy("bucket").count()
        )
        large_buckets, num_large_buckets = stage_with_count(
            splittable_counts.filter(col("count") > limit).select("bucket")
        )
        small_bucket_rows = (
            known.join(large_buckets, "bucket", "left_anti")
            if num_large_buckets
            else known
        )
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast up to 135 rows per string.
        candidate_dfs.append(
            queries.drop("rest").join(
                small_bucket_rows.drop("rest").hint("merge"), "bucket"
            )
        )
        if not num_large_buckets:
            break
        queries = _explode_segment_pairs(
            ensure_min_parallelism(
                staged(queries.join(large_buckets, "bucket", "left_semi").distinct())
            ),
            shifts=(-1, 0, 1),
        )
        known = _explode_segment_pairs(
            ensure_min_parallelism(
                staged(known.join(large_buckets, "bucket", "left_semi"))
            ),
            shifts=(0,),
        )
        limit = bucket_limit

    pairs = reduce(DataFrame.unionByName, candidate_dfs).filter(
        col("scope") == col("match_scope")
    )
    edit_distance = levenshtein("text", "match", MAX_EDITS)
    return pairs.select("scope", "text", "match", edit_distance.alias("edits")).filter(
        col("edits") >= 0
    )


def _explode_segment_pairs(df: DataFrame, shifts: tuple[int, ...]) -> DataFrame:
    """Emit a row for each way to exclude two segments of `rest` from the bucket key; those two become the new `rest`.

    Segments `first` and `second` are assumed to have changed length by `grow_1` and `grow_2` code points.
    """
    variants_sql = ", ".join(
        f"({first} AS first, {second} AS second, {grow_1} AS grow_1, {grow_2} AS grow_2)"
        for first, second in combinations(range(SEGMENTS), 2)
        for grow_1, grow_2 in product(shifts, repeat=2)
    )
    rest = col("rest")
    first = col("first")
    second = col("second")
    grow_1, grow_2 = col("grow_1"), col("grow_2")

    def get_offset(segment: Column) -> Column:
        return floor(segment * col("size") / SEGMENTS).cast("int")

    def get_substring(start: Column | str, end: Column | str) -> Column:
        start, end = (
            col(offset) if isinstance(offset, str) else offset
            for offset in (start, end)
        )
        return substr(rest, start + 1, end - start)

    with_offsets = (
        df.select("*", inline(expr(f"array({variants_sql})")))
        .withColumn("size", length(rest) - grow_1 - grow_2)
        .withColumns(
            {
                "from_1": get_offset(first),
                "to_1": get_offset(first + 1) + grow_1,
                "from_2": get_offset(second) + grow_1,
                "to_2": get_offset(second + 1) + grow_1 + grow_2,
            }
        )
        .filter("size >= 0 AND to_1 >= from_1 AND to_2 >= from_2")
    )
    key_parts = (
        get_substring(lit(0), "from_1"),
        get_substring("to_1", "from_2"),
        get_substring("to_2", length(rest)),
    )
    return with_offsets.withColumns(
        {
            "bucket": xxhash64("bucket", "size", first, second, *key_parts),
            "rest": concat(
                get_substring("from_1", "to_1"), get_substring("from_2", "to_2")
            ),
        }
    ).select(*df.columns)
