"""Exact top-k search by inner product, score-at-a-time over an impact-ordered index.

Candidates are hash-partitioned into shards once. Each task indexes its shard and streams all queries
through it in blocks. The index groups components into posting segments by quantised magnitude, which
are accumulated in descending impact order (Anh and Moffat, "Pruned query evaluation using pre-computed
impacts", 2006). A row's residual norm bounds its score, so a query terminates early once the bounds
leave only a few possible top-k candidates. Those are rescored exactly.

Vectors whose norm is too large for 64-bit accumulators bypass the index. Their scores are bounded in
floating point, and possible top-k scores are computed with arbitrary-precision integers.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from rentfold.llm.batches import concat_ranges
from rentfold.sources.scratch import staged_with

IMPACT_LEVELS = 32
# A shard is indexed in parts of this many rows. Each query's top-k scores carry over between parts.
INDEX_ROWS = 8192
# Target number of vector components per shard.
VALUES_PER_SHARD = 1 << 23
# Rescoring is cheaper than scanning more postings once at most this fraction of rows can still reach the top k.
RESCORE_FRACTION = 1 / 32
# Attempt pruning only once some query's partial scores span this multiple of the median error bound.
CANDIDATE_SPREAD = 3
# Up to this norm, scores and their bounds fit in 64 bits with headroom.
MAX_INDEXED_NORM = 2.0**28
# Every double of at least this magnitude is an integer.
FLOAT_INTEGER_THRESHOLD = 2.0**52
INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column, scale: int) -> Column:
    """Return floor(`scale` * x) for each component, as a double because it may overflow a long.

    The result is null if any component is null or not finite.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    floored = transform(
        scaled,
        lambda x: when(
            F.abs(x) < FLOAT_INTEGER_THRESHOLD, floor(x).cast("double")
        ).otherwise(x),
    )
    return when(forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), floored)


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int | None = None,
    block_rows: int = 256,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer-valued `vector`, as produced by `quantise`. Self-matches
    are excluded, and ties go to the smaller id. Rows with a null id or vector are dropped, shorter
    vectors are zero-padded, and duplicate ids are resolved by keeping the greatest vector.
    Vectors may have any dimension or norm. The job fails if a returned score would overflow a long.
    If either input is empty, so is the result. Other columns are ignored.
    """
    candidates, (num_rows, max_dim) = staged_with(
        _deduplicate_by_id(candidates), struct(count("*"), F.max(size("vector")))
    )
    parallelism = min(
        candidates.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / INDEX_ROWS),
    )
    num_shards = max(
        math.ceil(
            num_rows / (shard_rows or math.ceil(VALUES_PER_SHARD / (max_dim or 1)))
        ),
        parallelism,
        1,
    )
    sharded_candidates = candidates.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
    )
    replicated_queries = _deduplicate_by_id(queries).withColumnRenamed(
        "vector", "query"
    )
    replicated_queries = replicated_queries.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    combined = sharded_candidates.unionByName(
        replicated_queries, allowMissingColumns=True
    ).repartitionById(num_shards, "shard")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for column, group in groupby(
            _split_candidates_and_queries(batches), key=lambda item: item[0]
        ):
            tables = (table for _, table in group)
            if column == "vector":
                parts = [
                    _ShardPart(part)
                    for part in _slice_table(pa.concat_tables(tables), INDEX_ROWS)
                ]
            else:
                yield from (
                    _search_shard(block, parts, k)
                    for table in tables
                    for block in _slice_table(table, block_rows)
                )

    rank_window = Window.partitionBy("query_id").orderBy(
        desc("overflow"), desc("score"), "vec_id"
    )
    candidates_first = combined.sortWithinPartitions(col("vector").isNull())
    shard_results = candidates_first.mapInArrow(
        search_partition, "query_id long, vec_id long, score long, overflow long"
    )
    top_k = shard_results.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    error_message = format_string(
        "the score of vectors %d and %d does not fit a long", "query_id", "vec_id"
    )
    score = when(col("overflow") == 0, col("score")).otherwise(
        raise_error(error_message)
    )
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


class ImpactIndex:
    """Impact-ordered postings for one shard. Each segment lists the rows that share an impact in one dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.step = int(np.abs(vectors).max(initial=0)) // IMPACT_LEVELS + 1
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        keys = (np.abs(values) // self.step * vectors.shape[1] + dimensions) * 2 + (
            values < 0
        )
        order = np.argsort(keys, kind="stable")
        keys, starts = np.unique(keys[order], return_index=True)
        self.segments = {}
        for key, postings in zip(keys.tolist(), np.split(rows[order], starts[1:])):
            level, dimension = divmod(key // 2, vectors.shape[1])
            impact = level * self.step + self.step // 2
            self.segments.setdefault(level, []).append(
                (dimension, -impact if key % 2 else impact, postings)
            )

        # Precompute each row's residual norm after each level is processed, rounded up.
        levels = np.abs(vectors) // self.step
        squares = vectors.astype(float) ** 2
        squared_errors = (
            np.where(
                vectors, np.abs(vectors) - levels * self.step - self.step // 2, 0
            ).astype(float)
            ** 2
        )
        squared_residuals = [
            np.where(levels < level, squares, squared_errors).sum(axis=1)
            for level in range(IMPACT_LEVELS)
        ]
        self.unread = np.floor(np.sqrt(squared_residuals)).astype(np.int64) + 1

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's id with its top-k row ids and scores. Rows below `min_scores` may be omitted."""
        score_bound = float(np.abs(queries).sum(axis=1).max()) * max(
            self.step * IMPACT_LEVELS, self.unread.max()
        )
        dtype = np.int32 if score_bound < 2**29 else np.int64
        partial_scores, query_norms = np.zeros(
            (len(self.ids), len(ids)), dtype
        ), np.ceil(np.linalg.norm(queries, axis=1)).astype(dtype)
        min_scores = (
            np.full(len(ids), INT64_INFO.min) if min_scores is None else min_scores
        )
        for level in range(IMPACT_LEVELS - 1, -1, -1):
            weights = np.ascontiguousarray(queries.T, dtype)
            residual_norms = self.unread[level].astype(dtype)
            for dimension, impact, postings in self.segments.get(level, ()):
                partial_scores[postings] += impact * weights[dimension]
            if (
                level
                and (
                    CANDIDATE_SPREAD * np.median(residual_norms) * query_norms
                    > np.ptp(partial_scores, axis=0)
                ).all()
            ):
                continue
            is_candidate = partial_scores + np.outer(
                residual_norms, query_norms
            ) >= np.maximum(min_scores, self._reached(partial_scores, queries, k))
            can_terminate = is_candidate.sum(axis=0) <= (
                max(k + 1, RESCORE_FRACTION * len(self.ids)) if level else len(self.ids)
            )
            for i in np.flatnonzero(can_terminate):
                yield ids[i], *self._rescore(
                    np.flatnonzero(is_candidate[:, i] & (self.ids != ids[i])),
                    queries[i],
                    k,
                )
            ids, queries, query_norms, min_scores = (
                values[~can_terminate]
                for values in (ids, queries, query_norms, min_scores)
            )
            partial_scores = np.ascontiguousarray(partial_scores[:, ~can_terminate])
            if not len(ids):
                return

    def _reached(
        self, partial_scores: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's pruning threshold: the minimum exact score of its top k + 1 rows by partial score.

        The extra row allows for a self-match.
        """
        kth = max(len(partial_scores) - k - 1, 0)
        top_rows = np.argpartition(partial_scores.T, kth)[:, kth:]
        return np.einsum("qrd,qd->qr", self.vectors[top_rows], queries).min(axis=1)

    def _rescore(
        self, rows: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = self.vectors[rows] @ query
        top_k = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[top_k]], scores[top_k]


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    grouped = vectors.filter(col("vec_id").isNotNull()).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    vector_type = (
        "array<double>"
        if vectors.schema["vector"].dataType.elementType == DoubleType()
        else "array<long>"
    )
    return grouped.agg(F.max(col("vector").cast(vector_type)).alias("vector")).filter(
        col("vector").isNotNull()
    )


def _split_candidates_and_queries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Table]]:
    """Yield each batch's candidates and then its queries, tagged with the name of their source column."""
    for batch in batches:
        for column in ("vector", "query"):
            table = pa.table(
                {"vec_id": batch["vec_id"], "vector": batch[column]}
            ).filter(batch[column].is_valid())
            if len(table):
                yield column, table


def _slice_table(table: pa.Table, max_rows: int) -> Iterator[pa.Table]:
    return (table.slice(start, max_rows) for start in range(0, len(table), max_rows))


class _ShardPart:
    """A slice of a shard, with an index over the vectors whose norm is within `MAX_INDEXED_NORM`."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        self.vectors = _to_matrix(table)
        self.short = _is_indexable(self.vectors)
        self.index = ImpactIndex(
            self.ids[self.short], self.vectors[self.short].astype(np.int64)
        )

    def search(
        self,
        query_ids: np.ndarray,
        raw_queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield arrays with one column per match: query id, candidate id, score and overflow sign."""
        ids = self.ids
        vectors = self.vectors
        is_indexed = self.short
        queries = np.zeros((len(raw_queries), vectors.shape[1]), raw_queries.dtype)
        queries[:, : raw_queries.shape[1]] = raw_queries[:, : vectors.shape[1]]
        use_index = _is_indexable(queries)
        if use_index.any() and is_indexed.any():
            results = self.index.search(
                query_ids[use_index],
                queries[use_index].astype(np.int64),
                k,
                min_scores[use_index],
            )
            for query_id, top_ids, scores in results:
                yield np.stack(
                    [
                        np.full(len(top_ids), query_id),
                        top_ids,
                        scores,
                        np.zeros_like(scores),
                    ]
                )
        yield from _search_brute_force(
            query_ids[use_index],
            queries[use_index],
            ids[~is_indexed],
            vectors[~is_indexed],
            k,
        )
        yield from _search_brute_force(
            query_ids[~use_index], queries[~use_index], ids, vectors, k
        )


def _search_shard(block: pa.Table, parts: list[_ShardPart], k: int) -> pa.RecordBatch:
    """Return a shard's top-k rows for a block of queries, using the running k-th score to prune the next part."""
    block = block.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block)
    top_k = np.zeros((4, 0), np.int64)
    min_scores = np.full(len(block), INT64_INFO.min)
    for part in parts:
        top_k = np.hstack([top_k, *part.search(query_ids, queries, k, min_scores)])
        query_id, vec_id, score, overflow = top_k
        top_k = top_k[:, np.lexsort((vec_id, ~score, -overflow, query_id))]
        query_id, _, score, _ = top_k
        rank = np.arange(len(query_id)) - np.searchsorted(query_id, query_id)
        min_scores[np.searchsorted(query_ids, query_id[rank == k - 1])] = score[
            rank == k - 1
        ]
        top_k = top_k[:, rank < k]
    return pa.record_batch(
        list(np.ascontiguousarray(top_k)),
        names=["query_id", "vec_id", "score", "overflow"],
    )


def _is_indexable(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1) <= MAX_INDEXED_NORM


def _search_brute_force(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield each query's top-k rows for vectors of any norm.

    A score that overflows a long is clipped, and its sign is recorded as the overflow value.
    """
    if not len(query_ids) or not len(ids):
        return
    to_python_int = np.frompyfunc(int, 1, 1)
    float_vectors = vectors.astype(float)
    # Twice the worst-case rounding error from the components, their products and their sum.
    errors = np.abs(float_vectors) * ((vectors.shape[1] + 2) * np.finfo(float).eps)
    kth = max(len(ids) - k - 1, 0)
    for query_id, query in zip(query_ids, queries):
        approx_scores = float_vectors @ query
        error_bounds = errors @ np.abs(query.astype(float))
        is_finite = np.isfinite(approx_scores + error_bounds)
        threshold = np.partition(
            np.where(is_finite, approx_scores - error_bounds, -np.inf), kth
        )[kth]
        rows = np.flatnonzero(
            (~is_finite | (approx_scores + error_bounds >= threshold))
            & (ids != query_id)
        )
        scores = to_python_int(vectors[rows]) @ to_python_int(query)
        top_k = sorted(range(len(rows)), key=lambda i: (-scores[i], ids[rows[i]]))[:k]
        clipped = np.clip(scores[top_k], INT64_INFO.min, INT64_INFO.max)
        columns = [
            np.full(len(top_k), query_id),
            ids[rows[top_k]],
            clipped,
            np.sign(scores[top_k] - clipped),
        ]
        yield np.array(columns, np.int64)


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(table), max(sizes.max(), 1)), values.dtype)
    matrix.ravel()[
        concat_ranges(np.arange(len(table)) * matrix.shape[1], sizes)
    ] = values
    return matrix
