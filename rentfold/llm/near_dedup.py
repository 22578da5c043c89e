"""Near-duplicate detection using SetSketch LSH, a likelihood-based Jaccard estimate and exact verification.

Documents with identical shingle sets are collapsed first. The rest are assigned to one bucket per band
of registers. A single bucket can hold a third of the corpus, so its pairs are never materialized:

1. Each document is compared with one representative from its buckets. This connects most components.
2. In skewed buckets that still have many components, such as pages built from one template, prefix
   filtering on the rarest shingles finds the members that cannot match at all, or cannot match each other.
3. In buckets that still have multiple components, the members outside the largest one are compared with
   all others, tile by tile. Every pair that shares a bucket is therefore connected, pruned or compared.

An edge is accepted only after verification against the full shingle sets. Aggregates are staged before
being joined back, because adaptive query execution (AQE) splits a skewed key only if it shuffles both sides.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from rentfold.llm.batches import (
    sizes_to_offsets,
    split_by_bytes,
    group_by_key,
    flatten_bytes,
    concat_ranges,
    split_words,
)
from rentfold.llm.set_sketch import NUM_REGISTERS, estimate_jaccard, sketch
from rentfold.llm.text import null_to_empty
from rentfold.operators.components import connected_components
from rentfold.sources.scratch import staged, stage_and_clean_up, staged_with

CHUNK_BYTES = 1 << 21
TILE_ROWS = 256
PAIR_BATCH_SIZE = 4096
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-5
# A pair is dropped without verification only if its estimate is this many standard errors below the threshold.
MARGIN_STANDARD_ERRORS = 6

SKETCH_SCHEMA = "doc_id long, size long, digest binary, registers binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    @property
    def band_rows(self) -> int:
        """The largest number of registers per band that satisfies `FALSE_NEGATIVE_RATE`."""
        miss_rates = {
            rows: (1 - (self.percent / 100) ** rows) ** (NUM_REGISTERS // rows)
            for rows in range(1, NUM_REGISTERS + 1)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= FALSE_NEGATIVE_RATE),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        threshold = self.percent / 100
        return threshold - MARGIN_STANDARD_ERRORS * math.sqrt(
            max(threshold * (1 - threshold), 0.01) / NUM_REGISTERS
        )

    def links(self, first: np.ndarray, second: np.ndarray) -> bool:
        overlap = len(np.intersect1d(first, second, assume_unique=True))
        return 100 * overlap >= self.percent * (len(first) + len(second) - overlap)


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and `kept` is true for that document.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as
    a single shingle. A null text, or one with no words, has an empty set and matches nothing. Shingles
    are compared by their 64-bit hashes. Rows with a null id are ignored, and rows that share an id are
    deduplicated to the one with the most shingles. Texts are never truncated, empty input returns no
    rows, and other columns are not read.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), null_to_empty().alias("text")
    )
    sketches = staged(_compute_sketches(texts, config.shingle_words))
    representative = F.min(struct("doc_id", "size", "registers")).alias("first")
    distinct_sketches = staged(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(representative)
        .select("digest", "first.*")
    )

    members = staged(_assign_lsh_buckets(distinct_sketches, config.band_rows))
    candidates = distinct_sketches.select("doc_id", "digest").join(
        members.select("doc_id").distinct(), "doc_id"
    )
    shingle_sets = staged(
        _compute_candidate_shingles(texts, candidates, config.shingle_words)
    )
    components = connected_components(
        _link_to_representatives(members, shingle_sets, config)
    ).toDF("doc_id", "family")
    members = members.join(components, "doc_id", "left").withColumn(
        "family", coalesce("family", "doc_id")
    )
    merged_components = connected_components(
        _link_across_components(staged(members), shingle_sets, config, tile_rows)
    ).toDF("family", "union")

    return (
        sketches.select("doc_id", "size", "digest")
        .join(
            distinct_sketches.select("digest", col("doc_id").alias("class")),
            "digest",
            "left",
        )
        .withColumn("class", coalesce("class", "doc_id"))
        .join(components.toDF("class", "family"), "class", "left")
        .withColumn("family", coalesce("family", "class"))
        .join(merged_components, "family", "left")
        .select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("union", "family").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop the documents that `find_near_duplicates` does not mark as `kept`. Rows with a null id are retained."""
    duplicate_ids = stage_and_clean_up(
        lambda: find_near_duplicates(docs, config).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, word_indices, word_counts = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(words),
    )
    # Zero-pad each text so that one with too few words still fills a single shingle.
    offsets = sizes_to_offsets(word_counts + shingle_words)
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes[word_indices]
    shingles = np.zeros(offsets[-1], np.uint64)
    for step in range(shingle_words):
        shingles = (shingles + padded[step : step + len(shingles)]) * HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + size])
        for start, size in zip(offsets.tolist(), sizes.tolist())
    )
    return [
        hashes[np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]]
        for hashes in sorted_shingles
    ]


def _build_sketch_batch(
    doc_ids: pa.Array, shingle_sets: list[np.ndarray]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "registers": pa.array(
                (sketch(hashes).tobytes() for hashes in shingle_sets), pa.binary()
            ),
        }
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the `size`, `digest` and sketch `registers` of the shingle set for each `doc_id`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_by_bytes(batches, "text", CHUNK_BYTES):
            yield _build_sketch_batch(
                chunk["doc_id"], build_shingle_sets(chunk["text"], shingle_words)
            )

    largest = F.max(struct("size", "digest", "registers")).alias("largest")
    return (
        texts.mapInArrow(sketch_batches, SKETCH_SCHEMA)
        .groupBy("doc_id")
        .agg(largest)
        .select("doc_id", "largest.*")
    )


def _compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Like `_compute_sketches`, but include the full `shingles` set, once per (`doc_id`, `digest`) in `candidates`."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_id = None
        for chunk in split_by_bytes(batches, "text", CHUNK_BYTES):
            shingle_sets = build_shingle_sets(chunk["text"], shingle_words)
            shingles = pa.array(
                (hashes.tobytes() for hashes in shingle_sets), pa.binary()
            )
            rows = _build_sketch_batch(chunk["doc_id"], shingle_sets).append_column(
                "shingles", shingles
            )
            rows = rows.filter(pc.equal(rows["digest"], chunk["digest"]))
            ids = [prev_id, *rows["doc_id"].to_pylist()]
            yield rows.filter(pa.array((a != b for a, b in pairwise(ids)), pa.bool_()))
            prev_id = ids[-1]

    candidate_texts = (
        texts.join(candidates, "doc_id")
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return candidate_texts.mapInArrow(
        shingle_batches, f"{SKETCH_SCHEMA}, shingles binary"
    ).drop("digest")


def _assign_lsh_buckets(sketches: DataFrame, band_rows: int) -> DataFrame:
    """Return `bucket`, `band`, `doc_id` and the bucket's smallest id (`first`), excluding singleton buckets."""
    band_bytes = 2 * band_rows
    bucket_keys = [
        xxhash64(lit(i), substring("registers", i * band_bytes + 1, band_bytes))
        for i in range(NUM_REGISTERS // band_rows)
    ]
    bands = sketches.select(
        "doc_id", posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(F.min("doc_id").alias("first"), count("*").alias("count"))
        .filter("count > 1")
    )
    return bands.join(staged(shared_buckets.drop("count")).hint("merge"), "bucket")


def _link_to_representatives(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return at most one verified edge (`a`, `b`) per document, to the lowest-id representative likely to match."""

    def estimate_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = _decode_registers(batch["registers_a"]), _decode_registers(
                batch["registers_b"]
            )
            estimates = estimate_jaccard(
                *registers, batch["size_a"].to_numpy(), batch["size_b"].to_numpy()
            )
            yield batch.select(["a", "b"]).append_column(
                "estimate", pa.array(estimates)
            )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = map(
                config.links,
                _decode_shingles(batch["shingles_a"]),
                _decode_shingles(batch["shingles_b"]),
            )
            yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    def join_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(
                shingle_sets.select("doc_id", *columns).toDF(
                    side, *(f"{c}_{side}" for c in columns)
                ),
                side,
            )
        return pairs

    pairs = (
        members.filter("first < doc_id")
        .select(col("first").alias("a"), col("doc_id").alias("b"))
        .distinct()
    )
    scored_pairs = join_both_sides(pairs, "size", "registers").mapInArrow(
        estimate_similarity, "a long, b long, estimate double"
    )
    threshold_gap = greatest(config.percent / 100 - col("estimate"), lit(0.0))
    best_pairs = (
        scored_pairs.filter(col("estimate") >= config.least_estimate)
        .groupBy("b")
        .agg(F.min(struct(threshold_gap, "a"))["a"].alias("a"))
    )
    return join_both_sides(best_pairs, "shingles").mapInArrow(
        verify_pairs, "a long, b long"
    )


def _link_across_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
    tile_rows: int,
) -> DataFrame:
    """Return edges (`a`, `b`) between components. Cells are screened by sketch, so only candidates' sets are fetched."""

    def screen_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in group_by_key(batches, "cell"):
            yield from _screen_candidates(cell, config)

    def verify_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in group_by_key(batches, "cell"):
            yield _verify_candidates(cell, config)

    def partition_by_cell(df: DataFrame) -> DataFrame:
        return df.repartition("cell").sortWithinPartitions("cell")

    members = members.withColumn("passive", lit(False))
    is_skewed = col("outer") > 1
    tile_plan, num_skewed = staged_with(
        _plan_bucket_tiles(members, tile_rows), count_if(is_skewed)
    )
    if num_skewed:
        members = staged(
            _prune_skewed_buckets(
                members,
                tile_plan.filter(is_skewed).select("bucket"),
                shingle_sets,
                config,
            )
        )
        tile_plan = staged(_plan_bucket_tiles(members, tile_rows))
    cells = _cells(members, tile_plan).join(shingle_sets.drop("shingles"), "doc_id")
    candidates = partition_by_cell(cells).mapInArrow(
        screen_cells, "cell long, doc_id long, family long, partners array<long>"
    )
    return partition_by_cell(
        candidates.join(shingle_sets.select("doc_id", "shingles"), "doc_id")
    ).mapInArrow(verify_cells, "a long, b long")


def _prune_skewed_buckets(
    members: DataFrame,
    skewed_buckets: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Run `_apply_prefix_filter` on the documents in `skewed_buckets` and remove those it rejects from these buckets.

    Rejected documents may still match documents outside the skewed buckets, so they remain in their other
    buckets, marked as `passive`.
    """
    skewed_docs = staged(
        members.join(skewed_buckets, "bucket", "left_semi")
        .select("doc_id", "family")
        .distinct()
    )
    candidates = stage_and_clean_up(
        lambda: _apply_prefix_filter(
            shingle_sets.join(skewed_docs, "doc_id"), config.percent
        )
    )
    filter_results = skewed_docs.join(candidates, "doc_id", "left").select(
        "doc_id", "passive", isnull("passive").alias("apart")
    )
    return (
        members.drop("passive")
        .join(staged(filter_results), "doc_id", "left")
        .join(
            skewed_buckets.withColumn("apart", lit(True)),
            ["bucket", "apart"],
            "left_anti",
        )
        .withColumn("passive", coalesce("passive", "apart", lit(False)))
        .drop("apart")
    )


def _apply_prefix_filter(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the `doc_id`s that may match another component in `shingle_sets`. Two `passive` ones cannot match each other.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the number of shingles
    remaining from their first shared one. A match requires that remainder to be at least `percent`% of each
    set and, for the smaller set, at least the overlap that two sets of its size would need. `leads` marks the
    shingles that meet this stricter bound. On a page with enough unique text, the template's shingles fall
    outside this prefix.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_by_bytes(batches, "shingles", CHUNK_BYTES):
            data, offsets = flatten_bytes(chunk["shingles"])
            row_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets) // 8)
            yield chunk.drop_columns("shingles").take(row_indices).append_column(
                "shingle", pa.array(data.view(np.int64))
            )

    def min_max(column: Column) -> Column:
        return array(F.min(column), F.max(column))

    def has_other_component(components_col: str) -> Column:
        return exists(components_col, lambda other: other != component)

    component = col("family")
    size = col("size")
    remaining = col("left")
    shingles = shingle_sets.select("doc_id", "family", "size", "shingles").mapInArrow(
        explode_shingles, "doc_id long, family long, size long, shingle long"
    )
    frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("count"), min_max(component).alias("holders")
    )
    shared_shingles = staged(
        frequencies.filter("holders[0] < holders[1]").drop("holders")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("count"), desc("shingle")
    )
    prefix_shingles = staged(
        shingles.join(shared_shingles, "shingle")
        .withColumn("left", row_number().over(frequency_window).cast("long"))
        .filter(100 * remaining >= percent * size)
        .select(
            "doc_id",
            "family",
            "shingle",
            ((100 + percent) * remaining >= 2 * percent * size).alias("leads"),
        )
    )
    component_ranges = prefix_shingles.groupBy("shingle").agg(
        min_max(component).alias("holders"),
        min_max(when(col("leads"), component)).alias("leaders"),
    )
    is_active = col("leads") & has_other_component("holders")
    return (
        prefix_shingles.join(
            staged(component_ranges.filter("leaders[0] IS NOT NULL")), "shingle"
        )
        .filter(is_active | has_other_component("leaders"))
        .groupBy("doc_id")
        .agg(bool_and(~is_active).alias("passive"))
    )


def _plan_bucket_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Return the buckets that still have pairs to compare, with their `outer` and `inner` tile counts.

    Inner tiles hold members that need no comparison with each other: the `largest` component, or the
    passive members if they outnumber it, in which case `largest` is null.
    """
    component_sizes = members.groupBy("bucket", "family").agg(
        count("*").alias("count"), count_if("passive").alias("idle")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("total"),
        F.sum("idle").alias("idle"),
        F.max(struct("count", "family")).alias("largest"),
    )
    inner_size = greatest("largest.count", "idle")
    return bucket_stats.filter(col("total") > inner_size).select(
        "bucket",
        when(col("largest.count") == inner_size, col("largest.family")).alias(
            "largest"
        ),
        ceil((col("total") - inner_size) / tile_rows).alias("outer"),
        ceil(inner_size / tile_rows).alias("inner"),
    )


def _cells(members: DataFrame, mixed: DataFrame) -> DataFrame:
    """Assign `members` to the cells (tile pairs) of the buckets in `mixed`, on the `left` side, the `right` or both.

    A bucket's outer tiles are numbered first and are paired with each other and with its inner tiles.
    Inner tiles are never paired with each other.
    """
    doc_hash = xxhash64("doc_id")
    is_inner = coalesce(col("family") == col("largest"), col("passive"))
    num_outer, num_inner, tile, other_tile = map(
        col, ("outer", "inner", "own", "other")
    )
    cell = xxhash64("bucket", least(tile, other_tile), greatest(tile, other_tile))
    return (
        members.join(mixed, "bucket")
        .withColumn(
            "own",
            when(is_inner, num_outer + pmod(doc_hash, num_inner)).otherwise(
                pmod(doc_hash, num_outer)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(is_inner, num_outer).otherwise(num_outer + num_inner) - 1,
                )
            ),
        )
        .withColumns(
            {"cell": cell, "left": tile <= other_tile, "right": tile >= other_tile}
        )
        .select("cell", "band", "left", "right", "doc_id", "family")
    )


def _screen_candidates(
    cell: pa.Table, config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the cell's documents that may connect two components, emitting each pair only in its first shared band."""
    ids, components, sizes, is_left, is_right = (
        cell[name].to_numpy() for name in ("doc_id", "family", "size", "left", "right")
    )
    registers = _decode_registers(cell["registers"].combine_chunks())
    band_rows = config.band_rows
    band = cell["band"][0].as_py()
    pair_mask = (
        is_left[:, None]
        & is_right
        & (components[:, None] != components)
        & (~is_right[:, None] | (ids[:, None] < ids))
    )
    pair_mask &= 100 * np.minimum.outer(
        sizes, sizes
    ) >= config.percent * np.maximum.outer(sizes, sizes)
    powers = HASH_MULTIPLIER ** np.arange(1, band_rows + 1, dtype=np.uint64)
    prev_band_hashes = (
        registers[:, : band * band_rows].reshape(len(ids), band, band_rows) @ powers
    )

    def filter_pairs(pairs: np.ndarray) -> np.ndarray:
        pairs = pairs[
            (prev_band_hashes[pairs[:, 0]] != prev_band_hashes[pairs[:, 1]]).all(axis=1)
        ]
        a, b = pairs.T
        if not len(pairs):
            return pairs
        return pairs[
            estimate_jaccard(registers[a], registers[b], sizes[a], sizes[b])
            >= config.least_estimate
        ]

    pairs = np.argwhere(pair_mask)
    a, b = np.concatenate(
        [
            filter_pairs(batch)
            for batch in np.array_split(pairs, len(pairs) // PAIR_BATCH_SIZE + 1)
        ]
    ).T
    if not len(a):
        return
    candidate_rows = np.union1d(a, b)
    neighbor_ids = pa.ListArray.from_arrays(
        np.append(np.searchsorted(a, candidate_rows), len(a)).astype(np.int32), ids[b]
    )
    yield from cell.select(["cell", "doc_id", "family"]).take(
        candidate_rows
    ).append_column("partners", neighbor_ids).to_batches()


def _verify_candidates(cell: pa.Table, config: SimilarityConfig) -> pa.RecordBatch:
    """Verify the cell's candidate pairs by exact Jaccard similarity and return enough edges to merge matching components."""
    ids = cell["doc_id"].to_pylist()
    components = cell["family"].to_numpy()
    row_by_id = {doc_id: row for row, doc_id in enumerate(ids)}
    shingle_sets = _decode_shingles(cell["shingles"].combine_chunks())
    labels = components.copy()
    for row, neighbor_ids in enumerate(cell["partners"].to_pylist()):
        for neighbor in map(row_by_id.get, neighbor_ids):
            if labels[row] != labels[neighbor] and config.links(
                shingle_sets[row], shingle_sets[neighbor]
            ):
                labels[labels == labels[neighbor]] = labels[row]
    return pa.record_batch(
        {"a": components[labels != components], "b": labels[labels != components]}
    )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return flatten_bytes(column)[0].view(np.uint16).reshape(-1, NUM_REGISTERS)


def _decode_shingles(column: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_bytes(column)
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)[: len(column)]
