"""Exact substring deduplication with per-partition suffix arrays, keeping the first occurrence.

A suffix array of the whole corpus would not fit on one executor, but only suffixes that may share
their first `length` bytes need to be co-located. A suffix's anchor is its minimizer: the minimum
n-gram hash in its first `length` bytes. Matching suffixes therefore have the same anchor, and
adjacent suffixes usually do too:

1. Texts are split into overlapping pieces, each covering adjacent suffixes with the same anchor.
2. Pieces with a repeated anchor are partitioned by anchor; the rest of the text skips this shuffle.
3. Each task deduplicates and concatenates its pieces, runs a two-stage suffix sort, and finds
   duplicates from the longest common prefix (LCP) array.

Hashes are used only for partitioning. Every match is verified by comparing bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when, xxhash64

from rentfold.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    split_by_bytes,
    flatten_bytes,
    concat_ranges,
)
from rentfold.llm.suffix_sorting import compute_lcp_array, sort_suffixes
from rentfold.llm.text import document_key, null_to_empty
from rentfold.sources.scratch import staged, stage_and_clean_up, staged_with

CHUNK_BYTES = 1 << 16
EXTRACT_CHUNK_BYTES = 1 << 21
SORT_BATCH_SIZE = 8192
# A skewed anchor would overload one partition, so its suffixes are partitioned individually by content hash.
# An anchor is skewed if its piece count exceeds the per-partition average, clamped to these bounds.
MIN_SKEW_THRESHOLD = 1024
SKEW_THRESHOLD = 32_768
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

DOC_KEY = ["doc_id", "version"]
ANCHOR_SCHEMA = (
    "doc_id long, version int, start long, size long, anchor long, periodic boolean"
)
PIECE_SCHEMA = f"{ANCHOR_SCHEMA}, crowded boolean, content binary"
SPAN_SCHEMA = "doc_id long, version int, start long, size long"


def deduplicate_substrings(
    docs: DataFrame, length: int = 100, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Remove repeated substrings of at least `length` bytes, keeping the first occurrence.

    Returns `doc_id`, `n_bytes`, the removed `spans` (`start`, `size`) and the remaining bytes (`kept`)
    for each row of `docs`.

    A byte of UTF-8 text is removed if it lies in a substring of `length` bytes that also starts
    earlier, either in the same document or in one with a smaller id. Substrings may overlap but never
    cross documents, and are matched against the original input. Spans are maximal and may split a
    multi-byte character.

    Null text is treated as empty. Rows with the same id and text count as one document, other rows that
    share an id are ordered by text hash, and rows with a null id keep all their text. Text is never
    truncated, empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        document_key().alias("doc"), null_to_empty().cast("binary").alias("text")
    ).select("doc.*", "text")
    texts_with_id = texts.filter(col("doc_id").isNotNull())
    candidates = stage_and_clean_up(
        lambda: _find_candidate_pieces(texts_with_id, length, skew_threshold)
    )

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_by_bytes(batches, "text", EXTRACT_CHUNK_BYTES):
            yield from _extract_pieces(chunk, length).to_batches()

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in _find_duplicate_spans(batches, length):
            yield from spans.to_batches()

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans, split_by_bytes(batches, "text", EXTRACT_CHUNK_BYTES))

    partition_key = when(col("content").isNull(), xxhash64("doc_id", "start")).when(
        col("crowded"), xxhash64("content")
    )
    pieces = (
        texts_with_id.join(candidates, DOC_KEY)
        .mapInArrow(extract_pieces, PIECE_SCHEMA)
        .withColumn("anchor", partition_key.otherwise(col("anchor")))
    )
    duplicates = (
        pieces.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_spans, SPAN_SCHEMA)
    )
    spans = staged(
        duplicates.groupBy(*DOC_KEY).agg(
            collect_list(struct("start", "size")).alias("spans")
        )
    )
    output_schema = "doc_id long, n_bytes long, spans array<struct<start: long, size: long>>, kept binary"
    return texts.join(spans, DOC_KEY, "left").mapInArrow(remove_spans, output_schema)


def _find_candidate_pieces(
    texts: DataFrame, length: int, skew_threshold: int
) -> DataFrame:
    """Return each document's `pieces` whose anchor occurs more than once, including within the same piece."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_bytes(batches, "text", EXTRACT_CHUNK_BYTES):
            anchor_batches = [
                _compute_anchors(chunk, length)
                for chunk in split_by_bytes([batch], "text", CHUNK_BYTES)
            ]
            yield pa.concat_batches(anchor_batches)

    anchors = staged(texts.mapInArrow(compute_anchors, ANCHOR_SCHEMA))
    counts = anchors.groupBy("anchor").agg(
        F.sum(col("periodic").cast("int") + 1).alias("count")
    )
    # Materialise the counts so that both sides of the join are shuffled and AQE can split a skewed anchor.
    repeated_anchors, total = staged_with(counts.filter("count > 1"), F.sum("count"))
    avg_per_partition = (total or 0) // int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_skewed = col("count") > min(
        skew_threshold, max(avg_per_partition, MIN_SKEW_THRESHOLD)
    )
    piece = struct("start", "size", "anchor", "periodic", is_skewed.alias("crowded"))
    return (
        anchors.join(repeated_anchors, "anchor")
        .groupBy(*DOC_KEY)
        .agg(collect_list(piece).alias("pieces"))
    )


def _compute_minimizers(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the n-gram hashes, the minimizer position of each `length`-byte window, and the n-grams per window.

    The n-gram size is the largest power of two up to half of `length`. Both the hashes and the
    minima are computed by doubling, and ties go to the leftmost hash.
    """
    hashes, ngram_size = data.astype(np.uint64), 1
    while 4 * ngram_size <= length:
        hashes = (
            hashes[:-ngram_size] * HASH_MULTIPLIER
            + hashes[ngram_size:]
            + np.uint64(ngram_size)
        ) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        ngram_size *= 2
    ngrams_per_window = length - ngram_size + 1
    position_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return hashes, (minima & position_mask).view(np.int64), ngrams_per_window


def _compute_anchors(chunk: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Split each text into pieces of at most `ngrams_per_window` adjacent suffixes that share an anchor.

    A piece is `periodic` if its anchor recurs within it.
    """
    data, offsets = flatten_bytes(chunk["text"])
    hashes, minimizer_positions, ngrams_per_window = _compute_minimizers(data, length)
    suffix_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = concat_ranges(offsets[:-1], suffix_counts)
    anchor_positions = minimizer_positions[starts]
    anchors = hashes[anchor_positions]
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    is_run_start[sizes_to_offsets(suffix_counts)[:-1][suffix_counts > 0]] = True
    first_idx = np.flatnonzero(is_run_start)
    pieces_per_run = -(-np.diff(first_idx, append=len(starts)) // ngrams_per_window)
    first_idx = np.repeat(
        first_idx, pieces_per_run
    ) + ngrams_per_window * concat_ranges(np.zeros_like(pieces_per_run), pieces_per_run)
    sizes = np.diff(first_idx, append=len(starts))
    doc_idx = np.searchsorted(offsets, starts[first_idx], "right") - 1
    return pa.record_batch(
        {
            **{name: chunk[name].take(doc_idx) for name in DOC_KEY},
            "start": starts[first_idx] - offsets[doc_idx],
            "size": sizes + length - 1,
            "anchor": anchors[first_idx].view(np.int64),
            "periodic": anchor_positions[first_idx]
            != anchor_positions[first_idx + sizes - 1],
        }
    )


def _extract_pieces(chunk: pa.RecordBatch, length: int) -> pa.Table:
    """Extract the candidate pieces with their `content`, which is null for duplicates within this chunk."""
    data, offsets = flatten_bytes(chunk["text"])
    doc_idx = np.repeat(
        np.arange(len(chunk)), chunk["pieces"].value_lengths().to_numpy()
    )
    pieces = pa.Table.from_struct_array(chunk["pieces"].flatten())
    for i, name in enumerate(DOC_KEY):
        pieces = pieces.add_column(i, name, chunk[name].take(doc_idx))
    starts, sizes = _columns_to_numpy(pieces, "start", "size")
    pieces, duplicate_pieces = _split_exact_duplicates(
        pieces.append_column(
            "content", _gather_slices(data, offsets[doc_idx] + starts, sizes)
        )
    )

    skewed = pieces.filter(pieces["crowded"])
    data, offsets = flatten_bytes(skewed["content"].combine_chunks())
    suffix_counts = np.diff(offsets) - length + 1
    shifts = concat_ranges(np.zeros_like(suffix_counts), suffix_counts)
    piece_idx = np.repeat(np.arange(len(skewed)), suffix_counts)
    sizes = np.full(len(piece_idx), length)
    suffixes = _replace_columns(
        skewed.drop_columns("content").take(piece_idx),
        start=skewed["start"].to_numpy()[piece_idx] + shifts,
        size=sizes,
        periodic=np.zeros(len(piece_idx), bool),
    ).append_column("content", _gather_slices(data, offsets[piece_idx] + shifts, sizes))
    # Distinct pieces can still share a suffix, whose duplicates would all be shuffled to one task.
    suffixes, duplicate_suffixes = _split_exact_duplicates(suffixes)
    known_duplicates = (
        _replace_columns(table, content=pa.nulls(len(table), pa.binary()))
        for table in (duplicate_pieces, duplicate_suffixes)
    )
    return pa.concat_tables(
        [pieces.filter(pc.invert(pieces["crowded"])), suffixes, *known_duplicates],
        promote_options="default",
    )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.Table]:
    """Yield the spans to remove. The input pieces must be sorted by anchor."""
    buffered = []
    for batch in batches:
        is_known_duplicate = batch["content"].is_null()
        yield _select_spans(pa.table(batch.filter(is_known_duplicate)))
        pieces, duplicates = _split_exact_duplicates(
            pa.concat_tables(
                [*buffered, pa.table(batch.filter(pc.invert(is_known_duplicate)))]
            )
        )
        yield _select_spans(duplicates)
        anchors = pieces["anchor"].to_numpy()
        num_to_flush = (
            np.searchsorted(anchors, anchors[-1])
            if len(anchors) > SORT_BATCH_SIZE
            else 0
        )
        if num_to_flush:
            yield _find_duplicates_by_suffix_sort(pieces.slice(0, num_to_flush), length)
        buffered = [pieces.slice(num_to_flush)]
    for pieces in buffered:
        yield _find_duplicates_by_suffix_sort(pieces, length)


def _find_duplicates_by_suffix_sort(pieces: pa.Table, length: int) -> pa.Table:
    """Find duplicate spans among distinct pieces. An anchor with a single, non-periodic piece cannot have any."""
    _, anchor_idx, counts = np.unique(
        pieces["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    pieces = pieces.filter((counts[anchor_idx] > 1) | pieces["periodic"].to_numpy())
    if not len(pieces):
        return _select_spans(pieces)
    text, offsets = flatten_bytes(pieces["content"].combine_chunks())
    counts = np.diff(offsets) - length + 1
    positions = np.full(len(text), -1)
    positions[concat_ranges(offsets[:-1], counts)] = concat_ranges(
        _corpus_positions(pieces), counts
    )

    suffix_array = sort_suffixes(text, length)
    suffix_array = suffix_array[positions[suffix_array] >= 0]
    interval_starts = np.flatnonzero(
        compute_lcp_array(text, suffix_array, length) < length
    )
    min_positions = np.repeat(
        np.minimum.reduceat(positions[suffix_array], interval_starts),
        np.diff(interval_starts, append=len(suffix_array)),
    )
    duplicate_starts = np.sort(suffix_array[positions[suffix_array] > min_positions])

    piece_idx = np.searchsorted(offsets, duplicate_starts, "right") - 1
    first_idx = np.flatnonzero(
        (np.diff(duplicate_starts, prepend=-2) > 1)
        | (np.diff(piece_idx, prepend=-1) > 0)
    )
    starts = (
        pieces["start"].to_numpy()[piece_idx[first_idx]]
        + duplicate_starts[first_idx]
        - offsets[piece_idx[first_idx]]
    )
    return _replace_columns(
        _select_spans(pieces).take(piece_idx[first_idx]),
        start=starts,
        size=np.diff(first_idx, append=len(duplicate_starts)) + length - 1,
    )


def _split_exact_duplicates(pieces: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split pieces by content into earliest occurrences and duplicates, preserving input order."""
    content_ids = (
        pieces["content"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    positions = _corpus_positions(pieces)
    order = np.lexsort((positions, content_ids))
    first_idx = order[np.diff(content_ids[order], prepend=-1) > 0]
    return pieces.take(np.sort(first_idx)), pieces.filter(
        positions > positions[first_idx][content_ids]
    )


def _corpus_positions(pieces: pa.Table) -> np.ndarray:
    """Return integer sort keys that order the pieces by their start position in the corpus."""
    ids, versions, starts = _columns_to_numpy(pieces, *DOC_KEY, "start")
    doc_keys = np.unique(ids, return_inverse=True)[1] << 32 | versions.view(np.uint32)
    return np.unique(doc_keys, return_inverse=True)[1] << 32 | starts


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent or overlapping spans and remove them from each text.

    Positions include a gap of one between documents, so that spans never merge across them.
    """
    data, offsets = flatten_bytes(chunk["text"])
    doc_idx = np.repeat(
        np.arange(len(chunk)), chunk["spans"].value_lengths().fill_null(0).to_numpy()
    )
    starts, sizes = _columns_to_numpy(
        pa.Table.from_struct_array(chunk["spans"].flatten()), "start", "size"
    )
    order = np.lexsort((starts, doc_idx))
    starts = offsets[doc_idx] + doc_idx + starts[order]
    max_ends = np.maximum.accumulate(starts + sizes[order])
    first_idx = np.flatnonzero(starts > np.append(-1, max_ends)[:-1])
    doc_idx = doc_idx[first_idx]
    sizes = max_ends[np.append(first_idx, len(starts))[1:] - 1] - starts[first_idx]
    starts = starts[first_idx] - doc_idx

    remaining_bytes = np.delete(data, concat_ranges(starts, sizes))
    span_offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=len(chunk)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], sizes], names=["start", "size"]
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary_array(
                remaining_bytes,
                np.diff(offsets - sizes_to_offsets(sizes)[span_offsets]),
            ),
        }
    )


def _gather_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Gather possibly overlapping slices of `data`, in batches to keep the index array small."""
    batch_starts = range(0, max(len(starts), 1), SORT_BATCH_SIZE)
    batches = (
        (starts[i : i + SORT_BATCH_SIZE], sizes[i : i + SORT_BATCH_SIZE])
        for i in batch_starts
    )
    return pa.concat_arrays(
        [to_binary_array(data[concat_ranges(*batch)], batch[1]) for batch in batches]
    )


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def _select_spans(pieces: pa.Table) -> pa.Table:
    return pieces.select([*DOC_KEY, "start", "size"])


def _replace_columns(table: pa.Table, **columns) -> pa.Table:
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    )
