"""Helpers for rebatching Arrow data within a task, so memory use is independent of Spark's batch size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices containing about `target_bytes` bytes of `column`. Oversized values are not split."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
        boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, stop - start)


def group_by_key(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Yield one table per key from batches sorted by `column`. Groups are buffered in memory and must be small."""
    buffered = []
    for batch in batches:
        keys = batch[column].to_numpy()
        if buffered and len(keys) and buffered[-1][column][0].as_py() != keys[0]:
            yield pa.Table.from_batches(buffered)
            buffered = []
        boundaries = [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield pa.Table.from_batches([*buffered, batch.slice(start, stop - start)])
            buffered = []
        if len(keys):
            buffered.append(batch.slice(boundaries[-1]))
    if buffered:
        yield pa.Table.from_batches(buffered)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split `data` into an Arrow binary array whose i-th value contains `sizes[i]` elements."""
    offsets = sizes_to_offsets(sizes * data.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, each word's index in it, and word counts per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(tokens), 0)
    word_counts = np.diff(
        sizes_to_offsets(is_nonempty.to_numpy(zero_copy_only=False))[
            token_lists.offsets.to_numpy()
        ]
    )
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), word_counts
