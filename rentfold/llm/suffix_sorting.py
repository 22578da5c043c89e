"""Two-stage suffix sorting (Itoh and Tanaka, 1999) for text that fits in a single task's memory."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

ROW_BATCH_SIZE = 65_536


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of the bytes `text`, ordered by each suffix's first `depth` bytes (zero-padded).

    Only S-type suffixes (those smaller than their successor) are sorted directly. L-type suffixes
    precede them in each first-byte bucket and follow the order of their successors, so each is placed
    by induced sorting when the bucket scan reaches its successor.
    """
    prefixes = _prefix_view(text, depth)
    text = prefixes[:, 0].copy()
    is_s_type = _s_type_mask(text)
    s_buckets = _bucket_by_byte(np.flatnonzero(is_s_type), text)
    l_buckets = {byte: [] for byte in np.flatnonzero(np.bincount(text)).tolist()}
    suffix_array = []

    def append_and_induce(starts: np.ndarray) -> None:
        suffix_array.append(starts)
        predecessors = starts[starts > 0] - 1
        for byte, induced in _bucket_by_byte(
            predecessors[~is_s_type[predecessors]], text
        ).items():
            l_buckets[byte].append(induced)

    for byte, pending in l_buckets.items():
        while pending:
            starts = np.concatenate(pending)
            pending.clear()
            append_and_induce(starts)
        if byte in s_buckets:
            sub_buckets = _bucket_by_byte(
                s_buckets[byte], prefixes[:, min(1, depth - 1)]
            ).values()
            append_and_induce(
                np.concatenate(
                    [
                        starts[np.argsort(prefixes[starts].view(f"S{depth}").ravel())]
                        for starts in sub_buckets
                    ]
                )
            )
    suffix_array = np.concatenate(suffix_array)
    return suffix_array[suffix_array < len(text) - 1]


def compute_lcp_array(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in `starts` with the previous one.

    Lengths are capped at `depth`, and the first entry is 0.
    """
    prefixes = _prefix_view(text, depth)
    lcp = np.zeros(len(starts), np.int64)
    for offset in range(0, len(starts) - 1, ROW_BATCH_SIZE):
        batch = prefixes[starts[offset : offset + ROW_BATCH_SIZE + 1]]
        mismatches = batch[1:] != batch[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lcp[offset + 1 : offset + len(batch)] = np.where(
            mismatches[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            depth,
        )
    return lcp


def _prefix_view(text: np.ndarray, depth: int) -> np.ndarray:
    """Return a zero-padded view of the first `depth` bytes of every suffix, including the empty suffix."""
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Mark S-type suffixes, whose next differing byte is larger. Trailing zeros count as S-type to seed the scan."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    return np.repeat(
        np.append(text[run_ends] < text[run_ends + 1], True),
        np.diff(run_ends, prepend=-1, append=len(text) - 1),
    )


def _bucket_by_byte(starts: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    """Bucket `starts` by their byte in `values`, in ascending byte order, preserving order within each bucket."""
    keys = values[starts]
    counts = np.bincount(keys)
    distinct_keys = np.flatnonzero(counts)
    buckets = np.split(
        starts[np.argsort(keys, kind="stable")], np.cumsum(counts[distinct_keys])[:-1]
    )
    return dict(zip(distinct_keys.tolist(), buckets))
