"""Detect and collapse periodic runs (consecutively repeated word sequences) of any period.

Periods are searched at doubling scales: 1, then 2 to 3, then 4 to 7, and so on. At each scale, blocks of
text are compared with a sliding window over the following words. The sum of squared differences of their
word IDs is zero exactly where a block recurs, and one NTT convolution computes it for all lags at once.
The lag of a block's first recurrence is a period, and extending the match in both directions gives the
full run. A text of n words takes O(n log² n) time regardless of content, and no shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when
from pyspark.sql.types import ArrayType

from rentfold.llm.batches import (
    sizes_to_offsets,
    split_by_bytes,
    concat_ranges,
    split_words,
)
from rentfold.llm.ntt import PRIMES, Convolution
from rentfold.llm.text import null_to_empty
from rentfold.operators.skew import ensure_min_parallelism
from rentfold.schemas import LONG, TEXT, build_schema

RUN_SCHEMA = build_schema(start=LONG, length=LONG, period=LONG)
TEXT_BYTES_PER_BATCH = 2 << 20
# A transform's arrays fit in the CPU cache up to about this many values.
VALUES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class RepetitionThresholds:
    """Minimum size of a reported run: at least `min_words` words and `min_repeats` full periods."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 4:
            raise ValueError(
                "the blocks are only sure to meet runs of four or more repeats"
            )


def find_periodic_runs(
    docs: DataFrame, repetition: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs` (sorted by start, then period) and the `collapsed` text for each row.

    Words are split on ASCII whitespace and indexed from 0. Each run has a `start`, a `length` and its
    smallest `period`, and cannot be extended in either direction. Runs may overlap or be nested. The
    collapsed text drops the words after the first period of each run and joins the rest with single spaces.

    Null or blank text has no words or runs and collapses to "". Each text is searched in full by a single
    task, regardless of length. Duplicate rows and null IDs each produce a result, and empty input yields
    no rows. Other columns are not read.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
            vocabulary, ids, word_counts = split_words(batch["text"])
            doc_offsets = sizes_to_offsets(word_counts)
            start, length, period = _find_batch_runs(ids, doc_offsets, repetition)
            start_in_doc = (
                start - doc_offsets[np.searchsorted(doc_offsets, start, "right") - 1]
            )
            runs = pa.StructArray.from_arrays(
                [start_in_doc, length, period], RUN_SCHEMA.names
            )
            keep_mask = _uncovered_mask(len(ids), start + period, start + length)
            kept_words = _to_list_array(
                sizes_to_offsets(keep_mask)[doc_offsets],
                vocabulary.take(ids[keep_mask]),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": word_counts,
                    "runs": _to_list_array(np.searchsorted(start, doc_offsets), runs),
                    "collapsed": pc.binary_join(
                        kept_words, pa.scalar(" ", vocabulary.type)
                    ),
                }
            )

    texts = ensure_min_parallelism(docs.select("doc_id", null_to_empty().alias("text")))
    output_schema = build_schema(
        texts.select("doc_id").schema,
        n_words=LONG,
        runs=ArrayType(RUN_SCHEMA),
        collapsed=TEXT,
    )
    return texts.mapInArrow(search_partition, output_schema)


def strongest(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are none."""

    def pick_stronger(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_stronger)


def _find_batch_runs(
    ids: np.ndarray, doc_offsets: np.ndarray, repetition: RepetitionThresholds
) -> np.ndarray:
    """Return the starts, lengths and periods of the runs in concatenated documents delimited by `doc_offsets`."""
    runs, scale = [], 1
    word_ids = _WordIds(ids)
    while repetition.min_repeats * scale <= np.diff(doc_offsets).max(initial=0):
        last_period = scanned_until = 0
        for period, pos, doc_start, doc_end in _find_candidate_periods(
            word_ids, doc_offsets, scale, repetition.min_repeats
        ):
            if period == last_period and pos < scanned_until:
                continue
            start = pos - _common_prefix_length(
                ids[doc_start:pos][::-1], ids[doc_start + period : pos + period][::-1]
            )
            last_period = period
            scanned_until = pos + _common_prefix_length(
                ids[pos : doc_end - period], ids[pos + period : doc_end]
            )
            length = scanned_until + period - start
            if length >= max(repetition.min_words, repetition.min_repeats * period):
                runs.append((start, length, period))
        scale *= 2
    runs.sort(key=lambda run: (run[0], run[2]))
    return np.array(runs, np.int64).reshape(-1, 3).T.copy()


def _find_candidate_periods(
    word_ids: "_WordIds", doc_offsets: np.ndarray, scale: int, min_repeats: int
) -> list[list[int]]:
    """Return sorted [period, position, document start, document end] seeds with `scale` <= period < 2 * `scale`.

    All but the last period of a run recurs one period later. Blocks of `scale` words are spaced so that
    one falls within that region, and stays within it when doubled in at least one direction. A doubled
    block contains a full period, so it cannot recur at a shorter lag. Its first recurrence is therefore
    the only seed needed, even when a single repeated word makes every lag match.
    """
    stride = (min_repeats - 2) * scale + 1
    word_counts = np.diff(doc_offsets)
    n_blocks = np.where(
        word_counts >= min_repeats * scale, (word_counts - 2 * scale + 1) // stride, 0
    )
    doc_indices = np.repeat(np.arange(len(word_counts)), n_blocks)
    starts = (
        doc_offsets[doc_indices]
        + concat_ranges(np.ones_like(n_blocks), n_blocks) * stride
        - 1
    )
    # Testing modulo a single prime has no false negatives, so it is enough to prefilter blocks.
    is_candidate = word_ids.zeros(
        starts, doc_offsets[doc_indices + 1], scale, range(scale, 2 * scale), PRIMES[0]
    ).any(axis=0)

    doc_indices = np.tile(doc_indices[is_candidate], 2)
    starts = np.concatenate([starts[is_candidate] - scale, starts[is_candidate]])
    in_bounds = starts >= doc_offsets[doc_indices]
    doc_indices = doc_indices[in_bounds]
    starts = starts[in_bounds]
    matches = word_ids.recurrences(
        starts, doc_offsets[doc_indices + 1], 2 * scale, range(1, 2 * scale)
    )
    periods = np.where(matches.any(axis=0), matches.argmax(axis=0) + 1, 0)
    seeds = np.column_stack(
        [periods, starts, doc_offsets[doc_indices], doc_offsets[doc_indices + 1]]
    )[periods >= scale]
    return seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))].tolist()


class _WordIds:
    """Word ID sequence that matches blocks against later windows by sum of squared differences (SSD)."""

    def __init__(self, ids: np.ndarray):
        self._ids = ids.astype(np.uint64)
        self._largest = int(ids.max(initial=0))
        self._modulo: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def recurrences(
        self, starts: np.ndarray, ends: np.ndarray, block_size: int, lags: range
    ) -> np.ndarray:
        """Return exact matches by applying `zeros` with enough primes for their product to exceed any SSD."""
        matches = np.ones((len(lags), len(starts)), bool)
        modulus = 1
        for prime in PRIMES:
            if len(starts) and modulus <= max(1, block_size * self._largest**2):
                matches &= self.zeros(starts, ends, block_size, lags, prime)
                modulus *= prime
        return matches

    def zeros(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        block_size: int,
        lags: range,
        prime: int,
    ) -> np.ndarray:
        """Return a (lag, start) mask of where the SSD is 0 modulo `prime` and the window stays within `ends`."""
        residues, square_sums = self._residues(prime)
        width = block_size + len(lags) - 1
        convolve = Convolution(1 << (width - 1).bit_length(), prime)
        offsets = np.arange(width + 1)[:, None]
        is_zero = np.empty((len(lags), len(starts)), bool)
        batch_size = max(1, VALUES_PER_BATCH // convolve.size)
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            block_starts = starts[batch]
            window = block_starts + lags.start + offsets
            products = convolve(
                residues[block_starts + offsets[block_size - 1 :: -1]],
                residues.take(window[:-1], mode="clip"),
            )
            prefix_sums = square_sums.take(window, mode="clip")
            total_squares = (
                prefix_sums[block_size:]
                - prefix_sums[:-block_size]
                + (square_sums[block_starts + block_size] - square_sums[block_starts])
            )
            ssd = convolve.reduced(
                total_squares + 2 * (prime - products[block_size - 1 : width])
            )
            is_zero[:, batch] = (ssd == 0) & (window[block_size:] <= ends[batch])
        return is_zero

    def _residues(self, prime: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs modulo `prime` and the exclusive prefix sums of their squares, congruent modulo `prime`."""
        if prime not in self._modulo:
            residues = self._ids % prime if self._largest >= prime else self._ids
            squares = residues * residues
            squares -= squares // prime * prime
            self._modulo[prime] = residues, np.concatenate(
                [np.zeros(1, np.uint64), np.cumsum(squares)]
            )
        return self._modulo[prime]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    """Return the common prefix length of two equal-sized arrays, in time proportional to that length."""
    offset, step = 0, 64
    while offset < len(a):
        mismatches = a[offset : offset + step] != b[offset : offset + step]
        if mismatches.any():
            return offset + int(mismatches.argmax())
        offset, step = offset + step, 2 * step
    return len(a)


def _uncovered_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) == 0


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
