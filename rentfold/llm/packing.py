"""Pack tokenized documents into fixed-length sequences.

Shortest-pack-first histogram packing (Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence
packing without cross-contamination", 2021) operates on a histogram of piece lengths rather than on
individual pieces. The histogram's size is bounded by the sequence length, and the output is a set of
length patterns with a count for each. Pieces are then assigned to slots by their rank within each length.
"""

import heapq
import math
import os
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import count, groupby
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from rentfold.llm.batches import sizes_to_offsets, split_by_bytes, split_words
from rentfold.llm.running import with_prefix_sum, with_prefix_sum_by_hash
from rentfold.llm.text import null_to_empty
from rentfold.llm.tokenizer_files import broadcast_tokenizer_file
from rentfold.sources.scratch import staged

CHUNK_BYTES = 6_000_000
WORD_CACHE_SIZE = 1_500_000
WORD_BATCH_SIZE = 20_000
# If more than this many pieces of a length fit in a sequence, they only fill gaps. This keeps patterns short.
FILLERS_PER_PACK = 256
# `monotonically_increasing_id` stores the partition ID above this many low-order bits.
ROW_BITS = 33
PROBE_TEXT = "It's  one,\ttwo\n\n3 Él \r\n(four) "
PLAIN_WORD_PATTERN = re.compile(r"([A-Za-z]+)([.,;:!?]{0,3})")
PLAIN_WORD_PROBES = [
    "a",
    "The",
    "s.",
    "iPad,",
    "NO!?",
    "so;:",
    string.ascii_letters,
    "zq" * 200,
]
TOKEN_IDS_TYPE = pa.list_(pa.int32())
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"

PackingPattern = tuple[int, ...]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces of `capacity` tokens plus a remainder.

    Each piece has `doc_id`, its `start` offset, its `length`, its token `ids`, their checksum `ids_crc32`
    (over little-endian 32-bit integers), and the document's token count `doc_tokens`. Null or empty text
    yields only `eos_id`, and text is never truncated. Each row is a separate document, even if its ID is
    null or duplicated. Empty input yields no pieces. Other columns are not read.
    """
    tokenizer_broadcast = broadcast_tokenizer_file(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = tokenizer_broadcast.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["file"])
        for chunk in split_by_bytes(batches, "text", CHUNK_BYTES):
            yield _split_into_pieces(
                chunk["doc_id"],
                *state["encoder"].encode(chunk["text"]),
                eos_id,
                capacity,
            )
            # Arrow's allocator would otherwise retain the chunk's memory, even while the worker is idle.
            pa.default_memory_pool().release_unused()

    return docs.select(
        col("doc_id").cast("long"), null_to_empty().alias("text")
    ).mapInArrow(tokenize_partition, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, seed: int = 0, shuffled: bool = False
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. Pieces in a sequence are contiguous from offset 0.

    A piece is identified by `doc_id` and `start`, and must have a `length` from 1 to `capacity`. Duplicates
    each get their own slot. Existing `sequence_id` and `offset` columns are overwritten; others are preserved.

    Pieces of equal length are assigned in a seeded order. If the input is already `shuffled`, its order
    is used instead, which keeps copies of a document apart. Sequences are numbered from 0 in a seeded
    order that does not follow piece length.
    """
    input_order = monotonically_increasing_id().alias("arrival")
    pieces = staged(
        pieces.select(
            "doc_id", "start", "length", struct("*").alias("piece"), input_order
        )
    )
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")

    # Each length adds only a few patterns, so the size of the slot table is bounded by the capacity alone.
    patterns = shortest_pack_first(histogram, capacity)
    slots = pieces.sparkSession.createDataFrame(
        list(_slots(patterns)),
        "length long, first_rank long, end_rank long, repeats long, first_sequence long, first_offset long",
    )
    if shuffled:
        ranked = with_prefix_sum(
            pieces,
            "length",
            shiftright("arrival", ROW_BITS),
            ["arrival"],
            lit(1),
            "rank",
        )
    else:
        sort_hash = xxhash64(lit(seed), "doc_id", "start")
        ranked = with_prefix_sum_by_hash(
            pieces, "length", sort_hash, ["doc_id", "start", "arrival"], lit(1), "rank"
        )
    assigned = ranked.join(broadcast(slots), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    sequence_index = expr("first_sequence + (rank - first_rank) DIV repeats")
    sequence_id = _permute_index(
        sequence_index, sum(n_packs for _, n_packs in patterns), seed
    )
    offset = expr("first_offset + (rank - first_rank) % repeats * length")
    return assigned.select(
        col("piece")
        .withField("sequence_id", sequence_id)
        .withField("offset", offset)
        .alias("row")
    ).select("row.*")


def build_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return each `sequence_id` with its padded `ids` and the piece `lengths` needed to build attention masks.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").cast("int").alias("used")
    )
    pad_length = when(bit_count("used") == 1, 0).otherwise(capacity - col("used"))
    ids = concat(flatten("pieces.ids"), array_repeat(lit(pad_id), pad_length))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Return (length pattern, sequence count) pairs, assigning the longest pieces to the shortest packs first.

    Pieces of equal length are distributed round-robin, one per pack, which keeps copies of a document
    apart. Each piece remaining after a round opens a new pack, up to the minimum number of packs required
    by the token count. Beyond that, packs are opened only when nothing fits, and only as many as needed.
    """
    n_tokens = sum(
        length * n_pieces
        for length, n_pieces in histogram.items()
        if length * FILLERS_PER_PACK >= capacity
    )
    pack_heap = []
    pack_budget = math.ceil(n_tokens / capacity)
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            updated_packs = []
            while remaining and pack_heap and pack_heap[0][0] + length <= capacity:
                used_tokens, pattern, n_packs = heapq.heappop(pack_heap)
                updated_packs.append(
                    (used_tokens + length, (*pattern, length), min(n_packs, remaining))
                )
                if n_packs > remaining:
                    heapq.heappush(
                        pack_heap, (used_tokens, pattern, n_packs - remaining)
                    )
                remaining -= min(n_packs, remaining)
            if n_new_packs := min(
                remaining,
                max(
                    pack_budget,
                    0 if updated_packs else math.ceil(remaining / (capacity // length)),
                ),
            ):
                updated_packs.append((length, (length,), n_new_packs))
                remaining = remaining - n_new_packs
                pack_budget = pack_budget - n_new_packs
            for entry in updated_packs:
                heapq.heappush(pack_heap, entry)
    return sorted(
        ((pattern, n_packs) for _, pattern, n_packs in pack_heap), reverse=True
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token IDs per word, provided the tokenizer discards whitespace between words.

    Normalization and pre-tokenization cost more than the model itself, so ASCII words bypass these steps
    when they only lowercase and split off punctuation. Both properties are detected with probe inputs.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.by_word = self._ids([PROBE_TEXT]) == [
            [i for ids in self._ids(PROBE_TEXT.split()) for i in ids]
        ]
        self.mark_ids = cache(lambda punctuation: self._ids([punctuation])[0])
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        fast_path_ids = [
            self._plain_ids(PLAIN_WORD_PATTERN.fullmatch(word))
            for word in PLAIN_WORD_PROBES
        ]
        self.bare = fast_path_ids == self._ids(PLAIN_WORD_PROBES) and not any(
            PLAIN_WORD_PATTERN.fullmatch(f"a{token}") for token in added_tokens
        )
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        if not self.by_word:
            ids = pa.array(self._ids(texts.to_pylist()), TOKEN_IDS_TYPE)
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        words, word_indices, word_counts = split_words(texts.cast(pa.string()))
        ids = self._word_ids(words).take(word_indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[sizes_to_offsets(word_counts)]
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        batch_indices = (
            pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(uncached))
        encoded = [
            self._new_word_ids(uncached.slice(i, WORD_BATCH_SIZE).to_pylist())
            for i in range(0, len(uncached), WORD_BATCH_SIZE)
        ]
        word_ids = pa.concat_arrays([self.word_ids, *encoded])
        if len(word_ids) <= WORD_CACHE_SIZE:
            self.words, self.word_ids = (
                pa.concat_arrays([self.words, uncached]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _new_word_ids(self, words: list[str]) -> pa.Array:
        matches = [self.bare and PLAIN_WORD_PATTERN.fullmatch(word) for word in words]
        fallback_ids = iter(
            self._ids([word for word, match in zip(words, matches) if not match])
        )
        return pa.array(
            [
                self._plain_ids(match) if match else next(fallback_ids)
                for match in matches
            ],
            TOKEN_IDS_TYPE,
        )

    def _plain_ids(self, match: re.Match) -> list[int]:
        return [
            token.id for token in self.model.tokenize(match[1].lower())
        ] + self.mark_ids(match[2])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    token_counts: np.ndarray,
    eos_id: int,
    capacity: int,
) -> pa.RecordBatch:
    ids = np.insert(ids, np.cumsum(token_counts), eos_id).astype("<i4", copy=False)
    doc_tokens = token_counts.astype(np.int64) + 1
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    start = (
        np.arange(len(doc_indices)) - sizes_to_offsets(n_pieces)[doc_indices]
    ) * capacity
    length = np.minimum(doc_tokens[doc_indices] - start, capacity)
    offsets = sizes_to_offsets(length)
    checksums = pa.array(
        [zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64()
    )
    columns = (
        doc_ids.take(doc_indices),
        start,
        length,
        checksums,
        doc_tokens[doc_indices],
        pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
    )
    return pa.record_batch(
        list(columns),
        names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
    )


def _permute_index(index: Column, total: int, seed: int) -> Column:
    """Permute indices from 0 to `total` - 1. A golden-ratio step spreads any contiguous range evenly."""
    total = max(total, 1)
    step = next(
        step
        for step in count(round(total * (math.sqrt(5) - 1) / 2))
        if math.gcd(step, total) == 1
    )
    return (
        (index.cast("decimal(18, 0)") * step + Random(seed).randrange(total)) % total
    ).cast("long")


def _slots(patterns: list[tuple[PackingPattern, int]]) -> Iterator[tuple[int, ...]]:
    """For each length in each pattern, yield the rank range of its pieces and the first sequence and offset."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_packs in patterns:
        offset = 0
        for length, group in groupby(pattern):
            repeats = len(list(group))
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * n_packs, repeats, first_sequence, offset
            next_rank[length] += repeats * n_packs
            offset += repeats * length
        first_sequence += n_packs
