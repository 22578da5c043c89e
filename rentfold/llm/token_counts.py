"""Token counts per field or section, computed by tokenizing each document once.

Tokenizing each section separately gives different totals than a model sees, because tokens merge
across section boundaries. Instead, the whole document is encoded and the token character spans are
joined to the section spans. Both are sorted, so the interval join runs as a merge within the scan task.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    substr,
    transform,
    when,
)

from rentfold.functions.addresses import WHITESPACE
from rentfold.llm.batches import sizes_to_offsets, flatten_bytes
from rentfold.llm.tokenizer_files import broadcast_tokenizer_file

# Standard pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The lookahead above would overflow the regex stack on very long whitespace runs. Pre-splitting them gives the same pieces.
LONG_WHITESPACE_CHARS = 65_536
LONG_WHITESPACE_PATTERN = re.compile(
    f"(?<![{WHITESPACE}])([{WHITESPACE}]{{{LONG_WHITESPACE_CHARS},}})(?![^{WHITESPACE}])"
)

# Each rule picks an anchor character in a token's span. The token is assigned to the section containing it.
TOKEN_ASSIGNMENT_RULES = {
    "first": lambda start, end: start,
    "middle": lambda start, end: (start + end) // 2,
    "last": lambda start, end: end - 1,
}
DOCUMENT_BATCH_SIZE = 256
TOKEN_COUNT_SCHEMA = (
    "doc_id long, section long, name string, start long, end long, "
    "n_tokens long, n_crossing long, token_share double, doc_tokens long"
)


def fields(names: Sequence[str], separator: str = "\n") -> Column:
    """Build one section per column in `names`, appending `separator` to all but the last."""
    suffixes = [separator] * (len(names) - 1) + [""]
    return array(
        *(
            _build_section(name, concat_ws("", col(name), lit(suffix)))
            for name, suffix in zip(names, suffixes)
        )
    )


def split_title_and_paragraphs(text: Column) -> Column:
    """Split text into sections: the first sentence as `title`, then each line as a `paragraph`."""
    title = regexp_extract(text, r"^[^.!?\n]*+[.!?]*+\s*+", 0)
    lines = regexp_extract_all(
        substr(text, length(title) + 1), lit(r"[^\n]++\n*+|\n++"), 0
    )
    return array_prepend(
        transform(lines, lambda line: _build_section("paragraph", line)),
        _build_section("title", title),
    )


def count_tokens_by_section(
    docs: DataFrame,
    sections: Column,
    ranks_path: str,
    rule: str = "middle",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return token counts with one row per document section; `sections` is an array of `name` and `text` structs.

    Each document is the concatenation of its sections, encoded with the byte-level BPE ranks in
    `ranks_path`. A section has a zero-based index, a `name` and a character span [`start`, `end`).
    `n_crossing` counts the tokens that cross its boundaries. `n_tokens` assigns each token to the
    section containing the character chosen by `rule`: "first", "middle" (the later one on ties) or "last".
    `token_share` prorates each token by character overlap instead. Both sum to `doc_tokens`.

    Null text is treated as empty, and a row without sections gets one empty, unnamed section.
    Each row is a separate document, even if its id is null or duplicated, and is never truncated.
    Empty input produces no rows, and other columns are not read.
    """
    anchor_fn = TOKEN_ASSIGNMENT_RULES[rule]
    ranks_broadcast = broadcast_tokenizer_file(docs.sparkSession, ranks_path)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_cache = ranks_broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = _Encoder(worker_cache["file"], pattern)
        for batch in batches:
            for start in range(0, len(batch), DOCUMENT_BATCH_SIZE):
                yield _count_batch_tokens(
                    batch.slice(start, DOCUMENT_BATCH_SIZE),
                    worker_cache["encoder"],
                    anchor_fn,
                )

    input_df = docs.select(col("doc_id").cast("long"), sections.alias("sections"))
    sections_or_default = when(size("sections") > 0, col("sections")).otherwise(
        array(_build_section(None, lit("")))
    )
    return input_df.withColumn("sections", sections_or_default).mapInArrow(
        count_partition_tokens, TOKEN_COUNT_SCHEMA
    )


def _build_section(name: str | None, text: Column) -> Column:
    return struct(lit(name).cast("string").alias("name"), text.alias("text"))


class _Encoder:
    """Byte-level BPE encoder with a lookup table of byte length by token id."""

    def __init__(self, ranks_text: str, pattern: str):
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, ranks_text.splitlines())
        }
        self._pattern, self._encodings = pattern, {}
        self.token_bytes = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self.token_bytes[list(self._ranks.values())] = [
            len(token) for token in self._ranks
        ]

    def ids(self, text: str) -> np.ndarray:
        if len(text) < LONG_WHITESPACE_CHARS or self._pattern != SPLIT_PATTERN:
            return self._encoded(text, self._pattern)
        return np.concatenate(
            list(
                map(
                    self._encoded,
                    LONG_WHITESPACE_PATTERN.split(text),
                    cycle([SPLIT_PATTERN, r"\s+"]),
                )
            )
        )

    def _encoded(self, text: str, pattern: str) -> np.ndarray:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "sections",
                pat_str=pattern,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._encodings[pattern].encode_to_numpy(text, disallowed_special=())


def _count_batch_tokens(
    batch: pa.RecordBatch, encoder: _Encoder, anchor_fn
) -> pa.RecordBatch:
    """Count tokens per section. Character offsets are batch-relative, so one merge covers all documents."""
    sections = batch["sections"].flatten()
    sections_per_doc = batch["sections"].value_lengths().to_numpy()
    doc_idx = np.repeat(np.arange(len(batch)), sections_per_doc)
    doc_offsets = sizes_to_offsets(sections_per_doc)
    data, byte_offsets = flatten_bytes(pc.struct_field(sections, "text").fill_null(""))
    texts = (
        data[start:end].tobytes().decode()
        for start, end in zip(byte_offsets[doc_offsets], byte_offsets[doc_offsets[1:]])
    )
    token_ids = [encoder.ids(text) for text in texts]

    is_char_start = (data & 0xC0) != 0x80
    byte_to_char = sizes_to_offsets(is_char_start)
    token_offsets = sizes_to_offsets(encoder.token_bytes[np.concatenate(token_ids)])
    starts = byte_to_char[token_offsets[:-1] + 1] - 1
    ends = byte_to_char[token_offsets[1:]]
    boundaries = byte_to_char[byte_offsets]

    # A multi-character token may start inside the last character of the previous token.
    n_started = np.searchsorted(starts, boundaries)
    n_ended = np.searchsorted(ends, boundaries, "right")
    is_crossed = n_started > n_ended
    cumulative_share = n_ended.astype(float)
    cumulative_share[is_crossed] += (
        boundaries[is_crossed] - starts[n_ended[is_crossed]]
    ) / (ends - starts)[n_ended[is_crossed]]
    in_single_token = is_crossed[:-1] & is_crossed[1:] & (n_ended[:-1] == n_ended[1:])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section": np.arange(len(doc_idx)) - doc_offsets[doc_idx],
            "name": pc.struct_field(sections, "name"),
            "start": boundaries[:-1] - boundaries[doc_offsets[doc_idx]],
            "end": boundaries[1:] - boundaries[doc_offsets[doc_idx]],
            "n_tokens": np.diff(np.searchsorted(anchor_fn(starts, ends), boundaries)),
            "n_crossing": (
                is_crossed[:-1].astype(np.int64) + is_crossed[1:] - in_single_token
            )
            * (np.diff(boundaries) > 0),
            "token_share": np.diff(cumulative_share).round(6),
            "doc_tokens": np.array([len(ids) for ids in token_ids], np.int64)[doc_idx],
        }
    )
