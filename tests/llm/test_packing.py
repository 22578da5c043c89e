import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentfold.llm import packing
from rentfold.llm.queries import PACKING_TOKENIZER, packed_pieces
from rentfold.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)


def encoder(tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def count_sequence_tokens(pieces, capacity):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= capacity and sorted(token_counts) == list(
        range(len(token_counts))
    )
    return token_counts


def test_packs_entire_sample_with_little_padding(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).collect()
    encode = encoder(PACKING_TOKENIZER)
    expected = []
    for doc_id, text in load_sample_texts(sample_dir):
        token_ids = encode(text)
        for start in range(0, len(token_ids), 4096):
            chunk = token_ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                    len(token_ids),
                )
            )
    assert sorted(tuple(piece[:5]) for piece in pieces) == expected
    token_counts = count_sequence_tokens(pieces, 4096)
    assert sum(token_counts.values()) >= 0.99 * 4096 * len(token_counts)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip_through_sequences(spark, name):
    texts = [*EDGE_CASE_TEXTS, "It's é ́x ΣΑΣ. 3.14\r\nend", generate_text(1, 30_000)]
    docs_df = add_conflicting_columns(
        documents(spark, [*enumerate(texts), (3, texts[3]), (None, "no id")])
    )
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(docs_df, tokenizer_path(name), 2, 48), 48
    ).cache()
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(packed_df, 48, pad_id=-1).collect()
    }
    for sequence_id, token_count in count_sequence_tokens(pieces, 48).items():
        assert (
            len(sequences[sequence_id].ids)
            == (token_count if token_count.bit_count() == 1 else 48)
            and sum(sequences[sequence_id].lengths) == token_count
        )
    tokens_by_doc = defaultdict(list)
    encode = encoder(name)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id].ids[
            piece.offset : piece.offset + piece.length
        ]
    assert tokens_by_doc == dict(enumerate(map(encode, texts))) | {
        3: encode(texts[3]) * 2,
        None: encode("no id"),
    }


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9)))
def test_patterns_contain_each_piece_exactly_once(histogram):
    patterns = packing.shortest_pack_first(histogram, 40)
    packed_counts = Counter()
    for pattern, count in patterns:
        assert count > 0 and sum(pattern) <= 40
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
def test_patterns_match_naive_per_piece_packing(histogram):
    expected_packs, min_packs = [], math.ceil(sum(Counter(histogram).elements()) / 40)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            expected_packs.sort(key=lambda pack: (sum(pack), pack))
            eligible_packs = [
                pack for pack in expected_packs if sum(pack) + length <= 40
            ][:remaining]
            packs_needed = (
                0 if eligible_packs else math.ceil(remaining / (40 // length))
            )
            new_packs = [
                []
                for _ in range(
                    min(
                        remaining - len(eligible_packs),
                        max(min_packs - len(expected_packs), packs_needed),
                    )
                )
            ]
            expected_packs += new_packs
            for pack in eligible_packs + new_packs:
                pack.append(length)
                remaining -= 1
    actual_packs = [
        list(pattern)
        for pattern, count in packing.shortest_pack_first(histogram, 40)
        for _ in range(count)
    ]
    assert sorted(actual_packs) == sorted(expected_packs)


@pytest.mark.parametrize(
    "lengths", [range(20, 900), [100, 300]], ids=["rare lengths", "common lengths"]
)
def test_duplicates_rarely_share_a_sequence_and_order_is_independent_of_length(
    spark, lengths
):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.choice(lengths)) for doc_id in range(2000)] * 2
    pieces_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "doc_id long, start long, length long"
    )
    pieces = packing.pack_pieces(pieces_df, 2048, shuffled=True).collect()
    token_counts = count_sequence_tokens(pieces, 2048)
    collision_count = len(pieces) - len(
        {(piece.doc_id, piece.sequence_id) for piece in pieces}
    )
    assert collision_count <= 0.02 * 2000 and sum(
        token_counts.values()
    ) >= 0.97 * 2048 * len(token_counts)
    max_lengths = {
        piece.sequence_id: piece.length for piece in pieces if piece.offset == 0
    }
    quarter_means = [
        np.mean(quarter)
        for quarter in np.array_split(
            [max_lengths[sequence_id] for sequence_id in sorted(max_lengths)], 4
        )
    ]
    assert max(quarter_means) < 1.05 * min(quarter_means)


def test_assigns_pieces_to_shortest_pack():
    assert packing.shortest_pack_first({7: 1, 6: 1, 3: 1}, 10) == [
        ((7,), 1),
        ((6, 3), 1),
    ]
    assert packing.shortest_pack_first({3: 3000}, 10) == [((3, 3, 3), 1000)]


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        packing.pack_pieces(
            packing.tokenize_into_pieces(
                documents(spark, []), tokenizer_path(PACKING_TOKENIZER), 2, 8
            ),
            8,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.pack_pieces(
            spark.createDataFrame([(0, 0, 9)], "doc_id long, start long, length long"),
            8,
        )
