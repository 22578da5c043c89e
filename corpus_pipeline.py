"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences.

Each stage's output is materialized as Parquet and read back as the next stage's input. All stages
but the last preserve the document schema, including any extra columns. Every stage processes texts
of any length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from rentfold.llm import line_dedup, mixing, near_dedup, packing, quality
from rentfold.llm.queries import (
    END_ID,
    MIX_VOLUME,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read,
)
from rentfold.llm.tokenizer_files import tokenizer_path
from rentfold.sources.scratch import staged


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or statistically unlike natural language.

    This also drops null and empty texts. Each row is evaluated independently, including duplicate
    rows and rows with a null id.
    """
    return quality.filter_quality_documents(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of lines, keeping the first occurrence, and drop documents that become empty.

    Null texts, empty texts and rows with a null id pass through unchanged. Rows with the same id and
    text are treated as one document and get the same result.
    """
    return line_dedup.deduplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Texts are compared as output by the previous stage. Rows with no words or a null id are kept,
    and rows with the same id are kept or dropped together.
    """
    return near_dedup.remove_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight, at most twice each, and shuffle them into shards.

    A null source is treated as a separate source. Rows with no words or a null id are never sampled.
    Among rows with the same id, only the one with the most words is eligible.
    """
    return mixing.mix(docs, SOURCE_WEIGHTS, volume=MIX_VOLUME, cut_last=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the sampled documents into pieces and pack them into sequences in mix order.

    Every row is packed, including duplicate rows and rows with a null id. A null or empty text
    produces only the end-of-text token.
    """
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS, shuffled=True)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in `sf_dir`."""
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
