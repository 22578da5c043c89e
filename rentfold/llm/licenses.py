"""License detection using an exact set-similarity join between text blocks and license templates.

Tokens are word bigrams. A block matches a template if it contains enough of the template's tokens.
The join follows Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection"
(2008): tokens are ordered by ascending corpus frequency, prefix filtering generates candidate
pairs, and length and positional filtering prune those that cannot reach the required overlap.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from rentfold.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from rentfold.llm.text import ascii_lower, indices, null_to_empty, words
from rentfold.sources.scratch import staged

WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class _Template:
    """A tokenized template. A block with the same `stride` matches if it has at least `needed` of the `tokens`."""

    label: str
    tokens: set[str]
    needed: int
    stride: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_containment: float = 0.8,
    stride: int = 64,
) -> DataFrame:
    """Return one row per row of `docs` (`doc_id`, `text`), with the licenses its text names or quotes.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    `n_base` counts occurrences of `phrases`, `first_word` and `last_word` are the zero-based word
    offsets of the first and last occurrence, and `base_labels` lists the matched phrases' labels.

    Blocks are sliding windows of 2 * `stride` words starting every `stride` words, so any passage of
    up to `stride` words fits within one block. For a longer template, the stride is doubled until it
    fits. `matches` lists each block whose fraction of a template's tokens is at least `min_containment`,
    `labels` is the union of their labels and the base labels, and `score` is the highest containment,
    or 0 if no block matches. Labels are sorted and comma-separated.

    Null text is treated as empty, giving no labels and null offsets. Texts are never truncated.
    Rows are scanned independently, even with duplicate or null ids. Empty input returns no rows, and
    other columns are not read.
    """
    compiled_templates = [
        _build_template(label, text, min_containment, stride)
        for label, texts in templates.items()
        for text in texts
    ]
    vocabulary = sorted(
        {token for template in compiled_templates for token in template.tokens}
    )
    scanned_docs = staged(_scan_texts(docs, vocabulary, phrases))
    blocks = staged(_build_token_blocks(scanned_docs, compiled_templates))
    match_struct = struct(
        "label", (col("block") * col("stride")).alias("first_word"), "containment"
    )
    matches = (
        _match_templates(blocks, compiled_templates, vocabulary)
        .groupBy("row")
        .agg(collect_set(match_struct).alias("matches"))
    )

    sorted_matches = coalesce(sort_array("matches"), array())
    return scanned_docs.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").cast("long").alias("first_word"),
        array_max("places.start").cast("long").alias("last_word"),
        _format_labels(col("places.label")).alias("base_labels"),
        _format_labels(concat("places.label", sorted_matches["label"])).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
        sorted_matches.alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return [
        word
        for word in re.split(WORD_SEPARATOR_PATTERN, text.encode().lower().decode())
        if word
    ]


def _build_template(
    label: str, text: str, min_containment: float, stride: int
) -> _Template:
    template_words = _tokenize(text)
    if len(template_words) < 2:
        raise ValueError(f"a template needs two words at least: {text!r}")
    while stride < len(template_words):
        stride *= 2
    tokens = {f"{a} {b}" for a, b in zip(template_words, template_words[1:])}
    return _Template(
        label, tokens, math.ceil(Fraction(str(min_containment)) * len(tokens)), stride
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _scan_texts(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract phrase matches and tokens in a single pass over the texts.

    Tokens outside the template vocabulary are dropped because they cannot contribute to a match.
    """
    doc_words = col("words")
    starts = col("starts")
    first_words = {text.split()[0] for text in vocabulary} | {
        _tokenize(phrase)[0] for phrase in phrases
    }

    def build_bigram(start: Column) -> Column:
        return struct(
            start.alias("start"),
            concat(doc_words[start], lit(" "), get(doc_words, start + 1)).alias(
                "token"
            ),
        )

    def find_phrase(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return (doc_words[start] == phrase[0]) & (
                F.slice(doc_words, start + 1, len(phrase)) == lit(phrase)
            )

        return transform(
            F.filter(starts, matches_at),
            lambda i: struct(i.alias("start"), lit(label).alias("label")),
        )

    empty_matches = array().cast("array<struct<start: int, label: string>>")
    return (
        docs.select(
            "doc_id",
            words(ascii_lower(null_to_empty()), WORD_SEPARATOR_PATTERN).alias("words"),
        )
        .withColumn(
            "starts",
            F.filter(
                indices(size(doc_words)),
                lambda i: doc_words[i].isin(sorted(first_words)),
            ),
        )
        .select(
            "doc_id",
            size(doc_words).cast("long").alias("n_words"),
            concat(
                empty_matches,
                *(
                    find_phrase(_tokenize(phrase), label)
                    for phrase, label in phrases.items()
                ),
            ).alias("places"),
            F.filter(
                transform(starts, build_bigram),
                lambda bigram: bigram["token"].isin(vocabulary),
            ).alias("hits"),
        )
        .withColumn("row", monotonically_increasing_id())
    )


def _build_token_blocks(
    scanned_docs: DataFrame, templates: list[_Template]
) -> DataFrame:
    """Collect the distinct `tokens` per `row`, `stride` and `block`.

    `fewest` is the minimum overlap required by any template with that stride.
    """
    min_overlap_by_stride = {
        template.stride: template.needed
        for template in sorted(templates, key=lambda template: -template.needed)
    }
    block_specs = array(
        *(
            struct(lit(step).alias("stride"), lit(n).alias("fewest"))
            for step, n in min_overlap_by_stride.items()
        )
    )
    start, stride = col("start"), col("stride")
    block_ids = sequence(
        greatest(floor((start + 1) / stride) - 1, lit(0)), floor(start / stride)
    )
    return (
        scanned_docs.select("row", "hits", inline(block_specs))
        .filter(size("hits") >= col("fewest"))
        .select("row", "stride", "fewest", inline("hits"))
        .withColumn("block", explode(block_ids))
        .groupBy("row", "stride", "fewest", "block")
        .agg(collect_set("token").alias("tokens"))
    )


def _match_templates(
    blocks: DataFrame, templates: list[_Template], vocabulary: list[str]
) -> DataFrame:
    """Return the blocks that match a template, with its `label` and the `containment` score.

    The collected token frequencies and the broadcast index each have at most one row per template token.
    """
    token_counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_order = sorted(
        vocabulary, key=lambda token: (token_counts.get(token, 0), token)
    )
    rank_by_token = {token: rank for rank, token in enumerate(token_order, 1)}
    prefix_rows = []
    for template in templates:
        ranks = sorted(rank_by_token[token] for token in template.tokens)
        prefix = enumerate(ranks[: len(ranks) - template.needed + 1])
        prefix_rows += [
            (template.stride, rank, i, template.label, ranks, template.needed)
            for i, rank in prefix
        ]
    prefix_index = blocks.sparkSession.createDataFrame(
        prefix_rows,
        "stride int, rank long, place int, label string, template array<long>, needed int",
    )

    ranks, template_ranks, required_overlap, min_overlap = map(
        col, ("ranks", "template", "needed", "fewest")
    )
    sorted_ranks = sort_array(
        transform("tokens", lambda token: array_position(lit(token_order), token))
    )
    probes = (
        blocks.filter(size("tokens") >= min_overlap)
        .select("row", "stride", "fewest", "block", sorted_ranks.alias("ranks"))
        .select(
            "*",
            posexplode(F.slice(ranks, 1, size(ranks) - min_overlap + 1)).alias(
                "position", "rank"
            ),
        )
    )
    length_filter = size(ranks) >= required_overlap
    positional_filter = (
        least(size(ranks) - col("position"), size(template_ranks) - col("place"))
        >= required_overlap
    )
    overlap = size(array_intersect(ranks, template_ranks))
    return (
        probes.join(broadcast(prefix_index), ["stride", "rank"])
        .filter(length_filter & positional_filter & (overlap >= required_overlap))
        .select(
            "row",
            "stride",
            "block",
            "label",
            (overlap / size(template_ranks)).alias("containment"),
        )
    )
