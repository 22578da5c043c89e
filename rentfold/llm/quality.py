"""Quality filters for documents whose character or common-word distribution matches no reference language.

Two histograms per document are compared with reference language profiles using Jensen-Shannon
distance, which ranges from 0 to 1. Character classes detect all-caps text, markup and tables; common
words detect keyword lists and gibberish. Everything is computed in the scan, without a shuffle.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from rentfold.llm.text import (
    ASCII_WHITESPACE,
    indices,
    null_to_empty,
    select_with_pushdown_barrier,
    words,
)

LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
CHAR_CLASS_PATTERNS = {
    "capital": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "punctuation": r"[.,;:!?'\"()\-\p{Pd}\p{Pi}\p{Pf}¡¿]",
}
CHAR_CLASSES = ("letter", "blank", *CHAR_CLASS_PATTERNS, "symbol")
NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
NGRAM_SIZE = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LanguageProfile:
    """A language's frequencies, in percent, of the `CHAR_CLASSES` and of its common words among all words."""

    classes: Sequence[float]
    common_words: Mapping[str, float]


def _parse_frequencies(text: str) -> dict[str, float]:
    fields = text.split()
    return dict(zip(fields[::2], map(float, fields[1::2])))


# Rounded frequencies of the character classes and the twenty most common words in ordinary prose.
LANGUAGE_PROFILES = {
    "de": LanguageProfile(
        (77.6, 14.0, 5.0, 0.8, 2.5, 0.1),
        _parse_frequencies(
            "der 3.2 die 3.2 und 2.6 in 1.7 den 1.1 von 1.0 zu 1.0 das 1.0 mit 0.9 sich 0.8 "
            "ist 0.8 des 0.7 auf 0.7 für 0.7 im 0.7 nicht 0.7 dem 0.6 ein 0.6 eine 0.5 als 0.5"
        ),
    ),
    "en": LanguageProfile(
        (77.0, 17.0, 2.5, 0.8, 2.6, 0.1),
        _parse_frequencies(
            "the 6.0 of 3.1 and 2.8 to 2.6 a 2.2 in 1.9 is 1.0 that 1.0 it 0.9 for 0.9 "
            "was 0.8 on 0.7 with 0.7 as 0.6 be 0.6 by 0.5 this 0.5 are 0.5 at 0.5 from 0.4"
        ),
    ),
    "es": LanguageProfile(
        (78.0, 16.8, 2.1, 0.8, 2.2, 0.1),
        _parse_frequencies(
            "de 6.5 la 4.1 que 3.0 el 3.0 en 2.8 y 2.7 a 2.1 los 1.7 se 1.3 del 1.2 "
            "las 1.1 un 1.1 por 1.0 con 1.0 no 1.0 una 0.9 su 0.7 para 0.7 es 0.7 al 0.6"
        ),
    ),
    "fr": LanguageProfile(
        (77.3, 16.5, 2.0, 0.8, 3.3, 0.1),
        _parse_frequencies(
            "de 4.8 la 2.7 le 2.2 et 2.1 les 1.8 à 1.7 des 1.5 en 1.3 un 1.1 du 1.0 "
            "une 0.9 que 0.9 est 0.9 pour 0.8 dans 0.8 qui 0.8 par 0.6 pas 0.6 sur 0.6 au 0.6"
        ),
    ),
}


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules, and the minimum document lengths at which the distance rules apply."""

    min_words: int = 50
    max_repeated_percent: int = 50
    class_distance: float = 0.21
    word_distance: float = 0.27
    class_guard_chars: int = 100
    word_guard_words: int = 50


def evaluate_quality(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile] = LANGUAGE_PROFILES,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics for each row of `docs` (`doc_id`, `text`, optional `lang`), including duplicates.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters in `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words covered by trigrams that occur more than once in the text. `base_failed`
    is true if a document has too few words or too many repeated ones.

    `class_distance` and `word_distance` are measured to the nearest profile, so a mislabeled `lang` is
    harmless. A distance is null, and its rule is skipped, if the text is below the rule's minimum length;
    `word_distance` is also null if `lang` names a language with no profile. Each distance threshold is
    widened by the sampling noise expected at the text's length. `kept` is true if all rules pass, and
    `reason` names the first that failed. Null text is treated as empty and fails, and text is never
    truncated. Empty input yields no rows, and other columns are not read.
    """
    return _apply_quality_rules(
        docs, col("doc_id"), profiles, limits
    ).withColumnRenamed("row", "doc_id")


def filter_quality_documents(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile] = LANGUAGE_PROFILES,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, with all their columns."""
    return (
        _apply_quality_rules(docs, struct("*"), profiles, limits)
        .filter("kept")
        .select("row.*")
    )


def fit_language_profiles(
    trusted_docs: DataFrame, common_words: int = 20
) -> dict[str, LanguageProfile]:
    """Fit a profile for each `lang` in a high-quality corpus, aggregating over all of its documents."""
    texts = trusted_docs.filter(col("lang").isNotNull()).select(
        "lang", null_to_empty().alias("text")
    )
    class_counts = texts.withColumn("words", words(col("text"))).transform(
        _with_char_class_counts
    )
    class_totals = class_counts.groupBy("lang").agg(
        *(F.sum(col("classes")[i]) for i in range(len(CHAR_CLASSES)))
    )
    word_counts = (
        texts.select("lang", explode(_extract_terms(col("text"))).alias("word"))
        .rollup("lang", "word")
        .count()
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("count"), asc_nulls_first("word"))
    )
    counts_by_lang = {}
    # The first row for each language is its rollup total, which has a null word.
    top_words = (
        word_counts.filter("lang IS NOT NULL")
        .withColumn("place", rank)
        .filter(col("place") <= common_words + 1)
    )
    for row in top_words.collect():
        counts_by_lang.setdefault(row["lang"], {})[row["word"]] = row["count"]
    return {
        lang: LanguageProfile(
            [100 * char_count / sum(char_counts) for char_count in char_counts],
            {
                word: 100 * count / counts_by_lang[lang][None]
                for word, count in counts_by_lang[lang].items()
                if word is not None
            },
        )
        for lang, *char_counts in class_totals.collect()
        if lang in counts_by_lang
    }


def jensen_shannon_distance(
    counts: Column, total: Column, percentages: Sequence[float]
) -> Column:
    """Return the base-2 Jensen-Shannon distance between `counts` / `total` and the reference `percentages`."""

    def divergence_term(count: Column, q: Column) -> Column:
        p = count / total
        return sum(
            when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )

    terms = zip_with(
        counts, lit([percent / 100 for percent in percentages]), divergence_term
    )
    return sqrt(
        greatest(aggregate(terms, lit(0.0), lambda acc, x: acc + x) / 2, lit(0.0))
    )


def _apply_quality_rules(
    docs: DataFrame,
    passthrough: Column,
    profiles: Mapping[str, LanguageProfile],
    limits: QualityThresholds,
) -> DataFrame:
    lang = col("lang") if "lang" in docs.columns else lit(None)
    is_supported_lang = coalesce(lang.cast("string").isin(*profiles), lit(True))
    texts = docs.select(
        passthrough.alias("row"),
        null_to_empty().alias("text"),
        is_supported_lang.alias("covered"),
    )
    vocabulary = sorted(
        {word for profile in profiles.values() for word in profile.common_words}
    )
    metrics = (
        texts.withColumn("words", words(col("text")))
        .transform(_with_char_class_counts)
        .transform(_with_repetition_counts)
        .transform(_with_common_word_counts, vocabulary)
    )
    metrics = select_with_pushdown_barrier(
        metrics,
        "row",
        "covered",
        *COUNT_COLUMNS,
        "n_chars",
        "classes",
        "n_terms",
        "common",
    )

    n_words = col("n_words")
    n_chars = col("n_chars")
    n_terms = col("n_terms")
    class_distances = [
        jensen_shannon_distance(col("classes"), n_chars, profile.classes)
        for profile in profiles.values()
    ]
    word_distances = [
        _word_distance(vocabulary, profile.common_words)
        for profile in profiles.values()
    ]
    word_rule_applies = col("covered") & (n_words >= max(limits.word_guard_words, 1))
    distances = select_with_pushdown_barrier(
        metrics,
        "*",
        when(
            n_chars >= max(limits.class_guard_chars, 1),
            array_min(array(*class_distances)),
        ).alias("class_distance"),
        when(
            word_rule_applies,
            when(n_terms > 0, array_min(array(*word_distances))).otherwise(1.0),
        ).alias("word_distance"),
    )

    is_short = n_words < limits.min_words
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeated_percent * n_words
    n_word_bins = 1 + max(len(profile.common_words) for profile in profiles.values())
    reason = (
        when(is_short, "short")
        .when(is_repetitive, "repetitive")
        .when(
            col("class_distance")
            > _adjust_threshold(limits.class_distance, len(CHAR_CLASSES), n_chars),
            "characters",
        )
        .when(
            col("word_distance")
            > _adjust_threshold(limits.word_distance, n_word_bins, n_words),
            "common_words",
        )
    )
    result_columns = (
        (is_short | is_repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )
    return distances.select(
        "row",
        *(col(name).cast("long") for name in COUNT_COLUMNS),
        *result_columns,
        "class_distance",
        "word_distance",
    )


def _adjust_threshold(threshold: float, n_bins: int, sample_size: Column) -> Column:
    """Widen `threshold` by the divergence expected from sampling noise at the given `sample_size`."""
    return sqrt(
        threshold**2 + (n_bins - 1) / (8 * math.log(2)) / greatest(sample_size, lit(1))
    )


def _with_char_class_counts(texts: DataFrame) -> DataFrame:
    """Add character class counts. Letters and whitespace dominate, so they are stripped before counting the rest."""
    other_chars = col("marks")
    texts = texts.withColumns(
        {
            "n_chars": length("text"),
            "n_words": size("words"),
            "word_chars": length(array_join("words", "")),
            "marks": regexp_replace(
                regexp_replace("text", "[a-z ]+", ""),
                f"[{LETTERS}{ASCII_WHITESPACE}]+",
                "",
            ),
        }
    )
    counts = [
        length(other_chars) - length(regexp_replace(other_chars, f"{pattern}+", ""))
        for pattern in CHAR_CLASS_PATTERNS.values()
    ]
    n_letters = col("word_chars") - length(other_chars)
    n_whitespace = col("n_chars") - col("word_chars")
    return texts.withColumns(
        {
            "classes": array(
                n_letters, n_whitespace, *counts, length(other_chars) - sum(counts)
            ),
            "n_symbols": length(regexp_replace(other_chars, "[^#*$%&|<>]+", "")),
        }
    )


def _with_repetition_counts(texts: DataFrame) -> DataFrame:
    """Add counts of duplicate lines and of words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent, regardless of text length. All n-grams are first sorted as longs, with
    a hash in the high bits and the start in the low bits. Only the few with equal hashes are then sorted by text.
    """
    doc_words = col("words")
    hashed_ngrams = col("hashed")
    candidates = col("suspects")
    lines = col("lines")

    def encode_ngram(start: Column) -> Column:
        return (
            shiftleft(
                F.hash(*(doc_words[start + i] for i in range(NGRAM_SIZE))).cast("long"),
                32,
            )
            + start
        )

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            array_join(F.slice(doc_words, start + 1, NGRAM_SIZE), " ").alias("words"),
            start.alias("start"),
        )

    def find_adjacent_duplicates(
        sorted_array: Column, key: Callable[[Column], Column]
    ) -> Column:
        pair_starts = F.filter(
            indices(size(sorted_array) - 1),
            lambda i: key(sorted_array[i]) == key(sorted_array[i + 1]),
        )
        return flatten(
            transform(pair_starts, lambda i: F.slice(sorted_array, i + 1, 2))
        )

    hash_matches = array_distinct(
        find_adjacent_duplicates(hashed_ngrams, lambda encoded: shiftright(encoded, 32))
    )
    repeated_ngrams = find_adjacent_duplicates(candidates, lambda ngram: ngram["words"])
    covered_positions = transform(
        repeated_ngrams,
        lambda ngram: sequence(ngram["start"], ngram["start"] + NGRAM_SIZE - 1),
    )
    return (
        texts.withColumn(
            "hashed",
            sort_array(
                transform(indices(size(doc_words) - NGRAM_SIZE + 1), encode_ngram)
            ),
        )
        .withColumn("suspects", sort_array(transform(hash_matches, decode_ngram)))
        .withColumn("n_repeat_words", size(array_distinct(flatten(covered_positions))))
        .withColumn(
            "lines",
            F.filter(
                split("text", "\n"), lambda line: line.rlike(f"[^{ASCII_WHITESPACE}]")
            ),
        )
        .withColumn("n_dup_lines", size(lines) - size(array_distinct(lines)))
    )


def _extract_terms(text: Column) -> Column:
    return words(lower(text), NON_WORD_PATTERN)


def _with_common_word_counts(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add `common`, the count of each `vocabulary` word, computed on a string containing only those words."""
    delimited_terms = concat(lit("<"), array_join("known", "><"), lit(">"))

    def count_occurrences(word: Column) -> Column:
        delimited_word = concat(lit("<"), word, lit(">"))
        removed_bytes = octet_length("listed") - octet_length(
            replace("listed", delimited_word)
        )
        return when(
            array_contains("present", word),
            removed_bytes / octet_length(delimited_word),
        ).otherwise(0.0)

    texts = texts.withColumn("terms", _extract_terms(col("text")))
    texts = texts.withColumns(
        {
            "n_terms": size("terms"),
            "known": F.filter("terms", lambda term: term.isin(vocabulary)),
        }
    )
    texts = texts.withColumns(
        {"listed": delimited_terms, "present": array_distinct("known")}
    )
    return texts.withColumn(
        "common", array(*(count_occurrences(lit(word)) for word in vocabulary))
    )


def _word_distance(vocabulary: list[str], percentages: Mapping[str, float]) -> Column:
    """Return the Jensen-Shannon distance over a language's common words, plus one bin for all other words."""
    counts = transform(
        lit([vocabulary.index(word) for word in percentages]),
        lambda i: col("common")[i],
    )
    n_other_terms = col("n_terms") - aggregate(counts, lit(0.0), lambda acc, x: acc + x)
    return jensen_shannon_distance(
        array_append(counts, n_other_terms),
        col("n_terms"),
        [*percentages.values(), 100 - sum(percentages.values())],
    )
