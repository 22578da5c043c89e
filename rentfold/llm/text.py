"""Column expressions for text and document processing."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    translate,
    when,
)

ASCII_WHITESPACE = r"\x20\x09-\x0D"


def null_to_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def words(text: Column, delimiter: str = f"[{ASCII_WHITESPACE}]+") -> Column:
    """Split `text` on the `delimiter` regex (ASCII whitespace by default), dropping empty tokens."""
    return array_remove(split(text, delimiter), "")


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(f"[^{ASCII_WHITESPACE}]+")).cast("long")


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def indices(count: Column) -> Column:
    """Return the array from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` so that downstream filters reuse their values instead of recomputing them.

    Predicate pushdown inlines a column's whole expression into any filter on it, but stops at a generator.
    """
    return df.select(inline(array(struct(*columns))))


def with_text(row: Column, text: Column, columns: list[str]) -> Column:
    """Replace the text in the document struct `row`, updating `n_chars` if present."""
    row = row.withField("text", text)
    return (
        row.withField("n_chars", length(text).cast("long"))
        if "n_chars" in columns
        else row
    )


def document_key() -> Column:
    """Return a document's sort key in the corpus: its id, with a text hash as the tiebreaker."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(null_to_empty()).alias("version"),
    )
