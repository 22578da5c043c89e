"""Parse numbers from scraped text. Unparseable text yields null, whether ANSI mode is on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    when,
)

# A count: an integer with an optional sign and fraction, padded with ASCII whitespace or control characters.
COUNT_PATTERN = r"^[\x00-\x20\x7f]*([+-]?[0-9]+)(?:\.[0-9]*)?[\x00-\x20\x7f]*\z"
# An amount in the site's format, with dots as thousands separators: 1.234
AMOUNT_PATTERN = r"[0-9][0-9.]*+"


def digits_number(text: Column) -> Column:
    """Concatenate all ASCII digits into an integer: `R$ 2.500/mês` is 2500, but `R$ 1.234,56` is 123456."""
    # A failed cast throws and catches an exception inside Spark, so convert text without digits to null first.
    return nullif(regexp_replace(text, r"\D++", ""), lit("")).try_cast("int")


def count_number(text: Column) -> Column:
    """Parse a plain number, truncating any fraction: `2.5` is 2, while `2 - 3` and `2 quartos` are null."""
    is_single_digit = (octet_length(text) == 1) & text.between("0", "9")
    return when(is_single_digit, text.try_cast("int")).when(
        text.rlike(COUNT_PATTERN),
        regexp_extract(text, COUNT_PATTERN, 1).try_cast("int"),
    )


def first_amount(text: Column, after: str = "") -> Column:
    """Extract the first amount that follows the regex `after`: `1.192,50` is 1192."""
    return digits_number(regexp_extract(text, f"{after}({AMOUNT_PATTERN})", 1))


def has_second_amount(text: Column) -> Column:
    """Return whether more digits follow the first amount, as in cents, ranges and `m2`."""
    return text.rlike(rf"^\D*+{AMOUNT_PATTERN}\D++\d")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)
