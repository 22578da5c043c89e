"""Parse and normalize addresses, which are usually formatted as `street, neighborhood, town`."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    pandas_udf,
    regexp_replace,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StringType

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` removes only ASCII spaces."""
    whitespace = r"\p{IsWhite_Space}"
    return regexp_replace(
        text, rf"^{whitespace}++|(?<!{whitespace}){whitespace}++\z", ""
    )


def neighborhood_of(address: Column) -> Column:
    """Return the second comma-separated part, untrimmed, or null if there is no comma."""
    first_two_parts = substring_index(address, ",", 2)
    return when(address.contains(","), substring_index(first_two_parts, ",", -1))


def extract_street(address: Column) -> Column:
    """Return the text before the first comma."""
    return substring_index(address, ",", 1)


def extract_address_suffix(address: Column) -> Column:
    """Return the text after the first comma, or null if there is no comma."""
    return when(address.contains(","), substr(address, instr(address, ",") + 1))


def extract_locality(address: Column) -> Column:
    """Return the last two parts (`neighborhood, town`), untrimmed, or null if there are fewer than two commas."""
    return when(address.like("%,%,%"), substring_index(address, ",", -2))


def address_key(address: Column) -> Column:
    """Build a match key by normalizing case, accents, Unicode form and whitespace.

    Spark has no Unicode normalization, so this runs as a pandas UDF. Apply it to distinct addresses.
    """
    whitespace_pattern = re.compile(f"[{WHITESPACE}]+")

    def normalize(text: str) -> str:
        decomposed = unicodedata.normalize("NFKD", text)
        unaccented = "".join(
            c for c in decomposed if unicodedata.category(c) != "Mn"
        ).lower()
        return ",".join(
            part.strip(" ")
            for part in whitespace_pattern.sub(" ", unaccented).split(",")
        )

    @pandas_udf(StringType())
    def normalize_udf(texts: pd.Series) -> pd.Series:
        return texts.map(normalize, na_action="ignore")

    return normalize_udf(address)
