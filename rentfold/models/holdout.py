"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32


def is_held_out() -> Column:
    """Flag all rows for 20% of addresses, so the test set contains only addresses unseen in training."""
    return crc32(col("address").cast("binary")) % 5 == 0
