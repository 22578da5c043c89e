"""A plain Parquet directory with copy-on-write upserts that replace all rows for a key.

An upsert rewrites only the files that contain its keys. If all keys are new it just appends a file, and
if the input is empty it writes nothing. The resulting small files are compacted during a later upsert.
Every write is a file swap: row counts are validated before commit, and interrupted swaps are recovered.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rentfold.operators.skew import find_hot_keys, salted_join
from rentfold.sources import files
from rentfold.sources.swaps import recover_pending_swaps, is_committed, swap_files
from rentfold.sources.tables import create_empty_df, read_if_present, read_parquet

log = logging.getLogger(__name__)

INITIAL_ROWS_NAME = "first-rows"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with non-null keys and any number of rows per key, including duplicates.

    Files smaller than `small_bytes` are compacted once there are more than `small_files` of them.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    small_bytes: int = 32 << 20
    small_files: int = 16

    def read(self) -> DataFrame:
        """Return the current rows, valid until the next write. A missing directory reads as empty."""
        recover_pending_swaps(self.spark, self.folder)
        return read_if_present(self.spark, self.folder, self.schema)

    def start_with(self, df: DataFrame) -> None:
        """Seed the table with `df` unless it has already been seeded. Missing columns are filled with nulls."""
        if not is_committed(self.spark, self.folder, INITIAL_ROWS_NAME):
            seed_df = create_empty_df(self.spark, self.schema).unionByName(
                df, allowMissingColumns=True
            )
            swap_files(
                self.spark,
                self.folder,
                seed_df.select(*self.schema.names).write.parquet,
                name=INITIAL_ROWS_NAME,
            )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace all rows for the keys in `df`. Materialize `df` first, as it is read several times."""
        df, expected_count = df.select(*self.schema.names), df.count()
        if not expected_count:
            return
        target_df, replaced_files = self.read(), set()
        if file_sizes := files.sizes(self.spark, self.folder):
            # The row index distinguishes duplicate rows, so salting also spreads a hot key's duplicates.
            target_df = target_df.withColumns(
                {"_file": files.source_file_name(), "_row": col("_metadata.row_index")}
            )
            keys_df = df.select(*self.keys).distinct()
            hot_keys = find_hot_keys(target_df, self.keys)
            matched_df = salted_join(
                target_df.select(*self.keys, "_file", "_row"),
                keys_df,
                self.keys,
                "left_semi",
                hot_keys,
            )
            matches_by_file = dict(matched_df.groupBy("_file").count().collect())
            if replaced_files := {*matches_by_file, *self._to_merge(file_sizes)}:
                rewrite_df = target_df.filter(col("_file").isin(*replaced_files))
                expected_count += rewrite_df.count() - sum(matches_by_file.values())
                df = df.unionByName(
                    salted_join(
                        rewrite_df, keys_df, self.keys, "left_anti", hot_keys
                    ).drop("_file", "_row")
                )

        swap_files(
            self.spark,
            self.folder,
            lambda location: self._write(df, location, expected_count),
            replaced_files,
        )
        log.info(
            "wrote %d rows in place of %d files of %s",
            expected_count,
            len(replaced_files),
            self.folder,
        )

    def _to_merge(self, file_sizes: Mapping[str, int]) -> list[str]:
        candidates = {
            name: size
            for name, size in file_sizes.items()
            if size < self.small_bytes and "/" not in name
        }
        return (
            files.select_files_to_compact(candidates)
            if len(candidates) > self.small_files
            else []
        )

    def _write(self, df: DataFrame, location: str, expected_count: int) -> None:
        df.hint("rebalance").write.parquet(location)
        actual_count = read_parquet(self.spark, location, self.schema).count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"{self.folder} is unchanged, as {actual_count} rows were written instead of {expected_count}"
            )
