"""The silver table shared by merge, streaming and correction jobs, bucketed by a hash of the listing.

Each batch is repartitioned to match the buckets, so existing listings are joined without being shuffled
and unaffected buckets are pruned. Deletes rewrite only the files that contain matching listings. The
directory remains plain Parquet: any tool can read it, a rebuild may replace it, and files added by
other writers are bucketed by the next merge. Only one writer at a time is supported.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from rentfold.schemas import DATE, LISTING_COLUMNS, SILVER_SCHEMA, build_schema
from rentfold.sources import files
from rentfold.sources.buckets import BucketSpec, bucket_of_file, read_bucket_count
from rentfold.sources.scratch import passing_copies, staged_with
from rentfold.sources.swaps import recover_pending_swaps, swap_files
from rentfold.sources.tables import create_empty_df, read_if_present

log = logging.getLogger(__name__)

MERGED_SILVER = build_schema(SILVER_SCHEMA, added_on=DATE)
# Approximate size of one listing in Parquet.
LISTING_BYTES = 24


@dataclass(frozen=True)
class SilverLayout:
    """Bucketing, compaction and join settings. None of them affect the table's contents.

    The bucket count doubles whenever the average bucket size exceeds `bucket_bytes`. Buckets with more
    than `files_per_bucket` files have their smaller files compacted. Batches of up to `hashed_rows` rows
    per bucket use an in-memory hash join; larger batches use a sort-merge join, which can spill to disk.
    """

    fewest_buckets: int = 8
    bucket_bytes: int = 256 << 20
    files_per_bucket: int = 16
    hashed_rows: int = 250_000


def read_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Read the listings, with `added_on` set for rows inserted by a merge. A missing directory reads as empty."""
    recover_pending_swaps(spark, folder)
    return read_if_present(spark, folder, MERGED_SILVER)


@dataclass(frozen=True)
class _StagedBatch:
    """A staged batch of distinct listings, with its row count and the IDs of the existing buckets it affects."""

    listings: DataFrame
    rows: int
    reached: Collection[int]


@dataclass(frozen=True)
class SilverTable:
    """Write operations on the silver table. Each is safe to retry after an interruption."""

    spark: SparkSession
    folder: str
    layout: SilverLayout = SilverLayout()

    def read(self) -> DataFrame:
        return read_silver(self.spark, self.folder)

    def replace(self, listings_df: DataFrame) -> None:
        """Overwrite the table with deduplicated listings. Materialize the input, as it is counted before writing."""
        spec = self._buckets_for(listings_df.count() * LISTING_BYTES)
        spec.write(
            spec.dealt(_align_to_merged_schema(listings_df)),
            self.folder,
            overwrite=True,
        )
        files.touch(self.spark, f"{self.folder}/{spec.mark}")

    def add(self, listings_df: DataFrame) -> int:
        """Append listings not already in the table and return the number added. The input must be deduplicated."""
        with passing_copies():
            old_spec, file_sizes = self._open()
            batch = _stage_batch(_align_to_merged_schema(listings_df), old_spec)
            spec = self._make_room(old_spec, file_sizes, batch.rows)
            if not batch.rows:
                return 0
            new_df, observation = spec.dealt(batch.listings), Observation()
            if file_sizes:
                target_df = spec.read(
                    self.spark, self.folder, batch.reached if spec == old_spec else None
                )
                new_df = find_new_listings(
                    new_df,
                    target_df,
                    hashed=batch.rows <= self.layout.hashed_rows * spec.count,
                )
            spec.write(
                new_df.observe(observation, F.count("*").alias("rows")), self.folder
            )
            return observation.get["rows"]

    def delete(self, listings_df: DataFrame) -> int:
        """Delete the given listings if present and return the number deleted. The input must be deduplicated."""
        with passing_copies():
            spec = self._buckets_of_all_files()
            batch = _stage_batch(listings_df.select(*LISTING_COLUMNS), spec)
            if not batch.rows:
                return 0
            target_df = self._with_file(spec, batch.reached)
            matched_df, retained_df = (
                target_df.join(batch.listings, list(LISTING_COLUMNS), how)
                for how in ("left_semi", "left_anti")
            )
            return self._delete(matched_df, retained_df, spec)

    def delete_where(self, condition: Column) -> int:
        """Delete rows for which `condition` is true and return the number deleted."""
        spec = self._buckets_of_all_files()
        target_df = self._with_file(spec)
        return self._delete(
            target_df.filter(condition),
            target_df.filter(~condition.eqNullSafe(True)),
            spec,
        )

    def _open(self) -> tuple[BucketSpec | None, dict[str, int]]:
        recover_pending_swaps(self.spark, self.folder)
        count = read_bucket_count(self.spark, self.folder)
        return (
            BucketSpec(MERGED_SILVER, LISTING_COLUMNS, count) if count else None
        ), files.sizes(self.spark, self.folder)

    def _buckets_of_all_files(self) -> BucketSpec | None:
        spec, file_sizes = self._open()
        return None if None in map(bucket_of_file, file_sizes) else spec

    def _buckets_for(self, total_bytes: int, min_buckets: int = 0) -> BucketSpec:
        count = min_buckets or self.layout.fewest_buckets
        while total_bytes > count * self.layout.bucket_bytes:
            count *= 2
        return BucketSpec(MERGED_SILVER, LISTING_COLUMNS, count)

    def _make_room(
        self, old_spec: BucketSpec | None, file_sizes: Mapping[str, int], row_count: int
    ) -> BucketSpec:
        """Rebucket or compact the table as needed before adding `row_count` rows, and return the bucket spec."""
        spec = self._buckets_for(
            sum(file_sizes.values()) + row_count * LISTING_BYTES,
            old_spec.count if old_spec else 0,
        )
        if spec != old_spec:
            self._deal_again(
                file_sizes,
                spec,
                old_marks=[old_spec.mark] if old_spec else [],
                new_marks=[spec.mark],
            )
        elif files_to_compact := _select_files_to_compact(
            file_sizes, self.layout.files_per_bucket
        ):
            self._deal_again(files_to_compact, spec)
        return spec

    def _deal_again(
        self,
        file_names: Collection[str],
        spec: BucketSpec,
        old_marks: Collection[str] = (),
        new_marks: Collection[str] = (),
    ) -> None:
        def write_rebucketed_rows(location: str) -> None:
            if file_names:
                spec.write(
                    spec.dealt(_filter_by_files(self._with_file(None), file_names)),
                    location,
                )
                log.info(
                    "dealt %d files of %s into %d buckets",
                    len(file_names),
                    self.folder,
                    spec.count,
                )

        swap_files(
            self.spark,
            self.folder,
            write_rebucketed_rows,
            [*file_names, *old_marks],
            marks=new_marks,
        )

    def _with_file(
        self, spec: BucketSpec | None, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        df = spec.read(self.spark, self.folder, bucket_ids) if spec else self.read()
        return df.select(*MERGED_SILVER.names, files.source_file_name().alias("file"))

    def _delete(
        self, matched_df: DataFrame, retained_df: DataFrame, spec: BucketSpec | None
    ) -> int:
        matches_by_file = dict(matched_df.groupBy("file").count().collect())

        def write_retained_rows(location: str) -> None:
            rewrite_df = _filter_by_files(retained_df, matches_by_file)
            if spec:
                spec.write(spec.dealt(rewrite_df), location)
            else:
                rewrite_df.write.parquet(location)

        if matches_by_file:
            swap_files(self.spark, self.folder, write_retained_rows, matches_by_file)
            log.info(
                "deleted %d listings from %d files of %s",
                sum(matches_by_file.values()),
                len(matches_by_file),
                self.folder,
            )
        return sum(matches_by_file.values())


def find_new_listings(
    batch_df: DataFrame, target_df: DataFrame, hashed: bool
) -> DataFrame:
    """Return the listings in `batch_df` that are not in `target_df`.

    Spark can build a hash table from the left side of an outer join but not of an anti join, so the
    hash join path uses a left join with a null filter to avoid sorting `target_df`.
    """
    if not hashed:
        return batch_df.join(
            target_df.hint("merge"), list(LISTING_COLUMNS), "left_anti"
        )
    known_df = target_df.select(*LISTING_COLUMNS, lit(True).alias("known"))
    return (
        batch_df.hint("shuffle_hash")
        .join(known_df, list(LISTING_COLUMNS), "left")
        .filter("known IS NULL")
        .drop("known")
    )


def _align_to_merged_schema(listings_df: DataFrame) -> DataFrame:
    return create_empty_df(listings_df.sparkSession, MERGED_SILVER).unionByName(
        listings_df, allowMissingColumns=True
    )


def _stage_batch(listings_df: DataFrame, spec: BucketSpec | None) -> _StagedBatch:
    bucket_ids = collect_set(spec.of_row() if spec else lit(0))
    staged_df, metrics = staged_with(listings_df, struct(F.count("*"), bucket_ids))
    return _StagedBatch(staged_df, *metrics)


def _filter_by_files(df: DataFrame, file_names: Collection[str]) -> DataFrame:
    """Keep rows from the given files. The filter is pushed down to the file listing, so no others are opened."""
    return df.filter(col("file").isin(*file_names)).select(*MERGED_SILVER.names)


def _select_files_to_compact(
    file_sizes: Mapping[str, int], max_files_per_bucket: int
) -> list[str]:
    """Return all unbucketed files, plus the smaller files in buckets that exceed the file limit."""
    sizes_by_bucket = defaultdict(dict)
    for name, size in file_sizes.items():
        sizes_by_bucket[bucket_of_file(name)][name] = size
    files_to_compact = list(sizes_by_bucket.pop(None, ()))
    for bucket_file_sizes in sizes_by_bucket.values():
        if len(bucket_file_sizes) > max_files_per_bucket:
            files_to_compact += files.select_files_to_compact(bucket_file_sizes)
    return files_to_compact
