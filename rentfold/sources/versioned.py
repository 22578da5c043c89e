"""Versioned Parquet tables with atomic commits.

Each version is written to one of a few rotating directories and committed by adding an empty
`_version_<n>` marker file. Storage stays bounded because each write overwrites its directory.
Only one writer at a time is supported.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from rentfold.sources import files
from rentfold.sources.tables import create_empty_df, read_parquet

_VERSION_MARKER_PREFIX = "/_version_"


def _list_committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Return a mapping from each committed version to its directory."""
    markers = (
        path.rpartition(_VERSION_MARKER_PREFIX)
        for path in files.matching(spark, f"{root}/*{_VERSION_MARKER_PREFIX}*")
    )
    return {int(version): folder for folder, _, version in markers}


def _write_version(
    df: DataFrame,
    folder: str,
    version: int,
    accept: Callable[[str], object] | None = None,
) -> None:
    df.write.mode("overwrite").parquet(folder)
    if accept:
        accept(folder)
    files.touch(df.sparkSession, f"{folder}{_VERSION_MARKER_PREFIX}{version}")


class SnapshotTable:
    """A table that is fully replaced on each write. A new snapshot may be derived from the current one."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self._spark = spark
        self._root = root
        self._schema = schema

    def version(self) -> int:
        """Return the current version, or -1 before the first write."""
        return max(_list_committed_versions(self._spark, self._root), default=-1)

    def location(self) -> str | None:
        """Return the current version's Parquet directory, or None before the first write."""
        versions = _list_committed_versions(self._spark, self._root)
        return versions[max(versions)] if versions else None

    def read(self) -> DataFrame:
        """Return the current snapshot, which remains readable through the next `replace`."""
        location = self.location()
        if location is None:
            return create_empty_df(self._spark, self._schema)
        return read_parquet(self._spark, location, self._schema)

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        in_use: str | None = None,
        accept: Callable[[str], object] | None = None,
    ) -> None:
        """Write a new version, preserving the table's `in_use` directory or, by default, the current version.

        `accept` is called with the written directory before the commit and can raise to reject it.
        """
        versions = _list_committed_versions(self._spark, self._root)
        current_version = max(versions, default=-1)
        active_location = (
            in_use
            if in_use and in_use.endswith(("/a", "/b"))
            else versions.get(current_version, "")
        )
        inactive_slot = "b" if active_location.endswith("/a") else "a"
        new_version = current_version + 1 if version is None else version
        _write_version(
            df.select(*self._schema.names),
            f"{self._root}/{inactive_slot}",
            new_version,
            accept,
        )


class UpsertTable:
    """A merge-on-read table with one row per key, updated by streaming micro-batches.

    Each batch writes only its own rows, which are stored separately and override older rows at read
    time. Every `slots` batches, the accumulated changes are compacted into a snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        slots: int = 16,
    ):
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._slots = slots
        self._changes = f"{root}/changes"
        self._snapshot = SnapshotTable(spark, f"{root}/snapshot", schema)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(
            [
                self._snapshot.version(),
                *_list_committed_versions(self._spark, self._changes),
            ]
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. Replaying the same batch is idempotent.

        `changes_df` may read the table's previous state, because its slot is compacted before being reused.
        """
        if batch_id - self._snapshot.version() >= self._slots:
            self._snapshot.replace(self.read(before=batch_id), version=batch_id - 1)
        folder = f"{self._changes}/{batch_id % self._slots}"
        _write_version(changes_df.select(*self._schema.names), folder, batch_id)

    def read(
        self, before: float = float("inf"), only: DataFrame | None = None
    ) -> DataFrame:
        """Return the table's state prior to batch `before`, optionally filtered to rows that match `only`.

        The columns of `only` must be key columns or columns whose values never change for a key.
        """
        snapshot_version = self._snapshot.version()
        dfs_by_batch = (
            {snapshot_version: self._snapshot.read()} if snapshot_version >= 0 else {}
        )
        for batch_id, folder in _list_committed_versions(
            self._spark, self._changes
        ).items():
            if snapshot_version < batch_id < before:
                dfs_by_batch[batch_id] = read_parquet(self._spark, folder, self._schema)
        if not dfs_by_batch:
            return create_empty_df(self._spark, self._schema)

        tagged_dfs = (
            batch_df.withColumn("_batch", lit(n))
            for n, batch_df in dfs_by_batch.items()
        )
        df = reduce(DataFrame.unionByName, tagged_dfs)
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        if len(dfs_by_batch) > 1:
            value_columns = [
                name for name in self._schema.names if name not in self._keys
            ]
            df = df.groupBy(*self._keys).agg(
                *(max_by(c, "_batch").alias(c) for c in value_columns)
            )
        return df.select(*self._schema.names)
