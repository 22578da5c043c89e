"""Bucketed Parquet folders that can be joined on their bucket keys without being shuffled.

Spark stores the bucket ID in each file name and the bucket count in the catalog. This module stores the
count in the name of an empty marker file instead, and registers a catalog table only for the duration of
a read or write. The folder is therefore self-describing in any session, and other readers see plain Parquet.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from rentfold.sources import files

BUCKET_MARKER_PREFIX = "_buckets_"
# Matches the file names of a Spark bucketed write and captures the bucket ID.
BUCKET_FILE_PATTERN = r"^part-\d+-[0-9a-f-]+_(\d{5,})\.c\d+\."


def read_bucket_count(spark: SparkSession, folder: str) -> int | None:
    """Return the bucket count from the folder's marker file, or None if there is no marker."""
    markers = files.matching(spark, f"{folder}/{BUCKET_MARKER_PREFIX}*")
    return int(markers[0].rpartition(BUCKET_MARKER_PREFIX)[2]) if markers else None


def bucket_of_file(name: str) -> int | None:
    match = re.match(BUCKET_FILE_PATTERN, name)
    return int(match[1]) if match else None


@dataclass(frozen=True)
class BucketSpec:
    """Layout of a table with the given `schema`, hash-partitioned by `keys` into `count` buckets."""

    schema: StructType
    keys: Sequence[str]
    count: int

    @property
    def mark(self) -> str:
        return f"{BUCKET_MARKER_PREFIX}{self.count}"

    def of_row(self) -> Column:
        return pmod(F.hash(*self.keys), lit(self.count))

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into one partition per bucket, for writing to or joining with the bucketed table."""
        return df.repartition(self.count, *self.keys)

    def read(
        self, spark: SparkSession, folder: str, only: Collection[int] | None = None
    ) -> DataFrame:
        """Read all buckets, or just those in `only`. Files of other buckets are pruned from the scan."""
        with self._in_catalog(spark, folder) as table_name:
            df = spark.table(table_name)
        if only is None or len(only) == self.count:
            return df
        bucket_id_sql = (
            f"int(regexp_extract(_metadata.file_name, r'{BUCKET_FILE_PATTERN}'))"
        )
        return df.filter(
            f"{bucket_id_sql} IN ({', '.join(map(str, sorted(only))) or 'NULL'})"
        )

    def write(
        self, partitioned_df: DataFrame, folder: str, overwrite: bool = False
    ) -> None:
        """Write one file per non-empty bucket from a DataFrame already partitioned by bucket."""
        with self._in_catalog(partitioned_df.sparkSession, folder) as table_name:
            partitioned_df.select(*self.schema.names).write.insertInto(
                table_name, overwrite
            )

    @contextmanager
    def _in_catalog(self, spark: SparkSession, folder: str) -> Iterator[str]:
        """Temporarily register the folder as a table. It is external, so dropping it preserves the files."""
        table_name = f"default.rentfold_buckets_{uuid4().hex}"
        spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} ({self.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS LOCATION :folder",
            {"folder": files.qualify_path(spark, folder)},
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
