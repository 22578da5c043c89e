"""Parquet table helpers that use explicit schemas, so that no job depends on schema inference."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentfold import schemas
from rentfold.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the file or directory path under `data_dir` for a table in `schemas.TABLE_SCHEMAS`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read Parquet with all columns in schema order, including partition columns."""
    return spark.read.schema(schema).parquet(location).select(*schema.names)


def read_if_present(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Like `read_parquet`, but return an empty DataFrame if the location does not exist."""
    if files.exists(spark, location):
        return read_parquet(spark, location, schema)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer eliminate joins and unions that involve it."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """A small table in one partition. Handed over as Arrow, it needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)


def write_with_count(df: DataFrame, location: str, mode: str) -> int:
    """Write `df` as Parquet and return the row count observed during the write."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.mode(mode).parquet(location)
    return observation.get["rows"]


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite a Parquet directory with `df` and read it back."""
    df.write.mode("overwrite").parquet(location)
    return read_parquet(df.sparkSession, location, df.schema)
