"""Validation and publishing for the serving table, the catalog table that the dashboard reads."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.types import StructType

from rentfold.schemas import GOLD_SCHEMA
from rentfold.sources import files

log = logging.getLogger(__name__)


class ContractError(ValueError):
    """Raised when data violates the serving table's contract. Nothing is published."""


def check_columns(schema: StructType) -> None:
    """Validate that the schema has exactly the nine serving columns with the expected types, in any order."""
    actual_types = {field.name: field.dataType.simpleString() for field in schema}
    expected_types = {
        field.name: field.dataType.simpleString() for field in GOLD_SCHEMA
    }
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')} but should be {expected_types.get(name, 'absent')}"
        for name in {**expected_types, **actual_types}
        if actual_types.get(name) != expected_types.get(name)
    ]
    if mismatches:
        raise ContractError("; ".join(mismatches))


def has_null_value():
    """Return a predicate matching rows with any null. Parquet statistics let Spark skip files without nulls."""
    return expr(" OR ".join(f"{name} IS NULL" for name in GOLD_SCHEMA.names))


def check_contract(listings_df: DataFrame) -> None:
    """Raise `ContractError` if the schema does not match or any column contains nulls."""
    check_columns(listings_df.schema)
    count_exprs = [
        count_if(col(name).isNull()).alias(name) for name in GOLD_SCHEMA.names
    ]
    null_counts = (
        listings_df.filter(has_null_value()).agg(*count_exprs).first().asDict()
    )
    if any(null_counts.values()):
        raise ContractError(
            ", ".join(f"{n} nulls in {name}" for name, n in null_counts.items() if n)
        )


def publish(
    listings_df: DataFrame, table: str, storage_path: str | None = None
) -> DataFrame:
    """Validate the listings, replace `database.table` with a copy of them and return the published table.

    Publishing is blue-green: the table alternates between two directories under `storage_path`, which
    defaults to the database location. The inactive directory is written before the catalog is updated,
    so readers never see a partial table and a failed load leaves the previous version in place.
    """
    spark = listings_df.sparkSession
    check_contract(listings_df)
    root = f"{_ensure_database_location(spark, table, storage_path)}/{table.rpartition('.')[2]}"
    active_location = get_table_location(spark, table)
    folder = (
        f"{root}-b"
        if active_location and active_location.endswith("-a")
        else f"{root}-a"
    )
    listings_df.select(*GOLD_SCHEMA.names).write.mode("overwrite").parquet(folder)
    return _switch_table_location(spark, table, folder)


def publish_in_place(
    spark: SparkSession,
    folder: str,
    table: str,
    storage_path: str | None = None,
    hidden: Sequence[str] = (),
) -> DataFrame:
    """Like `publish`, but point the table at an existing Parquet directory instead of copying it.

    The files must stay in place while the table is served. Their schema is inferred so that validation
    catches incorrect column names and types. Columns in `hidden` are excluded from the table.
    """
    check_contract(spark.read.parquet(folder).drop(*hidden))
    _ensure_database_location(spark, table, storage_path)
    return _switch_table_location(spark, table, files.qualify_path(spark, folder))


def _ensure_database_location(
    spark: SparkSession, table: str, storage_path: str | None
) -> str:
    """Create the table's database if it does not exist, and return the base path for its tables."""
    database = table.rpartition(".")[0]
    if not database:
        raise ValueError(f"expected database.table, not {table!r}")
    # The catalog would resolve a relative path against the warehouse directory.
    storage_path = storage_path and files.qualify_path(spark, storage_path)
    location_clause = " LOCATION :storage" if storage_path else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database){location_clause}",
        {"database": database, "storage": storage_path},
    )
    return storage_path or spark.catalog.getDatabase(database).locationUri


def _switch_table_location(spark: SparkSession, table: str, folder: str) -> DataFrame:
    if spark.catalog.tableExists(table):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:table) SET LOCATION :folder",
            {"table": table, "folder": folder},
        )
    else:
        spark.catalog.createTable(
            table, path=folder, source="parquet", schema=GOLD_SCHEMA
        )
    spark.catalog.refreshTable(table)
    log.info("published %s from %s", table, folder)
    return spark.table(table)


def get_table_location(spark: SparkSession, table: str) -> str | None:
    """Return the table's current location, or None if the table does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table}
    ).collect()
    return next(row.data_type for row in details if row.col_name == "Location").rstrip(
        "/"
    )
