"""Helpers for building small test inputs. All listings, pages and geocoder responses are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentfold.schemas import TABLE_SCHEMAS
from tests.compare import collect_rows

BASE_DATE = date(2024, 1, 1)
DEFAULT_ADDRESS = "Rua A, Vila B, Porto C"


def make_date(number: int) -> date:
    return BASE_DATE + timedelta(number)


def make_timestamp(days: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_rows(path: Path, rows: Iterable[tuple], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    for table_name, rows in tables.items():
        write_rows(folder / f"{table_name}.parquet", rows, TABLE_SCHEMAS[table_name])
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=TABLE_SCHEMAS[table_name].names
        )
    )


def make_raw_listing(
    price=2500,
    address=DEFAULT_ADDRESS,
    size=70,
    rooms=2,
    *,
    on=0,
    run=None,
    landed=None,
) -> tuple:
    """Build a raw_listings row. Integers use the site's formatting; strings and None pass through unchanged."""

    def format_value(value, template: str):
        return (
            template.format(value).replace(",", ".")
            if isinstance(value, int)
            else value
        )

    total = price + 500 if isinstance(price, int) else 900
    return (
        on if run is None else run,
        make_date(on),
        make_timestamp(on + 0.1 if landed is None else landed),
        format_value(price, "R$ {:,}/mês"),
        format_value(total, "Total R$ {:,}"),
        address,
        format_value(size, "{} m²"),
        format_value(rooms, "{}"),
        "1",
    )


def card(price=2500, street="Rua A", locality="Vila B, Porto C", size=70) -> str:
    return (
        f'<div class="l-card__content"><section class="card__location">'
        f'<h2 class="card__address">{locality}</h2><p class="card__street">{street}</p></section>'
        f'<p itemprop="floorSize"> {size} m² </p><p itemprop="numberOfRooms">2</p>'
        f'<p itemprop="numberOfBathroomsTotal">1</p><div class="listing-price">'
        f'<p class="l-text l-text--variant-heading-small">Total R$ {price + 500}</p>'
        f'<p class="l-text l-text--variant-body-small">R$ {price}/mês</p></div></div>'
    )


def page(
    fetch_id: int, html: str | None, *, on=0, run=None, number=None, status=200
) -> tuple:
    """Build a stored_pages row. The page number defaults to the first page in that day's crawl plan."""
    number = on % 7 * 10 if number is None else number
    fetched_at = make_timestamp(on + fetch_id / 250)
    return (
        fetch_id,
        on if run is None else run,
        1,
        make_date(on),
        number,
        fetched_at,
        status,
        html,
    )


def make_geocode_response_body(*coordinates: tuple, status="OK") -> str:
    results = [
        {"geometry": {"location": {"lat": lat, "lng": lng}}} for lat, lng in coordinates
    ]
    return json.dumps({"results": results, "status": status})
