"""Column lists and schemas for the data lake layers and input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SILVER_SCHEMA = build_schema(
    price=INT,
    total_price=INT,
    address=TEXT,
    floor_size=INT,
    number_of_rooms=INT,
    number_of_bathrooms=INT,
)
GOLD_SCHEMA = build_schema(
    SILVER_SCHEMA, latitude=DOUBLE, longitude=DOUBLE, neighborhood=TEXT
)
TOLERANT_GOLD_SCHEMA = build_schema(GOLD_SCHEMA, matched_address=TEXT, match_kind=TEXT)
BRONZE_SCHEMA = build_schema(**dict.fromkeys(SILVER_SCHEMA.names, TEXT))
DATED_BRONZE_SCHEMA = build_schema(BRONZE_SCHEMA, scrape_date=DATE)

# Listings have no ID, so all six columns form the natural key. A flat's key excludes the price columns.
LISTING_COLUMNS = tuple(SILVER_SCHEMA.names)
FLAT_KEYS = ("address", "floor_size", "number_of_rooms", "number_of_bathrooms")
NUMERIC_COLUMNS = tuple(name for name in LISTING_COLUMNS if name != "address")
COORDINATE_COLUMNS = ("latitude", "longitude")

SAVED_SEARCHES_SCHEMA = build_schema(
    search_id=LONG, url_template=TEXT, active_from=DATE, active_to=DATE
)
CRAWL_RUNS_SCHEMA = build_schema(
    run_id=LONG,
    scrape_date=DATE,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    state=TEXT,
)
STORED_PAGES_SCHEMA = build_schema(
    fetch_id=LONG,
    run_id=LONG,
    search_id=LONG,
    scrape_date=DATE,
    page_number=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    html=TEXT,
)
RAW_LISTINGS_SCHEMA = build_schema(
    build_schema(run_id=LONG, scrape_date=DATE, landed_at=TIMESTAMP), BRONZE_SCHEMA
)
GEOCODE_LOOKUP_SCHEMA = build_schema(
    address=TEXT, result_rank=INT, latitude=DOUBLE, longitude=DOUBLE
)
GEOCODER_RESPONSES_SCHEMA = build_schema(
    request_id=LONG, address=TEXT, answered_at=TIMESTAMP, body=TEXT
)
GOLD_EXPORTS_SCHEMA = build_schema(build_schema(export_id=LONG), GOLD_SCHEMA)
WEB_PAGES_SCHEMA = build_schema(page_id=LONG, url=TEXT, html=TEXT)

TABLE_SCHEMAS = {
    "saved_searches": SAVED_SEARCHES_SCHEMA,
    "crawl_runs": CRAWL_RUNS_SCHEMA,
    "stored_pages": STORED_PAGES_SCHEMA,
    "raw_listings": RAW_LISTINGS_SCHEMA,
    "geocode_lookup": GEOCODE_LOOKUP_SCHEMA,
    "geocoder_answers": GEOCODER_RESPONSES_SCHEMA,
    "silver_archive": SILVER_SCHEMA,
    "gold_exports": GOLD_EXPORTS_SCHEMA,
    "served_listings": GOLD_SCHEMA,
    "pages": WEB_PAGES_SCHEMA,
}
