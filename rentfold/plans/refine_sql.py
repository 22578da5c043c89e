"""DuckDB SQL for the silver and gold layers, plus CTEs and expressions shared with other queries."""

SILVER_COLUMNS_SQL = (
    "price, total_price, address, floor_size, number_of_rooms, number_of_bathrooms"
)
GOLD_COLUMNS_SQL = f"{SILVER_COLUMNS_SQL}, latitude, longitude, neighborhood"
FLAT_KEYS_SQL = "address, floor_size, number_of_rooms, number_of_bathrooms"
NEIGHBORHOOD_EXPR = "string_split(address, ',')[2]"


def parse_digits_sql(expr: str) -> str:
    return f"TRY_CAST(regexp_replace({expr}, '[^0-9]', '', 'g') AS INTEGER)"


def count(expr: str) -> str:
    pattern = r"^[\x00-\x20\x7f]*([+-]?[0-9]+)(\.[0-9]*)?[\x00-\x20\x7f]*$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS INTEGER)"


COMPLETE_LISTINGS_CTE = f"""
typed AS (
  SELECT run_id, scrape_date, landed_at, {parse_digits_sql('price')} AS price,
         {parse_digits_sql('total_price')} AS total_price, address, {parse_digits_sql('floor_size')} AS floor_size,
         {count('number_of_rooms')} AS number_of_rooms,
         {count('number_of_bathrooms')} AS number_of_bathrooms
  FROM raw_listings
), complete AS (SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL)"""

FRESH_SILVER_CTE = f"{COMPLETE_LISTINGS_CTE}, silver AS (SELECT DISTINCT {SILVER_COLUMNS_SQL} FROM complete)"
ARCHIVED_SILVER_CTE = "silver AS (SELECT * FROM silver_archive)"

FIRST_CANDIDATES_CTE = """
first_candidates AS (
  SELECT address, latitude, longitude
  FROM (SELECT address, result_rank, CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
               CASE WHEN isfinite(longitude) THEN longitude END AS longitude FROM geocode_lookup)
  QUALIFY row_number() OVER (
    PARTITION BY address ORDER BY result_rank, latitude NULLS LAST, longitude NULLS LAST) = 1
)"""

LOCATED_CTE = f"""{FIRST_CANDIDATES_CTE},
located AS (
  SELECT * FROM (
    SELECT {SILVER_COLUMNS_SQL}, latitude, longitude, {NEIGHBORHOOD_EXPR} AS neighborhood
    FROM silver JOIN first_candidates USING (address)
  ) WHERE COLUMNS(*) IS NOT NULL
)"""


def build_outlier_ctes(source: str, *columns: str) -> str:
    """Chain two CTEs per column: `measured_<column>` adds statistics and `after_<column>` removes outliers."""
    ctes = []
    for column in columns:
        ctes.append(f"""
measured_{column} AS (
  SELECT *, avg({column}) OVER () AS mean, stddev_samp({column}) OVER () AS stddev FROM {source}
), after_{column} AS (
  SELECT {GOLD_COLUMNS_SQL} FROM measured_{column} WHERE stddev > 0 AND abs({column} - mean) <= 3 * stddev
)""")
        source = f"after_{column}"
    return ",".join(ctes)


OUTLIER_COLUMNS = ("total_price", "latitude", "longitude", "floor_size")
GOLD_CTE = f"{LOCATED_CTE}, {build_outlier_ctes('located', *OUTLIER_COLUMNS)}, gold AS (FROM after_floor_size)"

SILVER_LISTINGS_SQL = f"WITH {FRESH_SILVER_CTE} SELECT * FROM silver"
GOLD_FROM_ARCHIVE_SQL = f"WITH {ARCHIVED_SILVER_CTE}, {GOLD_CTE} SELECT * FROM gold"
GOLD_FROM_BRONZE_SQL = f"WITH {FRESH_SILVER_CTE}, {GOLD_CTE} SELECT * FROM gold"

LATEST_VALID_EXPORT_SQL = f"""
SELECT {GOLD_COLUMNS_SQL} FROM gold_exports WHERE export_id = (
  SELECT max(export_id) FROM gold_exports WHERE export_id NOT IN (
    SELECT export_id FROM gold_exports WHERE {GOLD_COLUMNS_SQL.replace(',', ' IS NULL OR')} IS NULL))
"""

QUARANTINED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT run_id, scrape_date, {SILVER_COLUMNS_SQL}, concat_ws(',',
    CASE WHEN {parse_digits_sql('price')} IS NULL THEN 'price' END,
    CASE WHEN {parse_digits_sql('total_price')} IS NULL THEN 'total_price' END,
    CASE WHEN address IS NULL THEN 'address' END,
    CASE WHEN {parse_digits_sql('floor_size')} IS NULL THEN 'floor_size' END,
    CASE WHEN {count('number_of_rooms')} IS NULL THEN 'number_of_rooms' END,
    CASE WHEN {count('number_of_bathrooms')} IS NULL THEN 'number_of_bathrooms' END
  ) AS failed_columns FROM raw_listings
) WHERE failed_columns <> ''
"""
