"""DuckDB SQL for the address reports."""

from rentfold.plans.geocoding_sql import RESPONSES_CTE
from rentfold.plans.refine_sql import (
    COMPLETE_LISTINGS_CTE,
    FIRST_CANDIDATES_CTE,
    NEIGHBORHOOD_EXPR,
    SILVER_COLUMNS_SQL,
)


def trim_sql(expr: str) -> str:
    whitespace = r"[\t-\r\x85\pZ]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def haversine_sql(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    return f"""(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)))))"""


VALID_COORDINATES_PREDICATE = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)

RESPONSE_FIRST_CANDIDATES_SQL = f"""
WITH {RESPONSES_CTE} SELECT request_id, address, status, candidates, latitude, longitude FROM answers
"""

LISTING_LOCATIONS_SQL = f"""
WITH {FIRST_CANDIDATES_CTE}
SELECT {SILVER_COLUMNS_SQL}, latitude, longitude, {NEIGHBORHOOD_EXPR} AS neighborhood,
       CASE WHEN address NOT IN (SELECT address FROM geocode_lookup) THEN 'unknown'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
            ELSE 'located' END AS lookup_state
FROM silver_archive LEFT JOIN first_candidates USING (address)
"""

GEOCODING_BACKLOG_SQL = f"""
WITH {COMPLETE_LISTINGS_CTE}, {FIRST_CANDIDATES_CTE}, waiting AS (
  SELECT address, count(DISTINCT ({SILVER_COLUMNS_SQL})) AS listings, min(scrape_date) AS first_date
  FROM complete WHERE address <> '' GROUP BY 1
), calls AS (
  SELECT address, count(DISTINCT request_id) AS n, max(answered_at) AS last_attempt_at
  FROM geocoder_answers GROUP BY 1
)
SELECT address,
       CASE WHEN address IN (SELECT address FROM geocode_lookup) THEN 'no_coordinates'
            ELSE 'unknown' END AS reason,
       listings, first_date, coalesce(n, 0) AS attempts, last_attempt_at
FROM waiting LEFT JOIN first_candidates USING (address) LEFT JOIN calls USING (address)
WHERE latitude IS NULL OR longitude IS NULL
"""

MISPLACED_SITES_SQL = f"""
WITH sites AS (
  SELECT address, latitude, longitude, count(*) AS listings,
         array_to_string(string_split(address, ',')[-2:], ',') AS locality
  FROM served_listings WHERE {VALID_COORDINATES_PREDICATE} AND len(string_split(address, ',')) > 2 GROUP BY ALL
), centers AS (
  SELECT locality, median(latitude) AS center_latitude, median(longitude) AS center_longitude
  FROM sites GROUP BY 1 HAVING count(*) >= 3
)
SELECT address, latitude, longitude, locality, center_latitude, center_longitude,
       {haversine_sql('latitude', 'longitude', 'center_latitude', 'center_longitude')} / 1000 AS distance_km,
       listings
FROM sites JOIN centers USING (locality) WHERE distance_km > 3
"""

REPARSED_NEIGHBORHOODS_SQL = f"""
WITH split AS (
  SELECT address, count(*) AS listings, {NEIGHBORHOOD_EXPR} AS gold_neighborhood,
         CASE WHEN len(string_split(address, ',')) > 2 THEN string_split(address, ',') END AS parts
  FROM silver_archive GROUP BY address
)
SELECT address, {trim_sql("array_to_string(parts[:-3], ',')")} AS street,
       {trim_sql('parts[-2]')} AS neighborhood, {trim_sql('parts[-1]')} AS town, gold_neighborhood,
       coalesce(neighborhood <> {trim_sql('gold_neighborhood')}, false) AS repaired, listings
FROM split
"""
