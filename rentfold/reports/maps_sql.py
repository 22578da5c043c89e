"""DuckDB SQL for the map reports. Compares all pairs within a latitude band, so it only suits small datasets."""

from rentfold.plans.refine_sql import SILVER_COLUMNS_SQL
from rentfold.reports.addresses_sql import VALID_COORDINATES_PREDICATE, haversine_sql

DISTANCE_EXPR = haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")
LATITUDE_BAND_PREDICATE = "b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01"

MAP_GRID_SQL = f"""
WITH placed AS (
  SELECT *, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
         floor(longitude * cells_per_degree)::INTEGER AS cell_x
  FROM served_listings, (VALUES (10), (100), (1000)) zooms(cells_per_degree) WHERE {VALID_COORDINATES_PREDICATE}
), named AS (
  SELECT *, count(*) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, neighborhood) AS n FROM placed
)
SELECT cells_per_degree, cell_y, cell_x, count(*) AS listings, avg(total_price) AS avg_total_price,
       sum(price) FILTER (floor_size > 0) / sum(floor_size) FILTER (floor_size > 0) AS rent_per_m2,
       first(neighborhood ORDER BY n DESC, neighborhood) AS main_neighborhood
FROM named GROUP BY 1, 2, 3
"""

NEARBY_RENTS_SQL = f"""
WITH points AS (
  SELECT latitude, longitude, count(*) AS listings, sum(price) AS rent, sum(floor_size) AS area
  FROM served_listings WHERE floor_size > 0 AND {VALID_COORDINATES_PREDICATE} GROUP BY 1, 2
), nearby AS (
  SELECT a.latitude, a.longitude, sum(b.listings) AS n, sum(b.rent) / sum(b.area) AS nearby_rent_per_m2
  FROM points a JOIN points b ON {LATITUDE_BAND_PREDICATE}
  WHERE (a.latitude <> b.latitude OR a.longitude <> b.longitude) AND {DISTANCE_EXPR} <= 500 GROUP BY 1, 2
)
SELECT latitude, longitude, listings, rent / area AS rent_per_m2,
       coalesce(n, 0)::BIGINT AS nearby_listings, nearby_rent_per_m2
FROM points LEFT JOIN nearby USING (latitude, longitude)
"""

COMPARABLES_SQL = f"""
WITH placed AS (SELECT * FROM served_listings WHERE {VALID_COORDINATES_PREDICATE}),
kinds AS (SELECT DISTINCT latitude, longitude, number_of_rooms, floor_size FROM placed),
nearest AS (
  SELECT a.*, b.price, {DISTANCE_EXPR} AS distance
  FROM kinds a JOIN placed b ON a.number_of_rooms = b.number_of_rooms AND {LATITUDE_BAND_PREDICATE}
  WHERE (a.latitude <> b.latitude OR a.longitude <> b.longitude)
    AND 10 * abs(a.floor_size::BIGINT - b.floor_size) <= a.floor_size AND distance <= 1000
  QUALIFY row_number() OVER (
    PARTITION BY a.latitude, a.longitude, a.number_of_rooms, a.floor_size ORDER BY distance, b.price) <= 5
), appraisals AS (
  SELECT latitude, longitude, number_of_rooms, floor_size, count(*) AS n,
         avg(price) AS comparable_price, max(distance) AS farthest_m
  FROM nearest GROUP BY ALL
)
SELECT {SILVER_COLUMNS_SQL}, coalesce(n, 0)::INTEGER AS comparables, comparable_price, farthest_m
FROM placed LEFT JOIN appraisals USING (latitude, longitude, number_of_rooms, floor_size)
"""

HOTSPOTS_SQL = f"""
WITH RECURSIVE points AS (
  SELECT latitude, longitude, count(*) AS listings, row_number() OVER (ORDER BY latitude, longitude) AS id
  FROM served_listings WHERE {VALID_COORDINATES_PREDICATE} GROUP BY 1, 2
), close AS (
  SELECT a.id, b.id AS other, b.listings, {DISTANCE_EXPR} AS distance
  FROM points a JOIN points b ON {LATITUDE_BAND_PREDICATE} WHERE distance <= 150
), cores AS (SELECT id FROM close GROUP BY 1 HAVING sum(listings) >= 25),
to_core AS (SELECT * FROM close WHERE other IN (FROM cores)),
links AS (SELECT id, other FROM to_core WHERE id IN (FROM cores)),
reach(id, other) AS (
  SELECT id, id FROM links GROUP BY 1 HAVING id = min(other)
  UNION SELECT links.other, reach.other FROM reach JOIN links USING (id) WHERE links.other > reach.other
), labels AS (SELECT id AS anchor, min(other) AS hotspot FROM reach GROUP BY 1),
anchors AS (SELECT id, first(other ORDER BY other <> id, distance, other) AS anchor FROM to_core GROUP BY 1)
SELECT p.latitude, p.longitude, p.listings,
       CASE WHEN anchor = p.id THEN 'core' WHEN anchor IS NULL THEN 'noise' ELSE 'border' END AS point_role,
       h.latitude AS hotspot_latitude, h.longitude AS hotspot_longitude,
       CASE WHEN hotspot IS NOT NULL THEN sum(p.listings) OVER (PARTITION BY hotspot) END::BIGINT
         AS hotspot_listings
FROM points p LEFT JOIN anchors USING (id) LEFT JOIN labels USING (anchor)
LEFT JOIN points h ON h.id = hotspot
"""
