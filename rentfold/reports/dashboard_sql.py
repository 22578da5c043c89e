"""DuckDB SQL for the dashboard views."""

from rentfold.plans.refine_sql import GOLD_COLUMNS_SQL, SILVER_COLUMNS_SQL

AVERAGE_EXPRS = """count(*) AS listings, avg(price) AS avg_price, avg(total_price) AS avg_total_price,
avg(floor_size) AS avg_floor_size, avg(number_of_rooms) AS avg_rooms,
avg(number_of_bathrooms) AS avg_bathrooms"""
VALID_LISTING_PREDICATE = "floor_size > 0 AND price > 0 AND total_price >= price"

LISTING_AVERAGES_SQL = (
    f"SELECT neighborhood, {AVERAGE_EXPRS} FROM served_listings GROUP BY 1"
)

LISTINGS_WITH_AVERAGES_SQL = f"""
SELECT {GOLD_COLUMNS_SQL}, a.* EXCLUDE neighborhood
FROM served_listings JOIN ({LISTING_AVERAGES_SQL}) a USING (neighborhood)
"""

FILTER_CUBE_SQL = """
SELECT neighborhood, number_of_rooms, number_of_bathrooms, count(*) AS listings,
       avg(price) AS avg_price, avg(total_price) AS avg_total_price, avg(floor_size) AS avg_floor_size,
       min(total_price) AS min_total_price, max(total_price) AS max_total_price
FROM served_listings GROUP BY CUBE (neighborhood, number_of_rooms, number_of_bathrooms)
HAVING count(*) > 0
"""

PRICE_PERCENTILES_SQL = """
SELECT neighborhood, number_of_rooms, count(*) AS listings,
       quantile_cont(total_price, 0.1) AS p10, quantile_cont(total_price, 0.25) AS p25,
       quantile_cont(total_price, 0.5) AS p50, quantile_cont(total_price, 0.75) AS p75,
       quantile_cont(total_price, 0.9) AS p90
FROM served_listings GROUP BY 1, 2
"""

COST_HISTOGRAM_SQL = """
SELECT *, listings / sum(listings) OVER (PARTITION BY neighborhood) AS share,
       sum(listings) OVER (PARTITION BY neighborhood ORDER BY band_from)
         / sum(listings) OVER (PARTITION BY neighborhood) AS share_within_budget
FROM (SELECT neighborhood, floor(total_price / 500)::BIGINT * 500 AS band_from, count(*) AS listings
      FROM served_listings GROUP BY 1, 2)
"""

COST_RANKING_SQL = f"""
WITH used AS (SELECT * FROM served_listings WHERE {VALID_LISTING_PREDICATE})
SELECT neighborhood, count(*) AS listings, sum(total_price) / sum(floor_size) AS cost_per_m2,
       sum(total_price - price) / sum(total_price) AS fee_share,
       cost_per_m2 / (SELECT sum(total_price) / sum(floor_size) FROM used) AS vs_overall,
       rank() OVER (ORDER BY sum(total_price) / sum(floor_size) DESC) AS cost_rank
FROM used GROUP BY 1
"""

TYPICAL_LISTINGS_SQL = """
WITH middles AS (
  SELECT neighborhood, median(floor_size) AS median_floor_size, median(total_price) AS median_total_price
  FROM served_listings GROUP BY 1
), usual AS (
  SELECT neighborhood, number_of_rooms FROM served_listings GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY neighborhood ORDER BY count(*) DESC, number_of_rooms) = 1
)
SELECT neighborhood, median_floor_size, median_total_price, number_of_rooms AS usual_rooms,
       price, total_price, address, floor_size, number_of_bathrooms
FROM served_listings JOIN usual USING (neighborhood, number_of_rooms) JOIN middles USING (neighborhood)
QUALIFY row_number() OVER (PARTITION BY neighborhood ORDER BY
  abs(floor_size - median_floor_size) * median_total_price
    + abs(total_price - median_total_price) * median_floor_size,
  price, total_price, address, floor_size, number_of_bathrooms) = 1
"""

BEST_VALUE_LISTINGS_SQL = f"""
SELECT neighborhood, row_number() OVER (
         PARTITION BY neighborhood, number_of_rooms
         ORDER BY total_price / floor_size, total_price, price, address, number_of_bathrooms
       )::INTEGER AS value_rank,
       {SILVER_COLUMNS_SQL}, total_price / floor_size AS cost_per_m2
FROM served_listings WHERE {VALID_LISTING_PREDICATE} QUALIFY value_rank <= 10
"""
