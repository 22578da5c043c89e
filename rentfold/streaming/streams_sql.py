"""DuckDB reference queries for each stream's expected output after all input has been processed."""

from rentfold.plans.geocoding_sql import RESPONSES_CTE
from rentfold.plans.refine_sql import (
    COMPLETE_LISTINGS_CTE,
    FLAT_KEYS_SQL,
    FRESH_SILVER_CTE,
    LOCATED_CTE,
    NEIGHBORHOOD_EXPR,
    OUTLIER_COLUMNS,
    parse_digits_sql,
)
from rentfold.reports.dashboard_sql import AVERAGE_EXPRS

_OUTLIER_CONDITION = " OR ".join(
    f"""coalesce(abs({name} - (SELECT avg({name}) FROM published))
                 > 3 * (SELECT nullif(stddev_samp({name}), 0) FROM published), false)"""
    for name in OUTLIER_COLUMNS
)

FLAGGED_LISTINGS = f"""
WITH {FRESH_SILVER_CTE}, {LOCATED_CTE},
published AS (SELECT * FROM served_listings WHERE isfinite(latitude) AND isfinite(longitude))
SELECT *, {_OUTLIER_CONDITION} AS is_outlier FROM located
"""

SILVER_PROFILES = f"""
WITH {FRESH_SILVER_CTE}
SELECT {NEIGHBORHOOD_EXPR} AS neighborhood, {AVERAGE_EXPRS} FROM silver WHERE address LIKE '%,%' GROUP BY 1
"""

WEEKLY_RENTS = f"""
WITH priced AS (
  SELECT {NEIGHBORHOOD_EXPR} AS neighborhood, date_trunc('week', scrape_date)::DATE AS week_start,
         {parse_digits_sql('price')} AS rent, make_timestamp(epoch_us(landed_at))::DATE - scrape_date > 7 AS late
  FROM raw_listings WHERE neighborhood IS NOT NULL AND rent IS NOT NULL
)
SELECT neighborhood, week_start, count(*) FILTER (NOT late) AS sightings,
       min(rent) FILTER (NOT late) AS min_price, avg(rent) FILTER (NOT late) AS avg_price,
       max(rent) FILTER (NOT late) AS max_price, count(*) FILTER (late) AS late_sightings
FROM priced GROUP BY 1, 2
"""

CURRENT_FLATS = f"""
WITH {COMPLETE_LISTINGS_CTE}
SELECT {FLAT_KEYS_SQL}, price, total_price, min(scrape_date) OVER flat AS first_date, scrape_date AS last_date,
       min(price) OVER flat AS lowest_price
FROM complete WHERE address <> '' WINDOW flat AS (PARTITION BY {FLAT_KEYS_SQL})
QUALIFY row_number() OVER (flat ORDER BY scrape_date DESC, run_id DESC, price, total_price) = 1
"""

PRICE_DROPS = f"""
WITH {COMPLETE_LISTINGS_CTE}, landings AS (
  SELECT {FLAT_KEYS_SQL}, landed_at, min(price) AS price FROM complete WHERE address <> '' AND price > 0 GROUP BY ALL
)
SELECT *, min(price) OVER (
  PARTITION BY {FLAT_KEYS_SQL} ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS previous_low
FROM landings QUALIFY 100 * price::BIGINT <= 95 * previous_low::BIGINT
"""

FETCH_HEALTH = """
SELECT to_timestamp((floor(epoch_us(fetched_at) / 600000000) - back) * 600) AS window_start,
       count(*) AS fetches,
       count(*) FILTER (coalesce(http_status, 0) <> 200 OR coalesce(html, '') = '') AS failures,
       count(*) FILTER (http_status IN (403, 429)) AS refusals, 2 * failures > fetches AS alarm
FROM (SELECT DISTINCT * FROM stored_pages), range(3) steps(back) GROUP BY 1
"""

GEOCODE_WAITS = f"""
WITH {RESPONSES_CTE}, unknown AS (
  SELECT address, min(landed_at) AS first_landed_at
  FROM raw_listings ANTI JOIN geocode_lookup USING (address) WHERE address <> '' GROUP BY 1
), earliest AS (
  SELECT * FROM answers WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY answered_at, request_id) = 1
)
SELECT address, first_landed_at, request_id, latitude, longitude,
       CASE WHEN answered_at < first_landed_at THEN 0
            ELSE (epoch_us(answered_at) - epoch_us(first_landed_at)) // 1000000 END AS wait_seconds
FROM unknown LEFT JOIN earliest USING (address)
"""
