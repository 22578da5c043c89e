"""DuckDB SQL for the market reports."""

from rentfold.plans.refine_sql import (
    COMPLETE_LISTINGS_CTE,
    FLAT_KEYS_SQL,
    FRESH_SILVER_CTE,
    GOLD_CTE,
    NEIGHBORHOOD_EXPR,
    SILVER_COLUMNS_SQL,
    parse_digits_sql,
)

WEEK_START_EXPR = "date_trunc('week', scrape_date)::DATE"
LATEST_DATE_SQL = "(SELECT max(scrape_date) FROM raw_listings)"
FLAT_DATE_WINDOW = f"(PARTITION BY {FLAT_KEYS_SQL} ORDER BY scrape_date)"

PRICE_HISTORY_SQL = f"""
WITH {COMPLETE_LISTINGS_CTE}, daily AS (
  SELECT * FROM complete WHERE address <> ''
  QUALIFY row_number() OVER (PARTITION BY {FLAT_KEYS_SQL}, scrape_date ORDER BY price, total_price) = 1
), changes AS (
  SELECT * FROM daily
  QUALIFY price IS DISTINCT FROM lag(price) OVER {FLAT_DATE_WINDOW}
       OR total_price IS DISTINCT FROM lag(total_price) OVER {FLAT_DATE_WINDOW}
)
SELECT {FLAT_KEYS_SQL}, row_number() OVER {FLAT_DATE_WINDOW}::INTEGER AS version, price, total_price,
       scrape_date AS valid_from, lead(scrape_date) OVER {FLAT_DATE_WINDOW} AS valid_to,
       lag(price) OVER {FLAT_DATE_WINDOW} AS previous_price
FROM changes
"""

SPELLS_SQL = f"""
WITH {COMPLETE_LISTINGS_CTE}, daily AS (
  SELECT {FLAT_KEYS_SQL}, scrape_date, min(price) AS price FROM complete WHERE address <> '' GROUP BY ALL
), gaps AS (
  SELECT *, coalesce(scrape_date - lag(scrape_date) OVER {FLAT_DATE_WINDOW} > 14, true) AS starts FROM daily
), numbered AS (SELECT *, sum(starts::INTEGER) OVER {FLAT_DATE_WINDOW} AS spell FROM gaps)
SELECT {FLAT_KEYS_SQL}, min(scrape_date) AS first_date, max(scrape_date) AS last_date,
       (last_date - first_date)::INTEGER AS days_listed, count(*) AS days_seen,
       arg_min(price, scrape_date) AS first_price, arg_max(price, scrape_date) AS last_price,
       {LATEST_DATE_SQL} - max(scrape_date) <= 14 AS still_open
FROM numbered GROUP BY {FLAT_KEYS_SQL}, spell
"""

SURVIVAL_CURVES_SQL = f"""
WITH spells AS ({SPELLS_SQL}), endings AS (
  SELECT number_of_rooms, days_listed, count(*) AS ended FROM spells WHERE NOT still_open GROUP BY 1, 2
), risks AS (
  SELECT e.*, (SELECT count(*) FROM spells s
               WHERE s.number_of_rooms = e.number_of_rooms AND s.days_listed >= e.days_listed) AS at_risk
  FROM endings e
)
SELECT number_of_rooms, days_listed, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY number_of_rooms ORDER BY days_listed)
         AS still_listed_share
FROM risks
"""

WEEKLY_FLOWS_SQL = f"""
WITH {COMPLETE_LISTINGS_CTE}, seen AS (
  SELECT DISTINCT {FLAT_KEYS_SQL}, {WEEK_START_EXPR} AS week_start, true AS this_week FROM complete WHERE address LIKE '%,%'
), carried AS (SELECT {FLAT_KEYS_SQL}, week_start + 7 AS week_start, true AS last_week FROM seen)
SELECT {NEIGHBORHOOD_EXPR} AS neighborhood, week_start, count(this_week) AS active,
       count(*) FILTER (last_week IS NULL) AS arrived, count(*) FILTER (this_week IS NULL) AS gone
FROM seen FULL JOIN carried USING ({FLAT_KEYS_SQL}, week_start) WHERE week_start <= {LATEST_DATE_SQL} GROUP BY 1, 2
"""

MONTHLY_TREND_SQL = f"""
WITH {COMPLETE_LISTINGS_CTE}, monthly AS (
  SELECT {NEIGHBORHOOD_EXPR} AS neighborhood, month_start, count(*) AS listings,
         median(price) AS median_price, median(price / floor_size) AS median_rent_per_m2
  FROM (SELECT DISTINCT {SILVER_COLUMNS_SQL}, date_trunc('month', scrape_date)::DATE AS month_start
        FROM complete WHERE floor_size > 0 AND address LIKE '%,%')
  GROUP BY 1, 2
)
SELECT m.*, m.median_rent_per_m2 / nullif(p.median_rent_per_m2, 0) AS vs_previous_month
FROM monthly m LEFT JOIN monthly p
  ON p.neighborhood = m.neighborhood AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""

DISTRIBUTION_DRIFT_SQL = f"""
WITH numbers AS (
  SELECT field, {WEEK_START_EXPR} AS week_start, {parse_digits_sql('text')} AS x
  FROM raw_listings UNPIVOT (text FOR field IN (price, total_price, floor_size)) WHERE x IS NOT NULL
), paired AS (
  SELECT *, 1 AS now FROM numbers UNION ALL SELECT field, week_start + 7, x, 0 FROM numbers
), shares AS (
  SELECT field, week_start, sum(now) OVER whole AS n, sum(1 - now) OVER whole AS m,
         sum(now) OVER up AS a, sum(1 - now) OVER up AS b
  FROM paired WINDOW whole AS (PARTITION BY field, week_start), up AS (whole ORDER BY x)
)
SELECT field, week_start, n::BIGINT AS n_values, m::BIGINT AS n_previous,
       max(abs(a / n - b / m)) AS ks_distance
FROM shares WHERE n > 0 AND m > 0 GROUP BY ALL
"""

ACTIVE_PROFILES_SQL = f"""
WITH {FRESH_SILVER_CTE}, {GOLD_CTE}, recent AS (
  SELECT DISTINCT {SILVER_COLUMNS_SQL}, true AS live FROM complete WHERE scrape_date >= {LATEST_DATE_SQL} - 14
)
SELECT neighborhood, count(*) AS listings, count(live) AS live_listings, 1 - count(live) / count(*) AS stale_share,
       avg(total_price) AS avg_total_price, avg(total_price) FILTER (live) AS live_avg_total_price
FROM gold LEFT JOIN recent USING ({SILVER_COLUMNS_SQL}) GROUP BY 1
"""
