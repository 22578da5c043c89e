"""DuckDB SQL for the quality reports."""

from rentfold.plans.refine_sql import (
    COMPLETE_LISTINGS_CTE,
    FRESH_SILVER_CTE,
    GOLD_CTE,
    GOLD_COLUMNS_SQL,
    SILVER_COLUMNS_SQL,
    count,
    parse_digits_sql,
)

FIELD_QUALITY_SQL = f"""
WITH classed AS (
  SELECT scrape_date, field,
         CASE WHEN text IS NULL THEN 'null' WHEN text = '' THEN 'empty'
              WHEN CASE WHEN field = 'address' THEN text LIKE '%,%'
                        WHEN field LIKE 'number%' THEN {count('text')} IS NOT NULL
                        ELSE {parse_digits_sql('text')} IS NOT NULL END THEN 'usable'
              ELSE 'unreadable' END AS class
  FROM raw_listings UNPIVOT INCLUDE NULLS (text FOR field IN ({SILVER_COLUMNS_SQL}))
)
SELECT scrape_date, field, count(*) FILTER (class = 'null') AS n_null,
       count(*) FILTER (class = 'empty') AS n_empty,
       count(*) FILTER (class = 'unreadable') AS n_unreadable,
       count(*) FILTER (class = 'usable') AS n_usable, n_usable / count(*) AS usable_share
FROM classed GROUP BY 1, 2
"""

CONCATENATED_DIGITS_SQL = f"""
WITH texts AS (
  SELECT field, raw_text, regexp_extract(raw_text, '[0-9][0-9.]*') AS amount, count(*) AS n_rows
  FROM raw_listings UNPIVOT (raw_text FOR field IN (price, total_price, floor_size)) GROUP BY ALL
)
SELECT field, raw_text, {parse_digits_sql('amount')} AS first_number, {parse_digits_sql('raw_text')} AS silver_value, n_rows
FROM texts WHERE regexp_replace(raw_text, '[^0-9]', '', 'g') <> replace(amount, '.', '')
"""

LISTING_OBSERVATIONS_SQL = f"""
WITH {COMPLETE_LISTINGS_CTE}
SELECT {SILVER_COLUMNS_SQL}, min(scrape_date) AS first_date, max(scrape_date) AS last_date,
       count(DISTINCT scrape_date) AS days_seen, count(*) AS sightings
FROM complete GROUP BY ALL
"""

STAGE_COUNTS_SQL = f"""
WITH {FRESH_SILVER_CTE}, {GOLD_CTE}, stages(stage_no, stage, n_rows) AS (
  SELECT 1, 'bronze', count(*) FROM raw_listings
  UNION ALL SELECT 2, 'complete', count(*) FROM complete
  UNION ALL SELECT 3, 'silver', count(*) FROM silver
  UNION ALL SELECT 4, 'located', count(*) FROM located
  UNION ALL SELECT 5, 'total_price', count(*) FROM after_total_price
  UNION ALL SELECT 6, 'latitude', count(*) FROM after_latitude
  UNION ALL SELECT 7, 'longitude', count(*) FROM after_longitude
  UNION ALL SELECT 8, 'floor_size', count(*) FROM after_floor_size
)
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_dropped FROM stages
"""

CONTRACT_REPORT_SQL = f"""
WITH counted AS (
  SELECT export_id, column_name, count(*) AS n_rows, count(*) FILTER (text IS NULL) AS n_null,
         count(*) FILTER (CASE WHEN column_name LIKE '%itude' THEN NOT isfinite(text::DOUBLE)
                               ELSE text = '' END) AS n_suspect
  FROM (SELECT export_id, COLUMNS(* EXCLUDE export_id)::VARCHAR FROM gold_exports)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN ({GOLD_COLUMNS_SQL}))
  GROUP BY 1, 2
)
SELECT *, sum(n_null) OVER (PARTITION BY export_id) = 0 AS export_valid FROM counted
"""

EXPORT_CHURN_SQL = f"""
WITH seen AS (SELECT DISTINCT export_id, ({SILVER_COLUMNS_SQL}) AS listing FROM gold_exports),
exports AS (
  SELECT export_id, lag(export_id) OVER (ORDER BY export_id) AS previous_export_id, count(*) AS listings,
         lag(count(*), 1, 0) OVER (ORDER BY export_id) AS previous
  FROM seen GROUP BY export_id
), compared AS (
  SELECT *, (SELECT count(*) FROM seen a JOIN seen b ON a.listing IS NOT DISTINCT FROM b.listing
             WHERE a.export_id = e.export_id AND b.export_id = e.previous_export_id) AS kept
  FROM exports e
)
SELECT export_id, previous_export_id, listings, kept, listings - kept AS added, previous - kept AS removed,
       (listings + previous - 2 * kept) / (listings + previous - kept) AS churn
FROM compared
"""
