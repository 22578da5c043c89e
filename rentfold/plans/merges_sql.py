"""DuckDB SQL for the results of the merge jobs."""

from rentfold.plans.refine_sql import (
    ARCHIVED_SILVER_CTE,
    COMPLETE_LISTINGS_CTE,
    GOLD_CTE,
    SILVER_COLUMNS_SQL,
)

MERGED_SILVER_SQL = f"""
WITH {COMPLETE_LISTINGS_CTE}
SELECT {SILVER_COLUMNS_SQL}, NULL::DATE AS added_on FROM silver_archive
UNION ALL
SELECT {SILVER_COLUMNS_SQL}, min(scrape_date) FROM complete ANTI JOIN silver_archive USING ({SILVER_COLUMNS_SQL}) GROUP BY ALL
"""

SUPPORTING_SNAPSHOTS_SQL = f"""
WITH {COMPLETE_LISTINGS_CTE}, last_runs AS (SELECT scrape_date, max(run_id) AS last FROM raw_listings GROUP BY 1)
SELECT {SILVER_COLUMNS_SQL}, count(DISTINCT scrape_date) FILTER (run_id = last) AS current_days,
       NOT bool_or(run_id = last) AS retracted
FROM complete JOIN last_runs USING (scrape_date) GROUP BY {SILVER_COLUMNS_SQL}
"""

SERVING_CHANGES_SQL = f"""
WITH {ARCHIVED_SILVER_CTE}, {GOLD_CTE}
SELECT CASE WHEN s.neighborhood IS NULL THEN 'insert' WHEN g.neighborhood IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       {SILVER_COLUMNS_SQL}, g.latitude, g.longitude, g.neighborhood,
       s.latitude AS old_latitude, s.longitude AS old_longitude
FROM gold g FULL JOIN served_listings s USING ({SILVER_COLUMNS_SQL})
WHERE g.latitude IS DISTINCT FROM s.latitude OR g.longitude IS DISTINCT FROM s.longitude
   OR g.neighborhood IS DISTINCT FROM s.neighborhood
"""
