"""DuckDB SQL for the crawl reports."""

from rentfold.plans.refine_sql import COMPLETE_LISTINGS_CTE, SILVER_COLUMNS_SQL

PAGE_COVERAGE_SQL = """
WITH planned AS (
  SELECT DISTINCT search_id, scrape_date, page::INTEGER AS page_number, true AS wanted
  FROM stored_pages, range(70) pages(page) WHERE page // 10 = isodow(scrape_date) - 1
), fetched AS (
  SELECT search_id, scrape_date, page_number, count(DISTINCT fetch_id) AS n,
         count(DISTINCT fetch_id) FILTER (http_status = 200 AND html <> '') AS good
  FROM stored_pages GROUP BY ALL
)
SELECT search_id, scrape_date, page_number, coalesce(n, 0) AS fetches,
       coalesce(good, 0) AS good_fetches,
       CASE WHEN wanted IS NULL THEN 'unplanned' WHEN n IS NULL THEN 'missing'
            WHEN good = 0 THEN 'failed' ELSE 'ok' END AS state
FROM planned FULL JOIN fetched USING (search_id, scrape_date, page_number)
"""

DAILY_OVERLAP_SQL = f"""
WITH {COMPLETE_LISTINGS_CTE}, gaps AS (
  SELECT scrape_date, scrape_date - lag(scrape_date) OVER (PARTITION BY {SILVER_COLUMNS_SQL} ORDER BY scrape_date) AS gap
  FROM (SELECT DISTINCT {SILVER_COLUMNS_SQL}, scrape_date FROM complete)
), daily AS (
  SELECT scrape_date, count(*) AS listings, count(*) FILTER (gap IS NULL) AS first_time,
         count(*) FILTER (gap <= 6) AS same_rotation, count(*) FILTER (gap >= 7) AS earlier
  FROM gaps GROUP BY 1
)
SELECT *, sum(first_time) OVER (ORDER BY scrape_date)::BIGINT AS silver_rows FROM daily
"""

FRESHNESS_SQL = """
WITH calendar AS (
  SELECT unnest(generate_series(min(scrape_date), max(scrape_date), INTERVAL 1 DAY))::DATE AS scrape_date
  FROM crawl_runs UNION SELECT scrape_date FROM raw_listings
), delays AS (
  SELECT scrape_date, make_timestamp(epoch_us(landed_at))::DATE - scrape_date AS delay FROM raw_listings
), counted AS (
  SELECT scrape_date,
         (SELECT count(*) FROM crawl_runs r WHERE r.scrape_date = c.scrape_date) AS runs,
         (SELECT count(*) FROM crawl_runs r WHERE r.scrape_date = c.scrape_date AND state <> 'success') AS failed_runs,
         count(delay) AS n_rows, count(*) FILTER (delay > 0) AS late_rows, max(delay)::INTEGER AS longest_delay_days
  FROM calendar c LEFT JOIN delays USING (scrape_date) GROUP BY c.scrape_date
)
SELECT *, CASE WHEN n_rows = 0 THEN if(runs = 0, 'no_run', 'empty') ELSE if(late_rows = 0, 'ok', 'late') END AS state
FROM counted
"""
