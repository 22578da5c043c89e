"""DuckDB SQL for the results of the ingest jobs."""

CRAWL_PLAN_SQL = """
SELECT scrape_date, page::INTEGER AS page_number,
       'https://rentals.example/aluguel/?pagina=' || page || '&onde=Porto%20Quel%C3%BAvia' AS url
FROM (SELECT DISTINCT scrape_date FROM crawl_runs), range(70) pages(page)
WHERE page // 10 = isodow(scrape_date) - 1
"""

RUN_OUTCOMES_SQL = """
WITH sized AS (
  SELECT run_id, scrape_date,
         (SELECT count(*) FROM raw_listings l WHERE l.run_id = r.run_id) AS batch_rows
  FROM crawl_runs r
), final AS (
  SELECT scrape_date, max(run_id) AS last_run, arg_max(batch_rows, run_id) AS stored
  FROM sized WHERE batch_rows > 0 GROUP BY 1
)
SELECT run_id, scrape_date, batch_rows,
       CASE WHEN batch_rows = 0 THEN 'refused' WHEN run_id = last_run THEN 'current'
            ELSE 'replaced' END AS outcome,
       coalesce(stored, 0) AS snapshot_rows
FROM sized LEFT JOIN final USING (scrape_date)
"""
