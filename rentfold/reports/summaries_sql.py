"""DuckDB SQL for frequent addresses, the only summary report with an exact result."""

FREQUENT_ADDRESSES_SQL = """
SELECT address, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM raw_listings WHERE address IS NOT NULL GROUP BY 1 QUALIFY 1000 * approx_rows >= total_rows
"""
