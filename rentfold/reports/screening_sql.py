"""DuckDB SQL for the outlier screening reports."""

from rentfold.plans.refine_sql import (
    ARCHIVED_SILVER_CTE,
    GOLD_CTE,
    OUTLIER_COLUMNS,
    SILVER_COLUMNS_SQL,
    build_outlier_ctes,
)

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS min_value, max(x) AS max_value,
           count(*) FILTER (sd > 0 AND abs(x - m) > 3 * sd) AS beyond_3_sd
    FROM (SELECT {name} AS x, avg({name}) OVER () AS m, stddev_samp({name}) OVER () AS sd
          FROM silver_archive)
    """
    for name in (
        "price",
        "total_price",
        "floor_size",
        "number_of_rooms",
        "number_of_bathrooms",
    )
)

FILTERED_SERVED_LISTINGS_SQL = f"""
WITH {build_outlier_ctes('served_listings', 'price', 'number_of_rooms', 'number_of_bathrooms')}
SELECT * FROM after_number_of_bathrooms
"""

OUTLIER_LISTINGS_SQL = f"WITH {ARCHIVED_SILVER_CTE}, {GOLD_CTE} " + " UNION ALL ".join(
    f"""
    SELECT {SILVER_COLUMNS_SQL}, '{name}' AS removed_by, {name}::DOUBLE AS screened_value, mean, stddev,
           ({name} - mean) / nullif(stddev, 0) AS z_score
    FROM measured_{name} ANTI JOIN after_{name} USING ({SILVER_COLUMNS_SQL})
    """ for name in OUTLIER_COLUMNS
)

LOCAL_OUTLIERS_SQL = f"""
WITH rents AS (
  SELECT {SILVER_COLUMNS_SQL}, neighborhood, price / floor_size AS rent_per_m2,
         median(price / floor_size) OVER (PARTITION BY neighborhood) AS median_rent_per_m2
  FROM served_listings WHERE floor_size > 0
), scored AS (
  SELECT *, (rent_per_m2 - median_rent_per_m2) / nullif(
    1.4826 * median(abs(rent_per_m2 - median_rent_per_m2)) OVER (PARTITION BY neighborhood), 0
  ) AS robust_z FROM rents
)
SELECT * FROM scored WHERE abs(robust_z) > 3
"""
