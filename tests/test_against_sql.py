"""Check every query that has a SQL equivalent against DuckDB's result on the same tables."""

import pytest

from rentfold.plans import (
    geocoding,
    geocoding_sql,
    ingest,
    ingest_sql,
    merges,
    merges_sql,
    refine,
    refine_sql,
)
from rentfold.reports import (
    addresses,
    addresses_sql,
    crawl,
    crawl_sql,
    dashboard,
    dashboard_sql,
    maps,
    maps_sql,
    market,
    market_sql,
    quality,
    quality_sql,
    screening,
    screening_sql,
    summaries,
    summaries_sql,
)
from rentfold.streaming import flats, listings, pages, streams_sql, waits
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    ingest.crawl_plan: ingest_sql.CRAWL_PLAN_SQL,
    ingest.bronze_daily_write: ingest_sql.RUN_OUTCOMES_SQL,
    refine.bronze_to_silver: refine_sql.SILVER_LISTINGS_SQL,
    refine.silver_to_gold: refine_sql.GOLD_FROM_ARCHIVE_SQL,
    refine.publish_gold: refine_sql.LATEST_VALID_EXPORT_SQL,
    refine.refine_and_publish: refine_sql.GOLD_FROM_BRONZE_SQL,
    refine.bronze_quarantine: refine_sql.QUARANTINED_ROWS_SQL,
    merges.silver_merge: merges_sql.MERGED_SILVER_SQL,
    merges.silver_rerun_retraction: merges_sql.SUPPORTING_SNAPSHOTS_SQL,
    merges.serving_table_sync: merges_sql.SERVING_CHANGES_SQL,
    geocoding.geocode_lookup_upsert: geocoding_sql.MERGED_LOOKUP_SQL,
    crawl.crawl_coverage: crawl_sql.PAGE_COVERAGE_SQL,
    crawl.crawl_overlap: crawl_sql.DAILY_OVERLAP_SQL,
    crawl.bronze_freshness: crawl_sql.FRESHNESS_SQL,
    quality.field_quality_daily: quality_sql.FIELD_QUALITY_SQL,
    quality.digit_merge_audit: quality_sql.CONCATENATED_DIGITS_SQL,
    quality.listing_sightings: quality_sql.LISTING_OBSERVATIONS_SQL,
    quality.layer_row_counts: quality_sql.STAGE_COUNTS_SQL,
    quality.serving_contract_report: quality_sql.CONTRACT_REPORT_SQL,
    quality.gold_export_churn: quality_sql.EXPORT_CHURN_SQL,
    screening.column_stats: screening_sql.COLUMN_PROFILE_SQL,
    screening.zscore_filter: screening_sql.FILTERED_SERVED_LISTINGS_SQL,
    screening.outlier_audit: screening_sql.OUTLIER_LISTINGS_SQL,
    screening.neighborhood_outliers: screening_sql.LOCAL_OUTLIERS_SQL,
    addresses.geocode_first_candidate: addresses_sql.RESPONSE_FIRST_CANDIDATES_SQL,
    addresses.geocode_join: addresses_sql.LISTING_LOCATIONS_SQL,
    addresses.geocode_backlog: addresses_sql.GEOCODING_BACKLOG_SQL,
    addresses.geocode_misplacements: addresses_sql.MISPLACED_SITES_SQL,
    addresses.neighborhood_repair: addresses_sql.REPARSED_NEIGHBORHOODS_SQL,
    dashboard.neighborhood_profile: dashboard_sql.LISTING_AVERAGES_SQL,
    dashboard.neighborhood_detail: dashboard_sql.LISTINGS_WITH_AVERAGES_SQL,
    dashboard.dashboard_cube: dashboard_sql.FILTER_CUBE_SQL,
    dashboard.rent_percentiles: dashboard_sql.PRICE_PERCENTILES_SQL,
    dashboard.rent_histogram: dashboard_sql.COST_HISTOGRAM_SQL,
    dashboard.neighborhood_ranking: dashboard_sql.COST_RANKING_SQL,
    dashboard.typical_apartment: dashboard_sql.TYPICAL_LISTINGS_SQL,
    dashboard.best_value_listings: dashboard_sql.BEST_VALUE_LISTINGS_SQL,
    maps.rent_map_grid: maps_sql.MAP_GRID_SQL,
    maps.nearby_rent_benchmark: maps_sql.NEARBY_RENTS_SQL,
    maps.comparable_listings: maps_sql.COMPARABLES_SQL,
    maps.rental_hotspots: maps_sql.HOTSPOTS_SQL,
    market.flat_price_history: market_sql.PRICE_HISTORY_SQL,
    market.listing_spells: market_sql.SPELLS_SQL,
    market.time_on_market_curve: market_sql.SURVIVAL_CURVES_SQL,
    market.weekly_market_flows: market_sql.WEEKLY_FLOWS_SQL,
    market.monthly_rent_trend: market_sql.MONTHLY_TREND_SQL,
    market.rent_distribution_drift: market_sql.DISTRIBUTION_DRIFT_SQL,
    market.live_neighborhood_profile: market_sql.ACTIVE_PROFILES_SQL,
    summaries.frequent_addresses: summaries_sql.FREQUENT_ADDRESSES_SQL,
    listings.silver_incremental: refine_sql.SILVER_LISTINGS_SQL,
    listings.stream_located_listings: streams_sql.FLAGGED_LISTINGS,
    listings.stream_neighborhood_profile: streams_sql.SILVER_PROFILES,
    listings.stream_weekly_rents: streams_sql.WEEKLY_RENTS,
    flats.stream_current_flats: streams_sql.CURRENT_FLATS,
    flats.stream_price_drop_alerts: streams_sql.PRICE_DROPS,
    pages.stream_fetch_health: streams_sql.FETCH_HEALTH,
    waits.stream_geocode_wait: streams_sql.GEOCODE_WAITS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
