"""Tests that physical plans keep the optimizations needed to scale: pruning, native operators and partial aggregation."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, md5

from rentfold.operators import address_matching, edit_distance
from rentfold.operators.cleaning import to_silver
from rentfold.operators.edit_distance import near_matches
from rentfold.operators.geocoding import get_located_listings
from rentfold.operators.outliers import remove_outliers
from rentfold.reports import dashboard, extraction, market, quality
from rentfold.schemas import LISTING_COLUMNS
from rentfold.sources.bronze import read_snapshots, write_snapshots
from rentfold.sources.tables import read_table
from tests.rows import make_date, make_df

PYTHON_OPERATOR_PATTERN = re.compile("EvalPython|MapInArrow|InPandas")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_silver_shuffles_once_and_parses_once_without_python_udfs(table, plan_of):
    plan = plan_of(to_silver(table("raw_listings")))
    assert get_scanned_columns(plan) == [set(LISTING_COLUMNS)]
    assert count_shuffles(plan) == 1
    assert plan.count("regexp_replace(price") == 1
    assert not PYTHON_OPERATOR_PATTERN.search(plan)


def test_geocoding_uses_native_equi_join(table, plan_of):
    plan = plan_of(
        get_located_listings(table("silver_archive"), table("geocode_lookup"))
    )
    assert not PYTHON_OPERATOR_PATTERN.search(plan)
    assert not re.search("Cartesian|NestedLoop|Window", plan)


def test_address_matching_does_not_broadcast(table, plan_of, monkeypatch):
    plans = []
    original_staged = address_matching.staged

    def record_plan_and_stage(df: DataFrame) -> DataFrame:
        plans.append(plan_of(df))
        return original_staged(df)

    monkeypatch.setattr(address_matching, "staged", record_plan_and_stage)
    plans.append(
        plan_of(
            address_matching.match_addresses(
                table("silver_archive"), table("geocode_lookup")
            )
        )
    )
    assert "Broadcast" not in "".join(plans)


def test_near_matches_does_not_broadcast_text_segments(spark, plan_of):
    streets_df = make_df(
        spark, [("Vila B", f"Rua {n}") for n in range(20)], "scope string, text string"
    )
    plan = plan_of(near_matches(streets_df, streets_df, bucket_limit=1))
    assert "Generate" in plan
    assert set(re.findall(r"(\w+Join) Inner", plan)) == {"SortMergeJoin"}


def test_fuzzy_matching_in_large_locality_does_not_broadcast_streets(
    spark, plan_of, monkeypatch
):
    # Synthetic data with enough streets in one locality to trigger segment-based matching.
    lookup_df = spark.range(1000).select(
        concat(md5(col("id").cast("string")), lit(", Vila B")).alias("address")
    )
    misspelled_df = lookup_df.select(concat(lit("x"), "address").alias("address"))
    plans = []
    original_staged = address_matching.staged

    def record_plan_and_stage(df: DataFrame) -> DataFrame:
        plans.append(plan_of(df))
        return original_staged(df)

    for module in (address_matching, edit_distance):
        monkeypatch.setattr(module, "staged", record_plan_and_stage)
    matches_df = record_plan_and_stage(
        address_matching.find_fuzzy_matches(misspelled_df, lookup_df)
    )
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", "".join(plans)
    )
    assert set(re.findall(r"(\w+)#", " ".join(broadcast_inputs))) == {"bucket"}
    assert (
        matches_df.count()
        == matches_df.where(
            "address = concat('x', matched_address) AND edits = 1"
        ).count()
        == 1000
    )


def test_pages_are_not_parsed_in_large_arrow_batches(table, plan_of):
    plan = plan_of(
        extraction.extract_page_cards(
            table("stored_pages"), extraction.LISTING_CARDS, "fetch_id"
        )
    )
    assert "BatchEvalPython" in plan
    assert not re.search("Arrow|InPandas", plan)


def test_outlier_filters_are_pushed_down_to_parquet(table, plan_of):
    plan = plan_of(
        remove_outliers(
            table("geocode_lookup").dropna().where("abs(latitude) < 90"), ["latitude"]
        )
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(latitude", plan)
    assert count_shuffles(plan) == 0


def test_date_filter_prunes_snapshot_partitions(spark, table, plan_of, tmp_path):
    write_snapshots(table("raw_listings"), str(tmp_path))
    plan = plan_of(
        read_snapshots(spark, str(tmp_path)).where(col("scrape_date") == make_date(1))
    )
    assert re.search(r"PartitionFilters: .*scrape_date#\d+ = 2024-01-02", plan)


def test_neighborhood_filter_is_pushed_down(spark, awkward_dir, plan_of):
    plan = plan_of(dashboard.neighborhood_detail(spark, awkward_dir, " Vila D"))
    assert (
        plan.count("EqualTo(neighborhood, Vila D)")
        == len(get_scanned_columns(plan))
        == 2
    )


@pytest.mark.parametrize(
    "query", [dashboard.best_value_listings, dashboard.dashboard_sample]
)
def test_top_k_queries_apply_partial_limit_before_shuffle(
    spark, awkward_dir, plan_of, query
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(query(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (dashboard.rent_histogram, {"neighborhood", "total_price"}),
        (extraction.extract_cards, {"fetch_id", "html"}),
        (quality.digit_merge_audit, {"price", "total_price", "floor_size"}),
        (
            lambda spark, data_dir: market.count_weekly_values(
                read_table(spark, data_dir, "raw_listings")
            ),
            {"scrape_date", "price", "total_price", "floor_size"},
        ),
    ],
)
def test_reports_prune_unused_columns(spark, awkward_dir, plan_of, query, columns):
    assert (
        set.union(*get_scanned_columns(plan_of(query(spark, awkward_dir)))) == columns
    )
