"""Tests that streaming output is unaffected by batch boundaries, restarts and replayed batches."""

import os
import re
from pathlib import Path
from random import Random

import pytest

from rentfold.plans import refine_sql
from rentfold.plans.refine import rebuild_silver
from rentfold.schemas import RAW_LISTINGS_SCHEMA, TABLE_SCHEMAS
from rentfold.sources.tables import read_table
from rentfold.streaming import flats, listings, pages, streams_sql, waits
from rentfold.streaming.runner import StreamFolder, read_parquet_stream, stream_table
from tests import brute_force
from tests.awkward import EDGE_CASE_TABLES
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import read_data_files, stop_in_swap
from tests.rows import (
    DEFAULT_ADDRESS,
    card,
    make_date,
    make_df,
    make_timestamp,
    page,
    make_raw_listing,
    write_rows,
)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture
def folder(spark, tmp_path) -> StreamFolder:
    return StreamFolder(spark, str(tmp_path / "job"))


def make_shuffled_batches(table_name: str, redeliver: bool = True) -> list[list[tuple]]:
    rows = Random(10).sample(
        EDGE_CASE_TABLES[table_name], len(EDGE_CASE_TABLES[table_name])
    )
    return [rows[0::3], rows[1::3], rows[2::3] + (rows[:9] if redeliver else [])]


def delete_last_commit(folder: StreamFolder) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(folder.root).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()


def run_with_restart(folder: StreamFolder, job, **batches_by_table: list[list[tuple]]):
    """Run a job on two batches per table, simulate a crash, then add the third batch and restart."""
    input_dir = Path(folder.root).with_name("inbox")

    def run_batches(*batch_ids: int):
        for name, batches in batches_by_table.items():
            for batch_id in batch_ids:
                path = write_rows(
                    input_dir / name / f"{batch_id}.parquet",
                    batches[batch_id],
                    TABLE_SCHEMAS[name],
                )
                os.utime(path, (1_700_000_000 + batch_id,) * 2)
        return job(
            *(
                read_parquet_stream(
                    folder.spark, str(input_dir / name), TABLE_SCHEMAS[name], 1
                )
                for name in batches_by_table
            ),
            folder,
        )

    run_batches(0, 1)
    delete_last_commit(folder)
    return run_batches(2)


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (listings.append_silver, "raw_listings", refine_sql.SILVER_LISTINGS_SQL),
        (listings.update_profiles, "raw_listings", streams_sql.SILVER_PROFILES),
        (flats.update_current_flats, "raw_listings", streams_sql.CURRENT_FLATS),
        (pages.update_fetch_health, "stored_pages", streams_sql.FETCH_HEALTH),
    ],
    ids=["silver", "profiles", "flats", "health"],
)
def test_output_is_independent_of_order_batching_and_restarts(
    folder, awkward_dir, job, table, sql
):
    assert_matches_sql(
        run_with_restart(folder, job, **{table: make_shuffled_batches(table)}),
        sql,
        awkward_dir,
    )


def test_geocoded_listings_are_appended_exactly_once(spark, folder, awkward_dir):
    lookup_df, served_df = (
        read_table(spark, awkward_dir, name)
        for name in ("geocode_lookup", "served_listings")
    )
    geocoded_df = run_with_restart(
        folder,
        lambda bronze_df, folder: listings.append_geocoded_listings(
            bronze_df, lookup_df, served_df, folder
        ),
        raw_listings=make_shuffled_batches("raw_listings"),
    )
    assert_matches_sql(geocoded_df, streams_sql.FLAGGED_LISTINGS, awkward_dir)


def test_weekly_rents_count_each_row_once_and_quarantine_late_rows(folder, awkward_dir):
    batches = make_shuffled_batches("raw_listings", redeliver=False)
    weekly_df = run_with_restart(
        folder, listings.update_weekly_rents, raw_listings=batches
    )
    assert_matches_sql(weekly_df, streams_sql.WEEKLY_RENTS, awkward_dir)
    late_rows = [
        row
        for row in EDGE_CASE_TABLES["raw_listings"]
        if (row[2].date() - row[1]).days > 7
    ]
    assert late_rows
    assert_same_rows(folder.read("late", RAW_LISTINGS_SCHEMA), late_rows)


def test_price_drops_track_lowest_price_across_batches(folder, awkward_dir):
    rows = EDGE_CASE_TABLES["raw_listings"]
    rows_by_batch = brute_force.group_by_key(
        rows, lambda row: (row[2].month > 1) + (row[2].month > 2)
    )
    batches = [rows_by_batch[0], rows_by_batch[1], rows_by_batch[2] + rows_by_batch[0]]
    alerts_df = run_with_restart(folder, flats.append_price_drops, raw_listings=batches)
    assert_matches_sql(alerts_df, streams_sql.PRICE_DROPS, awkward_dir)


def test_price_drop_uses_previous_low_even_if_it_raised_no_alert(folder):
    batches = [
        [make_raw_listing(2000), make_raw_listing(1950, on=1)],
        [make_raw_listing(1853, on=2)],
        [make_raw_listing(1760, on=3)],
    ]
    alerts_df = run_with_restart(folder, flats.append_price_drops, raw_listings=batches)
    assert_same_rows(alerts_df.select("price", "previous_low"), [(1760, 1853)])


@pytest.mark.parametrize("percent", [1, 5, 25])
def test_detects_price_drops_in_long_price_histories(spark, percent):
    rng = Random(11)
    offers = [
        (
            size,
            make_timestamp(step // 2),
            max(1, int(1e9 * 0.993**step * rng.uniform(1, 2))),
        )
        for size in (50, 60)
        for step in range(3200)
    ]
    previous_lows = {60: 1_000_000}
    expected = []
    for size, rows in brute_force.group_by_key(offers, lambda row: row[0]).items():
        low = previous_lows.get(size)
        for landed_at, tied_rows in brute_force.group_by_key(
            rows, lambda row: row[1]
        ).items():
            price = min(row[2] for row in tied_rows)
            if low and 100 * price <= (100 - percent) * low:
                expected.append((DEFAULT_ADDRESS, size, 2, 1, landed_at, price, low))
            low = min(low or price, price)

    offers += [(size, None, low) for size, low in previous_lows.items()]
    rows = make_df(
        spark,
        [
            (DEFAULT_ADDRESS, size, 2, 1, landed_at, price, None)
            for size, landed_at, price in offers
        ],
        flats.ALERTS,
    )
    assert expected
    assert_same_rows(
        flats.detect_price_drops(rows.drop("previous_low"), percent), expected
    )


def test_geocoder_answers_join_listings_regardless_of_arrival_order(
    spark, folder, awkward_dir
):
    lookup_df = read_table(spark, awkward_dir, "geocode_lookup")
    waits_df = run_with_restart(
        folder,
        lambda bronze_df, answers_df, folder: waits.update_waits(
            bronze_df, answers_df, lookup_df, folder
        ),
        raw_listings=make_shuffled_batches("raw_listings"),
        geocoder_answers=make_shuffled_batches("geocoder_answers"),
    )
    assert_matches_sql(waits_df, streams_sql.GEOCODE_WAITS, awkward_dir)


def expected_streamed_cards(data_dir: str) -> list[tuple]:
    return [
        (fetch_id, fetched_at, scrape_date, *fields)
        for fetch_id, _, scrape_date, fetched_at, *fields in brute_force.extract_planned_cards(
            data_dir
        )
    ]


def test_streamed_bronze_matches_brute_force(spark, data_dir):
    assert_same_rows(
        pages.stream_pages_to_bronze(spark, data_dir), expected_streamed_cards(data_dir)
    )


def test_streamed_bronze_ingests_each_page_exactly_once(folder, awkward_dir):
    bronze_df = run_with_restart(
        folder, pages.append_bronze, stored_pages=make_shuffled_batches("stored_pages")
    )
    assert_same_rows(bronze_df, expected_streamed_cards(awkward_dir))
    assert Path(folder.path("bronze"), "scrape_date=2024-01-01").is_dir()


def test_page_stream_resumes_after_compaction_and_crashes(spark, folder, tmp_path):
    bronze_path = folder.path("bronze")

    def ingest_batch(name: str, *fetches: tuple[int, int]):
        page_rows = [
            page(fetch_id, card(100 * fetch_id) * 2, on=day)
            for fetch_id, day in fetches
        ]
        write_rows(
            tmp_path / "inbox" / f"{name}.parquet",
            page_rows,
            TABLE_SCHEMAS["stored_pages"],
        )
        return pages.append_bronze(
            read_parquet_stream(
                spark, str(tmp_path / "inbox"), TABLE_SCHEMAS["stored_pages"]
            ),
            folder,
        )

    ingest_batch("first", (1, 0), (2, 1))
    ingest_batch("second", (3, 0))
    untouched_files = {
        name: data
        for name, data in read_data_files(bronze_path).items()
        if str(make_date(1)) in name
    }
    assert pages.consolidate_bronze(spark, bronze_path) == [make_date(0)]

    delete_last_commit(folder)
    with stop_in_swap(after_moves=1):
        ingest_batch("late", (1, 0), (4, 0), (5, 2))
    ingest_batch("again", (3, 0), (5, 2))
    with stop_in_swap(after_moves=1):
        pages.consolidate_bronze(spark, bronze_path)
    assert rebuild_silver(spark, bronze_path, str(tmp_path / "silver")) == 5

    assert pages.consolidate_bronze(spark, bronze_path) == []
    assert untouched_files.items() <= read_data_files(bronze_path).items()
    summary_df = pages.summarize_streamed_bronze(spark.read.parquet(bronze_path))
    assert_same_rows(
        summary_df.drop("checksum"),
        [(make_date(0), 6, 3, 1), (make_date(1), 2, 1, 1), (make_date(2), 2, 1, 1)],
    )


def test_stream_leaves_session_config_unchanged(spark, awkward_dir):
    original_conf = spark.conf.getAll
    pages.stream_fetch_health(spark, awkward_dir)
    assert spark.conf.getAll == original_conf


def test_streamed_bronze_does_not_shuffle_html_and_writes_one_file_per_date(
    spark, folder, configure, awkward_dir, capsys
):
    configure("spark.sql.shuffle.partitions", "8")
    pages.append_bronze(stream_table(spark, awkward_dir, "stored_pages"), folder)
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in Path(folder.path("bronze")).glob("scrape_date=*")
    } == {1}
    pages.extract_streamed_cards(
        stream_table(spark, awkward_dir, "stored_pages"), 1
    ).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any("html" in columns for columns in shuffle_inputs)


def test_geocode_waits_store_only_addresses_missing_from_lookup(
    spark, folder, tmp_path
):
    write_rows(
        tmp_path / "rows" / "0.parquet",
        [make_raw_listing(), make_raw_listing(address="new")],
        RAW_LISTINGS_SCHEMA,
    )
    write_rows(
        tmp_path / "answers" / "0.parquet", [], TABLE_SCHEMAS["geocoder_answers"]
    )
    streams = (
        read_parquet_stream(spark, str(tmp_path / "rows"), RAW_LISTINGS_SCHEMA),
        read_parquet_stream(
            spark, str(tmp_path / "answers"), TABLE_SCHEMAS["geocoder_answers"]
        ),
    )
    waits.update_waits(
        *streams,
        make_df(
            spark, [(DEFAULT_ADDRESS, 0, 1.0, 1.0)], TABLE_SCHEMAS["geocode_lookup"]
        ),
        folder,
    )
    assert_same_rows(
        spark.read.parquet(folder.path("waits/changes/0")).select("address"), [("new",)]
    )
    assert not list(Path(folder.root).glob("checkpoints/*/state"))


def test_incremental_silver_uses_no_python_udfs_or_state_store(
    spark, folder, awkward_dir, monkeypatch
):
    for method in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(spark.range(0)), method, None)
    assert listings.append_silver(
        stream_table(spark, awkward_dir, "raw_listings"), folder
    ).count()
    assert not list(Path(folder.root).glob("checkpoints/*/state"))
