import os
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, col, lit, raise_error

from rentfold.__main__ import main
from rentfold.operators.cleaning import to_silver
from rentfold.plans import refine_sql
from rentfold.plans.merges import (
    apply_changes,
    merge_into_silver,
    delete_superseded_listings,
    sync_serving_table,
)
from rentfold.plans.refine import (
    publish_exports,
    read_gold,
    rebuild_silver,
    refine,
    write_and_publish_gold,
)
from rentfold.reports.dashboard import neighborhood_detail
from rentfold.schemas import (
    GOLD_SCHEMA,
    GOLD_EXPORTS_SCHEMA,
    RAW_LISTINGS_SCHEMA,
    SILVER_SCHEMA,
)
from rentfold.sources.lake import Lake
from rentfold.sources.serving import ContractError, publish
from rentfold.sources.tables import table_path
from rentfold.sources.versioned import SnapshotTable, UpsertTable
from rentfold.streaming.listings import append_silver
from rentfold.streaming.runner import StreamFolder, read_parquet_stream
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import read_data_files, stop_in_swap
from tests.rows import DEFAULT_ADDRESS, make_df, make_raw_listing, write_rows


def make_gold_row(price: int, latitude=-19.6) -> tuple:
    return price, price + 500, DEFAULT_ADDRESS, 70, 2, 1, latitude, -49.4, " Vila B"


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"), f"test_{uuid4().hex}.listings")


def test_publish_overwrites_instead_of_appending(spark, lake, tmp_path):
    for prices in ([1, 2], [3], [3], [4, 4]):
        rows = [make_gold_row(price) for price in prices]
        assert_same_rows(
            publish(make_df(spark, rows, GOLD_SCHEMA), lake.table, lake.serving), rows
        )
    assert len(list((tmp_path / "lake" / "serving").iterdir())) == 2


def test_publish_accepts_relative_path_with_special_characters(spark, lake, tmp_path):
    storage_path = os.path.relpath(tmp_path / "my 100% lake")
    for price in (1, 2, 3):
        assert_same_rows(
            publish(
                make_df(spark, [make_gold_row(price)], GOLD_SCHEMA),
                lake.table,
                storage_path,
            ),
            [make_gold_row(price)],
        )
    assert len(list((tmp_path / "my 100% lake").iterdir())) == 2


def test_publish_defaults_to_database_location(spark, lake):
    assert_same_rows(
        publish(make_df(spark, [make_gold_row(1)], GOLD_SCHEMA), lake.table),
        [make_gold_row(1)],
    )


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (
            lambda df: df.withColumn("latitude", lit(None).cast("double")),
            "1 nulls in latitude",
        ),
        (
            lambda df: df.withColumn("price", col("price").cast("long")),
            "price is bigint",
        ),
        (lambda df: df.drop("address"), "address is absent"),
        (lambda df: df.withColumn("note", lit("")), "note is string"),
    ],
)
def test_contract_violation_preserves_existing_table(spark, lake, damage, complaint):
    publish(make_df(spark, [make_gold_row(1)], GOLD_SCHEMA), lake.table, lake.serving)
    with pytest.raises(ContractError, match=complaint):
        publish(
            damage(make_df(spark, [make_gold_row(2)], GOLD_SCHEMA)),
            lake.table,
            lake.serving,
        )
    assert_same_rows(spark.table(lake.table), [make_gold_row(1)])


def test_failed_write_preserves_existing_table(spark, lake):
    publish(make_df(spark, [make_gold_row(1)], GOLD_SCHEMA), lake.table, lake.serving)
    non_nullable_error = coalesce(raise_error("disk full").cast("int"), lit(0))
    failing_df = (
        make_df(spark, [make_gold_row(2)], GOLD_SCHEMA)
        .repartition(2)
        .withColumn("price", non_nullable_error)
    )
    with pytest.raises(Exception, match="disk full"):
        publish(failing_df, lake.table, lake.serving)
    assert_same_rows(spark.table(lake.table), [make_gold_row(1)])


def test_invalid_exports_are_logged_and_skipped(spark, lake, tmp_path, caplog):
    publish(make_df(spark, [make_gold_row(1)], GOLD_SCHEMA), lake.table, lake.serving)
    path = write_rows(
        tmp_path / "exports.parquet",
        [(7, *make_gold_row(2, None))],
        GOLD_EXPORTS_SCHEMA,
    )
    assert_same_rows(
        publish_exports(spark, path, lake.table, lake.serving), [make_gold_row(1)]
    )
    assert "refused export 7" in caplog.text


def test_failed_refine_publishes_nothing_and_rerun_succeeds(spark, lake, awkward_dir):
    bronze_path, lookup_path = (
        table_path(awkward_dir, name) for name in ("raw_listings", "geocode_lookup")
    )
    publish(make_df(spark, [make_gold_row(1)], GOLD_SCHEMA), lake.table, lake.serving)
    with pytest.raises(PySparkException):
        refine(spark, bronze_path, f"{lookup_path}-absent", lake)
    assert_same_rows(spark.table(lake.table), [make_gold_row(1)])
    assert_matches_sql(
        refine(spark, bronze_path, lookup_path, lake),
        refine_sql.GOLD_FROM_BRONZE_SQL,
        awkward_dir,
    )


def test_gold_is_served_in_place_and_not_overwritten_by_invalid_data(spark, lake):
    for prices in ([1], [2, 3]):
        rows = [make_gold_row(price) for price in prices]
        assert_same_rows(
            write_and_publish_gold(make_df(spark, rows, GOLD_SCHEMA), lake), rows
        )
        assert sorted(spark.table(lake.table).inputFiles()) == sorted(
            read_gold(spark, lake).inputFiles()
        )
        for _ in range(2):
            with pytest.raises(ContractError):
                write_and_publish_gold(
                    make_df(spark, [make_gold_row(9, None)], GOLD_SCHEMA), lake
                )
            spark.catalog.refreshTable(lake.table)
            assert_same_rows(spark.table(lake.table), rows)
            assert_same_rows(read_gold(spark, lake), rows)
    assert not read_data_files(lake.serving)


def test_merge_into_silver_inserts_only_new_listings(spark, lake, tmp_path):
    bronze_path = write_rows(
        tmp_path / "bronze.parquet",
        [make_raw_listing(100), make_raw_listing(100)],
        RAW_LISTINGS_SCHEMA,
    )
    assert rebuild_silver(spark, bronze_path, lake.silver) == 1
    incoming_df = make_df(
        spark,
        [
            make_raw_listing(100, on=1),
            make_raw_listing(200, on=1),
            make_raw_listing(""),
        ],
        RAW_LISTINGS_SCHEMA,
    )
    assert [merge_into_silver(incoming_df, lake.silver) for _ in range(2)] == [1, 0]
    assert spark.read.parquet(lake.silver).count() == 2


def test_deletes_listings_seen_only_in_superseded_runs(spark, lake):
    bronze_df = make_df(
        spark,
        [
            make_raw_listing(100, run=1),
            make_raw_listing(200, run=1),
            make_raw_listing(300, run=2),
            make_raw_listing(200, on=7),
        ],
        RAW_LISTINGS_SCHEMA,
    )
    with pytest.raises(FileNotFoundError):
        delete_superseded_listings(bronze_df, lake.silver)
    make_df(
        spark,
        [make_gold_row(price)[:6] for price in (100, 200, 300, 999)],
        SILVER_SCHEMA,
    ).write.parquet(lake.silver)
    for _ in range(2):
        delete_superseded_listings(bronze_df, lake.silver)
        assert_same_rows(
            spark.read.parquet(lake.silver).select("price"), [(200,), (300,), (999,)]
        )


@pytest.mark.parametrize("streamed", [False, True], ids=["merged", "streamed"])
def test_superseded_listing_is_deleted_from_silver_and_can_be_reinserted(
    spark, lake, tmp_path, streamed
):
    input_dir, ingested_rows = tmp_path / "inbox", []

    def ingest_batch(*rows: tuple) -> None:
        path = write_rows(
            input_dir / f"{len(ingested_rows)}.parquet", rows, RAW_LISTINGS_SCHEMA
        )
        ingested_rows.extend(rows)
        if streamed:
            append_silver(
                read_parquet_stream(spark, str(input_dir), RAW_LISTINGS_SCHEMA),
                StreamFolder(spark, str(tmp_path / "job")),
                lake.silver,
            )
        else:
            merge_into_silver(spark.read.parquet(path), lake.silver)

    def assert_matches_full_rebuild() -> None:
        current_df = make_df(
            spark, [row for row in ingested_rows if row[0] != 1], RAW_LISTINGS_SCHEMA
        )
        assert_same_rows(
            spark.read.parquet(lake.silver).select(*SILVER_SCHEMA.names),
            to_silver(current_df),
        )

    ingest_batch(make_raw_listing(100, run=1), make_raw_listing(200, run=1))
    ingest_batch(make_raw_listing(200, run=2), make_raw_listing(300, run=2))
    delete_superseded_listings(
        make_df(spark, ingested_rows, RAW_LISTINGS_SCHEMA), lake.silver
    )
    assert_matches_full_rebuild()
    ingest_batch(make_raw_listing(100, on=7))
    assert_matches_full_rebuild()


def test_interrupted_delete_is_completed_by_next_job(spark, lake, monkeypatch):
    bronze_df = make_df(
        spark,
        [make_raw_listing(100, run=1), make_raw_listing(200, run=2)],
        RAW_LISTINGS_SCHEMA,
    )
    merge_into_silver(bronze_df, lake.silver)

    with stop_in_swap(after_moves=1):
        delete_superseded_listings(bronze_df, lake.silver)
    merge_into_silver(
        make_df(spark, [make_raw_listing(300, on=7)], RAW_LISTINGS_SCHEMA), lake.silver
    )
    assert_same_rows(spark.read.parquet(lake.silver).select("price"), [(200,), (300,)])


def test_sync_updates_serving_table_and_preserves_change_log_on_rerun(
    spark, lake, tmp_path
):
    publish(
        make_df(
            spark, [make_gold_row(1), make_gold_row(2), make_gold_row(3)], GOLD_SCHEMA
        ),
        lake.table,
        lake.serving,
    )
    new_rows = [make_gold_row(2), make_gold_row(3, -19.7), make_gold_row(4)]
    for _ in range(2):
        changes_df = sync_serving_table(
            make_df(spark, new_rows, GOLD_SCHEMA),
            lake.table,
            str(tmp_path / "log"),
            lake.serving,
        )
        assert_same_rows(
            changes_df.select("action", "price"),
            [("delete", 1), ("update", 3), ("insert", 4)],
        )
        assert_same_rows(spark.table(lake.table), new_rows)
    assert_same_rows(apply_changes(spark.table(lake.table), changes_df), new_rows)


def test_failed_replace_preserves_existing_snapshot(spark, lake):
    table = SnapshotTable(spark, lake.silver, SILVER_SCHEMA)
    table.replace(make_df(spark, [make_gold_row(1)[:6]], SILVER_SCHEMA))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("price", raise_error("disk full").cast("int"))
        )
    assert_same_rows(table.read(), [make_gold_row(1)[:6]])


def test_upserts_are_compacted_into_snapshot_and_idempotent_on_replay(spark, tmp_path):
    schema = make_df(spark, [], "key int, value int").schema
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], slots=2)
    expected = {}
    for batch_id in range(6):
        changes = {batch_id % 4: batch_id, 9: None if batch_id % 2 else batch_id}
        previous_state = dict(expected)
        expected |= changes
        for _ in range(1 + batch_id % 2):
            table.upsert(make_df(spark, changes.items(), schema), batch_id)
        assert dict(collect_rows(table.read(before=batch_id))) == previous_state
    assert dict(collect_rows(table.read())) == expected
    assert len(list((tmp_path / "changes").iterdir())) == 2


def test_single_neighborhood_detail_matches_filtered_full_report(spark, awkward_dir):
    expected = [
        row
        for row in collect_rows(neighborhood_detail(spark, awkward_dir))
        if row[8] == " Vila D"
    ]
    assert expected
    assert_same_rows(neighborhood_detail(spark, awkward_dir, " Vila D"), expected)


def test_command_line(spark, lake, awkward_dir, tmp_path):
    pages_path, lookup_path = (
        table_path(awkward_dir, name) for name in ("stored_pages", "geocode_lookup")
    )
    common_args = ["--lake", lake.root, "--lookup", lookup_path, "--table", lake.table]
    main(["night", "--pages", pages_path, *common_args], spark)
    published_rows = collect_rows(spark.table(lake.table))
    main(
        ["ingest", "--pages", pages_path, "--lake", lake.root, "--first", "2024-01-02"],
        spark,
    )
    main(["refine", *common_args], spark)
    assert published_rows
    assert_same_rows(spark.table(lake.table), published_rows)

    output_path = str(tmp_path / "report")
    main(
        ["query", "column_stats", "--data", awkward_dir, "--output", output_path], spark
    )
    assert spark.read.parquet(output_path).count() == 5
