"""Tests for nightly runs, the run ledger and bronze compaction."""

from pathlib import Path
from statistics import fmean
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from rentfold.__main__ import main
from rentfold.plans import compaction, nightly
from rentfold.plans.ingest import EmptyCrawlError
from rentfold.plans.nightly import nightly_run_ledger, run_nights
from rentfold.plans.refine import rebuild_silver
from rentfold.schemas import (
    GEOCODE_LOOKUP_SCHEMA,
    RAW_LISTINGS_SCHEMA,
    STORED_PAGES_SCHEMA,
)
from rentfold.sources.lake import Lake
from rentfold.sources.tables import read_parquet
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.faults import read_data_files, stop_in_swap, unreadable
from tests.rows import (
    make_arrow_table,
    card,
    make_date,
    page,
    make_raw_listing,
    read_rows,
    write_rows,
)


def test_ledger_matches_sequential_nightly_runs(spark, data_dir):
    snapshots = brute_force.group_by_key(
        brute_force.bronze(data_dir), lambda row: row[0]
    )
    run_dates = {row[1] for row in read_rows(data_dir, "crawl_runs")} | {
        row[3] for row in read_rows(data_dir, "stored_pages")
    }
    listings = {
        brute_force.typed(row[1:]) for rows in snapshots.values() for row in rows
    }
    geocoded = {
        row[:6]: row
        for row in brute_force.located(
            [row for row in listings if None not in row],
            read_rows(data_dir, "geocode_lookup"),
        )
    }
    silver, gold, as_of, expected = set(), [], None, []
    for run_date in sorted(run_dates):
        rows = snapshots.get(run_date, [])
        if rows:
            silver |= {
                listing
                for row in rows
                if None not in (listing := brute_force.typed(row[1:]))
            }
            gold, as_of = (
                brute_force.remove_outliers(
                    [geocoded[row] for row in silver if row in geocoded]
                ),
                run_date,
            )
        mean = fmean(row[1] for row in gold) if gold else None
        expected.append(
            (
                run_date,
                "published" if rows else "failed",
                len(rows),
                len(silver),
                len(gold),
                mean,
                as_of,
            )
        )
    assert_same_rows(nightly_run_ledger(spark, data_dir), expected)


def test_empty_crawl_raises_for_single_night_but_not_for_date_range(spark, tmp_path):
    cards = card(1000, "Rua A", size=50) + card(2000, "Rua B", size=60)
    page_rows = [page(1, "<p>Acesso negado"), page(2, cards, on=1), page(3, "", on=2)]
    lookup_rows = [
        (f"Rua {name}, Vila B, Porto C", 0, coord, coord)
        for name, coord in (("A", 1.0), ("B", 2.0))
    ]
    pages_path = write_rows(tmp_path / "pages.parquet", page_rows, STORED_PAGES_SCHEMA)
    lookup_path = write_rows(
        tmp_path / "lookup.parquet", lookup_rows, GEOCODE_LOOKUP_SCHEMA
    )
    lake = Lake(str(tmp_path / "lake"), f"test_{uuid4().hex}.listings")
    command = [
        "night",
        "--pages",
        pages_path,
        "--lookup",
        lookup_path,
        "--lake",
        lake.root,
        "--table",
        lake.table,
    ]
    with pytest.raises(EmptyCrawlError, match="2024-01-01"):
        main([*command, "--first", "2024-01-01", "--last", "2024-01-01"], spark)
    assert not spark.catalog.tableExists(lake.table)

    expected_ledger = [
        (make_date(0), "failed", 0, 0, 0, None, None),
        (make_date(1), "published", 2, 2, 2, 2000.0, make_date(1)),
        (make_date(2), "failed", 0, 2, 2, 2000.0, make_date(1)),
    ]
    for start_date in (make_date(1), make_date(0)):
        assert_same_rows(
            run_nights(spark, pages_path, lookup_path, lake, start_date),
            expected_ledger,
        )
    assert spark.table(lake.table).count() == 2


def test_nightly_run_reads_only_changed_snapshots_and_geocodes_once(
    spark, tmp_path, monkeypatch
):
    def make_cards(*listing_ids: int) -> str:
        return "".join(card(1000 * n, f"Rua {n}", size=40 + n) for n in listing_ids)

    def run_night(day: int) -> list[tuple]:
        pages_path = write_rows(
            tmp_path / "pages.parquet", page_rows, STORED_PAGES_SCHEMA
        )
        return [
            row[2:6]
            for row in sorted(
                collect_rows(
                    run_nights(
                        spark,
                        pages_path,
                        lookup_path,
                        lake,
                        make_date(day),
                        make_date(day),
                    )
                )
            )
        ]

    def ledger_entry(bronze_count: int, *listing_ids: int) -> tuple:
        return (
            bronze_count,
            len(listing_ids),
            len(listing_ids),
            pytest.approx(1000 * fmean(listing_ids) + 500),
        )

    lookup_rows = [
        (f"Rua {n}, Vila B, Porto C", 0, float(n), float(n)) for n in range(9)
    ]
    lookup_path = write_rows(
        tmp_path / "lookup.parquet", lookup_rows, GEOCODE_LOOKUP_SCHEMA
    )
    lake = Lake(str(tmp_path / "lake"), f"test_{uuid4().hex}.listings")
    page_rows = [
        page(1, make_cards(1, 2)),
        page(2, make_cards(2, 3, 4), on=1),
        page(3, make_cards(4, 5), on=2),
        page(4, make_cards(6), on=3),
    ]
    locate_calls, original_locate = [], nightly.locate
    monkeypatch.setattr(
        nightly,
        "locate",
        lambda *args: locate_calls.append(1) or original_locate(*args),
    )

    run_night(0)
    for day in (1, 2):
        with unreadable(lake.bronze, read_data_files(lake.bronze)):
            ledger = run_night(day)
    assert (
        ledger
        == [
            ledger_entry(2, 1, 2),
            ledger_entry(3, 1, 2, 3, 4),
            ledger_entry(2, 1, 2, 3, 4, 5),
        ]
        and len(locate_calls) == 3
    )

    page_rows.append(page(5, make_cards(8), on=1, run=9))
    with unreadable(
        lake.bronze,
        [name for name in read_data_files(lake.bronze) if str(make_date(0)) in name],
    ):
        rerun_ledger = run_night(1)
    assert rerun_ledger == [
        ledger_entry(2, 1, 2),
        ledger_entry(1, 1, 2, 8),
        ledger_entry(2, 1, 2, 8, 4, 5),
    ]

    rebuild_silver(spark, lake.bronze, lake.silver)
    assert run_night(3)[2:] == [
        ledger_entry(2, 1, 2, 8, 4, 5),
        ledger_entry(1, 1, 2, 8, 4, 5, 6),
    ]
    assert_same_rows(
        spark.table(lake.table).select("price"),
        [(1000 * n,) for n in (1, 2, 4, 5, 6, 8)],
    )


ROWS = (
    [make_raw_listing(n % 3, on=0) for n in range(9)]
    + [make_raw_listing(None, "", on=1)] * 45
    + [make_raw_listing(7, on=2)]
)


@pytest.fixture
def bronze(tmp_path) -> Path:
    """Write a date-partitioned bronze table with up to three rows per file."""
    bronze_dir = tmp_path / "bronze"
    columns = [name for name in RAW_LISTINGS_SCHEMA.names if name != "scrape_date"]
    for offset in range(0, len(ROWS), 3):
        path = bronze_dir / f"scrape_date={ROWS[offset][1]}" / f"{offset}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(ROWS[offset : offset + 3], RAW_LISTINGS_SCHEMA).select(
                columns
            ),
            path,
        )
    return bronze_dir


def assert_compacted(spark, bronze_dir: Path) -> None:
    assert_same_rows(read_parquet(spark, str(bronze_dir), RAW_LISTINGS_SCHEMA), ROWS)
    small, large, untouched = sorted(
        collect_rows(compaction.layout(spark.read.parquet(str(bronze_dir))))
    )
    assert (
        small[1:] == (9, 1, 9)
        and large[2] <= 9
        and large[3] <= 10
        and untouched[1:] == (1, 1, 1)
    )


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, bronze
):
    assert compaction.compact_bronze(spark, str(bronze), rows_per_file=10) == [
        make_date(0),
        make_date(1),
    ]
    assert_compacted(spark, bronze)
    compacted_paths = sorted(bronze.rglob("*.parquet"))
    assert bronze / f"scrape_date={make_date(2)}" / "54.parquet" in compacted_paths
    assert compaction.compact_bronze(spark, str(bronze), rows_per_file=10) == []
    assert sorted(bronze.rglob("*.parquet")) == compacted_paths


@pytest.mark.parametrize("moves", [0, 3, 9])
def test_compaction_recovers_from_interrupted_swap_without_loss_or_duplicates(
    spark, bronze, moves
):
    with stop_in_swap(moves):
        compaction.compact_bronze(spark, str(bronze), rows_per_file=10)
    assert compaction.compact_bronze(spark, str(bronze), rows_per_file=10) == []
    assert_compacted(spark, bronze)


def test_compaction_commits_validated_files_and_preserves_concurrent_writes(
    spark, bronze, monkeypatch
):
    original_write = compaction._write
    written_files = []
    late_file = f"scrape_date={make_date(0)}/late.parquet"
    content = (bronze / f"scrape_date={make_date(0)}" / "0.parquet").read_bytes()

    def write_and_add_late_file(df, parts, rows_per_file, location):
        original_write(df, parts, rows_per_file, location)
        written_files.append(read_data_files(location))
        (bronze / late_file).write_bytes(content)

    untouched_files = {
        name: data
        for name, data in read_data_files(bronze).items()
        if str(make_date(2)) in name
    }
    monkeypatch.setattr(compaction, "_write", write_and_add_late_file)
    compaction.compact_bronze(spark, str(bronze), rows_per_file=10)
    [validated_files] = written_files
    assert read_data_files(bronze) == {
        **untouched_files,
        **validated_files,
        late_file: content,
    }


def test_compaction_keeps_original_files_when_validation_fails(
    spark, bronze, monkeypatch
):
    original_write = compaction._write
    original_paths = sorted(bronze.rglob("*.parquet"))
    monkeypatch.setattr(
        compaction,
        "_write",
        lambda df, *args: original_write(df.filter("price IS NOT NULL"), *args),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact_bronze(spark, str(bronze), rows_per_file=10)
    assert sorted(bronze.rglob("*.parquet")) == original_paths
