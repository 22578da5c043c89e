import hashlib
from statistics import fmean

import pytest

from rentfold.operators.cards import with_cards
from rentfold.plans import imports
from rentfold.plans.imports import import_bronze_history, import_page_files
from rentfold.plans.ingest import (
    EmptyCrawlError,
    store_run_snapshots,
    ingest,
    pages_to_bronze,
)
from rentfold.plans.nightly import nightly_pages_to_dashboard
from rentfold.schemas import (
    BRONZE_SCHEMA,
    CRAWL_RUNS_SCHEMA,
    RAW_LISTINGS_SCHEMA,
    STORED_PAGES_SCHEMA,
)
from rentfold.sources.bronze import read_snapshots
from rentfold.sources.page_files import read_page_files
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    card,
    make_date,
    make_df,
    make_timestamp,
    page,
    make_raw_listing,
    read_rows,
    write_rows,
)


@pytest.fixture
def bronze(tmp_path) -> str:
    return str(tmp_path / "bronze")


@pytest.fixture
def ingest_pages(spark, tmp_path, bronze):
    def run_ingest(pages, **options):
        path = write_rows(tmp_path / "pages.parquet", pages, STORED_PAGES_SCHEMA)
        return ingest(spark, path, bronze, **options)

    return run_ingest


def prices(spark, bronze: str) -> list[tuple]:
    return sorted(
        collect_rows(read_snapshots(spark, bronze).select("scrape_date", "price"))
    )


def test_bronze_contains_latest_run_with_cards_per_date(spark, data_dir):
    assert_same_rows(pages_to_bronze(spark, data_dir), brute_force.bronze(data_dir))


def test_nightly_pipeline_end_to_end(spark, data_dir):
    listings = {brute_force.typed(row[1:]) for row in brute_force.bronze(data_dir)}
    silver = [row for row in listings if None not in row]
    gold = brute_force.remove_outliers(
        brute_force.located(silver, read_rows(data_dir, "geocode_lookup"))
    )
    expected = [
        (
            neighborhood,
            len(rows),
            *(fmean(row[i] for row in rows) for i in (0, 1, 3, 4, 5)),
        )
        for neighborhood, rows in brute_force.group_by_key(
            gold, lambda row: row[8]
        ).items()
    ]
    assert_same_rows(nightly_pages_to_dashboard(spark, data_dir), expected)


def test_rerun_overwrites_only_target_date(spark, ingest_pages, bronze):
    ingest_pages([page(1, card(100)), page(2, card(200), on=1)])
    rerun_pages = [page(3, card(300), run=9), page(4, card(400), on=1, run=9)]
    for _ in range(2):
        report = ingest_pages(
            rerun_pages, first_date=make_date(1), last_date=make_date(1)
        )
        assert report.filed == {make_date(1): 9}
        assert prices(spark, bronze) == [
            (make_date(0), "R$ 100/mês"),
            (make_date(1), "R$ 400/mês"),
        ]


def test_parses_older_run_only_if_newer_runs_have_no_cards(
    spark, ingest_pages, bronze, monkeypatch
):
    parsed_fetch_ids = []

    def spy_with_cards(pages_df, *args, **kwargs):
        parsed_fetch_ids.append(
            sorted(
                fetch_id for (fetch_id,) in collect_rows(pages_df.select("fetch_id"))
            )
        )
        return with_cards(pages_df, *args, **kwargs)

    monkeypatch.setattr("rentfold.plans.ingest.with_cards", spy_with_cards)
    rerun_pages = [page(1, card(100), run=1), page(2, card(200), run=2)]
    blocked_pages = [
        page(3, card(300), on=1, run=0),
        page(4, card(400), on=1, run=1),
        page(5, "", on=1, run=2),
    ]
    assert ingest_pages(
        rerun_pages + blocked_pages + [page(6, None, on=1, run=3)]
    ).filed == {make_date(0): 2, make_date(1): 1}
    assert parsed_fetch_ids == [[2, 6], [5], [4]]
    assert prices(spark, bronze) == [
        (make_date(0), "R$ 200/mês"),
        (make_date(1), "R$ 400/mês"),
    ]


def test_rejects_date_without_cards_and_preserves_its_snapshot(
    spark, ingest_pages, bronze
):
    ingest_pages([page(1, card(100))])
    blocked_pages = [
        page(2, "<html>Acesso negado</html>", run=5),
        page(3, card(300), on=1),
    ]
    assert ingest_pages(blocked_pages).refused == [make_date(0)]
    with pytest.raises(EmptyCrawlError, match="2024-01-01"):
        ingest_pages(blocked_pages, strict=True)
    with pytest.raises(EmptyCrawlError):
        ingest_pages(blocked_pages, first_date=make_date(5), strict=True)
    assert prices(spark, bronze) == [
        (make_date(0), "R$ 100/mês"),
        (make_date(1), "R$ 300/mês"),
    ]


def test_empty_batch_preserves_existing_snapshot(spark, bronze):
    def store_run(run_id: int, rows: list[tuple]) -> list[tuple]:
        runs_df = make_df(
            spark,
            [(run_id, make_date(0), make_timestamp(0), None, "success")],
            CRAWL_RUNS_SCHEMA,
        )
        return collect_rows(
            store_run_snapshots(
                runs_df, make_df(spark, rows, RAW_LISTINGS_SCHEMA), bronze
            )
        )

    assert store_run(1, [make_raw_listing(run=1)] * 2) == [
        (1, make_date(0), 2, "current", 2)
    ]
    assert store_run(2, []) == [(2, make_date(0), 0, "refused", 2)]


def test_import_page_files_preserves_full_content(spark, tmp_path):
    html_by_fetch_id = {
        7: "﻿<p>é🌿\r\n\r\n  </p>\n",
        12345678901: "<p>" + "x\n" * 200_000,
    }
    folder = tmp_path / "saved pages" / "2024-01-01"
    folder.mkdir(parents=True)
    (folder / "notes.txt").write_text("not a page")
    for fetch_id, html in html_by_fetch_id.items():
        (folder / f"page-3-fetch-{fetch_id}.html").write_bytes(html.encode())

    manifest_df = import_page_files(spark, str(folder.parent), str(tmp_path / "table"))
    encoded = {fetch_id: html.encode() for fetch_id, html in html_by_fetch_id.items()}
    assert_same_rows(
        manifest_df,
        [
            (fetch_id, make_date(0), 3, len(data), hashlib.sha256(data).hexdigest())
            for fetch_id, data in encoded.items()
        ],
    )
    assert (
        dict(
            collect_rows(
                spark.read.parquet(str(tmp_path / "table")).select("fetch_id", "html")
            )
        )
        == html_by_fetch_id
    )


def test_history_import_parses_dates_from_file_and_folder_names(spark, tmp_path):
    complete_row = make_raw_listing()[3:]
    blank_price_row = make_raw_listing(price="")[3:]
    null_price_row = make_raw_listing(price=None)[3:]
    folder = tmp_path / "2030-01-01 a+b"
    write_rows(
        folder / "rent sp_2024-01-01.parquet",
        [complete_row, complete_row, blank_price_row, null_price_row, null_price_row],
        BRONZE_SCHEMA,
    )
    write_rows(
        folder / "rent sp_2024-01-02" / "part-0.parquet", [complete_row], BRONZE_SCHEMA
    )
    write_rows(folder / "other_2024-01-03.parquet", [complete_row], BRONZE_SCHEMA)

    counts_df = import_bronze_history(
        spark, f"{folder}/rent sp_", str(tmp_path / "table")
    )
    assert_same_rows(counts_df, [(make_date(0), 5, 3, 3), (make_date(1), 1, 1, 0)])
    with pytest.raises(FileNotFoundError):
        import_bronze_history(spark, f"{folder}/absent_", str(tmp_path / "table"))


def test_executor_listing_of_mounted_folder_matches_spark_reader(
    spark, tmp_path, monkeypatch
):
    # Synthetic pages, one with deliberately invalid UTF-8. The last four are empty, hidden or don't match the page filename pattern.
    contents = {
        "2024-01-01/page-0-fetch-1.html": "<p>é\r\n</p>".encode(),
        "old é 100%/2024-01-02/page-10-fetch-2.html": b"<p>\xff</p>",
        "2024-01-01/page-1-fetch-3.html": b"",
        "_partial/2024-01-01/page-2-fetch-4.html": b"<p>",
        ".trash/2024-01-01/page-3-fetch-5.html": b"<p>",
        "2024-01-01/notes.txt": b"<p>",
    }
    folder = tmp_path / "saved pages"
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    scanned_files = []
    original_replace_table = imports.replace_table

    def spy_replace_table(pages_df, location):
        scanned_files.extend(pages_df.inputFiles())
        return original_replace_table(pages_df, location)

    monkeypatch.setattr(imports, "replace_table", spy_replace_table)
    import_page_files(spark, str(folder), str(tmp_path / "table"))
    stored_rows = sorted(spark.read.parquet(str(tmp_path / "table")).collect())
    assert [row.fetch_id for row in stored_rows] == [1, 2]
    assert stored_rows == sorted(read_page_files(spark, str(folder)).collect())
    assert not [name for name in scanned_files if name.endswith(".html")]
