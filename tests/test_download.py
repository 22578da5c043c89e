"""Tests for crawling a fake site, implemented as a function or a directory of files."""

import io
from email.message import Message
from pathlib import Path
from urllib.error import HTTPError

import pytest

from rentfold.__main__ import main
from rentfold.operators.remote_calls import RateLimitedService, ServiceError
from rentfold.plans.download import crawl, find_missing_pages, repair
from rentfold.plans.ingest import ingest
from rentfold.schemas import (
    CRAWL_RUNS_SCHEMA,
    SAVED_SEARCHES_SCHEMA,
    STORED_PAGES_SCHEMA,
)
from rentfold.sources import site
from rentfold.sources.bronze import read_snapshots
from rentfold.sources.tables import read_parquet
from tests.compare import assert_same_rows, collect_rows
from tests.rows import card, make_date, make_df, make_timestamp, page, write_rows

TUESDAY_URLS = [
    f"{search}%20/{number}" for search in (1, 2) for number in range(10, 20)
]


@pytest.fixture
def journal(tmp_path) -> Path:
    return tmp_path / "calls.txt"


@pytest.fixture
def pages_path(tmp_path) -> str:
    return str(tmp_path / "pages")


@pytest.fixture
def searches(spark):
    return make_df(
        spark,
        [
            (search, f"{search}%20/{{page}}", make_date(search - 1), None)
            for search in (1, 2, 2)
        ],
        SAVED_SEARCHES_SCHEMA,
    )


def make_recording_site(
    call_log: Path, timeout_url: str = "", throttled_url: str = ""
) -> RateLimitedService:
    """Return a fake site that logs each call to a file, because it runs in worker processes."""
    html = card()

    def fetch(url: str) -> dict:
        with call_log.open("a") as log_file:
            log_file.write(f"{url}\n")
        if url == timeout_url:
            raise TimeoutError(url)
        return (
            {"http_status": 429, "html": "Slow down"}
            if url == throttled_url
            else {"http_status": 200, "html": html}
        )

    return RateLimitedService(
        fetch,
        calls_per_second=1000,
        connections=2,
        calls_per_batch=6,
        backoff_seconds=0.01,
    )


def test_crawl_fetches_each_page_once_per_run_and_retries_only_failures(
    spark, searches, journal, pages_path
):
    timeout_url = TUESDAY_URLS[3]
    throttled_url = TUESDAY_URLS[15]
    assert (
        crawl(
            searches,
            make_date(1),
            7,
            pages_path,
            make_recording_site(journal, timeout_url, throttled_url),
        )
        == 20
    )
    assert sorted(journal.read_text().splitlines()) == TUESDAY_URLS
    failed_df = read_parquet(spark, pages_path, STORED_PAGES_SCHEMA).filter(
        "http_status IS DISTINCT FROM 200"
    )
    assert_same_rows(
        failed_df.drop("fetch_id", "fetched_at"),
        [
            (7, 1, make_date(1), 13, None, None),
            (7, 2, make_date(1), 15, 429, "Slow down"),
        ],
    )

    assert [
        crawl(searches, make_date(1), 7, pages_path, make_recording_site(journal))
        for _ in range(2)
    ] == [2, 0]
    assert sorted(journal.read_text().splitlines()[20:]) == [timeout_url, throttled_url]
    assert (
        crawl(searches, make_date(1), 8, pages_path, make_recording_site(journal)) == 20
    )
    assert (
        read_parquet(spark, pages_path, STORED_PAGES_SCHEMA)
        .select("fetch_id")
        .distinct()
        .count()
        == 42
    )


def test_repair_backfills_snapshot_without_replacing_it(
    spark, searches, journal, pages_path, tmp_path
):
    latest_run_pages = [
        page(number, card(100), run=5, number=number) for number in range(7)
    ]
    other_pages = [page(20, card(999), run=4, number=8), page(21, "", run=5, number=7)]
    write_rows(
        Path(pages_path, "old.parquet"),
        latest_run_pages + latest_run_pages[:2] + other_pages,
        STORED_PAGES_SCHEMA,
    )

    assert [
        repair(searches, pages_path, make_recording_site(journal)) for _ in range(2)
    ] == [3, 0]
    assert ingest(spark, pages_path, str(tmp_path / "bronze")).filed == {
        make_date(0): 5
    }
    price_counts_df = (
        read_snapshots(spark, str(tmp_path / "bronze")).groupBy("price").count()
    )
    assert dict(collect_rows(price_counts_df)) == {"R$ 100/mês": 7, "R$ 2500/mês": 3}


def test_uncrawled_search_or_date_has_ten_missing_pages(spark):
    stored_df = make_df(
        spark,
        [page(number, card(), run=5, number=number) for number in range(10)],
        STORED_PAGES_SCHEMA,
    )
    search_rows = [
        (1, "a/{page}", make_date(0), make_date(0)),
        (2, "old/{page}", make_date(-9), None),
        (2, "new/{page}/{page}", make_date(0), make_date(0)),
        (3, "ended/{page}", make_date(-9), make_date(-1)),
        (4, "backwards/{page}", make_date(1), make_date(0)),
    ]
    searches_df = make_df(spark, search_rows, SAVED_SEARCHES_SCHEMA)
    expected = [
        (5, 2, make_date(0), number, f"new/{number}/{number}") for number in range(10)
    ]
    assert_same_rows(find_missing_pages(stored_df, searches_df), expected)
    failed_runs_df = make_df(
        spark, [(6, make_date(1), make_timestamp(1), None, "failed")], CRAWL_RUNS_SCHEMA
    )
    assert_same_rows(
        find_missing_pages(stored_df, searches_df, failed_runs_df),
        expected + [(6, 2, make_date(1), n, f"old/{n}") for n in range(10, 20)],
    )


def test_blocked_crawl_raises_and_stores_error_responses(spark, searches, pages_path):
    blocking_site = RateLimitedService(
        lambda url: {"http_status": 403, "html": "No"},
        1000,
        connections=1,
        backoff_seconds=0.01,
    )
    with pytest.raises(ServiceError, match="5 calls in a row"):
        crawl(searches, make_date(1), 7, pages_path, blocking_site)
    assert (
        collect_rows(
            read_parquet(spark, pages_path, STORED_PAGES_SCHEMA).select("http_status")
        )
        == [(403,)] * 5
    )


def test_cli_downloads_pages_from_url_template(spark, pages_path, tmp_path):
    for number in range(9):
        (tmp_path / f"{number}.html").write_text(
            f"<p>página {number}", encoding="utf-8"
        )
    (tmp_path / "searches.csv").write_text(
        f"search_id,url_template,active_from,active_to\n3,{tmp_path.as_uri()}/{{page}}.html,,\n"
    )
    cli_args = [
        "--searches",
        str(tmp_path / "searches.csv"),
        "--pages",
        pages_path,
        "--calls-per-second",
        "1000",
    ]
    main(["download", *cli_args, "--date", "2024-01-01"], spark)
    stored_df = read_parquet(spark, pages_path, STORED_PAGES_SCHEMA).select(
        "run_id", "search_id", "page_number", "html"
    )
    assert_same_rows(
        stored_df,
        [(20240101, 3, n, f"<p>página {n}" if n < 9 else None) for n in range(10)],
    )


@pytest.mark.parametrize(
    "charset, encoding", [("latin-1", "latin-1"), ("no-such-charset", "utf-8")]
)
def test_http_error_returns_status_and_decoded_body(monkeypatch, charset, encoding):
    def raise_forbidden(request, timeout):
        headers = Message()
        headers["Content-Type"] = f"text/html; charset={charset}"
        raise HTTPError(
            request.full_url,
            403,
            "Forbidden",
            headers,
            io.BytesIO("Não".encode(encoding)),
        )

    monkeypatch.setattr(site, "urlopen", raise_forbidden)
    assert site.HttpSite()("https://rentals.example/") == {
        "http_status": 403,
        "html": "Não",
    }
