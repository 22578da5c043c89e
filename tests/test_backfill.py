"""Test the site-redesign backfill and card lineage against pure-Python reference implementations."""

import re
from collections import Counter
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from rentfold.__main__ import main
from rentfold.functions.markup import CardExtractor, telltale
from rentfold.operators.cards import LISTING_CARDS
from rentfold.plans.backfill import (
    PRICE_SELECTOR_FALLBACKS,
    redesign_backfill,
    repair_lake,
)
from rentfold.plans.lineage import card_lineage
from rentfold.plans.nightly import run_nights
from rentfold.schemas import GEOCODE_LOOKUP_SCHEMA, STORED_PAGES_SCHEMA
from rentfold.sources.lake import Lake
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.faults import read_data_files
from tests.rows import card, make_date, make_df, page, read_rows, write_rows


def renamed(html: str) -> str:
    return html.replace("listing-price", "listing-price-v2")


def extract_repaired_fields(element: brute_force.Element) -> tuple:
    fields = brute_force.extract_bronze_fields(element)
    if element.find("div", "listing-price") is not brute_force.MISSING_ELEMENT:
        return fields
    price_div = element.find("div", "listing-price-v2")
    return (
        *(
            price_div.find("p", f"l-text--variant-{variant}-small").text or ""
            for variant in ("body", "heading")
        ),
        *fields[2:],
    )


def extract_all_cards(data_dir: str) -> list[tuple]:
    """Return each card's fetch ID, position, scrape date, element and exclusion reason (None if ingested)."""
    cards = [
        (
            fetch_id,
            position,
            scrape_date,
            element,
            run_id if page_number // 10 == scrape_date.weekday() else None,
        )
        for fetch_id, run_id, _, scrape_date, page_number, _, _, html in set(
            read_rows(data_dir, "stored_pages")
        )
        for position, element in enumerate(brute_force.cards(html))
    ]
    latest_run_by_date = dict(
        sorted(
            (scrape_date, run_id)
            for _, _, scrape_date, _, run_id in cards
            if run_id is not None
        )
    )
    return [
        (
            fetch_id,
            position,
            scrape_date,
            element,
            (
                "unplanned"
                if run_id is None
                else "replaced" if run_id != latest_run_by_date[scrape_date] else None
            ),
        )
        for fetch_id, position, scrape_date, element, run_id in cards
    ]


def published(listings: set[tuple], data_dir: str) -> tuple[set[tuple], set[tuple]]:
    """Return the geocoded listings and the subset served after outlier removal."""
    geocoded = brute_force.located(listings, read_rows(data_dir, "geocode_lookup"))
    return {row[:6] for row in geocoded}, {
        row[:6] for row in brute_force.remove_outliers(geocoded)
    }


def test_backfill_report_matches_brute_force(spark, data_dir):
    rows = [
        (
            scrape_date,
            brute_force.extract_bronze_fields(element),
            extract_repaired_fields(element),
        )
        for _, _, scrape_date, element, exclusion_reason in extract_all_cards(data_dir)
        if not exclusion_reason
    ]
    original_listings = {brute_force.typed(fields) for _, fields, _ in rows}
    first_seen = {
        brute_force.typed(fields): scrape_date
        for scrape_date, _, fields in sorted(rows, reverse=True)
    }
    first_seen = {
        listing: scrape_date
        for listing, scrape_date in first_seen.items()
        if None not in listing
    }
    recovered = first_seen.keys() - original_listings
    counts = (
        Counter(scrape_date for scrape_date, _, _ in rows),
        Counter(scrape_date for scrape_date, before, after in rows if before != after),
        Counter(map(first_seen.get, recovered)),
        Counter(
            map(first_seen.get, recovered & published(set(first_seen), data_dir)[1])
        ),
    )
    assert_same_rows(
        redesign_backfill(spark, data_dir),
        [
            (scrape_date, *(count[scrape_date] for count in counts))
            for scrape_date in counts[0]
        ],
    )


def test_card_lineage_matches_brute_force(spark, data_dir):
    cards = [
        (*row[:3], brute_force.typed(brute_force.extract_bronze_fields(row[3])), row[4])
        for row in extract_all_cards(data_dir)
    ]
    geocoded, served = published(
        {row[3] for row in cards if not row[4] and None not in row[3]}, data_dir
    )

    def get_outcome(listing: tuple) -> str:
        if None in listing:
            return "incomplete"
        return (
            "served"
            if listing in served
            else "outlier" if listing in geocoded else "unlocated"
        )

    expected = [
        (*key, *listing, exclusion_reason or get_outcome(listing))
        for *key, listing, exclusion_reason in cards
    ]
    assert_same_rows(card_lineage(spark, data_dir), expected)


def test_backfill_overwrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    empty_price_card = renamed(card(4000, "Rua A")).replace(
        "<section", '<div class="listing-price"></div><section'
    )
    page_rows = [
        page(1, card(1000, "Rua A", size=50) + card(2000, "Rua B", size=60)),
        page(
            2,
            renamed(
                card(1000, "Rua A", size=50)
                + card(3000, "Rua B") * 2
                + card(9, "Rua C")
            )
            + empty_price_card,
            on=1,
        ),
        page(3, card(2000, "Rua B", size=60) + "<!-- listing-price-v2 -->", on=2),
    ]
    lookup_rows = [
        (f"Rua {name}, Vila B, Porto C", 0, coord, coord)
        for name, coord in (("A", 1.0), ("B", 2.0))
    ]
    pages_path = write_rows(
        tmp_path / "pages.parquet", page_rows + page_rows[1:], STORED_PAGES_SCHEMA
    )
    lookup_path = write_rows(
        tmp_path / "lookup.parquet", lookup_rows, GEOCODE_LOOKUP_SCHEMA
    )
    lake = Lake(str(tmp_path / "lake"), f"test_{uuid4().hex}.listings")
    run_nights(spark, pages_path, lookup_path, lake)
    files_before = read_data_files(lake.bronze)

    with pytest.raises(PySparkException):
        repair_lake(
            spark, pages_path, f"{lookup_path}-absent", lake, PRICE_SELECTOR_FALLBACKS
        )
    assert spark.table(lake.table).count() == 2
    files_after = read_data_files(lake.bronze)
    assert {
        Path(name).parent.name for name in files_before.keys() ^ files_after.keys()
    } == {f"scrape_date={make_date(1)}"}

    report_df = repair_lake(
        spark, pages_path, lookup_path, lake, PRICE_SELECTOR_FALLBACKS
    )
    assert_same_rows(
        report_df,
        [
            (make_date(0), 2, 0, 0, 0),
            (make_date(1), 5, 4, 2, 1),
            (make_date(2), 1, 0, 0, 0),
        ],
    )
    common_args = ["--pages", pages_path, "--lookup", lookup_path, "--lake", lake.root]
    main(
        [
            "backfill",
            *common_args,
            "--table",
            lake.table,
            "--fallback",
            *next(iter(PRICE_SELECTOR_FALLBACKS.items())),
        ],
        spark,
    )
    assert read_data_files(lake.bronze) == files_after
    assert_same_rows(
        spark.table(lake.table).select("price"), [(1000,), (2000,), (3000,)]
    )

    for _ in range(2):
        main(["trace", *common_args], spark)
    assert spark.read.parquet(lake.lineage).count() == 8


@pytest.mark.parametrize("selector", ["div.box", "[data-kind=box]", "aside"])
def test_regex_prefilter_has_no_false_negatives(spark, selector):
    pages = [
        '<div class="a box"><i data-kind=box><aside>',
        "<DIV CLASS = '>b&#111;x b&#111;x'><i DATA-KIND=\"&#98;ox\"><ASIDE>",
        "<div class=b&#x6f;x><i data-kind=b&#x6f;x><Aside/>",
        '<div class="a">R$&nbsp;1 &amp; more',
    ]
    matches = [bool(CardExtractor(selector, {}).cards(html)) for html in pages]
    result_df = make_df(spark, [(html,) for html in pages], "html string").select(
        col("html").rlike(telltale(selector))
    )
    assert (
        [is_candidate for (is_candidate,) in collect_rows(result_df)]
        == matches
        == [True, True, True, False]
    )


def test_rejects_fallback_for_unused_selector():
    with pytest.raises(ValueError, match=re.escape("div.prices")):
        LISTING_CARDS.with_fallbacks({"div.prices": "div.costs"})
