import re
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentfold.functions.markup import CardExtractor
from rentfold.operators.cards import LISTING_CARDS, CardLayout
from rentfold.reports import crawl, extraction
from rentfold.schemas import STORED_PAGES_SCHEMA
from tests import brute_force
from tests.compare import assert_same_rows
from tests.rows import card, make_date, make_df, page, read_rows

FINDER = CardExtractor(LISTING_CARDS.card, LISTING_CARDS.fields)

# Synthetic, deliberately malformed HTML fragments to concatenate in any order.
FRAGMENTS = [
    *re.findall("<[^>]*>", card()),
    *(
        "<b>",
        "</B>",
        "</span>",
        "<br>",
        "</br>",
        "<p/>",
        "<div class='l-card__content' />",
    ),
    *("<a href=x/>", "</a>", '<img alt="1 > 0">', "<!-- <p> -->", "<!DOCTYPE html>"),
    *("<script>'<div class=l-card__content>'</script>", "<STYLE media=a>p>b{}</STYLE>"),
    *("R$ 1", " ", "&amp;", "&#231;", "a < b", "é\n"),
]


def fetches(data_dir: str) -> set[tuple]:
    return {(row[0], row[3], row[7]) for row in read_rows(data_dir, "stored_pages")}


def test_extracts_fields_from_basic_card():
    expected = (
        "R$ 2500/mês",
        "Total R$ 3000",
        "Rua A",
        "Vila B, Porto C",
        " 70 m² ",
        "2",
        "1",
    )
    assert FINDER.cards(card()) == [expected]


def test_searches_only_first_price_container():
    html = card().replace(
        '<div class="listing-price">', '<div class="listing-price"></div><div>'
    )
    assert FINDER.cards(html)[0][:3] == (None, None, "Rua A")


def test_truncated_tag_is_excluded_from_text():
    assert (
        FINDER.cards('<i class="l-card__content"><p itemprop=floorSize>70<b cla')[0][4]
        == "70"
    )


def test_deeply_nested_and_unmatched_tags_parse_in_linear_time():
    html = "<b>" * 100_000 + "</i>" * 100_000 + card() + '<a b="' * 50_001
    assert len(FINDER.cards(html)) == 1


@pytest.mark.parametrize("selector", ["", "div > p", "p:first", ".a.b"])
def test_rejects_unsupported_selectors(selector):
    with pytest.raises(ValueError):
        CardExtractor(selector, {})


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60))
def test_extractor_matches_tree_parser_on_arbitrary_markup(fragments):
    html = '<div class="l-card__content">' + "".join(fragments)
    actual = [
        (*fields[:4], *(text and text.strip() for text in fields[4:]))
        for fields in FINDER.cards(html)
    ]
    assert actual == [
        brute_force.card_fields(element) for element in brute_force.cards(html)
    ]


def test_extract_cards_matches_brute_force(spark, data_dir):
    expected = [
        (fetch_id, position, *brute_force.card_fields(element))
        for fetch_id, _, html in fetches(data_dir)
        for position, element in enumerate(brute_force.cards(html))
    ]
    assert_same_rows(extraction.extract_cards(spark, data_dir), expected)


def test_extract_card_extras_matches_brute_force(spark, data_dir):
    def parse_extras(element: brute_force.Element) -> tuple:
        fees_text = element.find("p", "card__fees").text or ""
        fee_matches = (
            re.search(rf"{label} R\$[ \xa0]([0-9][0-9.]*)", fees_text)
            for label in (r"Cond\.", "IPTU")
        )
        parking = (
            element.find("p", itemprop="numberOfParkingSpaces").text or ""
        ).strip()
        return (
            *(match and brute_force.parse_digits(match[1]) for match in fee_matches),
            (
                brute_force.parse_digits(parking)
                if re.fullmatch("[0-9]+", parking)
                else None
            ),
            element.find("p", "card__description").text,
        )

    expected = [
        (fetch_id, position, *parse_extras(element))
        for fetch_id, _, html in fetches(data_dir)
        for position, element in enumerate(brute_force.cards(html))
    ]
    assert_same_rows(extraction.extract_card_extras(spark, data_dir), expected)


def test_default_selectors_extract_articles(spark, data_dir):
    expected = [
        (
            page_id,
            position,
            article.find("h1").text,
            article.find("p").text,
            article.find("p").find("b").text,
        )
        for page_id, _, html in read_rows(data_dir, "pages")
        for position, article in enumerate(
            e for e in brute_force.elements(html) if e.tag == "article"
        )
    ]
    assert_same_rows(extraction.extract_with_selectors(spark, data_dir), expected)


def test_selectors_are_configurable(spark, sample_dir):
    links_df = extraction.extract_with_selectors(
        spark, sample_dir, CardLayout("li", {"link": "a"})
    )
    expected = [
        (page_id, position, item.find("a").text)
        for page_id, _, html in read_rows(sample_dir, "pages")
        for position, item in enumerate(
            e for e in brute_force.elements(html) if e.tag == "li"
        )
    ]
    assert_same_rows(links_df, expected)


def test_selector_health_matches_brute_force(spark, data_dir):
    expected = []
    for day, pages in brute_force.group_by_key(
        fetches(data_dir), lambda row: row[1]
    ).items():
        cards_per_page = [
            list(map(brute_force.card_fields, brute_force.cards(row[2])))
            for row in pages
        ]
        all_cards = [fields for cards in cards_per_page for fields in cards]
        field_groups = ([0], [1], [2, 3], [4], [5], [6])
        missing_counts = [
            sum(any(fields[i] is None for i in group) for fields in all_cards)
            for group in field_groups
        ]
        is_broken = not all_cards or max(missing_counts) > len(all_cards) / 2
        expected.append(
            (
                day,
                len(pages),
                cards_per_page.count([]),
                len(all_cards),
                *missing_counts,
                is_broken,
            )
        )
    assert_same_rows(crawl.selector_health_daily(spark, data_dir), expected)


def test_price_reconciliation_matches_brute_force(spark, data_dir):
    def parse_amount(text: str | None, prefix_pattern: str = "") -> int | None:
        match = re.search(rf"{prefix_pattern}([0-9][0-9.]*)", text or "")
        return brute_force.parse_digits(match and match[1])

    def reconcile_card(element: brute_force.Element) -> tuple:
        rent, total = map(parse_amount, brute_force.card_fields(element)[:2])
        if None in (rent, total):
            return "unpriced", None
        fees_text = element.find("p", "card__fees").text
        fees = [
            fee
            for label in (r"Cond\.", "IPTU")
            if (fee := parse_amount(fees_text, rf"{label} R\$[ \xa0]")) is not None
        ]
        difference = total - rent - sum(fees)
        return (
            "below_rent"
            if total < rent
            else "no_fees" if not fees else "differs" if difference else "adds_up"
        ), difference

    cards = [
        (date, *reconcile_card(element))
        for _, date, html in fetches(data_dir)
        for element in brute_force.cards(html)
    ]
    expected = [
        (
            date,
            status,
            len(rows),
            None if status == "unpriced" else fmean(row[2] for row in rows),
        )
        for (date, status), rows in brute_force.group_by_key(
            cards, lambda row: row[:2]
        ).items()
    ]
    assert_same_rows(extraction.card_price_reconciliation(spark, data_dir), expected)


def test_reconcile_prices_assigns_each_status(spark):
    def make_card_with_fees(fees_text: str) -> str:
        return card().replace(
            "</section>", f'</section><p class="card__fees">{fees_text}</p>'
        )

    below_rent = card().replace("Total R$ 3000", "R$ 1.999,90")
    unpriced = card().replace("2500", "")
    cards = [
        make_card_with_fees("Cond. R$ 450 • IPTU R$ 50"),
        make_card_with_fees("IPTU R$ 50"),
        card(),
        below_rent,
        unpriced,
    ]
    pages_df = make_df(spark, [page(1, "".join(cards))] * 2, STORED_PAGES_SCHEMA)
    difference_by_status = {
        "adds_up": 0.0,
        "differs": 450.0,
        "no_fees": 500.0,
        "below_rent": -501.0,
        "unpriced": None,
    }
    expected = [
        (make_date(0), status, 1, difference)
        for status, difference in difference_by_status.items()
    ]
    assert_same_rows(extraction.reconcile_prices(pages_df), expected)
