"""Test report edge cases on small inputs with hand-computed expected results."""

from rentfold.reports import dashboard, market
from tests.compare import assert_same_rows
from tests.rows import DEFAULT_ADDRESS, make_date, make_raw_listing, write_tables

FLAT_KEY = (DEFAULT_ADDRESS, 70, 2, 1)


def make_listing(
    total: int,
    neighborhood: str = "A",
    size: int = 50,
    price: int | None = None,
    address: str = DEFAULT_ADDRESS,
) -> tuple:
    return (
        total - 100 if price is None else price,
        total,
        address,
        size,
        2,
        1,
        -19.6,
        -49.4,
        neighborhood,
    )


def test_spell_continues_after_14_day_gap_and_ends_after_15_day_gap(spark, tmp_path):
    rows = [
        make_raw_listing(900, on=0),
        make_raw_listing(800, on=14),
        make_raw_listing(850, on=14),
        make_raw_listing(700, on=29),
        make_raw_listing(None, on=43),
    ]
    expected = [
        (*FLAT_KEY, make_date(0), make_date(14), 14, 2, 900, 800, False),
        (*FLAT_KEY, make_date(29), make_date(29), 0, 1, 700, 700, True),
    ]
    assert_same_rows(
        market.listing_spells(
            spark, write_tables(tmp_path / "open", raw_listings=rows)
        ),
        expected,
    )
    closed_spells_df = market.listing_spells(
        spark,
        write_tables(
            tmp_path / "closed", raw_listings=[*rows, make_raw_listing(None, on=44)]
        ),
    )
    assert_same_rows(closed_spells_df.select("still_open"), [(False,), (False,)])


def test_price_history_adds_version_for_reverted_price_but_not_for_gap(spark, tmp_path):
    rows = [
        make_raw_listing(900, on=0),
        make_raw_listing(900, on=60),
        make_raw_listing(950, on=61),
        make_raw_listing(800, on=61),
        make_raw_listing(900, on=62),
    ]
    assert_same_rows(
        market.flat_price_history(spark, write_tables(tmp_path, raw_listings=rows)),
        [
            (*FLAT_KEY, 1, 900, 1400, make_date(0), make_date(61), None),
            (*FLAT_KEY, 2, 800, 1300, make_date(61), make_date(62), 900),
            (*FLAT_KEY, 3, 900, 1400, make_date(62), None, 800),
        ],
    )


def test_tied_neighborhoods_share_a_rank_and_leave_a_gap(spark, tmp_path):
    rows = [
        make_listing(1000, "A"),
        make_listing(2000, "B", 100),
        make_listing(500, "C"),
        make_listing(9000, "D", 0),
        make_listing(900, "E", price=901),
    ]
    assert_same_rows(
        dashboard.neighborhood_ranking(
            spark, write_tables(tmp_path, served_listings=rows)
        ),
        [
            ("A", 1, 20.0, 0.1, 20 / 17.5, 1),
            ("B", 1, 20.0, 0.05, 20 / 17.5, 1),
            ("C", 1, 10.0, 0.2, 10 / 17.5, 3),
        ],
    )


def test_histogram_bins_round_down_for_negative_and_positive_totals(spark, tmp_path):
    rows = [make_listing(total) for total in (-501, -500, -1, 499, 500)]
    assert_same_rows(
        dashboard.rent_histogram(spark, write_tables(tmp_path, served_listings=rows)),
        [
            ("A", -1000, 1, 0.2, 0.2),
            ("A", -500, 2, 0.4, 0.6),
            ("A", 0, 1, 0.2, 0.8),
            ("A", 500, 1, 0.2, 1.0),
        ],
    )


def test_percentiles_interpolate_and_count_duplicate_values(spark, tmp_path):
    rows = [
        make_listing(total, size=size)
        for size, total in enumerate((1000, 1000, 2000, 6000))
    ] + [make_listing(700, "B")]
    assert_same_rows(
        dashboard.rent_percentiles(spark, write_tables(tmp_path, served_listings=rows)),
        [
            ("A", 2, 4, 1000.0, 1000.0, 1500.0, 3000.0, 4800.0),
            ("B", 2, 1, *[700.0] * 5),
        ],
    )


def test_best_value_ranking_breaks_ties_by_total_then_address(spark, tmp_path):
    rows = [
        make_listing(2000, size=100),
        *(make_listing(1000, address=address) for address in "jihgfedcbZ"),
    ]
    best_value_df = dashboard.best_value_listings(
        spark, write_tables(tmp_path, served_listings=rows)
    )
    assert_same_rows(
        best_value_df.select("value_rank", "address"), list(enumerate("Zbcdefghij", 1))
    )
