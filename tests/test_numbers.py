import pytest
from pyspark.sql.functions import col

from rentfold.functions.addresses import neighborhood_of
from rentfold.functions.numbers import count_number, digits_number, first_amount
from rentfold.operators.cleaning import to_silver
from rentfold.schemas import RAW_LISTINGS_SCHEMA
from tests import brute_force
from tests.awkward import EDGE_CASE_TABLES
from tests.compare import assert_same_rows, collect_rows
from tests.rows import DEFAULT_ADDRESS, make_df, make_raw_listing

PARSER_CASES = {
    digits_number: {
        "R$ 2.500/mês": 2500,
        "R$ 1.234,56": 123456,
        "70 m²": 70,
        "70 m2": 702,
        "50 - 70 m²": 5070,
        "-5": 5,
        "2147483647": 2147483647,
        **dict.fromkeys(["", "Sob consulta", "R$ 9.999.999.999", "２", None]),
    },
    count_number: {
        **dict.fromkeys(["2", " 2 ", "+2", "2.5", "2.", "\t2\n", "02"], 2),
        "-1": -1,
        **dict.fromkeys(
            ["", "2 - 3", "2 quartos", "1e1", ".5", "2147483648", "2 ", ":", None]
        ),
    },
    first_amount: {"R$ 1.234,56": 1234, "70 m2": 70, ". 3. 4": 3, "none": None},
    neighborhood_of: {
        "Rua A, Vila B, Porto C": " Vila B",
        ", Vila B": " Vila B",
        "Rua A, 12, Vila B": " 12",
        "Rua A,": "",
        "Rua A,,C": "",
        "Rua A": None,
        "": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", PARSER_CASES, ids=lambda rule: rule.__name__)
def test_parser_returns_expected_values(spark, configure, rule, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    input_df = make_df(
        spark, [(text,) for text in PARSER_CASES[rule]], "text string"
    ).repartition(1)
    assert (
        dict(collect_rows(input_df.select("text", rule(col("text")))))
        == PARSER_CASES[rule]
    )


def test_silver_deduplicates_across_price_formats_and_keeps_price_changes(spark):
    rows = [
        make_raw_listing("R$ 2.500"),
        make_raw_listing("R$ 2500", on=7),
        make_raw_listing("R$ 2.400", on=14),
        make_raw_listing(""),
    ]
    assert_same_rows(
        to_silver(make_df(spark, rows, RAW_LISTINGS_SCHEMA)),
        [
            (2500, 900, DEFAULT_ADDRESS, 70, 2, 1),
            (2400, 900, DEFAULT_ADDRESS, 70, 2, 1),
        ],
    )


def test_silver_ignores_duplicates_and_row_order(spark, awkward_dir):
    rows = EDGE_CASE_TABLES["raw_listings"]
    expected = {listing for _, listing in brute_force.sightings(awkward_dir)}
    assert_same_rows(
        to_silver(make_df(spark, rows[::-1] * 2, RAW_LISTINGS_SCHEMA).repartition(5)),
        expected,
    )
