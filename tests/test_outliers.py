import pytest

from rentfold.operators.outliers import remove_outliers
from rentfold.reports.screening import (
    find_outlier_listings,
    zscore_filter,
    zscore_until_stable,
)
from rentfold.schemas import GOLD_SCHEMA
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.rows import DEFAULT_ADDRESS, make_df, read_rows


@pytest.mark.parametrize(
    "values, threshold, kept",
    [
        pytest.param([-1, 0, 1], 1, 3, id="the bound itself is kept"),
        pytest.param(
            [0.1] * 17 + [0.4, -0.2], 3, 19, id="also where rounding blurs it"
        ),
        pytest.param([0] * 9 + [100], 3, 10, id="ten rows are too few to flag any"),
        pytest.param([0] * 10 + [100], 3, 10, id="eleven are enough"),
        pytest.param([0.1] * 7, 3, 0, id="a constant drops every row"),
        pytest.param([5], 3, 0, id="so does a single row"),
        pytest.param([1, 2, float("nan")], 3, 0, id="and an undefined deviation"),
        pytest.param([], 3, 0, id="no rows"),
    ],
)
def test_remove_outliers_on_single_column(spark, values, threshold, kept):
    df = make_df(spark, [(float(value),) for value in values], "x double").repartition(
        5
    )
    assert remove_outliers(df, ["x"], threshold).count() == kept


def test_filtering_one_column_unmasks_outlier_in_next_column(spark):
    df = make_df(
        spark, [(0, 0)] * 10 + [(1, 1)] * 10 + [(1000, 1000), (0, 10)], "a int, b int"
    )
    assert remove_outliers(df, ["a", "b"]).count() == 20
    assert remove_outliers(df, ["b", "a"]).count() == 21


def test_zscore_filter_accepts_custom_columns_and_threshold(spark, sample_dir):
    served_rows = read_rows(sample_dir, "served_listings")
    assert zscore_filter(spark, sample_dir, ["floor_size"], 1000).count() == len(
        served_rows
    )
    outliers = brute_force.find_outliers(served_rows, 3)
    assert_same_rows(
        zscore_filter(spark, sample_dir, ["floor_size"]), set(served_rows) - outliers
    )


def test_outlier_audit_reports_zero_variance_column(spark):
    df = make_df(
        spark,
        [(1, total, DEFAULT_ADDRESS, 50, 2, 1, -19.6, -49.4, "") for total in (1, 2)],
        GOLD_SCHEMA,
    )
    assert {row[6:] for row in collect_rows(find_outlier_listings(df))} == {
        ("latitude", -19.6, -19.6, 0.0, None)
    }


def test_zscore_until_stable_matches_brute_force(spark, data_dir):
    tables = (
        read_rows(data_dir, name) for name in ("silver_archive", "geocode_lookup")
    )
    remaining = brute_force.located(*tables)
    expected, iteration, previous_count = [], 0, None
    while len(remaining) != previous_count:
        iteration, previous_count = iteration + 1, len(remaining)
        for column, column_index in brute_force.GOLD_COLUMN_INDEXES.items():
            outliers = brute_force.find_outliers(remaining, column_index) or set()
            expected += [(*row[:6], iteration, column) for row in outliers]
            remaining = [row for row in remaining if row not in outliers]
    expected += [(*row[:6], None, None) for row in remaining]
    assert_same_rows(zscore_until_stable(spark, data_dir), expected)
