from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

from pyspark.sql.functions import col, when

from rentfold.reports import dashboard, summaries
from rentfold.schemas import GOLD_SCHEMA
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.rows import make_df, read_rows


def test_approx_rent_quantiles_are_within_one_percentile_rank(spark, data_dir):
    prices = [
        (row[1], brute_force.parse_digits(row[3]))
        for row in read_rows(data_dir, "raw_listings")
    ]
    pairs = [
        (period, price)
        for day, price in prices
        if price is not None
        for period in (f"{day:%Y-%m}", "all")
    ]
    prices_by_period = {
        key: sorted(p for _, p in rows)
        for key, rows in brute_force.group_by_key(pairs, lambda r: r[0]).items()
    }

    actual = sorted(collect_rows(summaries.approx_rent_quantiles(spark, data_dir)))
    assert [row[:3] for row in actual] == [
        (period, pct, len(prices_by_period[period]))
        for period in sorted(prices_by_period)
        for pct in summaries.DEFAULT_PERCENTILES
    ]
    for period, pct, n, price in actual:
        lower_rank = bisect_left(prices_by_period[period], price)
        upper_rank = bisect_right(prices_by_period[period], price)
        assert lower_rank < upper_rank
        assert lower_rank / n <= (pct + 1) / 100 and upper_rank / n >= (pct - 1) / 100
    assert all(a[3] <= b[3] for a, b in zip(actual, actual[1:]) if a[0] == b[0])


def test_approx_distinct_listings_are_within_five_percent(spark, data_dir):
    observations = [
        (listing[2].split(",")[1], period, listing)
        for day, listing in brute_force.sightings(data_dir)
        if "," in listing[2]
        for period in (f"{day:%Y-%m}", "all")
    ]
    groups = brute_force.group_by_key(observations, lambda row: row[:2])
    actual = collect_rows(summaries.approx_distinct_listings(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for *key, _, estimate in actual:
        exact = len(set(groups[tuple(key)]))
        assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_finds_frequent_addresses_among_many_rare_ones(spark):
    row_id = col("id")
    address = (
        when(row_id >= 99_900, "late")
        .when(row_id % 3 == 0, "")
        .otherwise(row_id.cast("string"))
    )
    addresses_df = spark.range(100_000, numPartitions=7).select(
        address.alias("address")
    )
    assert_same_rows(
        summaries.find_frequent_addresses(addresses_df),
        [("", 33_300, 100_000), ("late", 100, 100_000)],
    )


def test_sample_is_representative_of_each_neighborhood(spark, data_dir):
    population = brute_force.group_by_key(
        read_rows(data_dir, "served_listings"), lambda row: row[8]
    )
    sample = brute_force.group_by_key(
        collect_rows(dashboard.dashboard_sample(spark, data_dir)), lambda row: row[8]
    )
    assert sample.keys() == population.keys()
    for neighborhood, sampled_rows in sample.items():
        assert (
            len(sampled_rows)
            == len({row[:6] for row in sampled_rows})
            == min(100, len(population[neighborhood]))
        )
        assert {row[:6] for row in sampled_rows} <= {
            row[:6] for row in population[neighborhood]
        }
        assert {row[9] for row in sampled_rows} == {
            len(population[neighborhood]) / len(sampled_rows)
        }
        for col_index in (1, 3):
            values = sorted(row[col_index] for row in population[neighborhood])
            ranks = (
                bisect_left(values, row[col_index])
                + bisect_right(values, row[col_index])
                for row in sampled_rows
            )
            assert (
                abs(fmean(ranks) / 2 / len(values) - 0.5)
                <= 1.2 / len(sampled_rows) ** 0.5
            )


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    rows = read_rows(sample_dir, "served_listings")

    def draw_sample(rows: list[tuple], seed: int) -> set[tuple]:
        return set(
            collect_rows(
                dashboard.weighted_sample(make_df(spark, rows, GOLD_SCHEMA), 5, seed)
            )
        )

    assert draw_sample(rows, 1) == draw_sample(rows[::-1], 1) != draw_sample(rows, 2)
    assert max(Counter(row[8] for row in draw_sample(rows, 1)).values()) == 5
