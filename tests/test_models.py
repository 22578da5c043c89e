import math
import re
import zlib
from collections import Counter
from datetime import timedelta
from statistics import fmean, median

import numpy as np
import pytest

from rentfold.models import (
    anomalies,
    estimates,
    forecast,
    hedonic,
    neighborhoods,
    rent_index,
    segments,
)
from rentfold.schemas import GOLD_SCHEMA, RAW_LISTINGS_SCHEMA
from tests import brute_force
from tests.brute_force import group_by_key, get_week_start
from tests.compare import assert_same_rows, collect_rows
from tests.rows import DEFAULT_ADDRESS, make_date, make_df, make_raw_listing, read_rows


def held_out(address: str) -> bool:
    return zlib.crc32(address.encode()) % 5 == 0


def served(data_dir: str, *positive_col_indices: int) -> list[tuple]:
    return [
        row
        for row in read_rows(data_dir, "served_listings")
        if all(row[i] > 0 for i in positive_col_indices)
    ]


def test_hedonic_fit_matches_least_squares_with_neighborhood_dummies(spark, data_dir):
    rows = served(data_dir, 0, 3)
    counts = Counter(row[8] for row in rows)
    expected = []
    if rows:
        design_matrix = [
            [math.log(row[3]), row[4], row[5], *(row[8] == name for name in counts)]
            for row in rows
        ]
        size_elasticity, *log_coefs = np.linalg.lstsq(
            np.array(design_matrix), np.log([row[0] for row in rows])
        )[0].tolist()
        room_factor, bathroom_factor, *base_rents = map(math.exp, log_coefs)
        expected = [
            (*item, base_rent, size_elasticity, room_factor, bathroom_factor)
            for item, base_rent in zip(counts.items(), base_rents)
        ]
    assert_same_rows(hedonic.hedonic_rent_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    "bathrooms", [lambda n: 1, lambda n: n % 3 + 1], ids=["constant", "as rooms"]
)
def test_models_return_nulls_for_collinear_features(spark, bathrooms):
    rows = [
        (
            900 + n * n,
            2000 + n,
            DEFAULT_ADDRESS,
            40 + n,
            n % 3,
            bathrooms(n),
            0.0,
            0.0,
            "a",
        )
        for n in range(30)
    ]
    listings_df = make_df(spark, rows, GOLD_SCHEMA).repartition(4)
    assert collect_rows(hedonic.fit_hedonic_model(listings_df)) == [
        ("a", 30, None, None, None, None)
    ]
    assert {
        row[6:] for row in collect_rows(anomalies.compute_anomaly_scores(listings_df))
    } == {(None, None)}


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    rows, scores = served(data_dir, 0, 1, 3), []
    if rows:
        features = np.array(
            [[*np.log([row[0], row[1], row[3]]), row[4], row[5]] for row in rows]
        )
        centered = features - features.mean(axis=0)
        scores = (
            (centered @ np.linalg.inv(np.cov(features.T)) * centered)
            .sum(axis=1)
            .tolist()
        )
    expected = [(*row[:6], score, score > 20.515) for row, score in zip(rows, scores)]
    assert_same_rows(anomalies.listing_anomaly_scores(spark, data_dir), expected)


def test_rent_index_matches_least_squares_over_all_pairs(spark, data_dir):
    observations = [
        (row[2:], get_week_start(date), row[0])
        for date, row in brute_force.sightings(data_dir)
        if row[2] and row[0]
    ]
    pairs = []
    for rows in group_by_key(observations, lambda row: row[0]).values():
        weekly_min_prices = sorted(
            (week, min(r[2] for r in week_rows))
            for week, week_rows in group_by_key(rows, lambda r: r[1]).items()
        )
        pairs += [
            (a, b, math.log(q / p))
            for (a, p), (b, q) in zip(weekly_min_prices, weekly_min_prices[1:])
            if p <= 2 * q <= 4 * p
        ]
    pair_counts = Counter(week for pair in pairs for week in pair[:2])
    weeks, effects = sorted(pair_counts), []
    if pairs:
        design_matrix = np.array(
            [[(week == b) - (week == a) for week in weeks[1:]] for a, b, _ in pairs]
        )
        effects = [0.0, *np.linalg.lstsq(design_matrix, [pair[2] for pair in pairs])[0]]
    expected = [
        (week, pair_counts[week], 100 * math.exp(effect))
        for week, effect in zip(weeks, effects)
    ]
    assert_same_rows(rent_index.repeat_rent_index(spark, data_dir), expected)


def test_rent_index_is_null_for_weeks_disconnected_from_base_week(spark):
    rows = [
        make_raw_listing(1000),
        make_raw_listing(1100, on=7),
        make_raw_listing(9000, on=14),
        make_raw_listing(9900, on=28),
    ]
    assert_same_rows(
        rent_index.rent_index(make_df(spark, rows, RAW_LISTINGS_SCHEMA)),
        [
            (make_date(0), 1, 100.0),
            (make_date(7), 1, 110.0),
            (make_date(14), 1, None),
            (make_date(28), 1, None),
        ],
    )


def test_fair_rent_model_beats_neighborhood_median_baseline(spark, data_dir):
    rows = served(data_dir, 0, 3)
    train_rows, test_rows = (
        [row for row in rows if held_out(row[2]) == is_holdout]
        for is_holdout in (False, True)
    )
    predictions = {
        row[:6]: row[6:]
        for row in collect_rows(estimates.fair_rent_model(spark, data_dir))
    }
    assert predictions.keys() == {row[:6] for row in test_rows}
    assert all(
        0 < low <= estimate <= high < math.inf
        for estimate, low, high in predictions.values()
    )
    if len(test_rows) >= 500:
        median_rates = {
            name: median(r[0] / r[3] for r in group)
            for name, group in group_by_key(train_rows, lambda r: r[8]).items()
        }
        global_median = median(row[0] / row[3] for row in train_rows)
        baseline_error = median(
            abs(row[3] * median_rates.get(row[8], global_median) / row[0] - 1)
            for row in test_rows
        )
        assert (
            median(
                abs(prediction[0] / row[0] - 1)
                for row, prediction in predictions.items()
            )
            < baseline_error
        )
        assert (
            0.7
            <= fmean(
                low <= row[0] <= high for row, (_, low, high) in predictions.items()
            )
            <= 0.9
        )


def test_holdout_rents_do_not_leak_and_saved_model_reproduces_scores(
    spark, sample_dir, tmp_path
):
    rows = served(sample_dir, 0, 3)
    estimates.train_fair_rent(
        make_df(spark, rows, GOLD_SCHEMA), str(tmp_path / "saved")
    )
    perturbed_df = make_df(
        spark,
        [(r[0] + 777, r[1] * 2, *r[2:]) if held_out(r[2]) else r for r in rows],
        GOLD_SCHEMA,
    )
    retrained_df = estimates.train_fair_rent(perturbed_df, str(tmp_path / "altered"))
    rescored_df = estimates.score_fair_rent(
        perturbed_df, str(tmp_path / "saved")
    ).select(*retrained_df.columns)
    assert_same_rows(
        retrained_df, [row for row in collect_rows(rescored_df) if held_out(row[2])]
    )


def test_floor_size_imputation_beats_room_count_median_baseline(spark, data_dir):
    typed_rows = (
        brute_force.typed(row[3:]) for row in read_rows(data_dir, "raw_listings")
    )
    valid_rows = {
        (*row[:3], row[3] or None, *row[4:])
        for row in typed_rows
        if all(row[:3]) and None not in row[4:]
    }
    train_rows = [row for row in valid_rows if row[3] and not held_out(row[2])]
    predictions = collect_rows(estimates.impute_floor_size(spark, data_dir))
    assert_same_rows([row[:6] for row in predictions], valid_rows - set(train_rows))
    assert all(0 < row[6] < math.inf for row in predictions)
    test_rows = [row for row in predictions if row[3]]
    if len(test_rows) >= 500:
        median_sizes = {
            rooms: median(r[3] for r in group)
            for rooms, group in group_by_key(train_rows, lambda r: r[4]).items()
        }
        global_median = median(row[3] for row in train_rows)
        baseline_error = median(
            abs(median_sizes.get(row[4], global_median) / row[3] - 1)
            for row in test_rows
        )
        assert (
            median(abs(row[6] / row[3] - 1) for row in test_rows)
            <= 0.9 * baseline_error
        )


def test_segments_have_lower_inertia_than_size_bands(spark, data_dir, tmp_path):
    assignments = collect_rows(
        segments.listing_segments(spark, data_dir, str(tmp_path / "profiles"))
    )
    assert_same_rows(
        [row[:6] for row in assignments], [row[:6] for row in served(data_dir, 1, 3)]
    )
    profiles_df = spark.read.parquet(str(tmp_path / "profiles")).select(
        "segment", "listings"
    )
    assert dict(collect_rows(profiles_df)) == Counter(row[6] for row in assignments)
    if len(assignments) >= 500:
        assignments.sort(key=lambda row: (row[3], row[1]))
        features = np.array(
            [
                [math.log(row[1]), math.log(row[3]), row[4], row[5]]
                for row in assignments
            ]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
        labels = np.array([row[6] for row in assignments])
        assert set(labels) == set(range(8))
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(8)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
        baseline_inertia = sum(
            ((band - band.mean(axis=0)) ** 2).sum()
            for band in np.array_split(features, 8)
        )
        assert (
            squared_distances[np.arange(len(labels)), labels].sum() < baseline_inertia
        )


def test_identical_listings_share_one_segment(spark):
    rows = [
        (price, 2000, DEFAULT_ADDRESS, 50, 2, 1, 0.0, 0.0, "") for price in range(5)
    ]
    assert {
        row[6]
        for row in collect_rows(
            segments.assign_segments(make_df(spark, rows, GOLD_SCHEMA))
        )
    } == {0}


def test_neighborhood_accuracy_is_comparable_to_nearest_neighbor_baseline(
    spark, data_dir
):
    def classify_site(site: tuple) -> str | None:
        return (
            "unnamed"
            if re.fullmatch("[0-9 ]*", site[3])
            else "held_out" if held_out(site[0]) else None
        )

    sites = {
        (r[2], *r[6:]) for r in served(data_dir) if abs(r[6]) <= 90 and abs(r[7]) <= 180
    }
    train_sites = [site for site in sites if classify_site(site) is None]
    predictions = collect_rows(
        neighborhoods.neighborhood_from_coordinates(spark, data_dir)
    )
    assert_same_rows(
        [row[:5] for row in predictions],
        [(*site, classify_site(site)) for site in sites if classify_site(site)],
    )
    assert {row[5] for row in predictions} <= {site[3] for site in train_sites}
    test_rows = [row for row in predictions if row[4] == "held_out"]
    if len(test_rows) >= 200:
        nearest_labels = (
            min(
                (brute_force.haversine_metres(row[1:3], s[1:3]), s[3])
                for s in train_sites
            )[1]
            for row in test_rows
        )
        baseline_accuracy = fmean(
            name == row[3] for name, row in zip(nearest_labels, test_rows)
        )
        assert fmean(row[5] == row[3] for row in test_rows) >= baseline_accuracy - 0.05


def test_forecast_error_is_comparable_to_last_value_baseline(spark, data_dir):
    observations = {
        (get_week_start(date), r)
        for date, r in brute_force.sightings(data_dir)
        if r[0] and r[3] and "," in r[2]
    }
    weekly_groups = group_by_key(
        observations, lambda item: (item[1][2].split(",")[1], item[0])
    )
    median_rates = {
        key: median(row[0] / row[3] for _, row in items)
        for key, items in weekly_groups.items()
    }
    last_week = get_week_start(
        max(
            (row[1] for row in read_rows(data_dir, "raw_listings")),
            default=make_date(0),
        )
    )
    holdout_weeks = [last_week - timedelta(7 * offset) for offset in range(4)]
    last_train_rates = {
        name: rate
        for (name, week), rate in sorted(median_rates.items())
        if week < holdout_weeks[-1]
    }

    predictions = collect_rows(forecast.rent_forecast(spark, data_dir))
    expected = [
        (name, week, median_rates.get((name, week)))
        for name in last_train_rates
        for week in holdout_weeks
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 < row[3] < math.inf for row in predictions)
    test_rows = [row for row in predictions if row[2]]
    if len(test_rows) >= 200:
        baseline_error = median(
            abs(math.log(last_train_rates[row[0]] / row[2])) for row in test_rows
        )
        assert (
            median(abs(math.log(row[3] / row[2])) for row in test_rows)
            <= 1.15 * baseline_error
        )


def test_holdout_weeks_do_not_leak_into_forecast(spark):
    def run_backtest(holdout_price: int) -> set[tuple]:
        rows = [
            make_raw_listing(
                2000 + week % 3 * 100 if week < 12 else holdout_price, on=7 * week
            )
            for week in range(16)
        ]
        return {
            (row[1], row[3])
            for row in collect_rows(
                forecast.backtest(make_df(spark, rows, RAW_LISTINGS_SCHEMA))
            )
        }

    assert run_backtest(2000) == run_backtest(9000)


def test_distant_cluster_does_not_affect_neighborhood_predictions(spark, sample_dir):
    rows = served(sample_dir)
    distant_rows = [
        (1, 1, f"Street {n}", 1, 1, 1, 48.0 + n * 1e-7, 11.0, "Elsewhere")
        for n in range(300)
    ]
    predictions_df = neighborhoods.impute_site_neighborhoods(
        make_df(spark, rows + distant_rows, GOLD_SCHEMA)
    ).filter("neighborhood != 'Elsewhere'")
    assert_same_rows(
        predictions_df,
        neighborhoods.impute_site_neighborhoods(make_df(spark, rows, GOLD_SCHEMA)),
    )
