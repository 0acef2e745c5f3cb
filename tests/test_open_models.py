"""Tests for models without a closed-form solution: held-out accuracy and absence of target leakage."""

from datetime import date, datetime
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.models import (
    change_points,
    classifier,
    day_ahead,
    efficiency,
    features,
    forecast,
    regimes,
)
from gustline.operators.hourly import TURBINE_HOUR_KEYS
from gustline.queries import learning
from gustline.sources.fleet import Fleet
from tests import odd_fleet
from tests.support import (
    READINGS_SCHEMA,
    START,
    assert_same_rows,
    timestamp_at,
    create_df,
    read_numeric_readings,
    make_reading,
    sample_data_path,
    write_fleet,
)

KEYS = list(TURBINE_HOUR_KEYS)


@pytest.fixture(params=["sf0.001", "sf0.01"])
def data_dir(request) -> str:
    return sample_data_path(request.param)


def join_turbine_hours(spark, result_df, data_dir):
    hourly_df = features.turbine_hours(Fleet(spark, data_dir).readings())
    return result_df.join(
        hourly_df.drop(*set(result_df.columns) - set(KEYS)), KEYS
    ).toPandas()


def write_fleet_with_altered_power(tmp_path, start: datetime) -> str:
    """Write the edge-case fleet with its power values overwritten from ``start`` onward."""
    altered_rows = [
        (
            (*row[:5], "1234", *row[6:])
            if row[2] and row[2] >= start and row[5] not in odd_fleet.INVALID_NUMBERS
            else row
        )
        for row in odd_fleet.build_tables()["readings"]
    ]
    return write_fleet(tmp_path, {"readings": altered_rows})


def test_efficiency_model_outperforms_theoretical_curve(spark, data_dir):
    hourly_pdf = join_turbine_hours(
        spark, learning.improved_power_model(spark, data_dir), data_dir
    )
    mae = (
        hourly_pdf[["prediction", "theo_power_curve_average"]]
        .sub(hourly_pdf.active_power_average, axis=0)
        .abs()
        .mean()
    )
    assert np.isfinite(hourly_pdf.prediction).all()
    assert mae.prediction <= 0.95 * mae.theo_power_curve_average


def test_classifier_is_accurate_and_calibrated(spark, data_dir):
    hourly_pdf = join_turbine_hours(
        spark, learning.status_classifier(spark, data_dir), data_dir
    )
    band_indices = np.digitize(hourly_pdf.theo_power_curve_average, [200, 600, 1000])
    baseline_statuses = np.array(["Low", "Medium", "High", "Exceptional"])[band_indices]
    accuracy = (hourly_pdf.predicted_status == hourly_pdf.generation_status).mean()
    assert accuracy >= (baseline_statuses == hourly_pdf.generation_status).mean() - 0.03
    assert hourly_pdf.confidence.between(
        0, 1
    ).all() and hourly_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.1)


def test_classifier_handles_rare_statuses_and_large_curve_values(spark):
    power_curve_pairs = [
        (100, 100),
        (400, 400),
        (800, 800),
        (0, 3500),
        *((1100 + 40 * step,) * 2 for step in range(46)),
    ]
    rows = [
        make_reading(turbine, 60 * hour, power, 9, curve, 180)
        for hour in range(-40, 40)
        for turbine, (power, curve) in enumerate(power_curve_pairs)
    ]
    train_df, test_df = features.split_by_date(
        features.turbine_hours(create_df(spark, rows, READINGS_SCHEMA)),
        date(2018, 1, 1),
    )
    assert (
        classifier.classify_status(train_df, test_df)
        .where("predicted_status = generation_status")
        .count()
        == 2000
    )


def test_day_ahead_forecast_outperforms_historical_quantiles_without_leakage(spark):
    fleet = Fleet(spark, sample_data_path("sf0.01"))
    quantile_levels = np.array([0.1, 0.5, 0.9])
    forecast_pdf = day_ahead.day_ahead_forecast(
        fleet.readings(), fleet.turbines(), START
    ).toPandas()
    readings_pdf = read_numeric_readings(fleet.data_dir).merge(
        fleet.turbines().toPandas()
    )
    site_power = (
        readings_pdf.groupby(["site_id", "hour_start", "turbine_id"])
        .power.mean()
        .groupby(level=[0, 1])
        .mean()
        .dropna()
    )
    forecast_keys = [(site, hour) for site, hour in site_power.index if hour >= START]
    histories = {
        (site, hour): site_power[site][site_power[site].index < hour.floor("D")]
        for site, hour in forecast_keys
    }
    histories = {
        key: history for key, history in histories.items() if len(history) >= 72
    }
    assert len(forecast_pdf) == len(histories)
    actual, *quantiles = (
        forecast_pdf.set_index(["site_id", "hour_start"])
        .loc[list(histories)]
        .to_numpy()
        .T
    )
    assert actual == pytest.approx(site_power[list(histories)].to_numpy())

    def pinball_loss(predicted: np.ndarray) -> float:
        errors = actual[:, None] - predicted
        return np.maximum(
            quantile_levels * errors, (quantile_levels - 1) * errors
        ).mean()

    baseline = np.array(
        [
            np.quantile(history, quantile_levels, method="inverted_cdf")
            for history in histories.values()
        ]
    )
    assert pinball_loss(np.transpose(quantiles)) <= 0.85 * pinball_loss(baseline)
    assert 0.7 <= np.mean((quantiles[0] <= actual) & (actual <= quantiles[2])) <= 0.9
    assert (np.diff(quantiles, axis=0) >= 0).all()

    altered_df = fleet.readings().withColumn(
        "activepower_kw", F.expr("if(signal_ts < '2018-01-03', activepower_kw, '7')")
    )
    altered_forecast_pdf = (
        day_ahead.day_ahead_forecast(altered_df, fleet.turbines(), START)
        .where("hour_start < '2018-01-04'")
        .toPandas()
    )
    joined_pdf = forecast_pdf.merge(altered_forecast_pdf, on=["site_id", "hour_start"])
    assert len(joined_pdf) > 100 and joined_pdf.p90_x.to_numpy() == pytest.approx(
        joined_pdf.p90_y.to_numpy()
    )


def test_change_points_match_brute_force_search():
    def enumerate_segmentations(size: int) -> list[list[int]]:
        return [[size]] * (size >= 3) + [
            [first, *rest]
            for first in range(3, size)
            for rest in enumerate_segmentations(size - first)
        ]

    def score_segmentation(values: np.ndarray, lengths: list[int]) -> tuple:
        squared_error = sum(
            np.var(values[start:end]) * (end - start)
            for start, end in pairwise(np.cumsum([0, *lengths]))
        )
        return round(squared_error + 0.25 * len(lengths), 9), len(lengths), lengths

    rng = np.random.default_rng(6)
    for size in [*range(17)] * 12:
        values = np.repeat(rng.integers(3, size=size) / 2, rng.integers(1, 5, size))[
            :size
        ]
        expected = min(
            enumerate_segmentations(size),
            key=lambda lengths: score_segmentation(values, lengths),
            default=[],
        )
        assert change_points.find_optimal_segmentation(values, 3, 0.25) == expected


def test_efficiency_drop_starts_new_segment(spark):
    rows = [
        make_reading(1, 120 * step, 900 if step < 8 else 400, curve=1000)
        for step in range(14)
    ]
    rows += [
        make_reading(1, 60, 0, curve=1000),
        make_reading(1, 180, 5, curve=199),
        make_reading(2, 0, 900, curve=1000),
    ]
    segments = change_points.efficiency_segments(
        create_df(spark, rows, READINGS_SCHEMA)
    ).collect()
    assert_same_rows(
        segments,
        [
            (1, timestamp_at(0), timestamp_at(840), 8, 0.9, None),
            (1, timestamp_at(960), timestamp_at(1560), 6, 0.4, -0.5),
        ],
    )


def test_next_hour_forecast_outperforms_persistence_baseline(spark, data_dir):
    forecast_pdf = learning.next_hour_forecast(spark, data_dir).toPandas()
    rmse = (
        forecast_pdf[["forecast", "previous_power"]].sub(
            forecast_pdf.active_power_average, axis=0
        )
        ** 2
    ).mean() ** 0.5
    assert np.isfinite(forecast_pdf.forecast).all()
    assert rmse.forecast <= 0.99 * rmse.previous_power


@pytest.mark.parametrize(
    "query", [learning.improved_power_model, learning.status_classifier]
)
def test_held_out_power_does_not_leak_into_predictions(
    spark, odd_data, tmp_path, query
):
    result_dfs = [
        query(spark, path)
        for path in (odd_data, write_fleet_with_altered_power(tmp_path, START))
    ]
    original_rows, altered_rows = (
        df.drop("active_power_average", "generation_status").collect()
        for df in result_dfs
    )
    assert original_rows and all(None not in row for row in original_rows)
    assert_same_rows(altered_rows, original_rows, tolerance=0)


def test_next_hour_forecast_uses_only_past_data(spark, odd_data, tmp_path):
    data_dirs = (odd_data, write_fleet_with_altered_power(tmp_path, timestamp_at(600)))
    result_dfs = [
        learning.next_hour_forecast(spark, path).drop("active_power_average")
        for path in data_dirs
    ]
    original_rows, altered_rows = (
        [row for row in df.collect() if row.hour_start <= timestamp_at(600)]
        for df in result_dfs
    )
    assert original_rows
    assert_same_rows(altered_rows, original_rows)


def test_models_handle_empty_training_set(spark):
    readings_df = create_df(
        spark,
        [make_reading(1, minute, 100 + minute, 5, 300, 10) for minute in (0, 60)],
        READINGS_SCHEMA,
    )
    empty_train_df, test_df = features.split_by_date(
        features.turbine_hours(readings_df), date(2018, 1, 1)
    )
    assert [
        row.prediction
        for row in efficiency.predict_by_efficiency(empty_train_df, test_df).collect()
    ] == [None] * 2
    assert [
        row[-2:]
        for row in classifier.classify_status(empty_train_df, test_df).collect()
    ] == [(None, None)] * 2
    assert forecast.next_hour_forecast(readings_df, START).collect() == [
        (1, timestamp_at(60), 160, 100, 100)
    ]


def test_models_handle_single_low_wind_training_hour(spark):
    readings_df = create_df(
        spark,
        [make_reading(1, -60, 5, 2, 0, 10), make_reading(2, 0, 700, 8, 800, 10)],
        READINGS_SCHEMA,
    )
    train_df, test_df = features.split_by_date(
        features.turbine_hours(readings_df), date(2018, 1, 1)
    )
    assert efficiency.predict_by_efficiency(train_df, test_df).first().prediction == 800
    assert classifier.classify_status(train_df, test_df).first().predicted_status in (
        "Low",
        "High",
    )


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_regimes_converge_with_inertia_no_higher_than_status_bands(
    spark, odd_data, name
):
    data_dir = odd_data if name == "odd" else sample_data_path(name)
    hourly_pdf = join_turbine_hours(
        spark, learning.operating_regimes(spark, data_dir), data_dir
    )
    hourly_pdf["shortfall"] = (
        hourly_pdf.theo_power_curve_average - hourly_pdf.active_power_average
    )
    points = hourly_pdf[["wind_speed_average", "active_power_average", "shortfall"]]
    points = points / points.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(hourly_pdf.regime).mean()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest_centroid == hourly_pdf.regime).mean() >= 0.99
    assert compute_inertia(hourly_pdf.regime) <= compute_inertia(
        hourly_pdf.generation_status
    )


@pytest.mark.parametrize(
    "powers", [[5], [5, 5, 6], [5] * 30 + [5.01, 5.02, 150], [0, 1, 2, 3, 5000]]
)
def test_regime_count_matches_distinct_points_up_to_four(spark, powers):
    readings_df = create_df(
        spark,
        [
            make_reading(turbine, 0, power, 7.3, 100, 0)
            for turbine, power in enumerate(powers)
        ],
        READINGS_SCHEMA,
    )
    clustered_rows = regimes.with_regimes(features.turbine_hours(readings_df)).collect()
    assert len(clustered_rows) == len(powers)
    assert {row.regime for row in clustered_rows} == set(
        range(min(4, len(set(powers))))
    )
