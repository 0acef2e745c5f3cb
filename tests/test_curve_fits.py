"""Compare per-turbine model fits with brute-force reference fits on the raw readings."""

import numpy as np
import pytest

from gustline.models.efficiency import huber_efficiency
from gustline.models.logistic import fit_logistic_curves
from gustline.models.weibull import fit_weibull
from gustline.operators.skew import TASK_ROWS_SETTING
from gustline.queries import wind
from gustline.sources.fleet import Fleet
from tests.support import (
    READINGS_SCHEMA,
    assert_same_rows,
    create_df,
    read_numeric_readings,
    make_reading,
    sample_data_path,
    write_fleet,
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_data) -> str:
    return odd_data if request.param == "odd" else sample_data_path("sf0.001")


@pytest.fixture(params=[10**6, 3], ids=["ordinary", "hot"])
def any_route(configure, request):
    configure({TASK_ROWS_SETTING: request.param})


def bisect_threshold(predicate, low: float, high: float) -> float:
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def fit_weibull_by_bisection(speeds: np.ndarray) -> tuple:
    if len(set(speeds)) < 10:
        return None, None
    scaled = speeds / speeds.max()
    logs = np.log(scaled)
    shape = bisect_threshold(
        lambda k: np.average(logs, weights=scaled**k) - 1 / k >= logs.mean(), 1e-4, 1e9
    )
    return shape, speeds.max() * np.mean(scaled**shape) ** (1 / shape)


def test_weibull_matches_reference_fit(spark, data_dir, any_route):
    turbines = (
        read_numeric_readings(data_dir)
        .query("0 < speed < 50")
        .groupby("turbine_id")
        .speed
    )
    expected = [
        (int(turbine), len(speeds), *fit_weibull_by_bisection(speeds.to_numpy()))
        for turbine, speeds in turbines
    ]
    assert_same_rows(fit_weibull(Fleet(spark, data_dir).readings()).collect(), expected)


def test_weibull_handles_extreme_speed_ranges(spark, any_route):
    turbine_speeds = [
        10 + np.arange(12) * 1e-5,
        10.0 ** -np.arange(0, 240, 20),
        np.array([5.0] * 900 + [*range(6, 49, 4)]),
    ]
    rows = [
        make_reading(turbine, None, speed=speed)
        for turbine, speeds in enumerate(turbine_speeds)
        for speed in speeds
    ]
    expected = [
        (turbine, len(speeds), *fit_weibull_by_bisection(speeds))
        for turbine, speeds in enumerate(turbine_speeds)
    ]
    assert_same_rows(
        fit_weibull(create_df(spark, rows, READINGS_SCHEMA)).collect(), expected
    )


def test_partitioned_fits_match_single_task_fits(spark, configure):
    rng = np.random.default_rng(3)
    speeds = 8 * rng.weibull(2, 3500)
    powers = 2000 / (1 + np.exp(8 - speeds)) + rng.uniform(1, 200, 3500)
    readings = create_df(
        spark,
        [make_reading(1, 0, *point) for point in zip(powers, speeds)],
        READINGS_SCHEMA,
    )
    expected_weibull = fit_weibull(readings).collect()
    expected_logistic = fit_logistic_curves(readings).first()
    configure({TASK_ROWS_SETTING: 1000})
    assert_same_rows(fit_weibull(readings).collect(), expected_weibull, tolerance=1e-12)
    assert fit_logistic_curves(readings).first().rmse == pytest.approx(
        expected_logistic.rmse, rel=1e-6
    )


def test_annual_energy_matches_simulation_excluding_downtime(spark, tmp_path):
    speeds = (8 * np.random.default_rng(2).weibull(2.2, 6000)).round(2)
    powers = 2000 / (1 + np.exp(8 - speeds))
    powers_with_downtime = np.where(np.arange(6000) % 50 == 0, 0, powers)
    rows = [make_reading(1, 0, *point) for point in zip(powers_with_downtime, speeds)]
    rows += [
        make_reading(1, 0, 5000, 99.9),
        make_reading(1, 0, 5000, -1),
        make_reading(2, 0, 100, 5),
        make_reading(None, None),
    ]
    (estimate,) = wind.annual_energy_estimate(
        spark, write_fleet(tmp_path, {"readings": rows})
    ).collect()
    assert tuple(estimate) == pytest.approx((1, powers.mean() * 8.76, 1), rel=0.01)


def fit_huber_by_bisection(power: np.ndarray, curve: np.ndarray) -> tuple:
    efficiency = bisect_threshold(
        lambda e: (curve * np.clip(power - e * curve, -50, 50)).sum() <= 0, -1e12, 1e12
    )
    abs_residual = np.abs(power - efficiency * curve)
    return (
        efficiency,
        np.where(
            abs_residual <= 50, abs_residual**2 / 2, 50 * (abs_residual - 25)
        ).mean(),
    )


def test_huber_matches_reference_fit(spark, data_dir, any_route):
    turbines = (
        read_numeric_readings(data_dir)
        .query("curve > 0 and power == power")
        .groupby("turbine_id")
    )
    expected = [
        (
            int(turbine),
            len(rows),
            *fit_huber_by_bisection(rows.power.to_numpy(), rows.curve.to_numpy()),
        )
        for turbine, rows in turbines
    ]
    assert_same_rows(
        huber_efficiency(Fleet(spark, data_dir).readings()).collect(), expected
    )


def test_huber_breaks_ties_by_smallest_efficiency(spark):
    rows = [
        make_reading(1, 0, power, curve=1000.1) for power in (0, 0, 900.3, 950.7)
    ] + [make_reading(2, 0, 70, curve=100)]
    actual = huber_efficiency(create_df(spark, rows, READINGS_SCHEMA)).select(
        "turbine_id", "efficiency", "mean_loss"
    )
    assert_same_rows(
        actual.collect(),
        [(1, 50 / 1000.1, (2 * 1250 + 50 * (825.3 + 875.7)) / 4), (2, 0.7, 0.0)],
    )


def test_huber_is_robust_to_extreme_sentinel_values(spark):
    rng = np.random.default_rng(4)
    curve = rng.uniform(100, 2000, 300)
    valid_power = 0.9 * curve + rng.normal(0, 30, 300)
    turbine_powers = [
        np.r_[sentinels, valid_power[len(sentinels) :]]
        for sentinels in ([-3.4e38], [-3.4e38, -3.39e38, 1e17, -7e13, -4e10])
    ]
    rows = [
        make_reading(turbine, 0, p, curve=c)
        for turbine, power in enumerate(turbine_powers)
        for p, c in zip(power, curve)
    ]
    expected = [
        (turbine, 300, *fit_huber_by_bisection(power, curve))
        for turbine, power in enumerate(turbine_powers)
    ]
    assert_same_rows(
        huber_efficiency(create_df(spark, rows, READINGS_SCHEMA)).collect(),
        expected,
        tolerance=1e-9,
    )


def find_min_logistic_rmse(speed: np.ndarray, power: np.ndarray) -> float:
    min_rmse = np.inf
    for steepness in np.geomspace(0.02, 10, 60):
        sigmoid = 1 / (
            1 + np.exp(-steepness * (speed - np.linspace(0, 25, 251)[:, None]))
        )
        plateau = np.minimum(
            (sigmoid * power).sum(axis=1) / (sigmoid**2).sum(axis=1), 2 * power.max()
        )
        min_rmse = min(
            min_rmse,
            np.sqrt(((plateau[:, None] * sigmoid - power) ** 2).mean(axis=1)).min(),
        )
    return min_rmse


def assert_good_logistic_fit(fit, speed: np.ndarray, power: np.ndarray) -> None:
    assert (
        0 <= fit.plateau_kw <= 2 * power.max()
        and 0 <= fit.steepness <= 10
        and 0 <= fit.midpoint_speed <= 25
    )
    predicted = fit.plateau_kw / (
        1 + np.exp(-fit.steepness * (speed - fit.midpoint_speed))
    )
    assert fit.reading_count == len(speed)
    assert fit.rmse == pytest.approx(
        np.sqrt(np.mean((predicted - power) ** 2)), abs=1e-9
    )
    assert fit.rmse <= 1.001 * find_min_logistic_rmse(speed, power) + 1e-9


def test_logistic_is_as_accurate_as_grid_search(spark, data_dir):
    points = read_numeric_readings(data_dir).query("power > 0 and 0 <= speed <= 25")
    turbines = {
        turbine: rows
        for turbine, rows in points.groupby("turbine_id")
        if len(rows) >= 100
    }
    fits = fit_logistic_curves(Fleet(spark, data_dir).readings()).collect()
    assert sorted(fit.turbine_id for fit in fits) == sorted(turbines)
    for fit in fits:
        assert_good_logistic_fit(
            fit, *turbines[fit.turbine_id][["speed", "power"]].to_numpy().T
        )


def test_logistic_handles_edge_case_curve_shapes(spark):
    speed = np.arange(0, 2500, 10) / 100
    noise = np.random.default_rng(1).uniform(1, 20, 250)
    exact = 2000 / (1 + np.exp(-1.1 * (speed - 8.3)))
    step = 1000 * (speed > 12.34) + noise
    turbine_powers = [
        exact,
        500 + noise,
        900 - 30 * speed,
        np.exp(speed / 3),
        step,
        np.full(250, 600.0),
    ]
    rows = [
        make_reading(turbine, 0, *point)
        for turbine, power in enumerate(turbine_powers)
        for point in zip(power, speed)
    ]
    fits = sorted(
        fit_logistic_curves(create_df(spark, rows, READINGS_SCHEMA)).collect()
    )
    for fit, power in zip(fits, turbine_powers, strict=True):
        assert_good_logistic_fit(fit, speed, power)
    assert fits[0][2:] == pytest.approx((2000, 1.1, 8.3, 0), abs=1e-6)
    assert fits[-1].rmse == pytest.approx(0, abs=1e-6)


def test_logistic_handles_high_resolution_speeds(spark):
    rng = np.random.default_rng(5)
    high_res_speeds = rng.uniform(7, 12, 5000).round(4)
    narrow_range_speeds = np.linspace(7.996, 8.004, 300)
    rows, noise_rmses = [], []
    for turbine, (speed, steepness, noise_std) in enumerate(
        [
            (high_res_speeds, 8, 0.001),
            (narrow_range_speeds, 1, 0.29),
            (narrow_range_speeds + 3, 1, 0),
        ]
    ):
        errors = rng.normal(0, noise_std, len(speed))
        power = 2000 / (1 + np.exp(-steepness * (speed - 8))) + errors
        rows += [make_reading(turbine, 0, *point) for point in zip(power, speed)]
        noise_rmses.append(np.sqrt(np.mean(errors**2)))
    for fit, rmse in zip(
        sorted(fit_logistic_curves(create_df(spark, rows, READINGS_SCHEMA)).collect()),
        noise_rmses,
        strict=True,
    ):
        assert fit.rmse <= rmse + 1e-9
