"""Test that diagnosis detects the loss causes injected into a simulated wind farm."""

import math
import random

import pandas as pd
import pytest

from gustline.operators import diagnosis, energy
from gustline.queries import operations
from gustline.sources.fleet import Fleet
from tests.support import (
    READINGS_SCHEMA,
    TURBINES_SCHEMA,
    assert_same_rows,
    timestamp_at,
    create_df,
    read_numeric_readings,
    physical_plan,
    make_reading,
)

CAUSES = {"stop", "curtailment", "icing", "wake", "sensor_fault"}


def get_injected_cause(turbine: int, hour: float, direction: float) -> str | None:
    if turbine == 1 and 10 <= hour < 16:
        return "stop"
    if turbine == 2 and 30 <= hour < 38:
        return "curtailment"
    if turbine == 3 and 50 <= hour < 56:
        return "sensor_fault"
    if 70.5 <= hour < 80.5:
        return "icing"
    return "wake" if turbine == 4 and 85 <= direction < 125 else None


@pytest.fixture(scope="module")
def farm(spark):
    rng = random.Random(11)
    rows = []
    ground_truth = []
    for turbine in (1, 2, 3, 4):
        for minute in range(0, 120 * 60, 10):
            speed = 9 + 2 * math.sin(minute / 300) + rng.gauss(0, 0.2)
            direction = (minute * 0.37) % 360
            cause = get_injected_cause(turbine, minute / 60, direction)
            power = 2000 / (1 + math.exp(8 - speed)) * rng.gauss(0.97, 0.02)
            power = {
                "stop": -3,
                "curtailment": 200,
                "icing": 0.4 * power,
                "wake": 0.8 * power,
            }.get(cause, power)
            speed = 5.5 if cause == "sensor_fault" else speed
            rows.append(
                make_reading(
                    turbine,
                    minute,
                    power,
                    speed,
                    2000 / (1 + math.exp(8 - speed)),
                    direction,
                )
            )
            ground_truth.append((turbine, timestamp_at(minute), cause))
    turbines = create_df(
        spark, [(turbine, 1, "A", 2000) for turbine in (1, 2, 3, 4)], TURBINES_SCHEMA
    )
    return (
        create_df(spark, rows, READINGS_SCHEMA),
        turbines,
        pd.DataFrame(ground_truth, columns=["turbine_id", "signal_ts", "planted"]),
    )


def test_detects_injected_causes(farm):
    readings, turbines, ground_truth = farm
    labelled = ground_truth.merge(
        diagnosis.label_deviations(readings, turbines).toPandas(),
        how="left",
        validate="1:1",
    )
    for cause in CAUSES:
        injected = labelled.planted == cause
        detected = labelled.cause == cause
        assert (injected & detected).sum() >= 0.95 * max(
            injected.sum(), detected.sum()
        ), cause


def test_attributes_losses_to_injected_causes(farm):
    readings, turbines, ground_truth = farm
    losses = diagnosis.losses_by_cause(readings, turbines).toPandas()
    labelled = ground_truth.merge(readings.toPandas())
    lost_kwh = (
        labelled.powercurve_kwh.astype(float) - labelled.activepower_kw.astype(float)
    ) / 6
    for cause, kwh in lost_kwh.groupby(labelled.planted).sum().items():
        assert losses[f"{cause}_kwh"].sum() == pytest.approx(kwh, rel=0.02)


def test_losses_sum_to_daily_shortfall(spark, odd_data):
    losses = operations.energy_loss_by_cause(spark, odd_data).collect()
    shortfalls = energy.daily_energy(Fleet(spark, odd_data).readings())
    expected = shortfalls.select(
        "turbine_id", "signal_day", "shortfall_kwh", "shortfall_kwh"
    ).collect()
    assert_same_rows([(*row[:3], sum(row[3:])) for row in losses], expected)


def test_only_wake_affected_turbine_has_wake_sectors(farm):
    sectors = diagnosis.wake_sectors(farm[0]).select("turbine_id", "sector").collect()
    assert sorted(sectors) == [(4, 9), (4, 10), (4, 11), (4, 12)]


def test_labels_isolated_readings_with_null_keys_or_no_turbine_metadata(spark):
    cases = {
        "impossible_value": make_reading(None, None, -999, 8, 900, 10),
        "no_output": make_reading(7, None, 0, None, 900, None),
        "at_set_point": make_reading(None, 0, 600, 8, 900, 999),
        "lone_derating": make_reading(7, 0, 310, 8, 900, 10),
        "far_above_curve": make_reading(8, 0, 1500, 5, 100, 10),
        "large_departure": make_reading(8, 10, 700, 8, 900, 10),
        "small_departure": make_reading(8, 20, 1020, 8, 900, 10),
    }
    unflagged_rows = [
        make_reading(9, 0, 600, 7, 610, 10),
        make_reading(9, 10, -2, 1, 0, 10),
        make_reading(9, 20, "x", 8, 900, 10),
    ]
    readings = create_df(spark, [*cases.values(), *unflagged_rows], READINGS_SCHEMA)
    labelled = diagnosis.label_deviations(
        readings, create_df(spark, [], TURBINES_SCHEMA)
    )
    assert dict(labelled.select("evidence", "power").collect()) == {
        name: float(row[5]) for name, row in cases.items()
    }
    assert labelled.count() == len(cases)


def test_labels_each_deviation_once_without_reparsing_readings(spark, odd_data):
    result = operations.abnormal_operation_labels(spark, odd_data)
    assert "RLIKE" not in physical_plan(result)
    labelled = result.toPandas()
    points = read_numeric_readings(odd_data)
    assert (
        {"stop", "curtailment", "sensor_fault"}
        <= set(labelled.cause)
        <= {*CAUSES, "unexplained"}
    )
    shortfall = points.curve - points.power
    assert sorted(labelled.shortfall_kw) == sorted(
        shortfall[shortfall.abs() > (0.1 * points.curve).clip(lower=25)]
    )
