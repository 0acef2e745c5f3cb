"""Test queries on small datasets against expected results calculated by hand, independently of any SQL."""

import json
import math
from datetime import date

import pytest

from gustline.queries.catalog import all_queries
from gustline.signals import POWER, SPEED, WIRE_FIELDS
from gustline.streaming.learning import READING_RIDGE
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    make_reading,
    write_fleet,
)

DAY, NEXT_DAY = date(2018, 1, 1), date(2018, 1, 2)


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_fleet(tmp_path, tables)
    ).collect()


def test_message_field_census(result_of):
    # The last two payloads are intentionally malformed.
    payloads = [
        json.dumps({POWER.wire: None, "x": {"inner": 1}}),
        '{"x": 1, "x": 2}',
        '{"x": 3}',
    ]
    payloads += ['{"y": 1},null]', "[{}]"]
    messages = [
        (n, turbine, timestamp_at(9 - n), payloads[n].encode())
        for n, turbine in enumerate([1, 1, None, 2, 2])
    ]
    expected = [
        (DAY, POWER.wire, 1, 1, timestamp_at(9), True),
        (DAY, "x", 3, 1, timestamp_at(7), False),
    ]
    assert_same_rows(
        result_of("message_field_census", topic_messages=messages), expected
    )


def test_signal_correlations(result_of):
    rows = [
        make_reading(1, 0, power, speed, 7.3)
        for power, speed in [(1, 1), (3, 2), (2, 3), (None, 9)]
    ]
    rows += [make_reading(2, 0, f"2000.000{step:02d}", step) for step in range(20)]
    actual = {
        row[:3]: row[3:] for row in result_of("signal_correlations", readings=rows)
    }
    assert len(actual) == 12 and (
        actual[1, "speed", "curve"],
        actual[1, "power", "direction"],
    ) == ((4, None), (0, None))
    assert_same_rows(
        [actual[1, "power", "speed"], actual[2, "power", "speed"]],
        [(3, 0.5), (20, 1.0)],
    )


def test_ridge_regression_fits_low_variance_feature(spark):
    schema = "speed double, curve double, direction double, power double"
    readings_df = create_df(
        spark, [(2000 + step / 1e5, 7.3, 0.1, 2.0 * step) for step in (0, 1)], schema
    )
    # The unregularized slope is 2 / 1e-5. A penalty of 0.1 divided by the label's stddev of 1 shrinks it by a factor of 1.1.
    assert READING_RIDGE.fit(readings_df).first()[2:] == pytest.approx(
        (2e5 / 1.1, 0, 0)
    )


def test_wind_rose(result_of):
    rows = [
        make_reading(1, 0, 100, 4, direction=345),
        make_reading(2, None, None, 6, direction=360),
    ]
    rows += [make_reading(1, 0, 300, direction=14.9)]
    rows += [
        make_reading(1, 0, direction=15),
        make_reading(1, 0, direction=999),
        make_reading(3, 0, direction=0),
    ]
    turbines = [(1, 5, None, None), (2, 5, None, None), (3, None, None, None)]
    expected = [(5, 0, 3, 0.75, 5.0, 200.0), (5, 1, 1, 0.25, None, None)]
    assert_same_rows(result_of("wind_rose", readings=rows, turbines=turbines), expected)


def test_worst_turbines_by_day(result_of):
    rows = [make_reading(turbine, 0, 0, curve=60) for turbine in range(1, 7)] + [
        make_reading(1, 1440, 160, curve=100)
    ]
    rows += [
        make_reading(9, 0, 0, curve=60),
        make_reading(9, 9, 0, curve=180),
        make_reading(9, 10, 0, curve=60),
    ]
    expected = [
        (DAY, 1, 9, 30.0),
        *((DAY, n + 1, n, 10.0) for n in range(1, 5)),
        (NEXT_DAY, 1, 1, -10.0),
    ]
    assert_same_rows(result_of("worst_turbines_by_day", readings=rows), expected)


def test_rolling_day_power(result_of):
    rows = [
        make_reading(1, 0, 90),
        make_reading(1, 59, 30),
        make_reading(1, 23 * 60, 0),
        make_reading(1, 24 * 60, 10),
        make_reading(1, 48 * 60),
    ]
    expected = [
        (1, timestamp_at(0), 2, 60.0, 90.0),
        (1, timestamp_at(1380), 3, 40.0, 90.0),
    ]
    expected += [
        (1, timestamp_at(1440), 2, 5.0, 10.0),
        (1, timestamp_at(2880), 0, None, None),
    ]
    assert_same_rows(result_of("rolling_day_power", readings=rows), expected)


def test_status_transitions(result_of):
    power_by_hour = {-2: 0, -1: 199, 0: 200, 1: 5, 2: 5, 3: None, 4: 1000, 6: 600}
    rows = [
        make_reading(1, 60 * hour, power) for hour, power in power_by_hour.items()
    ] + [make_reading(2, 7 * 60, 0)]
    expected = [
        ("Low", "Low", 2, 2 / 3),
        ("Low", "Medium", 1, 1 / 3),
        ("Medium", "Low", 1, 1.0),
    ]
    assert_same_rows(result_of("status_transitions", readings=rows), expected)


def test_label_signals_by_table(result_of):
    rules = [
        ("label", POWER.wire, "p"),
        ("label", POWER.wire, "p"),
        ("label", POWER.wire, "q"),
    ]
    rules += [
        ("label", SPEED.wire.lower(), "s"),
        ("rename", SPEED.wire, "s"),
        ("label", None, "n"),
    ]
    actual = result_of(
        "label_signals_by_table",
        readings=[make_reading(1, 0, 10, 4), make_reading(2, 0, "junk", 6)],
        signal_mappings=[(rule_id, *rule) for rule_id, rule in enumerate(rules)],
    )
    expected = [(DAY, POWER.wire, "p", 4, 2, 10.0), (DAY, POWER.wire, "q", 2, 1, 10.0)]
    expected += [(DAY, SPEED.wire, None, 2, 2, 5.0)]
    assert_same_rows(
        actual,
        expected
        + [(DAY, wire_field, None, 2, 0, None) for wire_field in WIRE_FIELDS[3:]],
    )


def test_walk_forward_backtest(result_of):
    # The first day's power has mean 10 and stddev 10, so regularization shrinks the speed coefficient from 10 to 10 / 1.01.
    rows = [
        make_reading(turbine, 0, 20 * (turbine % 2), 4 + 2 * (turbine % 2), 7, 7)
        for turbine in range(100)
    ]
    rows += [
        make_reading(1, 1440, 13, 5, 7, 7),
        make_reading(2, 1440, 16, 6.01, 900, 900),
    ]
    expected = [(NEXT_DAY, 100, 2, math.sqrt(12.5), 3.5, 0.5)]
    assert_same_rows(result_of("walk_forward_backtest", readings=rows), expected)


def test_daily_availability(result_of):
    rows = [
        make_reading(1, 0, 0, curve=800),
        make_reading(1, 10, 150, curve=200),
        make_reading(1, 20, 0, curve=199),
    ]
    rows += [make_reading(2, 0, 0, curve=0)]
    expected = [(1, DAY, 2, 1, 0.5, 0.2), (2, DAY, 0, 0, None, None)]
    assert_same_rows(result_of("daily_availability", readings=rows), expected)
