"""Tests that operators partitioned by time block match a sequential scan of each series."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from gustline.operators.sequences import (
    BLOCK_HOURS,
    find_gaps,
    find_runs,
    with_previous_value,
)
from tests.support import assert_same_rows, create_df

STEP = timedelta(hours=12)
BLOCK_START = datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def series() -> dict[int, list[tuple[datetime, int]]]:
    """Generate time series that span many blocks, with irregular intervals around the gap threshold."""
    rng = random.Random(5)
    hours = range(-3 * BLOCK_HOURS, 3 * BLOCK_HOURS)
    random_series = {
        key: [
            (BLOCK_START + timedelta(hours=hour), rng.choice([0, 0, 1]))
            for hour in hours
            if rng.random() < density
        ]
        for key, density in enumerate([0.003, 0.05, 0.1, 0.1, 0.2, 0.2, 0.5, 0.9])
    }
    contiguous_series = [(BLOCK_START + step * STEP, 0) for step in range(100)]
    boundary_points = [(-hour, 0) for hour in range(170, 13, -12)] + [
        (-13, 1),
        (-11, 0),
        (0, 0),
    ]
    return {
        **random_series,
        20: contiguous_series,
        21: [
            (BLOCK_START + timedelta(hours=hour), value)
            for hour, value in boundary_points
        ],
    }


@pytest.fixture(scope="module")
def points(spark, series):
    rows = [
        (key, time, time, value)
        for key, entries in series.items()
        for time, value in entries
    ]
    return create_df(
        spark, rows, "key int, start timestamp_ntz, end timestamp_ntz, value int"
    )


@pytest.mark.parametrize(
    ("min_length", "block_hours"), [(1, BLOCK_HOURS), (4, BLOCK_HOURS), (4, 5)]
)
def test_runs_match_sequential_scan(series, points, min_length, block_hours):
    runs = []
    for key, entries in series.items():
        for time, value in entries:
            if runs and runs[-1][:2] == [key, value] and time - runs[-1][3] <= STEP:
                runs[-1][3:] = time, runs[-1][4] + 1
            else:
                runs.append([key, value, time, time, 1])
    result_df = find_runs(
        points,
        ["key"],
        STEP,
        same=["value"],
        min_length=min_length,
        block_hours=block_hours,
    )
    expected = [run for run in runs if run[4] >= min_length]
    assert_same_rows(
        result_df.select("key", "value", "start", "end", "length").collect(), expected
    )


def test_gaps_match_sequential_scan(series, points):
    expected = [
        (key, start, end)
        for key, entries in series.items()
        for (start, _), (end, _) in pairwise(entries)
        if end - start > STEP
    ]
    assert_same_rows(find_gaps(points, ["key"], STEP).collect(), expected)


def test_previous_values_match_timestamp_lookup(series, points):
    expected = [
        (key, time, dict(entries).get(time - STEP))
        for key, entries in series.items()
        for time, _ in entries
    ]
    result_df = with_previous_value(points, ["key"], "start", STEP, "value")
    assert_same_rows(
        result_df.select("key", "start", "previous_value").collect(), expected
    )
