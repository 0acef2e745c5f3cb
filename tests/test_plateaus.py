"""Tests that plateau detection matches a sequential scan, regardless of batch and task boundaries."""

import math
import random

import pytest

from gustline.operators import plateaus, quality
from gustline.operators.sequences import find_runs
from gustline.operators.skew import TASK_ROWS_SETTING
from tests.support import (
    READINGS_SCHEMA,
    assert_same_rows,
    timestamp_at,
    create_df,
    make_reading,
    rows_of,
)


def find_expected_plateaus(rows: list[tuple], min_points: int) -> list[tuple]:
    max_values, runs = {}, []
    for turbine, minute, *values in rows:
        for signal, value in zip(("speed", "direction"), values):
            if value is not None:
                max_values[turbine, signal, minute] = max(
                    value, max_values.get((turbine, signal, minute), value)
                )
    for (turbine, signal, minute), value in sorted(max_values.items()):
        if (
            runs
            and runs[-1][0] == (turbine, signal, value)
            and minute - runs[-1][1][-1] <= 10
        ):
            runs[-1][1].append(minute)
        else:
            runs.append(((turbine, signal, value), [minute]))
    return [
        (
            turbine,
            signal,
            timestamp_at(minutes[0]),
            timestamp_at(minutes[-1]),
            len(minutes),
            value,
        )
        for (turbine, signal, value), minutes in runs
        if len(minutes) >= min_points
    ]


@pytest.mark.parametrize(
    ("batch_rows", "task_rows", "min_points"),
    [(1, 1000, 6), (23, 2, 6), (10_000, 1000, 3), (10_000, 1000, 1)],
)
def test_frozen_runs_across_batches_and_tasks(
    spark, configure, batch_rows, task_rows, min_points
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
            TASK_ROWS_SETTING: task_rows,
        }
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(7)
    rows = [(9, 10 * step, 4.0, None) for step in range(400)]
    for turbine in range(3):
        minute = 0
        for _ in range(400):
            minute += rng.choice([0, 0, 0, 1, 1, 1, 1, 1, 2, 10, 11])
            rows.append(
                (
                    turbine,
                    minute,
                    rng.choice([0.0, -0.0, 0.0, 1.0, None]),
                    rng.choice([-2.0, -1.0, None]),
                )
            )
    rng.shuffle(rows)
    readings_df = create_df(
        spark,
        [
            make_reading(key, minute, speed=speed, direction=direction)
            for key, minute, speed, direction in rows
        ],
        READINGS_SCHEMA,
    )
    assert_same_rows(
        quality.frozen_runs(readings_df, min_points=min_points).collect(),
        find_expected_plateaus(rows, min_points),
    )


def test_skips_timestamps_whose_max_value_is_nan(spark):
    rows = [(1, timestamp_at(minute), 5.0) for minute in range(4)] + [
        (1, timestamp_at(1), math.nan),
        (1, timestamp_at(2), None),
    ]
    input_df = create_df(spark, rows, "key int, time timestamp_ntz, speed double")
    plateaus_df = plateaus.find_plateaus(
        input_df, "key", "time", ["speed"], timestamp_at(2) - timestamp_at(0), 2
    )
    assert rows_of(plateaus_df.select("start", "end", "length", "value")) == [
        (timestamp_at(0), timestamp_at(3), 3, 5.0)
    ]


def test_varying_signal_points_are_pruned_before_window_functions(spark, monkeypatch):
    span_counts = []

    def spy_find_runs(spans, *args, **kwargs):
        span_counts.append(spans.count())
        return find_runs(spans, *args, **kwargs)

    monkeypatch.setattr(plateaus, "find_runs", spy_find_runs)
    rows = [
        make_reading(
            1, 10 * step, speed=7 if 500 <= step < 510 else step, direction=step
        )
        for step in range(2000)
    ]
    assert rows_of(quality.frozen_runs(create_df(spark, rows, READINGS_SCHEMA))) == [
        (1, "speed", timestamp_at(5000), timestamp_at(5090), 10, 7.0)
    ]
    assert len(span_counts) == 1 and span_counts[0] < 100
