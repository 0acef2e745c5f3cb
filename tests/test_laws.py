"""Test invariants on the edge-case fleet dataset, plus a few hand-computed examples."""

import pytest
from pyspark.sql import functions as F

from gustline.functions.bands import BAND_LABELS
from gustline.models.weibull import fit_weibull
from gustline.operators import energy, hourly, quality, timeline, wind
from gustline.operators.readings import with_generation_indicator, with_numeric_measures
from gustline.sources.fleet import Fleet
from tests.support import (
    READINGS_SCHEMA,
    assert_same_rows,
    timestamp_at,
    create_df,
    make_reading,
    rows_of,
)


@pytest.fixture
def fleet(spark, odd_data) -> Fleet:
    return Fleet(spark, odd_data)


@pytest.mark.parametrize(
    "operator",
    [
        hourly.daily_counts,
        quality.reading_gaps,
        quality.frozen_runs,
        quality.daily_completeness,
        fit_weibull,
    ],
)
def test_duplicating_input_changes_only_row_counts(fleet, operator):
    baseline, with_duplicates = (
        operator(readings).drop("reading_count", "speed_count").collect()
        for readings in (fleet.readings(), fleet.readings().union(fleet.readings()))
    )
    assert baseline
    assert_same_rows(with_duplicates, baseline)


def test_bands_are_monotonic_in_power(fleet):
    banded = (
        with_numeric_measures(with_generation_indicator(fleet.readings()))
        .select("power", "generation_indicator")
        .dropna()
    )
    band_indices = [BAND_LABELS.index(label) for _, label in sorted(banded.collect())]
    assert band_indices == sorted(band_indices) and set(band_indices) == {0, 1, 2, 3}


def test_rollup_totals_match_across_grains(fleet):
    rollup = energy.energy_rollup(fleet.readings(), fleet.turbines())
    grain_totals = (
        rollup.groupBy("grain")
        .sum("slot_count", "energy_kwh", "theoretical_kwh")
        .drop("grain")
        .collect()
    )
    assert_same_rows(grain_totals, [grain_totals[0]] * 4)


def test_status_interval_hours_sum_to_measured_hours(fleet):
    daily_hours = timeline.daily_status_hours(fleet.readings())
    measured_hours = sum(
        F.col(f"{label.lower()}_hours") for label in BAND_LABELS
    ) - F.col("unmeasured_hours")
    interval_hours = timeline.find_status_intervals(fleet.readings()).agg(
        F.sum("hour_count")
    )
    assert rows_of(interval_hours) == rows_of(daily_hours.agg(F.sum(measured_hours)))


def test_circular_mean_handles_wraparound_and_opposite_directions(spark):
    rows = [
        make_reading(1, 0, direction=350),
        make_reading(1, 10, direction=10),
        make_reading(1, 20, direction=999),
    ]
    rows += [make_reading(2, 0, direction=90), make_reading(2, 10, direction=270)]
    actual = wind.circular_direction(create_df(spark, rows, READINGS_SCHEMA)).collect()
    assert_same_rows(
        actual,
        [
            (1, timestamp_at(0), 180.0, 0.0, 0.98480775),
            (2, timestamp_at(0), 180.0, None, 0.0),
        ],
    )


def test_interpolates_gaps_of_at_most_five_slots(spark):
    readings = create_df(
        spark,
        [make_reading(1, 3, 0), make_reading(1, 60, 600), make_reading(1, 130, 7)],
        READINGS_SCHEMA,
    )
    expected = [
        (1, timestamp_at(10 * slot), 100.0 * slot, 0 < slot < 6) for slot in range(7)
    ] + [(1, timestamp_at(130), 7.0, False)]
    assert_same_rows(quality.fill_short_gaps(readings).collect(), expected)


def test_downtime_episode_spans_midnight_but_splits_at_missing_slot(spark):
    readings = create_df(
        spark,
        [make_reading(1, minute, -6, curve=294) for minute in (-10, 0, 20)],
        READINGS_SCHEMA,
    )
    assert rows_of(timeline.find_downtime_episodes(readings)) == [
        (1, timestamp_at(-10), timestamp_at(10), 2, 100),
        (1, timestamp_at(20), timestamp_at(30), 1, 50),
    ]
