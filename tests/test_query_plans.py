"""Tests for the physical plan properties that the operators rely on at scale."""

import re
from datetime import date

import pytest

from gustline.operators import (
    energy,
    hourly,
    loggers,
    messages,
    naming,
    readings,
    sampling,
    timeline,
    versions,
)
from gustline.operators.readings import has_point_keys
from gustline.sources.fleet import Fleet
from tests.support import physical_plan


@pytest.fixture
def fleet(spark, odd_data, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    return Fleet(spark, odd_data)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def get_scanned_columns(plan: str) -> list[str]:
    return re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1))


def test_scans_prune_unused_columns(fleet):
    assert get_scanned_columns(
        physical_plan(hourly.daily_counts(fleet.readings()))
    ) == ["signal_date", "signal_ts"]
    plan = physical_plan(timeline.power_ramps(fleet.readings()))
    assert get_scanned_columns(plan) == ["turbine_id", "signal_ts", "activepower_kw"]
    assert "PushedFilters: [IsNotNull(turbine_id), IsNotNull(signal_ts)]" in plan


def test_day_filter_is_pushed_down_through_parsing_and_aggregation(fleet):
    plan = physical_plan(
        readings.filter_by_day(hourly.hourly_means(fleet.readings()), date(2018, 1, 1))
    )
    assert "EqualTo(signal_date,2018-01-01)" in plan


@pytest.mark.parametrize(
    "operator", [hourly.turbine_hourly_means, versions.latest_versions]
)
def test_shuffles_once_after_partial_aggregation(fleet, operator):
    plan = physical_plan(operator(fleet.readings()))
    assert (
        count_shuffles(plan) == 1 and "partial_count" in plan and "Python" not in plan
    )


def test_filters_do_not_repeat_parsing(fleet):
    decoded_df = messages.parse_message_readings(fleet.messages())
    unfiltered_plan = physical_plan(readings.with_numeric_measures(decoded_df))
    filtered_plan = physical_plan(
        readings.filter_numeric_measures(decoded_df.filter(has_point_keys()))
    )
    assert filtered_plan.count("from_json") == 1 and filtered_plan.count(
        "RLIKE"
    ) == unfiltered_plan.count("RLIKE")
    assert count_shuffles(filtered_plan) == 0 and "Python" not in filtered_plan


def test_labelling_uses_broadcast_join_without_shuffle(spark, fleet):
    mapping_df = naming.create_mapping_table(spark, naming.SIGNAL_LABELS)
    plan = physical_plan(
        naming.label_signals(
            naming.unpivot_banded_signals(fleet.readings()), mapping_df
        )
    )
    assert "BroadcastHashJoin" in plan and count_shuffles(plan) == 0


def test_logger_files_are_loaded_in_one_pass(fleet):
    plan = physical_plan(
        loggers.logger_readings(
            fleet.logger_files(), naming.filter_mapping_set(fleet.mappings(), "header")
        )
    )
    assert (
        count_shuffles(plan) == 0
        and plan.count("FileScan") == 1
        and "Python" not in plan
    )


def test_ranking_applies_partial_limit_before_shuffle(fleet):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        physical_plan(energy.worst_turbines(fleet.readings())),
    )


def test_sampling_shuffles_only_top_ranked_rows_and_partial_counts(fleet):
    plan_lines = [
        line
        for line in physical_plan(
            sampling.sample_for_scatter_plot(fleet.readings())
        ).splitlines()
        if "- " in line
    ]
    scan_indices = [
        index for index, line in enumerate(plan_lines) if "FileScan" in line
    ]
    for scan_index in scan_indices:
        first_shuffle_index = max(
            index for index in range(scan_index) if "Exchange" in plan_lines[index]
        )
        assert re.search(
            r"WindowGroupLimit .* Partial|functions=\[partial_count",
            plan_lines[first_shuffle_index + 1],
        )
        assert "signal_ts" not in plan_lines[first_shuffle_index]
    assert len(scan_indices) == 2
