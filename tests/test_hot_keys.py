"""Test that the code paths for skewed keys and large tables give the same results as the default paths."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gustline.operators import loggers, power_curves, substitutes
from gustline.operators.quantiles import compute_order_statistics
from gustline.operators.skew import (
    BROADCAST_BYTES_SETTING,
    TASK_ROWS_SETTING,
    fits_broadcast,
    find_hot_keys,
    lookup,
)
from gustline.queries import ingestion, wind
from gustline.queries.catalog import all_queries, get_reference_sql
from gustline.sources.fleet import Fleet
from tests.odd_fleet import HOT
from tests.support import assert_matches_sql, assert_same_rows, create_df, rows_of

NO_BROADCASTS = {BROADCAST_BYTES_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


def test_broadcast_check_accounts_for_string_and_array_sizes(spark, configure):
    configure({BROADCAST_BYTES_SETTING: 100})
    assert fits_broadcast(create_df(spark, [("x",), (None,)], "text string"))
    assert not fits_broadcast(create_df(spark, [("x" * 200,)], "text string"))
    assert not fits_broadcast(create_df(spark, [([0] * 20,)], "numbers array<bigint>"))


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookup_salts_hot_keys_when_too_large_to_broadcast(spark, configure, how):
    df = create_df(
        spark, enumerate([1] * 20 + [None] * 20 + [2, 3, 4]), "place int, key int"
    ).repartition(8, "place")
    lookup_df = create_df(
        spark,
        [(1, "hot"), (2, "cold"), (2, "twice"), (5, "unused")],
        "key int, name string",
    )
    expected = rows_of(lookup(df, lookup_df, ["key"], how))
    assert len(expected) == {"inner": 22, "left": 44, "semi": 21}[how]
    configure(
        {
            **NO_BROADCASTS,
            TASK_ROWS_SETTING: 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    salted = (
        lookup(df, lookup_df, ["key"], how)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_same_rows([row[:-1] for row in salted], expected)
    assert len({row.task for row in salted if row.key == 1}) > 2


def test_order_statistics_handle_clustered_and_wide_range_values(spark, configure):
    configure({TASK_ROWS_SETTING: 5})
    rng = random.Random(3)
    groups = {
        "crowded": [1000 + rng.random() * 1e-9 for _ in range(300)] + [1000.5],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(300)
        ],
        "ties": [0.0] * 200 + [-0.0, 1.0, -1.0] * 30,
        None: [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentiles = [1, 33, 50, 99, 100]
    expected = []
    for name, values in groups.items():
        for percentile in percentiles:
            value = sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
            expected.append(
                (
                    name,
                    percentile,
                    value,
                    sum(other <= value for other in values),
                    len(values),
                )
            )
    actual = compute_order_statistics(
        create_df(spark, rows, "name string, x double"),
        ["name"],
        F.col("x"),
        percentiles,
    )
    assert_same_rows(
        actual.select("name", "target", "value", "rows", "total_rows").collect(),
        expected,
        tolerance=0,
    )


def test_detects_hot_keys(spark, odd_data, configure):
    readings = Fleet(spark, odd_data).readings()
    assert find_hot_keys(readings, ["turbine_id"]) is None
    configure({TASK_ROWS_SETTING: 1300})
    assert rows_of(find_hot_keys(readings, ["turbine_id"])) == [(HOT,)]


@pytest.mark.parametrize(
    ("name", "task_rows"),
    [
        ("power_curve_outliers", 60),
        ("clipped_power_curve", 60),
        ("site_peer_comparison", 3),
        ("power_duration_curve", 10),
        ("audit_logger_files", 1),
        ("abnormal_operation_labels", 60),
        ("logistic_power_curve", 60),
        ("impute_missing_power", 3),
    ],
)
def test_query_results_unchanged_with_hot_keys_and_broadcast_disabled(
    spark, odd_data, configure, name, task_rows
):
    query = all_queries()[name]
    baseline = query(spark, odd_data).collect()
    configure({**NO_BROADCASTS, TASK_ROWS_SETTING: task_rows})
    assert baseline
    assert_same_rows(query(spark, odd_data).collect(), baseline)


def test_clipping_respects_max_passes_with_and_without_hot_keys(
    spark, odd_data, configure
):
    readings = Fleet(spark, odd_data).readings()
    baseline = power_curves.compute_clipped_curve(readings, max_passes=1).collect()
    assert max(row.clip_rounds for row in baseline) == 1
    configure({TASK_ROWS_SETTING: 1})
    assert_same_rows(
        power_curves.compute_clipped_curve(readings, max_passes=1).collect(), baseline
    )


@pytest.mark.parametrize(
    "query", [ingestion.load_logger_files, ingestion.audit_logger_files]
)
def test_query_matches_sql_when_header_rules_exceed_inline_limit(
    spark, odd_data, monkeypatch, query
):
    monkeypatch.setattr(loggers, "MAX_INLINED_RULES", 1)
    assert_matches_sql(query(spark, odd_data), get_reference_sql(query), odd_data)


def test_substitutes_match_sql_across_multiple_panels_and_time_blocks(spark, odd_data):
    fleet = Fleet(spark, odd_data)
    best_substitutes = substitutes.find_best_substitutes(
        fleet.readings(), fleet.turbines(), panel_turbines=1, block_hours=7
    )
    tiles = substitutes.build_speed_tiles(
        fleet.readings(), fleet.turbines(), panel_turbines=1, block_hours=7
    )
    assert (
        max(
            row[1]
            for row in tiles.groupBy("block").agg(F.count_distinct("hour")).collect()
        )
        == 7
    )
    assert best_substitutes.count() == 3
    assert_matches_sql(best_substitutes, wind.BEST_REFERENCE_TURBINE_SQL, odd_data)
