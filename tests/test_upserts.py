"""Tests that an upsert shuffles the stored readings only once, regardless of the number of incoming messages."""

import re

import pytest
from pyspark.sql import functions as F

from gustline.operators.skew import (
    BROADCAST_BYTES_SETTING,
    TASK_ROWS_SETTING,
    range_partition_by_keys,
    split_by_bloom_filter,
)
from gustline.plans import curation
from gustline.queries import tables
from gustline.sources.fleet import Fleet
from gustline.sources.merging import MergeTarget
from gustline.sources.tables import Table
from tests.support import assert_matches_sql, create_df, physical_plan, rows_of


def test_upsert_into_new_table_shuffles_readings_once(
    spark, odd_data, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        Table, "replace_partitions", lambda _, df, __: plans.append(physical_plan(df))
    )
    curation.upsert_readings(
        Fleet(spark, odd_data).readings(), Table(str(tmp_path / "table"))
    )
    (plan,) = plans
    assert re.findall(r"\bExchange (\w+)\((\w+)", plan) == [
        ("rangepartitioning", "signal_date")
    ]


def test_merge_skips_most_unmatched_rows_when_changes_exceed_broadcast_limit(
    spark, tmp_path, configure
):
    def create_amounts_df(*range_args: int, day: int):
        return spark.range(*range_args).withColumns(
            {"amount": F.lit(1), "folded": F.lit(False), "day": F.lit(day)}
        )

    def sum_amounts(df):
        return df.groupBy("id", "day").agg(
            F.sum("amount").alias("amount"), F.lit(True).alias("folded")
        )

    configure({BROADCAST_BYTES_SETTING: 3000})
    schema = {"id": "bigint", "amount": "bigint", "folded": "boolean", "day": "int"}
    target = MergeTarget(
        spark, Table(str(tmp_path / "table")), schema, ("id",), "day", sum_amounts
    )
    target.defer(create_amounts_df(10_000, day=1))
    target.defer(
        create_amounts_df(0, 10_000, 50, day=1).union(
            create_amounts_df(10_000, 20_000, day=2)
        )
    )
    rows = target.read().collect()
    expected = [(key, 2 if key in range(0, 10_000, 50) else 1) for key in range(20_000)]
    assert sorted((row.id, row.amount) for row in rows) == expected
    assert sum(row.folded for row in rows if row.day == 1) < 400


@pytest.mark.parametrize("limit", [0, 200, 2**20])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, configure, limit):
    configure({BROADCAST_BYTES_SETTING: limit})
    keys = [
        (number, name) for number in (None, *range(-50, 50)) for name in (None, "a")
    ]
    df = create_df(spark, keys * 2, "number int, name string")
    unmatched_df, candidates_df = split_by_bloom_filter(
        df, create_df(spark, keys[::3], "number bigint, name string")
    )
    assert not set(keys[::3]) & set(rows_of(unmatched_df))
    assert rows_of(unmatched_df.union(candidates_df)) == rows_of(df)


def test_only_hot_keys_are_deduplicated_before_shuffle(spark, configure):
    configure({TASK_ROWS_SETTING: 5})
    df = create_df(spark, [(1,)] * 100 + [(2,), (2,), (3,)], "key int")
    assert rows_of(
        range_partition_by_keys(df, ["key"], lambda hot_df: hot_df.distinct())
    ) == [(1,), (2,), (2,), (3,)]


def test_upsert_matches_sql_with_hot_keys_and_many_messages(spark, odd_data, configure):
    configure({BROADCAST_BYTES_SETTING: 2000, TASK_ROWS_SETTING: 1})
    assert_matches_sql(
        tables.upsert_messages(spark, odd_data), tables.UPSERT_MESSAGES_SQL, odd_data
    )
