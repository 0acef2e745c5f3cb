"""Test merges into partitioned tables, including crash recovery."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gustline.operators.skew import BROADCAST_BYTES_SETTING
from gustline.schemas import literal_table
from gustline.sources.folders import Folder
from gustline.sources.merging import MergeTarget
from gustline.sources.tables import Table
from tests.support import list_data_files, rows_of

SCHEMA = {"key": "string", "amount": "bigint", "day": "int"}
FIRST_BATCH = [("a", 1, 1), ("b", 1, 2), (None, 1, None)]
SECOND_BATCH = [("b", 10, 2), ("c", 10, 2), (None, 10, None)]
MERGED_ROWS = [(None, 11, None), ("a", 1, 1), ("b", 11, 2), ("c", 10, 2)]


class SimulatedCrash(Exception):
    pass


def crash(*_):
    raise SimulatedCrash


@pytest.fixture(params=[2**20, 0], ids=["few changes", "many changes"])
def target(spark, tmp_path, configure, request) -> MergeTarget:
    configure({BROADCAST_BYTES_SETTING: request.param})
    return MergeTarget(spark, Table(str(tmp_path / "table")), SCHEMA, ("key",), "day")


def add_up(amounts):
    return amounts.groupBy("key", "day").agg(F.sum("amount").alias("amount"))


def add(target: MergeTarget, rows, position):
    target.merge(literal_table(target.spark, rows, SCHEMA), add_up, position)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(target):
    add(target, FIRST_BATCH, 0)
    unaffected_files = {
        name for name in list_data_files(target.table.path) if name.startswith("day=1")
    }
    add(target, SECOND_BATCH, 1)
    add(target, SECOND_BATCH, 1)
    assert rows_of(target.read()) == MERGED_ROWS
    assert unaffected_files < list_data_files(target.table.path)
    assert not list_data_files(f"{target.table.path}/_merges")
    add(target, [], 2)
    assert (target.recover(), rows_of(target.read())) == (2, MERGED_ROWS)
    with pytest.raises(ValueError, match="past 0"):
        add(target, FIRST_BATCH, 0)


def test_crash_during_partition_overwrite_loses_no_data(target, monkeypatch):
    def delete_partition_and_crash(*_):
        shutil.rmtree(Path(target.table.path) / "day=2")
        raise SimulatedCrash

    add(target, FIRST_BATCH, 0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "replace_partitions", delete_partition_and_crash)
        add(target, SECOND_BATCH, 1)
    add(target, SECOND_BATCH, 1)
    assert rows_of(target.read()) == MERGED_ROWS
    add(target, [("b", 100, 2)], 2)
    assert ("b", 111, 2) in rows_of(target.read())


@pytest.mark.parametrize("step", ["touch", "rename"])
def test_retry_after_marker_write_crash_does_not_double_count(
    target, monkeypatch, step
):
    for position, rows in enumerate([FIRST_BATCH, SECOND_BATCH]):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Folder, step, crash)
            add(target, rows, position)
        add(target, rows, position)
    assert rows_of(target.read()) == MERGED_ROWS


def test_uncommitted_initial_write_is_discarded(target, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "rename", crash)
        add(target, FIRST_BATCH, 5)
    assert (target.recover(), rows_of(target.read())) == (None, [])
    add(target, [("c", 10, 2)], 3)
    assert (target.recover(), rows_of(target.read())) == (3, [("c", 10, 2)])


def test_deferred_changes_apply_exactly_once_after_crashes(spark, target, monkeypatch):
    target = replace(target, fold=add_up)
    first_df, second_df = (
        literal_table(spark, rows, SCHEMA) for rows in (FIRST_BATCH, SECOND_BATCH)
    )
    target.defer(first_df, 0)
    for operation, expected_after_crash in (
        (lambda: target.defer(second_df, 1), rows_of(first_df)),
        (target.compact, MERGED_ROWS),
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Folder, "rename", crash)
            operation()
        assert rows_of(target.read()) == expected_after_crash
        operation()
        operation()
        assert rows_of(target.read()) == MERGED_ROWS
    assert (target.recover(), rows_of(target.table.read(spark))) == (1, MERGED_ROWS)


def test_reads_latest_deferred_change_and_compacts_full_journal(spark, target):
    target = replace(target, max_journal=2)
    for position, (amount, compacted_amount) in enumerate(
        [(9, 9), (7, 9), (5, 9), (6, 6), (1, 6)]
    ):
        target.defer(literal_table(spark, [("a", amount, 1)], SCHEMA), position)
        assert (rows_of(target.read()), target.table.read(spark).first().amount) == (
            [("a", amount, 1)],
            compacted_amount,
        )


def test_table_without_merge_history_allows_upsert_but_rejects_additive_merge(
    spark, target
):
    target.table.create(literal_table(spark, FIRST_BATCH, SCHEMA), "day")
    with pytest.raises(ValueError, match="no record"):
        add(target, SECOND_BATCH, 5)
    target.merge(literal_table(spark, SECOND_BATCH, SCHEMA))
    assert rows_of(target.read()) == [
        (None, 10, None),
        ("a", 1, 1),
        ("b", 10, 2),
        ("c", 10, 2),
    ]


def test_appending_new_keys_preserves_existing_files(spark, target):
    target.append_new(literal_table(spark, FIRST_BATCH, SCHEMA))
    existing_files = list_data_files(target.table.path)
    for _ in range(2):
        target.append_new(literal_table(spark, SECOND_BATCH, SCHEMA))
    assert rows_of(target.read()) == [
        (None, 1, None),
        ("a", 1, 1),
        ("b", 1, 2),
        ("c", 10, 2),
    ]
    assert existing_files < list_data_files(target.table.path)
