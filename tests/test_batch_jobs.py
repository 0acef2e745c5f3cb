"""Tests for the side effects of batch jobs on their tables, beyond the rows they return."""

import logging
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from gustline.operators import hourly, naming
from gustline.operators.hourly import TURBINE_HOUR_COLUMNS
from gustline.operators.messages import parse_message_readings
from gustline.operators.readings import preview
from gustline.plans import compaction, curation, history, labelling
from gustline.plans.hourly import refresh_hourly, refresh_incrementally
from gustline.queries.tables import REFRESH_TURBINE_HOURLY_SQL, preview_readings
from gustline.sources.fleet import EXPORT_COLUMNS, Fleet
from gustline.sources.running_hours import add_readings, running_hourly_table
from gustline.sources.tables import Table
from tests.support import (
    EXPORT_SCHEMA,
    MESSAGES_SCHEMA,
    READINGS_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    list_data_files,
    create_df,
    make_payload,
    physical_plan,
    make_reading,
    rows_of,
    sample_data_path,
)

DAY = date(2018, 1, 1)


@pytest.fixture
def source(spark, tmp_path) -> Table:
    table = Table(str(tmp_path / "readings"))
    rows = [make_reading(1, 0, 100, 1.5, None, 350)] * 2 + [
        make_reading(1, 10, 400, "x", None, 20)
    ]
    table.create(
        create_df(
            spark,
            [*rows, make_reading(2, 1440, 700), make_reading(None, None)],
            READINGS_SCHEMA,
        )
    )
    return table


@pytest.fixture
def target(tmp_path) -> Table:
    return Table(str(tmp_path / "target"))


def test_preview_returns_complete_source_rows(spark, odd_data):
    readings_df = Fleet(spark, odd_data).readings()
    preview_df = preview_readings(spark, odd_data)
    assert preview_df.count() == 20 and preview_df.exceptAll(readings_df).isEmpty()
    assert [
        row.id for row in preview(spark.range(9, 0, -1), 2, order_by=["id"]).collect()
    ] == [1, 2]


def test_refresh_overwrites_hourly_table_and_logs_daily_counts(
    spark, source, target, caplog
):
    caplog.set_level(logging.INFO, "gustline")
    for _ in range(2):
        refresh_hourly(spark, source, target)
    assert rows_of(target.read(spark)) == [
        (None, None, None, None, None, None, "Exceptional"),
        (DAY, 0, 200.0, 1.5, None, 240.0, "Medium"),
        (date(2018, 1, 2), 0, 700.0, None, None, None, "High"),
    ]
    assert "signal_date=2018-01-01, distinct_signal_ts_count=2" in caplog.text


def test_labelling_emits_reports_and_fails_if_target_exists(spark, source, target):
    reports = {}
    labelling.write_labelled_signals(
        spark, source, target, lambda title, df: reports.update({title: rows_of(df)})
    )
    assert (DAY, 2) in reports["Distinct timestamps per day"]
    assert (DAY, 0, 200.0, 1.5, None, 240.0) in reports["Hourly means"]
    files_before = list_data_files(target.path)
    with pytest.raises(AnalysisException, match="already exists"):
        labelling.write_labelled_signals(spark, source, target)
    assert (
        list_data_files(target.path) == files_before
        and target.read(spark).count() == 20
    )


def test_renames_chain_skip_invalid_rules_and_reject_collisions(spark):
    rules = [
        ("b", "c"),
        ("a", "b"),
        ("c", "d"),
        ("A", "e"),
        ("d", "B"),
        ("d", "D"),
        ("b", ""),
        (None, "f"),
    ]
    rename_result = naming.resolve_names(["a", "b"], rules)
    assert (rename_result.final_names, rename_result.refused) == (
        ["b", "D"],
        [("d", "B")],
    )
    with pytest.raises(ValueError, match="one name"):
        naming.rename_columns(create_df(spark, [], "a int, b int"), rules)


def test_rejected_renames_are_logged(spark, odd_data, target, caplog):
    fleet = Fleet(spark, odd_data)
    labelling.write_renamed(
        spark, fleet.table("readings"), fleet.table("signal_mappings"), target
    )
    assert "Refused to rename 'windspeed_m_s' to 'Turbine_ID'" in caplog.text
    assert rows_of(target.read(spark)) == rows_of(fleet.readings())


def test_incremental_refresh_processes_each_load_exactly_once(spark, source, target):
    refresh_incrementally(spark, source, target)
    files_before = list_data_files(target.path)
    refresh_incrementally(spark, source, target)
    assert list_data_files(target.path) == files_before

    source.append(
        create_df(
            spark,
            [
                make_reading(1, 20, 1800, stored=timestamp_at(9000)),
                make_reading(3, 0, stored=timestamp_at(9001)),
            ],
            READINGS_SCHEMA,
        )
    )
    for _ in range(2):
        refresh_incrementally(spark, source, target)
    assert files_before < list_data_files(target.path)
    assert_fully_refreshed(spark, source, target)
    running_hourly_table(spark, target).compact()
    assert {
        path.split("/")[0] for path in files_before - list_data_files(target.path)
    } == {"signal_date=2018-01-01"}
    assert_fully_refreshed(spark, source, target)


def assert_fully_refreshed(spark, source: Table, target: Table) -> None:
    actual_df = running_hourly_table(spark, target).read().select(*TURBINE_HOUR_COLUMNS)
    assert_same_rows(
        actual_df.collect(), hourly.turbine_hourly_means(source.read(spark)).collect()
    )


def test_incremental_refresh_handles_partial_and_out_of_order_loads(
    spark, source, target, monkeypatch
):
    refresh_incrementally(spark, source, target)
    late_rows = [make_reading(1, 0, 100, 1.5), make_reading(None, None, 5)]
    late_rows += [
        make_reading(4, 0, 9, stored=timestamp_at(-60)),
        make_reading(1, 0, 3, stored=timestamp_at(1)),
    ]
    source.append(create_df(spark, late_rows, READINGS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "append")
        refresh_incrementally(spark, source, target)
    refresh_incrementally(spark, source, target)
    assert_fully_refreshed(spark, source, target)


def test_message_batch_writes_only_affected_hours(spark, target):
    fleet = Fleet(spark, sample_data_path("sf0.01"))
    table = running_hourly_table(spark, target)
    messages_df = fleet.messages().filter("published_ts < '2018-01-15 01:00'")
    add_readings(table, fleet.readings(), 0)
    files_before = list_data_files(target.path)
    add_readings(table, parse_message_readings(messages_df), 1)
    rows_written = sum(
        pq.read_metadata(f"{target.path}/{path}").num_rows
        for path in list_data_files(target.path) - files_before
    )
    assert files_before < list_data_files(target.path)
    assert (
        rows_written
        == hourly.turbine_hourly_means(parse_message_readings(messages_df)).count()
        < table.read().count() / 50
    )


def test_hourly_history_supports_point_in_time_reads(spark, source, target):
    initial_snapshot = hourly.turbine_hourly_means(source.read(spark)).collect()
    source.append(
        create_df(
            spark,
            [make_reading(1, 20, 1800, stored=timestamp_at(3 * 1440))],
            READINGS_SCHEMA,
        )
    )
    history.write_hourly_history(spark, source, target)
    latest_snapshot = hourly.turbine_hourly_means(source.read(spark)).collect()
    for as_of_date, expected in (
        (date(2017, 12, 31), []),
        (date(2018, 1, 3), initial_snapshot),
        (date(2018, 1, 4), latest_snapshot),
    ):
        assert_same_rows(
            history.read_hourly_as_of(spark, target, as_of_date).collect(), expected
        )


def test_compaction_recovers_lost_partition_and_skips_compacted_partitions(
    spark, target, monkeypatch
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(f"{target.path}/signal_date=2018-01-01")
        raise OSError

    batch_df = create_df(
        spark,
        [make_reading(1, 0, 5), make_reading(1, 0, 5), make_reading(None, None)],
        READINGS_SCHEMA,
    )
    target.create(
        batch_df.union(create_df(spark, [make_reading(1, 1440)], READINGS_SCHEMA)),
        "signal_date",
    )
    target.append(batch_df)
    expected = rows_of(target.read(spark))
    files_before = list_data_files(target.path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_partitions", delete_partition_and_fail)
        compaction.compact(spark, target)
    with pytest.raises(ValueError, match="interrupted"):
        target.append(batch_df)
    compaction.compact(spark, target)
    files_after = list_data_files(target.path)
    compaction.compact(spark, target)
    assert (rows_of(target.read(spark)), list_data_files(target.path)) == (
        expected,
        files_after,
    )
    assert len(target.read(spark).inputFiles()) == 3
    assert [path.split("/")[0] for path in files_before & files_after] == [
        "signal_date=2018-01-02"
    ]
    target.append(batch_df)
    assert target.read(spark).count() == 10


def test_typed_table_rewrites_and_reads_single_date_partition(spark, source, target):
    curation.write_typed(spark, source, target)
    files_before = list_data_files(target.path)
    source.append(
        create_df(
            spark,
            [make_reading(1, 30, "1e1"), make_reading(1, 1470, 5)],
            READINGS_SCHEMA,
        )
    )
    curation.rewrite_typed_day(spark, source, target, DAY)
    assert {
        path.split("/")[0] for path in files_before ^ list_data_files(target.path)
    } == {"signal_date=2018-01-01"}
    partition_df = curation.read_typed(spark, target, DAY)
    assert "PartitionFilters: [isnotnull(signal_date" in physical_plan(partition_df)
    assert sorted(row.activepower_kw for row in partition_df.collect()) == [
        10,
        100,
        100,
        400,
    ]
    assert curation.read_typed(spark, target).count() == 6


def test_operators_skip_parsing_for_typed_table(spark, odd_data, target):
    curation.write_typed(spark, Fleet(spark, odd_data).table("readings"), target)
    hourly_df = hourly.turbine_hourly_means(curation.read_typed(spark, target))
    assert "RLIKE" not in physical_plan(hourly_df)
    assert_matches_sql(hourly_df, REFRESH_TURBINE_HOURLY_SQL, odd_data)


def test_deduplication_accounts_for_every_row(spark, source, target, tmp_path):
    quarantine_table = Table(str(tmp_path / "set_aside"))
    curation.deduplicate(spark, source, target, quarantine_table)
    assert sorted(row.copies for row in target.read(spark).collect()) == [1, 1, 2]
    assert rows_of(quarantine_table.read(spark)) == [make_reading(None, None)]


def test_upserts_are_idempotent_and_order_independent(spark, source, target):
    newer_df = create_df(
        spark,
        [
            (2, 1, timestamp_at(90), make_payload(0, 111)),
            (3, 1, timestamp_at(90), make_payload(20, 222)),
        ],
        MESSAGES_SCHEMA,
    )
    older_df = create_df(
        spark, [(9, 1, timestamp_at(80), make_payload(0, 999, 9))], MESSAGES_SCHEMA
    )
    curation.upsert_readings(source.read(spark), target)
    for messages_df in (newer_df, older_df, newer_df):
        curation.upsert_messages(messages_df, target)
    current_df = curation.current_readings_table(spark, target).read()
    assert rows_of(
        current_df.select(
            "turbine_id", "signal_ts", "activepower_kw", "windspeed_m_s", "merge_action"
        )
    ) == [
        (1, timestamp_at(0), "111", None, "updated"),
        (1, timestamp_at(10), "400", "x", "kept"),
        (1, timestamp_at(20), "222", None, "inserted"),
        (2, timestamp_at(1440), "700", None, "kept"),
    ]


def test_backfill_appends_missing_points_once(spark, source, target):
    rows = [
        (1, "1 1 2018 0:0", "5"),
        (1, "1 1 2018 0:20", "6"),
        (1, "1 1 2018 0:20", "7"),
        (None, "1 1 2018 0:0", "8"),
    ]
    export_df = create_df(
        spark, [(*row, None, None, None) for row in rows * 2], EXPORT_SCHEMA
    ).withColumnsRenamed(EXPORT_COLUMNS)
    target.create(source.read(spark))
    assert rows_of(curation.backfill(export_df, target)) == [(1, DAY, 2, 1, 1)]
    assert rows_of(curation.backfill(export_df, target)) == [(1, DAY, 2, 0, 1)]
    appended_df = target.read(spark).exceptAll(source.read(spark))
    assert rows_of(appended_df.select("signal_ts", "activepower_kw")) == [
        (timestamp_at(20), "6"),
        (timestamp_at(20), "7"),
    ]
