"""Tests that streaming results match batch results regardless of batching, ordering, restarts and replays."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gustline.operators.hourly import TURBINE_HOUR_COLUMNS
from gustline.queries import ingestion, streams
from gustline.queries.common_sql import MESSAGES_CTE as MESSAGES_SQL
from gustline.sources.fleet import LOGGER_FILE_SCHEMA, Fleet
from gustline.sources.folders import Folder
from gustline.sources.running_hours import running_hourly_table
from gustline.sources.tables import Table
from gustline.sources.topics import FolderTopic
from gustline.streaming import aggregates, alerts, ingest, learning, reprocessing
from gustline.streaming.runs import StreamRun
from tests.support import (
    FILES_SCHEMA,
    MESSAGES_SCHEMA,
    create_arrow_table,
    assert_matches_sql,
    timestamp_at,
    list_data_files,
    create_df,
    make_payload,
    rows_of,
    run_sql,
    sample_data_path,
)


class StreamHarness:
    """Test harness providing an input topic, a checkpoint and two tables for one streaming query."""

    def __init__(self, spark, folder: Path, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.fleet = Fleet(spark, data_dir)
        self.topic = FolderTopic(str(folder / "topic"))
        self.run = StreamRun(str(folder / "checkpoint"))
        self.table = Table(str(folder / "table"))
        self.other = Table(str(folder / "other"))
        self.deliveries = 0
        Path(self.topic.path).mkdir()

    def deliver(self, messages) -> None:
        self.deliveries += 1
        staging_path = Path(self.topic.path) / "_arriving"
        pq.write_table(
            (
                create_arrow_table(messages, MESSAGES_SCHEMA)
                if isinstance(messages, list)
                else messages
            ),
            staging_path,
        )
        staging_path.rename(staging_path.with_name(f"{self.deliveries}.parquet"))

    def drain(self, start_query, *tables) -> None:
        start_query(
            self.spark, self.topic, *(tables or [self.table]), self.run
        ).awaitTermination()

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
        commits_dir = Path(self.run.checkpoint) / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)

    def run_in_pieces(self, start_query, *tables, in_order: bool = False) -> None:
        """Deliver the fleet's messages in three chunks, restarting the query for each and replaying the second."""
        messages = pq.read_table(self.fleet.topic().path)
        messages = messages.sort_by("published_ts") if in_order else messages
        chunk_size = len(messages) // 3 + 1
        for chunk_index in range(3):
            self.deliver(messages.slice(chunk_index * chunk_size, chunk_size))
            self.drain(start_query, *tables)
            if chunk_index == 1:
                self.forget_last_commit()
                self.drain(start_query, *tables)

    def assert_matches(self, result_df, sql: str) -> None:
        assert not result_df.isEmpty()
        assert_matches_sql(result_df, sql, self.data_dir)


@pytest.fixture
def rig(spark, tmp_path, odd_data) -> StreamHarness:
    return StreamHarness(spark, tmp_path, odd_data)


INGESTED_SQL = f"SELECT * EXCLUDE (is_object) FROM ({ingestion.DECODE_TOPIC_SQL})"


def test_ingest_stores_sample_topic_with_audit_columns(spark):
    data_dir = sample_data_path("sf0.001")
    stored_df = streams.stream_ingest(spark, data_dir)
    assert stored_df.filter(
        "create_ts IS NULL OR create_date IS DISTINCT FROM to_date(create_ts)"
    ).isEmpty()
    assert_matches_sql(
        stored_df.drop("create_date", "create_ts"), INGESTED_SQL, data_dir
    )


def test_ingest(spark, rig):
    rig.run_in_pieces(ingest.start_ingest)
    rig.assert_matches(
        rig.table.read(spark).drop("create_date", "create_ts"), INGESTED_SQL
    )


def test_ingest_recovers_from_write_failure_without_duplicates(spark, rig):
    messages = pq.read_table(rig.fleet.topic().path)
    rig.deliver(messages.slice(0, 10))
    rig.deliver(messages.slice(10))
    fail_on_last_message = F.when(
        F.col("message_id") == len(messages) - 1, F.raise_error("lost")
    ).otherwise(1)
    with pytest.raises(StreamingQueryException):
        ingest.start_ingest(
            spark, rig.topic, rig.table, rig.run, {"run_no": fail_on_last_message}
        ).awaitTermination()
    rig.drain(ingest.start_ingest)
    rig.assert_matches(
        rig.table.read(spark).drop("create_date", "create_ts"), INGESTED_SQL
    )


def test_ingest_starts_on_empty_topic_and_runs_until_stopped(spark, rig):
    query = ingest.start_ingest(
        spark, rig.topic, rig.table, StreamRun(rig.run.checkpoint, until_stopped=True)
    )
    try:
        for message_id in range(2):
            rig.deliver([(message_id, 1, timestamp_at(0), make_payload(0, 5))])
            query.processAllAvailable()
        assert query.isActive and rig.table.read(spark).count() == 2
    finally:
        query.stop()


def test_validated_ingest(spark, rig):
    rig.run_in_pieces(ingest.start_validated_ingest, rig.table, rig.other)
    accepted_df = rig.table.read(spark).select(
        "message_id", F.lit("accepted").alias("verdict")
    )
    quarantined_df = rig.other.read(spark)
    rig.assert_matches(
        accepted_df.union(quarantined_df.select("message_id", "verdict")),
        streams.STREAM_QUARANTINE_SQL,
    )
    source_df = rig.fleet.messages().select("message_id", "payload")
    assert quarantined_df.select("message_id", "payload").exceptAll(source_df).isEmpty()


def test_same_day_micro_batches_share_one_partition(spark, rig):
    for batch_id in range(20):
        rig.deliver(
            [
                (batch_id, 1, timestamp_at(0), make_payload(0, 1, 2, 3, 4)),
                (100 + batch_id, 1, timestamp_at(0), None),
            ]
        )
    rate_limited_topic = FolderTopic(rig.topic.path, 1)
    ingest.start_validated_ingest(
        spark, rate_limited_topic, rig.table, rig.other, rig.run
    ).awaitTermination()
    for table in (rig.table, rig.other):
        stored_rows = table.read(spark).select("batch_id", "create_date").collect()
        assert sorted(row.batch_id for row in stored_rows) == list(range(20))
        assert set(Folder(spark, table.path).data_names()) == {
            f"create_date={row.create_date}" for row in stored_rows
        }


def test_reprocessing_backfills_from_cutoff_and_stream_resumes(spark, rig):
    extra_fields = {
        reprocessing.NACELLE_FIELD: "2e1",
        reprocessing.MOJIBAKE_DIRECTION_FIELD: "90",
    }
    mojibake_payload, invalid_payload = (
        json.dumps({**extra_fields, "Wind Direction (°)": value}).encode()
        for value in (None, "x")
    )
    rig.deliver(
        [
            (1, 1, timestamp_at(-1), mojibake_payload),
            (2, 1, timestamp_at(9), mojibake_payload),
            (3, 1, timestamp_at(10), mojibake_payload),
            (4, 1, timestamp_at(10), invalid_payload),
        ]
    )
    rig.drain(reprocessing.start_decoded_ingest)
    assert "nacelle_temp" not in rig.table.read(spark).columns
    for _ in range(2):
        reprocessing.reprocess(spark, rig.topic, rig.table, timestamp_at(10))
    rig.forget_last_commit()
    rig.deliver([(5, 1, timestamp_at(11), mojibake_payload)])
    rig.drain(reprocessing.start_decoded_ingest)
    stored_df = reprocessing.decoded_table(spark, rig.table).read()
    assert rows_of(
        stored_df.select("message_id", "direction", "nacelle_temp", "decoder_version")
    ) == [
        (1, None, None, 1),
        (2, None, None, 1),
        (3, 90, 20, 2),
        (4, None, 20, 2),
        (5, None, None, 1),
    ]


def test_deduplicating_ingest(spark, rig):
    rig.run_in_pieces(ingest.start_deduplicating_ingest)
    stored_df = ingest.distinct_readings_table(spark, rig.table).read()
    rig.assert_matches(stored_df.drop("signal_date"), streams.STREAM_DEDUPLICATE_SQL)


def test_hourly_status(spark, rig):
    rig.run_in_pieces(aggregates.start_hourly_status)
    stored_df = running_hourly_table(spark, rig.table).read()
    rig.assert_matches(
        stored_df.select(*TURBINE_HOUR_COLUMNS), streams.STREAM_HOURLY_STATUS_SQL
    )
    with pytest.raises(ValueError, match="no progress"):
        aggregates.start_hourly_status(
            spark, rig.topic, rig.table, StreamRun(rig.run.checkpoint + "-new")
        )


def test_daily_counts(spark, rig):
    rig.run_in_pieces(aggregates.start_daily_counts)
    rig.assert_matches(
        rig.table.read(spark).drop("year"), streams.STREAM_DAILY_COUNTS_SQL
    )


def test_latest_state(spark, rig):
    rig.run_in_pieces(aggregates.start_latest_state)
    rig.assert_matches(
        rig.table.read(spark).drop("turbine_bucket"), streams.STREAM_LATEST_STATE_SQL
    )


def test_site_output(spark, rig):
    rig.run_in_pieces(
        aggregates.start_site_output, rig.fleet.table("turbines"), rig.table, rig.other
    )
    windows_df = rig.table.read(spark).select(
        "site_id", "window_start", "reading_count", "mean_power", "max_power"
    )
    rig.assert_matches(windows_df, streams.STREAM_SITE_OUTPUT_SQL)
    late_counts_sql = f"""
        WITH {MESSAGES_SQL} SELECT site_id, count(*) AS late FROM messages JOIN turbines USING (turbine_id)
        WHERE site_id IS NOT NULL AND power IS NOT NULL AND published_ts > signal_ts + INTERVAL 2 HOUR GROUP BY ALL"""
    rig.assert_matches(
        rig.other.read(spark).groupBy("site_id").agg(F.sum("late_count").alias("late")),
        late_counts_sql,
    )


@pytest.mark.parametrize("in_order", [False, True])
def test_underperformance_alerts(spark, rig, in_order):
    rig.run_in_pieces(alerts.start_underperformance_alerts, in_order=in_order)
    current_alerts_df = alerts.current_alerts(
        alerts.underperformance_table(spark, rig.table)
    )
    rig.assert_matches(current_alerts_df, streams.STREAM_UNDERPERFORMANCE_ALERTS_SQL)


def test_late_message_merges_two_episodes_across_midnight(spark, rig):
    for minutes in ([-40, -30, -20, 20], [0, 0, -20]):
        rig.deliver(
            [
                (0, 1, timestamp_at(99), make_payload(minute, 10, 5, 200))
                for minute in minutes
            ]
        )
        rig.drain(alerts.start_underperformance_alerts)
    table = alerts.underperformance_table(spark, rig.table)
    assert rows_of(alerts.current_alerts(table)) == [
        (1, timestamp_at(-40), timestamp_at(20), 5)
    ]
    assert table.read().filter("retracted AND is_alert").count() == 1


def test_late_message_reprocesses_only_affected_turbine_day(spark, rig, monkeypatch):
    def make_low_power_message(turbine: int, event_time: int | str) -> tuple:
        return 0, turbine, timestamp_at(9999), make_payload(event_time, 10, 5, 200)

    rig.deliver(
        [
            make_low_power_message(turbine, minute)
            for turbine in (1, 2)
            for minute in (600, 610, 5000)
        ]
    )
    rig.drain(alerts.start_underperformance_alerts)
    reprocessed_spans = []
    original_fuse_spans = alerts.fuse_spans

    def spy_fuse_spans(spans, *args):
        reprocessed_spans.extend(rows_of(spans.select("turbine_id", "start")))
        return original_fuse_spans(spans, *args)

    monkeypatch.setattr(alerts, "fuse_spans", spy_fuse_spans)
    rig.deliver(
        [make_low_power_message(1, 620), make_low_power_message(2, "1 1 2000 0:0")]
    )
    rig.drain(alerts.start_underperformance_alerts)
    assert reprocessed_spans == [
        (1, timestamp_at(600)),
        (1, timestamp_at(620)),
        (2, timestamp_at(0).replace(year=2000)),
    ]


@pytest.mark.parametrize("in_order", [False, True])
def test_silence_alerts(spark, rig, in_order):
    rig.run_in_pieces(alerts.start_silence_alerts, in_order=in_order)
    rig.assert_matches(
        alerts.current_alerts(alerts.silence_table(spark, rig.table)),
        streams.STREAM_SILENCE_ALERTS_SQL,
    )


@pytest.mark.parametrize(
    ("start", "table_of", "sql"),
    [
        (
            alerts.start_silence_alerts,
            alerts.silence_table,
            streams.STREAM_SILENCE_ALERTS_SQL,
        ),
        (
            alerts.start_underperformance_alerts,
            alerts.underperformance_table,
            streams.STREAM_UNDERPERFORMANCE_ALERTS_SQL,
        ),
    ],
    ids=["silence", "underperformance"],
)
def test_alerts_recover_from_crash_before_first_write_is_committed(
    spark, rig, monkeypatch, start, table_of, sql
):
    rig.deliver(pq.read_table(rig.fleet.topic().path))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Folder, "rename")
        rig.drain(start)
    rig.drain(start)
    rig.assert_matches(alerts.current_alerts(table_of(spark, rig.table)), sql)


def test_silence_alert_opens_closes_and_is_retracted(spark, rig):
    steps = [
        ([(1, -30), (None, 30)], []),
        ([(None, 31)], [(1, timestamp_at(-30), None)]),
        ([(1, 70)], [(1, timestamp_at(-30), timestamp_at(70))]),
        ([(1, 20)], []),
    ]
    for messages, expected in steps:
        rig.deliver(
            [(0, turbine, timestamp_at(minute), None) for turbine, minute in messages]
        )
        rig.drain(alerts.start_silence_alerts)
        assert (
            rows_of(alerts.current_alerts(alerts.silence_table(spark, rig.table)))
            == expected
        )


def test_scoring_resumes_with_saved_model(spark, rig):
    learning.train_reading_model(spark, rig.fleet.table("readings"), rig.other)
    model_files = list_data_files(rig.other.path)
    rig.run_in_pieces(
        learning.start_scoring, rig.fleet.table("readings"), rig.other, rig.table
    )
    assert list_data_files(rig.other.path) == model_files
    rig.assert_matches(rig.table.read(spark), streams.STREAM_SCORE_READINGS_SQL)


def test_model_updates(spark, rig):
    rig.run_in_pieces(learning.start_model_updates)
    rig.assert_matches(
        rig.table.read(spark).drop("turbine_bucket"), streams.STREAM_MODEL_UPDATE_SQL
    )
    assert (
        0
        in run_sql(streams.STREAM_MODEL_UPDATE_SQL, rig.data_dir)[
            "speed_weight"
        ].to_pylist()
    )


def test_files_are_published_once_as_they_arrive(spark, rig):
    for file_id, text in enumerate(["a,,a\n1,2,3\n", 'b\n\n"4,5"']):
        rig.table.append(
            create_df(
                spark, [(file_id, 7, "log.csv", timestamp_at(0), text)], FILES_SCHEMA
            )
        )
        files_df = rig.table.read_stream(spark, LOGGER_FILE_SCHEMA)
        ingest.start_file_publisher(files_df, rig.topic, rig.run).awaitTermination()
    published_rows = rows_of(
        rig.topic.replay(spark).select("file_id", "line_no", "turbine_id", "payload")
    )
    assert [
        (*metadata, json.loads(payload)) for *metadata, payload in published_rows
    ] == [
        (0, 2, 7, {"a": "1", "": "2"}),
        (1, 3, 7, {"b": "4,5"}),
    ]
