"""Tests for CSV files, topics, tables and the shared folder."""

import json
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from gustline.plans.publishing import publish_csv, replay_text
from gustline.schemas import literal_table
from gustline.sources.csv_files import read_csv
from gustline.sources.tables import Table
from gustline.sources.topics import (
    MESSAGE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from gustline.streaming.runs import StreamRun
from gustline.workspace import (
    get_local_temp_folder,
    materialize,
    new_folder_path,
    get_shared_folder,
)
from tests.support import list_data_files, create_df, rows_of

DAY_VALUE_SCHEMA = {"day": "int", "value": "int"}


def test_publish_csv_appends_all_rows_unchanged_on_each_call(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    topic = FolderTopic(str(tmp_path / "topic"))
    csv_path.write_bytes(
        '\ufeffturbine_id,Yaw (°),a.b\r\n007," 1,5 ","say ""x"" \\"\r\n,,""\r\n'.encode()
    )
    for _ in range(2):
        publish_csv(spark, str(csv_path), topic)
    replayed_rows = rows_of(replay_text(spark, topic))
    expected_payload = {"turbine_id": "007", "Yaw (°)": " 1,5 ", "a.b": 'say "x" \\'}
    assert [json.loads(text) for _, text in replayed_rows] == [
        expected_payload,
        {},
        expected_payload,
        {},
    ]
    assert len({message_id for message_id, _ in replayed_rows}) == 4
    assert rows_of(topic.replay(spark).select("turbine_id").distinct()) == [
        (None,),
        (7,),
    ]


def test_read_csv_preserves_line_breaks_inside_quotes(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b'a,b\n"1\n2","3\r\n4"\n')
    assert rows_of(read_csv(spark, str(tmp_path), multiline=True)) == [
        ("1\n2", "3\r\n4")
    ]


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, str(tmp_path)).collect()


def test_open_topic_parses_paths_and_kafka_uris():
    assert open_topic("/data/topic", 5) == FolderTopic("/data/topic", 5)
    topic = open_topic("kafka://a:9092,b:9092/telemetry", 1000)
    assert topic == KafkaTopic("a:9092,b:9092", "telemetry", 1000)
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "topic": "telemetry",
    }
    expected_options = {
        "subscribe": "telemetry",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }
    assert topic.read_options().items() >= expected_options.items()
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_kafka_topic_accepts_custom_options_and_starting_timestamp():
    # This is a dummy credential for testing.
    options = {"kafka.sasl.jaas.config": "made-up-secret", "startingOffsets": "latest"}
    topic = open_topic("kafka://a:9092/telemetry", options=options)
    assert (
        topic.read_options().items() >= options.items()
        and topic.write_options().items() >= options.items()
    )
    assert (
        topic.read_options(since=datetime(1970, 1, 2, 0, 0, 5))["startingTimestamp"]
        == "5000"
    )
    assert "made-up-secret" not in repr(topic)


def test_publish_scans_topic_only_after_failure(spark, tmp_path, monkeypatch):
    topic = FolderTopic(str(tmp_path / "topic"))
    messages_df = create_df(spark, [("a",), ("b",)], "payload string")
    with monkeypatch.context() as patch:
        patch.delattr(FolderTopic, "replay")
        for batch_df in (messages_df, messages_df.limit(0), messages_df):
            topic.publish(batch_df)
        patch.delattr(Observation, "get")
        with pytest.raises(AttributeError):
            topic.publish(messages_df)
    topic.publish(messages_df)
    assert topic.replay(spark).select("message_id").distinct().count() == 8


def test_messages_round_trip_through_kafka_records(spark):
    records_df = to_kafka_records(
        create_df(spark, [(7, "{}"), (None, None)], "turbine_id bigint, payload string")
    )
    assert records_df.columns == ["value", "headers"]
    broker_columns = {
        "partition": F.lit(1),
        "offset": F.lit(5),
        "timestamp": F.lit("2018-01-15").cast("timestamp"),
    }
    messages_df = from_kafka_records(records_df.withColumns(broker_columns))
    assert dict(messages_df.dtypes) == MESSAGE_SCHEMA
    expected_metadata = (2**48 + 5, datetime(2018, 1, 15))
    assert rows_of(messages_df) == [
        (*expected_metadata, None, None, None, None),
        (*expected_metadata, b"{}", 7, None, None),
    ]


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_create_append_and_replace(spark, tmp_path, table_format):
    table = Table(str(tmp_path / "table"), table_format)
    df = literal_table(spark, [(1, 1), (2, 2)], DAY_VALUE_SCHEMA)
    assert table.read(spark, DAY_VALUE_SCHEMA).collect() == []
    table.create(df)
    with pytest.raises(AnalysisException, match="already exists"):
        table.create(df)
    table.append(df)
    with pytest.raises(ValueError, match="not laid out by day"):
        table.append(df, "day")
    assert table.read(spark).count() == 4
    table.replace(df)
    with pytest.raises(ValueError, match="other columns"):
        table.replace(df.drop("value"))
    assert rows_of(table.read(spark)) == [(1, 1), (2, 2)]


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = Table(str(tmp_path / "table"))
    table.create(spark.range(2))
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(
            spark.range(100).selectExpr("if(id < 60, id, raise_error('lost')) AS id")
        )
    table.replace(table.read(spark).withColumn("id", F.col("id") + 1))
    assert rows_of(table.read(spark)) == [(1,), (2,)]


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = Table(str(tmp_path / "table"))
    table.create(
        literal_table(spark, [(1, 1), (2, 2), (None, 3)], DAY_VALUE_SCHEMA), "day"
    )
    original_files = list_data_files(table.path)
    table.replace_partitions(literal_table(spark, [(2, 9)], DAY_VALUE_SCHEMA), "day")
    assert [
        path.split("/")[0] for path in original_files - list_data_files(table.path)
    ] == ["day=2"]
    assert rows_of(table.read(spark).select(*DAY_VALUE_SCHEMA)) == [
        (None, 3),
        (1, 1),
        (2, 9),
    ]


def test_rejects_mixed_streaming_and_batch_writes(spark, tmp_path):
    source = Table(str(tmp_path / "source"))
    sink = Table(str(tmp_path / "sink"))
    source.create(literal_table(spark, [(1, 1)], DAY_VALUE_SCHEMA))
    StreamRun(str(tmp_path / "checkpoint")).append_to(
        sink, source.read_stream(spark, DAY_VALUE_SCHEMA)
    ).awaitTermination()
    with pytest.raises(ValueError, match="no progress"):
        StreamRun(str(tmp_path / "another")).append_to(
            source, sink.read_stream(spark, DAY_VALUE_SCHEMA)
        )
    with pytest.raises(ValueError, match="A stream writes"):
        sink.append(source.read(spark))


def test_intermediate_results_are_checkpointed_to_shared_folder(spark):
    folder = get_shared_folder(spark)
    assert spark.conf.get("spark.checkpoint.dir", "") in folder
    assert new_folder_path(spark, "a").startswith(folder) and new_folder_path(
        spark, "a"
    ) != new_folder_path(spark, "a")
    lineage = materialize(spark.range(3))._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_local_temp_folder_is_rejected_for_cluster_masters(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_local_temp_folder(master)
