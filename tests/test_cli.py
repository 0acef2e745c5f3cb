"""End-to-end CLI tests, from CSV ingestion to predictions."""

import csv
import json

import pytest
from pyspark.sql import SparkSession

from gustline.cli import main
from gustline.signals import WIRE_FIELDS
from gustline.sources.tables import Table
from tests.support import timestamp_at


@pytest.fixture
def run(spark, capsys, tmp_path, odd_data):
    """Return a CLI runner that expands ``@`` to a temp directory and ``%`` to the dirty fleet dataset's directory."""
    with open(
        tmp_path / "export.csv", "w", newline="", encoding="utf-8"
    ) as export_file:
        rows = [
            (
                f"{timestamp_at(30 * n):%d %m %Y %H:%M}",
                15 * n,
                3 + n % 7,
                16 * n,
                11 * n % 360,
            )
            for n in range(96)
        ]
        csv.writer(export_file).writerows([WIRE_FIELDS, *rows])

    def run_command(command: str) -> list[dict]:
        main(
            [
                arg.replace("@", str(tmp_path)).replace("%", odd_data)
                for arg in command.split()
            ]
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_individual_jobs_match_chained_pipeline(run):
    run("publish @/export.csv @/topic --sender 7")
    assert len(run("replay @/topic")) == 96
    run("ingest @/topic @/readings @/checkpoint --drain")
    assert [row["turbine_id"] for row in run("preview @/readings")] == [7] * 20
    run("refresh-hourly @/readings @/hourly")
    run("label @/readings @/labelled")
    assert len(run("preview @/labelled --rows 1000")) == 4 * 96
    (metrics,) = run("train @/hourly --model @/model")
    assert metrics["train_rows"] + metrics["test_rows"] == 48 and metrics["rmse"] < 1

    predictions_by_hour = {
        row["hour"]: row["prediction"]
        for row in run("predict @/hourly 2018-01-02 --model @/model")
    }
    pipeline_rows = run("chain @/export.csv @/other-topic @/chain 2018-01-02")
    assert len(predictions_by_hour) == 24
    assert {row["hour"]: row["prediction"] for row in pipeline_rows} == pytest.approx(
        predictions_by_hour
    )
    assert pipeline_rows[0]["rmse"] == pytest.approx(metrics["rmse"])


def test_maintenance_jobs_accept_ingested_table(spark, run, tmp_path):
    run("publish @/export.csv @/topic --sender 7")
    run("ingest @/topic @/readings @/checkpoint --drain")
    run("refresh-turbine-hourly @/readings @/hourly")
    run("refresh-incrementally @/readings @/running")
    run("store-typed @/readings @/typed")
    run("rewrite-day @/readings @/typed 2018-01-01")
    run("deduplicate @/readings @/distinct @/set-aside")
    run("upsert-readings @/readings @/current")
    run("upsert-messages @/topic @/current")
    assert [
        row["missing_points"] for row in run("backfill @/export.csv @/typed --sender 8")
    ] == [48, 48]
    assert len(run("rename @/readings %/signal_mappings.parquet @/renamed")) == 10
    expected_counts = {
        "hourly": 48,
        "running": 48,
        "typed": 192,
        "distinct": 96,
        "current": 96,
        "renamed": 96,
    }
    assert {
        name: len(Table(str(tmp_path / name)).read(spark).collect())
        for name in expected_counts
    } == expected_counts


def test_incremental_refresh_handles_successive_loads_partitioned_by_load_date(run):
    for partition_flag in ("--by-load-day", ""):
        run("publish @/export.csv @/topic --sender 7")
        run(f"ingest @/topic @/readings @/checkpoint --drain {partition_flag}")
        run("refresh-incrementally @/readings @/running")
    assert [row["reading_count"] for row in run("preview @/running --rows 100")] == [
        4
    ] * 48


@pytest.mark.parametrize(
    "command",
    [
        "stream-files %/logger_files.parquet @/out",
        "stream-validated %/topic_messages.parquet @/out @/quarantine",
        "stream-sites %/topic_messages.parquet %/turbines.parquet @/out @/late",
        "stream-scores %/topic_messages.parquet %/readings.parquet @/model @/out",
        "--table-format orc stream-hourly %/topic_messages.parquet @/out",
    ],
)
def test_streaming_commands_write_to_output_table(run, command):
    run(f"{command} @/checkpoint --drain --batch-limit 5")
    assert run(
        f"--table-format {'orc' if 'orc' in command else 'parquet'} preview @/out"
    )


def test_queries_can_be_listed_printed_and_stored(run, capsys):
    main(["queries"])
    assert "wind_rose: For each site" in capsys.readouterr().out
    run("query daily_timestamp_counts % --output @/counts")
    assert (
        len(run("preview @/counts")) == len(run("query daily_timestamp_counts %")) > 1
    )


def test_table_format_and_topic_options_are_passed_to_spark(monkeypatch):
    session_configs, replayed_topics = [], []
    monkeypatch.setattr(SparkSession, "getActiveSession", lambda: None)
    monkeypatch.setattr(
        "gustline.cli.build_session",
        lambda _, settings: session_configs.append(settings),
    )
    monkeypatch.setattr(
        "gustline.plans.publishing.replay_text",
        lambda _, topic: replayed_topics.append(topic),
    )
    main(
        "--table-format delta replay kafka://a:9092/t --topic-option kafka.client.id=a=b".split()
    )
    main("replay folder".split())
    assert (
        session_configs[0]["spark.sql.extensions"]
        == "io.delta.sql.DeltaSparkSessionExtension"
        and not session_configs[1]
    )
    assert session_configs[0]["spark.sql.catalog.spark_catalog"].endswith(
        ".DeltaCatalog"
    )
    assert (
        replayed_topics[0].read_options()["kafka.client.id"] == "a=b"
        and not replayed_topics[1].options
    )
