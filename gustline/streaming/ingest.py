"""Streaming ingestion from files to the topic, and from the topic to tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.operators.loggers import logger_files_to_messages
from gustline.operators.messages import with_ingest_time
from gustline.operators.readings import (
    POINT_KEYS,
    has_point_keys,
    with_numeric_measures,
)
from gustline.signals import MEASURE_NAMES, STORED_MEASURES
from gustline.sources.merging import MergeTarget
from gustline.sources.tables import Table
from gustline.sources.topics import Topic
from gustline.streaming.runs import BatchLog, StreamRun, read_readings_stream
from gustline.workspace import cached

INGESTED_SCHEMA = {
    "message_id": "bigint",
    "turbine_id": "bigint",
    "signal_date": "date",
    "signal_ts": "timestamp_ntz",
    "create_date": "date",
    "create_ts": "timestamp",
    **dict.fromkeys(STORED_MEASURES, "string"),
}
QUARANTINE_SCHEMA = {
    "message_id": "bigint",
    "turbine_id": "bigint",
    "published_ts": "timestamp_ntz",
    "verdict": "string",
    "payload": "binary",
    "create_date": "date",
}
ACCEPTED = "accepted"


def start_file_publisher(
    files: DataFrame, topic: Topic, run: StreamRun
) -> StreamingQuery:
    """Publish each data line of incoming files, along with its ``file_id`` and ``line_no``."""
    return run.publish_to(topic, logger_files_to_messages(files))


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    table: Table,
    run: StreamRun,
    tags: Mapping[str, object] | None = None,
    by_load_day: bool = False,
) -> StreamingQuery:
    """Append every message to a readings table exactly once, including late, duplicate and malformed messages.

    ``tags`` are literal columns added to each row, such as the run number. ``by_load_day`` partitions
    the table by ``create_date``, so an incremental refresh can skip older partitions.
    """
    readings = with_ingest_time(read_readings_stream(spark, topic))
    tag_columns = [F.lit(value).alias(name) for name, value in (tags or {}).items()]
    return run.append_to(
        table,
        readings.select(*INGESTED_SCHEMA, *tag_columns),
        "create_date" if by_load_day else None,
    )


def with_verdict(readings: DataFrame) -> DataFrame:
    """Add a ``verdict`` column to decoded messages with the first validation failure, or ``accepted``."""

    def any_null(column_names: tuple[str, ...]) -> Column:
        return F.expr(" OR ".join(f"{name} IS NULL" for name in column_names))

    verdict = (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty")
        .when(~F.col("is_object"), "malformed")
        .when(F.col("turbine_id").isNull(), "no_turbine")
        .when(F.col("signal_ts").isNull(), "bad_time")
        .when(any_null(STORED_MEASURES), "missing_measure")
        .when(any_null(MEASURE_NAMES), "bad_measure")
        .otherwise(ACCEPTED)
    )
    return with_numeric_measures(readings).select(
        *readings.columns, verdict.alias("verdict")
    )


def start_validated_ingest(
    spark: SparkSession,
    topic: Topic,
    readings: Table,
    quarantine: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Append valid messages to ``readings``, and invalid ones to ``quarantine`` with their verdict and payload.

    The topic is read once. Both tables are partitioned by ``create_date``, and restarts do not create duplicates.
    """
    is_accepted = F.col("verdict") == ACCEPTED
    readings_sink, quarantine_sink = (
        BatchLog(table, ["message_id"]) for table in (readings, quarantine)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            readings_sink.append(
                cached_df.filter(is_accepted).select(*INGESTED_SCHEMA), batch_id
            )
            quarantine_sink.append(
                cached_df.filter(~is_accepted).select(*QUARANTINE_SCHEMA), batch_id
            )

    validated_df = with_ingest_time(with_verdict(read_readings_stream(spark, topic)))
    invalid_payload = F.when(~is_accepted, F.col("payload")).alias("payload")
    stream = validated_df.select(
        *INGESTED_SCHEMA, "published_ts", "verdict", invalid_payload
    )
    return run.store_batches(stream, write_batch, owns=[readings, quarantine])


def distinct_readings_table(spark: SparkSession, table: Table) -> MergeTarget:
    """Return the merge target for ``start_deduplicating_ingest``, keyed by turbine, timestamp and all measures."""
    schema = {
        "turbine_id": "bigint",
        "signal_ts": "timestamp_ntz",
        **dict.fromkeys(MEASURE_NAMES, "double"),
        "signal_date": "date",
    }
    return MergeTarget(
        spark, table, schema, (*POINT_KEYS, *MEASURE_NAMES), "signal_date"
    )


def start_deduplicating_ingest(
    spark: SparkSession, topic: Topic, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append distinct readings, dropping duplicates however late they arrive and keeping corrections.

    Readings are compared numerically against the target table, so they need not be held in streaming state.
    """
    target = distinct_readings_table(spark, table)
    readings = with_numeric_measures(
        read_readings_stream(spark, topic).filter(has_point_keys())
    )
    return run.store_batches(
        readings.select(*target.schema),
        lambda batch_df, _: target.append_new(batch_df.distinct()),
    )
