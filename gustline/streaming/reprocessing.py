"""Ingest decoded messages and backfill them by replaying the topic with a newer decoder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.columns import exact_column
from gustline.functions.numbers import parse_number
from gustline.operators.messages import decode_messages, normalize_readings
from gustline.operators.readings import with_numeric_measures
from gustline.signals import DIRECTION, MEASURE_NAMES, WIRE_FIELDS
from gustline.sources.merging import MergeTarget
from gustline.sources.tables import Table
from gustline.sources.topics import Topic
from gustline.streaming.runs import StreamRun, read_readings_stream

# Fields sent by producers but missing from the fixed schema. The second name is UTF-8 misdecoded as Latin-1.
NACELLE_FIELD = "Nacelle Temp (°C)"
MOJIBAKE_DIRECTION_FIELD = "Wind Direction (Â°)"

_DECODED_SCHEMA = {
    "message_id": "bigint",
    "turbine_id": "bigint",
    "signal_ts": "timestamp_ntz",
    **dict.fromkeys(MEASURE_NAMES, "double"),
    "nacelle_temp": "double",
    "decoder_version": "int",
    "publish_date": "date",
}


def decoded_table(spark: SparkSession, table: Table) -> MergeTarget:
    """Return a merge target keyed by message ID and partitioned by publish date, so backfills can prune partitions."""
    return MergeTarget(spark, table, _DECODED_SCHEMA, ("message_id",), "publish_date")


def start_decoded_ingest(
    spark: SparkSession, topic: Topic, table: Table, run: StreamRun
) -> StreamingQuery:
    """Store each message once with numeric measures, using decoder version 1 (fixed schema, no ``nacelle_temp``)."""
    target = decoded_table(spark, table)
    decoded_df = _to_versioned_rows(read_readings_stream(spark, topic), 1)
    return run.store_batches(
        decoded_df, lambda batch_df, _: target.append_new(batch_df)
    )


def reprocess(
    spark: SparkSession, topic: Topic, table: Table, since: datetime | None = None
) -> None:
    """Replay messages published at or after ``since`` and upsert them using decoder version 2.

    Version 2 adds ``nacelle_temp`` and falls back to the misencoded direction field when the standard one is
    null. The replay is a batch read, so it leaves consumer offsets unchanged and is safe to retry after any failure.
    """
    decoded_df = decode_messages(
        topic.replay(spark, since),
        (*WIRE_FIELDS, NACELLE_FIELD, MOJIBAKE_DIRECTION_FIELD),
    )
    direction = F.coalesce(
        exact_column(DIRECTION.wire), exact_column(MOJIBAKE_DIRECTION_FIELD)
    )
    corrected_df = decoded_df.withColumns(
        {
            DIRECTION.wire: direction,
            "nacelle_temp": parse_number(exact_column(NACELLE_FIELD)),
        }
    )
    decoded_table(spark, table).merge(
        _to_versioned_rows(normalize_readings(corrected_df), 2)
    )


def _to_versioned_rows(readings: DataFrame, version: int) -> DataFrame:
    metadata_columns = {
        "decoder_version": F.lit(version),
        "publish_date": F.col("published_ts").cast("date"),
    }
    versioned_df = with_numeric_measures(readings).withColumns(metadata_columns)
    return versioned_df.select(
        *(name for name in _DECODED_SCHEMA if name in versioned_df.columns)
    )
