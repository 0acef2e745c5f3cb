"""Encode rows as JSON messages and parse messages into readings. All but field profiling also support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import evaluate_once, exact_column
from gustline.functions.payloads import (
    parse_fields,
    parse_members,
    extract_plain_fields,
    unwrap_fields,
    unwrap_members,
    split_plain_payload,
)
from gustline.functions.times import parse_date, parse_timestamp
from gustline.signals import MEASURES, TIME_FIELD, WIRE_FIELDS


def resolve_turbine_id(df: DataFrame, sender: int | None = None) -> Column:
    """Return ``turbine_id`` as a bigint, falling back to ``sender`` if the column does not exist."""
    turbine_id = F.col("turbine_id") if "turbine_id" in df.columns else F.lit(sender)
    return turbine_id.try_cast("bigint").alias("turbine_id")


def encode_messages(df: DataFrame, sender: int | None = None) -> DataFrame:
    """Serialize each row of string columns as a JSON message, omitting null and empty values."""
    members = [
        F.when(exact_column(name) != "", exact_column(name)).alias(name)
        for name in df.columns
    ]
    payload = F.to_json(F.struct(*members), {"ignoreNullFields": "true"})
    return df.select(resolve_turbine_id(df, sender), payload.alias("payload"))


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = WIRE_FIELDS
) -> DataFrame:
    """Add the payload's ``fields`` as string columns, plus an ``is_object`` flag. No message is dropped.

    Missing fields are null. If the payload is not a single JSON object, all fields are null.
    """
    payload, parts = F.col("payload"), F.col("_parts")
    parsed = unwrap_fields(F.col("_parsed"), payload, fields)
    decoded_fields = F.when(parts.isNull(), parsed).otherwise(
        extract_plain_fields(parts, fields)
    )
    return (
        messages.withColumn("_parts", split_plain_payload(payload, fields))
        .withColumn("_parsed", F.when(parts.isNull(), parse_fields(payload, fields)))
        .select(*messages.columns, evaluate_once(fields=decoded_fields))
        .select(
            *messages.columns,
            F.col("fields").isNotNull().alias("is_object"),
            "fields.*",
        )
    )


def with_json_members(messages: DataFrame) -> DataFrame:
    """Add ``members``, a map of all top-level members, or null if the payload is not a single JSON object."""
    parsed = messages.withColumn("_parsed", parse_members(F.col("payload")))
    return parsed.select(
        *messages.columns, evaluate_once(members=unwrap_members(F.col("_parsed")))
    )


def normalize_readings(wire_df: DataFrame) -> DataFrame:
    """Convert the wire fields to ``signal_date``, ``signal_ts`` and the stored measures, which remain strings."""
    raw_time = exact_column(TIME_FIELD)
    return wire_df.select(
        "*", evaluate_once(signal_ts=parse_timestamp(raw_time))
    ).select(
        *(exact_column(name) for name in wire_df.columns if name not in WIRE_FIELDS),
        F.coalesce(F.col("signal_ts").cast("date"), parse_date(raw_time)).alias(
            "signal_date"
        ),
        "signal_ts",
        *(exact_column(measure.wire).alias(measure.stored) for measure in MEASURES),
    )


def parse_message_readings(messages: DataFrame) -> DataFrame:
    """Decode each message and add its normalized reading columns."""
    return normalize_readings(decode_messages(messages))


def with_ingest_time(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``create_date`` and ``create_ts``, defaulting to the timestamp of the job or micro-batch."""
    now = F.current_timestamp() if now is None else now
    return df.withColumns({"create_date": now.cast("date"), "create_ts": now})


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count messages and distinct turbines per publish date and payload field name.

    A misspelt or new name shows up here with ``is_wire_field`` false; ingestion would only store nulls.
    """
    field_names = with_json_members(messages).select(
        F.col("published_ts").cast("date").alias("publish_date"),
        F.explode(F.array_distinct(F.map_keys("members"))).alias("field_name"),
        "turbine_id",
        "published_ts",
    )
    return (
        field_names.groupBy("publish_date", "field_name")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("turbine_id").alias("turbine_count"),
            F.min("published_ts").alias("first_seen"),
        )
        .withColumn("is_wire_field", F.col("field_name").isin(*WIRE_FIELDS))
    )
