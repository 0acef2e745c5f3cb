"""Streaming queries that each process the entire topic and return the resulting table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.hourly import TURBINE_HOUR_COLUMNS
from gustline.queries.common_sql import (
    HOURLY_MEANS,
    HAS_POINT_KEYS,
    RAW_MEASURE_COLUMNS,
    MESSAGES_CTE,
    NUMBERS_CTE,
    power_band_sql,
    parse_number_sql,
    prediction,
    ridge_cte,
    join_model_sql,
)
from gustline.sources.fleet import Fleet
from gustline.sources.running_hours import running_hourly_table
from gustline.sources.tables import Table
from gustline.streaming import aggregates, alerts, ingest, learning, reprocessing
from gustline.streaming.runs import StreamRun
from gustline.workspace import new_folder_path

logger = logging.getLogger(__name__)

# Default start timestamp for replaying the topic.
REPROCESS_FROM = datetime(2018, 1, 16, 12)

_WIND = learning.READING_RIDGE.features
_COMPLETE = "power + speed + curve + direction IS NOT NULL"


def _create_run_and_tables(spark: SparkSession, *tables: str) -> tuple:
    """Return a stream run with a fresh checkpoint, followed by an empty table for each name."""
    base_path = new_folder_path(spark, "stream")
    return StreamRun(f"{base_path}/checkpoint"), *(
        Table(f"{base_path}/{name}") for name in tables
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's messages, parse event time, add ingestion time and append to a readings table."""
    run, table = _create_run_and_tables(spark, "readings")
    ingest.start_ingest(
        spark, Fleet(spark, data_dir).topic(), table, run
    ).awaitTermination()
    return table.read(spark, ingest.INGESTED_SCHEMA)


def reprocess_topic(
    spark: SparkSession, data_dir: str, since: datetime = REPROCESS_FROM
) -> DataFrame:
    """Ingest the topic, then replay it from ``since`` to recover the fields that the fixed schema dropped."""
    (run, table), topic = (
        _create_run_and_tables(spark, "decoded"),
        Fleet(spark, data_dir).topic(),
    )
    reprocessing.start_decoded_ingest(spark, topic, table, run).awaitTermination()
    reprocessing.reprocess(spark, topic, table, since)
    return reprocessing.decoded_table(spark, table).read().drop("publish_date")


REPROCESS_TOPIC_SQL = f"""
WITH {MESSAGES_CTE},
reread AS (
    SELECT *, published_ts >= '{REPROCESS_FROM}' AS again,
        if(again, body ->> '$."Nacelle Temp (°C)"', NULL) AS nacelle_text,
        coalesce(winddirection_deg, if(again, body ->> '$."Wind Direction (Â°)"', NULL)) AS direction_text
    FROM messages)
SELECT message_id, turbine_id, signal_ts, power, speed, curve, {parse_number_sql("direction_text")} AS direction,
    {parse_number_sql("nacelle_text")} AS nacelle_temp, if(again, 2, 1) AS decoder_version
FROM reread
"""


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid messages, quarantine invalid ones and return the validation result for every message."""
    run, readings, quarantine = _create_run_and_tables(spark, "readings", "quarantine")
    topic = Fleet(spark, data_dir).topic()
    ingest.start_validated_ingest(
        spark, topic, readings, quarantine, run
    ).awaitTermination()
    accepted = readings.read(spark, ingest.INGESTED_SCHEMA).select(
        "message_id", F.lit(ingest.ACCEPTED).alias("verdict")
    )
    return accepted.unionByName(
        quarantine.read(spark, ingest.QUARANTINE_SCHEMA).select("message_id", "verdict")
    )


STREAM_QUARANTINE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT message_id,
    CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty' WHEN body IS NULL THEN 'malformed'
        WHEN turbine_id IS NULL THEN 'no_turbine' WHEN signal_ts IS NULL THEN 'bad_time'
        WHEN list_count([{RAW_MEASURE_COLUMNS}]) < 4 THEN 'missing_measure' WHEN {_COMPLETE} THEN 'accepted'
        ELSE 'bad_measure' END AS verdict
FROM messages
"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, deduplicating republished readings while keeping corrections."""
    run, table = _create_run_and_tables(spark, "readings")
    ingest.start_deduplicating_ingest(
        spark, Fleet(spark, data_dir).topic(), table, run
    ).awaitTermination()
    return ingest.distinct_readings_table(spark, table).read().drop("signal_date")


STREAM_DEDUPLICATE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT DISTINCT turbine_id, signal_ts, power, speed, curve, direction FROM messages WHERE {HAS_POINT_KEYS}
"""


def stream_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-turbine hourly aggregates from the stream, updating them as late readings arrive."""
    run, table = _create_run_and_tables(spark, "hourly")
    aggregates.start_hourly_status(
        spark, Fleet(spark, data_dir).topic(), table, run
    ).awaitTermination()
    return running_hourly_table(spark, table).read().select(*TURBINE_HOUR_COLUMNS)


STREAM_HOURLY_STATUS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT turbine_id, signal_date, hour(signal_ts)::INT AS hour, count(*) AS reading_count, {HOURLY_MEANS}
FROM messages WHERE {HAS_POINT_KEYS} GROUP BY 1, 2, 3
"""


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an exact daily count of distinct reading timestamps from the stream."""
    run, table = _create_run_and_tables(spark, "daily_counts")
    aggregates.start_daily_counts(
        spark, Fleet(spark, data_dir).topic(), table, run
    ).awaitTermination()
    return aggregates.daily_counts_table(spark, table).read().drop("year")


STREAM_DAILY_COUNTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT signal_date, count(*) AS message_count, count(DISTINCT signal_ts) AS distinct_signal_ts_count
FROM messages GROUP BY signal_date
"""


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each turbine's latest reading and its power band."""
    run, table = _create_run_and_tables(spark, "latest_state")
    aggregates.start_latest_state(
        spark, Fleet(spark, data_dir).topic(), table, run
    ).awaitTermination()
    return aggregates.latest_state_table(spark, table).read().drop("turbine_bucket")


STREAM_LATEST_STATE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT turbine_id, message_id, signal_ts, power, speed, curve, direction, {power_band_sql("power")} AS generation_indicator
FROM messages WHERE turbine_id IS NOT NULL AND signal_ts <= published_ts
QUALIFY row_number() OVER (
    PARTITION BY turbine_id ORDER BY signal_ts DESC, published_ts DESC, message_id DESC) = 1
"""


def stream_site_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's power over a one-hour sliding window and log the number of late messages dropped."""
    fleet = Fleet(spark, data_dir)
    run, windows, late_counts = _create_run_and_tables(spark, "windows", "late_counts")
    aggregates.start_site_output(
        spark, fleet.topic(), fleet.table("turbines"), windows, late_counts, run
    ).awaitTermination()
    total_late = (
        late_counts.read(spark, aggregates.LATE_COUNTS_SCHEMA)
        .agg(F.sum("late_count"))
        .first()[0]
    )
    logger.info("%d messages came too late for their windows", total_late or 0)
    site_output = aggregates.site_output_table(spark, windows).read()
    return site_output.select(
        "site_id", "window_start", "reading_count", "mean_power", "max_power"
    )


STREAM_SITE_OUTPUT_SQL = f"""
WITH {MESSAGES_CTE},
windowed AS (
    SELECT site_id, power,
        time_bucket(INTERVAL 10 MINUTE, signal_ts) - to_minutes(10 * unnest(range(6))) AS window_start
    FROM messages JOIN turbines USING (turbine_id)
    WHERE site_id IS NOT NULL AND power IS NOT NULL
        AND published_ts BETWEEN signal_ts AND signal_ts + INTERVAL 2 HOUR)
SELECT site_id, window_start, count(*) AS reading_count, avg(power) AS mean_power, max(power) AS max_power
FROM windowed GROUP BY ALL
"""


def stream_underperformance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per sustained period in which a turbine produced less than half its theoretical power."""
    run, table = _create_run_and_tables(spark, "alerts")
    alerts.start_underperformance_alerts(
        spark, Fleet(spark, data_dir).topic(), table, run
    ).awaitTermination()
    return alerts.current_alerts(alerts.underperformance_table(spark, table))


STREAM_UNDERPERFORMANCE_ALERTS_SQL = f"""
WITH {MESSAGES_CTE},
weak AS (
    SELECT DISTINCT turbine_id, signal_ts FROM messages WHERE {HAS_POINT_KEYS} AND curve >= 200 AND power < curve / 2),
breaks AS (
    SELECT *, if(signal_ts <= lag(signal_ts) OVER series + INTERVAL 20 MINUTE, 0, 1) AS opens
    FROM weak WINDOW series AS (PARTITION BY turbine_id ORDER BY signal_ts))
SELECT turbine_id, min(signal_ts) AS first_ts, max(signal_ts) AS last_ts, count(*) AS weak_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY turbine_id ORDER BY signal_ts) AS run FROM breaks)
GROUP BY turbine_id, run HAVING count(*) >= 3
"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per gap of more than an hour in a turbine's messages, with the time they resumed."""
    run, table = _create_run_and_tables(spark, "alerts")
    alerts.start_silence_alerts(
        spark, Fleet(spark, data_dir).topic(), table, run
    ).awaitTermination()
    return alerts.current_alerts(alerts.silence_table(spark, table))


STREAM_SILENCE_ALERTS_SQL = """
SELECT turbine_id, published_ts AS last_heard,
    lead(published_ts) OVER (PARTITION BY turbine_id ORDER BY published_ts) AS resumed_ts
FROM (SELECT DISTINCT turbine_id, published_ts FROM topic_messages WHERE turbine_id IS NOT NULL)
QUALIFY coalesce(resumed_ts, (SELECT max(published_ts) FROM topic_messages)) > last_heard + INTERVAL 60 MINUTE
"""


def stream_score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a power model on the stored readings, save it, and score every incoming message with it."""
    fleet = Fleet(spark, data_dir)
    run, model, scored = _create_run_and_tables(spark, "model", "scored")
    learning.start_scoring(
        spark, fleet.topic(), fleet.table("readings"), model, scored, run
    ).awaitTermination()
    return scored.read(spark, learning.SCORED_SCHEMA)


STREAM_SCORE_READINGS_SQL = f"""
WITH {MESSAGES_CTE}, {NUMBERS_CTE}, {ridge_cte("model", f"numbers WHERE {_COMPLETE}", _WIND, "power")}
SELECT message_id, turbine_id, signal_ts, power, {prediction(_WIND)} AS prediction
FROM {join_model_sql("messages", "model")}
"""


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each turbine's ridge model incrementally as messages arrive, without rereading earlier ones."""
    run, table = _create_run_and_tables(spark, "models")
    learning.start_model_updates(
        spark, Fleet(spark, data_dir).topic(), table, run
    ).awaitTermination()
    return learning.turbine_models_table(spark, table).read().drop("turbine_bucket")


STREAM_MODEL_UPDATE_SQL = f"""
WITH {MESSAGES_CTE}, {ridge_cte("models", f"messages WHERE {_COMPLETE}", _WIND, "power", "turbine_id")}
SELECT turbine_id, train_rows, intercept, w0 AS speed_weight, w1 AS curve_weight, w2 AS direction_weight
FROM models WHERE turbine_id IS NOT NULL AND train_rows >= 100
"""
