"""Ingestion queries over topic messages and logger files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import loggers, messages, naming
from gustline.plans import publishing
from gustline.queries.common_sql import (
    RAW_MEASURE_COLUMNS,
    MESSAGES_CTE,
    PAYLOADS_CTE,
    parse_number_sql,
    parse_timestamp_sql,
)
from gustline.signals import MEASURES, POWER, STORED_MEASURES, TIME_FIELD, WIRE_FIELDS
from gustline.sources.fleet import Fleet
from gustline.sources.tables import Table
from gustline.sources.topics import FolderTopic
from gustline.streaming.ingest import start_file_publisher
from gustline.streaming.runs import StreamRun
from gustline.workspace import new_folder_path


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic from the beginning and return each payload as text."""
    return publishing.replay_text(spark, Fleet(spark, data_dir).topic())


REPLAY_TOPIC_SQL = f"WITH {PAYLOADS_CTE} SELECT message_id, payload_text FROM payloads"


def decode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a reading as ingest would, without starting a stream or writing output."""
    readings = messages.parse_message_readings(Fleet(spark, data_dir).messages())
    return readings.select(
        "message_id",
        "turbine_id",
        "is_object",
        "signal_date",
        "signal_ts",
        *STORED_MEASURES,
    )


DECODE_TOPIC_SQL = f"""
WITH {MESSAGES_CTE}
SELECT message_id, turbine_id, body IS NOT NULL AS is_object, signal_date, signal_ts, {RAW_MEASURE_COLUMNS}
FROM messages
"""


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: count messages and turbines per day and field, and flag the fields ingest expects."""
    return messages.profile_payload_fields(Fleet(spark, data_dir).messages())


MESSAGE_FIELD_CENSUS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT published_ts::DATE AS publish_date, field_name, count(DISTINCT message_id) AS message_count,
    count(DISTINCT turbine_id) AS turbine_count, min(published_ts) AS first_seen,
    field_name IN {WIRE_FIELDS} AS is_wire_field
FROM (SELECT *, unnest(json_keys(body)) AS field_name FROM objects)
GROUP BY ALL
"""

_LOGGER_LINES = r"""lines AS (
    SELECT file_id, turbine_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS parts
        FROM logger_files)),
split AS MATERIALIZED (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM lines WHERE line <> ''),
headers AS (
    SELECT file_id, arg_min(line, line_no) AS header, arg_min(fields, line_no) AS names FROM split GROUP BY ALL),
data_lines AS (SELECT * FROM split JOIN headers USING (file_id) WHERE line <> header)"""

_MAPPED_HEADERS = """aliases AS (
    SELECT DISTINCT ON (sig_name) * FROM signal_mappings WHERE mapping_set = 'header' ORDER BY mapping_id),
mapped AS (
    SELECT file_id, list(if(mapping_id IS NULL, name, sig_mapping_name) ORDER BY place) AS wire_names
    FROM (SELECT file_id, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM headers)
    LEFT JOIN aliases ON name = sig_name GROUP BY file_id)"""


def _field_sql(names: str, name: str) -> str:
    return f"nullif(fields[list_position({names}, '{name}')], '')"


def load_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files with varying column order, names and count into one typed table."""
    fleet = Fleet(spark, data_dir)
    target = Table(new_folder_path(spark, "logger-readings"))
    publishing.load_logger_files(
        spark, fleet.table("logger_files"), fleet.table("signal_mappings"), target
    )
    return target.read(spark)


LOAD_LOGGER_FILES_SQL = f"""
WITH {_LOGGER_LINES}, {_MAPPED_HEADERS}
SELECT file_id, line_no, turbine_id, {parse_timestamp_sql(_field_sql("wire_names", TIME_FIELD))} AS signal_ts,
    {", ".join(parse_number_sql(_field_sql("wire_names", measure.wire)) + " AS " + measure.name for measure in MEASURES)}
FROM data_lines JOIN mapped USING (file_id)
"""


def audit_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check logger files before publishing for missing wire fields, field count mismatches and duplicate files."""
    fleet = Fleet(spark, data_dir)
    return loggers.audit_files(
        fleet.logger_files(), naming.filter_mapping_set(fleet.mappings(), "header")
    )


AUDIT_LOGGER_FILES_SQL = f"""
WITH {_LOGGER_LINES}, {_MAPPED_HEADERS},
counts AS (
    SELECT file_id, count(*) AS total, count(*) FILTER (len(fields) <> len(names)) AS ragged
    FROM data_lines GROUP BY file_id)
SELECT file_id, coalesce(total, 0) AS data_lines, coalesce(ragged, 0) AS ragged_lines,
    (5 - coalesce(len(list_intersect(wire_names, {list(WIRE_FIELDS)})), 0))::INT AS missing_fields,
    CASE WHEN turbine_id IS NOT NULL AND file_text IS NOT NULL THEN nullif(
        first_value(file_id) OVER (PARTITION BY turbine_id, file_text ORDER BY received_ts, file_id), file_id)
    END AS duplicate_of
FROM logger_files LEFT JOIN counts USING (file_id) LEFT JOIN mapped USING (file_id)
"""


def stream_publish_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines of incoming logger files to a new topic and return a summary of each message."""
    output_dir = new_folder_path(spark, "file-publisher")
    topic = FolderTopic(f"{output_dir}/topic")
    files = Fleet(spark, data_dir).arriving_logger_files()
    start_file_publisher(
        files, topic, StreamRun(f"{output_dir}/checkpoint")
    ).awaitTermination()
    members = F.col("members")
    return messages.with_json_members(topic.replay(spark)).select(
        "file_id",
        "line_no",
        F.size(members).alias("field_count"),
        members[TIME_FIELD].alias("time_text"),
        members[POWER.wire].alias("power_text"),
    )


STREAM_PUBLISH_FILES_SQL = f"""
WITH {_LOGGER_LINES}
SELECT file_id, line_no,
    len(list_filter(list_distinct(names), lambda name: fields[list_position(names, name)] <> ''))::INT
        AS field_count,
    {_field_sql("names", TIME_FIELD)} AS time_text, {_field_sql("names", POWER.wire)} AS power_text
FROM data_lines
"""
