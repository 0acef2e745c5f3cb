"""Batch jobs that publish CSV data to a topic or load logger files directly into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.payloads import payload_text
from gustline.operators.loggers import logger_readings
from gustline.operators.messages import encode_messages
from gustline.operators.naming import filter_mapping_set
from gustline.sources.csv_files import read_csv
from gustline.sources.tables import Table
from gustline.sources.topics import Topic


def publish_csv(
    spark: SparkSession,
    path: str,
    topic: Topic,
    default_turbine_id: int | None = None,
    multiline: bool = False,
) -> None:
    """Publish each CSV row as a JSON message, taking the field names from the header.

    Rows are not validated or deduplicated, so a rerun resends every message. ``default_turbine_id`` is used
    when the export has no ``turbine_id`` column.
    """
    topic.publish(encode_messages(read_csv(spark, path, multiline), default_turbine_id))


def replay_text(spark: SparkSession, topic: Topic) -> DataFrame:
    """Return all messages published so far, with their payloads decoded as text."""
    return topic.replay(spark).select(
        "message_id", payload_text(F.col("payload")).alias("payload_text")
    )


def load_logger_files(
    spark: SparkSession, files: Table, mappings: Table, target: Table
) -> None:
    """Overwrite ``target`` with typed readings from all logger files, parsing each file with its own header."""
    target.replace(
        logger_readings(
            files.read(spark), filter_mapping_set(mappings.read(spark), "header")
        )
    )
