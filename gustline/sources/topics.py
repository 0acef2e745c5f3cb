"""Message topics backed by a folder of Parquet files, or by Kafka if Spark's connector is installed.

Both return messages with ``MESSAGE_SCHEMA``. Publishers supply ``payload`` and, when available, the
``ORIGIN_SCHEMA`` columns, which are sent as metadata alongside the payload.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gustline.functions.times import timestamp_literal
from gustline.schemas import to_ddl
from gustline.sources.folders import Folder
from gustline.sources.tables import Table

ORIGIN_SCHEMA = {"turbine_id": "bigint", "file_id": "bigint", "line_no": "int"}
MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "published_ts": "timestamp_ntz",
    "payload": "binary",
    **ORIGIN_SCHEMA,
}
# Prefix of a folder topic's marker file. The suffix is the next available message id, or empty during a publish.
_NEXT_ID_PREFIX = "_next_id_"


class Topic(Protocol):
    """An append-only log of messages."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each row as one message without a key."""

    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages, which must have ``file_id`` and ``line_no``."""

    def replay(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Batch-read all messages, or those published at or after ``since``, without changing consumer offsets."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""


@dataclass(frozen=True)
class FolderTopic:
    """A single-writer topic stored as Parquet files in a shared folder. ``options`` are passed to its readers."""

    path: str
    max_files_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame) -> None:
        """Append messages, scanning the log for its maximum id only if no completed publish recorded the next id."""
        spark = messages.sparkSession
        log = Table(self.path)
        observation = Observation()
        folder, first_id = Folder(spark, self.path), 0
        marker = next(
            (
                name
                for name in folder.names(f"{_NEXT_ID_PREFIX}*")
                if name != _NEXT_ID_PREFIX
            ),
            None,
        )
        if marker:
            first_id = int(marker.removeprefix(_NEXT_ID_PREFIX))
            folder.rename(marker, _NEXT_ID_PREFIX)
        else:
            folder.touch(_NEXT_ID_PREFIX)
            if log.has_data(spark):
                first_id = (
                    self.replay(spark).agg(F.max("message_id") + 1).first()[0] or 0
                )
        records = self._stamped(messages, F.monotonically_increasing_id() + first_id)
        log.append(
            records.observe(observation, (F.max("message_id") + 1).alias("next_id"))
        )
        folder.rename(
            _NEXT_ID_PREFIX,
            f"{_NEXT_ID_PREFIX}{observation.get.get('next_id') or first_id}",
        )

    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        message_id = F.shiftleft("file_id", 31).bitwiseOR(F.col("line_no"))
        return Table(self.path).stream_writer(
            self._stamped(messages, message_id), checkpoint
        )

    def replay(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        return _filter_published_since(
            spark.read.schema(to_ddl(MESSAGE_SCHEMA))
            .options(**self.options)
            .parquet(self.path),
            since,
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        rate_limit = (
            {"maxFilesPerTrigger": self.max_files_per_batch}
            if self.max_files_per_batch
            else {}
        )
        return Table(self.path).read_stream(
            spark, MESSAGE_SCHEMA, {**rate_limit, **self.options}
        )

    @staticmethod
    def _stamped(messages: DataFrame, message_id: Column) -> DataFrame:
        return messages.select(
            message_id.alias("message_id"),
            F.localtimestamp().alias("published_ts"),
            F.col("payload").cast("binary"),
            *(
                F.col(name).cast(dtype)
                for name, dtype in ORIGIN_SCHEMA.items()
                if name in messages.columns
            ),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. The origin columns are sent as record headers.

    ``options``, such as credentials or ``startingOffsets``, are passed to Spark's connector and override the defaults.
    """

    servers: str
    name: str
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        writer = to_kafka_records(messages).writeStream.format("kafka")
        return writer.options(**self.write_options(), checkpointLocation=checkpoint)

    def replay(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        records = spark.read.format("kafka").options(**self.read_options(since)).load()
        return _filter_published_since(from_kafka_records(records), since)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read_options(self, since: datetime | None = None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        if since:
            # Kafka uses epoch timestamps. Seek a day early to cover any session time zone; a filter drops the excess.
            seek_ts = since.replace(tzinfo=UTC) - timedelta(days=1)
            options["startingTimestamp"] = str(max(0, int(seek_ts.timestamp() * 1000)))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return {**options, **self.options}


def _filter_published_since(messages: DataFrame, since: datetime | None) -> DataFrame:
    return (
        messages.filter(F.col("published_ts") >= timestamp_literal(since))
        if since
        else messages
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ORIGIN_SCHEMA
        if name in messages.columns
    ]
    value = F.col("payload").cast("binary").alias("value")
    return (
        messages.select(value, F.array(*headers).alias("headers"))
        if headers
        else messages.select(value)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, deriving the message id from the partition and offset."""

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return F.try_element_at(matches, F.lit(-1))["value"].cast("string")

    return records.select(
        F.shiftleft(F.col("partition").cast("bigint"), 48)
        .bitwiseOR(F.col("offset"))
        .alias("message_id"),
        F.col("timestamp").cast("timestamp_ntz").alias("published_ts"),
        F.col("value").alias("payload"),
        *(
            get_header(name).try_cast(dtype).alias(name)
            for name, dtype in ORIGIN_SCHEMA.items()
        ),
    )


def open_topic(
    address: str,
    batch_limit: int | None = None,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Return the topic at ``address``, which is either ``kafka://host:port/name`` or a folder path.

    ``batch_limit`` rate-limits streams: the maximum number of messages (Kafka) or files (folder) per micro-batch.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(address, batch_limit, options or {})
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/name, got {address}")
    return KafkaTopic(servers, name, batch_limit, options or {})
