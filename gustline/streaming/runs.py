"""Helpers for running streaming queries and reading the shared readings stream."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gustline.operators.messages import parse_message_readings
from gustline.operators.skew import null_safe_join
from gustline.sources.tables import Table
from gustline.sources.topics import Topic


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    By default, the query processes all available data and stops. With ``until_stopped``, it keeps running and
    triggers every ``interval``.
    """

    checkpoint: str
    until_stopped: bool = False
    interval: str = "0 seconds"

    def append_to(
        self, table: Table, stream: DataFrame, partition_by: str | None = None
    ) -> StreamingQuery:
        return self._start(table.stream_writer(stream, self.checkpoint, partition_by))

    def publish_to(self, topic: Topic, messages: DataFrame) -> StreamingQuery:
        return self._start(topic.stream_writer(messages, self.checkpoint))

    def store_batches(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        owns: Sequence[Table] = (),
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to ``write_batch``. A batch may be replayed after a failure.

        The tables in ``owns`` are tied to this checkpoint, so they must initially be empty.
        """
        for table in owns:
            table.claim(stream.sparkSession, self.checkpoint)
        writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
        return self._start(writer.option("checkpointLocation", self.checkpoint))

    def state_table(self, name: str) -> Table:
        """Return a table that is private to the stream and shares its checkpoint's lifecycle."""
        return Table(f"{self.checkpoint}/tables/{name}")

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.until_stopped
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start()


class BatchLog:
    """Appends each micro-batch exactly once to a table partitioned by ``create_date``.

    Used for streams with multiple outputs, since Spark's file sink supports one table per query. Rows are tagged with
    ``batch_id``. Only the first batch after startup can be a replay, in which case only missing ``keys`` are appended.
    """

    def __init__(self, table: Table, keys: Sequence[str]):
        self._table = table
        self._keys = keys
        self._may_repeat = True

    def append(self, df: DataFrame, batch_id: int) -> None:
        df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if self._may_repeat and self._table.has_data(df.sparkSession):
            existing_df = self._table.read(df.sparkSession, dict(df.dtypes)).filter(
                F.col("batch_id") == batch_id
            )
            df = null_safe_join(df, existing_df.select(*self._keys), self._keys, "anti")
        self._table.append(df, "create_date")
        self._may_repeat = False


def read_readings_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """Stream all messages from the earliest offset and parse their readings."""
    return parse_message_readings(topic.subscribe(spark))
