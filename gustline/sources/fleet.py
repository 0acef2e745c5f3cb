"""Access to a fleet's data directory, where each table is stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gustline.signals import MEASURES, TIME_FIELD
from gustline.sources.tables import Table
from gustline.sources.topics import FolderTopic

# Maps export_rows columns to their wire field names.
EXPORT_COLUMNS = {
    "time_text": TIME_FIELD,
    **{f"{measure.name}_text": measure.wire for measure in MEASURES},
}
LOGGER_FILE_SCHEMA = {
    "file_id": "bigint",
    "turbine_id": "bigint",
    "file_text": "string",
}


@dataclass(frozen=True)
class Fleet:
    """Read access to the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> Table:
        return Table(f"{self.data_dir}/{name}.parquet")

    def readings(self) -> DataFrame:
        """Read the append-only readings table, which has raw measure values and no primary key."""
        return self.table("readings").read(self.spark)

    def topic(self) -> FolderTopic:
        """Return the topic of messages that have not been ingested yet."""
        return FolderTopic(self.table("topic_messages").path)

    def messages(self) -> DataFrame:
        return self.topic().replay(self.spark)

    def export(self) -> DataFrame:
        """Read the CSV export rows, with columns renamed to match the CSV header."""
        return (
            self.table("export_rows")
            .read(self.spark)
            .withColumnsRenamed(EXPORT_COLUMNS)
        )

    def logger_files(self) -> DataFrame:
        """Read the CSV files fetched from turbine loggers, one whole file per row."""
        return self.table("logger_files").read(self.spark)

    def arriving_logger_files(self) -> DataFrame:
        return self.table("logger_files").read_stream(self.spark, LOGGER_FILE_SCHEMA)

    def turbines(self) -> DataFrame:
        """Read the asset register: site, model and rated power, one row per turbine."""
        return self.table("turbines").read(self.spark)

    def mappings(self) -> DataFrame:
        """Read the manually maintained name mappings, grouped into the ``header``, ``label`` and ``rename`` sets."""
        return self.table("signal_mappings").read(self.spark)
