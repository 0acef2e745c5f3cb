"""Batch and streaming I/O for path-based tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gustline.schemas import Schema, to_ddl, literal_table
from gustline.sources.folders import Folder
from gustline.workspace import get_shared_folder

# Formats without a transaction log: the schema cannot be inferred until a data file exists.
_PLAIN_FORMATS = ("parquet", "orc")
_STREAM_METADATA_DIR = "_spark_metadata"
# Prefix of the folder where compaction stages a copy of the rows, and the marker it sets while swapping partitions.
COMPACTION = "_compaction"
UNFINISHED = "_UNFINISHED"


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``. ``format`` is any Spark data source, such as ``delta`` if it is installed."""

    path: str
    format: str = "parquet"

    @property
    def is_transactional(self) -> bool:
        return self.format not in _PLAIN_FORMATS

    def has_data(self, spark: SparkSession) -> bool:
        return Folder(spark, self.path).has_data()

    def partition_column(self, spark: SparkSession) -> str | None:
        """Infer the partition column, if any, from the table's folder names."""
        column, is_partition, _ = next(
            Folder(spark, self.path).data_names(), ""
        ).partition("=")
        return column if is_partition else None

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        """Read the table. If ``schema`` is given and the table has no data yet, return an empty DataFrame."""
        reader = spark.read.format(self.format)
        if schema is None:
            return reader.load(self.path)
        if not self.has_data(spark):
            return literal_table(spark, [], schema)
        return (
            reader.schema(to_ddl(schema)) if self.format in _PLAIN_FORMATS else reader
        ).load(self.path)

    def read_stream(
        self,
        spark: SparkSession,
        schema: Schema,
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Read the existing rows and all later appends as a stream."""
        reader = spark.readStream.format(self.format).options(**(options or {}))
        if self.is_transactional:
            return reader.load(self.path)
        # By default Spark permanently skips files more than a week older than the newest file.
        reader = reader.schema(to_ddl(schema)).option("maxFileAge", "36500d")
        if Folder(spark, self.path).is_file():
            # The file source accepts a folder or a glob pattern, but not the path of a single file.
            parent, slash, name = self.path.rpartition("/")
            return reader.load(f"{parent}{slash}{{{name}}}")
        return reader.load(self.path)

    def create(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Write a new table. If the path already exists, fail without modifying it."""
        self._writer(df, partition_by).mode("errorifexists").save(self.path)

    def replace(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Replace the whole contents. A table of other columns is refused, so a wrong path destroys nothing.

        Spark empties a plain folder before it computes anything, so the new rows are first staged in the shared
        folder: if that fails, the old rows stay. If copying them in fails, they are left there to be copied again.
        """
        spark = df.sparkSession
        has_data = self.has_data(df.sparkSession)
        if has_data:
            existing_types, new_types = (
                dict(table_df.dtypes) for table_df in (self.read(spark), df)
            )
            if existing_types.keys() != new_types.keys() or any(
                existing_types[name] != new_types[name]
                for name in new_types
                if name != partition_by
            ):
                raise ValueError(
                    f"{self.path} holds a table with other columns: {existing_types}"
                )

        def overwrite(source_df: DataFrame) -> None:
            writer = self._writer(source_df, partition_by).option(
                "partitionOverwriteMode", "static"
            )
            writer.mode("overwrite").save(self.path)

        if not has_data or self.is_transactional:
            overwrite(df)
            return
        with Folder(spark, get_shared_folder(spark)).staging(
            "replacement"
        ) as staging_dir:
            df.write.parquet(staging_dir.path)
            overwrite(spark.read.schema(df.schema).parquet(staging_dir.path))

    def replace_partitions(self, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._refuse_stream_sink(df.sparkSession)
        writer = self._writer(df, partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.path)

    def append(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows. ``partition_by`` defaults to the table's existing partition column."""
        self._refuse_stream_sink(df.sparkSession)
        if any(
            Folder(df.sparkSession, self.path).names(f"{COMPACTION}-*/{UNFINISHED}")
        ):
            raise ValueError(
                f"A compaction of {self.path} was interrupted; run it again before appending"
            )
        self._writer(df, self._layout_for_append(df.sparkSession, partition_by)).mode(
            "append"
        ).save(self.path)

    def stream_writer(
        self, df: DataFrame, checkpoint: str, partition_by: str | None = None
    ) -> DataStreamWriter:
        """Return a writer that appends a stream with exactly-once semantics across restarts from ``checkpoint``."""
        if self.format in _PLAIN_FORMATS:
            # With a new checkpoint, Spark's file sink would hide existing rows or skip batch ids it already committed.
            self.claim(df.sparkSession, checkpoint)
        writer = df.writeStream.format(self.format).options(
            path=self.path, checkpointLocation=checkpoint
        )
        partition_by = self._layout_for_append(df.sparkSession, partition_by)
        return writer.partitionBy(partition_by) if partition_by else writer

    def claim(self, spark: SparkSession, checkpoint: str) -> None:
        """Raise an error if a stream would start from an empty checkpoint on a table that already has data."""
        if self.has_data(spark) and not Folder(spark, checkpoint).has_data():
            raise ValueError(
                f"{self.path} has rows, but there is no progress in {checkpoint}"
            )

    def _writer(self, df: DataFrame, partition_by: str | None) -> DataFrameWriter:
        writer = df.write.format(self.format)
        return writer.partitionBy(partition_by) if partition_by else writer

    def _layout_for_append(
        self, spark: SparkSession, requested_col: str | None
    ) -> str | None:
        existing_col = self.partition_column(spark)
        if requested_col and requested_col != existing_col and self.has_data(spark):
            raise ValueError(f"{self.path} is not laid out by {requested_col}")
        return requested_col or existing_col

    def _refuse_stream_sink(self, spark: SparkSession) -> None:
        if Folder(spark, self.path).has(_STREAM_METADATA_DIR):
            raise ValueError(
                f"A stream writes {self.path}; its readers would not see files from a batch job"
            )


def cluster_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files; large partitions are still split across tasks."""
    # Stateful streams run without adaptive query execution, so the hint would give each partition a single task.
    aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return df.hint("rebalance", partition_by) if aqe_enabled else df
