"""Compact the small files created by continuous appends to a partitioned table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.readings import POINT_KEYS
from gustline.operators.skew import lookup
from gustline.sources.folders import Folder
from gustline.sources.tables import COMPACTION, UNFINISHED, Table
from gustline.workspace import materialize

MIN_FILE_BYTES = 64 * 2**20


def get_partition_file_stats(df: DataFrame, partition_col: str) -> DataFrame:
    """Return the file count (``files``) and size (``bytes``) per partition. ``df`` must be a direct table read."""
    files_df = df.select(
        partition_col, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy(partition_col).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(
    spark: SparkSession, table: Table, min_file_bytes: int = MIN_FILE_BYTES
) -> None:
    """Rewrite only the partitions that have too many files for their size. The data is unchanged.

    Partition overwrites are not atomic in a non-transactional table, so a staged copy is kept until they complete.
    If the job fails midway, the table rejects appends until the next run recovers from that copy.
    """
    table_dir = Folder(spark, table.path)
    for name in table_dir.names(f"{COMPACTION}-*"):
        if table_dir.has(f"{name}/{UNFINISHED}"):
            _swap_in_staged_files(spark, table_dir.child(name), table, min_file_bytes)
    if not table.has_data(spark):
        return
    partition_col = table.partition_column(spark)
    if partition_col is None:
        raise ValueError(f"{table.path} is not laid out in partitions")

    # Larger files compress better, so a partition can shrink enough to need another pass.
    name = F.coalesce(F.col(partition_col).cast("string"), F.lit(""))
    needs_compaction = F.col("files") > _target_file_count(min_file_bytes)
    while (
        partitions := get_partition_file_stats(table.read(spark), partition_col)
        .filter(needs_compaction)
        .select(name)
        .collect()
    ):
        # Merge schemas to preserve columns that exist only in newer files.
        table_df = (
            spark.read.format(table.format)
            .option("mergeSchema", "true")
            .load(table.path)
        )
        to_compact_df = table_df.filter(
            name.isin([partition for (partition,) in partitions])
        )
        if table.is_transactional:
            table.replace_partitions(
                _repartition_for_compaction(
                    to_compact_df, partition_col, min_file_bytes
                ),
                partition_col,
            )
            continue
        with table_dir.staging(COMPACTION) as staging_dir:
            Table(f"{staging_dir.path}/rows", table.format).create(
                to_compact_df, partition_col
            )
            staging_dir.touch(UNFINISHED)
            _swap_in_staged_files(spark, staging_dir, table, min_file_bytes)


def _swap_in_staged_files(
    spark: SparkSession, staging_dir: Folder, table: Table, min_file_bytes: int
) -> None:
    staged_table = Table(f"{staging_dir.path}/rows", table.format)
    partition_col = staged_table.partition_column(spark)
    table.replace_partitions(
        _repartition_for_compaction(
            staged_table.read(spark), partition_col, min_file_bytes
        ),
        partition_col,
    )
    staging_dir.rename(UNFINISHED, "_FINISHED")


def _repartition_for_compaction(
    df: DataFrame, partition_col: str, min_file_bytes: int
) -> DataFrame:
    """Assign each output file to one task, and sort readings by turbine and timestamp to enable data skipping.

    Rows are distributed by source file and block, so heavily duplicated rows do not cause skew.
    """
    file_counts_df = materialize(
        get_partition_file_stats(df, partition_col).select(
            partition_col, _target_file_count(2 * min_file_bytes).alias("_files")
        )
    )
    source_hash = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    joined_df = lookup(
        df.withColumn("_origin", source_hash), file_counts_df, [partition_col]
    )
    num_tasks = 2 * file_counts_df.agg(F.sum("_files")).first()[0]
    repartitioned_df = joined_df.repartition(
        num_tasks, partition_col, F.pmod("_origin", "_files")
    ).drop("_origin", "_files")
    return repartitioned_df.sortWithinPartitions(
        partition_col, *(key for key in POINT_KEYS if key in df.columns)
    )


def _target_file_count(file_bytes: int) -> Column:
    return F.ceil(F.col("bytes") / file_bytes)
