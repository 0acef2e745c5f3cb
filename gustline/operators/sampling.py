"""Reproducible stratified sampling with a fixed sample size per group."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.bands import band
from gustline.operators.readings import (
    filter_numeric_measures,
    filter_non_null_turbines,
)
from gustline.operators.skew import null_safe_join
from gustline.signals import POWER, SPEED


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    seed: int = 42,
    row_id: Column | None = None,
) -> DataFrame:
    """Sample ``size`` rows from each group, uniformly without replacement, and add ``group_size``.

    Each row is hashed with a ``row_id`` that distinguishes duplicates, by default its position in its partition.
    The rows with the lowest hashes are selected. For a ``size`` of up to 1,000, Spark keeps only each task's top rows
    per group before shuffling, and group sizes use partial aggregation, so the full dataset is never shuffled.
    """
    row_id = F.monotonically_increasing_id() if row_id is None else row_id
    sampled_df = (
        df.withColumn("_lot", F.xxhash64(F.lit(seed), row_id, *df.columns))
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_lot"))
        )
        .filter(F.col("_rank") <= size)
        .select(*df.columns)
    )
    return null_safe_join(
        sampled_df, df.groupBy(*keys).agg(F.count("*").alias("group_size")), keys
    )


def sample_for_scatter_plot(
    readings: DataFrame, size: int = 200, seed: int = 42
) -> DataFrame:
    """Sample readings per turbine and power band for a scatter plot of power against wind speed.

    The sample is deterministic for a given stored table.
    """
    keys = ["turbine_id", "generation_indicator"]
    plot_cols = ["signal_ts", "speed", "power"]
    indexed_df = readings.withColumn("place", _stable_row_id(readings))
    points = filter_numeric_measures(filter_non_null_turbines(indexed_df), POWER, SPEED)
    banded_df = points.withColumn("generation_indicator", band(F.col("power"))).select(
        *keys, *plot_cols, "place"
    )
    return sample_per_group(banded_df, keys, size, seed, F.col("place")).select(
        *keys, "group_size", *plot_cols
    )


def _stable_row_id(df: DataFrame) -> Column:
    """Derive a row ID from Parquet metadata, stable across splits and task retries, or fall back to a generated ID."""
    try:
        file_metadata = df.metadataColumn("_metadata")
        df.select(file_metadata["row_index"])
    except AnalysisException:
        return F.monotonically_increasing_id()
    return F.xxhash64(file_metadata["file_name"], file_metadata["row_index"])
