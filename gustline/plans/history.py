"""Daily version history (SCD Type 2) of the per-turbine hourly table, for reproducing past reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.operators import hourly
from gustline.operators.hourly import (
    TOTAL_COLUMNS,
    TURBINE_HOUR_COLUMNS,
    TURBINE_HOUR_KEYS,
)
from gustline.signals import AVERAGES
from gustline.sources.tables import Table


def build_hourly_versions(readings: DataFrame) -> DataFrame:
    """Build one version of each turbine-hour per ingestion date, valid until the next version.

    Readings are pre-aggregated by hour and ingestion date, so each window partition holds only one row per version.
    """
    group_keys = [
        "turbine_id",
        "signal_date",
        hourly.hour_of_day(),
        F.col("create_date").alias("valid_from"),
    ]
    window = Window.partitionBy(*TURBINE_HOUR_KEYS).orderBy("valid_from")
    running_totals_df = hourly.measure_totals(readings, group_keys).withColumns(
        {name: F.sum(name).over(window) for name in TOTAL_COLUMNS}
    )
    return hourly.with_averages(running_totals_df).select(
        *TURBINE_HOUR_KEYS,
        F.row_number().over(window).alias("version_no"),
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        "reading_count",
        *AVERAGES,
        "generation_status",
        F.lag("generation_status").over(window).alias("previous_status"),
    )


def write_hourly_history(spark: SparkSession, source: Table, target: Table) -> None:
    """Overwrite ``target`` with the output of ``build_hourly_versions`` for the readings in ``source``."""
    target.replace(build_hourly_versions(source.read(spark)))


def read_hourly_as_of(
    spark: SparkSession, history_table: Table, as_of_date: date
) -> DataFrame:
    """Return the per-turbine hourly table as of the end of ``as_of_date``, using only the stored history."""
    as_of = F.lit(as_of_date.isoformat()).cast("date")
    is_valid = (F.col("valid_from") <= as_of) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    )
    return history_table.read(spark).filter(is_valid).select(*TURBINE_HOUR_COLUMNS)
