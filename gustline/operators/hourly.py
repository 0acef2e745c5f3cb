"""Daily counts and hourly means.

Means are derived from totals (a sum and a count per measure) because totals are additive: they can be rolled
up to a coarser grain, and late-arriving readings can be merged into hours that are already stored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.bands import band
from gustline.operators.readings import with_numeric_measures
from gustline.signals import AVERAGES, MEASURE_NAMES, MEASURES, POWER, Measure

HOUR_KEYS = ("signal_date", "hour")
TURBINE_HOUR_KEYS = ("turbine_id", *HOUR_KEYS)
TURBINE_HOUR_COLUMNS = (
    *TURBINE_HOUR_KEYS,
    "reading_count",
    *AVERAGES,
    "generation_status",
)
TOTAL_COLUMNS = (
    "reading_count",
    *(f"{name}_{suffix}" for name in MEASURE_NAMES for suffix in ("sum", "count")),
)


def hour_of_day() -> Column:
    return F.hour("signal_ts").alias("hour")


def daily_counts(readings: DataFrame) -> DataFrame:
    """Return the exact count of distinct timestamps per ``signal_date``; duplicate rows do not affect it."""
    return readings.groupBy("signal_date").agg(
        F.count_distinct("signal_ts").alias("distinct_signal_ts_count")
    )


def sum_and_count(measure: Measure) -> tuple[Column, Column]:
    """Return the sum and count aggregates that ``mean_of`` uses to compute the mean."""
    return F.sum(measure.name).alias(f"{measure.name}_sum"), F.count(
        measure.name
    ).alias(f"{measure.name}_count")


def measure_totals(readings: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Compute the ``TOTAL_COLUMNS`` per group. Non-numeric values are excluded from a measure's sum and count."""
    agg_exprs = [expr for measure in MEASURES for expr in sum_and_count(measure)]
    return (
        with_numeric_measures(readings)
        .groupBy(*keys)
        .agg(F.count("*").alias("reading_count"), *agg_exprs)
    )


def merge_totals(
    totals_df: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Sum partial totals by ``keys`` and compute any ``extra_aggs``."""
    return totals_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS), *extra_aggs
    )


def mean_of(measure: Measure) -> Column:
    """Compute a measure's mean from its sum and count columns; null if there are no values."""
    return F.try_divide(f"{measure.name}_sum", f"{measure.name}_count")


def with_averages(totals_df: DataFrame) -> DataFrame:
    """Add the four averages and ``generation_status``, the band of the mean power."""
    averages_df = totals_df.withColumns(
        {measure.average: mean_of(measure) for measure in MEASURES}
    )
    return averages_df.withColumn("generation_status", band(F.col(POWER.average)))


def hourly_totals(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute totals, averages and status per date, hour and ``by`` columns. Null keys form their own groups."""
    return with_averages(measure_totals(readings, [*by, "signal_date", hour_of_day()]))


def hourly_means(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the hourly table. Direction uses an arithmetic rather than circular mean, so 350 and 10 degrees give 180."""
    return hourly_totals(readings, by).select(
        *by, *HOUR_KEYS, "reading_count", *AVERAGES, "generation_status"
    )


def turbine_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute ``hourly_means`` per turbine; readings with a null ``turbine_id`` are grouped together."""
    return hourly_means(readings, by=["turbine_id"])
