"""Row-level transformations of a readings table, shared by the other operators.

A readings table has ``turbine_id``, ``signal_date``, ``signal_ts``, ``create_date``, ``create_ts`` and the
four stored measures, as either raw strings or numeric values.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.bands import band
from gustline.functions.columns import evaluate_once
from gustline.functions.numbers import parse_number
from gustline.functions.times import period_start
from gustline.signals import MEASURES, POWER, Measure

POINT_KEYS = ("turbine_id", "signal_ts")


def has_point_keys() -> Column:
    """Return a predicate that is true when both ``turbine_id`` and ``signal_ts`` are non-null."""
    return F.col("turbine_id").isNotNull() & F.col("signal_ts").isNotNull()


def filter_non_null_turbines(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("turbine_id").isNotNull())


def parse_measure(readings: DataFrame, measure: Measure) -> Column:
    """Return a stored measure as a numeric column, parsing strings and casting other types to double."""
    stored_col = F.col(measure.stored)
    dtypes = {name.lower(): dtype for name, dtype in readings.dtypes}
    return (
        parse_number(stored_col)
        if dtypes[measure.stored] == "string"
        else stored_col.cast("double")
    )


def with_numeric_measures(readings: DataFrame, *measures: Measure) -> DataFrame:
    """Add the given measures (all four by default) as numeric columns under their short names, if not yet present."""
    unparsed = [
        measure
        for measure in measures or MEASURES
        if measure.name not in readings.columns
    ]
    numeric_cols = {
        measure.name: parse_measure(readings, measure) for measure in unparsed
    }
    return (
        readings.select("*", evaluate_once(**numeric_cols))
        if numeric_cols
        else readings
    )


def filter_numeric_measures(readings: DataFrame, *measures: Measure) -> DataFrame:
    """Apply ``with_numeric_measures`` and keep only readings where all of those measures are numeric."""
    return with_numeric_measures(readings, *measures).dropna(
        subset=[measure.name for measure in measures or MEASURES]
    )


def unpivot_measures(measures: Sequence[Measure]) -> Column:
    """Return an expression that unpivots the measure columns into (``measure_name``, ``value``) rows."""
    pairs = [
        column
        for measure in measures
        for column in (F.lit(measure.name), F.col(measure.name))
    ]
    return F.stack(F.lit(len(measures)), *pairs).alias("measure_name", "value")


def to_typed_readings(readings: DataFrame) -> DataFrame:
    """Replace the stored measure strings with their numeric values."""
    return readings.withColumns(
        {measure.stored: parse_measure(readings, measure) for measure in MEASURES}
    )


def compute_period_means(
    readings: DataFrame, period: timedelta, *measures: Measure
) -> DataFrame:
    """Average the given measures per turbine and period (``start``), using only readings that have all of them."""
    return (
        filter_numeric_measures(readings.filter(has_point_keys()), *measures)
        .groupBy("turbine_id", period_start("signal_ts", period).alias("start"))
        .agg(*(F.avg(measure.name).alias(measure.name) for measure in measures))
    )


def with_generation_indicator(readings: DataFrame) -> DataFrame:
    """Add ``generation_indicator``, the power band of each individual reading."""
    banded_df = with_numeric_measures(readings, POWER).withColumn(
        "generation_indicator", band(F.col(POWER.name))
    )
    return banded_df.drop(POWER.name)


def filter_by_day(df: DataFrame, day: date) -> DataFrame:
    """Filter to one ``signal_date``, with predicate pushdown and, for date-partitioned tables, partition pruning."""
    return df.filter(F.col("signal_date") == F.lit(day.isoformat()).cast("date"))


def preview(
    df: DataFrame, num_rows: int = 20, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``num_rows`` rows. Without ``order_by``, take the first rows found and avoid a full scan."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)
