"""Wind direction statistics and signal correlations."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.bands import is_valid_bearing, sector
from gustline.functions.times import HOUR, period_start
from gustline.operators.hourly import sum_and_count
from gustline.operators.readings import (
    has_point_keys,
    filter_non_null_turbines,
    with_numeric_measures,
)
from gustline.signals import DIRECTION, MEASURE_NAMES, POWER, SPEED

_EPSILON = 1e-6


def circular_direction(readings: DataFrame) -> DataFrame:
    """Compute the circular and arithmetic mean wind direction for each turbine-hour.

    ``steadiness`` is the mean resultant length: 1 when the direction is constant, and 0 when the directions
    cancel out and the circular mean is undefined.
    """
    angle = F.radians("direction")
    east = F.col("east")
    north = F.col("north")
    hourly_df = (
        with_numeric_measures(readings.filter(has_point_keys()), DIRECTION)
        .filter(is_valid_bearing(F.col("direction")))
        .groupBy("turbine_id", period_start("signal_ts", HOUR).alias("hour_start"))
        .agg(
            F.avg("direction").alias("arithmetic_direction"),
            F.avg(F.sin(angle)).alias("east"),
            F.avg(F.cos(angle)).alias("north"),
        )
    )
    steadiness = F.least(F.hypot(east, north), F.lit(1.0))
    signed_bearing = F.degrees(F.atan2(east, north))
    bearing = F.when(F.abs(signed_bearing) <= _EPSILON, 0.0).otherwise(
        F.pmod(signed_bearing, F.lit(360.0))
    )
    return hourly_df.withColumns(
        {
            "circular_direction": F.when(steadiness >= _EPSILON, bearing),
            "steadiness": steadiness,
        }
    ).drop("east", "north")


def wind_rose(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute wind frequency, mean speed and mean power per site and compass sector."""
    turbine_totals_df = (
        with_numeric_measures(
            filter_non_null_turbines(readings), POWER, SPEED, DIRECTION
        )
        .filter(is_valid_bearing(F.col("direction")))
        .groupBy("turbine_id", sector(F.col("direction")).alias("sector"))
        .agg(
            F.count("*").alias("readings"), *sum_and_count(SPEED), *sum_and_count(POWER)
        )
    )
    reading_count = F.sum("readings")
    return (
        turbine_totals_df.join(
            turbines.select("turbine_id", "site_id").dropna(), "turbine_id"
        )
        .groupBy("site_id", "sector")
        .agg(
            reading_count.alias("reading_count"),
            (
                reading_count / F.sum(reading_count).over(Window.partitionBy("site_id"))
            ).alias("site_share"),
            F.try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("mean_speed"),
            F.try_divide(F.sum("power_sum"), F.sum("power_count")).alias("mean_power"),
        )
    )


def signal_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures per turbine, over rows where both are non-null."""

    def build_correlation_struct(measure_a: str, measure_b: str) -> Column:
        both_non_null = F.col(measure_a).isNotNull() & F.col(measure_b).isNotNull()
        a = F.when(both_non_null, F.col(measure_a))
        b = F.when(both_non_null, F.col(measure_b))
        # The built-in corr divides by zero when a sensor reports a constant value.
        has_variance = (F.max(a) > F.min(a)) & (F.max(b) > F.min(b))
        correlation = F.try_divide(
            F.covar_pop(measure_a, measure_b),
            F.sqrt(F.var_pop(a)) * F.sqrt(F.var_pop(b)),
        )
        return F.struct(
            F.lit(measure_a).alias("measure_a"),
            F.lit(measure_b).alias("measure_b"),
            F.count(a).alias("pair_count"),
            F.when(has_variance, correlation).alias("correlation"),
        )

    return (
        with_numeric_measures(filter_non_null_turbines(readings))
        .groupBy("turbine_id")
        .agg(
            F.array(
                *(
                    build_correlation_struct(*pair)
                    for pair in combinations(MEASURE_NAMES, 2)
                )
            ).alias("pairs")
        )
        .select("turbine_id", F.inline_outer("pairs"))
    )
