"""Hour-ahead forecast of each turbine's mean power."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.times import HOUR, timestamp_literal, period_start
from gustline.models.ridge import Ridge
from gustline.operators.readings import filter_numeric_measures, has_point_keys
from gustline.operators.sequences import with_previous_value
from gustline.signals import MIN_POWER_KW, POWER
from gustline.workspace import materialize

_CHANGE_RIDGE = Ridge(("level", "final_lead", "late_lead"), "change")


def next_hour_forecast(readings: DataFrame, start: datetime) -> DataFrame:
    """Forecast every turbine-hour from ``start`` on whose preceding hour has data, training on earlier hours.

    An hourly mean loses the trend within the hour, so a fleet-wide ridge model predicts the change in power from
    the preceding hour's mean and from how far its last ten and last thirty minutes (excluding error codes) were
    above that mean. Without training data, this falls back to a persistence forecast.
    """
    power = F.col("power")
    minute = F.minute("signal_ts")

    def mean_power_since(first_minute: int) -> Column:
        return F.avg(F.when((minute >= first_minute) & (power >= MIN_POWER_KW), power))

    hourly_mean = F.avg(power)
    last_30_min_mean = F.coalesce(
        mean_power_since(30), mean_power_since(0), hourly_mean
    )
    trend_features = F.struct(
        hourly_mean.alias("level"),
        (F.coalesce(mean_power_since(50), last_30_min_mean) - hourly_mean).alias(
            "final_lead"
        ),
        (last_30_min_mean - hourly_mean).alias("late_lead"),
    )
    hours = (
        filter_numeric_measures(readings.filter(has_point_keys()), POWER)
        .groupBy("turbine_id", period_start("signal_ts", HOUR).alias("hour_start"))
        .agg(trend_features.alias("course"))
    )
    examples = materialize(
        with_previous_value(hours, ["turbine_id"], "hour_start", HOUR, "course")
        .filter(F.col("previous_course").isNotNull())
        .select(
            "turbine_id",
            "hour_start",
            F.col("course.level").alias(POWER.average),
            "previous_course.*",
        )
    )
    is_past = F.col("hour_start") < timestamp_literal(start)
    model = _CHANGE_RIDGE.fit(
        examples.filter(is_past).withColumn(
            "change", F.col(POWER.average) - F.col("level")
        )
    ).first()
    return examples.filter(~is_past).select(
        "turbine_id",
        "hour_start",
        POWER.average,
        F.col("level").alias("previous_power"),
        (
            F.col("level") + F.coalesce(_CHANGE_RIDGE.prediction(model), F.lit(0.0))
        ).alias("forecast"),
    )
