"""Day-ahead forecast of each site's hourly power, issued at midnight with an 80 percent prediction interval."""

from datetime import datetime
from statistics import NormalDist

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.times import HOUR, timestamp_literal, epoch_seconds
from gustline.models.features import assembler
from gustline.models.ridge import PENALTY
from gustline.operators.quantiles import compute_order_statistics
from gustline.operators.readings import compute_period_means
from gustline.operators.skew import lookup
from gustline.signals import POWER
from gustline.workspace import materialize

PERCENTILES = (10, 50, 90)
# Lag features average blocks of hours from one to three days before the forecast hour, so all are known at midnight.
_BLOCK_HOURS = 6
_LAGS = range(24, 72, _BLOCK_HOURS)
# Residuals skew up in calm wind and down near full power, so predictions beyond this z-score get separate quantiles.
_ANOMALY_THRESHOLD = 0.4


def day_ahead_forecast(
    readings: DataFrame, turbines: DataFrame, start: datetime, min_hours: int = 72
) -> DataFrame:
    """Forecast ``p10``, ``p50`` and ``p90`` per site-hour from midnight ``start`` on, given ``min_hours`` of history.

    Power is standardized against each site's own history, so one ridge model covers the fleet. The model is
    trained on the days before ``start``, and its training residuals give the prediction interval. Without training
    data, the forecast falls back to a normal distribution with the site's historical mean and standard deviation.
    """
    sites = turbines.select("turbine_id", "site_id").dropna()
    per_turbine = lookup(
        compute_period_means(readings, HOUR, POWER), sites, ["turbine_id"]
    )
    hours = per_turbine.groupBy("site_id", F.col("start").alias("hour_start")).agg(
        F.avg("power").alias("site_power")
    )
    examples = materialize(_with_history(hours, min_hours))
    is_past = F.col("hour_start") < timestamp_literal(start)
    training = examples.filter(is_past & (F.col("deviation") > 0))
    forecast_hours = examples.filter(~is_past)

    residual_quantiles = [
        [NormalDist().inv_cdf(percentile / 100) for percentile in PERCENTILES]
        for _ in range(3)
    ]
    regime = (F.col("prediction") > -_ANOMALY_THRESHOLD).cast("int") + (
        F.col("prediction") > _ANOMALY_THRESHOLD
    ).cast("int")
    if training.isEmpty():
        forecast_hours = forecast_hours.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(regParam=PENALTY).fit(training)
        scored = model.transform(training).withColumn("regime", regime)
        forecast_hours = model.transform(forecast_hours)
        for row in compute_order_statistics(
            scored, ["regime"], F.col("label") - F.col("prediction"), PERCENTILES
        ).collect():
            residual_quantiles[row.regime][PERCENTILES.index(row.target)] = row.value

    def predict_quantile(index: int) -> Column:
        return F.col("usual") + F.col("deviation") * (
            F.col("prediction") + F.lit(residual_quantiles)[regime][index]
        )

    quantiles = [
        predict_quantile(index).alias(f"p{percentile}")
        for index, percentile in enumerate(PERCENTILES)
    ]
    return forecast_hours.select(*hours.columns, *quantiles)


def _with_history(hours: DataFrame, min_hours: int) -> DataFrame:
    """Add features as of each hour's preceding midnight. Windows hold one row per hour, regardless of site size."""
    power = F.col("site_power")
    hour_of_day = F.hour("hour_start")
    hourly_window = Window.partitionBy("site_id").orderBy(
        F.floor(epoch_seconds(F.col("hour_start")) / HOUR.seconds)
    )
    day = F.unix_date(F.col("hour_start").cast("date"))
    prior_days_window = Window.orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    history_window = prior_days_window.partitionBy("site_id")
    feature_columns = {
        **{
            f"lag_{lag}": F.avg(power).over(
                hourly_window.rangeBetween(1 - lag - _BLOCK_HOURS, -lag)
            )
            for lag in _LAGS
        },
        "same_hour": F.avg(power).over(
            prior_days_window.partitionBy("site_id", hour_of_day)
        ),
        "last_hour": F.max_by(power, "hour_start").over(history_window),
    }
    aggregates = {
        "count": F.count("*"),
        "usual": F.avg(power),
        "deviation": F.stddev_pop(power),
    }
    history_stats = {
        name: aggregate.over(history_window) for name, aggregate in aggregates.items()
    }

    def standardize(value: Column) -> Column:
        return F.coalesce(
            F.try_divide(value - F.col("usual"), F.col("deviation")), F.lit(0.0)
        )

    features = (
        hours.withColumns({**feature_columns, **history_stats})
        .filter(F.col("count") >= min_hours)
        .withColumns(
            {
                "label": standardize(power),
                **{name: standardize(F.col(name)) for name in feature_columns},
            }
        )
        .withColumn(
            "last_hour", F.col("last_hour") * F.exp(-hour_of_day / _BLOCK_HOURS)
        )
    )
    return assembler(list(feature_columns)).transform(features).drop(*feature_columns)
