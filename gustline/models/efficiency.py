"""Models of measured power as a function of theoretical power."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.bands import band, sector
from gustline.operators.diagnosis import power_ratio
from gustline.operators.quantiles import (
    find_cumulative_threshold,
    compute_group_medians,
)
from gustline.operators.readings import (
    filter_numeric_measures,
    filter_non_null_turbines,
    with_numeric_measures,
)
from gustline.operators.skew import find_hot_keys, lookup
from gustline.signals import CURVE, DIRECTION, POWER
from gustline.workspace import materialize

_EFFICIENCY_SECTORS = 24
# Weight of the prior (the parent level's estimate), in equivalent hours of observations.
_PRIOR_HOURS = 3
# If power is this many Huber deltas from zero, its breakpoints are within a relative 1e-9 of power / curve.
_FAR_KNEES = 1e9


def huber_efficiency(readings: DataFrame, delta_kw: float = 50.0) -> DataFrame:
    """Fit the factor ``e`` that minimizes the mean Huber loss of ``power - e * curve`` for each turbine.

    The loss is quadratic within ``delta_kw`` and linear beyond, so the fit is robust to stops and error codes.
    Its gradient in ``e`` is piecewise linear, with two breakpoints per reading: the slope rises by ``curve ** 2``
    where the residual enters the quadratic region and drops back where it leaves. Cumulative sums over the
    breakpoints therefore give the exact minimum without iterating. Ties go to the smallest factor.

    The two breakpoints of a huge error code are treated as one step, to keep its magnitude out of the sums.
    """
    points = filter_numeric_measures(
        filter_non_null_turbines(readings), POWER, CURVE
    ).filter("curve > 0")
    points = materialize(points.select("turbine_id", "power", "curve"))
    power = F.col("power")
    curve = F.col("curve")
    side = F.col("side")
    breakpoint_value = F.col("value")
    exploded = points.withColumn("side", F.explode(F.lit([1.0, -1.0])))
    breakpoints = exploded.withColumn("value", (power - side * delta_kw) / curve)
    # Below all breakpoints the gradient is -total_pull / 2. Each breakpoint below e adds a * e - b + pull.
    signed_curve = F.when(F.abs(power) < _FAR_KNEES * delta_kw, side * curve).otherwise(
        0.0
    )
    gradient_terms = {
        "a": signed_curve * curve,
        "b": signed_curve * power,
        "pull": delta_kw * curve,
    }
    offset = F.col("total_pull") / 2
    is_gradient_nonnegative = breakpoint_value * F.col("a") - F.col("b") + F.col(
        "pull"
    ) >= offset * (1 - 1e-11)
    root = F.when(
        F.col("before_a") > 0,
        (F.col("before_b") + offset - F.col("before_pull")) / F.col("before_a"),
    )
    zero_crossings = find_cumulative_threshold(
        breakpoints, ["turbine_id"], gradient_terms, is_gradient_nonnegative
    )
    factors = materialize(
        zero_crossings.select(
            "turbine_id", F.least(root, breakpoint_value).alias("efficiency")
        )
    )

    abs_error = F.abs(power - F.col("efficiency") * curve)
    loss = F.when(abs_error <= delta_kw, abs_error * abs_error / 2).otherwise(
        delta_kw * (abs_error - delta_kw / 2)
    )
    return (
        lookup(points, factors, ["turbine_id"])
        .groupBy("turbine_id")
        .agg(F.count("*"), F.max("efficiency"), F.avg(loss))
        .toDF("turbine_id", "reading_count", "efficiency", "mean_loss")
    )


def impute_power(readings: DataFrame, min_readings: int = 100) -> DataFrame:
    """Impute power for readings that have a curve value but no power, and assign each estimate a band.

    A turbine with at least ``min_readings`` uses its own linear regression of power on curve; all others
    fall back to the fleet-wide regression. ``model_scope`` records which was used.
    """
    has_distinct_curves = F.max("curve") > F.min("curve")
    slope = F.when(
        has_distinct_curves,
        F.try_divide(F.covar_pop("curve", "power"), F.var_pop("curve")),
    )
    coefficients = F.struct(
        slope.alias("slope"),
        (F.avg("power") - slope * F.avg("curve")).alias("intercept"),
    )
    models = materialize(
        filter_numeric_measures(readings, POWER, CURVE)
        .rollup("turbine_id")
        .agg(
            (F.grouping("turbine_id") == 1).alias("is_fleet"),
            F.count("*").alias("rows"),
            coefficients.alias("line"),
        )
        .select("turbine_id", "is_fleet", "rows", "line.*")
    )
    turbine_models = (
        models.filter(F.col("rows") >= min_readings)
        .select("turbine_id", "slope", "intercept")
        .dropna()
    )
    fleet_model = (
        models.filter("is_fleet").select(F.struct("slope", "intercept")).scalar()
    )
    slope, intercept = (
        F.coalesce(name, fleet_model[name]) for name in ("slope", "intercept")
    )
    missing_power = filter_numeric_measures(
        with_numeric_measures(readings, POWER).filter(F.col("power").isNull()), CURVE
    )
    return (
        lookup(missing_power, turbine_models, ["turbine_id"], "left")
        .select(
            "turbine_id",
            "signal_ts",
            "curve",
            F.when(F.col("slope").isNull(), "fleet")
            .otherwise("turbine")
            .alias("model_scope"),
            (intercept + slope * F.col("curve")).alias("imputed_power"),
        )
        .withColumn("generation_indicator", band(F.col("imputed_power")))
    )


def predict_by_efficiency(training: DataFrame, hours: DataFrame) -> DataFrame:
    """Add a ``prediction`` of mean power to turbine-hours: theoretical power times the typical efficiency.

    Efficiency is a median, so it is robust to stops and icing in the training hours. It is estimated for
    the fleet, per turbine (wear, calibration) and per turbine and wind sector (wakes). Estimates based on
    few hours shrink towards the parent level, so an unseen turbine gets the fleet's efficiency.
    """
    if training.isEmpty():
        return hours.withColumn("prediction", F.lit(None).cast("double"))
    curve = F.col(CURVE.average)
    wind_sector = sector(F.col(DIRECTION.average), _EFFICIENCY_SECTORS)
    ratio = power_ratio(F.col(POWER.average), curve)
    observed = training.select(
        "turbine_id", wind_sector.alias("sector"), ratio.alias("share")
    ).dropna()
    level = F.col("level")
    ratios_by_level = observed.withColumn("level", F.explode(F.lit([0, 1, 2]))).select(
        F.when(level > 0, F.col("turbine_id")).alias("turbine_id"),
        F.when(level > 1, F.col("sector")).alias("sector"),
        "share",
    )
    group_keys = ["turbine_id", "sector"]
    medians = compute_group_medians(
        ratios_by_level,
        group_keys,
        F.col("share"),
        "share",
        find_hot_keys(ratios_by_level, group_keys),
    )
    ratios = materialize(medians.withColumnRenamed("group_size", "evidence"))
    fleet_ratio = ratios.filter(F.col("turbine_id").isNull()).select("share").scalar()
    turbine_ratios = ratios.filter(F.col("sector").isNull()).drop("sector").dropna()
    scored = hours.withColumns(
        {"sector": wind_sector, "estimate": F.coalesce(fleet_ratio, F.lit(1.0))}
    )
    for lookup_df, join_keys in (
        (turbine_ratios, ["turbine_id"]),
        (ratios.dropna(), ["turbine_id", "sector"]),
    ):
        scored = (
            lookup(scored, lookup_df, join_keys, "left")
            .withColumn("estimate", _shrink_to_prior())
            .drop("share", "evidence")
        )
    return scored.select(
        *hours.columns, (F.col("estimate") * curve).alias("prediction")
    )


def _shrink_to_prior() -> Column:
    prior = F.col("estimate")
    sample_size = F.col("evidence")
    return F.coalesce(
        (F.col("share") * sample_size + prior * _PRIOR_HOURS)
        / (sample_size + _PRIOR_HOURS),
        prior,
    )
