"""Ridge power model evaluation: target leakage, per-turbine fits, cross-validation and walk-forward validation.

Each function takes complete turbine-hours and scans them twice, once for the moments and once for the
errors, regardless of how many models it fits. Pass a stored or materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.models.features import (
    ALL_FEATURES,
    LABEL,
    SENSOR_FEATURES,
    split,
    with_status_index,
)
from gustline.models.metrics import bias, mae, rmse
from gustline.models.ridge import Ridge
from gustline.operators.skew import lookup
from gustline.schemas import literal_table
from gustline.signals import CURVE, DIRECTION, SPEED
from gustline.workspace import materialize

SENSOR_RIDGE = Ridge(SENSOR_FEATURES, LABEL)
STATUS_RIDGE = Ridge(ALL_FEATURES, LABEL)
CANDIDATE_PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)


def leakage_comparison(hourly_df: DataFrame) -> DataFrame:
    """Compare test errors with and without the status feature, which is derived from the label."""
    train_df, test_df = split(with_status_index(hourly_df))
    moments_df = materialize(train_df.agg(*STATUS_RIDGE.moments()))
    metric_structs = []
    for name, ridge in (("sensors_only", SENSOR_RIDGE), ("with_status", STATUS_RIDGE)):
        error = ridge.error(ridge.solve(moments_df).first())
        metric_structs.append(
            F.struct(F.lit(name).alias("feature_set"), rmse(error), mae(error))
        )
    return test_df.agg(F.array(*metric_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )


def per_turbine_models(hourly_df: DataFrame, min_train_rows: int = 24) -> DataFrame:
    """Fit a separate model for each turbine with enough training hours and report its test error."""
    train_df, test_df = split(hourly_df)
    weight_cols = SENSOR_RIDGE.weights
    short_names = [f"{measure.name}_weight" for measure in (SPEED, CURVE, DIRECTION)]
    models_df = materialize(
        SENSOR_RIDGE.fit(train_df, "turbine_id").filter(
            F.col("train_rows") >= min_train_rows
        )
    )
    metrics_df = (
        lookup(test_df, models_df, ["turbine_id"])
        .groupBy("turbine_id")
        .agg(F.count("*").alias("test_rows"), rmse(SENSOR_RIDGE.error()))
    )
    return (
        models_df.join(metrics_df, "turbine_id", "left")
        .fillna(0, ["test_rows"])
        .select(
            "turbine_id", "train_rows", "test_rows", "intercept", *weight_cols, "rmse"
        )
        .withColumnsRenamed(dict(zip(weight_cols, short_names)))
    )


def cross_validate(
    hourly_df: DataFrame,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
    num_folds: int = 5,
) -> DataFrame:
    """Compute the cross-validated RMSE per penalty. Folds hold whole days because hours within a day are correlated."""
    folds_df = hourly_df.withColumn("fold", F.dayofmonth("signal_date") % num_folds)
    reg_param = F.explode(F.lit([float(penalty) for penalty in penalties])).alias(
        "reg_param"
    )
    other_folds = F.explode(
        F.array_remove(F.lit(list(range(num_folds))), F.col("fold"))
    )
    train_moments_df = (
        folds_df.groupBy("fold")
        .agg(*SENSOR_RIDGE.moments())
        .withColumn("fold", other_folds)
        .groupBy("fold")
        .agg(*SENSOR_RIDGE.pooled_moments())
    )
    # Small enough to broadcast: one model per fold and penalty.
    models_df = F.broadcast(
        SENSOR_RIDGE.solve(train_moments_df.select("*", reg_param), F.col("reg_param"))
    )
    scores_df = (
        folds_df.join(models_df, "fold")
        .groupBy("reg_param", "fold")
        .agg(rmse(SENSOR_RIDGE.error()))
        .groupBy("reg_param")
        .agg(F.avg("rmse").alias("cv_rmse"))
    )
    rmse_by_penalty = dict(scores_df.collect())
    best_penalty = min(
        rmse_by_penalty,
        key=lambda penalty: (rmse_by_penalty[penalty], penalty),
        default=None,
    )
    result_rows = [
        (penalty, rmse_by_penalty.get(penalty), penalty == best_penalty)
        for penalty in penalties
    ]
    schema = {"reg_param": "double", "cv_rmse": "double", "is_best": "boolean"}
    return literal_table(hourly_df.sparkSession, result_rows, schema)


def walk_forward(hourly_df: DataFrame, min_train_rows: int = 100) -> DataFrame:
    """Evaluate each day with a model trained on all prior days, simulating production use."""
    # The unpartitioned window only processes one row of moments per calendar day.
    prior_days_window = Window.orderBy("signal_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    train_moments_df = (
        hourly_df.groupBy("signal_date")
        .agg(*SENSOR_RIDGE.moments())
        .select("signal_date", *SENSOR_RIDGE.pooled_moments(over=prior_days_window))
        .filter(F.col("train_rows") >= min_train_rows)
    )
    models_df = SENSOR_RIDGE.solve(train_moments_df).select(
        "signal_date", "train_rows", "intercept", *SENSOR_RIDGE.weights
    )
    error = SENSOR_RIDGE.error()
    return (
        lookup(hourly_df, materialize(models_df), ["signal_date"])
        .groupBy("signal_date", "train_rows")
        .agg(F.count("*").alias("test_rows"), rmse(error), mae(error), bias(error))
    )
