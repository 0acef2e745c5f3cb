"""Feature engineering, training and evaluation queries for the hourly power models."""

from datetime import date, datetime

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.models import (
    classifier,
    day_ahead,
    efficiency,
    features,
    forecast,
    regimes,
    validation,
)
from gustline.models.features import ALL_FEATURES, LABEL, SENSOR_FEATURES, STATUS_INDEX
from gustline.models.power_model import PowerModel
from gustline.operators.hourly import TURBINE_HOUR_KEYS, hourly_means
from gustline.plans import training
from gustline.queries.common_sql import (
    NUMBERS_CTE,
    model_hours_cte,
    prediction,
    ridge_cte,
    join_model_sql,
)
from gustline.queries.tables import REPORT_DAY, REPORT_DAY_START
from gustline.sources.fleet import Fleet
from gustline.sources.tables import Table
from gustline.workspace import materialize, new_folder_path

_FLEET_HOURS = f"""{NUMBERS_CTE}, {model_hours_cte("signal_date, hour")}"""
_TURBINE_HOURS = (
    f"""{NUMBERS_CTE}, {model_hours_cte("turbine_id, signal_date, hour")}"""
)
_SENSOR_ERROR = f"({prediction(SENSOR_FEATURES)} - {LABEL})"
SCORED_HOURS = f"""{ridge_cte("model", "hours WHERE trains", ALL_FEATURES, LABEL)},
scored AS (
    SELECT *, {prediction(ALL_FEATURES)} AS prediction, if(trains, NULL, prediction - {LABEL}) AS miss
    FROM {join_model_sql("hours", "model")})"""


def _fleet_hourly_table(spark: SparkSession, data_dir: str) -> Table:
    table = Table(new_folder_path(spark, "hourly"))
    table.create(hourly_means(Fleet(spark, data_dir).readings()))
    return table


def _materialize_turbine_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the turbine-hours to avoid recomputing them for both training and scoring."""
    return materialize(features.turbine_hours(Fleet(spark, data_dir).readings()))


def train_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ridge model on the fleet's hourly table and report its test RMSE and MAE."""
    _, metrics = training.train_power_model(spark, _fleet_hourly_table(spark, data_dir))
    return metrics


TRAIN_POWER_MODEL_SQL = f"""
WITH {_FLEET_HOURS}, {SCORED_HOURS}
SELECT count(*) FILTER (trains) AS train_rows, count(*) FILTER (NOT trains) AS test_rows,
    (SELECT count(*) FROM hourly) - count(*) AS dropped_rows, sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae
FROM scored
"""


def predict_one_day(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the fleet's actual and predicted mean power for each hour of ``day``."""
    return training.predict_day(spark, _fleet_hourly_table(spark, data_dir), day)


PREDICT_ONE_DAY_SQL = f"""
WITH {_FLEET_HOURS}, {SCORED_HOURS}
SELECT signal_date, hour, {LABEL}, prediction FROM scored WHERE signal_date = '{REPORT_DAY}'
"""


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete turbine-hour with its status index and the model's four features."""
    return features.with_features(_materialize_turbine_hours(spark, data_dir)).select(
        *TURBINE_HOUR_KEYS,
        LABEL,
        "generation_status",
        STATUS_INDEX,
        vector_to_array(F.col("features")).alias("features"),
    )


MODEL_FEATURES_SQL = f"""
WITH {_TURBINE_HOURS}
SELECT turbine_id, signal_date, hour, {LABEL}, generation_status, {STATUS_INDEX},
    [{", ".join(ALL_FEATURES)}] AS features
FROM hours
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete turbine-hour to the train or test set using a deterministic 80/20 split."""
    hours = features.turbine_hours(Fleet(spark, data_dir).readings())
    split_name = F.when(features.is_training(), "train").otherwise("test")
    return hours.select(*TURBINE_HOUR_KEYS, split_name.alias("split_name"))


TRAIN_TEST_SPLIT_SQL = f"""
WITH {_TURBINE_HOURS} SELECT turbine_id, signal_date, hour, if(trains, 'train', 'test') AS split_name FROM hours
"""


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a single ridge model trained on turbine-hours from the whole fleet."""
    return PowerModel.train(_materialize_turbine_hours(spark, data_dir)).coefficients(
        spark
    )


RIDGE_COEFFICIENTS_SQL = f"""
WITH {_TURBINE_HOURS}, {SCORED_HOURS}
SELECT unnest({["intercept", *ALL_FEATURES]}) AS term, unnest([intercept, w0, w1, w2, w3]) AS coefficient
FROM model
"""


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted power for each turbine-hour in the test set, using the fleet's ridge model."""
    hours = _materialize_turbine_hours(spark, data_dir)
    _, test_df = features.split(hours)
    return (
        PowerModel.train(hours)
        .predict(test_df)
        .select(*TURBINE_HOUR_KEYS, LABEL, "prediction")
    )


HELD_OUT_PREDICTIONS_SQL = f"""
WITH {_TURBINE_HOURS}, {SCORED_HOURS}
SELECT turbine_id, signal_date, hour, {LABEL}, prediction FROM scored WHERE NOT trains
"""


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage by comparing errors with and without the label-derived status feature."""
    return validation.leakage_comparison(_materialize_turbine_hours(spark, data_dir))


LEAKAGE_COMPARISON_SQL = f"""
WITH {_TURBINE_HOURS}, {SCORED_HOURS}, {ridge_cte("honest", "hours WHERE trains", SENSOR_FEATURES, LABEL)}
SELECT 'with_status' AS feature_set, sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae FROM scored
UNION ALL
SELECT 'sensors_only', sqrt(avg({_SENSOR_ERROR} ^ 2)), avg(abs({_SENSOR_ERROR}))
FROM {join_model_sql("hours", "honest")} WHERE NOT trains
"""


def per_turbine_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one ridge model per turbine and return its coefficients and test RMSE."""
    return validation.per_turbine_models(_materialize_turbine_hours(spark, data_dir))


PER_TURBINE_MODELS_SQL = f"""
WITH {_TURBINE_HOURS}, {ridge_cte("models", "hours WHERE trains", SENSOR_FEATURES, LABEL, "turbine_id")}
SELECT turbine_id, train_rows, count(hour) AS test_rows, intercept, w0 AS speed_weight, w1 AS curve_weight,
    w2 AS direction_weight, sqrt(avg({_SENSOR_ERROR} ^ 2)) AS rmse
FROM models LEFT JOIN (FROM hours WHERE NOT trains) USING (turbine_id) WHERE train_rows >= 24 GROUP BY ALL
"""


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the ridge penalty using five-fold cross-validation grouped by day."""
    return validation.cross_validate(_materialize_turbine_hours(spark, data_dir))


TUNE_REGULARIZATION_SQL = f"""
WITH {_TURBINE_HOURS},
penalties AS (SELECT unnest([0.01, 0.1, 1, 10, 100])::DOUBLE AS reg_param),
trials AS (FROM (SELECT *, unnest(range(5)) AS fold FROM penalties) JOIN hours ON day(signal_date) % 5 <> fold),
{ridge_cte("models", "trials", SENSOR_FEATURES, LABEL, "reg_param, fold", "reg_param")},
errors AS (
    SELECT reg_param, sqrt(avg({_SENSOR_ERROR} ^ 2)) AS rmse
    FROM models JOIN hours ON day(signal_date) % 5 = fold GROUP BY reg_param, fold)
SELECT reg_param, avg(rmse) AS cv_rmse,
    cv_rmse IS NOT NULL AND row_number() OVER (ORDER BY cv_rmse, reg_param) = 1 AS is_best
FROM penalties LEFT JOIN errors USING (reg_param) GROUP BY reg_param
"""


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate production use by evaluating each day with a model retrained on earlier days only."""
    return validation.walk_forward(_materialize_turbine_hours(spark, data_dir))


WALK_FORWARD_BACKTEST_SQL = f"""
WITH {_TURBINE_HOURS},
histories AS (FROM (SELECT DISTINCT signal_date AS test_day FROM hours) JOIN hours ON signal_date < test_day),
{ridge_cte("models", "histories", SENSOR_FEATURES, LABEL, "test_day")}
SELECT signal_date, train_rows, count(*) AS test_rows, sqrt(avg({_SENSOR_ERROR} ^ 2)) AS rmse,
    avg(abs({_SENSOR_ERROR})) AS mae, avg({_SENSOR_ERROR}) AS bias
FROM models JOIN hours ON signal_date = test_day WHERE train_rows >= 100 GROUP BY ALL
"""


def improved_power_model(
    spark: SparkSession, data_dir: str, first_day: date = REPORT_DAY
) -> DataFrame:
    """Predict hourly power from ``first_day`` onwards using each turbine's history, without the status feature."""
    train_df, test_df = features.split_by_date(
        _materialize_turbine_hours(spark, data_dir), first_day
    )
    return efficiency.predict_by_efficiency(train_df, test_df).select(
        *TURBINE_HOUR_KEYS, LABEL, "prediction"
    )


def status_classifier(
    spark: SparkSession, data_dir: str, first_day: date = REPORT_DAY
) -> DataFrame:
    """Predict status and confidence per turbine-hour from ``first_day`` onwards, using only wind features."""
    train_df, test_df = features.split_by_date(
        _materialize_turbine_hours(spark, data_dir), first_day
    )
    classified = classifier.classify_status(train_df, test_df)
    return classified.select(
        *TURBINE_HOUR_KEYS, "generation_status", "predicted_status", "confidence"
    )


def next_hour_forecast(
    spark: SparkSession, data_dir: str, start: datetime = REPORT_DAY_START
) -> DataFrame:
    """Forecast each turbine's mean power one hour ahead, from ``start`` onwards."""
    return forecast.next_hour_forecast(Fleet(spark, data_dir).readings(), start)


def day_ahead_site_forecast(
    spark: SparkSession, data_dir: str, start: datetime = REPORT_DAY_START
) -> DataFrame:
    """Forecast hourly site power from ``start``, as of the preceding midnight, with an 80% prediction interval."""
    fleet = Fleet(spark, data_dir)
    return day_ahead.day_ahead_forecast(fleet.readings(), fleet.turbines(), start)


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the complete turbine-hours into four operating regimes."""
    return regimes.with_regimes(_materialize_turbine_hours(spark, data_dir)).select(
        *TURBINE_HOUR_KEYS, "regime"
    )
