"""Tests for feature engineering, the train/test split and both ridge regression solvers."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from gustline.models import features
from gustline.models.features import LABEL, SENSOR_FEATURES
from gustline.models.power_model import PowerModel
from gustline.models.validation import SENSOR_RIDGE, cross_validate
from gustline.sources.fleet import Fleet
from gustline.workspace import materialize
from tests.odd_fleet import FROZEN
from tests.support import assert_same_rows, create_df, rows_of


@pytest.fixture(scope="module")
def hours(spark, odd_data):
    return materialize(features.turbine_hours(Fleet(spark, odd_data).readings()))


def test_statuses_are_indexed_by_frequency_then_alphabetically(spark):
    statuses_df = create_df(spark, zip("zzbac"), "generation_status string")
    assert dict(features.with_status_index(statuses_df).collect()) == {
        "z": 0,
        "a": 1,
        "b": 2,
        "c": 3,
    }


@pytest.mark.parametrize(
    "keys", [("signal_date", "hour"), None], ids=["hashed", "random"]
)
def test_split_is_disjoint_complete_and_near_target_ratio(spark, keys):
    rows = [
        (date(2018, 1, 1) + timedelta(days=day), hour)
        for day in range(100)
        for hour in range(24)
    ]
    df = create_df(spark, rows, "signal_date date, hour int")
    train_rows, test_rows = map(rows_of, features.split(df, keys))
    assert sorted(train_rows + test_rows) == rows
    assert len(train_rows) / len(rows) == pytest.approx(0.8, abs=0.03)
    if keys:
        assert rows_of(features.split(df.repartition(5), keys)[1]) == test_rows


def test_both_solvers_minimise_ridge_objective(spark, hours):
    train_df = features.split(hours)[0]
    train_pdf = train_df.toPandas()
    x = train_pdf[list(SENSOR_FEATURES)].to_numpy()
    y = train_pdf[LABEL].to_numpy()
    penalty_matrix = np.diag(np.sqrt(len(y) * 5 / y.std()) * x.std(axis=0))
    weights = np.linalg.lstsq(
        np.vstack([x - x.mean(axis=0), penalty_matrix]), np.r_[y - y.mean(), 0, 0, 0]
    )[0]
    expected = pytest.approx([y.mean() - x.mean(axis=0) @ weights, *weights], rel=1e-8)
    mllib_coefficients_df = PowerModel.train(
        hours, SENSOR_FEATURES, penalty=5
    ).coefficients(spark)
    assert [row.coefficient for row in mllib_coefficients_df.collect()] == expected
    assert list(SENSOR_RIDGE.fit(train_df, penalty=5).first()[1:]) == expected


def test_constant_features_have_zero_weight(spark, hours):
    weights = dict(
        PowerModel.train(hours.where(F.col("turbine_id") == FROZEN))
        .coefficients(spark)
        .collect()
    )
    assert weights["wind_speed_average"] == weights["wind_direction_average"] == 0
    assert weights["theo_power_curve_average"] > 0


def test_constant_label_yields_intercept_only_model(spark, hours):
    constant_label_df = hours.withColumn(LABEL, F.lit(7.3))
    expected = pytest.approx([7.3, 0, 0, 0], abs=1e-9)
    assert [
        row[1]
        for row in PowerModel.train(constant_label_df, SENSOR_FEATURES)
        .coefficients(spark)
        .collect()
    ] == expected
    assert list(SENSOR_RIDGE.fit(constant_label_df).first()[1:]) == expected


def test_metrics_match_mllib_evaluator_after_save_and_load(hours, tmp_path):
    model = PowerModel.train(hours)
    model.save(str(tmp_path / "model"))
    predictions_df = PowerModel.load(str(tmp_path / "model")).predict(
        features.split(hours)[1]
    )
    expected = [
        RegressionEvaluator(labelCol=LABEL, metricName=metric).evaluate(predictions_df)
        for metric in ("rmse", "mae")
    ]
    assert_same_rows(model.evaluate(hours).select("rmse", "mae").collect(), [expected])


def test_trains_and_evaluates_on_random_split(hours):
    train_df, test_df = features.split(hours, keys=None)
    metrics = PowerModel.train(hours, training=train_df).errors(test_df).first()
    assert metrics.mae <= metrics.rmse < test_df.agg(F.stddev_pop(LABEL)).first()[0]


def test_predicts_in_session_with_observed_metrics(hours):
    hours.observe(Observation(), F.count("*")).collect()
    assert (
        PowerModel.train(hours).predict(hours).where("prediction IS NULL").collect()
        == []
    )


def test_empty_training_set_yields_null_metrics_and_no_model(hours, tmp_path):
    test_df = features.split(hours)[1]
    model = PowerModel.train(test_df)
    assert tuple(model.evaluate(test_df).first()) == (0, test_df.count(), None, None)
    with pytest.raises(ValueError, match="no model"):
        model.save(str(tmp_path / "model"))


def test_cross_validation_with_single_fold_returns_null_scores(hours):
    scores_df = cross_validate(
        hours.where("signal_date = '2018-01-01'"), penalties=[0.1, 1]
    )
    assert rows_of(scores_df) == [(0.1, None, False), (1.0, None, False)]
