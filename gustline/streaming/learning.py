"""Streaming scoring and incremental training of models that predict power for a single reading."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.models.ridge import Ridge
from gustline.operators.readings import (
    filter_numeric_measures,
    filter_non_null_turbines,
    with_numeric_measures,
)
from gustline.signals import CURVE, DIRECTION, POWER, SPEED
from gustline.sources.merging import MergeTarget
from gustline.sources.tables import Table
from gustline.sources.topics import Topic
from gustline.streaming.aggregates import start_upserts, turbine_bucket
from gustline.streaming.runs import StreamRun, read_readings_stream

READING_RIDGE = Ridge((SPEED.name, CURVE.name, DIRECTION.name), POWER.name, raw=True)
MODEL_SCHEMA = {
    "train_rows": "bigint",
    "intercept": "double",
    **dict.fromkeys(READING_RIDGE.weights, "double"),
}
SCORED_SCHEMA = {
    "message_id": "bigint",
    "turbine_id": "bigint",
    "signal_ts": "timestamp_ntz",
    "power": "double",
    "prediction": "double",
}


def train_reading_model(spark: SparkSession, readings: Table, model: Table) -> None:
    """Fit a global model on all complete stored readings in one pass and save it as a single-row table."""
    model.replace(READING_RIDGE.fit(filter_numeric_measures(readings.read(spark))))


def start_scoring(
    spark: SparkSession,
    topic: Topic,
    readings: Table,
    model: Table,
    scored: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Append every message to ``scored`` with its predicted power, or null if a wind signal is missing.

    The model is trained on ``readings`` only if no saved model exists, so restarts reuse the same model.
    """
    if not model.has_data(spark):
        train_reading_model(spark, readings, model)
    prediction = READING_RIDGE.prediction(model.read(spark, MODEL_SCHEMA).first())
    messages = with_numeric_measures(read_readings_stream(spark, topic)).withColumn(
        "prediction", prediction
    )
    return run.append_to(scored, messages.select(*SCORED_SCHEMA))


def turbine_models_table(spark: SparkSession, table: Table) -> MergeTarget:
    """Return the merge target for ``start_model_updates``, with one model per turbine."""
    schema = {"turbine_id": "bigint", **MODEL_SCHEMA, "turbine_bucket": "int"}
    return MergeTarget(spark, table, schema, ("turbine_id",), "turbine_bucket")


def start_model_updates(
    spark: SparkSession,
    topic: Topic,
    table: Table,
    run: StreamRun,
    min_train_rows: int = 100,
) -> StreamingQuery:
    """Incrementally update each turbine's model to match a batch fit on all its complete messages so far.

    The streaming state holds each turbine's means and covariances, so messages are never reread.
    """
    complete_readings = filter_numeric_measures(
        filter_non_null_turbines(read_readings_stream(spark, topic))
    )
    models = READING_RIDGE.fit(complete_readings, "turbine_id").filter(
        F.col("train_rows") >= min_train_rows
    )
    return start_upserts(
        models.select("*", turbine_bucket()), turbine_models_table(spark, table), run
    )
