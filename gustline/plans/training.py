"""Power model training on a stored hourly table, and the end-to-end pipeline from CSV to predictions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.models.features import LABEL, filter_complete_hours
from gustline.models.power_model import PowerModel
from gustline.operators.hourly import HOUR_KEYS
from gustline.plans.hourly import refresh_hourly
from gustline.plans.publishing import publish_csv
from gustline.sources.tables import Table
from gustline.sources.topics import FolderTopic, Topic
from gustline.streaming.ingest import start_ingest
from gustline.streaming.runs import StreamRun


def train_power_model(
    spark: SparkSession, hourly_table: Table
) -> tuple[PowerModel, DataFrame]:
    """Train the model and return it with one row of test metrics and train, test and dropped row counts."""
    all_hours = hourly_table.read(spark)
    hours = filter_complete_hours(all_hours)
    model = PowerModel.train(hours)
    dropped = F.lit(all_hours.count()) - F.col("train_rows") - F.col("test_rows")
    return model, model.evaluate(hours).select(
        "train_rows", "test_rows", dropped.alias("dropped_rows"), "rmse", "mae"
    )


def predict_day(
    spark: SparkSession, hourly_table: Table, day: date, model: PowerModel | None = None
) -> DataFrame:
    """Return actual and predicted hourly power for ``day``, training a model first if none is given."""
    hours = filter_complete_hours(hourly_table.read(spark))
    keys = ["turbine_id", *HOUR_KEYS] if "turbine_id" in hours.columns else HOUR_KEYS
    return (
        (model or PowerModel.train(hours))
        .predict_day(hours, day)
        .select(*keys, LABEL, "prediction")
    )


@dataclass(frozen=True)
class ChainStores:
    """Storage locations for the stages of the ``csv_to_predictions`` pipeline."""

    topic: Topic
    checkpoint: str
    readings: Table
    hourly: Table

    @classmethod
    def under(
        cls, base_dir: str, topic: Topic | None = None, table_format: str = "parquet"
    ) -> "ChainStores":
        readings, hourly = (
            Table(f"{base_dir}/{name}", table_format) for name in ("readings", "hourly")
        )
        return cls(
            topic or FolderTopic(f"{base_dir}/topic"),
            f"{base_dir}/checkpoint",
            readings,
            hourly,
        )


def csv_to_predictions(
    spark: SparkSession,
    csv_path: str,
    stores: ChainStores,
    day: date,
    multiline: bool = False,
) -> DataFrame:
    """Publish a CSV export, ingest it, refresh the hourly table, train, and predict one day.

    Every result row also includes the model's test ``rmse`` and ``mae``.
    """
    publish_csv(spark, csv_path, stores.topic, multiline=multiline)
    start_ingest(
        spark, stores.topic, stores.readings, StreamRun(stores.checkpoint)
    ).awaitTermination()
    refresh_hourly(spark, stores.readings, stores.hourly)
    hours = filter_complete_hours(stores.hourly.read(spark))
    model = PowerModel.train(hours)
    metrics = model.evaluate(hours).first()
    metric_cols = [
        F.lit(metrics[name]).cast("double").alias(name) for name in ("rmse", "mae")
    ]
    return model.predict_day(hours, day).select(
        *HOUR_KEYS, LABEL, "generation_status", "prediction", *metric_cols
    )
