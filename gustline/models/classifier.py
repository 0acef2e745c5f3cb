"""Classify the generation status of a turbine-hour using only its wind signals."""

import math

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.bands import BAND_LABELS
from gustline.models.features import SENSOR_FEATURES, assembler
from gustline.operators.hourly import TURBINE_HOUR_KEYS
from gustline.operators.skew import task_rows
from gustline.workspace import cached

# Candidates for the minimum fraction of training hours per leaf. Small leaves can capture a rare status. Large
# ones prevent overfitting, e.g. to the wind direction on the one day a whole site iced up.
MIN_LEAF_FRACTIONS = (0.002, 0.04)
_VALIDATION_FRACTION = 0.25
_MIN_TASKS = 4


def classify_status(
    training: DataFrame, hours: DataFrame, max_depth: int = 5, max_bins: int = 256
) -> DataFrame:
    """Add ``predicted_status`` and ``confidence`` to turbine-hours, using a decision tree fit on all training hours.

    The minimum leaf size is selected from ``MIN_LEAF_FRACTIONS`` by accuracy on a holdout of the last training days.
    """
    day = F.unix_date("signal_date")
    labels = F.lit(list(BAND_LABELS))
    row_count, cutoff_day = training.agg(
        F.count("*"), F.percentile(day, 1 - _VALIDATION_FRACTION)
    ).first()
    if not row_count:
        unknown = F.lit(None)
        return hours.withColumns(
            {
                "predicted_status": unknown.cast("string"),
                "confidence": unknown.cast("double"),
            }
        )

    # The tree samples candidate thresholds by row position, so partition and sort by key for a deterministic fit.
    num_partitions = max(
        _MIN_TASKS, math.ceil(row_count / task_rows(training.sparkSession))
    )
    ordered = training.repartition(
        num_partitions, *TURBINE_HOUR_KEYS
    ).sortWithinPartitions(*TURBINE_HOUR_KEYS)
    label = (F.array_position(labels, F.col("generation_status")) - 1).cast("double")
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(BAND_LABELS)}}
    columns = (
        "features",
        label.alias("label", metadata=label_metadata),
        (day > cutoff_day).alias("held_back"),
    )

    def fit_tree(
        df: DataFrame, leaf_fraction: float
    ) -> DecisionTreeClassificationModel:
        params = {
            "maxDepth": max_depth,
            "maxBins": max_bins,
            "minWeightFractionPerNode": leaf_fraction,
            "seed": 42,
        }
        return DecisionTreeClassifier(**params).fit(df)

    with cached(
        assembler(SENSOR_FEATURES).transform(ordered).select(*columns)
    ) as examples:
        train_df = examples.filter("NOT held_back")
        validation_df = examples.filter("held_back")

        def count_correct(leaf_fraction: float) -> int:
            return (
                fit_tree(train_df, leaf_fraction)
                .transform(validation_df)
                .filter("prediction = label")
                .count()
            )

        tree = fit_tree(
            examples,
            (
                MIN_LEAF_FRACTIONS[0]
                if validation_df.isEmpty()
                else max(MIN_LEAF_FRACTIONS, key=count_correct)
            ),
        )
    return tree.transform(assembler(SENSOR_FEATURES).transform(hours)).select(
        *hours.columns,
        labels[F.col("prediction").cast("int")].alias("predicted_status"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
