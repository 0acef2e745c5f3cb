"""Feature preparation and train/test splits for hourly tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.operators.hourly import HOUR_KEYS, TURBINE_HOUR_KEYS, turbine_hourly_means
from gustline.signals import AVERAGES, CURVE, DIRECTION, POWER, SPEED

LABEL = POWER.average
STATUS_INDEX = "generation_status_index"
SENSOR_FEATURES = (SPEED.average, CURVE.average, DIRECTION.average)
# The status is derived from the label (target leakage), so error metrics with this feature are optimistic.
ALL_FEATURES = (*SENSOR_FEATURES, STATUS_INDEX)

TRAINING_FRACTION = 0.8
SPLIT_SEED = 42


def filter_complete_hours(hourly: DataFrame) -> DataFrame:
    """Drop hourly rows that are missing a key or any of the four means."""
    keys = [key for key in TURBINE_HOUR_KEYS if key in hourly.columns]
    keyed_hours = hourly.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return keyed_hours.dropna(subset=list(AVERAGES))


def turbine_hours(readings: DataFrame) -> DataFrame:
    """Aggregate readings into the complete turbine-hours used to train the fleet's models."""
    return filter_complete_hours(turbine_hourly_means(readings)).drop("reading_count")


def status_indexer() -> StringIndexer:
    """Build an indexer that encodes statuses from 0 by descending frequency, breaking ties alphabetically."""
    return StringIndexer(
        inputCol="generation_status",
        outputCol=STATUS_INDEX,
        stringOrderType="frequencyDesc",
    )


def assembler(
    features: Sequence[str], output_column: str = "features"
) -> VectorAssembler:
    """Build an assembler that combines the unscaled features into one vector, in the given order."""
    return VectorAssembler(inputCols=list(features), outputCol=output_column)


def with_status_index(hours: DataFrame) -> DataFrame:
    """Add the status index, fitting the indexer on ``hours`` itself."""
    return status_indexer().fit(hours).transform(hours)


def with_features(
    hours: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Add the status index and the unscaled ``features`` vector to complete hours."""
    return (
        Pipeline(stages=[status_indexer(), assembler(features)])
        .fit(hours)
        .transform(hours)
    )


def is_training(
    keys: Sequence[str] = HOUR_KEYS,
    fraction: float = TRAINING_FRACTION,
    seed: int = SPLIT_SEED,
) -> Column:
    """Return whether a row belongs to the training set, based on a hash of its keys.

    Unlike a random split, this does not depend on partitioning, row order or which other rows exist.
    Hashing only the date and hour also keeps neighbouring turbines that share the weather in the same split.
    """
    digest = F.md5(
        F.concat_ws("|", F.lit(str(seed)), *(F.col(key).cast("string") for key in keys))
    )
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2.0**32 < fraction


def split(
    df: DataFrame,
    keys: Sequence[str] | None = HOUR_KEYS,
    fraction: float = TRAINING_FRACTION,
    seed: int = SPLIT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets by a hash of ``keys``, or randomly if ``keys`` is None."""
    if keys is None:
        train_df, test_df = df.randomSplit([fraction, 1 - fraction], seed)
        return train_df, test_df
    is_train_row = is_training(keys, fraction, seed)
    return df.filter(is_train_row), df.filter(~is_train_row)


def split_by_date(
    hours: DataFrame, first_test_day: date
) -> tuple[DataFrame, DataFrame]:
    """Split hours into a training set before ``first_test_day`` and a test set from that day on."""
    is_train_row = F.col("signal_date") < F.lit(first_test_day.isoformat()).cast("date")
    return hours.filter(is_train_row), hours.filter(~is_train_row)
