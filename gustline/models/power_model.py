"""The hourly power model: an MLlib pipeline of status indexer, feature assembler and ridge regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.numbers import has_variance
from gustline.models.features import (
    ALL_FEATURES,
    LABEL,
    assembler,
    is_training,
    split,
    status_indexer,
)
from gustline.models.metrics import mae, rmse
from gustline.models.ridge import PENALTY
from gustline.operators.readings import filter_by_day
from gustline.schemas import literal_table


@dataclass(frozen=True)
class PowerModel:
    """A trained power model. If the training set was empty, ``fitted`` is None and predictions are null."""

    features: tuple[str, ...]
    fitted: PipelineModel | None

    @classmethod
    def train(
        cls,
        hours: DataFrame,
        features: Sequence[str] = ALL_FEATURES,
        penalty: float = PENALTY,
        training: DataFrame | None = None,
    ) -> "PowerModel":
        """Index the status over all complete ``hours``, then fit on ``training`` (default: their hash-based split)."""
        indexer = status_indexer().fit(hours)
        training = split(hours)[0] if training is None else training
        variance_checks = [
            has_variance(F.var_pop(feature), F.avg(feature)) for feature in features
        ]
        row_count, *variance_flags = (
            indexer.transform(training).agg(F.count("*"), *variance_checks).first()
        )
        if not row_count:
            return cls(tuple(features), None)
        # MLlib's standardization would amplify rounding noise in constant features, so zero them out.
        mask = ElementwiseProduct(
            scalingVec=[float(flag) for flag in variance_flags],
            inputCol="_all",
            outputCol="_used",
        )
        ridge = LinearRegression(
            featuresCol="_used", labelCol=LABEL, regParam=penalty, solver="normal"
        )
        return cls(
            tuple(features),
            Pipeline(stages=[indexer, assembler(features, "_all"), mask, ridge]).fit(
                training
            ),
        )

    @classmethod
    def load(cls, path: str) -> "PowerModel":
        fitted = PipelineModel.load(path)
        return cls(tuple(fitted.stages[1].getInputCols()), fitted)

    def save(self, path: str) -> None:
        """Save the pipeline in MLlib's native format. ``path`` must not already exist."""
        if self.fitted is None:
            raise ValueError(
                "There were no training hours, so there is no model to save"
            )
        self.fitted.save(path)

    def predict(self, hours: DataFrame) -> DataFrame:
        """Add ``prediction``, the unclipped mean power, to complete hours."""
        if self.fitted is None:
            return hours.withColumn("prediction", F.lit(None).cast("double"))
        return self.fitted.transform(hours).select(*hours.columns, "prediction")

    def predict_day(self, hours: DataFrame, day: date) -> DataFrame:
        """Predict every hour of ``day``, including any hours used in training."""
        return self.predict(filter_by_day(hours, day))

    def errors(self, test_df: DataFrame) -> DataFrame:
        """Return one row with the ``rmse`` and ``mae`` over the given hours, computed in a single pass."""
        error = F.col("prediction") - F.col(LABEL)
        return self.predict(test_df).agg(rmse(error), mae(error))

    def evaluate(self, hours: DataFrame) -> DataFrame:
        """Return one row with the hash-based split's ``train_rows``, ``test_rows``, and test ``rmse`` and ``mae``."""
        is_train_row = F.col("trains")
        error = F.when(~is_train_row, F.col("prediction") - F.col(LABEL))
        counts = F.count_if(is_train_row).alias("train_rows"), F.count_if(
            ~is_train_row
        ).alias("test_rows")
        return (
            self.predict(hours)
            .withColumn("trains", is_training())
            .agg(*counts, rmse(error), mae(error))
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and each feature's coefficient, on the feature's original scale."""
        terms = ("intercept", *self.features)
        values = [None] * len(terms)
        if self.fitted is not None:
            ridge = self.fitted.stages[-1]
            values = [ridge.intercept, *ridge.coefficients.toArray().tolist()]
        return literal_table(
            spark, list(zip(terms, values)), {"term": "string", "coefficient": "double"}
        )
