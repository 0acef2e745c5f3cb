"""Batch ridge regression, solved from means and covariances.

MLlib fits one model per job. Here a single aggregation computes the moments of every turbine, fold or day,
and column expressions solve one model per row. Moments can also be pooled or maintained as streaming state,
so training data only needs to be scanned once. The results match MLlib's ``LinearRegression``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.numbers import has_variance

PENALTY = 0.1


@dataclass(frozen=True)
class Ridge:
    """Ridge regression of ``label`` on ``features``, with an intercept.

    Minimises ``mean squared error + penalty / sd(label) * sum((weight * sd(feature)) ** 2)``, using
    population standard deviations. A constant feature gets weight 0, as do all features if the label is constant.
    With ``raw``, a column is constant only if all its values are exactly equal. Otherwise the check tolerates
    rounding error, which suits computed values such as means.
    """

    features: tuple[str, ...]
    label: str
    raw: bool = False

    @property
    def weights(self) -> list[str]:
        return [f"{feature}_weight" for feature in self.features]

    def moments(self) -> list[Column]:
        """Return the aggregates needed for a fit, including the ``train_rows`` count. Rows must not contain nulls."""
        return [
            F.count("*").alias("train_rows"),
            *(F.avg(name).alias(_mean_col_name(name)) for name in self._variables),
            *(
                F.covar_pop(a, b).alias(_covariance_col_name(a, b))
                for a, b in self._pairs()
            ),
            *(
                (F.max(name) > F.min(name)).alias(_varies_col_name(name))
                for name in self._variables
                if self.raw
            ),
        ]

    def pooled_moments(self, over: WindowSpec | None = None) -> list[Column]:
        """Return expressions that pool several rows of moments, as aggregates or ``over`` a window."""

        def weighted_sum(value: Column) -> Column:
            sum_expr = F.sum(F.col("train_rows") * value)
            return sum_expr if over is None else sum_expr.over(over)

        row_count = weighted_sum(F.lit(1))
        means = {
            name: weighted_sum(F.col(_mean_col_name(name))) / row_count
            for name in self._variables
        }
        pooled_cols = [
            row_count.alias("train_rows"),
            *(mean.alias(_mean_col_name(name)) for name, mean in means.items()),
        ]
        for a, b in self._pairs():
            mean_product = (
                weighted_sum(
                    F.col(_covariance_col_name(a, b))
                    + F.col(_mean_col_name(a)) * F.col(_mean_col_name(b))
                )
                / row_count
            )
            pooled_cols.append(
                (mean_product - means[a] * means[b]).alias(_covariance_col_name(a, b))
            )
        return pooled_cols

    def solve(
        self, moments_df: DataFrame, penalty: float | Column = PENALTY
    ) -> DataFrame:
        """Add ``intercept`` and the ``weights`` columns to each row of moments; null without training data.

        The normal equations are symmetric and positive definite, so Gaussian elimination needs no pivoting.
        Each step is a separate projection, which keeps the expression trees from growing with every step.
        """
        num_features = len(self.features)
        models_df = moments_df.withColumns(self._normal_equations(F.lit(penalty)))
        for pivot in range(num_features - 1):
            updated_cells = {
                _cell_col_name(row, column): F.expr(
                    f"{_cell_col_name(row, column)} - {_cell_col_name(pivot, row)} * {_cell_col_name(pivot, column)} / {_cell_col_name(pivot, pivot)}"
                )
                for row in range(pivot + 1, num_features)
                for column in range(row, num_features + 1)
            }
            models_df = models_df.withColumns(updated_cells)
        for row in reversed(range(num_features)):
            solved_terms = sum(
                F.col(_cell_col_name(row, column)) * F.col(self.weights[column])
                for column in range(row + 1, num_features)
            )
            weight = (F.col(_cell_col_name(row, num_features)) - solved_terms) / F.col(
                _cell_col_name(row, row)
            )
            models_df = models_df.withColumn(
                self.weights[row], F.when(F.col("train_rows") > 0, weight)
            )
        feature_offset = sum(
            F.col(weight) * F.col(_mean_col_name(name))
            for weight, name in zip(self.weights, self.features)
        )
        intercept = (F.col(_mean_col_name(self.label)) - feature_offset).alias(
            "intercept"
        )
        return models_df.select(*moments_df.columns, intercept, *self.weights)

    def fit(self, df: DataFrame, *keys: str, penalty: float = PENALTY) -> DataFrame:
        """Fit one model per group, returning the keys, ``train_rows``, ``intercept`` and weights. Supports streaming."""
        models_df = self.solve(df.groupBy(*keys).agg(*self.moments()), penalty)
        return models_df.select(*keys, "train_rows", "intercept", *self.weights)

    def prediction(self, model: Row | None = None) -> Column:
        """Return the prediction from ``model`` or, if omitted, from the coefficients joined to each row."""
        intercept, *weights = (
            F.col(name) if model is None else F.lit(model[name]).cast("double")
            for name in ("intercept", *self.weights)
        )
        return intercept + sum(
            weight * F.col(feature) for weight, feature in zip(weights, self.features)
        )

    def error(self, model: Row | None = None) -> Column:
        return self.prediction(model) - F.col(self.label)

    @property
    def _variables(self) -> tuple[str, ...]:
        return (*self.features, self.label)

    def _pairs(self) -> Iterator[tuple[str, str]]:
        return combinations_with_replacement(self._variables, 2)

    def _normal_equations(self, penalty: Column) -> dict[str, Column]:
        """Build the upper triangle, with the right-hand side as the last column. Unused features get ``1 * w = 0``."""
        is_varying = {
            name: (
                F.col(_varies_col_name(name))
                if self.raw
                else has_variance(
                    F.col(_covariance_col_name(name, name)), F.col(_mean_col_name(name))
                )
            )
            for name in self._variables
        }
        diagonal_factor = 1 + penalty / F.sqrt(
            _covariance_col_name(self.label, self.label)
        )
        cells = {}
        for row, a in enumerate(self.features):
            for column, b in enumerate(self._variables[row:], start=row):
                is_active = is_varying[a] & is_varying[b] & is_varying[self.label]
                covariance = F.col(_covariance_col_name(a, b))
                value, fallback = (
                    (covariance * diagonal_factor, 1.0) if a == b else (covariance, 0.0)
                )
                cells[_cell_col_name(row, column)] = F.when(is_active, value).otherwise(
                    fallback
                )
        return cells


def _mean_col_name(name: str) -> str:
    return f"mean_{name}"


def _varies_col_name(name: str) -> str:
    return f"varies_{name}"


def _covariance_col_name(a: str, b: str) -> str:
    return f"covariance_{a}_{b}"


def _cell_col_name(row: int, column: int) -> str:
    return f"_cell_{row}_{column}"
