"""A logistic power curve per turbine: ``plateau_kw / (1 + exp(-steepness * (speed - midpoint_speed)))``."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import evaluate_once
from gustline.models.iteration import run_to_convergence, fit_turbines
from gustline.operators.readings import filter_non_null_turbines, with_numeric_measures
from gustline.operators.skew import find_hot_keys
from gustline.signals import POWER, SPEED

CUT_OUT_SPEED = 25
MAX_STEEPNESS = 10
PARAMETERS = ("plateau_kw", "steepness", "midpoint_speed")

# Multi-start initialization: a grid search picks one starting point from each of these steepness groups.
_TRIAL_STEEPNESS = ((0.05, 0.2), (0.5, 0.9, 1.6), (4.0, 10.0))
_TRIAL_MIDPOINTS = np.linspace(0, CUT_OUT_SPEED, 51)
# Candidate curves are scored on this many bins across the turbine's observed speed range.
_TRIAL_BINS = 125
# A fit converges once the relative loss reduction, predicted or over the last _PATIENCE steps, is within _TOLERANCE.
_PATIENCE, _TOLERANCE = 12, 1e-6
# Damping for successive corrector steps, alternating between the highest-curvature direction and the next highest.
_CORRECTIONS = (1e-4, 1e-11, 1e-4, 1e-11, 1e-4, 1e-11)


def fit_logistic_curves(readings: DataFrame, min_readings: int = 100) -> DataFrame:
    """Fit a least-squares logistic curve to each turbine's readings with positive power, and report its ``rmse``.

    Readings with identical speeds are pre-aggregated. This is lossless: their mean squared error against any curve
    is the squared error of their mean plus their variance.
    """
    valid_readings = filter_non_null_turbines(readings)
    speed = F.col("speed")
    power = F.col("power")
    points = (
        with_numeric_measures(valid_readings, POWER, SPEED)
        .filter((power > 0) & speed.between(0, CUT_OUT_SPEED))
        .groupBy("turbine_id", speed)
        .agg(
            F.avg(power).alias("mean"),
            F.count("*").alias("weight"),
            F.var_pop(power).alias("scatter"),
            F.max(power).alias("peak"),
        )
    )
    fits = fit_turbines(
        points,
        points.columns[1:],
        find_hot_keys(valid_readings, ["turbine_id"]),
        _select_initial_fit,
    )
    result_columns = {
        name: F.col("result")[index]
        for index, name in enumerate(("reading_count", *PARAMETERS, "rmse"))
    }
    curves = fits.select("turbine_id", evaluate_once(**result_columns))
    return curves.withColumn(
        "reading_count", F.col("reading_count").cast("bigint")
    ).filter(F.col("reading_count") >= min_readings)


def _sigmoid(
    speed: np.ndarray, steepness: float | np.ndarray, midpoint: float | np.ndarray
) -> np.ndarray:
    return 1 / (1 + np.exp(-steepness * (speed - midpoint)))


def _select_initial_fit(points: np.ndarray) -> "_LeastSquares":
    """Optimize the top candidate of each steepness group and keep the best, as the loss can have local minima."""
    speed, power, weight, _, peak = points
    _, bin_ids = np.unique(
        np.rint((speed - speed[0]) / (np.ptp(speed) or 1) * _TRIAL_BINS),
        return_inverse=True,
    )
    n = np.bincount(bin_ids, weight)
    x = np.bincount(bin_ids, weight * speed) / n
    y = np.bincount(bin_ids, weight * power) / n
    fits = []
    for group in _TRIAL_STEEPNESS:
        steepness, midpoint = (
            grid.ravel() for grid in np.meshgrid(group, _TRIAL_MIDPOINTS)
        )
        sigmoid = _sigmoid(x, steepness[:, None], midpoint[:, None])
        plateau = np.minimum(
            (sigmoid * y * n).sum(axis=1) / (sigmoid**2 * n).sum(axis=1), 2 * peak.max()
        )
        best = (n * (plateau[:, None] * sigmoid - y) ** 2).sum(axis=1).argmin()
        fits.append(
            run_to_convergence(
                _LeastSquares(
                    np.array([plateau[best], steepness[best], midpoint[best]])
                ),
                points,
            )
        )
    return _LeastSquares(min(fits, key=lambda fit: fit.losses[-1]).best.curve)


class _QuadraticApproximation(NamedTuple):
    """A quadratic approximation of the squared error around the parameters in ``curve``."""

    curve: np.ndarray
    descent: np.ndarray
    curvature: np.ndarray

    def step(self, upper_bounds: np.ndarray, damping: float) -> np.ndarray:
        """Compute a damped step. A parameter at a bound stays fixed if the descent direction or step would cross it."""
        is_free = np.diag(self.curvature) > 0
        step = self.descent
        for _ in range(2):
            is_free = is_free & np.where(
                step > 0, self.curve < upper_bounds, self.curve > 0
            )
            scale = np.sqrt(np.diag(self.curvature)[is_free])
            step = np.zeros(3)
            system = self.curvature[np.ix_(is_free, is_free)] / scale / scale[
                :, None
            ] + damping * np.eye(len(scale))
            step[is_free] = (
                np.linalg.solve(system, self.descent[is_free] / scale) / scale
            )
            if ((0 < self.curve) & (self.curve < upper_bounds)).all():
                break
        return step


class _LeastSquares:
    """A bounded Levenberg-Marquardt optimizer. The result is the reading count, the curve parameters and the RMSE.

    A narrow speed range makes the problem ill-conditioned, and long steps overshoot the thin, curved valley in the
    loss surface. A step that increases the loss therefore gets corrector steps before it is accepted or rejected.
    """

    def __init__(self, curve: np.ndarray):
        self.trial = curve
        self.best = _QuadraticApproximation(curve, np.zeros(3), np.zeros((3, 3)))
        self.result = None
        self.losses = [np.inf] * _PATIENCE
        self.damping = 1e-2
        self.corrections = 0

    def measure(self, points: np.ndarray) -> np.ndarray:
        (speed, power, weight, variance, peak), (plateau, steepness, midpoint) = (
            points,
            self.trial,
        )
        sigmoid = _sigmoid(speed, steepness, midpoint)
        slope = plateau * sigmoid * (1 - sigmoid)
        residual = power - plateau * sigmoid
        jacobian = np.stack([sigmoid, slope * (speed - midpoint), -slope * steepness])
        weighted_jacobian = jacobian * weight
        totals = peak.max(), weight.sum(), weight @ variance, weight @ residual**2
        return np.concatenate(
            [
                totals,
                weighted_jacobian @ residual,
                (weighted_jacobian @ jacobian.T).ravel(),
            ]
        )

    def advance(self, chunk_stats: np.ndarray) -> None:
        sums = chunk_stats.sum(axis=0)
        upper_bounds = np.array(
            [2 * chunk_stats[:, 0].max(), MAX_STEEPNESS, CUT_OUT_SPEED]
        )
        count, loss = sums[1], sums[2] + sums[3]
        current = _QuadraticApproximation(self.trial, sums[4:7], sums[7:].reshape(3, 3))
        if loss < self.losses[-1]:
            self.best, self.damping = current, max(self.damping / 10, 1e-15)
        elif self.corrections < len(_CORRECTIONS) and self.damping < _CORRECTIONS[0]:
            damping = max(_CORRECTIONS[self.corrections], 100 * self.damping)
            self.trial = np.clip(
                current.curve + current.step(upper_bounds, damping), 0, upper_bounds
            )
            self.corrections += 1
            return
        else:
            loss, self.damping = self.losses[-1], self.damping * 8
        oldest_loss, *self.losses = *self.losses, loss

        predicted_reduction = self.best.descent @ self.best.step(upper_bounds, 1e-15)
        if (
            not min(predicted_reduction, oldest_loss - loss) > _TOLERANCE * loss
            or loss <= count * (1e-13 * upper_bounds[0]) ** 2
        ):
            self.result = [count, *self.best.curve, np.sqrt(loss / count)]
        self.trial, self.corrections = (
            np.clip(
                self.best.curve + self.best.step(upper_bounds, self.damping),
                0,
                upper_bounds,
            ),
            0,
        )
