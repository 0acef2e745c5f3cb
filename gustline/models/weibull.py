"""Fit a Weibull distribution to each turbine's wind speeds by maximum likelihood."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.bands import SPEED_BIN_WIDTH
from gustline.models.iteration import fit_turbines
from gustline.operators.readings import filter_non_null_turbines, with_numeric_measures
from gustline.operators.skew import find_hot_keys
from gustline.signals import MAX_SPEED, SPEED
from gustline.workspace import materialize

MIN_DISTINCT_SPEEDS = 10
HOURS_PER_YEAR = 8760


def fit_weibull(readings: DataFrame) -> DataFrame:
    """Estimate shape and scale (m/s) per turbine from its exact speed histogram; null with too few distinct speeds."""
    turbine_readings_df = filter_non_null_turbines(readings)
    histogram_df = (
        with_numeric_measures(turbine_readings_df, SPEED)
        .filter((F.col("speed") > 0) & (F.col("speed") < MAX_SPEED))
        .groupBy("turbine_id", "speed")
        .agg(F.count("*").alias("weight"))
    )
    fits_df = fit_turbines(
        histogram_df,
        ["speed", "weight"],
        find_hot_keys(turbine_readings_df, ["turbine_id"]),
        _WeibullMLE,
    )
    count, shape, scale = (F.get("result", index) for index in range(3))
    return fits_df.select(
        "turbine_id",
        count.cast("bigint").alias("speed_count"),
        shape.alias("weibull_shape"),
        scale.alias("weibull_scale"),
    )


def annual_energy(weibull_df: DataFrame, power_curves_df: DataFrame) -> DataFrame:
    """Estimate each turbine's annual MWh from its Weibull fit and binned power curve, assuming full availability.

    ``covered_share`` is the probability mass covered by the curve's bins; other speeds contribute no energy.
    """

    def exceedance_probability(speed: Column) -> Column:
        return F.exp(-F.pow(speed / F.col("weibull_scale"), "weibull_shape"))

    bin_start = F.col("speed_bin")
    bin_probability = exceedance_probability(bin_start) - exceedance_probability(
        bin_start + SPEED_BIN_WIDTH
    )
    return (
        power_curves_df.filter((bin_start >= 0) & (bin_start < MAX_SPEED))
        .join(materialize(weibull_df).dropna(subset=["weibull_shape"]), "turbine_id")
        .groupBy("turbine_id")
        .agg(
            (
                F.sum(bin_probability * F.col("mean_power")) * HOURS_PER_YEAR / 1000
            ).alias("annual_mwh"),
            F.sum(bin_probability).alias("covered_share"),
        )
    )


class _WeibullMLE:
    """Bracketed Newton solver for the likelihood equation. The result is count, shape and scale.

    Works on log gaps, ``ln(max speed) - ln(speed)``. The shape times the mean log gap lies between 1 and
    ``1 + ln n``, and normalising by the maximum speed prevents overflow during exponentiation.
    """

    def __init__(self, points: np.ndarray):
        log_speed, weight = np.log(points[0]), points[1]
        log_std = np.sqrt(
            np.average(
                (log_speed - np.average(log_speed, weights=weight)) ** 2, weights=weight
            )
        )
        # The logarithm of a Weibull variable has standard deviation pi / (shape * sqrt(6)).
        self.shape = np.pi / np.sqrt(6) / (log_std or 1)
        self.low = 0.0
        self.high = np.inf
        self.result = None

    def measure(self, points: np.ndarray) -> np.ndarray:
        log_speed, weight = np.log(points[0]), points[1]
        log_gap = log_speed.max() - log_speed
        exp_weight = weight * np.exp(-self.shape * log_gap)
        base_stats = log_speed.max(), len(log_gap), weight.sum(), weight @ log_gap
        return np.array(
            [
                *base_stats,
                exp_weight.sum(),
                exp_weight @ log_gap,
                exp_weight @ log_gap**2,
            ]
        )

    def advance(self, partial_stats: np.ndarray) -> None:
        log_max, distinct_counts, weight, gap_sum, moment0, moment1, moment2 = (
            partial_stats.T
        )
        # Each chunk's log gaps are relative to its local maximum, so shift them to the global maximum.
        offset = log_max.max() - log_max
        count = weight.sum()
        mean_gap = (gap_sum + weight * offset).sum() / count
        rescale_factor = np.exp(-self.shape * offset)
        if distinct_counts.sum() < MIN_DISTINCT_SPEEDS or not mean_gap:
            self.result = [count]
            return
        normaliser = rescale_factor @ moment0
        mean = rescale_factor @ (moment1 + offset * moment0) / normaliser
        variance = (
            rescale_factor
            @ (moment2 + 2 * offset * moment1 + offset**2 * moment0)
            / normaliser
            - mean**2
        )
        step = (mean + 1 / self.shape - mean_gap) / (variance + 1 / self.shape**2)
        self.low = max(self.low, 1 / mean_gap, self.shape if step > 0 else 0)
        self.high = min(
            self.high,
            (1 + np.log(count)) / mean_gap,
            self.shape if step < 0 else np.inf,
        )
        if abs(step) < 1e-13 * self.shape:
            self.result = [
                count,
                self.shape,
                np.exp(log_max.max() + np.log(normaliser / count) / self.shape),
            ]
        self.shape = (
            self.shape + step
            if self.low <= self.shape + step <= self.high
            else (self.low + self.high) / 2
        )
