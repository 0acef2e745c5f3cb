"""Per-turbine power curves (power as a function of wind speed), computed using the method of bins."""

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.bands import speed_bin
from gustline.operators.quantiles import AddMedian, transform_with_medians
from gustline.operators.readings import (
    filter_numeric_measures,
    filter_non_null_turbines,
)
from gustline.operators.skew import (
    find_hot_keys,
    null_safe_join,
    lookup,
    transform_by_skew,
)
from gustline.schemas import to_ddl
from gustline.signals import CURVE, POWER, SPEED, Measure
from gustline.workspace import materialize

BIN_KEYS = ("turbine_id", "speed_bin")

# Sigma clipping drops values further from the mean than this many standard deviations plus the tolerance (in kW).
_CLIP_SIGMAS = 3
_CLIP_TOLERANCE = 0.001
_CLIP_RESULT_SCHEMA = {
    "reading_count": "bigint",
    "kept_count": "bigint",
    "mean_power": "double",
    "clip_rounds": "int",
}


def _with_speed_bin(readings: DataFrame, *extra_measures: Measure) -> DataFrame:
    numeric_df = filter_numeric_measures(
        filter_non_null_turbines(readings), POWER, SPEED, *extra_measures
    )
    return numeric_df.withColumn("speed_bin", speed_bin(F.col("speed")))


def _find_hot_bins(readings: DataFrame) -> DataFrame | None:
    """Find hot bins. Only hot turbines can have them, so those are detected first, which requires no parsing."""
    hot_turbines = find_hot_keys(filter_non_null_turbines(readings), ["turbine_id"])
    if hot_turbines is None:
        return None
    return find_hot_keys(
        _with_speed_bin(null_safe_join(readings, hot_turbines, ["turbine_id"], "semi")),
        BIN_KEYS,
    )


def compute_measured_curve(readings: DataFrame) -> DataFrame:
    """Compute mean measured and theoretical power per turbine and speed bin, including downtime and error codes."""
    return (
        _with_speed_bin(readings, CURVE)
        .groupBy(*BIN_KEYS)
        .agg(
            F.count("*").alias("reading_count"),
            *(
                F.avg(name).alias(f"mean_{name}")
                for name in ("speed", "power", "curve")
            ),
            F.stddev_pop("power").alias("power_stddev"),
        )
    )


def find_curve_outliers(
    readings: DataFrame, max_mads: float = 6, min_readings: int = 20
) -> DataFrame:
    """Return readings more than ``max_mads`` median absolute deviations (MADs) from their bin's median power.

    Bins with fewer than ``min_readings`` readings or a MAD of zero are skipped.
    """
    abs_deviation = F.abs(F.col("power") - F.col("median_power"))
    mad = F.col("mad")

    def with_median_and_mad(df: DataFrame, add_median: AddMedian) -> DataFrame:
        median_df = add_median(df, BIN_KEYS, F.col("power"), "median_power")
        return add_median(median_df, BIN_KEYS, abs_deviation, "mad")

    points = _with_speed_bin(readings).select(
        "turbine_id", "signal_ts", "speed_bin", "power"
    )
    return (
        transform_with_medians(points, _find_hot_bins(readings), with_median_and_mad)
        .where(
            (F.col("group_size") >= min_readings)
            & (mad > 0)
            & (abs_deviation > max_mads * mad)
        )
        .drop("group_size")
    )


def compute_clipped_curve(readings: DataFrame, max_passes: int = 10) -> DataFrame:
    """Compute the power curve for normal operation: each bin's mean after iterative three-sigma clipping.

    Non-skewed bins are shuffled once and clipped within a task. Hot bins remain distributed and need one
    aggregation per pass.
    """
    return transform_by_skew(
        _with_speed_bin(readings).select(*BIN_KEYS, "power"),
        _find_hot_bins(readings),
        partial(_clip_within_tasks, max_passes=max_passes),
        partial(_clip_across_tasks, max_passes=max_passes),
    )


def _clip_within_tasks(points: DataFrame, max_passes: int) -> DataFrame:
    @F.pandas_udf(to_ddl(_CLIP_RESULT_SCHEMA))
    def sigma_clip(bins: pd.Series) -> pd.DataFrame:
        bin_sizes = bins.map(len).to_numpy()
        power = np.concatenate(bins.to_list())
        bin_idx = np.repeat(np.arange(len(bins)), bin_sizes)
        pass_counts = np.zeros(len(bins), dtype="int32")
        for remaining_passes in range(max_passes, -1, -1):
            inlier_counts = np.bincount(bin_idx)
            mean = np.bincount(bin_idx, power) / inlier_counts
            abs_deviation = np.abs(power - mean[bin_idx])
            threshold = (
                _CLIP_SIGMAS
                * np.sqrt(np.bincount(bin_idx, abs_deviation**2) / inlier_counts)
                + _CLIP_TOLERANCE
            )
            is_outlier = abs_deviation > threshold[bin_idx]
            if not remaining_passes or not is_outlier.any():
                break
            pass_counts[np.unique(bin_idx[is_outlier])] += 1
            power = power[~is_outlier]
            bin_idx = bin_idx[~is_outlier]
        return pd.DataFrame(
            dict(
                zip(_CLIP_RESULT_SCHEMA, (bin_sizes, inlier_counts, mean, pass_counts))
            )
        )

    bins = points.groupBy(*BIN_KEYS).agg(F.collect_list("power").alias("powers"))
    return bins.withColumn("clipped", sigma_clip("powers")).select(
        *BIN_KEYS, "clipped.*"
    )


def _clip_across_tasks(points: DataFrame, max_passes: int) -> DataFrame:
    """Run distributed sigma clipping. A bin's inliers always form a range, so only its bounds carry between passes."""
    points, mean = materialize(points), F.avg("power")
    threshold = _CLIP_SIGMAS * F.stddev_pop("power") + _CLIP_TOLERANCE
    agg_exprs = [
        F.count("*").alias("kept_count"),
        mean.alias("mean_power"),
        F.greatest(mean - threshold, F.min("power")).alias("low"),
        F.least(mean + threshold, F.max("power")).alias("high"),
        (
            (mean - F.min("power") > threshold) | (F.max("power") - mean > threshold)
        ).alias("has_outliers"),
    ]
    bin_stats = points.groupBy(*BIN_KEYS).agg(
        F.count("*").alias("reading_count"), *agg_exprs
    )
    results = []
    for pass_count in range(max_passes + 1):
        bin_stats = materialize(bin_stats.withColumn("clip_rounds", F.lit(pass_count)))
        needs_next_pass = F.col("has_outliers") & F.lit(pass_count < max_passes)
        results.append(
            bin_stats.where(~needs_next_pass).select(*BIN_KEYS, *_CLIP_RESULT_SCHEMA)
        )
        bounds = bin_stats.where(needs_next_pass).select(
            *BIN_KEYS, "reading_count", "low", "high"
        )
        if bounds.isEmpty():
            break
        inliers = lookup(points, bounds, BIN_KEYS).where(
            F.col("power").between(F.col("low"), F.col("high"))
        )
        bin_stats = inliers.groupBy(*BIN_KEYS, "reading_count").agg(*agg_exprs)
    return reduce(DataFrame.unionByName, results)
