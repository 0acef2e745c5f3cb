"""Change point detection on the efficiency (actual / theoretical power) of running turbines."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.times import HOUR, period_start
from gustline.operators.readings import has_point_keys, with_numeric_measures
from gustline.signals import CURVE, POWER, USABLE_CURVE_KW

_SEGMENT_SCHEMA = """
    turbine_id bigint, first_hour timestamp_ntz, last_hour timestamp_ntz, hour_count bigint, mean_efficiency double,
    efficiency_change double
"""
# Relative tolerance within which two costs are treated as tied, to allow for rounding error.
_TIE = 1e-12


def efficiency_segments(
    readings: DataFrame, min_hours: int = 6, cut_penalty: float = 0.25
) -> DataFrame:
    """Split each turbine's running hours into the best-fitting segments of constant efficiency.

    The optimal segmentation depends on the whole series, so each turbine is processed in a single task. Readings
    are aggregated by hour first, which caps a turbine at 8,784 small rows per year regardless of its data volume.
    """

    def segment_turbine(hours: pa.Table) -> pa.Table:
        hours = hours.sort_by("hour")
        efficiencies = hours["efficiency"].to_numpy()
        lengths = np.array(
            find_optimal_segmentation(efficiencies, min_hours, cut_penalty), np.int64
        )
        start_indices = np.cumsum(lengths) - lengths
        means = np.add.reduceat(efficiencies, start_indices) / lengths
        return pa.table(
            {
                "turbine_id": hours["turbine_id"].take(start_indices),
                "first_hour": hours["hour"].take(start_indices),
                "last_hour": hours["hour"].take(start_indices + lengths - 1),
                "hour_count": lengths,
                "mean_efficiency": means,
                "efficiency_change": pa.array(
                    means - np.roll(means, 1), mask=start_indices == 0
                ),
            }
        )

    return (
        with_numeric_measures(readings.filter(has_point_keys()), POWER, CURVE)
        .filter((F.col("power") > 0) & (F.col("curve") >= USABLE_CURVE_KW))
        .groupBy("turbine_id", period_start("signal_ts", HOUR).alias("hour"))
        .agg((F.sum("power") / F.sum("curve")).alias("efficiency"))
        .groupBy("turbine_id")
        .applyInArrow(segment_turbine, _SEGMENT_SCHEMA)
    )


def find_optimal_segmentation(
    values: np.ndarray, min_length: int, cut_penalty: float
) -> list[int]:
    """Return the segment lengths that minimize squared error plus penalties. Ties go to the fewest, earliest cuts.

    Runs exact optimal partitioning backwards from the last value, with PELT pruning (Killick et al., 2012): an end
    that costs more than one penalty above the minimum cannot be optimal for a start at least ``min_length`` earlier.
    """
    size = len(values)
    best_costs = np.full(size + 1, np.inf)
    segment_counts = np.zeros(size + 1, int)
    next_start = np.zeros(size + 1, int)
    best_costs[size] = 0
    # Per candidate end: the mean and squared error from the current start, and the start at which it is pruned.
    means = np.zeros(size + 1)
    squared_errors = np.zeros(size + 1)
    pruned_at = np.full(size + 1, -1)
    ends = np.zeros(0, int)
    for start in reversed(range(size)):
        ends = np.append(start + 1, ends[pruned_at[ends] < start])
        lengths = ends - start
        delta = values[start] - means[ends]
        means[ends] += delta / lengths
        squared_errors[ends] += delta * delta * (lengths - 1) / lengths
        valid_ends = ends[
            (lengths >= min_length) & ((ends == size) | (ends <= size - min_length))
        ]
        if len(valid_ends):
            costs = squared_errors[valid_ends] + best_costs[valid_ends]
            best_ends = valid_ends[~(costs > costs.min() * (1 + _TIE))]
            next_start[start] = best_ends[segment_counts[best_ends].argmin()]
            best_costs[start], segment_counts[start] = (
                costs.min() + cut_penalty,
                segment_counts[next_start[start]] + 1,
            )
            dominated_ends = valid_ends[costs > best_costs[start] * (1 + 1000 * _TIE)]
            pruned_at[dominated_ends] = np.maximum(
                pruned_at[dominated_ends], start - min_length
            )

    cuts = [0]
    while size >= min_length and cuts[-1] < size:
        cuts.append(int(next_start[cuts[-1]]))
    return np.diff(cuts).tolist()
