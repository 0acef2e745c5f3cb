"""Operating regimes learned by k-means, as an alternative to the fixed power bands.

Cluster centres are initialized from the bands, which MLlib's k-means does not support. Lloyd's algorithm
never increases the within-cluster sum of squares, so the regimes are at least as compact as the bands, and
there is no random initialization to vary between runs. Most iterations run on a small grid summary of the
hours, and only the last few scan the full data.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.bands import BAND_LABELS
from gustline.functions.numbers import has_variance
from gustline.signals import CURVE, POWER, SPEED

REGIMES = len(BAND_LABELS)
_AXES = ("_speed", "_power", "_shortfall")
# Grid cells are 0.2 standard deviations wide and clipped at 4 from the mean, giving at most 41^3 cells per band.
_CELLS_PER_DEVIATION = 5
_MAX_CELL_INDEX = 20
_MAX_STEPS = 300
# Squared distances within this tolerance are treated as rounding noise rather than distinct points.
_DISTANCE_TOLERANCE = 1e-20


def with_regimes(hours: DataFrame, max_reassigned_fraction: float = 0.005) -> DataFrame:
    """Add the cluster label ``regime`` (0 to 3) to complete hours. The input is scanned several times.

    The features are mean speed, mean power and shortfall against the curve, each standardized. At most
    ``max_reassigned_fraction`` of the hours end up closer to another regime's centre than to their own.
    """
    points = _standardize(hours)
    centres = _centres_from_grid(points)
    if not centres:
        return hours.withColumn("regime", F.lit(0))
    step = _lloyd_step(points, centres, centres)
    for _ in range(_MAX_STEPS):
        next_step = _lloyd_step(points, step.centres, centres)
        if not step.regrouped and next_step.moved_share <= max_reassigned_fraction:
            return points.select(
                *hours.columns, _nearest_centre(centres)["regime"].alias("regime")
            )
        centres, step = step.centres, next_step
    raise ArithmeticError(f"The regimes have not settled in {_MAX_STEPS} steps")


def _standardize(hours: DataFrame) -> DataFrame:
    power = F.col(POWER.average)
    features = (F.col(SPEED.average), power, F.col(CURVE.average) - power)

    def compute_scaling_stats(feature: Column) -> Column:
        mean = F.avg(feature)
        variance = F.var_pop(feature)
        return F.when(
            has_variance(variance, mean) & (variance < float("inf")),
            F.array(mean, F.sqrt(variance)),
        )

    scaling_stats = hours.agg(*map(compute_scaling_stats, features)).first()
    scaled = [
        (feature - stats[0]) / stats[1] if stats else F.lit(0.0)
        for feature, stats in zip(features, scaling_stats)
    ]
    return hours.withColumns(dict(zip(_AXES, scaled)))


def _centres_from_grid(points: DataFrame) -> list[list[float]]:
    """Run Lloyd's algorithm on weighted grid cells, initialized from the bands. Return centres by ascending power."""
    cells = [
        F.least(
            F.greatest(
                F.rint(F.col(axis) * _CELLS_PER_DEVIATION), F.lit(-_MAX_CELL_INDEX)
            ),
            F.lit(_MAX_CELL_INDEX),
        )
        for axis in _AXES
    ]
    summary = points.groupBy("generation_status", *cells).agg(
        F.count("*").alias("size"), _centre()
    )
    grid = summary.select("generation_status", "size", "centre").collect()
    if not grid:
        return []
    labels, sizes, positions = (np.array(column) for column in zip(*grid))
    for _ in range(_MAX_STEPS):
        cluster_masks = [labels == label for label in np.unique(labels)]
        centres = np.array(
            [
                np.average(positions[mask], axis=0, weights=sizes[mask])
                for mask in cluster_masks
            ]
        )
        new_labels = ((positions[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return sorted(centres.tolist(), key=lambda centre: centre[1])


@dataclass(frozen=True)
class _LloydStepResult:
    """The updated centres, whether a cluster was dropped or added, and the fraction of points reassigned."""

    centres: list[list[float]]
    regrouped: bool
    moved_share: float


def _lloyd_step(
    points: DataFrame, centres: list[list[float]], previous_centres: list[list[float]]
) -> _LloydStepResult:
    """Assign points to clusters and recompute the centres. Reseed a missing cluster with the farthest point."""
    regimes = (
        points.withColumns(
            {
                "_now": _nearest_centre(centres),
                "_before": _nearest_centre(previous_centres),
            }
        )
        .groupBy(F.col("_now.regime").alias("regime"))
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("_now.regime") != F.col("_before.regime")).alias("moved"),
            F.max("_now.distance").alias("reach"),
            _centre(),
        )
        .collect()
    )
    new_centres = [regime.centre for regime in sorted(regimes)]
    clusters_changed = len(new_centres) != len(centres)
    if (
        len(new_centres) < REGIMES
        and max(regime.reach for regime in regimes) > _DISTANCE_TOLERANCE
    ):
        farthest_point = (
            points.orderBy(_nearest_centre(centres)["distance"].desc(), *_AXES)
            .select(*_AXES)
            .first()
        )
        new_centres = [*new_centres, list(farthest_point)]
        clusters_changed = True
    return _LloydStepResult(
        new_centres,
        clusters_changed,
        sum(regime.moved for regime in regimes)
        / sum(regime.size for regime in regimes),
    )


def _centre() -> Column:
    return F.array(*map(F.avg, _AXES)).alias("centre")


def _nearest_centre(centres: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and that centre's index as ``regime``."""
    candidates = []
    for regime, centre in enumerate(centres):
        distance_sql = " + ".join(
            f"({axis} - {coord!r}D) * ({axis} - {coord!r}D)"
            for axis, coord in zip(_AXES, centre)
        )
        candidates.append(
            F.struct(
                F.expr(distance_sql).alias("distance"), F.lit(regime).alias("regime")
            )
        )
    return F.array_min(F.array(*candidates))
