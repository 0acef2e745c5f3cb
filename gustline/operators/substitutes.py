"""Find the neighbouring turbine whose wind speed is the best substitute for a turbine's own sensor.

Every other turbine at the site is a candidate, but pairs are never materialized as rows. Each site is partitioned
into panels (groups of turbines) and its history into time blocks. A task uses matrix products to compute partial
sums for one tile (a pair of panels) over one block. The partial sums are merged incrementally, and only each
turbine's best match is kept. A typical site fits in one panel; larger sites scale out across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.times import HOUR, epoch_seconds
from gustline.operators.readings import compute_period_means
from gustline.operators.skew import lookup
from gustline.signals import SPEED
from gustline.workspace import materialize

PANEL_TURBINES = 128
BLOCK_HOURS = 2048
_TILE = ("site_id", "first_panel", "second_panel")
_SUMS_SCHEMA = """
    site_id bigint, first_panel bigint, second_panel bigint, ids array<bigint>, levels array<double>, sums array<double>
"""
_MATCH_SCHEMA = "turbine_id bigint, reference_id bigint, shared_hours bigint, correlation double, score double"


def find_best_substitutes(
    readings: DataFrame,
    turbines: DataFrame,
    min_shared_hours: int = 24,
    panel_turbines: int = PANEL_TURBINES,
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """For each turbine, find the turbine at the same site with the most highly correlated hourly mean speed.

    A pair must have at least ``min_shared_hours`` in common, over which neither speed is constant.
    Correlations are rounded to nine decimal places for ranking, and ties are broken by the lowest id.
    """

    def find_tile_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _find_best_matches(*_merge_block_sums(batches), min_shared_hours)

    match = F.struct("reference_id", "shared_hours", "correlation")
    return (
        build_speed_tiles(readings, turbines, panel_turbines, block_hours)
        .groupBy(*_TILE, "block")
        .applyInArrow(_compute_pairwise_sums, _SUMS_SCHEMA)
        .groupBy(*_TILE)
        .applyInArrow(find_tile_matches, _MATCH_SCHEMA)
        .groupBy("turbine_id")
        .agg(F.min_by(match, F.struct(-F.col("score"), "reference_id")).alias("best"))
        .select("turbine_id", "best.*")
    )


def build_speed_tiles(
    readings: DataFrame, turbines: DataFrame, panel_turbines: int, block_hours: int
) -> DataFrame:
    """Replicate hourly mean speeds to their tiles, with the time ``block`` and the turbine's median speed (``level``)."""
    epoch_hour = F.floor(epoch_seconds(F.col("start")) / HOUR.seconds)
    speeds_df = materialize(
        compute_period_means(readings, HOUR, SPEED).select(
            "turbine_id", epoch_hour.alias("hour"), "speed"
        )
    )
    medians_df = speeds_df.groupBy("turbine_id").agg(
        F.percentile_approx("speed", 0.5, 100).alias("level")
    )
    reporting_turbines_df = medians_df.join(
        turbines.select("turbine_id", "site_id").dropna(), "turbine_id"
    )
    panel_counts_df = reporting_turbines_df.groupBy("site_id").agg(
        F.ceil(F.count("*") / panel_turbines).alias("panels")
    )
    panel = F.col("panel")
    other_panel = F.col("other")
    return (
        lookup(
            speeds_df,
            materialize(reporting_turbines_df.join(panel_counts_df, "site_id")),
            ["turbine_id"],
        )
        .withColumn("panel", F.pmod(F.xxhash64("turbine_id"), "panels"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("panels") - 1)))
        .select(
            "site_id",
            F.least(panel, other_panel).alias("first_panel"),
            F.greatest(panel, other_panel).alias("second_panel"),
            F.floor(F.col("hour") / block_hours).alias("block"),
            *speeds_df.columns,
            "level",
        )
    )


def _compute_pairwise_sums(block: pa.Table) -> pa.Table:
    """Compute the count and the sums of x_i, x_i^2 and x_i x_j over the hours shared by turbines i and j.

    Speeds are centred on each turbine's median (``level``) to avoid precision loss in the squares.
    """
    ids, first_row_idx, turbine_idx = np.unique(
        block["turbine_id"].to_numpy(), return_index=True, return_inverse=True
    )
    hours, hour_idx = np.unique(block["hour"].to_numpy(), return_inverse=True)
    medians = block["level"].to_numpy()
    mask, centred = np.zeros((2, len(ids), len(hours)))
    mask[turbine_idx, hour_idx], centred[turbine_idx, hour_idx] = (
        1,
        block["speed"].to_numpy() - medians,
    )
    sums = np.stack(
        [mask @ mask.T, centred @ mask.T, centred**2 @ mask.T, centred @ centred.T]
    )
    tile_keys = {name: block[name][:1] for name in _TILE}
    return pa.table(
        {
            **tile_keys,
            "ids": [ids],
            "levels": [medians[first_row_idx]],
            "sums": [sums.ravel()],
        }
    )


def _merge_block_sums(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge a tile's per-block sums and return the turbine ids in ascending order, their medians and the totals."""
    index_by_id = {}
    median_by_id = {}
    totals = np.zeros((4, 0, 0))
    for batch in batches:
        for row in zip(batch["ids"], batch["levels"], batch["sums"]):
            ids, medians, sums = (cell.values.to_numpy() for cell in row)
            indices = np.array(
                [
                    index_by_id.setdefault(turbine_id, len(index_by_id))
                    for turbine_id in ids
                ]
            )
            median_by_id.update(zip(ids, medians))
            num_new_ids = len(index_by_id) - totals.shape[1]
            totals = np.pad(totals, [(0, 0), (0, num_new_ids), (0, num_new_ids)])
            totals[:, indices[:, None], indices] += sums.reshape(4, len(ids), len(ids))
    ids = np.array(list(index_by_id))
    sort_idx = np.argsort(ids)
    return (
        ids[sort_idx],
        np.array(list(median_by_id.values()))[sort_idx],
        totals[:, sort_idx[:, None], sort_idx],
    )


def _find_best_matches(
    ids: np.ndarray, medians: np.ndarray, totals: np.ndarray, min_shared_hours: int
) -> pa.RecordBatch:
    shared_hours, sums, sum_squares, sum_products = totals
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev = sum_squares - sums**2 / shared_hours
        correlation = np.clip(
            (sum_products - sums * sums.T / shared_hours)
            / np.sqrt(sum_sq_dev * sum_sq_dev.T),
            -1,
            1,
        )
    has_variance = (
        sum_sq_dev > 1e-12 * sum_squares + 1e-24 * shared_hours * medians[:, None] ** 2
    )
    is_eligible = (
        has_variance
        & has_variance.T
        & (shared_hours >= min_shared_hours)
        & ~np.eye(len(ids), dtype=bool)
    )
    score = np.where(is_eligible, correlation.round(9), -np.inf)
    matched_idx = np.flatnonzero(is_eligible.any(axis=1))
    best_idx = score[matched_idx].argmax(axis=1)
    return pa.record_batch(
        {
            "turbine_id": ids[matched_idx],
            "reference_id": ids[best_idx],
            "shared_hours": shared_hours[matched_idx, best_idx].astype("int64"),
            "correlation": correlation[matched_idx, best_idx],
            "score": score[matched_idx, best_idx],
        }
    )
