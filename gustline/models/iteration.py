"""Skew-aware iterative fitting per turbine, using all of its points without sampling.

A fit accesses the points only through statistics computed per chunk. A turbine whose points fit in one task is a
single chunk and is fitted entirely in that task. A hot turbine is split into chunks, and each iteration of the same
algorithm is then a Spark pass: tasks compute partial statistics, which are combined to choose the next candidate.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.skew import lookup, transform_by_skew, task_rows
from gustline.workspace import materialize

MAX_STEPS = 10_000
# A fit is initialized from one chunk, which must be large enough to be a representative sample.
_MIN_CHUNK_SIZE = 1000


class IterativeFit(Protocol):
    """An iterative optimizer whose ``result`` is None until it has converged."""

    result: list[float] | None

    def measure(self, points: np.ndarray) -> np.ndarray:
        """Compute one chunk's statistics for the current candidate. ``points`` has one row per input column."""

    def advance(self, chunk_stats: np.ndarray) -> None:
        """Combine one row of statistics per chunk, then choose the next candidate or set ``result``."""


def run_to_convergence[AnyFit: IterativeFit](fit: AnyFit, points: np.ndarray) -> AnyFit:
    """Iterate a fit on a single chunk until it converges."""
    for _ in range(MAX_STEPS):
        fit.advance(fit.measure(points)[None])
        if fit.result is not None:
            return fit
    raise ArithmeticError(f"A fit has not converged in {MAX_STEPS} steps")


def fit_turbines(
    points: DataFrame,
    columns: Sequence[str],
    hot_keys: DataFrame | None,
    init_fit: Callable[[np.ndarray], IterativeFit],
) -> DataFrame:
    """Return each ``turbine_id`` with its fit ``result``. The first of ``columns`` must be unique within a turbine."""
    collected_points = F.flatten(F.collect_list(F.array(*columns))).alias("points")
    num_columns = len(columns)

    def to_matrix(flat: np.ndarray) -> np.ndarray:
        matrix = flat.reshape(-1, num_columns)
        return np.ascontiguousarray(matrix[np.argsort(matrix[:, 0])].T)

    @F.pandas_udf("array<double>")
    def fit_udf(chunks: pd.Series) -> pd.Series:
        return pd.Series(
            [
                run_to_convergence(init_fit(matrix), matrix).result
                for matrix in map(to_matrix, chunks)
            ]
        )

    def fit_in_single_task(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("turbine_id")
            .agg(collected_points)
            .select("turbine_id", fit_udf("points").alias("result"))
        )

    def fit_in_chunks(df: DataFrame) -> DataFrame:
        df = materialize(df)
        row_counts = materialize(df.groupBy("turbine_id").count())
        chunk_id = F.pmod(
            F.xxhash64(columns[0]),
            F.ceil(F.col("count") / max(task_rows(df.sparkSession), _MIN_CHUNK_SIZE)),
        )
        chunks = lookup(df, row_counts, ["turbine_id"], sizes=row_counts).groupBy(
            "turbine_id", chunk_id.alias("piece")
        )
        return _fit_in_rounds(
            materialize(chunks.agg(collected_points)), to_matrix, init_fit
        )

    return transform_by_skew(points, hot_keys, fit_in_single_task, fit_in_chunks)


def _fit_in_rounds(
    chunks: DataFrame,
    to_matrix: Callable,
    init_fit: Callable[[np.ndarray], IterativeFit],
) -> DataFrame:
    """Run one Spark pass per iteration, storing each turbine's pickled fit state in a checkpointed column."""

    @F.pandas_udf("binary")
    def init_state(points: pd.Series) -> pd.Series:
        return pd.Series(
            [cloudpickle.dumps(init_fit(to_matrix(flat))) for flat in points]
        )

    @F.pandas_udf("array<double>")
    def compute_stats(states: pd.Series, points: pd.Series) -> pd.Series:
        return pd.Series(
            [
                cloudpickle.loads(state).measure(to_matrix(flat))
                for state, flat in zip(states, points)
            ]
        )

    @F.pandas_udf("state binary, result array<double>")
    def update_state(states: pd.Series, chunk_stats: pd.Series) -> pd.DataFrame:
        fits = [cloudpickle.loads(state) for state in states]
        for fit, stats in zip(fits, chunk_stats):
            fit.advance(np.stack(stats))
        return pd.DataFrame(
            {
                "state": map(cloudpickle.dumps, fits),
                "result": [fit.result for fit in fits],
            }
        )

    null_result = F.lit(None).cast("array<double>").alias("result")
    states = materialize(
        chunks.where("piece = 0").select(
            "turbine_id", init_state("points").alias("state"), null_result
        )
    )
    for _ in range(MAX_STEPS):
        running = states.where("result IS NULL")
        if running.isEmpty():
            return states.drop("state")
        chunk_stats = lookup(chunks, running, ["turbine_id"]).withColumn(
            "row", compute_stats("state", "points")
        )
        turbine_stats = chunk_stats.groupBy("turbine_id").agg(
            F.sort_array(F.collect_list("row")).alias("rows")
        )
        updated = turbine_stats.join(running, "turbine_id").select(
            "turbine_id", update_state("state", "rows").alias("next")
        )
        converged = states.where("result IS NOT NULL")
        states = materialize(
            updated.select("turbine_id", "next.*").union(converged).hint("rebalance")
        )
    raise ArithmeticError(f"A fit has not converged in {MAX_STEPS} steps")
