"""Detect plateaus: runs in which a signal's value is constant.

In a fluctuating signal nearly every point differs from its neighbours, so window functions over all points are
wasteful. Instead, the series is range-partitioned and sorted once, with partitions of any size, and each sorted batch
is reduced to the few segments that could belong to a long run. ``find_runs`` merges them across batches and tasks.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.sequences import BLOCK_HOURS, find_runs
from gustline.operators.skew import range_partition_by_keys
from gustline.schemas import to_ddl


def find_plateaus(
    rows: DataFrame,
    key: str,
    time_col: str,
    signals: Sequence[str],
    max_gap: timedelta,
    min_length: int,
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Find maximal constant-value runs per key and signal, with consecutive timestamps at most ``max_gap`` apart.

    ``key`` and ``time_col`` must not contain nulls. Duplicate timestamps use the maximum value, and timestamps with no
    numeric value are skipped. Returns the key, the signal's ``name``, its ``value``, ``start``, ``end`` and ``length``
    (the number of timestamps) for runs of at least ``min_length``.
    """
    numeric_df = rows.select(
        key, time_col, *(F.col(name).cast("double") for name in signals)
    )
    dtypes = dict(numeric_df.dtypes)
    interval_schema = dict.fromkeys(("start", "end"), dtypes[time_col])
    schema = {
        key: dtypes[key],
        "value": "double",
        **interval_schema,
        "points": "bigint",
        "name": "string",
    }

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(key, time_col).agg(
            *(F.max(name).alias(name) for name in signals)
        )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, times, *columns in _deduplicate_batches(batches):
            for name, values in zip(signals, columns):
                is_valid = pc.invert(values.is_null(nan_is_null=True))
                if is_valid.true_count:
                    arrays = _pieces(
                        *(column.filter(is_valid) for column in (keys, times, values)),
                        max_gap,
                        min_length
                    )
                    yield pa.record_batch(
                        [*arrays, pa.repeat(name, len(arrays[0]))], names=list(schema)
                    )

    segments = (
        range_partition_by_keys(numeric_df, [key, time_col], deduplicate)
        .sortWithinPartitions(key, time_col)
        .mapInArrow(extract_segments, to_ddl(schema))
    )
    runs = find_runs(
        segments, [key, "name"], max_gap, ["value"], ["points"], block_hours=block_hours
    )
    return (
        runs.withColumn("length", F.col("points"))
        .drop("points")
        .filter(F.col("length") >= min_length)
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield each sorted batch's columns, deduplicated by key and time. The last row carries over to the next batch."""
    carryover = []
    for batch in filter(len, batches):
        columns = [
            pa.concat_arrays(pair) for pair in zip(carryover, batch.columns)
        ] or batch.columns
        keys, times, *signals = columns
        offsets = np.flatnonzero(_change_mask(keys) | _change_mask(times))
        deduped = [
            keys.take(offsets),
            times.take(offsets),
            *(_max_per_group(values, offsets) for values in signals),
        ]
        carryover = [column[-1:] for column in deduped]
        yield [column[:-1] for column in deduped]
    if carryover:
        yield carryover


def _max_per_group(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    all_null = np.logical_and.reduceat(
        values.is_null().to_numpy(zero_copy_only=False), offsets
    )
    return pa.array(
        np.maximum.reduceat(values.fill_null(-np.inf).to_numpy(), offsets),
        mask=all_null,
    )


def _pieces(
    keys: pa.Array,
    times: pa.Array,
    values: pa.Array,
    max_gap: timedelta,
    min_length: int,
) -> list[pa.Array]:
    """Return the key, value, start, end and point count of runs that meet ``min_length`` or touch a batch boundary.

    Adjacent runs are kept as separators with a point count of zero, so the runs on either side are never merged.
    """
    is_run_start = _change_mask(keys) | _change_mask(values)
    is_run_start[1:] |= np.diff(times.to_numpy()) > np.timedelta64(max_gap)
    offsets = np.flatnonzero(is_run_start)
    lengths = np.diff(offsets, append=len(values))
    is_candidate = lengths >= min_length
    is_candidate[[0, -1]] = True
    keep_mask = is_candidate | np.roll(is_candidate, 1) | np.roll(is_candidate, -1)
    starts = offsets[keep_mask]
    ends = (offsets + lengths - 1)[keep_mask]
    counts = (lengths * is_candidate)[keep_mask]
    return [
        keys.take(starts),
        values.take(starts),
        times.take(starts),
        times.take(ends),
        pa.array(counts),
    ]


def _change_mask(column: pa.Array) -> np.ndarray:
    """Return a mask that is true for the first element and any element that differs from the previous one."""
    return np.concatenate(
        [[True], pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)]
    )
