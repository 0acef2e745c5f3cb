"""Time series operations per key that avoid sorting a key's entire history in one task.

Each series is partitioned into time blocks, usually weeks. Blocks are processed independently, and only
boundary rows are carried across blocks. Callers aggregate to slots, hours or distinct timestamps first, so
block size is bounded by the block's duration rather than by a turbine's message volume.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.times import epoch_seconds

BLOCK_HOURS = 7 * 24


def _time_block_id(timestamp: Column, block_hours: int = BLOCK_HOURS) -> Column:
    return F.floor(
        (F.unix_date(timestamp.cast("date")) * 24 + F.hour(timestamp)) / block_hours
    )


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that use at most ``lookback`` of history in each key's series.

    ``build_columns`` receives a window ordered by epoch seconds. Rows near the end of a block are replicated
    into the next block to provide history, and the replicas are dropped from the result.
    """
    source_block = _time_block_id(F.col(time_col))
    last_block = _time_block_id(F.col(time_col) + lookback)
    exploded_df = df.withColumn(
        "_block", F.explode(F.sequence(source_block, last_block))
    )
    exploded_df = exploded_df.withColumn("_second", epoch_seconds(F.col(time_col)))
    window = Window.partitionBy(*keys, "_block").orderBy("_second")
    return (
        exploded_df.withColumns(dict(build_columns(window)))
        .filter(F.col("_block") == source_block)
        .drop("_block", "_second")
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], time_col: str, step: timedelta, value_col: str
) -> DataFrame:
    """Add ``previous_<value_col>`` from the row exactly one ``step`` earlier, or null if there is no such row."""

    def build_lag_column(window: WindowSpec) -> dict[str, Column]:
        offset = -int(step.total_seconds())
        return {
            f"previous_{value_col}": F.first(value_col).over(
                window.rangeBetween(offset, offset)
            )
        }

    return with_lookback_columns(df, keys, time_col, step, build_lag_column)


def fuse_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, totals: Sequence[str]
) -> DataFrame:
    """Merge each key's spans (``start``, ``end``) that overlap or are at most ``max_gap`` apart.

    The ``totals`` columns are summed. Each key is sorted in a single task, so this is intended for spans
    already aggregated by ``find_runs``.
    """
    flagged_df = spans.withColumn(
        "_continues",
        _continues_run(Window.partitionBy(*keys).orderBy("start"), max_gap),
    )
    return _merge_spans(flagged_df, keys, totals).drop("_run")


def _continues_run(
    window: WindowSpec, max_gap: timedelta, same: Sequence[str] = ()
) -> Column:
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = F.col("start") <= max_previous_end + max_gap
    for name in same:
        continues_run &= F.col(name) == F.lag(name).over(window)
    return continues_run


def _merge_spans(
    flagged_df: DataFrame,
    keys: Sequence[str],
    totals: Sequence[str],
    same: Sequence[str] = (),
) -> DataFrame:
    """Aggregate spans into runs, starting a new run wherever ``_continues`` is not true. ``_run`` is 1-based."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        flagged_df.withColumn(
            "_run",
            F.sum(F.when(F.col("_continues"), 0).otherwise(1)).over(running_window),
        )
        .groupBy(*keys, "_run", *same)
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(F.sum(name).alias(name) for name in totals),
        )
    )


def find_runs(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta = timedelta(0),
    same: Sequence[str] = (),
    totals: Sequence[str] = (),
    min_length: int = 1,
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Group each key's disjoint spans (``start``, ``end``) into maximal runs (gaps and islands).

    Consecutive spans in a run are at most ``max_gap`` apart and have equal values in the ``same`` columns.
    Returns the keys, ``same``, ``start``, ``end``, the summed ``totals`` and ``length`` (the span count) for
    runs of at least ``min_length`` spans.
    """
    partition_cols = [*keys, "_block"]
    totals = [*totals, "length"]
    block_id = F.col("_block")
    window = Window.partitionBy(*partition_cols).orderBy("start")
    continues_run = _continues_run(window, max_gap, same)
    is_last_span = F.lead("start").over(window).isNull().cast("int")
    # A span that differs from both neighbours is a run of length 1. In a volatile signal that is nearly every span.
    is_singleton = F.lit(False)
    for name in same if min_length > 1 else ():
        is_singleton |= (F.col(name) != F.lag(name).over(window)) & (
            F.col(name) != F.lead(name).over(window)
        )
    flagged_df = (
        spans.withColumn("_block", _time_block_id(F.col("start"), block_hours))
        .withColumns(
            {
                "_continues": continues_run,
                "_alone": is_singleton,
                "_trails": is_last_span,
                "length": F.lit(1),
            }
        )
        .filter(~F.col("_alone").eqNullSafe(True))
    )

    # Only a block's first and last runs can cross a block boundary. The others keep their block's partition key.
    is_first_run = F.col("_run") == 1
    is_boundary_run = is_first_run | (F.col("_trails") > 0)
    meets_min_length = F.col("length") >= min_length
    partial_runs_df = (
        _merge_spans(flagged_df, partition_cols, [*totals, "_trails"], same)
        .filter(is_boundary_run | meets_min_length)
        .withColumn("_block", F.when(~is_boundary_run, block_id))
        .withColumn("_continues", is_first_run & continues_run)
    )
    return (
        _merge_spans(partial_runs_df, partition_cols, totals, same)
        .filter(meets_min_length)
        .drop("_block", "_run")
    )


def find_gaps(
    spans: DataFrame, keys: Sequence[str], gap_threshold: timedelta
) -> DataFrame:
    """Return gaps (``gap_start``, ``gap_end``) longer than ``gap_threshold`` between each key's disjoint spans."""
    block_window = Window.partitionBy(*keys, "_block")
    ordered_window = block_window.orderBy("start")
    is_gap = F.col("start") > F.col("gap_start") + gap_threshold
    is_first_span = F.col("gap_start").isNull()
    candidates_df = (
        spans.withColumn("_block", _time_block_id(F.col("start")))
        .withColumns(
            {
                "gap_start": F.lag("end").over(ordered_window),
                "_block_end": F.max("end").over(block_window),
            }
        )
        .filter(is_first_span | is_gap)
    )
    # Move each block's first span into one window partition per key to look up the end of the previous block.
    return (
        candidates_df.withColumn("_block", F.when(~is_first_span, F.col("_block")))
        .withColumn(
            "gap_start",
            F.coalesce("gap_start", F.lag("_block_end").over(ordered_window)),
        )
        .filter(is_gap)
        .select(*keys, "gap_start", F.col("start").alias("gap_end"))
    )
