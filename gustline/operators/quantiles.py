"""Exact quantiles and cumulative threshold searches for groups too large to sort in one task.

The first pass aggregates each group into log-scale buckets to locate the bucket containing each target.
The second pass searches only those buckets. Any bucket that is still too large for a task is subdivided.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.numbers import ceil_div
from gustline.operators.skew import lookup, transform_by_skew, task_rows
from gustline.workspace import materialize

# Buckets are about 1.6 percent wide. The number of buckets per group is bounded by the range of a double.
_BUCKETS_PER_LOG_UNIT = 64
_SUBRANGES_PER_SPLIT = 4096


def find_cumulative_threshold(
    rows: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, Column],
    reached: Column,
    targets: Sequence[int] = (0,),
) -> DataFrame:
    """For each group and target, find the smallest non-null ``value`` whose cumulative sums satisfy ``reached``.

    ``reached`` can reference ``target``, ``value`` and, for each of the ``weights``, ``<name>`` (the cumulative sum
    including that value) and ``total_<name>``. It must be monotonic: once true, it stays true for all larger values.
    The result contains those columns, the keys, and ``before_<name>`` (the cumulative sum excluding that value).
    """
    value = F.col("value")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    rows = rows.filter(value.isNotNull()).select(
        *keys,
        value,
        bucket.alias("_bucket"),
        *(weight.alias(name) for name, weight in weights.items()),
    )
    search = _ThresholdSearch(list(keys), list(weights), reached)
    ranges = materialize(search.first_buckets(rows, targets))

    join_keys = [*keys, "_bucket"]
    matched_df = lookup(
        rows, ranges.select(*join_keys), join_keys, "semi", sizes=ranges
    )
    candidates = matched_df.groupBy(*join_keys, value).agg(*search.sums)
    is_oversized = (F.col("_size") > task_rows(rows.sparkSession)) & (
        F.col("_low") < F.col("_high")
    )
    subrange_key = F.floor(
        F.try_divide(value - F.col("_low"), F.col("_high") - F.col("_low"))
        * _SUBRANGES_PER_SPLIT
    )
    needs_split = not ranges.filter(is_oversized).isEmpty()
    if needs_split:
        candidates = materialize(candidates)
    while needs_split:
        ranges = materialize(search.narrow(candidates, ranges, subrange_key))
        needs_split = not ranges.filter(is_oversized).isEmpty()
    return search.narrow(candidates, ranges, value).drop(
        "_bucket", "_part", "_low", "_high", "_size", "count"
    )


class _ThresholdSearch:
    """Search steps for ``find_cumulative_threshold``. Each returns one value range per group and target.

    A range spans ``_low`` to ``_high`` and has ``_size`` rows. It belongs to a ``_bucket`` of ``count`` rows.
    """

    def __init__(self, keys: list[str], names: list[str], reached: Column):
        self.keys = keys
        self.names = names
        self.reached = reached
        self.sums = [F.sum(name).alias(name) for name in names]
        self.extent = [
            F.min("value").alias("_low"),
            F.max("value").alias("_high"),
            F.count("*").alias("_size"),
        ]

    def first_buckets(self, rows: DataFrame, targets: Sequence[int]) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        buckets = (
            rows.groupBy(*self.keys, "_bucket")
            .agg(*self.sums, *self.extent)
            .withColumn("count", F.col("_size"))
            .withColumns(
                {f"total_{name}": F.sum(name).over(window) for name in self.names}
            )
            .withColumns({f"before_{name}": F.lit(0) for name in self.names})
        )
        return self._first(
            self._accumulate(buckets, window).withColumn(
                "target", F.explode(F.lit(list(targets)))
            )
        )

    def narrow(
        self, candidates: DataFrame, ranges: DataFrame, subrange_key: Column
    ) -> DataFrame:
        join_keys = [*self.keys, "_bucket"]
        state_cols = [
            "target",
            "count",
            *(
                f"{prefix}_{name}"
                for prefix in ("total", "before")
                for name in self.names
            ),
        ]
        subranges = (
            lookup(
                candidates,
                ranges.select(*join_keys, *state_cols, "_low", "_high"),
                join_keys,
                sizes=ranges,
            )
            .filter(F.col("value").between(F.col("_low"), F.col("_high")))
            .groupBy(*join_keys, *state_cols, subrange_key.alias("_part"))
            .agg(*self.sums, *self.extent)
        )
        return self._first(
            self._accumulate(subranges, Window.partitionBy(*self.keys, "target"))
        )

    def _accumulate(self, ranges: DataFrame, window: WindowSpec) -> DataFrame:
        ordered_window = window.orderBy("_low")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_sums = {
            f"before_{name}": F.col(f"before_{name}")
            + F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in self.names
        }
        return ranges.withColumns(
            {**prefix_sums, "_last": F.lead("_low").over(ordered_window).isNull()}
        ).withColumns(
            {
                "value": F.col("_high"),
                **{name: F.col(f"before_{name}") + F.col(name) for name in self.names},
            }
        )

    def _first(self, ranges: DataFrame) -> DataFrame:
        # Always accept the last range: a different summation order can miss the threshold due to rounding error.
        window = Window.partitionBy(*self.keys, "target").orderBy("_low")
        ranked = ranges.filter(self.reached | F.col("_last")).withColumn(
            "_rank", F.row_number().over(window)
        )
        return ranked.filter(F.col("_rank") == 1).drop("_rank", "_last")


def nearest_rank(size: Column, percent: Column) -> Column:
    """Return the 1-based rank of the given percentile among ``size`` values, using the nearest-rank method."""
    return ceil_div(size * percent, 100)


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    targets: Sequence[int],
    rank_fn: Callable[[Column, Column], Column] = nearest_rank,
) -> DataFrame:
    """For each group and target, find the value at rank ``rank_fn(group size, target)`` in ascending order.

    Returns the keys, ``target``, ``value``, ``rows`` (the count of values at or below it) and ``total_rows``.
    Null values are ignored.
    """
    reached = F.col("rows") >= rank_fn(F.col("total_rows"), F.col("target"))
    values = rows.select(*keys, value.alias("value"))
    return find_cumulative_threshold(
        values, keys, {"rows": F.lit(1)}, reached, targets
    ).drop("before_rows")


def with_median(
    rows: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add each group's exact median and ``group_size`` to its rows, for groups known to fit in a task."""
    window = Window.partitionBy(*keys)
    return rows.withColumns(
        {name: F.median(value).over(window), "group_size": F.count(value).over(window)}
    )


def compute_distributed_medians(
    rows: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Compute each group's exact median and ``group_size`` in two scans, without collecting a group into one task."""
    middle_values = compute_order_statistics(
        rows, keys, value, (0, 1), lambda size, offset: ceil_div(size + offset, 2)
    )
    return middle_values.groupBy(*keys).agg(
        F.avg("value").alias(name), F.max("total_rows").alias("group_size")
    )


def with_distributed_median(
    rows: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the same columns as ``with_median``, for groups of any size."""
    return lookup(
        rows.drop("group_size"),
        materialize(compute_distributed_medians(rows, keys, value, name)),
        keys,
    )


def compute_group_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Compute medians using ``compute_distributed_medians`` for ``hot_keys`` and a regular aggregation for the rest."""
    agg_exprs = F.median(value).alias(name), F.count(value).alias("group_size")
    return transform_by_skew(
        rows,
        hot_keys,
        lambda non_skewed_df: non_skewed_df.groupBy(*keys).agg(*agg_exprs),
        lambda skewed_df: compute_distributed_medians(
            materialize(skewed_df), keys, value, name
        ),
    )


AddMedian = Callable[[DataFrame, Sequence[str], Column, str], DataFrame]


def transform_with_medians(
    rows: DataFrame,
    hot_keys: DataFrame | None,
    transform: Callable[[DataFrame, AddMedian], DataFrame],
) -> DataFrame:
    """Run ``transform`` with the distributed median for ``hot_keys`` and the window-based median for the rest."""
    return transform_by_skew(
        rows,
        hot_keys,
        lambda non_skewed_df: transform(non_skewed_df, with_median),
        lambda skewed_df: transform(materialize(skewed_df), with_distributed_median),
    )
