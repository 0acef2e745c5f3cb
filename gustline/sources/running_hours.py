"""A per-turbine hourly table that stores running totals, so batch and streaming jobs can update it incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.hourly import (
    TOTAL_COLUMNS,
    TURBINE_HOUR_KEYS,
    merge_totals,
    hour_of_day,
    hourly_totals,
    with_averages,
)
from gustline.operators.skew import broadcast_if_small, null_safe_join
from gustline.signals import AVERAGES
from gustline.sources.merging import MergeTarget
from gustline.sources.tables import Table
from gustline.workspace import materialize

_SCHEMA = {
    "turbine_id": "bigint",
    "hour": "int",
    **{name: "double" if name.endswith("_sum") else "bigint" for name in TOTAL_COLUMNS},
    **dict.fromkeys(AVERAGES, "double"),
    "generation_status": "string",
    "first_merge": "bigint",
    "last_merge": "bigint",
    "signal_date": "date",
}


def running_hourly_table(spark: SparkSession, table: Table) -> MergeTarget:
    """Return the merge target, partitioned by day. Late readings affect most partitions, so changes are deferred."""
    return MergeTarget(
        spark, table, _SCHEMA, TURBINE_HOUR_KEYS, "signal_date", _merge_hourly_totals
    )


def read_current_rows(spark: SparkSession, table: Table) -> DataFrame:
    """Read any table, applying deferred changes if it is a running hourly table."""
    df = table.read(spark)
    return (
        running_hourly_table(spark, table).read()
        if set(df.columns) == set(_SCHEMA)
        else df
    )


def add_readings(target: MergeTarget, readings: DataFrame, position: int) -> None:
    """Add readings to their hourly totals, recording the first and last merge position for each hour."""
    target.defer(
        _with_merge_position(hourly_totals(readings, by=["turbine_id"]), position),
        position,
    )


def recompute_hours(
    target: MergeTarget, readings: DataFrame, affected_rows: DataFrame, position: int
) -> None:
    """Recompute the hours containing ``affected_rows`` from all their ``readings``. This is idempotent."""
    hour_keys = broadcast_if_small(
        materialize(
            affected_rows.select("turbine_id", "signal_date", hour_of_day()).distinct()
        )
    )
    matched_readings = null_safe_join(
        readings.select("*", hour_of_day()), hour_keys, TURBINE_HOUR_KEYS, "semi"
    )
    expected_totals = hourly_totals(matched_readings, by=["turbine_id"]).select(
        *TURBINE_HOUR_KEYS, *TOTAL_COLUMNS
    )
    existing_totals = null_safe_join(
        target.read(), hour_keys, TURBINE_HOUR_KEYS, "semi"
    )
    negated_totals = existing_totals.select(
        *TURBINE_HOUR_KEYS, *((-F.col(name)).alias(name) for name in TOTAL_COLUMNS)
    )
    target.defer(
        _with_merge_position(
            with_averages(
                merge_totals(
                    expected_totals.unionByName(negated_totals), TURBINE_HOUR_KEYS
                )
            ),
            position,
        )
    )


def _with_merge_position(totals: DataFrame, position: int) -> DataFrame:
    return totals.withColumns(
        dict.fromkeys(("first_merge", "last_merge"), F.lit(position).cast("bigint"))
    )


def _merge_hourly_totals(totals: DataFrame) -> DataFrame:
    position_aggs = F.min("first_merge").alias("first_merge"), F.max(
        "last_merge"
    ).alias("last_merge")
    return with_averages(merge_totals(totals, TURBINE_HOUR_KEYS, *position_aggs))
