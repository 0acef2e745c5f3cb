"""Batch jobs for full and incremental refreshes of the hourly tables."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.bands import band
from gustline.operators import hourly
from gustline.operators.hourly import HOUR_KEYS
from gustline.operators.naming import rename_columns
from gustline.plans.reports import Reporter, log_report
from gustline.signals import MEASURES
from gustline.sources.running_hours import (
    add_readings,
    recompute_hours,
    running_hourly_table,
)
from gustline.sources.tables import Table
from gustline.workspace import materialize

# Maps hourly report columns to their names in the hourly table.
HOURLY_NAMES = (
    ("avg_active_power", "active_power_average"),
    ("avg_wind_speed", "wind_speed_average"),
    ("avg_power_curve", "theo_power_curve_average"),
    ("avg_wind_direction", "wind_direction_average"),
    ("generation_indicator", "generation_status"),
)

_LOAD_COUNTS_SCHEMA = {"load": "bigint", "count": "bigint"}
_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def compute_fleet_summaries(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute fleet-wide daily counts and hourly means in a single scan."""
    timestamp_totals = materialize(
        hourly.measure_totals(readings, ["signal_date", "signal_ts"])
    )
    hourly_totals = hourly.merge_totals(
        timestamp_totals, ["signal_date", hourly.hour_of_day()]
    )
    means = [
        hourly.mean_of(measure).alias(name)
        for measure, (name, _) in zip(MEASURES, HOURLY_NAMES)
    ]
    return hourly.daily_counts(timestamp_totals), hourly_totals.select(
        *HOUR_KEYS, *means
    )


def refresh_hourly(
    spark: SparkSession, source: Table, target: Table, reporter: Reporter = log_report
) -> None:
    """Report daily counts and overwrite ``target`` with the fleet's hourly means and power bands."""
    counts, means = compute_fleet_summaries(source.read(spark))
    reporter("Distinct timestamps per day", counts)
    banded = means.withColumn("generation_indicator", band(F.col("avg_active_power")))
    target.replace(rename_columns(banded, HOURLY_NAMES))


def refresh_turbine_hourly(spark: SparkSession, source: Table, target: Table) -> None:
    """Overwrite ``target`` with each turbine's hourly means and power bands."""
    target.replace(hourly.turbine_hourly_means(source.read(spark)))


def refresh_incrementally(
    spark: SparkSession,
    source: Table,
    target: Table,
    before: datetime | None = None,
    lookback: timedelta | None = None,
) -> None:
    """Merge readings ingested since the last run into a running hourly table, regardless of event time.

    A load is the set of rows sharing a ``create_ts``. The latest load is committed with the merge as a watermark,
    so a repeated or interrupted run never double-counts. The row count of each load is also tracked. If an earlier
    load has grown or has only just become visible, the affected hours are recomputed.

    Checking row counts scans one column of the entire source. If every load becomes visible within ``lookback``,
    pass it to limit the scan. ``before`` is an exclusive upper bound on load time. It is interpreted as UTC when
    ``create_ts`` is an instant, as in tables written by ingest.
    """
    table = running_hourly_table(spark, target)
    readings = source.read(spark)
    create_ts = F.col("create_ts")
    ts_type = dict(readings.dtypes)["create_ts"]
    watermark = table.recover()
    load_log = Table(f"{target.path}/_loads/sizes")

    def to_timestamp(micros: int) -> Column:
        return F.lit(f"{(_EPOCH + micros * _MICROSECOND).isoformat()}Z").cast(ts_type)

    def filter_loads(start: int | None, end: int | None) -> DataFrame:
        df = (
            readings if end is None else readings.filter(create_ts <= to_timestamp(end))
        )
        if start is not None and source.partition_column(spark) == "create_date":
            # Prune partitions with a two-day margin to allow for writers in any time zone.
            df = df.filter(
                F.col("create_date") >= F.date_sub(to_timestamp(start).cast("date"), 2)
            )
        return df if start is None else df.filter(create_ts >= to_timestamp(start))

    scan_start = (
        None
        if watermark is None or lookback is None
        else watermark - lookback // _MICROSECOND
    )
    scanned = filter_loads(scan_start, before and (before - _EPOCH) // _MICROSECOND - 1)
    counts = (
        scanned.groupBy(create_ts)
        .count()
        .select(_epoch_micros(create_ts, ts_type).alias("load"), "count", create_ts)
    )
    pending_loads = materialize(
        counts.join(
            load_log.read(spark, _LOAD_COUNTS_SCHEMA), list(_LOAD_COUNTS_SCHEMA), "anti"
        )
    )
    earliest, latest = pending_loads.agg(F.min("load"), F.max("load")).first()
    if latest is None:
        return
    if watermark is not None and earliest <= watermark:
        late_readings = filter_loads(earliest, watermark).join(
            pending_loads, "create_ts", "semi"
        )
        recompute_hours(table, filter_loads(None, watermark), late_readings, watermark)
    if watermark is None or latest > watermark:
        add_readings(
            table,
            filter_loads(None if watermark is None else watermark + 1, latest),
            latest,
        )
    load_log.append(pending_loads.select(*_LOAD_COUNTS_SCHEMA))


def _epoch_micros(ts: Column, ts_type: str) -> Column:
    """Convert a timestamp to epoch microseconds, treating values without a time zone as UTC.

    Instants are converted directly because session-local time moves backwards when daylight saving ends.
    """
    instant = (
        ts
        if ts_type == "timestamp"
        else F.concat(ts.cast("string"), F.lit("Z")).cast("timestamp")
    )
    return F.unix_micros(instant)


def with_merge_action(hours: DataFrame, since: datetime) -> DataFrame:
    """Add ``merge_action``: whether each hour was kept, updated or inserted by loads at or after ``since``."""
    since_micros = (since - _EPOCH) // _MICROSECOND
    action = (
        F.when(F.col("last_merge") < since_micros, "kept")
        .when(F.col("first_merge") < since_micros, "updated")
        .otherwise("inserted")
    )
    return hours.withColumn("merge_action", action)
