"""Deduplicate and reconcile the versions of a point (one turbine at one timestamp)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.times import timestamp_literal
from gustline.operators.messages import parse_message_readings
from gustline.operators.readings import POINT_KEYS, has_point_keys, parse_measure
from gustline.operators.skew import range_partition_by_keys
from gustline.signals import POWER, STORED_MEASURES

# Version sort columns, in order of precedence. Null sorts lowest, so any message supersedes a stored reading.
_VERSION_ORDER = ("published_ts", "message_id", "create_ts", *STORED_MEASURES)
_DATED_POINT_KEYS = ("signal_date", *POINT_KEYS)


def latest_versions(readings: DataFrame) -> DataFrame:
    """Deduplicate readings to the latest stored row per point, with the original row count in ``copies``.

    Ties on ``create_ts`` are broken by the measure strings, so the result is deterministic. Using an aggregation
    instead of a window reduces a point's duplicates to one row per task before the shuffle.
    """
    return (
        readings.filter(has_point_keys())
        .groupBy(*POINT_KEYS)
        .agg(
            F.max(F.struct("create_ts", *STORED_MEASURES)).alias("latest"),
            F.count("*").alias("copies"),
        )
        .select(
            "turbine_id",
            F.col("signal_ts").cast("date").alias("signal_date"),
            "signal_ts",
            F.col("latest.create_ts").cast("date").alias("create_date"),
            "latest.*",
            "copies",
        )
    )


def latest_versions_from_readings(readings: DataFrame) -> DataFrame:
    """Return the latest version of each point in a readings table, with the schema of ``current_versions``.

    A single shuffle both co-locates each point's versions and clusters the points by date for writing.
    """
    null_columns = {
        "published_ts": F.lit(None).cast("timestamp_ntz"),
        "message_id": F.lit(None).cast("bigint"),
    }
    stored_df = _to_dated_points(readings).select(
        *_DATED_POINT_KEYS, F.col("create_ts").cast("timestamp_ntz"), *STORED_MEASURES
    )
    partitioned_df = range_partition_by_keys(
        stored_df,
        _DATED_POINT_KEYS,
        lambda hot_df: latest_versions(hot_df).select(*stored_df.columns),
    )
    return _select_latest_versions(partitioned_df.withColumns(null_columns))


def latest_versions_from_messages(messages: DataFrame) -> DataFrame:
    """Return the latest published version of each point, with the schema of ``current_versions``."""
    return current_versions(
        parse_message_readings(messages).withColumn(
            "create_ts", F.lit(None).cast("timestamp_ntz")
        )
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each point, taking all four measures from that version.

    ``merge_action`` records the point's source: ``kept`` for stored readings only, ``inserted`` for
    messages only, ``updated`` for both. The operation is idempotent and order-independent, so the result
    can be merged again with additional versions.
    """
    return _select_latest_versions(_to_dated_points(versions))


def _to_dated_points(versions: DataFrame) -> DataFrame:
    return versions.filter(has_point_keys()).withColumn(
        "signal_date", F.col("signal_ts").cast("date")
    )


def _select_latest_versions(dated_df: DataFrame) -> DataFrame:
    merge_action = (
        F.when(F.col("newest.message_id").isNull(), "kept")
        .when(F.col("stored_at").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        dated_df.groupBy(*_DATED_POINT_KEYS)
        .agg(
            F.max(F.struct(*_VERSION_ORDER)).alias("newest"),
            F.max("create_ts").alias("stored_at"),
        )
        .select(
            *POINT_KEYS,
            "newest.*",
            merge_action.alias("merge_action"),
            "signal_date",
            "stored_at"
        )
        .withColumn("create_ts", F.col("stored_at"))
        .drop("stored_at")
    )


def reconcile_points(export_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare each point in ``export_df`` with ``readings`` and return ``is_missing`` and ``is_conflicting`` flags.

    A point conflicts if both sides have power values for it and none of them match. The sides are unioned
    and aggregated, since a join would produce the Cartesian product of each point's versions.
    """

    def tag_source(df: DataFrame, is_export: bool) -> DataFrame:
        power = parse_measure(df, POWER).alias("power")
        flags = [
            F.lit(is_export).alias("exported"),
            F.lit(not is_export).alias("stored"),
        ]
        return df.filter(has_point_keys()).select(*POINT_KEYS, power, *flags)

    in_export = F.col("exported")
    in_store = F.col("stored")
    has_power = F.col("power").isNotNull()
    has_matching_power = F.bool_or(in_export & in_store & has_power)
    return (
        tag_source(export_df, True)
        .unionByName(tag_source(_filter_to_export_days(readings, export_df), False))
        .groupBy(*POINT_KEYS, "power")
        .agg(
            F.bool_or(in_export).alias("exported"), F.bool_or(in_store).alias("stored")
        )
        .groupBy(*POINT_KEYS)
        .agg(
            F.bool_or(in_export).alias("is_exported"),
            (~F.bool_or(in_store)).alias("is_missing"),
            (
                F.bool_or(in_export & has_power)
                & F.bool_or(in_store & has_power)
                & ~has_matching_power
            ).alias("is_conflicting"),
        )
        .filter("is_exported")
        .drop("is_exported")
    )


def _filter_to_export_days(readings: DataFrame, export_df: DataFrame) -> DataFrame:
    """Filter readings to the export's dates and time range. The range predicate enables file skipping."""
    signal_ts = F.col("signal_ts")
    epoch_day = F.unix_date(signal_ts.cast("date"))
    min_ts, max_ts, export_days = export_df.agg(
        F.min(signal_ts), F.max(signal_ts), F.collect_set(epoch_day)
    ).first()
    return readings.filter(
        signal_ts.between(timestamp_literal(min_ts), timestamp_literal(max_ts))
        & epoch_day.isin(export_days)
        if export_days
        else F.lit(False)
    )


def build_reconciliation_report(reconciled_df: DataFrame) -> DataFrame:
    """Count exported, missing and conflicting points per turbine and day."""
    return reconciled_df.groupBy(
        "turbine_id", F.col("signal_ts").cast("date").alias("signal_day")
    ).agg(
        F.count("*").alias("exported_points"),
        F.count_if("is_missing").alias("missing_points"),
        F.count_if("is_conflicting").alias("conflicting_points"),
    )
