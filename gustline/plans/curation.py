"""Curation jobs for the readings table: type casting, deduplication, upserts and backfills."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.columns import exact_column
from gustline.operators import versions
from gustline.operators.messages import (
    normalize_readings,
    resolve_turbine_id,
    with_ingest_time,
)
from gustline.operators.readings import (
    POINT_KEYS,
    filter_by_day,
    has_point_keys,
    to_typed_readings,
)
from gustline.signals import POWER, STORED_MEASURES, WIRE_FIELDS
from gustline.sources.merging import MergeTarget
from gustline.sources.tables import Table, cluster_for_write
from gustline.workspace import materialize

logger = logging.getLogger(__name__)

TYPED_READINGS_SCHEMA = {
    "turbine_id": "bigint",
    "signal_ts": "timestamp_ntz",
    "create_date": "date",
    "create_ts": "timestamp_ntz",
    **dict.fromkeys(STORED_MEASURES, "double"),
    "signal_date": "date",
}


def write_typed(spark: SparkSession, source: Table, target: Table) -> None:
    """Overwrite ``target`` with the readings cast to numeric types, partitioned by ``signal_date``.

    Every operator accepts this table in place of the string-typed one, which avoids parsing.
    """
    target.replace(_partition_typed_by_day(source.read(spark)), "signal_date")


def rewrite_typed_day(
    spark: SparkSession, source: Table, target: Table, day: date
) -> None:
    """Rebuild one date partition of a typed table from the readings, leaving other partitions untouched."""
    target.replace_partitions(
        _partition_typed_by_day(filter_by_day(source.read(spark), day)), "signal_date"
    )
    logger.info("%s now has %d readings", day, read_typed(spark, target, day).count())


def _partition_typed_by_day(readings: DataFrame) -> DataFrame:
    """Cast readings and cluster them by date, shuffling only late arrivals to avoid a small file per task and day.

    An append-only table is stored in ingestion order, so readings ingested on their signal date are already clustered.
    """
    typed_df = to_typed_readings(readings)
    is_on_time = F.col("signal_date").eqNullSafe(F.col("create_date"))
    return typed_df.filter(is_on_time).unionByName(
        cluster_for_write(typed_df.filter(~is_on_time), "signal_date")
    )


def read_typed(spark: SparkSession, table: Table, day: date | None = None) -> DataFrame:
    """Read a typed table, pruning to a single partition if ``day`` is given."""
    readings = table.read(
        spark, None if table.has_data(spark) else TYPED_READINGS_SCHEMA
    )
    # The partition column's type cannot be inferred when every signal_date is null.
    readings = readings.withColumn("signal_date", F.col("signal_date").cast("date"))
    return readings if day is None else filter_by_day(readings, day)


def deduplicate(
    spark: SparkSession, source: Table, target: Table, quarantine: Table
) -> None:
    """Overwrite ``target`` with the latest stored version of each reading.

    Rows with no turbine id or timestamp cannot be deduplicated and are written to ``quarantine``.
    """
    readings = source.read(spark)
    target.replace(versions.latest_versions(readings))
    quarantine.replace(readings.filter(~has_point_keys()))


def current_readings_table(spark: SparkSession, table: Table) -> MergeTarget:
    """Return the merge target that holds the current reading per turbine and timestamp, with its version metadata."""
    schema = {
        "turbine_id": "bigint",
        "signal_ts": "timestamp_ntz",
        "published_ts": "timestamp_ntz",
        "message_id": "bigint",
        "create_ts": "timestamp_ntz",
        **dict.fromkeys(STORED_MEASURES, "string"),
        "merge_action": "string",
        "signal_date": "date",
    }
    return MergeTarget(
        spark, table, schema, POINT_KEYS, "signal_date", versions.current_versions
    )


def upsert_readings(readings: DataFrame, target: Table) -> None:
    """Upsert stored readings into the current readings table, creating it if needed."""
    _merge_versions(
        versions.latest_versions_from_readings(readings), target, arranged=True
    )


def upsert_messages(messages: DataFrame, target: Table) -> None:
    """Upsert new, late and corrected messages into the current readings table.

    The latest version of a reading always takes precedence, so the upsert is idempotent and order-independent.
    """
    _merge_versions(versions.latest_versions_from_messages(messages), target)


def _merge_versions(
    changes_df: DataFrame, target: Table, arranged: bool = False
) -> None:
    current_readings_table(changes_df.sparkSession, target).defer(
        changes_df, arranged=arranged
    )


def backfill(
    export_df: DataFrame, target: Table, turbine_id: int | None = None
) -> DataFrame:
    """Append exported readings that are missing from ``target`` and return the pre-backfill reconciliation report.

    ``export_df`` must have the wire fields, and a ``turbine_id`` column unless all rows come from the given
    ``turbine_id``. Existing points are left unchanged even if they conflict, so the backfill is idempotent.
    """
    readings = target.read(export_df.sparkSession)
    raw_df = export_df.select(
        resolve_turbine_id(export_df, turbine_id), *map(exact_column, WIRE_FIELDS)
    )
    normalized_df = normalize_readings(raw_df).filter(has_point_keys())
    reconciled_df = materialize(versions.reconcile_points(normalized_df, readings))
    missing_df = normalized_df.distinct().join(
        reconciled_df.filter("is_missing"), list(POINT_KEYS), "semi"
    )
    target.append(_align_to_schema(readings, with_ingest_time(missing_df)))
    return versions.build_reconciliation_report(reconciled_df)


def _align_to_schema(target_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Align new readings to the schema of ``target_df``, whether its measures are strings or numeric."""
    if dict(target_df.dtypes)[POWER.stored] != "string":
        readings = to_typed_readings(readings)
    null_columns = {
        name: F.lit(None) for name in target_df.columns if name not in readings.columns
    }
    return readings.withColumns(null_columns).select(
        *(F.col(name).cast(dtype) for name, dtype in target_df.dtypes)
    )
