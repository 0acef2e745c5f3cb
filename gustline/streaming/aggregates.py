"""Streaming jobs that maintain aggregate tables. Each message is counted exactly once, however late it arrives."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.bands import band
from gustline.functions.times import SLOT, period_start
from gustline.operators.readings import (
    filter_numeric_measures,
    has_point_keys,
    with_numeric_measures,
)
from gustline.operators.skew import lookup
from gustline.signals import MEASURE_NAMES, POWER, STORED_MEASURES
from gustline.sources.merging import MergeTarget
from gustline.sources.running_hours import add_readings, running_hourly_table
from gustline.sources.tables import Table
from gustline.sources.topics import Topic
from gustline.streaming.runs import BatchLog, StreamRun, read_readings_stream
from gustline.workspace import cached

TURBINE_BUCKETS = 8
LATE_COUNTS_SCHEMA = {"site_id": "bigint", "late_count": "bigint", "batch_id": "bigint"}


def turbine_bucket() -> Column:
    """Return the hash bucket used to partition tables with one row per turbine."""
    return F.pmod(F.hash("turbine_id"), F.lit(TURBINE_BUCKETS)).alias("turbine_bucket")


def start_upserts(
    changes: DataFrame, target: MergeTarget, run: StreamRun
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into ``target`` on each micro-batch."""
    return run.store_batches(
        changes, lambda batch_df, _: target.merge(batch_df), owns=[target.table]
    )


def start_hourly_status(
    spark: SparkSession, topic: Topic, table: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain a ``running_hourly_table`` by adding each micro-batch's totals to the affected hours."""
    target = running_hourly_table(spark, table)
    readings = read_readings_stream(spark, topic).filter(has_point_keys())
    return run.store_batches(
        readings.select("turbine_id", "signal_date", "signal_ts", *STORED_MEASURES),
        lambda batch_df, batch_id: add_readings(target, batch_df, batch_id),
        owns=[table],
    )


def daily_counts_table(spark: SparkSession, table: Table) -> MergeTarget:
    """Return the merge target for ``start_daily_counts``. It has one row per day, so it is partitioned by year."""
    schema = {
        "signal_date": "date",
        "message_count": "bigint",
        "distinct_signal_ts_count": "bigint",
        "year": "int",
    }
    return MergeTarget(spark, table, schema, ("signal_date",), "year")


def start_daily_counts(
    spark: SparkSession, topic: Topic, table: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain the message count and exact distinct timestamp count for each day.

    Payload timestamps have minute precision, so the state for a day holds at most 1,440 timestamps.
    """
    counts = (
        read_readings_stream(spark, topic)
        .groupBy("signal_date")
        .agg(
            F.count("*").alias("message_count"),
            F.size(F.collect_set("signal_ts"))
            .cast("bigint")
            .alias("distinct_signal_ts_count"),
        )
        .withColumn("year", F.year("signal_date"))
    )
    return start_upserts(counts, daily_counts_table(spark, table), run)


def latest_state_table(spark: SparkSession, table: Table) -> MergeTarget:
    """Return the merge target for ``start_latest_state``, with one row per turbine."""
    schema = {
        "turbine_id": "bigint",
        "message_id": "bigint",
        "signal_ts": "timestamp_ntz",
        **dict.fromkeys(MEASURE_NAMES, "double"),
        "generation_indicator": "string",
        "turbine_bucket": "int",
    }
    return MergeTarget(spark, table, schema, ("turbine_id",), "turbine_bucket")


def start_latest_state(
    spark: SparkSession, topic: Topic, table: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain the latest reading and its power band for each turbine.

    Readings timestamped after their publish time are ignored; one future-dated reading would otherwise mask
    all subsequent ones.
    """
    target = latest_state_table(spark, table)
    is_valid = has_point_keys() & (F.col("signal_ts") <= F.col("published_ts"))
    latest_readings = (
        with_numeric_measures(read_readings_stream(spark, topic).filter(is_valid))
        .groupBy("turbine_id")
        .agg(
            F.max(
                F.struct("signal_ts", "published_ts", "message_id", *MEASURE_NAMES)
            ).alias("latest")
        )
        .select("turbine_id", "latest.*", turbine_bucket())
        .withColumn("generation_indicator", band(F.col("power")))
    )
    return start_upserts(latest_readings.select(*target.schema), target, run)


def site_output_table(spark: SparkSession, table: Table) -> MergeTarget:
    """Return the merge target for ``start_site_output``. Each window stores running totals for incremental updates."""
    schema = {
        "site_id": "bigint",
        "window_start": "timestamp_ntz",
        "reading_count": "bigint",
        "power_sum": "double",
        "max_power": "double",
        "mean_power": "double",
        "window_day": "date",
    }
    return MergeTarget(spark, table, schema, ("site_id", "window_start"), "window_day")


def start_site_output(
    spark: SparkSession,
    topic: Topic,
    turbines: Table,
    windows: Table,
    late_counts: Table,
    run: StreamRun,
    max_delay: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Maintain each site's mean and peak power over one-hour windows that slide every ten minutes.

    Lateness is measured per message, from ``signal_ts`` to ``published_ts``. Messages delayed by more than
    ``max_delay`` are excluded from the windows and counted per site and micro-batch in ``late_counts``.
    The ``turbines`` lookup table is reloaded for every micro-batch, so new turbines need no restart.
    """
    target = site_output_table(spark, windows)
    late_log = BatchLog(late_counts, ["site_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        site_lookup = turbines.read(spark).select("turbine_id", "site_id").dropna()
        slot_totals = (
            lookup(batch_df, site_lookup, ["turbine_id"])
            .groupBy(
                "site_id", "is_late", period_start("signal_ts", SLOT).alias("slot")
            )
            .agg(
                F.count("*").alias("reading_count"),
                F.sum("power").alias("power_sum"),
                F.max("power").alias("max_power"),
            )
        )
        with cached(slot_totals) as slots:
            late_totals = (
                slots.filter("is_late")
                .groupBy("site_id")
                .agg(F.sum("reading_count").alias("late_count"))
            )
            late_log.append(
                late_totals.withColumn("create_date", F.current_date()), batch_id
            )
            # Expand pre-aggregated slots, rather than individual messages, into their six overlapping windows.
            window_start = F.window("slot", "1 hour", "10 minutes")["start"]
            changes = _aggregate_window_totals(
                slots.filter(~F.col("is_late")).withColumn("window_start", window_start)
            )
            target.merge(changes, _aggregate_window_totals, batch_id)

    delay = F.col("published_ts") - F.col("signal_ts")
    readings = filter_numeric_measures(
        read_readings_stream(spark, topic).filter(
            has_point_keys() & (delay >= timedelta(0))
        ),
        POWER,
    )
    stream = readings.select(
        "turbine_id", "signal_ts", "power", (delay > max_delay).alias("is_late")
    )
    return run.store_batches(stream, process_batch, owns=[windows, late_counts])


def _aggregate_window_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("site_id", "window_start").agg(
        F.sum("reading_count").alias("reading_count"),
        F.sum("power_sum").alias("power_sum"),
        F.max("max_power").alias("max_power"),
        (F.sum("power_sum") / F.sum("reading_count")).alias("mean_power"),
        F.col("window_start").cast("date").alias("window_day"),
    )
