"""Streaming jobs that raise alerts and update them when late messages arrive.

An alert table also holds candidates that are still being tracked; ``is_alert`` marks the actual alerts. Rows
superseded by later messages are soft-deleted with the ``retracted`` flag, so consumers can see the retraction.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.columns import any_of
from gustline.functions.times import HOUR, timestamp_literal, period_start
from gustline.operators.readings import (
    POINT_KEYS,
    has_point_keys,
    with_numeric_measures,
)
from gustline.operators.sequences import find_runs, fuse_spans
from gustline.operators.skew import broadcast_if_small
from gustline.signals import CURVE, POWER, USABLE_CURVE_KW
from gustline.sources.merging import MergeTarget
from gustline.sources.tables import Table
from gustline.sources.topics import Topic
from gustline.streaming.runs import StreamRun, read_readings_stream
from gustline.workspace import cached

_FLAGS = {"is_alert": "boolean", "retracted": "boolean"}
_WEAK_POINTS = {
    "turbine_id": "bigint",
    "signal_ts": "timestamp_ntz",
    "batch_id": "bigint",
    "signal_date": "date",
}


def current_alerts(alerts: MergeTarget) -> DataFrame:
    """Return the alerts that have not been retracted, without the flag and partition columns."""
    return (
        _read_active_alerts(alerts)
        .filter("is_alert")
        .drop("is_alert", alerts.partition_by)
    )


def _read_active_alerts(alerts: MergeTarget) -> DataFrame:
    return alerts.read().filter(~F.col("retracted")).drop("retracted")


def _diff_alerts(
    before: DataFrame, after: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Return the new or changed rows of ``after``, plus retractions for keys found only in ``before``."""
    details = F.struct(*(name for name in after.columns if name not in keys))
    old, new = F.col("old"), F.col("new")
    return (
        before.select(*keys, details.alias("old"))
        .unionByName(
            after.select(*keys, details.alias("new")), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .filter(~old.eqNullSafe(new))
        .select(
            *keys,
            F.coalesce(new, old).alias("details"),
            new.isNull().alias("retracted")
        )
        .select(*keys, "details.*", "retracted")
    )


def underperformance_table(spark: SparkSession, table: Table) -> MergeTarget:
    """Return the episode table, partitioned by end date so that recent messages scan only recent partitions."""
    episode_schema = {
        "turbine_id": "bigint",
        "first_ts": "timestamp_ntz",
        "last_ts": "timestamp_ntz",
        "weak_count": "bigint",
    }
    schema = {**episode_schema, **_FLAGS, "last_day": "date"}
    return MergeTarget(
        spark, table, schema, ("turbine_id", "first_ts", "last_day"), "last_day"
    )


def start_underperformance_alerts(
    spark: SparkSession,
    topic: Topic,
    table: Table,
    run: StreamRun,
    max_gap: timedelta = timedelta(minutes=20),
    min_points: int = 3,
) -> StreamingQuery:
    """Raise one alert per episode in which a turbine produces less than half its power curve value in usable wind.

    Underperforming points at most ``max_gap`` apart form an episode, which becomes an alert at ``min_points``
    points. Each point is stored with the id of the first micro-batch that contained it, so duplicates are
    ignored and only new points are merged with the existing episodes in range.
    """
    point_state = MergeTarget(
        spark, run.state_table("weak_points"), _WEAK_POINTS, POINT_KEYS, "signal_date"
    )
    episodes = underperformance_table(spark, table)
    column_mapping = {"start": "first_ts", "end": "last_ts", "length": "weak_count"}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if episodes.recover() == batch_id:
            return
        with cached(batch_df.distinct()) as batch_points:
            if batch_points.isEmpty():
                return
            point_state.append_new(
                batch_points.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )
            new_points = point_state.read_near(batch_points).filter(
                F.col("batch_id") == batch_id
            )
        point_spans = new_points.select(
            "turbine_id",
            F.col("signal_ts").alias("start"),
            F.col("signal_ts").alias("end"),
        )
        existing_df = find_episodes_near_points(
            _read_active_alerts(episodes), new_points, max_gap
        )
        existing_spans = existing_df.select(
            "turbine_id",
            *(F.col(name).alias(alias) for alias, name in column_mapping.items())
        )
        spans = find_runs(point_spans, ["turbine_id"], max_gap).unionByName(
            existing_spans
        )
        updated_df = (
            fuse_spans(spans, ["turbine_id"], max_gap, ["length"])
            .withColumnsRenamed(column_mapping)
            .withColumns(
                {
                    "is_alert": F.col("weak_count") >= min_points,
                    "last_day": F.col("last_ts").cast("date"),
                }
            )
        )
        episodes.defer(_diff_alerts(existing_df, updated_df, episodes.keys), batch_id)

    readings = with_numeric_measures(
        read_readings_stream(spark, topic).filter(has_point_keys()), POWER, CURVE
    )
    is_underperforming = (F.col("curve") >= USABLE_CURVE_KW) & (
        F.col("power") < F.col("curve") / 2
    )
    return run.store_batches(
        readings.filter(is_underperforming).select(*POINT_KEYS, "signal_date"),
        process_batch,
        owns=[table],
    )


def find_episodes_near_points(
    episodes: DataFrame, points: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the episodes within ``max_gap`` of any day on which the same turbine has a row in ``points``."""
    first_ts = F.col("first_ts")
    signal_date = F.col("signal_date")

    def is_near_day(date_str: str) -> Column:
        midnight = F.lit(date_str).cast("timestamp_ntz")
        return (F.col("last_day") >= (midnight - max_gap).cast("date")) & (
            first_ts < midnight + (max_gap + 24 * HOUR)
        )

    turbine_days = points.select("turbine_id", signal_date).distinct()
    date_filter = any_of(
        [
            is_near_day(date_str)
            for (date_str,) in turbine_days.select(signal_date.cast("string"))
            .distinct()
            .collect()
        ]
    )
    date_range = F.sequence(
        (first_ts - max_gap).cast("date"), (F.col("last_ts") + max_gap).cast("date")
    )
    episode_days = episodes.filter(date_filter).withColumn(
        "signal_date", F.explode(date_range)
    )
    return (
        episode_days.join(
            broadcast_if_small(turbine_days), turbine_days.columns, "semi"
        )
        .select(*episodes.columns)
        .distinct()
    )


def silence_table(spark: SparkSession, table: Table) -> MergeTarget:
    """Return the table of silence intervals, partitioned by end date. Ongoing intervals are in the null partition."""
    silence_schema = {
        "turbine_id": "bigint",
        "last_heard": "timestamp_ntz",
        "resumed_ts": "timestamp_ntz",
    }
    schema = {**silence_schema, **_FLAGS, "resumed_day": "date"}
    return MergeTarget(
        spark, table, schema, ("turbine_id", "resumed_ts"), "resumed_day"
    )


def start_silence_alerts(
    spark: SparkSession,
    topic: Topic,
    table: Table,
    run: StreamRun,
    longer_than: timedelta = HOUR,
) -> StreamingQuery:
    """Alert when a turbine sends no messages for more than ``longer_than``, and set ``resumed_ts`` when it resumes.

    The latest ``published_ts`` of any message serves as the current time. Besides the alerts, the table holds two
    open-ended silence intervals per turbine, before its first message and after its last. Each message splits
    the interval that contains it, so the result does not depend on arrival order.
    """
    silences = silence_table(spark, table)
    last_heard = F.col("last_heard")
    resumed_ts = F.col("resumed_ts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if silences.recover() == batch_id:
            return
        periods = batch_df.groupBy(
            "turbine_id", period_start("published_ts", longer_than).alias("period")
        )
        spans = periods.agg(
            F.min("published_ts").alias("start"), F.max("published_ts").alias("end")
        ).drop("period")
        with cached(spans) as activity_spans:
            min_ts, max_ts = activity_spans.agg(F.min("start"), F.max("end")).first()
            if min_ts is None:
                return
            resumed_day = F.col("resumed_day")
            existing_df = _read_active_alerts(silences).filter(
                resumed_day.isNull()
                | (resumed_day >= timestamp_literal(min_ts).cast("date"))
            )
            as_of_ts = timestamp_literal(
                max(max_ts, existing_df.agg(F.max(last_heard)).first()[0] or max_ts)
            )
            exceeds_threshold = (
                F.coalesce(resumed_ts, as_of_ts) > last_heard + longer_than
            )
            updated_df = (
                _split_silences(existing_df, activity_spans)
                .filter(exceeds_threshold | last_heard.isNull() | resumed_ts.isNull())
                .withColumn(
                    "is_alert",
                    F.col("turbine_id").isNotNull()
                    & last_heard.isNotNull()
                    & exceeds_threshold,
                )
                .withColumn("resumed_day", resumed_ts.cast("date"))
            )
            silences.merge(
                _diff_alerts(existing_df, updated_df, silences.keys), position=batch_id
            )

    return run.store_batches(
        topic.subscribe(spark).select("turbine_id", "published_ts"),
        process_batch,
        owns=[table],
    )


def _split_silences(silences: DataFrame, activity_spans: DataFrame) -> DataFrame:
    """Subtract each turbine's ``activity_spans`` (``start`` to ``end``) from its silence intervals."""
    silence_window = Window.partitionBy("turbine_id").orderBy(
        F.col("resumed_ts").asc_nulls_last()
    )
    existing_spans = silences.select(
        "turbine_id",
        F.lag("resumed_ts").over(silence_window).alias("start"),
        F.col("last_heard").alias("end"),
    ).dropna(subset=["end"])

    span_window = Window.partitionBy("turbine_id").orderBy(
        F.col("start").asc_nulls_first(), "end"
    )
    cumulative_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    null_ts = F.lit(None).cast("timestamp_ntz")
    is_first = (F.row_number().over(span_window) == 1) & F.col("start").isNotNull()
    gap_before = F.when(
        is_first,
        F.struct(null_ts.alias("last_heard"), F.col("start").alias("resumed_ts")),
    )
    gap_after = F.struct(
        F.max("end").over(cumulative_window).alias("last_heard"),
        F.lead("start").over(span_window).alias("resumed_ts"),
    )
    return (
        activity_spans.unionByName(existing_spans)
        .select("turbine_id", F.array(gap_before, gap_after).alias("around"))
        .select("turbine_id", F.inline(F.array_compact("around")))
    )
