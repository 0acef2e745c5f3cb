"""Data quality operators for the completeness, timeliness and validity of stored readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.columns import evaluate_once
from gustline.functions.times import (
    HOUR,
    SLOT,
    SLOTS_PER_DAY,
    day_of,
    period_start,
    seconds_between,
    whole_seconds_between,
)
from gustline.operators.plateaus import find_plateaus
from gustline.operators.quantiles import find_cumulative_threshold, nearest_rank
from gustline.operators.readings import (
    POINT_KEYS,
    has_point_keys,
    parse_measure,
    compute_period_means,
    unpivot_measures,
    with_numeric_measures,
)
from gustline.operators.sequences import find_gaps, with_lookback_columns
from gustline.signals import DIRECTION, MEASURES, POWER, SPEED, Measure
from gustline.workspace import materialize

_DELAY_PERCENTILES = {"median_delay": 50, "p99_delay": 99, "max_delay": 100}
_SLOTS_PER_WORD = 48


def profile_signals(readings: DataFrame) -> DataFrame:
    """Count null, unparseable and numeric values per turbine and measure, and report the numeric min and max."""

    def build_profile(measure: Measure) -> Column:
        non_null_count = F.count(measure.stored)
        numeric_count = F.count(measure.name)
        return F.struct(
            (F.count("*") - non_null_count).alias("null_count"),
            (non_null_count - numeric_count).alias("junk_count"),
            numeric_count.alias("number_count"),
            F.min(measure.name).alias("min_value"),
            F.max(measure.name).alias("max_value"),
        )

    return (
        with_numeric_measures(readings)
        .groupBy("turbine_id")
        .agg(*(build_profile(measure).alias(measure.name) for measure in MEASURES))
        .select("turbine_id", unpivot_measures(MEASURES))
        .select("turbine_id", "measure_name", "value.*")
    )


def summarize_ingest_delays(
    readings: DataFrame, late_after: timedelta = HOUR
) -> DataFrame:
    """Summarize the delay in seconds from event time to ingestion time per load date, with exact percentiles.

    Readings with a missing or future timestamp are counted but excluded from the percentiles.
    """
    delay = F.col("delay")
    ingested_at = F.col("create_ts").cast("timestamp_ntz")
    delays = readings.select(
        "create_date",
        evaluate_once(delay=seconds_between(F.col("signal_ts"), ingested_at)),
    )
    count_filters = {
        "reading_count": F.lit(True),
        "untimed_count": delay.isNull(),
        "future_count": delay < 0,
        "late_count": delay > late_after.total_seconds(),
    }
    # Readings excluded from the percentiles get the sentinel value -1, so one search also yields the counts.
    percentiles = find_cumulative_threshold(
        delays.withColumn("value", F.when(delay >= 0, delay).otherwise(-1.0)),
        ["create_date"],
        {
            name: F.when(condition, 1).otherwise(0)
            for name, condition in {**count_filters, "ranked": delay >= 0}.items()
        },
        reached=F.col("ranked") >= nearest_rank(F.col("total_ranked"), F.col("target")),
        targets=list(_DELAY_PERCENTILES.values()),
    )
    return percentiles.groupBy("create_date").agg(
        *(F.max(f"total_{name}").alias(name) for name in count_filters),
        *(
            F.max(
                F.when(
                    (F.col("target") == percent) & (F.col("value") >= 0), F.col("value")
                )
            ).alias(name)
            for name, percent in _DELAY_PERCENTILES.items()
        ),
    )


def daily_completeness(readings: DataFrame) -> DataFrame:
    """Compute each turbine's coverage of ten-minute slots for every day on which any turbine reported."""
    midnight = F.col("signal_ts").cast("date").cast("timestamp_ntz")
    slot = F.col("slot")
    # Encode each day's slots as a bitmap of three integers to avoid the shuffle of a distinct count.
    slot_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), slot % _SLOTS_PER_WORD
    )
    bit_counts = [
        F.bit_count(
            F.bit_or(
                F.when(
                    (slot >= offset) & (slot < offset + _SLOTS_PER_WORD), slot_mask
                ).otherwise(0)
            )
        )
        for offset in range(0, SLOTS_PER_DAY, _SLOTS_PER_WORD)
    ]
    daily_counts = materialize(
        readings.filter(has_point_keys())
        .withColumn(
            "slot",
            (whole_seconds_between(midnight, F.col("signal_ts")) / SLOT.seconds).cast(
                "int"
            ),
        )
        .groupBy("turbine_id", day_of("signal_ts"))
        .agg(F.count("*").alias("reading_count"), sum(bit_counts).alias("filled_slots"))
    )
    calendar = daily_counts.agg(F.collect_set("signal_day")).scalar()
    return (
        daily_counts.select("turbine_id")
        .distinct()
        .withColumn("calendar", calendar)
        .select("turbine_id", F.explode("calendar").alias("signal_day"))
        .join(daily_counts, ["turbine_id", "signal_day"], "left")
        .fillna(0, ["reading_count", "filled_slots"])
        .withColumn("completeness", F.col("filled_slots") / SLOTS_PER_DAY)
    )


def reading_gaps(readings: DataFrame, longer_than: timedelta = SLOT) -> DataFrame:
    """Find gaps between each turbine's consecutive timestamps that exceed ``longer_than``."""
    # Such a gap cannot fit within a period of that length, so only each period's min and max timestamps are needed.
    intervals = (
        readings.filter(has_point_keys())
        .groupBy("turbine_id", period_start("signal_ts", longer_than).alias("period"))
        .agg(F.min("signal_ts").alias("start"), F.max("signal_ts").alias("end"))
    )
    gaps = find_gaps(intervals, ["turbine_id"], longer_than)
    return gaps.withColumn(
        "gap_seconds", whole_seconds_between(F.col("gap_start"), F.col("gap_end"))
    )


def fill_short_gaps(readings: DataFrame, max_missing_slots: int = 5) -> DataFrame:
    """Resample each turbine's power to ten-minute slots, filling short gaps by linear interpolation in time."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        steps = (
            whole_seconds_between(F.lag("start").over(window), F.col("start"))
            / SLOT.seconds
        )
        return {"steps": steps, "previous_power": F.lag("power").over(window)}

    lookback = (max_missing_slots + 1) * SLOT
    slots = with_lookback_columns(
        compute_period_means(readings, SLOT, POWER),
        ["turbine_id"],
        "start",
        lookback,
        build_lag_columns,
    )
    steps = F.col("steps")
    slots_back = F.col("slots_back")
    power = F.col("power")
    slots_to_fill = (
        F.when(steps <= max_missing_slots + 1, steps - 1).otherwise(0).cast("int")
    )
    interpolated = power + (F.col("previous_power") - power) * slots_back / steps
    return slots.withColumn(
        "slots_back", F.explode(F.sequence(F.lit(0), slots_to_fill))
    ).select(
        "turbine_id",
        (F.col("start") - slots_back * F.lit(SLOT)).alias("slot_start"),
        F.when(slots_back > 0, interpolated).otherwise(power).alias("power"),
        (slots_back > 0).alias("is_filled"),
    )


def frozen_runs(
    readings: DataFrame,
    measures: Sequence[Measure] = (SPEED, DIRECTION),
    min_points: int = 6,
) -> DataFrame:
    """Find runs in which a sensor reported a constant value at timestamps no more than ten minutes apart.

    Duplicate timestamps use the maximum value.
    """
    # Unlike ``with_numeric_measures``, a plain projection lets hot key detection skip parsing.
    unparsed = [measure for measure in measures if measure.name not in readings.columns]
    numeric_df = readings.withColumns(
        {measure.name: parse_measure(readings, measure) for measure in unparsed}
    )
    names = [measure.name for measure in measures]
    # Use short time blocks because there can be many timestamps per slot.
    runs = find_plateaus(
        numeric_df.filter(has_point_keys()),
        *POINT_KEYS,
        names,
        SLOT,
        min_points,
        block_hours=8,
    )
    return runs.select(
        "turbine_id",
        F.col("name").alias("measure_name"),
        F.col("start").alias("run_start"),
        F.col("end").alias("run_end"),
        F.col("length").alias("point_count"),
        F.col("value").alias("frozen_value"),
    )
