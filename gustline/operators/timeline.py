"""Time series metrics for each turbine's power output."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.bands import BAND_LABELS, band
from gustline.functions.times import HOUR, SLOT, SLOTS_PER_HOUR, day_of, period_start
from gustline.operators.readings import (
    has_point_keys,
    compute_period_means,
    with_numeric_measures,
)
from gustline.operators.sequences import (
    find_runs,
    with_lookback_columns,
    with_previous_value,
)
from gustline.signals import CURVE, POWER, USABLE_CURVE_KW


def _is_down(usable_kw: float) -> Column:
    return (F.col("power") <= 0) & (F.col("curve") >= usable_kw)


def daily_availability(
    readings: DataFrame, usable_kw: float = USABLE_CURVE_KW
) -> DataFrame:
    """Compute availability in usable wind per turbine and day, by time and by theoretical energy.

    Downtime in strong wind lowers energy availability more than time availability. Both are null on a calm day.
    """
    is_usable = F.col("curve") >= usable_kw
    is_down = _is_down(usable_kw)
    curve = F.col("curve")
    lost_energy_ratio = F.try_divide(
        F.sum(F.when(is_down, curve).otherwise(0.0)), F.sum(F.when(is_usable, curve))
    )
    return (
        compute_period_means(readings, SLOT, POWER, CURVE)
        .groupBy("turbine_id", day_of("start"))
        .agg(
            F.count_if(is_usable).alias("usable_slots"),
            F.count_if(is_down).alias("down_slots"),
            (1 - F.try_divide(F.count_if(is_down), F.count_if(is_usable))).alias(
                "time_availability"
            ),
            (1 - lost_energy_ratio).alias("energy_availability"),
        )
    )


def find_downtime_episodes(
    readings: DataFrame, usable_kw: float = USABLE_CURVE_KW
) -> DataFrame:
    """Find runs of consecutive slots in which a turbine produced no power in usable wind, with the energy lost."""
    down_slots_df = (
        compute_period_means(readings, SLOT, POWER, CURVE)
        .filter(_is_down(usable_kw))
        .withColumns(
            {"end": F.col("start") + SLOT, "lost_kw": F.col("curve") - F.col("power")}
        )
    )
    return find_runs(down_slots_df, ["turbine_id"], totals=["lost_kw"]).select(
        "turbine_id",
        F.col("start").alias("episode_start"),
        F.col("end").alias("episode_end"),
        F.col("length").alias("slot_count"),
        (F.col("lost_kw") / SLOTS_PER_HOUR).alias("lost_kwh"),
    )


def power_ramps(readings: DataFrame) -> DataFrame:
    """Compute statistics per turbine and day on the change in mean power between consecutive slots."""
    slots_df = with_previous_value(
        compute_period_means(readings, SLOT, POWER),
        ["turbine_id"],
        "start",
        SLOT,
        "power",
    )
    ramp = F.col("power") - F.col("previous_power")
    return (
        slots_df.dropna(subset=["previous_power"])
        .groupBy("turbine_id", day_of("start"))
        .agg(
            F.count("*").alias("ramp_count"),
            F.max(ramp).alias("max_ramp_kw"),
            F.min(ramp).alias("min_ramp_kw"),
            F.avg(F.abs(ramp)).alias("mean_abs_ramp_kw"),
        )
    )


def _hourly_power_totals(readings: DataFrame) -> DataFrame:
    """Aggregate power for every turbine-hour with readings, even if all of its power values are null."""
    return (
        with_numeric_measures(readings.filter(has_point_keys()), POWER)
        .groupBy("turbine_id", period_start("signal_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("power").alias("values"),
            F.sum("power").alias("total"),
            F.max("power").alias("peak"),
        )
    )


def rolling_power(readings: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute mean and peak power for each turbine-hour over the trailing ``window_hours`` clock hours."""
    lookback = (window_hours - 1) * HOUR

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(-int(lookback.total_seconds()), Window.currentRow)
        return {
            "power_count": F.sum("values").over(frame),
            "power_sum": F.sum("total").over(frame),
            "max_power": F.max("peak").over(frame),
        }

    rolling_df = with_lookback_columns(
        _hourly_power_totals(readings),
        ["turbine_id"],
        "hour_start",
        lookback,
        build_rolling_columns,
    )
    mean_power = F.try_divide("power_sum", "power_count").alias("mean_power")
    return rolling_df.select(
        "turbine_id", "hour_start", "power_count", mean_power, "max_power"
    )


def _hourly_status(readings: DataFrame) -> DataFrame:
    return compute_period_means(readings, HOUR, POWER).select(
        "turbine_id", "start", band(F.col("power")).alias("status")
    )


def find_status_intervals(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive hours with the same generation status. An hour with no power values ends a run."""
    hourly_df = _hourly_status(readings).withColumn("end", F.col("start") + HOUR)
    return find_runs(hourly_df, ["turbine_id"], same=["status"]).select(
        "turbine_id",
        F.col("start").alias("spell_start"),
        F.col("end").alias("spell_end"),
        F.col("status").alias("generation_status"),
        F.col("length").alias("hour_count"),
    )


def status_transitions(readings: DataFrame) -> DataFrame:
    """Compute the counts and probabilities of hour-to-hour generation status transitions."""
    counts_df = (
        with_previous_value(
            _hourly_status(readings), ["turbine_id"], "start", HOUR, "status"
        )
        .dropna(subset=["previous_status"])
        .groupBy(
            F.col("previous_status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(F.count("*").alias("transition_count"))
    )
    from_status_total = F.sum("transition_count").over(
        Window.partitionBy("from_status")
    )
    return counts_df.withColumn(
        "probability", F.col("transition_count") / from_status_total
    )


def daily_status_hours(readings: DataFrame) -> DataFrame:
    """Count hours per turbine, day and status, and the hours that are Exceptional only because power is missing."""
    status = band(F.try_divide("total", "values"))
    return (
        _hourly_power_totals(readings)
        .groupBy("turbine_id", day_of("hour_start"))
        .agg(
            *(
                F.count_if(status == label).cast("int").alias(f"{label.lower()}_hours")
                for label in BAND_LABELS
            ),
            F.count_if(F.col("values") == 0).cast("int").alias("unmeasured_hours"),
        )
    )
