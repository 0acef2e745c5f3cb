"""Classify deviations from the theoretical power curve by cause. The data is unlabelled, so this is rule-based.

=============  ==================  =========================================================================
cause          evidence            rule
=============  ==================  =========================================================================
sensor_fault   impossible_value    Power or wind speed is outside the physically plausible range.
stop           no_output           The turbine produces no power.
curtailment    at_set_point        Power exactly equals a curtailment set point.
sensor_fault   frozen_speed        Wind speed, and the curve derived from it, is stuck at a constant value.
icing          site_wide_loss      A severe shortfall also seen in other readings for the site and hour.
wake           weak_direction      A shortfall in a sector where the turbine consistently underperforms.
curtailment    lone_derating       A severe shortfall not seen across the rest of the site.
sensor_fault   far_above_curve     Power far exceeds what the reported wind speed could produce.
unexplained    large_departure     None of the above, but the deviation is too large to be normal noise.
unexplained    small_departure     None of the above.
=============  ==================  =========================================================================

The first matching rule takes precedence, so every deviation gets exactly one label.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.bands import is_valid_bearing, sector
from gustline.functions.times import (
    HOUR,
    SLOT,
    SLOTS_PER_HOUR,
    day_of,
    epoch_seconds,
    period_start,
)
from gustline.operators.quality import frozen_runs
from gustline.operators.quantiles import compute_group_medians
from gustline.operators.readings import (
    has_point_keys,
    filter_non_null_turbines,
    with_numeric_measures,
)
from gustline.operators.skew import find_hot_keys, lookup
from gustline.signals import (
    CURVE,
    DIRECTION,
    MIN_POWER_KW,
    MAX_SPEED,
    MEASURE_NAMES,
    POWER,
    SPEED,
    USABLE_CURVE_KW,
)
from gustline.workspace import materialize

CAUSES = ("stop", "curtailment", "icing", "wake", "sensor_fault", "unexplained")
WAKE_SECTORS = 36


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the classification rules. Shares are fractions of theoretical power unless named otherwise."""

    departure_share: float = 0.1
    departure_kw: float = 25
    unexplained_kw: float = 150
    deep_share: float = 0.55
    excess_share: float = 1.5
    caps_kw: tuple[float, ...] = (200, 600, 1000)
    least_power_kw: float = MIN_POWER_KW
    greatest_share_of_rating: float = 1.15
    greatest_speed: float = MAX_SPEED
    iced_share_of_readings: float = 0.15
    wake_share_of_usual: float = 0.9
    wake_min_readings: int = 8


def power_ratio(power: Column, curve: Column) -> Column:
    """Return the ratio of actual to theoretical power; null when the curve is below ``USABLE_CURVE_KW``."""
    return F.when(curve >= USABLE_CURVE_KW, power / curve)


def wake_sectors(
    readings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Find the ten-degree sectors where a turbine's median power ratio is well below its median across sectors.

    Stops, curtailment and severe shortfalls are excluded because they reflect weather rather than site layout.
    """
    power = F.col("power")
    direction = F.col("direction")
    ratio = F.col("share")
    turbine_readings_df = filter_non_null_turbines(readings)
    running_df = (
        with_numeric_measures(turbine_readings_df, POWER, CURVE, DIRECTION)
        .withColumn("share", power_ratio(power, F.col("curve")))
        .filter(
            is_valid_bearing(direction)
            & (ratio >= thresholds.deep_share)
            & ~power.isin(*thresholds.caps_kw)
        )
        .select("turbine_id", sector(direction, WAKE_SECTORS).alias("sector"), ratio)
    )
    return (
        compute_group_medians(
            running_df,
            ["turbine_id", "sector"],
            ratio,
            "sector_share",
            find_hot_keys(turbine_readings_df, ["turbine_id"]),
        )
        .select(
            "turbine_id",
            "sector",
            F.col("group_size").alias("reading_count"),
            "sector_share",
        )
        .filter(F.col("reading_count") >= thresholds.wake_min_readings)
        .withColumn(
            "usual_share",
            F.median("sector_share").over(Window.partitionBy("turbine_id")),
        )
        .filter(
            F.col("sector_share")
            < thresholds.wake_share_of_usual * F.col("usual_share")
        )
    )


def label_deviations(
    readings: DataFrame, turbines: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the readings that deviate from the power curve, labelled with a likely ``cause`` and ``evidence``."""
    labelled_df = _with_labels(
        readings, turbines, thresholds, wanted=_deviates_from_curve(thresholds)
    )
    return labelled_df.select(
        "turbine_id", "signal_ts", *MEASURE_NAMES, "shortfall_kw", "label.*"
    )


def losses_by_cause(
    readings: DataFrame, turbines: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute the kWh shortfall against the power curve per turbine and day, broken down by cause.

    Each ten-minute slot counts once, regardless of its reading count. The per-cause losses sum to the shortfall.
    """
    cause = F.coalesce(
        F.when(_deviates_from_curve(thresholds), F.col("label.cause")),
        F.lit("unexplained"),
    )
    shortfall = F.col("shortfall_kw")
    cause_losses = {
        name: F.when(F.col("cause") == name, shortfall).otherwise(0.0)
        for name in CAUSES
    }
    return (
        _with_labels(
            readings,
            turbines,
            thresholds,
            wanted=has_point_keys() & shortfall.isNotNull(),
        )
        .withColumn("cause", cause)
        .groupBy("turbine_id", period_start("signal_ts", SLOT).alias("slot"))
        .agg(
            F.avg(shortfall).alias("shortfall"),
            *(F.avg(loss).alias(name) for name, loss in cause_losses.items()),
        )
        .groupBy("turbine_id", day_of("slot"))
        .agg(
            *(
                (F.sum(name) / SLOTS_PER_HOUR).alias(f"{name}_kwh")
                for name in ("shortfall", *cause_losses)
            )
        )
    )


def _with_labels(
    readings: DataFrame, turbines: DataFrame, thresholds: Thresholds, wanted: Column
) -> DataFrame:
    """Filter readings by the ``wanted`` predicate and add the ``label`` of the first matching rule.

    Pattern detection uses the unfiltered readings. They are scanned and parsed once, into six materialized
    columns that all later steps reuse.
    """
    readings = materialize(
        with_numeric_measures(readings).select(
            "turbine_id", "signal_ts", *MEASURE_NAMES
        )
    )
    direction = F.col("direction")
    registry_df = turbines.select("turbine_id", "site_id", "rated_kw")
    enriched_df = lookup(readings, registry_df, ["turbine_id"], "left").withColumns(
        {
            "shortfall_kw": F.col("curve") - F.col("power"),
            "hour_no": _epoch_hour("signal_ts"),
            "sector": F.when(
                is_valid_bearing(direction), sector(direction, WAKE_SECTORS)
            ),
            # A turbine without a site forms its own group for icing detection.
            "lone_turbine": F.when(F.col("site_id").isNull(), F.col("turbine_id")),
        }
    )
    patterns = {
        "is_frozen": _frozen_speed_hours(readings),
        "is_iced": _iced_hours(enriched_df, thresholds),
        "is_waked": wake_sectors(readings, thresholds).select("turbine_id", "sector"),
    }
    labelled_df = filtered_df = enriched_df.filter(wanted)
    for flag, pattern_df in patterns.items():
        flagged_df = materialize(pattern_df.withColumn(flag, F.lit(True)))
        join_keys = pattern_df.columns
        labelled_df = lookup(
            labelled_df,
            flagged_df,
            join_keys,
            "left",
            sizes=filtered_df.groupBy(*join_keys).count(),
        )
    return labelled_df.withColumn("label", _first_matching_rule(thresholds))


def _deviates_from_curve(thresholds: Thresholds) -> Column:
    return F.abs("shortfall_kw") > F.greatest(
        thresholds.departure_share * F.col("curve"), F.lit(thresholds.departure_kw)
    )


def _epoch_hour(timestamp_col: str) -> Column:
    return F.floor(epoch_seconds(F.col(timestamp_col)) / HOUR.seconds)


def _is_running(thresholds: Thresholds) -> Column:
    return (F.col("power") > 0) & ~F.col("power").isin(*thresholds.caps_kw)


def _is_severe_shortfall(thresholds: Thresholds) -> Column:
    return F.col("power") < thresholds.deep_share * F.col("curve")


def _frozen_speed_hours(readings: DataFrame) -> DataFrame:
    hours = F.explode(
        F.sequence(_epoch_hour("run_start"), _epoch_hour("run_end"))
    ).alias("hour_no")
    runs_df = frozen_runs(readings, [SPEED])
    return runs_df.select(
        "turbine_id", hours, F.col("frozen_value").alias("speed")
    ).distinct()


def _iced_hours(enriched_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    group_keys = ["site_id", "lone_turbine", "hour_no"]
    severe_count = F.count_if(_is_severe_shortfall(thresholds))
    return (
        enriched_df.dropna(subset=["turbine_id", "signal_ts"])
        .filter(
            _is_running(thresholds)
            & (F.col("curve") * (1 - thresholds.deep_share) > thresholds.departure_kw)
        )
        .groupBy(*group_keys)
        .agg(
            (
                (severe_count >= 2)
                & (severe_count >= thresholds.iced_share_of_readings * F.count("*"))
            ).alias("is_iced")
        )
        .filter("is_iced")
        .select(*group_keys)
    )


def _first_matching_rule(thresholds: Thresholds) -> Column:
    power = F.col("power")
    curve = F.col("curve")
    rated_power = F.col("rated_kw")
    is_below_curve = power < curve
    is_large_deviation = F.abs(power - curve) > thresholds.unexplained_kw
    is_out_of_range = (
        (power < thresholds.least_power_kw)
        | (
            (rated_power > 0)
            & (power > thresholds.greatest_share_of_rating * rated_power)
        )
        | ~F.col("speed").between(0, thresholds.greatest_speed)
        | (curve < 0)
    )
    rules = [
        ("sensor_fault", "impossible_value", is_out_of_range),
        ("stop", "no_output", power <= 0),
        (
            "curtailment",
            "at_set_point",
            is_below_curve & power.isin(*thresholds.caps_kw),
        ),
        ("sensor_fault", "frozen_speed", F.col("is_frozen")),
        (
            "icing",
            "site_wide_loss",
            _is_severe_shortfall(thresholds) & F.col("is_iced"),
        ),
        ("wake", "weak_direction", is_below_curve & F.col("is_waked")),
        (
            "curtailment",
            "lone_derating",
            is_large_deviation & _is_severe_shortfall(thresholds),
        ),
        (
            "sensor_fault",
            "far_above_curve",
            is_large_deviation & (power > thresholds.excess_share * curve),
        ),
        ("unexplained", "large_departure", is_large_deviation),
        ("unexplained", "small_departure", F.lit(True)),
    ]
    return F.coalesce(
        *(
            F.when(
                condition,
                F.struct(
                    F.lit(cause).alias("cause"), F.lit(evidence).alias("evidence")
                ),
            )
            for cause, evidence, condition in rules
        )
    )
