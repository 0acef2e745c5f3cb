"""Impute frozen or missing wind speeds from the other turbines at the same site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import has_variance
from gustline.functions.times import SLOT, period_start
from gustline.operators.plateaus import find_plateaus
from gustline.operators.readings import has_point_keys, with_numeric_measures
from gustline.operators.skew import lookup
from gustline.signals import MAX_SPEED, SPEED
from gustline.workspace import materialize


def repair_speeds(
    readings: DataFrame,
    turbines: DataFrame,
    frozen_slots: int = 6,
    min_slots: int = 100,
) -> DataFrame:
    """Impute ``repaired_speed`` for each missing or frozen slot where another turbine at the site has a valid speed.

    The reference speed is the mean valid speed of the site's other turbines. It is computed by subtracting the
    turbine's own speed from the site total, which avoids a pairwise self-join. Each turbine's speed is regressed
    on its reference by least squares over its valid slots, of which at least ``min_slots`` are required.
    """
    slots_df = materialize(_aggregate_slot_speeds(readings, turbines, frozen_slots))
    valid_df = slots_df.filter("NOT is_frozen")
    site_aggs = F.sum("speed").alias("total"), F.count("*").alias("sound")
    site_totals_df = materialize(valid_df.groupBy("site_id", "start").agg(*site_aggs))

    speed = F.col("speed")
    speed_sum = F.col("total")
    valid_count = F.col("sound")
    reference_speed = (speed_sum - speed) / (valid_count - 1)
    can_fit = (F.count("*") >= min_slots) & has_variance(
        F.var_pop(reference_speed), F.avg(speed_sum / valid_count)
    )
    slope = F.when(
        can_fit, F.covar_pop(reference_speed, speed) / F.var_pop(reference_speed)
    )
    models_df = materialize(
        valid_df.join(site_totals_df.filter(valid_count > 1), ["site_id", "start"])
        .groupBy("site_id", "turbine_id")
        .agg(
            slope.alias("slope"),
            (F.avg(speed) - slope * F.avg(reference_speed)).alias("intercept"),
        )
        .dropna(subset="slope")
    )
    return (
        lookup(
            site_totals_df,
            models_df,
            ["site_id"],
            sizes=slots_df.groupBy("site_id").count(),
        )
        .join(
            slots_df.select("turbine_id", "start", "is_frozen"),
            ["turbine_id", "start"],
            "left",
        )
        .filter("is_frozen IS NOT FALSE")
        .select(
            "turbine_id",
            F.col("start").alias("slot_start"),
            F.when(F.col("is_frozen"), "frozen").otherwise("missing").alias("reason"),
            (speed_sum / valid_count).alias("reference_speed"),
            (F.col("intercept") + F.col("slope") * speed_sum / valid_count).alias(
                "repaired_speed"
            ),
        )
    )


def _aggregate_slot_speeds(
    readings: DataFrame, turbines: DataFrame, frozen_slots: int
) -> DataFrame:
    """Return the maximum in-range speed per slot for each turbine with a site, flagging long constant runs as frozen."""
    speeds_df = (
        with_numeric_measures(readings.filter(has_point_keys()), SPEED)
        .filter((F.col("speed") >= 0) & (F.col("speed") < MAX_SPEED))
        .groupBy("turbine_id", period_start("signal_ts", SLOT).alias("start"))
        .agg(F.max("speed").alias("speed"))
    )
    slots_df = materialize(
        lookup(
            speeds_df, turbines.select("turbine_id", "site_id").dropna(), ["turbine_id"]
        )
    )
    runs_df = find_plateaus(
        slots_df, "turbine_id", "start", ["speed"], SLOT, frozen_slots
    )
    frozen_df = runs_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    ).select(
        "turbine_id",
        (F.col("start") + F.col("step") * F.lit(SLOT)).alias("start"),
        F.lit(True).alias("is_frozen"),
    )
    return slots_df.join(frozen_df, ["turbine_id", "start"], "left").fillna(
        False, "is_frozen"
    )
