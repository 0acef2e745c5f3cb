"""Energy production by turbine, site and fleet, compared with the theoretical power curve and with peers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.times import HOUR, SLOT, SLOTS_PER_HOUR, day_of
from gustline.operators.quantiles import (
    nearest_rank,
    compute_order_statistics,
    transform_with_medians,
)
from gustline.operators.readings import compute_period_means, with_numeric_measures
from gustline.operators.skew import find_hot_keys, lookup
from gustline.signals import CURVE, POWER


def daily_energy(readings: DataFrame) -> DataFrame:
    """Compute actual and theoretical kWh per turbine and day. Each slot counts once, regardless of reading count."""
    return (
        compute_period_means(readings, SLOT, POWER, CURVE)
        .groupBy("turbine_id", day_of("start"))
        .agg(
            F.count("*").alias("slot_count"),
            (F.sum("power") / SLOTS_PER_HOUR).alias("energy_kwh"),
            (F.sum("curve") / SLOTS_PER_HOUR).alias("theoretical_kwh"),
            (F.sum(F.col("curve") - F.col("power")) / SLOTS_PER_HOUR).alias(
                "shortfall_kwh"
            ),
        )
    )


def energy_rollup(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Roll up energy by turbine-day, site-day, fleet-day and grand total; ``grain`` identifies each row's level.

    Turbines without a registered site are grouped under a null ``site_id``.
    """
    grain = (
        F.when(F.grouping("turbine_id") == 0, "turbine")
        .when(F.grouping("site_id") == 0, "site")
        .when(F.grouping("signal_day") == 0, "fleet")
        .otherwise("total")
    )
    rollup_cols = ("signal_day", "site_id", "turbine_id")
    sum_cols = ("slot_count", "energy_kwh", "theoretical_kwh")
    return (
        daily_energy(readings)
        .join(turbines.select("turbine_id", "site_id"), "turbine_id", "left")
        .rollup(*rollup_cols)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in sum_cols))
        .select("grain", *rollup_cols, *sum_cols)
    )


def worst_turbines(readings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` turbines per day with the largest shortfall against theoretical energy.

    Shortfalls are ranked at six decimals so that floating-point noise cannot break ties. Spark keeps only
    each task's top rows before the shuffle.
    """
    rank_window = Window.partitionBy("signal_day").orderBy(
        F.round("shortfall_kwh", 6).desc(), "turbine_id"
    )
    return (
        daily_energy(readings)
        .select(
            "signal_day",
            F.row_number().over(rank_window).alias("loss_rank"),
            "turbine_id",
            "shortfall_kwh",
        )
        .filter(F.col("loss_rank") <= top_n)
    )


def site_peer_comparison(
    readings: DataFrame, turbines: DataFrame, min_peers: int = 3
) -> DataFrame:
    """Compare each turbine's daily capacity factor with its site's median over the same hours.

    An hour is included if at least ``min_peers`` turbines at the site, including this one, report a power value.
    """
    rated_turbines_df = turbines.filter(
        F.col("site_id").isNotNull() & (F.col("rated_kw") > 0)
    )
    capacity_factors_df = (
        compute_period_means(readings, HOUR, POWER)
        .join(rated_turbines_df, "turbine_id")
        .select(
            "site_id",
            "start",
            "turbine_id",
            (F.col("power") / F.col("rated_kw")).alias("factor"),
        )
    )
    comparison_df = transform_with_medians(
        capacity_factors_df,
        find_hot_keys(rated_turbines_df, ["site_id"]),
        lambda df, add_median: add_median(
            df, ["site_id", "start"], F.col("factor"), "site_median"
        ),
    )
    return (
        comparison_df.filter(F.col("group_size") >= min_peers)
        .groupBy("turbine_id", day_of("start"), "site_id")
        .agg(
            F.count("*").cast("int").alias("hour_count"),
            F.avg("factor").alias("capacity_factor"),
            F.avg("site_median").alias("site_factor"),
        )
    )


def power_duration_curve(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute the exact power reached or exceeded in 1 to 100 percent of each turbine model's readings."""

    def exceedance_rank(row_count: Column, percent: Column) -> Column:
        return row_count + 1 - nearest_rank(row_count, percent)

    power_df = lookup(
        with_numeric_measures(readings, POWER),
        turbines.select("turbine_id", "model_name"),
        ["turbine_id"],
        "left",
    )
    duration_curve_df = compute_order_statistics(
        power_df, ["model_name"], F.col("power"), range(1, 101), exceedance_rank
    )
    return duration_curve_df.select(
        "model_name",
        F.col("target").alias("exceedance_percent"),
        F.col("value").alias("power"),
    )
