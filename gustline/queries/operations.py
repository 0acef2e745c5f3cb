"""Turbine operations queries: downtime, power ramps, generation status, energy and loss attribution."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import diagnosis, energy, timeline
from gustline.queries.common_sql import HAS_POINT_KEYS, NUMBERS_CTE, power_band_sql
from gustline.sources.fleet import Fleet

_SLOTS = f"""{NUMBERS_CTE},
slots AS (
    SELECT turbine_id, signal_day, slot_start, avg(power) AS power, avg(curve) AS curve
    FROM numbers WHERE {HAS_POINT_KEYS} AND power IS NOT NULL AND curve IS NOT NULL GROUP BY ALL)"""

_HOURS = f"""{NUMBERS_CTE},
hours AS (
    SELECT turbine_id, signal_day, hour_start, avg(power) AS mean_power, {power_band_sql("avg(power)")} AS status
    FROM numbers WHERE {HAS_POINT_KEYS} GROUP BY 1, 2, 3),
measured AS (FROM hours WHERE mean_power IS NOT NULL)"""


def downtime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a turbine produced no power despite usable wind, and the energy lost in each."""
    return timeline.find_downtime_episodes(Fleet(spark, data_dir).readings())


DOWNTIME_EPISODES_SQL = f"""
WITH {_SLOTS},
down AS (
    SELECT *, epoch(slot_start) - 600 * row_number() OVER (PARTITION BY turbine_id ORDER BY slot_start) AS run
    FROM slots WHERE power <= 0 AND curve >= 200)
SELECT turbine_id, min(slot_start) AS episode_start, max(slot_start) + INTERVAL 10 MINUTE AS episode_end,
    count(*) AS slot_count, sum(curve - power) / 6 AS lost_kwh
FROM down GROUP BY turbine_id, run
"""


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's daily time-based and energy-based availability during usable wind."""
    return timeline.daily_availability(Fleet(spark, data_dir).readings())


DAILY_AVAILABILITY_SQL = f"""
WITH {_SLOTS}
SELECT turbine_id, signal_day, count(*) FILTER (curve >= 200) AS usable_slots,
    count(*) FILTER (curve >= 200 AND power <= 0) AS down_slots,
    avg((power > 0)::INT) FILTER (curve >= 200) AS time_availability,
    sum(if(curve >= 200 AND power > 0, curve, 0)) / sum(curve) FILTER (curve >= 200) AS energy_availability
FROM slots GROUP BY ALL
"""


def power_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steepest ten-minute power ramp-up and ramp-down per turbine and day."""
    return timeline.power_ramps(Fleet(spark, data_dir).readings())


POWER_RAMPS_SQL = f"""
WITH {NUMBERS_CTE},
slots AS (
    SELECT turbine_id, signal_day, slot_start, avg(power) AS power
    FROM numbers WHERE {HAS_POINT_KEYS} AND power IS NOT NULL GROUP BY ALL)
SELECT b.turbine_id, b.signal_day, count(*) AS ramp_count, max(b.power - a.power) AS max_ramp_kw,
    min(b.power - a.power) AS min_ramp_kw, avg(abs(b.power - a.power)) AS mean_abs_ramp_kw
FROM slots a JOIN slots b ON a.turbine_id = b.turbine_id AND b.slot_start = a.slot_start + INTERVAL 10 MINUTE
GROUP BY ALL
"""


def rolling_day_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and peak power per turbine and hour over a trailing 24-hour window."""
    return timeline.rolling_power(Fleet(spark, data_dir).readings())


ROLLING_DAY_POWER_SQL = f"""
WITH {NUMBERS_CTE}
SELECT DISTINCT ON (turbine_id, hour_start) turbine_id, hour_start, count(power) OVER past AS power_count,
    avg(power) OVER past AS mean_power, max(power) OVER past AS max_power
FROM numbers WHERE {HAS_POINT_KEYS}
WINDOW past AS (PARTITION BY turbine_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
"""


def status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each turbine's consecutive hours with the same generation status into intervals."""
    return timeline.find_status_intervals(Fleet(spark, data_dir).readings())


STATUS_SPELLS_SQL = f"""
WITH {_HOURS},
runs AS (
    SELECT *,
        epoch(hour_start) - 3600 * row_number() OVER (PARTITION BY turbine_id, status ORDER BY hour_start) AS run
    FROM measured)
SELECT turbine_id, min(hour_start) AS spell_start, max(hour_start) + INTERVAL 1 HOUR AS spell_end,
    status AS generation_status, count(*) AS hour_count
FROM runs GROUP BY turbine_id, status, run
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hour-to-hour transition probabilities between generation statuses."""
    return timeline.status_transitions(Fleet(spark, data_dir).readings())


STATUS_TRANSITIONS_SQL = f"""
WITH {_HOURS}
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS probability
FROM measured a JOIN measured b ON a.turbine_id = b.turbine_id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
GROUP BY 1, 2
"""


def daily_status_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours per turbine, day and status, and the hours that default to Exceptional because power is null."""
    return timeline.daily_status_hours(Fleet(spark, data_dir).readings())


DAILY_STATUS_HOURS_SQL = f"""
WITH {_HOURS}
SELECT turbine_id, signal_day, count_if(status = 'Low')::INT AS low_hours,
    count_if(status = 'Medium')::INT AS medium_hours, count_if(status = 'High')::INT AS high_hours,
    count_if(status = 'Exceptional')::INT AS exceptional_hours,
    count_if(mean_power IS NULL)::INT AS unmeasured_hours
FROM hours GROUP BY ALL
"""


def energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up actual and theoretical energy by turbine-day, site-day and fleet-day, with a grand total."""
    fleet = Fleet(spark, data_dir)
    return energy.energy_rollup(fleet.readings(), fleet.turbines())


ENERGY_ROLLUP_SQL = f"""
WITH {_SLOTS}
SELECT ['turbine', 'site', 'fleet', 'total'][1 + bit_count(grouping(signal_day, site_id, turbine_id))] AS grain,
    signal_day, site_id, turbine_id, count(*) AS slot_count, sum(power) / 6 AS energy_kwh,
    sum(curve) / 6 AS theoretical_kwh
FROM slots LEFT JOIN turbines USING (turbine_id)
GROUP BY ROLLUP (signal_day, site_id, turbine_id) HAVING count(*) > 0
"""


def worst_turbines_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five turbines per day with the largest shortfall against theoretical energy."""
    return energy.worst_turbines(Fleet(spark, data_dir).readings())


WORST_TURBINES_BY_DAY_SQL = f"""
WITH {_SLOTS}
SELECT signal_day,
    row_number() OVER (PARTITION BY signal_day ORDER BY round(shortfall_kwh, 6) DESC, turbine_id)::INT
        AS loss_rank,
    turbine_id, shortfall_kwh
FROM (SELECT signal_day, turbine_id, sum(curve - power) / 6 AS shortfall_kwh FROM slots GROUP BY ALL)
QUALIFY loss_rank <= 5
"""


def site_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each turbine's daily capacity factor with its site's median over the same hours."""
    fleet = Fleet(spark, data_dir)
    return energy.site_peer_comparison(fleet.readings(), fleet.turbines())


SITE_PEER_COMPARISON_SQL = f"""
WITH {_HOURS},
factors AS (
    SELECT *, mean_power / rated_kw AS factor, median(mean_power / rated_kw) OVER peers AS site_median
    FROM measured JOIN turbines USING (turbine_id) WHERE site_id IS NOT NULL AND rated_kw > 0
    WINDOW peers AS (PARTITION BY site_id, hour_start) QUALIFY count(*) OVER peers >= 3)
SELECT turbine_id, signal_day, site_id, count(*)::INT AS hour_count, avg(factor) AS capacity_factor,
    avg(site_median) AS site_factor
FROM factors GROUP BY ALL
"""


def power_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact power that each turbine model reaches or exceeds in 1 to 100 percent of its readings."""
    fleet = Fleet(spark, data_dir)
    return energy.power_duration_curve(fleet.readings(), fleet.turbines())


POWER_DURATION_CURVE_SQL = f"""
WITH {NUMBERS_CTE},
ranked AS (
    SELECT model_name, power, row_number() OVER (PARTITION BY model_name ORDER BY power DESC) AS place
    FROM numbers LEFT JOIN turbines USING (turbine_id) WHERE power IS NOT NULL),
wanted AS (
    SELECT model, n, unnest(range(1, 101))::INT AS exceedance_percent
    FROM (SELECT model_name AS model, count(*) AS n FROM ranked GROUP BY ALL))
SELECT model_name, exceedance_percent, power
FROM wanted JOIN ranked ON model IS NOT DISTINCT FROM model_name AND place = (n * exceedance_percent + 99) // 100
"""


def abnormal_operation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each power curve deviation as stop, curtailment, icing, wake, sensor fault or unexplained."""
    fleet = Fleet(spark, data_dir)
    return diagnosis.label_deviations(fleet.readings(), fleet.turbines())


def energy_loss_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each turbine's daily energy loss against its power curve by cause of abnormal operation."""
    fleet = Fleet(spark, data_dir)
    return diagnosis.losses_by_cause(fleet.readings(), fleet.turbines())


def wake_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wind sectors in which a turbine consistently underperforms, most likely due to a neighbour's wake."""
    return diagnosis.wake_sectors(Fleet(spark, data_dir).readings())


WAKE_SECTORS_SQL = f"""
WITH {NUMBERS_CTE},
running AS (
    SELECT turbine_id, floor((direction + 5) / 10)::INT % 36 AS sector, power / curve AS share
    FROM numbers
    WHERE turbine_id IS NOT NULL AND direction BETWEEN 0 AND 360 AND curve >= 200 AND power NOT IN (200, 600, 1000))
SELECT turbine_id, sector, count(*) AS reading_count, median(share) AS sector_share,
    median(median(share)) OVER (PARTITION BY turbine_id) AS usual_share
FROM running WHERE share >= 0.55 GROUP BY 1, 2 HAVING count(*) >= 8 QUALIFY sector_share < 0.9 * usual_share
"""
