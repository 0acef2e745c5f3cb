"""Queries for wind statistics and turbine power performance."""

from pyspark.sql import DataFrame, SparkSession

from gustline.models import change_points, efficiency, logistic, speed_repair, weibull
from gustline.operators import power_curves, sampling, substitutes, wind
from gustline.queries.common_sql import HAS_POINT_KEYS, NUMBERS_CTE, power_band_sql
from gustline.sources.fleet import Fleet

_POINTS = f"""{NUMBERS_CTE},
points AS (FROM numbers WHERE turbine_id IS NOT NULL AND power IS NOT NULL AND speed IS NOT NULL)"""


def hourly_circular_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute circular and arithmetic mean wind direction per turbine-hour. The latter is unreliable near north."""
    return wind.circular_direction(Fleet(spark, data_dir).readings())


HOURLY_CIRCULAR_DIRECTION_SQL = f"""
WITH {NUMBERS_CTE},
vectors AS (
    SELECT turbine_id, hour_start, avg(direction) AS arithmetic_direction, avg(sin(radians(direction))) AS east,
        avg(cos(radians(direction))) AS north, sqrt(east * east + north * north) AS steadiness,
        (degrees(atan2(east, north)) + 360) % 360 AS bearing
    FROM numbers WHERE {HAS_POINT_KEYS} AND direction BETWEEN 0 AND 360 GROUP BY 1, 2)
SELECT turbine_id, hour_start, arithmetic_direction,
    CASE WHEN steadiness >= 1e-6 THEN if(least(bearing, 360 - bearing) <= 1e-6, 0, bearing) END
        AS circular_direction,
    steadiness
FROM vectors
"""


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's wind frequency, mean speed and mean power in 12 direction sectors."""
    fleet = Fleet(spark, data_dir)
    return wind.wind_rose(fleet.readings(), fleet.turbines())


WIND_ROSE_SQL = f"""
WITH {NUMBERS_CTE}
SELECT site_id, floor((direction + 15) / 30)::INT % 12 AS sector, count(*) AS reading_count,
    count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS site_share, avg(speed) AS mean_speed,
    avg(power) AS mean_power
FROM numbers JOIN turbines USING (turbine_id)
WHERE site_id IS NOT NULL AND direction BETWEEN 0 AND 360 GROUP BY 1, 2
"""


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each turbine's four signals, for feature selection."""
    return wind.signal_correlations(Fleet(spark, data_dir).readings())


SIGNAL_CORRELATIONS_SQL = f"""
WITH {NUMBERS_CTE},
pairs AS (
    SELECT turbine_id,
        unnest(['power', 'power', 'power', 'speed', 'speed', 'curve']) AS measure_a,
        unnest(['speed', 'curve', 'direction', 'curve', 'direction', 'direction']) AS measure_b,
        unnest([power, power, power, speed, speed, curve]) AS a,
        unnest([speed, curve, direction, curve, direction, direction]) AS b
    FROM numbers WHERE turbine_id IS NOT NULL)
SELECT turbine_id, measure_a, measure_b, count(a + b) AS pair_count,
    CASE WHEN count(DISTINCT a) FILTER (b IS NOT NULL) > 1 AND count(DISTINCT b) FILTER (a IS NOT NULL) > 1
        THEN corr(a, b) END AS correlation
FROM pairs GROUP BY 1, 2, 3
"""


def best_reference_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each turbine's substitute sensor: the same-site turbine with the highest wind speed correlation."""
    fleet = Fleet(spark, data_dir)
    return substitutes.find_best_substitutes(fleet.readings(), fleet.turbines())


BEST_REFERENCE_TURBINE_SQL = f"""
WITH {NUMBERS_CTE},
hours AS (
    SELECT site_id, turbine_id, hour_start, avg(speed) AS speed
    FROM numbers JOIN turbines USING (turbine_id) WHERE speed IS NOT NULL GROUP BY ALL)
SELECT a.turbine_id, b.turbine_id AS reference_id, count(*) AS shared_hours, corr(a.speed, b.speed) AS correlation
FROM hours a JOIN hours b USING (site_id, hour_start) WHERE a.turbine_id <> b.turbine_id
GROUP BY 1, 2 HAVING count(*) >= 24 AND stddev_pop(a.speed) > 1e-10 AND stddev_pop(b.speed) > 1e-10
QUALIFY row_number() OVER (PARTITION BY a.turbine_id ORDER BY round(correlation, 9) DESC, reference_id) = 1
"""


def measured_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's mean measured and theoretical power in 0.5 m/s wind speed bins."""
    return power_curves.compute_measured_curve(Fleet(spark, data_dir).readings())


MEASURED_POWER_CURVE_SQL = f"""
WITH {_POINTS}
SELECT turbine_id, speed_bin, count(*) AS reading_count, avg(speed) AS mean_speed, avg(power) AS mean_power,
    avg(curve) AS mean_curve, stddev_pop(power) AS power_stddev
FROM points WHERE curve IS NOT NULL GROUP BY ALL
"""


def power_curve_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find power outliers per turbine and wind speed bin using the median absolute deviation (MAD)."""
    return power_curves.find_curve_outliers(Fleet(spark, data_dir).readings())


POWER_CURVE_OUTLIERS_SQL = f"""
WITH {_POINTS},
centred AS (SELECT *, median(power) OVER (PARTITION BY turbine_id, speed_bin) AS median_power FROM points)
SELECT turbine_id, signal_ts, speed_bin, power, median_power, median(abs(power - median_power)) OVER bin AS mad
FROM centred WINDOW bin AS (PARTITION BY turbine_id, speed_bin)
QUALIFY count(*) OVER bin >= 20 AND mad > 0 AND abs(power - median_power) > 6 * mad
"""


def clipped_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's power curve, using sigma clipping to exclude downtime, curtailment and other outliers."""
    return power_curves.compute_clipped_curve(Fleet(spark, data_dir).readings())


CLIPPED_POWER_CURVE_SQL = f"""
WITH RECURSIVE {_POINTS},
clipping AS (
    SELECT turbine_id, speed_bin, count(*) AS reading_count, list(power) AS kept, 0 AS clip_rounds
    FROM points GROUP BY 1, 2
    UNION ALL
    SELECT turbine_id, speed_bin, reading_count, fewer, clip_rounds + 1
    FROM (SELECT *, list_filter(kept, lambda power: abs(power - centre) <= reach) AS fewer
        FROM (SELECT *, list_avg(kept) AS centre, 3 * list_stddev_pop(kept) + 0.001 AS reach FROM clipping))
    WHERE len(fewer) < len(kept) AND clip_rounds < 10)
SELECT turbine_id, speed_bin, reading_count, len(kept) AS kept_count, list_avg(kept) AS mean_power, clip_rounds
FROM clipping QUALIFY clip_rounds = max(clip_rounds) OVER (PARTITION BY turbine_id, speed_bin)
"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 200 readings per turbine and power band, for plotting."""
    return sampling.sample_for_scatter_plot(Fleet(spark, data_dir).readings())


def weibull_wind_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution, the standard wind resource model, to each turbine's wind speeds."""
    return weibull.fit_weibull(Fleet(spark, data_dir).readings())


def annual_energy_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each turbine's annual energy production (AEP) from observed wind, assuming normal operation all year."""
    readings = Fleet(spark, data_dir).readings()
    return weibull.annual_energy(
        weibull.fit_weibull(readings), power_curves.compute_clipped_curve(readings)
    )


def logistic_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve of power against wind speed for each turbine."""
    return logistic.fit_logistic_curves(Fleet(spark, data_dir).readings())


def robust_efficiency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each turbine's ratio of actual to theoretical power with a Huber fit, which is robust to downtime."""
    return efficiency.huber_efficiency(Fleet(spark, data_dir).readings())


def impute_missing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing power values so that those readings get a meaningful power band."""
    return efficiency.impute_power(Fleet(spark, data_dir).readings())


IMPUTE_MISSING_POWER_SQL = f"""
WITH {NUMBERS_CTE},
known AS (FROM numbers WHERE power IS NOT NULL AND curve IS NOT NULL),
own AS (
    SELECT turbine_id, [regr_intercept(power, curve), regr_slope(power, curve)] AS own_line
    FROM known GROUP BY turbine_id HAVING count(*) >= 100 AND count(DISTINCT curve) > 1),
fleet AS (
    SELECT [regr_intercept(power, curve), regr_slope(power, curve)] FROM known HAVING count(DISTINCT curve) > 1)
SELECT turbine_id, signal_ts, curve, if(own_line IS NULL, 'fleet', 'turbine') AS model_scope,
    line[1] + line[2] * curve AS imputed_power, {power_band_sql("imputed_power")} AS generation_indicator
FROM (SELECT *, coalesce(own_line, (FROM fleet)) AS line FROM numbers LEFT JOIN own USING (turbine_id))
WHERE power IS NULL AND curve IS NOT NULL
"""


def efficiency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each turbine's operating efficiency, with the time and size of each shift."""
    return change_points.efficiency_segments(Fleet(spark, data_dir).readings())


def repair_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each turbine's stuck or missing wind speed values from the other turbines at its site."""
    fleet = Fleet(spark, data_dir)
    return speed_repair.repair_speeds(fleet.readings(), fleet.turbines())


REPAIR_WIND_SPEED_SQL = f"""
WITH {NUMBERS_CTE},
slots AS (
    SELECT site_id, turbine_id, slot_start, max(speed) AS speed
    FROM numbers JOIN turbines USING (turbine_id)
    WHERE site_id IS NOT NULL AND signal_ts IS NOT NULL AND speed >= 0 AND speed < 50 GROUP BY ALL),
runs AS (
    SELECT *, epoch(slot_start) / 600 - row_number() OVER (PARTITION BY turbine_id, speed ORDER BY slot_start) AS run
    FROM slots),
sound AS (FROM runs QUALIFY count(*) OVER (PARTITION BY turbine_id, speed, run) < 6),
referenced AS (
    SELECT own.turbine_id, slot_start, avg(speed) AS reference_speed
    FROM (SELECT DISTINCT site_id, turbine_id FROM slots) own
    JOIN sound ON sound.site_id = own.site_id AND sound.turbine_id <> own.turbine_id GROUP BY ALL),
lines AS (
    SELECT turbine_id, regr_slope(speed, reference_speed) AS slope, regr_intercept(speed, reference_speed) AS intercept
    FROM sound JOIN referenced USING (turbine_id, slot_start)
    GROUP BY turbine_id HAVING count(*) >= 100 AND max(reference_speed) - min(reference_speed) > 1e-9)
SELECT turbine_id, slot_start, if(speed IS NULL, 'missing', 'frozen') AS reason, reference_speed,
    intercept + slope * reference_speed AS repaired_speed
FROM (FROM referenced ANTI JOIN sound USING (turbine_id, slot_start))
JOIN lines USING (turbine_id) LEFT JOIN slots USING (turbine_id, slot_start)
"""
