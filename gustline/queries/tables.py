"""Queries that inspect the readings table and build its derived tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import hourly, naming, readings
from gustline.operators.hourly import TURBINE_HOUR_COLUMNS
from gustline.operators.readings import POINT_KEYS
from gustline.plans import curation, history, labelling
from gustline.plans import hourly as hourly_jobs
from gustline.plans.reports import make_table_reporter
from gustline.queries.common_sql import (
    HOURLY_MEANS,
    HAS_POINT_KEYS,
    RAW_MEASURE_COLUMNS,
    MESSAGES_CTE,
    NUMBERS_CTE,
    SIGNALS_CTE,
    power_band_sql,
    parse_number_sql,
    parse_timestamp_sql,
)
from gustline.signals import MEASURE_NAMES, STORED_MEASURES
from gustline.sources.fleet import Fleet
from gustline.sources.running_hours import running_hourly_table
from gustline.sources.tables import Table
from gustline.workspace import new_folder_path

# Default date for single-day reports and default cutoff for incremental refreshes.
REPORT_DAY = date(2018, 1, 1)
REPORT_DAY_START = datetime(2018, 1, 1)


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 rows of the stored readings with all columns."""
    return readings.preview(Fleet(spark, data_dir).readings())


def daily_timestamp_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct reading timestamps per day."""
    return hourly.daily_counts(Fleet(spark, data_dir).readings())


DAILY_TIMESTAMP_COUNTS_SQL = """
SELECT signal_date, count(DISTINCT signal_ts) AS distinct_signal_ts_count FROM readings GROUP BY signal_date
"""


def reading_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its power band: Low, Medium, High or Exceptional."""
    return readings.with_generation_indicator(Fleet(spark, data_dir).readings())


READING_BANDS_SQL = f"""SELECT *, {power_band_sql(parse_number_sql("activepower_kw"))} AS generation_indicator FROM readings"""


def refresh_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fleet's hourly means and generation status, which are the input to the power model."""
    target = Table(new_folder_path(spark, "hourly"))
    reporter = make_table_reporter(new_folder_path(spark, "reports"))
    hourly_jobs.refresh_hourly(
        spark, Fleet(spark, data_dir).table("readings"), target, reporter
    )
    return target.read(spark)


REFRESH_HOURLY_SQL = f"WITH {NUMBERS_CTE} SELECT signal_date, hour, {HOURLY_MEANS} FROM numbers GROUP BY 1, 2"


def refresh_turbine_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each turbine's hourly means, generation status and reading count."""
    target = Table(new_folder_path(spark, "turbine-hourly"))
    hourly_jobs.refresh_turbine_hourly(
        spark, Fleet(spark, data_dir).table("readings"), target
    )
    return target.read(spark)


REFRESH_TURBINE_HOURLY_SQL = f"""
WITH {NUMBERS_CTE}
SELECT turbine_id, signal_date, hour, count(*) AS reading_count, {HOURLY_MEANS} FROM numbers GROUP BY 1, 2, 3
"""


def incremental_hourly_refresh(
    spark: SparkSession, data_dir: str, cut: datetime = REPORT_DAY_START
) -> DataFrame:
    """Build the per-turbine hourly table as of ``cut``, merge later loads, and return rows with their merge action."""
    source = Fleet(spark, data_dir).table("readings")
    target = Table(new_folder_path(spark, "running-hourly"))
    hourly_jobs.refresh_incrementally(spark, source, target, before=cut)
    hourly_jobs.refresh_incrementally(spark, source, target)
    hourly_df = running_hourly_table(spark, target).read()
    return hourly_jobs.with_merge_action(hourly_df, cut).select(
        *TURBINE_HOUR_COLUMNS, "merge_action"
    )


INCREMENTAL_HOURLY_REFRESH_SQL = f"""
WITH {NUMBERS_CTE}
SELECT turbine_id, signal_date, hour, count(*) AS reading_count, {HOURLY_MEANS},
    CASE WHEN max(create_ts) < '{REPORT_DAY_START}' THEN 'kept'
        WHEN min(create_ts) < '{REPORT_DAY_START}' THEN 'updated' ELSE 'inserted' END AS merge_action
FROM numbers GROUP BY 1, 2, 3
"""


def hourly_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every daily version of each turbine-hour to track revisions from late-arriving readings."""
    target = Table(new_folder_path(spark, "hourly-history"))
    history.write_hourly_history(
        spark, Fleet(spark, data_dir).table("readings"), target
    )
    return target.read(spark)


HOURLY_REVISION_HISTORY_SQL = f"""
WITH {NUMBERS_CTE},
keyed AS (SELECT *, dense_rank() OVER (ORDER BY turbine_id, signal_date, hour) AS hour_key FROM numbers),
versions AS (SELECT DISTINCT hour_key, create_date AS valid_from FROM keyed)
SELECT turbine_id, signal_date, hour, (row_number() OVER in_order)::INT AS version_no, valid_from,
    lead(valid_from) OVER in_order AS valid_to, count(*) AS reading_count, {HOURLY_MEANS},
    lag({power_band_sql("avg(power)")}) OVER in_order AS previous_status
FROM versions JOIN keyed USING (hour_key) WHERE create_date <= valid_from
GROUP BY turbine_id, signal_date, hour, valid_from
WINDOW in_order AS (PARTITION BY turbine_id, signal_date, hour ORDER BY valid_from)
"""


def write_labelled_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per reading and measure, with the reading's power band and the measure's display name."""
    target = Table(new_folder_path(spark, "labelled-signals"))
    reporter = make_table_reporter(new_folder_path(spark, "reports"))
    labelling.write_labelled_signals(
        spark, Fleet(spark, data_dir).table("readings"), target, reporter
    )
    return target.read(spark)


WRITE_LABELLED_SIGNALS_SQL = f"""
WITH {SIGNALS_CTE}
SELECT turbine_id, signal_date, signal_ts, create_date, create_ts, {power_band_sql("power")} AS generation_indicator,
    sig_name,
    CASE measure_name WHEN 'power' THEN 'active_power_average' WHEN 'speed' THEN 'wind_speed_average'
        WHEN 'curve' THEN 'theo_power_curve_average' ELSE 'wind_direction_average' END AS signal_name,
    signal_value
FROM signals
"""


def label_signals_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label signals from the mapping table, keeping unmapped ones, and aggregate them by day."""
    fleet = Fleet(spark, data_dir)
    return naming.daily_label_summary(
        fleet.readings(), naming.filter_mapping_set(fleet.mappings(), "label")
    )


LABEL_SIGNALS_BY_TABLE_SQL = f"""
WITH {SIGNALS_CTE}
SELECT signal_date, sig_name, sig_mapping_name AS signal_name, count(*) AS signal_rows,
    count(signal_value) AS value_count, avg(signal_value) AS mean_value
FROM signals LEFT JOIN (FROM signal_mappings WHERE mapping_set = 'label') USING (sig_name)
GROUP BY ALL
"""


def rename_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the readings with columns renamed by the mapping table, and return a column summary."""
    fleet = Fleet(spark, data_dir)
    target = Table(new_folder_path(spark, "renamed"))
    return labelling.write_renamed(
        spark, fleet.table("readings"), fleet.table("signal_mappings"), target
    )


RENAME_BY_MAPPING_SQL = """
WITH RECURSIVE rules AS (
    SELECT row_number() OVER (ORDER BY mapping_id) AS turn, sig_name AS old, sig_mapping_name AS new
    FROM signal_mappings WHERE mapping_set = 'rename' AND sig_name <> '' AND sig_mapping_name <> ''),
source AS (
    SELECT ['turbine_id', 'signal_date', 'signal_ts', 'create_date', 'create_ts', 'activepower_kw',
            'windspeed_m_s', 'powercurve_kwh', 'winddirection_deg'] AS originals,
        [count(turbine_id), count(signal_date), count(signal_ts), count(create_date), count(create_ts),
            count(activepower_kw), count(windspeed_m_s), count(powercurve_kwh), count(winddirection_deg)] AS filled
    FROM readings),
steps(step, names) AS (
    SELECT 0, originals FROM source
    UNION ALL
    SELECT step + 1,
        if(len(list_filter(names, lambda name: name <> old AND lower(name) = lower(new))) > 0,
            names, list_transform(names, lambda name: if(name = old, new, name)))
    FROM steps JOIN rules ON turn = step + 1)
SELECT generate_subscripts(originals, 1)::INT AS column_position, unnest(originals) AS source_name,
    unnest(names) AS final_name, unnest(filled) AS filled_rows
FROM (SELECT *, (SELECT arg_max(names, step) FROM steps) AS names FROM source)
"""


def store_typed_readings(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Write typed readings partitioned by date, overwrite the ``day`` partition, and return control totals."""
    source = Fleet(spark, data_dir).table("readings")
    target = Table(new_folder_path(spark, "typed-readings"))
    curation.write_typed(spark, source, target)
    curation.rewrite_typed_day(spark, source, target, day)
    totals = hourly.measure_totals(curation.read_typed(spark, target), ["signal_date"])
    return totals.select(
        "signal_date",
        "reading_count",
        *(f"{name}_count" for name in MEASURE_NAMES),
        "power_sum",
    )


STORE_TYPED_READINGS_SQL = f"""
WITH {NUMBERS_CTE}
SELECT signal_date, count(*) AS reading_count, count(power) AS power_count, count(speed) AS speed_count,
    count(curve) AS curve_count, count(direction) AS direction_count, sum(power) AS power_sum
FROM numbers GROUP BY signal_date
"""


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate republished readings, writing only the latest version per turbine and timestamp."""
    base_path = new_folder_path(spark, "deduplicated")
    target = Table(f"{base_path}/readings")
    rejected = Table(f"{base_path}/set_aside")
    curation.deduplicate(
        spark, Fleet(spark, data_dir).table("readings"), target, rejected
    )
    return target.read(spark).select(
        *POINT_KEYS, "create_ts", *STORED_MEASURES, "copies"
    )


DEDUPLICATE_READINGS_SQL = f"""
SELECT turbine_id, signal_ts, create_ts, {RAW_MEASURE_COLUMNS},
    count(*) OVER (PARTITION BY turbine_id, signal_ts) AS copies
FROM readings WHERE {HAS_POINT_KEYS}
QUALIFY row_number() OVER (PARTITION BY turbine_id, signal_ts ORDER BY create_ts DESC,
    activepower_kw DESC NULLS LAST, windspeed_m_s DESC NULLS LAST, powercurve_kwh DESC NULLS LAST,
    winddirection_deg DESC NULLS LAST) = 1
"""


def upsert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest reading per turbine and timestamp, then upsert the topic's messages into that table."""
    fleet = Fleet(spark, data_dir)
    target = Table(new_folder_path(spark, "current-readings"))
    curation.upsert_readings(fleet.readings(), target)
    curation.upsert_messages(fleet.messages(), target)
    return (
        curation.current_readings_table(spark, target)
        .read()
        .select(*POINT_KEYS, *STORED_MEASURES, "merge_action")
    )


UPSERT_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE},
stored AS (SELECT turbine_id, signal_ts, {RAW_MEASURE_COLUMNS} FROM ({DEDUPLICATE_READINGS_SQL})),
sent AS (
    SELECT turbine_id, signal_ts, {RAW_MEASURE_COLUMNS} FROM messages WHERE {HAS_POINT_KEYS}
    QUALIFY row_number() OVER (PARTITION BY turbine_id, signal_ts ORDER BY published_ts DESC, message_id DESC) = 1)
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN sent USING (turbine_id, signal_ts)
UNION ALL SELECT *, 'updated' FROM sent SEMI JOIN stored USING (turbine_id, signal_ts)
UNION ALL SELECT *, 'inserted' FROM sent ANTI JOIN stored USING (turbine_id, signal_ts)
"""


def backfill_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the readings from the CSV export and return a reconciliation report."""
    fleet = Fleet(spark, data_dir)
    target = Table(new_folder_path(spark, "backfilled"))
    target.create(fleet.readings())
    return curation.backfill(fleet.export(), target)


BACKFILL_FROM_EXPORT_SQL = f"""
WITH exported AS (
    SELECT turbine_id, {parse_timestamp_sql("time_text")} AS signal_ts, list_distinct(list({parse_number_sql("power_text")})) AS sent
    FROM export_rows GROUP BY ALL),
stored AS (
    SELECT turbine_id, signal_ts, list_distinct(list({parse_number_sql("activepower_kw")})) AS kept
    FROM readings GROUP BY ALL)
SELECT turbine_id, signal_ts::DATE AS signal_day, count(*) AS exported_points,
    count(*) FILTER (kept IS NULL) AS missing_points,
    count(*) FILTER (len(sent) > 0 AND len(kept) > 0 AND NOT list_has_any(sent, kept)) AS conflicting_points
FROM exported LEFT JOIN stored USING (turbine_id, signal_ts) WHERE {HAS_POINT_KEYS} GROUP BY ALL
"""
