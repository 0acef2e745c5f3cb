"""Shared expressions and common table expressions (CTEs) for the DuckDB reference SQL."""

from collections.abc import Sequence


def parse_number_sql(expr: str) -> str:
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{decimal_pattern}') AND isfinite({value}) THEN {value} END"


def parse_date_sql(expr: str) -> str:
    return rf"try_strptime(regexp_extract({expr}, '^(\d\d? \d\d? \d\d\d\d)(\D|$)', 1), '%d %m %Y')::DATE"


def parse_timestamp_sql(expr: str) -> str:
    time_pattern = r"([01]?\d|2[0-3]):[0-5]?\d"
    return rf"try_strptime(regexp_extract({expr}, '^(\d\d? \d\d? \d\d\d\d {time_pattern})(\D|$)', 1), '%d %m %Y %H:%M')"


def power_band_sql(power: str) -> str:
    return (
        f"CASE WHEN {power} < 200 THEN 'Low' WHEN {power} < 600 THEN 'Medium' "
        f"WHEN {power} < 1000 THEN 'High' ELSE 'Exceptional' END"
    )


RAW_MEASURE_COLUMNS = "activepower_kw, windspeed_m_s, powercurve_kwh, winddirection_deg"
PARSED_MEASURES = f"""
    {parse_number_sql("activepower_kw")} AS power, {parse_number_sql("windspeed_m_s")} AS speed,
    {parse_number_sql("powercurve_kwh")} AS curve, {parse_number_sql("winddirection_deg")} AS direction"""
HOURLY_MEANS = f"""
    avg(power) AS active_power_average, avg(speed) AS wind_speed_average,
    avg(curve) AS theo_power_curve_average, avg(direction) AS wind_direction_average,
    {power_band_sql("avg(power)")} AS generation_status"""
HAS_POINT_KEYS = "turbine_id IS NOT NULL AND signal_ts IS NOT NULL"

NUMBERS_CTE = f"""numbers AS (
    SELECT *, {PARSED_MEASURES}, signal_ts::DATE AS signal_day, hour(signal_ts)::INT AS hour,
        time_bucket(INTERVAL 10 MINUTE, signal_ts) AS slot_start, date_trunc('hour', signal_ts) AS hour_start,
        floor(speed * 2) / 2 AS speed_bin
    FROM readings)"""

SIGNALS_CTE = f"""{NUMBERS_CTE},
signals AS (
    SELECT *, unnest(['power', 'speed', 'curve', 'direction']) AS measure_name,
        unnest(['LV ActivePower (kW)', 'Wind Speed (m/s)', 'Theoretical_Power_Curve (KWh)',
            'Wind Direction (°)']) AS sig_name,
        unnest([{RAW_MEASURE_COLUMNS}]) AS signal_text, unnest([power, speed, curve, direction]) AS signal_value
    FROM numbers)"""

# DuckDB only decodes valid UTF-8, so split the hex-encoded payload into valid and invalid byte
# sequences and replace each invalid sequence with U+FFFD.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_START = "(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)"
_FOUR_BYTE_START = "(?:F0[9AB].|F48.|F[1-3][89AB].)"
_VALID_UTF8 = f"(?:[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_START}{_CONTINUATION_BYTE}|{_FOUR_BYTE_START}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE})+"
_INVALID_UTF8 = f"{_FOUR_BYTE_START}(?:{_CONTINUATION_BYTE})?|{_THREE_BYTE_START}|.."
PAYLOADS_CTE = f"""payloads AS (
    SELECT *, decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(payload), '{_VALID_UTF8}|{_INVALID_UTF8}'),
        lambda part: CASE WHEN regexp_full_match(part, '{_VALID_UTF8}') THEN part ELSE 'EFBFBD' END
    ), ''))) AS payload_text
    FROM topic_messages)"""

MESSAGES_CTE = f"""{PAYLOADS_CTE},
objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload_text) AND regexp_matches(payload_text, '^\\s*[{{]')
        THEN payload_text END AS body
    FROM payloads),
wire AS MATERIALIZED (
    SELECT *, body ->> '$."Date/Time"' AS time_text,
        body ->> '$."LV ActivePower (kW)"' AS activepower_kw,
        body ->> '$."Wind Speed (m/s)"' AS windspeed_m_s,
        body ->> '$."Theoretical_Power_Curve (KWh)"' AS powercurve_kwh,
        body ->> '$."Wind Direction (°)"' AS winddirection_deg
    FROM objects),
messages AS (
    SELECT *, {parse_date_sql("time_text")} AS signal_date, {parse_timestamp_sql("time_text")} AS signal_ts, {PARSED_MEASURES}
    FROM wire)"""


def model_hours_cte(keys: str) -> str:
    """Build the ``hours`` CTE: complete hourly means of ``numbers``, with the status index and train/test flag."""
    return f"""hourly AS (SELECT {keys}, {HOURLY_MEANS} FROM numbers GROUP BY {keys}),
complete AS (SELECT * FROM hourly WHERE COLUMNS(*) IS NOT NULL),
statuses AS (
    SELECT generation_status,
        (row_number() OVER (ORDER BY count(*) DESC, generation_status) - 1)::DOUBLE AS generation_status_index
    FROM complete GROUP BY generation_status),
hours AS MATERIALIZED (
    SELECT *, ('0x' || md5(concat('42|', signal_date, '|', hour))[:8])::BIGINT / 4294967296 < 0.8 AS trains
    FROM complete JOIN statuses USING (generation_status))"""


def ridge_cte(
    name: str,
    source: str,
    features: Sequence[str],
    label: str,
    keys: str = "",
    penalty: str = "0.1",
) -> str:
    """Build a CTE called ``name`` that fits a ridge regression per group by Gauss-Jordan elimination.

    Each row has the group keys, ``train_rows``, ``intercept`` and the weights ``w0``, ``w1``, etc.
    """
    n_features = len(features)
    variables = [*features, label]

    def normal_equation_cell(row: int, column: int) -> str:
        a, b = variables[row], variables[column]
        has_variance = " AND ".join(
            f"max({x}) - min({x}) > 1e-9" for x in dict.fromkeys((a, b, label))
        )
        penalty_factor = (
            f" * (1 + {penalty} / stddev_pop({label}))" if row == column else ""
        )
        return f"CASE WHEN {has_variance} THEN covar_pop({a}, {b}){penalty_factor} ELSE {int(row == column)} END"

    def row_reduce_cell(pivot: int, row: int, column: int) -> str:
        scaled = f"m[{pivot + 1}][{column + 1}] / m[{pivot + 1}][{pivot + 1}]"
        return (
            scaled
            if row == pivot
            else f"m[{row + 1}][{column + 1}] - m[{row + 1}][{pivot + 1}] * {scaled}"
        )

    def build_matrix(cell_fn, *args: int) -> str:
        rows = (
            ", ".join(cell_fn(*args, row, column) for column in range(n_features + 1))
            for row in range(n_features)
        )
        return "[" + ", ".join(f"[{row}]" for row in rows) + "]"

    means = ", ".join(f"avg({x})" for x in variables)
    query = f"SELECT {keys and keys + ','} count(*) AS train_rows, [{means}] AS means, {build_matrix(normal_equation_cell)} AS m"
    query += f" FROM {source} {keys and 'GROUP BY ' + keys}"
    for pivot in range(n_features):
        query = f"SELECT * REPLACE ({build_matrix(row_reduce_cell, pivot)} AS m) FROM ({query})"
    weights = ", ".join(
        f"CASE WHEN train_rows > 0 THEN m[{i + 1}][{n_features + 1}] END AS w{i}"
        for i in range(n_features)
    )
    intercept = " - ".join(
        [
            f"means[{n_features + 1}]",
            *(f"w{i} * means[{i + 1}]" for i in range(n_features)),
        ]
    )
    return f"{name} AS (SELECT * EXCLUDE (m, means), {weights}, {intercept} AS intercept FROM ({query}))"


def join_model_sql(source: str, model: str) -> str:
    """Build a subquery that adds the columns of the single-row ``model`` to every row of ``source``."""
    return f"(SELECT * EXCLUDE (fitted), fitted.* FROM (SELECT *, (SELECT m FROM {model} m) AS fitted FROM {source}))"


def prediction(features: Sequence[str]) -> str:
    """Build the prediction expression from the intercept and weight columns of a ``ridge_cte`` model."""
    return (
        "("
        + " + ".join(
            ["intercept", *(f"w{i} * {feature}" for i, feature in enumerate(features))]
        )
        + ")"
    )
