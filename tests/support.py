"""Shared test helpers for creating Spark sessions, building test tables, and comparing results with reference SQL."""

import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.queries.common_sql import NUMBERS_CTE
from gustline.session import build_session
from gustline.signals import STORED_MEASURES, WIRE_FIELDS

START = datetime(2018, 1, 1)
READINGS_SCHEMA = (
    "turbine_id bigint, signal_date date, signal_ts timestamp_ntz, create_date date, create_ts timestamp_ntz, "
    + ", ".join(f"{name} string" for name in STORED_MEASURES)
)
MESSAGES_SCHEMA = (
    "message_id bigint, turbine_id bigint, published_ts timestamp_ntz, payload binary"
)
TURBINES_SCHEMA = "turbine_id bigint, site_id bigint, model_name string, rated_kw int"
MAPPINGS_SCHEMA = (
    "mapping_id bigint, mapping_set string, sig_name string, sig_mapping_name string"
)
FILES_SCHEMA = "file_id bigint, turbine_id bigint, file_name string, received_ts timestamp_ntz, file_text string"
EXPORT_SCHEMA = (
    "turbine_id bigint, time_text string, power_text string, speed_text string, curve_text string, "
    "direction_text string"
)
SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "topic_messages": MESSAGES_SCHEMA,
    "export_rows": EXPORT_SCHEMA,
    "logger_files": FILES_SCHEMA,
    "turbines": TURBINES_SCHEMA,
    "signal_mappings": MAPPINGS_SCHEMA,
}


def local_session() -> SparkSession:
    """Create a local session in a time zone that observes DST. Results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("gustline-tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_data_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def create_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_fleet(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def create_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, ddl), ddl)


def make_reading(
    turbine_id,
    event_time,
    power=None,
    speed=None,
    curve=None,
    direction=None,
    stored=START,
) -> tuple:
    """Build a readings table row. ``event_time`` is a timestamp or an offset in minutes from ``START``."""
    signal_ts = (
        timestamp_at(event_time) if isinstance(event_time, int | float) else event_time
    )
    measure_strings = (
        None if value is None else str(value)
        for value in (power, speed, curve, direction)
    )
    return (
        turbine_id,
        signal_ts and signal_ts.date(),
        signal_ts,
        stored.date(),
        stored,
        *measure_strings,
    )


def make_payload(event_time, *measures) -> bytes:
    """Build a JSON message payload. ``event_time`` is a raw timestamp string or an offset in minutes from ``START``."""
    time_text = (
        event_time
        if isinstance(event_time, str)
        else f"{timestamp_at(event_time):%d %m %Y %H:%M}"
    )
    fields = {
        name: str(value)
        for name, value in zip(WIRE_FIELDS, (time_text, *measures))
        if value is not None
    }
    return json.dumps(fields).encode()


def rows_of(result: DataFrame) -> list[tuple]:
    return sorted(map(tuple, result.collect()), key=_row_sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a reference query in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_numeric_readings(data_dir: str) -> pd.DataFrame:
    """Load the readings in ``data_dir`` without Spark, parsing the measures as numbers."""
    return run_sql(f"WITH {NUMBERS_CTE} FROM numbers", data_dir).to_pandas()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-7
) -> None:
    """Assert that rows match in any order. Doubles may differ by ``tolerance`` (relative above 1, absolute below)."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _row_sort_key(row: tuple) -> list:
    """Build a sort key that compares non-float values first, so floating-point error cannot reorder rows."""
    non_float_key = [
        (2, 0) if isinstance(value, float) else (value is not None, value)
        for value in row
    ]
    return non_float_key + [
        round(value, 5) for value in row if isinstance(value, float)
    ]


def list_data_files(table_dir: str | Path) -> set[str]:
    """Return a table's Parquet file paths relative to ``table_dir``. Rewritten files get new names."""
    return {
        str(path.relative_to(table_dir)) for path in Path(table_dir).rglob("*.parquet")
    }


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()
