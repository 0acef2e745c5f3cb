"""Test column expressions. The malformed strings and payloads are synthetic test data."""

import csv
import io
import itertools
import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.functions.bands import band, sector, speed_bin
from gustline.functions.csv_text import first_filled_line, split_fields, split_lines
from gustline.functions.numbers import parse_number
from gustline.functions.payloads import payload_text
from gustline.functions.times import SLOT, parse_date, parse_timestamp, period_start
from tests.support import create_df

few_examples = settings(max_examples=8, deadline=None, database=None)


def apply_column_function(spark, column_fn, values, data_type="string") -> list:
    df = create_df(spark, enumerate(values), f"place int, value {data_type}")
    return [
        result
        for _, result in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def test_parse_number_follows_decimal_grammar(spark, any_ansi_mode):
    texts = [
        "".join(parts)
        for size in range(5)
        for parts in itertools.product("1.e+- \td", repeat=size)
    ]
    texts += [
        "NaN",
        "Infinity",
        "-inf",
        "0x1p3",
        "12,5",
        "1e999",
        "9" * 400,
        "0." + "3" * 400,
        "1\n",
        "١٢",
        " 1E-2 ",
    ]

    def parse_expected(text):
        match = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
        )
        return float(text) if match and math.isfinite(float(text)) else None

    assert apply_column_function(spark, parse_number, [*texts, None]) == [
        *map(parse_expected, texts),
        None,
    ]


@few_examples
@given(
    st.lists(
        st.decimals(-(10**9), 10**9, places=7)
        | st.floats(allow_nan=False, allow_infinity=False),
        min_size=40,
    )
)
def test_parse_number_preserves_double_precision(spark, numbers):
    assert apply_column_function(spark, parse_number, map(str, numbers)) == [
        float(number) for number in numbers
    ]


def test_parses_wire_format_dates_and_timestamps(spark, any_ansi_mode):
    day = date(2020, 3, 5)
    cases = {
        "05 03 2020 10:20": (day, datetime(2020, 3, 5, 10, 20)),
        "5 3 2020 1:2": (day, datetime(2020, 3, 5, 1, 2)),
        "05 03 2020 10:20:59": (day, datetime(2020, 3, 5, 10, 20)),
        "05 03 2020 10:20 +01:00\nmore": (day, datetime(2020, 3, 5, 10, 20)),
        "10 03 2024 02:30": (date(2024, 3, 10), datetime(2024, 3, 10, 2, 30)),
        "29 02 2020 23:59": (date(2020, 2, 29), datetime(2020, 2, 29, 23, 59)),
        **dict.fromkeys(
            ["05 03 2020", "05 03 2020 24:00", "05 03 2020 10:60", "05 03 2020 10:201"],
            (day, None),
        ),
        **dict.fromkeys(
            ["05 03 2020  10:20", "05 03 2020T10:20", "05 03 2020 10"], (day, None)
        ),
        **dict.fromkeys(
            ["31 02 2020 10:20", "05 13 2020 10:20", "00 03 2020", "05 03 0000 10:20"],
            (None, None),
        ),
        **dict.fromkeys(
            ["2020-03-05 10:20", " 05 03 2020", "05 03 20201", "05 03 20", "", None],
            (None, None),
        ),
    }
    actual = zip(
        apply_column_function(spark, parse_date, cases),
        apply_column_function(spark, parse_timestamp, cases),
    )
    assert dict(zip(cases, actual)) == cases


def test_slots_ignore_dst_and_round_down_before_epoch(spark):
    timestamps = [
        datetime(2018, 3, 11, 2, 39, 59),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    slots = apply_column_function(
        spark, lambda _: period_start("value", SLOT), timestamps, "timestamp_ntz"
    )
    assert slots == [datetime(2018, 3, 11, 2, 30), datetime(1969, 12, 31, 23, 50)]


def test_band_lower_bounds_are_inclusive(spark):
    powers = [-5, 199.99, 200, 599.99, 600, 999.99, 1000, None, math.nan]
    expected = ["Low", "Low", "Medium", "Medium", "High", "High"] + ["Exceptional"] * 3
    assert apply_column_function(spark, band, powers, "double") == expected


def test_bands_are_configurable(spark):
    bands = apply_column_function(
        spark,
        lambda power: band(power, [0], ["idle", "on"], "unknown"),
        [-1, 0, None],
        "double",
    )
    assert bands == ["idle", "on", "unknown"]
    with pytest.raises(ValueError):
        band(F.col("power"), [600, 200], ["a", "b", "c"])


def test_sectors_and_speed_bins(spark):
    assert apply_column_function(
        spark, sector, [0, 14.99, 15, 344.99, 345, 360], "double"
    ) == [0, 0, 1, 11, 0, 0]
    assert apply_column_function(
        spark, speed_bin, [0.49, 0.5, -0.1, 1e300], "double"
    ) == [0, 0.5, -0.5, 1e300]


@few_examples
@given(st.lists(st.binary(max_size=8), min_size=40))
def test_invalid_utf8_bytes_are_replaced(spark, payloads):
    assert apply_column_function(spark, payload_text, payloads, "binary") == [
        body.decode("utf-8", "replace") for body in payloads
    ]


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab ,"é\\', max_size=5), min_size=1, max_size=4), min_size=20
    ),
    st.booleans(),
)
def test_csv_fields_round_trip(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    assert (
        apply_column_function(spark, split_fields, buffer.getvalue().splitlines())
        == records
    )


def test_splits_long_and_unterminated_quoted_fields(spark):
    lines = ['1,"' + 'a,""' * 50_000 + '",2', '1,"open, to the end']
    assert apply_column_function(spark, split_fields, lines) == [
        ["1", 'a,"' * 50_000, "2"],
        ["1", "open, to the end"],
    ]


def test_splits_lines_and_extracts_header(spark):
    texts = ["\ufeff\r\n\na\rb\r\nc\n", "\ufeff", None]
    assert apply_column_function(spark, split_lines, texts) == [
        ["", "", "a\rb", "c", ""],
        [""],
        None,
    ]
    assert apply_column_function(spark, first_filled_line, texts) == [
        "a\rb",
        None,
        None,
    ]
