"""Test message encoding and decoding. The corrupt payloads are synthetic test data."""

import json
import operator
from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.functions.payloads import split_plain_payload
from gustline.operators.messages import (
    decode_messages,
    encode_messages,
    with_ingest_time,
    with_json_members,
)
from gustline.signals import WIRE_FIELDS
from tests.support import assert_same_rows, create_df

TIME, POWER, SPEED, CURVE, DIRECTION = WIRE_FIELDS


def decode(spark, payloads) -> list[dict | None]:
    """Return the non-null wire fields of each payload, or None if it is not a JSON object."""
    bodies = [body.encode() if isinstance(body, str) else body for body in payloads]
    rows = sorted(
        decode_messages(
            create_df(spark, enumerate(bodies), "place int, payload binary")
        ).collect()
    )
    records = [
        {name: row[name] for name in WIRE_FIELDS if row[name] is not None}
        for row in rows
    ]
    assert all(row.is_object or not record for row, record in zip(rows, records))
    return [record if row.is_object else None for row, record in zip(rows, records)]


def test_payload_must_be_single_json_object(spark, any_ansi_mode):
    valid = json.dumps(
        dict.fromkeys(WIRE_FIELDS, "1"), separators=(",", ":"), ensure_ascii=False
    )
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        f"[{valid}]",
        valid[:-1],
        valid + "x",
    ]
    invalid += [valid * 2, f"{valid},{valid}"]
    invalid += [
        valid + "]",
        valid + ",null",
        valid.replace('"', "'"),
        valid.replace('"1"', "NaN"),
        "\ufeff" + valid,
    ]
    invalid += [
        valid.replace('"1"', "01"),
        valid.replace('"1"', "1."),
        valid[:-1] + ",}",
        valid.replace("1", "\t"),
    ]
    invalid += [
        valid + ",null]",
        valid + ",null] junk",
        f'{valid},{{"{TIME}":""}}] junk',
        "null,{}",
    ]
    assert decode(spark, invalid) == [None] * len(invalid)
    assert decode(spark, ["{}", f" \n{valid}\r\n"]) == [
        {},
        dict.fromkeys(WIRE_FIELDS, "1"),
    ]


def test_keys_match_exactly_after_unescaping_and_duplicates_keep_last_value(spark):
    payloads = [
        r'{"Date\/Time": "a", "Wind Direction (\u00B0)": "b", "wind speed (m/s)": "c", "Other": {"Date/Time": "d"}}',
        f'{{"{POWER}": "1", "{POWER}": "2", "{SPEED}": "3", "{SPEED}": null}}',
        f'{{"{DIRECTION}": "1", "{CURVE}": "é"}}'.encode("latin-1"),
    ]
    assert decode(spark, payloads) == [
        {TIME: "a", DIRECTION: "b"},
        {POWER: "2"},
        {CURVE: "\ufffd"},
    ]


def test_fast_path_and_fallback_decode_consistently(spark):
    base_record = dict(zip(WIRE_FIELDS, ("01 01 2018 00:10", "-1.5", "", " 3 ", "4")))
    records = [
        base_record,
        {"turbine_id": "7", **base_record},
        {**base_record, "turbine_id": "7"},
        dict(reversed(base_record.items())),
    ]
    records += [
        {**base_record, SPEED: value} for value in ('1","x":"2', "1\\", "1\n", "1e2")
    ]
    payloads = [
        json.dumps(record, separators=(",", ":"), ensure_ascii=False)
        for record in records
    ]
    assert decode(spark, payloads) == [
        {name: record[name] for name in WIRE_FIELDS} for record in records
    ]
    fast_path_df = create_df(spark, zip(payloads), "payload string").filter(
        split_plain_payload(F.col("payload")).isNotNull()
    )
    assert_same_rows(fast_path_df.collect(), zip(payloads[:2]))


def test_non_string_values_preserve_raw_text(spark):
    values = [
        "1.50",
        "1e2",
        "-0",
        "12345678.5",
        "0.0001",
        "1E+999",
        "true",
        '{"v":1.5}',
        "[1,2]",
    ]
    values += ["[1e2, 2]", '[ [ ], "]\\"" ,{ } ]', f'{{"{POWER}" : [1.0e0]}}']
    assert decode(spark, [f'{{"{POWER}": {value}}}' for value in values]) == [
        {POWER: value} for value in values
    ]
    escaped_key_payload = r'{"Wind Speed (m\/s)":1.10,"Wind Direction (\u00b0)" : 2.20}'
    embedded_key_payload = json.dumps({TIME: f',"{POWER}":1.50,'})
    assert decode(spark, [escaped_key_payload, embedded_key_payload]) == [
        {SPEED: "1.10", DIRECTION: "2.20"},
        {TIME: f',"{POWER}":1.50,'},
    ]


def test_duplicate_keys_keep_raw_text_of_last_top_level_value(spark):
    templates = [
        '{"@": [1, 1], "@": [2, 2], "x": {"@": [3, 3]}}',
        '{"@": [ ], "@": "[x"}',
    ]
    payloads = [template.replace("@", POWER) for template in templates]
    assert decode(spark, payloads) == [{POWER: "[2, 2]"}, {POWER: "[x"}]


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


JSON_FRAGMENTS = st.sampled_from(
    [
        *'[]{},:" \n\\x1',
        "null",
        "{}",
        ",null]",
        ",{}]",
        f'"{TIME}":',
        f'{{"{TIME}":"1"}}',
    ]
)
JSON_PREFIXES = st.sampled_from(
    ["", "{}", '{"a":[1,{}]}', f'{{"{TIME}":"1"}}', '{"a":']
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.builds(
            operator.add,
            JSON_PREFIXES,
            st.lists(JSON_FRAGMENTS, max_size=4).map("".join),
        ),
        min_size=200,
    )
)
def test_is_object_matches_strict_parser_with_trailing_content(spark, payloads):
    assert [record is not None for record in decode(spark, payloads)] == list(
        map(is_json_object, payloads)
    )
    members_df = with_json_members(
        create_df(spark, enumerate(payloads), "place int, payload string")
    )
    assert [row.members is not None for row in sorted(members_df.collect())] == list(
        map(is_json_object, payloads)
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text(min_size=1) | st.just("1.5")] * 5), min_size=20
    )
)
def test_encode_decode_round_trip(spark, records):
    df = create_df(
        spark, records, "a string, b string, c string, d string, e string"
    ).toDF(*WIRE_FIELDS)
    assert_same_rows(
        decode_messages(encode_messages(df)).select(*WIRE_FIELDS).collect(), records
    )


def test_encoding_includes_arbitrary_columns_and_omits_null_or_empty_values(spark):
    df = create_df(spark, [(" x ", "", None)], "a string, b string, c string").toDF(
        "a.b `c`", "empty", "null"
    )
    turbine_id, body = encode_messages(df, sender=7).first()
    assert (turbine_id, json.loads(body)) == (7, {"a.b `c`": " x "})


def test_ingest_time_can_be_injected(spark):
    row = with_ingest_time(
        spark.range(1), F.lit("2020-03-05 23:59").cast("timestamp_ntz")
    ).first()
    assert (row.create_date, row.create_ts) == (
        date(2020, 3, 5),
        datetime(2020, 3, 5, 23, 59),
    )
