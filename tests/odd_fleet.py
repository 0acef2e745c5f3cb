"""A small fleet dataset covering many data quality issues. All data, including the corrupt strings, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

from gustline.signals import WIRE_FIELDS
from tests.support import START, timestamp_at, make_payload, make_reading

HOT, FROZEN, UNREGISTERED, SILENT = 1, 4, 8, 9
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "12,5",
    'bad "crc"',
    "欠測",
    "1d",
    "\t5",
    "0x1p3",
    "-",
    "1.2.3",
]
EDGE_CASE_NUMBERS = [
    " 200 ",
    "6E2",
    "+1000.",
    ".5",
    "-0",
    "-999",
    "-1",
    "99.9",
    "360",
    "2e-7",
]
EDGE_CASE_TIMES = [
    "1 1 2018 0:5",
    "01 01 2018 10:20:59",
    "01 01 2018 10:20 UTC\nsecond line",
    "01 01 2018",
    "01 01 2018 24:00",
    "01 01 2018 10:601",
    "01 01 20181",
    "31 02 2018 10:20",
    "2018-01-01 10:20",
    " 01 01 2018 10:20",
    "11 03 2018 02:30",
    "07 02 2036 06:28",
    "01 01 0001 00:00",
    "31 12 9999 23:59",
]


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    readings = _build_readings(rng)
    return {
        "readings": readings,
        "topic_messages": _build_messages(rng),
        "export_rows": _build_export_rows(rng, readings),
        "logger_files": _files(),
        "turbines": [
            (HOT, 10, "Ørn", 2000),
            (2, 10, "Ørn", 2000),
            (3, 10, "ørn", 2000),
            (FROZEN, 10, None, 1500),
            (5, None, "Ørn", 0),
            (6, 11, "Falk", None),
            (SILENT, 10, "Unused", 2000),
        ],
        "signal_mappings": _build_mappings(),
    }


def _build_measures(rng: random.Random, turbine_id: int | None, minute: float) -> list:
    speed = round(max(0.0, 7 + 5 * math.sin(minute / 400) + rng.gauss(0, 0.4)), 2)
    theoretical_power = round(16000 / (1 + math.exp(8 - speed))) / 8
    state = (minute // 90 + (turbine_id or 0) * 5) % 17
    power = {0: 0, 1: min(theoretical_power, 200), 2: theoretical_power / 4}.get(
        state, round(theoretical_power * rng.gauss(7.6, 0.3)) / 8
    )
    direction = (
        187.3
        if turbine_id == FROZEN
        else round((350 + minute / 20 + rng.gauss(0, 9)) % 360, 1)
    )
    values = [
        power,
        7.3 if turbine_id == FROZEN or state == 3 else speed,
        theoretical_power,
        direction,
    ]
    if rng.random() < 0.08:
        values[rng.randrange(4)] = rng.choice(
            INVALID_NUMBERS
            if turbine_id == FROZEN
            else INVALID_NUMBERS + EDGE_CASE_NUMBERS
        )
    return values


def _build_readings(rng: random.Random) -> list[tuple]:
    minute_offsets = range(-2 * 1440, 4 * 1440, 10)
    points = [
        (turbine_id, minute)
        for turbine_id in (2, 3, FROZEN)
        for minute in minute_offsets
        if rng.random() > 0.1
    ]
    points = [
        (turbine_id, minute)
        for turbine_id, minute in points
        if (minute // 70 + turbine_id) % 29
    ]
    points += [(HOT, rng.randrange(-1440, 1440)) for _ in range(1400)]
    points += [
        (turbine_id, minute + 3)
        for turbine_id in (5, UNREGISTERED, None)
        for minute in range(-200, 200, 10)
    ]
    rows = [
        make_reading(
            turbine_id,
            minute,
            *_build_measures(rng, turbine_id, minute),
            stored=timestamp_at(minute + rng.choice([2.5, 60, 61, 3000])),
        )
        for turbine_id, minute in points
    ]
    rows += rng.sample(rows, 100) + [rows[0]] * 300
    rows += [(turbine_id, None, *rest) for turbine_id, _, *rest in rng.sample(rows, 30)]
    rows += [
        (turbine_id, signal_date, None, *rest)
        for turbine_id, signal_date, _, *rest in rng.sample(rows, 30)
    ]
    anomalous_timestamps = [
        datetime(2018, 3, 11, 1, 50) + timedelta(minutes=10 * step) for step in range(9)
    ]
    anomalous_timestamps += [
        datetime(1969, 12, 31, 23, 55),
        datetime(2036, 2, 7),
        timestamp_at(10.0001),
        timestamp_at(20.0002),
        timestamp_at(30.0002),
    ]
    rows += [
        make_reading(6, signal_ts, 0, 9, 900, 45) for signal_ts in anomalous_timestamps
    ]
    return rows + [
        make_reading(None, None),
        make_reading(7, 0),
        make_reading(7, 10, None, 5, 100, 0),
        make_reading(7, 20, "-", 5, 1, 180),
    ]


def _build_messages(rng: random.Random) -> list[tuple]:
    messages = []
    for turbine_id in (HOT, 2, 3, FROZEN, 5, UNREGISTERED, None):
        for minute in range(
            4000, 5700 - 90 * (turbine_id or 0), 3 if turbine_id == HOT else 10
        ):
            if (minute // 100 + (turbine_id or 0)) % 9:
                delay_minutes = rng.choice([1] * 30 + [0, 120, 121, -5, 15000])
                messages.append(
                    (
                        turbine_id,
                        timestamp_at(minute + delay_minutes),
                        make_payload(minute, *_build_measures(rng, turbine_id, minute)),
                    )
                )
    messages += rng.sample(messages, 60)
    messages += [
        (2, timestamp_at(4500), make_payload(time_text, 1, 2, 300, 4))
        for time_text in EDGE_CASE_TIMES
    ]
    messages += [
        (2, timestamp_at(4100), make_payload(4050, power, 2, 3, 4))
        for power in ("1", "1.0", " 1e0", "2", "0", "-0", None)
    ]
    valid_record = dict(zip(WIRE_FIELDS, ("03 01 2018 20:00", "1", "2", "3", "4")))
    edge_case_payloads = [
        None,
        b"",
        b" ",
        b"{}",
        b"null",
        b"204",
        b"heartbeat",
        b"\xff\xe2\x82",
        json.dumps([valid_record]).encode(),
        json.dumps(valid_record).encode()[:-9],
        json.dumps(valid_record).encode() + b" and more",
        json.dumps(valid_record).encode() * 2,
        json.dumps(valid_record, indent=1).encode(),
        json.dumps(valid_record, ensure_ascii=False).encode("latin-1"),
        json.dumps(
            {
                **valid_record,
                WIRE_FIELDS[1]: 12.5,
                WIRE_FIELDS[2]: None,
                "Extra": {"Inner": [1]},
            }
        ).encode(),
        json.dumps(
            {name.lower(): text for name, text in valid_record.items()}
        ).encode(),
        str(valid_record).encode(),
    ]
    messages += [(3, timestamp_at(4321), payload) for payload in edge_case_payloads]
    rng.shuffle(messages)
    return [(message_id, *message) for message_id, message in enumerate(messages)]


def _build_export_rows(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    readings_in_range = [
        row for row in readings if row[2] and abs(row[2] - START) < timedelta(days=1)
    ]
    rows = [
        (row[0], f"{row[2]:%d %m %Y %H:%M}", *row[5:])
        for row in rng.sample(readings_in_range, 900)
    ]
    rows += [
        (turbine_id, time_text, "77", *rest)
        for turbine_id, time_text, _, *rest in rng.sample(rows, 40)
    ]
    rows += [
        (3, f"{timestamp_at(minute):%d %m %Y %H:%M}", "78", "5", "90", "10")
        for minute in range(0, 300, 5)
    ]
    rows += [(2, time_text, "1", "2", "3", "4") for time_text in EDGE_CASE_TIMES]
    return (
        rows + rows[:20] + [(None,) * 6, (2, "", " a,b ", '"', "back\\slash\\", "#é")]
    )


def _files() -> list[tuple]:
    header = ",".join(WIRE_FIELDS)
    line = "01 01 2018 00:10,1,2,3,4"
    file_texts = [
        f"{header}\n{line}\n",
        f"{header}\n{line}\n",
        f"\ufeff\r\n\n{header}\r\n{line}\r\n\r\n{header}\r\n{line},5\r\n1 1 2018 0:5,x\r\n \r\n,,,,",
        'TS,Remark,P,P,Wind Speed (m/s)\n"01 01 2018 00:20","a, ""b""", 7 ,8,""\n',
        f"{header},{WIRE_FIELDS[1]},,\n01 01 2018 00:30,,2,3,4,5,6,7",
        f"Step,{WIRE_FIELDS[1].upper()}, Date/Time\n1,2,3",
        f"{line}\n{line}\n01 01 2018 00:40,1,2,3,4",
        header,
        "\n\r\n",
        "\ufeff",
        "",
        "",
        None,
        None,
    ]
    files = [
        (file_id, 2, "log.csv", timestamp_at(-(file_id % 2)), text)
        for file_id, text in enumerate(file_texts)
    ]
    return files + [
        (90 + index, turbine_id, "log.csv", START, file_texts[0])
        for index, turbine_id in enumerate((None, None, 3))
    ]


def _build_mappings() -> list[tuple]:
    time_field, power_field, speed_field, curve_field, direction_field = WIRE_FIELDS
    mapping_sets = {
        "header": [
            ("TS", time_field),
            ("P", power_field),
            ("P", curve_field),
            ("Step", "P"),
            (direction_field, None),
            (None, speed_field),
        ],
        "label": [
            (power_field, "kw"),
            (power_field, "kw"),
            (speed_field, "a"),
            (speed_field, None),
            (curve_field.lower(), "b"),
            (None, "c"),
        ],
        "rename": [
            ("activepower_kw", "feed"),
            ("feed", "grid `feed` (k.W)"),
            ("windspeed_m_s", "Turbine_ID"),
            ("SIGNAL_TS", "time"),
            ("create_ts", "Create_TS"),
            ("create_date", ""),
            (None, "x"),
        ],
    }
    rules = [
        (set_name, *rule) for set_name, pairs in mapping_sets.items() for rule in pairs
    ]
    return [(mapping_id, *rule) for mapping_id, rule in enumerate(rules)][::-1]
