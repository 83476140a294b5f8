"""Generators for small input tables dominated by edge cases.

All data is synthetic, including the malformed payloads and lines. Values are sampled from short lists, so ties,
duplicates and boundary values are common. The data is skewed: one device and one run hold a third of the rows.
"""

from __future__ import annotations

import datetime
import json
import math
import random
from functools import cache

from tests.support import NOON_EPOCH_SECONDS

NAN, INF = math.nan, math.inf

DEVICES = ["hot"] * 8 + [
    "a",
    "A",
    " a",
    "b/1",
    "007",
    "",
    "Kühl🚚",
    "x" * 300,
    'q"u,o\nte',
    "unknown",
    None,
    None,
]
FLAGS = ["false"] * 14 + [
    "true",
    "TRUE",
    "True",
    "1",
    "0",
    " true",
    "untrue",
    "yes",
    "",
    None,
]
SURFACES = [
    "Smooth",
    "Bumpy",
    "Bumpy",
    "Severe",
    "Severe",
    "bumpy",
    "Bumpy, wet",
    " ",
    "",
    None,
    "e\r\n" * 900,
    '\\"#',
]
TEMPERATURES = [
    4.25,
    5.5,
    6.0,
    6.0,
    6.0,
    7.75,
    8.0,
    8.0000001,
    9.5,
    12.0,
    2.0,
    -127.0,
    23.5,
    24.0,
    24.5,
    1.005,
    -2.675,
]
MODEL_TEMPERATURES = [2.0002716779708862, 8.00121283531189]
HUMIDITIES = [50.0, 50.0, 50.0, 75.0494270324707, 75.05, 90.0]
INVALID_SENSOR_VALUES = [None, NAN, INF, -INF]

ACCEL_X_VALUES = [
    0.0,
    0.1,
    1.5,
    4.0,
    18.0,
    -3.0,
    -9.0,
    -3.385274648666382,
    -2.7918328046798706,
    -0.4770527631044388,
]
ACCEL_X_VALUES += [0.443628191947937, 3.5448191165924072, 17.2159423828125]
ACCEL_Y_VALUES = [0.0, 0.0, 0.6234141290187836, 0.7]
ACCEL_Z_VALUES = [9.8] * 12 + [
    9.6,
    10.1,
    12.5,
    1.0,
    21.0,
    2.6046788692474365,
    5.347089529037476,
    16.13599729537964,
]

INVALID_ISO_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2025-02-30T12:00:00",
    "2025-05-12T24:00:00",
    "2025-05-12T12:00:60Z",
    "2025-05-12",
]
INVALID_ISO_TIMESTAMPS += [
    "2025-05-12 12:00:00",
    " 2025-05-12T12:00:00",
    "2025-05-12T12:00:00\n",
    "2025-05-12T12:00:00+0200",
]
INVALID_EPOCH_SECONDS = [None, 0, -5, 4102444801, 2**63 - 1, -(2**63)]

NUMBER_STRINGS = [
    "",
    "NaN",
    "nan",
    "Infinity",
    "1e3",
    "-.5",
    "+5.",
    "1d",
    " 4",
    "0x10",
    "--",
    "4°C",
    "1e",
    "٤",
]
INTEGER_STRINGS = [
    "",
    "0",
    "-7",
    "+7",
    "007",
    "1.0",
    "1e3",
    " 1",
    "9223372036854775807",
    "9223372036854775808",
]

TOPICS = ["fleet/telemetry/a"] * 12 + [
    "fleet/telemetry",
    "fleet/telemetry/",
    "fleet/telemetry/a/probe",
]
TOPICS += ["fleet/telemetry_test/a", "Fleet/telemetry/a", "yard/fleet/telemetry/a", ""]

EDGE_CASE_PAYLOADS = [
    b"",
    b" ",
    b"{}",
    b"null",
    b"5",
    b'"online"',
    b'""',
    b"true",
    b"[]",
    b'[{"device_id": "a"}]',
    b'[{"a": 1, "a": 2}]',
    b' \t\r\n{"device_id": "a"}\n',
    b'{"device_id": "a"} OK',
    b'{"device_id": "a"}{"device_id": "b"}',
    b'{"device_id": "a"},{"seal": "1"}',
    b'{"device_id": "a"}]}',
    b'{"device_id": "a"},{}],"elements":[{"device_id": "b"}',
    b'{"device_id": "a",}',
    b'{"device_id": "a"',
    b"{'device_id': 'a'}",
    b'{device_id: "a"}',
    b'{"temp_c": NaN}',
    b'{"other": -Infinity}',
    b'{"temp_c": 04}',
    b'{"temp_c": 4.}',
    b'{"temp_c": +4}',
    b'{"temp_c": 4 /* note */}',
    b'{"device_id": "tab\there"}',
    b'{"other": "\\x"}',
    b'{"device_id": "\t,"temp_c": 1}',
    b'\xef\xbb\xbf{"device_id": "a"}',
    b'{"device_id": "a"}\x00',
    b'\x0c{"device_id": "a"}',
    b"\xff\xfe\x00",
    b'{"device_id": "caf\xe9", "road_surface": "\xf0\x9f\x9a"}',
    b'{"device_id": "\\u00e9\\n\\"\\ud83d\\ude9a", "temp\\u005fc": 9}',
    b'{"temp_c": 9.5, "temp_c": "9.5", "humidity": null, "humidity": 3}',
    b'{"device_id": {"a": 1, "a": 2}, "temp_c": 3}',
    b'{"device_id": "a", "device_id": {"a": 1, "a": 2}}',
    b'{"trailer": {"device_id": "b", "temp_c": 20}, "Temp_C": 30, "seal": 1, "damage": 2, "elements": 3}',
    b'{"ml\\u005fstate": 2.0, "ml_label": "\xff"}',
    b'{"ml_state": null, "timestamp": -0, "accel_x": 1E2, "accel_y": 123456789012345678901234567890123456789012}',
]
JSON_VALUES = [
    None,
    True,
    False,
    "true",
    "FALSE",
    "yes",
    " a, b ",
    "",
    1,
    0,
    4.5,
    9.0,
    2**63,
    -(2**63),
    [1],
    {"a": 1},
]


@cache
def build(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    draw = random.Random(seed)
    telemetry = _generate_telemetry(draw)
    return {
        "telemetry": telemetry,
        "location_log": _add_duplicates(
            draw, [_random_location_row(draw) for _ in range(700)]
        ),
        "legacy_readings": _add_duplicates(
            draw, [_random_legacy_row(draw) for _ in range(300)]
        ),
        "sensor_ticks": _add_duplicates(draw, _generate_ticks(draw)),
        "broker_messages": _assign_ids(
            "message_id", _add_duplicates(draw, _generate_messages(draw))
        ),
        "staging_lines": _generate_line_rows(
            draw, [_random_staging_line(draw) for _ in range(500)]
        ),
        "master_log_lines": _generate_line_rows(
            draw,
            [_random_master_line(draw, draw.choice(telemetry)) for _ in range(500)],
        ),
        "shock_samples": _generate_samples(draw, _random_acceleration, "target_shock"),
        "road_samples": _generate_samples(draw, _random_acceleration, "target_road"),
        "spoilage_samples": _generate_samples(draw, _random_climate, "target_spoilage"),
        "road_segments": _assign_ids(
            "segment_id",
            _add_duplicates(draw, [_random_segment(draw) for _ in range(110)]),
        ),
        "route_requests": _assign_ids(
            "request_id",
            _add_duplicates(draw, [_random_route_request(draw) for _ in range(150)]),
        ),
    }


def _maybe_edge_case(
    draw: random.Random, default: object, edge_cases: list, probability: float = 0.1
) -> object:
    return draw.choice(edge_cases) if draw.random() < probability else default


def _add_duplicates(draw: random.Random, rows: list) -> list:
    rows = rows + draw.choices(rows, k=len(rows) // 5)
    draw.shuffle(rows)
    return rows


def _assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [
        {**row, id_column: index * 7919 % 10007 - 50} for index, row in enumerate(rows)
    ]


def _random_epoch_second(draw: random.Random) -> int:
    start = NOON_EPOCH_SECONDS + draw.choice(
        [0, 0, 0, 900, 1501, 43190, 86400, -3456000]
    )
    return start + draw.choice([0, 10, 20, 60, 61, 121, 180, 299, 300, 301])


def _random_iso_timestamp(draw: random.Random, epoch_seconds: int) -> str:
    offset_minutes, tz_suffix = draw.choice(
        [(0, "Z"), (0, ""), (120, "+02:00"), (-210, "-03:30")]
    )
    local_time = datetime.datetime.fromtimestamp(
        epoch_seconds + 60 * offset_minutes, datetime.UTC
    )
    return f"{local_time:%Y-%m-%dT%H:%M:%S}{draw.choice(['', '', '.5', '.000001', '.999999', '.1234561'])}{tz_suffix}"


def _random_climate(draw: random.Random) -> dict:
    return {
        "temp_c": _maybe_edge_case(
            draw, draw.choice(TEMPERATURES + MODEL_TEMPERATURES), INVALID_SENSOR_VALUES
        ),
        "humidity": _maybe_edge_case(
            draw, draw.choice(HUMIDITIES), INVALID_SENSOR_VALUES
        ),
    }


def _random_acceleration(draw: random.Random) -> dict:
    axes = {
        "accel_x": ACCEL_X_VALUES,
        "accel_y": ACCEL_Y_VALUES,
        "accel_z": ACCEL_Z_VALUES,
    }
    return {
        axis: _maybe_edge_case(draw, draw.choice(values), INVALID_SENSOR_VALUES, 0.04)
        for axis, values in axes.items()
    }


def _random_position(draw: random.Random) -> dict:
    edge_cases = [
        (0.0, 0.0),
        (0.0, 5.0),
        (90.0, -180.0),
        (-90.0, 180.0),
        (999.9, 999.9),
        (None, 1.0),
        (1.0, NAN),
        (INF, 1.0),
    ]
    near_origin = (
        draw.randrange(-6, 6) / 100 + 0.001,
        draw.randrange(-6, 6) / 100 - 0.001,
    )
    return dict(
        zip(
            ("latitude", "longitude"),
            _maybe_edge_case(draw, near_origin, edge_cases, 0.2),
        )
    )


def _random_reading(draw: random.Random) -> dict:
    epoch_seconds = _random_epoch_second(draw)
    return {
        "device_id": draw.choice(DEVICES),
        **_random_climate(draw),
        **_random_position(draw),
        "timestamp": _maybe_edge_case(draw, epoch_seconds, INVALID_EPOCH_SECONDS),
        "ingested_at": _maybe_edge_case(
            draw,
            _random_iso_timestamp(
                draw, epoch_seconds + draw.choice([0, 0, 15, 45, -7, 5000])
            ),
            INVALID_ISO_TIMESTAMPS,
        ),
        "processed_at": _maybe_edge_case(
            draw,
            _random_iso_timestamp(draw, epoch_seconds + 60),
            INVALID_ISO_TIMESTAMPS[1:],
            0.03,
        ),
    }


def _generate_telemetry(draw: random.Random) -> list[dict]:
    def random_labelled_reading() -> dict:
        flags = {
            "ml_shock_prediction": draw.choice(FLAGS),
            "ml_spoilage_risk": draw.choice(FLAGS),
        }
        return {
            **_random_reading(draw),
            **flags,
            "ml_road_surface": draw.choice(SURFACES),
        }

    def generate_device_readings(
        device_id: str, points: list[tuple], shock: str = "false"
    ) -> list[dict]:
        overrides = {"device_id": device_id, "ml_shock_prediction": shock}
        return [
            {
                **random_labelled_reading(),
                **overrides,
                "timestamp": epoch_seconds,
                "temp_c": temp_c,
            }
            for epoch_seconds, temp_c in points
        ]

    rows = [random_labelled_reading() for _ in range(900)]
    rows += generate_device_readings("single", [(NOON_EPOCH_SECONDS, 7.0)])
    rows += generate_device_readings(
        "dead_probe",
        [(NOON_EPOCH_SECONDS, NAN), (NOON_EPOCH_SECONDS + 10, None)],
        shock="True",
    )
    rows += generate_device_readings(
        "on_the_limit", [(NOON_EPOCH_SECONDS + 10 * step, 8.0) for step in range(60)]
    )
    rows += generate_device_readings(
        "stuck", [(NOON_EPOCH_SECONDS + 3000 * step, 0.1) for step in range(50)]
    )
    rows += generate_device_readings(
        "two_times",
        [(NOON_EPOCH_SECONDS + 10 * (step % 2), 3.0 + step / 4) for step in range(8)],
    )
    rows += generate_device_readings(
        "warming",
        [
            (NOON_EPOCH_SECONDS + 600 * step, 4.0 + step / 8 + step % 2 / 16)
            for step in range(12)
        ],
    )
    rows += generate_device_readings("no_clock", [(None, 9.0), (0, 9.0), (-1, 9.0)])
    rows += generate_device_readings(
        "whole_range", [(1, 3.0), (NOON_EPOCH_SECONDS, 4.0), (4102444800, 5.0)]
    )
    return _assign_ids("reading_id", _add_duplicates(draw, rows))


def _random_location_row(draw: random.Random) -> dict:
    epoch_seconds = _random_epoch_second(draw)
    edge_cases = [
        *INVALID_ISO_TIMESTAMPS,
        "0",
        "4102444801",
        "-5",
        "+5",
        "1.5",
        "9" * 25,
        f" {NOON_EPOCH_SECONDS}",
        f"00{NOON_EPOCH_SECONDS}",
    ]
    timestamp = _maybe_edge_case(
        draw,
        draw.choice([str(epoch_seconds), _random_iso_timestamp(draw, epoch_seconds)]),
        edge_cases,
    )
    return {
        "device_id": draw.choice([*DEVICES[:-4], None, "hired"]),
        **_random_position(draw),
        "timestamp": timestamp,
    }


def _random_legacy_row(draw: random.Random) -> dict:
    return {
        **_random_reading(draw),
        **_random_acceleration(draw),
        "shock_event": draw.choice([False, False, True, None]),
    }


def _generate_ticks(draw: random.Random) -> list[dict]:
    ticks = []
    for run_id, num_ticks in enumerate([400, 250, 250, 200, 60, 30, 2, 1]):
        uptime = draw.choice([0, 50, -5000])
        for _ in range(num_ticks):
            device_id = (
                "lone"
                if num_ticks == 1
                else _maybe_edge_case(draw, f"truck_{run_id % 3}", ["swapped"], 0.02)
            )
            tick = {
                "run_id": run_id,
                "device_id": device_id,
                "boot_epoch": NOON_EPOCH_SECONDS + run_id,
                "uptime_ms": uptime,
            }
            ticks.append(
                {
                    **tick,
                    **_random_climate(draw),
                    **_random_acceleration(draw),
                    **_random_position(draw),
                }
            )
            ms_to_reset_window = 5000 - uptime % 5000 + draw.choice([0, 99, 100])
            uptime += draw.choice(
                [
                    1,
                    100,
                    500,
                    500,
                    1000,
                    1000,
                    ms_to_reset_window,
                    _maybe_edge_case(draw, 250, [10000, 9999, 3600000]),
                ]
            )
    return ticks


def _generate_messages(draw: random.Random) -> list[dict]:
    schema_variants = [
        {
            "ml_shock_prediction": "false",
            "ml_road_surface": "Bumpy",
            "ml_spoilage_risk": "true",
        },
        {"is_shock": False, "road_surface": "Severe, wet", "is_spoil": True},
        {
            "shock_event": False,
            "ml_shock_prediction": False,
            "ml_state": 1,
            "ml_label": "DRIVING",
            "accel_z": 9.81,
        },
        {
            "ml_shock_prediction": None,
            "is_shock": "true",
            "ml_road_surface": 1,
            "road_surface": "",
            "ml_confidence": 1,
        },
    ]
    payloads = []
    for _ in range(300):
        defaults = {
            "device_id": draw.choice(DEVICES),
            "temp_c": 4.52,
            "humidity": 57,
            "latitude": 47.683735,
        }
        values = {
            **defaults,
            "longitude": -0.3,
            "timestamp": _random_epoch_second(draw),
            **draw.choice(schema_variants),
        }
        message = {
            key: _maybe_edge_case(draw, value, JSON_VALUES)
            for key, value in values.items()
            if draw.random() > 0.05
        }
        payloads.append(
            (
                draw.choice(TOPICS),
                json.dumps(message, ensure_ascii=draw.random() < 0.5).encode(),
            )
        )
    payloads += [(TOPICS[0], payload) for payload in EDGE_CASE_PAYLOADS]
    # The arrival times cover the first hour of daylight saving time in the test time zone.
    start = datetime.datetime(2025, 3, 9, 2, tzinfo=datetime.UTC)
    delays = [0, 1, 500_000, 59_999_999, 12_600_000_000, 79_199_000_120]
    arrival_times = [start + datetime.timedelta(microseconds=delay) for delay in delays]
    return [
        {"topic": topic, "payload": payload, "received_at": draw.choice(arrival_times)}
        for topic, payload in payloads
    ]


def _fields(draw: random.Random) -> list[str]:
    numeric_fields = (
        draw.choice(["4.5", "9", "-15.0", "-14.9", "-20"]),
        "50",
        "47.1",
        "8",
    )
    temp_c, humidity, latitude, longitude = (
        _maybe_edge_case(draw, text, NUMBER_STRINGS) for text in numeric_fields
    )
    device_id = draw.choice(
        [
            "hot",
            "hot",
            "a",
            " a",
            "007",
            "b/1",
            "Kühl🚚",
            'q"',
            "",
            "device_id",
            "timestamp",
        ]
    )
    labels = [
        draw.choice(FLAGS) or "",
        draw.choice(["Smooth", " Bumpy ", "", '"x"', "\\"]),
        "false",
    ]
    epoch_seconds = _maybe_edge_case(
        draw, str(_random_epoch_second(draw)), INTEGER_STRINGS, 0.2
    )
    return [
        device_id,
        temp_c,
        humidity,
        *labels,
        latitude,
        longitude,
        epoch_seconds,
        _maybe_edge_case(
            draw, _random_iso_timestamp(draw, NOON_EPOCH_SECONDS), ["", "x"]
        ),
    ]


def _random_staging_line(draw: random.Random) -> str:
    fields = _fields(draw)
    if draw.random() < 0.2:
        return ",".join(
            [fields[8], *fields[:3], "4.7", *fields[6:8], *fields[3:6], "0.1"]
        )
    return ",".join(fields)


def _random_master_line(draw: random.Random, telemetry_row: dict) -> str:
    fields = [*_fields(draw), _random_iso_timestamp(draw, NOON_EPOCH_SECONDS)]
    if draw.random() < 0.6:
        fields[0], fields[8] = telemetry_row["device_id"] or "", str(
            telemetry_row["timestamp"]
        )
        fields[1], fields[4] = (
            _maybe_edge_case(draw, str(telemetry_row["temp_c"]), ["", "1"], 0.3),
            telemetry_row["ml_road_surface"] or "",
        )

    def maybe_quote(field: str) -> str:
        needs_quotes = any(character in field for character in ',"\r\n')
        return (
            '"' + field.replace('"', '""') + '"'
            if needs_quotes != (draw.random() < 0.03)
            else field
        )

    return ",".join(map(maybe_quote, fields))


def _generate_line_rows(draw: random.Random, lines: list[str]) -> list[dict]:
    def maybe_corrupt(line: str) -> str:
        return _maybe_edge_case(
            draw,
            line,
            [
                "",
                " ",
                line[: len(line) // 2],
                line + line,
                line + ",",
                f'"{line}',
                f'""x{line}',
            ],
        )

    rows = [
        {"file_id": draw.choice([1, 1, 2, 3, 9]), "line": maybe_corrupt(line)}
        for line in lines
    ]
    return _assign_ids("line_id", _add_duplicates(draw, rows))


def _generate_samples(
    draw: random.Random, generate_features, target_column: str
) -> list[dict]:
    rows = [
        {
            **generate_features(draw),
            target_column: draw.choice([0, 0, 0, 1, 1, 2, -1, None]),
        }
        for _ in range(200)
    ]
    return _assign_ids("sample_id", _add_duplicates(draw, rows))


def _random_node_id(draw: random.Random) -> int | None:
    return _maybe_edge_case(draw, draw.randrange(40), [None, 99], 0.04)


def _random_segment(draw: random.Random) -> dict:
    far_from_readings = {
        "latitude": 1.0 + draw.random(),
        "longitude": 1.0 + draw.random(),
    }
    return {
        "from_node": _random_node_id(draw),
        "to_node": _random_node_id(draw),
        "length_m": _maybe_edge_case(
            draw, draw.choice([500, 1000, 1000, 1500, 150_000]), [None, 0, -1]
        ),
        "points": _maybe_edge_case(
            draw,
            [far_from_readings, _random_position(draw)],
            [None, [], [None], [far_from_readings]],
            0.4,
        ),
    }


def _random_route_request(draw: random.Random) -> dict:
    depot = _maybe_edge_case(draw, 7, [_random_node_id(draw)], 0.6)
    return {
        "device_id": draw.choice(DEVICES),
        "origin_node": _random_node_id(draw),
        "destination_node": depot,
    }
