"""Tests for the jobs that read broker messages, using Python's JSON parser as the reference."""

from __future__ import annotations

import hashlib
import json
import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from statistics import fmean

import pytest

from frostline.functions.strict_json import ALLOW_DUPLICATE_KEYS_SETTING
from frostline.plans import intake
from frostline.sources.messages import matches_topic
from frostline.streaming.alerts import stream_first_breach
from frostline.streaming.bridge import Bridge, bridge_ingest_stream
from frostline.streaming.deduplication import (
    deduplicate_messages,
    stream_message_deduplication,
)
from frostline.streaming.positions import stream_latest_position
from frostline.streaming.runner import TriggerConfig
from frostline.streaming.worker import (
    ArchiveWorker,
    bridge_worker_handover,
    messages_to_status_stream,
)
from tests import odd_tables
from tests.support import (
    assert_rows_equal,
    make_input_df,
    read_input_rows,
    collect_rows,
    stop_after_writes,
    read_output_table,
    wait_until,
    write_tables,
)

INVALID = object()


def is_subscribed(message: dict) -> bool:
    return message["topic"] == "fleet/telemetry" or message["topic"].startswith(
        "fleet/telemetry/"
    )


def decode(payload: bytes) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            payload.decode("utf-8", "replace"), parse_constant=reject_constant
        )
    except ValueError:
        return INVALID


def fault(message: dict) -> str | None:
    value = decode(message["payload"])
    if not is_subscribed(message):
        return "off_topic"
    if not message["payload"]:
        return "empty"
    return (
        "invalid_json"
        if value is INVALID
        else None if isinstance(value, dict) else "not_object"
    )


def decode_valid_messages(messages: list[dict]) -> list[tuple[dict, dict]]:
    return [
        (message, decode(message["payload"]))
        for message in messages
        if not fault(message)
    ]


def get_typed_field(
    body: dict, key: str, field_type: type, default: object = None
) -> object:
    value = body.get(key)
    if field_type is float and type(value) is int:
        return float(value)
    return (
        value
        if type(value) is field_type
        and (field_type is not int or -(2**63) <= value < 2**63)
        else default
    )


def flag(body: dict, *keys: str) -> bool:
    normalized_values = (str(body.get(key)).lower() for key in keys)
    return next(
        (text == "true" for text in normalized_values if text in ("true", "false")),
        False,
    )


def expected_staging_log(messages: list[dict]) -> list[tuple]:
    return [
        (
            message["message_id"],
            get_typed_field(body, "device_id", str, "unknown"),
            *(get_typed_field(body, key, float, 0.0) for key in ("temp_c", "humidity")),
            get_typed_field(body, "is_shock", bool, False),
            get_typed_field(body, "road_surface", str, "Smooth"),
            get_typed_field(body, "is_spoil", bool, False),
            *(
                get_typed_field(body, key, float, 0.0)
                for key in ("latitude", "longitude")
            ),
            get_typed_field(body, "timestamp", int, 0),
            f"{message['received_at']:%Y-%m-%dT%H:%M:%S.%fZ}",
        )
        for message, body in decode_valid_messages(messages)
    ]


def expected_status(messages: list[dict]) -> list[tuple]:
    readings_by_device = defaultdict(list)
    for message, body in decode_valid_messages(messages):
        reading = (
            get_typed_field(body, "temp_c", float, 0.0),
            flag(body, "ml_shock_prediction", "is_shock"),
            message["received_at"],
        )
        readings_by_device[get_typed_field(body, "device_id", str, "unknown")].append(
            reading
        )
    rows = []
    for device_id, device_readings in readings_by_device.items():
        temps, shocks, times = zip(*device_readings)
        status_and_loss = (
            ("SPOILED", 50000.0) if max(temps) > 8 or any(shocks) else ("SAFE", 0.0)
        )
        rows.append(
            (
                device_id,
                len(device_readings),
                fmean(temps),
                max(temps),
                sum(shocks),
                max(times),
                *status_and_loss,
            )
        )
    return rows


def assert_messages_deduplicated(result, messages: list[dict]) -> None:
    deliveries = {
        (
            message["topic"],
            hashlib.sha256(message["payload"]).hexdigest(),
            len(message["payload"]),
            message["message_id"],
            message["received_at"].replace(tzinfo=None),
        )
        for message in filter(is_subscribed, messages)
    }
    actual_rows = collect_rows(result)
    assert set(actual_rows) <= deliveries
    assert sorted(row[:2] for row in actual_rows) == sorted(
        {delivery[:2] for delivery in deliveries}
    )


def test_bridge_writes_each_message_to_both_logs_or_quarantine(
    spark, data_dir, tmp_path
):
    messages = read_input_rows(data_dir, "broker_messages")
    expected = expected_staging_log(messages)
    assert_rows_equal(
        bridge_ingest_stream(spark, data_dir, str(tmp_path)), expected, tolerance=0
    )

    bridge = Bridge(spark, str(tmp_path))
    assert_rows_equal(
        bridge.location_log.read(),
        [(row[1], row[7], row[8], row[10]) for row in expected],
        tolerance=0,
    )
    assert_rows_equal(
        bridge.quarantine.read().select("message_id", "payload", "reason"),
        [
            (m["message_id"], m["payload"], fault(m))
            for m in messages
            if is_subscribed(m) and fault(m)
        ],
    )


def test_decodes_dialects_and_flags_lost_alerts(spark, data_dir):
    dialect_by_key = {
        "ml_state": "extended",
        "ml_shock_prediction": "firmware",
        "is_shock": "bridge",
    }
    expected = []
    for message, body in decode_valid_messages(
        read_input_rows(data_dir, "broker_messages")
    ):
        is_shock = flag(body, "ml_shock_prediction", "is_shock")
        is_spoil = flag(body, "ml_spoilage_risk", "is_spoil")
        expected.append(
            (
                message["message_id"],
                get_typed_field(body, "device_id", str, "unknown"),
                next(
                    (dialect for key, dialect in dialect_by_key.items() if key in body),
                    "other",
                ),
                is_shock,
                get_typed_field(
                    body,
                    "ml_road_surface",
                    str,
                    get_typed_field(body, "road_surface", str, "Smooth"),
                ),
                is_spoil,
                (is_shock and body.get("is_shock") is not True)
                or (is_spoil and body.get("is_spoil") is not True),
            )
        )
    assert_rows_equal(intake.message_dialect_decode(spark, data_dir), expected)


def test_decodes_extended_payloads_without_type_coercion(spark, data_dir):
    field_types = {
        "device_id": str,
        "timestamp": int,
        "shock_event": bool,
        "ml_confidence": float,
        "ml_state": int,
    }
    field_types |= {
        "ml_label": str,
        "ml_reason": str,
        "accel_x": float,
        "accel_y": float,
        "accel_z": float,
    }
    expected = [
        (
            message["message_id"],
            *(
                get_typed_field(body, key, field_type)
                for key, field_type in field_types.items()
            ),
        )
        for message, body in decode_valid_messages(
            read_input_rows(data_dir, "broker_messages")
        )
        if "ml_state" in body
    ]
    assert_rows_equal(
        intake.extended_payload_decode(spark, data_dir), expected, tolerance=0
    )


def test_quarantine_lists_reasons_and_keeps_payloads(spark, data_dir, tmp_path):
    rejected = [
        message
        for message in read_input_rows(data_dir, "broker_messages")
        if fault(message)
    ]
    assert_rows_equal(
        intake.message_quarantine(spark, data_dir, str(tmp_path)),
        [
            (
                message["message_id"],
                message["topic"],
                fault(message),
                len(message["payload"]),
            )
            for message in rejected
        ],
    )
    quarantined_df = read_output_table(spark, tmp_path / "rejected_messages").select(
        "message_id", "payload"
    )
    assert_rows_equal(
        quarantined_df,
        [(message["message_id"], message["payload"]) for message in rejected],
    )


def test_fuzzed_payload_parsing_matches_python_json(spark, tmp_path):
    # Synthetic payloads: a valid message with a few bytes inserted, replaced or removed.
    rng = random.Random(3)
    valid_payload = b'{"device_id": "a\\tb", "temp_c": -4.5e0, "x": [1, {"y": null}], "is_shock": true, "humidity": {"z": []}}'
    template = odd_tables.build()["broker_messages"][0]
    messages = []
    for message_id in range(6000):
        payload = bytearray(valid_payload)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(payload) + 1)
            payload[offset : offset + rng.randint(0, 2)] = rng.choices(
                b'{}[]",:\\ \n\t01e.-\xff', k=rng.randint(0, 1)
            )
        messages.append(
            {
                **template,
                "message_id": message_id,
                "topic": "fleet/telemetry",
                "payload": bytes(payload),
            }
        )
    data_dir = write_tables(tmp_path, broker_messages=messages)

    reasons_df = intake.message_quarantine(spark, data_dir).select(
        "message_id", "reason"
    )
    assert_rows_equal(
        reasons_df,
        [
            (message["message_id"], fault(message))
            for message in messages
            if fault(message)
        ],
    )
    assert_rows_equal(
        bridge_ingest_stream(spark, data_dir),
        expected_staging_log(messages),
        tolerance=0,
    )


def test_parses_deeply_nested_and_long_json_regardless_of_session_config(
    spark, tmp_path
):
    # Synthetic payloads that exceed typical JSON parser limits.
    nested_array = "[" * 20_000 + '"]"' + "]" * 20_000
    long_key = "k" * 60_000
    valid_members = [
        f'"x": {nested_array}',
        f'"road_surface": {nested_array}',
        f'"x": 1{"0" * 1200}',
        f'"{long_key}" : {{"{long_key}": 1}}',
    ]
    valid_members += [
        f'"temp_c": 4.5{"0" * 1200}',
        '"road_surface": "Severe", "road_surface": {"x": 1, "x": 2}',
    ]
    malformed_members = [
        f'"x": {nested_array[:-1]}',
        f'"x": {nested_array[:20_000]}1 2{nested_array[-20_000:]}',
        f'"{long_key}\\x": 1',
    ]
    payloads = [
        *(
            f'{{{member}, "device_id": "a"}}'
            for member in valid_members + malformed_members
        ),
        nested_array,
    ]
    template = {**odd_tables.build()["broker_messages"][0], "topic": "fleet/telemetry"}
    messages = [
        {**template, "message_id": n, "payload": payload.encode()}
        for n, payload in enumerate(payloads)
    ]

    session = spark.newSession()
    session.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "false")
    staged_df = bridge_ingest_stream(
        session, write_tables(tmp_path, broker_messages=messages), str(tmp_path / "out")
    )
    assert_rows_equal(
        staged_df.select("message_id", "device_id", "temp_c", "road_surface"),
        [
            (message_id, "a", 4.5 if message_id == 4 else 0.0, "Smooth")
            for message_id in range(6)
        ],
    )
    reasons_df = (
        Bridge(spark, str(tmp_path / "out"))
        .quarantine.read()
        .select("message_id", "reason")
    )
    assert_rows_equal(
        reasons_df,
        [
            (6, "invalid_json"),
            (7, "invalid_json"),
            (8, "invalid_json"),
            (9, "not_object"),
        ],
    )


def test_bridge_worker_handover_accounts_for_every_message(spark, data_dir):
    messages = read_input_rows(data_dir, "broker_messages")
    staged_rows = expected_staging_log(messages)
    archived_rows = [
        (
            message_id,
            "archived",
            device_id,
            temp_c,
            timestamp,
            str(is_shock).lower(),
            surface,
            str(is_spoil).lower(),
        )
        for message_id, device_id, temp_c, _, is_shock, surface, is_spoil, _, _, timestamp, _ in staged_rows
    ]
    rejected_rows = [
        (
            message["message_id"],
            "quarantined" if is_subscribed(message) else "off_topic",
            *[None] * 6,
        )
        for message in filter(fault, messages)
    ]
    assert_rows_equal(
        bridge_worker_handover(spark, data_dir),
        archived_rows + rejected_rows,
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("topic_filter", "matched"),
    [
        ("#", ["a", "a/b", "a/b/c", "a/bc", "a/x/c", "a//c", "a.b"]),
        ("a/b/#", ["a/b", "a/b/c"]),
        ("a/b", ["a/b"]),
        ("a/+", ["a/b", "a/bc"]),
        ("a/+/c", ["a/b/c", "a/x/c", "a//c"]),
        ("+/b/#", ["a/b", "a/b/c"]),
    ],
)
def test_topic_filters_follow_mqtt_wildcard_rules(spark, topic_filter, matched):
    topics = ["a", "a/b", "a/b/c", "a/bc", "a/x/c", "a//c", "a.b"]
    messages_df = make_input_df(
        spark, "broker_messages", [{"topic": topic} for topic in topics]
    )
    assert_rows_equal(
        messages_df.filter(matches_topic(topic_filter)).select("topic"), zip(matched)
    )


def test_computes_cargo_status_from_messages(spark, data_dir):
    assert_rows_equal(
        messages_to_status_stream(spark, data_dir),
        expected_status(read_input_rows(data_dir, "broker_messages")),
    )


def test_downstream_jobs_read_bridge_and_worker_output(spark, odd_dir, tmp_path):
    status_df = messages_to_status_stream(spark, odd_dir, str(tmp_path))
    spoiled_df = status_df.filter("status = 'SPOILED'").select("device_id")
    assert_rows_equal(
        stream_first_breach(spark, str(tmp_path)).select("device_id"),
        collect_rows(spoiled_df),
    )
    assert_rows_equal(
        stream_latest_position(spark, str(tmp_path)).select("device_id", "logged_at"),
        collect_rows(status_df.select("device_id", "last_seen")),
    )


def test_bridge_and_worker_resume_after_interruption(spark, tmp_path):
    messages = odd_tables.build()["broker_messages"]
    data_dir = write_tables(tmp_path / "in", broker_messages=messages[:150])
    output_dir = str(tmp_path / "out")
    with stop_after_writes(1):
        messages_to_status_stream(spark, data_dir, output_dir)
    write_tables(tmp_path / "in", broker_messages=messages[150:300])
    with stop_after_writes(7):
        messages_to_status_stream(spark, data_dir, output_dir)
    write_tables(tmp_path / "in", broker_messages=messages[300:])

    assert_rows_equal(
        messages_to_status_stream(spark, data_dir, output_dir),
        expected_status(messages),
    )
    expected_ids = [
        (message["message_id"],) for message, _ in decode_valid_messages(messages)
    ]
    assert Bridge(spark, output_dir).location_log.read().count() == len(expected_ids)
    for output in ArchiveWorker(spark, output_dir).outputs.values():
        assert_rows_equal(
            output.read().filter("processed_at IS NOT NULL").select("reading_id"),
            expected_ids,
        )


def test_bridge_and_worker_run_concurrently_in_follow_mode_until_one_stops(
    spark, tmp_path
):
    messages = odd_tables.build()["broker_messages"]
    output_dir = str(tmp_path / "out")
    session = spark.newSession()
    trigger = TriggerConfig(follow=True, interval_seconds=0.2)
    report = ArchiveWorker(spark, output_dir).report
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            messages_to_status_stream,
            session,
            str(tmp_path / "in"),
            output_dir,
            pace=trigger,
        )
        try:
            wait_until(lambda: len(session.streams.active) == 2)
            Path(write_tables(tmp_path / "arriving", broker_messages=messages)).rename(
                tmp_path / "in"
            )
            wait_until(lambda: all(table.parts() for table in report.tables))
        finally:
            for query in session.streams.active[:1]:
                query.stop()
    assert session.streams.active == []
    assert_rows_equal(future.result(), expected_status(messages))


def test_deduplication_emits_each_message_once(spark, data_dir):
    assert_messages_deduplicated(
        stream_message_deduplication(spark, data_dir),
        read_input_rows(data_dir, "broker_messages"),
    )


def test_deduplication_drops_redeliveries_after_restart(spark, tmp_path):
    messages = odd_tables.build()["broker_messages"]
    data_dir = write_tables(tmp_path / "in", broker_messages=messages[:200])
    output_dir = str(tmp_path / "out")
    with stop_after_writes(1):
        stream_message_deduplication(spark, data_dir, output_dir)
    write_tables(tmp_path / "in", broker_messages=messages[200:])
    write_tables(tmp_path / "in", broker_messages=messages)
    deduplicated_df = stream_message_deduplication(
        spark, data_dir, output_dir, pace=TriggerConfig(max_files_per_batch=1)
    )
    assert_messages_deduplicated(deduplicated_df, messages)


def test_removes_many_duplicates_without_sending_payloads_to_python(spark):
    duplicates_df = spark.range(5000).selectExpr(
        "if(id % 2 = 0, 'fleet', NULL) AS topic", "binary(string(id % 3)) AS payload"
    )
    deduplicated_df = deduplicate_messages(duplicates_df)
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    (arrow_node,) = [line for line in plan.splitlines() if "Arrow" in line]
    assert "payload_sha256#" in arrow_node and "payload#" not in arrow_node
    assert deduplicated_df.count() == 6
