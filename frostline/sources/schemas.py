"""Explicit schemas for the fleet's tables and logs. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
WHOLE = LongType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CLIMATE_FIELDS = {"temp_c": NUMBER, "humidity": NUMBER}
_ACCELERATION_FIELDS = {"accel_x": NUMBER, "accel_y": NUMBER, "accel_z": NUMBER}
_POSITION_FIELDS = {"latitude": NUMBER, "longitude": NUMBER}
_LABEL_FIELDS = {
    "ml_shock_prediction": TEXT,
    "ml_road_surface": TEXT,
    "ml_spoilage_risk": TEXT,
}
_STAGING_FIELDS = {
    "device_id": TEXT,
    **_CLIMATE_FIELDS,
    **_LABEL_FIELDS,
    **_POSITION_FIELDS,
    "timestamp": WHOLE,
    "ingested_at": TEXT,
}
_LINE_FIELDS = {"line_id": WHOLE, "file_id": WHOLE, "line": TEXT}

STAGING = _build_schema(**_STAGING_FIELDS)
MASTER_LOG = _build_schema(**_STAGING_FIELDS, processed_at=TEXT)
TELEMETRY = _build_schema(reading_id=WHOLE, **_STAGING_FIELDS, processed_at=TEXT)

INPUTS = {
    "telemetry": TELEMETRY,
    "broker_messages": _build_schema(
        message_id=WHOLE, topic=TEXT, payload=BinaryType(), received_at=TimestampType()
    ),
    "staging_lines": _build_schema(**_LINE_FIELDS),
    "master_log_lines": _build_schema(**_LINE_FIELDS),
    "location_log": _build_schema(device_id=TEXT, **_POSITION_FIELDS, timestamp=TEXT),
    "legacy_readings": _build_schema(
        device_id=TEXT,
        **_CLIMATE_FIELDS,
        shock_event=BooleanType(),
        **_ACCELERATION_FIELDS,
        **_POSITION_FIELDS,
        timestamp=WHOLE,
        ingested_at=TEXT,
    ),
    "sensor_ticks": _build_schema(
        run_id=WHOLE,
        device_id=TEXT,
        boot_epoch=WHOLE,
        uptime_ms=WHOLE,
        **_CLIMATE_FIELDS,
        **_ACCELERATION_FIELDS,
        **_POSITION_FIELDS,
    ),
    "shock_samples": _build_schema(
        sample_id=WHOLE, **_ACCELERATION_FIELDS, target_shock=IntegerType()
    ),
    "road_samples": _build_schema(
        sample_id=WHOLE, **_ACCELERATION_FIELDS, target_road=IntegerType()
    ),
    "spoilage_samples": _build_schema(
        sample_id=WHOLE, **_CLIMATE_FIELDS, target_spoilage=IntegerType()
    ),
    "road_segments": _build_schema(
        segment_id=WHOLE,
        from_node=WHOLE,
        to_node=WHOLE,
        length_m=WHOLE,
        points=ArrayType(_build_schema(**_POSITION_FIELDS)),
    ),
    "route_requests": _build_schema(
        request_id=WHOLE, device_id=TEXT, origin_node=WHOLE, destination_node=WHOLE
    ),
}

STAGING_LOG = _build_schema(
    message_id=WHOLE,
    device_id=TEXT,
    **_CLIMATE_FIELDS,
    is_shock=BooleanType(),
    road_surface=TEXT,
    is_spoil=BooleanType(),
    **_POSITION_FIELDS,
    timestamp=WHOLE,
    ingested_at=TEXT,
)

DEVICE_STATISTICS = _build_schema(
    device_id=TEXT,
    reading_count=WHOLE,
    avg_temp=NUMBER,
    temp_variance=NUMBER,
    temp_std_dev=NUMBER,
    shock_events=WHOLE,
    avg_latitude=NUMBER,
    avg_longitude=NUMBER,
    last_seen=TEXT,
)

SPOILAGE_RESULTS = _build_schema(
    device_id=TEXT,
    max_temp=NUMBER,
    total_shocks=WHOLE,
    spoilage_reason=TEXT,
    status=TEXT,
    financial_loss=NUMBER,
    reason_detail=TEXT,
    spoilage_count=WHOLE,
)
