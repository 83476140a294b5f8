"""Example-based tests for the business rules, focusing on boundary values."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from frostline.functions import fields, flags, geo, numbers, times
from frostline.models import deployed
from frostline.plans import dashboard, edge, false_losses, reports, thermal
from tests.support import (
    NOON_EPOCH_SECONDS,
    assert_rows_equal,
    make_input_df,
    readings,
    collect_rows,
)

NAN = math.nan


@pytest.fixture
def check(spark):
    """Return a helper that asserts column expressions produce the expected output for each input."""

    def assert_expressions(schema: str, expressions: list, cases: dict) -> None:
        inputs, expected = (
            [value if isinstance(value, tuple) else (value,) for value in values]
            for values in zip(*cases.items())
        )
        assert (
            collect_rows(spark.createDataFrame(inputs, schema).select(*expressions))
            == expected
        )

    return assert_expressions


def test_worker_and_dashboard_flag_parsing(check):
    cases = {
        "true": (True, True),
        "TRUE": (True, True),
        "True": (True, False),
        " true": (True, False),
        "untrue": (True, False),
        "1": (False, True),
        "yes": (False, False),
        None: (False, False),
    }
    check(
        "flag string", [flags.worker_flag("flag"), flags.dashboard_flag("flag")], cases
    )


def test_log_timestamp_parsing(check):
    noon = datetime.datetime(2025, 5, 12, 12)
    cases = {
        "1747051200": noon,
        "2025-05-12T12:00:00": noon,
        "2025-05-12T12:00:00.000Z": noon,
        "2025-05-12T17:30:00+05:30": noon,
        "2025-05-12T12:00:00.0000019": noon.replace(microsecond=1),
        "4102444800": datetime.datetime(2100, 1, 1),
        **dict.fromkeys(
            [
                "0",
                "4102444801",
                "2025-05-12",
                "2025-02-29T00:00:00",
                "2025-05-12T12:00:00 ",
                "",
                None,
            ]
        ),
    }
    check("timestamp string", [times.parse_log_timestamp()], cases)


def test_lag_bands(check):
    cases = {
        -1.0: "normal",
        14.999: "normal",
        15.0: "late",
        60.0: "late",
        60.001: "over",
        None: None,
    }
    check("lag double", [times.lag_band("lag")], cases)


def test_round_to_hundredths_scales_then_rounds_half_away_from_zero(check):
    check(
        "t double",
        [numbers.round_to_hundredths("t")],
        {0.125: 0.13, -0.125: -0.13, 1.005: 1.0, NAN: None, math.inf: None},
    )


def test_quoted_csv_field_parsing(check):
    cases = {
        "a,,c": ["a", "", "c"],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"two\nlines", b': ["two\nlines", " b"],
        **dict.fromkeys(['a"b,c', '"a"b,c', '"open,c', "a\nb"]),
    }
    check(
        "line string",
        [F.transform(fields.quoted_fields(F.col("line")), fields.unquote)],
        cases,
    )


def test_great_circle_distance_along_equator_and_to_pole(check):
    distance_km = geo.great_circle_km(
        F.lit(0.0), F.lit(0.0), F.col("lat"), F.col("lon")
    )
    cases = {
        (0.0, 0.0): 0,
        (0.0, 1.0): 111319,
        (90.0, 0.0): 10018754,
        (0.0, 180.0): 20037508,
        (None, 0.0): None,
    }
    check("lat double, lon double", [F.floor(distance_km * 1000)], cases)


def test_shock_and_road_trees(check):
    cases = {
        (0.0, 0.0, 9.8): (False, "Smooth"),
        (0.0, 0.7, 16.13599729537964): (False, "Bumpy"),
        (3.6, 0.0, 16.136): (True, "Severe"),
        (-1.0, 0.0, 2.0): (False, "Severe"),
        (-1.0, 0.0, 9.8): (False, "Bumpy"),
        (17.3, 0.0, 2.0): (True, "Severe"),
        (0.0, NAN, None): (True, "Bumpy"),
    }
    check(
        "accel_x double, accel_y double, accel_z double",
        [deployed.is_shock(), deployed.road_surface()],
        cases,
    )


def test_spoilage_tree_with_and_without_calibration(check):
    cases = {
        (5.0, 75.0): (False, False),
        (5.0, 75.1): (True, True),
        (2.0, 40.0): (True, True),
        (8.001, 40.0): (False, False),
        (24.0, 40.0): (False, True),
        (24.5, 40.0): (True, True),
        (None, 40.0): (True, True),
    }
    predictions = [
        deployed.is_spoil(calibrated=True),
        deployed.is_spoil(calibrated=False),
    ]
    check("temp_c double, humidity double", predictions, cases)


def test_shock_latch_holds_until_normal_tick_at_reset_time(spark):
    expected = {
        100: "OK",
        200: "SHOCK",
        4999: "SHOCK",
        5000: "SHOCK",
        5100: "SHOCK",
        10099: "OK",
        10200: "OK",
    }
    defaults = {
        "run_id": 1,
        "device_id": "a",
        "temp_c": 5.0,
        "humidity": 50.0,
        "accel_x": 0.0,
    }
    ticks = [
        {
            **defaults,
            "uptime_ms": uptime,
            "accel_z": 30.0 if uptime in (200, 5000) else 9.8,
        }
        for uptime in expected
    ]
    assert_rows_equal(
        edge.compute_banner_states(make_input_df(spark, "sensor_ticks", ticks)).select(
            "uptime_ms", "banner"
        ),
        expected.items(),
    )


def test_recommends_reroute_above_ten_shocks(spark):
    def get_recommendations(alert_count: int) -> list[tuple]:
        rows = readings(
            *[{"ml_shock_prediction": "1", "ml_spoilage_risk": "TRUE"}] * alert_count
        )
        return collect_rows(
            dashboard.recommend_actions(make_input_df(spark, "telemetry", rows)).select(
                "route_action", "loss_message"
            )
        )

    assert get_recommendations(0) == [("NOMINAL", "Zero Thermal Losses.")]
    assert get_recommendations(10) == [
        ("NOMINAL", "ASSET SPOILAGE: -$500,000 USD Revenue Loss.")
    ]
    assert get_recommendations(11) == [
        ("REROUTE", "ASSET SPOILAGE: -$550,000 USD Revenue Loss.")
    ]


def test_saved_view_filters_reports(spark, odd_dir):
    for report in (reports.device_risk_summary, reports.map_bubbles):
        assert_rows_equal(
            report(spark, odd_dir, "Safe Only"),
            collect_rows(report(spark, odd_dir).filter("status = 'SAFE'")),
        )
    with pytest.raises(ValueError, match="Spoiled Only"):
        reports.matches_view("Warm Only")


def test_mean_kinetic_temperature_weights_high_temperatures_more(spark):
    rows = readings(
        {"temp_c": 0.0},
        {"temp_c": 14.0},
        {},
        *[{"device_id": "steady", "temp_c": 8.0}] * 3,
    )
    result_df = thermal.compute_mean_kinetic_temperatures(
        make_input_df(spark, "telemetry", rows)
    )
    expected = [
        ("a", 20, 7.0, 9.631, 14.0, 0, 9.631, True),
        ("steady", 20, 8.0, 8.0, 8.0, 0, 8.0, False),
    ]
    assert_rows_equal(result_df, expected, tolerance=1e-4)


def test_spoilage_audit_flags_only_verdicts_caused_solely_by_spikes(spark):
    device_temps = {
        "spike": [4.0, 85.0, 4.0],
        "door": [7.0, 9.0, 7.0],
        "both": [4.0, 85.0, 4.0, 9.0],
        "fine": [4.0],
    }
    rows = readings(
        *(
            {"device_id": device_id, "temp_c": temp}
            for device_id, temps in device_temps.items()
            for temp in temps
        )
    )
    assert_rows_equal(
        false_losses.audit_spoilage_verdicts(make_input_df(spark, "telemetry", rows)),
        [
            ("spike", 0, 1, 1, True, 50000.0),
            ("door", 0, 1, 0, False, 0.0),
            ("both", 0, 2, 1, False, 0.0),
        ],
    )


def test_invalid_device_ids_are_classified_and_mapped_to_canonical_id(spark):
    device_ids = [
        "truck",
        "truck",
        "TRUCK ",
        "other",
        "unknown",
        "timestamp",
        "1747051200",
    ]
    invalid_df = false_losses.find_invalid_device_ids(
        make_input_df(
            spark,
            "telemetry",
            readings(*({"device_id": device_id} for device_id in device_ids)),
        )
    )
    assert_rows_equal(
        invalid_df.select("device_id", "problem", "belongs_to"),
        [
            ("TRUCK ", "other_spelling", "truck"),
            ("unknown", "placeholder", None),
            ("timestamp", "header", None),
            ("1747051200", "shifted_row", None),
        ],
    )


def test_shared_device_id_is_flagged_for_repeated_jumps_but_not_single_gps_outlier(
    spark,
):
    tracks = {
        "twins": [40.0, 50.0, 40.0, 50.0],
        "glitch": [40.0, 50.0, 40.0, 40.0],
        "fine": [40.0, 40.001],
    }
    location_rows = [
        {
            "device_id": device_id,
            "latitude": latitude,
            "longitude": 8.0,
            "timestamp": str(NOON_EPOCH_SECONDS + 10 * step),
        }
        for device_id, track in tracks.items()
        for step, latitude in enumerate(track)
    ]
    jumps_df = false_losses.find_impossible_jumps(
        make_input_df(spark, "location_log", location_rows)
    )
    assert_rows_equal(
        jumps_df.select("device_id", "jump_count", "shared"),
        [("twins", 3, True), ("glitch", 2, False)],
    )
