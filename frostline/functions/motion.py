"""Classify a truck's motion state from a single accelerometer reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.functions.numbers import all_finite

ACCEL_COLUMNS = ("accel_x", "accel_y", "accel_z")

# Motion state codes, which index into the label and reason lists.
STATIC, DRIVING, VIBRATION, SHOCK = range(4)
MOTION_LABELS = ["STATIC", "DRIVING", "VIBRATION", "SHOCK"]
MOTION_REASONS = ["Truck Parked", "Normal Motion", "Road Bumps", "Critical Impact"]

# Gravity and the motion state thresholds, in m/s².
GRAVITY = 9.8
STATIC_NET, STATIC_VERTICAL = 10.3, 0.3
SHOCK_NET, SHOCK_VERTICAL = 20.0, 10.0
VIBRATION_VERTICAL, VIBRATION_LATERAL = 2.0, 1.5


def motion_features() -> dict[str, Column]:
    """Compute ``net_accel``, ``vertical_g`` and ``lateral_g``; each is null unless all three axes are finite."""
    x, y, z = (F.col(axis) for axis in ACCEL_COLUMNS)
    is_valid = all_finite(*ACCEL_COLUMNS)
    lateral_squared = x * x + y * y
    return {
        "net_accel": F.when(is_valid, F.sqrt(lateral_squared + z * z)),
        "vertical_g": F.when(is_valid, F.abs(z - GRAVITY)),
        "lateral_g": F.when(is_valid, F.sqrt(lateral_squared)),
    }


def motion_state() -> Column:
    """Classify a row's motion state from its motion features; null if the features are null."""
    net = F.col("net_accel")
    vertical = F.col("vertical_g")
    lateral = F.col("lateral_g")
    return (
        F.when((net < STATIC_NET) & (vertical < STATIC_VERTICAL), STATIC)
        .when((net > SHOCK_NET) | (vertical > SHOCK_VERTICAL), SHOCK)
        .when(
            (vertical > VIBRATION_VERTICAL) | (lateral > VIBRATION_LATERAL), VIBRATION
        )
        .when(net.isNotNull(), DRIVING)
    )


def motion_label(state: Column | str) -> Column:
    """Return the label for a motion state."""
    return F.get(F.lit(MOTION_LABELS), state)


def motion_reason(state: Column | str) -> Column:
    """Return the human-readable description of a motion state."""
    return F.get(F.lit(MOTION_REASONS), state)
