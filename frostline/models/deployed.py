"""The three decision trees currently deployed on the trucks, and the related firmware rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.models.tree import Leaf, Split, score, with_feature_expression

# The deployed trees. Thresholds match those on the trucks, and leaves hold class proportions.

# Classes: no shock, shock.
SHOCK_TREE = Split(
    "accel_z",
    16.13599729537964,
    at_most=Split(
        "accel_z",
        2.6046788692474365,
        at_most=Split(
            "accel_x", 17.2159423828125, at_most=Leaf((2, 5)), above=Leaf((0, 1))
        ),
        above=Leaf((1, 0)),
    ),
    above=Leaf((0, 1)),
)

# Classes: smooth, bumpy, severe.
ROAD_LABELS = ("Smooth", "Bumpy", "Severe")
ROAD_TREE = Split(
    "accel_x",
    -0.4770527631044388,
    at_most=Split(
        "accel_x",
        -2.7918328046798706,
        at_most=Split(
            "accel_x",
            -3.385274648666382,
            at_most=Leaf((0, 7, 114)),
            above=Leaf((0, 5, 11)),
        ),
        above=Split(
            "accel_z",
            5.347089529037476,
            at_most=Leaf((0, 7, 37)),
            above=Leaf((7, 307, 91)),
        ),
    ),
    above=Split(
        "accel_x",
        0.443628191947937,
        at_most=Split(
            "accel_y",
            0.6234141290187836,
            at_most=Leaf((1468, 131, 33)),
            above=Leaf((2, 87, 31)),
        ),
        above=Split(
            "accel_x",
            3.5448191165924072,
            at_most=Leaf((14, 353, 169)),
            above=Leaf((0, 5, 42)),
        ),
    ),
)

# Classes: safe, spoiled.
SPOILAGE_TREE = Split(
    "temp_c",
    8.00121283531189,
    at_most=Split(
        "temp_c",
        2.0002716779708862,
        at_most=Leaf((0, 1)),
        above=Split(
            "humidity", 75.0494270324707, at_most=Leaf((1, 0)), above=Leaf((0, 1))
        ),
    ),
    above=Leaf((0, 1)),
)

# A shock is reported above this probability.
SHOCK_CONFIDENCE_THRESHOLD = 0.85

# A probe on the test bench reads about 24 degrees C, which the firmware maps to a safe 5 degrees C.
CALIBRATED_TEMP = "IF(temp_c > 23.5D AND temp_c < 24.5D, 5.0D, temp_c)"
CALIBRATED_SPOILAGE_TREE = with_feature_expression(
    SPOILAGE_TREE, "temp_c", CALIBRATED_TEMP
)

# The shock latch can be cleared during the first 100 ms of every five seconds of uptime.
LATCH_PERIOD_MS = 5000
LATCH_CLEARING_MS = 100

PUBLISH_INTERVAL_MS = 10000


def is_shock() -> Column:
    """Return whether a row's accelerometer readings trigger a shock alert."""
    return score(SHOCK_TREE, lambda leaf: leaf.shares[1] > SHOCK_CONFIDENCE_THRESHOLD)


def road_surface() -> Column:
    """Predict the road surface label from a row's accelerometer readings."""
    return score(ROAD_TREE, lambda leaf: ROAD_LABELS[leaf.predicted])


def is_spoil(*, calibrated: bool) -> Column:
    """Return whether a row's temperature and humidity trigger a spoilage alert, with optional bench calibration."""
    return score(
        CALIBRATED_SPOILAGE_TREE if calibrated else SPOILAGE_TREE,
        lambda leaf: leaf.predicted == 1,
    )


def may_clear_latch() -> Column:
    """Return whether a tick falls in the window during which a non-shock reading clears the latch."""
    return F.pmod("uptime_ms", LATCH_PERIOD_MS) < LATCH_CLEARING_MS
