"""Business rules for cargo spoilage, financial loss and their presentation in the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.functions.numbers import as_column

# Temperature thresholds in °C. Chilled goods are safe in (2, 8], with a warning above 6; frozen goods up to -15.
COLD_LIMIT = 2.0
WARNING_LIMIT = 6.0
WARM_LIMIT = 8.0
FROZEN_LIMIT = -15.0

# Value of one load in dollars, and the shock count above which trucks are rerouted.
CARGO_VALUE = 50000.0
REROUTE_SHOCK_THRESHOLD = 10

# Report colours for spoiled, warning, safe and unknown.
RED = "#E74C3C"
AMBER = "#F39C12"
GREEN = "#27AE60"
GREY = "#95A5A6"


def is_breach(temperature: Column | str) -> Column:
    """Return whether a finite temperature exceeds the limit for chilled goods."""
    return as_column(temperature) > WARM_LIMIT


def is_spoiled(
    max_temp: Column | str = "max_temp", shock_count: Column | str = "total_shocks"
) -> Column:
    """Return whether the cargo had a temperature breach or a shock. A null temperature is not a breach."""
    return is_breach(max_temp).eqNullSafe(True) | (as_column(shock_count) > 0)


def status(spoiled: Column) -> Column:
    """Return the cargo status: ``SPOILED`` or ``SAFE``."""
    return F.when(spoiled, "SPOILED").otherwise("SAFE")


def financial_loss(spoiled: Column) -> Column:
    """Return the value of the load if it is spoiled, otherwise 0."""
    return F.when(spoiled, CARGO_VALUE).otherwise(0.0)


def spoilage_causes(has_breach: Column, has_shock: Column) -> Column:
    """Return the report label for the causes of spoilage."""
    return (
        F.when(has_breach & has_shock, "Temperature Breach + Shock Event")
        .when(has_breach, "Temperature Breach")
        .when(has_shock, "Shock Event")
        .otherwise("None")
    )


def risk_level(has_breach: Column, has_shock: Column, avg_temp: Column) -> Column:
    """Return ``CRITICAL`` for both causes, ``HIGH`` for one, ``MEDIUM`` above the warning limit, otherwise ``LOW``."""
    return (
        F.when(has_breach & has_shock, "CRITICAL")
        .when(has_breach | has_shock, "HIGH")
        .when(avg_temp > WARNING_LIMIT, "MEDIUM")
        .otherwise("LOW")
    )


def status_color(cargo_status: Column) -> Column:
    """Return the colour used for a cargo status in report tables."""
    return (
        F.when(cargo_status == "SPOILED", RED)
        .when(cargo_status == "SAFE", GREEN)
        .otherwise(GREY)
    )


def map_color(cargo_status: Column, avg_temp: Column) -> Column:
    """Return a truck's colour on the report map, using amber for safe cargo above the warning limit."""
    return (
        F.when(cargo_status == "SPOILED", RED)
        .when(avg_temp > WARNING_LIMIT, AMBER)
        .otherwise(GREEN)
    )


def needs_reroute(shock_count: Column | str) -> Column:
    """Return whether the shock count exceeds the reroute threshold."""
    return as_column(shock_count) > REROUTE_SHOCK_THRESHOLD
