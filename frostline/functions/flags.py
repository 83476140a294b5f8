"""Two rules for parsing the trucks' string flags as booleans.

The archive worker and the management report accept any string containing "true"; the operations dashboard accepts
three exact values. Existing metrics depend on each rule, so both are kept as separate functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.functions.numbers import as_column

SHOCK = "ml_shock_prediction"
SPOILAGE_RISK_COLUMN = "ml_spoilage_risk"

# Values that the dashboard treats as true.
DASHBOARD_TRUE_VALUES = ("true", "TRUE", "1")


def worker_flag(column: Column | str) -> Column:
    """Return whether the string contains "true" (case-insensitive); never null."""
    return F.lower(column).contains("true").eqNullSafe(True)


def dashboard_flag(column: Column | str) -> Column:
    """Return whether the string is in ``DASHBOARD_TRUE_VALUES``; never null. Supports Parquet predicate pushdown."""
    text = as_column(column)
    return text.isNotNull() & text.isin(*DASHBOARD_TRUE_VALUES)


def is_alert() -> Column:
    """Return whether the dashboard shows a reading as a shock or spoilage alert."""
    return dashboard_flag(SHOCK) | dashboard_flag(SPOILAGE_RISK_COLUMN)


def marker_color() -> Column:
    """Return the fleet map marker colour for a reading."""
    return F.when(is_alert(), "red").otherwise("green")
