"""Geospatial expressions: GPS validation, distances and the grid used to map road quality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6378.137

# Grid cells are 0.01 degrees per side, about 1 km.
CELLS_PER_DEGREE = 100


def has_gps_fix() -> Column:
    """Return whether the coordinates are in range and not (0, 0), the receiver's no-fix sentinel; never null."""
    return F.expr(
        "(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)) IS TRUE"
    )


def grid_cell() -> list[Column]:
    """Return the ``cell_lat`` and ``cell_lon`` grid indices for a row's coordinates."""
    return [
        F.floor(F.col(coord_col) * float(CELLS_PER_DEGREE))
        .try_cast("int")
        .alias(cell_col)
        for coord_col, cell_col in (("latitude", "cell_lat"), ("longitude", "cell_lon"))
    ]


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Compute the distance in km using the haversine formula, which stays accurate for points a few metres apart."""
    sin_dlat = F.sin(F.radians(to_lat - from_lat) / 2)
    sin_dlon = F.sin(F.radians(to_lon - from_lon) / 2)
    haversine = (
        sin_dlat * sin_dlat
        + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * sin_dlon * sin_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(haversine), F.sqrt(F.greatest(1 - haversine, F.lit(0.0))))
    )
