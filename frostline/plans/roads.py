"""Build a road quality grid from fleet telemetry, detect rough road zones, and plan routes that avoid them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions.cargo import needs_reroute
from frostline.functions.flags import SHOCK, dashboard_flag
from frostline.functions.geo import grid_cell, has_gps_fix
from frostline.functions.numbers import count_where
from frostline.models.deployed import ROAD_LABELS
from frostline.operators.joins import lookup_join
from frostline.operators.routes import map_patch_id, find_safest_routes
from frostline.operators.zones import label_zones
from frostline.session import materialize
from frostline.sources.inputs import read_table

CELL_KEY = ["cell_lat", "cell_lon"]
ZONE_KEY = ["zone_lat", "zone_lon"]

IS_ROUGH_EXPR = "2 * (bumpy_count + severe_count) > reading_count"

# Side length, in grid cells, of the square tiles that partition the road map for route search (about 1,000 km).
TILE_CELLS = 1024


def build_quality_grid(archive: DataFrame) -> DataFrame:
    """Count readings, distinct trucks, road surface labels and shocks per grid cell."""
    surface = F.col("ml_road_surface")
    cells = (
        archive.filter(has_gps_fix())
        .groupBy(*grid_cell())
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("device_id").alias("device_count"),
            *(
                count_where(surface == label).alias(f"{label.lower()}_count")
                for label in ROAD_LABELS
            ),
            count_where(dashboard_flag(SHOCK)).alias("shock_count"),
        )
    )
    return cells.withColumn("reroute", needs_reroute("shock_count"))


@job
def road_quality_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate road quality and shocks into grid cells of about 1 km, and apply the reroute rule to each cell."""
    return build_quality_grid(read_table(spark, data_dir, "telemetry"))


def find_rough_zones(grid: DataFrame) -> DataFrame:
    """Return each rough grid cell with the key and totals of its zone (connected component)."""
    cells = label_zones(
        grid.filter(IS_ROUGH_EXPR).select(*CELL_KEY, "reading_count", "shock_count")
    )
    zone_totals = cells.groupBy(*ZONE_KEY).agg(
        F.count("*").alias("zone_cells"),
        F.sum("reading_count").alias("zone_readings"),
        F.sum("shock_count").alias("zone_shocks"),
    )
    return lookup_join(
        cells.select(*CELL_KEY, *ZONE_KEY), zone_totals, ZONE_KEY
    ).withColumn("reroute", needs_reroute("zone_shocks"))


@job
def rough_road_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent rough cells into connected zones for the fleet to avoid."""
    return find_rough_zones(
        build_quality_grid(read_table(spark, data_dir, "telemetry"))
    )


def find_hazard_cells(archive: DataFrame) -> DataFrame:
    """Return cells whose own shock count, or that of their rough zone, triggers the reroute rule."""
    grid = materialize(build_quality_grid(archive).drop("device_count"))
    return (
        grid.filter("reroute")
        .select(*CELL_KEY)
        .union(find_rough_zones(grid).filter("reroute").select(*CELL_KEY))
        .distinct()
    )


def rate_road_segments(
    segments: DataFrame, hazards: DataFrame, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Return open segments with their starting ``patch`` and ``hazard_m`` (length if they cross a hazard, else 0)."""
    points = segments.select("segment_id", F.posexplode("points")).select(
        "segment_id", "pos", "col.*"
    )
    segment_cells = points.filter(has_gps_fix()).select(
        "segment_id", "pos", *grid_cell()
    )
    patch_id = map_patch_id(*(F.col(name) / tile_cells for name in CELL_KEY))
    segment_attrs = (
        lookup_join(
            segment_cells, hazards.withColumn("hazard", F.lit(True)), CELL_KEY, "left"
        )
        .groupBy("segment_id")
        .agg(
            F.min_by(patch_id, "pos").alias("patch"),
            F.bool_or("hazard").alias("hazard"),
        )
    )
    roads = (
        segments.filter("from_node != to_node AND length_m > 0")
        .drop("points")
        .join(segment_attrs, "segment_id", "left")
    )
    return roads.withColumn(
        "hazard_m", F.when(F.col("hazard"), F.col("length_m")).otherwise(0)
    ).drop("hazard")


@job
def reroute_planning(
    spark: SparkSession, data_dir: str, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Find the shortest route to each delivery's depot that avoids road segments with high shock counts.

    ``segment_ids`` lists the route in driving order. ``advice`` is ``SAFE`` if a hazard-free route exists, regardless
    of detour length. Otherwise, the route with the fewest metres of hazardous segments is returned with ``CAUTION``.
    ``NO_ROUTE`` means the depot is unreachable by open roads, and ``ARRIVED`` means the truck is already there.
    """
    requests = read_table(spark, data_dir, "route_requests")
    hazards = find_hazard_cells(read_table(spark, data_dir, "telemetry"))
    roads = rate_road_segments(
        read_table(spark, data_dir, "road_segments"), hazards, tile_cells
    )
    join_keys = ["origin_node", "destination_node"]
    advice = (
        F.when(F.isnull("length_m"), "NO_ROUTE")
        .when(F.col("length_m") == 0, "ARRIVED")
        .when(F.col("hazard_m") > 0, "CAUTION")
        .otherwise("SAFE")
    )
    routed_requests = lookup_join(
        requests,
        find_safest_routes(requests.select(*join_keys), roads),
        join_keys,
        "left",
    )
    return routed_requests.select(
        *requests.columns, advice.alias("advice"), "length_m", "hazard_m", "segment_ids"
    )
