"""Connected-component labelling of grid cells.

Label propagation would need another Spark job for every doubling of a road's length. Because the global grid has a
fixed size, a fixed number of passes is enough: components are labelled within square tiles, then only the tiles'
boundary cells are merged within larger tiles, until one tile covers the globe. With the default sizes, a task processes
at most 1.1 million cell ids in the first pass and 2.7 million in the last, even if the input has every cell on earth.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.operators.joins import lookup_join
from frostline.session import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cell ids are row-major on a square grid larger than the globe, so neighbour offsets never wrap between rows.
_GRID_SIZE = 65536
_GRID_OFFSET = 32768
_FORWARD_NEIGHBOUR_OFFSETS = (1, _GRID_SIZE - 1, _GRID_SIZE, _GRID_SIZE + 1)


def label_zones(cells: DataFrame, tile_sizes: Sequence[int] = (1024,)) -> DataFrame:
    """Add ``zone_lat`` and ``zone_lon``, the coordinates of the lowest-id cell in each connected component.

    ``cells`` must be unique on ``cell_lat`` and ``cell_lon``. Each tile size must be a multiple of the previous one.
    """
    cell_id = (
        (F.col("cell_lat").cast("bigint") + _GRID_OFFSET) * _GRID_SIZE
        + F.col("cell_lon")
        + _GRID_OFFSET
    )
    labelled = materialize(
        _merge_zones_by_tile(
            cells.withColumns({"_cell": cell_id, "_zone": cell_id}), tile_sizes[0]
        )
    )
    active_cells = labelled.select("_cell", "_zone")
    for tile_size, next_tile_size in pairwise([*tile_sizes, _GRID_SIZE]):
        row, column = (index % tile_size for index in _decode_cell_id("_cell"))
        boundary_cells = active_cells.filter(
            row.isin(0, tile_size - 1) | column.isin(0, tile_size - 1)
        )
        active_cells = _merge_zones_by_tile(
            boundary_cells.withColumn("_was", F.col("_zone")), next_tile_size
        )
        zone_mapping = (
            active_cells.filter("_was != _zone")
            .selectExpr("_was AS _zone", "_zone AS _joined")
            .distinct()
        )
        labelled = lookup_join(labelled, zone_mapping, ["_zone"], "left")
        labelled = labelled.withColumn("_zone", F.coalesce("_joined", "_zone")).drop(
            "_joined"
        )
    zone_lat, zone_lon = (
        (index - _GRID_OFFSET).cast("int") for index in _decode_cell_id("_zone")
    )
    return labelled.withColumns({"zone_lat": zone_lat, "zone_lon": zone_lon}).drop(
        "_cell", "_zone"
    )


def _decode_cell_id(id_col: str) -> tuple[Column, Column]:
    return F.floor(F.col(id_col) / _GRID_SIZE), F.col(id_col) % _GRID_SIZE


def _merge_zones_by_tile(cells: DataFrame, tile_size: int) -> DataFrame:
    tile_keys = [F.floor(index / tile_size) for index in _decode_cell_id("_cell")]
    return cells.groupBy(*tile_keys).applyInArrow(_merge_adjacent_zones, cells.schema)


def _merge_adjacent_zones(tile: pa.Table) -> pa.Table:
    """Merge a tile's connected zones using union-find, labelling each component with its smallest zone id."""
    tile = tile.sort_by("_cell")
    cell_ids = tile["_cell"].to_numpy()
    zone_ids, zone_idx = np.unique(tile["_zone"].to_numpy(), return_inverse=True)

    neighbour_ids = cell_ids[:, None] + np.array(_FORWARD_NEIGHBOUR_OFFSETS)
    match_idx = np.searchsorted(cell_ids, neighbour_ids).clip(max=len(cell_ids) - 1)
    has_neighbour = cell_ids[match_idx] == neighbour_ids
    src = zone_idx[has_neighbour.nonzero()[0]]
    dst = zone_idx[match_idx[has_neighbour]]

    root = np.arange(len(zone_ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    field_idx = tile.schema.get_field_index("_zone")
    return tile.set_column(
        field_idx, tile.schema.field(field_idx), pa.array(zone_ids[root[zone_idx]])
    )
