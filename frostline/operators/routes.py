"""Distributed shortest-path search on a road graph that is too large for one task.

The graph is partitioned into tiles, and each tile into patches. Most junctions are contracted into shortcuts, first per
patch and then per tile, once for all depots. The search runs only on the remaining links, and only the best routes are
unpacked into road segments.

The search runs backwards from the depots. In each iteration, every tile extends its incoming routes as far as possible,
for all its depots at once, and propagates those that improve a boundary junction. The iteration count therefore depends
on the tile boundaries a route crosses rather than on its segment count, and route length is unlimited. Each tile also
includes a halo of adjacent patches, so a road that winds along a boundary doesn't cost an iteration per crossing.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from frostline.operators.shortcuts import (
    contract_junctions,
    to_complex_costs,
    expand_ranges,
)
from frostline.session import materialize
from frostline.sources.workspace import Workspace

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Patch IDs are row-major on a square grid that covers the globe with headroom. All three values are powers of two.
_PATCHES_PER_SIDE = 8
_PATCH_ROW_STRIDE = 2**24
_PATCH_OFFSET = 2**23

# A tile's depots are sharded across _SHARES tasks. Each task searches its depots in batches, sized so that the number
# of depots times the number of links is about _LINKS_PER_SEARCH.
_SHARES = 8
_LINKS_PER_SEARCH = 500_000

_INT64 = pa.int64()
_ROUTE_SCHEMA = pa.schema(
    {
        "node": _INT64,
        "depot": _INT64,
        "hazard_m": _INT64,
        "length_m": _INT64,
        "parts": pa.list_(_INT64),
    }
)
_TRIP_KEYS = ["origin", "depot"]
_COST_COLUMNS = ["hazard_m", "length_m"]


def map_patch_id(north: Column, east: Column) -> Column:
    """Return the patch ID for coordinates given in tile units. Integer coordinates are tile centres."""
    row, column = (
        F.floor((coordinate + 0.5) * _PATCHES_PER_SIDE) + _PATCH_OFFSET
        for coordinate in (north, east)
    )
    return row * _PATCH_ROW_STRIDE + column


def find_safest_routes(requests: DataFrame, roads: DataFrame) -> DataFrame:
    """Return the best route for each distinct, connected pair of ``origin_node`` and ``destination_node``.

    A road is a directed segment with ``segment_id``, ``from_node``, ``to_node``, a positive ``length_m``, ``hazard_m``
    and, if its location is known, the ``patch`` where it starts. The best route minimizes ``hazard_m`` and then
    ``length_m``. Ties are broken where the routes diverge, by the highest ``to_node`` and then ``segment_id``.
    """
    pairs = (
        requests.selectExpr("origin_node AS origin", "destination_node AS depot")
        .dropna()
        .distinct()
    )
    empty_route_exprs = (
        "0L AS hazard_m",
        "0L AS length_m",
        "CAST(array() AS array<bigint>) AS parts",
    )
    with Workspace(roads.sparkSession) as work:
        roads = work.keep(roads)
        junctions = work.keep(_assign_junction_patches(roads))
        trips = work.keep(
            _with_endpoint_patches(
                pairs.where("origin != depot"), junctions, *_TRIP_KEYS
            )
        )
        tiebreak_order = [("to_node", "descending"), ("link_id", "descending")]
        patch_links = work.keep(
            contract_junctions(
                _build_links(roads, trips, junctions), trips, F.col, tiebreak_order
            )
        )
        tile_links = work.keep(
            contract_junctions(patch_links, trips, _tile_id, [("link_id", "ascending")])
        )
        routes = _unpack_shortcuts(
            _find_best_routes(trips, tile_links, work), [tile_links, patch_links]
        )
        routes = routes.unionByName(
            pairs.where("origin = depot").selectExpr(*_TRIP_KEYS, *empty_route_exprs)
        )
        return materialize(
            routes.toDF(
                "origin_node", "destination_node", *_COST_COLUMNS, "segment_ids"
            )
        )


def _tile_id(patch: str, north: int = 0, east: int = 0) -> Column:
    """Return the tile of a patch, optionally offset by ``north`` and ``east``. A tile's ID is its first patch ID."""
    return (F.col(patch) + north * _PATCH_ROW_STRIDE + east).bitwiseAND(
        ~((_PATCHES_PER_SIDE - 1) * (_PATCH_ROW_STRIDE + 1))
    )


def _assign_junction_patches(roads: DataFrame) -> DataFrame:
    """Assign each junction to the patch of an outgoing road, falling back to that of an incoming road."""
    endpoints = roads.select(
        F.posexplode(F.array("from_node", "to_node")).alias("end", "node"), "patch"
    )
    outgoing_patch = F.min(F.when(F.col("end") == 0, F.col("patch")))
    return endpoints.groupBy("node").agg(
        F.coalesce(outgoing_patch, F.min("patch"), F.lit(0)).alias("patch")
    )


def _with_endpoint_patches(
    df: DataFrame, junctions: DataFrame, start: str, end: str
) -> DataFrame:
    return df.join(junctions.toDF(start, "from_patch"), start).join(
        junctions.toDF(end, "to_patch"), end
    )


def _build_links(roads: DataFrame, trips: DataFrame, junctions: DataFrame) -> DataFrame:
    """Build links from the roads, adding a zero-cost departure link per origin and arrival link per depot."""
    segments = roads.selectExpr(
        "segment_id AS link_id", "from_node", "to_node", *_COST_COLUMNS
    ).where("from_node != to_node")
    links = _with_endpoint_patches(segments, junctions, "from_node", "to_node")
    for node, patch, flag_col in (
        ("origin", "from_patch", "departs"),
        ("depot", "to_patch", "arrives"),
    ):
        virtual_links = (
            trips.select(node, node, patch, patch)
            .toDF("from_node", "to_node", "from_patch", "to_patch")
            .distinct()
        )
        links = links.unionByName(
            virtual_links.withColumn(flag_col, F.lit(True)), allowMissingColumns=True
        )
    return links.fillna(0, _COST_COLUMNS).fillna(False)


def _find_best_routes(trips: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """Find each trip's lowest-cost route: a direct link, or a departure link followed by the best onward route."""
    links = links.withColumn("parts", F.array("link_id"))
    direct_routes = links.where("departs AND arrives").selectExpr(
        "from_node AS origin", "to_node AS depot", *_COST_COLUMNS, "parts"
    )
    arrivals = links.where("arrives AND NOT departs").select(
        "from_node", "to_node", *_COST_COLUMNS, "parts"
    )
    first_link = F.struct(*_COST_COLUMNS, "parts")
    departures = links.where("departs AND NOT arrives").select(
        "from_node", "to_node", _tile_id("to_patch"), first_link
    )
    departures = trips.select(*_TRIP_KEYS).join(
        departures.toDF("origin", "node", "tile", "first"), "origin"
    )

    queries = work.keep(departures.select("node", "depot", "tile").distinct())
    roads = work.keep(_assign_tiles(links.where("NOT departs AND NOT arrives")))
    onward_routes = _extend_routes(
        arrivals.toDF(*_ROUTE_SCHEMA.names), queries, roads, work
    )
    cost_exprs = (
        f"first.{cost_col} + {cost_col} AS {cost_col}" for cost_col in _COST_COLUMNS
    )
    joined_routes = departures.join(onward_routes, ["node", "depot"]).selectExpr(
        *_TRIP_KEYS, *cost_exprs, "first.parts || parts AS parts"
    )
    best_route = F.min(F.struct(*_COST_COLUMNS, "parts"))
    return (
        joined_routes.unionByName(direct_routes)
        .groupBy(*_TRIP_KEYS)
        .agg(best_route.alias("route"))
        .select(*_TRIP_KEYS, "route.*")
    )


def _unpack_shortcuts(
    routes: DataFrame, links_by_level: Sequence[DataFrame]
) -> DataFrame:
    """Expand the shortcuts in each route's ``parts``, from the coarsest contraction level to the finest."""
    position_cols = []
    for level, links in enumerate(links_by_level):
        routes = routes.select(
            *_TRIP_KEYS,
            *_COST_COLUMNS,
            *position_cols,
            F.posexplode("parts").alias(f"place_{level}", "link_id"),
        )
        routes = routes.join(links.select("link_id", "parts"), "link_id")
        position_cols.append(f"place_{level}")
    sorted_parts = F.sort_array(F.collect_list(F.struct(*position_cols, "parts")))
    return (
        routes.repartition(*_TRIP_KEYS)
        .groupBy(*_TRIP_KEYS, *_COST_COLUMNS)
        .agg(F.flatten(sorted_parts["parts"]).alias("parts"))
    )


def _extend_routes(
    best: DataFrame, asked: DataFrame, roads: DataFrame, work: Workspace
) -> DataFrame:
    entry_nodes = roads.selectExpr("to_node AS node", "tile", "crosses").distinct()
    frontier = work.keep(best.join(entry_nodes, "node"))
    while not frontier.isEmpty():
        candidates = _extend(
            frontier.drop("is_new", "crosses"), asked, roads
        ).withColumn("is_new", F.lit(True))
        grouped_routes = (
            best.withColumn("is_new", F.lit(False))
            .unionByName(candidates)
            .groupBy("node", "depot")
        )
        best_route = F.min(F.struct(*_COST_COLUMNS, "parts", "is_new"))
        best = work.keep(
            grouped_routes.agg(best_route.alias("route")).select(
                "node", "depot", "route.*"
            )
        )
        frontier = work.keep(
            best.where("is_new").join(entry_nodes.where("crosses"), "node")
        )
    return best.drop("is_new")


def _assign_tiles(links: DataFrame) -> DataFrame:
    """Assign each link to the tile of its source junction.

    ``crosses`` flags links into another tile. They end at boundary nodes, whose outgoing links have ``from_gate`` set.
    """
    tile = _tile_id("from_patch")
    near_tiles = F.array_distinct(
        F.array(
            *(_tile_id("from_patch", *offset) for offset in product((-1, 1), repeat=2))
        )
    )
    tile_cols = (
        tile.alias("tile"),
        near_tiles.alias("near_tiles"),
        (tile != _tile_id("to_patch")).alias("crosses"),
    )
    tiled_links = links.select(
        "link_id", "from_node", "to_node", *_COST_COLUMNS, *tile_cols
    )
    boundary_nodes = (
        tiled_links.where("crosses")
        .selectExpr("to_node AS from_node", "true AS from_gate")
        .distinct()
    )
    return tiled_links.join(boundary_nodes, "from_node", "left").fillna(
        False, "from_gate"
    )


def _extend(arriving: DataFrame, asked: DataFrame, roads: DataFrame) -> DataFrame:
    """Extend the frontier routes backwards through their tiles, to the boundary nodes and the nodes in ``asked``."""
    group_keys = ["tile", "share"]
    active_queries = asked.join(
        arriving.select("tile", "depot").distinct(), ["tile", "depot"], "left_semi"
    )
    work = arriving.unionByName(active_queries, allowMissingColumns=True).withColumn(
        "share", F.pmod(F.hash("depot"), _SHARES)
    )
    shards = (
        arriving.select("tile", F.pmod(F.hash("depot"), _SHARES))
        .distinct()
        .toDF("map_tile", "map_share")
    )
    tile_roads = roads.withColumn("map_tile", F.explode("near_tiles"))
    tile_roads = tile_roads.withColumn(
        "from_gate", F.expr("from_gate AND tile = map_tile")
    )
    shard_roads = tile_roads.drop("tile", "near_tiles").join(shards, "map_tile")
    cogrouped = work.groupBy(*group_keys).cogroup(shard_roads.groupBy(*shards.columns))
    return cogrouped.applyInArrow(
        _extend_routes_in_tile, from_arrow_schema(_ROUTE_SCHEMA)
    )


def _extend_routes_in_tile(work: pa.Table, roads: pa.Table) -> pa.Table:
    """Map a tile's junctions to dense indices and run the search in batches of depots."""
    work, roads = work.sort_by("depot"), roads.sort_by("to_node")
    node_ids = np.concatenate(
        [ids.to_numpy() for ids in (roads["from_node"], roads["to_node"], work["node"])]
    )
    nodes, node_indices = np.unique(node_ids, return_inverse=True)
    tails, heads = node_indices[: 2 * len(roads)].reshape(2, -1)
    depot_offsets = np.unique(work["depot"].to_numpy(), return_index=True)[1]
    batch_bounds = [
        *depot_offsets[:: 1 + _LINKS_PER_SEARCH // max(len(roads), len(nodes))],
        len(work),
    ]
    return pa.concat_tables(
        _search_routes(work[start:stop], roads, nodes, tails, heads)
        for start, stop in pairwise(batch_bounds)
    )


def _search_routes(
    work: pa.Table,
    roads: pa.Table,
    nodes: np.ndarray,
    tails: np.ndarray,
    heads: np.ndarray,
) -> pa.Table:
    """Search one batch of depots. A state is a (depot, junction) pair; rows of ``work`` without a route are queries."""
    depots, depot_indices = np.unique(work["depot"].to_numpy(), return_inverse=True)
    num_nodes = len(nodes)
    link_ids = roads["link_id"].to_numpy()
    states = depot_indices * num_nodes + np.searchsorted(nodes, work["node"].to_numpy())
    has_route = work["length_m"].is_valid().to_numpy()
    seed_routes = work.filter(has_route)
    seed_states = states[has_route]
    seed_parts = seed_routes["parts"].combine_chunks()
    offsets = seed_parts.offsets.to_numpy()
    seed_link_ids = seed_parts.values.to_numpy()

    initial_costs = np.full((len(depots), num_nodes), np.inf, complex)
    first_link_ids, seed_by_state = np.zeros((2, initial_costs.size), np.int64)
    initial_costs.flat[seed_states], first_link_ids[seed_states] = (
        to_complex_costs(seed_routes),
        seed_link_ids[offsets[:-1]],
    )
    seed_by_state[seed_states] = np.arange(len(seed_routes))
    costs, next_edges = _run_bellman_ford(
        initial_costs, first_link_ids, tails, heads, to_complex_costs(roads), link_ids
    )

    boundary_nodes = np.unique(tails[roads["from_gate"].to_numpy()])
    start_states = np.union1d(
        np.arange(len(depots))[:, None] * num_nodes + boundary_nodes, states[~has_route]
    )
    start_states = start_states[next_edges[start_states] >= 0]
    current_states = start_states.copy()
    active_routes = np.arange(len(start_states))
    route_indices = []
    route_links = []
    while len(active_routes):
        edges = next_edges[current_states[active_routes]]
        route_indices.append(active_routes)
        route_links.append(link_ids[edges])
        current_states[active_routes] += heads[edges] - tails[edges]
        active_routes = active_routes[next_edges[current_states[active_routes]] >= 0]
    suffix_routes, suffix_indices = expand_ranges(
        offsets[seed_by_state[current_states]],
        offsets[seed_by_state[current_states] + 1],
    )
    route_indices = np.concatenate([*route_indices, suffix_routes])
    route_links = np.concatenate([*route_links, seed_link_ids[suffix_indices]])
    end_offsets = np.cumsum(np.bincount(route_indices, minlength=len(start_states)))
    parts = pa.ListArray.from_arrays(
        np.append(0, end_offsets), route_links[np.argsort(route_indices, kind="stable")]
    )
    cost_arrays = (
        component[start_states].astype(np.int64)
        for component in (costs.real, costs.imag)
    )
    return pa.table(
        [
            nodes[start_states % num_nodes],
            depots[start_states // num_nodes],
            *cost_arrays,
            parts,
        ],
        schema=_ROUTE_SCHEMA,
    )


def _run_bellman_ford(
    initial_costs: np.ndarray,
    first_link_ids: np.ndarray,
    tails: np.ndarray,
    heads: np.ndarray,
    weights: np.ndarray,
    ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Bellman-Ford on one row of costs per depot. Each iteration relaxes all edges into newly improved junctions.

    Returns each state's cost and next edge index, with ties broken by the lowest link ID. The index is -1 if the state
    has no route, or if its initial route, whose first link is given in ``first_link_ids``, remains the best.
    """
    costs = initial_costs.flatten()
    num_nodes = initial_costs.shape[1]
    next_edges = np.full(len(costs), -1)
    min_link_ids = first_link_ids.copy()
    in_edge_offsets = np.searchsorted(heads, np.arange(num_nodes + 1))
    frontier = np.flatnonzero(np.isfinite(costs))
    while len(frontier):
        junctions = frontier % num_nodes
        frontier_indices, edges = expand_ranges(
            in_edge_offsets[junctions], in_edge_offsets[junctions + 1]
        )
        tail_states = (frontier - junctions)[frontier_indices] + tails[edges]
        new_costs = costs[frontier][frontier_indices] + weights[edges]
        candidates = np.flatnonzero(new_costs <= costs[tail_states])
        tail_states = tail_states[candidates]
        new_costs = new_costs[candidates]
        edges = edges[candidates]
        is_improved = new_costs < costs[tail_states]
        np.minimum.at(costs, tail_states, new_costs)

        is_best = new_costs == costs[tail_states]
        min_link_ids[tail_states[is_improved]] = np.iinfo(np.int64).max
        np.minimum.at(min_link_ids, tail_states[is_best], ids[edges[is_best]])
        is_best &= ids[edges] == min_link_ids[tail_states]
        next_edges[tail_states[is_best]] = edges[is_best]
        frontier = tail_states[is_best & is_improved]
    return costs, np.where(
        (costs == initial_costs.ravel()) & (min_link_ids == first_link_ids),
        -1,
        next_edges,
    )
