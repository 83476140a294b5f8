"""Tests for routing around road segments with frequent shocks."""

from __future__ import annotations

import heapq
import math
import random
from itertools import pairwise, product

import pytest

from frostline.operators import routes as routing
from frostline.plans import roads
from tests.support import (
    assert_rows_equal,
    read_input_rows,
    readings,
    collect_rows,
    write_tables,
)

Cell = tuple[int, int]


def position(cell: Cell) -> dict:
    return {"latitude": (cell[0] + 0.5) / 100, "longitude": (cell[1] + 0.5) / 100}


def get_grid_cell(point: dict | None) -> Cell | None:
    coords = [point["latitude"], point["longitude"]] if point else [None]
    is_valid = (
        None not in coords
        and any(coords)
        and abs(coords[0]) <= 90
        and abs(coords[1]) <= 180
    )
    return (
        (math.floor(coords[0] * 100), math.floor(coords[1] * 100)) if is_valid else None
    )


def test_avoids_long_hazard_when_detour_exists(spark, tmp_path):
    hazards = [(100, lon) for lon in range(200)]
    shocks = [
        {**position(cell), "ml_shock_prediction": "true", "ml_road_surface": "Severe"}
        for cell in hazards
    ]
    edges = [
        (1, 2, 200_000, hazards),
        (1, 3, 900_000, [(900, 0)]),
        (3, 2, 900_000, [(2900, 0)]),
        (4, 1, 700, hazards[:1]),
        (4, 1, 800, hazards[:1]),
        (5, 2, -1, []),
    ]
    segments = [
        {
            "segment_id": n,
            "from_node": start,
            "to_node": end,
            "length_m": metres,
            "points": [*map(position, cells)],
        }
        for n, (start, end, metres, cells) in enumerate(edges)
    ]
    requests = [
        {"request_id": origin, "origin_node": origin, "destination_node": 2}
        for origin in (1, 2, 4, 5)
    ]
    data_dir = write_tables(
        tmp_path,
        telemetry=readings(*shocks),
        road_segments=segments,
        route_requests=requests,
    )
    assert_rows_equal(
        roads.reroute_planning(spark, data_dir).drop(
            "device_id", "origin_node", "destination_node"
        ),
        [
            (1, "SAFE", 1_800_000, 0, [1, 2]),
            (2, "ARRIVED", 0, 0, []),
            (4, "CAUTION", 1_800_700, 700, [3, 1, 2]),
            (5, "NO_ROUTE", None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("folder", "tile_cells"),
    [("fleet_dir", 1024), ("odd_dir", 150), ("empty_dir", 1024)],
)
def test_routes_are_valid_paths_and_match_exhaustive_search_costs(
    spark, request, folder, tile_cells
):
    data_dir = request.getfixturevalue(folder)
    flagged_dfs = (
        job(spark, data_dir).filter("reroute")
        for job in (roads.road_quality_grid, roads.rough_road_zones)
    )
    hazards = {
        cell for df in flagged_dfs for cell in collect_rows(df.select(*roads.CELL_KEY))
    }
    edges = {}
    for segment_id, start, end, metres, points in (
        row.values() for row in read_input_rows(data_dir, "road_segments")
    ):
        if None not in (start, end, metres) and metres > 0:
            edges[segment_id] = (
                start,
                end,
                metres * any(get_grid_cell(p) in hazards for p in points or []),
                metres,
            )

    requests = read_input_rows(data_dir, "route_requests")
    best_costs = {}
    for destination in {row["destination_node"] for row in requests} - {None}:
        costs, previous_costs = {destination: (0, 0)}, {}
        while costs != previous_costs:
            previous_costs = dict(costs)
            for start, end, hazard_m, length_m in edges.values():
                if end in costs:
                    candidate_cost = (
                        costs[end][0] + hazard_m,
                        costs[end][1] + length_m,
                    )
                    costs[start] = min(costs.get(start, candidate_cost), candidate_cost)
        best_costs |= {(origin, destination): cost for origin, cost in costs.items()}

    routes = roads.reroute_planning(spark, data_dir, tile_cells).collect()
    assert sorted(route.request_id for route in routes) == sorted(
        row["request_id"] for row in requests
    )
    for route in routes:
        assert (route.hazard_m, route.length_m) == best_costs.get(
            (route.origin_node, route.destination_node), (None, None)
        )
        if route.advice != "NO_ROUTE":
            path = [edges[segment_id] for segment_id in route.segment_ids]
            padded_path = [
                (None, route.origin_node),
                *path,
                (route.destination_node, None),
            ]
            assert all(
                prev_edge[1] == next_edge[0]
                for prev_edge, next_edge in pairwise(padded_path)
            )
            assert sum(edge[2] for edge in path) == route.hazard_m
            assert sum(edge[3] for edge in path) == route.length_m


def make_street_grid(
    rng: random.Random, rows: int, columns: int, open_share: float
) -> list[dict]:
    """Build a road grid with one node per cell and few distinct segment lengths, so that many routes tie."""
    nodes = {
        cell: node for node, cell in enumerate(product(range(rows), range(columns)))
    }
    edges = [
        (cell, (cell[0] + north, cell[1] + east))
        for cell in nodes
        for north, east in ((0, 1), (1, 0), (0, -1), (-1, 0))
        if (cell[0] + north, cell[1] + east) in nodes and rng.random() < open_share
    ]
    return [
        {
            "segment_id": segment_id,
            "from_node": nodes[start],
            "to_node": nodes[end],
            "length_m": rng.choice([1000, 1000, 2000]),
            "points": [position(start), position(end)],
        }
        for segment_id, (start, end) in enumerate(edges + edges[::20])
    ]


def compute_dijkstra_routes(
    segments: list[dict], requests: list[dict], hazards: set[Cell]
) -> list[tuple]:
    """Return (request_id, length_m, hazard_m, segment_ids) for the best route of each request.

    Ties are broken by the highest node ID, then the highest segment ID.
    """
    incoming_edges, best_routes = {}, {}
    for segment_id, start, end, metres, points in (row.values() for row in segments):
        is_hazardous = any(get_grid_cell(point) in hazards for point in points or [])
        incoming_edges.setdefault(end, []).append(
            (segment_id, start, metres * is_hazardous, metres)
        )
    for destination in {row["destination_node"] for row in requests}:
        heap = [(0, 0, 0, 0, destination, [])]
        while heap:
            hazard_m, length_m, _, _, node, path = heapq.heappop(heap)
            if (node, destination) not in best_routes:
                best_routes[node, destination] = (length_m, hazard_m, path)
                for edge_id, start, edge_hazard_m, metres in incoming_edges.get(
                    node, []
                ):
                    heapq.heappush(
                        heap,
                        (
                            hazard_m + edge_hazard_m,
                            length_m + metres,
                            -node,
                            -edge_id,
                            start,
                            [edge_id, *path],
                        ),
                    )
    no_route = (None, None, None)
    return [
        (
            row["request_id"],
            *best_routes.get((row["origin_node"], row["destination_node"]), no_route),
        )
        for row in requests
    ]


def assert_best_routes(
    spark, input_dir, segments: list[dict], hazards: set[Cell], tile_cells: int
) -> None:
    rng = random.Random(1)
    nodes = sorted({row["to_node"] for row in segments})
    destinations = rng.sample(nodes, 40)
    requests = [
        {
            "request_id": n,
            "origin_node": rng.choice(nodes),
            "destination_node": rng.choice(destinations),
        }
        for n in range(600)
    ]
    shocks = [
        {**position(cell), "ml_shock_prediction": "true"} for cell in hazards
    ] * 11
    data_dir = write_tables(
        input_dir,
        telemetry=readings(*shocks),
        road_segments=segments,
        route_requests=requests,
    )
    routes_df = roads.reroute_planning(spark, data_dir, tile_cells)
    assert_rows_equal(
        routes_df.select("request_id", "length_m", "hazard_m", "segment_ids"),
        compute_dijkstra_routes(segments, requests, hazards),
    )


def test_per_destination_search_scans_few_edges_of_large_graph(
    spark, tmp_path, monkeypatch
):
    edge_counts, original_extend = [], routing._extend

    def extend_spy(routes_df, requests_df, edges_df):
        edge_counts.append(edges_df.count())
        return original_extend(routes_df, requests_df, edges_df)

    monkeypatch.setattr(routing, "_extend", extend_spy)
    segments = make_street_grid(random.Random(2), rows=3, columns=700, open_share=1)
    assert_best_routes(
        spark, tmp_path, segments, {(1, 100), (1, 600)}, roads.TILE_CELLS
    )
    assert 0 < max(edge_counts) < len(segments) / 100


@pytest.mark.parametrize(
    ("open_share", "tile_cells"), [(0.95, 1024), (0.85, 40), (0.55, 24)]
)
def test_shortcuts_preserve_optimal_routes_and_tie_breaking(
    spark, tmp_path, open_share, tile_cells
):
    rng = random.Random(3)
    segments = make_street_grid(rng, rows=30, columns=30, open_share=open_share)
    for segment in rng.sample(segments, 100):
        segment["points"] = None
    hazards = {(rng.randrange(30), rng.randrange(30)) for _ in range(90)}
    assert_best_routes(spark, tmp_path, segments, hazards, tile_cells)
