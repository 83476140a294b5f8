"""Road graph contraction that preserves shortest paths.

Most junctions have a low degree. Contracting one replaces each pair of incoming and outgoing links with a shortcut,
keeping only the lowest-cost link between any two junctions. Each area is contracted in its own task, skipping boundary
junctions and high-degree junctions.

Origins and depots are contracted too. ``departs`` marks a link that starts at an origin and ``arrives`` marks one that
ends at a depot, whether or not that junction is still in the graph. A link with both flags is a complete route.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SortOrder = Sequence[tuple[str, str]]

# Skip junctions that would need more than _MAX_SHORTCUTS shortcuts, and stop once an iteration would contract
# no more than _MIN_PROGRESS_RATIO of the remaining interior junctions.
_MAX_SHORTCUTS = 64
_MIN_PROGRESS_RATIO = 0.005

_LINK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["from_node", "to_node", "from_patch", "to_patch", "hazard_m", "length_m"],
            pa.int64(),
        ),
        **dict.fromkeys(["departs", "arrives"], pa.bool_()),
        "parts": pa.list_(pa.int64()),
    }
)


def contract_junctions(
    links: DataFrame,
    trips: DataFrame,
    area_expr: Callable[[str], Column],
    sort_order: SortOrder,
) -> DataFrame:
    """Contract each area and return the remaining links, with a new ``link_id`` and their input link ids in ``parts``.

    ``trips`` holds the origin-depot pairs to route, and ``area_expr`` maps a patch column to its area. Equal-cost paths
    are tie-broken by their first differing link under ``sort_order``. The new ids follow the same lexicographic order.
    """
    from_area = area_expr("from_patch")
    to_area = area_expr("to_patch")
    area_links = links.drop("parts").withColumn(
        "area", F.explode(F.array_distinct(F.array(from_area, to_area)))
    )
    area_links = area_links.withColumns(
        {"crosses": from_area != to_area, "is_own": from_area == F.col("area")}
    )
    area_trips = (
        trips.where(from_area == to_area)
        .select(from_area, "origin", "depot")
        .toDF("area", "origin", "depot")
    )
    grouped = area_links.groupBy("area").cogroup(area_trips.groupBy("area"))
    contracted = grouped.applyInArrow(
        lambda edges, od_pairs: _contract_graph(edges.sort_by(sort_order), od_pairs),
        from_arrow_schema(_LINK_SCHEMA),
    )
    return contracted.withColumn("link_id", F.monotonically_increasing_id())


def to_complex_costs(edges: pa.Table) -> np.ndarray:
    """Encode costs as complex numbers so that NumPy orders them by hazard (real), then length (imaginary)."""
    return edges["hazard_m"].to_numpy() + 1j * edges["length_m"].to_numpy()


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    counts = stops - starts
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return range_idx, np.arange(len(range_idx)) + (stops - np.cumsum(counts))[range_idx]


def _contract_graph(links: pa.Table, trips: pa.Table) -> pa.Table:
    """Contract the graph of a single area.

    Junctions are indexed from 0, and their origin/depot copies from ``num_nodes``. A key encodes a pair of indices.
    """
    columns = {name: links[name].to_numpy() for name in links.column_names}
    nodes, endpoints = np.unique(
        [columns["from_node"], columns["to_node"]], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    num_nodes = len(nodes)
    stride = 2 * len(nodes)
    patches = np.zeros(num_nodes, np.int64)
    patches[endpoints] = columns["from_patch"], columns["to_patch"]
    is_interior = np.arange(stride) < num_nodes
    is_interior[endpoints[:, columns["crosses"]]] = False
    od_pairs = np.array([trips["origin"].to_numpy(), trips["depot"].to_numpy()])
    origins, depots = (
        np.searchsorted(nodes, od_pairs[:, np.isin(od_pairs, nodes).all(axis=0)])
        + num_nodes
    )
    trip_keys = np.sort(origins * stride + depots)

    # Each edge is a row of ``children``: (link index, -1) for an input link, or the two child edges of a shortcut.
    children = _as_edge_pairs(np.arange(len(links)))
    keys = (
        (endpoints[0] + num_nodes * columns["departs"]) * stride
        + endpoints[1]
        + num_nodes * columns["arrives"]
    )
    keys, costs, candidates = (
        values[columns["is_own"]]
        for values in (keys, to_complex_costs(links), children)
    )
    tie_breakers = np.random.default_rng(0).permutation(stride)
    while True:
        best_idx = _argmin_per_key(keys, costs, candidates, children)
        keys, costs, candidates = keys[best_idx], costs[best_idx], candidates[best_idx]
        is_new = candidates[:, 1] >= 0
        edge_ids = np.where(
            is_new, len(children) + np.cumsum(is_new) - 1, candidates[:, 0]
        )
        children = np.concatenate([children, candidates[is_new]])
        src, dst = np.divmod(keys, stride)
        in_graph = (src < num_nodes) & (dst < num_nodes)
        selected = _select_nodes_to_contract(
            is_interior, src[in_graph], dst[in_graph], tie_breakers
        )
        if selected.sum() <= _MIN_PROGRESS_RATIO * is_interior.sum():
            break
        is_interior &= ~selected
        keep_mask = ~(selected[src] | selected[dst])
        in_idx, out_idx = _pair_adjacent_edges(
            keys, np.flatnonzero(selected[dst]), trip_keys, num_nodes
        )
        keys = np.concatenate([keys[keep_mask], src[in_idx] * stride + dst[out_idx]])
        costs = np.concatenate([costs[keep_mask], costs[in_idx] + costs[out_idx]])
        candidates = np.concatenate(
            [
                _as_edge_pairs(edge_ids[keep_mask]),
                np.column_stack([edge_ids[in_idx], edge_ids[out_idx]]),
            ]
        )

    offsets, link_idx = _unpack_shortcuts(candidates, children)
    has_length = columns["length_m"][link_idx] > 0
    part_ids = links["link_id"].combine_chunks().take(link_idx[has_length])
    part_lists = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(has_length))[offsets], part_ids
    )
    endpoints = np.array([src, dst])
    cost_columns = (
        component.astype(np.int64) for component in (costs.real, costs.imag)
    )
    contracted = pa.table(
        [
            *nodes[endpoints % num_nodes],
            *patches[endpoints % num_nodes],
            *cost_columns,
            *(endpoints >= num_nodes),
            part_lists,
        ],
        schema=_LINK_SCHEMA,
    )
    return contracted.take(_argsort_paths(offsets, link_idx))


def _select_nodes_to_contract(
    is_interior: np.ndarray, src: np.ndarray, dst: np.ndarray, tie_breakers: np.ndarray
) -> np.ndarray:
    """Return a mask of non-adjacent junctions to contract next, prioritised by fewest shortcuts, then ``tie_breakers``."""
    out_degree, in_degree = (
        np.bincount(endpoints, minlength=len(is_interior)).clip(min=1)
        for endpoints in (src, dst)
    )
    selected = is_interior & (in_degree * out_degree <= _MAX_SHORTCUTS)
    rank = in_degree * out_degree * len(tie_breakers) + tie_breakers
    selected[
        np.where(rank[src] > rank[dst], src, dst)[selected[src] & selected[dst]]
    ] = False
    return selected


def _pair_adjacent_edges(
    keys: np.ndarray, incoming: np.ndarray, trip_keys: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair incoming edges with their outgoing edges. Origin-depot pairs are limited to those in ``trip_keys``."""
    stride = 2 * num_nodes
    src, dst = np.divmod(keys[incoming], stride)
    node_limit = np.where(src < num_nodes, stride, num_nodes)
    in_idx, out_idx = expand_ranges(
        *np.searchsorted(keys, [dst * stride, dst * stride + node_limit])
    )
    not_self_loop = src[in_idx] != keys[out_idx] % stride

    departure_idx, trip_idx = expand_ranges(
        *np.searchsorted(trip_keys, [src * stride, (src + 1) * stride])
    )
    arrival_keys = dst[departure_idx] * stride + trip_keys[trip_idx] % stride
    arrival_idx = np.searchsorted(keys, arrival_keys).clip(max=len(keys) - 1)
    found = keys[arrival_idx] == arrival_keys
    return incoming[np.append(in_idx[not_self_loop], departure_idx[found])], np.append(
        out_idx[not_self_loop], arrival_idx[found]
    )


def _argmin_per_key(
    keys: np.ndarray, costs: np.ndarray, candidates: np.ndarray, children: np.ndarray
) -> np.ndarray:
    """Return the index of each key's lowest-cost candidate, in key order. Paths are compared only to break ties."""
    order = np.argsort(keys, kind="stable")
    is_first = np.diff(keys[order], prepend=-1) > 0
    min_costs = np.minimum.reduceat(costs[order], np.flatnonzero(is_first))
    order = order[costs[order] == min_costs[np.cumsum(is_first) - 1]]

    is_first = np.diff(keys[order], prepend=-1) > 0
    is_tied = ~(is_first & np.roll(is_first, -1))
    tied_idx = order[is_tied][
        _argsort_paths(*_unpack_shortcuts(candidates[order[is_tied]], children))
    ]
    order[is_tied] = tied_idx[np.argsort(keys[tied_idx], kind="stable")]
    return order[is_first]


def _as_edge_pairs(edge_ids: np.ndarray) -> np.ndarray:
    return np.column_stack([edge_ids, np.full(len(edge_ids), -1)])


def _unpack_shortcuts(
    edge_pairs: np.ndarray, children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand edge pairs into their input link indices in path order, returned as offsets and values."""
    offsets = np.arange(len(edge_pairs) + 1)
    while True:
        offsets = offsets + np.append(0, np.cumsum(edge_pairs[:, 1] >= 0))[offsets]
        edge_ids = edge_pairs[edge_pairs >= 0]
        edge_pairs = children.take(edge_ids, axis=0)
        if (edge_pairs[:, 1] < 0).all():
            return offsets, edge_ids


def _argsort_paths(offsets: np.ndarray, link_idx: np.ndarray) -> np.ndarray:
    """Return the indices that sort paths lexicographically, by comparing their link indices as big-endian bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * 4),
        pa.py_buffer(link_idx.astype(">u4").tobytes()),
    ]
    return pc.sort_indices(
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    ).to_numpy()
