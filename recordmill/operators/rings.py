"""Ring assembly, the final step of an overlay: connect one result's corners into rings. Runs on executors."""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Point = tuple[float, float]

# A vertex this close to the line through its neighbors is an artifact of slicing.
_COLLINEAR_TOLERANCE = 1e-10
_GEOMETRY_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))
)


def assemble_outline(corners: pa.Table) -> pa.Table:
    """Build one scene's multipolygon from the (edge, x, y, leaving) endpoints of its non-horizontal boundary edges."""
    rings = [
        ring
        for ring in map(
            _remove_collinear_vertices, _trace_rings(_build_boundary_segments(corners))
        )
        if len(ring) > 3
    ]
    polygons = [
        [ring] for ring in sorted(rings, key=_signed_area) if _signed_area(ring) > 0
    ]
    mins, maxs = (
        np.reshape([reducer(shell, axis=0) for [shell] in polygons], (-1, 2))
        for reducer in (np.min, np.max)
    )
    for hole in sorted(ring for ring in rings if _signed_area(ring) < 0):
        # Assign each hole to the smallest enclosing shell. Candidates are prefiltered by envelope,
        # and the last one needs no point-in-polygon test.
        test_point = np.mean(hole[:2], axis=0)
        candidates = [
            polygons[i]
            for i in np.flatnonzero(
                ((mins < test_point) & (test_point < maxs)).all(axis=1)
            )
        ]
        if candidates:
            next(
                (
                    polygon
                    for polygon in candidates[:-1]
                    if _contains_point(polygon[0], test_point)
                ),
                candidates[-1],
            ).append(hole)
    return pa.table(
        {
            "scene": corners["scene"][:1],
            "geometry": pa.array([sorted(polygons)], _GEOMETRY_TYPE),
        }
    )


def _build_boundary_segments(corners: pa.Table) -> dict[Point, list[Point]]:
    """Build an adjacency list of directed boundary segments: along each edge, then horizontally to close the gaps."""
    endpoints = list(
        zip(*(corners[name].to_pylist() for name in ("edge", "y", "x", "leaving")))
    )
    edge_events = [endpoint[1:] for endpoint in sorted(endpoints)]
    horizontal_events = sorted((y, x, -leaving) for _, y, x, leaving in endpoints)
    adjacency: dict[Point, list[Point]] = defaultdict(list)
    for events in (edge_events, horizontal_events):
        net_flow = 0
        for (y1, x1, leaving), (y2, x2, _) in pairwise(events):
            net_flow += leaving
            start, end = ((x1, y1), (x2, y2)) if net_flow > 0 else ((x2, y2), (x1, y1))
            if net_flow and start != end:
                adjacency[start] += [end] * abs(net_flow)
    return adjacency


def _trace_rings(adjacency: dict[Point, list[Point]]) -> Iterator[list[Point]]:
    """Traverse segments, taking the leftmost turn at each branch, and yield a ring whenever a vertex is revisited."""
    for start in sorted(adjacency):
        path, path_index, previous = [start], {start: 0}, start
        while neighbors := adjacency[path[-1]]:
            current = path[-1]
            next_vertex = max(
                neighbors, key=lambda neighbor: _turn_angle(previous, current, neighbor)
            )
            neighbors.remove(next_vertex)
            previous = current
            if next_vertex in path_index:
                yield path[path_index[next_vertex] :]
                while path[-1] != next_vertex:
                    del path_index[path.pop()]
            else:
                path_index[next_vertex] = len(path)
                path.append(next_vertex)


def _cross_product(a: Point, b: Point, c: Point) -> float:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _turn_angle(a: Point, b: Point, c: Point) -> float:
    return math.atan2(
        _cross_product(a, b, c),
        (b[0] - a[0]) * (c[0] - b[0]) + (b[1] - a[1]) * (c[1] - b[1]),
    )


def _remove_collinear_vertices(loop: list[Point]) -> list[Point]:
    """Return the closed ring without collinear vertices, starting at its lexicographically smallest vertex."""
    start_idx = loop.index(min(loop))
    ring: list[Point] = []
    for point in loop[start_idx:] + loop[: start_idx + 1]:
        while len(ring) > 1 and abs(
            _cross_product(ring[-2], ring[-1], point)
        ) <= _COLLINEAR_TOLERANCE * math.dist(ring[-2], point):
            ring.pop()
        ring.append(point)
    return ring


def _signed_area(ring: list[Point]) -> float:
    return sum(_cross_product(ring[0], a, b) for a, b in pairwise(ring)) / 2


def _contains_point(ring: list[Point], point: Point) -> bool:
    straddling_edges = (
        (a, b) for a, b in pairwise(ring) if (a[1] <= point[1]) != (b[1] <= point[1])
    )
    return (
        sum(
            (_cross_product(a, b, point) > 0) == (a[1] < b[1])
            for a, b in straddling_edges
        )
        % 2
        == 1
    )
