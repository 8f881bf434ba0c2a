"""Planar geometry as column expressions.

A geometry is a multipolygon: a list of polygons, each a list of closed rings (the exterior ring, then
its holes), each a list of (x, y) points. Rings may have either orientation. Invalid input yields null.

The functions take column names. They are written in Spark SQL because nested lambdas are more concise
there, and the expression reaches the JVM in one Py4J call instead of thousands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    expr,
    flatten,
    get,
    lit,
    regexp_extract_all,
)

from recordmill.functions.expressions import let_sql
from recordmill.functions.parsing import (
    NUMBER_PATTERN,
    finite_or_null,
    full_match_pattern,
)

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"

# Sentinel that `winding_sql` adds for each edge a point lies on; far larger than any real winding number.
ON_BORDER = 1 << 32

# Tolerance: an area thinner than this is treated as floating-point error from collinear points.
_THINNEST = 1e-13

_WKT_PAIR = rf"{NUMBER_PATTERN}\s++{NUMBER_PATTERN}"


def from_wkt(wkt: str) -> Column:
    """Parse a POLYGON or MULTIPOLYGON from well-known text (WKT)."""

    def list_pattern(item: str) -> str:
        return rf"\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\)"

    polygon_pattern = list_pattern(list_pattern(_WKT_PAIR))
    wkt_pattern = rf"(?i)\A\s*+(?:POLYGON\s*+{polygon_pattern}|MULTIPOLYGON\s*+{list_pattern(polygon_pattern)})\s*+\z"
    # Once the WKT is validated, parentheses alone are enough to delimit polygons and rings.
    parsed = rf"""
        transform(split({wkt}, r'\)\s*\)\s*,'), part ->
            transform(regexp_extract_all(part, r'\(\s*+([^()]++)'), ring_text ->
                zip_with(
                    regexp_extract_all(ring_text, r'([^\s,]++)\s++[^\s,]++'),
                    regexp_extract_all(ring_text, r'[^\s,]++\s++([^\s,]++)'),
                    (x_text, y_text) -> struct(double(x_text) AS x, double(y_text) AS y))))
    """
    return expr(
        f"if({wkt} RLIKE r'{wkt_pattern}', {_valid_geometry_or_null_sql(parsed)}, NULL)"
    )


def point_from_wkt(wkt: str) -> tuple[Column, Column]:
    """Parse 'POINT (x y)' into x and y columns."""
    pattern = full_match_pattern(rf"POINT \(({NUMBER_PATTERN}) ({NUMBER_PATTERN})\)")
    x, y = (
        get(regexp_extract_all(wkt, lit(pattern), group), 0).cast("double")
        for group in (1, 2)
    )
    return finite_or_null(x), finite_or_null(y)


def to_wkt(geometry: str) -> Column:
    """Serialize the geometry as a WKT MULTIPOLYGON."""
    wkt_sql = "concat_ws(' ', point.x, point.y)"
    for item, items in (("point", "ring"), ("ring", "rings"), ("rings", geometry)):
        wkt_sql = (
            f"'(' || array_join(transform({items}, {item} -> {wkt_sql}), ', ') || ')'"
        )
    return expr(f"'MULTIPOLYGON ' || {wkt_sql}")


def geojson_polygons(kind: str, coordinates: str) -> Column:
    """Convert the variant `coordinates` of a GeoJSON Polygon or MultiPolygon to an array of polygons."""
    polygon_type = "array<array<array<double>>>"
    return expr(f"""
        CASE {kind}
            WHEN 'Polygon' THEN array(try_variant_get({coordinates}, '$', '{polygon_type}'))
            WHEN 'MultiPolygon' THEN coalesce(try_variant_get({coordinates}, '$', 'array<{polygon_type}>'), array())
        END
    """)


def from_positions(polygons: str) -> Column:
    """Build a geometry from GeoJSON-style nested arrays of [x, y] positions."""
    return expr(
        _valid_geometry_or_null_sql(
            _map_points_sql(polygons, "struct(get(point, 0) AS x, get(point, 1) AS y)")
        )
    )


def to_geojson(geometry: str) -> Column:
    """Return a struct that serializes as a GeoJSON MultiPolygon, with counter-clockwise exterior rings."""
    positions = _map_points_sql(_orient_rings_sql(geometry), "array(point.x, point.y)")
    return expr(
        f"if({geometry} IS NULL, NULL, struct('MultiPolygon' AS type, {positions} AS coordinates))"
    )


def count_holes(geometry: str) -> Column:
    return array_size(flatten(geometry)) - array_size(geometry)


def anchors(geometry: str) -> Column:
    """Return the first vertex of each polygon's exterior ring."""
    return expr(f"transform({geometry}, rings -> rings[0][0])")


def envelope(geometry: str) -> Column:
    """Return the bounding box as a struct of min_x, min_y, max_x and max_y."""
    bounds = ", ".join(
        f"array_{agg}(points.{axis}) AS {agg}_{axis}"
        for agg in ("min", "max")
        for axis in "xy"
    )
    return expr(let_sql("points", f"flatten(flatten({geometry}))", f"struct({bounds})"))


def area_and_centroid(geometry: str) -> Column:
    """Return a struct of the area (excluding holes) and centroid x, y. The centroid is null if the area is zero."""
    # Use a triangle fan from one vertex to preserve precision for small polygons far from the origin.
    cross_product = _cross_product_sql("edge", "apex.x", "apex.y")
    aggregate_sql = f"""
        aggregate(
            {_edges_sql(geometry)},
            struct(0D AS twice, 0D AS moment_x, 0D AS moment_y, 0D AS length),
            (sums, edge) -> struct(
                sums.twice + {cross_product} AS twice,
                sums.moment_x + {cross_product} * (edge.x1 + edge.x2 - 2 * apex.x) AS moment_x,
                sums.moment_y + {cross_product} * (edge.y1 + edge.y2 - 2 * apex.y) AS moment_y,
                sums.length + abs(edge.x2 - edge.x1) + abs(edge.y2 - edge.y1) AS length),
            sums -> if(
                abs(sums.twice) > sums.length * {_THINNEST}D,
                struct(
                    sums.twice / 2 AS area,
                    apex.x + sums.moment_x / (3 * sums.twice) AS x,
                    apex.y + sums.moment_y / (3 * sums.twice) AS y),
                struct(0D AS area, double(NULL) AS x, double(NULL) AS y)))
    """
    return expr(let_sql("apex", f"{geometry}[0][0][0]", aggregate_sql))


def edges(geometry: str) -> Column:
    """Return all edges as (x1, y1, x2, y2), directed so that the interior lies to their left."""
    return expr(_edges_sql(geometry))


def winding_sql(boundary: str, x: str, y: str) -> str:
    """Build SQL for a point's winding number: 0 outside, positive inside, about `ON_BORDER` on an edge.

    The ray is cast in the positive x direction, so edges that cannot intersect it may be omitted from `boundary`.
    """
    return f"""
        aggregate({boundary}, 0L, (turns, edge) -> turns + CASE
            WHEN ({y} < edge.y1 AND {y} < edge.y2) OR ({y} > edge.y1 AND {y} > edge.y2) THEN 0
            WHEN {_cross_product_sql("edge", x, y)} > 0 THEN int(edge.y1 <= {y} AND {y} < edge.y2)
            WHEN {_cross_product_sql("edge", x, y)} < 0 THEN -int(edge.y2 <= {y} AND {y} < edge.y1)
            WHEN {x} >= least(edge.x1, edge.x2) AND {x} <= greatest(edge.x1, edge.x2) THEN {ON_BORDER}
            ELSE 0
        END)
    """


def contains_sql(boundary: str, x: str, y: str, *, borders: bool) -> str:
    """Build a SQL point-in-polygon test over directed edges. Points on an edge match only if `borders` is true."""
    is_inside = "place > 0" if borders else f"place > 0 AND place < {ON_BORDER // 2}"
    return let_sql("place", winding_sql(boundary, x, y), is_inside)


def envelopes_meet(a: str, b: str) -> Column:
    return expr(
        " AND ".join(
            f"{low}.min_{axis} <= {high}.max_{axis}"
            for low, high in ((a, b), (b, a))
            for axis in "xy"
        )
    )


def envelope_covers(outer: str, inner: str) -> Column:
    conditions = (
        f"{outer}.min_{axis} <= {inner}.min_{axis} AND {inner}.max_{axis} <= {outer}.max_{axis}"
        for axis in "xy"
    )
    return expr(" AND ".join(conditions))


def intersects_sql(shape: str, anchor_points: str, boundary: str) -> str:
    """Build SQL that tests whether `shape` intersects the region enclosed by `boundary`, including its edges.

    `shape` is a struct of `edges` and `envelope`, and `boundary` an array of directed edges. They intersect if
    one of the shape's `anchor_points` lies in the region, or a boundary edge starts inside or touches the shape.
    """

    def straddles_sql(edge: str, other: str) -> str:
        range_checks = (
            f"least({edge}.{axis}1, {edge}.{axis}2) <= greatest({other}.{axis}1, {other}.{axis}2)"
            for axis in "xy"
        )
        start_side, end_side = (
            f"signum({_cross_product_sql(edge, f'{other}.x{end}', f'{other}.y{end}')})"
            for end in (1, 2)
        )
        return " AND ".join([*range_checks, f"{start_side} * {end_side} <= 0"])

    overlaps_envelope = " AND ".join(
        f"least(theirs.{axis}1, theirs.{axis}2) <= {shape}.envelope.max_{axis} "
        f"AND greatest(theirs.{axis}1, theirs.{axis}2) >= {shape}.envelope.min_{axis}"
        for axis in "xy"
    )
    edges_intersect = f"exists({shape}.edges, ours -> {straddles_sql('ours', 'theirs')} AND {straddles_sql('theirs', 'ours')})"
    starts_inside = winding_sql(f"{shape}.edges", "theirs.x1", "theirs.y1") + " > 0"
    contains_anchor = f"exists({anchor_points}, point -> {winding_sql(boundary, 'point.x', 'point.y')} > 0)"
    return f"({contains_anchor} OR exists({boundary}, theirs -> {overlaps_envelope} AND ({starts_inside} OR {edges_intersect})))"


def _cross_product_sql(edge: str, x: str, y: str) -> str:
    """Build SQL for twice the signed area of the edge-point triangle: positive left of the edge, 0 if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def _map_points_sql(polygons: str, point_expr: str) -> str:
    return f"transform({polygons}, rings -> transform(rings, ring -> transform(ring, point -> {point_expr})))"


def _map_ring_segments_sql(step: str) -> str:
    """Build SQL that evaluates `step` for each pair of consecutive vertices (`tail`, `head`) in `ring`."""
    return f"zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (tail, head) -> {step})"


def _edges_sql(geometry: str) -> str:
    edge = "struct(tail.x AS x1, tail.y AS y1, head.x AS x2, head.y AS y2)"
    return f"flatten(transform(flatten({_orient_rings_sql(geometry)}), ring -> {_map_ring_segments_sql(edge)}))"


def _orient_rings_sql(geometry: str) -> str:
    """Build SQL that orients exterior rings counter-clockwise and holes clockwise."""
    shoelace_terms = _map_ring_segments_sql(
        "(tail.x + head.x - 2 * ring[0].x) * (head.y - tail.y)"
    )
    is_counter_clockwise = (
        f"aggregate({shoelace_terms}, 0D, (covered, strip) -> covered + strip) >= 0"
    )
    oriented_ring = f"if(({is_counter_clockwise}) = (ring_no = 0), ring, reverse(ring))"
    return f"transform({geometry}, rings -> transform(rings, (ring, ring_no) -> {oriented_ring}))"


def _valid_geometry_or_null_sql(geometry: str) -> str:
    is_finite = "forall(ring, point -> abs(point.x) + abs(point.y) < double('inf'))"
    is_valid_ring = (
        f"size(ring) >= 4 AND get(ring, 0) = get(ring, size(ring) - 1) AND {is_finite}"
    )
    is_valid = f"size(parsed) > 0 AND forall(parsed, rings -> size(rings) > 0 AND forall(rings, ring -> {is_valid_ring}))"
    return let_sql("parsed", geometry, f"if({is_valid}, parsed, NULL)")
