"""Polygon union and difference, computed with joins and window functions over polygon edges.

A *scene* is one overlay problem: the union of its kept shapes minus the union of its removed
shapes. It is clipped to vertical strips, and each strip is sliced at the y-coordinates of its own
vertices and edge intersections. No edges cross within a slice, so a left-to-right running sum gives
the number of kept and removed shapes covering each trapezoid. With n edges there are about
sqrt(n) / 8 strips, which keeps the edges per slice constant and the total cost linear, and
distributes even a single very large scene across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    rint,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from recordmill.functions.expressions import explode_alternatives, total
from recordmill.functions.geometry import GEOMETRY_TYPE
from recordmill.operators.frames import spread, union_by_name
from recordmill.operators.joins import lookup_join
from recordmill.operators.rings import assemble_outline
from recordmill.operators.sequences import with_preceding_aggregates
from recordmill.scratch import materialize

# Snapping grid steps per unit (1e-11 degrees is about a micrometre), so that coincident edges compare equal.
_SNAP_STEPS = 1e11
_EDGES_PER_BAND = 32
_EDGES_ACROSS_STRIP = 8
_STRIP = ["scene", "strip"]
_BAND = [*_STRIP, "band"]
_COVER = ["keeps", "removes"]
_EDGE = ["xa", "ya", "xb", "yb"]


def sweep_trapezoids(shapes: DataFrame) -> DataFrame:
    """Decompose every scene into trapezoids, for `overlay_areas` and `overlay_outlines`.

    `shapes` has the columns `scene`, `removed` (boolean), `edges` and `envelope`. Each output row
    is the left side of a trapezoid, with its `area` and the number of kept and removed shapes covering it.
    """
    edges = _assign_bands(materialize(_orient_edges_upward(_clip_to_strips(shapes))))
    spans_slice = (col("ya") <= col("y0")) & (col("y1") <= col("yb"))
    segments = (
        spread(edges, *_BAND)
        .join(_build_slices(edges).hint("shuffle_hash"), _BAND)
        .filter(spans_slice)
    )
    # Collinear vertical edges share an id, so that the two sides of a strip border cancel out in an outline.
    edge_id = when(col("xa") == col("xb"), xxhash64("xa")).otherwise(xxhash64(*_EDGE))
    sides = (
        segments.repartition(*_STRIP, "y0")
        .groupBy(
            *_STRIP,
            "y0",
            "y1",
            _interpolate_x(col("y0")).alias("x0"),
            _interpolate_x(col("y1")).alias("x1"),
        )
        .agg(
            F.sum("keeps").alias("keeps"),
            F.sum("removes").alias("removes"),
            F.min(edge_id).alias("edge"),
        )
    )
    mid_x = (col("x0") + col("x1")) / 2
    sweep_window = Window.partitionBy(*_STRIP, "y0").orderBy(mid_x, "x0", "x1")
    running_window = sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    return sides.withColumns(
        {
            "kept_depth": F.sum("keeps").over(running_window),
            "removed_depth": F.sum("removes").over(running_window),
            "area": (lead(mid_x).over(sweep_window) - mid_x) * (col("y1") - col("y0")),
        }
    )


def overlay_areas(trapezoids: DataFrame) -> DataFrame:
    """Return the `remaining_area` and `removed_area` of the kept shapes, for each scene that has any area."""
    is_remaining = col("removed_depth") <= 0
    return (
        trapezoids.filter(col("kept_depth") > 0)
        .groupBy("scene")
        .agg(
            total(when(is_remaining, col("area"))).alias("remaining_area"),
            total(when(~is_remaining, col("area"))).alias("removed_area"),
        )
    )


def overlay_outlines(trapezoids: DataFrame) -> DataFrame:
    """Return the remaining `geometry` of each scene, omitting scenes whose result is empty.

    The outline consists of the sides that separate the result's interior from its exterior. Consecutive
    sides of one edge cancel at their shared endpoint, so a scene's group holds only the corners of its result.
    """

    def inside_indicator(kept_depth: Column, removed_depth: Column) -> Column:
        return ((kept_depth > 0) & (removed_depth <= 0)).cast("int")

    kept = col("kept_depth")
    removed = col("removed_depth")
    direction = inside_indicator(
        kept - col("keeps"), removed - col("removes")
    ) - inside_indicator(kept, removed)
    endpoints = trapezoids.filter(direction != 0).select(
        "scene",
        "edge",
        explode_alternatives(
            [
                {"x": col("x0"), "y": col("y0"), "leaving": direction},
                {"x": col("x1"), "y": col("y1"), "leaving": -direction},
            ]
        ),
    )
    corners = (
        endpoints.groupBy("scene", "edge", "x", "y")
        .agg(F.sum("leaving").alias("leaving"))
        .filter("leaving != 0")
    )
    schema = StructType(
        [trapezoids.schema["scene"], *DataType.fromDDL(f"geometry {GEOMETRY_TYPE}")]
    )
    outlines = (
        spread(corners, "scene").groupBy("scene").applyInArrow(assemble_outline, schema)
    )
    return outlines.filter(size("geometry") > 0)


def overlay_pieces(trapezoids: DataFrame) -> DataFrame:
    """Like `overlay_outlines`, but return one `geometry` per `strip`, so that no task assembles a whole scene."""
    return overlay_outlines(trapezoids.withColumn("scene", struct(*_STRIP))).select(
        "scene.*", "geometry"
    )


def _snap_to_grid(value: Column) -> Column:
    return rint(value * _SNAP_STEPS) / _SNAP_STEPS


def _interpolate_x(y: Column) -> Column:
    xa, ya, xb, yb = map(col, _EDGE)
    return when(y == yb, xb).otherwise(
        _snap_to_grid(xa + (xb - xa) * ((y - ya) / (yb - ya)))
    )


def _clip_to_strips(shapes: DataFrame) -> DataFrame:
    """Clip shapes to closed edge sets (x1, y1, x2, y2) per strip, with the coverage each edge adds on its left."""
    kept_bbox = when(~col("removed"), col("envelope"))
    num_strips = ceil(sqrt(F.sum(size("edges"))) / _EDGES_ACROSS_STRIP)
    left = rint(F.min(kept_bbox["min_x"]) * _SNAP_STEPS)
    right = rint(F.max(kept_bbox["max_x"]) * _SNAP_STEPS)
    extents = shapes.groupBy("scene").agg(
        left.alias("left"),
        ceil((right - left) / num_strips).alias("width"),
        num_strips.alias("strips"),
        _snap_to_grid(F.min(kept_bbox["min_y"])).alias("min_y"),
        _snap_to_grid(F.max(kept_bbox["max_y"])).alias("max_y"),
    )
    with_extents = lookup_join(
        shapes, extents.filter("width > 0 AND min_y < max_y"), ["scene"]
    )
    edges = with_extents.select(*extents.columns, "removed", inline("edges"))
    edges = edges.withColumns(
        {name: _snap_to_grid(col(name)) for name in ("x1", "y1", "x2", "y2")}
    )

    def strip_index(x_col: str) -> Column:
        unclamped = floor((rint(col(x_col) * _SNAP_STEPS) - col("left")) / col("width"))
        return least(greatest(unclamped, lit(0)), col("strips") - 1)

    def left_border(strip: Column) -> Column:
        return (col("left") + strip * col("width")) / _SNAP_STEPS

    # Orient all edges left to right, so that both directions of an edge are clipped at the same y-coordinates.
    sign = when(col("x1") <= col("x2"), 1).otherwise(-1)
    coverage = {
        "keeps": sign * (~col("removed")).cast("int"),
        "removes": sign * col("removed").cast("int"),
    }
    oriented = edges.withColumns(_oriented_endpoints(sign > 0) | coverage)
    strip, (xa, ya, xb, yb) = col("strip"), map(col, _EDGE)
    x1 = when(strip > strip_index("xa"), left_border(strip)).otherwise(xa)
    x2 = when(strip < strip_index("xb"), left_border(strip + 1)).otherwise(xb)

    def y_at(x: Column, if_vertical: Column) -> Column:
        interpolated = _snap_to_grid(ya + (yb - ya) * (x - xa) / (xb - xa))
        return when(xa == xb, if_vertical).when(x == xb, yb).otherwise(interpolated)

    clipped = oriented.withColumn(
        "strip", explode(sequence(strip_index("xa"), strip_index("xb")))
    )
    clipped = clipped.withColumns({"x1": x1, "x2": x2}).withColumns(
        {"y1": y_at(col("x1"), ya), "y2": y_at(col("x2"), yb)}
    )
    return union_by_name([clipped, _build_border_edges(clipped.filter(col("x1") > xa))])


def _build_border_edges(crossing_edges: DataFrame) -> DataFrame:
    """Derive each strip border's covered intervals from the edges crossing it, as edges of both adjacent strips."""
    window = Window.partitionBy(*_STRIP).orderBy("y1")
    intervals = crossing_edges.withColumns(
        {
            "x2": col("x1"),
            "y2": lead("y1").over(window),
            **{name: F.sum(name).over(window) for name in _COVER},
        }
    )
    sides = (
        {"strip": col("strip") + offset, **{name: sign * col(name) for name in _COVER}}
        for offset, sign in ((-1, 1), (0, -1))
    )
    return intervals.select(
        "scene", "min_y", "max_y", "x1", "y1", "x2", "y2", explode_alternatives(sides)
    )


def _oriented_endpoints(is_forward: Column) -> dict[str, Column]:
    """Return the columns (xa, ya, xb, yb), with the edge's endpoints swapped unless `is_forward` is true."""
    mapping = zip(_EDGE, ("x1", "y1", "x2", "y2"), ("x2", "y2", "x1", "y1"))
    return {
        name: when(is_forward, col(original)).otherwise(col(swapped))
        for name, original, swapped in mapping
    }


def _orient_edges_upward(edges: DataFrame) -> DataFrame:
    """Return distinct upward-oriented edges, with the change in coverage when crossing each from left to right."""
    is_upward = col("y1") < col("y2")
    # Duplicate edges are summed here, so an edge shared by two adjacent shapes cancels out.
    return (
        edges.withColumns(_oriented_endpoints(is_upward))
        .filter("ya < yb AND ya < max_y AND yb > min_y")
        .groupBy(*_STRIP, "min_y", "max_y", *_EDGE)
        .agg(
            *(
                F.sum(when(is_upward, -col(name)).otherwise(col(name))).alias(name)
                for name in _COVER
            )
        )
        .filter("keeps != 0 OR removes != 0")
    )


def _band_index(y: Column) -> Column:
    min_y, max_y = col("min_y"), col("max_y")
    return floor(
        (least(greatest(y, min_y), max_y) - min_y) / (max_y - min_y) * col("bands")
    )


def _assign_bands(edges: DataFrame) -> DataFrame:
    """Replicate each edge to every horizontal band it overlaps. Each (strip, band) tile is one unit of work."""
    band_counts = edges.groupBy(*_STRIP).agg(
        ceil(count("*") / _EDGES_PER_BAND).alias("bands")
    )
    bands = sequence(_band_index(col("ya")), _band_index(col("yb")))
    return lookup_join(edges, band_counts, _STRIP).withColumn("band", explode(bands))


def _find_crossing_heights(edges: DataFrame) -> DataFrame:
    """Find the y-coordinates (`y1`) where two edges of one tile intersect strictly between their endpoints."""
    others = edges.select(*_BAND, struct(*_EDGE).alias("other"))
    xa, ya, xb, yb = map(col, _EDGE)
    xc, yc, xd, yd = (col("other")[name] for name in _EDGE)
    determinant = (xb - xa) * (yd - yc) - (yb - ya) * (xd - xc)
    t_self = try_divide((xc - xa) * (yd - yc) - (yc - ya) * (xd - xc), determinant)
    t_other = try_divide((xc - xa) * (yb - ya) - (yc - ya) * (xb - xa), determinant)
    # The self-join yields each pair in both orders; only one of them has a positive determinant.
    crosses = (
        (determinant > 0) & (t_self > 0) & (t_self < 1) & (t_other > 0) & (t_other < 1)
    )
    pairs = (
        spread(edges, *_BAND).join(others.hint("shuffle_hash"), _BAND).filter(crosses)
    )
    return pairs.withColumn("y1", _snap_to_grid(ya + t_self * (yb - ya)))


def _build_slices(edges: DataFrame) -> DataFrame:
    """Return the intervals (y0, y1) between a strip's consecutive cut heights, each assigned to the band of `y1`."""
    band = _band_index(col("y1")).alias("band")
    vertices = edges.withColumn("y1", explode(array("ya", "yb")))
    in_range = col("y1").between(col("min_y"), col("max_y"))
    cuts = [
        df.filter(in_range).select(*_STRIP, band, "y1")
        for df in (vertices, _find_crossing_heights(edges))
    ]
    heights = materialize(union_by_name(cuts).distinct())
    return with_preceding_aggregates(
        heights, _STRIP, ["y1"], latest={"y0": col("y1")}, block=col("band")
    )
