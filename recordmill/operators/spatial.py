"""Spatial joins as equi-joins on grid cells, followed by an exact geometry test."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from recordmill.functions import geometry
from recordmill.operators.frames import with_columns_once, spread, union_by_name
from recordmill.operators.joins import lookup_join
from recordmill.scratch import materialize_with_metrics

_CELL_KEY = ["_cell_x", "_cell_y"]
_SHAPE_SIZE_SQL = (
    "greatest(envelope.max_x - envelope.min_x, envelope.max_y - envelope.min_y)"
)
_SIZE_RATIO = 64
_MIN_CELLS_PER_AXIS = 8


@dataclass(frozen=True)
class SpatialLayer:
    """Valid shapes prepared for spatial joins: their attributes plus `edges`, `anchors` and `envelope`.

    A shape's size is the longer side of its envelope, and `extent` is the root mean square of the sizes.
    On a grid with that cell size, a layer covers at most nine cells per shape on average.
    """

    rows: DataFrame
    attributes: tuple[str, ...]
    extent: float
    median_size: float
    max_size: float
    mean_edges: float

    @classmethod
    def of(cls, shapes: DataFrame) -> SpatialLayer:
        """Build a layer from the `geometry` column; every other column is an attribute."""
        attributes = tuple(name for name in shapes.columns if name != "geometry")
        prepared = shapes.filter(col("geometry").isNotNull()).select(
            *attributes,
            geometry.edges("geometry").alias("edges"),
            geometry.anchors("geometry").alias("anchors"),
            geometry.envelope("geometry").alias("envelope"),
        )
        return cls._measure(prepared, attributes)

    @classmethod
    def _measure(cls, prepared: DataFrame, attributes: tuple[str, ...]) -> SpatialLayer:
        size = expr(f"nullif({_SHAPE_SIZE_SQL}, 0)")
        df, metrics = materialize_with_metrics(
            prepared,
            extent=sqrt(avg(size * size)),
            median_size=approx_percentile(size, 0.5, 100),
            max_size=F.max(size),
            mean_edges=avg(F.size("edges") if "edges" in prepared.columns else lit(0)),
        )
        return cls(
            df, attributes, **{name: value or 1.0 for name, value in metrics.items()}
        )

    def by_size(self) -> list[SpatialLayer]:
        """Split the layer into size classes, so that a few oversized shapes do not force a coarse grid on the rest."""
        size_threshold = self.median_size * _SIZE_RATIO
        if self.max_size <= size_threshold:
            return [self]
        is_oversized = expr(_SHAPE_SIZE_SQL) > size_threshold
        regular, oversized = (
            self._measure(self.rows.filter(condition), self.attributes)
            for condition in (~is_oversized, is_oversized)
        )
        return [regular, *oversized.by_size()]

    def envelopes(self) -> SpatialLayer:
        """Return the layer without `edges` and `anchors`, for joins that only need envelopes."""
        return replace(self, rows=self.rows.drop("edges", "anchors"))

    @property
    def index_pitch(self) -> float:
        """Index cell size that gives a shape about one cell per edge, keeping the index about as large as the shape."""
        return self.extent / max(_MIN_CELLS_PER_AXIS, math.sqrt(self.mean_edges))


def locate_points(
    points: DataFrame,
    x_col: str,
    y_col: str,
    layer: SpatialLayer,
    output_col: str,
    *,
    borders: bool,
) -> DataFrame:
    """Add `output_col`, a sorted array of the attributes of all shapes that contain each point.

    A point on a boundary matches only if `borders` is true. The result has one row per point, and
    points are not shuffled as long as the index fits the broadcast limit. Points in cells that no
    boundary crosses skip the geometry test; the rest are ray cast against only the edges they can hit.
    """
    contains_sql = geometry.contains_sql("entry.border", x_col, y_col, borders=borders)
    joined, match_exprs = points, []
    for i, sublayer in enumerate(layer.by_size()):
        cell_size = sublayer.index_pitch
        entries_col = f"_entries_{i}"
        index = (
            _build_cell_index(sublayer, cell_size)
            .groupBy(*_CELL_KEY)
            .agg(collect_list(struct("shape", "border")).alias(entries_col))
        )
        point_cells = joined.withColumns(
            {
                "_cell_x": floor(col(x_col) / cell_size),
                "_cell_y": floor(col(y_col) / cell_size),
            }
        )
        joined = lookup_join(point_cells, index, _CELL_KEY, "left")
        match_exprs.append(
            f"coalesce(filter({entries_col}, entry -> entry.border IS NULL OR {contains_sql}).shape, array())"
        )
    located = with_columns_once(
        joined, **{output_col: expr(f"sort_array(concat({', '.join(match_exprs)}))")}
    )
    return located.select(*points.columns, output_col)


def find_intersecting_pairs(
    small_shapes: SpatialLayer, id_cols: Sequence[str], large_shapes: SpatialLayer
) -> DataFrame:
    """Return the `id_cols` of each small shape with the attributes of every large shape it intersects.

    As in `locate_points`, a small shape is tested only against the indexed edges of the cells it overlaps.
    """

    def join_sublayers(
        probe_layer: SpatialLayer, indexed_layer: SpatialLayer
    ) -> DataFrame:
        cell_size = max(indexed_layer.index_pitch, probe_layer.extent)
        candidates = lookup_join(
            _assign_grid_cells(probe_layer, cell_size, "a"),
            _build_cell_index(indexed_layer, cell_size),
            _CELL_KEY,
        )
        in_cell_sql = " AND ".join(
            f"floor(anchor.{axis} / {cell_size!r}D) = _cell_{axis}" for axis in "xy"
        )
        anchors_sql = f"filter(a.anchors, anchor -> {in_cell_sql})"
        intersects_sql = geometry.intersects_sql("a", anchors_sql, "border")
        matches = candidates.filter(
            f"if(border IS NULL, size({anchors_sql}) > 0, {intersects_sql})"
        )
        return matches.select(*(f"a.{name}" for name in id_cols), "shape.*")

    return union_by_name(
        join_sublayers(*sublayers)
        for sublayers in product(small_shapes.by_size(), large_shapes.by_size())
    ).distinct()


def find_candidate_pairs(
    left: SpatialLayer, right: SpatialLayer, same: Sequence[str] = ()
) -> DataFrame:
    """Return pairs of shapes, as structs `a` and `b`, whose envelopes intersect and whose `same` attributes are equal.

    `right` is the lookup side of the join and should be the layer with fewer shapes.

    Two shapes may share several cells; the pair is kept only in the cell that contains the lower
    left corner of their overlap, which deduplicates it without a shuffle. Each pair of size
    classes is joined on its own grid, so that one oversized shape does not cause skew among the small ones.
    """

    def join_sublayers(
        probe_layer: SpatialLayer, indexed_layer: SpatialLayer
    ) -> DataFrame:
        cell_size = max(probe_layer.extent, indexed_layer.extent)
        index = _assign_grid_cells(indexed_layer, cell_size, "b", same)
        pairs = lookup_join(
            _assign_grid_cells(probe_layer, cell_size, "a", same),
            index,
            [*_CELL_KEY, *same],
        )
        corner_sql = {
            axis: f"greatest(a.envelope.min_{axis}, b.envelope.min_{axis})"
            for axis in "xy"
        }
        dedup_sql = " AND ".join(
            f"floor({corner_sql[axis]} / {cell_size!r}D) = _cell_{axis}"
            for axis in "xy"
        )
        return pairs.filter(
            geometry.envelopes_meet("a.envelope", "b.envelope") & expr(dedup_sql)
        ).select("a", "b")

    return union_by_name(
        join_sublayers(*sublayers)
        for sublayers in product(left.by_size(), right.by_size())
    )


def _build_cell_index(layer: SpatialLayer, cell_size: float) -> DataFrame:
    """Return one row per cell and overlapping `shape`, with the `border` edges to test in that cell.

    `border` is null if the shape covers the whole cell. The attributes must uniquely identify each shape.
    """
    edges = layer.rows.select(
        struct(*layer.attributes).alias("shape"), explode("edges").alias("edge")
    )
    y_cols = ["edge.y1", "edge.y2"]
    band_edges = edges.withColumn(
        "_cell_y", _explode_cell_range(least(*y_cols), greatest(*y_cols), cell_size)
    )
    bands = (
        spread(band_edges, "shape", "_cell_y")
        .groupBy("shape", "_cell_y")
        .agg(collect_list("edge").alias("edges"))
    )
    x_coords = concat("edges.x1", "edges.x2")
    cells = bands.withColumn(
        "_cell_x",
        _explode_cell_range(array_min(x_coords), array_max(x_coords), cell_size),
    )

    min_cell_sql, max_cell_sql = (
        f"floor({func}(edge.x1, edge.x2) / {cell_size!r}D)"
        for func in ("least", "greatest")
    )
    ray_edges_sql = f"filter(edges, edge -> _cell_x <= {max_cell_sql})"
    is_crossed_sql = f"exists(edges, edge -> {min_cell_sql} <= _cell_x AND _cell_x <= {max_cell_sql})"
    is_covered_sql = (
        geometry.winding_sql(
            "edges",
            *(f"(({cell_col} + 0.5D) * {cell_size!r}D)" for cell_col in _CELL_KEY),
        )
        + " > 0"
    )
    return cells.filter(f"{is_crossed_sql} OR {is_covered_sql}").selectExpr(
        *_CELL_KEY, "shape", f"if({is_crossed_sql}, {ray_edges_sql}, NULL) AS border"
    )


def _assign_grid_cells(
    layer: SpatialLayer,
    cell_size: float,
    struct_col: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode each shape, packed into `struct_col`, to one row per cell that its envelope overlaps."""
    df = layer.rows
    for axis in "xy":
        low = col(f"envelope.min_{axis}")
        high = col(f"envelope.max_{axis}")
        df = df.withColumn(f"_cell_{axis}", _explode_cell_range(low, high, cell_size))
    return df.select(
        *_CELL_KEY, *extra_cols, struct(*layer.rows.columns).alias(struct_col)
    )


def _explode_cell_range(low: Column, high: Column, cell_size: float) -> Column:
    return explode(sequence(floor(low / cell_size), floor(high / cell_size)))
