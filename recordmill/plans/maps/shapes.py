"""Map geometry jobs: compute shape measures, dissolve boroughs and group connected water bodies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, size

from recordmill.functions import geometry
from recordmill.operators.components import connected_components
from recordmill.operators.frames import with_columns_once
from recordmill.operators.joins import salted_join
from recordmill.operators.overlay import (
    overlay_areas,
    overlay_outlines,
    sweep_trapezoids,
)
from recordmill.operators.spatial import SpatialLayer, find_candidate_pairs
from recordmill.scratch import materialize
from recordmill.sources.geojson import export_features
from recordmill.sources.raw_tables import MAP_SHAPES
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

COUNTY_KEY = ["statefp", "countyfp"]
ENVELOPE_COLUMNS = {
    "min_lon": "min_x",
    "min_lat": "min_y",
    "max_lon": "max_x",
    "max_lat": "max_y",
}

SHAPES = Table(
    "map_geometries",
    "Every map area with its parsed geometry.",
    {
        "geometry": "Polygons, each a list of closed rings (outline, then holes) of longitude x and latitude y.",
        "area": "Flat area in square degrees, outlines less holes.",
    },
)
SHAPE_EXPORT = "map_geometries_geojson"


def with_geometry(shapes: DataFrame) -> DataFrame:
    """Replace the `wkt` column with a parsed `geometry` column."""
    return with_columns_once(shapes, geometry=geometry.from_wkt("wkt")).drop("wkt")


def build_map_layer(
    shapes: DataFrame, layers: list[str], attributes: list[str]
) -> SpatialLayer:
    """Prepare the parseable shapes in `layers` for spatial joins. Matches are ordered by the first attribute."""
    return SpatialLayer.of(
        with_geometry(
            shapes.filter(col("layer").isin(layers)).select(*attributes, "wkt")
        )
    )


def with_measures(shapes: DataFrame) -> DataFrame:
    """Add the envelope, `area`, `centroid_lon` and `centroid_lat` columns computed from `geometry`."""
    measured = with_columns_once(
        shapes,
        _box=geometry.envelope("geometry"),
        _mass=geometry.area_and_centroid("geometry"),
    )
    return measured.select(
        *shapes.columns,
        *(col("_box")[bound].alias(name) for name, bound in ENVELOPE_COLUMNS.items()),
        col("_mass.area"),
        col("_mass.x").alias("centroid_lon"),
        col("_mass.y").alias("centroid_lat"),
    )


def outline_columns() -> list[Column]:
    """Return scalar columns for a computed `geometry`: polygon count, hole count, area and WKT."""
    return [
        size("geometry").alias("num_polygons"),
        geometry.count_holes("geometry").alias("num_holes"),
        geometry.area_and_centroid("geometry")["area"].alias("area"),
        geometry.to_wkt("geometry").alias("wkt"),
    ]


def shapes_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the map as a geometry table with envelopes, areas and centroids, and export each layer as GeoJSON."""
    warehouse = warehouse or Warehouse.scratch(spark)
    shapes = with_geometry(MAP_SHAPES.read(spark, data_dir))
    with_counts = shapes.withColumns(
        {
            "num_polygons": array_size("geometry"),
            "num_holes": geometry.count_holes("geometry"),
        }
    )
    published = warehouse.replace(SHAPES, with_measures(with_counts))
    export_features(warehouse, SHAPE_EXPORT, published, folders=["layer"])
    return published.drop("shape_name", "boro_name", *COUNTY_KEY, "geometry")


def _get_borough_parts(shapes: DataFrame) -> DataFrame:
    parts = build_map_layer(
        shapes.filter(col("boro_name").isNotNull()), ["neighborhood"], ["boro_name"]
    ).rows
    return parts.withColumnRenamed("boro_name", "scene").withColumn(
        "removed", lit(False)
    )


def borough_dissolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve neighborhoods into boroughs and return each borough's extent and area, counting overlaps once."""
    parts = _get_borough_parts(MAP_SHAPES.read(spark, data_dir))
    extents = parts.groupBy("scene").agg(
        count("*").alias("num_shapes"),
        *(
            (F.min if bound.startswith("min") else F.max)(f"envelope.{bound}").alias(
                name
            )
            for name, bound in ENVELOPE_COLUMNS.items()
        ),
    )
    return extents.join(overlay_areas(sweep_trapezoids(parts)), "scene", "left").select(
        col("scene").alias("boro_name"),
        "num_shapes",
        *ENVELOPE_COLUMNS,
        coalesce("remaining_area", lit(0.0)).alias("area"),
    )


def borough_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's outline as the union of its neighborhoods, with internal boundaries dissolved."""
    outlines = overlay_outlines(
        sweep_trapezoids(_get_borough_parts(MAP_SHAPES.read(spark, data_dir)))
    )
    return outlines.select(col("scene").alias("boro_name"), *outline_columns())


def group_water_bodies(shapes: DataFrame) -> DataFrame:
    """Label each water shape with the lowest ID and size of its connected component of intersecting same-county shapes."""
    water = build_map_layer(shapes, ["water"], ["shape_id", *COUNTY_KEY])
    # Link duplicates to one canonical shape and self-join only canonical shapes, so duplicates add no candidate pairs.
    dedup_keys = [*COUNTY_KEY, "edges", "anchors", "envelope"]
    county_water = water.rows.dropna(subset=COUNTY_KEY)
    canonical_shapes = materialize(
        county_water.groupBy(*dedup_keys).agg(F.min("shape_id").alias("original_id"))
    )
    duplicate_links = county_water.join(canonical_shapes, dedup_keys).select(
        "shape_id", "original_id"
    )
    deduped_layer = replace(
        water, rows=canonical_shapes, attributes=("original_id", *COUNTY_KEY)
    )
    candidate_pairs = find_candidate_pairs(
        deduped_layer, deduped_layer, same=COUNTY_KEY
    ).filter("a.original_id < b.original_id")
    intersecting_pairs = candidate_pairs.filter(
        geometry.intersects_sql("a", "a.anchors", "b.edges")
    )
    links = duplicate_links.union(
        intersecting_pairs.select("a.original_id", "b.original_id")
    )

    components = connected_components(links).withColumnRenamed("node", "shape_id")
    members = water.rows.join(components, "shape_id", "left").select(
        "shape_id", coalesce("component", "shape_id").alias("body_id")
    )
    body_sizes = materialize(
        members.groupBy("body_id").agg(count("*").alias("body_size"))
    )
    return salted_join(members, body_sizes, "body_id", "body_size", "shape_id").select(
        "shape_id", "body_id", "body_size"
    )


def water_connected_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each county's intersecting water shapes into connected water bodies."""
    return group_water_bodies(MAP_SHAPES.read(spark, data_dir))
