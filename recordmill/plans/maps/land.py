"""Land geometries for counties and tracts, computed by subtracting each county's water polygons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from recordmill.operators.frames import union_by_name
from recordmill.operators.overlay import (
    overlay_areas,
    overlay_outlines,
    overlay_pieces,
    sweep_trapezoids,
)
from recordmill.operators.spatial import find_candidate_pairs
from recordmill.plans.maps.shapes import COUNTY_KEY, build_map_layer, outline_columns
from recordmill.scratch import materialize
from recordmill.sources.geojson import export_features
from recordmill.sources.raw_tables import MAP_SHAPES
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

LAND_LAYERS = ("county", "tract")
LAND_EXPORT = "land_geojson"
OUTLINES = Table(
    "land_outlines", "The outline of every county and tract that has land, as WKT."
)


def land_table(layer: str) -> Table:
    return Table(
        f"land_{layer}",
        f"The land of every {layer} after its county's water is cut out.",
        {
            "land_share": "The fraction of the shape's area that is land.",
            "strip": "Detailed shapes are stored in vertical strips, numbered from 0 in the west.",
            "geometry": "The land within the strip; null for a shape without land.",
        },
    )


def subtract_water(
    shapes: DataFrame, layers: Sequence[str] = LAND_LAYERS
) -> tuple[DataFrame, DataFrame]:
    """Subtract water and return the `land_share` of each nonzero-area shape in `layers`, plus the overlay trapezoids.

    Water assigned to another county is ignored, even if it overlaps. Each shape is overlaid
    only with nearby water, which avoids a cross join of tracts and water polygons.
    """
    base_layer = build_map_layer(
        shapes, list(layers), ["shape_id", "layer", "geo_code", *COUNTY_KEY]
    )
    water = build_map_layer(shapes, ["water"], COUNTY_KEY)
    base_edges = base_layer.rows.select(
        col("shape_id").alias("scene"), "edges", "envelope", lit(False).alias("removed")
    )
    water_edges = find_candidate_pairs(
        base_layer.envelopes(), water, same=COUNTY_KEY
    ).select(
        col("a.shape_id").alias("scene"),
        "b.edges",
        "b.envelope",
        lit(True).alias("removed"),
    )
    trapezoids = materialize(sweep_trapezoids(union_by_name([base_edges, water_edges])))

    # Round to discard slivers caused by floating-point differences between nearly coincident edges.
    land_share = F.round(
        try_divide("remaining_area", col("remaining_area") + col("removed_area")), 8
    )
    land = overlay_areas(trapezoids).select(
        col("scene").alias("shape_id"), land_share.alias("land_share")
    )
    water_counts = water.rows.groupBy(*COUNTY_KEY).agg(
        count("*").alias("num_water_shapes")
    )
    land_shares = (
        base_layer.rows.join(water_counts, COUNTY_KEY, "left")
        .join(land.filter(col("land_share").isNotNull()), "shape_id")
        .select("shape_id", "layer", "geo_code", "num_water_shapes", "land_share")
        .fillna(0, ["num_water_shapes"])
    )
    return land_shares, trapezoids


def _join_land_geometries(
    land_shares: DataFrame, geometries: DataFrame, how: str
) -> DataFrame:
    return land_shares.join(
        geometries, expr("shape_id = scene AND land_share > 0"), how
    ).drop("scene")


def land_without_water(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    layers: Sequence[str] = LAND_LAYERS,
) -> DataFrame:
    """Compute county and tract land shares, publish one table per layer, and export the land geometries as GeoJSON."""
    warehouse = warehouse or Warehouse.scratch(spark)
    land_shares, trapezoids = subtract_water(MAP_SHAPES.read(spark, data_dir), layers)
    land = materialize(
        _join_land_geometries(land_shares, overlay_pieces(trapezoids), "left")
    )
    warehouse.replace_together(
        {land_table(layer): land.filter(col("layer") == layer) for layer in layers}
    )
    export_features(
        warehouse,
        LAND_EXPORT,
        land.filter(col("geometry").isNotNull()),
        folders=["layer"],
    )
    return land.select(*land_shares.columns).distinct()


def land_outlines_exact(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    layers: Sequence[str] = LAND_LAYERS,
) -> DataFrame:
    """Publish county and tract outlines as WKT after subtracting water. Shapes with no land are excluded."""
    land_shares, trapezoids = subtract_water(MAP_SHAPES.read(spark, data_dir), layers)
    land = _join_land_geometries(land_shares, overlay_outlines(trapezoids), "inner")
    outlines = land.select(
        "shape_id", "layer", "geo_code", "land_share", *outline_columns()
    )
    return (warehouse or Warehouse.scratch(spark)).replace(OUTLINES, outlines)
