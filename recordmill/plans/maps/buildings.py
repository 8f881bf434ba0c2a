"""Building footprint ingestion and building counts per neighborhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, min_by

from recordmill.functions import geometry
from recordmill.operators.frames import union_by_name
from recordmill.operators.spatial import (
    SpatialLayer,
    find_intersecting_pairs,
    find_candidate_pairs,
)
from recordmill.plans.maps.shapes import (
    ENVELOPE_COLUMNS,
    build_map_layer,
    with_measures,
)
from recordmill.sources.geojson import export_features, read_features
from recordmill.sources.landed import LandedFiles, open_landed
from recordmill.sources.raw_tables import MAP_SHAPES
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

FEED = "buildings"
BUILDINGS = Table(
    "buildings",
    "Building footprints.",
    {"geometry": "The footprint, always as a multipolygon."},
)
NEIGHBORHOOD_EXPORT = "neighborhood_buildings_geojson"


def footprints(files: LandedFiles) -> DataFrame:
    features = read_features(files.json_texts(), "struct<building_id string>")
    return features.select("*", "properties.building_id").drop("properties")


def buildings_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load building footprints from GeoJSON as multipolygons with centroids and envelopes."""
    buildings = with_measures(footprints(open_landed(spark, data_dir, FEED)))
    published = (warehouse or Warehouse.scratch(spark)).replace(BUILDINGS, buildings)
    return published.select(
        "file_path",
        "feature_no",
        "building_id",
        "num_polygons",
        "centroid_lon",
        "centroid_lat",
        *ENVELOPE_COLUMNS,
    )


def count_buildings(buildings: SpatialLayer, neighborhoods: SpatialLayer) -> DataFrame:
    """Count the buildings that intersect each neighborhood and those fully within its envelope."""
    group_cols = neighborhoods.attributes
    match_flag = lit(True)
    intersecting = find_intersecting_pairs(
        buildings, ["file_path", "feature_no"], neighborhoods
    )
    candidate_pairs = find_candidate_pairs(
        buildings.envelopes(), neighborhoods.envelopes()
    )
    in_envelope = candidate_pairs.filter(
        geometry.envelope_covers("b.envelope", "a.envelope")
    ).select("b.*")
    matches = [
        intersecting.withColumn("intersecting", match_flag),
        in_envelope.withColumn("in_envelope", match_flag),
    ]
    return (
        union_by_name([*matches, neighborhoods.rows.select(*group_cols)])
        .groupBy(*group_cols)
        .agg(
            count("intersecting").alias("num_intersecting"),
            count("in_envelope").alias("num_in_envelope"),
        )
    )


def buildings_by_neighborhood(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    export_shape_id: int | None = None,
) -> DataFrame:
    """Count buildings per neighborhood by exact intersection and by envelope containment.

    Also export the buildings within the envelope of neighborhood `export_shape_id` (default: lowest ID) as GeoJSON.
    """
    buildings = SpatialLayer.of(
        footprints(open_landed(spark, data_dir, FEED)).withColumn(
            "footprint", col("geometry")
        )
    )
    neighborhoods = build_map_layer(
        MAP_SHAPES.read(spark, data_dir), ["neighborhood"], ["shape_id", "shape_name"]
    )

    export_candidates = neighborhoods.rows
    if export_shape_id is not None:
        export_candidates = export_candidates.filter(col("shape_id") == export_shape_id)
    with_bounds = buildings.rows.withColumn(
        "frame", export_candidates.agg(min_by("envelope", "shape_id")).scalar()
    )
    in_bounds = with_bounds.filter(geometry.envelope_covers("frame", "envelope"))
    features = in_bounds.select("building_id", col("footprint").alias("geometry"))
    export_features(
        warehouse or Warehouse.scratch(spark), NEIGHBORHOOD_EXPORT, features
    )
    return count_buildings(buildings, neighborhoods)
