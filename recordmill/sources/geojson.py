"""Read and export GeoJSON features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, size, struct, to_json

from recordmill.functions import geometry
from recordmill.operators.frames import with_columns_once, spread
from recordmill.sources.json_files import parse_documents
from recordmill.sources.warehouse import Warehouse


def read_features(files_df: DataFrame, properties_schema: str) -> DataFrame:
    """Read the Polygon and MultiPolygon features of GeoJSON files, parsing `properties` with the given schema.

    `feature_no` is the 1-based position among all features in the file. `geometry` is always
    a multipolygon, or null if the coordinates do not form closed rings. Features are repartitioned
    so that a single large file is processed in parallel.
    """
    feature_schema = f"struct<properties {properties_schema}, geometry struct<type string, coordinates variant>>"
    documents_df = parse_documents(files_df, f"features array<{feature_schema}>")
    features_df = documents_df.select(
        "file_path", posexplode("document.features").alias("at", "feature")
    )
    type_col = "feature.geometry.type"
    coordinates_col = "feature.geometry.coordinates"
    polygons_df = spread(
        features_df.filter(col(type_col).isin("Polygon", "MultiPolygon")),
        "file_path",
        "at",
    )
    polygons_df = with_columns_once(
        polygons_df, polygons=geometry.geojson_polygons(type_col, coordinates_col)
    )
    return with_columns_once(
        polygons_df, geometry=geometry.from_positions("polygons")
    ).select(
        "file_path",
        (col("at") + 1).alias("feature_no"),
        "feature.properties",
        size("polygons").alias("num_polygons"),
        "geometry",
    )


def export_features(
    warehouse: Warehouse, name: str, shapes_df: DataFrame, folders: Sequence[str] = ()
) -> str:
    """Export shapes as newline-delimited GeoJSON features, with all non-geometry columns as properties.

    GIS tools read this format as a GeoJSON sequence, and unlike a single FeatureCollection it can be
    written in parallel. The output is partitioned by the columns in `folders`.
    """
    properties = struct(
        *(column for column in shapes_df.columns if column != "geometry")
    )
    feature = struct(
        lit("Feature").alias("type"),
        properties.alias("properties"),
        geometry.to_geojson("geometry").alias("geometry"),
    )
    writer = shapes_df.select(
        *folders, to_json(feature, {"ignoreNullFields": "false"})
    ).write.partitionBy(*folders)
    return warehouse.export(name, writer.text)
