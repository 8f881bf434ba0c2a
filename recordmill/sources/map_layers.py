"""Reader for raw map data: GeoJSON feature collections, with one folder per layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, substring_index, try_variant_get

from recordmill.functions.geometry import to_wkt
from recordmill.operators.ranking import number_rows
from recordmill.sources.deliveries import RawTable
from recordmill.sources.folders import Folder
from recordmill.sources.geojson import read_features
from recordmill.sources.json_files import read_json_texts

# The GeoJSON property names that publishers use for each attribute, in order of precedence.
PROPERTY_NAMES = {
    "geo_code": ["geo_code", "nta2020", "ntacode", "modzcta", "GEOID", "HYDROID"],
    "shape_name": ["shape_name", "ntaname", "NAME", "FULLNAME"],
    "boro_name": ["boro_name", "boroname"],
    "statefp": ["statefp", "STATEFP"],
    "countyfp": ["countyfp", "COUNTYFP"],
}


class MapLayers(RawTable):
    """Shapes read from `<layer>/*.geojson`, with a 1-based `shape_id` ordered by file path and feature number."""

    def _read_files(self, folder: Folder) -> DataFrame:
        features = read_features(
            read_json_texts(folder.spark.read, folder, folder.pattern), "variant"
        )
        attributes = {
            name: coalesce(
                *(
                    try_variant_get("properties", f"$.{alias}", "string")
                    for alias in aliases
                )
            )
            for name, aliases in PROPERTY_NAMES.items()
        }
        derived_columns = {
            "layer": substring_index("file_path", "/", 1),
            "wkt": to_wkt("geometry"),
        }
        shapes = features.withColumns(attributes | derived_columns).drop(
            "properties", "geometry"
        )
        return number_rows(shapes, ["file_path", "feature_no"], "shape_id").select(
            *self.columns
        )
