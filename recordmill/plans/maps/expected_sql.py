"""DuckDB reference queries for the map jobs, using brute force over all edges. Overlays are tested by sampling instead."""

from recordmill.plans.sql_fragments import (
    SHAPES,
    point_in_polygon_sql,
    documents,
    json_items,
    json_text,
    ring_edges,
)


def _measures_sql(shapes: str) -> str:
    """Build SQL for polygon and hole counts, envelope, area and centroid per shape_id, using weighted sums over rings."""
    return f"""(
        WITH moved AS (
            SELECT *, min(x1) OVER shape AS x0, min(y1) OVER shape AS y0,
                (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS twice
            FROM {ring_edges(shapes)} WINDOW shape AS (PARTITION BY shape_id)
        ),
        rings AS (
            SELECT shape_id, ring_no, x0, y0, max(x1) AS x9, max(y1) AS y9,
                sign(sum(twice)) * if(ring_no = 1, 1, -1) AS way, way * sum(twice) / 2 AS part,
                way * sum(twice * (x1 + x2 - 2 * x0)) / 6 AS moment_x,
                way * sum(twice * (y1 + y2 - 2 * y0)) / 6 AS moment_y
            FROM moved GROUP BY shape_id, polygon_no, ring_no, x0, y0
        )
        SELECT shape_id, count_if(ring_no = 1)::INT AS num_polygons, count_if(ring_no > 1)::INT AS num_holes,
            x0 AS min_lon, y0 AS min_lat, max(x9) AS max_lon, max(y9) AS max_lat, sum(part) AS area,
            x0 + sum(moment_x) / nullif(area, 0) AS centroid_lon, y0 + sum(moment_y) / nullif(area, 0) AS centroid_lat
        FROM rings GROUP BY shape_id, x0, y0
    )"""


def _intersecting_pairs_sql(shapes: str, others: str) -> str:
    """Build SQL for intersecting (own_id, other_id) pairs: one shape covers a vertex of the other, or edges cross."""

    def vertices_in_polygon_sql(inner: str, outer: str) -> str:
        vertices = (
            f"(SELECT shape_id AS inner_id, x1 AS x, y1 AS y FROM {ring_edges(inner)})"
        )
        return f"{vertices} JOIN {point_in_polygon_sql(vertices, outer)} USING (x, y)"

    def straddles_sql(a: str, b: str) -> str:
        orientation = f"sign(({a}.x2 - {a}.x1) * ({b}.y@ - {a}.y1) - ({a}.y2 - {a}.y1) * ({b}.x@ - {a}.x1))"
        y_range_check = f"least({a}.y1, {a}.y2) <= greatest({b}.y1, {b}.y2)"
        return f"{y_range_check} AND {orientation.replace('@', '1')} * {orientation.replace('@', '2')} < 0"

    return f"""(
        SELECT inner_id AS own_id, shape_id AS other_id FROM {vertices_in_polygon_sql(shapes, others)}
        UNION SELECT shape_id, inner_id FROM {vertices_in_polygon_sql(others, shapes)}
        UNION SELECT a.shape_id, b.shape_id FROM {ring_edges(shapes)} a JOIN {ring_edges(others)} b
            ON {straddles_sql("a", "b")} AND {straddles_sql("b", "a")}
    )"""


SHAPES_PUBLISH = f"""
    SELECT * FROM (SELECT shape_id, layer, geo_code FROM map_shapes) LEFT JOIN {_measures_sql(SHAPES)} USING (shape_id)
"""

WATER_CONNECTED_BODIES = f"""
    WITH RECURSIVE water AS (SELECT shape_id, statefp, countyfp, polygons FROM {SHAPES} WHERE layer = 'water'),
    links AS MATERIALIZED (
        SELECT own_id, other_id FROM {_intersecting_pairs_sql("water", "water")}
        JOIN water a ON a.shape_id = own_id JOIN water b ON b.shape_id = other_id
        WHERE a.statefp = b.statefp AND a.countyfp = b.countyfp
    ),
    reach AS (
        SELECT shape_id, shape_id AS reached FROM water
        UNION SELECT shape_id, other_id FROM reach JOIN links ON reached = own_id
    )
    SELECT shape_id, min(reached) AS body_id, count(*) AS body_size FROM reach GROUP BY shape_id
"""

_FOOTPRINTS = f"""
    footprints AS (
        SELECT file_path || '#' || feature_no AS shape_id, file_path, feature_no,
            {json_text("feature", "properties.building_id")} AS building_id,
            try_cast(if(kind = 'Polygon', '[' || coordinates || ']', coordinates) AS DOUBLE[][][][]) AS polygons
        FROM (
            SELECT *, {json_text("feature", "geometry.type")} AS kind,
                json_extract_string(feature, '$.geometry.coordinates') AS coordinates
            FROM (SELECT file_path, {json_items("doc", "features", "feature")} FROM {documents("buildings")})
        ) WHERE kind IN ('Polygon', 'MultiPolygon')
    )
"""

BUILDINGS_PUBLISH = f"""
    WITH {_FOOTPRINTS}
    SELECT file_path, feature_no, building_id, num_polygons, centroid_lon, centroid_lat,
        min_lon, min_lat, max_lon, max_lat
    FROM footprints JOIN {_measures_sql("footprints")} USING (shape_id)
"""

BUILDINGS_BY_NEIGHBORHOOD = f"""
    WITH {_FOOTPRINTS}, areas AS (SELECT shape_id, shape_name, polygons FROM {SHAPES} WHERE layer = 'neighborhood'),
    touching AS MATERIALIZED {_intersecting_pairs_sql("footprints", "areas")}, boxes AS MATERIALIZED {_measures_sql("footprints")}
    SELECT shape_id, shape_name, (SELECT count(*) FROM touching WHERE other_id = shape_id) AS num_intersecting, (
        SELECT count(*) FROM boxes WHERE boxes.min_lon >= frame.min_lon AND boxes.max_lon <= frame.max_lon
            AND boxes.min_lat >= frame.min_lat AND boxes.max_lat <= frame.max_lat
    ) AS num_in_envelope
    FROM areas JOIN {_measures_sql("areas")} frame USING (shape_id)
"""
