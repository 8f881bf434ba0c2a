"""Test geometry functions, spatial joins and overlays against hand-computed and brute-force results."""

import json
import random
import re
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from recordmill.functions import geometry
from recordmill.operators import overlay
from recordmill.operators.joins import BROADCAST_LIMIT_SETTING
from recordmill.operators.spatial import locate_points, find_candidate_pairs
from recordmill.plans import maps
from recordmill.plans.maps import buildings, expected_sql, land, shapes
from recordmill.sources.raw_tables import LANDED_FILES, MAP_SHAPES
from tests.support import (
    add_rows,
    to_arrow_table,
    assert_same_rows,
    evaluate,
    make_landed_rows,
    run_sql,
    read_sample_rows,
    settings,
    to_sorted_tuples,
)


def ring(*points):
    return "(" + ", ".join(f"{x} {y}" for x, y in [*points, points[0]]) + ")"


def box_ring(left, bottom, right, top):
    return ring((left, bottom), (right, bottom), (right, top), (left, top))


def polygon_wkt(*rings):
    return f"POLYGON ({', '.join(rings)})"


def make_map_rows(*shape_specs):
    """Build map rows from (layer, wkt) or (layer, wkt, county) tuples, with shape IDs starting at 1."""
    return [
        {
            "shape_id": shape_id,
            "layer": layer,
            "geo_code": "g",
            "wkt": wkt,
            "statefp": "1",
            "countyfp": (*county, "1")[0],
        }
        for shape_id, (layer, wkt, *county) in enumerate(shape_specs, start=1)
    ]


def parse_rings(wkt):
    return [
        np.array([pair.split() for pair in text.split(",")], float)
        for text in re.findall(r"\(([^()]+)\)", wkt)
    ]


def contains_points(wkt, x, y):
    """Return a boolean mask of the points inside the shape, using the even-odd rule."""
    inside = np.zeros(len(x), bool)
    for points in parse_rings(wkt):
        for (x1, y1), (x2, y2) in zip(points, points[1:]):
            if y1 != y2:
                inside ^= ((y1 > y) != (y2 > y)) & (
                    x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
                )
    return inside


def sample_points(wkts, count):
    """Sample points evenly over the shapes' envelope and return (x, y, envelope area)."""
    vertices = np.concatenate([points for wkt in wkts for points in parse_rings(wkt)])
    min_corner = vertices.min(axis=0)
    size = np.ptp(vertices, axis=0)
    points = min_corner + size * (
        np.outer(np.arange(1, count + 1), [0.7548776662466927, 0.5698402909980532]) % 1
    )
    return points[:, 0], points[:, 1], size.prod()


def read_exported_features(warehouse, name):
    export_dir = Path(warehouse.location(name).removeprefix("file:"))
    return [
        json.loads(line)
        for path in export_dir.rglob("part-*")
        for line in path.read_text().splitlines()
    ]


def test_from_wkt_parses_only_well_formed_polygons(spark):
    # The invalid WKT strings are synthetic.
    invalid_wkts = [
        None,
        "",
        "POINT (1 2)",
        "POLYGON EMPTY",
        "POLYGON ((0 0, 1 0, 1 1, 0 1))",
        "POLYGON ((0 0, 1 1, 0 0))",
    ]
    invalid_wkts += [
        polygon_wkt(box_ring(0, 0, 1, 1))[:-1],
        polygon_wkt(box_ring(0, 0, "x", 1)),
        polygon_wkt(box_ring(0, 0, "1e999", 1)),
    ]
    irregular_wkt = "multipolygon( ((0 0,+4. 0,4 .4e1,0 0) ,(2 1,3 1,3 2,2 1)) ,\n((5 5,6 5,6 6,5 5)))"
    *invalid_results, parsed = evaluate(
        spark, geometry.from_wkt("value"), [*invalid_wkts, irregular_wkt]
    )
    assert invalid_results == [None] * len(invalid_wkts)
    assert [[len(points) for points in part] for part in parsed] == [
        [4, 4],
        [4],
    ] and parsed[0][0][2] == {"x": 4, "y": 4}


def test_shape_metrics_are_independent_of_winding_order(spark, tmp_path, warehouse):
    polygons_with_holes = [
        polygon_wkt(box_ring(0, 0, 4, 4), box_ring(2, 1, 3, 3)),
        polygon_wkt(box_ring(4, 0, 0, 4), box_ring(2, 1, 3, 3)),
    ]
    rows = make_map_rows(
        *(
            ("zip", wkt)
            for wkt in [
                *polygons_with_holes,
                polygon_wkt(ring((0.1, 0.1), (0.2, 0.3), (0.3, 0.5))),
                None,
            ]
        )
    )
    published_df = maps.shapes_publish(
        spark, add_rows(tmp_path, MAP_SHAPES, rows), warehouse
    )
    metrics = [
        row[1:]
        for row in to_sorted_tuples(
            published_df,
            "shape_id",
            "num_holes",
            "area",
            "centroid_lon",
            "centroid_lat",
        )
    ]
    assert metrics == [
        *[pytest.approx((1, 14, 27 / 14, 2))] * 2,
        (0, 0, None, None),
        (None,) * 4,
    ]
    features = {
        feature["properties"]["shape_id"]: feature
        for feature in read_exported_features(warehouse, shapes.SHAPE_EXPORT)
    }
    assert features[2]["geometry"]["coordinates"][0][0] == [
        [4, 0],
        [4, 4],
        [0, 4],
        [0, 0],
        [4, 0],
    ]
    assert features[4]["geometry"] is None


@pytest.mark.parametrize("broadcast_limit", [0, 10**8])
def test_locate_points_handles_boundaries_holes_and_islands(spark, broadcast_limit):
    concave_ring = ring((0, 0), (8, 0), (8, 8), (4, 6), (0, 8))
    island_wkt = f"MULTIPOLYGON (({concave_ring}, {box_ring(1, 1, 5, 5)}), ({box_ring(2, 2, 3, 3)}))"
    shapes_df = spark.createDataFrame(
        to_arrow_table(
            MAP_SHAPES,
            make_map_rows(
                ("zip", island_wkt), ("zip", polygon_wkt(box_ring(8, 0, 90, 80)))
            ),
        )
    )
    layer = shapes.build_map_layer(shapes_df, ["zip"], ["shape_id"])
    inside = {
        (7.0, 1.0): [1],
        (2.5, 2.5): [1],
        (0.5, 6.0): [1],
        (0.5, 5.0): [1],
        (50.0, 40.0): [2],
    }
    outside = dict.fromkeys(
        [(4.0, 4.0), (4.0, 7.0), (-1.0, 0.0), (2.0, 8.0), (1e300, 1.0), (None, 1.0)], []
    )
    on_boundary = {
        (8.0, 4.0): [1, 2],
        (4.0, 6.0): [1],
        (6.0, 7.0): [1],
        (3.0, 1.0): [1],
        (90.0, 80.0): [2],
    }
    points_df = spark.createDataFrame(
        [*inside, *outside, *on_boundary], "x double, y double"
    )
    for include_boundary in (True, False):
        with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
            located_df = locate_points(
                points_df, "x", "y", layer, "found", borders=include_boundary
            )
        expected = (
            inside
            | outside
            | (on_boundary if include_boundary else dict.fromkeys(on_boundary, []))
        )
        assert {
            (x, y): [shape.shape_id for shape in matches]
            for x, y, matches in located_df.collect()
        } == expected


def test_oversized_shapes_are_indexed_on_separate_grids(spark):
    boxes = [
        box_ring(0, 0, 1, 1),
        box_ring(-1e6, -1e6, 1e6, 1e6),
        box_ring(1, 0, 2, 1),
        box_ring(0, 0, 900, 900),
        box_ring(2, 0, 3, 1),
    ]
    shapes_df = spark.createDataFrame(
        to_arrow_table(
            MAP_SHAPES, make_map_rows(*(("zip", polygon_wkt(box)) for box in boxes))
        )
    )
    layer = shapes.build_map_layer(shapes_df, ["zip"], ["shape_id"])
    assert [sublayer.extent for sublayer in layer.by_size()] == [1, 900, 2e6]
    points_df = spark.createDataFrame(
        [(-5.0, 0.5), (0.5, 0.5), (2.5, 0.5)], "x double, y double"
    )
    located_df = locate_points(
        points_df, "x", "y", layer, "found", borders=False
    ).select("x", "found.shape_id")
    assert to_sorted_tuples(located_df) == [
        (-5, [2]),
        (0.5, [1, 2, 4]),
        (2.5, [2, 4, 5]),
    ]


def test_water_bodies_connect_by_corners_crossings_and_containment_but_not_holes(
    spark, tmp_path
):
    rows = make_map_rows(
        ("water", polygon_wkt(box_ring(0, 0, 10, 10), box_ring(2, 2, 8, 8))),
        ("water", polygon_wkt(box_ring(4, 4, 5, 5))),
        ("water", polygon_wkt(box_ring(10, 10, 11, 30))),
        ("water", polygon_wkt(box_ring(5, 20, 20, 21))),
        ("water", polygon_wkt(box_ring(0.5, 0.5, 1, 1))),
        ("water", polygon_wkt(box_ring(4, 4, 5, 5))),
        ("water", polygon_wkt(box_ring(0, 0, 9, 9)), "2"),
        ("water", polygon_wkt(box_ring(0, 0, 9, 9)), None),
        ("water", polygon_wkt(box_ring(0, 0, 9, 9)), None),
    )
    water_bodies = to_sorted_tuples(
        maps.water_connected_bodies(spark, add_rows(tmp_path, MAP_SHAPES, rows))
    )
    assert [row[1:] for row in water_bodies] == [
        (1, 4),
        (2, 2),
        (1, 4),
        (1, 4),
        (1, 4),
        (2, 2),
        (7, 1),
        (8, 1),
        (9, 1),
    ]


@pytest.fixture(params=[8, 1], ids=["whole", "in strips"])
def strip_width(request, monkeypatch):
    """Sweep small shapes both in a single strip, as usual, and split into multiple strips like large shapes."""
    monkeypatch.setattr(overlay, "_EDGES_ACROSS_STRIP", request.param)


def test_county_land_matches_hand_computed_results(
    spark, tmp_path, warehouse, strip_width
):
    square = polygon_wkt(box_ring(0, 0, 4, 4))
    triangle = polygon_wkt(ring((0.1, 0.3), (4.7, 1.1), (2.3, 3.9)))
    # Each case is (county WKT, water WKTs, expected (land share, polygon count, hole count)).
    counties = [
        (square, [], (1, 1, 0)),
        (square, [polygon_wkt(box_ring(4, 0, 5, 4))], (1, 1, 0)),
        (
            square,
            [polygon_wkt(box_ring(1, 1, 3, 2))] * 2
            + [polygon_wkt(box_ring(1, 1, 2, 3))],
            (13 / 16, 1, 1),
        ),
        (square, [polygon_wkt(box_ring(1, -1, 2, 5))], (12 / 16, 2, 0)),
        (
            square,
            [polygon_wkt(box_ring(1, 1, 3.5, 3.5), box_ring(2, 2, 3, 3))],
            (10.75 / 16, 2, 1),
        ),
        (
            square,
            [polygon_wkt(box_ring(0, 0, 2, 2)), polygon_wkt(box_ring(2, 2, 4, 4))],
            (0.5, 2, 0),
        ),
        (square, [polygon_wkt(ring((2, 0), (3, 2), (1, 2)))], (14 / 16, 1, 1)),
        (square, [polygon_wkt(ring((2, -1), (5, 2), (2, 5), (-1, 2)))], (2 / 16, 4, 0)),
        (triangle, [triangle], (0, None, None)),
    ]
    county_specs = [
        ("county", county_wkt, str(i)) for i, (county_wkt, _, _) in enumerate(counties)
    ]
    water_specs = [
        ("water", wkt, str(i))
        for i, (_, water_wkts, _) in enumerate(counties)
        for wkt in water_wkts
    ]
    data_dir = add_rows(
        tmp_path,
        MAP_SHAPES,
        make_map_rows(
            *county_specs,
            *water_specs,
            ("tract", polygon_wkt(box_ring(0, 0, 4, 0))),
            ("tract", None),
        ),
    )

    shares = to_sorted_tuples(
        maps.land_without_water(spark, data_dir, warehouse),
        "shape_id",
        "num_water_shapes",
        "land_share",
    )
    assert [row[1:] for row in shares] == [
        (len(water_wkts), expected[0]) for _, water_wkts, expected in counties
    ]
    features = read_exported_features(warehouse, land.LAND_EXPORT)
    assert {feature["properties"]["shape_id"] for feature in features} == {*range(1, 9)}
    land_df = warehouse.read(land.land_table("county")).withColumn(
        "area", geometry.area_and_centroid("geometry")["area"]
    )
    stored_shares = [
        (area or 0) / 16
        for _, area in to_sorted_tuples(land_df.groupBy("shape_id").sum("area"))
    ]
    assert (
        stored_shares == pytest.approx([row[2] for row in shares])
        and warehouse.read(land.land_table("tract")).isEmpty()
    )
    outlines = to_sorted_tuples(
        maps.land_outlines_exact(spark, data_dir),
        "shape_id",
        "area",
        "num_polygons",
        "num_holes",
    )
    assert [(area / 16, *counts) for _, area, *counts in outlines] == [
        expected for _, _, expected in counties[:-1]
    ]


def make_overlapping_triangles():
    """Generate overlapping triangles with vertices on a coarse grid, so that many edges and vertices coincide."""
    rng = random.Random(5)

    def random_triangle():
        while True:
            (a, b), (c, d), (e, f) = vertices = [
                (rng.randrange(7), rng.randrange(7)) for _ in range(3)
            ]
            if (c - a) * (f - b) != (d - b) * (e - a):
                return polygon_wkt(
                    ring(
                        *(
                            (round(-74 + x * 0.013, 6), round(40.5 + y * 0.007, 6))
                            for x, y in vertices
                        )
                    )
                )

    layers = ["tract", "tract", "water", "water", "water", "water"]
    return make_map_rows(
        *(
            (layer, random_triangle(), str(county))
            for county in range(150)
            for layer in layers
        )
    )


def intersection_area(triangles):
    """Return the area common to all triangles by clipping the first against every edge of the others."""

    def cross_product(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    clipped = list(parse_rings(triangles[0])[0][:-1])
    for vertices in (parse_rings(wkt)[0] for wkt in triangles[1:]):
        for a, b in zip(vertices, vertices[1:]):
            signed_distances = [
                (point, cross_product(a, b, point) * cross_product(*vertices[:3]))
                for point in clipped
            ]
            clipped = []
            for (p, p_dist), (q, q_dist) in zip(
                signed_distances, signed_distances[1:] + signed_distances[:1]
            ):
                clipped += [p] if p_dist > 0 else []
                clipped += (
                    [p + (q - p) * p_dist / (p_dist - q_dist)]
                    if (p_dist > 0) != (q_dist > 0)
                    else []
                )
    return (
        abs(sum(cross_product(clipped[0], p, q) for p, q in zip(clipped, clipped[1:])))
        / 2
    )


def verify_land_outlines(spark, tmp_path, rows):
    """Check each land outline against sampled points and yield (wkt, water WKTs, land share, sampled land share)."""
    outlines_df = maps.land_outlines_exact(spark, add_rows(tmp_path, MAP_SHAPES, rows))
    outlines = {
        row.shape_id: (row.wkt, row.land_share) for row in outlines_df.collect()
    }
    water_by_county = defaultdict(list)
    for row in rows:
        water_by_county[row["statefp"], row["countyfp"]] += (
            [row["wkt"]] if row["layer"] == "water" and row["wkt"] else []
        )
    for row in (row for row in rows if row["layer"] in land.LAND_LAYERS):
        x, y, _ = sample_points([row["wkt"]], 4000)
        water_wkts, shape_mask = water_by_county[
            row["statefp"], row["countyfp"]
        ], contains_points(row["wkt"], x, y)
        land_mask = shape_mask & ~np.any(
            [contains_points(wkt, x, y) for wkt in water_wkts], axis=0
        )
        outline, land_share = outlines.get(row["shape_id"], ("", 0))
        assert np.array_equal(contains_points(outline, x, y), land_mask)
        assert all(
            len(np.unique(points.round(9), axis=0)) == len(points) - 1
            for points in parse_rings(outline)
        )
        yield row["wkt"], water_wkts, land_share, land_mask.sum() / shape_mask.sum()


def test_city_land_share_matches_point_sampling(spark, tmp_path):
    for _, _, land_share, sampled_share in verify_land_outlines(
        spark, tmp_path, read_sample_rows(MAP_SHAPES)
    ):
        assert land_share == pytest.approx(sampled_share, abs=0.01)


def test_land_share_of_overlapping_triangles_matches_inclusion_exclusion(
    spark, tmp_path, strip_width
):
    for tract_wkt, water_wkts, land_share, _ in verify_land_outlines(
        spark, tmp_path, make_overlapping_triangles()
    ):
        subsets = (
            subset
            for size in range(len(water_wkts) + 1)
            for subset in combinations(water_wkts, size)
        )
        land_area = sum(
            (-1) ** len(subset) * intersection_area([tract_wkt, *subset])
            for subset in subsets
        )
        assert land_share == pytest.approx(
            land_area / intersection_area([tract_wkt]), abs=1e-7
        )


def make_lake_grid(spark, grid_size, county_ring):
    """Build a layer with one large county and grid_size**2 disjoint lakes, no two sharing a vertex y-coordinate."""
    rng = random.Random(grid_size)
    origins = (
        (x + rng.random() / 2, y + rng.random() / 2)
        for x in range(grid_size)
        for y in range(grid_size)
    )
    lakes = [
        ("water", polygon_wkt(ring((x, y), (x + 0.4, y + 0.1), (x + 0.2, y + 0.4))))
        for x, y in origins
    ]
    shapes_df = spark.createDataFrame(
        to_arrow_table(
            MAP_SHAPES, make_map_rows(("county", polygon_wkt(county_ring)), *lakes)
        )
    )
    return shapes.build_map_layer(shapes_df, ["county", "water"], ["shape_id", "layer"])


def test_trapezoid_count_scales_linearly_with_lake_count(spark):
    def count_trapezoids(grid_size):
        shapes_df = make_lake_grid(
            spark, grid_size, box_ring(0, 0, grid_size, grid_size)
        ).rows
        return overlay.sweep_trapezoids(
            shapes_df.selectExpr("*", "1 AS scene", "layer = 'water' AS removed")
        ).count()

    assert count_trapezoids(50) < 4.5 * count_trapezoids(25)


def test_oversized_shape_does_not_skew_small_shapes_into_one_grid_cell(
    spark, monkeypatch
):
    layer = make_lake_grid(spark, 50, box_ring(-1e4, -1e4, -1, -1))
    monkeypatch.setattr(geometry, "envelopes_meet", lambda *_: lit(True))
    assert 2501 <= find_candidate_pairs(layer, layer).count() < 3 * 2501


def test_boroughs_are_the_union_of_their_neighborhoods(spark, tmp_path):
    rows = [
        row
        for row in read_sample_rows(MAP_SHAPES)
        if row["layer"] == "neighborhood" and row["wkt"] and row["boro_name"]
    ]
    rows += [row | {"shape_id": -row["shape_id"]} for row in rows[::3]]
    data_dir = add_rows(tmp_path, MAP_SHAPES, rows)
    outlines = {
        row.boro_name: row for row in maps.borough_outlines(spark, data_dir).collect()
    }
    boroughs = maps.borough_dissolve(spark, data_dir).collect()
    assert {borough.boro_name for borough in boroughs} == {
        row["boro_name"] for row in rows
    }
    for borough in boroughs:
        neighborhood_wkts = [
            row["wkt"] for row in rows if row["boro_name"] == borough.boro_name
        ]
        x, y, envelope_area = sample_points(neighborhood_wkts, 40_000)
        inside = np.any(
            [contains_points(wkt, x, y) for wkt in neighborhood_wkts], axis=0
        )
        assert borough.num_shapes == len(neighborhood_wkts)
        assert (borough.max_lon - borough.min_lon) * (
            borough.max_lat - borough.min_lat
        ) == envelope_area
        assert borough.area == pytest.approx(inside.mean() * envelope_area, rel=0.005)
        assert borough.area == pytest.approx(outlines[borough.boro_name].area)
        assert np.array_equal(
            contains_points(outlines[borough.boro_name].wkt, x, y), inside
        )


def test_spatial_joins_match_brute_force_for_mixed_shape_sizes(spark, tmp_path):
    rng = random.Random(7)

    def random_shape():
        x = rng.randrange(40)
        y = rng.randrange(40)
        size = rng.choice([1, 1, 1, 1, 2, 4, 12, 200])
        if rng.random() < 0.5:
            return polygon_wkt(ring((x, y), (x - size, y), (x, y + size)))
        return polygon_wkt(
            box_ring(x - 2 * size, y - 2 * size, x + 2 * size, y + 2 * size),
            box_ring(x - size, y, x + size, y + size),
        )

    outlines = [
        [points.tolist() for points in parse_rings(random_shape())] for _ in range(150)
    ]
    features = [
        {"geometry": {"type": "Polygon", "coordinates": outline}}
        for outline in outlines
    ]
    add_rows(
        tmp_path,
        LANDED_FILES,
        make_landed_rows({"buildings/a.geojson": json.dumps({"features": features})}),
    )
    shape_specs = [
        (layer, random_shape(), str(i % 12))
        for i in range(120)
        for layer in ("neighborhood", "water")
    ]
    data_dir = add_rows(tmp_path, MAP_SHAPES, make_map_rows(*shape_specs))
    for job in (maps.buildings_by_neighborhood, maps.water_connected_bodies):
        assert_same_rows(
            job(spark, data_dir),
            run_sql(getattr(expected_sql, job.__name__.upper()), data_dir),
        )


def test_buildings_are_counted_by_intersection_and_by_envelope(
    spark, tmp_path, warehouse
):
    footprints = {
        "crossing": (-1, 1, 12, 2),
        "in corner": (8, 8, 10, 10),
        "inside": (1, 3, 2, 4),
        "far": (30, 0, 31, 1),
    }
    features = [
        {
            "properties": {"building_id": building_id},
            "geometry": {"type": "Polygon", "coordinates": [points.tolist()]},
        }
        for building_id, bounds in footprints.items()
        for points in parse_rings(box_ring(*bounds))
    ]
    add_rows(
        tmp_path,
        LANDED_FILES,
        make_landed_rows(
            {
                "buildings/a.geojson": json.dumps(
                    {"features": [{"geometry": None}, *features]}
                )
            }
        ),
    )
    neighborhood_wkts = [
        polygon_wkt(box_ring(50, 50, 51, 51)),
        polygon_wkt(ring((0, 0), (10, 0), (0, 10))),
    ]
    data_dir = add_rows(
        tmp_path,
        MAP_SHAPES,
        make_map_rows(*(("neighborhood", wkt) for wkt in neighborhood_wkts)),
    )
    counts_df = maps.buildings_by_neighborhood(
        spark, data_dir, warehouse, export_shape_id=2
    )
    assert to_sorted_tuples(
        counts_df, "shape_id", "num_intersecting", "num_in_envelope"
    ) == [(1, 0, 0), (2, 2, 2)]
    exported_ids = {
        feature["properties"]["building_id"]
        for feature in read_exported_features(warehouse, buildings.NEIGHBORHOOD_EXPORT)
    }
    assert exported_ids == {"in corner", "inside"}
