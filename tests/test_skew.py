"""Data skew tests: results stay correct and no single task receives all the rows of a hot key."""

import pytest

from recordmill.jobs import JOBS
from recordmill.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    ROWS_PER_SALT_SETTING,
    lookup_join,
)
from recordmill.operators.spatial import locate_points
from recordmill.plans.maps.shapes import build_map_layer
from recordmill.sources import raw_tables
from tests.support import assert_same_rows, sample_data_dir, settings, to_sorted_tuples

LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 24,
}
NO_BROADCAST_SETTINGS = LARGE_DATA_SETTINGS | {
    BROADCAST_LIMIT_SETTING: 0,
    ROWS_PER_SALT_SETTING: 20,
}


def test_spatial_join_salts_hotspot_when_layer_is_too_large_to_broadcast(spark, events):
    layer = build_map_layer(
        raw_tables.MAP_SHAPES.read(spark, sample_data_dir("sf0.001")),
        ["zip"],
        ["shape_id"],
    )
    skewed_x_expr = (
        "CASE id % 3 WHEN 0 THEN -74D WHEN 1 THEN NULL ELSE -74 + id / 2e5 END AS x"
    )
    points_df = spark.range(60_000, numPartitions=16).selectExpr(
        "id", skewed_x_expr, "40.7D AS y"
    )
    with settings(spark, NO_BROADCAST_SETTINGS | {ROWS_PER_SALT_SETTING: 1000}):
        rows = sorted(
            locate_points(points_df, "x", "y", layer, "found", borders=False).collect()
        )
    assert 0 < events.largest_task_input() < len(rows) / 4
    assert rows == sorted(
        locate_points(points_df, "x", "y", layer, "found", borders=False).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    skewed_df = spark.range(600, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 1, nullif(id % 99, 3)) AS key"
    )
    lookup_df = spark.range(100).selectExpr("nullif(id % 50, 7) AS key", "id AS value")
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined_rows = to_sorted_tuples(lookup_join(skewed_df, lookup_df, ["key"], how))
    assert joined_rows == to_sorted_tuples(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "name",
    [
        "task_type_classifier",
        "buildings_by_neighborhood",
        "water_connected_bodies",
        "price_series_compare",
        "bond_baseline_pricing",
        "borough_dissolve",
    ],
)
def test_salted_and_broadcast_lookups_give_same_results(spark, name):
    with settings(spark, {BROADCAST_LIMIT_SETTING: 0, ROWS_PER_SALT_SETTING: 2}):
        salted_result = JOBS[name](spark, sample_data_dir("sf0.001")).toArrow()
    assert_same_rows(salted_result, JOBS[name](spark, sample_data_dir("sf0.001")))
