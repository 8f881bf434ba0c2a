from datetime import date, datetime

import pytest

from recordmill.plans import audits, collisions, complaints, inspections
from recordmill.sources import raw_tables
from tests.rough_tables import write_empty_tables
from tests.support import rows_of


@pytest.fixture
def crashes(given):
    """Return a function that adds collision rows, which by default are valid and inside the map's only neighborhood."""
    neighborhood_wkt = (
        "POLYGON ((-74 40.6, -73.9 40.6, -73.9 40.7, -74 40.7, -74 40.6))"
    )
    given(
        raw_tables.MAP_SHAPES,
        [
            {
                "shape_id": 1,
                "layer": "neighborhood",
                "boro_name": "North",
                "wkt": neighborhood_wkt,
            }
        ],
    )
    defaults = {
        "crash_date": "01/31/2022",
        "crash_time": "9:05",
        "latitude": "40.65",
        "longitude": "-73.95",
    }
    defaults["vehicle_type_code_1"] = "Bike"

    def add_crashes(columns, *values):
        rows = rows_of(columns, *values, **defaults)
        given(
            raw_tables.COLLISIONS,
            [{"collision_id": str(i)} | row for i, row in enumerate(rows)],
        )

    return add_crashes


def test_collision_borough_mismatches_and_unmatched_locations(crashes, result):
    boroughs = [
        (" south", "40.65"),
        ("SOUTH", "40.65"),
        ("East", "40.65"),
        ("north ", "40.65"),
        (None, "40.65"),
    ]
    crashes(
        "borough latitude",
        *boroughs,
        ("South", "40.7"),
        (None, "40.7004"),
        (None, "40.7005"),
        (None, "40.951"),
    )
    assert result(collisions.collision_borough_crosstab) == [
        (reported, detected, count)
        for reported, count in (("All", 3), ("EAST", 1), ("SOUTH", 2))
        for detected in ("All", "NORTH")
    ]
    clusters = result(
        collisions.collision_unmatched_clusters, "location_label num_rows"
    )
    assert clusters == [("(40.700, -73.950)", 2), ("(40.701, -73.950)", 1)]


def test_published_collision_summaries(crashes, result):
    columns = "crash_date number_of_persons_killed number_of_cyclist_killed contributing_factor_vehicle_1"
    rows = [("01/02/2022", "1", "1", "Ice", "Van"), ("01/01/2022", "1", "1", "Glare")]
    rows += [("01/03/2022", "0", None, "ice"), ("01/04/2022", "10", "0", "Fog")]
    crashes(f"{columns} vehicle_type_code_2", *rows)
    assert result(collisions.collision_deadliest_days, top=1) == [
        (date(2022, 1, 1), "North", 0, 1)
    ]
    assert result(collisions.collision_vehicle_counts) == [
        (1, 2, 2 / 3, 4 / 3),
        (2, 1, 1 / 3, 4 / 3),
    ]
    assert result(collisions.collision_cause_type_crosstab) == [
        ("GLARE", "BICYCLE", 2, 1, 1),
        ("GLARE", "VAN", 2, 2, 0),
        ("ICE", "BICYCLE", 1, 1, 2),
        ("ICE", "VAN", 1, 2, 0),
    ]
    casualties = result(
        collisions.collision_casualty_summary, "column_name mean_value q50 max_value"
    )
    assert ("persons_killed", 3, 1, 10) in casualties


def test_weekly_issue_trend_breaks_ties_by_earlier_month(crashes, result):
    crashes(
        "crash_date number_of_persons_injured",
        ("01/30/2022", "1"),
        ("02/07/2022", "1"),
        ("02/08/2022", "0"),
    )
    expected = [
        (date(2022, 1, 30), 1, True),
        (date(2022, 2, 6), 0, False),
        (date(2022, 2, 13), 1, False),
    ]
    assert result(collisions.collision_issue_weekly_trend) == expected


def test_inspection_rankings_deduplicate_visits(given, result):
    defaults = dict.fromkeys(
        ["boro", "building", "street", "zipcode", "cuisine_description"], "x"
    )
    defaults |= {
        "inspection_type": "Cycle Inspection / Re-inspection",
        "action_taken": "Violations found",
    }
    violations = [
        ("1", "01/01/2020", "50", "V2"),
        ("1", "01/01/2020", "50", "V2"),
        ("1", "01/01/2020", "50", "V3"),
    ]
    violations += [
        ("1", "02/01/2020", "9", "V3"),
        ("2", "01/01/2020", "9", "V1"),
        ("3", "01/01/1900", "99", "V4"),
    ]
    given(
        raw_tables.INSPECTIONS,
        rows_of("camis inspection_date score violation_code", *violations, **defaults),
    )
    assert result(inspections.restaurant_latest_inspection, "camis score", top=1) == [
        ("1", 9)
    ]
    assert result(inspections.inspection_top_violations, top=2) == [
        ("V1", None, None, 1),
        ("V3", None, None, 2),
    ]
    assert result(inspections.cuisine_average_scores, min_restaurants=2) == [
        ("x", 2, 22.7)
    ]


def test_freshness_and_key_constraint_checks(given, result, tmp_path):
    write_empty_tables(tmp_path)
    collision_rows = [
        ("1", "07/19/2024"),
        ("1", "01/16/2025"),
        (None, "12/31/2020"),
        (None, "soon"),
    ]
    given(raw_tables.COLLISIONS, rows_of("collision_id crash_date", *collision_rows))
    observations = [("g", datetime(2024, 7, 18, hour)) for hour in (1, 2)]
    given(
        raw_tables.TASK_OBSERVATIONS,
        rows_of("group_id observation_time", *observations),
    )
    freshness = {name: metrics for name, *metrics in result(audits.dataset_freshness)}
    assert freshness["collisions"] == [
        4,
        date(2020, 12, 31),
        date(2024, 7, 19),
        180,
        False,
    ]
    assert freshness["task_observations"][3:] == [181, True] and freshness[
        "complaints"
    ] == [0, None, None, None, True]
    assert result(audits.declared_keys_check) == [
        ("collisions_pk", 1, 2, 2, False),
        ("task_batches_pk", 0, 0, 0, True),
        ("task_observations_fk", 1, 2, 0, False),
        ("task_observations_pk", 0, 0, 0, True),
    ]
