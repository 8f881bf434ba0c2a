"""Test job business rules and edge cases on small inputs with hand-computed results. All records are synthetic."""

from datetime import date, datetime

import pytest

from recordmill.plans import basketball, bonds, collisions, crowdwork, inspections
from recordmill.sources import raw_tables
from tests.support import add_rows, add_lineage, rows_of, to_sorted_tuples


def test_baseline_pricing_orders_daily_trades_by_time_with_invalid_times_first(
    spark, tmp_path
):
    trades = rows_of(
        "trade_date time_of_trade dollar_price yield_pct",
        ("2018/01/02", "16:00:00", 90.0, 1.0),
        ("2019-05-06", "09:00:00.5", 104.0, 2.0),
        ("2019/05/06", "09:00:00.25", 102.0, 4.0),
        ("2019-05-06", "25:00:00", 100.0, None),
        cusip="A",
        trade_type_indicator="D",
    )
    data_dir = add_rows(tmp_path, raw_tables.BOND_TRADES, add_lineage(trades))
    errors_df = bonds.bond_baseline_pricing(
        spark, data_dir, trades_above=3, dates_above=1, min_daily_trades=3
    )
    assert to_sorted_tuples(errors_df) == [
        ("A", date(2019, 5, 6), 3, 2, pytest.approx(4 / 3), 10, None, 1, None)
    ]


def test_peers_require_min_common_days_and_nonzero_price_variance(spark, tmp_path):
    prices = {
        "A": [1, 2, 4, 3],
        "same": [2, 4, 8, 6],
        "twin": [1, 2, 4, 3],
        "mirror": [4, 3, 1, 2],
        "brief": [1, 2],
    }
    records = [
        (cusip, f"2020-01-0{day}", float(price))
        for cusip in prices
        for day, price in enumerate(prices[cusip], start=1)
    ]
    records += [
        ("flat", f"2020-01-0{day}", 100.1)
        for day in range(1, 5)
        for _ in range(10**day)
    ]
    trades = rows_of(
        "cusip trade_date dollar_price", *records, trade_type_indicator="D"
    )
    data_dir = add_rows(tmp_path, raw_tables.BOND_TRADES, add_lineage(trades))
    peers = to_sorted_tuples(
        bonds.bond_similar_peers(
            spark, data_dir, cusips=["A", "unknown"], min_common_days=3
        )
    )
    assert [row[1:3] for row in peers] == list(
        enumerate(["A", "same", "twin", "mirror"])
    )
    assert [row[3] for row in peers] == pytest.approx([1, 1, 1, -1])


def test_each_validation_failure_excludes_a_crash(spark, tmp_path, warehouse):
    neighborhood = {
        "shape_id": 1,
        "layer": "neighborhood",
        "geo_code": "N",
        "wkt": "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))",
    }
    add_rows(tmp_path, raw_tables.MAP_SHAPES, [neighborhood])
    valid_row = {
        "crash_date": "03/14/2021",
        "crash_time": "2:30",
        "latitude": "1",
        "longitude": "1",
        "zip_code": "501",
    }
    valid_row |= {
        "vehicle_type_code_1": "fire",
        "contributing_factor_vehicle_2": "café ",
        "number_of_cyclist_killed": "?",
    }
    invalid_overrides = {
        "no_id": {"collision_id": None},
        "repeated_id": {},
        "unreadable_time": {"crash_time": "24:00"},
        "injured_sum": {"number_of_persons_injured": "1"},
        "killed_sum": {"number_of_motorist_killed": "1"},
        "no_vehicle": {
            "vehicle_type_code_1": None,
            "contributing_factor_vehicle_2": None,
        },
        "vehicle_numbering": {"vehicle_type_code_4": ""},
        "no_neighborhood": {"latitude": "2"},
    }
    reports = [
        valid_row | {"collision_id": name} | invalid_overrides.get(name, {})
        for name in [*invalid_overrides, "repeated_id", "sound"]
    ]
    data_dir = add_rows(tmp_path, raw_tables.COLLISIONS, reports)

    crashes_df = collisions.collisions_publish(spark, data_dir, warehouse)
    assert to_sorted_tuples(crashes_df, "unique_key", "date_time", "zipcode") == [
        ("sound", datetime(2021, 3, 14, 2, 30), "00501")
    ]
    expected_counts = dict.fromkeys(invalid_overrides, 1) | {
        "rows_read": 10,
        "repeated_id": 2,
        "ambiguous_place": 0,
        "rows_kept": 1,
    }
    assert (
        spark.table(warehouse.qualified("crash_retention")).first().asDict()
        == expected_counts
    )
    vehicles_df = collisions.collision_vehicles_publish(spark, data_dir, warehouse)
    assert to_sorted_tuples(vehicles_df) == [
        ("sound", 1, None, "FIRETRUCK"),
        ("sound", 2, "CAFÉ ", None),
    ]


def test_inspection_ids_keep_gap_left_by_same_day_duplicate(spark, tmp_path):
    rows = rows_of(
        "camis inspection_date score grade violation_code",
        ("b", "01/02/2020", None, "A", "02B"),
        ("b", "01/02/2020", "9", None, "01A"),
        ("b", "01/02/2020", "9.0", None, "01A"),
        ("a", "01/03/2020", "14", "B", None),
        ("a", "01/04/2020", "14", "A", "09Z"),
        ("a", "01/01/1900", "5", "A", "09Z"),
        inspection_type="Cycle Inspection / Re-inspection",
        action_taken="Violations found",
        **dict.fromkeys(["boro", "building", "street", "zipcode"], "x"),
    )
    published_df = inspections.inspections_publish(
        spark, add_rows(tmp_path, raw_tables.INSPECTIONS, rows)
    )
    assert to_sorted_tuples(
        published_df, "inspection_id", "score", "violation_codes"
    ) == [(0, 9, "01A,02B"), (2, 14, "")]


def test_game_jobs_handle_blank_scores_reversed_scores_and_null_clocks(spark, tmp_path):
    plays = rows_of(
        "action_number clock score_home score_away",
        (1, "PT11M50.00S", "0", "0"),
        (2, "PT11M00.00S", "3", "0"),
        (3, "PT10M40.00S", "0", "0"),
        (4, "PT10M30.00S", "2", ""),
        (5, None, "2", "2"),
        (6, "PT10M00.00S", "", None),
        (7, "PT09M30.00S", "2", "4"),
        (8, "PT09M00.00S", None, None),
        game_id="0042500401",
        period_no=1,
        matchup="AWY @ HOM",
        wl="W",
        game_date="2026-06-01",
        season="2025-26",
        league_id="00",
    )
    data_dir = add_rows(tmp_path, raw_tables.GAME_PLAYS, plays * 2)
    assert to_sorted_tuples(basketball.game_lead_time(spark, data_dir)) == [
        ("0042500401", 180, 60, 30, 80, 2, 4, False)
    ]
    events_df = basketball.game_scoring_events(spark, data_dir)
    assert to_sorted_tuples(
        events_df, "elapsed_seconds", "home_points", "away_points"
    ) == [(60, 3, 0), (150, 0, 2)]
    shares = to_sorted_tuples(basketball.rolling_window_game_shares(spark, data_dir))
    assert [row[1:] for row in shares] == [
        (1, 120, 60, 30, 30, 50),
        (2, 60, 60, 0, 0, 100),
    ]
    series_df = basketball.finals_series_lead_share(spark, data_dir)
    assert to_sorted_tuples(
        series_df, "finals_year", "matchup", "series_score", "led_pct"
    ) == [(2026, "AWY d. HOM", "1-0", 100 / 6)]


def test_hourly_grid_bounds_are_inclusive(spark, tmp_path):
    def ts(hour, minute=0):
        return datetime(2014, 3, 9, hour, minute)

    observations = [
        ("a", ts(1), 5),
        ("a", ts(1), 7),
        ("a", ts(2), None),
        ("a", ts(2, 1), 3),
        ("a", ts(4), 1),
    ]
    observations += [("b", ts(1, 5), 1), ("b", ts(1, 55), 2)]
    data_dir = add_rows(
        tmp_path,
        raw_tables.TASK_OBSERVATIONS,
        rows_of("group_id observation_time hits_available", *observations),
    )
    grid = [
        row[1:] for row in to_sorted_tuples(crowdwork.task_hourly_grid(spark, data_dir))
    ]
    assert grid == [
        (ts(1), ts(1), 7),
        (ts(2), ts(1), 7),
        (ts(3), ts(2, 1), 3),
        (ts(4), ts(4), 1),
    ]
