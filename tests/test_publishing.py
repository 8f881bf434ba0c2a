"""Tests for the secondary tables, reports and options of jobs whose main output is checked against reference SQL."""

import statistics
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from recordmill.errors import DataQualityError
from recordmill.plans import (
    audits,
    basketball,
    bikes,
    bonds,
    collisions,
    crowdwork,
    feeds,
    flights,
    inspections,
    power,
)
from recordmill.plans.bonds import history
from recordmill.sources import raw_tables
from recordmill.sources.database import Database
from tests.support import (
    add_rows,
    make_landed_rows,
    read_sample_rows,
    sample_data_dir,
    to_sorted_tuples,
)


@pytest.fixture
def small():
    return sample_data_dir("sf0.001")


@pytest.fixture
def table(spark, warehouse):
    return lambda name: spark.table(warehouse.qualified(name))


def test_bond_statistics_publishes_view_and_two_reports(spark, small, warehouse, table):
    rows = bonds.bond_statistics_view(spark, small, warehouse).collect()
    assert (
        spark.catalog.getTable(warehouse.qualified("bond_statistics")).tableType
        == "VIEW"
    )
    earliest = min(row.first_trade for row in rows)
    latest = max(row.last_trade for row in rows)
    active_count = bonds.bond_active_universe(spark, small).count()
    assert to_sorted_tuples(table("bond_market_summary")) == [
        (len(rows), active_count, earliest, latest)
    ]
    assert (
        to_sorted_tuples(table("bond_most_traded"), "num_trades")
        == sorted((row.num_trades,) for row in rows)[-10:]
    )


@pytest.mark.parametrize(
    ("job", "dataset", "scans"),
    [
        (bonds.bond_statistics_view, raw_tables.BOND_TRADES, 1),
        (inspections.inspections_publish, raw_tables.INSPECTIONS, 1),
        (collisions.collision_vehicles_publish, raw_tables.COLLISIONS, 2),
        (feeds.foot_traffic_convert, raw_tables.LANDED_FILES, 1),
        (flights.city_pair_fares_publish, raw_tables.LANDED_FILES, 1),
    ],
)
def test_raw_input_is_scanned_once_or_twice_with_duplicate_id_check(
    spark, small, events, job, dataset, scans
):
    job(spark, small).collect()
    assert events.rows_from(f"FileScan.*/{dataset.name}.parquet") == scans * len(
        read_sample_rows(dataset)
    )


def test_task_panel_view_reflects_new_observations_without_rerun(
    spark, tmp_path, warehouse, table
):
    def add_observation(day, hits):
        observation = {
            "group_id": "g",
            "observation_time": datetime(2014, 5, day),
            "hits_available": hits,
        }
        return add_rows(tmp_path, raw_tables.TASK_OBSERVATIONS, [observation])

    add_rows(tmp_path, raw_tables.TASK_BATCHES, [{"group_id": "g"}])
    assert to_sorted_tuples(
        crowdwork.task_panel_view(spark, add_observation(1, 10), warehouse), "hits_diff"
    ) == [(10,)]
    add_observation(9, 4)
    spark.catalog.refreshTable(warehouse.qualified("task_panel"))
    assert to_sorted_tuples(table("task_panel"), "hits_diff", "hits_completed") == [
        (-6, 6),
        (10, 0),
    ]


def test_bond_lookups_bind_parameters_and_push_down_filters(spark, tmp_path, events):
    # Synthetic CUSIP that mimics a SQL injection attempt.
    injection_cusip = "x') OR ('1' = '1"
    records = [
        ("A", "2020/01/02", 1.0, "one"),
        ("A", "2020-01-02", 3.0, "uno"),
        (injection_cusip, "2020-01-03", 5.0, None),
    ]
    columns = ["cusip", "trade_date", "dollar_price", "security_description"]
    rows = [
        dict(zip(columns, record), trade_type_indicator="D", source_file="f", line_no=i)
        for i, record in enumerate(records)
    ]
    data_dir = add_rows(tmp_path, raw_tables.BOND_TRADES, rows)
    assert to_sorted_tuples(
        bonds.bond_recent_trades(spark, data_dir, cusips=[injection_cusip, "B"]),
        "cusip",
    ) == [(injection_cusip,)]
    assert "In(cusip" in events.plans()
    assert bonds.bond_recent_trades(
        spark, data_dir, cusips=["A"], since=date(2020, 1, 3)
    ).isEmpty()
    trades_df = raw_tables.BOND_TRADES.read(spark, data_dir)
    assert to_sorted_tuples(
        bonds.bond_daily_history(spark, data_dir, side_by_side=["A", injection_cusip])
    ) == [
        (date(2020, 1, 2), 2, None),
        (date(2020, 1, 3), None, 5),
    ]
    assert to_sorted_tuples(
        history.get_security_details(trades_df, ["A"]), "security_description"
    ) == [("one",), ("uno",)]
    assert [history.get_security_description(trades_df, cusip) for cusip in "AB"] == [
        "one",
        None,
    ]


def test_crash_retention_reconciles_row_counts(spark, small, warehouse, table):
    crashes_df = collisions.collisions_publish(spark, small, warehouse)
    input_count, *rejection_counts, retained_count = table("crash_retention").first()
    assert (input_count, retained_count) == (
        len(read_sample_rows(raw_tables.COLLISIONS)),
        crashes_df.count(),
    )
    assert (
        max(rejection_counts) <= input_count - retained_count <= sum(rejection_counts)
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns(warehouse.qualified("crashes"))
    )


def test_crash_quality_reports_are_consistent_with_job_output(
    spark, small, warehouse, table
):
    overlap = to_sorted_tuples(
        collisions.collision_issue_overlap(spark, small, warehouse)
    )
    issue_counts, pair_counts = (
        [count for a, b, count in overlap if (a == b) == is_diagonal]
        for is_diagonal in (True, False)
    )
    assert (
        0
        < sum(issue_counts) - sum(pair_counts)
        <= table("crash_issue_total").first().ids_with_any_issue
        <= sum(issue_counts)
    )
    statuses = collisions.collision_geocode_quality(
        spark, small, warehouse, zip_pairs=1000
    ).collect()
    mismatched_pairs = table("crash_zip_mismatches").collect()
    assert (
        sum(pair.num_rows for pair in mismatched_pairs)
        == sum(status.zip_mismatches for status in statuses)
        > 0
    )


def test_daily_rentals_and_load_summary_match_aggregated_hourly_rows(
    spark, small, warehouse, table
):
    daily_rentals_df = (
        bikes.bike_rentals_publish(spark, small, warehouse)
        .groupBy("rental_date")
        .sum("num_trips")
    )
    assert to_sorted_tuples(
        table("bike_rentals_daily"), "rental_date", "num_trips"
    ) == to_sorted_tuples(daily_rentals_df)
    load_summary_df = (
        power.power_load_publish(spark, small, warehouse)
        .groupBy("grid")
        .agg(F.count("*"), F.max("total"))
    )
    assert to_sorted_tuples(
        table("power_load_summary"), "grid", "num_rows", "peak_load"
    ) == to_sorted_tuples(load_summary_df)


def test_inspections_are_normalized_into_four_tables(spark, small, warehouse, table):
    rows = inspections.inspections_publish(spark, small, warehouse).collect()
    violations = {
        (row.inspection_id, code)
        for row in rows
        for code in row.violation_codes.split(",")
        if code
    }
    assert to_sorted_tuples(table("violations")) == sorted(violations)
    assert to_sorted_tuples(table("violation_codes"), "violation_code") == sorted(
        {violation[1:] for violation in violations}
    )
    assert to_sorted_tuples(table("restaurants"), "camis") == sorted(
        {(row.camis,) for row in rows}
    )
    share_by_rule = dict(
        to_sorted_tuples(
            inspections.inspection_rule_report(spark, small), "rule_name", "share"
        )
    )
    assert (
        table("inspection_retention").first().share_deleted == share_by_rule["deleted"]
    )


def test_strict_assertions_raise_only_for_checks_failing_after_cleaning(
    spark, tmp_path
):
    row = dict.fromkeys(raw_tables.INSPECTIONS.columns, "x") | {
        "inspection_type": "Cycle Inspection / Re-inspection",
        "inspection_date": "01/02/2020",
        "action_taken": "No violations",
    }
    data_dir = add_rows(
        tmp_path, raw_tables.INSPECTIONS, [row, row | {"grade": "A", "score": "20"}]
    )
    failed_df = inspections.inspection_assertions(spark, data_dir, strict=True).filter(
        "NOT passed"
    )
    assert to_sorted_tuples(failed_df, "stage", "check_name") == [("raw", "grade_band")]
    with pytest.raises(DataQualityError, match="restaurant_key"):
        inspections.inspection_assertions(
            spark,
            add_rows(tmp_path, raw_tables.INSPECTIONS, [row | {"dba": None}]),
            strict=True,
        )


def test_finals_summary_and_team_pivot_by_stage(spark, small, warehouse, table):
    series = basketball.finals_series_lead_share(spark, small, warehouse).collect()
    lead_shares = [row.led_pct for row in series]
    summary = table("finals_lead_summary").first()
    assert summary.median_led_pct == pytest.approx(
        statistics.median(lead_shares), abs=1e-12
    )
    assert (summary.lowest.led_pct, summary.highest.led_pct) == (
        min(lead_shares),
        max(lead_shares),
    )
    sweep_df = basketball.rolling_window_round_sweep(
        spark, small, window_minutes=[2, 5], team=series[0].matchup[:3]
    )
    pivoted_rows = sweep_df.filter(f"season = '{series[0].season}'").collect()
    assert [row.window_min for row in pivoted_rows] == [2, 5] and all(
        0 < row["Finals"] < 100 for row in pivoted_rows
    )


def test_period_filters_apply_to_carrier_statistics_and_market_arrivals(spark, small):
    paid_fares = [
        row
        for row in read_sample_rows(raw_tables.FARE_MARKETS)
        if (row["mkt_fare"] or 0) > 0
    ]
    carriers = flights.fare_carrier_statistics(
        spark, small, year=2024, quarter=2, tickets_above=0
    ).collect()
    quarter_fares = [
        row
        for row in paid_fares
        if (row["survey_year"], row["survey_quarter"]) == (2024, 2)
    ]
    assert sum(row.num_tickets for row in carriers) == len(quarter_fares) > 0
    hourly_rows = to_sorted_tuples(crowdwork.task_market_arrivals(spark, small))
    day = hourly_rows[len(hourly_rows) // 2][0].date()
    single_day_df = crowdwork.task_market_arrivals(
        spark, small, first_day=day, last_day=day
    )
    assert to_sorted_tuples(single_day_df) == [
        row for row in hourly_rows if row[0].date() == day
    ]


def test_feed_columns_are_merged_in_first_seen_order(spark, tmp_path, warehouse, table):
    files = make_landed_rows(
        {"f/2.csv": "z,b,y", "f/1.csv": "b,,a,b", "f/0.csv": "\nq", "g/1.tsv": "a,b"}
    )
    audits.landed_header_drift(
        spark, add_rows(tmp_path, raw_tables.LANDED_FILES, files), warehouse
    )
    merged_columns = to_sorted_tuples(
        table("feed_columns"), "feed", "column_position", "column_name"
    )
    assert merged_columns == [
        ("f", 1, "b"),
        ("f", 2, "a"),
        ("f", 3, "z"),
        ("f", 4, "y"),
        ("g", 1, "a,b"),
    ]


def test_catalog_lists_published_tables(spark, small):
    catalog_rows = to_sorted_tuples(
        audits.table_catalog(spark, small),
        "table_name",
        "ordinal",
        "column_name",
        "data_type",
        "table_rows",
        "table_bytes",
    )
    assert [row[:5] for row in catalog_rows] == [
        (dataset.name, ordinal, *column, len(read_sample_rows(dataset)))
        for dataset in (raw_tables.TASK_BATCHES, raw_tables.TASK_OBSERVATIONS)
        for ordinal, column in enumerate(dataset.columns.items(), start=1)
    ]
    assert all(row[5] > 0 for row in catalog_rows)
