from datetime import date, timedelta
from statistics import stdev

import pytest

from recordmill.plans import bonds
from recordmill.plans.bonds import pricing
from recordmill.sources.raw_tables import BOND_TRADES
from tests.support import add_lineage, rows_of, to_sorted_tuples


def test_activity_quantiles_and_histograms(given, result):
    trades = [
        ("A", "2020-01-01"),
        ("B", "2020-01-01"),
        ("B", "2020/01/04"),
        *[("C", "2020-01-01")] * 4,
    ]
    given(
        BOND_TRADES,
        add_lineage(
            rows_of(
                "cusip trade_date", *trades, (None, "2020-01-01"), ("D", "2020-02-30")
            )
        ),
    )
    quantiles = result(
        bonds.bond_activity_quantiles, "measure num_bonds min_value q50 q75 max_value"
    )
    assert quantiles[2] == ("fraction_days_traded", 3, 0.5, 1, 1, 1) and quantiles[
        4
    ] == ("num_trades", 3, 1, 2, 3, 4)
    trade_histogram = result(bonds.bond_activity_histogram)
    day_histogram = result(bonds.bond_trading_day_histogram, bins=2)
    assert [row for row in trade_histogram if row[2]] == [
        (0, 1, 1, 1 / 3),
        (33, 1.99, 1, 2 / 3),
        (99, 3.97, 1, 1),
    ]
    assert len(trade_histogram) == 100 and day_histogram == [
        (0, 1, 2, 2 / 3),
        (1, 1.5, 1, 1),
    ]


def test_statistics_aggregate_across_trade_dates(given, result):
    prices = [
        ("A", "2020-01-01", 1.0),
        ("A", "2020-01-01", 3.0),
        ("A", "2020/01/01", 8.0),
        ("A", "2020-01-02", None),
    ]
    prices += [
        ("B", "2020-01-01", 100.25),
        ("B", "2020-01-02", 100.25),
        ("C", "2020-01-01", 5.0),
    ]
    given(BOND_TRADES, add_lineage(rows_of("cusip trade_date dollar_price", *prices)))
    stats = result(
        bonds.bond_statistics_view,
        "cusip num_dates_traded avg_price stddev_price null_price_share",
    )
    assert stats == [
        ("A", 2, 4, 13**0.5, 0.25),
        ("B", 2, 100.25, 0, 0),
        ("C", 1, 5, None, 0),
    ]


def test_combined_stddev_is_numerically_stable_for_large_similar_prices(given, result):
    prices = [1e8 + step / 8 for step in range(21)]
    trades = [
        ("A", f"2020-01-{int(i**0.5) + 1:02d}", price) for i, price in enumerate(prices)
    ]
    given(BOND_TRADES, add_lineage(rows_of("cusip trade_date dollar_price", *trades)))
    assert result(bonds.bond_statistics_view, "stddev_price stddev_yield") == [
        (pytest.approx(stdev(prices)), None)
    ]


def test_yield_curve_buckets_by_calendar_years_to_maturity(given, result):
    maturities = [
        ("2021-01-01", 1.0),
        ("2021/12/31", 2.0),
        ("2021-06-01", None),
        ("2020-01-01", 5.0),
    ]
    maturities += [
        ("2050-01-01", 6.0),
        ("2051-01-01", 7.0),
        ("2019-12-31", 8.0),
        ("never", 9.0),
    ]
    given(
        BOND_TRADES,
        add_lineage(
            rows_of("maturity_date yield_pct", *maturities, trade_date="2020-12-31")
        ),
    )
    assert [row[1:] for row in result(bonds.bond_yield_curve)] == [
        (0, 5, 1),
        (1, 1.5, 2),
        (30, 6, 1),
    ]


def test_correlations_require_fifty_overlapping_days(given, result):
    prices_by_cusip = {
        "A": range(50),
        "B": range(100, 0, -2),
        "flat": [7] * 50,
        "short": range(49),
    }
    days = [str(date(2020, 1, 1) + timedelta(offset)) for offset in range(50)]
    trades = [
        (cusip, day, price)
        for cusip, prices in prices_by_cusip.items()
        for day, price in zip(days, prices)
    ]
    given(
        BOND_TRADES,
        add_lineage(
            rows_of("cusip trade_date dollar_price", *trades, trade_type_indicator="D")
        ),
    )
    expected = [
        ("A", "B", 50, pytest.approx(-1)),
        ("A", "flat", 50, None),
        ("B", "flat", 50, None),
    ]
    assert result(bonds.bond_price_correlations) == expected


def test_security_details_are_distinct(given, result):
    given(
        BOND_TRADES,
        add_lineage(
            rows_of(
                "cusip security_description",
                ("A", "x"),
                ("A", "x"),
                ("A", "X"),
                ("B", "x"),
            )
        ),
    )
    assert result(
        bonds.bond_security_details, "security_description", cusips=["A"]
    ) == [("X",), ("x",)]


def test_overall_baseline_averages_over_days_not_bonds(spark):
    columns = ["cusip", "trade_date", "num_trades", *pricing.ERROR_COLUMNS]
    daily_errors = [
        ("A", "1", 20, *[1.0] * 6),
        ("A", "2", 30, *[2.0] * 6),
        ("B", "1", 70, *[6.0] * 5, None),
    ]
    summary = pricing.summarize_errors(spark.createDataFrame(daily_errors, columns))
    assert to_sorted_tuples(summary) == [
        (None, 3, 40, *[3] * 5, 1.5),
        ("A", 2, 25, *[1.5] * 6),
        ("B", 1, 70, *[6] * 5, None),
    ]
