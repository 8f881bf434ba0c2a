from datetime import date, datetime

import pytest

from recordmill.plans import power


@pytest.fixture(autouse=True)
def load_files(given_files):
    old_format_csv = "Hour_End,TOTAL\n12/31/2019 23:00,10\n12/31/2019 24:00,20\n12/31/2019 24:00,99\nnever,5\n"
    new_format_csv = (
        "Hour Ending,TOTAL\n2020-01-01 00:59:59.997,\n2020-01-03 06:00:00,60\n"
    )
    given_files(
        {
            "load/G/2019.csv": old_format_csv,
            "load/G/2020.csv": new_format_csv,
            "load/G/notes.csv": None,
        }
    )


def test_file_quality_checks(result):
    assert result(power.power_load_file_checks) == [
        ("load/G/2019.csv", 4, 8760, -8756, 32, 1, 1, True),
        ("load/G/2020.csv", 2, 8784, -8782, 17, 0, 0, True),
        ("load/G/notes.csv", 0, None, None, 0, 0, 0, True),
    ]


def test_hour_with_null_load_is_not_a_gap(result):
    assert result(power.power_load_gaps) == [
        ("G", datetime(2020, 1, 1, 1), datetime(2020, 1, 3, 6), 53)
    ]


def test_daily_means_include_days_without_data(result):
    assert result(power.power_load_daily_means, "load_date num_hours total") == [
        (date(2019, 12, 31), 1, 10),
        (date(2020, 1, 1), 2, 20),
        (date(2020, 1, 2), 0, None),
        (date(2020, 1, 3), 1, 60),
    ]


def test_year_overlay_pivots_load_by_year(result):
    assert result(
        power.power_load_year_overlay, "year_position total_2018 total_2019 total_2020"
    ) == [
        (1, None, None, 20),
        (1 + 1 / 24, None, None, None),
        (3.25, None, None, 60),
        (365 + 23 / 24, None, 10, None),
    ]


def test_summary_statistics(result):
    stats_by_column = {
        name: stats for name, *stats in result(power.power_load_statistics)
    }
    assert stats_by_column["total"] == pytest.approx(
        [3, 30, 700**0.5, 10, 60, 15, 20, 40]
    )
    assert stats_by_column["west"] == [0, *[None] * 7]
