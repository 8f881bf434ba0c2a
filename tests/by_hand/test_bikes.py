from datetime import date, datetime

from recordmill.plans import bikes
from recordmill.plans.bikes import rentals
from recordmill.plans.bikes.ridership import CITY_STATION
from recordmill.sources.raw_tables import BIKE_TRIPS, WEATHER_REPORTS
from tests.support import add_lineage, rows_of, to_sorted_tuples

REPORT_COLUMNS = "obs_date report_type dry_bulb_temperature present_weather_type wet_bulb_temperature"


def reports(*rows):
    return add_lineage(rows_of(REPORT_COLUMNS, *rows, station=CITY_STATION))


def test_model_usage_derives_model_from_bike_id(given, result):
    trips = [
        ("9999.0", "10.0"),
        ("9999", "20"),
        ("10000", "x"),
        ("J9X", None),
        ("39000", "5"),
        ("NULL", "5"),
    ]
    given(BIKE_TRIPS, rows_of("bikeid tripduration", *trips))
    expected = [
        ("gen1_3speed", 2, 1, 15),
        ("gen2_3speed", 2, 2, None),
        ("unknown", 1, 1, 5),
    ]
    assert result(bikes.bike_model_usage) == expected


def test_weather_join_uses_local_time_and_keeps_unmatched_trips(given, result):
    trips = [
        ("early", "2020-10-30 07:00:00"),
        ("undated", "soon"),
        *[("twice", "2020-10-30 09:30:00")] * 2,
    ]
    given(BIKE_TRIPS, rows_of("ride_id started_at", *trips))
    given(
        WEATHER_REPORTS,
        reports(
            ("2020-10-30T08:10:00", "FM-15", "5"), ("2020-10-30T08:51:00", "FM-15", "6")
        ),
    )
    assert result(
        bikes.bike_trips_with_weather, "ride_id report_age_seconds temp_c"
    ) == [
        ("early", None, None),
        *[("twice", 1200, 5)] * 2,
        ("undated", None, None),
    ]
    hourly_ridership = result(
        bikes.hourly_ridership_weather, "local_hour num_trips temp_c"
    )
    assert hourly_ridership == [
        (datetime(2020, 10, 30, 7), 1, None),
        (datetime(2020, 10, 30, 9), 2, 6),
    ]


def test_rentals_include_zero_trip_hours_and_calendar_attributes(
    given, result, warehouse
):
    trips = [
        ("2020-11-26 22:10:00", "Customer", None),
        ("2020-11-27 01:00:00", "subscriber", "member"),
    ]
    given(BIKE_TRIPS, rows_of("starttime usertype member_casual", *trips))
    night_reports = [
        ("2020-11-26T22:51:00", "FM-15", "4", None),
        ("2020-11-26T23:51:00", "FM-15", "0", "FG -SN"),
    ]
    given(
        WEATHER_REPORTS,
        reports(*night_reports, ("2020-11-27T01:51:00", "FM-15", "0", "-RA BR")),
    )
    assert result(bikes.bike_demand_by_conditions) == [
        (3, False, True, None, 0, 1, 0, 0, 0, 0),
        (3, False, True, 3, 1, 1, 1, 1, 0, 1),
        (3, True, False, 1, 22, 1, 1, 0, 1, 1),
        (3, True, False, 4, 23, 1, 0, 0, 0, 0),
    ]
    assert result(bikes.bike_rentals_publish, "num_trips", warehouse=warehouse) == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]
    assert to_sorted_tuples(
        warehouse.read(rentals.DAILY_RENTALS), "weekday", "temp_c", "weather_class"
    ) == [(3, 2, 4), (4, 0, 3)]


def test_exposure_weights_latest_report_per_hour_by_trip_count(given, result):
    given(
        BIKE_TRIPS,
        rows_of(
            "starttime",
            ("2020-12-01 08:59:00",),
            *[("2021-02-01 17:00:00",)] * 3,
            ("soon",),
        ),
    )
    first_day = [
        ("03:00", "FM-15", "-9", "RA", "-9"),
        ("08:51", "FM-15", "9", None),
        ("08:51", "FM-16", "2", "DZ"),
    ]
    first_day += [
        ("12:00", "FM-15", "30", None, "1"),
        ("17:59", "FM-15", "6", None, "4"),
    ]
    rows = [(f"2021-01-04T{time}:00", *values) for time, *values in first_day]
    given(WEATHER_REPORTS, reports(*rows, ("2021-01-05T03:00:00", "FM-15", "1")))
    assert result(bikes.riding_weather_exposure) == [
        (CITY_STATION, date(2021, 1, 4), 4, 5, 0.25, 3, 2.5),
        (CITY_STATION, date(2021, 1, 5), 1, None, None, None, None),
    ]
