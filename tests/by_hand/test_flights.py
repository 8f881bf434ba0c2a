from recordmill.plans import flights
from recordmill.sources.raw_tables import FARE_MARKETS
from tests.support import rows_of


def test_file_quality_checks(given, result):
    defaults = {
        "origin": "A",
        "dest": "B",
        "passengers": 1.0,
        "mkt_fare": 9.0,
        "survey_year": 2024,
        "survey_quarter": 1,
    }
    given(
        FARE_MARKETS,
        rows_of(
            "source_file", *[("2024_Q1.csv",)] * 10_000, ("fares.csv",), **defaults
        ),
    )
    invalid_rows = [
        ("2024_Q2.csv", 2, -1.0, None, None),
        ("2024_Q2.csv", None, 1.0, None, None),
    ]
    given(
        FARE_MARKETS,
        rows_of(
            "source_file survey_quarter passengers dest mkt_fare",
            *invalid_rows,
            **defaults,
        ),
    )
    assert result(flights.fare_file_checks) == [
        ("2024_Q1.csv", 10_000, "ok", "", False, False, 0, True),
        ("2024_Q2.csv", 2, "low", "dest,mkt_fare", False, True, 1, False),
        ("fares.csv", 1, "low", "", True, True, 0, False),
    ]


def test_ticket_prices_weight_by_all_passengers_and_drop_low_volume_or_outlier_markets(
    given, result
):
    tickets = [
        ("AA", 10.0, 200.0, 100.0),
        ("AA", 10.0, 305.0, 0.0),
        ("AA", 20.0, None, 51.5),
        ("99", 99.0, 99.0, 9.0),
    ]
    tickets += [
        ("thin", 20.0, 100.0, 9.0),
        ("cheap", 21.0, 50.4, 9.0),
        ("dear", 21.0, 4999.5, 9.0),
    ]
    given(
        FARE_MARKETS,
        rows_of("tk_carrier passengers mkt_fare mkt_distance", *tickets, origin="A"),
    )
    assert result(flights.route_ticket_prices) == [("A", None, "AA", 126, 0.5, 40, 51)]


def test_route_and_airport_aggregates(given, result):
    tickets = [
        ("A", "B", "X", 6000.0, 0.0),
        ("A", "B", "--", 4000.5, 100.25),
        ("A", None, None, 10_000.5, None),
    ]
    tickets += [("B", "A", "X", 10_000.0, 7.0), (None, "A", "X", None, 7.0)]
    given(
        FARE_MARKETS,
        rows_of(
            "origin dest tk_carrier passengers mkt_fare", *tickets, survey_year=2024
        ),
    )
    given(
        FARE_MARKETS,
        [{"origin": "B", "origin_state": "S", "dest": "A", "passengers": 1e6}],
    )
    assert result(flights.fare_top_routes, top=3) == [
        (2024, 1, "A", "B", 100_005, 50.13, 2),
        (2024, 2, "A", None, 100_005, None, 1),
        (2024, 3, "B", "A", 100_000, 7, 1),
    ]
    assert result(flights.route_concentration) == [
        (2024, 1, "A", None, 0, 100_005, None),
        (2024, 2, "A", "B", 2, 100_005, 50_003),
    ]
    assert result(flights.airport_quarter_trends) == [
        ("A", 2024, None, 1, 200_010, 50.13),
        ("B", None, None, 1, 1e7, None),
        ("B", 2024, None, 1, 100_000, 7),
    ]
    assert result(flights.airport_directory, "airport state") == [
        (None, None),
        ("A", None),
        ("B", None),
        ("B", "S"),
    ]
