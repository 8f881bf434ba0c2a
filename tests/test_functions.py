from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from recordmill.functions import cleaning, clock, parsing
from recordmill.functions.documents import parse_json_document
from recordmill.functions.expressions import round_half_away_from_zero, sql_text
from recordmill.functions.projection import (
    LONG_ISLAND_STATE_PLANE,
    LambertConformalConic,
)
from tests.support import evaluate


def assert_cases(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, list(cases), data_type))) == cases
    )


def test_to_number_parses_only_finite_decimals(spark):
    valid_cases = {" 1.5 ": 1.5, "+.5": 0.5, "5.": 5.0, "-2E3": -2000.0, "1e-400": 0.0}
    invalid_inputs = [
        None,
        "",
        "nan",
        "Infinity",
        "1e400",
        "1,204",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        "1 2",
        ".",
        "٣",
    ]
    assert_cases(
        spark, parsing.to_number("value"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_to_integer_returns_null_for_overflow_and_non_integers(spark):
    cases = {
        " +7 ": 7,
        "007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "7.0": None,
        "1e2": None,
        "-": None,
    }
    assert_cases(spark, parsing.to_integer("value", "int"), cases)


def test_to_date_requires_exact_format_and_valid_date(spark):
    valid_cases = {
        " 02/29/2020 ": date(2020, 2, 29),
        "20200301": date(2020, 3, 1),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid_inputs = [
        "02/29/2021",
        "2/9/2020",
        "02/29/20",
        "2020-02-29",
        "01/01/0000",
        "02/29/2020 1",
    ]
    assert_cases(
        spark,
        parsing.to_date("value", "MM/dd/yyyy", "yyyyMMdd"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_to_timestamp_preserves_local_time_in_dst_gap(spark):
    cases = {
        "2021-03-14 02:30:00.25": datetime(2021, 3, 14, 2, 30, 0, 250000),
        "3/4/2021 7:05:00": datetime(2021, 3, 4, 7, 5),
        "2021-03-14 24:00:00": None,
        "2021-03-14 02:30:00.1234567": None,
        "2021-03-14 02:30:00Z": None,
    }
    assert_cases(
        spark,
        parsing.to_timestamp("value", "yyyy-MM-dd HH:mm:ss[.f]", "M/d/yyyy H:mm:ss"),
        cases,
    )


def test_to_month_resolves_century_of_two_digit_years(spark):
    assert_cases(
        spark,
        parsing.to_month("value"),
        {"Jan-80": date(1980, 1, 1), "Dec-04": date(2004, 12, 1), "Foo-80": None},
    )


def test_to_type_rejects_unsupported_types(spark):
    with pytest.raises(ValueError, match="binary"):
        parsing.to_type("value", "binary")


def test_compose_rules_applies_rules_in_order():
    rules = [(["a"], "b"), (["b"], "c"), (["d"], "a"), (["a"], "e"), (["f"], "b")]
    assert cleaning.compose_rules(rules) == {"a": "c", "b": "c", "d": "e", "f": "b"}


def test_string_cleaning_functions(spark):
    assert_cases(
        spark,
        cleaning.zero_pad("value", 5),
        {"501": "00501", "123456": "123456", "": "00000", None: None},
    )
    assert_cases(
        spark,
        cleaning.strip_decimal_suffix("value"),
        {"72.0": "72", "3675.10": "3675.10", "1.0.0": "1.0"},
    )
    assert_cases(
        spark, cleaning.recode("value", {"a": "b"}), {"a": "b", "A": "A", None: None}
    )
    assert_cases(
        spark,
        cleaning.nullify_tokens("value", "NULL"),
        {"NULL": None, "null": "null", None: None},
    )


def test_parse_weather_measurement_handles_flags_and_trace_values(spark):
    cases = {"12.3s": None, " 16.09V ": 16.09, "VRB": None, "1VV": None, "-0.6": -0.6}
    assert_cases(
        spark, cleaning.parse_weather_measurement("value"), cases | {"T": None}
    )
    assert_cases(
        spark,
        cleaning.parse_weather_measurement("value", trace=0.0),
        cases | {" T ": 0.0},
    )


def test_round_to_hour_rounds_half_to_even(spark):
    cases = {
        datetime(2021, 3, 14, 1, 30): datetime(2021, 3, 14, 2),
        datetime(2021, 3, 14, 2, 30): datetime(2021, 3, 14, 2),
        datetime(2021, 3, 14, 2, 30, 0, 1): datetime(2021, 3, 14, 3),
        datetime(1969, 12, 31, 23, 30): datetime(1970, 1, 1),
        datetime(2015, 1, 1, 0, 59, 59, 997000): datetime(2015, 1, 1, 1),
    }
    assert_cases(spark, clock.round_to_hour("value"), cases, "timestamp_ntz")


def test_local_to_utc_treats_ambiguous_and_nonexistent_times_as_standard_time(spark):
    new_york_cases = {
        datetime(2018, 11, 4, 0, 30): datetime(2018, 11, 4, 4, 30),
        datetime(2018, 11, 4, 1, 30): datetime(2018, 11, 4, 6, 30),
        datetime(2018, 3, 11, 2, 30): datetime(2018, 3, 11, 7, 30),
        datetime(2018, 3, 11, 3, 30): datetime(2018, 3, 11, 7, 30),
    }
    assert_cases(
        spark,
        clock.local_to_utc("value", lit("America/New_York")),
        new_york_cases,
        "timestamp_ntz",
    )
    sydney_cases = {datetime(2018, 4, 1, 2, 30): datetime(2018, 3, 31, 16, 30)}
    assert_cases(
        spark,
        clock.local_to_utc("value", lit("Australia/Sydney")),
        sydney_cases,
        "timestamp_ntz",
    )
    assert_cases(
        spark,
        clock.is_time_zone(spark, "value"),
        {"Asia/Tokyo": True, "Mars/Base": False, "asia/tokyo": False},
    )


def test_parse_json_document_returns_null_for_type_mismatches_and_malformed_json(spark):
    # The malformed documents are synthetic.
    cases = {
        '{"id": "a", "counts": [1, "2", 2.5, 4294967296]}': {
            "id": "a",
            "counts": [1, None, None, None],
        },
        '{"id": 7, "counts": {}}': {"id": None, "counts": None},
        '{"ID": "a"}': {"id": None, "counts": None},
        '{"id": 7, "counts": [1], "counts": [2]}': {"id": None, "counts": [2]},
        **dict.fromkeys(
            [
                '{"id": "a"}],"x":[1',
                '{"id": "a"}],"body":[{}, {"id": "b"}',
                '{"id": "a"}, {}]}',
                "null",
            ]
        ),
        **dict.fromkeys(
            [
                '{"id": "a"',
                '{"id": "a"} x',
                '{"id": "a"}]}',
                '{"id": "a"}, {}',
                "[]",
                "",
                None,
            ]
        ),
    }
    assert_cases(
        spark, parse_json_document("value", "id string, counts array<int>"), cases
    )


def test_projection_matches_published_example(spark):
    # Snyder (1987), appendix A, on the Clarke 1866 ellipsoid.
    projection = LambertConformalConic(
        6378206.4, 294.9786982, (33, 45), 23, -96, 0, 0, 1
    )
    point = (
        spark.range(1)
        .select(*projection.to_degrees(lit(1894410.9), lit(1564649.5)))
        .first()
    )
    assert tuple(point) == pytest.approx((-75, 35), abs=1e-6)
    origin = (
        spark.range(1)
        .select(*LONG_ISLAND_STATE_PLANE.to_degrees(lit(984250.0), lit(0.0)))
        .first()
    )
    assert tuple(origin) == pytest.approx((-74, 40 + 10 / 60), abs=1e-9)


def test_round_half_away_from_zero_tolerates_floating_point_error(spark):
    assert_cases(
        spark,
        round_half_away_from_zero(col("value"), 2),
        {100.00499999999998: 100.01, -0.125: -0.13, 100.0049: 100.0},
        "double",
    )


def test_sql_text_round_trips_special_characters(spark):
    text = 'it\'s a \\d+ "quote"\n; -- ${spark.app.name}'
    assert spark.sql(f"SELECT {sql_text(text)}").first()[0] == text
