import json
from datetime import date, datetime

import pytest

from recordmill.plans import feeds, maps, weather


def test_traffic_reprojection_and_yearly_volume(given_files, result):
    lines = [
        "1,2018,1,1,0,0,10,POINT (984250 0)",
        "1,2018,1,1,0,0,30,POINT EMPTY",
        "1,2018,1,1,0,15,50,",
    ]
    lines += ["1,2019,1,32,0,0,99,", "2,2020,2,29,23,45,7,"]
    given_files(
        {"traffic/a.csv": "\n".join(["SegmentID,Yr,M,D,HH,MM,Vol,WktGeom", *lines])}
    )
    counts = result(
        feeds.traffic_counts_reproject, "line_no count_time longitude latitude"
    )
    assert counts[0] == (
        2,
        datetime(2018, 1, 1),
        pytest.approx(-74),
        pytest.approx(40 + 1 / 6),
    )
    assert counts[1][2:] == (None, None) and counts[3][1] is None
    assert result(feeds.traffic_yearly_volume) == [
        (1, 2018, 2, 35),
        (1, 2019, 0, None),
        (1, 2020, 0, None),
        (2, 2018, 0, None),
        (2, 2019, 0, None),
        (2, 2020, 1, 7),
    ]


def test_foot_traffic_weekly_totals_and_top_places(given_files, result):
    weekly_csv = "placekey,date_range_start,raw_visit_counts,median_dwell\nb,2021-01-04,3,1\nb,2021-01-04,3,2\n"
    given_files({"visits/1.csv": weekly_csv + "a,2021-01-04,6,n/a\n,soon,6,\nc,,n/a,"})
    assert result(feeds.foot_traffic_weekly) == [
        (None, 6, None, 1, 6, None),
        (date(2021, 1, 4), 12, None, 2, 4, 1.5),
    ]
    top_places = result(
        feeds.foot_traffic_top_places, "place_rank placekey total_visits", top=3
    )
    assert top_places == [(1, "a", 6), (2, "b", 6), (3, None, 6)]


def test_listings_are_cast_and_cleaned(given_files, result):
    header = (
        "property_id,property_type,list_price,bedrooms,bathrooms,is_public_record\n"
    )
    given_files(
        {
            "listings/a.csv": header
            + "7.0,Co-Op,-1,1.5,-1,yes\n8,co-op,0,2.5,,False\nx9,Mobile,1,1,1,True"
        }
    )
    listings = result(feeds.listings_publish, header.replace(",", " "))
    assert listings == [
        (7, "Co-op", None, 1, -1, None),
        (8, "co-op", 0, 2.5, None, False),
    ]


def test_card_complaints_rank_companies_by_filtered_row_count(given_files, result):
    lines = [
        "2012-01-01,Credit CARD,b",
        "2012-03-31,card,b",
        "2012-01-09,card,a",
        "2012-01-09,card,Z",
    ]
    lines += ["2011-12-31,card,a", "2012-01-09,loan,a", *["2012-01-09,card,"] * 3]
    given_files(
        {"consumer/a.csv": "\n".join(["date_received,product,company", *lines])}
    )
    expected = [
        ("Z", date(2012, 1, 1), 1),
        ("b", date(2012, 1, 1), 1),
        ("b", date(2012, 3, 1), 1),
    ]
    assert result(feeds.card_complaints_monthly, top=2) == expected


def test_price_series_deduplicate_id_mappings(given_files, result):
    given_files(
        {
            "series_ids/a.csv": "VARIABLE,SERIES_ID\nu,PRICES_A\nu,PRICES_A\nv,PRICES_A\nw,PRICES_B"
        }
    )
    given_files(
        {
            "series/a.csv": "VARIABLE,DATE,VALUE\nu,2020-01-01,1\nv,2020-01-01,4\nw,2020-01-01,.\nw,2020-02-01,2"
        }
    )
    assert result(feeds.price_series_compare) == [
        (date(2020, 1, 1), 2.5, None),
        (date(2020, 2, 1), None, 2),
    ]


def test_month_grids_unpivot_to_monthly_rows(given_files, result):
    given_files(
        {"month_grids/a.txt": "1970 5\n 1980\t1,204  NA \n999 1\n1981" + " 0" * 13}
    )
    monthly_values = result(feeds.month_grids_unpivot, "month_start value")
    assert monthly_values[:2] == [(date(1980, 1, 1), 1204), (date(1980, 2, 1), None)]
    assert monthly_values[2:] == [(date(1981, month, 1), 0) for month in range(1, 13)]


def test_city_charts_flatten_nested_json_and_skip_malformed_files(given_files, result):
    cities = [
        {"name": "Quiet"},
        {
            "name": "Ève",
            "chart": [{"key": "9", "heading": {"title": "歌"}}, {"key": 9}],
        },
    ]
    chart_json = json.dumps(
        {"chart_date": "2020-02-30", "countries": [{"id": "Z", "cities": cities}]}
    )
    given_files({"charts/whole.json": chart_json, "charts/cut.json": chart_json[:-1]})
    entries = result(
        feeds.city_charts_flatten,
        "chart_rank chart_date city_name track_id song_title artist",
    )
    assert entries == [
        (1, None, "Ève", "9", "歌", None),
        (2, None, "Ève", None, None, None),
    ]


def test_buildings_compute_centroid_and_bounds_and_skip_non_polygons(
    given_files, result
):
    def make_square(min_x, size):
        return [
            [min_x, 0],
            [min_x + size, 0],
            [min_x + size, size],
            [min_x, size],
            [min_x, 0],
        ]

    geometries = [
        None,
        {"type": "Point"},
        {
            "type": "MultiPolygon",
            "coordinates": [[make_square(0, 2)], [make_square(5, 1)[::-1]]],
        },
    ]
    given_files(
        {
            "buildings/a.geojson": json.dumps(
                {"features": [{"geometry": geometry} for geometry in geometries]}
            )
        }
    )
    [(_, *building)] = result(maps.buildings_publish)
    assert building == pytest.approx([3, None, 2, 1.9, 0.9, 0, 0, 6, 2])


def test_daily_weather_keeps_first_unflagged_reading(given_files, result):
    given_files(
        {
            "daily_weather/b.csv": "S,20200101,TMAX,300,,,,\nS,20200102,SNOW,5,,,,\nS,20200103,PRCP,127,,,,"
        }
    )
    given_files(
        {
            "daily_weather/a.csv": "S,20200101,TMAX,999,,X,,\nS,20200101,TMAX,-56,T,,,\nS,20200101,PRCP,3,T,,,"
        }
    )
    assert result(weather.daily_weather_publish) == [
        ("S", date(2020, 1, 1), -5.6, None, 0, 21.9, None, 0),
        ("S", date(2020, 1, 3), None, None, 12.7, None, None, 0.5),
    ]
