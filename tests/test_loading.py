"""Test incremental loads: write modes, bad record thresholds and resuming. Malformed lines are synthetic."""

import gzip
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from recordmill.errors import DataQualityError, PartialRunError, TableNotEmptyError
from recordmill.plans import basketball, bonds, feeds, flights, weather
from recordmill.plans.bonds import ingest, refresh
from recordmill.plans.flights import loading
from recordmill.plans.weather import hourly
from recordmill.session import MAX_WRITERS_SETTING
from recordmill.sources.raw_tables import BOND_TRADES, GAME_PLAYS, LANDED_FILES
from tests.support import (
    add_rows,
    assert_same_rows,
    make_landed_rows,
    read_sample_rows,
    settings,
    read_data_files,
    to_sorted_tuples,
    write_files,
)


def make_trade(
    source_file, line_no, trade_date, control_number="1", version="1", price=100.0
):
    columns = [
        "source_file",
        "line_no",
        "trade_date",
        "rtrs_control_number",
        "version_number",
        "dollar_price",
    ]
    return dict(
        zip(columns, [source_file, line_no, trade_date, control_number, version, price])
    )


def make_trades(source_file, trade_dates, count):
    return [
        make_trade(
            source_file, n, trade_dates[n % len(trade_dates)], f"{source_file}{n}"
        )
        for n in range(count)
    ]


def test_yearly_extracts_use_canonical_columns_and_preserve_raw_values(
    spark, tmp_path, warehouse
):
    files = {
        "bond_trades/old.tsv.gz": "TRADE_DATE\tYIELD\tCUSIP\n2018/05/01\t1.500\t A \n1980/01/01\t2\tB\n\t3\tC\n2019\n",
        "bond_trades/new.tsv.gz": "cusip6\tcusip\ttrade_date\nx\tD\t2019-13-45\n",
    }
    summary_df = bonds.bond_trades_split_by_year(
        spark, write_files(tmp_path, files), warehouse
    )
    assert to_sorted_tuples(summary_df) == [
        ("new.tsv.gz", 2019, 1, 2, 2),
        ("old.tsv.gz", None, 2, 3, 4),
        ("old.tsv.gz", 2018, 1, 2, 2),
        ("old.tsv.gz", 2019, 1, 5, 5),
    ]
    extracted_rows = []
    for path, content in read_data_files(warehouse.location(ingest.EXTRACTS)).items():
        header, *lines = (
            line.split("\t") for line in gzip.decompress(content).decode().splitlines()
        )
        assert header == ingest.CANONICAL_COLUMNS and {
            len(fields) for fields in lines
        } == {24}
        extracted_rows += [
            (path.parent.name[-4:], *filter(None, fields)) for fields in lines
        ]
    assert sorted(extracted_rows) == [
        ("2018", " A ", "2018/05/01", "1.500"),
        ("2019", "2019"),
        ("2019", "D", "2019-13-45"),
    ]
    assert to_sorted_tuples(warehouse.read(ingest.EXTRA_COLUMNS)) == [
        ("new.tsv.gz", "cusip6")
    ]


def test_split_fails_if_no_row_has_a_valid_year(spark, tmp_path, warehouse):
    data_dir = add_rows(
        tmp_path,
        BOND_TRADES,
        [
            make_trade("a", 2, "2101-01-01"),
            make_trade("a", 3, None),
            make_trade("a", 4, "+2020"),
        ],
    )
    with pytest.raises(DataQualityError):
        bonds.bond_trades_split_by_year(spark, data_dir, warehouse)
    assert warehouse.location(ingest.EXTRACTS) is None


def test_large_batches_are_split_without_shuffle_or_sort(
    spark, tmp_path, warehouse, events
):
    count = 2 * ingest.MIN_LINES_PER_FILE
    malformed_trades = [
        make_trade("c", 2, " 2018", None, None, None),
        make_trade("c", 3, None),
        make_trade("c", 4, ""),
    ]
    add_rows(
        tmp_path, BOND_TRADES, make_trades("a", ["2018-01-02", "2019-01-02"], count)
    )
    data_dir = add_rows(
        tmp_path,
        BOND_TRADES,
        make_trades("b", ["2019/01/02"], count) + malformed_trades * 2,
    )
    assert to_sorted_tuples(
        bonds.bond_trades_split_by_year(spark, data_dir, warehouse)
    ) == [
        ("a", 2018, count // 2, 0, count - 2),
        ("a", 2019, count // 2, 1, count - 1),
        ("b", 2019, count, 0, count - 1),
        ("c", None, 4, 3, 4),
        ("c", 2018, 2, 2, 2),
    ]
    # Only the five summary rows are shuffled.
    assert events.shuffled_rows() == 5
    assert "Sort" not in events.plans()
    extracts_df = spark.read.options(**ingest.EXTRACT_CSV_OPTIONS).csv(
        warehouse.location(ingest.EXTRACTS)
    )
    assert extracts_df.columns == [*ingest.CANONICAL_COLUMNS, "trade_year"]
    assert to_sorted_tuples(
        extracts_df.groupBy("trade_year", "trade_date", "version_number").count()
    ) == [
        (2018, " 2018", None, 2),
        (2018, "2018-01-02", "1", count // 2),
        (2019, "2019-01-02", "1", count // 2),
        (2019, "2019/01/02", "1", count),
    ]


def test_small_batches_are_split_into_one_file_per_year(spark, tmp_path, warehouse):
    for source_file in "abcd":
        data_dir = add_rows(
            tmp_path,
            BOND_TRADES,
            make_trades(source_file, ["2018-01-02", "2019-01-02"], 10),
        )
    bonds.bond_trades_split_by_year(spark, data_dir, warehouse)
    assert len(read_data_files(warehouse.location(ingest.EXTRACTS))) == 2


def test_failed_export_restores_session_config(spark, warehouse):
    failing_df = spark.range(1).selectExpr(
        "2020 AS trade_year", "string(raise_error('lost')) AS cusip"
    )
    with settings(spark, {MAX_WRITERS_SETTING: 3}):
        with pytest.raises(PySparkException):
            ingest.export_extracts(warehouse, ingest.EXTRACTS, failing_df)
        assert spark.conf.get(MAX_WRITERS_SETTING) == "3"


def test_merge_preserves_existing_rows_and_writes_only_affected_partitions(
    spark, tmp_path, warehouse
):
    first_batch = [
        make_trade("a", 2, "2018-01-02"),
        make_trade("a", 3, "2019-01-02", version=None),
    ]
    bonds.bond_trades_merge_versions(
        spark, add_rows(tmp_path / "first", BOND_TRADES, first_batch), warehouse
    )
    files_before = read_data_files(warehouse.root.path)
    second_batch = [
        make_trade("b", 2, "2019/01/02", version="", price=1.0),
        make_trade("b", 3, "2019-01-02", version="2", price=2.0),
    ]
    data_dir = add_rows(tmp_path / "second", BOND_TRADES, second_batch)
    for _ in range(2):
        merged_df = bonds.bond_trades_merge_versions(spark, data_dir, warehouse)
        assert to_sorted_tuples(
            merged_df, "trade_year", "version_number", "dollar_price"
        ) == [
            (2018, "1", 100),
            (2019, "", 100),
            (2019, "2", 2),
        ]
    files_after = read_data_files(warehouse.root.path)
    assert files_before.items() <= files_after.items()
    assert {path.parent.name for path in files_after.keys() - files_before} == {
        "trade_year=2019"
    }


def test_typed_load_enforces_write_modes_and_max_bad_records(
    spark, tmp_path, warehouse
):
    tsv_text = "CUSIP\tTRADE_DATE\tTIME_OF_TRADE\tCOUPON\nA\t2018/05/01\t09:00:00.5\t5\textra\nB\nC\t\t\tfive\n"
    data_dir = write_files(tmp_path, {"bond_trades/2018.tsv.gz": tsv_text})
    expected = [
        ("A", date(2018, 5, 1), "09:00:00.500000", 5.0),
        ("B", None, None, None),
    ]

    def load(**options):
        loaded_df = bonds.bond_trades_load_typed(spark, data_dir, warehouse, **options)
        return to_sorted_tuples(
            loaded_df, "cusip", "trade_date", "time_of_trade", "coupon"
        )

    assert load(max_bad_records=1) == expected
    assert to_sorted_tuples(warehouse.read(ingest.BAD_RECORDS)) == [("2018.tsv.gz", 1)]
    with pytest.raises(TableNotEmptyError):
        load()
    with pytest.raises(ValueError, match="exclude each other"):
        load(overwrite=True, append=True)
    with pytest.raises(DataQualityError):
        load(overwrite=True, max_bad_records=0)
    assert load(append=True) == sorted(expected * 2)
    assert load(overwrite=True) == expected


def test_fare_load_is_idempotent_and_continues_past_rejected_files(
    spark, tmp_path, warehouse
):
    header = "ItinID,MktID,Year,Quarter,Passengers"
    files = {
        "fare_markets/2023_Q4.csv": f"{header},\n1,1,2023,4,2,\nbroken\n",
        "fare_markets/2024_Q1.csv": f"{header}\n2,2,2024,1,1\nbroken\n3,3,soon,1,1\n",
    }
    with pytest.raises(PartialRunError, match="2024_Q1"):
        flights.fare_markets_load(
            spark, write_files(tmp_path, files), warehouse, max_malformed=1
        )
    assert to_sorted_tuples(warehouse.read(loading.MARKETS), "itin_id") == [(1,)]

    data_dir = write_files(
        tmp_path,
        {"fare_markets/2024_Q1.csv": f"{header},OriginAirportID\n2,2,2024,1,1,77\n"},
    )
    for _ in range(2):
        summary_df = flights.fare_markets_load(
            spark, data_dir, warehouse, max_malformed=1
        )
        assert to_sorted_tuples(summary_df) == [
            ("2023_Q4.csv", 2023, 4, 1, 1, 20),
            ("2024_Q1.csv", 2024, 1, 1, 1, 10),
        ]
    markets_df = spark.table(warehouse.qualified("fare_markets"))
    assert to_sorted_tuples(markets_df, "itin_id", "origin_airport_id") == [
        (1, None),
        (2, 77),
    ]
    assert to_sorted_tuples(warehouse.read(loading.SUSPECT_FILES), "source_file") == [
        ("2023_Q4.csv",),
        ("2024_Q1.csv",),
    ]


def test_unparseable_values_do_not_drop_records(spark, tmp_path):
    trade_lines = "".join(
        f"{number}\t2020-01-02\t{'1MM+' if number else 5}\n" for number in range(2001)
    )
    files = {
        "bond_trades/2020.tsv": f"RTRS_CONTROL_NUMBER\tTRADE_DATE\tPAR_TRADED\n{trade_lines}",
        "fare_markets/2024_Q1.csv": "Origin,Dest,Passengers,MktFare\n"
        + "A,B,1,$100\n" * 500,
    }
    data_dir = write_files(tmp_path, files)
    assert to_sorted_tuples(
        bonds.bond_trades_merge_versions(spark, data_dir), "par_traded"
    ) == [(None,)] * 2000 + [(5,)]
    assert to_sorted_tuples(
        bonds.bond_load_report(spark, data_dir), "year_label", "num_rows"
    ) == [("2020", 2001), ("total", 2001)]
    assert to_sorted_tuples(
        flights.fare_file_checks(spark, data_dir), "num_rows", "empty_columns"
    ) == [(500, "mkt_fare")]


def test_quoted_multiline_field_loads_as_one_trade(spark, tmp_path):
    tsv_text = 'CUSIP\tSECURITY_DESCRIPTION\tTRADE_DATE\nA\t"WATER\n5"\t2020-01-02\nB\tROADS\t2020-01-03\n'
    loaded_df = bonds.bond_trades_load_typed(
        spark, write_files(tmp_path, {"bond_trades/2020.tsv.gz": tsv_text})
    )
    assert to_sorted_tuples(
        loaded_df, "cusip", "security_description", "trade_date"
    ) == [
        ("A", "WATER\n5", date(2020, 1, 2)),
        ("B", "ROADS", date(2020, 1, 3)),
    ]


def test_every_rejected_fare_file_is_reported(spark, tmp_path, warehouse):
    file_names = [f"{year}_Q1.csv" for year in range(2000, 2025)]
    data_dir = write_files(
        tmp_path,
        {f"fare_markets/{name}": "ItinID,MktID\nbroken\n" for name in file_names},
    )
    with pytest.raises(PartialRunError, match="25 fare files"):
        flights.fare_markets_load(spark, data_dir, warehouse, max_malformed=0)
    assert to_sorted_tuples(warehouse.read(loading.MALFORMED_FILES)) == [
        (name, 1, True) for name in file_names
    ]


def test_merge_writes_one_file_per_year_regardless_of_shuffle_partitions(
    spark, tmp_path, warehouse
):
    data_dir = add_rows(
        tmp_path,
        BOND_TRADES,
        [make_trade("a", n, f"{2018 + n % 4}-01-02", str(n)) for n in range(999)],
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 24,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        bonds.bond_trades_merge_versions(spark, data_dir, warehouse)
    assert len(read_data_files(warehouse.root.path)) == 4


def test_large_merge_avoids_extra_shuffle_before_write(
    spark, tmp_path, warehouse, events
):
    num_partitions = 2
    count = 4 * ingest.MIN_LINES_PER_FILE
    missing_key_trades = [
        make_trade("b", 2, "2018", None, None, 1.0),
        make_trade("b", 3, " 2018/01/02", "", "", 2.0),
        make_trade("b", 4, None),
    ]
    duplicate_trades = [
        make_trade("c", n, "2018-01-02", "a0", price=3.0) for n in range(count // 4)
    ]
    first_batch = [
        *make_trades("a", ["2018-01-02", "2019-01-02"], count),
        *missing_key_trades,
        *missing_key_trades,
        *duplicate_trades,
    ]
    second_batch = make_trades("d", ["2020-01-02"], count)
    large_input_conf = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }

    def merge(rows):
        data_dir = add_rows(tmp_path / str(len(rows)), BOND_TRADES, rows)
        shuffled_before = events.shuffled_rows()
        with settings(spark, large_input_conf):
            return (
                bonds.bond_trades_merge_versions(spark, data_dir, warehouse),
                events.shuffled_rows() - shuffled_before,
            )

    merged_df, num_shuffled = merge(first_batch)
    # One shuffled row per version, including the empty-key version, plus one for the row count.
    assert num_shuffled == count + 2
    assert to_sorted_tuples(
        merged_df.filter("dollar_price != 100"), *ingest.VERSION_KEY, "dollar_price"
    ) == [(2018, "", "", 1)]
    assert len(read_data_files(warehouse.root.path)) == 2 * num_partitions

    # A later batch needs one more shuffle to compare it with the existing table.
    _, num_shuffled = merge(second_batch)
    assert num_shuffled < 2.1 * count
    assert len(read_data_files(warehouse.root.path)) == 3 * num_partitions

    # A large batch with few new rows adds only one file.
    merged_df, _ = merge(second_batch + make_trades("e", ["2020-01-02"], 50))
    assert merged_df.count() == 2 * count + 51
    assert len(read_data_files(warehouse.root.path)) == 3 * num_partitions + 1


def test_merge_without_valid_rows_leaves_table_empty(spark, tmp_path, warehouse):
    for rows in ([], [make_trade("a", 2, None), make_trade("a", 3, "")]):
        assert (
            to_sorted_tuples(
                bonds.bond_trades_merge_versions(
                    spark, add_rows(tmp_path, BOND_TRADES, rows), warehouse
                )
            )
            == []
        )


def test_incremental_refresh_matches_full_refresh(spark, tmp_path, warehouse):
    edge_case_cusips = [
        "tab\t",
        '"',
        "two\nlines",
        "two\r\nlines",
        "\r",
        " padded ",
        "back\\",
        "#",
        "",
    ]
    first_batch = [
        make_trade("a", n, "2019/12/31", str(n)) | {"cusip": cusip}
        for n, cusip in enumerate(edge_case_cusips)
    ]
    active_bond_fields = {
        "cusip": "BUSY",
        "trade_type_indicator": "D",
        "yield_pct": 0.1 + 0.2,
    }
    second_batch = [
        make_trade("b", n, f"2020-01-{n % 11 + 1:02d}", str(n)) | active_bond_fields
        for n in range(101)
    ]
    second_batch += [
        make_trade("b", 200, "2019-01-01", "0"),
        make_trade("b", 201, "2020-13-01", "0", "2", None),
        make_trade("b", 202, "x"),
    ]
    bonds.bond_market_refresh(
        spark, add_rows(tmp_path, BOND_TRADES, first_batch), warehouse
    )
    data_dir = add_rows(tmp_path, BOND_TRADES, second_batch)
    for destination in (warehouse, warehouse, None):
        assert to_sorted_tuples(
            bonds.bond_market_refresh(spark, data_dir, destination)
        ) == [
            (None, 111, 1, 10, 9, 1, date(2019, 12, 31), date(2020, 1, 11)),
            (2019, 9, 0, 9, 8, 0, date(2019, 12, 31), date(2019, 12, 31)),
            (2020, 102, 1, 1, 1, 1, date(2020, 1, 1), date(2020, 1, 11)),
        ]
    assert len(read_data_files(warehouse.location(refresh.MERGED_EXTRACTS))) == 2
    statistics_df = spark.table(warehouse.qualified("bond_statistics"))
    assert to_sorted_tuples(statistics_df, "cusip") == sorted(
        zip([*edge_case_cusips[:-1], "BUSY"])
    )
    assert (
        spark.table(warehouse.qualified(ingest.TYPED_TRADES))
        .filter("yield_pct = 0.1D + 0.2D")
        .count()
        == 101
    )
    with pytest.raises(DataQualityError):
        bonds.bond_market_refresh(
            spark, add_rows(tmp_path / "undated", BOND_TRADES, second_batch[-1:])
        )


def test_large_refresh_shuffles_trades_only_for_merge_and_clustering(
    spark, tmp_path, events
):
    count = 2 * ingest.MIN_LINES_PER_FILE
    data_dir = add_rows(
        tmp_path,
        BOND_TRADES,
        [row | {"cusip": 'a\t"b"\nc'} for row in make_trades("a", ["2020"], count)],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        report = to_sorted_tuples(
            bonds.bond_market_refresh(spark, data_dir), "trade_year", "num_trades"
        )
    assert report == [(None, count), (2020, count)]
    assert events.shuffled_rows() < 2.1 * count


def test_market_report_shuffles_each_bond_day_twice_regardless_of_skew(
    spark, tmp_path, events
):
    uniform_trades = [
        make_trade("a", n, f"2020-01-{n % 20 + 1:02d}") | {"cusip": str(n // 20)}
        for n in range(1000)
    ]
    skewed_trades = [
        make_trade("b", n, "2020-01-02") | {"cusip": "0"} for n in range(4000)
    ]
    report_df = refresh.build_market_report(
        BOND_TRADES.read(
            spark, add_rows(tmp_path, BOND_TRADES, uniform_trades + skewed_trades)
        )
    )
    assert to_sorted_tuples(report_df, "trade_year", "num_trades", "num_bonds") == [
        (None, 5000, 50),
        (2020, 5000, 50),
    ]
    assert events.shuffled_rows() < 2.1 * len(uniform_trades)
    assert events.largest_task_input() <= len(uniform_trades)


def test_trading_days_are_deduplicated_across_date_formats(spark, tmp_path):
    date_formats = ["2020-01-{:02d}", "2020/01/{:02d}", " 2020-01-{:02d} "]
    ten_days = [
        date_format.format(day) for date_format in date_formats for day in range(1, 11)
    ] * 4
    dates_by_cusip = {
        "TEN": [*ten_days, "2020-02-30", "2020"],
        "ELEVEN": [*ten_days, "2019-12-31"],
        None: ["2021-01-04", None],
    }
    rows = [
        make_trade(str(cusip), n, day, f"{cusip} {n}", None)
        | {"cusip": cusip, "trade_type_indicator": "D"}
        for cusip, days in dates_by_cusip.items()
        for n, day in enumerate(days)
    ]
    assert to_sorted_tuples(
        bonds.bond_market_refresh(spark, add_rows(tmp_path, BOND_TRADES, rows * 2))
    ) == [
        (None, 244, 0, 244, 2, 1, date(2019, 12, 31), date(2020, 1, 10)),
        (2019, 1, 0, 1, 1, 0, date(2019, 12, 31), date(2019, 12, 31)),
        (2020, 242, 0, 242, 2, 0, date(2020, 1, 1), date(2020, 1, 10)),
        (2021, 1, 0, 1, 0, 0, None, None),
    ]


def test_flight_file_load_is_idempotent(spark, tmp_path, warehouse):
    header = "FL_DATE,ORIGIN,CRS_DEP_TIME,CANCELLED,DIVERTED,CRS_ELAPSED_TIME\n"
    initial_files = {
        "airport_zones/z.csv": "iata_code,iana_tz\nLAX,America/Los_Angeles",
        "ontime/empty.csv": header,
    }
    initial_files["ontime/b.csv"] = header + "2018-01-05,LAX,2330,1.00,0,90.00\n" * 2
    flights.flights_publish(
        spark,
        add_rows(tmp_path, LANDED_FILES, make_landed_rows(initial_files)),
        warehouse,
    )
    data_dir = add_rows(
        tmp_path,
        LANDED_FILES,
        make_landed_rows({"ontime/a.csv": header + "soon,XXX,0100,2,1,long\ncut"}),
    )
    columns = [
        "line_no",
        "flight_date",
        "sched_dep",
        "is_cancelled",
        "is_diverted",
        "sched_minutes",
    ]
    for _ in range(2):
        assert to_sorted_tuples(
            flights.flights_publish(spark, data_dir, warehouse), *columns
        ) == [
            (2, None, None, None, True, None),
            *(
                (
                    line_no,
                    date(2018, 1, 5),
                    datetime(2018, 1, 6, 7, 30),
                    True,
                    False,
                    90,
                )
                for line_no in (2, 3)
            ),
        ]


def make_weather_csv(*reports):
    lines = (f"S,{time},FM-15,{celsius}\n" for time, celsius in reports)
    return "STATION,DATE,REPORT_TYPE,HourlyDryBulbTemperature\n" + "".join(lines)


def test_weather_stages_run_by_year_and_ingested_files_are_immutable(
    spark, tmp_path, warehouse
):
    files = {
        "weather_reports/S_2020.csv": make_weather_csv(("2020-07-01T12:00:00", 30)),
        "weather_reports/S_2021.csv": make_weather_csv(("2021-01-01T12:00:00", -5)),
    }
    data_dir = write_files(tmp_path, files)

    def run_extract(**options):
        return [
            row[0]
            for row in to_sorted_tuples(
                weather.hourly_weather_extract(spark, data_dir, warehouse, **options),
                "temp_c",
            )
        ]

    assert run_extract(stages=["hold"], years=[2020]) == []
    assert to_sorted_tuples(warehouse.read(hourly.RAW_REPORTS), "line") == [
        ("S,2020-07-01T12:00:00,FM-15,30",)
    ]
    assert run_extract(stages=["extract"]) == [30]
    late_files = {
        name: make_weather_csv((f"2020-07-0{day}T12:00:00", 20))
        for day, name in enumerate(["S_2020.csv", "late.csv"], 1)
    }
    write_files(tmp_path / "weather_reports", late_files)
    local_df = weather.hourly_weather_local_view(spark, data_dir, warehouse)
    assert to_sorted_tuples(local_df, "obs_time_local", "temp_f") == [
        (datetime(2020, 7, 1, 13), 86),
        (datetime(2020, 7, 2, 13), 68),
        (datetime(2021, 1, 1, 12), 23),
    ]
    assert {"temp_c", "temp_f"} <= set(
        spark.table(warehouse.qualified(hourly.LOCAL_VIEW)).columns
    )


def test_weather_partition_failure_is_raised_after_other_years_complete(
    spark, tmp_path, warehouse, monkeypatch
):
    csv_text = make_weather_csv(
        ("2020-07-01T12:00:00", 30), ("2021-01-01T12:00:00", -5)
    )
    original_replace_partition = warehouse.replace_partition

    def write_unless_2020(table, year, df):
        if year == 2020:
            raise OSError("disk full")
        original_replace_partition(table, year, df)

    monkeypatch.setattr(warehouse, "replace_partition", write_unless_2020)
    with pytest.raises(PartialRunError, match="2020"):
        weather.hourly_weather_extract(
            spark, write_files(tmp_path, {"weather_reports/S.csv": csv_text}), warehouse
        )
    assert to_sorted_tuples(
        spark.table(warehouse.qualified("hourly_weather")), "obs_year", "temp_c"
    ) == [(2021, -5)]


def test_foot_traffic_converts_only_new_files(spark, tmp_path, warehouse):
    feeds.foot_traffic_convert(
        spark,
        add_rows(
            tmp_path, LANDED_FILES, make_landed_rows({"visits/w1/a.csv": "placekey\np"})
        ),
        warehouse,
    )
    data_dir = add_rows(
        tmp_path,
        LANDED_FILES,
        make_landed_rows({"visits/w2/a.csv": "postal_code,placekey\n007,q"}),
    )
    converted_df = feeds.foot_traffic_convert(spark, data_dir, warehouse)
    assert to_sorted_tuples(converted_df, "placekey", "postal_code") == [
        ("p", None),
        ("q", "007"),
    ]


def test_stored_games_are_skipped_and_stored_events_reused(spark, tmp_path, warehouse):
    plays = read_sample_rows(GAME_PLAYS)
    first_game_id = plays[0]["game_id"]
    data_dir = add_rows(
        tmp_path,
        GAME_PLAYS,
        [play for play in plays if play["game_id"] == first_game_id],
    )
    for job in (basketball.game_lead_time, basketball.game_scoring_events):
        job(spark, data_dir, warehouse)
    add_rows(
        tmp_path,
        GAME_PLAYS,
        [play for play in plays if play["game_id"] != first_game_id],
    )
    assert_same_rows(
        basketball.game_lead_time(spark, data_dir, warehouse),
        basketball.game_lead_time(spark, data_dir),
    )
    assert set(
        to_sorted_tuples(
            basketball.game_scoring_events(spark, data_dir, warehouse), "game_id"
        )
    ) == {(first_game_id,)}
    assert (
        len(
            set(
                to_sorted_tuples(
                    basketball.game_scoring_events(
                        spark, data_dir, warehouse, refresh=True
                    ),
                    "game_id",
                )
            )
        )
        > 1
    )
