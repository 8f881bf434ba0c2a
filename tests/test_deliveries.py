"""Check that datasets read from raw source files match the same data read from Parquet."""

import csv
import io
import json
import random
from collections import defaultdict

import pytest

from recordmill.jobs import JOBS
from recordmill.plans import (
    audits,
    bikes,
    collisions,
    feeds,
    inspections,
    power,
    weather,
)
from recordmill.plans.bikes import trips
from recordmill.plans.inspections.rules import ACTION_LABELS
from recordmill.plans.sql_fragments import SHAPES
from recordmill.sources import raw_tables
from recordmill.sources.delimited import read_lines, with_line_numbers
from recordmill.sources.folders import Folder
from recordmill.sources.landed import open_landed
from tests.support import (
    add_rows,
    to_arrow_table,
    assert_same_rows,
    make_landed_rows,
    run_sql,
    read_sample_rows,
    sample_data_dir,
    settings,
    to_sorted_tuples,
    write_files,
)
from tests.test_expected_sql import EXPECTED_SQL


def to_delimited_text(rows, headers, separator=","):
    """Serialize rows as delimited text, using `headers` as a {column: header} mapping."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(
        [headers.values(), *([row.get(name) for name in headers] for row in rows)]
    )
    return buffer.getvalue()


def publisher_headers(dataset):
    names = [name for name in dataset.columns if name not in ("source_file", "line_no")]
    return {
        name: dataset.aliases.get(name, name).upper().replace("_", " ")
        for name in names
    }


@pytest.mark.parametrize(
    "dataset",
    [raw_tables.COLLISIONS, raw_tables.COMPLAINTS, raw_tables.TASK_OBSERVATIONS],
    ids=lambda d: d.name,
)
def test_reads_csv_with_single_header(spark, tmp_path, dataset):
    rows = [
        {name: value for name, value in row.items() if value != ""}
        for row in read_sample_rows(dataset)
    ]
    rows[0][next(iter(dataset.columns))] = 'two\n"lines"'
    headers = dict(reversed(publisher_headers(dataset).items())) | {
        "extra": "Extra.Column"
    }
    data_dir = write_files(
        tmp_path, {f"{dataset.name}/export.csv": to_delimited_text(rows, headers)}
    )
    assert_same_rows(dataset.read(spark, data_dir), to_arrow_table(dataset, rows))


@pytest.mark.parametrize(
    "dataset",
    [
        raw_tables.BOND_TRADES,
        raw_tables.BIKE_TRIPS,
        raw_tables.WEATHER_REPORTS,
        raw_tables.FARE_MARKETS,
    ],
    ids=lambda dataset: dataset.name,
)
def test_reads_files_with_schema_drift(spark, tmp_path, dataset):
    rows_by_file = defaultdict(list)
    for row in read_sample_rows(dataset):
        file_rows = rows_by_file[row["source_file"]]
        file_rows.append(
            {name: value for name, value in row.items() if value != ""}
            | {"line_no": len(file_rows) + 2}
        )
    old_headers = publisher_headers(dataset)
    new_headers = {"extra": "cusip6"} | {
        name: header.lower().replace(" ", "_")
        for name, header in reversed(old_headers.items())
    }
    files = {
        f"{dataset.name}/{name}": to_delimited_text(
            rows, new_headers if i % 2 else old_headers, "\t" if ".tsv" in name else ","
        )
        for i, (name, rows) in enumerate(rows_by_file.items())
    }
    delivery = dataset.receive(spark, write_files(tmp_path, files))
    expected = to_arrow_table(dataset, sum(rows_by_file.values(), []))
    assert_same_rows(delivery.rows.select(*dataset.columns), expected)
    assert to_sorted_tuples(delivery.extra_columns) == sorted(
        (name, "cusip6") for name in list(rows_by_file)[1::2]
    )
    assert delivery.malformed.isEmpty()


def test_reads_json_lines(spark, tmp_path):
    rows = read_sample_rows(raw_tables.TASK_BATCHES)
    text = "\n".join(json.dumps(row, default=lambda ts: ts.isoformat()) for row in rows)
    data_dir = write_files(tmp_path, {"task_batches/crawl.json": text})
    assert_same_rows(
        raw_tables.TASK_BATCHES.read(spark, data_dir),
        to_arrow_table(raw_tables.TASK_BATCHES, rows),
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in box",
        {"a+b 1%.csv": "\n".join(f"line {n}" for n in range(1, 3001))},
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines, splits = read_lines(Folder(spark, input_dir), [input_dir])
    assert splits.count() > 5
    numbered_lines = to_sorted_tuples(
        with_line_numbers(lines, splits), "line_no", "line", "header", "source_file"
    )
    assert numbered_lines == [
        (n, f"line {n}", "line 1", "a+b 1%.csv") for n in range(1, 3001)
    ]


@pytest.mark.parametrize("name", ["all.csv", "all.tsv.gz"])
def test_quoted_multiline_records_are_parsed_across_file_splits(spark, tmp_path, name):
    rng = random.Random(1)
    headers = {
        name: name for name in ("cusip", "security_description", "version_number")
    }
    rows = [
        {name: "".join(rng.choices('aaaa,\t"\n', k=3)) for name in headers}
        for _ in range(2000)
    ]
    data_dir = write_files(
        tmp_path,
        {
            f"bond_trades/{name}": to_delimited_text(
                rows, headers, "\t" if ".tsv" in name else ","
            )
        },
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        delivery = raw_tables.BOND_TRADES.receive(spark, data_dir)
    assert to_sorted_tuples(delivery.sound_rows, *headers) == sorted(
        tuple(row.values()) for row in rows
    )


def test_unbalanced_quotes_do_not_drop_records(spark, tmp_path):
    # The malformed lines are synthetic.
    text = 'cusip\tsecurity_description\nA\tpipe 5"\nB\t"cut\nC\t5" pipe\nD\t"two\nlines"\nE\t"cut too\nF\n'
    delivery = raw_tables.BOND_TRADES.receive(
        spark, write_files(tmp_path, {"bond_trades/a.tsv": text})
    )
    assert to_sorted_tuples(delivery.rows, "cusip", "line_no") == list(
        zip("ABCDEF", (2, 3, 4, 5, 7, 8))
    )
    assert to_sorted_tuples(delivery.sound_rows, "cusip") == list(
        zip("ACDF")
    ) and to_sorted_tuples(delivery.malformed) == [("a.tsv", 2)]


def test_large_uncompressed_file_is_scanned_once_and_parsed_in_parallel(
    spark, tmp_path, events
):
    rows = read_sample_rows(raw_tables.COLLISIONS, "sf0.01")
    data_dir = write_files(
        tmp_path,
        {
            "collisions/export.csv": to_delimited_text(
                rows, publisher_headers(raw_tables.COLLISIONS)
            )
        },
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, small_partition_conf):
        collisions_df = raw_tables.COLLISIONS.read(spark, data_dir)
    assert (
        collisions_df.count() == len(rows)
        and collisions_df.selectExpr("spark_partition_id()").distinct().count() > 3
    )
    assert events.rows_from("FileScan text") == len(rows) + 1


def write_landing_folder(tmp_path, files):
    return write_files(
        tmp_path / "in box",
        {f"landed_files/{path}": text or "" for path, text in files.items()},
    )


@pytest.mark.parametrize(
    "name",
    [
        "buildings_publish",
        "city_charts_flatten",
        "flights_publish",
        "landed_bad_line_audit",
        "landed_header_drift",
        "landed_name_collisions",
        "month_grids_unpivot",
        "power_load_file_checks",
    ],
)
def test_landing_folder_results_match_landing_table(spark, tmp_path, name):
    files = {
        row["file_path"]: row["file_text"]
        for row in read_sample_rows(raw_tables.LANDED_FILES)
    }
    expected = run_sql(EXPECTED_SQL[name], sample_data_dir("sf0.001"))
    assert_same_rows(JOBS[name](spark, write_landing_folder(tmp_path, files)), expected)


def test_empty_landed_files_are_listed(spark, tmp_path):
    data_dir = write_landing_folder(
        tmp_path, {"load/A/2020.csv": "TOTAL\n1\n", "load/B+1 %/2020.csv": ""}
    )
    paths = ("load/A/2020.csv", "load/B+1 %/2020.csv")
    assert to_sorted_tuples(
        audits.landed_bad_line_audit(spark, data_dir), "file_path", "good_lines"
    ) == list(zip(paths, (1, 0)))
    assert to_sorted_tuples(
        power.power_load_file_checks(spark, data_dir), "file_path", "num_rows"
    ) == list(zip(paths, (1, 0)))
    assert to_sorted_tuples(audits.landed_name_collisions(spark, data_dir)) == [
        ("2020.csv", 2, *paths)
    ]


def test_feed_loads_gzipped_files_and_skips_other_feeds_and_ingested_files(
    spark, tmp_path, warehouse, events
):
    files = {
        "visits/a.csv": "placekey\np",
        "visits/b.csv.gz": "placekey\nq",
        "ontime/c.csv": "ORIGIN\n" * 100,
    }
    converted_df = feeds.foot_traffic_convert(
        spark, write_landing_folder(tmp_path, files), warehouse
    )
    assert to_sorted_tuples(converted_df, "placekey") == list(zip("pq"))
    data_dir = write_landing_folder(
        tmp_path, {"visits/week [2]/a.tsv.gz": "city\tplacekey\nx\tr"}
    )
    for _ in range(2):
        assert to_sorted_tuples(
            feeds.foot_traffic_convert(spark, data_dir, warehouse), "placekey"
        ) == list(zip("pqr"))
    assert events.rows_from("FileScan text") == 6


def test_feeds_resolve_columns_by_name_and_skip_lines_with_wrong_field_count(
    spark, tmp_path
):
    files = {
        "f/1.csv": 'b,"a",a\r\n"x, ""y""",,9\r\n\r\n1,2\r\n"",5 "in",\r\n',
        "f/2.tsv": "other\ta\nq,r\ts\n\t\t",
        "f/3.csv": None,
        "f/4.txt": "a\n1",
        "g/1.csv": "a\n1",
    }
    expected = [
        ("f/1.csv", 2, None, 'x, "y"'),
        ("f/1.csv", 5, '5 "in"', None),
        ("f/2.tsv", 2, "s", None),
    ]
    for data_dir in (
        add_rows(tmp_path / "table", raw_tables.LANDED_FILES, make_landed_rows(files)),
        write_landing_folder(tmp_path, files),
    ):
        assert (
            to_sorted_tuples(open_landed(spark, data_dir, "f").records(["a", "b"]))
            == expected
        )
        assert open_landed(spark, data_dir, "absent").records(["a"]).isEmpty()


def test_missing_dataset_raises_for_batch_and_streaming_reads(spark, tmp_path):
    for read_fn in (raw_tables.GAME_PLAYS.read, raw_tables.GAME_PLAYS.stream):
        with pytest.raises(FileNotFoundError, match="game_plays"):
            read_fn(spark, str(tmp_path))


def test_daily_weather_keeps_first_line_of_gzipped_file(spark, tmp_path):
    data_dir = write_files(
        tmp_path,
        {
            "landed_files/daily_weather/2017.csv.gz": "A,20170101,TMAX,-5,,,7,0700\nshort,line\n"
        },
    )
    loaded_rows = to_sorted_tuples(
        weather.daily_weather_load(spark, data_dir),
        "file_path",
        "line_no",
        "value",
        "m_flag",
        "obs_time",
    )
    assert loaded_rows == [("daily_weather/2017.csv.gz", 1, -5, None, "0700")]


def test_unifying_trip_schemas_reports_extra_columns_and_failed_conversions(
    spark, tmp_path, warehouse
):
    files = {
        "bike_trips/old.csv": "Trip Duration,Start Time,Bike ID,Birth Year\n61.0,3/4/2017 7:05:00,72.0,\\N\nlong,,,\n",
        "bike_trips/new.csv": "ride_id,started_at,battery\nR1,2021-02-01 00:00:01,80\n",
    }
    unified_df = bikes.bike_trips_unify(
        spark, write_files(tmp_path, files), warehouse
    ).dropna(subset="start_time")
    assert to_sorted_tuples(unified_df, "ride_id", "trip_duration", "bike_id") == [
        (None, 61, "72"),
        ("R1", None, None),
    ]
    assert to_sorted_tuples(warehouse.read(trips.EXTRA_COLUMNS)) == [
        ("new.csv", "battery")
    ]
    failure_counts = (
        spark.table(warehouse.qualified(trips.FAILED_CONVERSIONS)).first().asDict()
    )
    assert {name: count for name, count in failure_counts.items() if count} == {
        "rows_read": 3,
        "trip_duration": 1,
    }


def test_raw_inspection_actions_are_mapped_to_short_labels(spark, tmp_path):
    descriptions_by_label = {
        label: description for description, label in ACTION_LABELS.items()
    }
    rows = [
        row | {"action_taken": descriptions_by_label.get(row["action_taken"])}
        for row in read_sample_rows(raw_tables.INSPECTIONS)
    ]
    raw_dir = write_files(
        tmp_path,
        {
            "inspections/log.csv": to_delimited_text(
                rows, publisher_headers(raw_tables.INSPECTIONS)
            )
        },
    )
    assert_same_rows(
        *(
            inspections.inspection_assertions(spark, data_dir)
            for data_dir in (raw_dir, sample_data_dir("sf0.001"))
        )
    )


def test_collisions_publish_from_raw_files_matches_parquet(spark, tmp_path):
    features_by_layer = defaultdict(list)
    for shape in run_sql(
        f"FROM {SHAPES} ORDER BY shape_id", sample_data_dir("sf0.001")
    ).to_pylist():
        properties = {
            "modzcta": shape["geo_code"],
            "ntaname": shape["shape_name"],
            "boroname": shape["boro_name"],
        }
        geometry = {"type": "MultiPolygon", "coordinates": shape["polygons"]}
        features_by_layer[shape["layer"]].append(
            {"properties": properties, "geometry": geometry}
        )
    files = {
        f"map_shapes/{layer}/all.geojson": json.dumps({"features": features})
        for layer, features in features_by_layer.items()
    }
    dataset = raw_tables.COLLISIONS
    files["collisions/export.csv"] = to_delimited_text(
        read_sample_rows(dataset), publisher_headers(dataset)
    )
    data_dirs = (write_files(tmp_path, files), sample_data_dir("sf0.001"))
    assert_same_rows(
        *(collisions.collisions_publish(spark, data_dir) for data_dir in data_dirs)
    )
