"""Test that streaming jobs match their batch results despite out-of-order data, restarts and failures."""

import json
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from recordmill import streaming
from recordmill.sources.raw_tables import (
    GAME_PLAYS,
    LANDED_FILES,
    TASK_OBSERVATIONS,
    WEATHER_REPORTS,
)
from recordmill.streaming import expected_sql, stations
from recordmill.streaming.running import UpsertTable
from tests.event_log import EventLog
from tests.support import (
    add_rows,
    assert_same_rows,
    make_landed_rows,
    run_sql,
    read_sample_rows,
    to_sorted_tuples,
    write_files,
)

SOURCES = {
    "stream_station_snapshots": LANDED_FILES,
    "stream_station_latest_state": LANDED_FILES,
    "stream_station_hourly": LANDED_FILES,
    "stream_task_diffs": TASK_OBSERVATIONS,
    "stream_task_hourly_flow": TASK_OBSERVATIONS,
    "stream_sliding_scores": GAME_PLAYS,
}


def make_shuffled_batches(dataset):
    rng, rows = random.Random(6), read_sample_rows(dataset)
    if dataset is GAME_PLAYS:
        rows += rng.sample(rows, 200)
    if dataset is TASK_OBSERVATIONS:
        rows += [
            row | {"hits_available": rng.choice([None, 0, 10**4])}
            for row in rng.sample(rows, 200)
        ]
    rng.shuffle(rows)
    return [rows[offset::3] for offset in range(3)]


def make_poll(name, event_time, bike_counts, delay=0):
    entries = [
        {"station_id": "1", "num_bikes_available": count} for count in bike_counts
    ]
    payload = json.dumps(
        {
            "last_updated": int(event_time.replace(tzinfo=UTC).timestamp()),
            "data": {"stations": entries},
        }
    )
    return make_landed_rows(
        {f"station_status/{name}.json": payload}, event_time + timedelta(seconds=delay)
    )


@pytest.mark.parametrize("name", SOURCES)
def test_out_of_order_stream_matches_batch_after_restart_and_crash(
    spark, tmp_path, warehouse, monkeypatch, name
):
    job = getattr(streaming, name)
    dataset = SOURCES[name]
    first_batch, *remaining_batches = make_shuffled_batches(dataset)
    data_dir = add_rows(tmp_path / "data", dataset, first_batch)
    job(spark, data_dir, warehouse)
    for rows in remaining_batches:
        add_rows(tmp_path / "data", dataset, rows)

    def fail_before_commit(*_, **__):
        raise OSError(
            "lost after the table was written, before the batch was committed"
        )

    if name != "stream_station_snapshots":
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                warehouse,
                "define_view" if name == "stream_station_hourly" else "define_loads",
                fail_before_commit,
            )
            job(spark, data_dir, warehouse, files_per_batch=1)
    assert_same_rows(
        job(spark, data_dir, warehouse, files_per_batch=1),
        run_sql(getattr(expected_sql, name.upper()), data_dir),
    )


def test_weather_report_resent_years_later_is_deduplicated(spark, tmp_path, warehouse):
    def ingest(source_file, *obs_times):
        base_report = {
            "station": "S",
            "report_type": " FM-15",
            "source_file": source_file,
        }
        rows = [
            base_report | {"obs_date": obs_time, "line_no": i}
            for i, obs_time in enumerate(obs_times)
        ]
        deduped_df = streaming.stream_weather_dedupe(
            spark, add_rows(tmp_path / "data", WEATHER_REPORTS, rows), warehouse
        )
        return [
            (obs_time.year, file)
            for obs_time, file in to_sorted_tuples(
                deduped_df, "obs_time_lst", "source_file"
            )
        ]

    old_time = "2011-03-13T02:30:00"
    new_time = "2021-03-14T02:30:00"
    assert ingest("z", old_time, old_time, new_time) == [(2011, "z"), (2021, "z")]
    assert ingest("y", "never") == [(2011, "z"), (2021, "z")]
    assert ingest("a", old_time, "2001-01-01T00:00:00") == [
        (2001, "a"),
        (2011, "z"),
        (2021, "z"),
    ]


def test_late_polls_are_routed_to_late_table_and_still_counted(
    spark, tmp_path, warehouse
):
    noon = datetime(2021, 3, 1, 12)
    one_year = timedelta(365)

    def ingest(files):
        data_dir = add_rows(tmp_path / "data", LANDED_FILES, files)
        return to_sorted_tuples(
            streaming.stream_station_hourly(spark, data_dir, warehouse)
        )[0]

    polls = (
        make_poll("a", noon, [2, 4], delay=600)
        + make_poll("b", noon, [99], delay=601)
        + make_poll("c", noon + one_year, [1])
    )
    assert ingest(polls) == ("1", noon, 2, 1, 3, 2, 4)
    polls = make_poll("d", noon, [50], delay=one_year.total_seconds()) + make_poll(
        "e", noon, [9, None]
    )
    assert ingest(polls) == ("1", noon, 4, 2, 5, 2, 9)
    assert to_sorted_tuples(
        warehouse.read(stations.LATE_ENTRIES), "num_bikes_available"
    ) == [(50,), (99,)]
    assert to_sorted_tuples(
        spark.table(warehouse.qualified(stations.HOURLY_TABLE)), "avg_bikes"
    ) == [(1,), (5,)]


def test_latest_state_keeps_newest_poll_and_breaks_ties_by_last_file_and_entry(
    spark, tmp_path, warehouse
):
    def ingest(files):
        data_dir = add_rows(tmp_path / "data", LANDED_FILES, files)
        return to_sorted_tuples(
            streaming.stream_station_latest_state(spark, data_dir, warehouse),
            "num_bikes_available",
        )

    noon = datetime(2021, 3, 1, 12)
    assert ingest(
        make_poll("a", noon, [1, 2, 3]) + make_poll("b", noon, [4, None])
    ) == [(None,)]
    assert ingest(make_poll("c", noon - timedelta(1), [5])) == [(None,)]


def polls_of(day, batch):
    return make_poll(f"p{batch}", datetime(2021, 1, 1) + timedelta(day), [batch])


def reports_of(day, batch):
    base_report = {
        "obs_date": f"2021-01-{day + 1:02d}T10:00:00",
        "report_type": "FM-15",
        "source_file": str(batch),
    }
    return [base_report | {"station": str(i), "line_no": i} for i in range(10)]


def plays_of(day, batch):
    base_play = {
        "game_id": f"G{day}",
        "period_no": 1,
        "clock": "PT05M00.00S",
        "score_away": "0",
    }
    return [base_play | {"action_number": batch, "score_home": str(batch + 1)}]


@pytest.mark.parametrize(
    ("name", "dataset", "rows_of"),
    [
        ("stream_station_hourly", LANDED_FILES, polls_of),
        ("stream_weather_dedupe", WEATHER_REPORTS, reports_of),
        ("stream_sliding_scores", GAME_PLAYS, plays_of),
    ],
    ids=["stations", "weather", "scores"],
)
def test_rows_scanned_for_late_data_do_not_grow_with_history(
    spark, tmp_path, warehouse, name, dataset, rows_of
):
    def ingest_and_count_scanned_rows(*batches):
        for rows in batches:
            data_dir = add_rows(tmp_path / "data", dataset, rows)
        events = EventLog(spark)
        getattr(streaming, name)(spark, data_dir, warehouse, files_per_batch=1)
        return events.rows_from("FileScan parquet.*ware house")

    ingest_and_count_scanned_rows(rows_of(0, 0), rows_of(1, 1))
    baseline_rows_scanned = ingest_and_count_scanned_rows(rows_of(0, 2) + rows_of(2, 3))
    expected_rows_reread = 3 if dataset is GAME_PLAYS else 0
    assert (
        ingest_and_count_scanned_rows(*(rows_of(day, day + 1) for day in range(3, 6)))
        == expected_rows_reread
    )
    assert (
        ingest_and_count_scanned_rows(rows_of(1, 9) + rows_of(8, 10))
        == baseline_rows_scanned
        > 0
    )
    assert not (
        warehouse.root / "stream_progress" / stations.HOURLY_TABLE / "state"
    ).exists()


def test_late_observation_scans_only_its_own_and_next_observed_day(
    spark, tmp_path, warehouse
):
    def ingest(*observations):
        columns = ("group_id", "observation_time", "hits_available")
        rows = [
            dict(zip(columns, ("G", datetime(2021, 1, 1) + timedelta(day), hits)))
            for day, hits in observations
        ]
        events = EventLog(spark)
        diffs_df = streaming.stream_task_diffs(
            spark, add_rows(tmp_path / "data", TASK_OBSERVATIONS, rows), warehouse
        )
        rows_scanned = events.rows_from("FileScan parquet.*task_diffs_log")
        return rows_scanned, [
            diff
            for _, diff in to_sorted_tuples(diffs_df, "observation_time", "hits_diff")
        ]

    assert ingest((0, 9), (3, 8), (4, 7), (5, 6), (6, 5), (400, 4)) == (
        0,
        [9, -1, -1, -1, -1, -1],
    )
    assert ingest((400.5, 3)) == (0, [9, -1, -1, -1, -1, -1, -1])
    assert ingest((0.5, 20)) == (2, [9, 11, -12, -1, -1, -1, -1, -1])
    assert ingest((-1, 1), (100, 50), (400.5, 30)) == (
        4,
        [1, 8, 11, -12, -1, -1, -1, 45, -46, 26],
    )
    assert ingest((401, 0)) == (0, [1, 8, 11, -12, -1, -1, -1, 45, -46, 26, -30])


def test_polls_stream_from_landing_folder(spark, tmp_path, warehouse):
    for day in (1, 2):
        [file] = make_poll(f"p{day}", datetime(2021, 3, day, 23, 59), [day])
        data_dir = write_files(
            tmp_path / "data", {f"landed_files/{file['file_path']}": file["file_text"]}
        )
        latest_df = streaming.station_latest_day(spark, data_dir, warehouse)
        assert to_sorted_tuples(latest_df, "file_path", "num_bikes_available") == [
            (file["file_path"], day)
        ]


def test_upsert_table_handles_compaction_and_replayed_batches(spark, warehouse):
    table = UpsertTable(
        warehouse, "counts", "Counts.", ["key"], "key int, value int", compact_after=2
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(
            spark.createDataFrame([(batch_id, 0), (9, batch_id)], table.schema),
            batch_id,
        )
    assert to_sorted_tuples(table.current()) == [(0, 0), (1, 0), (2, 0), (3, 0), (9, 3)]
    assert to_sorted_tuples(table.current(before_batch=3)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (9, 2),
    ]
    assert table.revisions().count() == 6
