import json
from datetime import date, datetime

import pytest

from recordmill import streaming
from recordmill.plans import crowdwork
from recordmill.sources.raw_tables import TASK_BATCHES, TASK_OBSERVATIONS
from tests.support import rows_of

FIRST = datetime(2014, 5, 1, 22, 30)
SECOND = datetime(2014, 5, 1, 22, 45)
THIRD = datetime(2014, 5, 2, 0, 15)
FINAL_OBSERVATION_TIME = datetime(2014, 5, 2, 1)


@pytest.fixture
def market(given):
    """Add sample task data: in the second crawl, batch a has a null count and b is duplicated; c has no TASK_BATCHES row."""
    observations = [
        ("a", FIRST, 10),
        ("a", SECOND, None),
        ("a", THIRD, 4),
        ("b", FIRST, 2),
        ("b", SECOND, 3),
    ]
    observations += [("b", SECOND, 10), ("c", FINAL_OBSERVATION_TIME, 1)]
    given(
        TASK_OBSERVATIONS,
        rows_of("group_id observation_time hits_available", *observations),
    )
    batches = [
        ("a", "R2", "Same", 5),
        ("b", "R1", "Same", -100),
        ("unseen", "R3", "Other", 9),
    ]
    given(
        TASK_BATCHES,
        rows_of("group_id requester_id requester_name reward_cents", *batches),
    )


def test_backlog_is_time_weighted(market, result):
    assert result(crowdwork.task_market_backlog) == [
        (datetime(2014, 5, 1, 22), 1800, 0, 16, 2),
        (datetime(2014, 5, 1, 23), 3600, 0, 20, 2),
        (datetime(2014, 5, 2, 0), 3600, 1, 8, 1.25),
        (FINAL_OBSERVATION_TIME, 0, 1, None, None),
    ]


def test_availability_and_flows(market, result):
    assert result(crowdwork.task_market_daily_availability) == [
        (FIRST.date(), 2, 11, 1.5),
        (FINAL_OBSERVATION_TIME.date(), 2, 2.5, 1),
    ]
    assert result(crowdwork.task_intraday_flow) == [
        (0, 1, 0, 6),
        (1, 1, 1, 0),
        (22, 1, 20, 0),
    ]
    assert result(crowdwork.task_batch_timeline, "hits_diff", group_ids=["a"]) == [
        (-6,),
        (10,),
    ]
    assert result(crowdwork.task_busiest_batches, observations_above=1, top=1) == [
        ("a", 3, 10)
    ]


def test_streaming_hourly_flow_and_diffs(market, result):
    assert [row[1:] for row in result(streaming.stream_task_hourly_flow)] == [
        (20, 0, 2, 3),
        (0, 6, 0, 1),
        (1, 0, 1, 1),
    ]
    diffs = result(
        streaming.stream_task_diffs, "group_id seconds_since_previous hits_diff"
    )
    assert diffs == [
        ("a", None, 10),
        ("a", 6300, -6),
        ("b", None, 2),
        ("b", 900, 8),
        ("c", None, 1),
    ]


def test_top_requesters_group_by_name_and_snapshots_by_id(market, result):
    assert result(crowdwork.task_top_requesters) == [("Same", 20, 2, 50)]
    assert result(crowdwork.task_requester_snapshots) == [
        (date(2014, 5, day), *snapshot)
        for day in (1, 2)
        for snapshot in (("R1", "Same", 1, 10, 0, 1), ("R2", "Same", 2, 10, 50, 1))
    ]


def test_batch_attributes(given, result):
    raw_json = json.dumps(
        {
            "properties": {
                "locale": {"stringValue": " us"},
                "maxAssignments": {"integerValue": "3"},
            }
        }
    )
    batches = [
        ("a", 0, ["x", None, "x", ""], "", raw_json, "Old", FIRST),
        ("b", 25, ["X", "y"], None, raw_json[:-1]),
    ]
    batches += [
        ("c", 101, None, None, None, "New", THIRD),
        ("d", -100, [], None, None, None, FINAL_OBSERVATION_TIME),
    ]
    columns = (
        "group_id reward_cents keywords content_html raw_json requester_name first_seen"
    )
    given(TASK_BATCHES, rows_of(columns, *batches, requester_id="R", first_seen=SECOND))
    assert result(crowdwork.task_top_keywords, top=2) == [("X", 1), ("x", 2)]
    assert result(crowdwork.task_reward_buckets) == [
        ("(0.05, 0.25]", 2, 1),
        ("0 (free)", 1, 1),
        ("> 1.00", 3, 1),
    ]
    assert result(
        crowdwork.task_requester_directory, "requester_id requester_name"
    ) == [("R", "New")]
    assert result(crowdwork.task_raw_fields) == [
        ("a", " us", 3, True, "x, x, "),
        ("b", None, None, False, "X, y"),
        ("c", None, None, False, None),
        ("d", None, None, False, ""),
    ]
