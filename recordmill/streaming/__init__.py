"""Structured Streaming jobs for continuously arriving feeds.

Each job processes all available data and returns its output table. Rerun it on the same warehouse to resume from
its checkpoint, or pass a trigger interval as `every` to keep it running. Results do not depend on arrival order.
"""

from recordmill.streaming.scores import stream_sliding_scores
from recordmill.streaming.stations import (
    station_latest_day,
    stream_station_hourly,
    stream_station_latest_state,
    stream_station_snapshots,
)
from recordmill.streaming.tasks import stream_task_diffs, stream_task_hourly_flow
from recordmill.streaming.weather import stream_weather_dedupe

__all__ = [
    "station_latest_day",
    "stream_sliding_scores",
    "stream_station_hourly",
    "stream_station_latest_state",
    "stream_station_snapshots",
    "stream_task_diffs",
    "stream_task_hourly_flow",
    "stream_weather_dedupe",
]
