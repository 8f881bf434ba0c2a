"""DuckDB batch queries that define the expected final output of each streaming job."""

from recordmill.plans.basketball.expected_sql import GAME_CTES
from recordmill.plans.crowdwork.expected_sql import CHANGES
from recordmill.plans.sql_fragments import (
    documents,
    format_each,
    json_integer,
    json_items,
    json_text,
)
from recordmill.plans.weather.expected_sql import HOURLY_REPORTS

_STATUS = ["num_bikes_available", "num_docks_available", "is_renting"]

STREAM_STATION_SNAPSHOTS = f"""
    SELECT file_path, entry_no, {json_text("entry", "station_id")} AS station_id,
        {format_each(json_integer("entry", "@", "INT") + " AS @", _STATUS)},
        {json_integer("entry", "last_reported", "BIGINT")} AS last_reported,
        last_updated, last_updated::DATE AS last_updated_date
    FROM (
        SELECT file_path, make_timestamp(1000000 * {json_integer("doc", "last_updated", "BIGINT")}) AS last_updated,
            {json_items("doc", "data.stations", "entry")}
        FROM {documents("station_status")}
    ) WHERE year(last_updated) BETWEEN 1 AND 9999
"""

STATION_LATEST_DAY = f"""
    SELECT * EXCLUDE (is_renting, last_reported) FROM ({STREAM_STATION_SNAPSHOTS})
    QUALIFY last_updated_date = max(last_updated_date) OVER ()
"""

STREAM_STATION_LATEST_STATE = f"""
    SELECT station_id, last_updated, {format_each("@", _STATUS)} FROM ({STREAM_STATION_SNAPSHOTS}) WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY last_updated DESC, file_path DESC, entry_no DESC) = 1
"""

STREAM_STATION_HOURLY = f"""
    SELECT station_id, date_trunc('hour', last_updated) AS hour_start,
        count(*) FILTER (NOT late) AS on_time_entries, count(*) FILTER (late) AS late_entries,
        {format_each("@(num_bikes_available) FILTER (NOT late) AS @_bikes", ["avg", "min", "max"])}
    FROM (
        SELECT *, landed_at > last_updated + INTERVAL 600 SECOND AS late
        FROM ({STREAM_STATION_SNAPSHOTS}) JOIN landed_files USING (file_path)
    ) WHERE station_id IS NOT NULL GROUP BY ALL
"""

STREAM_TASK_DIFFS = f"SELECT * EXCLUDE (hits_arrived, hits_completed) FROM {CHANGES}"

STREAM_TASK_HOURLY_FLOW = f"""
    SELECT date_trunc('hour', observation_time) AS hour_start,
        {format_each("sum(@)::BIGINT AS @", ["hits_arrived", "hits_completed"])},
        count(*) FILTER (seconds_since_previous IS NULL) AS groups_arrived, count(*) AS num_observations
    FROM {CHANGES} GROUP BY hour_start
"""

STREAM_SLIDING_SCORES = f"""
    WITH {GAME_CTES}
    SELECT game_id, (10 * (floor(elapsed / 10) - back))::INT AS window_start,
        {format_each("sum(@)::BIGINT AS @", ["home_points", "away_points"])},
        sum(home_points - away_points)::BIGINT AS net_points
    FROM events, range(12) slides(back) WHERE window_start >= 0 GROUP BY ALL
"""

# Assumes all reports arrive in one micro-batch; otherwise deduplication keeps the record from the earlier batch.
STREAM_WEATHER_DEDUPE = f"""
    SELECT station, obs_time_lst, report_type, dry_bulb_temperature, source_file, line_no FROM {HOURLY_REPORTS}
"""
