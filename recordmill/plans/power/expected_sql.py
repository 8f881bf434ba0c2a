"""DuckDB reference queries for the electricity load jobs."""

from recordmill.plans.power.load import REGION_HEADERS, REGIONS, TIME_HEADERS
from recordmill.plans.sql_fragments import (
    summary_stats_sql,
    format_each,
    feed,
    number,
    timestamp,
)

_TIMESTAMP_FORMATS = ("%m/%d/%Y %H:%M", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f")
_PARSED_LINES = f"""(
    SELECT *, if(contains(written, ' 24:00'), if(plain::TIME = '00:00', plain + INTERVAL 1 DAY, NULL), plain) AS exact
    FROM (
        SELECT * REPLACE ({format_each(number("@") + " AS @", REGIONS)}),
            {timestamp("replace(replace(written, ' DST', ''), ' 24:00', ' 00:00')", *_TIMESTAMP_FORMATS)} AS plain
        FROM {feed("load", {"written": TIME_HEADERS} | REGION_HEADERS)}
    )
)"""

POWER_LOAD_PUBLISH = f"""
    SELECT string_split(file_path, '/')[:-2][2] AS grid,
        TIMESTAMP '2000-01-01' + to_hours(round_even(epoch(exact - TIMESTAMP '2000-01-01') / 3600, 0)::BIGINT)
            AS date_time,
        {format_each("@", REGIONS)}
    FROM {_PARSED_LINES} WHERE exact IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY grid, date_time ORDER BY exact, file_path, line_no) = 1
"""

POWER_LOAD_FILE_CHECKS = rf"""
    SELECT file_path, count(line_no) AS num_rows,
        24 * (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) AS expected_rows, num_rows - expected_rows AS row_diff,
        (9 * num_rows - sum(list_count([{format_each("@", REGIONS)}])))::BIGINT AS missing_values,
        num_rows - count(exact) AS unreadable_times, count(exact) - count(DISTINCT exact) AS duplicate_times,
        (row_diff BETWEEN -2 AND 2) IS NOT TRUE AS anomaly
    FROM (
        SELECT file_path, try_cast(regexp_extract(file_path, '/(\d\d\d\d)\.csv$', 1) AS INT) AS year
        FROM landed_files WHERE feed = 'load'
    ) LEFT JOIN {_PARSED_LINES} USING (file_path) GROUP BY file_path, year
"""

POWER_LOAD_GAPS = f"""
    SELECT grid, date_time, lead(date_time) OVER (PARTITION BY grid ORDER BY date_time) AS next_time,
        date_sub('hour', date_time, next_time) AS gap_hours
    FROM ({POWER_LOAD_PUBLISH}) QUALIFY gap_hours > 1
"""

POWER_LOAD_DAILY_MEANS = f"""
    WITH hours AS ({POWER_LOAD_PUBLISH}),
    days AS (
        SELECT grid, unnest(generate_series(min(date_time)::DATE, max(date_time)::DATE, INTERVAL 1 DAY))::DATE
            AS load_date
        FROM hours GROUP BY grid
    )
    SELECT days.*, count(date_time) AS num_hours, {format_each("avg(@) AS @", REGIONS)}
    FROM days LEFT JOIN hours ON days.grid IS NOT DISTINCT FROM hours.grid AND load_date = date_time::DATE GROUP BY ALL
"""

POWER_LOAD_YEAR_OVERLAY = f"""
    SELECT grid, dayofyear(date_time)::INT AS day_of_year, hour(date_time)::INT AS hour_of_day,
        day_of_year + hour_of_day / 24 AS year_position,
        {format_each("max(total) FILTER (year(date_time) = @) AS total_@", ["2018", "2019", "2020"])}
    FROM ({POWER_LOAD_PUBLISH}) WHERE year(date_time) BETWEEN 2018 AND 2020 GROUP BY ALL
"""

POWER_LOAD_STATISTICS = summary_stats_sql(f"({POWER_LOAD_PUBLISH})", REGIONS)
