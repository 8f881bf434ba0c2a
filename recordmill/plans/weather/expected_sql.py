"""DuckDB reference queries for the weather jobs."""

from recordmill.plans.sql_fragments import (
    FIELDS,
    date,
    format_each,
    parse_integer,
    number,
    round_half_up,
    timestamp,
)
from recordmill.plans.weather.hourly import MEASURES

HOURLY_REPORTS = f"""(
    SELECT * FROM (
        SELECT * REPLACE (trim(report_type, ' ') AS report_type),
            {timestamp("obs_date", "%Y-%m-%dT%H:%M:%S")} AS obs_time_lst
        FROM weather_reports
    )
    WHERE report_type IN ('FM-15', 'FM-16') AND obs_time_lst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, obs_time_lst, report_type ORDER BY source_file, line_no) = 1
)"""


def _measure(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    trace_value = "0" if column == "precipitation" else "NULL"
    variable_clause = f"WHEN {trimmed} LIKE '%V' THEN {number(trimmed + '[:-2]')}"
    return f"CASE WHEN {trimmed} = 'T' THEN {trace_value} {variable_clause} ELSE {number(trimmed)} END"


HOURLY_WEATHER_EXTRACT = f"""
    SELECT station, obs_time_lst, report_type,
        {", ".join(f"{_measure(column)} AS {name}" for name, column in MEASURES.items())},
        nullif(trim(sky_conditions, ' '), '') AS sky_conditions,
        nullif(trim(present_weather_type, ' '), '') AS present_weather, source_file
    FROM {HOURLY_REPORTS}
"""

HOURLY_WEATHER_LOCAL_VIEW = f"""
    SELECT station, obs_time_lst, report_type, obs_time_lst + INTERVAL 5 HOUR AS obs_time_utc,
        timezone('America/New_York', timezone('UTC', obs_time_utc)) AS obs_time_local,
        obs_time_local::DATE AS date_local, hour(obs_time_local)::INT AS hour_local,
        {format_each(round_half_up("@_c * 1.8 + 32", 1) + " AS @_f", ["temp", "dewpoint", "wetbulb"])},
        {round_half_up("precip_mm / 25.4", 3)} AS prcp_inches,
        {round_half_up("wind_speed_ms * 2.23694", 1)} AS wind_mph, {round_half_up("wind_gust_ms * 2.23694", 1)} AS wind_gust_mph,
        {round_half_up("visibility_km / 1.609344", 1)} AS visibility_miles,
        regexp_matches(codes, 'RA|DZ')::INT AS is_raining, regexp_matches(codes, 'SN|SG|PL|GS')::INT AS is_snowing,
        contains(codes, 'FG')::INT AS is_foggy, contains(codes, 'TS')::INT AS is_thunder,
        contains(codes, 'HZ')::INT AS is_hazy
    FROM (SELECT *, coalesce(present_weather, '') AS codes FROM ({HOURLY_WEATHER_EXTRACT}))
"""

DAILY_WEATHER_LOAD = f"""
    SELECT file_path, line_no, fields[1] AS station_id, {date("fields[2]", "%Y%m%d")} AS obs_date, fields[3] AS element,
        {parse_integer("fields[4]", "INT")} AS value,
        fields[5] AS m_flag, fields[6] AS q_flag, fields[7] AS s_flag, fields[8] AS obs_time
    FROM {FIELDS} WHERE feed = 'daily_weather' AND len(fields) = 8
"""

DAILY_WEATHER_PUBLISH = f"""
    SELECT station_id, obs_date, {format_each("max(value) FILTER (element = upper('@')) / 10 AS @_c", ["tmax", "tmin"])},
        max(if(m_flag = 'T', 0, value)) FILTER (element = 'PRCP') / 10 AS precip_mm,
        {format_each(round_half_up("@_c * 1.8 + 32", 1) + " AS @_f", ["tmax", "tmin"])},
        {round_half_up("precip_mm / 25.4", 3)} AS prcp_inches
    FROM (
        SELECT * FROM ({DAILY_WEATHER_LOAD})
        WHERE station_id NOTNULL AND obs_date NOTNULL AND value NOTNULL AND q_flag ISNULL
            AND element IN ('TMAX', 'TMIN', 'PRCP')
        QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY file_path, line_no) = 1
    ) GROUP BY station_id, obs_date
"""
