"""DuckDB reference queries that produce the expected results of the bike jobs."""

from recordmill.plans.sql_fragments import format_each, parse_integer, number, timestamp
from recordmill.plans.weather.expected_sql import (
    HOURLY_WEATHER_EXTRACT,
    HOURLY_WEATHER_LOCAL_VIEW,
)


def _clean_text_sql(*columns: str) -> str:
    return rf"regexp_replace(nullif(nullif(coalesce({', '.join(columns)}), 'NULL'), '\N'), '\.0$', '')"


_TIMESTAMP_FORMATS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%m/%d/%Y %H:%M:%S")
_STATION_COLUMNS = f"""
    {_clean_text_sql("@_station_id")} AS @_station_id, {_clean_text_sql("@_station_name")} AS @_station_name,
    {number(_clean_text_sql("@_station_latitude", "@_lat"))} AS @_station_latitude,
    {number(_clean_text_sql("@_station_longitude", "@_lng"))} AS @_station_longitude
"""

BIKE_TRIPS_UNIFY = f"""
    SELECT source_file, {_clean_text_sql("ride_id")} AS ride_id, {_clean_text_sql("rideable_type")} AS rideable_type,
        {parse_integer(_clean_text_sql("tripduration"))} AS trip_duration,
        {timestamp(_clean_text_sql("starttime", "started_at"), *_TIMESTAMP_FORMATS)} AS start_time,
        {timestamp(_clean_text_sql("stoptime", "ended_at"), *_TIMESTAMP_FORMATS)} AS stop_time, {format_each(_STATION_COLUMNS, ["start", "end"])},
        {_clean_text_sql("bikeid")} AS bike_id, {_clean_text_sql("usertype")} AS user_type, {_clean_text_sql("member_casual")} AS member_casual,
        {number(_clean_text_sql("birth_year"))} AS birth_year, {parse_integer(_clean_text_sql("gender"))} AS gender
    FROM bike_trips
"""

BIKE_MODEL_USAGE = f"""
    SELECT CASE
            WHEN bike_id LIKE 'J9%' THEN 'gen2_3speed'
            WHEN n BETWEEN 1 AND 9999 THEN 'gen1_3speed'
            WHEN n BETWEEN 10000 AND 13999 THEN 'gen2_3speed'
            WHEN n BETWEEN 14000 AND 19999 THEN 'continuous'
            WHEN n BETWEEN 20000 AND 29999 THEN 'gen2_3speed'
            WHEN n BETWEEN 30000 AND 35999 THEN 'continuous'
            WHEN n BETWEEN 36000 AND 38999 THEN 'gen1_electric'
            WHEN n BETWEEN 40000 AND 44999 THEN 'continuous'
            WHEN n BETWEEN 50000 AND 77999 THEN 'continuous'
            WHEN n BETWEEN 78000 AND 83999 THEN 'gen1_electric'
            WHEN n BETWEEN 84000 AND 87999 THEN 'continuous'
            ELSE 'unknown' END AS model,
        count(*) AS num_trips, count(DISTINCT bike_id) AS num_bikes, avg(trip_duration) AS avg_duration
    FROM (SELECT *, {parse_integer("bike_id")} AS n FROM ({BIKE_TRIPS_UNIFY})) WHERE bike_id IS NOT NULL GROUP BY model
"""

_CITY_WEATHER = f"""(
    SELECT *, date_trunc('hour', obs_time_local) AS local_hour
    FROM ({HOURLY_WEATHER_EXTRACT}) JOIN ({HOURLY_WEATHER_LOCAL_VIEW}) USING (station, obs_time_lst, report_type)
    WHERE station = 'ZZW00000001'
)"""
_HOURLY_WEATHER = f"""(
    SELECT * FROM {_CITY_WEATHER}
    QUALIFY row_number() OVER (PARTITION BY local_hour ORDER BY obs_time_lst DESC, report_type DESC) = 1
)"""
_TRIPS = f"(SELECT *, date_trunc('hour', start_time) AS local_hour FROM ({BIKE_TRIPS_UNIFY}) WHERE start_time NOTNULL)"

HOURLY_RIDERSHIP_WEATHER = f"""
    SELECT local_hour, count(*) AS num_trips, obs_time_lst, temp_c, precip_mm, wind_speed_ms
    FROM {_TRIPS} LEFT JOIN {_HOURLY_WEATHER} USING (local_hour) GROUP BY ALL
"""

BIKE_RENTALS_PUBLISH = f"""
    WITH starts AS (
        SELECT *, date_trunc('hour', {timestamp(_clean_text_sql("starttime", "started_at"), *_TIMESTAMP_FORMATS)}) AS local_hour
        FROM bike_trips
    ),
    hours AS (
        SELECT unnest(generate_series(min(local_hour), max(local_hour), INTERVAL 1 HOUR)) AS local_hour FROM starts
    ),
    counts AS (
        SELECT local_hour, count(*) FILTER (usertype = 'Customer' OR member_casual = 'casual') AS casual_trips,
            count(*) FILTER (usertype = 'Subscriber' OR member_casual = 'member') AS member_trips,
            count(source_file) AS num_trips
        FROM hours LEFT JOIN starts USING (local_hour) GROUP BY local_hour
    )
    SELECT local_hour, local_hour::DATE AS rental_date, (isodow(local_hour) - 1)::INT AS weekday,
        [4, 4, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4][month(local_hour)] AS season,
        rental_date IN ('2020-11-11', '2020-11-26', '2020-12-25', '2021-01-01', '2021-01-18', '2021-02-15') AS holiday,
        isodow(local_hour) <= 5 AND NOT holiday AS working_day, casual_trips, member_trips, num_trips,
        temp_c, rh_pct, wind_speed_ms,
        CASE
            WHEN regexp_matches(present_weather, '(?s)[+]RA|PL|SN.*FG|FG.*SN') THEN 4
            WHEN regexp_matches(present_weather, 'RA|DZ|SN|SG|GS|TS') THEN 3
            WHEN regexp_matches(present_weather, 'BR|FG') THEN 2
            WHEN obs_time_lst IS NOT NULL THEN 1
        END AS weather_class
    FROM counts LEFT JOIN {_HOURLY_WEATHER} USING (local_hour)
"""

BIKE_DEMAND_BY_CONDITIONS = f"""
    SELECT season, holiday, working_day, weather_class, hour(local_hour)::INT AS hour_of_day, count(*) AS num_hours,
        sum(num_trips)::BIGINT AS num_trips, sum(member_trips)::BIGINT AS num_registered,
        sum(casual_trips)::BIGINT AS num_casual, avg(num_trips) AS avg_trips
    FROM ({BIKE_RENTALS_PUBLISH}) GROUP BY ALL
"""

BIKE_TRIPS_WITH_WEATHER = f"""
    WITH reports AS (SELECT DISTINCT ON (obs_time_utc) * FROM {_CITY_WEATHER} ORDER BY obs_time_utc, report_type DESC)
    SELECT trips.* EXCLUDE (started), date_sub('second', obs_time_utc, started) AS report_age_seconds,
        temp_c, precip_mm, is_raining
    FROM (
        SELECT *, timezone('UTC', timezone('America/New_York', start_time)) AS started FROM ({BIKE_TRIPS_UNIFY})
    ) trips
    ASOF LEFT JOIN reports ON started >= obs_time_utc
"""

RIDING_WEATHER_EXPOSURE = f"""
    WITH reports AS (
        FROM ({HOURLY_WEATHER_EXTRACT}) JOIN ({HOURLY_WEATHER_LOCAL_VIEW}) USING (station, obs_time_lst, report_type)
        QUALIFY row_number() OVER (
            PARTITION BY station, date_local, hour_local ORDER BY obs_time_lst DESC, report_type DESC) = 1
    ),
    weights AS (SELECT hour(start_time) AS hour_local, count(*) AS weight FROM {_TRIPS} GROUP BY ALL)
    SELECT station, date_local, count(*) AS num_hours,
        sum(temp_c * weight) / sum(weight) FILTER (temp_c IS NOT NULL) AS riding_temp_c,
        sum(is_raining * weight) / sum(weight) AS rain_exposure,
        min(hour_local) FILTER (is_raining = 1)::INT AS first_rain_hour,
        avg(wetbulb_c) FILTER (hour_local BETWEEN 12 AND 17) AS afternoon_wetbulb_c
    FROM reports LEFT JOIN weights USING (hour_local) GROUP BY station, date_local
"""
