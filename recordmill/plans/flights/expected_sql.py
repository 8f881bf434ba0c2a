"""DuckDB reference queries that compute the expected results of the air travel jobs."""

from recordmill.plans.sql_fragments import (
    date,
    format_each,
    feed,
    select_finite,
    parse_integer,
    number,
    round_half_up,
    time,
)

_MARKETS = f"(SELECT {select_finite('passengers', 'mkt_fare', 'mkt_distance')} FROM fare_markets) markets"
_MISMATCH = """
    named_@ IS NULL OR (count(survey_@) > 0 AND bool_or(survey_@ IS DISTINCT FROM named_@)) AS @_mismatch
"""

FARE_MARKETS_LOAD = f"""
    SELECT source_file, survey_year, survey_quarter, count(*) AS num_rows, count(DISTINCT itin_id) AS num_tickets,
        10 * sum(passengers) AS estimated_passengers
    FROM {_MARKETS} GROUP BY ALL
"""

FARE_FILE_CHECKS = rf"""
    SELECT source_file, count(*) AS num_rows,
        CASE WHEN num_rows < 10000 THEN 'low' WHEN num_rows > 10000000 THEN 'high' ELSE 'ok' END AS size_check,
        concat_ws(',', {format_each("if(count(@) = 0, '@', NULL)", ["origin", "dest", "passengers", "mkt_fare"])})
            AS empty_columns,
        {format_each(_MISMATCH, ["year", "quarter"])}, count(*) FILTER (passengers < 0) AS negative_passengers,
        size_check = 'ok' AND empty_columns = '' AND NOT year_mismatch AND NOT quarter_mismatch
            AND negative_passengers = 0 AS passed
    FROM (
        SELECT *, regexp_extract(source_file, '^\d\d\d\d_Q\d\.csv$') AS name,
            try_cast(name[:4] AS INT) AS named_year, try_cast(name[7] AS INT) AS named_quarter
        FROM {_MARKETS}
    ) GROUP BY source_file, named_year, named_quarter
"""

ROUTE_TICKET_PRICES = f"""
    SELECT * FROM (
        SELECT origin, dest, tk_carrier AS carrier,
            {round_half_up("sum(passengers * mkt_fare) / nullif(sum(passengers), 0)", 0)} AS fare,
            {round_half_up("sum(passengers * mkt_fare / nullif(mkt_distance, 0)) / nullif(sum(passengers), 0)", 3)}
                AS fare_per_mile,
            sum(passengers) AS passengers, {round_half_up("avg(mkt_distance)", 0)} AS distance
        FROM {_MARKETS} WHERE tk_carrier != '--' AND tk_carrier != '99' GROUP BY ALL
    ) WHERE passengers > 20 AND fare BETWEEN 51 AND 4999
"""

AIRPORT_DIRECTORY = """
    SELECT origin AS airport, origin_state AS state, origin_state_name AS state_name FROM fare_markets
    UNION SELECT dest, dest_state, dest_state_name FROM fare_markets
"""

FARE_TOP_ROUTES = f"""
    SELECT survey_year,
        row_number() OVER (PARTITION BY survey_year ORDER BY sum(passengers) DESC, origin, dest)::INT AS route_rank,
        origin, dest, 10 * sum(passengers) AS estimated_passengers, {round_half_up("avg(mkt_fare)", 2)} AS avg_fare,
        count(*) AS num_tickets
    FROM {_MARKETS} WHERE survey_year IS NOT NULL GROUP BY survey_year, origin, dest QUALIFY route_rank <= 10
"""

FARE_CARRIER_STATISTICS = f"""
    SELECT tk_carrier AS carrier, count(*) AS num_tickets, {round_half_up("avg(mkt_fare)", 2)} AS avg_fare,
        {round_half_up("stddev_samp(mkt_fare)", 2)} AS fare_stddev, 10 * sum(passengers) AS estimated_passengers
    FROM {_MARKETS} WHERE mkt_fare > 0 GROUP BY tk_carrier HAVING num_tickets > 1000
"""

AIRPORT_QUARTER_TRENDS = f"""
    SELECT origin, survey_year, survey_quarter, count(DISTINCT dest) AS num_destinations,
        10 * sum(passengers) AS estimated_passengers, {round_half_up("avg(mkt_fare)", 2)} AS avg_fare
    FROM {_MARKETS} WHERE origin IS NOT NULL GROUP BY ALL
"""

ROUTE_CONCENTRATION = f"""
    SELECT survey_year, row_number() OVER by_competition::INT AS route_rank, origin, dest, num_carriers,
        total_passengers, round(total_passengers / nullif(num_carriers, 0)) AS passengers_per_carrier
    FROM (
        SELECT survey_year, origin, dest, count(DISTINCT tk_carrier) AS num_carriers,
            10 * sum(passengers) AS total_passengers
        FROM {_MARKETS} WHERE survey_year IS NOT NULL GROUP BY ALL HAVING total_passengers > 100000
    )
    WINDOW by_competition AS (PARTITION BY survey_year ORDER BY num_carriers, total_passengers DESC, origin, dest)
    QUALIFY route_rank <= 20
"""

_TIME_COLUMNS = ["CRS_DEP_TIME", "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME"]
_FLIGHT_COLUMNS = [
    "FL_DATE",
    "OP_UNIQUE_CARRIER",
    "OP_CARRIER_FL_NUM",
    "ORIGIN",
    "DEST",
    "DEP_DELAY",
    "ARR_DELAY",
]


def _to_utc_sql(time_column: str, zone_column: str) -> str:
    """Build a SQL expression that converts a local HHMM time on the flight date to UTC.

    DuckDB interprets both ambiguous and nonexistent local times at DST transitions as standard time.
    """
    local_timestamp = (
        date("FL_DATE")
        + " + "
        + time(f"replace({time_column}, '2400', '0000')", "%H%M")
    )
    return f"timezone('UTC', timezone({zone_column}, {local_timestamp}))"


FLIGHT_TIMES_LOCALIZE = f"""
    WITH zones AS (
        SELECT iata_code, min(iana_tz) AS zone FROM {feed("airport_zones", ["iata_code", "iana_tz"])}
        GROUP BY iata_code HAVING zone IN (SELECT name FROM pg_timezone_names())
    )
    SELECT * REPLACE (if(sched_arr < sched_dep, sched_arr + INTERVAL 24 HOUR, sched_arr) AS sched_arr) FROM (
        SELECT file_path, line_no, OP_UNIQUE_CARRIER AS airline, OP_CARRIER_FL_NUM AS flight_num,
            ORIGIN AS origin, DEST AS dest,
            {_to_utc_sql("CRS_DEP_TIME", "here.zone")} AS sched_dep, {_to_utc_sql("DEP_TIME", "here.zone")} AS actual_dep,
            {_to_utc_sql("CRS_ARR_TIME", "there.zone")} AS sched_arr, {_to_utc_sql("ARR_TIME", "there.zone")} AS actual_arr,
            {number("DEP_DELAY")} AS dep_delay, {number("ARR_DELAY")} AS arr_delay
        FROM {feed("ontime", _FLIGHT_COLUMNS + _TIME_COLUMNS)}
        LEFT JOIN zones here ON here.iata_code = ORIGIN LEFT JOIN zones there ON there.iata_code = DEST
    )
"""

_FLAG = f"CASE {number('@')} WHEN 1 THEN true WHEN 0 THEN false END"

FLIGHTS_PUBLISH = f"""
    SELECT file_path, line_no, {date("FL_DATE")} AS flight_date, localized.* EXCLUDE (file_path, line_no),
        {format_each(_FLAG, ["CANCELLED"])} AS is_cancelled, {format_each(_FLAG, ["DIVERTED"])} AS is_diverted,
        {number("CRS_ELAPSED_TIME")} AS sched_minutes
    FROM ({FLIGHT_TIMES_LOCALIZE}) localized
    JOIN {feed("ontime", ["FL_DATE", "CANCELLED", "DIVERTED", "CRS_ELAPSED_TIME"])} USING (file_path, line_no)
"""

_CITY_PAIR_NUMERIC_COLUMNS = [
    "nsmiles",
    "passengers",
    "fare",
    "large_ms",
    "fare_lg",
    "lf_ms",
    "fare_low",
]
_CITY_PAIR_COLUMNS = """
    year quarter citymarketid_1 citymarketid_2 city1 city2 nsmiles passengers fare
    carrier_lg large_ms fare_lg carrier_low lf_ms fare_low table_1_flag
""".split()
_NORMALIZED_HEADER = "[lower(regexp_replace(replace(name, ' ', '_'), '[^A-Za-z0-9_]', '', 'g')) FOR name IN head.fields]"

CITY_PAIR_FARES_PUBLISH = f"""
    SELECT * REPLACE (
        {format_each(parse_integer("@", "INT") + " AS @", ["year", "quarter"])}, {format_each(number("@") + " AS @", _CITY_PAIR_NUMERIC_COLUMNS)})
    FROM {feed("city_pairs", _CITY_PAIR_COLUMNS, _NORMALIZED_HEADER)}
"""
