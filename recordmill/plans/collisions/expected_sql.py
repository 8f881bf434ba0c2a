"""DuckDB reference queries that compute the expected results of the collision jobs."""

from recordmill.plans.sql_fragments import (
    SHAPES,
    point_in_polygon_sql,
    date,
    summary_stats_sql,
    format_each,
    parse_integer,
    number,
    time,
)

_COUNT_COLUMNS = [
    f"{group}_{outcome}"
    for group in ("persons", "pedestrians", "cyclists", "motorists")
    for outcome in ("injured", "killed")
]
_PARSED_COUNTS = ", ".join(
    f"coalesce({parse_integer('number_of_' + name.replace('ists', 'ist'), 'INT')}, 0) AS {name}"
    for name in _COUNT_COLUMNS
)
_SUM_MISMATCH = (
    "persons_@ != pedestrians_@::BIGINT + cyclists_@ + motorists_@ AS @_wrong"
)
_FILLED_SLOT = (
    "if(coalesce(contributing_factor_vehicle_@, vehicle_type_code_@) IS NULL, NULL, @)"
)

_REPORTS_CTE = f"""
    reports AS (
        SELECT *, {number("longitude")} AS x, {number("latitude")} AS y, {date("crash_date", "%m/%d/%Y")} AS day,
            day + {time("crash_time", "%H:%M")} AS date_time, {_PARSED_COUNTS},
            {format_each(_SUM_MISMATCH, ["injured", "killed"])},
            [slot FOR slot IN [{format_each(_FILLED_SLOT, "12345")}] IF slot IS NOT NULL] AS slots,
            count(*) OVER (PARTITION BY collision_id) AS copies
        FROM collisions
    )
"""
_GEOCODED_CTES = f"""
    {_REPORTS_CTE},
    places AS (
        SELECT x, y, count_if(layer = 'neighborhood') AS neighborhoods, count_if(layer = 'zip') AS zips,
            first(shape_name ORDER BY shape_id) FILTER (layer = 'neighborhood') AS neighborhood,
            first(boro_name ORDER BY shape_id) FILTER (layer = 'neighborhood') AS map_borough,
            first(geo_code ORDER BY shape_id) FILTER (layer = 'zip') AS map_zip
        FROM {point_in_polygon_sql("reports", f"(SELECT * FROM {SHAPES} WHERE layer IN ('neighborhood', 'zip'))")}
        JOIN map_shapes USING (shape_id) WHERE NOT on_border GROUP BY x, y
    ),
    located AS (
        SELECT *, y BETWEEN 40.4 AND 40.95 AND x BETWEEN -74.3 AND -73.65 AS in_box, coalesce(map_zip, zip_code) AS zip,
            upper(trim(borough, ' ')) AS reported, upper(trim(map_borough, ' ')) AS detected
        FROM reports LEFT JOIN places USING (x, y)
    ),
    kept AS (
        SELECT * FROM located
        WHERE collision_id IS NOT NULL AND copies = 1 AND date_time IS NOT NULL AND NOT (injured_wrong OR killed_wrong)
            AND len(slots) = list_max(slots) AND neighborhoods = 1 AND zips <= 1
    )
"""

COLLISIONS_PUBLISH = f"""
    WITH {_GEOCODED_CTES}
    SELECT collision_id AS unique_key, date_time, y AS latitude, x AS longitude,
        repeat('0', greatest(5 - length(zip), 0)) || zip AS zipcode, neighborhood, map_borough AS borough,
        {format_each("@", _COUNT_COLUMNS)}, on_street_name, cross_street_name, off_street_name,
        zip_code AS reported_zipcode, kept.borough AS reported_borough
    FROM kept
"""

COLLISION_VEHICLES_PUBLISH = f"""
    WITH {_GEOCODED_CTES},
    vehicles AS (
        SELECT collision_id AS unique_key, unnest([1, 2, 3, 4, 5]) AS vehicle,
            upper(unnest([{format_each("contributing_factor_vehicle_@", "12345")}])) AS cause,
            upper(unnest([{format_each("vehicle_type_code_@", "12345")}])) AS written
        FROM kept
    )
    SELECT unique_key, vehicle, cause, CASE
        WHEN written IN ('AMB', 'AMBUL') THEN 'AMBULANCE'
        WHEN written = 'BIKE' THEN 'BICYCLE'
        WHEN written IN ('FB', 'BOX') THEN 'BOX TRUCK'
        WHEN written = 'SCHOOL BUS' THEN 'BUS'
        WHEN written IN ('FIRE', 'FIRET', 'FIRE TRUCK') THEN 'FIRETRUCK'
        WHEN written = 'PK' THEN 'PICK-UP TRUCK'
        WHEN written = '4 DR SEDAN' THEN 'SEDAN'
        WHEN written IN ('OTHER', 'UNK', 'UNK,') THEN 'UNKNOWN'
        ELSE written END AS vehicle_type
    FROM vehicles WHERE coalesce(cause, written) IS NOT NULL
"""

_ISSUES_CTES = f"""
    {_REPORTS_CTE},
    issues AS (
        SELECT collision_id, [
            if(bool_or(injured_wrong), 'injured_sum', NULL),
            if(bool_or(killed_wrong), 'killed_sum', NULL),
            if(sum(len(slots)) = 0, 'no_vehicle', NULL),
            if(sum(len(slots)) != max(list_max(slots)), 'vehicle_numbering', NULL)
        ] AS found
        FROM reports WHERE collision_id IS NOT NULL GROUP BY collision_id
    )
"""

COLLISION_ISSUE_OVERLAP = f"""
    WITH {_ISSUES_CTES}, names AS (SELECT unnest(['injured_sum', 'killed_sum', 'no_vehicle', 'vehicle_numbering']) AS name)
    SELECT a.name AS issue_a, b.name AS issue_b,
        (SELECT count(*) FROM issues WHERE list_has_all(found, [a.name, b.name])) AS num_collisions
    FROM names a JOIN names b ON a.name <= b.name
"""

COLLISION_ISSUE_WEEKLY_TREND = f"""
    WITH {_ISSUES_CTES},
    faulty AS (
        SELECT date_trunc('month', day) AS month, date_trunc('week', day)::DATE + 6 AS week_ending
        FROM reports JOIN issues USING (collision_id) WHERE list_count(found) > 0 AND day IS NOT NULL
    ),
    weeks AS (
        SELECT unnest(generate_series(min(faulty.week_ending), max(faulty.week_ending), INTERVAL 7 DAY))::DATE
            AS week_ending
        FROM faulty
    )
    SELECT week_ending, count(month) AS num_rows, date_trunc('month', week_ending) = (
        SELECT month FROM faulty GROUP BY month ORDER BY count(*) DESC, month LIMIT 1) AS in_worst_month
    FROM weeks LEFT JOIN faulty USING (week_ending) GROUP BY week_ending
"""

COLLISION_GEOCODE_QUALITY = f"""
    WITH {_GEOCODED_CTES}
    SELECT CASE WHEN coalesce(x, 0) = 0 OR coalesce(y, 0) = 0 THEN 'no_coordinates' WHEN NOT in_box THEN 'outside_box'
            WHEN neighborhoods > 0 THEN 'matched' ELSE 'unmatched' END AS status,
        count(*) AS num_rows, count(*) FILTER (reported != detected) AS borough_mismatches,
        count(*) FILTER (zip_code != map_zip) AS zip_mismatches, count(map_zip) FILTER (zip_code IS NULL) AS zips_filled
    FROM located GROUP BY status
"""

COLLISION_BOROUGH_CROSSTAB = f"""
    WITH {_GEOCODED_CTES}, pairs AS (SELECT reported, detected FROM located WHERE reported != detected)
    SELECT *, (
        SELECT count(*) FROM pairs WHERE reported_borough IN (reported, 'All') AND detected_borough IN (detected, 'All')
    ) AS num_rows
    FROM (SELECT reported AS reported_borough FROM pairs UNION SELECT 'All'),
        (SELECT detected AS detected_borough FROM pairs UNION SELECT 'All')
"""

COLLISION_UNMATCHED_CLUSTERS = f"""
    WITH {_GEOCODED_CTES},
    spots AS (
        SELECT {format_each("round(try_cast(@ AS DECIMAL(38, 30)), 3) AS @", ["latitude", "longitude"])}
        FROM located WHERE in_box AND coalesce(neighborhoods, 0) = 0
    )
    SELECT '(' || latitude || ', ' || longitude || ')' AS location_label,
        latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, count(*) AS num_rows
    FROM spots GROUP BY ALL
"""

_TOP_VALUES = """(
    SELECT @, row_number() OVER (ORDER BY count(*) DESC, @)::INT AS @_rank
    FROM vehicles WHERE @ IS NOT NULL GROUP BY @ QUALIFY @_rank <= 5
)"""

COLLISION_CAUSE_TYPE_CROSSTAB = f"""
    WITH vehicles AS ({COLLISION_VEHICLES_PUBLISH}), cells AS (FROM {format_each(_TOP_VALUES, ["cause", "vehicle_type"])})
    SELECT cause, vehicle_type, cause_rank, vehicle_type_rank AS type_rank, count(vehicle) AS num_vehicles
    FROM cells LEFT JOIN vehicles USING (cause, vehicle_type) GROUP BY ALL
"""

COLLISION_VEHICLE_COUNTS = f"""
    WITH {_GEOCODED_CTES}
    SELECT len(slots)::INT AS num_vehicles, count(*) AS num_collisions,
        count(*) / (SELECT count(*) FROM kept) AS share, (SELECT avg(len(slots)) FROM kept) AS overall_mean
    FROM kept GROUP BY num_vehicles
"""

COLLISION_DEADLIEST_DAYS = f"""
    SELECT date_time::DATE AS crash_date, borough, {format_each("sum(persons_@)::BIGINT AS total_@", ["injured", "killed"])}
    FROM ({COLLISIONS_PUBLISH}) GROUP BY ALL
    ORDER BY total_killed DESC, total_injured DESC, crash_date, borough NULLS LAST LIMIT 10
"""

COLLISION_CASUALTY_SUMMARY = (
    f"WITH {_REPORTS_CTE} {summary_stats_sql('reports', _COUNT_COLUMNS)}"
)
