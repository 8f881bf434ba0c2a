"""The results of the jobs on the smaller feeds in DuckDB SQL."""

from recordmill.plans.sql_fragments import (
    LINES,
    date,
    documents,
    format_each,
    feed,
    parse_integer,
    json_items,
    json_text,
    number,
)

_PLACE_COLUMNS = ["placekey", "location_name", "street_address", "city", "postal_code"]
_COUNT_COLUMNS = ["raw_visit_counts", "raw_visitor_counts"]

FOOT_TRAFFIC_CONVERT = f"""
    SELECT * REPLACE ({date("date_range_start")} AS date_range_start, {format_each(parse_integer("@") + " AS @", _COUNT_COLUMNS)},
        {number("median_dwell")} AS median_dwell)
    FROM {feed("visits", [*_PLACE_COLUMNS, "date_range_start", *_COUNT_COLUMNS, "median_dwell"])}
"""

FOOT_TRAFFIC_WEEKLY = f"""
    SELECT date_range_start, sum(raw_visit_counts)::BIGINT AS total_visits,
        sum(raw_visitor_counts)::BIGINT AS total_visitors, count(DISTINCT placekey) AS num_restaurants,
        avg(raw_visit_counts) AS avg_visits, avg(median_dwell) AS avg_median_dwell
    FROM ({FOOT_TRAFFIC_CONVERT}) GROUP BY ALL
"""

FOOT_TRAFFIC_TOP_PLACES = f"""
    SELECT row_number() OVER (ORDER BY total_visits DESC, {format_each("@", _PLACE_COLUMNS)})::INT AS place_rank, * FROM (
        SELECT {format_each("@", _PLACE_COLUMNS)}, sum(raw_visit_counts)::BIGINT AS total_visits
        FROM ({FOOT_TRAFFIC_CONVERT}) GROUP BY ALL
    ) QUALIFY place_rank <= 50
"""

_LISTING_COLUMNS = """
    id property_id property_type status current_price list_price close_price bedrooms bathrooms square_feet
    city state zipcode list_date close_date days_on_market latitude longitude is_public_record
""".split()
_AMOUNT_COLUMNS = [
    "current_price",
    "list_price",
    "close_price",
    "square_feet",
    "days_on_market",
]

LISTINGS_PUBLISH = rf"""
    SELECT * REPLACE (
        {format_each("if(@ < 0, NULL, @) AS @", _AMOUNT_COLUMNS)},
        CASE WHEN bedrooms = 1.5 THEN 1 WHEN bedrooms >= 0 THEN bedrooms END AS bedrooms,
        CASE WHEN property_type IN ('Multi-Family', 'Multi family', 'Multi Family,Townhouse') THEN 'Multi Family'
            WHEN property_type = 'Co-Op' THEN 'Co-op' WHEN property_type = 'Mobile' THEN 'Mobile/Manufactured'
            WHEN property_type = 'Rentals' THEN 'Rental' WHEN property_type = 'Commercial' THEN 'Non-Residential'
            WHEN property_type = 'Condo|Co-op' THEN 'Condop' ELSE property_type END AS property_type
    ) FROM (
        SELECT * REPLACE (
            {parse_integer(r"regexp_replace(property_id, '\.0$', '')")} AS property_id,
            {format_each(number("@") + " AS @", [*_AMOUNT_COLUMNS, "bedrooms", "bathrooms", "latitude", "longitude"])},
            {format_each(date("@") + " AS @", ["list_date", "close_date"])},
            CASE is_public_record WHEN 'True' THEN true WHEN 'False' THEN false END AS is_public_record
        ) FROM {feed("listings", _LISTING_COLUMNS)}
    ) WHERE property_id IS NOT NULL
"""

_TIME_PARTS = ["Yr", "M", "D", "HH", "MM"]
_TRAFFIC = f"""(
    SELECT *, if(Yr BETWEEN 1 AND 9999 AND HH BETWEEN 0 AND 23 AND MM BETWEEN 0 AND 59,
        try(make_timestamp(Yr, M, D, HH, MM, 0)), NULL) AS count_time
    FROM (
        SELECT * REPLACE ({format_each(parse_integer("@") + " AS @", _TIME_PARTS)}),
            {parse_integer("SegmentID")} AS segment_id, {parse_integer("Vol")} AS volume
        FROM {feed("traffic", ["SegmentID", *_TIME_PARTS, "Vol", "Direction", "WktGeom"])}
    )
)"""
_CONIC_PROJECTION_TERMS = """
    cos(lat@) / sqrt(1 - (e * sin(lat@)) ^ 2) AS m@,
    tan(pi() / 4 - lat@ / 2) / ((1 - e * sin(lat@)) / (1 + e * sin(lat@))) ^ (e / 2) AS t@
"""

# The latitude is found by iteration here, and by a series in the job.
TRAFFIC_COUNTS_REPROJECT = rf"""
    WITH cone AS (
        SELECT 1 / 298.257222101 AS f, sqrt(2 * f - f * f) AS e, radians(40 + 10 / 60) AS lat0,
            radians(40 + 40 / 60) AS lat1, radians(41 + 2 / 60) AS lat2, {format_each(_CONIC_PROJECTION_TERMS, "012")},
            ln(m1 / m2) / ln(t1 / t2) AS n, 6378137 * m1 / (n * t1 ^ n) AS scale
    ),
    offsets AS (
        SELECT *, regexp_extract(WktGeom, '^ *POINT \((\S+) (\S+)\) *$', ['x', 'y']) AS point,
            {number("point['x']")} * 1200 / 3937 - 300000 AS east,
            scale * t0 ^ n - {number("point['y']")} * 1200 / 3937 AS south
        FROM {_TRAFFIC}, cone
    )
    SELECT file_path, line_no, segment_id, count_time, volume, Direction AS direction,
        degrees(atan2(east, south)) / n - 74 AS longitude,
        degrees(list_reduce(range(10)::DOUBLE[],
            lambda lat, step: pi() / 2 - 2 * atan(t * ((1 - e * sin(lat)) / (1 + e * sin(lat))) ^ (e / 2)))) AS latitude
    FROM (SELECT *, (sqrt(east * east + south * south) / scale) ^ (1 / n) AS t FROM offsets)
"""

TRAFFIC_YEARLY_VOLUME = f"""
    WITH times AS (
        SELECT segment_id, year(count_time) AS count_year, avg(volume) AS volume FROM {_TRAFFIC}
        WHERE segment_id IS NOT NULL AND volume IS NOT NULL AND count_time IS NOT NULL GROUP BY segment_id, count_time
    ),
    years AS (SELECT unnest(generate_series(min(#2), max(#2)))::INT AS count_year FROM times)
    SELECT segment_id, count_year, count(volume) AS num_times, avg(volume) AS avg_volume
    FROM (SELECT DISTINCT segment_id FROM times) CROSS JOIN years LEFT JOIN times USING (segment_id, count_year)
    GROUP BY ALL
"""

CITY_CHARTS_FLATTEN = f"""
    WITH countries AS (
        SELECT file_path, {date(json_text("doc", "chart_date"))} AS chart_date, {json_items("doc", "countries", "land")}
        FROM {documents("charts")}
    ),
    cities AS (
        SELECT file_path, chart_date, {json_text("land", "id")} AS country_id, {json_text("land", "name")} AS country,
            {json_items("land", "cities", "city")}
        FROM countries
    )
    SELECT file_path, chart_date, country_id, country, {json_text("city", "id")} AS city_id,
        {json_text("city", "name")} AS city_name, track_no AS chart_rank, {json_text("track", "key")} AS track_id,
        {json_text("track", "heading.title")} AS song_title, {json_text("track", "heading.subtitle")} AS artist,
        {json_text("track", "url")} AS url
    FROM (SELECT *, {json_items("city", "chart", "track")} FROM cities)
"""

CARD_COMPLAINTS_MONTHLY = f"""
    WITH cards AS (
        SELECT company, {date("date_received")} AS day FROM {feed("consumer", ["date_received", "product", "company"])}
        WHERE company IS NOT NULL AND product ILIKE '%card%' AND year(day) >= 2012
    )
    SELECT company, date_trunc('month', day)::DATE AS month_start, count(*) AS num_complaints FROM cards
    WHERE company IN (SELECT company FROM cards GROUP BY company ORDER BY count(*) DESC, company LIMIT 5) GROUP BY ALL
"""

PRICE_SERIES_COMPARE = f"""
    SELECT {date("DATE")} AS series_date,
        {format_each("avg(VALUE::DOUBLE) FILTER (SERIES_ID = upper('@')) AS @", ["prices_a", "prices_b"])}
    FROM {feed("series", ["VARIABLE", "DATE", "VALUE"])}
    JOIN (SELECT DISTINCT VARIABLE, SERIES_ID FROM {feed("series_ids", ["VARIABLE", "SERIES_ID"])}) USING (VARIABLE)
    WHERE SERIES_ID IN ('PRICES_A', 'PRICES_B') AND series_date IS NOT NULL AND {number("VALUE")} IS NOT NULL
    GROUP BY series_date
"""

MONTH_GRIDS_UNPIVOT = rf"""
    SELECT file_path, line_no, make_date(year, month, 1) AS month_start,
        {number("replace(fields[month + 1], ',', '')")} AS value
    FROM (
        SELECT *, regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS fields, {parse_integer("fields[1]")} AS year
        FROM {LINES} WHERE feed = 'month_grids' AND line_no > 1
    ) JOIN range(1, 13) months(month) ON month < len(fields) WHERE year BETWEEN 1000 AND 9999
"""
