"""DuckDB reference queries that compute the expected results of the complaint jobs."""

from recordmill.plans.sql_fragments import (
    SHAPES,
    point_in_polygon_sql,
    date,
    format_each,
    parse_integer,
    number,
    time,
)

_NULLS_NORMALIZED = r"""(SELECT nullif(nullif(COLUMNS('(.*)'), '(null)'), 'UNKNOWN') AS "\1" FROM complaints)"""
_DEDUPLICATED = rf"""(
    SELECT *, try_cast(regexp_replace(cmplnt_num, '\D', '', 'g') AS BIGINT) AS id FROM {_NULLS_NORMALIZED}
    QUALIFY id IS NOT NULL AND count(*) OVER (PARTITION BY id) = 1
)"""
_DATE = date(r"regexp_replace(@_dt, '/10(\d\d)', '/20\1')", "%m/%d/%Y")
_TIME = time("replace(@_tm, '24:00:00', '00:00:00')", "%H:%M:%S")
_DEMOGRAPHIC_COLUMNS = """
    if(@_age_group IN ('<18', '18-24', '25-44', '45-64', '65+'), @_age_group, NULL) AS @_age_group,
    nullif(@_race, 'OTHER') AS @_race, nullif(@_sex, 'U') AS @_sex
"""
_CATEGORY_COLUMNS = "crm_atpt_cptd_cd, law_cat_cd, boro_nm, loc_of_occur_desc, patrol_boro, prem_typ_desc"

COMPLAINTS_CLEAN = f"""
    SELECT id AS cmplnt_num, {format_each(f"{_DATE} + {_TIME} AS @", ["cmplnt_fr", "cmplnt_to"])},
        {date("rpt_dt", "%m/%d/%Y")} AS rpt_dt, {format_each(parse_integer("@") + " AS @", ["ky_cd", "pd_cd", "jurisdiction_code"])},
        if(addr_pct_cd = '-99', 99, {parse_integer("addr_pct_cd")}) AS addr_pct_cd,
        {_CATEGORY_COLUMNS}, {format_each(_DEMOGRAPHIC_COLUMNS, ["susp", "vic"])}
    FROM {_DEDUPLICATED}
"""

COMPLAINTS_PUBLISH = f"""
    WITH points AS (SELECT id AS cmplnt_num, {number("longitude")} AS x, {number("latitude")} AS y FROM {_DEDUPLICATED}),
    placed AS (
        SELECT *, bool_and(coalesce(upper(boro_name) = boro_nm, false)) OVER (PARTITION BY cmplnt_num) AS agrees
        FROM ({COMPLAINTS_CLEAN}) JOIN points USING (cmplnt_num)
        LEFT JOIN {point_in_polygon_sql("points", f"(SELECT * FROM {SHAPES} WHERE layer = 'neighborhood')")} USING (x, y)
        LEFT JOIN map_shapes USING (shape_id)
    )
    SELECT cmplnt_num, shape_id, cmplnt_fr, ky_cd, boro_nm, replace(shape_name, '''', chr(8217)) AS neighborhood,
        geo_code AS neighborhood_code, if(agrees, y, NULL) AS latitude, if(agrees, x, NULL) AS longitude
    FROM placed
"""

COMPLAINT_CODE_TABLES = f"""
    WITH pairs AS (
        SELECT unnest(['offense', 'penal', 'jurisdiction']) AS code_table,
            unnest([{format_each(parse_integer("@"), ["ky_cd", "pd_cd", "jurisdiction_code"])}]) AS code,
            unnest([ofns_desc, pd_desc, juris_desc]) AS wording
        FROM {_DEDUPLICATED}
    )
    SELECT code_table, code, first(wording ORDER BY uses DESC, wording) AS description, count(*) AS num_descriptions
    FROM (SELECT *, count(*) AS uses FROM pairs WHERE code IS NOT NULL AND wording IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
"""

COMPLAINT_COLUMN_PROFILE = f"""
    SELECT column_name, count(*) - count(value) AS num_nulls, num_nulls / count(*) AS null_share,
        count(DISTINCT value) AS num_distinct, max(length(value))::INT AS max_length
    FROM {_NULLS_NORMALIZED} UNPIVOT INCLUDE NULLS (value FOR column_name IN (*)) GROUP BY column_name
"""

COMPLAINT_VALUE_COUNTS = f"""
    SELECT column_name, value, count(*) AS num_rows,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST) AS frequency_rank
    FROM {_NULLS_NORMALIZED} UNPIVOT INCLUDE NULLS (
        value FOR column_name IN ({_CATEGORY_COLUMNS}, {format_each("@_age_group, @_race, @_sex", ["susp", "vic"])}))
    GROUP BY column_name, value
"""

COMPLAINTS_DATABASE_EXPORT = f"""
    SELECT boro_nm, law_cat_cd, count(*) AS num_complaints, min(cmplnt_num) AS min_cmplnt_num,
        max(cmplnt_num) AS max_cmplnt_num, max(cmplnt_fr) AS last_start
    FROM ({COMPLAINTS_CLEAN}) GROUP BY ALL
"""
