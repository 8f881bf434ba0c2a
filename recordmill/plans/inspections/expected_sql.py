"""DuckDB reference queries that compute the expected results of the inspection jobs."""

from recordmill.plans.sql_fragments import date, format_each, number

_RULES = ["type", "address", "date", "action", "score", "grade", "calorie"]
_FLAGGED_CTES = f"""
    typed AS (
        SELECT * REPLACE ({date("inspection_date", "%m/%d/%Y")} AS inspection_date, {number("score")} AS score)
        FROM inspections
    ),
    marked AS (
        SELECT *,
            (inspection_type IN ('Cycle Inspection / Initial Inspection', 'Cycle Inspection / Re-inspection'))
                IS NOT TRUE AS is_type,
            boro = '0' OR (boro || building || street || zipcode) IS NULL AS is_address,
            (year(inspection_date) >= 2016) IS NOT TRUE AS is_date,
            (action_taken NOT IN ('Establishment re-opened', 'Establishment re-closed')) IS NOT TRUE AS is_action,
            score < 0 OR action_taken = CASE WHEN score > 0 THEN 'No violations'
                WHEN score = 0 THEN 'Violations found' END AS is_score,
            CASE grade WHEN 'A' THEN score > 13 WHEN 'B' THEN score < 14 OR score > 27 WHEN 'C' THEN score < 28 END
                AS off_band,
            off_band OR grade IN ('Z', 'P', 'N', 'Not Yet Graded') AS is_grade,
            violation_description LIKE 'Caloric content%' AS is_calorie,
            list_bool_or([{format_each("is_@", _RULES)}]) AS is_deleted,
            NOT is_deleted AS is_kept
        FROM typed
    ),
    kept AS (SELECT * FROM marked WHERE is_kept),
    restaurants AS (SELECT camis, {format_each("min(@) AS @", ["dba", "boro", "cuisine_description"])} FROM kept GROUP BY ALL)
"""

INSPECTION_RULE_REPORT = f"""
    WITH {_FLAGGED_CTES}
    SELECT *, num_rows / (SELECT nullif(count(*), 0) FROM marked) AS share FROM (
        SELECT unnest({[*_RULES, "deleted", "kept"]}) AS rule_name,
            unnest([{format_each("count(*) FILTER (is_@)", [*_RULES, "deleted", "kept"])}]) AS num_rows
        FROM marked
    )
"""

INSPECTIONS_PUBLISH = f"""
    WITH {_FLAGGED_CTES},
    numbered AS (
        SELECT row_number() OVER (ORDER BY inspection_date, camis, inspection_type, action_taken, score, grade) - 1
            AS inspection_id, *
        FROM (SELECT DISTINCT camis, inspection_date, split_part(inspection_type, ' / ', 2) AS inspection_type,
            action_taken, score, grade FROM kept)
    ),
    cited AS (
        SELECT camis, inspection_date,
            coalesce(string_agg(DISTINCT violation_code, ',' ORDER BY violation_code), '') AS violation_codes,
            count(DISTINCT violation_code)::INT AS num_violations
        FROM kept GROUP BY ALL
    )
    SELECT * FROM numbered JOIN cited USING (camis, inspection_date)
    QUALIFY inspection_id = min(inspection_id) OVER (PARTITION BY camis, inspection_date)
"""

INSPECTION_ASSERTIONS = f"""
    WITH {_FLAGGED_CTES},
    restaurant_failures AS (
        SELECT stage, camis, [
            count_if((inspection_type || boro || building || street || cuisine_description || action_taken) IS NULL),
            count_if(is_type),
            count_if((action_taken IN ('Violations found', 'No violations', 'Establishment closed')) IS NOT TRUE),
            count_if(off_band),
            (count(DISTINCT (dba, building, street, zipcode, boro, phone, cuisine_description)) > 1)::INT
        ] AS counts
        FROM (SELECT 'raw' AS stage, * FROM marked UNION ALL SELECT 'kept', * FROM kept) GROUP BY ALL
    )
    SELECT stage, ['required', 'type_domain', 'action_domain', 'grade_band', 'restaurant_key'][place] AS check_name,
        coalesce(sum(counts[place]), 0)::BIGINT AS failures, failures = 0 AS passed
    FROM (VALUES ('raw'), ('kept')) stages(stage) CROSS JOIN range(1, 6) checks(place)
    LEFT JOIN restaurant_failures USING (stage) GROUP BY stage, place
"""

RESTAURANT_LATEST_INSPECTION = f"""
    WITH {_FLAGGED_CTES}
    SELECT restaurants.*, inspection_date, score, grade FROM ({INSPECTIONS_PUBLISH}) JOIN restaurants USING (camis)
    QUALIFY inspection_date = max(inspection_date) OVER (PARTITION BY camis)
    ORDER BY score DESC NULLS LAST, camis LIMIT 100
"""

INSPECTION_TOP_VIOLATIONS = f"""
    WITH {_FLAGGED_CTES}
    SELECT violation_code, min(violation_description) AS description, min(critical_flag) AS critical,
        count(DISTINCT (camis, inspection_date)) AS violation_count
    FROM kept WHERE violation_code IS NOT NULL GROUP BY ALL ORDER BY violation_count DESC, violation_code LIMIT 20
"""

CUISINE_AVERAGE_SCORES = f"""
    WITH {_FLAGGED_CTES}
    SELECT cuisine_description, count(DISTINCT camis) AS restaurant_count, round(avg(score), 1) AS avg_score
    FROM ({INSPECTIONS_PUBLISH}) JOIN restaurants USING (camis)
    WHERE score IS NOT NULL GROUP BY ALL HAVING restaurant_count >= 100
"""
