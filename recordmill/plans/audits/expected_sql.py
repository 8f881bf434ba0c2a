"""Expected results of the audit jobs in DuckDB SQL."""

from recordmill.plans.sql_fragments import FIELDS, date

LANDED_HEADER_DRIFT = f"""
    WITH headers AS (
        SELECT *, first(fields) OVER (PARTITION BY feed ORDER BY file_path) AS baseline
        FROM {FIELDS} WHERE line_no = 1 AND feed != 'daily_weather'
    )
    SELECT DISTINCT feed, file_path, column_name, if(list_contains(fields, column_name), 'added', 'removed') AS change,
        coalesce(list_position(fields, column_name), list_position(baseline, column_name)) AS column_position
    FROM (SELECT *, unnest(fields || baseline) AS column_name FROM headers)
    WHERE list_contains(fields, column_name) != list_contains(baseline, column_name)
"""

LANDED_BAD_LINE_AUDIT = f"""
    WITH lines AS (
        SELECT file_path, line_no, len(fields) = if(feed = 'daily_weather', 8,
            coalesce(max(len(fields)) FILTER (line_no = 1) OVER (PARTITION BY file_path), 1)) AS good
        FROM {FIELDS} QUALIFY line_no > 1 OR feed = 'daily_weather'
    )
    SELECT file_path, feed, count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines,
        min(line_no) FILTER (NOT good) AS first_bad_line, bad_lines <= 100 AS accepted
    FROM landed_files LEFT JOIN lines USING (file_path) WHERE right(file_path, 4) IN ('.csv', '.tsv')
    GROUP BY file_path, feed
"""

LANDED_NAME_COLLISIONS = """
    SELECT string_split(file_path, '/')[-1] AS base_name, count(*) AS num_files,
        min(file_path) AS first_path, max(file_path) AS last_path
    FROM landed_files GROUP BY base_name HAVING num_files > 1
"""


def _constraint_check_sql(
    constraint_name: str, table: str, key_expr: str, violation_expr: str
) -> str:
    return f"""
        SELECT '{constraint_name}' AS constraint_name, count(DISTINCT key) FILTER (bad) AS bad_keys,
            count(key) FILTER (bad) AS bad_rows, count(*) - count(key) AS null_rows, bad_rows + null_rows = 0 AS holds
        FROM (SELECT key, {violation_expr} AS bad FROM (SELECT {key_expr} AS key FROM {table}))
    """


_IS_DUPLICATE_KEY = "count(*) OVER (PARTITION BY key) > 1"

DECLARED_KEYS_CHECK = " UNION ALL ".join(
    [
        _constraint_check_sql(
            "collisions_pk", "collisions", "collision_id", _IS_DUPLICATE_KEY
        ),
        _constraint_check_sql(
            "task_batches_pk", "task_batches", "group_id", _IS_DUPLICATE_KEY
        ),
        _constraint_check_sql(
            "task_observations_pk",
            "task_observations",
            "observation_time || '|' || group_id",
            _IS_DUPLICATE_KEY,
        ),
        _constraint_check_sql(
            "task_observations_fk",
            "task_observations",
            "group_id",
            "key NOT IN (SELECT #1 FROM task_batches)",
        ),
    ]
)

_DATE_EXPR_BY_TABLE = {
    "bond_trades": date("rtrs_publish_date", "%Y/%m/%d", "%Y-%m-%d"),
    "collisions": date("crash_date", "%m/%d/%Y"),
    "complaints": date("rpt_dt", "%m/%d/%Y"),
    "inspections": date("inspection_date", "%m/%d/%Y"),
    "weather_reports": date("obs_date", "%Y-%m-%dT%H:%M:%S"),
    "task_observations": "observation_time::DATE",
}

DATASET_FRESHNESS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS num_rows, min(past) AS first_date, max(past) AS last_date,
        (DATE '2025-01-15' - last_date)::INT AS days_behind, (days_behind <= 180) IS NOT TRUE AS stale
    FROM (SELECT {date_expr} AS day, if(day <= DATE '2025-01-15', day, NULL) AS past FROM {table})
    """ for table, date_expr in _DATE_EXPR_BY_TABLE.items())
