"""DuckDB SQL fragments for parsing raw values, shared by the `expected_sql` modules.

These are deliberately independent of the Spark readers so the two implementations can be cross-checked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

_YEAR = r"\d{4}"
_CLOCK = r"([01]\d|2[0-3]):[0-5]\d"
_LOOSE_CLOCK = r"([01]?\d|2[0-3]):[0-5]\d"
_SECONDS = r":[0-5]\d"

# Strict regex for each format, because strptime also accepts other field widths.
_FORMAT_PATTERNS = {
    "%Y-%m-%d": rf"{_YEAR}-\d\d-\d\d",
    "%Y/%m/%d": rf"{_YEAR}/\d\d/\d\d",
    "%Y%m%d": r"\d{8}",
    "%m/%d/%Y": rf"\d\d/\d\d/{_YEAR}",
    "%H%M": r"([01]\d|2[0-3])[0-5]\d",
    "%H:%M": _LOOSE_CLOCK,
    "%H:%M:%S": _CLOCK + _SECONDS,
    "%H:%M:%S.%f": rf"{_CLOCK}{_SECONDS}\.\d{{1,6}}",
    "%Y-%m-%dT%H:%M:%S": rf"{_YEAR}-\d\d-\d\dT{_CLOCK}{_SECONDS}",
    "%Y-%m-%d %H:%M:%S": rf"{_YEAR}-\d\d-\d\d {_CLOCK}{_SECONDS}",
    "%Y-%m-%d %H:%M:%S.%f": rf"{_YEAR}-\d\d-\d\d {_CLOCK}{_SECONDS}\.\d{{1,6}}",
    "%m/%d/%Y %H:%M": rf"\d\d/\d\d/{_YEAR} {_CLOCK}",
    "%m/%d/%Y %H:%M:%S": rf"\d\d?/\d\d?/{_YEAR} {_LOOSE_CLOCK}{_SECONDS}",
}


def select_finite(*columns: str) -> str:
    """Build a select list of all columns, replacing non-finite values in the given double columns with null."""
    return (
        "* REPLACE ("
        + ", ".join(
            f"if(isfinite({column}), {column}, NULL) AS {column}" for column in columns
        )
        + ")"
    )


def number(text: str) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    is_decimal = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"if({is_decimal} AND isfinite({value}), {value}, NULL)"


def parse_integer(text: str, data_type: str = "BIGINT") -> str:
    return rf"try_cast(regexp_extract({text}, '^ *([+-]?\d+) *$', 1) AS {data_type})"


def timestamp(text: str, *formats: str) -> str:
    parse_exprs = (
        f"try_strptime(regexp_extract({text}, '^ *({_FORMAT_PATTERNS[fmt]}) *$', 1), '{fmt}')"
        for fmt in formats
    )
    return f"coalesce({', '.join(parse_exprs)})"


def date(text: str, *formats: str) -> str:
    return f"{timestamp(text, *(formats or ['%Y-%m-%d']))}::DATE"


def time(text: str, *formats: str) -> str:
    return f"{timestamp(text, *formats)}::TIME"


def round_half_up(value: str, digits: int) -> str:
    """Build an expression that casts to decimal and rounds half away from zero."""
    return f"round(({value})::DECIMAL(38, 9), {digits})::DOUBLE"


def format_each(template: str, names: Sequence[str] | Mapping[str, object]) -> str:
    """Substitute each name for the '@' placeholder in `template` and join the results with commas."""
    return ", ".join(template.replace("@", name) for name in names)


def summary_stats_sql(table: str, columns: Sequence[str]) -> str:
    """Build a query for the count, mean, standard deviation, min, max and quartiles of each column."""
    return f"""
        SELECT column_name, count(value) AS num_values, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
            min(value) AS min_value, max(value) AS max_value,
            {format_each("quantile_cont(value, 0.@) AS q@", ["25", "50", "75"])}
        FROM (SELECT unnest({list(columns)}) AS column_name, unnest([{format_each("@::DOUBLE", columns)}]) AS value FROM {table})
        GROUP BY column_name
    """


# The non-empty lines of all landed files.
LINES = r"""(
    SELECT * FROM (
        SELECT file_path, feed, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
        FROM (SELECT file_path, feed, regexp_split_to_array(file_text, '\r?\n') AS lines FROM landed_files)
    ) WHERE line != ''
)"""

# The lines of delimited files, split into lists of fields.
FIELDS = rf"""(
    SELECT file_path, feed, line_no, [
        nullif(if(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN if(
            file_path LIKE '%.tsv',
            regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1),
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        )
    ] AS fields
    FROM {LINES} WHERE file_path LIKE '%.csv' OR file_path LIKE '%.tsv'
)"""


def feed(
    name: str,
    columns: Sequence[str] | Mapping[str, Sequence[str]],
    header: str = "head.fields",
) -> str:
    """Build a subquery for the well-formed lines of a delimited feed, resolving columns by their header aliases."""
    header_aliases = (
        columns
        if isinstance(columns, Mapping)
        else {column: [column] for column in columns}
    )
    position_exprs = {
        column: format_each(f"list_position({header}, '@')", aliases)
        for column, aliases in header_aliases.items()
    }
    select_list = ", ".join(
        f'body.fields[least({positions})] AS "{column}"'
        for column, positions in position_exprs.items()
    )
    return f"""(
        WITH split AS MATERIALIZED (SELECT * FROM {FIELDS} WHERE feed = '{name}')
        SELECT file_path, body.line_no, {select_list} FROM split body JOIN split head USING (file_path)
        WHERE head.line_no = 1 AND body.line_no > 1 AND len(body.fields) = len(head.fields)
    )"""


def documents(feed_name: str) -> str:
    """Build a subquery for the files of a JSON feed. `doc` is null for invalid JSON."""
    return f"(SELECT *, if(json_valid(file_text), file_text, NULL) AS doc FROM landed_files WHERE feed = '{feed_name}')"


def json_text(value: str, path: str) -> str:
    return f"if(json_type({value}, '$.{path}') = 'VARCHAR', json_extract_string({value}, '$.{path}'), NULL)"


def json_integer(value: str, path: str, data_type: str) -> str:
    return parse_integer(f"json_extract({value}, '$.{path}')::VARCHAR", data_type)


def json_items(value: str, path: str, alias: str) -> str:
    """Build select expressions that unnest a JSON array as `alias`, with the 1-based position as `<alias>_no`."""
    items = f"json_extract({value}, '$.{path}[*]')"
    return f"unnest({items}) AS {alias}, generate_subscripts({items}, 1)::INT AS {alias}_no"


# Map shapes with parseable WKT. Each entry in `polygons` is a list of rings of [x, y] pairs.
SHAPES = r"""(
    SELECT * FROM (
        SELECT * EXCLUDE (wkt), try_cast(translate(
            regexp_replace(
                if(wkt LIKE 'POLYGON%', '(' || wkt[8:] || ')', if(wkt LIKE 'MULTIPOLYGON%', wkt[13:], NULL)),
                '([^\s(),]+)\s+([^\s(),]+)', '(\1,\2)', 'g'
            ), '()', '[]') AS DOUBLE[][][][]) AS polygons
        FROM map_shapes
    ) WHERE len(polygons[1][1]) >= 4
)"""


def ring_edges(shapes: str) -> str:
    """Build a subquery that unnests `polygons` into edges (x1, y1, x2, y2) with their `polygon_no` and `ring_no`."""
    return f"""(
        SELECT * EXCLUDE (a, b), a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2 FROM (
            SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM (
                SELECT * EXCLUDE (rings), unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM (
                    SELECT * EXCLUDE (polygons), unnest(polygons) AS rings,
                        generate_subscripts(polygons, 1) AS polygon_no
                    FROM {shapes})))
    )"""


def point_in_polygon_sql(points: str, shapes: str) -> str:
    """Build a ray-casting subquery that returns (x, y, shape_id, on_border) for each distinct point and covering shape."""
    return f"""(
        SELECT x, y, shape_id,
            bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
                AS on_border
        FROM (SELECT DISTINCT x, y FROM {points})
        JOIN {ring_edges(shapes)} ON y >= least(y1, y2) AND y <= greatest(y1, y2)
        GROUP BY x, y, shape_id
        HAVING on_border OR count_if((y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
    )"""
