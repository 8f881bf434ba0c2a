"""Read delimited text files whose headers differ from file to file.

Spark's CSV reader applies one header to all files. This module instead converts each file's header
to a *layout*, the positions of the requested columns, and joins it to the file's lines. Files with
any number of schema versions can therefore be read in a single scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    lag,
    last,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from recordmill.functions.expressions import sql_text
from recordmill.operators.calendar import expand_range
from recordmill.operators.frames import with_columns_once
from recordmill.operators.joins import broadcast_if_small
from recordmill.scratch import materialize, materialize_with_metrics
from recordmill.sources.folders import Folder

HeaderNames = Mapping[str, Sequence[str]]
Normalizer = Callable[[Column], Column]

# Match a comma and the field after it. The first pattern captures the field verbatim; the second,
# for lines with no escaped (doubled) quotes, captures it without its enclosing quotes.
_FIELD_WITH_QUOTES = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_FIELD_WITHIN_QUOTES = r',(?:"(?=[^"]*+"(?:,|\z)))?+((?<=")[^"]*+|[^,]*+)'

# Match lines that leave a quoted field open, and continuation lines that close it, or close it and open another.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_COMPLETE_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_UNCLOSED_TAIL = rf'(?:{_COMPLETE_FIELD},)*+"{_QUOTED_TEXT}\z'
_OPENS_QUOTE = rf"\A{_UNCLOSED_TAIL}"
_CLOSES_QUOTE = rf'\A{_QUOTED_TEXT}"(?:,{_COMPLETE_FIELD})*+\z'
_REOPENS_QUOTE = rf'\A{_QUOTED_TEXT}",{_UNCLOSED_TAIL}'


def infer_separator(path: Column) -> Column:
    """Return a tab for .tsv and .tsv.gz files, and a comma otherwise."""
    return when(path.endswith(".tsv") | path.endswith(".tsv.gz"), "\t").otherwise(",")


def parse_header(header_col: str, separator_col: str) -> Column:
    """Split the header line in `header_col` into column names. Empty names become null."""
    return F.expr(
        f"transform({_fields(header_col, separator_col)}, name -> if(name = '', NULL, name))"
    )


def with_layout(
    files_df: DataFrame, columns: HeaderNames, normalize: Normalizer | None = None
) -> DataFrame:
    """Parse `header` with `separator` to add its `width` and `positions`, each column's first index under any alias."""
    names = parse_header("header", "separator")
    aliases_sql = ", ".join(
        f"array({', '.join(map(sql_text, aliases))})" for aliases in columns.values()
    )
    first_index_sql = "array_min(array_remove(transform(spelled, name -> int(array_position(_names, name))), 0)) - 1"
    positions_sql = f"transform(CAST(array({aliases_sql}) AS array<array<string>>), spelled -> {first_index_sql})"
    headers_df = with_columns_once(
        files_df, _names=transform(names, normalize) if normalize else names
    )
    return headers_df.withColumns(
        {"width": size("_names"), "positions": F.expr(positions_sql)}
    ).drop("_names")


def parse_records(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each `line` into string `columns`, add `well_formed` (field count matches the header) and drop the layout."""
    # Splitting in a separate projection preserves codegen, even though one rarely used branch contains a lambda.
    split_df = with_columns_once(
        lines_df.withColumn("_fields", F.expr(_fields("line", "separator"))),
        _fields=col("_fields"),
    )
    field_exprs = {
        name: f"get(_fields, get(positions, {index}))"
        for index, name in enumerate(columns)
    }
    select_exprs = (
        f"if({expr} = '', NULL, {expr}) AS `{name}`"
        for name, expr in field_exprs.items()
    )
    records_df = split_df.selectExpr(
        "*", "size(_fields) = width AS well_formed", *select_exprs
    )
    return records_df.drop("separator", "width", "positions", "_fields")


def _fields(line_col: str, separator_col: str) -> str:
    """Build SQL that splits a line into fields and unquotes them, ignoring separators inside quotes."""

    def extract_all_sql(pattern: str) -> str:
        csv_pattern = sql_text(pattern)
        tsv_pattern = sql_text(pattern.replace(",", r"\t"))
        return f"regexp_extract_all({separator_col} || {line_col}, if({separator_col} = ',', {csv_pattern}, {tsv_pattern}))"

    return f"""
        CASE
            WHEN NOT contains({line_col}, '"') THEN split({line_col}, {separator_col})
            WHEN NOT contains({line_col}, '""') THEN {extract_all_sql(_FIELD_WITHIN_QUOTES)}
            ELSE transform({extract_all_sql(_FIELD_WITH_QUOTES)}, field -> if(
                startswith(field, '"') AND endswith(field, '"') AND field != '"',
                replace(substr(field, 2, length(field) - 2), '""', '"'),
                field))
        END
    """


def scan_lines(folder: Folder, paths: Sequence[str], file_glob: str = "*") -> DataFrame:
    """Return (source_file, split, position, line) for the files at `paths` under `folder` that match `file_glob`."""
    return folder.spark.read.text(
        list(paths), recursiveFileLookup=True, pathGlobFilter=file_glob
    ).select(
        folder.scanned_file().alias("source_file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )


def read_lines(
    folder: Folder, paths: Sequence[str], file_glob: str = "*"
) -> tuple[DataFrame, DataFrame]:
    """Read plain or gzipped text files, tracking each line's position in its file.

    Returns the output of `scan_lines` and the file splits (source_file, split, header, separator,
    offset); a line's number is its position plus its split's offset. The lines are rebalanced and
    checkpointed, so each file is read once, and even a large gzip file is parsed in parallel.
    """
    lines_df = materialize(scan_lines(folder, paths, file_glob).hint("rebalance"))
    split_stats_df = lines_df.groupBy("source_file", "split").agg(
        count("*").alias("size"),
        F.min("position").alias("start"),
        min_by("line", "position").alias("first_line"),
    )
    file_window = Window.partitionBy("source_file").orderBy("split")
    offset = F.sum("size").over(file_window) - col("size") - col("start") + 1
    header = first("first_line").over(file_window)
    separator = infer_separator(col("source_file"))
    splits_df = split_stats_df.withColumns(
        {"header": header, "separator": separator, "offset": offset}
    )
    return lines_df, materialize(splits_df.drop("size", "start", "first_line"))


def with_line_numbers(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Join the lines from `read_lines` to their split metadata and add a 1-based `line_no`."""
    joined_df = lines_df.join(broadcast_if_small(splits_df), ["source_file", "split"])
    return joined_df.withColumn("line_no", col("position") + col("offset")).drop(
        "split", "position", "offset"
    )


def has_unclosed_quote() -> Column:
    """Check whether the last field of `line` has an opening quote but no closing one."""
    return _line_matches(_OPENS_QUOTE)


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge numbered lines separated by a quoted line break. Each record keeps the number of its first line.

    A line whose quote is never closed is left unmerged, and still matches `has_unclosed_quote`.
    Only the lines of multiline records are shuffled.
    """
    spans_df, metrics = materialize_with_metrics(
        _find_multiline_spans(lines_df), spans=count("*")
    )
    if not metrics["spans"]:
        return lines_df
    span_lines_df = expand_range(
        spans_df, col("first_line"), col("last_line"), "line_no"
    ).drop("last_line")
    joined_df = lines_df.join(
        broadcast_if_small(span_lines_df), ["source_file", "line_no"], "left"
    )
    merged_text = array_join(
        sort_array(collect_list(struct("line_no", "line")))["line"], "\n"
    )
    group_columns = [
        name for name in lines_df.columns if name not in ("line_no", "line")
    ]
    multiline_df = (
        joined_df.filter("first_line IS NOT NULL")
        .groupBy(*group_columns, "first_line")
        .agg(merged_text.alias("line"))
    )
    single_line_df = joined_df.filter("first_line IS NULL").drop("first_line")
    return single_line_df.unionByName(
        multiline_df.withColumnRenamed("first_line", "line_no")
    )


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return (source_file, first_line, last_line) for each multiline record, using the lines that open or close quotes.

    A line that can only open, or only close, a quote sets the quote state. A line that can do either toggles it.
    """
    patterns = {
        "opens": _OPENS_QUOTE,
        "closes": _CLOSES_QUOTE,
        "reopens": _REOPENS_QUOTE,
    }
    flags = (_line_matches(pattern).alias(name) for name, pattern in patterns.items())
    transitions_df = lines_df.select("source_file", "line_no", *flags).filter(
        "opens OR closes"
    )
    file_window = Window.partitionBy("source_file").orderBy("line_no")
    is_toggle = col("opens") & col("closes")
    base_state = last(
        when(~is_toggle, col("opens").cast("int") + col("flips")), ignorenulls=True
    ).over(file_window)
    is_record_start = col("inside") & ~(col("was_inside") & col("reopens"))
    return (
        transitions_df.withColumn("flips", count_if(is_toggle).over(file_window))
        .withColumn("inside", (coalesce(base_state, lit(0)) + col("flips")) % 2 == 1)
        .withColumn("was_inside", lag("inside", default=False).over(file_window))
        .withColumn(
            "first_line", F.max(when(is_record_start, col("line_no"))).over(file_window)
        )
        .filter("was_inside AND NOT inside")
        .selectExpr("source_file", "first_line", "line_no AS last_line")
    )


def _line_matches(pattern: str) -> Column:
    line = col("line")
    matches = when(col("separator") == ",", line.rlike(pattern)).otherwise(
        line.rlike(pattern.replace(",", r"\t"))
    )
    return line.contains('"') & matches
