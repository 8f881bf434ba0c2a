"""Strict parsers that convert raw strings to typed values and return null for malformed input.

Spark's casts are lenient ('1d' is a double, '2020' is a date), so each parser first validates the
string against the exact format it expects. Surrounding spaces are ignored; other whitespace is not.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    make_date,
    pmod,
    regexp_replace,
    trim,
    try_to_date,
    when,
    year,
)

from recordmill.functions.expressions import ColumnOrName, as_column

NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]++"

# Field name and regex for each date or time layout token. '[.f]' matches optional fractional seconds.
_LAYOUT_FIELDS = {
    "yyyy": ("year", "(?!0000)[0-9]{4}"),
    "MM": ("month", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
    "HH": ("hour", "[01][0-9]|2[0-3]"),
    "H": ("hour", "[01]?[0-9]|2[0-3]"),
    "mm": ("minute", "[0-5][0-9]"),
    "ss": ("second", "[0-5][0-9]"),
    "[.f]": ("fraction", r"(?:\.[0-9]{1,6})?"),
}
_LAYOUT_FIELD_PATTERN = re.compile("|".join(map(re.escape, _LAYOUT_FIELDS)))
_ISO_SEPARATORS = {
    "year": "",
    "month": "-",
    "day": "-",
    "hour": " ",
    "minute": ":",
    "second": ":",
    "fraction": "",
}
_ISO_LAYOUT = re.compile(r"yyyy-MM-dd([ T]HH?:mm.*)?")


def full_match_pattern(pattern: str) -> str:
    """Anchor `pattern` to match the entire string, allowing surrounding spaces."""
    return rf"\A *+{pattern} *+\z"


def layout_pattern(layout: str) -> str:
    """Build the regex for a layout such as 'MM/dd/yyyy H:mm', with one capture group per field."""
    return full_match_pattern(
        _LAYOUT_FIELD_PATTERN.sub(
            lambda token: f"({_LAYOUT_FIELDS[token.group()][1]})", layout
        )
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) <= sys.float_info.max, value)


def to_number(text: ColumnOrName) -> Column:
    """Parse a decimal number with optional sign and exponent as a finite double."""
    text = as_column(text)
    return when(
        text.rlike(full_match_pattern(NUMBER_PATTERN)),
        finite_or_null(text.try_cast("double")),
    )


def to_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it overflows `data_type`."""
    text = as_column(text)
    return when(
        text.rlike(full_match_pattern(INTEGER_PATTERN)), text.try_cast(data_type)
    )


def to_boolean(
    text: ColumnOrName, true_value: str = "True", false_value: str = "False"
) -> Column:
    """Parse a boolean by exact match against `true_value` and `false_value`."""
    text = as_column(text)
    return when(text == true_value, True).when(text == false_value, False)


def to_date(text: ColumnOrName, *layouts: str) -> Column:
    """Parse a valid date using the first matching layout (yyyy-MM-dd by default)."""
    return _to_iso_format(as_column(text), layouts or ("yyyy-MM-dd",)).try_cast("date")


def to_timestamp(text: ColumnOrName, *layouts: str) -> Column:
    """Parse a valid timestamp using the first matching layout. No time zone is applied."""
    return _to_iso_format(
        as_column(text), layouts or ("yyyy-MM-dd HH:mm:ss[.f]",)
    ).try_cast("timestamp_ntz")


def combine_date_and_time(
    date_text: ColumnOrName, time_text: ColumnOrName, date_layout: str, time_layout: str
) -> Column:
    """Parse separate date and time columns into a TIMESTAMP_NTZ, or null if either is malformed."""
    return to_timestamp(
        concat(trim(date_text), lit("T"), trim(time_text)),
        f"{date_layout}T{time_layout}",
    )


def to_month(text: ColumnOrName, first_year: int = 1950) -> Column:
    """Parse a month such as 'Jan-80' to its first day, within the 100-year window starting at `first_year`."""
    month = try_to_date(trim(text), "MMM-yy")
    return make_date(
        pmod(year(month) - first_year, 100) + first_year, F.month(month), lit(1)
    )


def to_type(text: ColumnOrName, data_type: str, *layouts: str) -> Column:
    """Parse `text` as the Spark SQL type `data_type`. `layouts` apply only to dates and timestamps."""
    match data_type:
        case "string":
            return as_column(text)
        case "double":
            return to_number(text)
        case "tinyint" | "smallint" | "int" | "bigint":
            return to_integer(text, data_type)
        case "boolean":
            return to_boolean(text)
        case "date":
            return to_date(text, *layouts)
        case "timestamp_ntz":
            return to_timestamp(text, *layouts)
    raise ValueError(f"No reader for type {data_type!r}")


def build_column_parsers(schema: Mapping[str, str], *layouts: str) -> dict[str, Column]:
    """Build a parsing expression for each non-string column in a {name: type} schema."""
    return {
        name: to_type(name, data_type, *layouts)
        for name, data_type in schema.items()
        if data_type != "string"
    }


def _to_iso_format(text: Column, layouts: tuple[str, ...]) -> Column:
    candidates = []
    for layout in layouts:
        pattern = layout_pattern(layout)
        groups = {
            _LAYOUT_FIELDS[token][0]: index
            for index, token in enumerate(
                _LAYOUT_FIELD_PATTERN.findall(layout), start=1
            )
        }
        replacement = "".join(
            f"{separator}${groups[name]}"
            for name, separator in _ISO_SEPARATORS.items()
            if name in groups
        )
        iso_text = (
            text
            if _ISO_LAYOUT.fullmatch(layout)
            else regexp_replace(text, pattern, replacement)
        )
        candidates.append(when(text.rlike(pattern), iso_text))
    return coalesce(*candidates)
