"""Cleaning functions for raw values: missing-value tokens, code lists, padding and measurement flags."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    left,
    length,
    lit,
    lpad,
    replace,
    trim,
    try_element_at,
    upper,
    when,
)

from recordmill.functions.expressions import ColumnOrName, as_column
from recordmill.functions.parsing import (
    NUMBER_PATTERN,
    finite_or_null,
    full_match_pattern,
)

RecodeRule = tuple[Sequence[str], str]


def nullify_tokens(value: ColumnOrName, *tokens: object) -> Column:
    """Replace the given missing-value tokens with null."""
    value = as_column(value)
    return when(~value.isin(*tokens), value)


def nullify_outside_domain(value: ColumnOrName, allowed: Iterable[object]) -> Column:
    """Replace values that are not in `allowed` with null."""
    value = as_column(value)
    return when(value.isin(*allowed), value)


def nullify_negative(value: ColumnOrName) -> Column:
    value = as_column(value)
    return when(value >= 0, value)


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so that filtering on its negation keeps those rows."""
    return coalesce(condition, lit(False))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and uppercase a string for comparisons that ignore case and padding."""
    return upper(trim(text))


def trim_to_null(text: ColumnOrName) -> Column:
    return nullify_tokens(trim(text), "")


def strip_decimal_suffix(text: ColumnOrName) -> Column:
    """Strip the '.0' left by a float conversion: '72.0' becomes '72', while '3675.10' is unchanged."""
    text = as_column(text)
    return when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)


def zero_pad(text: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros. Unlike `lpad`, this does not truncate longer strings."""
    text = as_column(text)
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)


def recode(value: ColumnOrName, replacements: Mapping[object, object]) -> Column:
    """Replace values by exact match, leaving unmatched values and nulls unchanged."""
    value = as_column(value)
    if not replacements:
        return value
    lookup = create_map(*(lit(item) for pair in replacements.items() for item in pair))
    return coalesce(try_element_at(lookup, value), value)


def compose_rules(rules: Sequence[RecodeRule]) -> dict[str, str]:
    """Collapse ordered (variants, canonical) rules into one lookup for `recode`.

    Each rule also applies to the output of earlier rules, so the list is processed in reverse:
    the final mapping of each canonical value is then already resolved.
    """
    lookup: dict[str, str] = {}
    for variants, canonical in reversed(rules):
        lookup |= dict.fromkeys(variants, lookup.get(canonical, canonical))
    return lookup


def parse_weather_measurement(text: ColumnOrName, trace: float | None = None) -> Column:
    """Parse a weather measurement, applying its flags.

    'T' (trace amount) maps to `trace` and a trailing 'V' (variable) is ignored. Any other
    non-numeric value, such as one with a trailing 's' (suspect), becomes null.
    """
    text = as_column(text)
    number = replace(text, lit("V")).try_cast("double")
    reading = when(
        text.rlike(full_match_pattern(f"{NUMBER_PATTERN}(?: *+V)?")),
        finite_or_null(number),
    )
    return (
        reading if trace is None else when(trim(text) == "T", trace).otherwise(reading)
    )
