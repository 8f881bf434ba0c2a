"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let_sql(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates `value` once and exposes it to `body` as `name`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def explode_alternatives(
    alternatives: Iterable[Mapping[str, Column | object]],
) -> Column:
    """Explode each row into one row per mapping of column names to columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items()))
        for row in alternatives
    )
    return inline(array(*structs))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions, lit(False))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def round_half_away_from_zero(value: Column, digits: int) -> Column:
    """Round ties away from zero, even when floating-point error leaves a value just short of the tie."""
    return F.round(F.round(value, 9), digits)


def sql_text(text: str) -> str:
    """Quote `text` as a Spark SQL string literal, escaping it to prevent ${variable} substitution."""
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", text) + "'"
