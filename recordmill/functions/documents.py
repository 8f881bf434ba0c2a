"""Strict parsing of JSON documents against a declared schema."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from recordmill.functions.expressions import let_sql, sql_text

_SENTINEL_FIELD = "_seal"
_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'odd')"


def parse_json_document(json_col: str, schema: str) -> Column:
    """Parse the JSON object in column `json_col` into a struct matching the DDL `schema`.

    There is no type coercion or partial recovery: a field of the wrong type becomes null without affecting
    other fields, and a document that is truncated or has trailing content becomes null entirely. Fields
    declared as `variant` are passed through unchanged.

    `from_json` is several times faster than checking each value's type, but coerces mismatched values.
    Its result is used only when no coercion was needed; other documents fall back to variant parsing.
    For duplicate keys the last value wins, which requires enabling duplicate variant keys on the session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    struct_type = DataType.fromDDL(schema)
    # Both parsers stop after the first value, so wrap the document in an array between two hash sentinels that it
    # cannot contain. Trailing content then either makes the wrapper invalid JSON or displaces the last sentinel.
    sentinel = f"""'{{"{_SENTINEL_FIELD}":', xxhash64({json_col}), '}}'"""
    wrapped_json = (
        f"""concat('{{"body":[', {sentinel}, ',', {json_col}, ',', {sentinel}, ']}}')"""
    )
    element_type = StructType([*struct_type, StructField(_SENTINEL_FIELD, LongType())])
    first_sentinel, last_sentinel = (
        f"try_cast(get(frame.body, {index}).{_SENTINEL_FIELD} AS bigint)"
        for index in (0, 2)
    )
    is_well_formed = f"size(frame.body) = 3 AND {first_sentinel} = xxhash64({json_col}) AND {last_sentinel} = {first_sentinel}"

    typed_schema = sql_text(f"struct<body:array<{_to_ddl(element_type)}>,odd:string>")
    fields = ", ".join(
        f"frame.body[1].`{name}` AS `{name}`" for name in struct_type.names
    )
    fast_path = let_sql(
        "frame",
        f"from_json({wrapped_json}, {typed_schema}, {_JSON_OPTIONS})",
        f"if({is_well_formed} AND frame.odd IS NULL AND frame.body[1] IS NOT NULL, struct({fields}), NULL)",
    )
    variant_schema = sql_text(f"struct<body:array<{_to_ddl(element_type, 'variant')}>>")
    fallback = let_sql(
        "frame",
        f"try_variant_get(try_parse_json({wrapped_json}), '$', {variant_schema})",
        f"if({is_well_formed}, {_strict_cast_sql('frame.body[1]', struct_type)}, NULL)",
    )
    coercion_pattern = sql_text(
        "|".join(dict.fromkeys(_string_coercion_patterns(struct_type))) or "(?!)"
    )
    return expr(
        f"coalesce(if({json_col} RLIKE {coercion_pattern}, NULL, {fast_path}), {fallback})"
    )


def _to_ddl(data_type: DataType, scalar_type: str | None = None) -> str:
    """Render a data type as DDL, optionally replacing every scalar type with `scalar_type`."""
    if isinstance(data_type, StructType):
        return (
            "struct<"
            + ",".join(
                f"`{field.name}`:{_to_ddl(field.dataType, scalar_type)}"
                for field in data_type
            )
            + ">"
        )
    if isinstance(data_type, ArrayType):
        return f"array<{_to_ddl(data_type.elementType, scalar_type)}>"
    return scalar_type or data_type.simpleString()


def _string_coercion_patterns(
    data_type: DataType, field_name: str | None = None
) -> Iterator[str]:
    """Yield regexes matching JSON in which `from_json` might silently coerce a non-string value to a string."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _string_coercion_patterns(field.dataType, field.name)
    elif isinstance(data_type, ArrayType):
        yield from _string_coercion_patterns(data_type.elementType)
    elif isinstance(data_type, StringType):
        yield rf'"{re.escape(field_name)}"\s*+:\s*+[^"n]' if field_name else r"\["


def _strict_cast_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = (
            f"{_strict_cast_sql(f'{value}.`{field.name}`', field.dataType)} AS `{field.name}`"
            for field in data_type
        )
        return f"if({value} IS NULL, NULL, struct({', '.join(fields)}))"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, item -> {_strict_cast_sql('item', data_type.elementType)})"
    if isinstance(data_type, VariantType):
        return value
    if isinstance(data_type, FractionalType):
        type_check = "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    else:
        type_check = (
            "= 'BIGINT'"
            if isinstance(data_type, IntegralType)
            else f"= '{data_type.simpleString().upper()}'"
        )
    return f"if(schema_of_variant({value}) {type_check}, try_variant_get({value}, '$', '{data_type.simpleString()}'), NULL)"
