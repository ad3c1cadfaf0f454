"""Strict JSON parsing and typed field access using Spark's variant type.

``from_json`` cannot distinguish a missing key from a null value or ``"7"`` from ``7``, but the
services treat those differently. Single quotes, duplicate keys and trailing text count as malformed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get_json_object,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    try_variant_get,
    when,
)

from clinicflow.functions.columns import with_column_computed_once

# The parser ignores anything after the first value. To verify that the text is exactly one value,
# parse "[<text>,<sentinel>]" and check that the sentinel is the second element. The sentinel is
# random so that input data cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex

_FRACTION_SENTINEL = uuid.uuid4().hex
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NON_DECIMAL_NUMBER_PATTERN = r"-?[0-9]++(?:(?:\.[0-9]++)?+[eE][+-]?[0-9]++|(?!\.))"
# Captures all tokens before the next decimal without an exponent, then that decimal minus trailing zeros.
_NEXT_FRACTION_PATTERN = rf'\G((?:{_STRING_PATTERN}|{_NON_DECIMAL_NUMBER_PATTERN}|[^"0-9-]++)*+)(-?[0-9]++\.[0-9]+?)0*+(?![0-9])'


def with_parsed_json(df: DataFrame, source: Column) -> DataFrame:
    """Parse ``source`` into a ``json`` variant column, which is null unless it is strict JSON.

    The accessors in this module read the most recently parsed value.
    """
    wrapped = expr(
        f"""try_parse_json(concat('[', json_source, ',"{_END_SENTINEL}"]'))"""
    )
    unwrapped = expr(
        f"IF(try_variant_get(json, '$[1]', 'string') = '{_END_SENTINEL}', "
        "try_variant_get(json, '$[0]'), NULL)"
    )
    parsed_df = df.withColumn("json_source", source).withColumn("json", wrapped)
    return with_column_computed_once(parsed_df, "json", unwrapped)


def with_parsed_json_object(df: DataFrame, source_col: str) -> DataFrame:
    """Parse like `with_parsed_json`, but set ``json`` to null for anything other than an object."""
    return with_parsed_json(
        df, when(starts_with_json_object(source_col), col(source_col))
    )


def explode_json_members(df: DataFrame) -> DataFrame:
    """Explode the object into one row per top-level member, with ``key`` and variant ``value``."""
    members_df = df.sparkSession.tvf.variant_explode(col("json").outer())
    return df.lateralJoin(members_df).drop("pos")


def starts_with_json_object(source_col: str) -> Column:
    return col(source_col).rlike(r"\A[ \t\r\n]*\{")


def _variant_get_sql(key: str, as_type: str = "variant") -> str:
    if not all(name.isidentifier() for name in key.split(".")):
        raise ValueError(f"{key!r} is not a dotted path of plain names")
    return f"try_variant_get(json, '$.{key}', '{as_type}')"


def _variant_type_sql(key: str) -> str:
    return f"schema_of_variant({_variant_get_sql(key)})"


def has(key: str) -> Column:
    """Return whether the key exists, even if its value is null."""
    return expr(f"{_variant_get_sql(key)} IS NOT NULL")


def has_value(key: str) -> Column:
    """Return whether the key has a value other than null or the empty string."""
    return expr(f"coalesce({_variant_get_sql(key, 'string')} != '', false)")


def is_nested(key: str) -> Column:
    return expr(f"{_variant_type_sql(key)} RLIKE '^(OBJECT|ARRAY)'")


def text(key: str) -> Column:
    """Return a string value unquoted and any other value as compact JSON; null if missing or null.

    Variants sort object keys and drop trailing zeros, so the rare values that this would alter are
    extracted from the source text instead.
    """
    variant_type = expr(_variant_type_sql(key))
    parsed = expr(_variant_get_sql(key, "string"))
    from_source = extract_with_full_precision(
        "json_source", lambda json: get_json_object(json, f"$.{key}")
    )
    is_lossless = variant_type.isin("STRING", "BIGINT", "BOOLEAN", "VOID")
    return when(is_lossless, parsed).when(variant_type.isNotNull(), from_source)


def extract_with_full_precision(
    source_col: str, extract: Callable[[Column], Column]
) -> Column:
    """Apply ``extract`` to valid JSON, preserving the precision of decimals at any nesting depth.

    Spark's JSON string functions round-trip decimals through a double, so decimals are temporarily
    quoted as strings with a sentinel prefix.
    """
    quoted = regexp_replace(
        source_col, _NEXT_FRACTION_PATTERN, f'$1"{_FRACTION_SENTINEL}$2"'
    )
    return regexp_replace(extract(quoted), f'"?{_FRACTION_SENTINEL}([-.0-9]++)"?', "$1")


def string(key: str) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return expr(
        f"IF({_variant_type_sql(key)} = 'STRING', {_variant_get_sql(key, 'string')}, NULL)"
    )


def boolean(key: str) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return expr(
        f"IF({_variant_type_sql(key)} = 'BOOLEAN', {_variant_get_sql(key, 'boolean')}, NULL)"
    )


def get_integer(key: str) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return expr(
        f"IF({_variant_type_sql(key)} = 'BIGINT', {_variant_get_sql(key, 'bigint')}, NULL)"
    )


def number(key: str) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return expr(
        f"IF({_variant_type_sql(key)} RLIKE '^(BIGINT|DOUBLE|DECIMAL)', {_variant_get_sql(key, 'double')}, NULL)"
    )


def members(value_type: str) -> Column:
    """Return the object as a map. Nested objects cast to string are compact JSON with sorted keys."""
    return try_variant_get("json", "$", f"map<string,{value_type}>")


def type_name(value: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    schema = schema_of_variant(value)
    return (
        when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.isNotNull(), "number")
    )


def build_json_object(**fields: Column) -> Column:
    """Serialize the fields as compact JSON, preserving key order and including nulls."""
    record = struct(*[value.alias(key) for key, value in fields.items()])
    return to_json(record, {"ignoreNullFields": "false"})
