"""Helpers for schemaless objects, which are stored as JSON strings and read as typed variants."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    exists,
    from_json,
    lit,
    regexp_extract_all,
    schema_of_variant,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_SEGMENT_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"]++'


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never returns null.

    Spark's parsers ignore anything after the first value. To detect trailing content, the text is
    wrapped in an array followed by its checksum, which must parse as the only remaining element.
    """
    checksum = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',"'), checksum, lit('"]'))
    trailing_elements = F.slice(
        from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing_elements.eqNullSafe(array(checksum)) & text.rlike(r"\A[ \t\r\n]*\{")


def extract_json_value(
    text: Column, path: str, data_type: DataType = VariantType()
) -> Column:
    """Extract the value at a dotted JSON path, or null. Duplicate keys use the last value."""
    keys = path.split(".")
    for key in reversed(keys):
        data_type = StructType([StructField(key, data_type)])
    value = from_json(text, data_type, _STRICT_JSON_OPTIONS)
    for key in keys:
        value = value[key]
    return value


def extract_comparable_variant(text: Column, path: str) -> Column:
    """Extract the variant at a path for use with ``variant_contains_any``.

    Variants cannot represent objects with duplicate keys, so one such object would null out the
    enclosing array. In that case the array's objects are parsed as nested arrays instead, which
    likewise never match.
    """
    is_array = extract_json_value(text, path, ArrayType(StringType())).isNotNull()
    tokens = regexp_extract_all(
        extract_json_value(text, path, StringType()), lit(_JSON_SEGMENT_PATTERN), 0
    )

    def to_array_syntax(token: Column) -> Column:
        return when(token.startswith('"'), token).otherwise(
            translate(token, "{:}", "[,]")
        )

    fallback = try_parse_json(array_join(transform(tokens, to_array_syntax), ""))
    return coalesce(extract_json_value(text, path), when(is_array, fallback))


def _cast_variant(variant: Column, type_pattern: str, data_type: str) -> Column:
    has_type = schema_of_variant(variant).rlike(rf"\A(?:{type_pattern})")
    return when(has_type, try_variant_get(variant, "$", data_type))


def as_string(variant: Column) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return _cast_variant(variant, "STRING", "string")


def as_number(variant: Column) -> Column:
    """Return the variant as a double if it is a JSON number, otherwise null."""
    return _cast_variant(variant, "BIGINT|DECIMAL|DOUBLE", "double")


def _variant_equals(variant: Column, expected: str | float | bool) -> Column:
    if isinstance(expected, bool):
        return _cast_variant(variant, "BOOLEAN", "boolean") == expected
    return (
        as_string(variant) if isinstance(expected, str) else as_number(variant)
    ) == expected


def variant_contains_any(
    variant: Column, candidates: Sequence[str | float | bool]
) -> Column:
    """Check whether a variant equals any candidate, or is an array that directly contains one.

    Comparison is type-sensitive: the string ``"24"`` does not match the number 24.
    """
    elements = coalesce(try_variant_get(variant, "$", "array<variant>"), array(variant))

    def matches_any(element: Column) -> Column:
        condition = lit(False)
        for candidate in candidates:
            condition |= _variant_equals(element, candidate)
        return condition

    return exists(elements, matches_any)
