"""Strict parsing of untrusted text. Malformed input yields null instead of raising an error."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    lit,
    size,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

_SENTINEL_FIELD = "_seal"

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it once however often `func` references it."""
    return transform(array(value), func)[0]


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON object, regardless of its schema."""
    return bind_once(
        _parse_with_sentinels(text, []),
        lambda parsed: _extract_validated_object(parsed, text).isNotNull(),
    )


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse `text` into a struct of `fields` ("name: type, ..."), or null if it fails `is_json_object`.

    Values with the wrong type become null without affecting other fields. Input that matches the schema is
    parsed once. Other input is checked for syntax only and then parsed as a variant, falling back to
    level-by-level parsing because variants reject duplicate keys.
    """
    schema = StructType.fromDDL(f"struct<{fields}>")
    strict_result = bind_once(
        _parse_with_sentinels(text, schema.fields),
        lambda parsed: _extract_validated_object(parsed, text),
    )
    variant_result = try_variant_get(try_parse_json(text), "$", schema.simpleString())
    fallback_result = when(
        is_json_object(text), coalesce(variant_result, _parse_by_level(text, schema))
    )
    return coalesce(
        bind_once(strict_result, lambda item: item.dropFields(_SENTINEL_FIELD)),
        fallback_result,
    )


def _parse_with_sentinels(text: Column, fields: list[StructField]) -> Column:
    """Parse `text` between two sentinels to detect trailing content, which Spark's JSON parser ignores.

    The sentinels contain the input's own hash, so the input cannot forge them. Only a single complete
    JSON value produces exactly [sentinel, value, sentinel].
    """
    sentinel = format_string(f'{{"{_SENTINEL_FIELD}":"%d"}}', xxhash64(text))
    item_schema = StructType([StructField(_SENTINEL_FIELD, StringType()), *fields])
    envelope_schema = (
        StructType().add("items", ArrayType(item_schema)).add("misfit", StringType())
    )
    wrapped_json = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    return from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)


def _extract_validated_object(parsed: Column, text: Column) -> Column:
    """Return the parsed object if both sentinels are valid and the input matches the schema, else null."""
    first, item, last = (get(parsed["items"], index) for index in range(3))
    sentinels_valid = (first[_SENTINEL_FIELD] == last[_SENTINEL_FIELD]) & (
        last[_SENTINEL_FIELD] == xxhash64(text).cast("string")
    )
    return when(
        parsed["misfit"].isNull() & (size(parsed["items"]) == 3) & sentinels_valid, item
    )


def _parse_by_level(text: Column, data_type: DataType) -> Column:
    """Parse valid JSON recursively, reading each level's members as strings to isolate type mismatches."""
    if isinstance(data_type, ArrayType):
        members = from_json(text, "array<string>")
        return transform(
            members, lambda member: _parse_by_level(member, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        members = from_json(text, "map<string, string>")
        return transform_values(
            members, lambda _, member: _parse_by_level(member, data_type.valueType)
        )
    if not isinstance(data_type, StructType):
        return text.try_cast(data_type)

    def parse_fields(members: Column) -> Column:
        values = (
            _parse_by_level(members[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(members.isNotNull(), struct(*values))

    return bind_once(
        from_json(
            text,
            StructType([StructField(name, StringType()) for name in data_type.names]),
        ),
        parse_fields,
    )


def decimal_number(text: Column) -> Column:
    """Parse a decimal string such as "6" or ".617" as a double. Return null for "3-2", "NaN" or "6d"."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
