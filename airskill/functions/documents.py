"""Strict JSON parsing and accessors for variant values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from airskill.functions.text import decode_labels

_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one JSON value matching the schema.

    On its own, ``from_json`` ignores content after the first value, returns partial results for malformed
    documents and accepts a single object as an array. Wrapping the text in an envelope detects all three cases.
    The envelope keys are derived from a hash of the text, so the input cannot close the envelope and inject another.
    """
    text_hash = xxhash64(text).cast("string")
    keys = text_hash, concat(text_hash, lit("."))
    wrapped_json = concat(
        lit('{"sealed":{"'),
        keys[0],
        lit('":['),
        text,
        lit('],"'),
        keys[1],
        lit('":[]}}'),
    )
    envelope = from_json(
        wrapped_json,
        f"sealed map<string,array<{schema}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(parsed: Column) -> Column:
        is_valid = (map_keys(parsed["sealed"]) == array(*keys)) & parsed[
            "damage"
        ].isNull()
        values = get(map_values(parsed["sealed"]), 0)
        return when(is_valid & (array_size(values) == 1), get(values, 0))

    # Bind the parsed envelope to a lambda variable so the text is parsed once rather than once per reference.
    return get(transform(array(envelope), extract_single_value), 0)


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Configure the session to accept duplicate JSON keys in variants, as most parsers do, and return ``df``.

    Spark only exposes this as a session setting. By default, a duplicate key invalidates the whole document.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def json_type(value: Column) -> Column:
    """Return a variant's JSON type (object, array, string, boolean or number), or null for null input."""
    base_type = substring_index(schema_of_variant(value), "<", 1)
    return when(
        base_type != "VOID",
        coalesce(decode_labels(base_type, _JSON_TYPES), lit("number")),
    )


def json_field(value: Column, path: str) -> Column:
    """Return the variant at a dot-separated ``path``, or null if it is missing."""
    return try_variant_get(value, f"$.{path}", "variant")


def json_text(value: Column) -> Column:
    """Return a variant string unchanged and any other value as compact JSON. Nulls stay null."""
    return try_variant_get(value, "$", "string")


def json_integer(value: Column) -> Column:
    """Return an integer variant as a bigint, or null for anything else, including numeric strings."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )


def json_number(value: Column) -> Column:
    """Return a numeric variant as a double, or null for any other type."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(value, "$", "double"))


def json_elements(value: Column) -> Column:
    """Return the elements of a variant array, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def json_members(value: Column) -> Column:
    """Return a variant object as a map, or null for any other type."""
    return try_variant_get(value, "$", "map<string,variant>")


def to_raw_json(**fields: Column) -> Column:
    """Serialize the given fields, including nulls, to a JSON object that preserves a row's source record."""
    record = struct(*(value.alias(name) for name, value in fields.items()))
    return to_json(record, {"ignoreNullFields": "false"})
