"""Strictly typed accessors for JSON values stored as ``variant``.

Spark's JSON casts are lenient: they coerce ``"12"`` to a number and ``12`` to a string, and one
malformed field can null out its siblings. Each accessor here returns null unless the value has
the requested JSON type, without affecting other fields in the document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    schema_of_variant,
    timestamp_micros,
    try_multiply,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"

# JSON token patterns: a string, an integer of up to 19 digits, and any number.
STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER_TOKEN = r"-?\d{1,19}+(?![\d.eE])"
_NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Wrapper keys that MongoDB Extended JSON exports use to preserve numeric types.
_INTEGER_WRAPPERS = ("$numberInt", "$numberLong")
_NUMBER_WRAPPERS = (*_INTEGER_WRAPPERS, "$numberDecimal", "$numberDouble")


def get_json_field(value: Column, *keys: str) -> Column:
    """Return the value at a case-sensitive key path, or null if any key is missing."""
    return try_variant_get(
        value, "$" + "".join(f'["{key}"]' for key in keys), "variant"
    )


def is_object(value: Column) -> Column:
    """Return whether a value is a JSON object, without reading its fields."""
    return value.try_cast("struct<any:variant>").isNotNull()


def as_array(value: Column) -> Column:
    """Extract a JSON array as an array of variants."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Extract a decoded JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_integer(value: Column, data_type: DataType | str = "bigint") -> Column:
    """Extract a JSON number with no fraction or exponent, if it fits ``data_type``."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def as_number(value: Column, data_type: DataType | str) -> Column:
    """Extract any JSON number that fits ``data_type``; decimals are rounded half up."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(data_type)
    )


def as_id(value: Column) -> Column:
    """Extract an Extended JSON ObjectId, ``{"$oid": "..."}``, without normalizing it."""
    return as_string(get_json_field(value, "$oid"))


def as_instant(value: Column) -> Column:
    """Parse the ISO 8601 timestamp in an Extended JSON date, ``{"$date": "..."}``."""
    text = get_json_field(value, "$date").try_cast("string")
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return when(text.rlike(_ISO_INSTANT), with_seconds.try_cast("timestamp"))


def as_wrapped_integer(value: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an Extended JSON integer such as ``{"$numberLong": "12"}``, if it fits ``data_type``."""
    return coalesce(
        *(as_string(get_json_field(value, k)) for k in _INTEGER_WRAPPERS)
    ).try_cast(data_type)


def as_wrapped_number(value: Column, data_type: DataType | str) -> Column:
    """Any number exported like ``{"$numberDecimal": "12.50"}``, read from its digits."""
    return coalesce(
        *(as_string(get_json_field(value, k)) for k in _NUMBER_WRAPPERS)
    ).try_cast(data_type)


def as_wrapped_instant(value: Column) -> Column:
    """Parse an Extended JSON date in epoch milliseconds, ``{"$date": {"$numberLong": "..."}}``."""
    epoch_millis = as_wrapped_integer(get_json_field(value, "$date"))
    return timestamp_micros(try_multiply(epoch_millis, lit(1000)))


def quote_fractions(text: Column, prefix: str = "") -> Column:
    """Quote numbers in a JSON string to preserve their formatting.

    A parser would otherwise turn ``9800.50`` into 9800.5 and ``1e3`` into 1000. Plain integers of
    up to 19 digits are left unquoted. Malformed JSON stays malformed.
    """
    skip_pattern = rf'(?:{STRING_TOKEN}|[^"\d-]++|{_INTEGER_TOKEN})*+'
    return regexp_replace(
        text, rf"\G({skip_pattern})({_NUMBER_TOKEN})(?!\s*:)", f'$1"{prefix}$2"'
    )
