"""Column expressions for matching, mapping and formatting strings."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    isnan,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    timestamp_add,
    to_json,
    translate,
    trim,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)

# Maps accented letters in the Latin-1 and Latin Extended-A blocks to their base letters.
_BASE_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, range(0xC0, 0x180))
    if len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}


def lacks_pattern(text: Column, pattern: str) -> Column:
    """Return whether a string is null or contains no case-insensitive match for a regex."""
    return text.isNull() | ~text.rlike(f"(?iu){pattern}")


def map_codes(code: Column, labels: Mapping[str, str]) -> Column:
    """Map codes to labels, leaving unmapped codes unchanged."""
    entries = [lit(text) for entry in labels.items() for text in entry]
    lookup = create_map(*entries).cast("map<string,string>")
    return coalesce(try_element_at(lookup, code), code)


def normalize_join_key(text: Column) -> Column:
    """Trim and lowercase a join key, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def plain_words(text: Column) -> Column:
    """Tokenize a string into lowercase words, stripping accents and punctuation."""
    unaccented = translate(
        regexp_replace(lower(text), r"\p{M}", ""),
        "".join(_BASE_LETTERS),
        "".join(_BASE_LETTERS.values()),
    )
    return regexp_extract_all(unaccented, lit(r"[\p{L}\p{N}]+"), 0)


def stringify(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string, using JSON for nested types and UTC for timestamps.

    Null and NaN both return null.
    """
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return to_json(value, {"timeZone": "UTC"})
    if isinstance(data_type, (DoubleType, FloatType)):
        return when(~isnan(value), value.cast("string"))
    if isinstance(data_type, TimestampType):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        return timestamp_add("MICROSECOND", unix_micros(value), epoch).cast("string")
    return value.cast("string")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def display_text(value: Column, data_type: DataType) -> Column:
    """Format a value for display; null, NaN and the exact string ``nan`` become empty strings."""
    return null_to_empty(nullif(stringify(value, data_type), lit("nan")))
