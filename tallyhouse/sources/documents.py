"""Parse exported JSON documents into typed, nested rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    lower,
    raise_error,
    regexp_count,
    regexp_replace,
    replace,
    struct,
    transform,
    translate,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from tallyhouse.functions import documents as json

# Sentinels around a document; see `with_document`. The second is random, so input cannot forge it.
_START_MARK, _END_MARK = "é", uuid.uuid4().hex

# Limits of Spark's JSON parser.
_MAX_CHARS = 20_000_000
_MAX_DEPTH = 999
_MAX_KEY_CHARS = 50_000
_MAX_DIGITS = 1_000

_PARSER_LIMIT_MESSAGE = (
    f"A document may be valid JSON but is beyond the parser's limits of {_MAX_CHARS:,} characters, "
    f"{_MAX_DEPTH} levels, {_MAX_KEY_CHARS:,} characters in a key or {_MAX_DIGITS:,} digits: "
)

_NOT_UTF8_MESSAGE = (
    "This JVM's default charset is not UTF-8, so Spark would garble JSON text. "
    "Start Spark and its executors with LC_ALL=C.UTF-8 or -Dfile.encoding=UTF-8."
)

# Custom readers for fields whose exported representation differs from their declared type.
_FIELD_READERS = {
    "_id": lambda value: lower(json.as_id(value)),
    "billings._id": json.as_id,
    "sub_price": lambda value: coalesce(
        json.as_string(value), json.as_integer(value, "string")
    ),
}

# Readers for the additional wrapped encodings these fields have in a full collection export.
_WRAPPED_READERS = {
    "society._id": json.as_id,
    "sub_price": lambda value: json.as_wrapped_number(value, "string"),
}

# Array fields where a single element may be exported as a bare object.
_OBJECT_OR_ARRAY_FIELDS = {"billings"}


def with_document(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col`` into a ``document`` column, null unless it is exactly one JSON object.

    A document that exceeds the parser's limits fails the query instead of counting as malformed.
    """
    framed_json = concat(
        lit(f'["{_START_MARK}",'), col(text_col), lit(f',"{_END_MARK}"]')
    )
    limit_error = raise_error(
        concat(lit(_PARSER_LIMIT_MESSAGE), left(text_col, lit(80)))
    )
    parse_expr = coalesce(
        try_parse_json(framed_json),
        when(_exceeds_parser_limits(col(text_col)), limit_error),
    )
    # The generator blocks predicate pushdown, so downstream filters cannot trigger a second parse.
    parsed = df.withColumn("_framed", explode(array(parse_expr)))
    start, value, end = (
        try_variant_get("_framed", f"$[{index}]", data_type)
        for index, data_type in enumerate(["string", "variant", "string"])
    )
    # Spark decodes variant strings with the JVM's default charset, which the start sentinel
    # checks on every executor. The parser also ignores anything after the first value, so the
    # end sentinel is used to detect trailing content.
    document = when(start != _START_MARK, raise_error(_NOT_UTF8_MESSAGE)).when(
        (end == _END_MARK) & json.is_object(value), value
    )
    return parsed.withColumn("document", document).drop("_framed")


def _exceeds_parser_limits(text: Column) -> Column:
    """Check whether the text looks like a JSON object and exceeds a parser limit."""
    without_string_values = regexp_replace(
        text, rf"({json.STRING_TOKEN}\s*+:)|{json.STRING_TOKEN}", "$1"
    )
    without_strings = regexp_replace(text, json.STRING_TOKEN, "")
    brackets = translate(
        regexp_replace(without_strings, r"[^\[\]{}]+", ""), "[]{}", "()()"
    )
    # Each pass strips the innermost level, so only very deep nesting leaves many brackets.
    remaining_brackets = brackets
    for _ in range(16):
        remaining_brackets = replace(remaining_brackets, lit("()"))
    return (
        text.rlike(r"(?s)\A\s*+\{.*\}\s*+\z")
        & (regexp_count(brackets, lit(r"\(")) * 2 == length(brackets))
        & (
            (length(text) > _MAX_CHARS)
            | (length(remaining_brackets) > 2 * (_MAX_DEPTH - 16))
            | without_string_values.rlike(rf'"[^"]{{{_MAX_KEY_CHARS + 1}}}[^"]*+"\s*+:')
            | without_strings.rlike(rf"(?<![\d.])[\d.]{{{_MAX_DIGITS + 1}}}")
        )
    )


def typed_field(
    document: Column, schema: StructType, path: str, wrapped: bool = False
) -> Column:
    """Extract the document field at a dotted ``path`` as the type declared in ``schema``.

    Missing values and JSON type mismatches become null without affecting sibling fields. With
    ``wrapped``, the number and date encodings of a type-preserving export are also accepted.
    """
    keys, data_type = path.split("."), schema
    for key in keys:
        data_type = data_type[key].dataType
    return _extract_typed_value(document, keys, data_type, path, wrapped).alias(
        keys[-1]
    )


def typed_fields(
    document: Column, schema: StructType, wrapped: bool = False
) -> list[Column]:
    """Return a column for each top-level field of ``schema``; see ``typed_field``."""
    return [typed_field(document, schema, name, wrapped) for name in schema.names]


def _extract_typed_value(
    root: Column, keys: list[str], data_type: DataType, path: str, wrapped: bool
) -> Column:
    """Extract the value at ``keys`` from ``root``, the document or enclosing array element."""
    value = json.get_json_field(root, *keys) if keys else root
    match data_type:
        case StructType():
            fields = [
                _extract_typed_value(
                    root, [*keys, f.name], f.dataType, f"{path}.{f.name}", wrapped
                ).alias(f.name)
                for f in data_type
            ]
            return when(json.is_object(value), struct(*fields))
        case ArrayType(elementType=element_type):
            elements = json.as_array(value)
            if path in _OBJECT_OR_ARRAY_FIELDS:
                elements = when(json.is_object(value), array(value)).otherwise(elements)
            return transform(
                elements,
                lambda item: _extract_typed_value(
                    item, [], element_type, path, wrapped
                ),
            )
        case BooleanType():
            return json.as_boolean(value)
        case StringType():
            plain = _FIELD_READERS.get(path, json.as_string)(value)
            if path not in _WRAPPED_READERS:
                return plain
            unwrapped = _WRAPPED_READERS[path](value)
        case TimestampType():
            plain = json.as_instant(value)
            unwrapped = json.as_wrapped_instant(value)
        case IntegralType():
            plain = json.as_integer(value, data_type)
            unwrapped = json.as_wrapped_integer(value, data_type)
        case FractionalType():
            plain = json.as_number(value, data_type)
            unwrapped = json.as_wrapped_number(value, data_type)
        case _:
            raise TypeError(f"Cannot read {path} as {data_type.simpleString()}")
    return coalesce(plain, unwrapped) if wrapped else plain


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank ``line`` with its parsed ``document``, which is null if malformed."""
    lines = spark.read.text(path).toDF("line")
    return with_document(lines.filter(trim("line") != ""), "line")


def scan_documents(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "json"
) -> DataFrame:
    """Read a collection from JSON Lines or a columnar format using ``schema``.

    Numbers and dates may be plain or wrapped. Blank lines are skipped. Any other line that is not a
    JSON object fails the read, because dropping records would understate every report.
    """
    if fmt != "json":
        return spark.read.schema(schema).format(fmt).load(path)
    error_message = concat(lit(f"Not a JSON object in {path}: "), col("line"))
    is_valid = assert_true(col("document").isNotNull(), error_message).isNull()
    lines = read_json_lines(spark, path).filter(is_valid)
    return lines.select(typed_fields(col("document"), schema, wrapped=True))
