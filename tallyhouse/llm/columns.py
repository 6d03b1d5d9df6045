"""Column expressions shared by the corpus operators, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    log2,
    nullif,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how ``body`` references it.

    A named column is not enough: the optimizer inlines its expression into filters and into
    lambdas, where it would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes.

    ``combine`` must be associative, and ``values`` must be cheap to evaluate twice.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(levels, values, scan_step)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``[start, end)`` spans in an array, sorted by start."""

    def build_spans(starts: Column, max_ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(max_ends, i - 1))
        )
        new_ends = F.filter(
            max_ends, lambda end, i: coalesce(get(starts, i + 1), end + 1) > end
        )
        return arrays_zip(new_starts.alias("start"), new_ends.alias("end"))

    def merge_sorted(ordered: Column) -> Column:
        max_ends = running(ordered["end"], greatest)
        return let(
            ordered["start"],
            lambda starts: let(max_ends, lambda ends: build_spans(starts, ends)),
        )

    bounds = transform(
        spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))
    )
    return let(sort_array(bounds), merge_sorted)


def split_around_spans(content: Column, spans: Column) -> Column:
    """Return the segments of a string or binary value before, between and after merged spans."""

    def segment_before(span: Column, i: Column) -> Column:
        start = coalesce(get(spans, i - 1).end, lit(0))
        return substring(content, start + 1, span.start - start)

    tail = substr(content, coalesce(try_element_at(spans, lit(-1)).end, lit(0)) + 1)
    return concat(transform(spans, segment_before), array(tail))


def row_key(id_column: str, *content: Column | str) -> Column:
    """Build a composite key of id and content hash to distinguish rows with duplicate or null ids.

    The key sorts by id, nulls last. Its fields are nullable to match the schema after a write.
    Otherwise, joining to persisted keys would add a cast, and a subsequent aggregation on the key
    would trigger another shuffle.
    """
    return F.struct(
        when(col(id_column).isNull(), True).alias("lacks_id"),
        col(id_column).alias("id"),
        nullif(xxhash64(*content), lit(0)).alias("content"),
    )


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 16) / float(2**48)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of that name."""
    temp_column = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_column, struct)
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)
