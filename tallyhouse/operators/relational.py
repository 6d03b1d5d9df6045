"""Reshaping and join helpers composed of multiple DataFrame operations."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    max_by,
    min_by,
    octet_length,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.ordered import row_number, scan_in_order
from tallyhouse.operators.skew import find_hot_keys, salted_join
from tallyhouse.session import materialize

# A Spark row is limited to 2 GB and can take up to twice the size of its JSON representation.
_MAX_CHILD_GROUP_BYTES = 1 << 30


def flatten_struct(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """Replace a struct column with its fields. No-op if the column is missing or not a struct."""
    if column not in df.columns or not isinstance(
        df.schema[column].dataType, StructType
    ):
        return df
    names = df.schema[column].dataType.names
    return df.select(
        "*", *(df[column][name].alias(prefix + name) for name in names)
    ).drop(column)


def drop_columns_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop every column whose name contains a match of the regular expression."""
    return df.drop(*filter(re.compile(pattern).search, df.columns))


def dedupe_column_names(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence."""
    names = df.columns
    indexed = df.toDF(*(f"_{index}" for index in range(len(names))))
    return indexed.select(
        *(col(f"_{names.index(name)}").alias(name) for name in dict.fromkeys(names))
    )


def last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row of each group by ``order``.

    Uses an aggregate rather than a window, so partial aggregation reduces each group to one row
    per task before the shuffle.
    """
    return _pick_per_group(max_by, df, keys, order)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by ``order``; see ``last_per_group``."""
    return _pick_per_group(min_by, df, keys, order)


def top_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    score: Column,
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Return the row with the highest numeric ``score`` in each group.

    Ties are broken by ``tiebreakers`` in ascending order. Rows with a null score are ignored, so
    groups with only null scores are dropped.
    """
    return first_per_group(df.filter(score.isNotNull()), keys, [-score, *tiebreakers])


def _pick_per_group(agg_func, df: DataFrame, keys: Sequence[str], order) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(agg_func(payload, struct(*order)).alias("_row"))
    return aggregated.select(*keys, "_row.*").select(df.columns)


def left_join_keys(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str] = (),
) -> DataFrame:
    """Left-join on pairs of columns with null-safe equality. ``right_on`` defaults to ``left_on``.

    A right join key is kept only if its name differs from the corresponding left key.
    """
    key_pairs = list(zip(left_on, right_on or left_on, strict=True))
    keyed = right.withColumn(
        "_keys", struct(*dict.fromkeys(rkey for _, rkey in key_pairs))
    )
    join_condition = [
        left[lkey].eqNullSafe(col("_keys")[rkey]) for lkey, rkey in key_pairs
    ]
    shared_keys = (rkey for lkey, rkey in key_pairs if lkey == rkey)
    return left.join(keyed.drop(*shared_keys), join_condition, "left").drop("_keys")


def left_join_suffixed(
    left: DataFrame, right: DataFrame, key: str, unique: bool = False
) -> DataFrame:
    """Left-join on ``key``, suffixing overlapping non-key columns with ``_x`` and ``_y``.

    A left row appears once per match. Unless ``right`` is declared ``unique`` by key, it may
    contain any number of rows per key.
    """
    overlapping_cols = (set(left.columns) & set(right.columns)) - {key}
    left = left.withColumnsRenamed({name: f"{name}_x" for name in overlapping_cols})
    right = right.withColumnsRenamed({name: f"{name}_y" for name in overlapping_cols})
    joined = (
        left.join(right, key, "left")
        if unique
        else salted_join(right, left, [key], "right")
    )
    return joined.select(
        *left.columns, *(name for name in right.columns if name != key)
    )


def lookup_nested(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str,
    child_key: str,
    *,
    child_id: str,
    into: str,
    max_bytes: int = _MAX_CHILD_GROUP_BYTES,
) -> DataFrame:
    """Nest each parent's child rows in the array column ``into``, sorted by ``child_id``.

    The join is null-safe, and a parent without children gets an empty array. Raises ``ValueError``
    before building any arrays if a parent's children exceed ``max_bytes`` as JSON.
    """
    parent_df, child_df = _group_children_by_parent(
        parents, children, parent_key, child_key, child_id
    )
    sizes = child_df.groupBy("_parent").agg(
        F.sum(octet_length(to_json("_child"))).alias("size")
    )
    oversized = materialize(sizes.filter(col("size") > max_bytes))
    if row := oversized.join(parent_df, "_parent", "left_semi").first():
        raise ValueError(
            f"The children of {parent_key} {row[0][0]!r} take {row.size:,} bytes, more than "
            f"the {max_bytes:,} that fit into one row. Use nest_in_pages for families this large."
        )
    # Any remaining oversized groups are orphans, but must still be excluded from collect_list.
    nested = (
        child_df.join(oversized, "_parent", "left_anti")
        .groupBy("_parent")
        .agg(sort_array(collect_list("_child")).alias(into))
    )
    joined = salted_join(parent_df, nested, ["_parent"], "left")
    return joined.withColumn(into, coalesce(into, array())).drop("_parent")


def _group_children_by_parent(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str,
    child_key: str,
    child_id: str,
) -> tuple[DataFrame, DataFrame]:
    child_struct = struct(
        child_id, *(name for name in children.columns if name != child_id)
    )
    # Wrap the join key in an array to make the join null-safe.
    child_df = children.select(
        array(child_key).alias("_parent"), child_struct.alias("_child")
    )
    return parents.withColumn("_parent", array(parent_key)), child_df


def nest_in_pages(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str,
    child_key: str,
    *,
    child_id: str,
    into: str,
    page_size: int,
) -> DataFrame:
    """Nest children like ``lookup_nested``, but with one row per parent and 0-based ``page``.

    Each page holds at most ``page_size`` children, so no group is too large for a row or a task.
    """
    parents, child_df = _group_children_by_parent(
        parents, children, parent_key, child_key, child_id
    )
    hot_keys = find_hot_keys(child_df, ["_parent"])
    order = [col("_child")[child_id]]
    pages = (
        scan_in_order(
            child_df, ["_parent"], order, {"_position": row_number()}, hot=hot_keys
        )
        .groupBy("_parent", floor((col("_position") - 1) / page_size).alias("page"))
        .agg(sort_array(collect_list("_child")).alias(into))
    )
    with_children = salted_join(
        pages, parents, ["_parent"], row_id="page", hot=hot_keys
    )
    without_children = parents.join(
        child_df.select("_parent").distinct(), "_parent", "left_anti"
    )
    empty_pages = without_children.withColumns({"page": lit(0), into: array()})
    return empty_pages.unionByName(with_children).drop("_parent")
