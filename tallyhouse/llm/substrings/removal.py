"""Remove every occurrence of long repeated substrings from a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    first,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from tallyhouse.llm.columns import (
    let,
    merge_spans,
    null_to_empty,
    split_around_spans,
    unique_column_name,
)
from tallyhouse.llm.substrings.difference_cover import find_repeated_windows
from tallyhouse.llm.substrings.screening import find_candidate_passages
from tallyhouse.operators.skew import hot_keys_from_counts, salted_join
from tallyhouse.session import ScratchTable, materialize, releasing_shuffles

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    block_size: int = 1 << 20,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    Adds ``removed_spans``, the ``start`` and exclusive ``end`` of each maximal removed span, and
    ``kept_bytes``, the remaining bytes, which may be cut mid-character. Existing columns with those
    names are replaced. Repeats are detected on the original input. Occurrences may overlap or be in
    the same document, but never cross a document boundary. All occurrences are removed, including
    the first, so no copy of a duplicate row's text is kept if it is long enough. Null text is
    treated as empty.

    Args:
        block_size: the minimum number of suffixes that a task sorts at once.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    content = null_to_empty(text).cast("binary")
    key_column = unique_column_name(docs, "key")
    digest = unhex(sha2(content, 256))
    distinct_texts = docs.groupBy(digest.alias("key")).agg(
        first(content).alias("content"), count("*").alias("n")
    )
    with releasing_shuffles(docs.sparkSession):
        # Exact duplicates are sorted only once, and are removed in full if they are long enough.
        with ScratchTable(distinct_texts.withColumn("end", length("content"))) as texts:
            hot_keys = hot_keys_from_counts(
                texts.withColumnRenamed("key", key_column), [key_column], col("n")
            )
            duplicates = texts.filter((col("n") > 1) & (col("end") >= min_bytes))
            full_text_spans = materialize(
                duplicates.select("key", lit(0).alias("start"), "end")
            )
            candidates = find_candidate_passages(texts, min_bytes)
        with candidates as passages:
            repeated_spans = find_repeated_windows(
                passages, min_bytes, block_size
            ).union(full_text_spans)
        merged_spans = merge_spans(collect_list(struct("start", "end"))).cast(
            _SPANS_SCHEMA
        )
        removed_spans = materialize(
            repeated_spans.groupBy("key")
            .agg(merged_spans)
            .toDF(key_column, "removed_spans")
        )

    keyed = docs.drop("removed_spans").withColumn(key_column, digest)
    joined = salted_join(
        keyed, removed_spans, [key_column], "left", row_id=id_column, hot=hot_keys
    ).drop(key_column)
    spans = coalesce("removed_spans", array().cast(_SPANS_SCHEMA))
    # Casting between binary and string neither validates nor changes the bytes.
    remaining_text = let(
        spans,
        lambda runs: array_join(
            split_around_spans(content, runs).cast("array<string>"), ""
        ),
    )
    return joined.withColumns(
        {"removed_spans": spans, "kept_bytes": remaining_text.cast("binary")}
    )
