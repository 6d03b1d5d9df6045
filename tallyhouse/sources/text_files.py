"""Assign line numbers to text files without shuffling their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    struct,
    xxhash64,
)

from tallyhouse.operators.ordered import running_sum, scan_in_order
from tallyhouse.operators.skew import hot_keys_from_counts
from tallyhouse.session import materialize

# Each row of the split offsets table takes about 100 bytes.
_MAX_BROADCAST_SPLITS = 500_000


def read_numbered_texts(
    spark: SparkSession, path: str, whole_files: bool = False
) -> DataFrame:
    """Read each line or whole file as a row of ``number``, ``savedAt``, ``text`` and ``file``.

    Numbering starts at 1 and continues across files in name order. ``file`` is a hash of the
    file's path and lines, which identifies the file when it is read again.

    A first pass only counts the lines in each file split. The resulting small table of offsets is
    broadcast, so the text itself is not shuffled.
    """
    # Pin this setting, or splits depend on the core count, which may change between the two passes.
    conf_key = "spark.sql.files.minPartitionNum"
    spark.conf.set(
        conf_key,
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism,
    )
    texts = spark.read.text(path, wholetext=whole_files).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("row"),
        col("_metadata.file_modification_time").alias("savedAt"),
        col("value").alias("text"),
    )
    split_key = struct(xxhash64("path"), "start", shiftright("row", 33)).alias("split")
    offsets = _compute_split_offsets(texts).select(
        split_key, col("row").alias("first_row"), "first", "file"
    )
    with_offsets = texts.select("*", split_key).join(offsets, "split", "left")
    row_number = coalesce(
        col("first") + col("row") - col("first_row"),
        raise_error(
            lit(f"{path} is no longer split the way it was when it was counted")
        ),
    )
    return with_offsets.select(row_number.alias("number"), "savedAt", "text", "file")


def _compute_split_offsets(texts: DataFrame) -> DataFrame:
    """Compute each split's first ``row`` id, starting number (``first``) and ``file`` hash."""
    split_stats = materialize(
        texts.groupBy(lit(0).alias("all"), "path", "start").agg(
            F.min("row").alias("row"),
            count("*").alias("n"),
            F.sum(xxhash64("text").cast("decimal(20, 0)")).alias("checksum"),
        )
    )
    n_splits = split_stats.count()
    hot_keys = hot_keys_from_counts(split_stats.limit(1), ["all"], lit(n_splits))
    running_aggs = {"last": running_sum(col("n"))}
    checksum = F.sum("checksum").over(Window.partitionBy("path"))
    offsets = scan_in_order(
        split_stats, ["all"], ["path", "start"], running_aggs, hot=hot_keys
    ).withColumns(
        {
            "first": col("last") - col("n") + 1,
            "file": md5(concat_ws(" ", "path", checksum)),
        }
    )
    offsets = materialize(offsets)
    return broadcast(offsets) if n_splits <= _MAX_BROADCAST_SPLITS else offsets
