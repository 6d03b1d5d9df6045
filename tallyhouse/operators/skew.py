"""Hot key detection and skew-aware joins and aggregations."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.session import get_shuffle_partitions

# Session config: the row count at which a group is split across multiple tasks.
HOT_GROUP_ROWS = "spark.tallyhouse.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 250_000

# Expected number of sampled rows for a group at the threshold; 100 gives a 10% standard error.
_MIN_SAMPLE_HITS = 100

# Groups smaller than this are not worth splitting, regardless of their share of the rows.
_SMALL_TABLE_ROWS = 100

_SALT = "_salt"
# Number of salt buckets for a key at the hot key threshold.
_MIN_SALT_BUCKETS = 8


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of the key columns, identified by hash. Falsy if empty.

    Hot keys only affect how rows are partitioned, never the results.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    # Row count of each key, as a multiple of the threshold used to detect it.
    loads: tuple[float, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def holds_row(self) -> Column:
        """Whether the row has a hot key; never null."""
        return xxhash64(*self.keys).isin(*self.hashes)

    def n_salts(self, spark: SparkSession) -> Column:
        """Return the salt bucket count for a row's key: scaled by size if hot, otherwise 1."""
        max_buckets = get_shuffle_partitions(spark)
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, load in zip(self.hashes, self.loads, strict=True):
            hashes_by_bucket_count[
                min(max_buckets, _MIN_SALT_BUCKETS << math.ceil(math.log2(load)))
            ].append(key_hash)
        hash_col = xxhash64(*self.keys)
        return coalesce(
            *(
                when(hash_col.isin(hashes), n)
                for n, hashes in hashes_by_bucket_count.items()
            ),
            lit(1),
        )


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the configured row count at which a group is considered hot."""
    return int(spark.conf.get(HOT_GROUP_ROWS, str(_DEFAULT_HOT_GROUP_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample the key columns of ``df`` to detect groups too large for a single task."""
    fraction = min(1.0, _MIN_SAMPLE_HITS / get_hot_group_threshold(df.sparkSession))
    sample_counts = (
        df.select(*keys).sample(fraction=fraction, seed=0).groupBy(*keys).count()
    )
    return hot_keys_from_counts(sample_counts, keys, col("count") / fraction)


def hot_keys_from_counts(
    group_counts: DataFrame, keys: Sequence[str], n_rows: Column
) -> HotKeys:
    """Return the hot keys from a DataFrame of row counts per group.

    Returns at most as many keys as there are shuffle partitions. The cap is safe because any
    lower-ranked key has fewer rows than an average partition.
    """
    return _collect_hot_keys(
        group_counts, keys, n_rows, get_hot_group_threshold(group_counts.sparkSession)
    )


def skewed_keys_from_counts(
    group_counts: DataFrame, keys: Sequence[str], n_rows: Column
) -> HotKeys:
    """Like ``hot_keys_from_counts``, but also include keys that fill an average partition."""
    total_rows = group_counts.agg(F.sum(n_rows)).first()[0] or 0
    return _collect_hot_keys(
        group_counts,
        keys,
        n_rows,
        get_skew_threshold(group_counts.sparkSession, total_rows),
    )


def get_skew_threshold(spark: SparkSession, total_rows: int) -> float:
    """Return the row count at which a group is hot, or skewed relative to ``total_rows``."""
    return min(
        get_hot_group_threshold(spark),
        max(_SMALL_TABLE_ROWS, total_rows / get_shuffle_partitions(spark)),
    )


def _collect_hot_keys(
    group_counts: DataFrame, keys: Sequence[str], n_rows: Column, threshold: float
) -> HotKeys:
    top_keys = (
        group_counts.filter(n_rows >= threshold)
        .select(xxhash64(*keys), (n_rows / threshold).alias("load"))
        .orderBy(desc("load"))
        .take(get_shuffle_partitions(group_counts.sparkSession))
    )
    return HotKeys(tuple(keys), *zip(*top_keys, strict=True))


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    row_id: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join a potentially skewed DataFrame to one with few rows per join key.

    Each hot key is salted according to its size, and only its rows in ``lookup_df`` are
    replicated across the salt buckets. Falls back to a regular join if there are no hot keys.

    Args:
        how: ``inner``, ``left``, ``right``, ``left_semi`` or ``left_anti``.
        row_id: a column that identifies the rows of ``skewed_df``. If omitted, salting
            requires an extra shuffle.
        hot: precomputed hot keys of ``skewed_df``, if available.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how}")
    on = list(on)
    if skewed_df.select(on).dtypes != lookup_df.select(on).dtypes:
        raise ValueError(f"Both sides must give {on} the same types")
    hot = find_hot_keys(skewed_df, on) if hot is None else hot
    if not hot:
        return skewed_df.join(lookup_df, on, how)
    if how == "right":
        matched = salted_join(skewed_df, lookup_df, on, row_id=row_id, hot=hot)
        unmatched = lookup_df.join(skewed_df.select(on).distinct(), on, "left_anti")
        return matched.unionByName(unmatched, allowMissingColumns=True)

    # Both salt sources are deterministic, so a retried task assigns each row the same salt.
    spark = skewed_df.sparkSession
    if row_id is None:
        skewed_df = skewed_df.repartition(get_shuffle_partitions(spark))
        salt_source = spark_partition_id()
    else:
        salt_source = xxhash64(row_id)
    n_salts = hot.n_salts(spark)
    salted = skewed_df.withColumn(_SALT, pmod(salt_source, n_salts).cast("int"))
    replicated = lookup_df.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the named group-level aggregates to every row. Null is a valid grouping key.

    Regular groups use a window. Hot groups are aggregated separately and the results are
    broadcast back, so their rows are never shuffled.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    window_exprs = {
        name: expr.over(Window.partitionBy(*keys)) for name, expr in aggregates.items()
    }
    if not hot:
        return df.withColumns(window_exprs)
    hot_rows = df.filter(hot.holds_row).withColumn("_group", struct(*keys))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    hot_aggregates = hot_rows.groupBy("_group").agg(*agg_exprs)
    # Safe to broadcast: one row per hot key, capped at the number of shuffle partitions.
    hot_rows = hot_rows.join(broadcast(hot_aggregates), "_group").drop("_group")
    return df.filter(~hot.holds_row).withColumns(window_exprs).unionByName(hot_rows)
