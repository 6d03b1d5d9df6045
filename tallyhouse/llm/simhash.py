"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing.

Following Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012), two
fingerprints within a given Hamming distance must be within a smaller radius in at least one
segment. Each fingerprint therefore probes a small Hamming ball around each of its segments, and
candidate pairs are verified on all 64 bits. Fingerprints are deduplicated first, so exact
duplicates are searched only once.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.llm.batches import map_values
from tallyhouse.llm.columns import null_to_empty, row_key, unique_column_name
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import skewed_keys_from_counts, salted_join
from tallyhouse.session import materialize

_VOTE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and index settings for near-duplicate detection.

    Attributes:
        shingle_words: the number of words per shingle.
        max_distance: the maximum Hamming distance between linked fingerprints.
        n_segments: the number of indexes. A segment should have about log2(documents) bits.
        crowded_bucket: the maximum number of fingerprints in a bucket that is compared pairwise.

    ``n_segments`` and ``crowded_bucket`` affect performance only, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    n_segments: int = 2
    crowded_bucket: int = 64


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    tokens = text.lower().split()
    shifted = (tokens[i:] for i in range(min(shingle_words, len(tokens))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], ">u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Text is split on ASCII whitespace, and A to Z are lowercased. Text shorter than a shingle forms
    a single shingle. Null and blank texts have fingerprint 0 and are linked like any other.
    Duplicate rows are preserved and share a group. Null ids sort last. Other columns are dropped.
    """
    fingerprints = _compute_fingerprints(docs, config, id_column, text)
    distinct_fingerprints = _deduplicate_fingerprints(fingerprints)
    hot_keys = skewed_keys_from_counts(
        distinct_fingerprints, ["fingerprint"], col("n_rows")
    )
    components = _assign_components(distinct_fingerprints, config)
    labelled = salted_join(
        fingerprints, components, ["fingerprint"], row_id="key", hot=hot_keys
    )
    return labelled.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group of ``find_near_duplicate_groups``."""
    key_column = unique_column_name(docs, "key")
    components = _assign_components(
        _deduplicate_fingerprints(_compute_fingerprints(docs, config, id_column, text)),
        config,
    )
    keyed = docs.withColumn(key_column, row_key(id_column, text))
    canonical_keys = components.filter(col("own") == col("first")).select(
        col("own").alias(key_column)
    )
    return (
        keyed.join(canonical_keys, key_column)
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def _compute_fingerprints(
    docs: DataFrame, config: SimHashConfig, id_column: str, text: str
) -> DataFrame:
    fingerprint_fn = functools.partial(
        fingerprint_of, shingle_words=config.shingle_words
    )
    fingerprint = map_values(null_to_empty(text).cast("binary"), fingerprint_fn, "long")
    key = row_key(id_column, text)
    return materialize(docs.select(key.alias("key"), fingerprint.alias("fingerprint")))


def _deduplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    return materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("own"), count("*").alias("n_rows")
        )
    )


def _assign_components(
    distinct_fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Label each fingerprint with ``first``, the smallest row key in its connected component."""
    roots = connected_components(
        link_fingerprints(distinct_fingerprints.select("fingerprint"), config)
    )
    linked = materialize(
        distinct_fingerprints.join(roots.toDF("fingerprint", "root"), "fingerprint")
    )
    components = linked.groupBy("root").agg(
        F.min("own").alias("first"), count("*").alias("size")
    )
    hot_keys = skewed_keys_from_counts(components, ["root"], col("size"))
    members = linked.select("fingerprint", "root")
    labelled = salted_join(
        members, components, ["root"], row_id="fingerprint", hot=hot_keys
    )
    canonical_key = coalesce("first", "own").alias("first")
    return distinct_fingerprints.join(labelled, "fingerprint", "left").select(
        "fingerprint", "own", canonical_key
    )


def link_fingerprints(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return enough near-duplicate pairs to give the same connected components as all of them."""
    fingerprint = col("fingerprint")
    other = col("other")
    segments = _split_segments(config)
    index = _assign_buckets(fingerprints, [(bits, 0) for bits, _ in segments])
    # Each pair only needs to be found in one direction.
    probes = _assign_buckets(fingerprints, segments).filter(
        col("value") <= fingerprint.bitwiseAND(col("segment"))
    )

    bucket_keys = ["segment", "value"]
    bucket_sizes = index.groupBy(bucket_keys).count()
    hot_buckets = materialize(
        bucket_sizes.filter(col("count") > config.crowded_bucket).select(bucket_keys)
    )
    small_bucket_index = index.join(
        hot_buckets, bucket_keys, "left_anti"
    ).withColumnRenamed("fingerprint", "other")
    is_close = bit_count(fingerprint.bitwiseXOR(other)).between(1, config.max_distance)
    edges = (
        probes.join(small_bucket_index, bucket_keys)
        .filter(is_close)
        .select(fingerprint, other)
    )
    if hot_buckets.isEmpty():
        return edges
    hot_fingerprints = (
        probes.join(hot_buckets, bucket_keys, "left_semi")
        .select(fingerprint)
        .distinct()
    )
    return edges.union(_link_through_midpoints(hot_fingerprints, config.max_distance))


def _split_segments(config: SimHashConfig) -> list[tuple[range, int]]:
    """Return each segment's bit range and search radius.

    A pair that exceeds every radius differs in at least ``max_distance + 1`` bits.
    """
    n = config.n_segments
    radii = ((config.max_distance - i) // n for i in range(n))
    return [
        (range(64 * i // n, 64 * (i + 1) // n), r)
        for i, r in enumerate(radii)
        if r >= 0
    ]


def _bit_mask(bits: range | tuple[int, ...]) -> int:
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)


def _flip_masks(bits: range, radius: int) -> Column:
    """Return every XOR mask that flips at most ``radius`` of the given bits."""
    masks = [
        _bit_mask(subset) for n in range(radius + 1) for subset in combinations(bits, n)
    ]
    return lit(np.array(masks, np.int64))


def _assign_buckets(
    fingerprints: DataFrame, segments: list[tuple[range, int]]
) -> DataFrame:
    """Return one row per fingerprint, ``segment`` mask and ``value`` within the segment's radius."""
    hamming_balls = [
        struct(
            lit(_bit_mask(bits)).cast("long").alias("segment"),
            _flip_masks(bits, r).alias("flips"),
        )
        for bits, r in segments
    ]
    exploded = fingerprints.select("fingerprint", inline(array(*hamming_balls))).select(
        "fingerprint", "segment", explode("flips").alias("flip")
    )
    value = col("fingerprint").bitwiseAND(col("segment")).bitwiseXOR(col("flip"))
    return exploded.select("fingerprint", "segment", value.alias("value"))


def _link_through_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link near duplicates at a fixed cost per fingerprint, regardless of density.

    Any two fingerprints within ``max_distance`` share a midpoint in Hamming space. Each fingerprint
    generates all points within half that distance, rounded up. It is then within ``max_distance``
    of any fingerprint that is within half the distance, rounded down, of such a point, so it is
    linked to the smallest of those.
    """
    fingerprint = col("fingerprint")
    flip = col("flip")
    exploded = fingerprints.withColumn(
        "flip", explode(_flip_masks(range(64), (max_distance + 1) // 2))
    )
    candidate = when(bit_count(flip) <= max_distance // 2, fingerprint)
    min_candidate = F.min(candidate).over(
        Window.partitionBy(fingerprint.bitwiseXOR(flip))
    )
    return exploded.select(fingerprint, min_candidate.alias("other")).filter(
        fingerprint != col("other")
    )
