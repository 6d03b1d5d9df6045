"""Mix data sources to target weights using systematic sampling.

Within each source, expected copy counts are summed cumulatively from a random offset, and a
document is emitted once for each integer in its interval. Documents are ordered by size, so a
source's sampled word count differs from its target by less than its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    sequence,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import (
    null_to_empty,
    row_key,
    uniform,
    unique_column_name,
    words,
)
from tallyhouse.operators.ordered import row_number, running_sum, scan_in_order
from tallyhouse.operators.skew import skewed_keys_from_counts
from tallyhouse.session import materialize

# Decimal sums are exact, so interval boundaries do not depend on partitioning.
_COPIES_TYPE = "decimal(26, 15)"
_POSITION_TYPE = "decimal(36, 15)"


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for a data mix.

    Attributes:
        weights: a mapping from source name to weight, where unlisted sources get 0, or a sequence
            of weights assigned round-robin to the sources in code point order, nulls last.
        volume: the size of the mix as a multiple of the corpus size.
        max_repeats: the cap on a source's contribution, as a multiple of its size. Any shortfall
            is redistributed among the other sources by weight.
        seed: seed for the sampling offsets and for ordering documents of equal size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute the sampling plan, with one row per input row.

    Returns only the id, ``size`` (in words), ``source_size``, ``target``, ``copies`` and ``taken``
    (``size * copies``). Null text has size 0, a null source is treated as its own source, and a
    source with no words contributes nothing. Duplicate rows are counted separately. The plan is
    deterministic for a given config, regardless of partitioning.
    """
    return _compute_copy_counts(
        docs, config, id_column, text_column, source_column
    ).select(
        col("key.id").alias(id_column),
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` specifies."""
    key = unique_column_name(docs, "key")
    copies = unique_column_name(docs, "copies")
    sampled = _compute_copy_counts(
        docs, config, id_column, text_column, source_column
    ).filter(col("copies") > 0)
    copy_counts = sampled.groupBy(col("key").alias(key)).agg(
        F.sum("copies").alias(copies)
    )
    keyed = docs.withColumn(key, row_key(id_column, text_column, source_column))
    selected = keyed.join(copy_counts, key).dropDuplicates([key])
    return selected.withColumn(copies, explode(sequence(lit(1), copies))).drop(
        key, copies
    )


def _compute_copy_counts(
    docs: DataFrame,
    config: MixConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    source_key = struct(
        col(source_column).isNull().alias("is_null"), col(source_column).alias("name")
    )
    doc_sizes = materialize(
        docs.select(
            row_key(id_column, text_column, source_column).alias("key"),
            source_key.alias("source"),
            size(words(null_to_empty(text_column))).cast("long").alias("size"),
        )
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("n")
        )
    )
    expected = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _COPIES_TYPE
    )
    targets = _with_targets(_with_weights(sources, config.weights), config)
    cumulative = scan_in_order(
        doc_sizes,
        ["source"],
        ["size", xxhash64("key", lit(config.seed)), "key"],
        {"reached": running_sum(col("expected"))},
        lookup=targets.select(
            "source", "source_size", "target", expected.alias("expected")
        ),
        hot=skewed_keys_from_counts(sources, ["source"], col("n")),
    )
    offset = uniform("source", lit(config.seed)).cast(_COPIES_TYPE)
    interval_end = col("reached").cast(_POSITION_TYPE) + offset
    n_copies = floor(interval_end) - floor(interval_end - col("expected"))
    return cumulative.withColumn("copies", n_copies.cast("long"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        lookup = map_from_arrays(lit(list(by_name)), lit(list(by_name.values())))
        weight = when(col("source.is_null"), float(weights.get(None, 0))).otherwise(
            try_element_at(lookup.cast("map<string, double>"), col("source.name"))
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    numbered = scan_in_order(
        sources.withColumn("all", lit(0)), ["all"], ["source"], {"place": row_number()}
    )
    index = ((col("place") - 1) % len(weights)).cast("int")
    return materialize(
        numbered.withColumn("weight", lit(list(map(float, weights)))[index])
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    cap = col("source_size") * float(config.max_repeats)
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        n_capped, budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * config.volume
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, budget / uncapped_weight)
        prev_n_capped = n_capped
