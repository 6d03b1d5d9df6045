"""Exact top-k inner product search with MaxScore pruning (Turtle and Flood, 1995).

The corpus is partitioned into shards and the queries into blocks. Each task indexes one shard and
runs one block against it; the per-shard results are then merged. Weights may be negative.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.batches import iter_rows
from tallyhouse.session import materialize


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Quantize dense vectors to ``id``, ``terms`` (indices) and ``weights`` (``floor(scale * x)``).

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    components = col(vector_column).cast("array<double>")
    is_valid = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors.filter(is_valid).select(
        col(id_column).alias("id"),
        transform(components, lambda _, position: position).alias("terms"),
        transform(components, lambda x: floor(x * scale)).alias("weights"),
    )


def top_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 512,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs need an integer ``id``, an array of distinct integer ``terms`` and an array of their
    integer ``weights``; other columns are ignored. Missing terms have weight 0, so vectors may be
    empty or differ in length. Ties are broken by ascending id. Rows with nulls are dropped, and ids
    are deduplicated by keeping the smallest vector. Scores that overflow 64 bits raise an error.

    Args:
        skip_own_id: whether to exclude the corpus row with the same id as the query.
        shard_rows, block_rows: approximate number of corpus rows and queries a task holds.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _deduplicate_by_id(queries)
    corpus = _deduplicate_by_id(corpus)
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(1, math.ceil(corpus.count() / shard_rows))
    blocks = queries.withColumn("block", _hash_bucket(n_blocks)).withColumn(
        "shard", _explode_buckets(n_shards)
    )
    shards = corpus.withColumn("shard", _hash_bucket(n_shards)).withColumn(
        "block", _explode_buckets(n_blocks)
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = [np.empty((3, 0), np.int64)]
        if len(block) and len(shard):
            index = ShardIndex(shard)
            for query in iter_rows(block.to_batches()):
                excluded_id = query["id"] if skip_own_id else None
                ids, scores = index.top(
                    query["terms"], query["weights"], k, excluded_id
                )
                matches.append(np.stack([np.full(len(ids), query["id"]), ids, scores]))
        return pa.table(list(np.hstack(matches)), names=["query_id", "id", "score"])

    # Each (block, shard) pair is small but compute-heavy, so AQE must not coalesce the partitions.
    n_tasks = min(
        n_blocks * n_shards, 8 * corpus.sparkSession.sparkContext.defaultParallelism
    )
    task_id = pmod(col("block") * n_shards + col("shard"), lit(n_tasks)).cast("int")
    blocks, shards = (
        df.withColumn("task", task_id)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "block", "shard")
        for df in (blocks, shards)
    )
    per_shard = blocks.cogroup(shards).applyInArrow(
        search_shard, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return per_shard.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    non_null = vectors.select(col("id").cast("long"), "terms", "weights").dropna()
    deduplicated = non_null.groupBy("id").agg(
        F.min(struct("terms", "weights")).alias("vector")
    )
    return materialize(deduplicated.select("id", "vector.*"))


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("id"), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_buckets - 1)))


class _QueryTerm(NamedTuple):
    """A query term. ``bound`` is the upper bound on its score contribution within one shard."""

    bound: int
    term: int
    weight: int


class ShardIndex:
    """Inverted index for one shard. Each posting is a row index (in id order) and a weight."""

    def __init__(self, shard: pa.Table) -> None:
        shard = shard.sort_by("id").combine_chunks()
        self._ids = shard["id"].to_numpy()
        terms = pc.list_flatten(shard["terms"]).to_numpy()
        term_order = np.argsort(terms, kind="stable")
        rows = pc.list_parent_indices(shard["terms"]).to_numpy()[term_order]
        weights = (
            pc.list_flatten(shard["weights"]).to_numpy().astype(np.int64)[term_order]
        )
        vocabulary, starts, counts = np.unique(
            terms[term_order], True, return_counts=True
        )
        self._postings = {
            term: (rows[start:end], weights[start:end])
            for term, start, end in zip(
                vocabulary.tolist(), starts, starts + counts, strict=True
            )
        }
        self._extremes = {
            term: (int(row_weights.min()), int(row_weights.max()))
            for term, (_, row_weights) in self._postings.items()
        }
        self.postings_read = 0

    def top(
        self, terms: list[int], weights: list[int], k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the shard's top ``k`` rows for one query."""
        query = self._by_bound(terms, weights)
        # Entry n is the maximum combined contribution of the n terms with the lowest bounds.
        cumulative_bounds = [0, *accumulate(term.bound for term in query)]
        rows = np.flatnonzero(self._ids != excluded_id)

        # Score the top quarter of terms by bound to find candidates for an initial threshold.
        n_unscored = 3 * len(query) // 4
        scores = self._traverse(query[n_unscored:])[rows]
        threshold = self._threshold(query[:n_unscored], rows, scores, k)

        # Terms whose cumulative bound is below the threshold are non-essential.
        n_nonessential = max(
            0, bisect_left(cumulative_bounds, threshold, hi=n_unscored + 1) - 1
        )
        scores += self._traverse(query[n_nonessential:n_unscored])[rows]
        threshold = max(
            threshold, self._threshold(query[:n_nonessential], rows, scores, k)
        )

        for n in range(n_nonessential, 0, -1):
            is_competitive = scores + cumulative_bounds[n] >= threshold
            _, term, weight = query[n - 1]
            rows = rows[is_competitive]
            scores = scores[is_competitive] + weight * self._probe(term, rows)
        candidates = np.flatnonzero(scores >= threshold)
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        return self._ids[rows[top_k]], scores[top_k]

    def _traverse(self, essential_terms: list[_QueryTerm]) -> np.ndarray:
        """Compute each row's partial score by scanning the given terms' full posting lists."""
        scores = np.zeros(len(self._ids), np.int64)
        for _, term, weight in essential_terms:
            rows, row_weights = self._postings[term]
            scores[rows] += weight * row_weights
            self.postings_read += len(rows)
        return scores

    def _by_bound(self, terms: list[int], weights: list[int]) -> list[_QueryTerm]:
        """Return the query terms that occur in the shard, sorted by ascending upper bound."""
        query, max_abs_score = [], 0
        for term, weight in zip(terms, weights, strict=True):
            if weight and term in self._extremes:
                low, high = self._extremes[term]
                query.append(
                    _QueryTerm(max(0, weight * low, weight * high), term, weight)
                )
                max_abs_score += abs(weight) * max(-low, high, 1)
        if max_abs_score >= 2**62:
            raise OverflowError("Scores could exceed 64 bits; use smaller weights")
        return sorted(query)

    def _threshold(
        self,
        unscored_terms: list[_QueryTerm],
        rows: np.ndarray,
        partial_scores: np.ndarray,
        k: int,
    ) -> float:
        """Return a lower bound on the k-th best score by fully scoring the top candidates."""
        if len(rows) < k:
            return -math.inf
        candidates = np.argpartition(partial_scores, max(0, len(rows) - 4 * k))[
            -4 * k :
        ]
        rows = rows[candidates]
        scores = partial_scores[candidates]
        for _, term, weight in unscored_terms:
            scores += weight * self._probe(term, rows)
        return int(np.sort(scores)[-k])

    def _probe(self, term: int, target_rows: np.ndarray) -> np.ndarray:
        """Binary search a term's posting list for its weight in each target row (0 if absent)."""
        rows, row_weights = self._postings[term]
        positions = np.minimum(rows.searchsorted(target_rows), len(rows) - 1)
        self.postings_read += len(target_rows)
        return row_weights[positions] * (rows[positions] == target_rows)
