"""Text classification using logistic regression on hashed word n-grams.

Training uses the follow-the-regularised-leader (FTRL) updates of McMahan et al., "Ad Click
Prediction: a View from the Trenches" (2013). Shards of the training set are processed in parallel
and their states are averaged after each epoch. Scoring is one sparse dot product per text and
requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from tallyhouse.llm.batches import iter_rows, map_values
from tallyhouse.llm.columns import null_to_empty, uniform
from tallyhouse.session import ScratchTable, releasing_shuffles

# Punctuation runs and newlines are tokens too, since they help distinguish prose from junk.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+|\n")
# Replaces a token equal to the previous one, so repetition is detected regardless of vocabulary.
_REPEAT_MARKER = np.uint64(1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashedNgrams:
    """Maps the 1- to ``max_words``-grams of a text to ``2 ** bits`` features, plus an intercept."""

    bits: int = 18
    max_words: int = 2

    @property
    def size(self) -> int:
        return 2**self.bits + 1

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and values (square roots of relative frequencies)."""
        tokens = np.fromiter(
            map(xxhash.xxh3_64_intdigest, _TOKEN.findall(text)), np.uint64
        )
        tokens[1:][tokens[1:] == tokens[:-1]] = _REPEAT_MARKER
        ngrams = [tokens * _GOLDEN_RATIO]
        for n in range(1, self.max_words):
            ngrams.append((ngrams[-1][:-1] + tokens[n:]) * _GOLDEN_RATIO)
        buckets = (np.concatenate(ngrams) >> np.uint64(64 - self.bits)).astype(np.int32)
        indices, counts = np.unique(buckets, return_counts=True)
        values = np.sqrt(counts / max(len(buckets), 1))
        return np.append(indices, self.size - 1), np.append(values, 1.0)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate schedule (``alpha``, ``beta``) and L1/L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place with one example.

        The state holds each feature's accumulated adjusted (``z``) and squared (``n``) gradients.
        """
        z, n = state[:, indices]
        weights = self.weights(z, n)
        gradient = (_logistic(weights @ values) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[:, indices] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True)
class TextClassifier:
    """A trained model. Its size depends on the number of features, not on the corpus."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def probability(self, text: bytes) -> float:
        """Return the predicted probability of label 1 for a text."""
        indices, values = self.ngrams.of(text)
        return _logistic(self.weights[indices] @ values)


def _logistic(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


def score_texts(
    docs: DataFrame, model: TextClassifier, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``).

    A score depends only on the row's full text, so duplicate rows get the same score. Null and
    empty texts are scored on the intercept alone. Existing columns with these names are replaced.
    """
    score = map_values(
        null_to_empty(text_column).cast("binary"), model.probability, "double"
    )
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    ngrams: HashedNgrams = HashedNgrams(),
    ftrl: FtrlParams = FtrlParams(),
    epochs: int = 4,
    max_examples: int = 40_000,
    shard_examples: int = 4_000,
) -> TextClassifier:
    """Train a classifier on ``docs``, joined by id to the binary ``label`` column of ``labels``.

    Null ids and null labels are ignored, and multiple labels for the same id are averaged. Null
    text is treated as empty. With no training examples, every text scores 0.5.

    Args:
        max_examples: maximum number of labelled ids to train on, sampled by hash. The limit allows
            the labels to be broadcast, which avoids shuffling the corpus for the join.
        shard_examples: approximate number of examples per task in each epoch.
    """
    sampled_labels = broadcast(_sample_labels(labels, id_column, label, max_examples))
    texts = docs.select(
        col(id_column).alias("id"),
        null_to_empty(text_column).cast("binary").alias("text"),
    )
    state = np.zeros((2, ngrams.size))
    with releasing_shuffles(docs.sparkSession), ScratchTable(
        texts.join(sampled_labels, "id")
    ) as examples:
        n_shards = max(1, math.ceil(examples.count() / shard_examples))
        for epoch in range(epochs):
            shuffle_key = xxhash64("id", lit(epoch))
            shards = examples.repartitionById(
                n_shards, pmod(shuffle_key, lit(n_shards)).cast("int")
            )
            ordered = shards.sortWithinPartitions(shuffle_key, "text").select(
                "text", "label"
            )
            state = state + _sum_shard_updates(ordered, state, ngrams, ftrl) / n_shards
    return TextClassifier(ngrams, ftrl.weights(*state))


def _sample_labels(
    labels: DataFrame, id_column: str, label: str, limit: int
) -> DataFrame:
    non_null = labels.select(
        col(id_column).alias("id"), col(label).alias("label")
    ).dropna()
    # Downsample first so the input to the final top-N task does not grow with the table.
    sampled = non_null.filter(uniform("id") < 2 * limit / max(non_null.count(), 1))
    return (
        sampled.groupBy("id")
        .agg(avg("label").alias("label"))
        .sort(uniform("id"))
        .limit(limit)
    )


def _sum_shard_updates(
    shards: DataFrame, state: np.ndarray, ngrams: HashedNgrams, ftrl: FtrlParams
) -> np.ndarray:
    """Train on each partition starting from ``state``, and return the sum of the state deltas."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for example in iter_rows(batches):
            ftrl.learn(local_state, *ngrams.of(example["text"]), example["label"])
        z, n = local_state - broadcast_state.value
        updated = np.flatnonzero((z != 0) | (n != 0))
        yield pa.record_batch({"feature": updated, "z": z[updated], "n": n[updated]})

    deltas = shards.mapInArrow(train_partition, "feature long, z double, n double")
    indices, z, n = deltas.groupBy("feature").sum("z", "n").toArrow().columns
    broadcast_state.unpersist()
    total_delta = np.zeros_like(state)
    total_delta[:, indices.to_numpy()] = z.to_numpy(), n.to_numpy()
    return total_delta
