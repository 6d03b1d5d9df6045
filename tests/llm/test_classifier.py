"""Tests for the text classifier: FTRL updates, held-out accuracy and edge cases."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.classifier import (
    FtrlParams,
    HashedNgrams,
    score_texts,
    train_classifier,
)
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    get_physical_plan,
    generate_prose,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id long, good int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_ftrl_updates_match_hand_computed_values():
    ftrl = FtrlParams(alpha=1, beta=1, l1=0.1, l2=0)
    state = np.zeros((2, 2))
    ftrl.learn(state, np.array([0]), np.array([1.0]), 1)
    assert state.tolist() == [[-0.5, 0], [0.25, 0]]
    assert ftrl.weights(*state) == pytest.approx([0.4 / 1.5, 0])
    ftrl.learn(state, np.array([0]), np.array([1.0]), 0)
    assert state[:, 0] == pytest.approx([-0.001839, 0.570667], abs=1e-5)
    assert ftrl.weights(*state)[0] == 0


def test_features_are_order_sensitive_and_l2_normalized():
    ngrams = HashedNgrams()
    features, values = ngrams.of(b"one two three")
    assert len(features) == 3 + 2 + 1
    assert values[:-1] @ values[:-1] == pytest.approx(1)
    assert set(features) != set(ngrams.of(b"three two one")[0])


def test_held_out_recall_meets_threshold_for_each_class(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    scored = rows(queries.quality_scores(spark, sample_dir))
    assert len(scored) == len(read_sample_rows(sample_dir, "documents"))
    for doc_id, held_out, score, predicted in scored:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    for label in (0, 1):
        correct = [
            p == label
            for i, held_out, _, p in scored
            if held_out and labels.get(i) == label
        ]
        assert np.mean(correct) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels = read_sample_rows(small_dir, "labels")
    flipped = [
        {**row, "quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    before, after = (
        dict(rows(queries.quality_scores(spark, data_dir), "doc_id", "score"))
        for data_dir in (small_dir, str(tmp_path))
    )
    assert after == pytest.approx(before)


def test_training_and_scoring_handle_edge_case_rows(spark):
    texts = [
        generate_prose(i, 60) if i % 2 else generate_prose(i, 60).replace(" ", "### ")
        for i in range(40)
    ]
    labels = [(i, i % 2) for i in range(40)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (40, 0),
        (999, 1),
    ]
    noisy_tail_text = generate_prose(1, 2_000) + generate_prose(2, 150_000).replace(
        " ", "### "
    )
    docs = documents(
        spark, [*texts, None, "", noisy_tail_text, generate_prose(99, 150_000)]
    )
    docs = with_conflicting_columns(docs.union(docs.filter("doc_id = 1")))
    model = train_classifier(
        docs, make_df(spark, labels, LABELS_SCHEMA), label="good", shard_examples=15
    )
    scored = score_texts(docs, model)
    scores = dict(rows(scored, "doc_id", "score"))
    assert scored.count() == 45 and "Exchange" not in get_physical_plan(scored)
    assert scores[40] == scores[41]
    assert scores[42] < 0.5 < scores[43]


def test_max_examples_limits_training_sample(spark):
    docs = documents(spark, [f"word{i}" for i in range(200)])
    labels = make_df(spark, [(i, i % 2) for i in range(200)], LABELS_SCHEMA)
    model = train_classifier(docs, labels, label="good", max_examples=20, epochs=1)
    assert np.count_nonzero(model.weights[:-1]) == 20


def test_empty_training_set_gives_score_of_one_half(spark):
    model = train_classifier(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA), label="good", epochs=1
    )
    assert rows(score_texts(documents(spark, ["a"]), model), "score", "predicted") == [
        (0.5, 1)
    ]
    assert score_texts(documents(spark, []), model).count() == 0
