"""Tests for top-k search against a brute-force reference."""

from __future__ import annotations

import math
import random

import duckdb
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.search import ShardIndex, quantize, top_matches
from tests.comparison import assert_same_table
from tests.helpers import make_df, sorted_rows
from tests.llm.corpus import with_conflicting_columns

SPARSE_SCHEMA = "id long, terms array<int>, weights array<long>"
DENSE_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(query_vectors, corpus, k):
    matches = []
    for query_id, terms, weights in query_vectors:
        query = dict(zip(terms, weights, strict=True))
        scores = [
            (-sum(query.get(t, 0) * w for t, w in zip(ts, ws, strict=True)), i)
            for i, ts, ws in corpus
            if i != query_id
        ]
        matches += [
            (query_id, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(matches)


def test_nearest_embeddings_match_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_table(queries.nearest_embeddings(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("low, high", [(-3, 3), (1, 2), (-2, -1), (0, 500)])
def test_sharded_sparse_search_with_ties_matches_brute_force(spark, low, high):
    rng = random.Random(high)
    corpus = []
    for i in range(400):
        terms = rng.sample(range(30), rng.randint(0, 9))
        corpus.append((i - 100, terms, [rng.randint(low, high) for _ in terms]))
    corpus += [(1000 + i, *corpus[7][1:]) for i in range(200)]
    query_vectors = [*corpus[::7], (5000, [1, 2], [-high, -low])]
    matches = top_matches(
        make_df(spark, query_vectors, SPARSE_SCHEMA),
        make_df(spark, corpus, SPARSE_SCHEMA),
        4,
        shard_rows=150,
        block_rows=40,
    )
    assert sorted_rows(matches) == brute_force_top_k(query_vectors, corpus, 4)


def test_skips_postings_of_low_weight_terms():
    rare_terms = [[0] if i % 500 == 0 else [] for i in range(5000)]
    shard = pa.table(
        {
            "id": range(5000),
            "terms": [[*terms, 1, 2, 3] for terms in rare_terms],
            "weights": [[100] * len(terms) + [1, 2, 3] for terms in rare_terms],
        }
    )
    index = ShardIndex(shard)
    ids, scores = index.top([0, 1, 2, 3], [1, 1, 1, 1], 2, None)
    assert (ids.tolist(), scores.tolist()) == ([0, 500], [106, 106])
    assert index.postings_read < 200


def test_handles_edge_case_vectors(spark):
    vectors = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [0.5]),
        (3, []),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    corpus = quantize(
        with_conflicting_columns(make_df(spark, vectors, DENSE_SCHEMA)),
        "vec_id",
        "embedding",
    )
    matches = top_matches(corpus.filter("id = 0"), with_conflicting_columns(corpus), 5)
    assert sorted_rows(matches) == [(0, 1, 2, 32768), (0, 2, 1, 32640), (0, 3, 3, 0)]


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    single_row_df = make_df(spark, [(1, [0], [1])], SPARSE_SCHEMA)
    empty_df = make_df(spark, [], SPARSE_SCHEMA)
    for inputs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_matches(*inputs, 3).count() == 0


def test_score_overflow_raises():
    index = ShardIndex(pa.table({"id": [1], "terms": [[0]], "weights": [[2**40]]}))
    with pytest.raises(OverflowError):
        index.top([0], [2**40], 1, None)
