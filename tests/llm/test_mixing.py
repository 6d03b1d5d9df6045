"""Tests for source mixing: per-source target sizes and how closely sampling matches them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.helpers import make_df, rows, sorted_rows
from tests.llm.corpus import with_conflicting_columns, read_sample_rows, split_words

DOCS_SCHEMA = "doc_id long, text string, source string"


def test_sampled_source_sizes_are_within_one_document_of_target(
    spark, stressed, sample_dir
):
    docs = {doc["doc_id"]: doc for doc in read_sample_rows(sample_dir, "documents")}
    plan = sorted_rows(queries.source_mix(spark, sample_dir))
    assert [row[:2] for row in plan] == [
        (i, len(split_words(docs[i]["text"]))) for i in sorted(docs)
    ]
    sources = defaultdict(list)
    for doc_id, size, source_size, target, sampled_size, copies in plan:
        assert (
            math.floor(target / source_size)
            <= copies
            <= math.ceil(target / source_size)
            <= 2
        )
        sources[docs[doc_id]["source"], source_size, target].append(
            (size, sampled_size)
        )
    for (_, source_size, target), size_pairs in sources.items():
        sizes, sampled_sizes = zip(*size_pairs, strict=True)
        assert sum(sizes) == source_size and abs(sum(sampled_sizes) - target) < max(
            sizes
        )
    assert sum(key[2] for key in sources) == pytest.approx(
        1.5 * sum(key[1] for key in sources)
    )
    assert sorted_rows(queries.source_mix(stressed, sample_dir)) == plan


@pytest.mark.parametrize(
    "recipe, targets",
    [
        # Split 600 words by weights 3, 1, 2, 3: "B" hits its cap first, then its excess caps "é".
        (MixConfig((3, 1, 2), volume=1.5), [20, 100, 180, 300]),
        (MixConfig({"a": 1, None: 3}, volume=0.5), [0, 50, 0, 150]),
        (MixConfig({"B": 1, "é": 1}), [20, 0, 180, 0]),
        (MixConfig({}), [0, 0, 0, 0]),
    ],
)
def test_targets_match_hand_computed_values(spark, recipe, targets):
    sizes = {"B": 10, "a": 100, "é": 90, None: 200}
    docs = make_df(
        spark,
        [(i, "w " * n, source) for i, (source, n) in enumerate(sizes.items())],
        DOCS_SCHEMA,
    )
    plan = sorted_rows(plan_mix(docs, recipe), "doc_id", "target")
    assert [target for _, target in plan] == pytest.approx(targets)


def test_mix_replicates_rows_according_to_plan(spark):
    input_rows = [
        (i, "w " * (i % 7), "hot" if i % 2 else f"s{i % 20}") for i in range(200)
    ]
    input_rows += [*[(500, "a b", "hot")] * 3, (None, "a", None), (501, None, "void")]
    input_rows += [(502, "w " * 100_000, "long")]
    docs = with_conflicting_columns(make_df(spark, input_rows, DOCS_SCHEMA))
    plan = rows(plan_mix(docs, queries.STANDARD_MIX), "doc_id", "copies")
    mixed = mix_documents(docs.repartition(3), queries.STANDARD_MIX)
    assert (
        len(plan) == len(input_rows)
        and (501, 0) in plan
        and mixed.columns == docs.columns
    )
    assert Counter(rows(mixed, "doc_id")) == Counter(
        (i,) for i, n in plan for _ in range(n)
    )


def test_seed_changes_sampled_rows_but_not_sample_size(spark):
    docs = make_df(spark, [(i, "w", "only") for i in range(100)], DOCS_SCHEMA)
    sample_a, sample_b = (
        set(rows(mix_documents(docs, MixConfig((1,), volume=0.25, seed=seed))))
        for seed in (1, 2)
    )
    assert len(sample_a) == len(sample_b) == 25 and sample_a != sample_b


def test_empty_corpus(spark):
    assert plan_mix(make_df(spark, [], DOCS_SCHEMA), queries.STANDARD_MIX).count() == 0
