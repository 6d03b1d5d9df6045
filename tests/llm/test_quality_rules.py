"""Tests for quality rules: base metrics against plain Python, and filter results against labels."""

from __future__ import annotations

import codecs
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_profiles,
)
from tests.helpers import make_df, rows, sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
    documents,
    get_physical_plan,
    generate_prose,
    read_sample_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    return build_language_profiles(
        documents(spark, [generate_prose(i, 200) for i in range(30)])
    )


def test_sample_metrics_and_filter_results(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    expected = [
        (d["doc_id"], *expected_base_metrics(d["text"]))
        for d in read_sample_rows(sample_dir, "documents")
    ]
    assert sorted_rows(result, *BASE_COLUMNS) == sorted(expected)
    assert not re.search("Python|Arrow|Exchange hash", get_physical_plan(result))
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    predictions = rows(result.filter("not base_failed"), "doc_id", "kept")
    confusion_matrix = Counter(
        (labels.get(doc_id), passed) for doc_id, passed in predictions
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_base_metrics_for_edge_case_texts(spark, references):
    rng = random.Random(0)
    texts = [
        *(None, "", " \n\n \n", "a " * 8, "a " * 9, "é😀\xa0<b>\x0bx\r\nx\r\nx\n \n "),
        *(" ".join(rng.choices("ab", k=n)) for n in range(5, 90, 4)),
        generate_prose(1, 100_000) + "\n" + generate_prose(1, 30),
    ]
    docs = documents(spark, texts)
    result = evaluate_quality(with_conflicting_columns(docs.union(docs)), references)
    expected = [(i, *expected_base_metrics(text)) for i, text in enumerate(texts)]
    assert sorted_rows(result, *BASE_COLUMNS) == sorted(expected * 2)
    assert set(rows(result, "reference", "fields")) == {("extra", "extra")}


def test_distance_rules_reject_only_with_sufficient_data(spark, references):
    # The low-quality texts are deliberately corrupted prose, and the numbers are fake.
    foreign_text = " ".join(word[::-1] for word in generate_prose(7, 300).split())
    cases = [
        (generate_prose(50, 300), "en", True),
        (generate_prose(51, 20), "en", True),
        (generate_prose(52, 19), "en", False),
        (generate_prose(53, 300).upper(), "en", False),
        (generate_prose(54, 60).replace(" ", " | "), "en", False),
        (
            generate_prose(55, 35) + " +1 (555) 555-0100 4000000000000002 192.0.2.10",
            "en",
            True,
        ),
        (foreign_text, "en", False),
        (" ".join(foreign_text.split()[:40]), "en", True),
        (" ".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "en", True),
        (foreign_text, "xx", True),
        (foreign_text, None, True),
    ]
    docs = make_df(
        spark,
        [(i, *case[:2], None, None) for i, case in enumerate(cases)],
        DOCUMENTS_SCHEMA,
    )
    actual = sorted_rows(evaluate_quality(docs, references), "doc_id", "kept")
    assert actual == [(i, case[2]) for i, case in enumerate(cases)]


def test_scrambled_and_mislabelled_sample_texts_are_rejected(spark, sample_dir):
    profiles = build_language_profiles(
        queries.read_table(spark, sample_dir, "documents")
    )
    clean_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"] == 1
    }
    cases = []
    for doc in read_sample_rows(sample_dir, "documents"):
        text, lang = doc["text"], doc["lang"]
        if doc["doc_id"] in clean_ids and lang and len(split_words(text)) >= 40:
            # The scrambled texts and incorrect language labels are synthetic test data.
            cases += [
                ("clean", text, lang),
                ("scrambled", codecs.encode(text, "rot13"), lang),
            ]
            cases += [("mislabelled", text, "de" if lang == "en" else "en")]
    result = evaluate_quality(
        make_df(spark, cases, "kind string, text string, lang string"), profiles
    )
    pass_counts = Counter(kind for (kind,) in rows(result.filter("kept"), "kind"))
    n_per_kind = len(cases) / 3
    assert n_per_kind > 100
    assert pass_counts["scrambled"] == 0
    assert pass_counts["mislabelled"] <= 0.01 * n_per_kind
    assert pass_counts["clean"] >= 0.99 * n_per_kind


def test_common_word_threshold_depends_on_length_and_language(spark):
    # Both languages and their texts are synthetic, with "the" as the only common word.
    def make_text(n_words, n_common):
        words = [word for word in generate_prose(3, 2_000).split() if len(word) > 5][
            :n_words
        ]
        words[: 4 * n_common : 4] = ["the"] * n_common
        return " ".join(words)

    reference_rows = [
        (make_text(400, 100), "often"),
        (make_text(400, 20), "seldom"),
    ] * 10
    profiles = build_language_profiles(
        make_df(spark, reference_rows, "text string, lang string"), n_common_words=1
    )
    cases = [
        (make_text(39, 0), "often", True),
        (make_text(40, 0), "often", False),
        (make_text(50, 1), "often", False),
        (make_text(60, 2), "often", True),
        (make_text(600, 20), "often", False),
        (make_text(500, 10), "often", False),
        (make_text(500, 100), "often", True),
        (make_text(40, 0), "seldom", True),
        (make_text(500, 10), "seldom", True),
        (make_text(500, 0), "seldom", False),
    ]
    docs = make_df(
        spark,
        [(i, *case[:2], None, None) for i, case in enumerate(cases)],
        DOCUMENTS_SCHEMA,
    )
    actual = sorted_rows(evaluate_quality(docs, profiles), "doc_id", "kept")
    assert actual == [(i, case[2]) for i, case in enumerate(cases)]


def test_language_profiles_are_robust_to_outliers(spark):
    docs = documents(spark, ["aa b", "aa b", "aa b", "####", None, " "])
    assert rows(build_language_profiles(docs, n_common_words=1)) == [
        ("en", 4, [0.75, 0.25, 0, 0, 0, 0, 0, 0], ["aa"], [3 / 7, 4 / 7])
    ]


def test_jensen_shannon_distance_matches_hand_computed_values(spark):
    pairs = [([1.0, 0.0], q) for q in ([1.0, 0.0], [0.0, 1.0], [0.5, 0.5], None)]
    pairs_df = make_df(spark, pairs, "p array<double>, q array<double>")
    distances = [
        d for (d,) in rows(pairs_df.select(jensen_shannon_distance(col("p"), col("q"))))
    ]
    assert distances == [0, 1, pytest.approx(0.311278**0.5, abs=1e-6), None]


def test_empty_corpus(spark):
    docs = documents(spark, [])
    assert evaluate_quality(docs, build_language_profiles(docs)).count() == 0
