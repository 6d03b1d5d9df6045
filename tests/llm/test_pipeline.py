"""End-to-end tests for the corpus pipeline, checking the output of each stage."""

from __future__ import annotations

import os

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyhouse.session import materialize
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
    documents,
    generate_prose,
)

# Fake credential, used only for testing.
SECRET = "password=made-up-for-a-test"


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {i: generate_prose(i, 150) for i in range(20)}
    edge_case_texts = {
        20: clean_texts[0],
        21: generate_prose(21, 3_000),
        22: generate_prose(21, 3_000) + " more",
        23: f"{generate_prose(23, 150)} {SECRET}",
        24: generate_prose(24, 150).upper(),
        25: "too short",
        26: None,
    }
    input_rows = [
        (i, text, "en", f"s{i % 3}", len(text or ""))
        for i, text in (clean_texts | edge_case_texts).items()
    ]
    input_rows += [input_rows[1], (27, generate_prose(27, 50), None, None, None)]
    docs = with_conflicting_columns(make_df(spark, input_rows, DOCUMENTS_SCHEMA))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, [docs, *results.values()][-1], ""))
    filtered, deduplicated, redacted, mixed, encoded = results.values()

    def get_doc_ids(df):
        return sorted(doc_id for (doc_id,) in rows(df, "doc_id"))

    assert all(
        df.dtypes == docs.dtypes for df in (filtered, deduplicated, redacted, mixed)
    )
    assert get_doc_ids(filtered) == sorted([*range(24), 1, 27])
    assert (
        get_doc_ids(deduplicated) == get_doc_ids(redacted) == [*range(20), 21, 23, 27]
    )
    redacted_text = f"{generate_prose(23, 150)} [SECRET]"
    changes = redacted.exceptAll(deduplicated)
    assert rows(changes, "doc_id", "text", "n_chars") == [
        (23, redacted_text, len(redacted_text))
    ]
    assert set(rows(mixed)) <= set(rows(redacted)) and mixed.count() > redacted.count()
    processor = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    decoded = [
        (i, processor.decode(token_ids))
        for i, token_ids in rows(encoded, "doc_id", "ids")
    ]
    assert sorted(decoded) == sorted(rows(mixed, "doc_id", "text"))


def test_runs_on_sample_and_empty_input(spark, small_dir, tmp_path):
    assert corpus_pipeline.run(spark, small_dir).filter("n_tokens > 0").count() > 100
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
