"""Pipeline that converts raw documents into a tokenized training mix.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes exactly the previous stage's output as its input. Every stage except the last
preserves its input columns. See each stage's operator for how it handles nulls and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tallyhouse.llm import mixing, quality_rules, secrets, simhash
from tallyhouse.llm.pieces.encoding import encode_texts
from tallyhouse.llm.queries import STANDARD_MIX, read_table, load_default_piece_model
from tallyhouse.session import (
    ScratchTable,
    build_session,
    configure_session,
    new_scratch_path,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    configure_session(spark)
    language_profiles = quality_rules.build_language_profiles(docs)
    evaluated = quality_rules.evaluate_quality(
        _wrap_documents(docs, "text", "lang"), language_profiles
    )
    return evaluated.filter("kept").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each near-duplicate group."""
    configure_session(spark)
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=2)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for redacted documents."""
    ledger = secrets.BlobLedger(
        configure_session(spark), new_scratch_path(spark, "ledger")
    )
    scanned = secrets.find_secrets(_wrap_documents(docs, "doc_id", "text"), ledger)
    redacted = scanned.withColumn("text", secrets.redact(col("text"), col("findings")))
    n_chars = when(size("findings") > 0, length("text")).otherwise(
        col("document.n_chars")
    )
    overrides = {"text": col("text"), "n_chars": n_chars}
    return redacted.select(
        [overrides.get(c, col("document")[c]).alias(c) for c in docs.columns]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to meet its target. Repeated documents keep their id."""
    configure_session(spark)
    return mixing.mix_documents(docs, STANDARD_MIX)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mix into piece ids and their byte spans."""
    return encode_texts(docs, load_default_piece_model()).select(
        "doc_id",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        "starts",
        "ends",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.drop()
        docs = stage_table.rows
        previous_table = stage_table
    return docs


def _wrap_documents(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the full row as a ``document`` struct.

    Nesting the row stops an operator's output columns from overwriting the original ones.
    """
    return docs.select(*input_cols, struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into the token ids of a mix."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
