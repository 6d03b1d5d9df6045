"""Queries that run each corpus operator on a directory's full tables, with comparable results."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm import (
    chat,
    classifier,
    mixing,
    quality_rules,
    search,
    secrets,
    simhash,
)
from tallyhouse.llm.batches import iter_rows, map_values
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.html.classifier import fit_block_model
from tallyhouse.llm.html.extraction import extract_main_text
from tallyhouse.llm.pieces.encoding import PieceModel, encode_texts
from tallyhouse.llm.substrings.removal import remove_repeated_strings
from tallyhouse.session import resolve_output_folder, configure_session

STANDARD_MIX = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_repeats=2)

_ROUND_TRIP_SCHEMA = """struct<
    conv_id: long, n_turns: long, turns_sha256: string,
    loss_chars: long, loss_sha256: string, formatted_chars: long>"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the file or directory ``<name>.parquet``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def load_default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32k SentencePiece model from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return PieceModel.load(Path(model_dir, "piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a third of the ids held out, then score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = classifier.train_classifier(docs, labels.where(~held_out), label="quality")
    scored = classifier.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product of every 50th embedding, excluding self-matches."""
    vectors = search.quantize(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    matches = search.top_matches(vectors.where(col("id") % 50 == 0), vectors, k=5)
    return matches.withColumnRenamed("id", "vec_id")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. With ``ledger_dir``, later runs are incremental."""
    ledger = secrets.BlobLedger(spark, resolve_output_folder(spark, ledger_dir))
    scanned = secrets.find_secrets(read_table(spark, data_dir, "documents"), ledger)
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        formatted = transform(
            findings, lambda f: concat_ws(":", f.kind, f.start, f.end)
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    evaluated = quality_rules.evaluate_quality(
        docs, quality_rules.build_language_profiles(docs)
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "char_distance", "word_distance"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document stats and a hash of what remains."""
    deduplicated = remove_repeated_strings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_model(pages))
    n_chars = length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs, load_default_piece_model(), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), STANDARD_MIX)


def chat_round_trips(turns: DataFrame, part_turns: int = 64) -> DataFrame:
    """Format conversations, parse the output back, and hash the parsed turns and loss text.

    Single-part conversations are parsed in the task that formats them. Parts of longer ones must
    be hashed in order, so they are shuffled, sorted and streamed through the hash one at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ROUND_TRIP_SCHEMA))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def iter_summaries() -> Iterator[dict]:
            for _, rows in groupby(iter_rows(batches), itemgetter("conv_id")):
                first = next(rows)
                yield first["done"] or _parse_and_hash_parts(
                    map(itemgetter("open"), chain([first], rows))
                )

        for rows in batched(iter_summaries(), 1024):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    is_single_part = (col("part") == 0) & (size("turns") < part_turns)
    output = struct("conv_id", "text", "loss_spans")
    summary = map_values(
        when(is_single_part, output),
        lambda part: part and _parse_and_hash_parts([part]),
        _ROUND_TRIP_SCHEMA,
    )
    parts = chat.format_conversations(
        turns, chat.BracketTemplate(), part_turns=part_turns
    ).select(
        "conv_id",
        "part",
        summary.alias("done"),
        when(~is_single_part, output).alias("open"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(summarize_partition, _ROUND_TRIP_SCHEMA)


def _parse_and_hash_parts(parts: Iterable[dict]) -> dict:
    template = chat.BracketTemplate()
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    summary = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        summary["conv_id"] = part["conv_id"]
        summary["formatted_chars"] += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            summary["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            summary["loss_chars"] += len(loss_text)
    return summary | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
