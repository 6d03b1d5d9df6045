"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_STOP_WORDS = "the of and to in a is that for it".split()
_SYLLABLES = "ba ke lo mi nu ra se ti vo wen dor il".split()

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "key _key fields reference blocks blob findings place n id label size copies weight target "
    "score kept content name start end part number fingerprint first language word ids rank"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate synthetic sentences in which about a third of the words are stop words."""
    rng = random.Random(seed)
    words = []
    for i in range(n_words):
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.35 else rare_word
        words.append(
            (word.capitalize() if i % 12 == 0 else word) + ("." if i % 12 == 11 else "")
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of English documents from a single source, with IDs starting at 0."""
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return df.withColumns(
        {c: lit("extra") for c in _INTERNAL_COLUMN_NAMES if c not in df.columns}
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
