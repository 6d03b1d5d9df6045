"""Schema profiling for the schemaless JSON sources."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from tallyhouse.session import materialize

_DOCUMENT_SHAPE_SCHEMA = (
    "source string, id bigint, shape binary, "
    "fields array<struct<path: string, json_type: string, n: bigint>>"
)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def raw_documents(export: DataFrame, changes: DataFrame, pages: DataFrame) -> DataFrame:
    """Union the bill export, change log and CRM pages as ``source``, ``id`` and ``text``."""

    def select_documents(
        df: DataFrame, source: str, id_col: str, text_col: str
    ) -> DataFrame:
        return df.select(lit(source), id_col, text_col).toDF("source", "id", "text")

    return (
        select_documents(export, "bill_export", "line_id", "doc")
        .unionByName(select_documents(changes, "society_changes", "change_id", "doc"))
        .unionByName(select_documents(pages, "crm_pages", "page_id", "body"))
    )


def document_field_profile(documents: DataFrame) -> DataFrame:
    """Count values and documents by source, field path and JSON type.

    Paths join keys with ``.`` and mark array elements with ``[]``. Duplicates of a document count
    once. To avoid shuffling raw text, each document is reduced map-side to ``shape``, a hash of
    its field counts. Only the first document with a given hash in each batch emits the counts.
    """
    profiled = materialize(
        documents.mapInArrow(_make_batch_profiler(), _DOCUMENT_SHAPE_SCHEMA)
    )
    counts = (
        profiled.select("source", "id", "shape")
        .distinct()
        .groupBy("source", "shape")
        .count()
    )
    shape_fields = profiled.select("shape", "fields").dropna().dropDuplicates(["shape"])
    return (
        counts.join(shape_fields, "shape")
        .select("source", "count", inline("fields"))
        .groupBy("source", "path", "json_type")
        .agg(
            F.sum(col("n") * col("count")).alias("n_values"),
            F.sum("count").alias("n_documents"),
        )
    )


def _make_batch_profiler() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function that profiles batches of documents.

    It uses Python because SQL expressions cannot recurse to arbitrary depth. As a nested function
    it is serialized by value, so executors do not need this package installed.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def iter_fields(text: str | None) -> Iterator[tuple[str, str]]:
        if (
            not text
            or not text.lstrip().startswith("{")
            or not text.rstrip().endswith("}")
        ):
            return
        try:
            stack = list(
                json.loads(
                    text, parse_int=float, parse_constant=reject_constant
                ).items()
            )
        except ValueError:
            return
        while stack:
            path, value = stack.pop()
            # A key may contain an unpaired surrogate, which cannot be encoded as UTF-8.
            yield path.encode(errors="replace").decode(), _JSON_TYPES[type(value)]
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_type = pa.struct(
            {"path": pa.string(), "json_type": pa.string(), "n": pa.int64()}
        )
        for batch in batches:
            shape_hashes, profiles, seen = [], [], set()
            for text in batch["text"].to_pylist():
                counts = sorted(
                    (*field, n) for field, n in Counter(iter_fields(text)).items()
                )
                shape_hash = hashlib.blake2b(
                    repr(counts).encode(), digest_size=16
                ).digest()
                shape_hashes.append(shape_hash)
                profiles.append(None if shape_hash in seen else counts)
                seen.add(shape_hash)
            columns = {"source": batch["source"], "id": batch["id"].cast(pa.int64())}
            columns["shape"] = pa.array(shape_hashes, pa.binary())
            yield pa.record_batch(
                {**columns, "fields": pa.array(profiles, pa.list_(entry_type))}
            )

    return profile_batches
