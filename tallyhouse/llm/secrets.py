"""Incremental detection and redaction of credentials.

Each document version is identified by the SHA-256 of its text, called its *blob*. A ledger records
which rule versions have been applied to each blob and what they matched. A scan processes only the
(blob, rule version) pairs missing from the ledger, so duplicates, unchanged files and unchanged
rules need no further pattern matching. Everything runs as native Spark expressions.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from tallyhouse import filesystem
from tallyhouse.llm.columns import (
    let,
    merge_spans,
    null_to_empty,
    split_around_spans,
    running,
)
from tallyhouse.operators.skew import hot_keys_from_counts, salted_join
from tallyhouse.session import (
    ScratchTable,
    literal_table,
    materialize,
    releasing_shuffles,
)

_SPANS_SCHEMA = "array<struct<rule_version: string, start: int, end: int>>"
_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. The full match is reported if capture group
    ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule does."""
        definition = f"{self.kind}\n{self.min_length}\n{self.group}\n{self.pattern}"
        return hashlib.sha256(definition.encode()).hexdigest()[:12]


# Generic secret patterns: assigned values, access key ids and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Credentials with a publicly documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule(
        "service_token", r"(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}"
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """A directory that records the applied rule versions and matched spans per scan and blob.

    Only positions are stored, never the secrets. Each scan writes one subdirectory, which is read
    only once committed, so the blobs of a failed scan are scanned again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def read(self) -> DataFrame:
        """Return all committed entries, with columns ``blob``, ``rule_versions`` and ``spans``."""
        schema = StructType.fromDDL(
            f"blob binary, rule_versions array<string>, spans {_SPANS_SCHEMA}"
        )
        scan_dirs = filesystem.list_committed_subdirs(self._spark, self._folder)
        if not scan_dirs:
            return literal_table(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{s}" for s in scan_dirs)
        )

    def add(self, entries: DataFrame) -> None:
        """Append the entries of one scan."""
        entries.write.parquet(f"{self._folder}/scan-{uuid.uuid4().hex}")


def find_secrets(
    versions: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    path: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Scan ``versions`` incrementally, update the ledger, and add ``blob`` and ``findings``.

    ``versions`` may contain multiple rows per ``path``, duplicate rows and null paths. Each
    finding has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. Findings
    are sorted by start, then by the order of ``rules``. Null text is treated as empty and has no
    findings. Existing ``blob`` and ``findings`` columns are replaced.
    """
    if not rules:
        raise ValueError("At least one rule is needed")
    blob_hash = unhex(sha2(null_to_empty(text), 256))
    contents = versions.select(
        blob_hash.alias("blob"),
        xxhash64(path).alias("place"),
        null_to_empty(text).alias("text"),
    )
    distinct_blobs = contents.groupBy("blob").agg(
        F.min("place").alias("place"), count("*").alias("n")
    )
    with releasing_shuffles(versions.sparkSession), ScratchTable(
        distinct_blobs
    ) as blobs:
        with ScratchTable(_find_unscanned_blobs(blobs, ledger, rules)) as unscanned:
            if not unscanned.isEmpty():
                ledger.add(_scan_blobs(contents, unscanned, rules))
        hot_keys = hot_keys_from_counts(blobs, ["blob"], col("n"))
        findings = materialize(_get_current_findings(ledger, rules))
    keyed = versions.drop("findings").withColumn("blob", blob_hash)
    joined = salted_join(keyed, findings, ["blob"], "left", row_id=path, hot=hot_keys)
    return joined.withColumn(
        "findings", coalesce("findings", array().cast(_FINDINGS_SCHEMA))
    )


def _find_unscanned_blobs(
    blobs: DataFrame, ledger: BlobLedger, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs that still need scanning, with their missing ``rule_versions``."""
    applied_versions = flatten(collect_set("rule_versions"))
    scanned = ledger.read().groupBy("blob").agg(applied_versions.alias("seen"))
    required_versions = lit([rule.version for rule in rules])
    missing_versions = coalesce(
        array_except(required_versions, "seen"), required_versions
    ).alias("rule_versions")
    joined = blobs.join(scanned, "blob", "left").select(
        "blob", "place", missing_versions
    )
    return joined.filter(size("rule_versions") > 0)


def _scan_blobs(
    contents: DataFrame, unscanned: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    # Join on one path hash per blob so that its duplicates are not all shuffled to the same task.
    blob_texts = contents.join(unscanned, ["blob", "place"]).dropDuplicates(
        ["blob", "place"]
    )
    spans_per_rule = [
        when(
            array_contains("rule_versions", rule.version),
            _find_match_spans(col("text"), rule),
        )
        for rule in rules
    ]
    spans = flatten(array_compact(array(*spans_per_rule)))
    return blob_texts.select(
        "blob", "rule_versions", spans.cast(_SPANS_SCHEMA).alias("spans")
    )


def _find_match_spans(text: Column, rule: Rule) -> Column:
    """Return a rule's match spans, or null. Offsets are running sums of gap and match lengths."""

    def get_group_lengths(group: int) -> Column:
        return transform(regexp_extract_all(text, lit(rule.pattern), group), F.length)

    def build_spans(match_lengths: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(match_lengths))
        strides = zip_with(
            gaps, match_lengths, lambda gap, length: F.length(gap) + length
        )
        ends = let(strides, lambda steps: running(steps, lambda a, b: a + b))
        matches = arrays_zip(
            ends.alias("end"),
            match_lengths.alias("length"),
            get_group_lengths(rule.group).alias("tested"),
        )
        return transform(
            F.filter(matches, lambda match: match.tested >= rule.min_length),
            lambda match: struct(
                lit(rule.version), match.end - match.length, match.end
            ),
        )

    return let(
        get_group_lengths(0),
        lambda lengths: when(size(lengths) > 0, build_spans(lengths)),
    )


def _get_current_findings(ledger: BlobLedger, rules: Sequence[Rule]) -> DataFrame:
    """Return the findings of ``rules`` for each blob that has any, ignoring other rule versions."""
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    )
    kind = element_at(lit([rule.kind for rule in rules]), rule_position.cast("int"))
    spans = ledger.read().select("blob", inline("spans")).filter(rule_position > 0)
    sorted_spans = sort_array(
        collect_set(struct("start", rule_position, "end", kind.alias("kind")))
    )
    findings = transform(
        sorted_spans, lambda span: struct(span.kind, span.start, span.end)
    )
    return spans.groupBy("blob").agg(findings.cast(_FINDINGS_SCHEMA).alias("findings"))


def redact(text: Column, findings: Column, marker: str = "[SECRET]") -> Column:
    """Replace each run of overlapping or adjacent findings with a single ``marker``.

    Text without findings, including null text, is returned unchanged.
    """
    redacted = let(
        merge_spans(findings),
        lambda spans: array_join(split_around_spans(text, spans), marker),
    )
    return when(size(findings) > 0, redacted).otherwise(text)
