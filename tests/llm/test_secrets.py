"""Tests for secret scanning: findings against Python regexes, and incremental scans via the ledger."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode

from tallyhouse.llm import queries
from tallyhouse.llm.secrets import BlobLedger, Rule, find_secrets, redact
from tests.helpers import make_df, rows, sorted_rows
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    get_physical_plan,
    sha256,
    read_sample_rows,
)

# All credentials in this file are fake and used only for testing.
HEX = "0123456789abcdef"
ACCESS_KEY_ID = "AKIA" + "EXAMPLE2" * 2
EDGE_CASE_TEXTS = [
    None,
    "",
    HEX,
    HEX,
    f"é😀 {HEX[:-1]} {HEX}0 {ACCESS_KEY_ID[:17]} {ACCESS_KEY_ID[:18]}",
    f'"API_Key" : "{HEX}" and PASSWD={ACCESS_KEY_ID}',
    "token=secret: abcdefghijklmnop and token=abcdefghijk and token=abcdefghijkl",
    "to\N{KELVIN SIGN}en=abcdefghijklmnop",
    f"x {HEX} " * 20_000,
]

BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def assert_matches_python(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_sample_rows(data_dir, "documents")
    }
    findings = rows(queries.secret_findings(spark, data_dir))
    assert len(findings) == len(texts)
    for doc_id, *counts, digest, spans in findings:
        expected = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(BASE_RULES.items())
            for match in filter(is_valid, re.finditer(pattern, texts[doc_id]))
        )
        assert counts == [
            sum(rule_index == n for _, rule_index, _ in expected) for n in range(3)
        ]
        assert digest == sha256(",".join(span for *_, span in expected))
        assert {span for *_, span in expected} <= set(spans.split(","))


def test_sample_matches_python(spark, sample_dir):
    assert_matches_python(spark, sample_dir)


def test_edge_case_texts_match_python(either, tmp_path):
    table = pa.table({"doc_id": range(len(EDGE_CASE_TEXTS)), "text": EDGE_CASE_TEXTS})
    pq.write_table(table, tmp_path / "documents.parquet")
    assert_matches_python(either, str(tmp_path))


def test_scans_only_new_blob_rule_pairs(spark, ledger):
    pin_rule = Rule("pin", r"\d{4}")
    code_rule = Rule("code", r"[A-Z]{3}")
    history = [
        ("a", 1, "1234 ABC"),
        ("a", 2, "1234 ABC"),
        ("b", 1, "1234 ABC"),
        ("b", 2, "none"),
    ]

    def scan(versions, rules):
        versions_df = make_df(spark, versions, "file string, version int, text string")
        findings = sorted_rows(
            find_secrets(versions_df, ledger, rules, path="file"), "findings.kind"
        )
        n_pairs_scanned = ledger.read().select(explode("rule_versions")).count()
        return [kinds for (kinds,) in findings], n_pairs_scanned

    assert scan(history, [pin_rule]) == ([[], *[["pin"]] * 3], 2)
    assert scan(history, [pin_rule])[1] == 2
    assert scan([*history, ("c", 1, "9999")], [pin_rule])[1] == 3
    assert scan(history, [pin_rule, code_rule]) == ([[], *[["pin", "code"]] * 3], 5)
    assert scan(history, [Rule("pin", r"\d{5}"), code_rule]) == (
        [[], *[["code"]] * 3],
        7,
    )


def test_detects_and_redacts_known_secret_formats(spark, ledger):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----"
    )
    expected = {
        f"é {private_key} end": "é [SECRET] end",
        f"ghp_{'X' * 36}, Bearer {'y' * 24}": "[SECRET], [SECRET]",
        f"eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 9}!": "[SECRET]!",
        "db://me:madeup@host": "db[SECRET]host",
        f"a token={HEX}.x b {HEX}{ACCESS_KEY_ID}": "a [SECRET] b [SECRET]",
        "see http://example.org:80/a@b": "see http://example.org:80/a@b",
        None: None,
    }
    findings = find_secrets(documents(spark, list(expected)), ledger)
    assert (
        dict(rows(findings.select("text", redact(col("text"), col("findings")))))
        == expected
    )


def test_handles_duplicate_rows_null_paths_and_conflicting_columns(spark, ledger):
    versions_df = make_df(
        spark, [(1, HEX), (1, HEX), (1, "x"), (None, HEX)], "doc_id long, text string"
    )
    findings = find_secrets(with_conflicting_columns(versions_df), ledger)
    assert sorted_rows(findings, "doc_id", "findings.end", "place") == [
        (None, [16], "extra"),
        (1, [], "extra"),
        *[(1, [16], "extra")] * 2,
    ]
    assert not re.search("Python|Arrow", get_physical_plan(findings))
    assert find_secrets(versions_df.limit(0), ledger).count() == 0
