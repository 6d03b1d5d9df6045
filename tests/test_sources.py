"""Tests for reading JSON documents, saved API responses and CSV. Malformed input is synthetic."""

from __future__ import annotations

import itertools
import json
import os
import re
import subprocess
import sys
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, concat, lit, repeat
from pyspark.sql.types import StructType

from tallyhouse.plans.quality.profile import document_field_profile
from tallyhouse.settings import CrmFields
from tallyhouse.sinks.delivery import write_csv
from tallyhouse.sources import crm
from tallyhouse.sources.bill_export import parse_export, read_export_files
from tallyhouse.sources.csv_files import scan_csv
from tallyhouse.sources.documents import scan_documents, with_document
from tallyhouse.sources.schemas import BILLS_SCHEMA, SOCIETIES_SCHEMA
from tallyhouse.sources.society_changes import parse_changes, read_document_files
from tallyhouse.sources.text_files import read_numbered_texts
from tests.helpers import make_df, rows, new_session, sorted_rows, table
from tests.made_up import utc_timestamp, export_line, oid, page


def test_document_must_be_a_single_json_object(spark):
    valid = ["{}", ' {"a": 1}\r\n', '{"a": 1, "a": 2}']
    trailing_content = [
        '{"a":1} x',
        "{}{}",
        "{},1",
        "{}]",
        '{},"end of document"] junk',
    ]
    invalid = [
        *trailing_content,
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":[1',
        "1",
        "",
    ]
    text_df = make_df(spark, [(text,) for text in valid + invalid], "text string")
    parsed_df = with_document(text_df, "text").filter(col("document").isNotNull())
    assert rows(parsed_df, "text") == [(text,) for text in valid]


READ_NON_ASCII_SCRIPT = """
from pyspark.sql import functions as F
from tallyhouse.session import build_session
from tallyhouse.sources.documents import with_document

text = build_session("local[1]").range(1).select(F.lit('{"a": "\\xe9"}').alias("text"))
print(ascii(with_document(text, "text").select(F.to_json("document")).first()[0]))
"""


def test_ascii_locale_does_not_silently_corrupt_text():
    result = subprocess.run(
        [sys.executable, "-c", READ_NON_ASCII_SCRIPT],
        cwd=Path(__file__).parents[1],
        env={**os.environ, "LC_ALL": "C"},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "\\xe9" in result.stdout or "default charset is not UTF-8" in result.stderr


def test_amounts_are_json_numbers_rounded_half_up(spark):
    amounts = {
        "1.005": "1.01",
        "-2.675": "-2.68",
        "12": "12",
        "1.5e2": "150",
        "1e-400": "0",
    }
    invalid_amounts = [
        '"12.50"',
        "true",
        "1e16",
        "9999999999999999.995",
        "1e400",
        "[1]",
        "null",
    ]
    template = export_line(0, 0, 0, "2024-01-01", "AMOUNT")
    lines = [
        {**template, "line_id": n, "doc": template["doc"].replace('"AMOUNT"', amount)}
        for n, amount in enumerate([*amounts, *invalid_amounts])
    ]
    parsed_df = parse_export(table(spark, "bill_export", lines)).orderBy("line_id")
    expected = [*map(Decimal, amounts.values()), *[None] * len(invalid_amounts)]
    assert rows(parsed_df, "type", "price.amount") == [
        ("resume", amount) for amount in expected
    ]


def test_export_lines_are_numbered_in_filename_and_line_order(either, tmp_path):
    for name, numbers in (("b.json", range(30, 60)), ("a.json", range(30))):
        docs = (export_line(n, n, 0, "2024-01-01", n)["doc"] for n in numbers)
        (tmp_path / name).write_text("\n".join(docs))
    (tmp_path / "c.json").write_text('\n{"cut off\n{"_id": "bare"}')
    parsed_df = parse_export(read_export_files(either, str(tmp_path)))
    assert sorted_rows(parsed_df, "line_id", "verdict", "price.amount") == [
        *((n + 1, "ok", n) for n in range(60)),
        (61, "bad_json", None),
        (62, "bad_json", None),
        (63, "bad_id", None),
    ]


COMPANY_WITH_SCHEMA_DRIFT = {
    "_id": {"$oid": oid(1).upper()},
    "name": 7,
    "status": "0",
    "createdAt": {"$date": "2020-01-01T01:00:00+01:00"},
    "sub_price": 49,
    "corporateCodes": ["C1", 5, None],
    "settings": {"hotel": "none", "subscriptions": [{"price": {"amount": 9.999}}, 3]},
    "billings": {"_id": {"$oid": oid(2)}, "address": {"label": "Here"}},
}


def test_company_documents_with_schema_drift_conform_to_schema(spark, tmp_path):
    path = tmp_path / "societies.json"
    path.write_text(json.dumps(COMPANY_WITH_SCHEMA_DRIFT) + "\n\n")
    companies_df = scan_documents(spark, str(path), SOCIETIES_SCHEMA)
    assert companies_df.schema.toNullable() == SOCIETIES_SCHEMA
    [row] = companies_df.toArrow().to_pylist()
    assert (row["_id"], row["name"], row["status"], row["sub_price"]) == (
        oid(1),
        None,
        None,
        "49",
    )
    assert (row["createdAt"], row["corporateCodes"]) == (
        utc_timestamp("2020-01-01"),
        ["C1", None, None],
    )
    assert row["settings"]["hotel"] is None
    assert row["settings"]["subscriptions"] == [
        {"name": None, "price": {"amount": 10}},
        None,
    ]
    assert [(e["_id"], e["address"]["label"]) for e in row["billings"]] == [
        (oid(2), "Here")
    ]

    changes_df = parse_changes(read_document_files(spark, str(path)))
    assert sorted_rows(changes_df, "change_id", "company.sub_price") == [
        (1, "49"),
        (2, None),
    ]


def test_scan_documents_raises_on_malformed_line(spark, tmp_path):
    (tmp_path / "societies.json").write_text('{"name": "A"}\n{"name": "cut')
    with pytest.raises(SparkRuntimeException, match="Not a JSON object"):
        scan_documents(spark, str(tmp_path), SOCIETIES_SCHEMA).select("name").collect()


def test_reads_saved_crm_responses_with_custom_field_keys(spark, tmp_path):
    organisation = {
        "name": "Café",
        "9f.co": " x",
        "77-st": 763,
        "cf_award": 100.0,
        "cf_end": True,
    }
    (tmp_path / "2.json").write_text(
        json.dumps({"data": [None, organisation]}, indent=2)
    )
    (tmp_path / "1.json").write_text("<html>")
    organisations_df = crm.scan_crm_pages(
        spark, str(tmp_path), CrmFields(company="9f.co", status="77-st")
    )
    columns = [
        "page_id",
        "position",
        "name",
        "societyId",
        "status_code",
        "award",
        "contract_end",
    ]
    assert rows(organisations_df, *columns) == [
        (2, 1, "Café", " x", "763", "100.0", "true")
    ]


def test_failed_pages_retain_response_body(spark):
    pages = [
        page(1, {}),
        page(2),
        {"page_id": 3, "body": '{"data":null}'},
        {"page_id": 4},
    ]
    failed_df = crm.failed_pages(table(spark, "crm_pages", pages))
    expected = [("error", '{"data":null}'), ("unreadable", None)]
    assert sorted_rows(failed_df, "state", "body") == expected


RAW_DOCUMENT_SCHEMA = "source string, id bigint, text string"


def test_profile_handles_deep_nesting_and_unusual_keys(spark):
    nested_json = '{"k":' * 60 + "1" + "}" * 60
    unusual_keys_json = '{"a.b": 1, "a": {"b": 2}, "": [[null, null]], "x .y": "{["}'
    documents_df = make_df(
        spark,
        [("deep", 1, nested_json), *[("odd", 1, unusual_keys_json)] * 2],
        RAW_DOCUMENT_SCHEMA,
    )
    profile = sorted_rows(document_field_profile(documents_df))
    assert profile[59] == ("deep", ".".join("k" * 60), "number", 1, 1)
    assert profile[60:] == [
        ("odd", "", "array", 1, 1),
        ("odd", "[]", "array", 1, 1),
        ("odd", "[][]", "null", 2, 1),
        ("odd", "a", "object", 1, 1),
        ("odd", "a.b", "number", 2, 1),
        ("odd", "x .y", "string", 1, 1),
    ]


def test_profile_skips_malformed_and_non_object_json(spark):
    texts = [
        '{"a":NaN}',
        '{"a":1} x',
        '{"a":1,}',
        "[{}]",
        None,
        '{"\\ud83d":' + "9" * 5000 + "}",
    ]
    documents_df = make_df(
        spark, [("s", n, text) for n, text in enumerate(texts)], RAW_DOCUMENT_SCHEMA
    )
    assert rows(document_field_profile(documents_df)) == [("s", "?", "number", 1, 1)]


def test_csv_round_trips_special_characters(either, tmp_path):
    fragments = ["", "a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "é🧭", "\ufeff"]
    texts = sorted(
        {"".join(parts) for parts in itertools.product(fragments, repeat=4)} - {""}
    )
    timestamp = utc_timestamp("2024-03-31T02:30:00.000001")
    data = [
        (text, n, timestamp, text)
        for n, text in enumerate([*texts, "nan", "x" * 50_000, None])
    ]
    df = make_df(
        either, data, "first string, n int, at timestamp, last string"
    ).repartition(3)
    assert rows(write_csv(df, str(tmp_path), "out").read().orderBy("n")) == data


def test_write_csv_overwrites_output_and_encodes_nested_values_as_json(spark, tmp_path):
    write_csv(spark.range(100).repartition(3), str(tmp_path), "out")
    nested_df = make_df(
        spark, [(1, "", ["a", None])], "n int, s string, a array<string>"
    )
    written = write_csv(nested_df, str(tmp_path), "out")
    assert written.n_rows == 1
    text = "".join(file.read_text() for file in tmp_path.glob("out/*.csv"))
    assert text == 'n,s,a\n1,,"[""a"",null]"\n'


def test_csv_types_are_inferred_only_without_a_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text("code,amount\n007,1.5\n")
    assert rows(scan_csv(spark, str(tmp_path))) == [(7, 1.5)]
    schema = StructType.fromDDL("code string, amount double")
    assert rows(scan_csv(spark, str(tmp_path), schema)) == [("007", 1.5)]
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        scan_csv(
            spark, str(tmp_path), StructType.fromDDL("amount string, code string")
        ).collect()


def test_reads_csv_with_semicolon_delimiter_and_crlf(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b"name;n\r\nAbe;1\r\n")
    df = scan_csv(spark, str(tmp_path), sep=";")
    assert rows(df, "name", "n") == [("Abe", 1)]


def test_reads_csv_directory_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'name,n,code\r\n"x\r\ny\nz",1,7\r\nAbe,2,\r\n')
    (tmp_path / "b 100%.csv").write_bytes(b'name,n,code\n"p\r\nq\r",2.5,k\n')
    (tmp_path / "c.csv").write_bytes(b"name,n,code\r\n")
    expected = [("Abe", 2, None), ("p\r\nq\r", 2.5, "k"), ("x\r\ny\nz", 1, "7")]
    assert sorted_rows(scan_csv(spark, str(tmp_path)), "name", "n", "code") == expected
    (tmp_path / "d [1].csv").write_bytes(b"name,n,code\r\nzz,,\r\n")
    schema = StructType.fromDDL("name string, n double, code string")
    assert sorted_rows(scan_csv(spark, str(tmp_path), schema)) == [
        *expected,
        ("zz", None, None),
    ]


def test_extended_json_number_wrappers_are_parsed_in_collections_but_not_exports(
    spark, tmp_path
):
    amounts = {
        "$numberDecimal": "12.50",
        "$numberLong": "-3",
        "$numberDouble": "1.005E2",
    }
    created_at = {"$date": {"$numberLong": "-1500"}}
    lines = [
        export_line(n, n, 0, "", {wrapper: digits}, createdAt=created_at)
        for n, (wrapper, digits) in enumerate(
            [*amounts.items(), ("$numberDouble", "NaN")]
        )
    ]
    (tmp_path / "bills.json").write_text("\n".join(line["doc"] for line in lines))
    collection_df = scan_documents(spark, str(tmp_path), BILLS_SCHEMA)
    timestamp = utc_timestamp("1969-12-31T23:59:58.5")
    expected = [
        (timestamp, amount) for amount in (Decimal("12.5"), -3, Decimal("100.5"), None)
    ]
    assert rows(collection_df, "createdAt", "price.amount") == expected
    export_df = parse_export(table(spark, "bill_export", lines))
    assert rows(export_df, "createdAt", "price.amount") == [(None, None)] * 4


def test_timestamp_seconds_are_optional(spark):
    timestamps = ["2025-12-01T10:00Z", "2025-12-01T11:00+01:00", "2025-12-01T10:00"]
    lines = [
        export_line(n, n, 0, "", 1, createdAt={"$date": s})
        for n, s in enumerate(timestamps)
    ]
    parsed_df = parse_export(table(spark, "bill_export", lines)).orderBy("line_id")
    assert rows(parsed_df, "createdAt") == [
        *[(utc_timestamp("2025-12-01T10:00"),)] * 2,
        (None,),
    ]


@pytest.mark.parametrize(
    "opening, middle, count, closing",
    [
        ('{"a":"', "x", 21_000_000, '"}'),
        ("", '{"a":', 1_100, "1" + "}" * 1_100),
        ('{"a":', "9", 1_100, "}"),
        ('{"', "k", 60_000, '":1}'),
    ],
    ids=["string", "depth", "number", "key"],
)
def test_valid_document_exceeding_parser_limits_raises(
    spark, opening, middle, count, closing
):
    def parses_to_null(suffix):
        text = concat(lit(opening), repeat(lit(middle), col("n")), lit(suffix))
        text_df = (
            make_df(spark, [(count,)], "n int")
            .repartition(1)
            .select(text.alias("text"))
        )
        return (
            with_document(text_df, "text").select(col("document").isNull()).first()[0]
        )

    assert parses_to_null(closing[:-1])
    with pytest.raises(SparkRuntimeException, match="beyond the parser's limits"):
        parses_to_null(closing)


def test_crm_values_preserve_raw_json_text(spark):
    values = [
        "9800.50",
        "1e3",
        "1.2e7",
        "-0.0",
        "9" * 45,
        '{"b":1.50,"a":["2.50",1e1]}',
        "[]",
    ]
    entries = ",".join(
        f'{{"name": "1.0 \\" 2.0", "cf_award": {value}}}' for value in values
    )
    malformed = [
        '{"data":[{}],1.5:2}',
        '{"data":[{"id":01.5}]}',
        '{"data":[{"id":1.}]}',
    ]
    bodies = [f'{{"data": [null, {entries}]}}', *malformed]
    pages_df = table(
        spark, "crm_pages", [{"page_id": n, "body": b} for n, b in enumerate(bodies)]
    )
    organisations_df = crm.organisations(pages_df).orderBy("position")
    assert rows(organisations_df, "name", "award") == [
        ('1.0 " 2.0', value) for value in values
    ]


def test_lines_are_numbered_across_splits_without_shuffle(spark, tmp_path):
    for name, numbers in (
        ("a", range(1, 901)),
        ("b", range(901, 905)),
        ("c", range(905, 2001)),
    ):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in numbers))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.files.openCostInBytes": "1",
    }
    results = []
    for session in (spark, new_session(spark, small_split_conf)):
        text_df = read_numbered_texts(session, str(tmp_path))
        assert not re.search(
            r"\bExchange", text_df._jdf.queryExecution().executedPlan().toString()
        )
        results.append(sorted_rows(text_df, "number", "text", "file"))
    assert [row[:2] for row in results[0]] == [(n, str(n)) for n in range(1, 2001)]
    assert results[0] == results[1]
