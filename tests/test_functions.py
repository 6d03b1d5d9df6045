"""Test column expressions against hand-computed values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tallyhouse.functions import calendar, company, ids, money, text
from tallyhouse.settings import CRM_STATUS_LABELS, Period
from tests.helpers import make_df, rows
from tests.made_up import utc_timestamp


def assert_expression_results(spark, ddl, expression, cases):
    """Check ``expression`` against cases of the form ``(*input_values, expected)``."""
    input_df = make_df(spark, [case[:-1] for case in cases], ddl)
    result_df = input_df.select(expression(*map(col, input_df.columns)))
    assert [value for (value,) in rows(result_df)] == [case[-1] for case in cases]


@pytest.mark.parametrize(
    ("run_date", "first", "length"),
    [
        (date(2025, 6, 15), date(2025, 1, 1), 6),
        (date(2025, 6, 1), date(2024, 12, 1), 7),
        (date(2025, 8, 31), date(2025, 3, 1), 6),
    ],
)
def test_month_spine_includes_extra_month_at_month_start(run_date, first, length):
    spine = calendar.month_spine(run_date)
    assert (spine[0], spine[-1], len(spine)) == (first, run_date.replace(day=1), length)


def test_utc_day_and_hour_ignore_session_timezone(either):
    year_end = utc_timestamp("2024-12-31T23:59:59.999999")
    before_epoch = utc_timestamp("1969-12-31T23:59:59.5")
    day_cases = [
        (year_end, date(2024, 12, 31)),
        (utc_timestamp("2025-01-01"), date(2025, 1, 1)),
        (None, None),
    ]
    assert_expression_results(
        either,
        "t timestamp",
        calendar.utc_day,
        [*day_cases, (before_epoch, date(1969, 12, 31))],
    )
    hour_cases = [
        (year_end, utc_timestamp("2024-12-31T23:00")),
        (before_epoch, utc_timestamp("1969-12-31T23:00")),
    ]
    assert_expression_results(either, "t timestamp", calendar.utc_hour, hour_cases)


def test_fiscal_calendar(spark):
    month_cases = [
        (10, "01-octobre"),
        (1, "04-janvier"),
        (8, "11-août"),
        (9, "12-septembre"),
    ]
    assert_expression_results(spark, "m int", calendar.fiscal_month, month_cases)
    year_cases = [(date(2023, 9, 30), "2022-2023"), (date(2023, 10, 1), "2023-2024")]
    assert_expression_results(spark, "d date", calendar.fiscal_year, year_cases)


def test_label_period_uses_first_matching_period(spark):
    periods = [
        Period("winter", date(2024, 1, 1), date(2024, 3, 31)),
        Period.fiscal_year(2023),
    ]
    cases = [
        (date(2024, 3, 31), "winter"),
        (date(2024, 9, 30), "2023-2024"),
        (date(2024, 10, 1), None),
    ]
    assert_expression_results(
        spark, "d date", lambda day: calendar.label_period(day, periods), cases
    )


def test_parses_only_valid_iso_dates(spark):
    invalid_dates = ["2025-02-30", "31/12/2025", "2025-1-5", " 2025-01-05", "", None]
    invalid_cases = [(s, None) for s in invalid_dates]
    day_cases = [("2024-02-29 10:00", date(2024, 2, 29)), *invalid_cases]
    assert_expression_results(spark, "s string", calendar.parse_day, day_cases)
    month_cases = [
        ("2024-02", date(2024, 2, 1)),
        ("2024-13", None),
        ("2024", None),
        *invalid_cases,
    ]
    assert_expression_results(spark, "s string", calendar.parse_month, month_cases)


def test_normalize_id_lowercases_valid_ids_and_nulls_malformed_ids(spark):
    valid_id = "abcdef0123456789abcdef01"
    malformed_cases = [
        (s, None) for s in (valid_id[1:], f"{valid_id}\n", f" {valid_id}", "xyz", "")
    ]
    assert_expression_results(
        spark,
        "s string",
        ids.normalize_id,
        [(valid_id.upper(), valid_id), (None, None), *malformed_cases],
    )


def test_strict_normalize_id_raises_on_malformed_ids_but_allows_nulls(spark):
    strict_expr = ids.normalize_id(col("s"), strict=True)
    assert rows(make_df(spark, [(None,)], "s string").select(strict_expr)) == [(None,)]
    with pytest.raises(SparkRuntimeException, match="Malformed document id: 'xyz'"):
        make_df(spark, [("xyz",)], "s string").select(strict_expr).collect()


def test_percentage_change(spark):
    cases = [(0, 0, 0), (-5, 0, inf), (0, -5, -100), (150, 100, 50), (50, -100, 150)]
    null_cases = [(None, 0, inf), (0, None, -100), (5, None, None)]
    assert_expression_results(
        spark, "now int, before int", money.pct_change, cases + null_cases
    )


def test_rounding_uses_scaled_floating_point_value(spark):
    cases = [(0.125, 0.12), (0.375, 0.38), (1.015, 1.01), (inf, inf), (None, None)]
    assert_expression_results(spark, "x double", money.round_scaled, cases)


def test_text_to_number(spark):
    valid_numbers = {
        "12.5": "12.5",
        " 49 ": "49",
        "1e3": "1000",
        "+.5": "0.5",
        "-0.005": "-0.01",
        "0e50": "0",
        "1e-999999999": "0",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid_numbers = ["1,5", "12d", "49 €", "nan", "inf", "", "\t1", "1\n", "٣", None]
    invalid_numbers += ["1e16", "1e999999999"]
    cases = [
        *((s, Decimal(n)) for s, n in valid_numbers.items()),
        *((s, None) for s in invalid_numbers),
    ]
    assert_expression_results(spark, "s string", money.to_number, cases)


def test_report_name_replaces_only_exact_matches(spark):
    repeated_match_case = ("+Simple a +Simple", "Plus Simple a Plus Simple")
    cases = [repeated_match_case, ("+simple", "+simple"), (None, None)]
    assert_expression_results(spark, "s string", company.report_name, cases)


def test_null_company_names_are_not_excluded(spark):
    cases = [
        ("x EXCLUDED y", False),
        ("a\nnonexcluded", False),
        ("x", True),
        (None, True),
    ]
    assert_expression_results(
        spark, "s string", lambda name: text.lacks_pattern(name, "excluded"), cases
    )


def test_first_present_skips_nulls(spark):
    cases = [([None, "PLUS", "PRO"], "PLUS"), ([None], None), ([], None), (None, None)]
    assert_expression_results(spark, "a array<string>", company.first_present, cases)


def test_unknown_codes_pass_through(spark):
    cases = [
        ("763", "ACTIF"),
        ("751", "INACTIF"),
        ("750", "TEST"),
        ("999", "999"),
        (None, None),
    ]
    assert_expression_results(
        spark, "s string", lambda code: text.map_codes(code, CRM_STATUS_LABELS), cases
    )
    assert_expression_results(
        spark, "s string", lambda code: text.map_codes(code, {}), [("763", "763")]
    )


def test_payment_method_prefers_card_and_treats_empty_strings_as_present(spark):
    cases = [("M", "X", "carte logée"), (None, "", "carte logée"), ("", None, "mandat")]
    assert_expression_results(
        spark,
        "m string, c string",
        company.payment_method,
        [*cases, (None, None, "virement")],
    )


def test_plain_words_lowercases_and_strips_accents_and_punctuation(spark):
    cases = [
        ("Édition & Socie\u0301te\u0301, n°2", ["edition", "societe", "n", "2"]),
        ("--", []),
    ]
    assert_expression_results(spark, "s string", text.plain_words, cases)


def test_display_text(either):
    input_df = make_df(
        either,
        [
            ("nan", nan, utc_timestamp("2024-03-31T02:30:00.25"), ["é", None]),
            ("NaN", 1.5, None, None),
        ],
        "s string, x double, t timestamp, a array<string>",
    )
    formatted_df = input_df.select(
        *(text.display_text(col(f.name), f.dataType) for f in input_df.schema)
    )
    assert rows(formatted_df) == [
        ("", "", "2024-03-31 02:30:00.25", '["é",null]'),
        ("NaN", "1.5", "", ""),
    ]


def test_month_numbers_from_names(spark):
    cases = [
        ("janvier", 1),
        (" AOÛT ", 8),
        ("03-décembre", 12),
        ("August", None),
        (None, None),
    ]
    assert_expression_results(spark, "name string", calendar.month_number, cases)
