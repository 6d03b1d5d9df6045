"""Test that approximate aggregations stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.catalog import load_reference_sql
from tallyhouse.plans.billing import queries
from tests.comparison import run_sql
from tests.helpers import rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(
    select_list: str, query_name: str, clauses: str, data_dir: str
) -> list[tuple]:
    result = run_sql(
        f"SELECT {select_list} FROM ({load_reference_sql(query_name)}) {clauses}",
        data_dir,
    )
    return [tuple(row.values()) for row in result.to_pylist()]


def test_approx_distinct_companies_within_error_bounds(spark, folder):
    exact_counts = run_exact_query(
        "coalesce(yearMonth, fiscal_year, 'all'), count(*), count(DISTINCT societyId)",
        "counted_bills",
        "GROUP BY ROLLUP (fiscal_year, yearMonth) ORDER BY 1",
        folder,
    )
    estimates = rows(queries.approx_billed_companies(spark, folder).orderBy("period"))
    for approx_row, exact_row in zip(estimates, exact_counts, strict=True):
        (level, *period, estimate), (*expected_period, n_companies) = (
            approx_row,
            exact_row,
        )
        assert period == expected_period
        assert level == {7: "month", 9: "fiscal_year", 3: "all"}[len(period[0])]
        assert abs(estimate - n_companies) <= max(2, 0.05 * n_companies)


def test_approx_quantiles_within_error_bounds(spark, folder):
    periods = run_exact_query(
        "coalesce(yearMonth, 'all'), list(amount::DOUBLE ORDER BY amount)",
        "counted_bills",
        "WHERE amount IS NOT NULL GROUP BY ROLLUP (yearMonth) ORDER BY 1",
        folder,
    )
    estimates = rows(queries.approx_bill_quantiles(spark, folder).orderBy("period"))
    for row, (period, amounts) in zip(estimates, periods, strict=True):
        assert row[:3] == (period, len(amounts), amounts[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert value in amounts
            assert bisect_left(amounts, value) / len(amounts) <= quantile + 0.005
            assert bisect_right(amounts, value) / len(amounts) >= quantile - 0.005


def test_approx_heavy_hitters_within_error_bounds(spark, folder):
    exact_counts = run_exact_query(
        "fiscal_year, lower(societyId), count(*) AS n, sum(n) OVER (PARTITION BY fiscal_year)::INT",
        "classified_bills",
        "WHERE societyId IS NOT NULL AND createdAt IS NOT NULL GROUP BY 1, 2",
        folder,
    )
    heavy_hitters = {
        row[:2]: row[2:] for row in rows(queries.approx_heavy_companies(spark, folder))
    }
    for year, company_id, n_bills, n_year_bills in exact_counts:
        if (year, company_id) in heavy_hitters:
            expected_count = pytest.approx(n_bills, abs=n_year_bills / 200)
            assert heavy_hitters.pop((year, company_id)) == (
                n_year_bills,
                expected_count,
            )
            assert n_bills >= n_year_bills / 200
        else:
            assert n_bills < n_year_bills / 100
    assert not heavy_hitters
