"""Evaluate models on holdout data and check for data leakage."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, desc_nulls_first

from tallyhouse.models import anomalies, churn, forecast, queries
from tallyhouse.plans.billing import controls
from tallyhouse.plans.ledger import monthly_totals, load_monthly_totals, summary_bills
from tallyhouse.sources.crm import organisations
from tallyhouse.sources.tables import Tables
from tests.helpers import make_df, rows, sorted_rows, table
from tests.made_up import utc_timestamp, bill, company, oid

HOLDOUT_DATE = date(2025, 9, 1)


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return Tables(spark, sample_dir)


@pytest.fixture(scope="module")
def earlier_bills(tables):
    return summary_bills(tables.bills).where(col("month") < HOLDOUT_DATE)


def reported(output_dir: Path) -> dict[str, float]:
    lines = (
        line
        for f in output_dir.glob("metrics/*/*.json")
        for line in f.read_text().splitlines()
    )
    return {entry["metric"]: entry["value"] for entry in map(json.loads, lines)}


# Only 19 companies churn in the smaller extract, so the AUC has a standard error of
# about 0.07. The larger extract has 183 churned companies.
@pytest.mark.parametrize(
    ("extract", "least_area"), [("sample_dir", 0.55), ("large_dir", 0.7)]
)
def test_churn_risk_meets_minimum_holdout_auc(
    request, spark, tmp_path, extract, least_area
):
    predictions = rows(
        queries.churn_risk(spark, request.getfixturevalue(extract), str(tmp_path))
    )
    _, churned, risk = map(np.array, zip(*predictions, strict=True))
    auc = (np.sign(risk[churned][:, None] - risk[~churned]).mean() + 1) / 2
    assert auc >= least_area
    assert reported(tmp_path) == {"area_under_roc": pytest.approx(auc), "learned": 1}
    assert 0 <= risk.min() <= risk.max() <= 1


def test_churn_risk_has_no_holdout_leakage(tables, earlier_bills):
    with_holdout, without_holdout = (
        sorted_rows(churn.churn_risk(bills, tables.societies, HOLDOUT_DATE).predictions)
        for bills in (summary_bills(tables.bills), earlier_bills)
    )
    assert without_holdout == [
        (row[0], True, pytest.approx(row[2], abs=1e-7)) for row in with_holdout
    ]


def test_forecast_beats_prior_year_baseline_without_leakage(
    spark, tables, earlier_bills, tmp_path
):
    predictions = sorted_rows(
        queries.spend_forecast(spark, tables.folder, str(tmp_path))
    )
    actual, baseline, forecasts = np.array([row[2:] for row in predictions]).T
    mean_abs_errors = (
        np.abs(forecasts - actual).mean(),
        np.abs(baseline - actual).mean(),
    )
    assert mean_abs_errors[0] < 0.9 * mean_abs_errors[1]
    assert tuple(reported(tmp_path).values()) == pytest.approx((*mean_abs_errors, 1))
    totals_df = load_monthly_totals(tables).where(
        col("month").between(HOLDOUT_DATE, date(2025, 11, 1))
    )
    spend = {
        (company_id, f"{month:%Y-%m}"): float(amount)
        for company_id, month, amount in rows(
            totals_df, "societyId", "month", "totalAmount"
        )
    }
    assert list(actual) == [spend.get(row[:2], 0) for row in predictions]

    without_holdout = forecast.spend_forecast(
        monthly_totals(earlier_bills, tables.societies), HOLDOUT_DATE
    )
    expected = [(*row[:2], 0, row[3], pytest.approx(row[4])) for row in predictions]
    assert sorted_rows(without_holdout.predictions) == expected


@pytest.mark.parametrize("extract", ["sample_dir", "large_dir"])
def test_segments_are_compact_with_correct_centroid_distances(request, spark, extract):
    tables = Tables(spark, request.getfixturevalue(extract))
    segments = rows(queries.seasonality_segments(spark, tables.folder))
    ids, n_months, peaks, labels, distances = map(np.array, zip(*segments, strict=True))
    monthly = (
        load_monthly_totals(tables)
        .where("month < '2025-10-01' AND totalAmount > 0")
        .toArrow()
    )
    monthly = monthly.to_pandas().assign(
        number=lambda df: [month.month for month in df.month]
    )
    counts = monthly.groupby("societyId").size()
    assert dict(zip(ids, n_months, strict=True)) == counts[counts >= 12].to_dict()

    spend = (
        monthly.pivot_table("totalAmount", "societyId", "number", "sum")
        .astype(float)
        .fillna(0)
    )
    profiles = spend.div(spend.sum(axis=1), axis=0).loc[ids].to_numpy()
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert peaks == pytest.approx(profiles.max(axis=1))
    assert distances == pytest.approx(centroid_distances[np.arange(len(ids)), labels])
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.9
    assert (distances**2).sum() <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_injected_anomalies_rank_highest_with_expected_reasons(either):
    rng = random.Random(1)

    def generate_weekly_bills(company_id: int, base_amount: int) -> list[dict]:
        start = utc_timestamp("2023-01-02")
        timestamps = (
            start + timedelta(days=7 * week + rng.random()) for week in range(120)
        )
        return [
            bill(
                200 * company_id + n,
                company_id,
                ts,
                round(base_amount * rng.uniform(0.8, 1.2)),
                billingId="a",
            )
            for n, ts in enumerate(timestamps)
        ]

    small_bills = generate_weekly_bills(1, 100)
    large_bills = generate_weekly_bills(2, 10_000)
    anomaly_indices = {"amount": 20, "entity": 40, "kind": 60, "rhythm": 119}
    small_bills[20]["price"] = large_bills[20]["price"]
    small_bills[40]["billingId"] = "other"
    small_bills[60]["price"] = {"amount": -small_bills[60]["price"]["amount"]}
    small_bills[119]["createdAt"] = small_bills[118]["createdAt"] + timedelta(seconds=5)
    scores_df = anomalies.bill_anomaly_scores(
        summary_bills(
            table(
                either,
                "bills",
                [*small_bills, *large_bills, bill(0, 3, "2024-01-02", None)],
            )
        ),
        table(either, "societies", [company(n) for n in (1, 2, 3)]),
    )
    ranked = rows(scores_df.orderBy(desc_nulls_first("score")), "reason", "bill_id")
    assert len(ranked) == 241
    assert dict(ranked[:4]) == {
        reason: oid(1200 + n) for reason, n in anomaly_indices.items()
    }


def test_bills_flagged_by_controls_have_high_anomaly_scores(spark, tables):
    scores = dict(
        rows(queries.bill_anomaly_scores(spark, tables.folder), "bill_id", "score")
    )
    p90_score = np.quantile(list(scores.values()), 0.9)
    summary_df = summary_bills(tables.bills)
    for flagged_df in (
        controls.double_billing(summary_df, tables.societies),
        controls.bill_outliers(summary_df, tables.societies, spreads=10),
    ):
        assert (
            np.median([scores[bill_id] for (bill_id,) in rows(flagged_df, "bill_id")])
            > p90_score
        )


def test_forecast_training_includes_oldest_history(spark):
    totals = [("a", date(2015, month, 1), 10.0 * month) for month in range(1, 13)]
    monthly_df = make_df(
        spark, totals, "societyId string, month date, totalAmount double"
    )
    assert forecast.spend_forecast(monthly_df, HOLDOUT_DATE).metrics["learned"] == 1
