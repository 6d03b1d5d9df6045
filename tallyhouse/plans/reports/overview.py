"""The CRM portfolio, and the account overview that joins it to spend and subscriptions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.calendar import date_prefix
from tallyhouse.functions.text import map_codes
from tallyhouse.operators.relational import left_join_suffixed
from tallyhouse.settings import CRM_STATUS_LABELS


def portfolio_columns(
    status_labels: Mapping[str, str] = CRM_STATUS_LABELS,
) -> dict[str, Column]:
    """Return the portfolio's column expressions, keyed by output column name."""
    return {
        "societyName": col("name"),
        "societyId": col("societyId"),
        "company_status": map_codes(col("status_code"), status_labels),
        "company_golive": date_prefix(col("golive")),
        "signature": col("signature"),
        "fin_contrat": col("contract_end"),
        "awarde": col("award"),
        "account": col("account"),
        "churn": col("churn"),
    }


def crm_portfolio(
    orgs: DataFrame, status_labels: Mapping[str, str] = CRM_STATUS_LABELS
) -> DataFrame:
    """Return each organisation's status, contract dates, award and account manager as strings."""
    return orgs.select(
        [expr.alias(n) for n, expr in portfolio_columns(status_labels).items()]
    )


def account_overview(
    fiscal: DataFrame, base: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Left join the fiscal report to company subscriptions and CRM entries.

    Each row appears once per CRM entry with an exact ``societyId`` match; unmatched rows are kept.
    The name columns are ``societyName_x`` (spend), ``societyName_y`` (base) and ``societyName``.
    """
    with_subscriptions = left_join_suffixed(fiscal, base, "societyId", unique=True)
    return left_join_suffixed(with_subscriptions, portfolio, "societyId")
