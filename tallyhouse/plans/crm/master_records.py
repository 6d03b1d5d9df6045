"""Merge the CRM organisations linked to each company into a single master record.

The portfolio has one row per CRM entry, so joining spend to it can duplicate that spend. Master
records are unique per company, which avoids the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, lower, max_by, nullif, struct, trim, when

from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.reports.overview import portfolio_columns
from tallyhouse.session import materialize
from tallyhouse.sources.crm import get_latest_organisations


def linked_organisations(orgs: DataFrame, societies: DataFrame) -> DataFrame:
    """Return each organisation's latest record, with its matching company id as ``linked_to``.

    The CRM join key is trimmed and lowercased. ``linked_to`` is null if no company matches.
    """
    columns = (value.alias(name) for name, value in portfolio_columns().items())
    join_key = lower(trim("societyId")).alias("link")
    latest_orgs = materialize(
        get_latest_organisations(orgs, join_key, "update_time", *columns)
    )
    company_ids = societies.select("_id", "_id").toDF("link", "linked_to")
    return salted_join(
        latest_orgs, company_ids, ["link"], "left", row_id="org_id"
    ).drop("link")


def master_records(linked_orgs: DataFrame) -> DataFrame:
    """Build one record per company from the latest non-empty value of each portfolio column.

    Organisations are ranked by ``update_time``, with ties broken by the higher id, and ``org_id``
    comes from the top-ranked one. ``n_conflicts`` counts columns with differing non-empty values.
    """
    recency = struct("update_time", "org_id")
    cleaned_columns = {
        name: nullif(name, lit(""))
        for name in portfolio_columns()
        if name != "societyId"
    }
    latest_values = (
        max_by(col, when(col.isNotNull(), recency)).alias(name)
        for name, col in cleaned_columns.items()
    )
    conflict_flags = (
        when(F.min(col) != F.max(col), 1).otherwise(0)
        for col in cleaned_columns.values()
    )
    return (
        linked_orgs.filter(F.col("linked_to").isNotNull())
        .groupBy(F.col("linked_to").alias("societyId"))
        .agg(
            F.max(recency)["org_id"].alias("org_id"),
            count("*").alias("n_organisations"),
            *latest_values,
            sum(conflict_flags).alias("n_conflicts"),
        )
    )
