"""Reconcile the CRM with the company table, match names and detect duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from tallyhouse.functions.ids import normalize_id
from tallyhouse.functions.money import null_to_zero
from tallyhouse.functions.text import normalize_join_key
from tallyhouse.operators.components import group_by_shared_values
from tallyhouse.operators.similarity import edit_distance_join
from tallyhouse.operators.skew import salted_join, with_group_aggregates
from tallyhouse.plans.ledger import companies
from tallyhouse.session import materialize
from tallyhouse.settings import ACTIVE_COMPANY, CRM_ACTIVE, CRM_INACTIVE
from tallyhouse.sources.crm import DELIVERY_ORDER, get_latest_organisations, has_status


def crm_reconciliation(societies: DataFrame, orgs: DataFrame) -> DataFrame:
    """Return a reconciliation finding for each company id in either source, matched as raw text."""
    crm_companies = (
        orgs.filter(col("societyId").isNotNull())
        .groupBy("societyId")
        .agg(
            count_distinct("id").alias("n_organisations"),
            max_by("status_code", struct(*DELIVERY_ORDER)).alias("status_code"),
        )
    )
    known_companies = companies(societies, "status", lit(True).alias("is_listed"))
    has_status_conflict = when(
        col("status") == ACTIVE_COMPANY, has_status(CRM_INACTIVE)
    ).when(col("status").isNotNull(), has_status(CRM_ACTIVE))
    finding = (
        when(col("n_organisations").isNull(), "not_in_crm")
        .when(col("is_listed").isNull(), "unknown_company")
        .when(col("n_organisations") > 1, "several_organisations")
        .when(has_status_conflict, "status_conflict")
        .otherwise("ok")
    )
    return known_companies.join(crm_companies, "societyId", "full").select(
        "societyId",
        null_to_zero("n_organisations").alias("n_organisations"),
        col("status_code").alias("crm_code"),
        "status",
        finding.alias("finding"),
    )


def crm_name_match(
    societies: DataFrame, orgs: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each unlinked organisation to the company with the closest name.

    ``n_candidates`` counts all companies within ``max_distance`` edits, ignoring case and
    surrounding spaces. Only distinct names are compared, so duplicates add no comparisons.
    """
    normalized_name = normalize_join_key(col("name"))
    latest_orgs = materialize(
        get_latest_organisations(orgs, "societyId", normalized_name.alias("probe"))
    )
    unlinked_orgs = salted_join(
        latest_orgs, companies(societies), ["societyId"], "left_anti", row_id="org_id"
    ).drop("societyId")
    companies_by_name = societies.groupBy(normalized_name.alias("target")).agg(
        count("*").alias("n_companies"), F.min("_id").alias("societyId")
    )
    best_matches = (
        edit_distance_join(
            unlinked_orgs.select("probe"),
            societies.select(normalized_name),
            max_distance,
        )
        .join(companies_by_name, "target")
        .groupBy("probe")
        .agg(
            F.min(struct("distance", "societyId")).alias("nearest"),
            F.sum("n_companies").alias("n_candidates"),
        )
    )
    return salted_join(
        unlinked_orgs, best_matches, ["probe"], "left", row_id="org_id"
    ).select(
        "org_id",
        "nearest.societyId",
        "nearest.distance",
        null_to_zero("n_candidates").alias("n_candidates"),
    )


def crm_duplicate_clusters(orgs: DataFrame) -> DataFrame:
    """Cluster duplicate organisations that are transitively linked by name or company id."""
    match_keys = array(
        concat(lit("name:"), normalize_join_key(col("name"))),
        concat(lit("company:"), normalize_id(trim("societyId"))),
    )
    latest_orgs = get_latest_organisations(orgs, "name", "societyId")
    org_keys = latest_orgs.select("org_id", explode(match_keys).alias("clue"))
    clusters = group_by_shared_values(org_keys, "org_id", "clue")
    clusters_with_size = with_group_aggregates(
        clusters, ["root"], {"cluster_size": count("*")}
    )
    return clusters_with_size.withColumnRenamed("root", "cluster_id")
