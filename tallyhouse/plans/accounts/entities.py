"""Analyses of billing entities, stored both embedded in companies and as standalone records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.company import CARD_HOLDER
from tallyhouse.functions.money import null_to_zero, total
from tallyhouse.operators.components import group_by_shared_values
from tallyhouse.operators.relational import first_per_group
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.plans.ledger import companies
from tallyhouse.session import materialize

# Fields common to both entity sources, mapped from output name to source path.
_SHARED_FIELDS = {"raison": "raison", "address": "address.label", "status": "status"}


def _shared_fields() -> list[Column]:
    return [col(path).alias(name) for name, path in _SHARED_FIELDS.items()]


def _explode_embedded_entities(societies: DataFrame) -> DataFrame:
    exploded = companies(societies, posexplode("billings").alias("place", "entity"))
    return exploded.select("societyId", "place", "entity.*").withColumnRenamed(
        "_id", "entity_id"
    )


def _select_billing_records(billings: DataFrame, *columns: Column) -> DataFrame:
    return billings.select(
        col("_id").alias("entity_id"), lower("companyId").alias("societyId"), *columns
    )


def embedded_entities(societies: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``entity_id``, ``societyId`` and ``columns`` for each embedded entity with an id.

    Entities are deduplicated by id within each company, keeping the first occurrence.
    """
    keys = ["entity_id", "societyId"]
    entities = (
        _explode_embedded_entities(societies)
        .dropna(subset="entity_id")
        .select(*keys, "place", *columns)
    )
    return first_per_group(entities, keys, ["place"]).drop("place")


def all_entities(societies: DataFrame, billings: DataFrame) -> DataFrame:
    """Union embedded and standalone entities without filtering or deduplication."""
    embedded = _explode_embedded_entities(societies).select(
        lit("embedded").alias("origin"),
        "entity_id",
        "societyId",
        *_shared_fields(),
        "service",
        "mandatId",
    )
    records = _select_billing_records(
        billings, lit("record").alias("origin"), *_shared_fields()
    )
    return embedded.unionByName(records, allowMissingColumns=True)


def entity_reconciliation(societies: DataFrame, billings: DataFrame) -> DataFrame:
    """Report whether each company's entities exist in both sources and which fields differ."""
    fields = struct(_shared_fields())
    joined = embedded_entities(societies, fields.alias("embedded")).join(
        _select_billing_records(billings, fields.alias("record")),
        ["entity_id", "societyId"],
        "full",
    )
    embedded = col("embedded")
    record = col("record")
    finding = (
        when(record.isNull(), "only_embedded")
        .when(embedded.isNull(), "only_record")
        .when(embedded == record, "same")
        .otherwise("differs")
    )
    is_matched = embedded.isNotNull() & record.isNotNull()
    mismatch_flags = [
        when(is_matched, ~embedded[name].eqNullSafe(record[name])).alias(
            f"{name}_differs"
        )
        for name in ("status", "raison", "address")
    ]
    return joined.select(
        "entity_id", "societyId", finding.alias("finding"), *mismatch_flags
    )


def payer_groups(summary: DataFrame, societies: DataFrame) -> DataFrame:
    """Group companies connected by shared mandates or lodged cards, and sum their spend.

    The group id is the smallest company id in the group. An unlinked company forms its own group.
    """

    def build_payment_edges(kind: str, payment_id: Column) -> DataFrame:
        payment_ids = companies(societies, payment_id.alias("value")).filter(
            col("value") != ""
        )
        return payment_ids.select(
            "societyId", concat(lit(f"{kind}:"), "value").alias("means")
        )

    mandates = build_payment_edges("mandate", explode("billings.mandatId"))
    cards = build_payment_edges("card", col(CARD_HOLDER))
    components = group_by_shared_values(
        mandates.unionByName(cards), "societyId", "means"
    )
    spend = summary.groupBy("societyId").agg(total("amount").alias("spend"))
    members = materialize(
        companies(societies)
        .join(components, "societyId", "left")
        .join(spend, "societyId", "left")
        .select("societyId", coalesce("root", "societyId").alias("group_id"), "spend")
    )
    aggregates = {"group_size": count("*"), "group_spend": F.sum(null_to_zero("spend"))}
    return with_group_aggregates(members, ["group_id"], aggregates).drop("spend")
