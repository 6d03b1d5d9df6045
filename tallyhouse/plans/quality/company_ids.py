"""Referential integrity checks for company ids in bills, billing records and the CRM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, lower, when

from tallyhouse.functions.ids import normalize_id
from tallyhouse.operators.skew import hot_keys_from_counts, salted_join
from tallyhouse.session import materialize
from tallyhouse.sources.crm import DELIVERY_ORDER


def company_id_references(
    bills: DataFrame, billings: DataFrame, orgs: DataFrame
) -> DataFrame:
    """Return ``source``, ``row_id`` and the raw company id ``value`` for every source row."""

    def select_references(
        df: DataFrame, source: str, row_id: Column, company_id_column: str
    ) -> DataFrame:
        return df.select(
            lit(source).alias("source"),
            row_id.alias("row_id"),
            col(company_id_column).alias("value"),
        )

    return (
        select_references(bills, "bills", col("_id"), "societyId")
        .unionByName(select_references(billings, "billings", col("_id"), "companyId"))
        .unionByName(
            select_references(orgs, "crm", concat_ws("/", *DELIVERY_ORDER), "societyId")
        )
    )


def validate_company_ids(references: DataFrame, societies: DataFrame) -> DataFrame:
    """Return ``n_rows`` and a validation ``verdict`` for each distinct company id per source."""
    raw_id, company_id = col("value"), col("_id")
    verdict = (
        when(raw_id.isNull(), "missing")
        .when(normalize_id(raw_id).isNull(), "malformed")
        .when(raw_id == company_id, "matched")
        .when(company_id.isNotNull(), "wrong_case")
        .otherwise("unknown")
    )
    return (
        references.groupBy("source", "value")
        .agg(count("*").alias("n_rows"))
        .join(societies.select("_id"), lower(raw_id) == company_id, "left")
        .select("source", "value", verdict.alias("verdict"), "n_rows")
    )


def company_id_audit(validation_results: DataFrame) -> DataFrame:
    """Count rows and distinct values per source and verdict."""
    return validation_results.groupBy("source", "verdict").agg(
        F.sum("n_rows").alias("n_rows"), count("value").alias("n_values")
    )


def invalid_company_references(
    references: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return source rows whose company id is malformed or unknown, with their ``verdict``."""
    invalid_ids = validation_results.filter(
        col("verdict").isin("malformed", "unknown")
    ).drop("n_rows")
    join_keys = ["source", "value"]
    hot_keys = hot_keys_from_counts(validation_results, join_keys, col("n_rows"))
    # Materialize the invalid ids so Spark knows their size and can usually avoid shuffling the sources.
    return salted_join(
        references, materialize(invalid_ids), join_keys, row_id="row_id", hot=hot_keys
    )
