"""Read and parse saved CRM responses: JSON pages with a ``data`` array of organisations."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    exists,
    from_json,
    get_json_object,
    posexplode_outer,
    regexp_replace,
    struct,
    when,
)

from tallyhouse.functions import documents as json
from tallyhouse.operators.relational import last_per_group
from tallyhouse.settings import CRM_FIELDS, CRM_STATUS_LABELS, CrmFields
from tallyhouse.sources.documents import with_document
from tallyhouse.sources.schemas import CRM_PAGES_SCHEMA
from tallyhouse.sources.text_files import read_numbered_texts

# The order in which the CRM returned organisations. Later records supersede earlier ones.
DELIVERY_ORDER = ("page_id", "position")

_FAILED_STATES = ("unreadable", "error")

# Sentinel for numbers quoted to preserve their formatting. Random to avoid collisions with input.
_NUMBER_MARK = uuid.uuid4().hex


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory with one response per file as ``crm_pages``, numbered in file name order."""
    return (
        read_numbered_texts(spark, path, whole_files=True)
        .drop("file")
        .toDF(*CRM_PAGES_SCHEMA.names)
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page and add its ``data`` array and ``state``.

    The state is ``unreadable`` if the page is not a single JSON object, ``error`` if it has no
    data array, ``empty`` if the array contains no objects, and ``ok`` otherwise. Non-integer
    numbers in ``data`` are kept as strings with their original formatting.
    """
    document, data = col("document"), col("data")
    state = (
        when(document.isNull(), "unreadable")
        .when(data.isNull(), "error")
        .when(exists(data, json.is_object), "ok")
        .otherwise("empty")
    )
    return (
        with_document(
            pages_df.withColumn("quoted", json.quote_fractions(col("body"))), "quoted"
        )
        .withColumn("data", json.as_array(json.get_json_field(document, "data")))
        .withColumn("state", state)
        .drop("document", "quoted")
    )


def page_contents(pages_df: DataFrame, fields: CrmFields = CRM_FIELDS) -> DataFrame:
    """Extract organisations and failed pages in one pass; separate them with ``split_contents``."""
    field_paths = {
        "id": ["id"],
        "name": ["name"],
        "societyId": [fields.company],
        "status_code": [fields.status],
        "golive": [fields.golive],
        "signature": [fields.signature],
        "contract_end": [fields.contract_end],
        "award": [fields.award],
        "account": [fields.account, "name"],
        "churn": [fields.churn],
        "update_time": ["update_time"],
    }
    # VARIANT sorts object keys, so also keep each entry's JSON text for pages with nested values.
    leaf_key_pattern = "|".join(re.escape(path[-1]) for path in field_paths.values())
    has_nested_values = col("body").rlike(rf'"(?:{leaf_key_pattern})"\s*+:\s*+[\[{{]')
    marked_body = json.quote_fractions(col("body"), _NUMBER_MARK)
    raw_entries = when(
        has_nested_values, from_json(marked_body, "data array<string>")["data"]
    )
    entries = arrays_zip("data", coalesce(raw_entries, array()).alias("source"))
    failure = when(
        col("state").isin(*_FAILED_STATES), struct(*pages_df.columns, "state")
    )
    parsed_df = parse_pages(pages_df).select(
        "page_id", failure.alias("failure"), entries.alias("entries")
    )
    entry = col("entry.data")
    raw_entry = col("entry.source")

    def extract_string(keys: list[str]) -> Column:
        value = json.get_json_field(entry, *keys)
        is_nested = raw_entry.isNotNull() & (
            json.is_object(value) | json.as_array(value).isNotNull()
        )
        nested_json = get_json_object(
            raw_entry, "$" + "".join(f"['{key}']" for key in keys)
        )
        restored_json = regexp_replace(nested_json, f'"{_NUMBER_MARK}([^"]*)"', "$1")
        return coalesce(when(is_nested, restored_json), value.try_cast("string"))

    id_col, *other_cols = (
        extract_string(keys).alias(name) for name, keys in field_paths.items()
    )
    org_id = json.as_integer(json.get_json_field(entry, "id")).alias("org_id")
    return (
        parsed_df.select(
            "page_id", "failure", posexplode_outer("entries").alias("position", "entry")
        )
        .filter(json.is_object(entry) | col("failure").isNotNull())
        .select(*DELIVERY_ORDER, id_col, org_id, *other_cols, "failure")
    )


def split_contents(contents_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``page_contents`` into organisations and failed pages."""
    has_failed = col("failure.state").isNotNull()
    failed_df = contents_df.filter(has_failed).select("failure.*")
    return contents_df.filter(~has_failed).drop("failure"), failed_df


def organisations(pages_df: DataFrame, fields: CrmFields = CRM_FIELDS) -> DataFrame:
    """Return all organisation records, including duplicates, with readable column names.

    CRM values are returned as strings: JSON strings are decoded, numbers keep their original
    formatting, and anything else is compact JSON. The exception is ``org_id``, which holds the
    organisation's ID if it is an integer.
    """
    return split_contents(page_contents(pages_df, fields))[0]


def failed_pages(pages_df: DataFrame) -> DataFrame:
    """Return unreadable and error pages with their ``state`` and raw body, for refetching."""
    return split_contents(page_contents(pages_df))[1]


def scan_crm_pages(
    spark: SparkSession, path: str, fields: CrmFields = CRM_FIELDS
) -> DataFrame:
    """Read organisations from a directory of saved CRM responses."""
    return organisations(read_page_files(spark, path), fields)


def get_latest_organisations(orgs_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``org_id`` and ``columns`` from the latest record for each integer organisation ID."""
    records_df = orgs_df.filter(col("org_id").isNotNull()).select(
        "org_id", *DELIVERY_ORDER, *columns
    )
    return last_per_group(records_df, ["org_id"], DELIVERY_ORDER).drop(*DELIVERY_ORDER)


def company_records(
    orgs_df: DataFrame, companies_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return ``societyId`` and ``columns`` from the latest CRM record for each known company.

    The join key is a free-text CRM field and must match the company ID exactly.
    """
    records_df = orgs_df.select("societyId", *DELIVERY_ORDER, *columns)
    latest_df = last_per_group(records_df, ["societyId"], DELIVERY_ORDER).drop(
        *DELIVERY_ORDER
    )
    return latest_df.join(
        companies_df.select(col("_id").alias("societyId")), "societyId"
    )


def has_status(label: str) -> Column:
    """Return a predicate matching organisations whose status code maps to ``label``."""
    return col("status_code").isin(
        [c for c, name in CRM_STATUS_LABELS.items() if name == label]
    )
