"""Completeness checks for a saved CRM extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    row_number,
    transform,
)

from tallyhouse.functions import documents as json
from tallyhouse.functions.company import length_or_zero
from tallyhouse.functions.money import null_to_zero
from tallyhouse.session import materialize
from tallyhouse.sources.crm import DELIVERY_ORDER, parse_pages

# Maximum number of organisations the CRM returns per request.
REQUEST_LIMIT = 500


def crm_page_audit(pages: DataFrame, request_limit: int = REQUEST_LIMIT) -> DataFrame:
    """Return the state, organisation count and duplicate count of each page.

    ``at_limit`` flags full pages, which suggest that more results were available. Duplicates are
    counted as a page's non-null ids minus the ids first seen on that page, which avoids
    shuffling every occurrence of an id to one partition.
    """
    entries = F.filter("data", json.is_object)
    ids = transform(
        entries, lambda entry: json.get_json_field(entry, "id").try_cast("string")
    )
    parsed = materialize(
        parse_pages(pages).select("page_id", "state", ids.alias("ids"))
    )
    new_id_counts = (
        parsed.select("page_id", explode("ids").alias("id"))
        .dropna()
        .groupBy("id")
        .agg(F.min("page_id").alias("page_id"))
        .groupBy("page_id")
        .agg(count("*").alias("n_new"))
    )
    n_organisations = length_or_zero("ids").cast("long")
    return parsed.join(new_id_counts, "page_id", "left").select(
        "page_id",
        "state",
        n_organisations.alias("n_organisations"),
        (length_or_zero(array_compact("ids")) - null_to_zero("n_new")).alias(
            "n_repeats"
        ),
        (n_organisations >= request_limit).alias("at_limit"),
    )


def first_request(orgs: DataFrame, request_limit: int = REQUEST_LIMIT) -> DataFrame:
    """Return the organisations that a single request would fetch, numbered from 1."""
    first_page = orgs.orderBy(*DELIVERY_ORDER).limit(request_limit)
    return first_page.select(
        row_number().over(Window.orderBy(*DELIVERY_ORDER)).alias("row_no"),
        *DELIVERY_ORDER,
        col("name").alias("societyName"),
        "societyId",
    )
