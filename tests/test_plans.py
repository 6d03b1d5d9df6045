"""Test physical plans for predicate pushdown, column pruning, shuffle counts and skew handling."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tallyhouse.operators.ordered import row_number, scan_in_order
from tallyhouse.operators.skew import HOT_GROUP_ROWS, find_hot_keys, salted_join
from tallyhouse.plans.billing import queries as billing
from tallyhouse.plans.ledger import load_monthly_totals
from tallyhouse.plans.reports import consumption, overview
from tallyhouse.sources.tables import Tables
from tests.helpers import new_session


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


def test_bills_scan_pushes_down_filters_and_prunes_columns(spark, small_dir):
    plan = get_query_plan(load_monthly_totals(Tables(spark, small_dir)))
    assert re.search(
        r"PushedFilters: .*EqualTo\(type,resume\).*GreaterThan\(createdAt", plan
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "type:string,societyId:string,createdAt:timestamp,price:struct<amount:decimal(18,2)>",
        "_id:string,name:string",
    ]


def test_fiscal_consumption_adds_no_shuffle_to_monthly_totals(stressed, small_dir):
    monthly_df = load_monthly_totals(Tables(stressed, small_dir))
    assert (
        count_shuffles(consumption.fiscal_consumption(monthly_df))
        == count_shuffles(monthly_df)
        == 3
    )


@pytest.mark.parametrize("query", [billing.company_statements, billing.bill_outliers])
def test_bills_and_companies_are_each_shuffled_once(spark, small_dir, query):
    no_broadcast_session = new_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert count_shuffles(query(no_broadcast_session, small_dir)) == 2


def test_crm_page_json_is_parsed_once_for_multiple_fields(spark, small_dir):
    portfolio_df = overview.crm_portfolio(Tables(spark, small_dir).organisations)
    assert (
        get_query_plan(portfolio_df.filter("account = 'Kim'")).count("parseJson") == 1
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return 60,000 skewed rows, half sharing one key, with partition coalescing disabled."""
    settings = {
        HOT_GROUP_ROWS: "5000",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 2000)
    return new_session(spark, settings).range(60_000).withColumn("key", key)


def get_max_task_row_share(df: DataFrame, *required_columns: str) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    by_partition = df.withColumn("task", spark_partition_id()).groupBy("task")
    row_counts = [
        row[1]
        for row in by_partition.agg(count("*"), *map(F.max, required_columns)).collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_find_hot_keys_detects_only_dominant_key(lopsided):
    hot_keys = find_hot_keys(lopsided, ["key"])
    assert lopsided.filter(hot_keys.holds_row).select("key").distinct().collect() == [
        (0,)
    ]


def test_salted_join_distributes_hot_key_across_tasks(lopsided):
    keys_df = lopsided.sparkSession.range(2000).toDF("key")
    assert get_max_task_row_share(lopsided.join(keys_df, "key")) > 0.5
    assert (
        get_max_task_row_share(salted_join(lopsided, keys_df, ["key"], row_id="id"))
        < 0.2
    )


def test_ordered_scan_distributes_hot_group_across_tasks(lopsided):
    numbered_df = scan_in_order(lopsided, ["key"], ["id"], {"n": row_number()})
    assert get_max_task_row_share(numbered_df, "n") < 0.2
